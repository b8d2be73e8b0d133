"""DuckDB reference SQL for the queries in :mod:`tallyloom.plans.counting`."""

from tallyloom.plans.common_sql import (
    WITH_PAIRS,
    WITH_WORDS,
    normalize_word_sql,
    tokenize_sql,
)

WORD_COUNT_JOB = f"""{WITH_WORDS}
SELECT word, cnt FROM counts
UNION ALL
SELECT word, cnt FROM stored_counts ANTI JOIN counts USING (word)"""

WORD_COUNT_RERUN = f"""{WITH_WORDS},
runs AS (
    SELECT word, count(*) AS cnt, 1 AS run FROM kept
    WHERE logged_at < TIMESTAMPTZ '2025-03-15 00:00:00+00' GROUP BY word
    UNION ALL
    SELECT word, count(*), 2 FROM tokens
    WHERE word NOT IN (SELECT line FROM stopword_lines WHERE list_name = 'revised') GROUP BY word)
SELECT word, arg_max(cnt, run) AS cnt, max(run)::BIGINT AS last_run FROM runs GROUP BY word"""

WORD_COUNT_INCREMENTAL = f"""{WITH_WORDS}
SELECT word, sum(cnt)::BIGINT AS cnt
FROM (SELECT word, cnt FROM counts UNION ALL SELECT word, cnt FROM stored_counts) GROUP BY word"""

DAILY_WORD_COUNTS = f"""{WITH_WORDS}
SELECT event_day, word, count(*) AS cnt, count(DISTINCT event_id) AS n_events
FROM kept GROUP BY event_day, word"""

EXPIRE_EVENT_LOG = f"""{WITH_WORDS}
SELECT word, sum(expired)::BIGINT AS expired_cnt, sum(live)::BIGINT AS live_cnt
FROM (
    SELECT word, cnt AS expired, 0 AS live FROM stored_counts
    UNION ALL
    SELECT word, (logged_at < TIMESTAMPTZ '2025-03-15 00:00:00+00')::INT AS old, 1 - old FROM kept)
GROUP BY word"""

PURGE_STOPPED_COUNTS = """
SELECT word, cnt FROM stored_counts
WHERE word NOT IN (SELECT line FROM stopword_lines WHERE list_name = 'revised')"""

COUNT_TABLE_DIFF = f"""{WITH_WORDS}
SELECT word, old.cnt AS stored_cnt, fresh.cnt AS new_cnt,
    CASE WHEN old.cnt IS NULL THEN 'insert'
        WHEN old.cnt = fresh.cnt THEN 'same'
        WHEN old.cnt <> fresh.cnt THEN 'update'
        WHEN word IN (SELECT word FROM base) THEN 'stopped'
        ELSE 'absent' END AS outcome
FROM stored_counts AS old FULL JOIN counts AS fresh USING (word)"""

WORD_COUNT = f"{WITH_WORDS} SELECT word, cnt FROM counts"

WORD_COUNT_DOCUMENTS = f"""
SELECT word, count(*) AS cnt FROM (SELECT unnest({tokenize_sql("text")}) AS word FROM documents)
WHERE word NOT IN ('a', 'and', 'in', 'is', 'of', 'the', 'to') GROUP BY word"""

COUNT_TOKENS = f"{WITH_WORDS} SELECT word, cnt FROM token_counts"

TOKENIZE_EVENTS = f"{WITH_WORDS} SELECT event_id, pos, word FROM tokens"

REMOVE_STOPWORDS = f"""{WITH_WORDS},
rewritten AS (
    SELECT row_id, string_agg(word, ' ' ORDER BY pos) AS joined, count(*) AS n
    FROM kept GROUP BY row_id)
SELECT event_id, coalesce(joined, '') AS kept_text, coalesce(n, 0) AS n_kept,
    len(words) - coalesce(n, 0) AS n_dropped
FROM texts LEFT JOIN rewritten USING (row_id)"""

FOLDED_WORD_COUNT = f"""{WITH_WORDS},
forms AS (SELECT word AS form, {normalize_word_sql("word")} AS word, cnt FROM token_counts)
SELECT word, sum(cnt)::BIGINT AS cnt, count(*) AS n_forms,
    first(form ORDER BY forms.cnt DESC, form) AS top_form
FROM forms ANTI JOIN base USING (word) WHERE word <> '' GROUP BY word"""

GLUED_WORDS = rf"""{WITH_WORDS},
parts AS (
    SELECT word AS token, unnest(regexp_split_to_array(word, '[\pZ\x0B\x1C-\x1F\x85]')) AS word
    FROM tokens)
SELECT word, count(*) FILTER (word = token) AS cnt, count(*) FILTER (word <> token) AS glued_cnt
FROM parts ANTI JOIN base USING (word) WHERE word <> '' GROUP BY word HAVING glued_cnt > 0"""

WORD_PAIR_COUNTS = f"""{WITH_WORDS},
phrases AS (
    SELECT one.word AS first_word, other.word AS second_word, count(*) AS cnt
    FROM kept AS one JOIN kept AS other ON other.row_id = one.row_id AND other.pos = one.pos + 1
    GROUP BY ALL HAVING count(*) >= 3)
SELECT first_word, second_word, phrases.cnt,
    phrases.cnt::DOUBLE * (SELECT count(*) FROM kept) / (a.cnt::DOUBLE * b.cnt) AS lift
FROM phrases JOIN counts AS a ON a.word = first_word JOIN counts AS b ON b.word = second_word"""

WORD_COUNT_ALIASED = f"""{WITH_WORDS},
replaced AS (
    SELECT word AS written, coalesce(prop_value, word) AS word
    FROM tokens LEFT JOIN stored_pairs ON prop_key = 'alias.' || word)
SELECT word, count(*) AS cnt, count(*) FILTER (word <> written) AS aliased_cnt
FROM replaced ANTI JOIN base USING (word) GROUP BY word"""

WORD_COUNT_CONFIGURED_LISTS = f"""{WITH_WORDS},
loaded AS ({WITH_PAIRS} SELECT * FROM writes),
in_force AS (
    SELECT row_id, last(prop_value ORDER BY submitted_at, file_id, line_no) AS named
    FROM texts JOIN loaded ON prop_key = sender || '.stopwords.file' AND submitted_at <= logged_at
    GROUP BY row_id),
listed AS (
    SELECT word, CASE WHEN named IN (SELECT list_name FROM stopword_lines) THEN named
        ELSE 'base' END AS list_name
    FROM tokens LEFT JOIN in_force USING (row_id))
SELECT list_name, word, count(*) AS cnt
FROM listed ANTI JOIN (SELECT list_name, line AS word FROM stopword_lines) USING (list_name, word)
GROUP BY list_name, word"""
