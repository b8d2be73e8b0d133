"""DuckDB SQL equivalents of the queries in :mod:`tallyloom.plans.vocabulary`."""

from tallyloom.plans.common_sql import WITH_WORDS, normalize_word_sql

TOP_WORDS = f"""{WITH_WORDS}
SELECT word, row_number() OVER (ORDER BY cnt DESC, word) AS word_rank, cnt,
    cnt / sum(cnt) OVER () AS share
FROM counts QUALIFY word_rank <= 100"""

TOP_WORDS_BY_SENDER = f"""{WITH_WORDS}
SELECT sender, word,
    row_number() OVER (PARTITION BY sender ORDER BY count(*) DESC, word) AS word_rank,
    count(*) AS cnt
FROM kept GROUP BY sender, word QUALIFY word_rank <= 10"""

SENDER_KEYWORDS = f"""{WITH_WORDS},
used AS (
    SELECT sender, word, count(*) AS cnt, count(*) OVER (PARTITION BY word) AS n_senders,
        (SELECT count(DISTINCT sender) FROM kept) AS all_senders
    FROM kept WHERE sender IS NOT NULL GROUP BY sender, word),
scored AS (
    SELECT *, cnt * ln(all_senders / n_senders) AS score FROM used WHERE n_senders < all_senders)
SELECT sender, word,
    row_number() OVER (PARTITION BY sender ORDER BY round(score, 6) DESC, word) AS word_rank,
    cnt, n_senders, score
FROM scored QUALIFY word_rank <= 10"""

TRENDING_WORDS = f"""{WITH_WORDS},
daily AS (SELECT event_day, word, count(*) AS cnt FROM kept GROUP BY event_day, word),
compared AS (
    SELECT today.event_day, today.word, today.cnt, coalesce(sum(past.cnt), 0)::BIGINT AS prior_cnt
    FROM daily AS today LEFT JOIN daily AS past ON past.word = today.word
        AND today.event_day - past.event_day BETWEEN 1 AND 7
    WHERE today.cnt >= 3 GROUP BY ALL),
scored AS (SELECT *, 7 * cnt / (prior_cnt + 7) AS score FROM compared)
SELECT event_day, word,
    row_number() OVER (PARTITION BY event_day ORDER BY score DESC, word) AS word_rank,
    cnt, prior_cnt, score
FROM scored QUALIFY word_rank <= 20"""

WORD_RANK_COVERAGE = f"""{WITH_WORDS}
SELECT word, cnt, row_number() OVER ranking AS word_rank,
    sum(cnt) OVER ranking / sum(cnt) OVER () AS coverage,
    word IN (SELECT word FROM base) AS is_stop
FROM token_counts WINDOW ranking AS (ORDER BY cnt DESC, word)"""

FREQUENCY_SPECTRUM = f"""{WITH_WORDS},
spectrum AS (SELECT cnt, count(*) AS n_words FROM counts GROUP BY cnt)
SELECT cnt, n_words, (sum(n_words) OVER downwards)::BIGINT AS words_at_least,
    sum(cnt * n_words) OVER downwards / sum(cnt * n_words) OVER () AS share_at_least
FROM spectrum WINDOW downwards AS (ORDER BY cnt DESC)"""

VOCABULARY_GROWTH = f"""{WITH_WORDS},
first_days AS (SELECT word, min(event_day) AS first_day FROM kept GROUP BY word)
SELECT event_day,
    (SELECT count(*) FROM kept WHERE kept.event_day = days.event_day) AS n_kept,
    (SELECT count(DISTINCT word) FROM kept WHERE kept.event_day = days.event_day) AS distinct_words,
    (SELECT count(*) FROM first_days WHERE first_day = event_day) AS new_words,
    (SELECT count(*) FROM first_days WHERE first_day <= event_day) AS total_words
FROM (SELECT DISTINCT event_day FROM texts) AS days"""

VOCABULARY_DRIFT = f"""{WITH_WORDS},
today AS (
    SELECT event_day, word, count(*) / sum(count(*)) OVER (PARTITION BY event_day) AS share
    FROM kept GROUP BY event_day, word),
yesterday AS (SELECT event_day + 1 AS event_day, word, share FROM today),
compared AS (
    SELECT event_day, today.share AS p, yesterday.share AS q,
        (coalesce(today.share, 0) + coalesce(yesterday.share, 0)) / 2 AS mean
    FROM today FULL JOIN yesterday USING (event_day, word))
SELECT event_day, count(p + q) AS shared_words, count(*) - count(q) AS gained_words,
    count(*) - count(p) AS lost_words,
    (sum(p * log2(p / mean)) + sum(q * log2(q / mean))) / 2 AS divergence
FROM compared GROUP BY event_day HAVING count(p) > 0 AND count(q) > 0"""

STOP_LIST_AUDIT = rf"""{WITH_WORDS}
SELECT list_name, line, count(*) AS copies, min(line_no) AS first_line_no,
    line <> '' AND NOT regexp_matches(line, '[ \t\n\r\f]') AS can_match,
    coalesce(any_value(cnt), 0) AS hits
FROM stopword_lines LEFT JOIN token_counts ON word = line GROUP BY list_name, line"""

STOP_LIST_COMPARISON = f"""{WITH_WORDS},
dropped AS (
    SELECT list_name, coalesce(sum(cnt), 0)::BIGINT AS n_dropped, count(word) AS distinct_dropped
    FROM (SELECT DISTINCT list_name, line FROM stopword_lines)
    LEFT JOIN token_counts ON word = line GROUP BY list_name)
SELECT list_name, (SELECT count(*) FROM tokens) - n_dropped AS n_kept, n_dropped,
    (SELECT count(*) FROM token_counts) - distinct_dropped AS distinct_kept, distinct_dropped,
    n_dropped / nullif((SELECT count(*) FROM tokens), 0) AS dropped_share
FROM dropped"""

STOPWORD_CANDIDATES = f"""{WITH_WORDS}
SELECT word, count(DISTINCT event_id) AS n_events,
    count(DISTINCT event_id) / (SELECT count(DISTINCT event_id) FROM tokens) AS event_share,
    count(DISTINCT sender) AS n_senders
FROM kept GROUP BY word HAVING 100 * n_events >= (SELECT count(DISTINCT event_id) FROM tokens)"""

STOPWORD_LEAKS = f"""{WITH_WORDS}
SELECT word, {normalize_word_sql("word")} AS stop_word, cnt FROM counts
WHERE stop_word <> '' AND stop_word IN (SELECT word FROM base)"""
