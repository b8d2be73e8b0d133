"""DuckDB reference SQL for the queries in :mod:`tallyloom.plans.event_log`."""

from tallyloom.plans.common_sql import (
    WITH_WORDS,
    decode_utf8_sql,
    is_utf8,
    split_lines_sql,
    tokenize_sql,
)

READ_EVENTS = """
SELECT event_id, ts, logged_at, sender, topic, hex(body) AS body_hex FROM stream_events"""

DECODE_EVENTS = f"""
SELECT event_id, ts, {decode_utf8_sql("body")} AS text, {is_utf8("body")} AS well_formed
FROM stream_events"""

READ_TEXT_LINES = f"""
SELECT file_id, line_no, {decode_utf8_sql("unhex(body_hex)")} AS line FROM ({split_lines_sql("text_files")})"""

APPEND_EVENTS = """
SELECT ts, hex(body) AS body_hex FROM stream_events
UNION ALL
SELECT ts AT TIME ZONE 'UTC', hex(encode(props)) FROM events WHERE ts IS NOT NULL"""

TEXT_FILES_TO_WORD_COUNTS = f"""{WITH_WORDS},
old_and_new AS (
    SELECT word FROM tokens UNION ALL SELECT unnest({tokenize_sql("line")}) FROM ({READ_TEXT_LINES}))
SELECT word, count(*) AS cnt FROM old_and_new ANTI JOIN base USING (word) GROUP BY word"""

COMPACT_EVENT_LOG = """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS event_day, sum(copies)::BIGINT AS rows_in,
    count(*) AS n_events, coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT event_id, ts, body, count(*) AS copies FROM stream_events GROUP BY ALL)
GROUP BY event_day"""

SENDER_INGEST_REPORT = f"""
SELECT sender, count(*) AS n_rows, count(*) - count(DISTINCT event_id) AS repeated_rows,
    count(*) FILTER (body IS NULL) AS null_bodies,
    count(*) FILTER (regexp_full_match(hex(body), '(20|09|0A|0D|0C)*')) AS blank_bodies,
    count(*) FILTER (NOT {is_utf8("body")}) AS ill_formed_bodies,
    count(*) FILTER (logged_at > ts + INTERVAL 2 HOUR) AS late_rows,
    max(octet_length(body)) AS max_body_bytes
FROM stream_events GROUP BY sender"""

RETRY_OVERCOUNT = f"""{WITH_WORDS},
occurrences AS (SELECT event_id, pos, word, count(*) AS copies FROM kept GROUP BY ALL)
SELECT word, sum(copies - 1)::BIGINT AS surplus, count(DISTINCT event_id) AS n_events
FROM occurrences WHERE copies > 1 GROUP BY word"""

HEARTBEAT_TEXTS = f"""{WITH_WORDS},
kept_per_row AS (SELECT row_id, count(*) AS n FROM kept GROUP BY row_id)
SELECT text, count(DISTINCT event_id) AS n_events, count(DISTINCT sender) AS n_senders,
    min(ts) AS first_ts, max(ts) AS last_ts, coalesce(sum(n), 0)::BIGINT AS n_kept
FROM texts LEFT JOIN kept_per_row USING (row_id)
WHERE len(words) > 0 GROUP BY text HAVING n_events >= 10"""
