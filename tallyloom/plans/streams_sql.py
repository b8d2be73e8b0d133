"""DuckDB SQL equivalents of the queries in :mod:`tallyloom.plans.streams`."""

from tallyloom.plans.common_sql import WITH_PAIRS, WITH_WORDS, split_lines_sql

STREAM_WORD_COUNT = f"{WITH_WORDS} SELECT word, cnt FROM counts"

STREAM_WORD_COUNT_ONCE = f"""{WITH_WORDS}
SELECT word, count(*) AS cnt, count(DISTINCT event_id) AS n_events
FROM (SELECT DISTINCT event_id, pos, word FROM kept) GROUP BY word"""

STREAM_HOURLY_WORD_COUNTS = f"""{WITH_WORDS}
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, word,
    count(*) AS cnt
FROM kept WHERE logged_at <= ts + INTERVAL 2 HOUR GROUP BY window_start, word"""

STREAM_TOP_WORDS = f"""{WITH_WORDS},
windowed AS (
    SELECT word, (time_bucket(INTERVAL 6 HOUR, ts AT TIME ZONE 'UTC')
        - to_hours(unnest([0, 6, 12, 18]))) AT TIME ZONE 'UTC' AS window_start
    FROM kept)
SELECT window_start, word,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word) AS word_rank,
    count(*) AS cnt
FROM windowed GROUP BY window_start, word QUALIFY word_rank <= 10"""

STREAM_NEW_WORDS = f"""{WITH_WORDS}
SELECT word, event_id, logged_at, sender FROM kept ANTI JOIN stored_counts USING (word)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY logged_at, event_id) = 1"""

STREAM_LOAD_PROPERTIES = f"""{WITH_PAIRS}
SELECT prop_key, last(prop_value ORDER BY submitted_at, file_id, line_no) AS prop_value,
    max(submitted_at) AS updated_at, count(*) AS n_writes
FROM pairs JOIN property_files USING (file_id) GROUP BY prop_key"""

STREAM_APPEND_TEXT_FILES = f"""
WITH delivered AS (
    SELECT min(file_id) AS file_id, file_path, modified_at, content FROM text_files GROUP BY ALL)
SELECT file_path, modified_at AS ts, line_no, body_hex FROM ({split_lines_sql("delivered")})"""
