"""DuckDB SQL equivalents of the queries in :mod:`tallyloom.plans.properties`."""

from tallyloom.plans.common_sql import WITH_PAIRS, trim_sql

LOAD_PROPERTIES_JOB = f"""{WITH_PAIRS}
SELECT prop_key, prop_value FROM last_writes
UNION ALL
SELECT prop_key, prop_value FROM stored_pairs ANTI JOIN last_writes USING (prop_key)"""

LOAD_PROPERTIES_LENIENT = f"""{WITH_PAIRS},
winners AS (
    SELECT prop_key, prop_value, file_id, line_no FROM pairs JOIN property_files USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY prop_key ORDER BY submitted_at DESC, file_id DESC, line_no DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT prop_key, prop_value, NULL, NULL FROM stored_pairs ANTI JOIN winners USING (prop_key)"""

LOAD_PROPERTIES_RESUME = f"""{WITH_PAIRS}
SELECT file_id, row_number() OVER (ORDER BY submitted_at, file_id) AS load_no,
    CASE WHEN file_id IN (SELECT file_id FROM accepted) THEN 'loaded' ELSE 'failed' END AS status,
    (SELECT count(*) FROM split WHERE file_id = this.file_id) AS n_lines,
    (SELECT count(*) FROM malformed WHERE file_id = this.file_id) AS bad_lines,
    (SELECT min(line_no) FROM malformed WHERE file_id = this.file_id) AS first_bad_line,
    (SELECT count(*) FROM settings WHERE file_id = this.file_id) AS keys_written
FROM property_files AS this"""

SPLIT_FIELDS = f"""{WITH_PAIRS}
SELECT file_id, line_no, generate_subscripts(pieces, 1) AS pos, unnest(pieces) AS piece
FROM split"""

CHECK_PAIRS = f"""{WITH_PAIRS}
SELECT file_id, line_no, line, len(pieces) AS n_pieces, file_path
FROM malformed LEFT JOIN property_files USING (file_id)"""

EXTRACT_PAIRS = f"""{WITH_PAIRS}
SELECT file_id, line_no, prop_key, prop_value,
    CASE WHEN len(pieces) > 2 THEN array_to_string(pieces[3:], '=') END AS discarded
FROM pairs"""

LATEST_BY_KEY = f"""{WITH_PAIRS}
SELECT prop_key, submitted_at, file_id, line_no, prop_value FROM last_writes"""

PROPERTY_CONFLICTS = f"""{WITH_PAIRS}
SELECT file_id, prop_key, count(*) AS n_lines, count(DISTINCT prop_value) AS n_values,
    arg_min(prop_value, line_no) AS earliest_value, arg_max(prop_value, line_no) AS winning_value,
    max(line_no) AS winning_line_no
FROM pairs GROUP BY file_id, prop_key HAVING n_values >= 2"""

PROPERTY_HISTORY = f"""{WITH_PAIRS},
starts AS (
    SELECT * FROM settings QUALIFY prop_value IS DISTINCT FROM
        lag(prop_value) OVER (PARTITION BY prop_key ORDER BY submitted_at, file_id))
SELECT prop_key, row_number() OVER of_key AS version_no, prop_value, file_id,
    submitted_at AS valid_from, lead(submitted_at) OVER of_key AS valid_to
FROM starts WINDOW of_key AS (PARTITION BY prop_key ORDER BY submitted_at, file_id)"""

PROPERTY_ROLLBACK = f"""{WITH_PAIRS},
written_by_then AS (
    SELECT prop_key, last(prop_value ORDER BY submitted_at, file_id, line_no) AS prop_value
    FROM writes WHERE submitted_at <= TIMESTAMPTZ '2025-03-15 00:00:00+00' GROUP BY prop_key)
SELECT prop_key, last_writes.prop_value AS current_value,
    coalesce(written_by_then.prop_value, stored_pairs.prop_value) AS earlier_value,
    CASE WHEN earlier_value IS NULL THEN 'delete' ELSE 'restore' END AS action
FROM last_writes LEFT JOIN written_by_then USING (prop_key) LEFT JOIN stored_pairs USING (prop_key)
WHERE current_value IS DISTINCT FROM earlier_value"""

PROPERTY_LOAD_CHANGES = f"""{WITH_PAIRS},
compared AS (
    SELECT file_id, prop_key, settings.prop_value AS new_value, coalesce(
        lag(settings.prop_value) OVER (PARTITION BY prop_key ORDER BY submitted_at, file_id),
        stored_pairs.prop_value) AS old_value
    FROM settings LEFT JOIN stored_pairs USING (prop_key)),
tallies AS (
    SELECT file_id, submitted_at, count(prop_key) FILTER (old_value IS NULL) AS n_inserted,
        count(*) FILTER (old_value <> new_value) AS n_updated,
        count(*) FILTER (old_value = new_value) AS n_unchanged
    FROM accepted LEFT JOIN compared USING (file_id) GROUP BY file_id, submitted_at)
SELECT file_id, n_inserted, n_updated, n_unchanged, ((SELECT count(*) FROM stored_pairs)
    + sum(n_inserted) OVER (ORDER BY submitted_at, file_id))::BIGINT AS table_keys
FROM tallies"""

PROPERTY_VERSION_DIFF = f"""{WITH_PAIRS},
successions AS (
    SELECT file_id, lag(file_id) OVER (
        PARTITION BY file_path ORDER BY submitted_at, file_id) AS previous_file_id
    FROM accepted QUALIFY previous_file_id IS NOT NULL),
older AS (
    SELECT successions.*, prop_key, prop_value AS old_value
    FROM successions JOIN settings ON settings.file_id = previous_file_id),
newer AS (
    SELECT successions.*, prop_key, prop_value AS new_value
    FROM successions JOIN settings USING (file_id))
SELECT file_id, prop_key, previous_file_id,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    old_value, new_value
FROM older FULL JOIN newer USING (file_id, previous_file_id, prop_key)
WHERE old_value IS DISTINCT FROM new_value"""

ORPHANED_PROPERTIES = f"""{WITH_PAIRS},
current_files AS (
    SELECT last(file_id ORDER BY submitted_at, file_id) AS file_id
    FROM accepted GROUP BY file_path),
loaded AS (
    SELECT prop_key, prop_value, file_id AS last_file_id FROM last_writes
    UNION ALL
    SELECT prop_key, prop_value, NULL FROM stored_pairs ANTI JOIN last_writes USING (prop_key))
SELECT * FROM loaded
WHERE prop_key NOT IN (SELECT prop_key FROM pairs JOIN current_files USING (file_id))"""

CONTESTED_PROPERTIES = f"""{WITH_PAIRS},
current_files AS (
    SELECT last(file_id ORDER BY submitted_at, file_id) AS file_id
    FROM accepted GROUP BY file_path),
wishes AS (
    SELECT prop_key, prop_value, first_value(prop_value) OVER newest_first AS winning_value,
        first_value(file_path) OVER newest_first AS winning_path
    FROM settings JOIN current_files USING (file_id)
    WINDOW newest_first AS (PARTITION BY prop_key ORDER BY submitted_at DESC, file_id DESC))
SELECT prop_key, count(*) AS n_paths, count(DISTINCT prop_value) AS n_values, winning_value,
    winning_path, count(*) FILTER (prop_value <> winning_value) AS overruled_paths
FROM wishes GROUP BY prop_key, winning_value, winning_path HAVING n_values > 1"""

LOOKALIKE_KEYS = rf"""{WITH_PAIRS},
forms AS (
    SELECT prop_key, count(*) AS n_writes,
        lower(regexp_replace(ltrim(prop_key, '# '), '[\p{{Cc}}\p{{Cf}}]', '', 'g')) AS as_read
    FROM (SELECT prop_key FROM writes UNION ALL SELECT prop_key FROM stored_pairs)
    GROUP BY prop_key)
SELECT prop_key, n_writes, first_value(prop_key) OVER usual_first AS usual_key,
    first_value(n_writes) OVER usual_first AS usual_writes
FROM forms
WINDOW usual_first AS (PARTITION BY as_read ORDER BY n_writes DESC, prop_key <> as_read, prop_key)
QUALIFY prop_key <> usual_key"""

RESOLVE_ALIAS_CHAINS = """
WITH RECURSIVE aliases AS (
    SELECT substr(prop_key, 7) AS word, prop_value AS target
    FROM stored_pairs WHERE starts_with(prop_key, 'alias.')),
ending AS (
    SELECT word, target AS final_word, 1::BIGINT AS hops
    FROM aliases WHERE target NOT IN (SELECT word FROM aliases)
    UNION ALL
    SELECT aliases.word, final_word, hops + 1 FROM aliases JOIN ending ON target = ending.word)
SELECT word, final_word, hops, hops IS NULL AS endless FROM aliases LEFT JOIN ending USING (word)"""

WRITE_PROPERTY_FILES = f"""
SELECT prop_key,
    CASE WHEN '' IN (prop_key, prop_value) THEN 'empty'
        WHEN regexp_matches(prop_key || prop_value, '[\\r\\n]') THEN 'line_break'
        WHEN contains(prop_key || prop_value, '=') THEN 'separator'
        WHEN prop_key <> {trim_sql("prop_key")} OR prop_value <> {trim_sql("prop_value")}
            OR starts_with(prop_key, chr(65279)) THEN 'padded'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN prop_value END AS loaded_value
FROM stored_pairs"""
