"""DuckDB reference SQL for the queries in :mod:`tallyloom.plans.migration`."""

from tallyloom.plans.common_sql import is_utf8

EXPORT_BINARY = """
SELECT 'mr_output' AS store_name, hex(encode(word)) AS key_hex,
    CASE WHEN cnt BETWEEN -2147483648 AND 2147483647
        THEN printf('%08X', CASE WHEN cnt < 0 THEN cnt + 4294967296 ELSE cnt END) END AS value_hex
FROM stored_counts
UNION ALL
SELECT 'spark_output', hex(encode(prop_key)), hex(encode(prop_value)) FROM stored_pairs"""

IMPORT_LEGACY_ROWS = f"""
WITH judged AS (
    SELECT *, CASE WHEN store_name NOT IN ('mr_output', 'spark_output') THEN 'unknown_store'
        WHEN NOT {is_utf8("row_key")} THEN 'bad_key'
        WHEN store_name = 'mr_output' AND octet_length(row_value) <> 4 THEN 'bad_value'
        WHEN store_name = 'spark_output' AND NOT {is_utf8("row_value")} THEN 'bad_value'
        WHEN store_name = 'mr_output' AND hex(row_value) >= '80000000' THEN 'wrapped'
        ELSE 'ok' END AS status
    FROM legacy_rows)
SELECT store_name, hex(row_key) AS key_hex, status,
    CASE WHEN status = 'ok' THEN decode(row_key) END AS key_text,
    CASE WHEN status = 'ok' AND store_name = 'mr_output'
        THEN ('0x' || hex(row_value))::BIGINT END AS cnt,
    CASE WHEN status = 'ok' AND store_name = 'spark_output' THEN decode(row_value) END AS prop_value
FROM judged"""

UPSERT_TABLE = f"""
WITH restored AS (SELECT key_text AS word, cnt FROM ({IMPORT_LEGACY_ROWS}) WHERE cnt IS NOT NULL)
SELECT word, cnt FROM restored
UNION ALL
SELECT word, cnt FROM stored_counts ANTI JOIN restored USING (word)"""
