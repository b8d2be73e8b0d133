"""Binary encoding for a key/value store: UTF-8 strings and four-byte big-endian counts.

A store dump has the columns ``store_name, row_key, row_value``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.binary import int32_from_bytes, int32_to_bytes
from tallyloom.functions.text import is_utf8

# The store_name values that identify the count table and the key/value table in a dump.
COUNT_STORE = "mr_output"
PAIR_STORE = "spark_output"


def encode_counts(counts: DataFrame) -> DataFrame:
    """Add binary ``row_key`` and ``row_value``. The value is null if the count overflows int32."""
    return counts.withColumns(
        {
            "row_key": F.col("word").cast("binary"),
            "row_value": int32_to_bytes(F.col("cnt")),
        }
    )


def encode_pairs(pairs: DataFrame) -> DataFrame:
    """Add binary ``row_key`` and ``row_value``."""
    return pairs.withColumns(
        {
            "row_key": F.col("prop_key").cast("binary"),
            "row_value": F.col("prop_value").cast("binary"),
        }
    )


def decode_dump(dump: DataFrame) -> DataFrame:
    """Add ``status`` and, for ``ok`` rows, ``key_text`` with either ``cnt`` or ``prop_value``.

    The other statuses are ``unknown_store``, ``bad_key``, ``bad_value`` and ``wrapped``. A wrapped
    count has overflowed to a negative number, and its true value cannot be recovered.
    """
    key, value = F.col("row_key"), F.col("row_value")
    is_count = F.col("store_name") == COUNT_STORE
    is_pair = F.col("store_name") == PAIR_STORE
    count = int32_from_bytes(value)
    status = (
        F.when(~(is_count | is_pair), "unknown_store")
        .when(~is_utf8(key), "bad_key")
        .when((is_count & count.isNull()) | (is_pair & ~is_utf8(value)), "bad_value")
        .when(is_count & (count < 0), "wrapped")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    decoded_columns = {
        "key_text": F.when(is_ok, key.cast("string")),
        "cnt": F.when(is_ok & is_count, count),
        "prop_value": F.when(is_ok & is_pair, value.cast("string")),
    }
    return dump.withColumn("status", status).withColumns(decoded_columns)


def select_valid_counts(decoded: DataFrame) -> DataFrame:
    """Return the ``word, cnt`` table from the ``ok`` rows of a decoded dump."""
    return _filter_valid_rows(decoded, COUNT_STORE).select(
        F.col("key_text").alias("word"), "cnt"
    )


def select_valid_pairs(decoded: DataFrame) -> DataFrame:
    """Return the ``prop_key, prop_value`` table from the ``ok`` rows of a decoded dump."""
    pairs = _filter_valid_rows(decoded, PAIR_STORE)
    return pairs.select(F.col("key_text").alias("prop_key"), "prop_value")


def _filter_valid_rows(decoded: DataFrame, store_name: str) -> DataFrame:
    return decoded.where(
        (F.col("store_name") == store_name) & (F.col("status") == "ok")
    )
