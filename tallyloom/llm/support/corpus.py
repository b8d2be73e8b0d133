"""Document normalization, deduplication and filtering shared by corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators import joins


def text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for operators that process each row independently."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text())


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for operators that refer to documents by id.

    Rows with a null id are dropped. The remaining rows are deduplicated by id, keeping the greatest
    text.
    """
    return deduplicate_by_id(select_texts(docs).where(F.col("doc_id").isNotNull()))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep one row per id, with the greatest ``order_by`` value. All rows with a null id are kept.

    Only the id column is shuffled unless there are duplicates.
    """
    non_null_df = df.where(F.col(id_column).isNotNull())
    if not non_null_df.groupBy(id_column).count().where("count > 1").count():
        return df
    max_row = F.max_by(F.struct("*"), F.struct(order_by)).alias("row")
    deduplicated_df = non_null_df.groupBy(id_column).agg(max_row).select("row.*")
    return deduplicated_df.union(df.where(F.col(id_column).isNull()))


def filter_texts_by_ids(texts: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Filter ``texts`` to the ids in ``ids_df``, joining in any other numeric columns it has.

    Both must have a 64-bit ``doc_id``. ``ids_df`` may contain duplicates if that is its only
    column. If it is too large to broadcast, a bounded-size Bloom filter drops most non-matching
    texts before the shuffle.
    """
    how = "left_semi" if ids_df.columns == ["doc_id"] else "inner"
    if 8 * (1 + len(ids_df.columns)) * ids_df.count() <= joins.MAX_BROADCAST_BYTES:
        return texts.join(F.broadcast(ids_df), "doc_id", how)
    candidates = joins.mark_candidates(texts, ids_df, "doc_id").where("is_candidate")
    return candidates.drop("is_candidate").join(ids_df, "doc_id", how)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and drop those with ``kept`` false, preserving all columns."""
    dropped_ids = decisions.where(~F.col("kept")).select("doc_id")
    dropped_ids = joins.broadcast_if_small(dropped_ids, 16 * dropped_ids.count()).alias(
        "dropped"
    )
    join_condition = F.col("docs.doc_id") == F.col("dropped.doc_id")
    return (
        deduplicate_by_id(docs)
        .alias("docs")
        .join(dropped_ids, join_condition, "left_anti")
    )


def count_bytes(texts: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudo-random value in [0, 1) that depends only on ``seeds``."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / 2.0**53
