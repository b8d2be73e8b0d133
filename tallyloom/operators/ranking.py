"""Top-k ranking. Each task computes a local top-k, so no group is shuffled whole to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_COLUMN = "word_rank"

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 1024


def order_by_count() -> list[Column]:
    """Return sort columns for descending count, with ties broken by word in UTF-8 byte order."""
    return [F.desc("cnt"), F.asc("word")]


def top(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order``, ranked from 1 in ``word_rank``."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).withColumn(RANK_COLUMN, rank.cast("bigint"))


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order``, ranked from 1 in ``word_rank``.

    When ``k`` is below the window group limit threshold, Spark keeps only ``k`` rows per group in
    each task before the shuffle. Otherwise, groups are salted and limited per salt first.
    """
    if k >= int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALTS))
        df = _rank_and_limit(df, [*group_by, salt], order, k).drop(RANK_COLUMN)
    return _rank_and_limit(df, group_by, order, k).withColumn(
        RANK_COLUMN, F.col(RANK_COLUMN).cast("bigint")
    )


def _rank_and_limit(
    df: DataFrame, group_by: Sequence[Column | str], order: Sequence[Column], k: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return df.withColumn(RANK_COLUMN, rank).where(F.col(RANK_COLUMN) <= k)
