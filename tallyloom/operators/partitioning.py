"""Repartitioning for parallelism, and row numbering without shuffling the rows."""

import json
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many splits per core, assume enough parallelism and skip the check for empty splits.
_MAX_PROBED_SPLITS_PER_CORE = 8


def repartition_if_needed(
    df: DataFrame, non_empty_splits: int | None = None
) -> DataFrame:
    """Repartition a file scan if its splits would leave at least half of the cores idle.

    Tokenizing text costs far more than shuffling it. An input with enough splits is not shuffled.
    Pass ``non_empty_splits``, the number of splits with rows, to skip the scan that counts them.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if n_cores / 2 < n_splits <= n_cores * _MAX_PROBED_SPLITS_PER_CORE:
        n_splits = (
            _count_non_empty_splits(df)
            if non_empty_splits is None
            else non_empty_splits
        )
    return df.repartition(n_cores) if n_splits <= n_cores / 2 else df


def _count_non_empty_splits(df: DataFrame) -> int:
    """Count the non-empty splits without reading any text.

    A Parquet row group belongs to a single split, regardless of its size.
    """
    # monotonically_increasing_id() starts at n * 2**33 in partition n.
    is_first_row = (
        F.monotonically_increasing_id() == F.spark_partition_id().cast("bigint") * 2**33
    )
    return len(df.select(is_first_row.alias("opens")).where("opens").collect())


def pin_partitions(df: DataFrame) -> DataFrame:
    """Return ``df`` with partitions that stay the same in every job that reads it.

    Otherwise Spark replans the file splits each time, based on the cores then available.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def with_row_numbers(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Number rows consecutively from ``start`` without shuffling them. Evaluates ``df`` twice."""
    df = pin_partitions(df)
    if df.rdd.getNumPartitions() <= 1:
        return df.withColumn(name, F.monotonically_increasing_id() + start)
    sizes = dict(df.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.spark_partition_id()
    ]
    return df.withColumn(name, offset + F.monotonically_increasing_id() % 2**33)
