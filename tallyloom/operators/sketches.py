"""Approximate statistics from sketches whose size does not depend on the vocabulary.

Each task builds a sketch of its own partition, and only the sketches are shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import words
from tallyloom.operators.counting import tokenize_filtered_outer, tokenize
from tallyloom.operators.stop_list import StopList

# 2**14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8%.
DISTINCT_PRECISION = 14

# A frequent-items sketch tracking m words overestimates a count by at most 3.5 / m of the total.
_FREQUENT_ITEMS_ERROR = 3.5

# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def build_daily_vocabulary_sketches(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Build one HyperLogLog sketch of non-stop words per ``event_day``, in ``summary``."""
    sketch = F.hll_sketch_agg("word", DISTINCT_PRECISION).alias("summary")
    return (
        tokenize_filtered_outer(texts, stop_list, ["event_day"])
        .groupBy("event_day")
        .agg(sketch)
    )


def estimate_vocabulary_size(sketches: DataFrame) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative distinct word counts for each day."""
    # The unpartitioned window is safe because there is only one small row per day.
    date_window = Window.orderBy(F.unix_date("event_day"))

    def estimate_distinct_since(start_offset: int) -> Column:
        merged = F.hll_union_agg("summary").over(
            date_window.rangeBetween(start_offset, 0)
        )
        return F.hll_sketch_estimate(merged)

    return sketches.select(
        "event_day",
        F.hll_sketch_estimate("summary").alias("day_words"),
        estimate_distinct_since(-6).alias("week_words"),
        estimate_distinct_since(Window.unboundedPreceding).alias("total_words"),
    )


def estimate_frequent_words(
    texts: DataFrame, stop_list: StopList, min_share: float = 0.001
) -> DataFrame:
    """Find every non-stop word with at least ``min_share`` of occurrences, and none below half that.

    ``est_cnt`` never underestimates, and overestimates by less than half of ``min_share`` times
    ``total_cnt``. ``total_cnt`` is exact.
    """
    max_tracked = F.lit(math.ceil(2 * _FREQUENT_ITEMS_ERROR / min_share))
    max_results = F.lit(math.ceil(2 / min_share))
    partial_sketches = (
        stop_list.drop(tokenize(texts.select("text")))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), max_tracked
            ).alias("summary"),
            F.count("*").alias("cnt"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot merge zero sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("summary"), max_tracked).alias(
            "summary"
        ),
        F.sum("cnt").alias("total_cnt"),
    )
    top_words = F.call_function("approx_top_k_estimate", F.col("summary"), max_results)
    return merged.select(
        F.inline(top_words).alias("word", "est_cnt"), "total_cnt"
    ).where(F.col("est_cnt") / F.col("total_cnt") >= min_share)


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch stored as a table of at most ``depth * width`` rows: ``cell, cnt``.

    It never underestimates. It overestimates by more than a fraction e of all occurrences with
    probability at most ``(e * width) ** -depth``; by default 0.05% for e = 0.0001.
    """

    depth: int = 4
    width: int = 2**16

    def summarize(self, texts: DataFrame, stop_list: StopList) -> DataFrame:
        """Build the sketch for the non-stop words in ``texts``. Sketches merge by summing cells."""
        tokens = stop_list.drop(tokenize(texts.select("text")))
        return (
            tokens.select(self._cells()).groupBy("cell").agg(F.count("*").alias("cnt"))
        )

    def estimate(self, cells: DataFrame, query_words: DataFrame) -> DataFrame:
        """Return ``est_cnt`` per distinct ``word`` in ``query_words``, and the exact ``total_cnt``."""
        first_row = cells.where(F.col("cell") < self.width)
        total = first_row.agg(F.coalesce(F.sum("cnt"), F.lit(0))).scalar()
        return (
            query_words.select("word", self._cells())
            .join(cells, "cell", "left")
            .groupBy("word")
            .agg(F.min(F.coalesce("cnt", F.lit(0))).alias("est_cnt"))
            .withColumn("total_cnt", total)
        )

    def _cells(self) -> Column:
        """Hash ``word`` to one cell in each row of the sketch."""
        cells = (
            row * self.width + F.pmod(F.xxhash64(F.lit(row), "word"), F.lit(self.width))
            for row in range(self.depth)
        )
        return F.explode(F.array(*cells)).alias("cell")


def estimate_length_quantiles(
    texts: DataFrame, group_by: str, rank_error: float = 0.0005
) -> DataFrame:
    """Return each group's row count and its maximum, p50, p90 and p99 text length in words.

    Each percentile is an observed length, within ``rank_error`` of the exact rank.
    """
    lengths = texts.select(
        group_by,
        F.coalesce(F.array_size(words(F.col("text"))), F.lit(0))
        .cast("bigint")
        .alias("n"),
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    length_stats = lengths.groupBy(group_by).agg(
        F.count("*").alias("n_rows"),
        F.max("n").alias("max_words"),
        F.percentile_approx(
            "n", list(quantiles.values()), math.ceil(1 / rank_error)
        ).alias("at"),
    )
    percentiles = (
        F.col("at")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return length_stats.select(group_by, "n_rows", "max_words", *percentiles)
