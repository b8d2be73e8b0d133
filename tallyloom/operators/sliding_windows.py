"""The most frequent words in sliding event-time windows.

Words are counted once per pane, the interval between consecutive window starts, and each window
sums the counts of its panes. ``pane_counts`` holds ``pane, word, cnt``.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.times import period_number, period_start
from tallyloom.operators.ranking import RANK_COLUMN
from tallyloom.operators.vocabulary import top_words_by


@dataclass(frozen=True)
class SlidingWindows:
    """Windows that start every ``slide`` and span ``n_panes`` slide intervals.

    The default is a one-day window that slides every six hours.
    """

    slide: timedelta = timedelta(hours=6)
    n_panes: int = 4

    def pane_of(self, ts: Column) -> Column:
        """Return the index of the pane that contains ``ts``."""
        return period_number(ts, self.slide)

    def holds_any(self, window_start: Column, panes: Iterable[int]) -> Column:
        """Return whether the window starting at ``window_start`` contains any of ``panes``."""
        return _build_range_filter(self.pane_of(window_start), self._first_panes(panes))

    def top_words(
        self, pane_counts: DataFrame, panes: Iterable[int], k: int
    ) -> DataFrame:
        """Rank the top ``k`` words of each window that contains any of ``panes``.

        Returns ``window_start, word, word_rank, cnt``. ``panes`` must not be empty. Only the counts
        of panes in the affected windows are read.
        """
        first_panes = self._first_panes(panes)
        required_panes = {
            first + offset for first in first_panes for offset in range(self.n_panes)
        }
        pane = F.col("pane")
        window_counts = (
            self._contenders(
                pane_counts.where(_build_range_filter(pane, required_panes)), k
            )
            .withColumn(
                "first_pane", F.explode(F.sequence(pane - self.n_panes + 1, pane))
            )
            .where(_build_range_filter(F.col("first_pane"), first_panes))
            .groupBy(
                period_start(F.col("first_pane"), self.slide).alias("window_start"),
                "word",
            )
            .agg(F.sum("cnt").alias("cnt"))
        )
        return top_words_by(window_counts, "window_start", k)

    def _first_panes(self, panes: Iterable[int]) -> set[int]:
        return {pane - offset for pane in panes for offset in range(self.n_panes)}

    def _contenders(self, pane_counts: DataFrame, k: int) -> DataFrame:
        """Prune the words that cannot be in any window's top ``k``, which is nearly all of them.

        A window's k-th highest count is at least that of each of its panes. To reach it, a word
        must therefore have at least 1/n_panes of the k-th highest count in one of those panes.
        """
        kth_counts = top_words_by(pane_counts, "pane", k).where(F.col(RANK_COLUMN) == k)
        thresholds = kth_counts.select("pane", F.col("cnt").alias("bar"))
        meets_threshold = F.col("cnt") * self.n_panes >= F.coalesce("bar", F.lit(0))
        # Each word's window partition has at most one row per pane.
        return (
            pane_counts.join(thresholds, "pane", "left")
            .withColumn(
                "contends", F.bool_or(meets_threshold).over(Window.partitionBy("word"))
            )
            .where("contends")
            .select("pane", "word", "cnt")
        )


def _build_range_filter(column: Column, values: set[int]) -> Column:
    """Build a filter with one range predicate per run of consecutive values, for data skipping."""
    starts = sorted(n for n in values if n - 1 not in values)
    ends = sorted(n for n in values if n + 1 not in values)
    predicates = [column.between(start, end) for start, end in zip(starts, ends)]
    # Combine the predicates pairwise to keep the expression tree shallow.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]
