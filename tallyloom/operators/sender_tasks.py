"""Partitioning that bounds task size when counting words per sender.

Within an input split, nearly every token is a distinct (sender, word) pair, so map-side
aggregation reduces little and its state grows to many times the split size. Repartitioning events
by sender first lets each task fully aggregate a few senders.
"""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyloom.scratch import materialize

PART_COLUMN = "part"

# Target text size per task, which bounds the aggregation state for per-sender word counts.
TEXT_BYTES_PER_TASK = 6 * 2**20
# A sender is treated as skewed and salted if this many senders of its size would exceed one task.
_PARTS_PER_TASK = 8


class SenderPartitioner:
    """Partitions ``texts`` by ``sender``, scaling the number of partitions to the text size."""

    def __init__(
        self, texts: DataFrame, text_bytes_per_task: int = TEXT_BYTES_PER_TASK
    ):
        sizes = texts.groupBy("sender").agg(
            F.sum(F.octet_length("text")).alias("n_bytes")
        )
        n_salts = F.ceil(F.col("n_bytes") * _PARTS_PER_TASK / text_bytes_per_task)
        observation = Observation()
        metrics = F.sum("n_bytes").alias("n_bytes"), F.count_if(n_salts > 1).alias(
            "n_busy"
        )
        salt_counts = (
            sizes.observe(observation, *metrics)
            .select("sender", n_salts)
            .toDF("_busy", "_n_parts")
        )
        # There are only a few skewed senders per task. The null sender may be one of them.
        self._busy = materialize(salt_counts.where("_n_parts > 1"), "busy-senders")
        required_tasks = math.ceil(
            (observation.get.get("n_bytes") or 0) / text_bytes_per_task
        )
        self._fits_one_task = required_tasks <= 1
        self._n_tasks = max(
            required_tasks, texts.sparkSession.sparkContext.defaultParallelism
        )
        self._has_parts = not self._fits_one_task and observation.get["n_busy"] > 0

    @property
    def keys(self) -> list[str]:
        """Partition keys: ``sender``, plus the salt ``part`` if any sender is skewed.

        ``part`` is null for senders that are not skewed.
        """
        return ["sender", PART_COLUMN] if self._has_parts else ["sender"]

    def deal(self, events: DataFrame, to_merge: bool = True) -> DataFrame:
        """Repartition ``events`` so that grouping by :attr:`keys` needs no further shuffle.

        :meth:`merge_parts` processes skewed senders in a separate scan with its own tasks. If
        ``to_merge`` is false, all senders are processed together, so the task count is doubled.
        """
        if self._fits_one_task:
            return events
        if not self._has_parts:
            return events.repartition(self._n_tasks, *self.keys)
        is_skewed = F.col("sender").eqNullSafe(F.col("_busy"))
        joined = events.join(F.broadcast(self._busy), is_skewed, "left")
        # Salting by event id alone would send all duplicates of a heavily retried write to one task.
        salt = F.pmod(F.hash("event_id", F.spark_partition_id()), "_n_parts").alias(
            PART_COLUMN
        )
        n_tasks = self._n_tasks if to_merge else 2 * self._n_tasks
        return joined.select(*events.columns, salt).repartition(n_tasks, *self.keys)

    def merge_parts(self, counts: DataFrame) -> DataFrame:
        """Sum ``counts`` keyed by :attr:`keys` and ``word`` into one row per sender and word."""
        if not self._has_parts:
            return counts
        unsalted = counts.where(F.col(PART_COLUMN).isNull()).drop(PART_COLUMN)
        group_by = ["sender", "word"]
        sums = (
            F.sum(name).alias(name) for name in unsalted.columns if name not in group_by
        )
        salted = counts.where(F.col(PART_COLUMN).isNotNull()).repartition(
            self._n_tasks, *group_by
        )
        return unsalted.unionByName(salted.groupBy(*group_by).agg(*sums))
