"""Grouping senders that use similar words: k-means on unit vectors of word counts.

MLlib's k-means can leave a group empty, and fails if there are fewer distinct vectors than groups.
The passes here are the same Lloyd steps, with both cases handled. Tasks assign their own senders
and sum their vectors; only the sums per group, whose size is fixed, are fetched.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyloom.operators.ranking import RANK, by_count, top
from tallyloom.scratch import materialize

logger = logging.getLogger(__name__)

# A grouping is settled once no more than this share of senders is nearer to another group's mean.
_MAX_MISPLACED = 0.01


def sender_vectors(sender_counts: DataFrame, n_dimensions: int) -> DataFrame:
    """Each sender's counts of the ``n_dimensions`` most frequent words, scaled to length 1.

    Returns ``sender``, ``n_words`` and the sparse vector in the arrays ``indices`` and ``values``.
    ``ratios`` are the counts divided by their greatest common divisor, which makes them equal
    exactly if the vectors are.
    """
    # The join below implies the check on the word. Stating it lets both uses share one shuffle.
    counts = sender_counts.where(
        F.col("sender").isNotNull() & F.col("word").isNotNull()
    )
    overall = counts.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    dimensions = top(overall, by_count(), n_dimensions).select(
        "word", (F.col(RANK) - 1).cast("int").alias("index")
    )
    # Both the broadcast and a sender's list hold at most n_dimensions entries.
    profiles = (
        counts.join(F.broadcast(dimensions), "word")
        .groupBy("sender")
        .agg(
            F.sum("cnt").alias("n_words"),
            F.sort_array(F.collect_list(F.struct("index", "cnt"))).alias("entries"),
        )
        .selectExpr(
            "sender", "n_words", "entries.index AS indices", "entries.cnt AS ratios"
        )
    )

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, offsets = (
                batch["ratios"].values.to_numpy(),
                batch["ratios"].offsets.to_numpy(),
            )
            starts, lengths = offsets[:-1], np.diff(offsets)
            ratios = counts // np.gcd.reduceat(counts, starts).repeat(lengths)
            values = ratios / np.sqrt(np.add.reduceat(ratios**2.0, starts)).repeat(
                lengths
            )
            lists = (
                pa.ListArray.from_arrays(offsets, numbers)
                for numbers in (ratios, values)
            )
            yield pa.record_batch(
                [*batch.columns[:3], *lists], [*batch.column_names, "values"]
            )

    schema = f"{profiles.schema.toNullable().toDDL()}, values array<double>"
    return profiles.mapInArrow(scale, schema)


def group_senders(
    sender_counts: DataFrame, n_groups: int = 8, n_dimensions: int = 1000, seed: int = 0
) -> DataFrame:
    """``sender, n_words, cluster_id, distance``, where ``distance`` is to the group's mean.

    There are exactly ``n_groups`` non-empty groups, or one per distinct vector if that is fewer.
    Whenever a group is missing, the sender farthest from its mean starts one.
    """
    vectors = materialize(sender_vectors(sender_counts, n_dimensions), "sender-vectors")
    n_distinct = (
        vectors.select("indices", "ratios").distinct().limit(n_groups + 1).count()
    )
    n_groups = min(n_groups, n_distinct)
    grouping = _Grouping.around(
        vectors, _first_centres(vectors, n_groups, n_dimensions, seed)
    )
    while n_distinct > n_groups:
        if len(grouping.means) < n_groups:
            outlier = (
                grouping.measure(vectors).orderBy(F.desc("distance"), "sender").take(1)
            )
            centres = np.vstack([grouping.means, _dense(outlier, n_dimensions)])
            grouping = _Grouping.around(vectors, centres)
            continue
        improved, misplaced = grouping.step(vectors)
        logger.info(
            "%.1f%% of the senders are nearer to another group", 100 * misplaced
        )
        if misplaced <= _MAX_MISPLACED:
            break
        grouping = improved
    return grouping.measure(vectors).select(
        "sender", "n_words", "cluster_id", "distance"
    )


@dataclass(frozen=True)
class _Grouping:
    """Each sender belongs to the nearest of ``centres``; ``means`` are those groups' means."""

    centres: np.ndarray
    means: np.ndarray

    @classmethod
    def around(cls, vectors: DataFrame, centres: np.ndarray) -> _Grouping:
        """The groups around ``centres``, leaving out the empty ones."""
        return cls(centres, centres).step(vectors)[0]

    def step(self, vectors: DataFrame) -> tuple[_Grouping, float]:
        """The groups around the present means, and the share of senders that changes group."""
        assign, shape = self._assigner(), self.means.shape

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # After a group's coordinates come its numbers of members and of newcomers.
            sums = np.zeros((shape[0], shape[1] + 2))
            for batch in batches:
                dense, old, new = assign(batch)
                sums += (
                    np.eye(shape[0])[new].T
                    @ np.c_[dense, np.ones(len(new)), old != new]
                )
            (cells,) = sums.ravel().nonzero()
            yield pa.record_batch({"cell": cells, "total": sums.ravel()[cells]})

        partial = vectors.select("indices", "values").mapInArrow(
            add_up, "cell long, total double"
        )
        cells, totals = partial.groupBy("cell").sum("total").toArrow().columns
        sums = np.zeros((shape[0], shape[1] + 2))
        sums.flat[cells.to_numpy()] = totals.to_numpy()
        coordinates = sums[:, :-2]
        members = sums[:, -2]
        newcomers = sums[:, -1]
        used = members > 0
        regrouped = _Grouping(self.means[used], coordinates[used] / members[used, None])
        return regrouped, newcomers.sum() / max(members.sum(), 1)

    def measure(self, vectors: DataFrame) -> DataFrame:
        """Add each sender's ``cluster_id`` and ``distance`` to the mean of that group."""
        assign, means = self._assigner(), self.means

        def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                dense, group, _ = assign(batch)
                distance = np.linalg.norm(dense - means[group], axis=1)
                yield batch.append_column("cluster_id", group).append_column(
                    "distance", distance
                )

        added = {
            "cluster_id": F.lit(None).cast("bigint"),
            "distance": F.lit(None).cast("double"),
        }
        return vectors.mapInArrow(add_columns, vectors.withColumns(added).schema)

    def _assigner(self) -> Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]:
        """A closure for the tasks: a batch's dense vectors, nearest centres and nearest means."""
        targets = self.centres, self.means

        def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            indices = batch["indices"]
            dense = np.zeros((len(batch), targets[0].shape[1]))
            rows = np.repeat(np.arange(len(batch)), indices.value_lengths().to_numpy())
            dense[rows, indices.flatten().to_numpy()] = (
                batch["values"].flatten().to_numpy()
            )
            # Subtracting first keeps the digits that tell very close vectors apart.
            gaps = (
                [np.linalg.norm(dense - point, axis=1) for point in to]
                for to in targets
            )
            return dense, *(np.argmin(gap, axis=0) for gap in gaps)

        return assign


def _first_centres(
    vectors: DataFrame, n_groups: int, n_dimensions: int, seed: int
) -> np.ndarray:
    """Draw each centre from all senders, by their squared distance to those before (k-means++)."""
    centres = np.zeros((0, n_dimensions))
    for turn in range(n_groups):
        bits = F.shiftrightunsigned(F.xxhash64("sender", F.lit([seed, turn])), 12)
        uniform = (bits + 0.5) / 2**52
        # An exponential waiting time is the shortest with a chance in proportion to its rate.
        candidates, speed = vectors, -1 / F.log(uniform)
        if turn:
            candidates = _Grouping(centres, centres).measure(vectors)
            speed *= F.col("distance") ** 2
        drawn = candidates.orderBy(speed.desc(), "sender").take(1)
        centres = np.vstack([centres, _dense(drawn, n_dimensions)])
    return centres


def _dense(senders: Sequence[Row], n_dimensions: int) -> np.ndarray:
    dense = np.zeros((len(senders), n_dimensions))
    for vector, sender in zip(dense, senders):
        vector[sender["indices"]] = sender["values"]
    return dense
