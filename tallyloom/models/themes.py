"""Unsupervised theme discovery with a mixture of unigrams, fitted by EM.

Events are short and mostly single-topic, which suits this model (Nigam et al., 2000) better than
LDA. Every token is used. The model stores each word's *credits*: its expected number of
occurrences in each theme. Each iteration scans all events.
"""

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import words
from tallyloom.operators.counting import word_count
from tallyloom.operators.events import deduplicate_events
from tallyloom.operators.joins import build_hot_key_filter
from tallyloom.operators.partitioning import pin_partitions
from tallyloom.operators.ranking import top_per_group
from tallyloom.operators.stop_list import StopList
from tallyloom.scratch import materialize

logger = logging.getLogger(__name__)

# Maximum number of credits (8 bytes each) to broadcast. Credits of rarer words are shuffled.
MAX_BROADCAST_CREDITS = 2**23

# Approximate maximum number of tokens in a task's block of events when credits are shuffled.
OCCURRENCES_PER_BLOCK = 2**24

# A word is used to co-locate events only if it occurs at most this many times per block.
_MAX_GATHERED_PER_BLOCK = 16

_EVENTS_PER_SLICE = 2**17
_ITERATIONS_PER_CHECKPOINT = 5


class ThemeResult(NamedTuple):
    """The output of a fitted theme model.

    ``leading_words``  ``theme_id, word, word_rank, weight``: the word's probability in the theme
    ``event_mixes``    ``event_id, theme_id, weight``: each event's weights sum to 1
    """

    leading_words: DataFrame
    event_mixes: DataFrame


@dataclass(frozen=True)
class ThemeFinder:
    """Estimator and hyperparameters for the theme model.

    ``smoothing`` is added to every credit so that a rare word cannot force its event into a theme.
    Fitting stops before ``iterations`` once the change per iteration is no longer growing and the
    fraction of tokens reassigned to other themes is at most ``tolerance``.
    """

    n_themes: int = 8
    iterations: int = 40
    tolerance: float = 0.01
    smoothing: float = 3.0
    seed: int = 0
    max_broadcast_credits: int = MAX_BROADCAST_CREDITS

    def find(
        self, texts: DataFrame, stop_list: StopList, n_top_words: int = 10
    ) -> ThemeResult:
        """Fit themes to decoded events. An event with no non-stop words gets uniform weights."""
        events = deduplicate_events(texts.select("event_id", "text"))
        tokenized = stop_list.keep_words(events, words(F.col("text")))
        hashes = F.transform("kept", lambda word: F.xxhash64(word)).alias("hashes")
        counts = word_count(events, stop_list).withColumnRenamed("cnt", "count")
        initial_credits = materialize(counts, "word-counts").withColumn(
            "credits", self.random_credits()
        )
        hashed_events = tokenized.select("event_id", hashes)
        if initial_credits.count() * self.n_themes <= self.max_broadcast_credits:
            model = _BroadcastModel(
                self, materialize(hashed_events, "word-hashes"), initial_credits
            )
            return self._fit(model, n_top_words)
        with closing(_HybridModel(self, hashed_events, initial_credits)) as model:
            return self._fit(model, n_top_words)

    def per_theme(self, value: Callable[[int], Column]) -> Column:
        """Build an array column with ``value(theme)`` for each theme."""
        return F.array(*map(value, range(self.n_themes)))

    def _fit(
        self, model: "_BroadcastModel | _SplitModel", n_top_words: int
    ) -> ThemeResult:
        previous_delta = 0.0
        for iteration in range(1, self.iterations + 1):
            delta = model.improve()
            logger.info(
                "Iteration %d moved %.1f%% of the words between themes",
                iteration,
                100 * delta,
            )
            # Themes start similar and diverge slowly. Iteration 1 only replaces the random credits.
            if iteration > 2 and delta <= min(previous_delta, self.tolerance):
                break
            previous_delta = delta

        weights = F.posexplode("mix").alias("theme_id", "weight")
        event_mixes = model.mixes().select("event_id", weights)
        theme_id = F.col("theme_id").cast("bigint")
        top_words = self._leading_words(
            model.table(), model.sizes().tolist(), n_top_words
        )
        return ThemeResult(
            top_words.withColumn("theme_id", theme_id),
            event_mixes.withColumn("theme_id", theme_id),
        )

    def random_credits(self) -> Column:
        """Return seeded pseudorandom initial credits for each ``word``."""

        def sample_credit(theme: int) -> Column:
            return 20 + 8 * (
                F.xxhash64("word", F.lit(self.seed), F.lit(theme)) / 2.0**63
            )

        return self.per_theme(sample_credit)

    def _leading_words(self, table: DataFrame, sizes: list[float], k: int) -> DataFrame:
        """Return each theme's top ``k`` words by contribution to its KL divergence from the corpus.

        Ranking by probability alone would put the same common words at the top of every theme.
        """
        exploded = table.select(
            "*", F.posexplode("credits").alias("theme_id", "credit")
        )
        weight = F.try_divide("credit", F.lit(sizes)[F.col("theme_id")])
        divergence = weight * F.log(weight * sum(sizes) / F.col("count"))
        scored = exploded.select(
            "theme_id", "word", weight.alias("weight"), divergence.alias("by")
        )
        top_words = top_per_group(
            scored, ["theme_id"], [F.desc("by"), F.asc("word")], k
        )
        return top_words.select("theme_id", "word", "word_rank", "weight")


def _compute_scale_factors(sizes: np.ndarray) -> np.ndarray:
    """Return factors that equalize theme sizes, preventing collapse into the largest theme."""
    return sizes.mean() / np.maximum(sizes, 1e-100)


def _collect_weight_matrix(
    start: DataFrame, n_themes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted word hashes and their credit matrix, with one row per theme."""
    collected = start.select("hash", "credits").toArrow().sort_by("hash")
    flat_credits = collected["credits"].combine_chunks().flatten().to_numpy()
    return collected["hash"].to_numpy(), flat_credits.reshape(-1, n_themes).T


def _merge_partial_sums(
    partial_sums: DataFrame, names: list[str], n_columns: int
) -> np.ndarray:
    """Sum the per-task credits by ``column`` into a matrix with one row per theme."""
    summed = partial_sums.groupBy("column").sum(*names)
    columns, *totals = (column.to_numpy() for column in summed.toArrow().columns)
    credits = np.zeros((len(names), n_columns))
    credits[:, columns] = totals
    return credits


class _BroadcastModel:
    """EM model that broadcasts the full credit matrix, so iterations never shuffle events."""

    def __init__(
        self, settings: ThemeFinder, hashed_events: DataFrame, start: DataFrame
    ):
        self._settings = settings
        self._bags = hashed_events
        self._words = start.withColumn("hash", F.xxhash64("word"))
        self._hashes, self._credits = _collect_weight_matrix(
            self._words, settings.n_themes
        )
        self._names = [f"theme_{theme}" for theme in range(settings.n_themes)]

    def improve(self) -> float:
        """Run one EM iteration and return the fraction of tokens reassigned between themes."""
        e_step = self._weigher()
        theme_cols = self._names
        shape = self._credits.shape

        def accumulate_credits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                columns, lengths, posteriors = e_step(batch)
                for total, posterior in zip(sums, posteriors):
                    total += np.bincount(
                        columns, np.repeat(posterior, lengths), len(total)
                    )
            (seen,) = sums.any(axis=0).nonzero()
            yield pa.record_batch([seen, *sums[:, seen]], names=["column", *theme_cols])

        schema = ", ".join(
            ["column bigint", *(f"{name} double" for name in theme_cols)]
        )
        partial_sums = self._bags.select("hashes").mapInArrow(
            accumulate_credits, schema
        )
        previous, self._credits = self._credits, _merge_partial_sums(
            partial_sums, theme_cols, len(self._hashes)
        )
        return np.abs(self._credits - previous).sum() / max(2 * self._credits.sum(), 1)

    def mixes(self) -> DataFrame:
        """Return each event's posterior theme distribution as ``event_id, mix``."""
        e_step = self._weigher()

        def compute_posteriors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *_, posteriors = e_step(batch)
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(posteriors)
                list_array = pa.ListArray.from_arrays(offsets, posteriors.T.ravel())
                yield pa.record_batch(
                    {"event_id": batch["event_id"], "mix": list_array}
                )

        return self._bags.mapInArrow(
            compute_posteriors, "event_id bigint, mix array<double>"
        )

    def table(self) -> DataFrame:
        """Return the model as ``word, count, credits``."""
        credit_table = pa.table([self._hashes, *self._credits], ["hash", *self._names])
        joined = self._words.join(
            self._bags.sparkSession.createDataFrame(credit_table), "hash"
        )
        return joined.select("word", "count", F.array(*self._names).alias("credits"))

    def sizes(self) -> np.ndarray:
        """Return the sum of each theme's credits."""
        return self._credits.sum(axis=1)

    def _weigher(self) -> Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]:
        """Build the E-step as a closure that executors can run without this package installed.

        For a batch, it returns each token's column in the credit matrix, each event's token count,
        and the events' posteriors, with one row per theme.
        """
        scaled_credits = self._credits * _compute_scale_factors(self.sizes())[:, None]
        sc = self._bags.sparkSession.sparkContext
        broadcast_model = sc.broadcast(
            (self._hashes, np.log(scaled_credits + self._settings.smoothing))
        )

        def e_step(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            hashes, log_weights = broadcast_model.value
            columns = np.searchsorted(hashes, batch["hashes"].flatten().to_numpy())
            lengths = batch["hashes"].value_lengths().to_numpy()
            event_indices = np.repeat(np.arange(len(batch)), lengths)
            logits = np.array(
                [
                    np.bincount(event_indices, row[columns], len(batch))
                    for row in log_weights
                ]
            )
            likelihoods = np.exp(logits - logits.max(axis=0))
            return columns, lengths, likelihoods / likelihoods.sum(axis=0)

        return e_step


class _HybridModel:
    """EM model for a vocabulary of any size. Events are partitioned once into large blocks.

    Credits of the most common words are broadcast as a matrix. Credits of rare words are stored as
    per-block partial sums and shuffled only to the blocks that contain the word. An iteration thus
    shuffles one row per distinct word per block, regardless of how often the word occurs there.
    Most of these rows are for infrequent words, so events that share one are co-located.
    """

    def __init__(
        self, settings: ThemeFinder, hashed_events: DataFrame, start: DataFrame
    ):
        self._settings = settings
        self._spark = hashed_events.sparkSession
        self._names = [f"theme_{theme}" for theme in range(settings.n_themes)]
        self._words = start.withColumn("hash", F.xxhash64("word"))
        credits_per_word = F.lit(settings.n_themes)
        is_common = build_hot_key_filter(
            start, "word", "count", credits_per_word, settings.max_broadcast_credits
        )
        common = self._words.where(is_common)
        self._hashes, self._credits = _collect_weight_matrix(common, settings.n_themes)
        sums = settings.per_theme(lambda theme: F.sum(F.col("credits")[theme]))
        n_occurrences, sizes = start.agg(F.sum("count"), sums).first()
        self._sizes = np.array(sizes)

        n_cores = self._spark.sparkContext.defaultParallelism
        self._n_blocks = max(n_cores, math.ceil(n_occurrences / OCCURRENCES_PER_BLOCK))
        self._events = self._in_blocks(self._dealt(hashed_events, common)).persist()
        self._cached_sums: list[DataFrame] = []
        self._done = 0

        block_hashes = self._events.select(
            "block", F.explode("hashes").alias("hash")
        ).distinct()
        rare = self._words.where(~is_common).select("hash", "word").hint("shuffle_hash")
        blocks_per_word = F.count("*").over(Window.partitionBy("hash"))
        partial_credits = {
            name: F.col("credits")[i] / blocks_per_word
            for i, name in enumerate(self._names)
        }
        self._rare = (
            block_hashes.join(rare, "hash")
            .withColumn("credits", settings.random_credits())
            .withColumns({"is_shared": blocks_per_word > 1, **partial_credits})
            .select("block", "hash", "is_shared", *self._names)
        )

    def improve(self) -> float:
        """Run one EM iteration and return the fraction of tokens reassigned between themes.

        The fraction excludes rare words while the common words alone exceed the tolerance.
        """
        e_step = self._weigher()
        theme_cols = self._names
        n_common = len(self._hashes)

        def accumulate_credits(events: pa.Table, rare: pa.Table) -> pa.Table:
            sums = np.zeros((len(theme_cols), n_common + len(rare)))
            for columns, lengths, posteriors in e_step(events, rare):
                for total, posterior in zip(sums, posteriors):
                    total += np.bincount(
                        columns, np.repeat(posterior, lengths), len(total)
                    )
            (seen,) = sums.any(axis=0).nonzero()
            keys = rare.drop_columns(theme_cols).take(
                pa.array(seen - n_common, mask=seen < n_common)
            )
            # Map all rare words to one extra column, which sums their contribution to theme sizes.
            values = [*keys.columns, *sums[:, seen], np.minimum(seen, n_common)]
            return pa.table(values, [*rare.column_names, "column"])

        schema = f"{self._rare.schema.toNullable().toDDL()}, column bigint"
        partial_sums = self._per_block(accumulate_credits, schema).persist()
        self._cached_sums.append(partial_sums)
        totals = _merge_partial_sums(partial_sums, theme_cols, n_common + 1)
        rare = partial_sums.where(F.col("column") == n_common).drop("column")
        self._done += 1
        is_checkpoint = self._done % _ITERATIONS_PER_CHECKPOINT == 0
        rare = (
            materialize(rare, "theme-credits")
            if is_checkpoint
            else pin_partitions(rare)
        )

        credits = totals[:, :-1]
        normalizer = max(2 * totals.sum(), 1)
        delta = np.abs(credits - self._credits).sum() / normalizer
        if delta <= self._settings.tolerance:
            delta += self._distance(rare, self._rare) / normalizer
        self._credits, self._rare, self._sizes = credits, rare, totals.sum(axis=1)
        if len(self._cached_sums) > 1:
            self._cached_sums.pop(0).unpersist()
        return delta

    def mixes(self) -> DataFrame:
        """Return each event's posterior theme distribution as ``event_id, mix``."""
        e_step = self._weigher()
        n_themes = len(self._names)

        def compute_posteriors(events: pa.Table, rare: pa.Table) -> pa.Table:
            weights = np.concatenate(
                [posteriors.T.ravel() for *_, posteriors in e_step(events, rare)]
            )
            offsets = np.arange(len(events) + 1, dtype=np.int32) * n_themes
            list_array = pa.ListArray.from_arrays(offsets, weights)
            return pa.table({"event_id": events["event_id"], "mix": list_array})

        # Pin the partitions to avoid reshuffling the events after they are unpersisted.
        return pin_partitions(
            self._per_block(compute_posteriors, "event_id bigint, mix array<double>")
        )

    def table(self) -> DataFrame:
        """Return the model as ``word, count, credits``."""
        common = pa.table([self._hashes, *self._credits], ["hash", *self._names])
        partial_credits = self._rare.select(*common.column_names).union(
            self._spark.createDataFrame(common)
        )
        summed = partial_credits.groupBy("hash").agg(
            F.array(*map(F.sum, self._names)).alias("credits")
        )
        return self._words.drop("credits").join(summed, "hash").drop("hash")

    def sizes(self) -> np.ndarray:
        """Return the sum of each theme's credits."""
        return self._sizes

    def close(self) -> None:
        """Unpersist the cached DataFrames. Results remain readable."""
        for cached in (*self._cached_sums, self._events):
            cached.unpersist()

    def _dealt(self, hashed_events: DataFrame, common: DataFrame) -> DataFrame:
        """Compute each event's ``block``, token ``columns`` (-1 if rare) and rare-word ``hashes``.

        The partition key is the event's least frequent broadcast word that occurs more than once.
        If there is none, or even that word is frequent, the event id is used instead to avoid skew.
        """
        common_counts = common.select("hash", "count").toArrow().sort_by("hash")
        vocabulary = self._spark.sparkContext.broadcast(
            [column.to_numpy() for column in common_counts]
        )
        hot_key_threshold = _MAX_GATHERED_PER_BLOCK * self._n_blocks + 1

        def index_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            common_hashes, counts = vocabulary.value
            index = pd.Index(common_hashes)
            base = len(common_hashes) + 1
            # Sort keys order words by count, then column. All rare words map to the final sentinel.
            sentinel = hot_key_threshold * base
            sort_keys = np.r_[
                np.where(counts > 1, counts * base + np.arange(base - 1), sentinel),
                sentinel,
            ]
            for batch in batches:
                hashes = batch["hashes"].flatten().to_numpy()
                lengths = batch["hashes"].value_lengths().to_numpy()
                columns = index.get_indexer(hashes).astype(np.int32)
                min_keys = np.full(len(batch), sentinel)
                np.minimum.at(
                    min_keys,
                    np.repeat(np.arange(len(batch)), lengths),
                    sort_keys[columns],
                )
                offsets = np.r_[0, lengths.cumsum()]
                is_rare = columns < 0
                rare_offsets = np.r_[0, is_rare.cumsum()][offsets]
                yield pa.record_batch(
                    {
                        "event_id": batch["event_id"],
                        "leader": pa.array(min_keys % base, mask=min_keys == sentinel),
                        "columns": pa.ListArray.from_arrays(offsets, columns),
                        "hashes": pa.ListArray.from_arrays(
                            rare_offsets, hashes[is_rare]
                        ),
                    }
                )

        schema = (
            "event_id bigint, leader bigint, columns array<int>, hashes array<bigint>"
        )
        block = F.pmod(F.hash(F.coalesce("leader", "event_id")), F.lit(self._n_blocks))
        return (
            hashed_events.mapInArrow(index_events, schema)
            .withColumn("block", block)
            .drop("leader")
        )

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._n_blocks, "block").sortWithinPartitions(
            "block"
        )

    def _per_block(
        self, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's events, cogrouped with its rare words' total credits."""
        totals = {
            name: F.sum(name).over(Window.partitionBy("hash")) for name in self._names
        }
        shared = self._rare.where("is_shared").withColumns(totals)
        rare = self._in_blocks(self._rare.where("NOT is_shared").unionByName(shared))
        blocks = self._events.groupBy("block").cogroup(
            rare.toDF(*rare.columns).groupBy("block")
        )
        return blocks.applyInArrow(func, schema)

    def _distance(self, after: DataFrame, before: DataFrame) -> float:
        """Return the L1 distance between the rare words' credits in ``before`` and ``after``."""
        negated = before.withColumns({name: -F.col(name) for name in self._names})
        change = sum(F.abs(F.sum(name)) for name in self._names).alias("change")
        changes = after.unionByName(negated).groupBy("hash").agg(change)
        return changes.agg(F.sum("change")).first()[0] or 0.0

    def _weigher(
        self,
    ) -> Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, ...]]]:
        """Build an E-step that processes a block in slices. Rare-word columns follow common ones."""
        scales = _compute_scale_factors(self._sizes)[:, None]
        smoothing = self._settings.smoothing
        theme_cols = self._names
        slice_size = _EVENTS_PER_SLICE
        sc = self._spark.sparkContext
        broadcast_model = sc.broadcast(np.log(self._credits * scales + smoothing))

        def e_step(
            events: pa.Table, rare: pa.Table
        ) -> Iterator[tuple[np.ndarray, ...]]:
            credits = np.array([rare[name].to_numpy() for name in theme_cols])
            log_weights = np.hstack(
                [broadcast_model.value, np.log(credits * scales + smoothing)]
            )
            rare_indices = pc.index_in(
                pc.list_flatten(events["hashes"]), rare["hash"].combine_chunks()
            )
            remaining = pc.list_flatten(events["columns"]).to_numpy().astype(np.intp)
            remaining[remaining < 0] = (
                broadcast_model.value.shape[1] + rare_indices.to_numpy()
            )
            for offset in range(0, len(events), slice_size):
                lengths = pc.list_value_length(
                    events["columns"].slice(offset, slice_size)
                ).to_numpy()
                columns, remaining = np.split(remaining, [lengths.sum()])
                event_indices = np.repeat(np.arange(len(lengths)), lengths)
                logits = np.array(
                    [
                        np.bincount(event_indices, row[columns], len(lengths))
                        for row in log_weights
                    ]
                )
                likelihoods = np.exp(logits - logits.max(axis=0))
                yield columns, lengths, likelihoods / likelihoods.sum(axis=0)

        return e_step
