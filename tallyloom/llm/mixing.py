"""Mix sources to target weights by upsampling some and downsampling others.

Sizes are word counts, with words split on ASCII whitespace. A source's sampling *rate* is its
target size divided by its actual size. Each of its documents is emitted ``floor(rate)`` times, plus
once more if a uniform draw seeded by its id is below the fractional part of the rate.

Null or empty texts have size 0 and are sampled like any other; long texts are not truncated. Null
is treated as a separate source. A source with no words or zero weight produces no rows. Each row is
a document, and rows with the same id (including null) get the same draw. An empty corpus produces
an empty mix. Other columns, regardless of name, do not affect sampling and are passed through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.support import corpus
from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.llm.support.tasks import Batches, Columns, map_batches
from tallyloom.llm.support.texts import iter_text_batches
from tallyloom.operators import joins
from tallyloom.operators.ordered import OrderedRows

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]
_RATE_BYTES = 96


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up source weights by name, falling back to ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights cannot be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        lookup = sources.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        joined = sources.join(lookup, F.col("source").eqNullSafe(F.col("name")), "left")
        return joined.drop("name").fillna(float(default), ["weight"])

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns the weights in ``cycle`` to sources round-robin.

    Sources are sorted by code point, nulls last.
    """
    if not cycle or min(cycle) < 0:
        raise ValueError("the cycle needs weights, and they cannot be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        ranked = (
            OrderedRows.of(flagged, [], ["unnamed", "source"])
            .scan({"rank": F.lit(1)})
            .rows()
        )
        cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in cycle]), cycle_index)
        return ranked.withColumn("weight", weight).drop("unnamed", "rank")

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with per-document ``sizes`` and per-source sampling ``rates``."""

    sizes: DataFrame
    rates: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: WeightFunction,
        share: float = 1.0,
        max_repeats: float = 3.0,
        seed: int = 0,
        n_seeds: int = 16,
    ) -> Mixture:
        """Allocate ``share`` times the size of ``docs`` across its ``source`` values by weight.

        Each target is capped at ``max_repeats`` times the source's size, and the excess is
        redistributed to the other sources. A few long documents can push a small source far from
        its target, so each source tries ``n_seeds`` seeds and uses the one with the smallest
        error. Ties go to the lowest seed.
        """
        if share < 0 or max_repeats <= 0 or n_seeds < 1:
            raise ValueError("share, max_repeats and n_seeds must be positive")
        source = F.col("source").cast("string").alias("source")
        texts = docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), source, corpus.text()
        )
        schema = "doc_id bigint, source string, size bigint"
        with ScratchTables(docs.sparkSession, "mixing") as scratch:
            sizes = scratch.result(map_batches(texts, _count_words, schema))
            totals = F.sum("size").alias("source_size"), F.count("*").alias("count")
            sources = scratch.store(weights(sizes.groupBy("source").agg(*totals)))
            rates = _compute_sampling_rates(sources, share, max_repeats)
            seeds = range(seed * n_seeds, (seed + 1) * n_seeds)
            seeded_rates = rates.join(
                _select_best_seeds(sizes, rates, seeds), "source_key"
            )
            return cls(sizes, scratch.result(seeded_rates))

    def decisions(self) -> DataFrame:
        """Return each document's size, source size and target, and sampled word and copy counts."""
        with_copies = self._with_copies(self.sizes)
        sampled_size = (F.col("size") * F.col("copies")).alias("taken")
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs``, emitting each row unchanged once per planned copy."""
        rows = docs.select(F.struct("*").alias("row"), "doc_id", "source")
        copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return self._with_copies(rows).select("row", copies).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        return _with_rates(df, self.rates).withColumn(
            "copies", _copy_count(F.col("seed"))
        )


def _count_words(batches: Batches) -> Iterator[Columns]:
    for rows, texts in iter_text_batches(batches):
        yield {
            "doc_id": rows["doc_id"],
            "source": rows["source"],
            "size": texts.words().counts,
        }


def _compute_sampling_rates(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's target size and sampling rate by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            break
        words_per_weight = next_estimate
    target = F.least(cap, weight * words_per_weight)
    rate = F.when(
        size > 0, F.least(target / size, F.lit(float(max_repeats)))
    ).otherwise(0.0)
    return sources.withColumns(
        {"target": target, "rate": rate, "source_key": _source_key()}
    )


def _select_best_seeds(
    sizes: DataFrame, rates: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    def evaluate_seed(seed: int) -> Column:
        seed_col = F.lit(seed).cast("bigint")
        abs_error = F.abs(
            F.sum(F.col("size") * _copy_count(seed_col)) - F.max("target")
        )
        return F.struct(abs_error.alias("miss"), seed_col.alias("seed"))

    best_seed = F.array_min(F.array(*map(evaluate_seed, seeds)))["seed"]
    return _with_rates(sizes, rates).groupBy("source_key").agg(best_seed.alias("seed"))


def _copy_count(seed: Column) -> Column:
    base_copies = F.floor("rate")
    draw = corpus.deterministic_uniform(F.col("doc_id").cast("bigint"), seed)
    return base_copies + (draw < F.col("rate") - base_copies).cast("bigint")


def _source_key() -> Column:
    """Return a fixed-size, non-null join key for ``source``."""
    return F.coalesce(F.md5(F.col("source").cast("string")), F.lit(""))


def _with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    keyed = df.withColumn("source_key", _source_key())
    lookup = rates.drop("source", "weight", "count")
    if rates.count() * _RATE_BYTES <= joins.MAX_BROADCAST_BYTES:
        return keyed.join(F.broadcast(lookup), "source_key", "left")
    return joins.salted_join(keyed, lookup, ["source_key"], rates, F.col("doc_id"))
