"""An n-gram model with interpolated, modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model stores every n-gram in the training text, hash-partitioned into shards. Nothing is pruned,
and no task holds more than one shard.

A word's probability is its lower-order probability times the context's backoff weight, plus the
n-gram's own discounted probability. In log space, each n-gram therefore contributes a fixed
*weight* wherever it occurs: the gain from its discounted probability plus the backoff penalty for
the next word. Unseen n-grams contribute nothing. A document is scored by joining its n-grams to the
shards and summing the weights.

Text is tokenized on ASCII whitespace, without normalization. A consecutively repeated word maps to
a distinct token for each repeat count; otherwise "the the the the" would be the most likely text.
Every text is terminated by an end token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.support import arrays, corpus, shards
from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.llm.support.shards import Shards
from tallyloom.llm.support.tasks import Batches, Columns, map_batches
from tallyloom.llm.support.texts import Texts, iter_text_batches

# Open vocabulary: the leftover unigram probability mass is spread uniformly over this many words.
POSSIBLE_WORDS = 2**32
# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
BYTES_PER_SHARD = 3 * 2**20
MAX_PASSES = 5

_BEGIN, _END = np.uint64(1), np.uint64(2)
# Weights are fixed-point integers in this unit, so sums do not depend on summation order.
_WEIGHT_UNIT = 2.0**-20
_RECORDS_PER_DEAL = 2**19
_SAMPLE_BYTES = 64 * 2**20
_MAX_HOT_GRAMS = 2**18
_HOT_SLOTS = 2**20
# Each shard replica scores up to this multiple of the shard's training text per pass.
_SCORED_PER_TRAINED = 8

_QUESTION = np.dtype([("key", "u8"), ("asker", "i8")])
_WEIGHT = np.dtype([("key", "u8"), ("weight", "i4")])
_ESTIMATE = np.dtype(
    [*_WEIGHT.descr, ("probability", "f8"), ("total", "f8"), ("back_off", "f8")]
)
# The value is an n-gram key to look up or, if n_tokens > 0, the document's partial weight sum.
_POSTING = np.dtype([("value", "u8"), ("doc_id", "i8"), ("n_tokens", "u4")])
_SUM = np.dtype([("doc_id", "i8"), ("weight", "i8"), ("n_tokens", "i8")])


@dataclass(frozen=True)
class KneserNey:
    """A trained model. ``floor`` is each token's base log-probability before weights are added."""

    order: int
    weights: Shards
    n_shards: int
    floor: float

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        order: int,
        scratch: ScratchTables,
        bytes_per_shard: int = BYTES_PER_SHARD,
    ) -> KneserNey:
        """Train on the ``text`` column, which must be non-null. Store the model in ``scratch``."""
        if order < 1:
            raise ValueError("order must be positive")
        n_bytes = corpus.count_bytes(texts)
        n_cores = texts.sparkSession.sparkContext.defaultParallelism
        trainer = _Trainer(
            order, max(n_cores, math.ceil(n_bytes / bytes_per_shard)), scratch
        )
        levels = trainer.counts(texts)
        weights, root_backoff = trainer.weights(levels, shards.count_passes(n_bytes, 2))
        return cls(
            order, weights, trainer.n_shards, math.log(root_backoff / POSSIBLE_WORDS)
        )

    def perplexities(
        self, texts: DataFrame, scratch: ScratchTables, max_passes: int = MAX_PASSES
    ) -> DataFrame:
        """Return ``n_tokens`` and ``perplexity`` for each document.

        ``doc_id`` and ``text`` must be non-null. Weights of the most frequent n-grams are broadcast
        to avoid shard skew. The remaining n-grams take up more space than their source text, so
        they are joined in up to ``max_passes`` passes.
        """
        n_bytes = corpus.count_bytes(texts)
        n_passes = shards.count_passes(n_bytes, max_passes)
        bytes_per_replica = self.n_shards * BYTES_PER_SHARD * _SCORED_PER_TRAINED
        n_copies = math.ceil(n_bytes / n_passes / bytes_per_replica) or 1
        first_replica_id = F.col("shard") * n_copies
        replica_id = F.explode(
            F.sequence(first_replica_id, first_replica_id + n_copies - 1)
        )
        replicas = Shards(self.weights.rows.withColumn("shard", replica_id), _WEIGHT)
        hot = texts.sparkSession.sparkContext.broadcast(
            self._hot_weights(texts, n_bytes)
        )
        emit_postings = partial(
            _score_hot_and_partition_rest, self.order, hot, self.n_shards, n_copies
        )
        n_total_shards = self.n_shards * n_copies
        scores = None
        for pass_index in range(n_passes):
            pass_texts = texts.where(
                F.pmod(F.hash("doc_id"), F.lit(n_passes)) == pass_index
            )
            postings = Shards.dealt(
                map_batches(pass_texts, emit_postings, shards.SCHEMA),
                _POSTING,
                n_total_shards,
            )
            sums = Shards.dealt(
                postings.join(replicas, partial(_look_up, n_total_shards)),
                _SUM,
                n_total_shards,
            )
            pass_scores = scratch.store(
                sums.reduce(
                    _sum_document_scores, "doc_id long, weight long, n_tokens long"
                )
            )
            scores = pass_scores if scores is None else scores.union(pass_scores)
        mean_log_prob = F.col("weight") * _WEIGHT_UNIT / F.col("n_tokens") + self.floor
        return scores.select(
            "doc_id", "n_tokens", F.exp(-mean_log_prob).alias("perplexity")
        )

    def _hot_weights(self, texts: DataFrame, n_bytes: int) -> np.ndarray:
        """Build a fixed-size hash table of weights for n-grams frequent in a sample of ``texts``."""
        sample = texts.where(
            corpus.deterministic_uniform("doc_id") * n_bytes < _SAMPLE_BYTES
        )
        counts = map_batches(
            sample, partial(_count_repeated_ngrams, self.order), "key long, count long"
        )
        keys = shards.top_keys_by_count(counts, 2, _MAX_HOT_GRAMS)
        hot_keys = texts.sparkSession.sparkContext.broadcast(np.sort(keys))
        matched = self.weights.map(
            partial(_select_weights, hot_keys), "key bigint, weight int"
        ).toArrow()
        # Empty slots hold a sentinel key that maps to another slot, so they never match.
        # On a collision, keep the more frequent key.
        table = shards.records(_WEIGHT, _HOT_SLOTS, key=np.arange(1, _HOT_SLOTS + 1))
        slots, most_frequent = np.unique(keys % _HOT_SLOTS, return_index=True)
        table["key"][slots] = keys[most_frequent]
        keys = matched["key"].to_numpy().view(np.uint64)
        has_slot = table["key"][keys % _HOT_SLOTS] == keys
        table["weight"][keys[has_slot] % _HOT_SLOTS] = matched["weight"].to_numpy()[
            has_slot
        ]
        return table


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    if not all(counts_of_counts):
        return DEFAULT_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimated = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return tuple(estimated) if min(estimated) > 0 else DEFAULT_DISCOUNTS


def _tokenize_with_padding(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return tokens and per-text offsets, left-padding each text with ``order - 1`` begin tokens."""
    words = texts.words()
    hashes, counts = words.hashes(), words.counts
    run_offsets = arrays.run_offsets(hashes, arrays.parent_indices(counts))
    hashes += (
        arrays.concat_ranges(0, np.diff(run_offsets)).view(np.uint64)
        * arrays.GOLDEN_RATIO_64
    )
    offsets = arrays.lengths_to_offsets(counts + order)
    tokens = np.full(offsets[-1], _BEGIN)
    tokens[arrays.concat_ranges(offsets[:-1] + order - 1, counts)] = hashes
    tokens[offsets[1:] - 1] = _END
    return tokens, offsets


def _extend_hashes(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return arrays.mix(keys * arrays.GOLDEN_RATIO_64 + tokens)


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Hash each row of tokens."""
    keys = np.zeros(len(grams), np.uint64)
    for tokens in grams.T:
        keys = _extend_hashes(keys, tokens)
    return keys


def _extract_ngram_keys(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all n-grams needed to score the texts, and the per-text offsets.

    N-grams ending at the last begin token are included, as they are contexts of the first word.
    """
    tokens, offsets = _tokenize_with_padding(texts, order)
    keys = np.zeros((len(tokens), order), np.uint64)
    context_keys = np.zeros(len(tokens), np.uint64)
    for length in range(order):
        keys[:, length] = extended_keys = _extend_hashes(context_keys, tokens)
        context_keys = np.roll(extended_keys, 1)
    n_skipped = max(0, order - 2)
    n_positions = np.diff(offsets) - n_skipped
    if n_skipped:
        keys = keys[arrays.concat_ranges(offsets[:-1] + n_skipped, n_positions)]
    return keys.ravel(), arrays.lengths_to_offsets(n_positions) * order


@dataclass(frozen=True)
class _Trainer:
    """Counts n-grams from the highest order down to zero, then estimates probabilities bottom-up."""

    order: int
    n_shards: int
    scratch: ScratchTables

    def counts(self, texts: DataFrame) -> list[Shards]:
        """Return the n-gram counts for each order from 0 to the model order."""
        partitioned = map_batches(
            texts,
            partial(_partition_highest_order, self.order, self.n_shards),
            shards.SCHEMA,
        )
        levels = []
        for length in range(self.order, -1, -1):
            dtype = _ngram_dtype(length, self.order)
            aggregated = Shards.dealt(partitioned, dtype, self.n_shards).reduce(
                _sum_shard
            )
            level = Shards(self.scratch.store(aggregated), dtype)
            levels.insert(0, level)
            partitioned = level.map(
                partial(_partition_lower_order, self.order, self.n_shards)
            )
        return levels

    def weights(self, levels: list[Shards], n_passes: int) -> tuple[Shards, float]:
        """Return the weights of all n-grams and the backoff weight of the empty context."""
        discounts_by_order = [
            np.zeros(4),
            *map(_compute_discounts, levels[1:]),
            np.zeros(4),
        ]
        lower_order = self.scratch.store(
            levels[0].map(partial(_estimate_order_zero, discounts_by_order[1]))
        )
        root = (
            Shards(lower_order, _ESTIMATE)
            .map(_extract_backoff_weights, "back_off double")
            .first()
        )
        weights = []
        for length in range(1, self.order):
            estimates = self._estimates(
                levels[length], lower_order, discounts_by_order[length:], _ESTIMATE
            )
            estimates = self.scratch.store(estimates)
            self.scratch.release(lower_order, levels[length].rows)
            weights.append(
                self.scratch.store(Shards(estimates, _ESTIMATE).map(_extract_weights))
            )
            lower_order = estimates
        highest_order = levels[-1]
        for pass_index in range(n_passes):
            pass_shards = Shards(
                highest_order.rows.where(F.col("shard") % n_passes == pass_index),
                highest_order.dtype,
            )
            estimates = self._estimates(
                pass_shards, lower_order, discounts_by_order[-2:], _WEIGHT
            )
            weights.append(self.scratch.store(estimates))
        self.scratch.release(lower_order, highest_order.rows)
        return Shards.union(weights, _WEIGHT), root[0] if root else 1.0

    def _estimates(
        self,
        level: Shards,
        shorter: DataFrame,
        taken_off: list[np.ndarray],
        dtype: np.dtype,
    ) -> DataFrame:
        """Compute the estimates for ``level`` from the lower-order estimates in ``shorter``.

        Each shard deduplicates its context and suffix lookups to avoid hot keys.
        """
        requests = Shards.dealt(
            level.map(partial(_emit_lookup_requests, self.n_shards)),
            _QUESTION,
            self.n_shards,
        )
        response_rows = requests.join(
            Shards(shorter, _ESTIMATE), _serve_lookup_requests
        )
        responses = Shards.dealt(response_rows, _ESTIMATE, self.n_shards)
        return level.join(
            responses, partial(_estimate_probabilities, *taken_off[:2], dtype)
        )


def _ngram_dtype(length: int, order: int) -> np.dtype:
    """Return the record dtype for n-grams of ``length`` tokens.

    ``count`` is the raw count for highest-order n-grams and those that start a text. Otherwise it
    is the continuation count: the number of distinct preceding tokens. For an n-gram used as a
    context, ``total`` is the summed count of its extensions, and ``kinds`` is the number of
    extensions with a count of 1, 2 and 3+.
    """
    context_fields = [("total", "i8"), ("kinds", "i8", (3,))] if length < order else []
    return np.dtype([("tokens", "u8", (length,)), ("count", "i8"), *context_fields])


def _aggregate_ngrams(grams: np.ndarray) -> np.ndarray:
    """Sum the counts into one record per distinct n-gram."""
    keys = _hash_ngrams(grams["tokens"])
    sort_order = np.argsort(keys)
    # Cluster records by first token to improve compression.
    sort_order = sort_order[
        np.argsort(grams["tokens"][sort_order, :1].sum(1, np.uint16), kind="stable")
    ]
    group_starts = arrays.run_offsets(keys[sort_order])[:-1]
    aggregated = grams.take(sort_order[group_starts])
    for name in grams.dtype.names[1:]:
        aggregated[name] = np.add.reduceat(grams[name][sort_order], group_starts)
    return aggregated


def _aggregate_and_partition(grams: np.ndarray, n_shards: int) -> Columns:
    grams = _aggregate_ngrams(grams)
    return shards.deal(grams, _hash_ngrams(grams["tokens"]) % n_shards)


def _partition_highest_order(
    order: int, n_shards: int, batches: Batches
) -> Iterator[Columns]:
    def iter_occurrences() -> Iterator[np.ndarray]:
        for _, texts in iter_text_batches(batches):
            grams = sliding_window_view(_tokenize_with_padding(texts, order)[0], order)
            grams = grams[grams[:, -1] != _BEGIN]
            yield shards.records(
                _ngram_dtype(order, order), len(grams), tokens=grams, count=1
            )

    for grams in shards.rebatch(iter_occurrences(), _RECORDS_PER_DEAL):
        yield _aggregate_and_partition(grams, n_shards)


def _partition_lower_order(
    order: int, n_shards: int, _: int, grams: np.ndarray
) -> Iterator[Columns]:
    """Emit each n-gram's contribution to its suffix and context counts, partitioned by hash."""
    tokens, counts = (grams[name][grams["count"] > 0] for name in ("tokens", "count"))
    dtype = _ngram_dtype(tokens.shape[1] - 1, order)
    is_text_start = (tokens[:, 1:2] == _BEGIN).any(axis=1)
    suffix_fields = {
        "tokens": tokens[:, 1:],
        "count": np.where(is_text_start, counts, 1),
    }
    count_buckets = np.minimum(counts, 3)[:, None] == [1, 2, 3]
    context_fields = {"tokens": tokens[:, :-1], "total": counts, "kinds": count_buckets}
    parts = [
        _aggregate_ngrams(shards.records(dtype, len(counts), **fields))
        for fields in (suffix_fields, context_fields)
    ]
    yield _aggregate_and_partition(shards.concatenate(parts, dtype), n_shards)


def _sum_shard(shard: int, blocks: Iterator[np.ndarray]) -> Iterator[Columns]:
    acc = []
    for grams in shards.rebatch(blocks, _RECORDS_PER_DEAL):
        acc = [_aggregate_ngrams(shards.concatenate([*acc, grams], grams.dtype))]
    yield shards.deal(*acc, shard)


def _compute_discounts(level: Shards) -> np.ndarray:
    """Return the discounts for counts of 0, 1, 2 and 3+."""

    def count_frequencies(_: int, grams: np.ndarray) -> Iterator[Columns]:
        yield {f"n{k}": [int((grams["count"] == k).sum())] for k in (1, 2, 3, 4)}

    counts_of_counts = (
        level.map(count_frequencies, "n1 long, n2 long, n3 long, n4 long")
        .groupBy()
        .sum()
        .first()
    )
    return np.array([0, *discounts(counts_of_counts)])


def _compute_backoff_weights(grams: np.ndarray, taken_off: np.ndarray) -> np.ndarray:
    """Return the probability mass that each context reserves for the lower-order distribution."""
    total = grams["total"]
    return np.divide(
        grams["kinds"] @ taken_off[1:], total, np.ones(len(grams)), where=total > 0
    )


def _estimate_order_zero(
    taken_off: np.ndarray, shard: int, grams: np.ndarray
) -> Iterator[Columns]:
    fields = {
        "probability": 1 / POSSIBLE_WORDS,
        "back_off": _compute_backoff_weights(grams, taken_off),
    }
    yield shards.deal(
        shards.records(_ESTIMATE, 1, total=grams["total"], **fields), shard
    )


def _extract_backoff_weights(_: int, estimates: np.ndarray) -> Iterator[Columns]:
    yield {"back_off": estimates["back_off"].copy()}


def _extract_weights(shard: int, estimates: np.ndarray) -> Iterator[Columns]:
    yield shards.deal(
        estimates[list(_WEIGHT.names)].astype(_WEIGHT), shard, by_byte=True
    )


def _emit_lookup_requests(
    n_shards: int, shard: int, grams: np.ndarray
) -> Iterator[Columns]:
    keys = np.sort(
        np.concatenate(
            [
                _hash_ngrams(grams["tokens"][:, 1:]),
                _hash_ngrams(grams["tokens"][:, :-1]),
            ]
        )
    )
    keys = keys[arrays.run_offsets(keys)[:-1]]
    yield shards.deal(
        shards.records(_QUESTION, len(keys), key=keys, asker=shard), keys % n_shards
    )


def _serve_lookup_requests(
    _: int, estimates: np.ndarray, blocks: Iterator[np.ndarray]
) -> Iterator[Columns]:
    estimates["weight"] = 0
    keys = estimates["key"].copy()
    for requests in shards.rebatch(blocks, _RECORDS_PER_DEAL):
        found, indices = arrays.find(keys, requests["key"])
        yield shards.deal(estimates.take(indices), requests["asker"][found])


def _estimate_probabilities(
    taken_off: np.ndarray,
    taken_off_longer: np.ndarray,
    dtype: np.dtype,
    shard: int,
    shorter: np.ndarray,
    blocks: Iterator[np.ndarray],
) -> Iterator[Columns]:
    lower_order_keys = shorter["key"].copy()
    for grams in shards.rebatch(blocks, _RECORDS_PER_DEAL):
        # An n-gram made up entirely of begin tokens only occurs as a context, so its count is 0.
        is_observed = grams["count"] > 0
        tokens = grams["tokens"][is_observed]
        counts = grams["count"][is_observed]
        suffix_indices = np.searchsorted(lower_order_keys, _hash_ngrams(tokens[:, 1:]))
        context_indices = np.searchsorted(
            lower_order_keys, _hash_ngrams(tokens[:, :-1])
        )
        backoff_probs = (
            shorter["back_off"][context_indices]
            * shorter["probability"][suffix_indices]
        )
        discounted_probs = (counts - taken_off[np.minimum(counts, 3)]) / shorter[
            "total"
        ][context_indices]
        estimates = shards.records(dtype, len(grams), key=_hash_ngrams(grams["tokens"]))
        weights = is_observed * 0.0
        weights[is_observed] = np.log1p(discounted_probs / backoff_probs)
        if dtype == _ESTIMATE:
            estimates["probability"][is_observed] = discounted_probs + backoff_probs
            estimates["total"], estimates["back_off"] = grams[
                "total"
            ], _compute_backoff_weights(grams, taken_off_longer)
            weights += np.log(estimates["back_off"])
        estimates["weight"] = np.rint(weights / _WEIGHT_UNIT)
        yield shards.deal(
            estimates.take(np.argsort(estimates["key"])),
            shard,
            by_byte=dtype == _WEIGHT,
        )


def _count_repeated_ngrams(order: int, batches: Batches) -> Iterator[Columns]:
    for _, texts in iter_text_batches(batches):
        keys, counts = np.unique(
            _extract_ngram_keys(texts, order)[0], return_counts=True
        )
        yield {"key": keys[counts > 1].view(np.int64), "count": counts[counts > 1]}


def _select_weights(
    wanted: Broadcast, _: int, weights: np.ndarray
) -> Iterator[Columns]:
    found, _ = arrays.find(wanted.value, weights["key"])
    yield {
        "key": weights["key"][found].view(np.int64),
        "weight": weights["weight"][found],
    }


def _score_hot_and_partition_rest(
    order: int, hot: Broadcast, n_shards: int, n_copies: int, batches: Batches
) -> Iterator[Columns]:
    """Sum the broadcast weights map-side and route the remaining n-grams to their shards."""

    def iter_postings() -> Iterator[np.ndarray]:
        for rows, texts in iter_text_batches(batches):
            keys, offsets = _extract_ngram_keys(texts, order)
            doc_ids = rows["doc_id"].to_numpy()
            n_keys = np.diff(offsets)
            slots = hot.value.take((keys % _HOT_SLOTS).view(np.int64))
            is_hot = slots["key"] == keys
            hot_sums = arrays.segment_sums(
                slots["weight"] * is_hot.astype(np.int64), offsets
            ).view(np.uint64)
            n_tokens = n_keys // order - (order > 1)
            totals = {"value": hot_sums, "doc_id": doc_ids, "n_tokens": n_tokens}
            yield shards.records(_POSTING, len(hot_sums), **totals)
            cold_indices = np.flatnonzero(~is_hot)
            cold_doc_ids = doc_ids.repeat(n_keys)[cold_indices]
            yield shards.records(
                _POSTING,
                len(cold_indices),
                value=keys[cold_indices],
                doc_id=cold_doc_ids,
            )

    for postings in shards.rebatch(iter_postings(), _RECORDS_PER_DEAL):
        doc_hashes = arrays.mix(postings["doc_id"])
        shard = (
            np.where(postings["n_tokens"] > 0, doc_hashes >> 32, postings["value"])
            % n_shards
        )
        yield shards.deal(postings, shard * n_copies + doc_hashes % n_copies)


def _look_up(
    n_shards: int, _: int, weights: np.ndarray, blocks: Iterator[np.ndarray]
) -> Iterator[Columns]:
    """Look up weights in this shard and emit partial sums, partitioned by document."""
    keys = weights["key"].copy()
    for postings in shards.rebatch(blocks, _RECORDS_PER_DEAL):
        values = postings["value"].copy()
        n_tokens = postings["n_tokens"].astype(np.int64)
        found, indices = arrays.find(keys, values)
        matched_weights = np.zeros(len(postings), np.int64)
        matched_weights[found] = weights["weight"][indices]
        posting_weights = np.where(n_tokens > 0, values.view(np.int64), matched_weights)
        sums = _sum_by_doc_id(postings["doc_id"], posting_weights, n_tokens)
        yield shards.deal(sums, arrays.mix(sums["doc_id"]) % n_shards, by_byte=True)


def _sum_document_scores(_: int, blocks: Iterator[np.ndarray]) -> Iterator[Columns]:
    sums = np.zeros(0, _SUM)
    for partial_sums in shards.rebatch(blocks, _RECORDS_PER_DEAL):
        sums = shards.concatenate([sums, partial_sums], _SUM)
        sums = sums.take(np.argsort(sums["doc_id"]))
        sums = _sum_by_doc_id(*(sums[name] for name in _SUM.names))
    yield {name: sums[name].copy() for name in _SUM.names}


def _sum_by_doc_id(
    doc_ids: np.ndarray, weights: np.ndarray, n_tokens: np.ndarray
) -> np.ndarray:
    run_offsets = arrays.run_offsets(doc_ids)
    totals = {
        "weight": arrays.segment_sums(weights, run_offsets),
        "n_tokens": arrays.segment_sums(n_tokens, run_offsets),
    }
    return shards.records(
        _SUM, len(run_offsets) - 1, doc_id=doc_ids[run_offsets[:-1]], **totals
    )
