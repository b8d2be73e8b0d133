"""Exact substring deduplication: remove long byte strings that occur in an earlier document.

A suffix array over a whole corpus does not fit on one machine. Instead, texts are split into
overlapping fragments such that equal substrings fall in fragments with the same core; see
:mod:`tallyloom.llm.fragments`. Spark shuffles the fragments by core, identical fragments are
deduplicated, and a suffix array is built for each group of distinct fragments. Matching compares
bytes rather than hashes, so the result is exact.

Texts are processed as UTF-8 bytes, so a removal may split a character. Substrings are matched
against the original input, never cross document boundaries, and are kept if they repeat only within
one document. Null text is treated as empty, and long texts are not truncated. Rows are deduplicated
by id, keeping the greatest text, and rows with a null id are dropped. An empty corpus returns no
rows. All other columns are ignored, regardless of name.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyloom.llm import fragments
from tallyloom.llm.fragments import FrameLayout
from tallyloom.llm.support import arrays, corpus, shards, spans
from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.llm.support.shards import Shards
from tallyloom.llm.support.tasks import Batches, Columns, map_batches
from tallyloom.llm.support.texts import Texts, iter_text_batches

MIN_LENGTH = 50
FRAGMENTS_PER_SHARD = 2**18
MAX_PASSES = 3
_FRAGMENTS_PER_BATCH = 2**17
_MAX_HOT_CORES = 2**20
# Sample count at which a core is a hot key; equivalent to a quarter of a shard in the full corpus.
_HOT_CORE_MIN_HITS = 32
_SPAN_DTYPE = np.dtype([("doc_id", "i8"), ("start", "u4"), ("length", "u4")])


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    fragments_per_shard: int = FRAGMENTS_PER_SHARD,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, its ``length`` in bytes, the remaining bytes as
    ``text``, and the maximal spans that were ``removed``.

    Fragments take several times as much space as the texts, so cores are processed in up to
    ``max_passes`` passes. Neither ``max_passes`` nor ``fragments_per_shard`` affects the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    spark = docs.sparkSession
    texts = corpus.select_unique_texts(docs)
    layout = FrameLayout(min_length)
    n_bytes = corpus.count_bytes(texts)
    n_passes = shards.count_passes(n_bytes, max_passes)
    n_fragments = 2 * n_bytes / (layout.n_windows + 1)
    n_shards = math.ceil(n_fragments / n_passes / fragments_per_shard)
    n_shards = max(n_shards, spark.sparkContext.defaultParallelism)
    hot_cores = spark.sparkContext.broadcast(
        _find_hot_cores(texts, layout, fragments_per_shard)
    )
    with ScratchTables(spark, "suffix-dedup") as scratch:
        search = _DuplicateSpanSearch(
            layout, hot_cores, n_passes, n_shards, fragments_per_shard
        )
        span_dfs = []
        for pass_index in range(n_passes):
            sharded_df = map_batches(
                texts, partial(search.deal, pass_index), shards.SCHEMA
            )
            span_dfs.append(scratch.store(search.spans(sharded_df)))
        if len(hot_cores.value):
            # Materialize first: shard assignment depends on row order, which may change on retry.
            sharded_df = scratch.store(
                map_batches(texts, search.deal_hot, shards.SCHEMA)
            )
            span_dfs.append(scratch.store(search.spans(sharded_df)))
        schema = f"doc_id bigint, removed {spans.SPANS_TYPE}"
        removals = scratch.result(
            Shards.union(span_dfs, _SPAN_DTYPE).reduce(_spans_by_document, schema)
        )
    return spans.remove_spans(texts, removals, in_characters=False)


def _fragment_dtype(layout: FrameLayout) -> np.dtype:
    """Return the structured dtype of a fragment record.

    ``start`` is the offset of the first window. In periodic text, consecutive identical frames are
    stored once, with ``reach`` holding the distance to the last occurrence. ``is_copy`` marks a
    fragment already known to occur in an earlier document.
    """
    metadata_fields = [
        ("doc_id", "i8"),
        ("start", "u4"),
        ("reach", "u4"),
        ("is_copy", "?"),
    ]
    return np.dtype([("frame", "u1", (layout.width,)), *metadata_fields])


def _extract_fragments(
    layout: FrameLayout, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fragment records of all texts along with their core hashes."""
    for batch, texts in iter_text_batches(batches):
        doc_ids = batch["doc_id"].to_numpy()
        for offset in range(
            0, len(texts.data) - layout.length + 1, fragments.SECTION_WINDOWS
        ):
            yield _extract_section_fragments(layout, texts, doc_ids, offset)


def _extract_section_fragments(
    layout: FrameLayout, texts: Texts, doc_ids: np.ndarray, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    data = texts.data[offset : offset + fragments.SECTION_WINDOWS + layout.length - 1]
    distances = layout.anchor_distances(data)
    # Split fragments where the anchor changes and at both ends of each text's valid window range.
    is_boundary = np.ones(len(distances) + 1, bool)
    is_boundary[1:-1] = distances[1:] != distances[:-1] - 1
    doc_starts = texts.offsets[:-1] - offset
    doc_limits = texts.offsets[1:] - offset - layout.length + 1
    is_boundary[np.clip([doc_starts, doc_limits], 0, len(distances))] = True
    bounds = np.flatnonzero(is_boundary)
    doc_idx = np.searchsorted(doc_starts, bounds[:-1], side="right") - 1
    is_valid = bounds[:-1] < doc_limits[doc_idx]
    starts = bounds[:-1][is_valid]
    counts = np.diff(bounds)[is_valid]
    doc_idx = doc_idx[is_valid]
    first_window = layout.n_windows - 1 - distances[starts].astype(np.int64)
    frames = layout.cut(data, starts, first_window, first_window + counts - 1)
    runs = arrays.run_offsets(frames.view(f"S{layout.width}").ravel(), doc_idx)
    run_starts = runs[:-1]
    records = shards.records(
        _fragment_dtype(layout),
        len(run_starts),
        frame=frames.take(run_starts, axis=0),
        doc_id=doc_ids[doc_idx[run_starts]],
        start=starts[run_starts] - doc_starts[doc_idx[run_starts]],
        reach=starts[runs[1:] - 1] - starts[run_starts],
    )
    return records, layout.core_hashes(frames, layout.n_windows)[run_starts]


def _find_hot_cores(
    texts: DataFrame, layout: FrameLayout, fragments_per_shard: int
) -> np.ndarray:
    """Return the sorted hashes of cores that would cause shard skew, estimated from a sample."""

    def count_cores(batches: Batches) -> Iterator[Columns]:
        for _, hashes in _extract_fragments(layout, batches):
            keys, counts = np.unique(hashes, return_counts=True)
            yield {"key": keys.view(np.int64), "count": counts}

    sample = texts.where(
        corpus.deterministic_uniform("doc_id")
        < 4 * _HOT_CORE_MIN_HITS / fragments_per_shard
    )
    counts = map_batches(sample, count_cores, "key bigint, count bigint")
    return np.sort(shards.top_keys_by_count(counts, _HOT_CORE_MIN_HITS, _MAX_HOT_CORES))


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """Pipeline stages that partition text fragments into shards and find duplicate spans."""

    layout: FrameLayout
    hot_cores: Broadcast
    n_passes: int
    n_shards: int
    fragments_per_shard: int

    def deal(self, pass_index: int, batches: Batches) -> Iterator[Columns]:
        """Partition the fragments of pass ``pass_index`` by core hash, skipping hot cores."""

        def iter_pass_fragments() -> Iterator[np.ndarray]:
            for records, hashes in _extract_fragments(self.layout, batches):
                is_hot, _ = arrays.find(self.hot_cores.value, hashes)
                yield records.compress((hashes % self.n_passes == pass_index) & ~is_hot)

        for records in shards.rebatch(iter_pass_fragments(), _FRAGMENTS_PER_BATCH):
            hashes = self.layout.core_hashes(records["frame"], self.layout.n_windows)
            yield shards.deal(records, arrays.mix(hashes) % self.n_shards)

    def deal_hot(self, batches: Batches) -> Iterator[Columns]:
        """Flag duplicate hot-core fragments map-side and partition the rest by single window."""
        extracted = _extract_fragments(self.layout, batches)
        hot_records = (
            records.compress(arrays.find(self.hot_cores.value, hashes)[0])
            for records, hashes in extracted
        )
        for records in shards.rebatch(hot_records, _FRAGMENTS_PER_BATCH // 8):
            yield from self._deal_narrowed(records, self.layout.n_windows)

    def spans(self, sharded_df: DataFrame) -> DataFrame:
        """Return the duplicate spans among the fragments in ``sharded_df``, sharded by document."""
        spans_df = Shards.dealt(
            sharded_df, _fragment_dtype(self.layout), self.n_shards
        ).reduce(self._match)
        return Shards.dealt(spans_df, _SPAN_DTYPE, self.n_shards).rows

    def _deal_narrowed(self, records: np.ndarray, n_windows: int) -> Iterator[Columns]:
        records["is_copy"] = _flag_duplicate_fragments(records)
        duplicates = records[records["is_copy"]]
        records = records[~records["is_copy"]]
        duplicates["frame"][:, :-2] = 0
        yield shards.deal(duplicates, arrays.mix(duplicates["doc_id"]) % self.n_shards)
        if n_windows == 1:
            yield shards.deal(
                records, self.layout.core_hashes(records["frame"], 1) % self.n_shards
            )
        else:
            frames, parent_indices = self.layout.narrow(
                records["frame"], n_windows // 3
            )
            subfragments = records[parent_indices]
            subfragments["start"] += frames[:, -2] - subfragments["frame"][:, -2]
            subfragments["frame"] = frames
            yield from self._deal_narrowed(subfragments, n_windows // 3)

    def _match(self, _: int, blocks: Iterator[np.ndarray]) -> Iterator[Columns]:
        """Yield the duplicate spans in one shard.

        An oversized shard contains many duplicate fragments, so these are flushed incrementally.
        """
        buffered = None
        for batch in shards.rebatch(blocks, 2 * self.fragments_per_shard):
            if buffered is not None:
                buffered["is_copy"] = _flag_duplicate_fragments(buffered)
                batch = shards.concatenate([buffered, batch], batch.dtype)
            if batch["is_copy"].any():
                duplicates = batch[batch["is_copy"]]
                batch = batch[~batch["is_copy"]]
                yield self._deal_spans(
                    duplicates, fragments.window_start_mask(duplicates["frame"])
                )
            buffered = batch
        if len(buffered):
            window_masks = self.layout.repeated(
                buffered["frame"], buffered["doc_id"], self.layout.n_windows
            )
            yield self._deal_spans(buffered, window_masks)

    def _deal_spans(self, records: np.ndarray, window_masks: np.ndarray) -> Columns:
        """Convert window bitmasks to spans and partition them by document.

        The flagged windows of a fragment all overlap, so they form a single span.
        """
        indices = np.flatnonzero(window_masks)
        window_masks = window_masks[indices]
        low_bit, high_bit = (
            np.frexp(bits)[1] - 1
            for bits in (window_masks & -window_masks, window_masks)
        )
        span_records = shards.records(
            _SPAN_DTYPE,
            len(indices),
            doc_id=records["doc_id"][indices],
            start=records["start"][indices] + low_bit - records["frame"][indices, -2],
            length=records["reach"][indices] + high_bit - low_bit + self.layout.length,
        )
        return shards.deal(
            span_records, arrays.mix(span_records["doc_id"]) % self.n_shards
        )


def _flag_duplicate_fragments(records: np.ndarray) -> np.ndarray:
    _, min_doc_ids, inverse = fragments.deduplicate_frames(
        records["frame"], records["doc_id"]
    )
    return records["doc_id"] > min_doc_ids[inverse]


def _spans_by_document(_: int, blocks: Iterator[np.ndarray]) -> Iterator[Columns]:
    records = shards.concatenate(blocks, _SPAN_DTYPE)
    doc_ids, doc_idx = np.unique(records["doc_id"], return_inverse=True)
    merged = spans.merge(
        doc_idx, records["start"], records["start"] + records["length"]
    )
    yield {"doc_id": doc_ids, "removed": spans.spans_column(len(doc_ids), *merged)}
