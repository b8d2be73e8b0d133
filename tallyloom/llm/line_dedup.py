"""Deduplicate lines or paragraphs, and repeated passages within them.

A *unit* is a line, or a paragraph delimited by blank lines. Duplicate passages can also appear
mid-line, so the fixed-length *run* of words starting at each word is a unit too.

Emitting one row per run would take many times the input size. Instead, each run has a *core*: a
part of the run selected by minimum hash (a minimizer). Consecutive runs with the same core are
shuffled as one *segment*. Identical runs have identical cores. A duplicate segment is removed in
full, and individual runs are compared only when distinct segments share a core.

Units are compared by a 128-bit digest of their word sequence, ignoring whitespace, case and Unicode
composition. The first occurrence is kept, ordered by document rank, document id and position in the
document. The others are removed, including the line endings of lines. Blank lines are preserved.

Null text is treated as empty, and long texts are not truncated. Rows with the same id are
deduplicated to the maximum text value; rows with a null id are dropped. Null ranks sort last. An
empty corpus returns no rows. All other columns are ignored, regardless of name.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.support import arrays, corpus, spans
from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.llm.support.tasks import Batches, Columns, map_batches
from tallyloom.llm.support.texts import Texts, Words, iter_text_batches
from tallyloom.operators.joins import salted_join

# Minimum number of newlines separating two units.
UNITS = {"line": 1, "paragraph": 2}
PASSAGE_WORDS = 32
_RUNS_PER_BATCH = 2**14
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# n_runs is 0 for lines and paragraphs.
_OCCURRENCES_SCHEMA = (
    "digest_high bigint, digest_low bigint, rank double, doc_id bigint, start int, end int,"
    " n_runs int"
)


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    passage_words: int | None = PASSAGE_WORDS,
    rank: Column | None = None,
) -> DataFrame:
    """Remove all but the first occurrence of each unit from ``docs``. ``rank`` is a numeric column.

    Returns one row per document: ``doc_id``, its ``length``, the remaining ``text``, the maximal
    ``removed`` spans as code point offsets into the original, and the number of removed lines or
    paragraphs (``n_units``) and runs of ``passage_words`` words (``n_passages``).

    Any duplicate passage of at least ``passage_words`` words is removed in full. If it is None,
    only whole lines or paragraphs are compared.
    """
    if unit not in UNITS or (passage_words is not None and passage_words < 2):
        raise ValueError(
            f"unit must be one of {list(UNITS)}, and passage_words at least 2"
        )
    rank = F.coalesce(
        (F.lit(0) if rank is None else rank).cast("double"), F.lit(float("inf"))
    )
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    rows = docs.select(doc_id, corpus.text(), rank.alias("rank"))
    ranked_docs = corpus.deduplicate_by_id(rows.where(F.col("doc_id").isNotNull()))
    with ScratchTables(docs.sparkSession, "line-dedup") as scratch:
        extract_units = partial(_extract_units, UNITS[unit], passage_words)
        occurrences = map_batches(
            ranked_docs, extract_units, f"{_OCCURRENCES_SCHEMA}, core bigint"
        )
        units = _flag_duplicate_occurrences(occurrences, "core", scratch)
        duplicates = units.where("is_later").drop("core")
        if passage_words:
            segments = units.where("n_runs > 0 AND NOT is_later")
            runs = _find_candidate_runs(ranked_docs, segments, passage_words, scratch)
            duplicates = duplicates.unionByName(
                _flag_duplicate_occurrences(runs, "digest_high", scratch).where(
                    "is_later"
                )
            )
        removals = scratch.result(
            duplicates.groupBy("doc_id").agg(
                F.collect_list(F.struct("start", "end")).alias("removed"),
                F.count_if(F.col("n_runs") == 0).alias("n_units"),
                F.sum("n_runs").alias("n_passages"),
            )
        )
    deduplicated = spans.remove_spans(
        ranked_docs.drop("rank"), removals, in_characters=True
    )
    return deduplicated.select(
        "doc_id", "length", "text", "removed", "n_units", "n_passages"
    ).fillna(0)


def _flag_duplicate_occurrences(
    occurrences: DataFrame, key: str, scratch: ScratchTables
) -> DataFrame:
    """Return rows with a non-unique ``key``, setting ``is_later`` on all but the first per digest."""
    occurrences = scratch.store(occurrences)
    location = F.struct("doc_id", "start")
    # Count first: it is a cheap hash aggregation and leaves few rows to rank.
    duplicate_keys = scratch.store(occurrences.groupBy(key).count().where("count > 1"))
    candidates = scratch.store(
        salted_join(
            occurrences, duplicate_keys, [key], duplicate_keys, location, "left_semi"
        )
    )
    scratch.release(occurrences, duplicate_keys)
    sort_key = F.struct("rank", "doc_id", "start")
    aggregates = F.min(sort_key).alias("earliest"), F.count("*").alias("count")
    duplicate_digests = scratch.store(
        candidates.groupBy(*_DIGEST_COLUMNS).agg(*aggregates).where("count > 1")
    )
    flagged = salted_join(
        candidates,
        duplicate_digests.drop("count"),
        _DIGEST_COLUMNS,
        duplicate_digests,
        location,
    )
    is_later = F.coalesce(sort_key > F.col("earliest"), F.lit(False))
    flagged = scratch.store(flagged.withColumn("is_later", is_later).drop("earliest"))
    scratch.release(candidates, duplicate_digests)
    return flagged


def _find_candidate_runs(
    ranked_docs: DataFrame, segments: DataFrame, n_words: int, scratch: ScratchTables
) -> DataFrame:
    """Return all runs in segments that share a core. ``segments`` must already be distinct."""
    shared_cores = scratch.store(segments.groupBy("core").count().where("count > 1"))
    location = F.struct("doc_id", "start")
    candidates = salted_join(
        segments, shared_cores, ["core"], shared_cores, location, "left_semi"
    )
    segment_list = F.collect_list(F.struct("start", "n_runs")).alias("stretches")
    segments_by_doc = scratch.store(candidates.groupBy("doc_id").agg(segment_list))
    texts = corpus.filter_texts_by_ids(ranked_docs, segments_by_doc.select("doc_id"))
    texts = texts.join(segments_by_doc.hint("shuffle_hash"), "doc_id")
    return map_batches(texts, partial(_extract_runs, n_words), _OCCURRENCES_SCHEMA)


def _extract_units(
    n_line_ends: int, passage_words: int | None, batches: Batches
) -> Iterator[Columns]:
    for rows, texts in iter_text_batches(batches):
        words, hashes = texts.words(), _word_hashes(rows)
        first_word, n_words, starts, ends = _split_into_blocks(
            texts, words, n_line_ends
        )
        digests = _compute_digests(hashes, first_word, n_words, is_passage=False)
        locations = _location_columns(rows, texts, starts, ends)
        yield {
            **digests,
            **locations,
            "n_runs": np.zeros_like(first_word),
            "core": digests["digest_high"],
        }
        if passage_words:
            first_word, n_runs, cores = _split_into_segments(
                words, hashes, passage_words
            )
            n_words = n_runs + passage_words - 1
            locations = _location_columns(
                rows,
                texts,
                words.starts[first_word],
                words.ends[first_word + n_words - 1],
            )
            yield {
                **_compute_digests(hashes, first_word, n_words),
                **locations,
                "n_runs": n_runs,
                "core": cores,
            }


def _extract_runs(n_words: int, batches: Batches) -> Iterator[Columns]:
    for rows, texts in iter_text_batches(batches):
        words, hashes = texts.words(), _word_hashes(rows)
        starts, n_runs = (
            field.to_numpy() for field in rows["stretches"].flatten().flatten()
        )
        doc_indices = arrays.parent_indices(
            pc.list_value_length(rows["stretches"]).to_numpy()
        )
        run_starts = arrays.concat_ranges(
            np.searchsorted(words.starts, texts.offsets[doc_indices] + starts), n_runs
        )
        for first_word in np.array_split(
            run_starts, len(run_starts) // _RUNS_PER_BATCH + 1
        ):
            digests = _compute_digests(
                hashes, first_word, np.full(len(first_word), n_words)
            )
            locations = _location_columns(
                rows,
                texts,
                words.starts[first_word],
                words.ends[first_word + n_words - 1],
            )
            yield {**digests, **locations, "n_runs": np.ones_like(first_word)}


def _word_hashes(rows: pa.RecordBatch) -> np.ndarray:
    # Lowercasing and NFD never add or remove ASCII whitespace, so words stay aligned with the input.
    return (
        Texts.of(pc.utf8_normalize(pc.utf8_lower(rows["text"]), "NFD")).words().hashes()
    )


def _compute_digests(
    hashes: np.ndarray,
    first_word: np.ndarray,
    n_words: np.ndarray,
    is_passage: bool = True,
) -> Columns:
    offsets = arrays.lengths_to_offsets(n_words)
    positions = arrays.concat_ranges(0, n_words)
    salts = (2 * positions + is_passage).view(np.uint64) * arrays.GOLDEN_RATIO_64
    terms = arrays.mix(hashes[positions + first_word.repeat(n_words)] + salts)
    return {
        "digest_high": arrays.segment_sums(terms, offsets).view(np.int64),
        "digest_low": arrays.segment_sums(arrays.mix(terms), offsets).view(np.int64),
    }


def _location_columns(
    rows: pa.RecordBatch, texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    doc_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    return {
        "rank": rows["rank"].take(doc_indices),
        "doc_id": rows["doc_id"].take(doc_indices),
        "start": starts - texts.offsets[doc_indices],
        "end": ends - texts.offsets[doc_indices],
    }


def _split_into_blocks(
    texts: Texts, words: Words, n_line_ends: int
) -> tuple[np.ndarray, ...]:
    """Return the first word index, word count and byte span of each line or paragraph."""
    line_starts = np.union1d(texts.offsets, np.flatnonzero(texts.data == ord("\n")) + 1)
    line_indices = arrays.parent_indices(
        np.diff(np.searchsorted(words.starts, line_starts))
    )
    is_block_start = np.ones(len(line_indices) + 1, bool)
    is_block_start[1:-1] = np.diff(line_indices) >= n_line_ends
    is_block_start[words.offsets] = True
    bounds = np.flatnonzero(is_block_start)
    first_word = bounds[:-1]
    last_word = bounds[1:] - 1
    return (
        first_word,
        np.diff(bounds),
        line_starts[line_indices[first_word]],
        line_starts[line_indices[last_word] + 1],
    )


def _split_into_segments(
    words: Words, hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's first word index, number of ``n_words``-word runs and core hash."""
    # A core starts in the first half of its run and has the maximum length that always fits.
    n_candidates = n_words // 2
    bigram_hashes = arrays.mix(hashes[:-1] * arrays.GOLDEN_RATIO_64 + hashes[1:])
    packed = bigram_hashes << 32 | np.arange(len(bigram_hashes), dtype=np.uint64)
    run_starts = arrays.concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - n_words + 1, 0)
    )
    core_starts = (
        arrays.sliding_minimum(packed, n_candidates)[run_starts] & 0xFFFFFFFF
    ).astype(np.int64)
    bounds = arrays.run_offsets(core_starts)
    first_run = bounds[:-1]
    cores = _compute_digests(
        hashes,
        core_starts[first_run],
        np.full(len(first_run), n_words - n_candidates + 1),
    )
    return run_starts[first_run], np.diff(bounds), cores["digest_high"]
