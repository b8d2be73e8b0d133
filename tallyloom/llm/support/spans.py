"""Utilities for merging spans and removing them from texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.support import arrays
from tallyloom.llm.support.tasks import Batches, Columns, map_batches
from tallyloom.llm.support.texts import iter_text_batches

# Spans are zero-based, half-open intervals: [start, end).
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort spans by text index and position, and merge overlapping or adjacent spans."""
    base_offsets = text_indices.astype(np.int64) << 32
    starts = np.sort(base_offsets + starts)
    ends = np.sort(base_offsets + ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def spans_column(
    n_texts: int, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a ``SPANS_TYPE`` column from sorted spans."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)), spans
    )


def total_length(column: str) -> Column:
    """Sum the span lengths in each row of a ``SPANS_TYPE`` column."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        column, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def remove_spans(
    texts_df: DataFrame, removals_df: DataFrame, in_characters: bool
) -> DataFrame:
    """Remove the byte spans in ``removals_df.removed`` from the texts, joining on ``doc_id``.

    Returns ``doc_id``, the original ``length``, the remaining ``text``, the merged ``removed``
    spans, and the other columns of ``removals_df``. With ``in_characters``, the length and spans
    are measured in code points; otherwise they are measured in bytes and the text is binary.
    """
    joined_df = texts_df.join(removals_df.hint("shuffle_hash"), "doc_id", "left")
    passthrough_schema = joined_df.drop("text", "removed").schema
    passthrough_columns = passthrough_schema.names

    def apply_removals(batches: Batches) -> Iterator[Columns]:
        for rows, texts in iter_text_batches(batches):
            spans = rows["removed"].flatten()
            n_spans = pc.list_value_length(rows["removed"]).fill_null(0).to_numpy()
            bounds = (spans.field(name).to_numpy() for name in ("start", "end"))
            text_indices, starts, ends = merge(arrays.parent_indices(n_spans), *bounds)
            offsets = texts.offsets
            starts, ends = starts + offsets[text_indices], ends + offsets[text_indices]
            boundaries = np.concatenate(
                [[0], np.column_stack([starts, ends]).ravel(), offsets[-1:]]
            )
            keep_mask = np.repeat(
                np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
            )
            n_removed = arrays.lengths_to_offsets(ends - starts)[
                np.searchsorted(starts, offsets)
            ]
            remaining = arrays.binary_column(texts.data[keep_mask], offsets - n_removed)
            if in_characters:
                continuation_positions = np.flatnonzero((texts.data & 0xC0) == 0x80)
                starts, ends, offsets = (
                    pos - np.searchsorted(continuation_positions, pos)
                    for pos in (starts, ends, offsets)
                )
            text_starts = offsets[text_indices]
            yield {
                **{name: rows[name] for name in passthrough_columns},
                "length": np.diff(offsets),
                "text": remaining,
                "removed": spans_column(
                    rows.num_rows,
                    text_indices,
                    starts - text_starts,
                    ends - text_starts,
                ),
            }

    text_type = "string" if in_characters else "binary"
    schema = f"{passthrough_schema.toNullable().toDDL()}, length bigint, text {text_type}, removed {SPANS_TYPE}"
    return map_batches(joined_df, apply_removals, schema)
