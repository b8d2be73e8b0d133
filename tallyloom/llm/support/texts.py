"""Vectorized word splitting and hashing for batches of texts stored in a single byte array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.support import arrays

# Process texts in batches of this size so that temporary arrays fit in the CPU caches.
BATCH_BYTES = 2**20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
    batch_bytes: int = BATCH_BYTES,
    row_bytes: int = 64,
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield rows and their ``text`` column in batches of about ``batch_bytes``, keeping texts whole.

    Each row adds ``row_bytes`` of overhead, which also bounds the row count when texts are short.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in arrays.batch_ranges(lengths + row_bytes, batch_bytes):
            rows = batch.slice(start, end - start)
            yield rows, Texts.of(rows["text"])


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``WHITE_SPACE``."""
    return ((data >= 9) & (data <= 13)) | (data == 32)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def lower_case(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(self.data + is_upper * np.uint8(32), self.offsets)

    def words(self) -> Words:
        """Split the texts into words on ASCII whitespace."""
        is_word_byte = ~is_white_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` starts at word index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span by summing the hashes of its eight-byte blocks."""
    windows = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        blocks = windows[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
        return arrays.mix(blocks + n_remaining.view(np.uint64) * arrays.GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], n_extra) + 8 * arrays.concat_ranges(
        1, n_extra
    )
    extra_hashes = hash_blocks(
        positions, np.repeat(ends[long_spans], n_extra) - positions
    )
    hashes[long_spans] += arrays.segment_sums(
        extra_hashes, arrays.lengths_to_offsets(n_extra)
    )
    return hashes
