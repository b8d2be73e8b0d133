"""Text fragments: the unit used to group and compare identical byte strings.

A *window* is a substring of the minimum duplicate length. Each window selects an *anchor* (a
minimizer) among its leading positions by hash, so identical windows select the same anchor.
Consecutive windows usually share an anchor, and together they form a *fragment*. A fragment is
stored in a *frame*: a zero-padded row of bytes with the anchor in a fixed column. The last two
bytes hold the start columns of its first and last window. Identical windows therefore start in the
same column.

Fragments are grouped by their *core*, a substring common to all windows in the frame. Oversized
groups are split recursively: each third of the windows has a longer core, and the core of a single
window is the window itself.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.suffix_array import END, build_suffix_arrays
from tallyloom.llm.support import arrays
from tallyloom.llm.support.texts import sliding_uint64

_POSITION_BITS = 18
# Maximum number of windows whose anchors can be computed in one call.
SECTION_WINDOWS = 2**_POSITION_BITS - 32
_MAX_GROUP = 12
_SYMBOLS_PER_SORT = 2**19
_SEPARATOR = END + 1


@dataclass(frozen=True)
class FrameLayout:
    """Frame layout for windows of ``length`` bytes."""

    length: int

    @property
    def n_windows(self) -> int:
        """Maximum windows per frame, capped so the core still covers about half a window."""
        return max(n for n in (1, 3, 9, 27) if n <= max(1, 0.55 * self.length))

    @property
    def width(self) -> int:
        """Frame size in bytes, always a multiple of eight."""
        return (self.length + self.n_windows + 8) // 8 * 8

    def anchor_distances(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor's offset within each window of a section of text."""
        n_hashed_bytes = min(8, self.length - self.n_windows + 1)
        words = sliding_uint64(data)[: len(data) - self.length + self.n_windows]
        hashes = (
            words * (arrays.GOLDEN_RATIO_64 << np.uint64(64 - 8 * n_hashed_bytes))
        ).view(np.uint32)[1::2]
        positions = np.arange(len(hashes), dtype=np.uint32)
        packed = hashes >> _POSITION_BITS << _POSITION_BITS | positions
        minimizers = arrays.sliding_minimum(packed, self.n_windows)
        return (minimizers - positions[: len(minimizers)]).astype(np.int8)

    def cut(
        self, data: np.ndarray, starts: np.ndarray, first: np.ndarray, last: np.ndarray
    ):
        """Build frames for the fragments at ``starts``, given their first and last window columns."""
        padded = np.pad(data, (self.n_windows, self.width))
        frames = sliding_window_view(padded, self.width)[
            starts - first + self.n_windows
        ]
        return self._trimmed(frames, first, last)

    def narrow(
        self, frames: np.ndarray, n_windows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split frames every ``n_windows`` columns. Return the parts and their source rows."""
        first, last = window_column_bounds(frames)
        n_parts = last // n_windows - first // n_windows + 1
        rows = arrays.parent_indices(n_parts)
        starts = arrays.concat_ranges(first // n_windows, n_parts) * n_windows
        bounds = np.maximum(first[rows], starts), np.minimum(
            last[rows], starts + n_windows - 1
        )
        return self._trimmed(frames[rows], *bounds), rows

    def core_hashes(self, frames: np.ndarray, n_windows: int) -> np.ndarray:
        """Hash the core of each frame. Frames must already be narrowed to ``n_windows``."""
        starts = np.arange(0, self.n_windows, n_windows)
        masks = self._masks(starts + n_windows - 1, starts + self.length)
        if len(masks) > 1:
            masks = masks[frames[:, -2] // n_windows]
        return _row_hashes(frames & masks)

    def repeated(
        self, frames: np.ndarray, doc_ids: np.ndarray, n_windows: int
    ) -> np.ndarray:
        """Return a bitmask per frame of the columns whose window also occurs under a lower doc id."""
        distinct, min_doc_ids, inverse = deduplicate_frames(frames, doc_ids)
        duplicate_masks = np.zeros(len(distinct), np.int64)
        order, offsets = _group_by_hash(self.core_hashes(distinct, n_windows))
        sizes = np.diff(offsets)
        is_oversized = (sizes > _MAX_GROUP) & (n_windows > 1)
        candidate_groups = np.flatnonzero((sizes > 1) & ~is_oversized)
        # Order groups by size, since strings sorted in the same batch should have similar lengths.
        candidate_groups = candidate_groups[
            np.argsort(sizes[candidate_groups], kind="stable")
        ]
        for start, end in arrays.batch_ranges(
            sizes[candidate_groups] * self.width, _SYMBOLS_PER_SORT
        ):
            groups = candidate_groups[start:end]
            rows = order[arrays.concat_ranges(offsets[groups], sizes[groups])]
            duplicate_masks[rows] = self._by_suffix_arrays(
                distinct[rows], min_doc_ids[rows], sizes[groups]
            )
        if is_oversized.any():
            rows = order[is_oversized.repeat(sizes)]
            parts, source_rows = self.narrow(distinct[rows], n_windows // 3)
            rows = rows[source_rows]
            np.bitwise_or.at(
                duplicate_masks,
                rows,
                self.repeated(parts, min_doc_ids[rows], n_windows // 3),
            )
        return np.where(
            doc_ids > min_doc_ids[inverse],
            window_start_mask(frames),
            duplicate_masks[inverse],
        )

    def _by_suffix_arrays(
        self, frames: np.ndarray, doc_ids: np.ndarray, group_sizes: np.ndarray
    ) -> np.ndarray:
        """Find duplicate windows using a suffix array over each group's concatenated fragments.

        Identical windows are adjacent in suffix order.
        """
        first, last = window_column_bounds(frames)
        lengths = last - first + self.length + 1
        offsets = arrays.lengths_to_offsets(lengths)
        data = frames[self._masks(first, first + lengths) > 0]
        symbols = data + np.int16(_SEPARATOR + 1)
        symbols[offsets[1:] - 1] = _SEPARATOR
        symbols[offsets[np.cumsum(group_sizes)] - 1] = END
        suffixes = build_suffix_arrays(symbols)

        row_by_position = np.full(len(symbols), -1)
        n_windows = last - first + 1
        row_by_position[arrays.concat_ranges(offsets[:-1], n_windows)] = (
            arrays.parent_indices(n_windows)
        )
        starts = suffixes[row_by_position[suffixes] >= 0]
        rows = row_by_position[starts]
        run_offsets = _equal_row_offsets(sliding_window_view(data, self.length)[starts])
        min_doc_ids = np.minimum.reduceat(doc_ids[rows], run_offsets[:-1]).repeat(
            np.diff(run_offsets)
        )
        bits = (doc_ids[rows] > min_doc_ids) << (starts - offsets[rows] + first[rows])
        return np.bincount(rows, bits, len(frames)).astype(np.int64)

    def _trimmed(
        self, frames: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        frames &= self._extents.take(first * self.n_windows + last, axis=0)
        frames[:, -2], frames[:, -1] = first, last
        return frames

    @cached_property
    def _extents(self) -> np.ndarray:
        first, last = np.divmod(np.arange(self.n_windows**2), self.n_windows)
        return self._masks(first, last + self.length)

    def _masks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_masks = np.tri(self.width + 1, self.width, -1, np.uint8) * np.uint8(255)
        return prefix_masks[ends] & ~prefix_masks[starts]


def window_column_bounds(frames: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start columns of each frame's first and last window."""
    return frames[:, -2].astype(np.int64), frames[:, -1].astype(np.int64)


def window_start_mask(frames: np.ndarray) -> np.ndarray:
    """Return a bitmask per frame of the columns where a window starts."""
    first, last = window_column_bounds(frames)
    return (2 << last) - (1 << first)


def deduplicate_frames(
    frames: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct frames, the minimum doc id of each, and the inverse indices.

    Hashes are only used to group rows. A collision may list a frame twice, which is harmless.
    """
    order, _ = _group_by_hash(_row_hashes(frames))
    sorted_frames = frames.take(order, axis=0)
    run_offsets = _equal_row_offsets(sorted_frames)
    inverse = np.empty(len(frames), np.int64)
    inverse[order] = arrays.parent_indices(np.diff(run_offsets))
    return (
        sorted_frames.take(run_offsets[:-1], 0),
        np.minimum.reduceat(doc_ids[order], run_offsets[:-1]),
        inverse,
    )


def _equal_row_offsets(rows: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of identical byte rows."""
    return arrays.run_offsets(rows.view(f"S{rows.shape[1]}").ravel())


def _row_hashes(frames: np.ndarray) -> np.ndarray:
    words = frames.view(np.uint32)
    multipliers = arrays.random_uint64(words.shape[1])
    return arrays.mix(np.einsum("ij,j", words, multipliers, dtype=np.uint64))


def _group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that groups equal hashes, and the group offsets within it."""
    # Pack the indices into the low bits, because sort is many times faster than argsort.
    n_bits = len(hashes).bit_length()
    packed = np.sort(hashes << n_bits | np.arange(len(hashes), dtype=np.uint64))
    return (packed & (2**n_bits - 1)).astype(np.int64), arrays.run_offsets(
        packed >> n_bits
    )
