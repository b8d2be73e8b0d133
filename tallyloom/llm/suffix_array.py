"""Non-recursive suffix array construction by Lyndon prefix grouping (Baier, 2016).

Phase 1 groups suffixes by their longest Lyndon prefix. It starts with one group per leading symbol
and processes the groups in descending order. When a group is processed, its prefix is final and is
appended to the prefix of each member's *previous smaller* suffix. Those suffixes are then split
into new groups immediately above their current ones.

Phase 2 sorts within each group. Ties between equal Lyndon prefixes are broken by the suffix that
follows the prefix, which is always smaller. The array is therefore scanned in ascending order, and
each suffix places the suffixes whose prefix it follows in the next free slots of their groups.

Both phases are sequential within a string, so the implementation vectorizes across strings: each
array operation advances all of them by one step.
"""

import numpy as np

from tallyloom.llm.support import arrays

END = 0


def build_suffix_arrays(symbols: np.ndarray) -> np.ndarray:
    """Build suffix arrays for concatenated strings, each ending in the smallest symbol, ``END``.

    Each string's slice of the result holds its positions in sorted suffix order.
    """
    ends = np.flatnonzero(symbols == END)
    lengths = np.diff(ends, prepend=-1)
    groups, next_smaller = _group_by_lyndon_prefix(symbols, ends, lengths)
    return _emit_groups(groups, next_smaller, ends, lengths)


def _group_by_lyndon_prefix(
    symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first slot of each position's group and the end offset of its Lyndon prefix."""
    groups = _Groups(len(symbols))
    sort_keys = (
        arrays.parent_indices(lengths) * (int(symbols.max(initial=0)) + 1) + symbols
    )
    order = np.argsort(sort_keys, kind="stable")
    offsets = arrays.run_offsets(sort_keys[order])
    groups.found(order, offsets, offsets[:-1])

    # Doubly linked list of positions in unprocessed groups. When a position is processed, its
    # neighbours either are its previous and next smaller suffixes or share its prefix.
    prev_pos = np.arange(-1, len(symbols) - 1)
    next_pos = np.arange(1, len(symbols) + 1)
    high, low = ends, ends - lengths + 1
    while (is_active := high > low).any():
        high, low = high[is_active], low[is_active]
        current_groups = groups.ending_at[high]
        members = groups.members(current_groups)
        # Adjacent members repeat the same Lyndon word and share a previous smaller suffix.
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = prev_pos[members[1:]] != members[:-1]
        runs = is_boundary.nonzero()[0]
        prev_smaller = prev_pos[members[runs[:-1]]]
        next_smaller = next_pos[members[runs[1:] - 1]]
        next_pos[prev_smaller], prev_pos[next_smaller] = next_smaller, prev_smaller
        has_prev_smaller = symbols[prev_smaller] != END
        groups.promote(
            prev_smaller[has_prev_smaller], (runs[1:] - runs[:-1])[has_prev_smaller]
        )
        high = current_groups - 1
    return groups.of, next_pos


class _Groups:
    """Groups of positions, each occupying a range of array slots and identified by its first slot.

    A group's initial members are appended to a log in ascending order. Deletion is lazy: members
    that have moved to another group are skipped on read, so removal is free.
    """

    def __init__(self, n_positions: int):
        self.of = np.empty(n_positions, np.int64)
        self.ending_at = np.empty(n_positions, np.int64)
        self._sizes = np.empty(n_positions, np.int32)
        self._log = np.empty(2 * n_positions, np.int32)
        self._log_starts = np.empty(n_positions, np.int32)
        self._log_lengths = np.empty(n_positions, np.int32)
        self._n_logged = 0

    def found(
        self, positions: np.ndarray, offsets: np.ndarray, groups: np.ndarray
    ) -> None:
        """Create one group per segment of ``positions``, using the ids in ``groups``."""
        sizes = offsets[1:] - offsets[:-1]
        self.of[positions] = groups.repeat(sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._sizes[groups] = self._log_lengths[groups] = sizes
        self._log_starts[groups] = self._n_logged + offsets[:-1]
        self._log[self._n_logged : self._n_logged + len(positions)] = positions
        self._n_logged += len(positions)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the positions that currently belong to ``groups``."""
        lengths = self._log_lengths[groups]
        positions = self._log[
            arrays.concat_ranges(self._log_starts[groups], lengths)
        ].astype(np.int64)
        return positions[self.of[positions] == groups.repeat(lengths)]

    def promote(self, positions: np.ndarray, repeats: np.ndarray) -> None:
        """Move positions to new groups at the end of their slot ranges, ordered by ``repeats``."""
        old_groups = self.of[positions]
        order = (old_groups << 31 | repeats).argsort(kind="stable")
        positions = positions[order]
        repeats = repeats[order]
        old_groups = old_groups[order]
        old_offsets = arrays.run_offsets(old_groups)
        source_groups = old_groups[old_offsets[:-1]]
        n_moved = old_offsets[1:] - old_offsets[:-1]
        self._sizes[source_groups] = n_remaining = self._sizes[source_groups] - n_moved
        # If a group becomes empty, a new group reuses its first slot and overwrites this entry.
        self.ending_at[source_groups + np.maximum(n_remaining - 1, 0)] = source_groups
        slots = arrays.concat_ranges(source_groups + n_remaining, n_moved)
        new_offsets = arrays.run_offsets(old_groups, repeats)
        self.found(positions, new_offsets, slots[new_offsets[:-1]])


def _emit_groups(
    groups: np.ndarray, next_smaller: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    n_positions = len(groups)
    next_smaller[ends] = n_positions
    dependents = np.argsort(next_smaller, kind="stable")
    n_dependents = np.bincount(next_smaller, minlength=n_positions)
    offsets = arrays.lengths_to_offsets(n_dependents)
    free_slots = np.arange(n_positions)
    suffixes = np.empty(n_positions, np.int64)
    slots = ends - lengths + 1
    suffixes[slots] = ends
    while (is_active := slots < ends).any():
        slots, ends = slots[is_active], ends[is_active]
        current = suffixes[slots]
        # Prefixes that end at the same position differ in length, so their groups are distinct.
        induced = dependents[
            arrays.concat_ranges(offsets[current], n_dependents[current])
        ]
        induced_groups = groups[induced]
        suffixes[free_slots[induced_groups]] = induced
        free_slots[induced_groups] += 1
        slots = slots + 1
    return suffixes
