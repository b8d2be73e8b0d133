"""Minimum bin slack packing (Gupta and Ho, 1999), computed on a histogram of item lengths.

Each window starts with the longest remaining item and is filled with the multiset of remaining
lengths that comes closest to its capacity. That pattern is reused for as many windows as the counts
allow, so the cost depends on the capacity and is nearly independent of the number of items.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class ItemGroup(NamedTuple):
    """Items of one ``size`` starting at ``first_rank``, without the first ``skip`` units of each."""

    size: int
    first_rank: int
    n_items: int
    skip: int = 0


class Placement(NamedTuple):
    """The window assignment for the next ``length`` units of each item in a group.

    Items are assigned round-robin, with indices starting at ``first_turn``. Index ``t`` maps to
    window ``first_window + t % n_windows``, at offset ``first_offset + t // n_windows * length``.
    """

    lot: ItemGroup
    length: int
    first_turn: int
    first_window: int
    n_windows: int
    first_offset: int


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of lengths, bounded by ``counts``, with the largest sum <= ``capacity``.

    Bit ``s`` of a bitset marks the sum ``s`` as reachable. Each length is added in groups of
    1, 2, 4, ... items, longest first, so that short items remain available to fill later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(
        (length for length in counts if length <= capacity), reverse=True
    ):
        n_remaining = min(counts[length], capacity // length)
        n_items = 1
        while n_remaining:
            n_items = min(n_items, n_remaining)
            steps.append((reachable, length, n_items))
            reachable |= (reachable << length * n_items) & capacity_mask
            n_remaining = n_remaining - n_items
            n_items = 2 * n_items
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, n_items in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += n_items
            total -= length * n_items
    return selected


def plan_windows(
    size_counts: Mapping[int, int], capacity: int, max_slack: int
) -> list[Placement]:
    """Assign all items to windows, given the item count for each size from 1 to ``capacity``.

    If the best fit leaves more than ``max_slack`` unused, the shortest remaining item is split:
    its head fills the gap and its tail is returned to the unplaced items.
    """
    unplaced = _UnplacedItems()
    for size, n_items in size_counts.items():
        unplaced.add(ItemGroup(size, 0, n_items))
    placements, first_window = [], 0
    while unplaced.counts:
        longest = max(unplaced.counts)
        pattern = Counter([longest])
        pattern += solve_subset_sum(unplaced.counts - pattern, capacity - longest)
        # Each slot is (item length, number of items, units used per item).
        slots = [
            (length, n_items, length)
            for length, n_items in sorted(pattern.items())[::-1]
        ]
        slack = capacity - sum(pattern.elements())
        if slack > max_slack and (remaining := unplaced.counts - pattern):
            slots.append((min(remaining), 1, slack))
            pattern[min(remaining)] += 1
        n_windows = min(
            unplaced.counts[length] // n_items for length, n_items in pattern.items()
        )
        offset = 0
        for length, n_items, used_length in slots:
            item_index = 0
            for group in unplaced.take(length, n_items * n_windows):
                placements.append(
                    Placement(
                        group, used_length, item_index, first_window, n_windows, offset
                    )
                )
                item_index += group.n_items
                unplaced.add(group._replace(skip=group.skip + used_length))
            offset += n_items * used_length
        first_window += n_windows
    return placements


class _UnplacedItems:
    """Queues of item groups awaiting placement, keyed by remaining item length."""

    def __init__(self) -> None:
        self.counts: Counter[int] = Counter()
        self._lots: dict[int, deque[ItemGroup]] = defaultdict(deque)

    def add(self, group: ItemGroup) -> None:
        if group.n_items and (length := group.size - group.skip):
            self.counts[length] += group.n_items
            self._lots[length].append(group)

    def take(self, length: int, n_items: int) -> Iterator[ItemGroup]:
        self.counts[length] -= n_items
        if not self.counts[length]:
            del self.counts[length]
        groups = self._lots[length]
        while n_items:
            group = groups.popleft()
            if (n_excess := group.n_items - n_items) > 0:
                groups.appendleft(
                    group._replace(
                        first_rank=group.first_rank + n_items, n_items=n_excess
                    )
                )
                group = group._replace(n_items=n_items)
            n_items -= group.n_items
            yield group
