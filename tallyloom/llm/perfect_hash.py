"""Minimal perfect hashing using hash-and-displace: maps n distinct keys to slots 0 to n - 1.

Keys are hashed into buckets with an average size of two. Each bucket stores a *pilot*: the index of
a hash function that maps its keys to slots without collisions. Single-key buckets take any free
slot, encoded as a negative pilot. A lookup reads one pilot, and storage is two bytes per key.
"""

from itertools import count

import numpy as np

from tallyloom.llm.support import arrays

PILOT_DTYPE = np.dtype("<i4")


def count_buckets(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // 2 + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket index, which is also the index of its pilot."""
    return (arrays.mix(keys) % np.uint64(count_buckets(n_keys))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. An unknown key collides with a known key."""
    hashes = arrays.mix(
        keys.astype(np.uint64) + (pilots + 1).astype(np.uint64) * arrays.GOLDEN_RATIO_64
    )
    return np.where(pilots < 0, ~pilots, (hashes % np.uint64(n_keys)).astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct 64-bit ``keys``.

    The largest buckets are placed first, while most slots are still free. Each pilot is tried on
    all pending buckets of the same size at once.
    """
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("the keys of a perfect hash must differ")
    buckets = compute_buckets(keys, n_keys)
    sizes = np.bincount(buckets, minlength=count_buckets(n_keys))
    keys_by_bucket = keys[np.argsort(buckets, kind="stable")]
    offsets = arrays.lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in count():
            if not len(pending):
                break
            bucket_keys = keys_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = compute_slots(bucket_keys, np.array([pilot]), n_keys)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            is_collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~is_occupied[slots]
            ).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            pilots[pending[is_collision_free]] = pilot
            pending = pending[~is_collision_free]
    pilots[sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
