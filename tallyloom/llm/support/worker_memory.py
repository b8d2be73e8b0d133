"""Cache objects across tasks in a Python worker, which Spark reuses for all later jobs."""

import ctypes
from collections.abc import Callable, Hashable
from contextlib import suppress
from typing import TypeVar

import pyarrow as pa

Kept = TypeVar("Kept")

_cache: dict[Hashable, object] = {}
_used_by_task: set[Hashable] = set()


def kept(key: Hashable, factory: Callable[[], Kept]) -> Kept:
    """Get or create a cached object, which is retained as long as consecutive tasks use it."""
    if key not in _cache:
        _cache[key] = factory()
    _used_by_task.add(key)
    return _cache[key]


def end_task() -> None:
    """Evict cache entries that the task did not use and release free memory to the OS."""
    for key in _cache.keys() - _used_by_task:
        del _cache[key]
    _used_by_task.clear()
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
