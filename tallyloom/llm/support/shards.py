"""Shuffle billions of small records as compressed blocks of NumPy structured arrays.

One Spark row per word, or per few bytes of text, takes several times the size of the text in
shuffle space and costs far more in time. Instead, each task sorts its records by shard and emits
one row per shard. Spark partitions, sorts, spills and retries these rows as usual.

A large corpus has more shards than a task has records, which would leave one record per block. In
that case records are first shuffled by shard range, then combined across tasks and repartitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.support import arrays
from tallyloom.llm.support.tasks import Batches, Columns, map_batches

SCHEMA = "shard bigint, block binary"
# Maximum number of shards, or shard ranges, that records are partitioned into in one step.
FAN_OUT = 2**12
_BLOCK_RECORDS = 2**16
_RECORDS_PER_RELAY = 2**19
_MIN_PASS_BYTES = 32 * 2**20


def count_passes(n_bytes: int, max_passes: int) -> int:
    """Return how many passes to split a shuffle of ``n_bytes`` of text into to limit disk usage."""
    return max(1, min(max_passes, math.ceil(n_bytes / _MIN_PASS_BYTES)))


def records(dtype: np.dtype, count: int, /, **fields: np.ndarray | int) -> np.ndarray:
    """Create ``count`` records with the given field values and all other fields set to zero."""
    result = np.zeros(count, dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def concatenate(chunks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate record arrays into a single array."""
    # Viewing records as raw bytes copies them whole instead of field by field.
    return np.concatenate(
        [np.zeros(0, np.uint8), *(c.view(np.uint8) for c in chunks)]
    ).view(dtype)


def rebatch(chunks: Iterable[np.ndarray], count: int) -> Iterator[np.ndarray]:
    """Coalesce small record arrays into batches of about ``count`` records."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= count:
            batch = concatenate(buffer, chunk.dtype)
            buffer = []
            n_buffered = 0
            yield batch
    if n_buffered:
        yield concatenate(buffer, buffer[0].dtype)


def deal(data: np.ndarray, shards: np.ndarray | int, by_byte: bool = False) -> Columns:
    """Partition records by shard into ``SCHEMA`` rows, to be routed by :meth:`Shards.dealt`.

    Blocks use a columnar layout, which compresses repeated values well. With ``by_byte`` they are
    byte-shuffled (all first bytes, then all second bytes, etc.) to suit small or sorted numbers.
    """
    shards = np.broadcast_to(shards, len(data))
    widths = _range_widths(int(np.ptp(shards)) + 1 if len(data) else 1)
    if widths:
        data = _with_shard_address(data, shards)
        shards = shards - shards % widths[0]
    header = bytes([by_byte, bool(widths)])
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order]
    compressor = zstandard.ZstdCompressor(level=1)
    target_shards, blocks = [], []
    for shard_start, shard_end in pairwise(arrays.run_offsets(shards).tolist()):
        for start in range(shard_start, shard_end, _BLOCK_RECORDS):
            block = data.take(order[start : min(shard_end, start + _BLOCK_RECORDS)])
            if by_byte:
                payload = block.view(np.uint8).reshape(len(block), -1).T.tobytes()
            else:
                payload = b"".join(block[name].tobytes() for name in block.dtype.names)
            target_shards.append(int(shards[shard_start]))
            blocks.append(header + compressor.compress(payload))
    return {"shard": target_shards, "block": blocks}


@dataclass(frozen=True)
class Shards:
    """A DataFrame of ``SCHEMA`` rows whose blocks contain records of type ``dtype``."""

    rows: DataFrame
    dtype: np.dtype

    @classmethod
    def dealt(cls, rows: DataFrame, dtype: np.dtype, n_shards: int) -> Shards:
        """Route :func:`deal` output to its shards. Each power of ``FAN_OUT`` adds a shuffle."""
        n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        for width in _range_widths(n_shards):
            # Salt each range by source partition. A retried task may produce different block
            # boundaries, but still routes each record to the same destination.
            salt = F.spark_partition_id() % math.ceil(4 * n_tasks * width / n_shards)
            ranges = rows.withColumns({"side": F.lit(0), "lane": salt}).repartition(
                "shard", "lane"
            )
            rows = map_batches(
                ranges.sortWithinPartitions("shard"),
                partial(_route_records, dtype),
                SCHEMA,
            )
        return cls(rows, dtype)

    @classmethod
    def union(cls, dfs: Sequence[DataFrame], dtype: np.dtype) -> Shards:
        """Union several DataFrames of record blocks."""
        return cls(reduce(DataFrame.union, dfs), dtype)

    def map(
        self,
        function: Callable[[int, np.ndarray], Iterable[Columns]],
        schema: str = SCHEMA,
    ) -> DataFrame:
        """Apply ``function(shard, records)`` without a shuffle. It may receive partial shards."""
        dtype = self.dtype

        def map_partition(batches: Batches) -> Iterator[Columns]:
            for shard, rows in groupby(_unpack_blocks(batches, [dtype]), itemgetter(0)):
                yield from function(shard, concatenate(map(itemgetter(2), rows), dtype))

        return map_batches(
            self.rows.withColumn("side", F.lit(0)), map_partition, schema
        )

    def reduce(
        self,
        function: Callable[[int, Iterator[np.ndarray]], Iterable[Columns]],
        schema: str = SCHEMA,
    ) -> DataFrame:
        """Shuffle by shard and stream each shard's blocks through ``function(shard, blocks)``."""
        dtype = self.dtype

        def reduce_partition(batches: Batches) -> Iterator[Columns]:
            for shard, rows in groupby(_unpack_blocks(batches, [dtype]), itemgetter(0)):
                yield from function(shard, map(itemgetter(2), rows))

        return map_batches(_shuffle_by_shard(self), reduce_partition, schema)

    def join(
        self,
        table: Shards,
        function: Callable[[int, np.ndarray, Iterator[np.ndarray]], Iterable[Columns]],
        schema: str = SCHEMA,
    ) -> DataFrame:
        """Like :meth:`reduce`, but cogroup ``table`` and call ``function(shard, entries, blocks)``.

        ``entries`` holds the records of the matching shard of ``table``, sorted by ``key``.
        """
        dtypes = [table.dtype, self.dtype]

        def join_partition(batches: Batches) -> Iterator[Columns]:
            for shard, rows in groupby(_unpack_blocks(batches, dtypes), itemgetter(0)):
                entries = np.zeros(0, dtypes[0])
                for side, side_rows in groupby(rows, itemgetter(1)):
                    blocks = map(itemgetter(2), side_rows)
                    if side == 0:
                        entries = concatenate(blocks, dtypes[0])
                        entries = entries.take(
                            np.argsort(entries["key"], kind="stable")
                        )
                    else:
                        yield from function(shard, entries, blocks)

        return map_batches(_shuffle_by_shard(table, self), join_partition, schema)


def top_keys_by_count(counts: DataFrame, min_count: float, limit: int) -> np.ndarray:
    """Return up to ``limit`` keys with a total ``count`` of at least ``min_count``, highest first."""
    totals = counts.groupBy("key").agg(F.sum("count").alias("count"))
    top = (
        totals.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "key")
        .limit(limit)
    )
    return top.toArrow()["key"].to_numpy().view(np.uint64)


def _range_widths(n_shards: int) -> list[int]:
    """Return the shard range width for each intermediate routing step, widest first."""
    widths, width = [], FAN_OUT
    while width < n_shards:
        widths, width = [width, *widths], width * FAN_OUT
    return widths


def _dtype_with_address(dtype: np.dtype) -> np.dtype:
    return np.dtype([*dtype.descr, ("address", "i8")])


def _with_shard_address(data: np.ndarray, shards: np.ndarray | int) -> np.ndarray:
    fields = {name: data[name] for name in data.dtype.names}
    return records(_dtype_with_address(data.dtype), len(data), **fields, address=shards)


def _route_records(dtype: np.dtype, batches: Batches) -> Iterator[Columns]:
    """Repartition the records of each shard range into narrower ranges or their final shards."""
    for first_shard, rows in groupby(
        _unpack_blocks(batches, [dtype], in_ranges=True), itemgetter(0)
    ):
        blocks = (
            _with_shard_address(block, first_shard) if block.dtype == dtype else block
            for _, _, block in rows
        )
        for chunk in rebatch(blocks, _RECORDS_PER_RELAY):
            data = records(
                dtype, len(chunk), **{name: chunk[name] for name in dtype.names}
            )
            yield deal(data, chunk["address"])


def _shuffle_by_shard(*sides: Shards) -> DataFrame:
    tagged_dfs = [
        side.rows.withColumn("side", F.lit(index)) for index, side in enumerate(sides)
    ]
    union_df = reduce(DataFrame.unionByName, tagged_dfs)
    return union_df.repartition("shard").sortWithinPartitions("shard", "side")


def _unpack_blocks(
    batches: Batches, dtypes: Sequence[np.dtype], in_ranges: bool = False
) -> Iterator[tuple[int, int, np.ndarray]]:
    decompressor = zstandard.ZstdDecompressor()
    addressed_dtypes = list(map(_dtype_with_address, dtypes))
    for batch in batches:
        rows = zip(
            batch["shard"].to_pylist(), batch["side"].to_pylist(), batch["block"]
        )
        for shard, side, block in rows:
            buffer = block.as_buffer()
            by_byte = bool(buffer[0])
            is_range = bool(buffer[1])
            if is_range and not in_ranges:
                raise ValueError(
                    "records have not reached their shards; use Shards.dealt"
                )
            dtype = addressed_dtypes[side] if is_range else dtypes[side]
            yield shard, side, _deserialize_records(
                decompressor.decompress(buffer[2:]), dtype, by_byte
            )


def _deserialize_records(payload: bytes, dtype: np.dtype, by_byte: bool) -> np.ndarray:
    count = len(payload) // dtype.itemsize
    if by_byte:
        return (
            np.frombuffer(payload, np.uint8).reshape(-1, count).T.flatten().view(dtype)
        )
    result = np.empty(count, dtype)
    for name, (field_dtype, offset) in dtype.fields.items():
        if field_dtype.itemsize:
            result[name] = np.frombuffer(payload, field_dtype, count, offset * count)
    return result
