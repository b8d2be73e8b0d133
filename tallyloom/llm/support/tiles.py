"""Blocked pairwise comparison within groups, in tasks of bounded size.

Most members of a large duplicate group are already resolved (flagged ``settled``): their
relationship to each other is known without comparing them. Only unresolved members need to be
compared with every member. Members are hash-partitioned into blocks, and a tile is a pair of blocks
of which at least one is unresolved.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.support.tasks import Columns, map_groups

# Row slices of a batch for the two sides of a tile. They are equal for a block paired with itself.
Tile = tuple[slice, slice]


def map_tiles(
    members_df: DataFrame,
    group_column: str,
    id_column: str,
    block_rows: int,
    function: Callable[[pa.RecordBatch, list[Tile]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``function(batch, tiles)``. Each pair in a group is in one tile unless both are resolved.

    ``members_df`` needs a ``settled`` flag and the group's counts of resolved (``n_settled``) and
    unresolved (``n_open``) members.
    """
    n_open_blocks, n_settled_blocks = (
        F.ceil(F.col(name) / block_rows) for name in ("n_open", "n_settled")
    )
    id_hash = F.xxhash64(id_column)
    is_settled = F.col("settled")
    block = F.when(
        is_settled, n_open_blocks + F.pmod(id_hash, n_settled_blocks)
    ).otherwise(F.pmod(id_hash, n_open_blocks))
    n_paired_blocks = F.when(is_settled, n_open_blocks).otherwise(
        n_open_blocks + n_settled_blocks
    )
    tiled_df = (
        members_df.where("n_open > 0")
        .withColumns(
            {
                "block": block,
                "met": F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)),
            }
        )
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .drop("settled", "n_settled", "n_open", "met")
    )

    def process_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        blocks, low, high = (
            batch[name].to_numpy() for name in ("block", "low", "high")
        )
        left_sizes = np.add.reduceat(
            blocks == low, offsets[:-1], dtype=np.int64
        ).tolist()
        tiles = []
        for (start, end), n_left in zip(pairwise(offsets.tolist()), left_sizes):
            left = slice(start, start + n_left)
            if low[start] == high[start] and n_left > 1:
                tiles.append((left, left))
            elif 0 < n_left < end - start:
                tiles.append((left, slice(left.stop, end)))
        if tiles:
            yield from function(batch, tiles)

    return map_groups(
        tiled_df,
        [group_column, "low", "high"],
        process_tiles,
        schema,
        order=["block", id_column],
    )
