"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.llm.support.tasks import Columns, map_groups
from tallyloom.operators.joins import salted_join

EDGES_SCHEMA = "node bigint, other bigint"
EDGES_PER_TASK = 2**19


def connected_components(
    edges: DataFrame, scratch: ScratchTables, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its component's minimum node, ``other``. The minimum itself has no row.

    ``edges`` has the same two columns, with endpoints in either order, so a result can be extended
    with more edges later. Each iteration first contracts bounded-size partitions of the edges
    locally. A large-star and a small-star step (Kiveris et al., 2014) then shorten the paths that
    cross partitions.
    """
    edges = scratch.store(edges.select("node", "other"))
    while True:
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        partitioned = edges.withColumn(
            "share", F.pmod(F.xxhash64("node", "other"), F.lit(n_partitions))
        )
        stars = scratch.store(
            map_groups(partitioned, ["share"], _contract_groups, EDGES_SCHEMA)
        )
        scratch.release(edges)
        if n_partitions == 1 or _are_disjoint_stars(stars):
            return stars
        large_star_edges = scratch.store(_large_star(stars))
        edges = scratch.store(_small_star(large_star_edges))
        scratch.release(stars, large_star_edges)


def with_component(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``df``. An isolated node is its own component."""
    labels = components.select(
        F.col("node").alias(id_column), F.col("other").alias("component_id")
    )
    labelled = df.join(labels, id_column, "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", id_column))


def contract(src_ids: np.ndarray, dst_ids: np.ndarray) -> Columns:
    """Contract an in-memory graph to one edge from each non-root node to its component minimum."""
    node_ids, endpoints = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    src = endpoints[: len(src_ids)]
    dst = endpoints[len(src_ids) :]
    parent = np.arange(len(node_ids))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    is_non_root = parent != np.arange(len(node_ids))
    return {"node": node_ids[is_non_root], "other": node_ids[parent[is_non_root]]}


def _contract_groups(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
    src_ids = batch["node"].to_numpy()
    dst_ids = batch["other"].to_numpy()
    for start, end in pairwise(offsets):
        yield contract(src_ids[start:end], dst_ids[start:end])


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every leaf is attached to exactly one centre and is not itself a centre."""
    leaves_and_centres = stars.select("node").union(stars.select("other").distinct())
    return not leaves_and_centres.groupBy("node").count().where("count > 1").count()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("least"), F.count("*").alias("count")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).select(
        F.col("node").alias("other"), "least"
    )
    joined = salted_join(
        edges, min_neighbours, ["other"], edges.groupBy("other").count(), F.col("node")
    )
    return joined.select("node", F.coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    joined = salted_join(
        edges, min_neighbours.drop("count"), ["node"], min_neighbours, F.col("other")
    )
    node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined.select(node.alias("node"), F.col("least").alias("other")).distinct()
