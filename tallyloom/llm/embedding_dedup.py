"""Find near-duplicate embeddings as connected components of cosine similarity within each label.

Each *pass* computes a locality-sensitive hash (LSH) key per vector from 63 random hyperplanes.
Sorting by that key tends to place similar vectors together, so each is compared with a sliding
window of its successors. Pairs that meet the threshold in double precision become edges, which are
unioned across passes.

Vectors with the same key prefix form a bucket, or *run*, and runs that exceed the window are
compared in tiles. The probability of comparing a pair therefore depends on its angle, not on key
density. Each label gets the number of passes this probability requires, then continues until eight
consecutive passes produce no merges.

A large cluster does not fit in a window, so the edges within each component are then counted
exactly. By the triangle inequality, vectors within half the threshold angle of the centroid are all
adjacent to each other; only the remaining vectors are compared with every member.

A vector has no edges if its label is null, or if it is null, empty, zero or has a null or
non-finite element. Vectors of different dimensions are never compared. Identical vectors are
adjacent and are searched as a single point. Rows are deduplicated by id, keeping the greatest
vector; rows with a null id are dropped. Empty input produces empty output. Other columns are
ignored, regardless of their names.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.support import arrays, components, corpus
from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.llm.support.tasks import Batches, Columns, map_batches, map_groups
from tallyloom.llm.support.tiles import Tile, map_tiles
from tallyloom.operators.joins import salted_join
from tallyloom.operators.ordered import OrderedRows

THRESHOLD = 0.93
WINDOW = 256
MISS_RATE = 1e-3
_KEY_BITS = 63
_KEYS_SCHEMA = "turn int, space string, key bigint, prefix bigint, point bigint"
# Passes in a round share their shuffles. Each extra pass keeps another copy of the vectors on disk.
_PASSES_PER_ROUND = 8
_WINDOWS_PER_BLOCK = 8
# Margin that protects the triangle inequality shortcut from floating-point error.
_EPSILON = 1e-9


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    window: int = WINDOW,
    miss_rate: float = MISS_RATE,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``vec_id, embedding, label`` rows and return ``vec_id, n_links, component_id, kept``.

    Each component is identified by its smallest id, and that vector is kept. ``miss_rate`` is the
    acceptable probability of missing an isolated pair whose similarity is exactly ``threshold``.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1 and window > 0):
        raise ValueError("threshold, window or miss_rate is out of range")
    prepared = _with_comparison_space(vectors)
    with ScratchTables(vectors.sparkSession, "embedding-dedup") as scratch:
        key_cols = ["space", "embedding"]
        points = scratch.store(
            prepared.dropna(subset="space")
            .groupBy(*key_cols)
            .agg(F.min("vec_id").alias("point"), F.count("*").alias("count"))
        )
        component_map = _find_components(
            points, threshold, window, miss_rate, seed, scratch
        )
        degrees = _count_edges(points, component_map, threshold, 4 * window, scratch)
        points_with_degrees = points.join(degrees, "point", "left")
        clustered = salted_join(
            prepared.dropna(subset="space"),
            points_with_degrees,
            key_cols,
            points,
            F.col("vec_id"),
        )
        clustered = clustered.unionByName(
            prepared.where("space IS NULL"), allowMissingColumns=True
        )
        component_id = F.coalesce("component_id", "point", "vec_id")
        n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("count", F.lit(1)) - 1
        return scratch.result(
            clustered.select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
        )


def _dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _with_comparison_space(vectors: DataFrame) -> DataFrame:
    """Add ``space``, a blocking key of dimension and label; null if a vector cannot be compared."""
    df = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label"
    )
    df = corpus.deduplicate_by_id(df.dropna(subset="vec_id"), "vec_id", "embedding")
    # Rejects zero and non-finite vectors: log(0) is null, and Spark orders NaN above infinity.
    is_valid = F.log(_dot("embedding", "embedding")) < math.inf
    space = F.concat(
        F.size("embedding").cast("string"), F.lit(":"), F.col("label").cast("string")
    )
    return df.select("vec_id", "embedding", F.when(is_valid, space).alias("space"))


def _find_components(
    points: DataFrame,
    threshold: float,
    window: int,
    miss_rate: float,
    seed: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Run LSH passes and return the connected components. Each space converges independently."""
    size, n_bits = F.col("count"), F.col("n_bits")
    # Prefix length that would split uniformly distributed keys into runs of half a window.
    prefix_bits = F.when(
        size > window + 1, F.ceil(F.log2(2 * size / window))
    ).otherwise(0)
    spaces = points.groupBy("space").count()
    spaces = scratch.store(
        spaces.withColumns({"n_bits": prefix_bits, "n_merged": F.lit(0)})
    )
    component_map = points.sparkSession.createDataFrame([], components.EDGES_SCHEMA)
    for first_pass in count(0, _PASSES_PER_ROUND):
        max_bits = spaces.agg(F.max(n_bits)).first()[0]
        if max_bits is None:
            return component_map
        passes = range(first_pass, first_pass + (_PASSES_PER_ROUND if max_bits else 1))
        bits_per_space = spaces.select("space", "n_bits")
        active_points = salted_join(
            points, bits_per_space, ["space"], spaces, F.col("point"), "inner"
        )
        keys = scratch.store(
            map_batches(active_points, partial(_project, passes, seed), _KEYS_SCHEMA)
        )
        edges = _find_window_edges(points, keys, threshold, window)
        component_map = components.connected_components(
            edges.union(component_map), scratch
        )
        if not max_bits:
            return component_map
        component_map = _connect_long_runs(
            points, keys, component_map, threshold, window, scratch
        )
        merged = points.join(
            component_map, F.col("point") == F.col("node"), "left_semi"
        )
        merged = merged.groupBy("space").agg(F.count("*").alias("n_merged"))
        progress = spaces.withColumnRenamed("n_merged", "n_before").join(
            merged, "space", "left"
        )
        exceeds_miss_rate = (
            _miss_probability(n_bits, threshold, passes.stop) > miss_rate
        )
        needs_more_passes = (n_bits > 0) & (
            exceeds_miss_rate | (F.col("n_merged") > F.col("n_before"))
        )
        remaining_spaces = scratch.store(
            progress.fillna(0).where(needs_more_passes).drop("n_before")
        )
        scratch.release(keys, spaces)
        spaces = remaining_spaces


def _miss_probability(n_bits: Column, threshold: float, n_passes: int) -> Column:
    """Return the probability that a pair exactly at the threshold shares no run in any pass."""
    return (1 - F.pow(F.lit(1 - math.acos(threshold) / math.pi), n_bits)) ** n_passes


def _find_window_edges(
    points: DataFrame, keys: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Rank only the keys, then join and compare the vectors in blocks that overlap by a window."""
    ordered = OrderedRows.of(keys.drop("prefix"), ["turn", "space"], ["key", "point"])
    ranked = ordered.scan({"rank": F.lit(1)})
    block_size = _WINDOWS_PER_BLOCK * window
    rank = F.col("rank")
    first_block = F.floor(F.greatest(rank - window, F.lit(0)) / block_size)
    blocks = F.sequence(first_block, F.floor(rank / block_size))
    block_members = (
        ranked.rows()
        .select("turn", "point", "rank", F.explode(blocks).alias("block"))
        .join(
            points.select("point", "space", "embedding").hint("shuffle_hash"), "point"
        )
    )
    compare = partial(_compare_neighbours, threshold, window)
    return map_groups(
        block_members,
        ["turn", "space", "block"],
        compare,
        components.EDGES_SCHEMA,
        ["rank"],
    )


def _connect_long_runs(
    points: DataFrame,
    keys: DataFrame,
    component_map: DataFrame,
    threshold: float,
    window: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Merge components using an all-pairs comparison within runs that exceed the window.

    Pairs within a run's largest component are skipped because they are already connected.
    """
    run_assignments = keys.select(
        F.concat_ws(":", "turn", "prefix", "space").alias("run"), "point"
    )
    run_assignments = components.with_component(run_assignments, "point", component_map)
    agg_exprs = (
        F.sum("count").alias("count"),
        F.max("count").alias("n_settled"),
        F.max_by("component_id", F.struct("count", "component_id")).alias("largest"),
    )
    runs = (
        run_assignments.groupBy("run", "component_id")
        .count()
        .groupBy("run")
        .agg(*agg_exprs)
    )
    runs = runs.withColumn("n_open", F.col("count") - F.col("n_settled"))
    runs = scratch.store(
        runs.where((F.col("count") > window + 1) & (F.col("n_open") > 0))
    )
    if not runs.isEmpty():
        members = (
            salted_join(
                run_assignments,
                runs.drop("count"),
                ["run"],
                runs,
                F.col("point"),
                "inner",
            )
            .withColumn("settled", F.col("component_id") == F.col("largest"))
            .drop("largest")
            .join(points.select("point", "embedding").hint("shuffle_hash"), "point")
        )
        find_edges = partial(_find_edges_in_tiles, threshold)
        edges = map_tiles(
            members, "run", "point", 4 * window, find_edges, components.EDGES_SCHEMA
        )
        component_map = components.connected_components(
            edges.union(component_map), scratch
        )
    scratch.release(runs)
    return component_map


def _project(passes: Sequence[int], seed: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            unit_vectors = _unit_vectors(rows["embedding"])
            for pass_index in passes:
                hyperplanes = np.random.default_rng([seed, pass_index]).standard_normal(
                    (dim, _KEY_BITS)
                )
                keys = (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(_KEY_BITS))
                yield {
                    "turn": np.full(len(unit_vectors), pass_index),
                    "space": rows["space"],
                    "key": keys,
                    "prefix": keys >> (_KEY_BITS - rows["n_bits"].to_numpy()),
                    "point": rows["point"],
                }


def _compare_neighbours(
    threshold: float, window: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Compare neighbours in each block, emitting one edge per matched point, not per pair."""
    for start, end in pairwise(offsets):
        unit_vectors = _unit_vectors(batch["embedding"][start:end])
        ids = batch["point"][start:end].to_numpy()
        matches = []
        for window_start in range(0, len(unit_vectors), window):
            similarities = (
                unit_vectors[window_start : window_start + window]
                @ unit_vectors[window_start : window_start + 2 * window].T
            )
            pairs = window_start + np.array((similarities >= threshold).nonzero())
            matches.append(
                pairs[:, (pairs[0] < pairs[1]) & (pairs[1] <= pairs[0] + window)]
            )
        yield components.contract(*ids[np.concatenate(matches, axis=1)])


def _find_edges_in_tiles(
    threshold: float, batch: pa.RecordBatch, tiles: list[Tile]
) -> Iterator[Columns]:
    roots = batch["component_id"].to_numpy()
    for left, right in tiles:
        left_vectors, right_vectors = (
            _unit_vectors(batch["embedding"][side]) for side in (left, right)
        )
        is_cross_component = roots[left, None] != roots[right]
        left_indices, right_indices = (
            is_cross_component & (left_vectors @ right_vectors.T >= threshold)
        ).nonzero()
        yield components.contract(
            roots[left][left_indices], roots[right][right_indices]
        )


def _count_edges(
    points: DataFrame,
    component_map: DataFrame,
    threshold: float,
    block_rows: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the ``component_id`` and ``n_links`` to other points for each connected ``point``."""
    roots = component_map.select("other", "other").distinct()
    members = (
        component_map.union(roots)
        .toDF("point", "component_id")
        .join(points.drop("space"), "point")
    )
    members = scratch.store(
        members.withColumn("norm", F.sqrt(_dot("embedding", "embedding")))
    )
    coordinates = members.select(
        "component_id", "norm", F.posexplode("embedding").alias("axis", "value")
    )
    agg_exprs = F.sum(F.col("value") / F.col("norm")).alias("total"), F.count(
        "*"
    ).alias("count")
    centroid = F.sort_array(F.collect_list(F.struct("axis", "total")))["total"]
    centroids = scratch.store(
        coordinates.groupBy("component_id", "axis")
        .agg(*agg_exprs)
        .groupBy("component_id")
        .agg(centroid.alias("centre"), F.max("count").alias("count"))
    )

    def with_component_columns(df: DataFrame, component_stats: DataFrame) -> DataFrame:
        return salted_join(
            df, component_stats, ["component_id"], centroids, F.col("point")
        )

    min_projection = (math.cos(math.acos(threshold) / 2) + _EPSILON) * F.col("norm")
    is_central = _dot("embedding", "centre") > min_projection * F.sqrt(
        _dot("centre", "centre")
    )
    members_with_centroid = with_component_columns(members, centroids.drop("count"))
    flagged = members_with_centroid.withColumn("settled", is_central)
    flagged = scratch.store(flagged.drop("centre", "norm"))
    component_sizes = flagged.groupBy("component_id").agg(
        F.count_if("settled").alias("n_settled"),
        F.count_if(~F.col("settled")).alias("n_open"),
        F.sum(F.when(F.col("settled"), F.col("count"))).alias("n_central"),
    )
    flagged = scratch.store(with_component_columns(flagged, component_sizes))
    n_central_links = (F.col("n_central") - F.col("count")).alias("n_links")
    central_degrees = flagged.where("settled").select(
        "point", "component_id", n_central_links
    )
    schema = "point bigint, component_id bigint, n_links bigint"
    count_in_tiles = partial(_count_edges_in_tiles, threshold)
    tile_degrees = map_tiles(
        flagged, "component_id", "point", block_rows, count_in_tiles, schema
    )
    grouped = central_degrees.union(tile_degrees).groupBy("point", "component_id")
    return grouped.agg(F.sum("n_links").alias("n_links"))


def _count_edges_in_tiles(
    threshold: float, batch: pa.RecordBatch, tiles: list[Tile]
) -> Iterator[Columns]:
    weights = batch["count"].to_numpy()
    n_links = np.zeros(batch.num_rows, np.int64)
    for left, right in tiles:
        left_vectors, right_vectors = (
            _unit_vectors(batch["embedding"][side]) for side in (left, right)
        )
        adjacency = left_vectors @ right_vectors.T >= threshold
        if left == right:
            adjacency = np.triu(adjacency, 1)
        n_links[left] += adjacency @ weights[right]
        n_links[right] += weights[left] @ adjacency
    yield {
        "point": batch["point"],
        "component_id": batch["component_id"],
        "n_links": n_links,
    }


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = arrays.column_to_matrix(column).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
