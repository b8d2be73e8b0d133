"""Keyword extraction by centrality: weighted PageRank on the word co-occurrence graph.

This is TextRank (Mihalcea and Tarau, 2004) with a window of two words.
"""

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import adjacent_pairs, words
from tallyloom.operators.joins import (
    MAX_BROADCAST_BYTES,
    lookup_join,
    build_hot_key_filter,
    salted_join,
)
from tallyloom.operators.partitioning import pin_partitions
from tallyloom.operators.stop_list import StopList
from tallyloom.scratch import materialize

logger = logging.getLogger(__name__)

# Maximum number of scores (16 bytes each) to broadcast per iteration. The rest are shuffled.
MAX_BROADCAST_WORDS = 2_000_000

# When scores are shuffled, a word's edges are sharded if its degree exceeds this.
LINKS_PER_SHARD = 100_000

# Estimated broadcast size of a (word, id) row, excluding the word's own bytes.
_NODE_BYTES = 32

_ITERATIONS_PER_CHECKPOINT = 5


def word_links(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Count adjacent pairs of different words, after stop word removal, as ``low, high, weight``."""
    tokenized = stop_list.keep_words(texts.select("text"), words(F.col("text")))
    return (
        tokenized.select(F.inline(adjacent_pairs(F.col("kept"))).alias("one", "other"))
        .where(F.col("one") != F.col("other"))
        .groupBy(
            F.least("one", "other").alias("low"),
            F.greatest("one", "other").alias("high"),
        )
        .agg(F.count("*").alias("weight"))
    )


def rank_words(
    links: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Run PageRank and return ``word, strength, score`` for every linked word.

    Scores start at 1 and their mean is preserved. ``strength`` is the sum of a word's link weights.
    The links are partitioned once; each iteration broadcasts or shuffles only the scores.
    """
    links = materialize(links, "word-links")
    nodes = materialize(
        links.select(F.explode(F.array("low", "high")).alias("word"), "weight")
        .groupBy("word")
        .agg(F.sum("weight").alias("strength"), F.count("*").alias("degree"))
        .withColumn("node", F.monotonically_increasing_id()),
        "linked-words",
    )
    n_words, word_bytes = nodes.agg(F.count("*"), F.sum(F.octet_length("word"))).first()
    node_bytes = _NODE_BYTES * n_words + (word_bytes or 0)
    if n_words <= max_broadcast_words:
        graph = _BroadcastGraph(_build_edges(links, nodes, node_bytes))
    else:
        is_common = build_hot_key_filter(
            nodes, "word", "degree", F.lit(1), max_broadcast_words
        )
        signed_id = F.when(is_common, F.col("node")).otherwise(-1 - F.col("node"))
        nodes = nodes.withColumn("node", signed_id)
        graph = _HybridGraph(
            _build_edges(links, nodes, node_bytes), nodes, links_per_shard
        )

    scores = nodes.select("node", "strength", "degree", F.lit(1.0).alias("score"))
    try:
        for iteration in range(1, iterations + 1):
            contribs = scores.withColumn("share", F.col("score") / F.col("strength"))
            score = (1 - damping + damping * F.col("received")).alias("score")
            scores = graph.pass_on(contribs).select("node", "strength", "degree", score)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores, "word-scores")
                logger.info(
                    "Scored %d words in %d of %d iterations",
                    n_words,
                    iteration,
                    iterations,
                )
    finally:
        graph.release()
    return nodes.join(scores.select("node", "score"), "node").select(
        "word", "strength", "score"
    )


class _BroadcastGraph:
    """Graph with edges partitioned by target and broadcast scores, so iterations need no shuffle.

    Skew is limited: no word has more edges than there are sources, which the broadcast limit caps.
    """

    def __init__(self, edges: DataFrame):
        by_target = edges.repartition("target").sortWithinPartitions("node")
        self.edges = by_target.persist(StorageLevel.MEMORY_AND_DISK)

    def pass_on(self, contribs: DataFrame) -> DataFrame:
        return _sum_by_target(
            self.edges.join(F.broadcast(contribs.select("node", "share")), "node")
        )

    def release(self) -> None:
        self.edges.unpersist()


class _ShardedGraph:
    """Graph partitioned by source. A hub's edges are sharded and its score replicated per shard."""

    def __init__(self, edges: DataFrame, nodes: DataFrame, links_per_shard: int):
        self._n_shards = F.ceil(F.col("degree") / links_per_shard)
        hubs = nodes.where(F.col("degree") > links_per_shard).select("node", "degree")
        shard = F.coalesce(F.pmod(F.hash("target"), self._n_shards), F.lit(0))
        self.edges = (
            lookup_join(edges, hubs, ["node"], "left")
            .select("node", shard.alias("shard"), "target", "weight")
            .repartition("node", "shard")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    def pass_on(self, contribs: DataFrame) -> DataFrame:
        shards = F.explode(F.sequence(F.lit(0), self._n_shards - 1)).alias("shard")
        replicated = contribs.select("node", shards, "share")
        return _sum_by_target(
            self.edges.join(replicated.hint("shuffle_hash"), ["node", "shard"])
        )


class _HybridGraph:
    """Graph with too many words to broadcast. The lowest-degree words have negative ids.

    Only their scores, and the sums over their few outgoing edges, are shuffled.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame, links_per_shard: int):
        self._is_rare = is_rare = F.col("node") < 0
        edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
        self._common = _BroadcastGraph(edges.where(~is_rare))
        self._rare = _ShardedGraph(
            edges.where(is_rare), nodes.where(is_rare), links_per_shard
        )
        self._cached_shares: list[DataFrame] = []
        try:
            # Populate both subgraph caches so the full edge list can be unpersisted.
            self._common.edges.count()
            self._rare.edges.count()
        finally:
            edges.unpersist()

    def pass_on(self, contribs: DataFrame) -> DataFrame:
        # Both subgraphs read the contributions. Without pinning, the plan doubles every iteration.
        self._cached_shares.append(contribs.persist(StorageLevel.MEMORY_AND_DISK))
        contribs = pin_partitions(contribs)
        if len(self._cached_shares) > 1:
            self._cached_shares.pop(0).unpersist()
        common = self._common.pass_on(contribs.where(~self._is_rare)).alias("common")
        rare = self._rare.pass_on(contribs.where(self._is_rare)).alias("rare")
        sums = (
            (F.zeroifnull(f"common.{name}") + F.zeroifnull(f"rare.{name}")).alias(name)
            for name in ("strength", "degree", "received")
        )
        return common.join(rare.hint("shuffle_hash"), "node", "full").select(
            "node", *sums
        )

    def release(self) -> None:
        for cached in (*self._cached_shares, self._common.edges, self._rare.edges):
            cached.unpersist()


def _sum_by_target(edges: DataFrame) -> DataFrame:
    """Sum the weighted source ``share`` of each ``node``'s incoming edges into ``received``."""
    # Links are undirected, so a word's incoming edges also give its strength and degree.
    return edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("strength"),
        F.count("*").alias("degree"),
        F.sum(F.col("share") * F.col("weight")).alias("received"),
    )


def _build_edges(links: DataFrame, nodes: DataFrame, node_bytes: int) -> DataFrame:
    """Convert each link into two directed edges, replacing its words with their node ids.

    Ids of the highest-degree words are broadcast. Only links involving other words are shuffled.
    """
    if node_bytes <= MAX_BROADCAST_BYTES:
        with_ids = _with_broadcast_ids(links, nodes, "inner")
    else:
        row_bytes = _NODE_BYTES + F.octet_length("word")
        common = nodes.where(
            build_hot_key_filter(
                nodes, "word", "degree", row_bytes, MAX_BROADCAST_BYTES
            )
        )
        joined = _with_broadcast_ids(links, common, "left")
        has_low = F.col("low_id").isNotNull()
        has_high = F.col("high_id").isNotNull()
        with_low = _with_shuffled_id(joined.where(~has_low), nodes, "low", "high")
        rare_links = joined.where(has_low & ~has_high).drop("low").unionByName(with_low)
        rare_links = _with_shuffled_id(rare_links, nodes, "high", "low_id")
        with_ids = (
            joined.where(has_low & has_high).drop("low", "high").unionByName(rare_links)
        )
    both_directions = F.stack(F.lit(2), "low_id", "high_id", "high_id", "low_id")
    return with_ids.select(both_directions.alias("node", "target"), "weight")


def _with_broadcast_ids(links: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    for end in ("low", "high"):
        links = links.join(F.broadcast(_select_node_ids(nodes, end)), end, how)
    return links


def _with_shuffled_id(
    links: DataFrame, nodes: DataFrame, end: str, salt_col: str
) -> DataFrame:
    """Replace the word in column ``end`` with its node id, salting hot keys by ``salt_col``."""
    key_counts = nodes.select(F.col("word").alias(end), F.col("degree").alias("count"))
    joined = salted_join(
        links.drop(f"{end}_id"),
        _select_node_ids(nodes, end),
        [end],
        key_counts,
        F.col(salt_col),
    )
    return joined.drop(end)


def _select_node_ids(nodes: DataFrame, end: str) -> DataFrame:
    return nodes.select(F.col("word").alias(end), F.col("node").alias(f"{end}_id"))
