"""Find near duplicates: documents connected by high Jaccard similarity of their word shingles.

Documents that share a MinHash LSH band are candidates. Odd sketches prune dissimilar pairs, and
only the remaining pairs are verified against the full shingle sets. A cluster of any size costs
about one verification per member:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each document is verified against one of its band leaders (the smallest id in a band).
3. If a band still spans multiple components, members outside its largest component are compared
   with all other members. Each is verified against its closest candidate in every other component,
   and against the remaining candidates only if that fails.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
size is a single shingle. Null, empty or blank texts have no shingles and match nothing; long texts
are not truncated. Rows with the same id are treated as one document, using the maximum text; rows
with a null id are not evaluated. An empty corpus produces no rows. Other columns, regardless of
name, do not affect deduplication and are passed through.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.minhash import MinHash
from tallyloom.llm.support import arrays, corpus
from tallyloom.llm.support.components import (
    EDGES_SCHEMA,
    connected_components,
    with_component,
)
from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.llm.support.tasks import Batches, Columns, map_batches
from tallyloom.llm.support.texts import Texts, iter_text_batches
from tallyloom.llm.support.tiles import Tile, map_tiles
from tallyloom.operators.joins import broadcast_if_small, mark_candidates, salted_join

BLOCK_ROWS = 256
_SET_DIGEST_COLUMNS = ["set_high", "set_low"]
_SIGNATURES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_high bigint, set_low bigint,"
    " bands array<bigint>, sketch array<bigint>, parities array<bigint>"
)


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Each connected component is identified by its smallest ``doc_id``, and that document is kept.
    """
    texts = corpus.select_unique_texts(docs)
    with ScratchTables(docs.sparkSession, "near-dedup") as scratch:
        signatures = scratch.store(
            map_batches(
                texts, partial(_compute_signatures, minhash), _SIGNATURES_SCHEMA
            )
        )
        non_empty = signatures.where("n_shingles > 0")
        exact_matches = _with_leaders(
            non_empty.select("doc_id", *_SET_DIGEST_COLUMNS),
            _SET_DIGEST_COLUMNS,
            scratch,
        )
        exact_matches = exact_matches.where("doc_id != leader").select(
            "doc_id", "leader"
        )
        distinct = non_empty.join(
            broadcast_if_small(exact_matches, 24 * exact_matches.count()),
            "doc_id",
            "left_anti",
        )
        bands = distinct.select("doc_id", F.explode("bands").alias("band"))
        members = _with_leaders(bands, ["band"], scratch)
        sketches = mark_candidates(signatures, members, "doc_id").where("is_candidate")
        sketches = scratch.store(
            sketches.select("doc_id", "n_shingles", "sketch", "parities")
        )
        search = _NearDuplicateSearch(texts, sketches, minhash, block_rows, scratch)
        components = search.components(members, exact_matches)
        labelled = with_component(
            signatures.select("doc_id", "n_shingles"), "doc_id", components
        )
        return scratch.result(
            labelled.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs`` to one row per component. Rows with a null id are kept."""
    return corpus.filter_kept_documents(docs, find_near_duplicates(docs, minhash))


def _compute_signatures(minhash: MinHash, batches: Batches) -> Iterator[Columns]:
    for rows, texts in iter_text_batches(batches, row_bytes=minhash.sketch_bits // 2):
        shingles, offsets = minhash.shingle_sets(texts)
        samples = minhash.samples(shingles, offsets)
        yield {
            "doc_id": rows["doc_id"],
            "n_shingles": np.diff(offsets),
            "set_high": arrays.segment_sums(shingles, offsets).view(np.int64),
            "set_low": arrays.segment_sums(arrays.mix(shingles), offsets).view(
                np.int64
            ),
            "bands": arrays.list_column(minhash.bands(samples)),
            "sketch": arrays.list_column(minhash.odd_sketches(samples)),
            "parities": arrays.list_column(minhash.set_parities(shingles, offsets)),
        }


def _with_leaders(
    df: DataFrame, key_cols: list[str], scratch: ScratchTables
) -> DataFrame:
    """Return rows with a duplicate key, adding each group's smallest id as ``leader``."""
    groups = df.groupBy(*key_cols).agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("count")
    )
    groups = scratch.store(groups.where("count > 1"))
    leaders = groups.drop("count")
    return scratch.store(
        salted_join(df, leaders, key_cols, groups, F.col("doc_id"), "inner")
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Generates candidate pairs from shared LSH bands and verifies them."""

    texts: DataFrame
    sketches: DataFrame
    minhash: MinHash
    block_rows: int
    scratch: ScratchTables

    def components(self, members: DataFrame, exact_matches: DataFrame) -> DataFrame:
        """Build components by linking similar band members, and exact matches to their leaders."""
        components = self._extended(
            exact_matches.toDF("node", "other"), self._pairs_with_leaders(members)
        )
        members = self._in_divided_bands(members.select("doc_id", "band"), components)
        closest_pairs = self.scratch.store(
            self._pairs_in_tiles(members, "band", closest_only=True)
        )
        if not closest_pairs.count():
            return components
        components = self._extended(components, closest_pairs)
        unresolved = self.scratch.store(
            _filter_unconnected_pairs(closest_pairs.where("has_more"), components)
        )
        if not unresolved.count():
            return components
        members = self._with_their_targets(unresolved, components)
        return self._extended(components, self._pairs_in_tiles(members, "target"))

    def _pairs_with_leaders(self, members: DataFrame) -> DataFrame:
        """Pair each document with its lowest-id leader that likely matches, or else the closest."""
        pairs = members.where("doc_id != leader").select("doc_id", "leader").distinct()
        pairs = self.scratch.store(pairs)
        leader_sketches = self.sketches.toDF(
            "leader", "leader_size", "leader_sketch", "leader_parities"
        )
        with_sketches = pairs.join(self.sketches, "doc_id")
        key_counts = pairs.groupBy("leader").count()
        joined = salted_join(
            with_sketches, leader_sketches, ["leader"], key_counts, F.col("doc_id")
        )
        total_size = F.col("n_shingles") + F.col("leader_size")
        min_difference = _distance("parities")
        clamped_distance = F.greatest(
            "distance", F.lit(int(self.minhash.expected_distance * 0.8))
        )
        return (
            joined.where(self.minhash.may_reach_threshold(total_size, min_difference))
            .withColumn("distance", _distance("sketch"))
            .where(F.col("distance") <= self.minhash.max_distance)
            .groupBy(F.col("doc_id").alias("node"))
            .agg(F.min(F.struct(clamped_distance, "leader"))["leader"].alias("other"))
        )

    def _in_divided_bands(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members of bands that span multiple components.

        Members of each band's largest component are flagged as ``settled``.
        """
        labelled = self.scratch.store(with_component(members, "doc_id", components))
        largest_component = F.max(F.struct("count", "component_id"))
        bands = (
            labelled.groupBy("band", "component_id")
            .count()
            .groupBy("band")
            .agg(F.sum("count").alias("count"), largest_component.alias("largest"))
        )
        bands = self.scratch.store(bands.where("count > largest.count"))
        joined = salted_join(labelled, bands, ["band"], bands, F.col("doc_id"), "inner")
        return self.scratch.store(
            joined.select(
                *labelled.columns,
                (F.col("component_id") == F.col("largest.component_id")).alias(
                    "settled"
                ),
                F.col("largest.count").alias("n_settled"),
                (F.col("count") - F.col("largest.count")).alias("n_open"),
            )
        )

    def _with_their_targets(
        self, unresolved: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Union ``unresolved`` with the members of each ``target`` component.

        This lets a document be compared with those members once instead of once per band.
        """
        roots = unresolved.select("target", "target").distinct()
        members = components.union(roots).toDF("doc_id", "target")
        members = mark_candidates(members, unresolved, "target").where("is_candidate")
        target_members = members.selectExpr(
            "doc_id", "target", "target component_id", "true settled"
        )
        combined = self.scratch.store(
            target_members.unionByName(unresolved.withColumn("settled", F.lit(False)))
        )
        key_counts = combined.groupBy("target").agg(
            F.count("*").alias("count"),
            F.count_if("settled").alias("n_settled"),
            F.count_if(~F.col("settled")).alias("n_open"),
        )
        return salted_join(
            combined, key_counts, ["target"], key_counts, F.col("doc_id")
        )

    def _pairs_in_tiles(
        self, df: DataFrame, group_col: str, closest_only: bool = False
    ) -> DataFrame:
        compare = partial(_compare_sketches, self.minhash, closest_only)
        with_sketches = df.join(self.sketches, "doc_id")
        schema = f"{EDGES_SCHEMA}, has_more boolean"
        return map_tiles(
            with_sketches, group_col, "doc_id", self.block_rows, compare, schema
        )

    def _extended(self, components: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify the candidate ``pairs`` and merge the matches into ``components``."""
        endpoints = F.greatest("node", "other").alias("node"), F.least(
            "node", "other"
        ).alias("other")
        pairs = self.scratch.store(pairs.select(*endpoints).distinct())
        ids = pairs.select(F.explode(F.array("node", "other")).alias("doc_id"))
        texts = self.scratch.store(corpus.filter_texts_by_ids(self.texts, ids))
        with_texts = pairs
        for join_key, salt_col, text_col in (
            ("node", "other", "text"),
            ("other", "node", "other_text"),
        ):
            key_counts = pairs.groupBy(join_key).count()
            with_texts = salted_join(
                with_texts,
                texts.toDF(join_key, text_col),
                [join_key],
                key_counts,
                F.col(salt_col),
            )
        edges = map_batches(
            with_texts, partial(_verify_candidates, self.minhash), EDGES_SCHEMA
        )
        merged = connected_components(edges.unionByName(components), self.scratch)
        self.scratch.release(texts)
        return merged


def _distance(bitmap: str) -> Column:
    """Return the Hamming distance between a document's bitmap and its leader's."""
    bit_counts = F.zip_with(
        bitmap, f"leader_{bitmap}", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    return F.aggregate(bit_counts, F.lit(0), lambda total, n_bits: total + n_bits)


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return documents whose candidate is in another component, with that component as ``target``."""
    labelled = with_component(pairs, "node", components)
    roots = components.toDF("other", "root")
    key_counts = pairs.groupBy("other").count()
    joined = salted_join(labelled, roots, ["other"], key_counts, F.col("node"))
    with_targets = joined.selectExpr(
        "node AS doc_id", "coalesce(root, other) AS target", "component_id"
    )
    return with_targets.where("target != component_id").distinct()


def _compare_sketches(
    minhash: MinHash, closest_only: bool, batch: pa.RecordBatch, tiles: list[Tile]
) -> Iterator[Columns]:
    """Yield cross-component candidate pairs that pass the sketch filters.

    With ``closest_only``, each document gets only its closest candidate per component, and
    ``has_more`` indicates whether other candidates exist.
    """
    ids, sizes, component_ids = (
        batch[c].to_numpy() for c in ("doc_id", "n_shingles", "component_id")
    )
    # View as unsigned: for signed integers, NumPy counts the bits of the absolute value.
    sketches, parities = (
        arrays.column_to_matrix(batch[c]).view("u8") for c in ("sketch", "parities")
    )
    max_distance = minhash.max_distance

    def find_candidate_pairs(left: slice, right: slice) -> np.ndarray:
        distances = np.bitwise_count(sketches[left, None] ^ sketches[right]).sum(
            2, np.int64
        )
        is_close = (distances <= max_distance) & (
            component_ids[left, None] != component_ids[right]
        )
        if not is_close.any():
            return np.zeros((3, 0), np.int64)
        left_idx, right_idx = np.add(is_close.nonzero(), [[left.start], [right.start]])
        min_difference = np.bitwise_count(parities[left_idx] ^ parities[right_idx]).sum(
            1, np.int64
        )
        min_difference = np.maximum(
            min_difference, abs(sizes[left_idx] - sizes[right_idx])
        )
        is_candidate = minhash.may_reach_threshold(
            sizes[left_idx] + sizes[right_idx], min_difference
        )
        return np.array([left_idx, right_idx, distances[is_close]])[:, is_candidate]

    pair_counts = np.array([(a.stop - a.start) * (b.stop - b.start) for a, b in tiles])
    for start, end in arrays.batch_ranges(pair_counts, 2**20):
        left_idx, right_idx, distance = np.hstack(
            [find_candidate_pairs(*tile) for tile in tiles[start:end]]
        )
        has_more = np.zeros(len(left_idx), bool)
        if closest_only:
            order = np.lexsort([distance, component_ids[right_idx], left_idx])
            offsets = arrays.run_offsets(
                left_idx[order], component_ids[right_idx[order]]
            )
            closest = order[offsets[:-1]]
            left_idx, right_idx, has_more = (
                left_idx[closest],
                right_idx[closest],
                np.diff(offsets) > 1,
            )
        yield {"node": ids[left_idx], "other": ids[right_idx], "has_more": has_more}


def _verify_candidates(minhash: MinHash, batches: Batches) -> Iterator[Columns]:
    """Yield the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    for rows, _ in iter_text_batches(batches):
        texts = pa.concat_arrays([rows["text"], rows["other_text"]]).dictionary_encode()
        shingles, offsets = minhash.shingle_sets(Texts.of(texts.dictionary))
        sets, sizes = np.split(shingles, offsets[1:-1]), np.diff(offsets)
        left_idx, right_idx = texts.indices.to_numpy().reshape(2, -1)
        intersection_sizes = np.array(
            [
                np.isin(sets[a], sets[b], assume_unique=True).sum()
                for a, b in zip(left_idx, right_idx)
            ]
        )
        is_similar = minhash.reaches_threshold(
            intersection_sizes, sizes[left_idx] + sizes[right_idx] - intersection_sizes
        )
        yield {
            "node": rows["node"].filter(is_similar),
            "other": rows["other"].filter(is_similar),
        }
