"""Tests for the utilities shared by the LLM operators."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tallyloom.llm.support import components, corpus, shards, spans, worker_memory
from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.llm.support.tasks import map_batches, map_groups
from tallyloom.llm.support.texts import Texts
from tallyloom.llm.support.tiles import map_tiles
from tallyloom.scratch import get_shared_folder
from tests.helpers import (
    as_dict,
    get_executed_plan,
    frame,
    collect_sorted_rows,
    settings,
)
from tests.llm import brute_force

NUMBER_DTYPE = np.dtype([("number", "i8")])


@given(st.lists(st.text("ab \n\x0b\x00é ", max_size=40), min_size=1))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Texts.of(pa.array(["skipped", *texts])[1:]).words()
    expected = [brute_force.WORD_PATTERN.findall(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merges_overlapping_and_adjacent_spans(input_spans):
    starts, lengths = np.array(input_spans, np.int64).reshape(-1, 2).T
    _, *bounds = spans.merge(np.zeros(len(starts)), starts, starts + lengths)
    mask = [
        any(0 <= pos - start < length for start, length in input_spans)
        for pos in range(40)
    ]
    assert [
        {"start": a, "end": b} for a, b in zip(*bounds)
    ] == brute_force.find_marked_spans(mask)


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_in_memory_contraction_maps_nodes_to_roots(edges):
    star_edges = components.contract(*np.array(edges, np.int64).reshape(-1, 2).T)
    roots = brute_force.components(range(-20, 21), edges)
    assert dict(zip(*star_edges.values())) == {
        node: root for node, root in roots.items() if node != root
    }


def test_finds_connected_components_across_tasks(spark, at_scale):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (7, 7),
        (900, 901),
    ]
    with ScratchTables(spark, "graph") as scratch:
        components_df = components.connected_components(
            frame(spark, components.EDGES_SCHEMA, edges), scratch, 50
        )
        roots = brute_force.components(range(1000), edges)
        assert as_dict(components_df) == {
            node: root for node, root in roots.items() if node != root
        }


def test_filters_texts_by_id_before_shuffle(spark, at_scale):
    texts_df = spark.range(1000).selectExpr("id AS doc_id", "string(id) AS text")
    filtered_df = corpus.filter_texts_by_ids(
        texts_df, frame(spark, "doc_id long", [(3,), (3,), (None,), (-1,)])
    )
    assert collect_sorted_rows(filtered_df) == [(3, "3")]
    plan = get_executed_plan(filtered_df).partition("Initial Plan")[2]
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    tagged_df = corpus.filter_texts_by_ids(
        texts_df, frame(spark, "doc_id long, tag long", [(3, 7), (5, 8)])
    )
    assert collect_sorted_rows(tagged_df) == [(3, "3", 7), (5, "5", 8)]


def test_groups_are_not_split_across_batches(spark):
    def compute_group_sizes(batch, offsets):
        yield {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}

    keys_df = spark.range(100).selectExpr("floor(sqrt(id)) AS key")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = as_dict(
            map_groups(keys_df, ["key"], compute_group_sizes, "key long, size long")
        )
    assert actual == {key: 2 * key + 1 for key in range(10)}


def make_sharded_numbers(spark, n_numbers: int, step: int):
    """Return blocks that assign each number in ``range(n_numbers)`` to shard ``number * step``."""

    def assign_shards(batches):
        numbers = np.concatenate([batch["id"].to_numpy() for batch in batches])
        yield shards.deal(
            shards.records(NUMBER_DTYPE, len(numbers), number=numbers), numbers * step
        )

    interleaved_df = spark.range(n_numbers).repartition(2, "id")
    return map_batches(interleaved_df, assign_shards, shards.SCHEMA)


def get_shard_assignments(sharded_numbers: shards.Shards) -> dict[int, int]:
    def emit_assignments(shard, blocks):
        for block in blocks:
            yield {"number": block["number"], "shard": [shard] * len(block)}

    return as_dict(sharded_numbers.reduce(emit_assignments, "number long, shard long"))


@pytest.mark.parametrize("step", [1, 2000], ids=["one relay", "two relays"])
def test_routes_records_to_many_shards_with_bounded_block_count(spark, at_scale, step):
    n_numbers = 3 * shards.FAN_OUT
    blocks_df = make_sharded_numbers(spark, n_numbers, step)
    assert blocks_df.count() <= 6
    assignments = get_shard_assignments(
        shards.Shards.dealt(blocks_df, NUMBER_DTYPE, n_numbers * step)
    )
    assert assignments == {number: number * step for number in range(n_numbers)}


def test_reshuffle_preserves_single_shard_blocks_and_is_required_for_range_blocks(
    spark,
):
    reshuffled = shards.Shards.dealt(
        make_sharded_numbers(spark, 3, 1), NUMBER_DTYPE, 2 * shards.FAN_OUT
    )
    assert get_shard_assignments(reshuffled) == {0: 0, 1: 1, 2: 2}
    with pytest.raises(PythonException, match="have not reached their shards"):
        get_shard_assignments(
            shards.Shards(make_sharded_numbers(spark, 3, shards.FAN_OUT), NUMBER_DTYPE)
        )


def test_tiles_cover_each_pair_with_an_unsettled_member_exactly_once(spark):
    def generate_pairs(batch, tiles):
        ids = batch["id"].to_pylist()
        for left, right in tiles:
            id_pairs = [
                sorted((a, b))
                for a in ids[left]
                for b in ids[right]
                if left != right or a < b
            ]
            yield {"low": [a for a, _ in id_pairs], "high": [b for _, b in id_pairs]}

    members_df = spark.range(30).selectExpr(
        "id", "0 AS group", "id >= 9 AS settled", "21 AS n_settled", "9 AS n_open"
    )
    id_pairs = collect_sorted_rows(
        map_tiles(members_df, "group", "id", 4, generate_pairs, "low long, high long")
    )
    assert id_pairs == [(low, high) for low in range(9) for high in range(low + 1, 30)]


def test_worker_cache_evicts_object_unused_for_one_task():
    cached = worker_memory.kept("table", object)
    worker_memory.end_task()
    assert worker_memory.kept("table", object) is cached
    worker_memory.end_task()
    worker_memory.end_task()
    assert worker_memory.kept("table", object) is not cached


def test_scratch_cleanup_deletes_intermediate_tables_and_keeps_results(spark):
    with pytest.raises(ZeroDivisionError), ScratchTables(spark, "tidy") as scratch:
        result_df = scratch.result(scratch.store(spark.range(5)).where("id > 2"))
        raise ZeroDivisionError
    assert collect_sorted_rows(result_df) == [(3,), (4,)]
    assert len(list(Path(get_shared_folder(spark)).glob("tidy-*"))) == 1
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
