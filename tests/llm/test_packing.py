"""Tests for the minimum bin slack algorithm and document packing."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.bin_slack import solve_subset_sum, plan_windows
from tallyloom.llm.packing import pack, build_sequences
from tallyloom.llm.queries import TOKENIZER
from tests.helpers import frame, collect_sorted_rows
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text


@given(
    st.dictionaries(st.integers(1, 20), st.integers(1, 6), max_size=4),
    st.integers(0, 50),
)
def test_subset_sum_is_optimal(counts, capacity):
    totals = map(
        sum, product(*(range(0, size * n + 1, size) for size, n in counts.items()))
    )
    subset = solve_subset_sum(counts, capacity)
    assert subset <= Counter(counts)
    assert sum(subset.elements()) == max(total for total in totals if total <= capacity)


@given(
    st.dictionaries(st.integers(1, 32), st.integers(1, 40)), st.sampled_from([0, 3, 32])
)
def test_plan_places_each_unit_once_without_gaps(sizes, max_slack):
    items = defaultdict(list)
    windows = defaultdict(list)
    for placement in plan_windows(sizes, 32, max_slack):
        for n in range(placement.lot.n_items):
            layer, window = divmod(placement.first_turn + n, placement.n_windows)
            offset = placement.first_offset + layer * placement.length
            windows[placement.first_window + window] += range(
                offset, offset + placement.length
            )
            units = range(placement.lot.skip, placement.lot.skip + placement.length)
            items[placement.lot.size, placement.lot.first_rank + n] += units
        assert max_slack < 32 or placement.length == placement.lot.size
    assert items == {
        (size, n): list(range(size)) for size in sizes for n in range(sizes[size])
    }
    used_offsets = [sorted(windows[window_id]) for window_id in range(len(windows))]
    assert all(
        units == list(range(len(units))) and 0 < len(units) <= 32
        for units in used_offsets
    )
    assert all(32 - len(units) <= max_slack for units in used_offsets[:-1])


def test_plan_size_is_bounded_for_trillion_items():
    sizes = dict(
        enumerate(np.random.default_rng(0).integers(1, 2 * 10**9, 1024).tolist(), 1)
    )
    assert len(plan_windows(sizes, 1024, 10)) < 20_000


def test_packing_round_trips_edge_cases(spark, encode):
    rows = make_edge_case_rows()
    chunks_df = pack(corpus(spark, rows), TOKENIZER)
    sequences = {row.sequence_id: row for row in build_sequences(chunks_df).collect()}
    documents = defaultdict(list)
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.start):
        ids = documents[chunk.doc_id, chunk.doc_tokens, chunk.row_id]
        assert chunk.start == len(ids)
        ids += sequences[chunk.sequence_id].ids[
            chunk.offset : chunk.offset + chunk.length
        ]
    actual = Counter((doc_id, n, *ids) for (doc_id, n, _), ids in documents.items())
    assert actual == Counter((row[0], len(ids := encode(row[1])), *ids) for row in rows)
    token_counts = sorted(sum(row.lengths) for row in sequences.values())
    assert sum(token_counts) == sum(map(len, documents.values()))
    assert 1014 <= token_counts[1] and token_counts[-1] <= 1024


def test_packing_is_independent_of_partitioning(spark, at_scale):
    rows = [
        (n, generate_text(0, 14) if n % 3 == 0 else generate_text(n, n % 50))
        for n in range(300)
    ]
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            pack(corpus(spark, rows).repartition(n), TOKENIZER, 64).drop("row_id")
        )
        for n in (1, 4)
    )
    assert single_partition_rows == multi_partition_rows


def test_pads_only_sequences_with_non_power_of_two_length(spark):
    rows = [(n, 0, n, np.full(n, 7, "<u4").tobytes()) for n in (3, 4)]
    chunks_df = frame(
        spark, "sequence_id long, offset long, length long, ids binary", rows
    )
    assert collect_sorted_rows(build_sequences(chunks_df, 8)) == [
        (3, [7, 7, 7, 0, 0, 0, 0, 0], [3]),
        (4, [7] * 4, [4]),
    ]


def test_empty_corpus(spark):
    assert build_sequences(pack(corpus(spark, []), TOKENIZER)).isEmpty()
