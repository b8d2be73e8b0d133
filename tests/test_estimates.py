"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyloom.jobs import summaries
from tallyloom.operators import sketches
from tallyloom.operators.events import decode_events
from tallyloom.operators.stop_list import StopList
from tallyloom.plans import estimates
from tests import brute_force
from tests.helpers import at, event, events, collect_sorted_rows


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir):
    return {"sample": str(data_root / "sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def expected_word_counts(data_dir: str) -> Counter:
    return Counter(word for row in brute_force.log(data_dir) for word in row["kept"])


def test_approx_vocabulary_size_is_within_error_bounds(spark, data_dir):
    words_by_day = defaultdict(set)
    for row in brute_force.log(data_dir):
        words_by_day[row["ts"].date()].update(row["kept"])
    actual = collect_sorted_rows(estimates.approx_vocabulary_size(spark, data_dir))
    assert [day for day, *_ in actual] == sorted(words_by_day)
    for day, *sizes in actual:
        for estimate, n_days in zip(sizes, (1, 7, math.inf)):
            window_word_sets = (
                words_by_day[other_day]
                for other_day in words_by_day
                if 0 <= (day - other_day).days < n_days
            )
            assert estimate == pytest.approx(
                len(set().union(*window_word_sets)), rel=0.05, abs=2
            )


def test_late_and_duplicate_events_are_merged_into_stored_summaries(spark, place):
    first_event = event(1, "a b", at(1))
    late_event = event(3, "b c", at(1), logged_at=at(5))
    for batch in ([first_event, event(2, "d", at(2))], [late_event], [late_event]):
        texts_df = decode_events(events(spark, *batch))
        summaries.summarize_vocabulary(
            texts_df, StopList.of(spark, []), place("summaries")
        )
    result_df = summaries.estimate_vocabulary(spark, place("summaries"))
    assert collect_sorted_rows(result_df) == [
        (at(1).date(), 3, 3, 3),
        (at(2).date(), 1, 4, 4),
    ]


def test_approx_frequent_words_are_within_error_bounds(spark, data_dir):
    counts = expected_word_counts(data_dir)
    total = counts.total()
    actual = collect_sorted_rows(estimates.approx_frequent_words(spark, data_dir))
    assert {word for word in counts if counts[word] >= 0.001 * total} <= {
        row[0] for row in actual
    }
    for word, estimate, total_cnt in actual:
        assert (
            0.0005 * total <= counts[word] <= estimate <= counts[word] + 0.0005 * total
        )
        assert total_cnt == total


def test_word_exactly_at_threshold_is_frequent_among_many_rare_words(spark):
    word = F.when(F.col("id") % 100 == 0, "common").otherwise(
        F.col("id").cast("string")
    )
    texts_df = spark.range(0, 70_000, 1, 20).select(word.alias("text"))
    result_df = sketches.estimate_frequent_words(
        texts_df, StopList.of(spark, []), min_share=0.01
    )
    assert [row.word for row in result_df.collect()] == ["common"]


def test_approx_word_lookup_is_within_error_bounds(spark, data_dir):
    counts = expected_word_counts(data_dir)
    total = counts.total()
    actual = collect_sorted_rows(estimates.approx_word_lookup(spark, data_dir))
    lookup_words = sorted(
        row["word"] for row in brute_force.table(data_dir, "stored_counts")
    )
    assert [word for word, *_ in actual] == lookup_words
    assert all(estimate >= counts[word] and n == total for word, estimate, n in actual)
    error_bound = math.ceil(0.0001 * total)
    assert sum(
        estimate > counts[word] + error_bound for word, estimate, _ in actual
    ) <= 0.01 * len(actual)


def test_count_min_sketch_does_not_grow_with_vocabulary(spark):
    texts_df = spark.range(20_000).select(F.col("id").cast("string").alias("text"))
    sketch_df = sketches.CountMinSketch(depth=3, width=64).summarize(
        texts_df, StopList.of(spark, [])
    )
    assert sketch_df.count() == 3 * 64


def test_approx_event_length_quantiles_are_within_error_bounds(spark, data_dir):
    lengths_by_sender = defaultdict(list)
    for row in brute_force.log(data_dir):
        lengths_by_sender[row["sender"]].append(len(brute_force.words(row["body"])))
    actual = collect_sorted_rows(
        estimates.approx_event_length_quantiles(spark, data_dir)
    )
    assert len(actual) == len(lengths_by_sender)
    for sender, n_rows, max_words, *quantiles in actual:
        lengths = lengths_by_sender[sender]
        assert (n_rows, max_words) == (len(lengths), max(lengths))
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            assert estimate in lengths
            assert (
                sum(length < estimate for length in lengths) / n_rows
                <= probability + 0.002
            )
            assert (
                sum(length <= estimate for length in lengths) / n_rows
                >= probability - 0.002
            )
