"""Tests that skew-handling operators return complete results and split hot keys across tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import joins, log_noise
from tallyloom.operators.events import (
    split_duplicate_candidates,
    deduplicate_with_counts,
)
from tallyloom.operators.joins import lookup_join, as_of_join
from tallyloom.operators.ordered import BLOCK_COLUMN, OrderedRows
from tallyloom.operators.ranking import order_by_count, top_per_group
from tallyloom.plans.event_log import heartbeat_texts
from tests.helpers import (
    force_large_data_paths,
    get_executed_plan,
    frame,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(autouse=True)
def large_data(spark):
    with force_large_data_paths(spark):
        yield


@pytest.mark.parametrize("keys", [["key"], []])
def test_block_scan_matches_sequential_scan_per_key(spark, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", f"rare{n}"]),
            n,
            n if n % 97 == 5 else None,
        )
        for n in range(400)
    ]
    expected = []
    for group in {row[0] if keys else None for row in rows}:
        group_rows = [row for row in rows if group in (None, row[0])]
        running_totals = accumulate(n for _, n, _ in group_rows)
        previous_marks = accumulate(
            (mark for *_, mark in group_rows), lambda acc, x: x or acc, initial=0
        )
        next_values = [n for _, n, _ in group_rows[1:]] + [None]
        expected += [
            (*row, total, previous_mark or None, next_value)
            for row, total, previous_mark, next_value in zip(
                group_rows, running_totals, previous_marks, next_values
            )
        ]
    ordered = OrderedRows.of(
        frame(spark, "key string, n int, mark int", rows), keys, ["n"]
    )
    scanned = ordered.scan(
        totals={"total": F.col("n")},
        previous={"earlier": F.col("mark")},
        following={"later": F.col("n")},
    )
    assert collect_sorted_rows(scanned.rows()) == sorted(expected)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                ordered.blocked.groupBy(BLOCK_COLUMN).count()
            )
        )
        < len(rows) / 3
    )


def test_lookup_join_splits_hot_key_between_aggregations_on_join_key(spark):
    is_hot = F.col("id") % 3 == 0
    skewed_df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(is_hot, 0).otherwise(F.col("id"))
    )
    key_counts = skewed_df.groupBy("key").count()
    result_df = (
        lookup_join(skewed_df, key_counts, ["key"])
        .groupBy("key")
        .agg(F.sum("id"), F.max("count"))
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(result_df)
    assert collect_sorted_rows(result_df.where("key = 0")) == [
        (0, sum(range(0, 90_000, 3)), 30_000)
    ]


@pytest.mark.parametrize(
    "max_compared", [0, 20, 100], ids=["all busy", "one busy", "none busy"]
)
def test_as_of_join_matches_latest_change_at_or_before_each_row(spark, max_compared):
    rng = random.Random(2)
    changes = {
        (rng.choice("hhhhab"), rng.randrange(10, 90)): f"v{n}" for n in range(60)
    }
    rows = [(n, rng.choice([*"hhhhac", None]), rng.randrange(100)) for n in range(400)]

    def get_value_as_of(key, time):
        prior_changes = [
            change for change in changes if change[0] == key and change[1] <= time
        ]
        return changes[max(prior_changes)] if prior_changes else None

    result_df = as_of_join(
        frame(spark, "n int, key string, time int", rows),
        frame(
            spark,
            "key string, time int, value string",
            [(*key_and_time, value) for key_and_time, value in changes.items()],
        ),
        "key",
        "time",
        "value",
        max_compared,
    )
    assert collect_sorted_rows(result_df) == [
        (n, key, time, get_value_as_of(key, time)) for n, key, time in rows
    ]


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_as_of_join_distributes_hot_key_across_partitions(spark, monkeypatch, hot_key):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id").cast("string"))
    skewed_df = spark.range(9000).select("id", key.alias("key"), F.lit(5).alias("time"))
    changes_df = frame(
        spark, "key string, time int, value string", [("hot", 1, "a"), ("hot", 9, "b")]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        result_df = as_of_join(skewed_df, changes_df, "key", "time", "value")
        by_partition = result_df.groupBy(F.spark_partition_id())
        partition_stats = collect_sorted_rows(
            by_partition.agg(F.count("*"), F.count("value"))
        )
    _, row_counts, match_counts = zip(*partition_stats)
    assert (sum(row_counts), sum(match_counts)) == (9000, 3000 if hot_key else 0)
    assert max(row_counts) < 1200


def test_only_bodies_of_duplicate_candidates_are_shuffled(spark):
    events_df = spark.range(20_000).selectExpr(
        "id % 19900 AS event_id", "'body' AS text"
    )
    unique_df, candidates_df = split_duplicate_candidates(events_df)
    assert 200 <= candidates_df.count() == 20_000 - unique_df.count() <= 210
    plan_above_broadcast = get_executed_plan(unique_df).partition("BroadcastExchange")[
        0
    ]
    assert "Exchange" not in plan_above_broadcast


def test_saturated_filter_adds_false_positives_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    events_df = spark.range(1500).selectExpr("id % 1000 AS event_id")
    assert split_duplicate_candidates(events_df)[0].isEmpty()
    assert collect_sorted_rows(deduplicate_with_counts(events_df)) == [
        (n, 1 + (n < 500)) for n in range(1000)
    ]


def test_heartbeat_texts_are_unchanged_above_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    broadcast_result = collect_sorted_rows(heartbeat_texts(spark, odd_dir))
    monkeypatch.setattr(log_noise, "MAX_BROADCAST_HASHES", 0)
    fallback_df = heartbeat_texts(spark, odd_dir)
    assert "Join" not in get_executed_plan(fallback_df)
    assert collect_sorted_rows(fallback_df) == broadcast_result != []


@pytest.mark.parametrize("threshold, trims_in_tasks", [("1000", True), ("-1", False)])
def test_top_per_group_applies_partial_limit_before_final_shuffle(
    spark, threshold, trims_in_tasks
):
    rows = [(None if n % 4 else "small", f"w{n:03}", n % 50) for n in range(300)]
    ranked = sorted(rows, key=lambda row: (-row[2], row[1]))
    expected = [
        (*row, rank)
        for group in (None, "small")
        for rank, row in enumerate([row for row in ranked if row[0] == group][:3], 1)
    ]
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        counts = frame(spark, "sender string, word string, cnt int", rows).repartition(
            4
        )
        top_words_df = top_per_group(counts, ["sender"], order_by_count(), 3)
        plan = get_executed_plan(top_words_df)
    assert set(collect_sorted_rows(top_words_df)) == set(expected)
    assert ("3, Partial" in plan, "xxhash64" in plan) == (
        trims_in_tasks,
        not trims_in_tasks,
    )
