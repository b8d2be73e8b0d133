"""Tests for finding the first occurrence of each word."""

import random
from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import counting
from tallyloom.operators.counting import get_first_occurrences
from tallyloom.operators.stop_list import StopList
from tests.helpers import at, get_executed_plan, frame, collect_sorted_rows, settings

TEXTS_SCHEMA = "logged_at timestamp, event_id bigint, sender string, text string"


def iter_plan_row_counts(plan) -> Iterator[int]:
    if plan.metrics().contains("numOutputRows"):
        yield plan.metrics().apply("numOutputRows").value()
    for i in range(plan.children().size()):
        yield from iter_plan_row_counts(plan.children().apply(i))


def test_tasks_deduplicate_words_before_sorting(spark):
    texts_df = frame(
        spark, TEXTS_SCHEMA, [(at(), n, "feed", "a b c " * 100) for n in range(200)]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = get_first_occurrences(
            texts_df.repartition(2), StopList.of(spark, ["b"])
        )
        assert {
            word: first_seen.event_id for word, first_seen in result_df.collect()
        } == {"a": 0, "c": 0}
    assert (
        max(iter_plan_row_counts(result_df._jdf.queryExecution().executedPlan())) <= 200
    )


@pytest.mark.parametrize("max_held_bytes", [0, 4000, 2**20])
def test_returns_earliest_event_regardless_of_task_buffer_size(spark, max_held_bytes):
    rng = random.Random(1)
    timestamps = [None, *(at(microsecond=n % 4) for n in range(20))]
    rows = [(at(), n, "feed", None if n < 8 else " ") for n in range(12)] + [
        (
            rng.choice(timestamps),
            rng.randrange(-3, 3),
            rng.choice([None, "", "z", "é"]),
            " ".join(f"w{rng.randrange(50)}" for _ in range(rng.randrange(5))),
        )
        for _ in range(400)
    ]
    texts_df = frame(spark, TEXTS_SCHEMA, rows)
    expected = {}
    for *event_fields, text in collect_sorted_rows(texts_df):
        for word in set((text or "").split()) - {"w0"}:
            expected.setdefault(word, (word, *event_fields))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result_df = get_first_occurrences(
            texts_df.coalesce(2), StopList.of(spark, ["w0"]), max_held_bytes
        )
        assert collect_sorted_rows(result_df.select("word", "first_seen.*")) == sorted(
            expected.values()
        )


def test_sort_parallelism_scales_with_input_and_sort_runs_only_after_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(counting, "SIGHTED_BYTES_PER_TASK", 500, raising=False)
    texts_df = frame(
        spark, TEXTS_SCHEMA, [(at(), n, "feed", f"w{n % 2000:04}") for n in range(4000)]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result_df = get_first_occurrences(
            texts_df.repartition(2), StopList.of(spark, [])
        )
        rows = collect_sorted_rows(
            result_df.select("word", "first_seen.event_id", F.spark_partition_id())
        )
        plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    assert [row[:2] for row in rows] == [(f"w{n:04}", n) for n in range(2000)]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 100
    assert "Sort" not in plan.partition("- Exchange ")[2]
