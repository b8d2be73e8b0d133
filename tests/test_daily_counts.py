"""Tests for the scans a daily counts refresh performs and the state it persists."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyloom.jobs import word_count
from tallyloom.jobs.word_count import DAILY_COUNTS, refresh_daily_counts
from tallyloom.operators.stop_list import StopList
from tallyloom.sources.daily_table import DailyTable
from tests.helpers import at, event, events, collect_sorted_rows, collect_stage_metrics

EVENTS_PER_DAY = 500


@pytest.mark.parametrize("all_days_are_new", [True, False])
def test_refresh_decides_whether_to_repartition_without_extra_scan(
    spark, place, all_days_are_new
):
    n_days = spark.sparkContext.defaultParallelism
    spark.range(n_days * EVENTS_PER_DAY, numPartitions=n_days).selectExpr(
        "id AS event_id",
        f"timestamp_seconds(id div {EVENTS_PER_DAY} * 86400) AS ts",
        "binary('cat cat') AS body",
    ).write.parquet(place("log"))
    events_df = spark.read.parquet(place("log"))
    stop_list = StopList.of(spark, [])
    if not all_days_are_new:
        refresh_daily_counts(
            events_df.where(events_df.event_id > 0), stop_list, place("daily")
        )

    counts, stages = collect_stage_metrics(
        spark, lambda: refresh_daily_counts(events_df, stop_list, place("daily"))
    )
    expected_per_day = "cat", 2 * EVENTS_PER_DAY, EVENTS_PER_DAY
    assert [row[1:] for row in collect_sorted_rows(counts)] == [
        expected_per_day
    ] * n_days
    scans = [stage for stage in stages if stage.inputRecords() >= EVENTS_PER_DAY]
    fully_shuffled_scans = [
        stage for stage in scans if stage.shuffleWriteRecords() == stage.inputRecords()
    ]
    # Event IDs are always shuffled. Bodies are too when the only changed day is in a single file.
    assert (len(scans), len(fully_shuffled_scans)) == (
        (4, 1) if all_days_are_new else (3, 2)
    )


def test_late_event_does_not_rescan_intervening_days(spark, place):
    n_events = 20 * EVENTS_PER_DAY
    spark.range(n_events, numPartitions=20).selectExpr(
        "id AS event_id",
        f"timestamp_seconds(id div {EVENTS_PER_DAY} * 86400) AS ts",
        "binary('cat') AS body",
    ).write.parquet(place("log"))
    events_df = spark.read.parquet(place("log"))
    stop_list = StopList.of(spark, [])
    initial_df = events_df.where(events_df.event_id.between(1, n_events - 2))
    refresh_daily_counts(initial_df, stop_list, place("daily"))

    counts, stages = collect_stage_metrics(
        spark, lambda: refresh_daily_counts(events_df, stop_list, place("daily"))
    )
    assert [row[1:] for row in collect_sorted_rows(counts)] == [
        ("cat", EVENTS_PER_DAY, EVENTS_PER_DAY)
    ] * 20
    # One full scan computes the checksums; later scans read only the first and last day.
    assert (
        sum(stage.inputRecords() for stage in stages)
        <= n_events + 3 * 2 * EVENTS_PER_DAY
    )


@pytest.mark.parametrize("max_gaps", [1, 32])
def test_days_adjacent_to_gap_keep_boundary_and_edge_case_rows(
    spark, place, monkeypatch, max_gaps
):
    monkeypatch.setattr(word_count, "_MAX_SKIPPED_GAPS", max_gaps, raising=False)
    days, rows = [1, 3, 4, 9], []
    for day in days:
        rows += [event(day, "cat", at(day))] * 2 + [event(None, "cat", at(day, 24, -1))]
        rows += [event(-day, None, at(day)), event(100 + day, "", at(day))]
    counts = refresh_daily_counts(
        events(spark, *rows), StopList.of(spark, []), place("daily")
    )
    assert collect_sorted_rows(counts) == [
        (date(2025, 3, day), "cat", 3, 2) for day in days
    ]


def test_refresh_of_edge_case_rows_is_idempotent_regardless_of_partitioning(
    spark, place
):
    rows = [event(1, "the cat")] * 2 + [
        event(1, "cat dog"),
        event(None, "dog", sender=None),
    ]
    rows += [event(2, None, at(2)), event(3, "", at(2)), event(4, "the", at(2))]
    events_df = events(spark, *rows)
    stop_list = StopList.of(spark, ["the"])
    assert refresh_daily_counts(events_df.limit(0), stop_list, place("daily")).isEmpty()
    for n_partitions in (5, 1):
        counts = refresh_daily_counts(
            events_df.repartition(n_partitions), stop_list, place("daily")
        )
        assert collect_sorted_rows(counts) == [
            (date(2025, 3, 1), "cat", 3, 2),
            (date(2025, 3, 1), "dog", 2, 2),
        ]

    hashes = [
        id_hash for (id_hash,) in events_df.select(F.xxhash64("event_id")).collect()
    ]
    checksums = {"2025-03-01": str(sum(hashes[:4])), "2025-03-02": str(sum(hashes[4:]))}
    table = DailyTable(spark, place("daily"), DAILY_COUNTS)
    assert (table.head.number, table.notes["checksums"]) == (1, checksums)
