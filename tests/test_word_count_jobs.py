"""Tests for the batch jobs that read from and write to the event log."""

import os
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyloom.jobs import event_log, word_count
from tallyloom.operators.stop_list import StopList
from tallyloom.sources.daily_table import DailyTable
from tallyloom.sources.event_log import EVENT_SCHEMA, EventLog, read_events
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.text_files import read_stop_list
from tallyloom.sources.versions import Version, VersionedFolder
from tests import odd_tables
from tests.helpers import (
    as_dict,
    at,
    event,
    events,
    frame,
    collect_sorted_rows,
    snapshot,
)


@pytest.fixture
def log(spark, place):
    log = EventLog(spark, place("log"))
    log.append(events(spark, event(1, "the cat", at(1)), event(2, "cat dog", at(2))))
    return log


@pytest.fixture
def stop_file(tmp_path):
    (tmp_path / "stop.txt").write_text("the\n")
    return str(tmp_path / "stop.txt")


@pytest.fixture
def stop_list(spark):
    return StopList.of(spark, ["the"])


def test_rerun_upserts_counts_and_only_purge_deletes_rows(spark, place, log, stop_file):
    def run():
        return as_dict(
            word_count.count_words(spark, log.path, stop_file, place("counts"))
        )

    assert run() == run() == {"cat": 2, "dog": 1}
    log.append(events(spark, event(3, "cat dog")))
    Path(stop_file).write_text("cat\n")
    assert run() == {"cat": 2, "dog": 2, "the": 1}
    purged_df = word_count.purge_stop_words(
        spark, read_stop_list(spark, stop_file), place("counts")
    )
    assert as_dict(purged_df) == {"dog": 2, "the": 1}


def test_missing_stop_file_fails_without_writing_output(spark, place, log):
    with pytest.raises(ValueError, match="stop_words"):
        word_count.count_words(spark, log.path, None, place("counts"))
    with pytest.raises(AnalysisException):
        word_count.count_words(spark, log.path, place("missing.txt"), place("counts"))
    assert not os.path.exists(place("counts"))


def test_corrupt_log_fails_and_leaves_table_unchanged(spark, place, log, stop_file):
    word_count.count_words(spark, log.path, stop_file, place("counts"))
    # Simulate a corrupt Parquet file.
    Path(log.path, "damaged.parquet").write_bytes(b"not Parquet at all")
    with pytest.raises(Exception, match="damaged.parquet"):
        word_count.count_words(spark, log.path, stop_file, place("counts"))
    assert as_dict(KeyedTable(spark, place("counts")).read()) == {"cat": 2, "dog": 1}


def test_incremental_runs_add_each_event_once(place, log, stop_list):
    def run(until):
        return as_dict(
            word_count.add_new_events(log.read(), stop_list, place("totals"), until)
        )

    assert run(at(1)) == run(at(1)) == {"cat": 1}
    assert run(at(2)) == run(at(1)) == run(at(9)) == {"cat": 2, "dog": 1}


def test_refresh_rewrites_only_partitions_with_new_rows(spark, place, log, stop_list):
    def refresh():
        rows = collect_sorted_rows(
            word_count.refresh_daily_counts(log.read(), stop_list, place("daily"))
        )
        return (
            rows,
            DailyTable(spark, place("daily"), word_count.DAILY_COUNTS).day_folders(),
        )

    _, before = refresh()
    duplicate_event = event(1, "the cat", at(1))
    log.append(
        events(spark, duplicate_event, event(3, "cat", at(1, 3), logged_at=at(7)))
    )
    rows, after = refresh()
    day1, day2 = date(2025, 3, 1), date(2025, 3, 2)
    assert rows == [(day1, "cat", 3, 2), (day2, "cat", 1, 1), (day2, "dog", 1, 1)]
    assert [day for day in sorted(after) if after[day] != before[day]] == [str(day1)]
    assert refresh() == (rows, after)


def test_late_event_is_counted_when_compaction_leaves_row_count_unchanged(
    spark, place, log, stop_list
):
    log.append(events(spark, event(1, "the cat", at(1))))
    word_count.refresh_daily_counts(log.read(), stop_list, place("daily"))
    log.append(events(spark, event(3, "late", at(1), logged_at=at(7))))
    event_log.compact(log.read(), place("compacted"))
    compacted_df = read_events(spark, place("compacted"))
    counts_df = word_count.refresh_daily_counts(compacted_df, stop_list, place("daily"))
    assert (date(2025, 3, 1), "late", 1, 1) in collect_sorted_rows(counts_df)


def test_interrupted_expiry_does_not_lose_or_double_count_events(
    spark, place, stop_file, monkeypatch
):
    def expire(cutoff, table="totals"):
        totals_df = word_count.expire_events(
            spark, place("log"), stop_file, place(table), cutoff
        )
        return as_dict(totals_df)

    def append(*rows):
        EventLog(spark, place("log")).append(
            events(spark, *rows).withColumn("note", F.lit("kept"))
        )

    unexpired = event(4, "live", at(1), logged_at=at(5))
    events(spark, event(1, "cat", at(1)), event(2, "the", at(1))).write.parquet(
        place("log")
    )
    append(event(3, "cat dog", at(9), logged_at=at(3)), unexpired, unexpired)
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(EventLog, "remove", Mock(side_effect=ConnectionError))
        expire(at(2))
    append(event(5, "cat", at(1)))
    append(event(6, "newest", at(8)))
    assert expire(at(2)) == {"cat": 2}
    assert expire(at(5)) == expire(at(5)) == expire(at(2)) == {"cat": 3, "dog": 1}
    with pytest.raises(ValueError, match="not those of the log"):
        expire(at(9), "other-totals")

    log = EventLog(spark, place("log"))
    remaining_df = log.read(f"{EVENT_SCHEMA}, note string")
    assert collect_sorted_rows(remaining_df) == [
        (*row, "kept") for row in (unexpired, unexpired, event(6, "newest", at(8)))
    ]
    superseded_paths = [Path(path.removeprefix("file:")) for path in log.superseded()]
    assert [path.name[-2:] for path in superseded_paths if path.is_dir()] == [
        "01",
        "02",
    ]
    assert not any(
        str(path) in file
        for path in superseded_paths
        for file in remaining_df.inputFiles()
    )


def test_extended_stop_list_yields_no_new_candidates(spark, place, log, stop_list):
    added_df = word_count.extend_stop_list(
        log.read(), stop_list, place("more.txt"), min_share=0.75
    )
    assert collect_sorted_rows(added_df) == [("cat", 2, 1.0, 1)]
    assert Path(place("more.txt")).read_text() == "cat\nthe\n"
    extended_stop_list = read_stop_list(spark, place("more.txt"))
    assert word_count.extend_stop_list(
        log.read(), extended_stop_list, place("again.txt"), 0.75
    ).isEmpty()


def test_rows_with_null_timestamp_are_quarantined(spark, place):
    input_df = frame(
        spark, "note string, seen timestamp", [("é", at(1)), (None, at(2)), ("x", None)]
    )
    event_log.append_rows(input_df, "note", "seen", place("log"), place("aside"))
    events_df = read_events(spark, place("log")).select("ts", "body")
    assert collect_sorted_rows(events_df) == [(at(1), "é".encode()), (at(2), None)]
    assert collect_sorted_rows(spark.read.parquet(place("aside")).drop("version")) == [
        ("x", None)
    ]


def test_retries_with_same_load_id_are_idempotent(spark, place, monkeypatch):
    def load(load_id):
        input_df = frame(
            spark, "note string, seen timestamp", [(load_id, at(1)), (load_id, None)]
        )
        event_log.append_rows(
            input_df, "note", "seen", place("log"), place("aside"), load_id
        )

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(EventLog, "append", Mock(side_effect=ConnectionError))
        load("a")
    for load_id in ("a", "b", "a"):
        load(load_id)
    assert collect_sorted_rows(read_events(spark, place("log")).select("body")) == [
        (b"a",),
        (b"b",),
    ]
    assert collect_sorted_rows(spark.read.parquet(place("aside")).select("note")) == [
        ("a",),
        ("b",),
    ]


def test_load_ids_are_retained_after_many_loads(spark, place):
    folder = VersionedFolder(spark, place("loads"))
    for i in range(1003):
        folder.head = Version(notes=event_log._prepare_load_metadata(str(i), folder))
    assert not any(
        event_log._is_new_load(load_id, folder) for load_id in ("0", "1", "1002")
    )
    assert event_log._is_new_load("1003", folder)


def test_compaction_deduplicates_events_without_modifying_them(spark, place):
    def open_compacted_table():
        return DailyTable(spark, place("compacted"), event_log.COMPACTED_EVENTS)

    events_df = events(spark, *odd_tables.EVENTS)
    event_log.compact(events_df, place("compacted"))
    initial_snapshot = snapshot(place("compacted"))
    manifest = event_log.compact(
        open_compacted_table().read(), place("compacted")
    ).collect()
    assert collect_sorted_rows(
        open_compacted_table().read().drop("event_day")
    ) == collect_sorted_rows(events_df.distinct())
    assert collect_sorted_rows(
        read_events(spark, place("compacted"))
    ) == collect_sorted_rows(events_df.distinct())
    assert all(day.rows_in == day.n_events for day in manifest)
    assert set(open_compacted_table().day_folders()) == {
        str(ts.date()) for _, ts, *_ in odd_tables.EVENTS
    }
    assert initial_snapshot.items() <= snapshot(place("compacted")).items()
