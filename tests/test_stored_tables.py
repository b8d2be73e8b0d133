"""Tests for keyed tables, daily tables and the event log."""

import os
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom.jobs.load_properties import PAIRS
from tallyloom.jobs.word_count import COUNTS, TOTALS
from tallyloom.sources import files, keyed_table
from tallyloom.sources.daily_table import DailyTable
from tallyloom.sources.event_log import EventLog, read_events
from tallyloom.sources.keyed_table import InvalidKeysError, KeyedTable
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
def counts(spark):
    return lambda **values: frame(spark, COUNTS.schema, values.items())


@pytest.fixture
def table(spark, place, counts):
    counts_table = KeyedTable(spark, place("table"), COUNTS)
    counts_table.upsert(counts(a=1, b=2))
    return counts_table


def reload_table(table: KeyedTable) -> dict:
    return as_dict(KeyedTable(table.spark, table.path).read())


def test_upsert_overwrites_matching_keys_and_preserves_others(table, counts):
    for _ in range(2):
        table.upsert(counts(b=5, c=6))
        assert reload_table(table) == {"a": 1, "b": 5, "c": 6}


def test_upsert_overwrites_value_with_null(table, counts):
    table.upsert(counts(a=None))
    assert reload_table(table) == {"a": None, "b": 2}


def test_table_is_empty_before_first_write(spark, place):
    df = KeyedTable(spark, place("new"), COUNTS).read()
    assert (df.dtypes, df.count()) == ([("word", "string"), ("cnt", "bigint")], 0)
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, place("new"))


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
@pytest.mark.parametrize(
    "rows, fault", [([("c", 1), (None, 2)], "null"), ([("c", 1), ("c", 1)], "repeated")]
)
def test_rejects_null_and_duplicate_keys(spark, table, write, rows, fault):
    before = snapshot(table.path)
    with pytest.raises(InvalidKeysError, match=fault):
        write(table, frame(spark, COUNTS.schema, rows))
    assert snapshot(table.path) == before


def test_failed_write_leaves_data_and_metadata_unchanged(table, counts):
    failing_df = counts(a=7, b=8).withColumn(
        "cnt",
        F.when(F.col("word") == "a", F.col("cnt")).otherwise(
            F.raise_error("disk full")
        ),
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(failing_df, notes={"progress": 1})
    assert reload_table(table) == {"a": 1, "b": 2}
    assert "progress" not in KeyedTable(table.spark, table.path).notes


def test_orphaned_staging_dir_is_ignored_and_not_deleted(table, counts):
    orphaned_dir = os.path.join(table.path, "_draft-of-another-process")
    counts(a=99).write.parquet(orphaned_dir)
    table.upsert(counts(c=3))
    assert reload_table(table) == {"a": 1, "b": 2, "c": 3}
    assert os.path.isdir(orphaned_dir)


def test_rejects_write_from_stale_version(spark, table, counts):
    stale_table = KeyedTable(spark, table.path)
    table.upsert(counts(a=10))
    with pytest.raises(FileExistsError):
        stale_table.upsert(counts(a=20))
    assert reload_table(table) == {"a": 10, "b": 2}


def test_open_rejects_mismatched_layout(spark, table):
    for layout in (TOTALS, PAIRS):
        with pytest.raises(ValueError, match="has Layout"):
            KeyedTable(spark, table.path, layout)


def test_rejects_creating_table_over_existing_data(spark, place, counts):
    counts(a=1).write.parquet(place("plain"))
    before = snapshot(place("plain"))
    with pytest.raises(FileExistsError, match="other files"):
        KeyedTable(spark, place("plain"), COUNTS).upsert(counts(b=2))
    assert snapshot(place("plain")) == before


def test_open_fails_when_metadata_is_missing(spark, place, counts):
    counts(a=1).write.parquet(os.path.join(place("damaged"), "version=0000000001"))
    with pytest.raises(Exception, match="_notes.json"):
        KeyedTable(spark, place("damaged"), COUNTS)


def test_rejects_appending_events_to_keyed_table(spark, table):
    with pytest.raises(FileExistsError, match="keyed table"):
        EventLog(spark, table.path).append(events(spark, event(1, "misplaced")))
    assert reload_table(table) == {"a": 1, "b": 2}


def test_read_is_isolated_from_later_writes(table, counts):
    snapshot_df = table.read()
    table.replace(counts(z=1))
    assert (as_dict(snapshot_df), reload_table(table)) == ({"a": 1, "b": 2}, {"z": 1})


def test_delete_and_compact_supersede_versions_without_removing_them(
    spark, table, counts
):
    table.upsert(counts(a=5, c=3))
    table.delete(counts(a=0, absent=0).select("word"))
    table.compact()
    assert (
        as_dict(spark.read.parquet(table.head.path))
        == reload_table(table)
        == {"b": 2, "c": 3}
    )
    assert len(table.superseded()) == 3
    assert sum(name.startswith("version=") for name in os.listdir(table.path)) == 4


def test_repeated_writes_trigger_compaction(spark, place, counts, monkeypatch):
    monkeypatch.setattr(keyed_table, "FOLD_EVERY", 2)
    totals = KeyedTable(spark, place("totals"), TOTALS)
    for n in range(1, 7):
        totals.upsert(counts(every=n, **{f"only{n}": 1}))
    assert reload_table(totals) == {"every": 21, **{f"only{n}": 1 for n in range(1, 7)}}
    assert totals.notes["live"] == [4, 6]


def test_table_path_accepts_uri(spark, tmp_path, counts):
    table = KeyedTable(spark, f"file://{tmp_path}/with space/é/", COUNTS)
    table.upsert(counts(a=1))
    assert reload_table(table) == {"a": 1}


def test_replace_days_leaves_other_partitions_unchanged(spark, place):
    schema = "event_day date, n int"
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    daily_table = DailyTable(spark, place("daily"), schema)
    daily_table.replace(frame(spark, schema, [(day1, 1), (day2, 2), (day3, 3)]))
    before = snapshot(daily_table.day_folders()[str(day1)])
    daily_table.replace_days(frame(spark, schema, [(day2, 20)]), days=[day2, day3])
    assert collect_sorted_rows(DailyTable(spark, daily_table.path, schema).read()) == [
        (day1, 1),
        (day2, 20),
    ]
    assert snapshot(daily_table.day_folders()[str(day1)]) == before != {}


def test_append_assigns_new_ids_without_modifying_existing_files(spark, place):
    log = EventLog(spark, place("log"))
    log.append(events(spark, event(41, "old")))
    before = snapshot(log.path)
    for _ in range(2):
        log.append(
            frame(spark, "ts timestamp, body binary", [(at(2), b"new"), (at(2), None)])
        )
    event_rows = read_events(spark, log.path).orderBy("event_id").collect()
    assert [row.body for row in event_rows] == [b"old", b"new", None, b"new", None]
    assert len({row.event_id for row in event_rows}) == 5
    assert all(row.logged_at for row in event_rows)
    assert before.items() <= snapshot(log.path).items()


def test_append_to_externally_written_log_assigns_unused_ids(spark, place):
    events(spark, event(0, "old"), event(7, "old")).write.parquet(place("log"))
    new_events_df = frame(
        spark, "ts timestamp, body binary", [(at(2), b"new")]
    ).coalesce(1)
    EventLog(spark, place("log")).append(new_events_df)
    events_df = read_events(spark, place("log")).select("event_id", "body")
    assert collect_sorted_rows(events_df) == [(0, b"old"), (7, b"old"), (8, b"new")]


def test_append_assigns_consecutive_ids_across_uneven_partitions(spark, place):
    log = EventLog(spark, place("log"))
    last_id = 2**63 - 40
    log.append(events(spark, event(last_id, "old")))
    skewed_df = (
        spark.range(0, 90, 1, 9)
        .where("id % 40 < 13")
        .selectExpr("now() ts", "X'00' body")
    )
    log.append(skewed_df)
    assert collect_sorted_rows(log.read().select("event_id")) == [
        (last_id + n,) for n in range(37)
    ]
    assert len(spark.read.parquet(log.head.path).inputFiles()) >= 5


def test_open_does_not_list_version_dirs(table, counts, monkeypatch):
    def checked_last_match(spark, pattern, original_last_match=files.last_match):
        assert "version=" not in pattern
        return original_last_match(spark, pattern)

    table.upsert(counts(c=3))
    with monkeypatch.context() as patcher:
        patcher.setattr(files, "last_match", checked_last_match)
        assert reload_table(table) == {"a": 1, "b": 2, "c": 3}
    # Simulate the directory left by a writer that crashes just before its commit rename.
    os.makedirs(os.path.join(table.path, "_versions", "0000", "000", "003"))
    assert reload_table(table) == {"a": 1, "b": 2, "c": 3}


def test_uncommitted_append_is_not_visible(spark, place):
    log = EventLog(spark, place("log"))
    log.append(events(spark, event(1, "done")))
    events(spark, event(2, "half")).write.parquet(
        os.path.join(log.path, "_draft-unfinished")
    )
    assert [row.event_id for row in log.read().collect()] == [1]
