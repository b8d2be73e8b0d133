"""Tests for streaming jobs under crashes, restarts and late-arriving data."""

import os
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyloom.jobs.event_log import compact
from tallyloom.operators.stop_list import StopList
from tallyloom.plans.workspace import Workspace
from tallyloom.sources import dataset, files
from tallyloom.sources.event_log import LINE_EVENT_SCHEMA, EventLog, read_events
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.streaming import ingest, micro_batches, top_words, word_counts
from tests.helpers import (
    as_dict,
    at,
    event,
    events,
    get_executed_plan,
    frame,
    collect_sorted_rows,
    settings,
    snapshot,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def stop_list(spark):
    return StopList.of(spark, ["the"])


@pytest.fixture
def deliver(spark, place):
    return lambda *rows: EventLog(spark, place("log")).append(events(spark, *rows))


@pytest.fixture
def stored(spark, place):
    return lambda name="table": KeyedTable(spark, place(name)).read()


@pytest.fixture
def crash_then_resume(monkeypatch):
    """Return a helper that crashes a query right after a write to ``table_path``, then restarts it.

    Spark has not yet committed the batch at that point, so the second run replays it.
    """

    def run(start_query, table_path):
        def publish_then_fail(
            spark, staging_path, target_path, original_publish=files.publish
        ):
            original_publish(spark, staging_path, target_path)
            if target_path.startswith(table_path):
                raise ConnectionError("lost after the write")

        with monkeypatch.context() as patcher:
            patcher.setattr(files, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="lost after the write"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_running_totals_survive_replays_and_restarts(
    spark, place, stop_list, deliver, stored, crash_then_resume
):
    def start_query():
        return word_counts.count_words(
            spark, place("log"), stop_list, place("table"), place("cp")
        )

    deliver(event(1, "x the y"))
    crash_then_resume(start_query, place("table"))
    deliver(event(2, "y z", at(-400)))
    crash_then_resume(start_query, place("table"))
    assert as_dict(stored()) == {"x": 1, "y": 2, "z": 1}
    before = snapshot(place("table"))
    start_query().awaitTermination()
    assert snapshot(place("table")) == before


def test_query_with_trigger_interval_keeps_running_and_supports_stop_list_join(
    spark, place, stop_list, deliver, stored
):
    joined_stop_list = StopList(stop_list.words, max_inline_entries=0)
    deliver(event(1, "x the"))
    query = word_counts.count_words(
        spark,
        place("log"),
        joined_stop_list,
        place("table"),
        place("cp"),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        deliver(event(2, "x"))
        query.processAllAvailable()
        assert as_dict(stored()) == {"x": 2}
        assert any("rocksdb" in progress.json for progress in query.recentProgress)
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_events_are_counted_exactly_once_across_replays_and_restarts(
    spark, place, stop_list, deliver, stored, crash_then_resume
):
    def start_query(checkpoint="cp"):
        return word_counts.count_distinct_events(
            spark, place("log"), stop_list, place("table"), place(checkpoint)
        )

    deliver(*[event(1, "x x")] * 50, event(2, None))
    crash_then_resume(start_query, place("table"))
    deliver(event(1, "x x"), event(3, "x x"))
    start_query().awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start_query("new-cp").awaitTermination()
    assert collect_sorted_rows(stored()) == [("x", 4, 2)]


def test_late_events_are_routed_once_and_future_timestamps_do_not_affect_others(
    spark, place, stop_list, deliver, stored, crash_then_resume
):
    def start_query():
        return word_counts.count_by_hour(
            spark, place("log"), stop_list, place("table"), place("late"), place("cp")
        )

    late_events = [event(n, "x", at(1, 1), at(1, 3, microsecond=1)) for n in (1, 2)]
    deliver(
        late_events[0], event(3, "x", at(20), at(1)), event(4, "x", at(1, 1), at(1, 3))
    )
    crash_then_resume(start_query, place("late"))
    deliver(late_events[1], event(5, "x", at(1, 2, microsecond=-1)))
    crash_then_resume(start_query, place("table"))
    assert collect_sorted_rows(stored()) == [(at(1, 1), "x", 2), (at(20), "x", 1)]
    assert collect_sorted_rows(read_events(spark, place("late"))) == late_events


def test_late_event_updates_top_words_of_its_windows(
    spark, place, stop_list, deliver, stored, crash_then_resume
):
    def start_query():
        return top_words.track_top_words(
            spark,
            place("log"),
            stop_list,
            place("table"),
            place("panes"),
            place("cp"),
            k=1,
        )

    deliver(event(1, "old old new", at(2, 6)))
    crash_then_resume(start_query, place("table"))
    deliver(event(2, "new new", at(2), logged_at=at(9)))
    crash_then_resume(start_query, place("panes"))
    assert collect_sorted_rows(stored()) == [
        (at(1, 6), "new", 1, 2),
        *((at(1, hour), "new", 1, 3) for hour in (12, 18, 24)),
        (at(2, 6), "old", 1, 2),
    ]


def test_first_seen_keeps_earliest_event_when_backlog_spans_batches(
    spark, place, stop_list, deliver, stored, monkeypatch
):
    monkeypatch.setattr(micro_batches, "MAX_BYTES_PER_BATCH", 1)
    deliver(event(1, "known the new", at(5)))
    deliver(event(3, "new", at(4)), event(2, "new", at(4), sender=None))
    known_words_df = frame(spark, "word string", [("known",)])
    query = word_counts.watch_for_new_words(
        spark, place("log"), stop_list, known_words_df, place("table"), place("cp")
    )
    query.awaitTermination()
    assert len(query.recentProgress) > 1
    assert collect_sorted_rows(stored().select("word", "first_seen.*")) == [
        ("new", at(4), 2, None)
    ]


def test_load_properties_ignores_stale_lines_and_is_idempotent_on_replay(
    spark, place, stored, crash_then_resume
):
    property_files_df = frame(
        spark, dataset.PROPERTY_FILES_SCHEMA, [(2, "app", at(1)), (1, "app", at(2))]
    )

    def start_query():
        return ingest.load_properties(
            spark,
            place("in"),
            property_files_df,
            place("table"),
            place("quarantine"),
            place("cp"),
        )

    for lines, failing_sink in [
        ([(1, 1, "a=new"), (1, 2, "bad")], "quarantine"),
        ([(2, 9, "a=old"), (3, 1, "a=stray")], "table"),
    ]:
        frame(spark, dataset.PROPERTY_LINES_SCHEMA, lines).write.mode("append").parquet(
            place("in")
        )
        crash_then_resume(start_query, place(failing_sink))
    assert collect_sorted_rows(ingest.read_current_pairs(spark, place("table"))) == [
        ("a", "new", at(2), 2)
    ]
    assert collect_sorted_rows(stored("quarantine")) == [
        (1, "app", 2, "bad", "malformed"),
        (3, None, 1, "a=stray", "unknown_file"),
    ]


def test_file_is_appended_exactly_once_across_replays_and_redeliveries(
    spark, place, crash_then_resume
):
    def start_query():
        return ingest.append_text_files(spark, place("in"), place("log"), place("cp"))

    for batch in [
        [(1, "a", at(9), b"x\n\nx")],
        [(2, "a", at(9), b"x\n\nx"), (3, "a", at(9), b"changed")],
    ]:
        frame(spark, dataset.TEXT_FILES_SCHEMA, batch).write.mode("append").parquet(
            place("in")
        )
        crash_then_resume(start_query, place("log"))
    events_df = read_events(spark, place("log"), LINE_EVENT_SCHEMA)
    expected = [(1, b"changed"), (1, b"x"), (2, b""), (3, b"x")]
    assert collect_sorted_rows(events_df.select("line_no", "body")) == expected
    assert events_df.select("event_id").distinct().count() == 4


def test_deduplicates_without_python_udfs(spark, place):
    events_df = events(spark, *[event(1, "x")] * 3, event(2, "y"))
    deduplicated_df = micro_batches.MicroBatch(events_df, "id", 0).first_deliveries(
        events_df, "event_id", place("cp")
    )
    assert collect_sorted_rows(deduplicated_df) == [event(1, "x"), event(2, "y")]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(deduplicated_df))


def test_replay_streams_source_directory_without_copying(
    spark, place, stop_list, stored
):
    for event_id in range(3):
        events(spark, event(event_id, "x")).coalesce(1).write.mode("append").parquet(
            place("log")
        )
    workspace = Workspace(spark, "in-place")
    counts_per_run = []

    def run_query(log_path, checkpoint_path):
        query = word_counts.count_words(
            spark, log_path, stop_list, place("table"), checkpoint_path
        )
        query.awaitTermination()
        counts_per_run.append(as_dict(stored()))
        return query

    workspace.replay(read_events(spark, place("log")), "logged_at", run_query)
    assert counts_per_run == [{"x": 1}, {"x": 3}]
    assert os.listdir(workspace.folder) == ["checkpoint"]


def test_events_rewritten_by_delete_are_not_recounted(
    spark, place, stop_list, deliver, stored
):
    def run_query():
        log_path, table_path, checkpoint_path = map(place, ("log", "table", "cp"))
        query = word_counts.count_words(
            spark, log_path, stop_list, table_path, checkpoint_path
        )
        query.awaitTermination()

    deliver(event(1, "x"), event(2, "y"))
    run_query()
    EventLog(spark, place("log")).remove(F.col("event_id") == 1, as_of=1)
    deliver(event(3, "z"))
    run_query()
    assert as_dict(stored()) == {"x": 1, "y": 1, "z": 1}


def test_compacted_log_cannot_be_streamed(spark, place, stop_list):
    compact(events(spark, event(1, "x")), place("log"))
    with pytest.raises(ValueError, match="only be appended to"):
        word_counts.count_words(
            spark, place("log"), stop_list, place("table"), place("cp")
        )
