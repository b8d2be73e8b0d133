"""Tests for the event log and property table audits, using hand-computed expected results."""

import math
from datetime import date

import pytest

from tallyloom.operators import counting, log_noise, property_audit, vocabulary
from tallyloom.operators.events import decode_events
from tallyloom.operators.stop_list import StopList
from tallyloom.sources import dataset
from tests.helpers import at, event, events, frame, collect_sorted_rows, texts


@pytest.fixture
def stop_list(spark):
    return StopList.of(spark, ["the"])


@pytest.fixture
def loads(spark):
    """Return a factory for the property lines and property files DataFrames.

    Each file is given as ``(path, day, *lines)``. File IDs start at 1.
    """

    def make_inputs(*files):
        file_rows = [
            (file_id, path, at(day)) for file_id, (path, day, *_) in enumerate(files, 1)
        ]
        line_rows = [
            (file_id, *line)
            for file_id, file in enumerate(files, 1)
            for line in enumerate(file[2:], 1)
        ]
        return (
            frame(spark, dataset.PROPERTY_LINES_SCHEMA, line_rows),
            frame(spark, dataset.PROPERTY_FILES_SCHEMA, file_rows),
        )

    return make_inputs


@pytest.fixture
def stored(spark):
    return lambda **pairs: frame(spark, dataset.STORED_PAIRS_SCHEMA, pairs.items())


def test_counts_concatenated_words(spark, stop_list):
    texts_df = texts(spark, "cat cat\xa0dog the\u3000cat\x0b bird", "cat\xa0dog")
    counts_df = counting.count_tokens(texts_df)
    assert collect_sorted_rows(
        counting.count_concatenated_words(counts_df, stop_list)
    ) == [("cat", 1, 3), ("dog", 0, 2)]


def test_vocabulary_drift(spark):
    counts = [
        (1, "a", 1),
        (2, "a", 5),
        (3, "a", 2),
        (3, "b", 2),
        (4, "c", 1),
        (6, "c", 1),
    ]
    daily_counts = [(date(2025, 3, day), *word_count) for day, *word_count in counts]
    drift_df = vocabulary.vocabulary_drift(
        frame(spark, "event_day date, word string, cnt long", daily_counts)
    )
    assert collect_sorted_rows(drift_df) == [
        (date(2025, 3, 2), 1, 0, 0, 0),
        (date(2025, 3, 3), 1, 1, 0, pytest.approx(1.5 - 0.75 * math.log2(3))),
        (date(2025, 3, 4), 0, 1, 2, pytest.approx(1)),
    ]


def test_computes_retry_overcount(spark, stop_list):
    event_rows = [
        *[event(1, "cat the cat")] * 3,
        *[event(2, "cat dog")] * 2,
        event(3, "cat bird"),
    ]
    overcount_df = log_noise.compute_retry_overcount(
        decode_events(events(spark, *event_rows)), stop_list
    )
    assert collect_sorted_rows(overcount_df) == [("cat", 5, 2), ("dog", 1, 1)]


def test_heartbeat_detection_ignores_retries_and_blank_events(spark, stop_list):
    heartbeats = [
        event(n, "the pulse ok", at(n), sender=[None, "a", "b"][n % 3])
        for n in (1, 2, 3)
    ]
    event_rows = [
        *heartbeats,
        heartbeats[0],
        *[event(4, "retried")] * 3,
        *(event(n, " ") for n in (5, 6, 7)),
    ]
    result_df = log_noise.find_heartbeats(
        decode_events(events(spark, *event_rows)), stop_list, min_events=3
    )
    assert collect_sorted_rows(result_df) == [("the pulse ok", 3, 2, at(1), at(3), 8)]


def test_rollback_plan_deletes_new_keys_and_restores_changed_values(loads, stored):
    inputs = loads(
        ("app", 2, "on_time=1", "back=1"),
        ("app", 3, "on_time=2", "back=2", "old=new", "fresh=1"),
        ("app", 4, "back=1"),
        ("app", 5, "never=1", "malformed"),
    )
    assert collect_sorted_rows(
        property_audit.plan_rollback(*inputs, stored(old="old", idle="x"), at(2))
    ) == [
        ("fresh", "1", None, "delete"),
        ("old", "new", "old", "restore"),
        ("on_time", "2", "1", "restore"),
    ]


def test_finds_cross_file_conflicts(loads):
    inputs = loads(
        ("a", 1, "settled=outdated"),
        ("a", 2, "k=1", "settled=x"),
        ("b", 3, "k=2", "k=1", "settled=x"),
        ("c", 4, "k=3"),
        ("d", 5, "k=4", "malformed"),
    )
    assert collect_sorted_rows(property_audit.find_cross_file_conflicts(*inputs)) == [
        ("k", 3, 2, "3", "c", 2)
    ]


def test_finds_lookalike_keys(loads, stored):
    inputs = loads(
        ("a", 1, "level=1", "Level=1", "#level=1", "le\u200bvel=1", "Port=1", "other=1")
    )
    assert collect_sorted_rows(
        property_audit.find_lookalike_keys(*inputs, stored(level="0", port="0"))
    ) == [
        ("#level", 1, "level", 2),
        ("Level", 1, "level", 2),
        ("Port", 1, "port", 1),
        ("le\u200bvel", 1, "level", 2),
    ]


def test_reports_conflicts_changes_and_orphaned_keys_across_file_versions(
    loads, stored
):
    inputs = loads(
        ("a", 1, "x=0", "x=1", "gone=1", "same=1"), ("a", 2, "x=2", "same=1", "new=1")
    )
    assert collect_sorted_rows(property_audit.find_conflicts(inputs[0])) == [
        (1, "x", 2, 2, "0", "1", 2)
    ]
    assert collect_sorted_rows(property_audit.diff_file_versions(*inputs)) == [
        (2, "gone", 1, "removed", "1", None),
        (2, "new", 1, "added", None, "1"),
        (2, "x", 1, "changed", "1", "2"),
    ]
    initial_df = stored(x="9", idle="1")
    changes_df = property_audit.summarize_load_changes(*inputs, initial_df)
    assert collect_sorted_rows(changes_df) == [(1, 2, 1, 0, 4), (2, 1, 1, 1, 5)]
    orphaned_df = property_audit.find_orphaned_keys(*inputs, initial_df)
    assert collect_sorted_rows(orphaned_df) == [("gone", "1", 1), ("idle", "1", None)]
