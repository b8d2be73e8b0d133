"""Tests for theme modeling with a vocabulary that is too large to broadcast."""

import random
from dataclasses import replace

import pytest

from tallyloom.models import themes
from tallyloom.operators.stop_list import StopList
from tests.helpers import (
    assert_same_table,
    frame,
    measure_shuffle_bytes,
    collect_stage_metrics,
)


def make_two_topic_events(spark, n_events: int, n_words: int):
    """Generate events from two topics, each event with one unique word and one rare word.

    Three edge cases are appended: null text, empty text and a single repeated word.
    """
    rng = random.Random(5)
    topic_words = [[f"{prefix}{n}" for n in range(40)] for prefix in ("pet", "bill")]
    event_rows = [
        (
            n,
            " ".join(
                [f"own{n}", f"few{n // 3}", *rng.choices(topic_words[n % 2], k=n_words)]
            ),
        )
        for n in range(n_events)
    ]
    edge_cases = [(-1, None), (-2, ""), (-3, "lone lone")]
    return frame(spark, "event_id bigint, text string", event_rows + edge_cases)


def test_iterations_do_not_shuffle_word_occurrences(spark):
    events_df = make_two_topic_events(spark, 200, 2000)
    stop_list = StopList.of(spark, [])
    finder = themes.ThemeFinder(n_themes=2, iterations=3, max_broadcast_credits=200)
    theme_mixtures, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: finder.find(events_df, stop_list).event_mixes.collect()
    )
    assert len(theme_mixtures) == 2 * 203
    assert shuffle_bytes < 6 * 200 * 2000


@pytest.mark.parametrize("max_broadcast_credits", [0, 120])
def test_themes_do_not_depend_on_broadcast_limit(
    spark, monkeypatch, max_broadcast_credits
):
    monkeypatch.setattr(themes, "_EVENTS_PER_SLICE", 7)
    events_df = make_two_topic_events(spark, 120, 6)
    stop_list = StopList.of(spark, [])
    finder = themes.ThemeFinder(n_themes=2, tolerance=0.03)
    expected = finder.find(events_df, stop_list)
    actual = replace(finder, max_broadcast_credits=max_broadcast_credits).find(
        events_df, stop_list
    )
    assert_same_table(actual.leading_words, expected.leading_words.toArrow())
    assert_same_table(actual.event_mixes, expected.event_mixes.toArrow())


def test_iteration_shuffles_about_one_row_per_infrequent_word(spark, monkeypatch):
    monkeypatch.setattr(themes, "OCCURRENCES_PER_BLOCK", 5000)
    event_rows = [(n, f"shared{n // 10} w{n % 13}") for n in range(20_000)]
    event_rows += [(-n, f"own{n}") for n in range(1, 101)]
    events_df = frame(spark, "event_id bigint, text string", event_rows)
    stop_list = StopList.of(spark, [])

    def count_shuffle_records(iterations: int) -> int:
        finder = themes.ThemeFinder(
            iterations=iterations, max_broadcast_credits=8 * 2050
        )
        _, stages = collect_stage_metrics(
            spark, lambda: finder.find(events_df, stop_list)
        )
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert 2000 <= count_shuffle_records(2) - count_shuffle_records(1) < 2 * 2000
