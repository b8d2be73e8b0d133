"""Tests for top-k words per sliding window, which are ranked from a pruned candidate set."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from tallyloom.functions.times import from_epoch_micros
from tallyloom.operators.sliding_windows import SlidingWindows
from tests.helpers import frame, collect_sorted_rows

PANE_COUNTS_SCHEMA = "pane bigint, word string, cnt bigint"


def get_pane_start(pane: int):
    return from_epoch_micros(0) + pane * timedelta(hours=6)


def test_top_word_of_window_need_not_rank_first_in_any_pane(spark):
    counts = [(pane, "even", 1) for pane in range(4)] + [
        (n, f"peak{n}", 4) for n in range(4)
    ]
    top_words_df = SlidingWindows().top_words(
        frame(spark, PANE_COUNTS_SCHEMA, counts), panes=[0], k=1
    )
    assert (get_pane_start(0), "even", 1, 4) in collect_sorted_rows(top_words_df)


@pytest.mark.parametrize("k", [1, 3, 50])
def test_top_words_match_brute_force(spark, k):
    rng = random.Random(5)
    counts = [
        (pane, f"w{word_id}", int(rng.paretovariate(0.7)))
        for pane in range(-6, 20)
        for word_id in rng.sample(range(40), rng.choice([0, 2, 35]))
    ]
    changed_panes, expected = [-2, 7, 8, 9], []
    for first_pane in {pane - offset for pane in changed_panes for offset in range(4)}:
        totals = Counter()
        for pane, word, cnt in counts:
            if first_pane <= pane < first_pane + 4:
                totals[word] += cnt
        top_words = sorted(totals, key=lambda word: (-totals[word], word))[:k]
        expected += [
            (get_pane_start(first_pane), word, rank, totals[word])
            for rank, word in enumerate(top_words, 1)
        ]
    top_words_df = SlidingWindows().top_words(
        frame(spark, PANE_COUNTS_SCHEMA, counts), changed_panes, k
    )
    assert collect_sorted_rows(top_words_df) == sorted(expected)
