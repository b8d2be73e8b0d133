"""Tests for word ranking when the vocabulary is too large to broadcast."""

import random

import pytest

from tallyloom.models import word_graph
from tests.helpers import (
    force_large_data_paths,
    frame,
    collect_sorted_rows,
    measure_shuffle_bytes,
)


def test_shuffle_stays_small_just_above_broadcast_limit(spark, monkeypatch):
    rng = random.Random(2)
    pairs = {tuple(sorted(rng.sample(range(2000), 2))) for _ in range(20_000)}
    pairs |= {(n, 2000 + n) for n in range(50)} | {(3000, 3001)}
    edges = [(f"w{low:04}", f"w{high:04}", 1 + high % 3) for low, high in sorted(pairs)]
    edges_df = frame(spark, "low string, high string, weight bigint", edges)
    with force_large_data_paths(spark):
        expected = collect_sorted_rows(word_graph.rank_words(edges_df, iterations=6))
        monkeypatch.setattr(word_graph, "MAX_BROADCAST_BYTES", 37 * 2000)
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: collect_sorted_rows(
                word_graph.rank_words(edges_df, 6, max_broadcast_words=2000)
            ),
        )
    assert actual == [
        (*fields, pytest.approx(score, rel=1e-12)) for *fields, score in expected
    ]
    assert shuffle_bytes < 45 * len(edges)


def test_scores_above_broadcast_limit_are_not_materialized_every_iteration(
    spark, monkeypatch
):
    materialized_labels = []
    original_materialize = word_graph.materialize

    def materialize_spy(df, label):
        materialized_labels.append(label)
        return original_materialize(df, label)

    monkeypatch.setattr(word_graph, "materialize", materialize_spy)
    star_edges = [("hub", f"w{n}", 1) for n in range(9)]
    hub_score = leaf_score = 1.0
    for _ in range(4):
        hub_score, leaf_score = (
            0.15 + 0.85 * 9 * leaf_score,
            0.15 + 0.85 * hub_score / 9,
        )
    edges_df = frame(spark, "low string, high string, weight bigint", star_edges)
    assert collect_sorted_rows(
        word_graph.rank_words(edges_df, iterations=4, max_broadcast_words=1)
    ) == [
        ("hub", 9, pytest.approx(hub_score, rel=1e-12)),
        *((word, 1, pytest.approx(leaf_score, rel=1e-12)) for _, word, _ in star_edges),
    ]
    assert materialized_labels.count("word-scores") == 1
