"""Tests for the models against brute-force reference implementations and held-out labels."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.jobs import label_topics
from tallyloom.models import sender_groups, topics, word_graph
from tallyloom.models.themes import ThemeFinder
from tallyloom.operators.events import decode_events
from tallyloom.operators.stop_list import StopList
from tallyloom.plans import models
from tallyloom.sources.dataset import Dataset
from tests import brute_force
from tests.helpers import (
    as_dict,
    force_large_data_paths,
    at,
    event,
    events,
    frame,
    collect_sorted_rows,
)

SENDER_COUNTS_SCHEMA = "sender string, word string, cnt bigint"


@pytest.fixture
def no_stop_words(spark):
    return StopList.of(spark, [])


@pytest.mark.parametrize(
    "query",
    [
        models.topic_classifier,
        models.sender_clusters,
        models.group_stop_lists,
        models.topic_discovery,
    ],
)
def test_empty_log_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("max_broadcast_words", [1000, 0])
def test_rank_words_matches_matrix_pagerank_on_graph_with_hub(
    spark, monkeypatch, max_broadcast_words
):
    monkeypatch.setattr(word_graph, "MAX_BROADCAST_BYTES", 100 * max_broadcast_words)
    edges = [(0, n, n % 3 + 1) for n in range(1, 30)] + [
        (n, n + 1, 2) for n in range(20, 40)
    ]
    weights = np.zeros((41, 41))
    for low, high, weight in edges:
        weights[low, high] = weights[high, low] = weight
    weighted_degrees, scores = weights.sum(axis=0), np.ones(41)
    for _ in range(7):
        scores = 0.15 + 0.85 * weights @ (scores / weighted_degrees)
    edge_rows = [(f"w{low:02}", f"w{high:02}", weight) for low, high, weight in edges]
    with force_large_data_paths(spark):
        ranks_df = word_graph.rank_words(
            frame(spark, "low string, high string, weight bigint", edge_rows),
            iterations=7,
            max_broadcast_words=max_broadcast_words,
            links_per_shard=4,
        )
    assert collect_sorted_rows(ranks_df) == [
        (f"w{n:02}", weighted_degrees[n], pytest.approx(scores[n], rel=1e-12))
        for n in range(41)
    ]


def fit_reference_naive_bayes(train_rows: list[dict]):
    n_events = Counter(row["topic"] for row in train_rows)
    counts = {topic: Counter() for topic in n_events}
    for row in train_rows:
        counts[row["topic"]].update(row["kept"])
    vocabulary = set().union(*counts.values())
    smoothed_totals = {
        topic: counts[topic].total() + len(vocabulary) for topic in counts
    }

    def score(topic, words):
        known_words = (word for word in words if word in vocabulary)
        log_likelihood = sum(
            math.log((counts[topic][word] + 1) / smoothed_totals[topic])
            for word in known_words
        )
        return math.log(n_events[topic]) + log_likelihood

    return lambda words: {topic: score(topic, words) for topic in n_events}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_topic_predictions_match_naive_bayes_trained_on_earlier_events(
    spark, request, place, tables
):
    dataset = Dataset(spark, request.getfixturevalue(tables))
    events_by_id = {row["event_id"]: row for row in brute_force.log(dataset.folder)}
    roles = {
        event_id: (
            "unlabelled"
            if not row["topic"]
            else "train" if row["ts"] < at(22) else "test"
        )
        for event_id, row in events_by_id.items()
    }
    score_topics = fit_reference_naive_bayes(
        [row for event_id, row in events_by_id.items() if roles[event_id] == "train"]
    )
    result = label_topics.train_and_label(
        dataset.events(),
        dataset.stop_list(),
        place("model"),
        place("report"),
        test_from=at(22),
    )
    assert as_dict(result.predictions.select("event_id", "event_role")) == roles
    predicted = as_dict(result.predictions.select("event_id", "predicted_topic"))
    for event_id, row in events_by_id.items():
        scores = score_topics(row["kept"])
        assert scores[predicted[event_id]] == pytest.approx(
            max(scores.values()), abs=1e-4
        )
    is_correct = [
        predicted[n] == events_by_id[n]["topic"]
        for n in events_by_id
        if roles[n] == "test"
    ]
    assert (
        "test",
        len(is_correct),
        pytest.approx(np.mean(is_correct)),
    ) in collect_sorted_rows(result.accuracy)


def test_saved_topic_model_labels_new_events(spark, place, no_stop_words):
    train_rows = [
        ("pets", "cat dog"),
        ("pets", None),
        ("bills", "pay pay due"),
        (None, "pay"),
    ]
    topics.train(
        frame(spark, "topic string, text string", train_rows),
        no_stop_words,
        place("model"),
    )
    new_events_df = events(
        spark, *[event(1, "pay due")] * 2, event(2, "unseen"), event(3, None)
    )
    labels_df = label_topics.label(new_events_df, no_stop_words, place("model"))
    assert as_dict(labels_df) == {1: "bills", 2: "pets", 3: "pets"}


@pytest.mark.parametrize("max_broadcast_bytes", [0, 100_000])
def test_predictions_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, sample_dir, place, max_broadcast_bytes
):
    dataset = Dataset(spark, sample_dir)
    stop_list = dataset.stop_list()
    texts_df = dataset.texts().select("event_id", "text").distinct()
    topics.train(dataset.texts(), stop_list, place("model"))
    broadcast_model = topics.TopicModel.load(spark, place("model"))
    split_model = topics.TopicModel.load(spark, place("model"), max_broadcast_bytes)
    assert broadcast_model.rare is None
    assert (
        split_model.common.count()
        <= max_broadcast_bytes / 192
        < split_model.rare.count()
    )
    assert split_model.common.isEmpty() == (max_broadcast_bytes == 0)
    with force_large_data_paths(spark):
        assert collect_sorted_rows(
            split_model.predict(texts_df, stop_list)
        ) == collect_sorted_rows(broadcast_model.predict(texts_df, stop_list))


@pytest.mark.parametrize("topic, predicted", [(None, None), ("wordless", "wordless")])
def test_topic_model_handles_training_data_without_labels_or_words(
    spark, place, no_stop_words, topic, predicted
):
    events_df = events(
        spark, event(1, None, at(1), topic=topic), event(2, "x", at(9), topic="later")
    )
    result = label_topics.train_and_label(
        events_df, no_stop_words, place("model"), place("report"), test_from=at(5)
    )
    assert [row.predicted_topic for row in result.predictions.collect()] == [
        predicted
    ] * 2


def test_topic_model_supports_high_cardinality_labels(spark, place, no_stop_words):
    train_rows = [(f"topic{n}", f"shared own{n}") for n in range(1001)]
    topics.train(
        frame(spark, "topic string, text string", train_rows),
        no_stop_words,
        place("model"),
    )
    new_events_df = events(spark, event(1, "own1000 shared"), event(2, "shared"))
    labels_df = label_topics.label(new_events_df, no_stop_words, place("model"))
    assert as_dict(labels_df) == {1: "topic1000", 2: "topic0"}


def assert_clusters_converged(
    actual: list[tuple], counts: dict[str, Counter], n_groups: int
):
    total_counts = sum(counts.values(), Counter())
    top_words = sorted(
        total_counts, key=lambda word: (-total_counts[word], word.encode())
    )[:1000]
    senders = sorted(
        sender for sender in counts if any(counts[sender][word] for word in top_words)
    )
    count_matrix = np.array(
        [[counts[sender][word] for word in top_words] for sender in senders]
    )
    vectors = count_matrix / np.linalg.norm(count_matrix, axis=1, keepdims=True)
    actual_senders, n_words, cluster_ids, distances = map(np.array, zip(*actual))
    assert (list(actual_senders), list(n_words)) == (
        senders,
        list(count_matrix.sum(axis=1)),
    )
    assert set(cluster_ids) == set(range(n_groups))
    centroids = np.array(
        [
            vectors[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(n_groups)
        ]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(senders)), cluster_ids], abs=1e-7
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-7) >= 0.95


@pytest.mark.parametrize("tables, n_groups", [("sample", 8), ("odd", 6)])
def test_senders_form_eight_clusters_or_one_per_sender(
    spark, data_root, odd_dir, tables, n_groups
):
    data_dir = odd_dir if tables == "odd" else str(data_root / "sf0.01")
    counts = defaultdict(Counter)
    for row in brute_force.log(data_dir):
        if row["sender"] is not None:
            counts[row["sender"]].update(row["kept"])
    assert_clusters_converged(
        collect_sorted_rows(models.sender_clusters(spark, data_dir)), counts, n_groups
    )


def test_senders_with_proportional_counts_share_a_cluster(spark):
    counts = {f"s{n}": Counter(x=3 * n, y=7 * n, z=n) for n in range(1, 12)}
    counts |= {"only-x": Counter(x=5), "only-y": Counter(y=1)}
    rows = [
        (sender, *word_count)
        for sender in counts
        for word_count in counts[sender].items()
    ]
    actual = collect_sorted_rows(
        sender_groups.cluster_senders(frame(spark, SENDER_COUNTS_SCHEMA, rows))
    )
    assert_clusters_converged(actual, counts, n_groups=3)


def test_senders_with_nearly_proportional_counts_get_separate_clusters(spark):
    rows = [("a", "x", 2000), ("a", "y", 1), ("b", "x", 2001), ("b", "y", 1)]
    result_df = sender_groups.cluster_senders(frame(spark, SENDER_COUNTS_SCHEMA, rows))
    assert collect_sorted_rows(result_df.select("cluster_id", "distance")) == [
        (0, 0),
        (1, 0),
    ]


def test_missing_clusters_are_filled_after_poor_initialization(spark, monkeypatch):
    monkeypatch.setattr(sender_groups, "_first_centres", lambda *_: np.ones((2, 1000)))
    counts = {f"s{n}": Counter(x=n, y=9 - n) for n in range(1, 9)}
    rows = [
        (sender, *word_count)
        for sender in counts
        for word_count in counts[sender].items()
    ]
    actual = collect_sorted_rows(
        sender_groups.cluster_senders(
            frame(spark, SENDER_COUNTS_SCHEMA, rows), n_groups=3
        )
    )
    assert_clusters_converged(actual, counts, n_groups=3)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_group_stop_lists_use_per_cluster_document_frequency(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cluster_by_sender = as_dict(
        models.sender_clusters(spark, data_dir).select("sender", "cluster_id")
    )
    event_counts = Counter()
    senders_by_cluster_word = defaultdict(list)
    for row in {row["event_id"]: row for row in brute_force.log(data_dir)}.values():
        if row["sender"] in cluster_by_sender and brute_force.words(row["body"]):
            event_counts[cluster_by_sender[row["sender"]]] += 1
            for word in set(row["kept"]):
                senders_by_cluster_word[cluster_by_sender[row["sender"]], word].append(
                    row["sender"]
                )
    assert collect_sorted_rows(models.group_stop_lists(spark, data_dir)) == sorted(
        (
            cluster_id,
            word,
            len(event_senders),
            len(event_senders) / event_counts[cluster_id],
            len(set(event_senders)),
        )
        for (cluster_id, word), event_senders in senders_by_cluster_word.items()
        if 100 * len(event_senders) >= event_counts[cluster_id]
    )


@pytest.mark.parametrize("max_broadcast_credits", [1000, 0])
def test_theme_finder_recovers_synthetic_themes_and_uses_term_frequency(
    spark, max_broadcast_credits
):
    rng = random.Random(3)
    true_themes = [[f"{prefix}{n}" for n in range(12)] for prefix in ("pet", "bill")]
    rows = [
        event(n, " ".join(["the", "common", *rng.sample(true_themes[n % 2], 5)]))
        for n in range(198)
    ]
    rows += [event(198, "pet1 " * 20 + "bill1"), event(199, "pet1" + " bill1" * 20)]
    texts_df = decode_events(
        events(spark, *rows, rows[0], event(200, None), event(201, "the"))
    )
    finder = ThemeFinder(n_themes=2, max_broadcast_credits=max_broadcast_credits)
    result = finder.find(texts_df, StopList.of(spark, ["the"]), 12)

    top_words_by_theme = defaultdict(set)
    for theme, word, *_ in collect_sorted_rows(result.leading_words):
        top_words_by_theme[theme].add(word)
    assert sorted(map(sorted, top_words_by_theme.values())) == sorted(
        map(sorted, true_themes)
    )
    theme_weights = collect_sorted_rows(result.event_mixes)
    assert len(theme_weights) == 2 * 202
    for event_id, theme, weight in theme_weights:
        expected = (
            0.5
            if event_id >= 200
            else top_words_by_theme[theme] == set(true_themes[event_id % 2])
        )
        assert weight == pytest.approx(float(expected), abs=0.01)


def test_themes_agree_with_held_out_labels(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    theme_weights_df = models.topic_discovery(spark, dataset.folder).where(
        F.col("kind") == "event_theme"
    )
    top_theme_by_event = as_dict(
        theme_weights_df.groupBy("event_id").agg(F.max_by("theme_id", "weight"))
    )
    label_counts_by_theme = defaultdict(Counter)
    for row in brute_force.table(dataset.folder, "stream_events"):
        if row["topic"]:
            label_counts_by_theme[top_theme_by_event[row["event_id"]]][
                row["topic"]
            ] += 1
    total_label_counts = sum(label_counts_by_theme.values(), Counter())
    n_majority_matches = sum(
        max(counts.values()) for counts in label_counts_by_theme.values()
    )
    assert n_majority_matches > 3 * max(total_label_counts.values())
