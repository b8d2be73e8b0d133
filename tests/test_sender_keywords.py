"""Tests for per-sender keyword extraction on word counts too large for a single task."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import vocabulary
from tallyloom.operators.counting import word_count
from tallyloom.operators.sender_tasks import SenderPartitioner
from tallyloom.operators.stop_list import StopList
from tallyloom.plans.vocabulary import sender_keywords
from tallyloom.sources.dataset import STOPWORD_LINES_SCHEMA
from tests.helpers import (
    force_large_data_paths,
    frame,
    collect_sorted_rows,
    settings,
    collect_stage_metrics,
)

SENDER_COUNTS_SCHEMA = "sender string, word string, cnt bigint"


def compute_expected_keywords(counts: list[tuple], k: int = 10) -> list[tuple]:
    """Return the top ``k`` keywords per sender using a brute-force TF-IDF ranking."""
    rows_with_sender = [row for row in counts if row[0] is not None]
    total_senders = len({sender for sender, _, _ in rows_with_sender})
    sender_freq = Counter(word for _, word, _ in rows_with_sender)
    scored = [
        (sender, word, cnt, cnt * math.log(total_senders / sender_freq[word]))
        for sender, word, cnt in rows_with_sender
        if word is not None and sender_freq[word] < total_senders
    ]
    scored.sort(key=lambda row: (-round(row[3], 6), row[1]))
    ranks, keywords = Counter(), []
    for sender, word, cnt, score in scored:
        ranks[sender] += 1
        if ranks[sender] <= k:
            keywords.append(
                (
                    sender,
                    word,
                    ranks[sender],
                    cnt,
                    sender_freq[word],
                    pytest.approx(score),
                )
            )
    return sorted(keywords)


def test_non_candidate_counts_are_pruned_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_COMMON_WORDS_BYTES", 12_000, raising=False)
    counts = [(f"s{s}", f"w{w}", 1) for w in range(200) for s in range(100 + w // 2)]
    counts += [(f"s{s}", f"own{s}-{w}", 1) for s in range(200) for w in range(3)]
    counts_df = frame(spark, SENDER_COUNTS_SCHEMA, counts)
    with force_large_data_paths(spark):
        actual, stages = collect_stage_metrics(
            spark,
            lambda: collect_sorted_rows(vocabulary.sender_keywords(counts_df, k=3)),
        )
    assert actual == compute_expected_keywords(counts, k=3)
    assert max(stage.shuffleWriteRecords() for stage in stages) < len(counts) / 5


@pytest.mark.parametrize("max_bytes", [0, 60, 600, 2000, 2**20])
def test_keywords_do_not_depend_on_broadcast_limit(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(vocabulary, "MAX_COMMON_WORDS_BYTES", max_bytes, raising=False)
    rng = random.Random(0)
    senders = [None, "", *(f"s{n}" for n in range(30))]
    pair_counts = Counter(
        (sender, f"w{int(80 ** rng.random())}")
        for sender in senders
        for _ in range(rng.choice([2, 8, 60]))
    )
    counts = [(*pair, cnt) for pair, cnt in pair_counts.items()]
    counts += [("odd", None, 9), ("odd", "unused", 0), ("odd", "w1", 1)]
    counts += [("odd", "own1", 1), ("odd", "own2", 1)]
    counts += [(sender, "everywhere", 5) for sender in [*senders, "odd", "plain"]]
    actual = collect_sorted_rows(
        vocabulary.sender_keywords(frame(spark, SENDER_COUNTS_SCHEMA, counts), k=3)
    )
    assert actual == compute_expected_keywords(counts, k=3)


def test_scoring_parallelism_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_COMMON_WORDS_BYTES", 0)
    monkeypatch.setattr(vocabulary, "SCORED_BYTES_PER_TASK", 100_000, raising=False)
    counts = [(f"s{s}", f"w{w}", 1 + s * w % 7) for w in range(1000) for s in range(40)]
    counts += [("other", "own", 1)]
    counts_df = frame(spark, SENDER_COUNTS_SCHEMA, counts)
    with force_large_data_paths(spark), settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ):
        actual, stages = collect_stage_metrics(
            spark,
            lambda: collect_sorted_rows(vocabulary.sender_keywords(counts_df, k=3)),
        )
    assert actual == compute_expected_keywords(counts, k=3)
    assert max(stages, key=lambda stage: stage.shuffleReadRecords()).numTasks() >= 20


@pytest.mark.parametrize("bytes_per_task", [500, 2**20])
def test_scoring_handles_edge_cases_and_sender_word_collisions(
    spark, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(vocabulary, "MAX_COMMON_WORDS_BYTES", 300)
    monkeypatch.setattr(
        vocabulary, "SCORED_BYTES_PER_TASK", bytes_per_task, raising=False
    )
    counts = [
        (f"w{s}", f"w{w}", 1 + s * w % 3) for w in range(12) for s in range(w + 1)
    ]
    counts += [
        (None, "w0", 4),
        ("w0", None, 9),
        ("", "", 1),
        ("", "w11", 2),
        *counts[3:5],
    ]
    counts_df = frame(spark, SENDER_COUNTS_SCHEMA, counts)
    assert collect_sorted_rows(
        vocabulary.sender_keywords(counts_df)
    ) == compute_expected_keywords(counts)
    assert vocabulary.sender_keywords(counts_df.limit(0)).isEmpty()


def test_scoring_spreads_skewed_words_and_senders_across_partitions(spark):
    counts = [(f"s{n}", "common", 1, 3000) for n in range(3000)]
    counts += [("wordy", f"own{n}", 1, None) for n in range(3000)]
    counts_df = frame(spark, f"{SENDER_COUNTS_SCHEMA}, n_senders bigint", counts)
    filled_df = vocabulary._fill_rare_word_sender_counts(
        counts_df, counts_df.groupBy("word").count(), n_tasks=20
    )
    actual = collect_sorted_rows(filled_df.select("n_senders", F.spark_partition_id()))
    assert Counter(n_senders for n_senders, _ in actual) == {3000: 3000, 1: 3000}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 600


def test_each_sender_is_aggregated_in_a_single_task(spark, tmp_path, place):
    # Synthetic data: 200 senders, each with its own 50 long words repeated in all of its events.
    sender_words_expr = (
        "transform(sequence(1, 50), n -> concat(repeat('w', 20), n, '-', id % 200))"
    )
    spark.range(8000, numPartitions=40).selectExpr(
        "id AS event_id",
        "concat('s', id % 200) AS sender",
        f"binary(array_join({sender_words_expr}, ' ')) AS body",
    ).write.parquet(place("stream_events.parquet"))
    frame(spark, STOPWORD_LINES_SCHEMA, []).write.parquet(
        place("stopword_lines.parquet")
    )
    actual, stages = collect_stage_metrics(
        spark, lambda: collect_sorted_rows(sender_keywords(spark, str(tmp_path)))
    )
    assert Counter(row[3:5] for row in actual) == {(40, 1): 200 * 10}
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 200 * 50


@pytest.mark.parametrize("text_bytes_per_task", [2000, 2**20])
def test_partitioning_by_sender_preserves_counts(spark, text_bytes_per_task):
    event_rows = [
        (n, ["busy", None, f"feed{n % 50}"][n % 3], f"the own{n} w{n % 7} w{n % 5}")
        for n in range(600)
    ]
    event_rows += [
        (-1, "busy", ""),
        (-2, "silent", None),
        (-3, "stopped", "the"),
        (-4, "", "w1"),
    ]
    event_rows += [(None, "busy", "no id"), (0, "busy", "same id"), *event_rows[:30]]
    events_df = frame(spark, "event_id bigint, sender string, text string", event_rows)
    stop_list = StopList.of(spark, ["the"])
    partitioner = SenderPartitioner(events_df, text_bytes_per_task)
    counts_df = partitioner.merge_parts(
        word_count(partitioner.deal(events_df), stop_list, by=partitioner.keys)
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        word_count(events_df, stop_list, by=["sender"])
    )


@pytest.mark.parametrize("event_id", ["id", "7L"])
def test_skewed_sender_is_split_across_partitions_even_with_duplicate_events(
    spark, event_id
):
    events_df = spark.range(20_000, numPartitions=40).selectExpr(
        f"{event_id} AS event_id",
        "if(id % 2 = 0, 'busy', concat('s', id % 1000)) AS sender",
        "'some words' AS text",
    )
    partitioned_df = SenderPartitioner(events_df, text_bytes_per_task=10_000).deal(
        events_df
    )
    assert (
        max(
            Counter(
                collect_sorted_rows(partitioned_df.select(F.spark_partition_id()))
            ).values()
        )
        < 2500
    )
