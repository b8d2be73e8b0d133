"""Tests for per-sender word counts on inputs too large for a single task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.jobs.word_count import extend_stop_list
from tallyloom.operators import stop_list_reports
from tallyloom.operators.stop_list import StopList
from tallyloom.operators.stop_list_reports import (
    find_candidates,
    find_group_candidates,
    count_usage_by_sender,
)
from tests.helpers import frame, collect_sorted_rows, settings, collect_stage_metrics


def test_counts_are_partitioned_by_text_size_with_skewed_senders(spark):
    event_rows = [
        (n, ["busy", None, f"feed{n % 100}"][n % 3], f"the own{n} w{n % 7} w{n % 5}")
        for n in range(3000)
    ]
    event_rows += [
        (-1, "busy", ""),
        (-2, "silent", None),
        (-3, "stopped", "the"),
        *event_rows[:30],
    ]
    counts, n_events = Counter(), Counter()
    for (_, sender, text), n_copies in Counter(event_rows).items():
        filtered_words = (
            [word for word in [*text.split(), None] if word != "the"] if text else []
        )
        counts.update([(sender, word) for word in filtered_words] * n_copies)
        n_events.update({(sender, word) for word in filtered_words})

    events_df = frame(
        spark, "event_id bigint, sender string, text string", event_rows
    ).repartition(2)
    padded_df = events_df.withColumn("text", F.rpad("text", 14_000, " "))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        usage_df = count_usage_by_sender(padded_df, StopList.of(spark, ["the"]))
        actual = collect_sorted_rows(
            usage_df.withColumn("task", F.spark_partition_id())
        )
    assert len(actual) == len(counts)
    assert {row[:4] for row in actual} == {
        (*pair, counts[pair], n_events[pair]) for pair in counts
    }
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 2
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_group_join_memory_does_not_grow_with_counts(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(
        stop_list_reports, "MAX_BROADCAST_BYTES", max_broadcast_bytes, raising=False
    )
    groups_df = frame(
        spark, "sender string, cluster_id bigint", [(f"s{n}", n % 2) for n in range(20)]
    )
    single_partition_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "1",
    }

    def measure_peak_memory(n_senders: int) -> int:
        counts_df = spark.range(100 * n_senders, numPartitions=2).selectExpr(
            "concat('s', id div 100) AS sender",
            "concat('w', nullif(id % 100, 0)) AS word",
            "1L AS n_events",
        )
        with settings(spark, single_partition_conf):
            actual, stages = collect_stage_metrics(
                spark,
                lambda: collect_sorted_rows(
                    find_group_candidates(counts_df, groups_df)
                ),
            )
        assert actual == sorted(
            (n, f"w{k}", 10, 1.0, 10) for n in (0, 1) for k in range(1, 100)
        )
        return max(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(10_000) < measure_peak_memory(20) + 2**20


def test_skewed_sender_does_not_add_log_scans(spark, place):
    spark.range(3000, numPartitions=4).selectExpr(
        "id % 2900 AS event_id",
        "if(event_id % 2 = 0, 'busy', concat('feed', event_id % 100)) AS sender",
        "binary(rpad(concat('the common own', event_id), 7000, ' ')) AS body",
    ).write.parquet(place("log"))
    log_df = spark.read.parquet(place("log"))
    stop_list = StopList.of(spark, ["the"])
    actual, stages = collect_stage_metrics(
        spark,
        lambda: collect_sorted_rows(
            extend_stop_list(log_df, stop_list, place("longer.txt"))
        ),
    )
    assert actual == [("common", 2900, 1.0, 51)]
    scans = Counter(stage.inputRecords() for stage in stages)
    assert scans.pop(3000) == 4
    # The materialized words are scanned once for the total event count and once for the candidates.
    assert sum(scans.elements()) < 3 * 2900


@pytest.mark.parametrize("padded_to", [30, 14_000])
def test_sender_split_across_partitions_is_counted_once_per_candidate(spark, padded_to):
    event_rows = [
        (
            n,
            ["busy", None, "also busy", f"feed{n % 100}"][n % 4],
            f"the own{n} w{n % 7} w{n % 5}",
        )
        for n in range(3000)
    ]
    event_rows += [
        (-1, "busy", ""),
        (-2, "silent", None),
        (-3, "stopped", "the"),
        *event_rows[:30],
    ]
    event_rows += [(0, "busy", "w6"), (None, "busy", "w6"), (None, "busy", "w6")]
    event_rows += [(-n, None, "unsigned") for n in range(10, 60)]
    tokenized = [(sender, text.split()) for _, sender, text in set(event_rows) if text]
    expected = []
    for word in ["unsigned", *(f"w{n}" for n in range(7))]:
        senders = [sender for sender, words in tokenized if word in words]
        expected.append(
            (
                word,
                len(senders),
                len(senders) / len(tokenized),
                len(set(senders) - {None}),
            )
        )

    events_df = frame(
        spark, "event_id bigint, sender string, text string", event_rows
    ).repartition(2)
    padded_df = events_df.withColumn("text", F.rpad("text", padded_to, " "))
    assert (
        collect_sorted_rows(find_candidates(padded_df, StopList.of(spark, ["the"])))
        == expected
    )


@pytest.mark.parametrize("condition", ["false", "event_id < 0", "true"])
def test_log_without_text_has_no_candidates(spark, condition):
    null_text_df = spark.range(3).selectExpr(
        "id AS event_id", "'feed' AS sender", "string(null) AS text"
    )
    assert find_candidates(
        null_text_df.where(condition), StopList.of(spark, [])
    ).isEmpty()
