"""Tests for the physical plans core jobs need to scale, as regressions don't show in the output."""

import re

import pytest
from pyspark.sql import functions as F

from tallyloom.jobs.word_count import COUNTS
from tallyloom.models.sender_groups import sender_vectors
from tallyloom.operators import aliases, properties, vocabulary
from tallyloom.operators.counting import word_count
from tallyloom.operators.events import decode_events
from tallyloom.operators.partitioning import repartition_if_needed
from tallyloom.sources.dataset import Dataset
from tallyloom.sources.keyed_table import KeyedTable
from tests.helpers import get_executed_plan, frame, settings


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture
def counts(data):
    return lambda *group_cols: word_count(
        decode_events(data.events()), data.stop_list(), group_cols
    )


def get_final_plan(df) -> str:
    return get_executed_plan(df).partition("\n+- == Initial Plan ==")[0]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_word_count_reads_only_body_column_and_shuffles_only_partial_counts(counts):
    plan = get_final_plan(counts())
    map_side_plan = plan.partition("- Exchange ")[2]
    assert count_shuffles(plan) == 1
    assert "partial_count" in map_side_plan
    assert "INSET" in map_side_plan
    assert "ReadSchema: struct<body:binary>" in plan
    assert "Python" not in plan


def test_reports_that_use_counts_twice_reuse_exchange(counts):
    for report_df in (
        vocabulary.frequency_spectrum(counts()),
        sender_vectors(counts("sender"), n_dimensions=10),
    ):
        assert "ReusedExchange" in get_final_plan(report_df)


def test_latest_by_key_uses_partial_aggregation_before_shuffle(data):
    writes_df = properties.extract_writes(data.property_lines(), data.property_files())
    plan = get_final_plan(properties.latest_by_key(writes_df))
    assert count_shuffles(plan) == 1
    assert "partial_max" in plan.partition("- Exchange ")[2]
    assert plan.count("regexp_extract_all") == 1


def test_exploded_words_are_never_the_broadcast_side(data, counts):
    suggestions_df = aliases.suggest_aliases(
        counts(), aliases.extract_aliases(data.stored_pairs())
    )
    assert "LeftOuter, BuildRight" in get_final_plan(suggestions_df)


def test_read_after_small_upsert_does_not_shuffle(spark, data, place):
    table = KeyedTable(spark, place("counts"), COUNTS)
    table.replace(data.stored_counts())
    table.upsert(frame(spark, COUNTS.schema, [("new", 1)]))
    plan = get_final_plan(table.read().where(F.col("word") == "new"))
    assert count_shuffles(plan) == 0
    assert plan.count("EqualTo(word,new)") == plan.count("FileScan")


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_if_needed(partitioned_df) is partitioned_df
    assert (
        repartition_if_needed(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_repartitions_single_row_group_spanning_multiple_splits(spark, place):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(20_000, numPartitions=1).write.parquet(place("one-group"))
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        df = spark.read.parquet(place("one-group"))
        assert df.rdd.getNumPartitions() >= parallelism
        assert (
            repartition_if_needed(df).select(F.spark_partition_id()).distinct().count()
            == parallelism
        )
