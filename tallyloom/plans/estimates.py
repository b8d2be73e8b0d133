"""Approximate queries over the log using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import summaries
from tallyloom.operators import sketches
from tallyloom.plans.workspace import Workspace
from tallyloom.sources.dataset import Dataset


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct words per day, per trailing week and to date from stored daily sketches."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "vocabulary-summaries")
    summaries.summarize_vocabulary(
        data.texts(), data.stop_list(), workspace.path("summaries")
    )
    return summaries.estimate_vocabulary(spark, workspace.path("summaries"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters (at least 0.1% of tokens) without a count for every word."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_frequent_words(data.texts(), data.stop_list())


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each word in the count table occurs in the log, using a stored sketch."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "count-sketch")
    summaries.summarize_counts(data.texts(), data.stop_list(), workspace.path("sketch"))
    return summaries.estimate_counts(data.stored_counts(), workspace.path("sketch"))


def approx_event_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the number of words per event, by sender."""
    return sketches.estimate_length_quantiles(
        Dataset(spark, data_dir).texts(), "sender"
    )
