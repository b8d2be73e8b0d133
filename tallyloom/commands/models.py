"""Commands that train and apply the topic model."""

from datetime import datetime

from pyspark.sql import SparkSession

from tallyloom.jobs import label_topics
from tallyloom.sources.event_log import read_events
from tallyloom.sources.text_files import read_stop_list


def train_topics(
    spark: SparkSession,
    *,
    log: str,
    stop_words: str,
    model: str,
    report: str,
    test_from: datetime
) -> None:
    """Train the topic model on earlier events, and print its accuracy on later ones."""
    events = read_events(spark, log)
    stop_list = read_stop_list(spark, stop_words)
    label_topics.train_and_label(
        events, stop_list, model, report, test_from
    ).accuracy.show()


def label_events(
    spark: SparkSession, *, log: str, stop_words: str, model: str, output: str
) -> None:
    """Write a predicted topic for each event, using a saved model."""
    events = read_events(spark, log)
    stop_list = read_stop_list(spark, stop_words)
    label_topics.label(events, stop_list, model).write.parquet(output)
