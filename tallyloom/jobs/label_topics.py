"""Topic model training, evaluation on a time-based holdout, and inference over the event log."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.models import topics
from tallyloom.operators.events import decode_events, deduplicate_events
from tallyloom.operators.partitioning import repartition_if_needed
from tallyloom.operators.stop_list import StopList
from tallyloom.scratch import materialize
from tallyloom.sources.keyed_table import KeyedTable, TableSpec

ACCURACY = TableSpec(
    "event_role string, n_events bigint, accuracy double", key=["event_role"]
)


class LabelingResult(NamedTuple):
    """``event_id, event_role, topic, predicted_topic`` per event, and the stored accuracy."""

    predictions: DataFrame
    accuracy: DataFrame


def train_and_label(
    events: DataFrame,
    stop_list: StopList,
    model_path: str,
    report_path: str,
    test_from: datetime,
) -> LabelingResult:
    """Train on labeled events before ``test_from``, then predict a topic for every event.

    Labeled events at or after ``test_from`` are held out, and the accuracy on them is written to
    ``report_path``.
    """
    spark = events.sparkSession
    accuracy_table = KeyedTable(spark, report_path, ACCURACY)
    texts = topics.with_roles(decode_events(repartition_if_needed(events)), test_from)
    texts = texts.select("event_id", "event_role", "topic", "text")
    topics.train(
        deduplicate_events(texts.where(F.col("event_role") == "train")),
        stop_list,
        model_path,
    )
    predicted = topics.TopicModel.load(spark, model_path).predict(
        deduplicate_events(texts), stop_list
    )
    predictions = materialize(predicted, "predictions")
    accuracy_table.replace(topics.accuracy(predictions))
    return LabelingResult(predictions, accuracy_table.read())


def label(events: DataFrame, stop_list: StopList, model_path: str) -> DataFrame:
    """Return ``event_id, predicted_topic`` for new events, using the model at ``model_path``."""
    texts = deduplicate_events(decode_events(events).select("event_id", "text"))
    return topics.TopicModel.load(events.sparkSession, model_path).predict(
        texts, stop_list
    )
