"""Models trained on the log's word counts."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.jobs import label_topics
from tallyloom.models import sender_groups, word_graph
from tallyloom.models.themes import ThemeFinder
from tallyloom.operators.counting import word_count
from tallyloom.operators.stop_list_reports import (
    find_group_candidates,
    count_usage_by_sender,
)
from tallyloom.plans.workspace import Workspace
from tallyloom.scratch import materialize
from tallyloom.sources.dataset import Dataset

# Labelled events from this time onward are held out to evaluate the topic model.
TEST_FROM = datetime(2025, 3, 22, tzinfo=timezone.utc)


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log's words by centrality in the word adjacency graph."""
    data = Dataset(spark, data_dir)
    return word_graph.rank_words(word_graph.word_links(data.texts(), data.stop_list()))


def topic_classifier(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train and save a model on labels before ``test_from``, then predict every event's topic."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "topics")
    result = label_topics.train_and_label(
        data.events(),
        data.stop_list(),
        workspace.path("model"),
        workspace.path("accuracy"),
        test_from,
    )
    return result.predictions.select("event_id", "event_role", "predicted_topic")


def sender_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders by word usage into eight groups that could each share a stop list."""
    data = Dataset(spark, data_dir)
    return sender_groups.cluster_senders(
        word_count(data.texts(), data.stop_list(), by=["sender"])
    )


def group_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stop words per sender cluster: unlisted words found in at least 1% of its events."""
    data = Dataset(spark, data_dir)
    usage_by_sender = materialize(
        count_usage_by_sender(data.texts(), data.stop_list()), "sender-words"
    )
    return find_group_candidates(
        usage_by_sender, sender_groups.cluster_senders(usage_by_sender)
    )


def topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the log's topics with an unsupervised model.

    Rows where ``kind`` is ``theme_word`` hold each topic's top words. Rows where it is
    ``event_theme`` hold the weight of each topic in each event.
    """
    data = Dataset(spark, data_dir)
    result = ThemeFinder().find(data.texts(), data.stop_list())
    top_words = result.leading_words.select(F.lit("theme_word").alias("kind"), "*")
    topic_distributions = result.event_mixes.select(
        F.lit("event_theme").alias("kind"), "*"
    )
    return top_words.unionByName(topic_distributions, allowMissingColumns=True)
