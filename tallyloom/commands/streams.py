"""Streaming commands. Each exits once caught up, unless a trigger interval is given."""

from pyspark.sql import SparkSession

from tallyloom.sources.dataset import PROPERTY_FILES_SCHEMA
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.text_files import read_stop_list
from tallyloom.streaming import ingest, top_words, word_counts


def count_words(
    spark: SparkSession,
    *,
    log: str,
    stop_words: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Update the count table as events arrive."""
    stop_list = read_stop_list(spark, stop_words)
    word_counts.count_words(
        spark, log, stop_list, table, checkpoint, interval
    ).awaitTermination()


def count_words_once(
    spark: SparkSession,
    *,
    log: str,
    stop_words: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain word counts over deduplicated events."""
    stop_list = read_stop_list(spark, stop_words)
    query = word_counts.count_distinct_events(
        spark, log, stop_list, table, checkpoint, interval
    )
    query.awaitTermination()


def count_by_hour(
    spark: SparkSession,
    *,
    log: str,
    stop_words: str,
    table: str,
    late_log: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain hourly word counts, routing events logged over two hours late to the late log."""
    stop_list = read_stop_list(spark, stop_words)
    query = word_counts.count_by_hour(
        spark, log, stop_list, table, late_log, checkpoint, interval
    )
    query.awaitTermination()


def track_top_words(
    spark: SparkSession,
    *,
    log: str,
    stop_words: str,
    table: str,
    panes: str,
    checkpoint: str,
    interval: str | None = None,
    top: int = 10,
) -> None:
    """Track the most frequent words over a 24-hour window that slides every six hours."""
    stop_list = read_stop_list(spark, stop_words)
    top_words.track_top_words(
        spark, log, stop_list, table, panes, checkpoint, interval, top
    ).awaitTermination()


def watch_for_new_words(
    spark: SparkSession,
    *,
    log: str,
    stop_words: str,
    counts: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Record the first event for each word that is not in the count table."""
    stop_list = read_stop_list(spark, stop_words)
    known_words = KeyedTable(spark, counts).read()
    word_counts.watch_for_new_words(
        spark, log, stop_list, known_words, table, checkpoint, interval
    ).awaitTermination()


def load_properties(
    spark: SparkSession,
    *,
    inbox: str,
    submitted: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Update a pair table from a stream of (file_id, line_no, line) rows."""
    files = spark.read.schema(PROPERTY_FILES_SCHEMA).parquet(submitted)
    query = ingest.load_properties(
        spark, inbox, files, table, quarantine, checkpoint, interval
    )
    query.awaitTermination()


def append_text_files(
    spark: SparkSession,
    *,
    inbox: str,
    log: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Ingest a stream of (file_id, file_path, modified_at, content) rows into the event log."""
    ingest.append_text_files(spark, inbox, log, checkpoint, interval).awaitTermination()
