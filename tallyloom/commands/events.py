"""Commands for event log ingestion and maintenance."""

from datetime import datetime

from pyspark.sql import SparkSession

from tallyloom.jobs import event_log, word_count
from tallyloom.sources.event_log import LINE_EVENT_SCHEMA, EventLog, read_events


def append_files(
    spark: SparkSession, *, source: str, log: str, load_id: str | None = None
) -> None:
    """Append each line of the source text files to the event log."""
    event_log.append_text_files(spark, source, log, load_id)


def append_rows(
    spark: SparkSession,
    *,
    parquet: str,
    text_column: str,
    time_column: str,
    log: str,
    quarantine: str,
    load_id: str | None = None,
) -> None:
    """Append each row of a table to the event log, quarantining rows with a null timestamp."""
    source_df = spark.read.parquet(parquet)
    event_log.append_rows(source_df, text_column, time_column, log, quarantine, load_id)


def compact_log(spark: SparkSession, *, log: str, table: str, rows: int = 20) -> None:
    """Write a deduplicated copy of the log, partitioned by day, and print the manifest."""
    manifest = event_log.compact(read_events(spark, log, LINE_EVENT_SCHEMA), table)
    manifest.orderBy("event_day", ascending=False).show(rows, truncate=False)


def expire_log(
    spark: SparkSession,
    *,
    log: str,
    stop_words: str,
    table: str,
    logged_before: datetime,
) -> None:
    """Roll up old events into all-time word totals and list the log's superseded paths."""
    word_count.expire_events(spark, log, stop_words, table, logged_before)
    print(*EventLog(spark, log).superseded(), sep="\n")
