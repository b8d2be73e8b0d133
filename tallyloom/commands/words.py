"""Commands for exact and approximate word counts and stop list maintenance."""

from datetime import datetime

from pyspark.sql import SparkSession

from tallyloom.jobs import summaries, word_count
from tallyloom.operators.events import decode_events
from tallyloom.sources.event_log import read_events
from tallyloom.sources.text_files import read_stop_list


def count_words(
    spark: SparkSession,
    *,
    log: str,
    stop_words: str,
    table: str,
    run: int | None = None,
    logged_before: datetime | None = None,
) -> None:
    """Count words in the event log, excluding stop words, and upsert the counts."""
    word_count.count_words(spark, log, stop_words, table, run, logged_before)


def add_new_events(
    spark: SparkSession, *, log: str, stop_words: str, table: str, until: datetime
) -> None:
    """Incrementally update all-time word totals with events logged since the last run."""
    stop_list = read_stop_list(spark, stop_words)
    word_count.add_new_events(read_events(spark, log), stop_list, table, until)


def count_by_day(spark: SparkSession, *, log: str, stop_words: str, table: str) -> None:
    """Refresh daily word counts for days with new events."""
    stop_list = read_stop_list(spark, stop_words)
    word_count.refresh_daily_counts(read_events(spark, log), stop_list, table)


def purge_stop_words(spark: SparkSession, *, stop_words: str, table: str) -> None:
    """Delete the stop words from a count table."""
    word_count.purge_stop_words(spark, read_stop_list(spark, stop_words), table)


def extend_stop_list(
    spark: SparkSession,
    *,
    log: str,
    stop_words: str,
    output: str,
    min_share: float = 0.01,
) -> None:
    """Write a stop-word file extended with words that occur in a large fraction of events."""
    stop_list = read_stop_list(spark, stop_words)
    word_count.extend_stop_list(read_events(spark, log), stop_list, output, min_share)


def summarize_vocabulary(
    spark: SparkSession, *, log: str, stop_words: str, table: str
) -> None:
    """Store a compact sketch of each day's distinct words."""
    texts = decode_events(read_events(spark, log))
    summaries.summarize_vocabulary(texts, read_stop_list(spark, stop_words), table)


def estimate_vocabulary(spark: SparkSession, *, table: str, rows: int = 20) -> None:
    """Print daily, weekly and cumulative distinct word counts estimated from stored sketches."""
    summaries.estimate_vocabulary(spark, table).orderBy(
        "event_day", ascending=False
    ).show(rows)


def summarize_counts(
    spark: SparkSession, *, log: str, stop_words: str, table: str
) -> None:
    """Store a fixed-size sketch for estimating the count of any word."""
    texts = decode_events(read_events(spark, log))
    summaries.summarize_counts(texts, read_stop_list(spark, stop_words), table)


def estimate_counts(
    spark: SparkSession, *, words: str, table: str, output: str
) -> None:
    """Write the estimated count of each word listed in a file, using the stored sketch."""
    summaries.estimate_counts(spark.read.text(words).toDF("word"), table).write.parquet(
        output
    )
