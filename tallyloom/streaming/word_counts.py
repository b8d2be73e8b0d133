"""Streaming jobs that incrementally update word tables from the event log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.jobs.word_count import COUNTS
from tallyloom.operators.counting import (
    get_first_occurrences,
    count_words_and_events,
    word_count,
)
from tallyloom.operators.events import ALLOWED_DELAY, decode_events, is_late
from tallyloom.operators.stop_list import StopList
from tallyloom.sources import files
from tallyloom.sources.event_log import EVENT_SCHEMA, LINE_EVENT_SCHEMA, EventLog
from tallyloom.sources.keyed_table import KeyedTable, TableSpec
from tallyloom.streaming.micro_batches import MicroBatch, read_stream, start

DISTINCT_EVENT_COUNTS = TableSpec(
    "word string, cnt bigint, n_events bigint",
    key=["word"],
    merge={"cnt": "sum", "n_events": "sum"},
)
HOURLY_COUNTS = TableSpec(
    "window_start timestamp, word string, cnt bigint",
    key=["window_start", "word"],
    merge={"cnt": "sum"},
)
FIRST_OCCURRENCES = TableSpec(
    "word string, first_seen struct<logged_at: timestamp, event_id: bigint, sender: string>",
    key=["word"],
    merge={"first_seen": "min"},
)


def count_words(
    spark: SparkSession,
    log_path: str,
    stop_list: StopList,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a word count table that matches the batch job's output for the same log.

    Each batch upserts the running totals of its words, so replays are idempotent. Changing the
    stop list requires a new checkpoint, which recounts the log.
    """
    files.require_locations(table=table)
    totals_df = word_count(
        decode_events(read_stream(spark, log_path, EVENT_SCHEMA)), stop_list
    )

    def upsert_totals(batch: MicroBatch) -> None:
        KeyedTable(batch.spark, table, COUNTS).upsert(batch.rows)

    return start(totals_df, upsert_totals, checkpoint, interval, output_mode="update")


def count_distinct_events(
    spark: SparkSession,
    log_path: str,
    stop_list: StopList,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``cnt`` and ``n_events`` per word, deduplicating events by ``event_id``."""
    files.require_locations(table=table)
    events_df = read_stream(spark, log_path, EVENT_SCHEMA).select("event_id", "body")

    def upsert_counts(batch: MicroBatch) -> None:
        counts_table = KeyedTable(batch.spark, table, DISTINCT_EVENT_COUNTS)
        if batch.is_new_to(counts_table):
            new_events_df = decode_events(
                batch.first_deliveries(batch.rows, "event_id", checkpoint)
            )
            counts_table.upsert(
                count_words_and_events(new_events_df, stop_list), batch.receipt
            )

    return start(events_df, upsert_counts, checkpoint, interval)


def count_by_hour(
    spark: SparkSession,
    log_path: str,
    stop_list: StopList,
    table: str,
    late_log_path: str,
    checkpoint: str,
    interval: str | None = None,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> StreamingQuery:
    """Count words per UTC hour of event time, routing late events unchanged to ``late_log_path``.

    Lateness is determined by comparing the event's own two timestamps. A watermark would make it
    depend on batch boundaries, and one sender with a fast clock could make all other events late.
    """
    files.require_locations(table=table, late_log=late_log_path)
    is_late_event = is_late(allowed_delay)

    def upsert_counts(batch: MicroBatch) -> None:
        late_log = EventLog(batch.spark, late_log_path)
        if batch.is_new_to(late_log):
            late_log.append(batch.rows.where(is_late_event), batch.receipt)
        counts_table = KeyedTable(batch.spark, table, HOURLY_COUNTS)
        if batch.is_new_to(counts_table):
            texts_df = decode_events(batch.rows.where(~is_late_event))
            hourly_df = texts_df.withColumn(
                "window_start", F.window("ts", "1 hour")["start"]
            )
            counts_table.upsert(
                word_count(hourly_df, stop_list, by=["window_start"]), batch.receipt
            )

    return start(
        read_stream(spark, log_path, LINE_EVENT_SCHEMA),
        upsert_counts,
        checkpoint,
        interval,
    )


def watch_for_new_words(
    spark: SparkSession,
    log_path: str,
    stop_list: StopList,
    known_words_df: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Record the first occurrence of each word that is not in ``stop_list`` or ``known_words_df``.

    The table keeps the earliest occurrence, so arrival order and replays do not affect the result.
    """
    files.require_locations(table=table)

    def upsert_first_occurrences(batch: MicroBatch) -> None:
        occurrences_df = get_first_occurrences(decode_events(batch.rows), stop_list)
        new_words_df = occurrences_df.join(known_words_df, "word", "left_anti")
        KeyedTable(batch.spark, table, FIRST_OCCURRENCES).upsert(new_words_df)

    return start(
        read_stream(spark, log_path, EVENT_SCHEMA),
        upsert_first_occurrences,
        checkpoint,
        interval,
    )
