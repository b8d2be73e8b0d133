"""Event creation, decoding and deduplication, and data quality reports for the log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tallyloom.functions.binary import raw_lines
from tallyloom.functions.text import decode_utf8, has_words, is_utf8
from tallyloom.functions.times import assume_utc, is_later_by, utc_day
from tallyloom.operators.joins import mark_candidates

ALLOWED_DELAY = timedelta(hours=2)


def decode_events(events: DataFrame) -> DataFrame:
    """Add ``text`` (the body decoded as UTF-8, U+FFFD for invalid bytes) and ``well_formed``."""
    body = F.col("body")
    return events.withColumns({"text": decode_utf8(body), "well_formed": is_utf8(body)})


def with_event_day(events: DataFrame) -> DataFrame:
    """Add ``event_day``, the UTC date of the event time, regardless of when it was logged."""
    return events.withColumn("event_day", utc_day(F.col("ts")))


def split_duplicate_candidates(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into rows with a guaranteed unique ``event_id`` and possible duplicates.

    Only IDs are shuffled for this check, so most event bodies never need to be shuffled.
    """
    duplicate_ids = events.groupBy("event_id").count().where("count > 1")
    marked = mark_candidates(events, duplicate_ids, "event_id")
    unique = marked.where("NOT is_candidate")
    candidates = marked.where("is_candidate")
    return unique.drop("is_candidate"), candidates.drop("is_candidate")


def deduplicate_with_counts(events: DataFrame) -> DataFrame:
    """Return one row per ``event_id``, with its original row count in ``copies``."""
    unique, candidates = split_duplicate_candidates(events)
    deduplicated = candidates.groupBy(*events.columns).agg(F.count("*").alias("copies"))
    return unique.withColumn("copies", F.lit(1)).unionByName(deduplicated)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. Each task drops its local duplicates before the shuffle."""
    unique, candidates = split_duplicate_candidates(events)
    return unique.unionByName(candidates.dropDuplicates(["event_id"]))


def is_late(allowed_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Return whether an event was logged more than ``allowed_delay`` after its event time."""
    return is_later_by(F.col("logged_at"), F.col("ts"), allowed_delay)


def events_from_rows(rows: DataFrame, text_column: str, time_column: str) -> DataFrame:
    """Convert each row to a ``ts, body`` event. Timezone-naive timestamps are treated as UTC."""
    ts = F.col(time_column)
    if isinstance(rows.schema[time_column].dataType, TimestampNTZType):
        ts = assume_utc(ts)
    return rows.select(
        ts.cast("timestamp").alias("ts"),
        F.col(text_column).cast("binary").alias("body"),
    )


def split_lines(text_files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per line, including blank lines.

    ``line_no`` is 1-based, ``body`` holds the raw bytes and ``line`` the decoded text.
    """
    lines = F.posexplode(raw_lines(F.col("content"))).alias("line_no", "body")
    return (
        text_files.select("*", lines)
        .drop("content")
        .withColumn("line_no", F.col("line_no").cast("bigint") + 1)
        .withColumn("line", decode_utf8(F.col("body")))
    )


def events_from_lines(lines: DataFrame) -> DataFrame:
    """Convert each line to an event, using the file's modification time as the event time."""
    return lines.select(
        F.col("modified_at").alias("ts"), "body", "file_path", "line_no"
    )


def build_sender_report(
    events: DataFrame, allowed_delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Report rows that distort counts, per sender: duplicate, empty, malformed, late or large."""
    return (
        decode_events(events)
        .groupBy("sender")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count_distinct("event_id")).alias("repeated_rows"),
            F.count_if(F.col("body").isNull()).alias("null_bodies"),
            F.count_if(~has_words(F.col("text"))).alias("blank_bodies"),
            F.count_if(~F.col("well_formed")).alias("ill_formed_bodies"),
            F.count_if(is_late(allowed_delay)).alias("late_rows"),
            F.max(F.length("body")).cast("bigint").alias("max_body_bytes"),
        )
    )


def build_compaction_manifest(events: DataFrame, compacted: DataFrame) -> DataFrame:
    """Return a compaction's input row count and output statistics for each day."""
    input_stats = (
        with_event_day(events).groupBy("event_day").agg(F.count("*").alias("rows_in"))
    )
    output_stats = compacted.groupBy("event_day").agg(
        F.count("*").alias("n_events"),
        F.coalesce(F.sum(F.length("body")), F.lit(0)).alias("body_bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return input_stats.join(output_stats, "event_day", "full")
