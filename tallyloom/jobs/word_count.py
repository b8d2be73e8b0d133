"""Word count jobs and maintenance of their output tables."""

from datetime import date, datetime, time
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.times import epoch_micros, timestamp_literal
from tallyloom.operators.counting import count_with_retries, word_count
from tallyloom.operators.events import decode_events, with_event_day
from tallyloom.operators.partitioning import repartition_if_needed
from tallyloom.operators.stop_list import StopList
from tallyloom.operators.stop_list_reports import find_candidates
from tallyloom.scratch import materialize
from tallyloom.sources import files
from tallyloom.sources.daily_table import DailyTable
from tallyloom.sources.event_log import EventLog, read_events
from tallyloom.sources.keyed_table import KeyedTable, TableSpec
from tallyloom.sources.text_files import read_stop_list, write_stop_list

COUNTS = TableSpec("word string, cnt bigint", key=["word"])
COUNTS_BY_RUN = TableSpec("word string, cnt bigint, last_run bigint", key=["word"])
TOTALS = TableSpec("word string, cnt bigint", key=["word"], merge={"cnt": "sum"})
DAILY_COUNTS = "event_day date, word string, cnt bigint, n_events bigint"

# Skip only the longest ranges of unchanged days to keep the scan predicate small.
_MAX_SKIPPED_GAPS = 32


def count_words(
    spark: SparkSession,
    log: str,
    stop_words: str,
    table: str,
    run: int | None = None,
    logged_before: datetime | None = None,
) -> DataFrame:
    """Count the words in the full log, excluding stop words, and upsert the counts.

    New counts overwrite stored ones, so the job is idempotent. Rows are never deleted: a word that
    has become a stop word keeps its last count until :func:`purge_stop_words` runs. If ``run`` is
    set, it is recorded in ``last_run`` for each row written. If ``logged_before`` is set, the log
    is counted as of that time, which makes the run reproducible.

    Returns the updated table.
    """
    files.require_locations(log=log, stop_words=stop_words, table=table)
    events = read_events(spark, log)
    if logged_before is not None:
        events = events.where(F.col("logged_at") < timestamp_literal(logged_before))
    counts = word_count(
        decode_events(repartition_if_needed(events)), read_stop_list(spark, stop_words)
    )
    counts_table = KeyedTable(spark, table, COUNTS if run is None else COUNTS_BY_RUN)
    counts_table.upsert(counts.withColumn("last_run", F.lit(run)))
    return counts_table.read()


def add_new_events(
    events: DataFrame, stop_list: StopList, table: str, until: datetime
) -> DataFrame:
    """Update the all-time word totals with events logged since the last run, up to ``until``.

    The log must be complete up to ``until``. That watermark is committed in the same write as the
    counts, so a rerun is a no-op. Returns the updated table.
    """
    totals_table = KeyedTable(events.sparkSession, table, TOTALS)
    watermark = totals_table.notes.get("counted_until")
    if watermark is None or watermark < epoch_micros(until):
        new_events = events.where(F.col("logged_at") <= timestamp_literal(until))
        if watermark is not None:
            new_events = new_events.where(
                F.col("logged_at") > F.timestamp_micros(F.lit(watermark))
            )
        counts = word_count(decode_events(repartition_if_needed(new_events)), stop_list)
        totals_table.upsert(counts, notes={"counted_until": epoch_micros(until)})
    return totals_table.read()


def expire_events(
    spark: SparkSession, log: str, stop_words: str, table: str, before: datetime
) -> DataFrame:
    """Roll events logged earlier than ``before`` into the word totals and delete them from the log.

    The totals are committed first, with metadata identifying the expired events, and the log
    records the same metadata when it deletes them. A mismatch means a run failed between the two
    writes, so its pending deletion is completed before anything else is counted. Returns the
    updated totals.
    """
    files.require_locations(log=log, stop_words=stop_words, table=table)
    if not files.exists(spark, log):
        raise FileNotFoundError(f"there is no log at {log}")
    stop_list = read_stop_list(spark, stop_words)
    event_log = EventLog(spark, log)
    totals_table = KeyedTable(spark, table, TOTALS)
    if (
        event_log.kind not in (None, EventLog.KIND)
        or "counted_until" in totals_table.notes
    ):
        raise ValueError(
            "expiry needs the log that is appended to, and totals of its own"
        )
    totals_expiry, log_expiry = (
        store.notes.get("expiry", {"number": 0}) for store in (totals_table, event_log)
    )
    if totals_expiry["number"] - log_expiry["number"] == 1:
        event_log.remove(
            _is_expired(totals_expiry),
            totals_expiry["log_version"],
            {"expiry": totals_expiry},
        )
    elif totals_expiry != log_expiry:
        raise ValueError(f"the totals at {table} are not those of the log at {log}")

    expiry_number = totals_expiry["number"] + 1
    log_version = event_log.head.number
    expiry = {
        "number": expiry_number,
        "before": epoch_micros(before),
        "log_version": log_version,
    }
    expired_events = event_log.matching(_is_expired(expiry), log_version)
    if not expired_events.isEmpty():
        totals_table.upsert(
            word_count(decode_events(repartition_if_needed(expired_events)), stop_list),
            {"expiry": expiry},
        )
        event_log.remove(_is_expired(expiry), log_version, {"expiry": expiry})
    return totals_table.read()


def refresh_daily_counts(
    events: DataFrame, stop_list: StopList, table: str
) -> DataFrame:
    """Recompute word counts only for days whose events have changed since the last run.

    The table stores a checksum of each day's event ids, so late-arriving rows always trigger a
    recount, even if compaction has removed an equal number of rows. Returns the updated table.
    """
    daily_table = DailyTable(events.sparkSession, table, DAILY_COUNTS)
    stored_checksums = daily_table.notes.get("checksums", {})
    day_stats = _collect_day_stats(events)
    changed_days = {
        day: checksum
        for day, checksum, _ in day_stats
        if checksum != stored_checksums.get(str(day))
    }
    if changed_days:
        nonempty_splits = {
            split
            for day, _, splits in day_stats
            if day in changed_days
            for split in splits
        }
        texts = decode_events(
            repartition_if_needed(
                _filter_events_by_days(events, list(changed_days)), len(nonempty_splits)
            )
        )
        daily_table.replace_days(
            count_with_retries(texts, stop_list, by=["event_day"]),
            days=changed_days,
            notes={
                "checksums": stored_checksums
                | {str(day): checksum for day, checksum in changed_days.items()}
            },
        )
    return daily_table.read()


def purge_stop_words(spark: SparkSession, stop_list: StopList, table: str) -> DataFrame:
    """Delete the stop words from a count table. Returns the updated table."""
    counts_table = KeyedTable(spark, table)
    counts_table.delete(stop_list.words)
    return counts_table.read()


def extend_stop_list(
    events: DataFrame, stop_list: StopList, new_file: str, min_share: float = 0.01
) -> DataFrame:
    """Write a new stop-word file, adding words found in at least ``min_share`` of the events.

    Returns the added words with their document frequency.
    """
    frequent_words = find_candidates(decode_events(events), stop_list, min_share)
    candidates = materialize(frequent_words, "candidates")
    write_stop_list(stop_list.words.unionByName(candidates.select("word")), new_file)
    return candidates


def _is_expired(expiry: dict) -> Column:
    return F.col("logged_at") < F.timestamp_micros(F.lit(expiry["before"]))


def _collect_day_stats(events: DataFrame) -> list[Row]:
    """Collect each day with its event id checksum and input split ids (at most one per core)."""
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    return (
        with_event_day(events)
        .groupBy("event_day", F.spark_partition_id().alias("split"))
        .agg(F.sum(F.xxhash64("event_id").cast("decimal(28, 0)")).alias("checksum"))
        .groupBy("event_day")
        .agg(
            F.sum("checksum").cast("string"),
            F.slice(F.collect_list("split"), 1, parallelism),
        )
        .collect()
    )


def _filter_events_by_days(events: DataFrame, days: list[date]) -> DataFrame:
    """Filter events to ``days``. The range predicates on ``ts`` enable data skipping."""
    ts = F.col("ts")
    in_range = ts.between(_start_of_day(min(days)), _end_of_day(max(days)))
    gaps = [
        (day, next_day)
        for day, next_day in pairwise(sorted(days))
        if (next_day - day).days > 1
    ]
    gaps.sort(key=lambda gap: gap[1] - gap[0], reverse=True)
    for day, next_day in gaps[:_MAX_SKIPPED_GAPS]:
        in_range &= (ts <= _end_of_day(day)) | (ts >= _start_of_day(next_day))
    return with_event_day(events.where(in_range)).where(F.col("event_day").isin(days))


def _start_of_day(day: date) -> Column:
    return timestamp_literal(datetime.combine(day, time.min))


def _end_of_day(day: date) -> Column:
    return timestamp_literal(datetime.combine(day, time.max))
