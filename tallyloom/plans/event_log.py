"""Queries for event log ingestion, reads, data quality checks and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.jobs import event_log as jobs
from tallyloom.jobs.word_count import count_words
from tallyloom.operators import events, log_noise
from tallyloom.operators.partitioning import repartition_if_needed
from tallyloom.plans.workspace import Workspace, in_first_half
from tallyloom.sources.dataset import Dataset
from tallyloom.sources.event_log import EventLog


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw log rows with the body hex-encoded."""
    return (
        Dataset(spark, data_dir)
        .events()
        .withColumn("body_hex", F.hex("body"))
        .drop("body")
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event's body to text and flag whether it is valid UTF-8."""
    decoded = events.decode_events(Dataset(spark, data_dir).events())
    return decoded.select("event_id", "ts", "text", "well_formed")


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw text files into numbered lines, tolerating mixed line endings and invalid UTF-8."""
    lines = events.split_lines(
        repartition_if_needed(Dataset(spark, data_dir).text_files())
    )
    return lines.select("file_id", "line_no", "line")


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ``props`` from the ``events`` table to the log in two batches, and read it back."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "append-events")
    log = _create_writable_log(data, workspace)
    source = data.table("events", "event_id bigint, ts timestamp_ntz, props string")
    is_first_half = in_first_half(source, "event_id")
    batches = {
        "first": source.where(is_first_half),
        "second": source.where(~is_first_half),
    }
    for load_id, batch in batches.items():
        jobs.append_rows(
            batch, "props", "ts", log.path, workspace.path("without-time"), load_id
        )
    return log.read().select("ts", F.hex("body").alias("body_hex"))


def text_files_to_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the lines of the raw text files to the log, then count words over the full log."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "text-files-to-counts")
    log = _create_writable_log(data, workspace)
    jobs.append_lines(
        events.split_lines(repartition_if_needed(data.text_files())), log.path
    )
    stop_words_path = workspace.stop_file("stop-words.txt", data.stop_list())
    return count_words(spark, log.path, stop_words_path, workspace.path("counts"))


def compact_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log into daily partitions, deduplicate retried writes and return the manifest."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "compact-log")
    return jobs.compact(data.events(), workspace.path("compacted"))


def sender_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report senders whose duplicate, empty, malformed, late or oversized events distort counts."""
    return events.build_sender_report(Dataset(spark, data_dir).events())


def retry_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's overcount from retried writes, to correct totals without a recount."""
    data = Dataset(spark, data_dir)
    return log_noise.compute_retry_overcount(
        events.decode_events(data.events()), data.stop_list()
    )


def heartbeat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts logged repeatedly under new event IDs, and their contribution to the counts."""
    data = Dataset(spark, data_dir)
    return log_noise.find_heartbeats(
        events.decode_events(data.events()), data.stop_list()
    )


def _create_writable_log(data: Dataset, workspace: Workspace) -> EventLog:
    """Create a log in the workspace, seeded with the dataset's event timestamps and bodies."""
    log = EventLog(data.spark, workspace.path("log"))
    log.append(data.events().select("ts", "body"))
    return log
