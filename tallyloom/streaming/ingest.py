"""Streaming ingestion of key=value lines and raw text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.jobs.load_properties import QUARANTINE
from tallyloom.operators.events import events_from_lines, split_lines
from tallyloom.operators.properties import (
    LOAD_ORDER,
    find_rejected_lines,
    extract_writes,
)
from tallyloom.sources import files
from tallyloom.sources.dataset import PROPERTY_LINES_SCHEMA, TEXT_FILES_SCHEMA
from tallyloom.sources.event_log import EventLog
from tallyloom.sources.keyed_table import KeyedTable, TableSpec
from tallyloom.streaming.micro_batches import MicroBatch, read_stream, start

# The ``last_write`` struct starts with the load order fields, so ``max`` selects the latest write.
LIVE_PAIRS = TableSpec(
    "prop_key string, n_writes bigint, last_write "
    "struct<submitted_at: timestamp, file_id: bigint, line_no: bigint, prop_value: string>",
    key=["prop_key"],
    merge={"n_writes": "sum", "last_write": "max"},
)


def load_properties(
    spark: SparkSession,
    source: str,
    submitted: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream lines from Parquet files under ``source`` and upsert them into a key-value table.

    Conflicts are resolved by load order, not arrival order, so a late older line never overwrites
    a newer value. A file may be incomplete at any time, so lines are validated and quarantined
    individually.
    """
    files.require_locations(table=table, quarantine=quarantine)

    def upsert_properties(batch: MicroBatch) -> None:
        quarantine_table = KeyedTable(batch.spark, quarantine, QUARANTINE)
        if batch.is_new_to(quarantine_table):
            quarantine_table.upsert(
                find_rejected_lines(batch.rows, submitted), batch.receipt
            )
        pairs_table = KeyedTable(batch.spark, table, LIVE_PAIRS)
        if batch.is_new_to(pairs_table):
            last_write = F.max(F.struct(*LOAD_ORDER, "prop_value")).alias("last_write")
            by_key = extract_writes(batch.rows, submitted).groupBy("prop_key")
            pairs_table.upsert(
                by_key.agg(F.count("*").alias("n_writes"), last_write), batch.receipt
            )

    return start(
        read_stream(spark, source, PROPERTY_LINES_SCHEMA),
        upsert_properties,
        checkpoint,
        interval,
    )


def read_current_pairs(spark: SparkSession, table: str) -> DataFrame:
    """Read the :func:`load_properties` table as ``prop_key, prop_value, updated_at, n_writes``."""
    updated_at = F.col("last_write.submitted_at").alias("updated_at")
    pairs_df = KeyedTable(spark, table, LIVE_PAIRS).read()
    return pairs_df.select("prop_key", "last_write.prop_value", updated_at, "n_writes")


def append_text_files(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream text files stored as Parquet rows under ``source``, appending one event per line.

    Files are deduplicated by path, modification time and content. Only a digest of the three is
    stored as deduplication state.
    """
    files.require_locations(log=log_path)
    content_hash = F.coalesce(F.sha2("content", 256), F.lit(""))
    dedup_columns = F.unix_micros("modified_at"), content_hash, "file_path"
    digest = F.unhex(F.sha2(F.concat_ws(" ", *dedup_columns), 256))

    def append_lines(batch: MicroBatch) -> None:
        event_log = EventLog(batch.spark, log_path)
        if batch.is_new_to(event_log):
            incoming_df = batch.rows.withColumn("digest", digest)
            new_files_df = batch.first_deliveries(incoming_df, "digest", checkpoint)
            event_log.append(
                events_from_lines(split_lines(new_files_df)), batch.receipt
            )

    return start(
        read_stream(spark, source, TEXT_FILES_SCHEMA),
        append_lines,
        checkpoint,
        interval,
    )
