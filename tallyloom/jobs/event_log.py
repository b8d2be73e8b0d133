"""Event log ingestion and compaction.

The log does not deduplicate on append, so appending the same rows twice creates duplicates.
Schedulers should pass a ``load_id`` to make retries idempotent: committed loads are then skipped.
"""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import events as event_ops
from tallyloom.sources import files
from tallyloom.sources.daily_table import DailyTable
from tallyloom.sources.event_log import EVENT_SCHEMA, EventLog
from tallyloom.sources.text_files import read_lines
from tallyloom.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

COMPACTED_EVENTS = f"{EVENT_SCHEMA}, event_day date"

_LOAD_MARKERS_DIR = "_loads"


def append_rows(
    df: DataFrame,
    text_column: str,
    time_column: str,
    log_path: str,
    quarantine_path: str,
    load_id: str | None = None,
) -> None:
    """Append one event per row of ``df``.

    Rows with a null timestamp are written unchanged to ``quarantine_path``, one directory per load.
    """
    has_timestamp = F.col(time_column).isNotNull()
    event_log = EventLog(df.sparkSession, log_path)
    quarantine = VersionedFolder(df.sparkSession, quarantine_path)
    if _is_new_load(load_id, quarantine):
        with quarantine.next_version(
            _prepare_load_metadata(load_id, quarantine)
        ) as staged_version:
            df.where(~has_timestamp).write.parquet(staged_version.path)
    if _is_new_load(load_id, event_log):
        events = event_ops.events_from_rows(
            df.where(has_timestamp), text_column, time_column
        )
        event_log.append(events, _prepare_load_metadata(load_id, event_log))


def append_lines(lines: DataFrame, log_path: str, load_id: str | None = None) -> None:
    """Append one event per text file line, using the line's raw bytes as the event body."""
    event_log = EventLog(lines.sparkSession, log_path)
    if _is_new_load(load_id, event_log):
        event_log.append(
            event_ops.events_from_lines(lines),
            _prepare_load_metadata(load_id, event_log),
        )


def append_text_files(
    spark: SparkSession, source_path: str, log_path: str, load_id: str | None = None
) -> None:
    """Run :func:`append_lines` on a text file or a directory of text files."""
    append_lines(read_lines(spark, source_path), log_path, load_id)


def compact(events: DataFrame, table_path: str) -> DataFrame:
    """Write a deduplicated copy of the log, partitioned by day, and return its manifest.

    All columns of ``events`` are preserved. The new copy replaces the previous one only after it
    is fully written.
    """
    compacted_table = DailyTable(events.sparkSession, table_path, COMPACTED_EVENTS)
    compacted_table.replace(
        event_ops.with_event_day(event_ops.deduplicate_events(events))
    )
    return event_ops.build_compaction_manifest(events, compacted_table.read())


def _is_new_load(load_id: str | None, folder: VersionedFolder) -> bool:
    if load_id is None:
        return True
    is_latest_load = load_id in folder.notes.get("loads", [])
    is_retry = is_latest_load or files.exists(
        folder.spark, _load_marker_path(load_id, folder)
    )
    if is_retry:
        logger.info("Load %s is a retry; %s has it already", load_id, folder.path)
    return not is_retry


def _prepare_load_metadata(load_id: str | None, folder: VersionedFolder) -> dict:
    """Return metadata to commit with the load's rows so :func:`_is_new_load` can detect retries.

    This metadata replaces the previous load id, so a permanent marker for that id is created first.
    """
    if load_id is None:
        return {}
    for previous_load_id in folder.notes.get("loads", []):
        files.make_folder(folder.spark, _load_marker_path(previous_load_id, folder))
    return {"loads": [load_id]}


def _load_marker_path(load_id: str, folder: VersionedFolder) -> str:
    digest = hashlib.sha256(load_id.encode()).hexdigest()
    return files.join(folder.path, _LOAD_MARKERS_DIR, digest[:2], digest)
