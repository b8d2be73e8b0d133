"""The event log: an append-only folder of Parquet files with a binary body per event."""

import logging
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.partitioning import with_row_numbers
from tallyloom.sources import files
from tallyloom.sources.daily_table import DAY_COLUMN, DailyTable
from tallyloom.sources.versions import VersionedFolder, create_empty_df

logger = logging.getLogger(__name__)

# ``ts`` is the sender's event time, ``logged_at`` the ingestion time. Retries duplicate whole rows.
EVENT_SCHEMA = "event_id bigint, ts timestamp, logged_at timestamp, sender string, topic string, body binary"

# Events ingested from text files also record their source file and line number.
LINE_EVENT_SCHEMA = f"{EVENT_SCHEMA}, file_path string, line_no bigint"

# Holds the events rewritten by a removal. The leading underscore hides them from running streams.
_CARRYOVER_PATH = "_carried/events"
_VERSION_PATTERN = r"/version=(\d{10})"


def read_events(
    spark: SparkSession, path: str, schema: str = EVENT_SCHEMA
) -> DataFrame:
    """Read all events under ``path``: a Parquet file, folders of them, or a compacted log."""
    files.require_locations(log=path)
    log = VersionedFolder(spark, path)
    if log.kind == DailyTable.KIND:
        return (
            DailyTable(spark, path, f"{schema}, {DAY_COLUMN} date")
            .read()
            .drop(DAY_COLUMN)
        )
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    if "carried_in" not in log.notes:
        return reader.parquet(files.to_glob_pattern(spark, path))
    carryover_path = files.join(
        log.version_path(log.notes["carried_in"]), _CARRYOVER_PATH
    )
    intact_version_paths = map(
        log.version_path, range(log.notes["whole_from"], log.head.number + 1)
    )
    return reader.parquet(*map(files.literal, [carryover_path, *intact_version_paths]))


class EventLog(VersionedFolder):
    """An event log whose appends are atomic for both batch and streaming readers.

    The folder may already contain Parquet event files from an external writer.
    """

    KIND = "event log"
    EXTENDS_OTHER_DATA = True

    def append(self, events_df: DataFrame, notes: dict | None = None) -> None:
        """Append ``events_df``, which must have ``ts`` and ``body``. Existing files are untouched.

        The ``event_id`` and ``logged_at`` columns are generated if missing. Generated IDs
        continue from the current maximum, without gaps.
        """
        next_id = self._next_event_id()
        if "event_id" not in events_df.columns:
            events_df = with_row_numbers(events_df, "event_id", next_id)
        if "logged_at" not in events_df.columns:
            events_df = events_df.withColumn("logged_at", F.current_timestamp())
        observation = Observation()
        metrics = F.count("*").alias("n_events"), F.max("event_id").alias("last_id")
        with self.next_version(notes) as pending:
            events_df.observe(observation, *metrics).write.parquet(pending.path)
            pending.notes["next_event_id"] = max(
                next_id, _next_id(observation.get.get("last_id"))
            )
        logger.info(
            "Appended %d events as %s",
            observation.get.get("n_events", 0),
            self.head.path,
        )

    def read(self, schema: str = EVENT_SCHEMA) -> DataFrame:
        """Read all events, or return an empty DataFrame if the log does not exist yet."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return read_events(self.spark, self.path, schema)

    def matching(self, condition: Column, as_of: int) -> DataFrame:
        """Return the events that match ``condition`` and were in the log at version ``as_of``."""
        return self.read().where(condition & (_extract_source_version() <= as_of))

    def remove(self, condition: Column, as_of: int, notes: dict | None = None) -> None:
        """Atomically remove the :meth:`matching` events from the log.

        Appends up to and including the last one with a match are rewritten without the matching
        events, preserving all columns. Later appends are unchanged.
        """
        should_remove = condition & (_extract_source_version() <= as_of)
        (last_affected_version,) = (
            self.read()
            .where(should_remove)
            .agg(F.max(_extract_source_version()))
            .first()
        )
        with self.next_version(notes) as pending:
            if last_affected_version is not None:
                input_files = map(files.literal, map(unquote, self.read().inputFiles()))
                schema = (
                    self.spark.read.option("mergeSchema", True)
                    .parquet(*input_files)
                    .schema
                )
                retained_df = self.read(schema.toDDL()).where(
                    ~should_remove
                    & (_extract_source_version() <= last_affected_version)
                )
                retained_df.write.parquet(files.join(pending.path, _CARRYOVER_PATH))
                first_intact_version = max(
                    last_affected_version + 1, self.notes.get("whole_from", 1)
                )
                pending.notes.update(
                    carried_in=pending.number, whole_from=first_intact_version
                )

    def superseded(self) -> list[str]:
        """Return the paths new readers no longer need after a removal, for the owner to delete."""
        if "carried_in" not in self.notes:
            return []
        entries = files.list_matching_paths(
            self.spark, files.join(files.literal(self.path), "[!_.]*")
        )
        unversioned_paths = [
            entry for entry in entries if not re.search(f"{_VERSION_PATTERN}$", entry)
        ]
        live_versions = range(self.notes["whole_from"], self.head.number)
        return unversioned_paths + self.versions_except(set(live_versions))

    def _next_event_id(self) -> int:
        if self.kind is None and files.has_data(self.spark, self.path):
            return _next_id(self.read().agg(F.max("event_id")).first()[0])
        return self.notes.get("next_event_id", 0)


def _extract_source_version() -> Column:
    """Extract an event's version from its file path; 0 for carried-over or pre-existing events."""
    digits = F.regexp_extract("_metadata.file_path", f"{_VERSION_PATTERN}/[^/]*$", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0))


def _next_id(last_id: int | None) -> int:
    return 0 if last_id is None else last_id + 1
