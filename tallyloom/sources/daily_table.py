"""Parquet tables partitioned by day and updated by overwriting whole partitions."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.sources import files
from tallyloom.sources.versions import VersionedFolder, create_empty_df

logger = logging.getLogger(__name__)

DAY_COLUMN = "event_day"


class DailyTable(VersionedFolder):
    """A table partitioned by ``event_day``. Each partition is in the version that last wrote it."""

    KIND = "daily table"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self._schema = StructType.fromDDL(schema)

    def day_folders(self) -> dict[str, str]:
        """Return the current path of each partition, keyed by ISO date."""
        return {
            day: files.join(self.version_path(version), f"{DAY_COLUMN}={day}")
            for day, version in self._days.items()
        }

    def read(self) -> DataFrame:
        """Read the table. Filters on ``event_day`` benefit from partition pruning."""
        if not self._days:
            return create_empty_df(self.spark, self._schema.toDDL())
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        partition_paths = map(files.literal, self.day_folders().values())
        return reader.parquet(*partition_paths).select(*self._schema.names)

    def replace_days(
        self, df: DataFrame, days: Iterable[date | str], notes: dict | None = None
    ) -> None:
        """Atomically overwrite the ``days`` partitions with ``df``, leaving the rest untouched."""
        replaced_days = set(map(str, days))
        day_versions = {
            day: version
            for day, version in self._days.items()
            if day not in replaced_days
        }
        with self.next_version(notes) as pending:
            # Rebalance to write a few full-sized files per day and split skewed days across tasks.
            df.hint("rebalance", DAY_COLUMN).write.partitionBy(DAY_COLUMN).parquet(
                pending.path
            )
            written_paths = files.list_matching_paths(
                self.spark, files.join(pending.path, f"{DAY_COLUMN}=*")
            )
            for partition_path in written_paths:
                day_versions[partition_path.rpartition("=")[2]] = pending.number
            pending.notes["days"] = day_versions
        logger.info(
            "Wrote %d of %d days to %s",
            len(written_paths),
            len(day_versions),
            self.head.path,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_days(df, self._days)

    def superseded(self) -> list[str]:
        """Return the folders new readers no longer need. Deletion is left to the table's owner."""
        return self.versions_except(set(self._days.values()))

    @property
    def _days(self) -> dict[str, int]:
        return self.notes.get("days", {})
