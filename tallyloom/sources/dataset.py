"""A folder of input tables, each stored as ``NAME.parquet`` and read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.events import decode_events
from tallyloom.operators.partitioning import repartition_if_needed
from tallyloom.operators.stop_list import StopList
from tallyloom.sources import files
from tallyloom.sources.event_log import read_events

TEXT_FILES_SCHEMA = (
    "file_id bigint, file_path string, modified_at timestamp, content binary"
)
STOPWORD_LINES_SCHEMA = "list_name string, line_no bigint, line string"
PROPERTY_FILES_SCHEMA = "file_id bigint, file_path string, submitted_at timestamp"
PROPERTY_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
STORED_COUNTS_SCHEMA = "word string, cnt bigint"
STORED_PAIRS_SCHEMA = "prop_key string, prop_value string"
LEGACY_ROWS_SCHEMA = "store_name string, row_key binary, row_value binary"

# Names of the current stop list and its replacement.
BASE_LIST = "base"
REVISED_LIST = "revised"


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in ``folder``. Each may be one Parquet file or a folder of them."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return files.join(self.folder, f"{name}.parquet")

    def table(self, name: str, schema: str) -> DataFrame:
        """Read the named table with the given ``schema``."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    @property
    def log(self) -> str:
        """The path of the event log."""
        return self.path("stream_events")

    def events(self) -> DataFrame:
        """Read the event log."""
        return read_events(self.spark, self.log)

    def texts(self) -> DataFrame:
        """Read the events with decoded bodies, repartitioned as needed for parallel tokenizing."""
        return decode_events(repartition_if_needed(self.events()))

    def text_files(self) -> DataFrame:
        """Read the raw text files awaiting ingestion into the log, one per row."""
        return self.table("text_files", TEXT_FILES_SCHEMA)

    def stopword_lines(self) -> DataFrame:
        """Read the lines of all stop lists."""
        return self.table("stopword_lines", STOPWORD_LINES_SCHEMA)

    def stop_list(self, name: str = BASE_LIST) -> StopList:
        """Load the named stop list."""
        lines_df = self.stopword_lines().where(F.col("list_name") == name)
        return StopList(lines_df.select(F.col("line").alias("word")))

    def property_files(self) -> DataFrame:
        """Read the metadata of the key=value files submitted to the loader."""
        return self.table("property_files", PROPERTY_FILES_SCHEMA)

    def property_lines(self) -> DataFrame:
        """Read the raw lines of the key=value files."""
        return self.table("property_lines", PROPERTY_LINES_SCHEMA)

    def stored_counts(self) -> DataFrame:
        """Read the initial count table, before the log is counted."""
        return self.table("stored_counts", STORED_COUNTS_SCHEMA)

    def stored_pairs(self) -> DataFrame:
        """Read the initial pair table, before any file is loaded."""
        return self.table("stored_pairs", STORED_PAIRS_SCHEMA)

    def legacy_rows(self) -> DataFrame:
        """Read the binary dump of a legacy installation's count and pair tables."""
        return self.table("legacy_rows", LEGACY_ROWS_SCHEMA)
