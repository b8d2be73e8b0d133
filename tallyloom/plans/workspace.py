"""Scratch workspace for the files and tables of a single run of a predefined query."""

import posixpath
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.partitioning import repartition_if_needed
from tallyloom.operators.stop_list import StopList
from tallyloom.scratch import create_scratch_folder
from tallyloom.sources import files
from tallyloom.sources.keyed_table import KeyedTable, TableSpec
from tallyloom.sources.text_files import write_stop_list

# Small row groups let all cores read a batch in parallel even if it has only a few files.
_DELIVERY_ROW_GROUP_BYTES = 4 * 2**20


class Workspace:
    """A new folder in the cluster's shared scratch space."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = create_scratch_folder(spark, label)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return files.join(self.folder, name)

    def table_from(self, name: str, spec: TableSpec, df: DataFrame) -> str:
        """Create a keyed table from ``df``, whose keys must be unique, and return its path."""
        KeyedTable(self.spark, self.path(name), spec).replace(df, known_unique=True)
        return self.path(name)

    def read(self, name: str, spec: TableSpec) -> DataFrame:
        """Read a keyed table from the workspace."""
        return KeyedTable(self.spark, self.path(name), spec).read()

    def stop_file(self, name: str, stop_list: StopList) -> str:
        """Save a stop list as a text file and return its path."""
        write_stop_list(stop_list.words, self.path(name))
        return self.path(name)

    def replay(
        self,
        df: DataFrame,
        arrival_col: str,
        start_query: Callable[[str, str], StreamingQuery],
    ) -> None:
        """Replay the stored ``df`` through a streaming job in two batches split on ``arrival_col``.

        After each batch is published, ``start_query(input_path, checkpoint)`` processes the
        available data and stops. The next run resumes from the checkpoint and its tables alone.

        A multi-file input is streamed in place instead: one file first, then the rest.
        """
        input_files = sorted(map(unquote, df.inputFiles()))
        if len(input_files) > 1:
            # A file stream source only accepts a single file as a glob pattern.
            folder, name = posixpath.split(files.literal(input_files[0]))
            first_file_glob = files.join(folder, f"{{{name}}}")
            for source in (
                first_file_glob,
                posixpath.dirname(posixpath.commonprefix(input_files)),
            ):
                start_query(source, self.path("checkpoint")).awaitTermination()
            return
        staging_path = self.path("waiting")
        input_path = self.path("inbox")
        batch_number = F.when(in_first_half(df, arrival_col), 1).otherwise(2)
        writer = (
            repartition_if_needed(df)
            .withColumn("delivery", batch_number)
            .write.partitionBy("delivery")
        )
        writer.option("parquet.block.size", _DELIVERY_ROW_GROUP_BYTES).parquet(
            staging_path
        )
        files.make_temporary_folder(self.spark, input_path)
        for name in ("delivery=1", "delivery=2"):
            if files.exists(self.spark, files.join(staging_path, name)):
                files.publish(
                    self.spark,
                    files.join(staging_path, name),
                    files.join(input_path, name),
                )
            start_query(input_path, self.path("checkpoint")).awaitTermination()


def in_first_half(df: DataFrame, column: str) -> Column:
    """Return the predicate ``column <= approximate median`` for a non-null integer or timestamp."""
    (median,) = df.agg(F.percentile_approx(column, 0.5, 100).cast("bigint")).first()
    return F.col(column) <= F.lit(median).cast(df.schema[column].dataType)
