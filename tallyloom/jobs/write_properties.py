"""Export the properties table as key=value files that can be edited and reloaded."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.pairs import round_trip_status
from tallyloom.jobs.load_properties import load_text_files
from tallyloom.scratch import create_scratch_folder
from tallyloom.sources import files
from tallyloom.sources.keyed_table import KeyedTable, TableSpec
from tallyloom.sources.text_files import TextFolder

UNWRITABLE = TableSpec(
    "prop_key string, prop_value string, status string", key=["prop_key"]
)
LINES_PER_FILE = 100_000


class RoundTripError(RuntimeError):
    """Raised when reloading the exported files does not reproduce the source pairs."""


class WriteResult(NamedTuple):
    """The output folder, the pairs reloaded from it, and the quarantined pairs."""

    folder: str
    loaded: DataFrame
    set_aside: DataFrame


def write_files(
    spark: SparkSession, table: str, folder: str, quarantine: str
) -> WriteResult:
    """Write one line per pair that the format can represent, and quarantine the rest.

    Nothing is escaped or repaired. The staged files are first loaded into an empty table, and
    replace the previous output only if the round trip reproduces their pairs exactly.
    """
    files.require_locations(table=table, folder=folder, quarantine=quarantine)
    pairs = KeyedTable(spark, table).read().select("prop_key", "prop_value")
    pairs_with_status = pairs.withColumn(
        "status", round_trip_status(F.col("prop_key"), F.col("prop_value"))
    )
    valid_pairs = pairs_with_status.where("status = 'ok'").drop("status")
    output = TextFolder(spark, folder)
    quarantine_table = KeyedTable(spark, quarantine, UNWRITABLE)
    with output.next_version() as staged_version:
        text_dir = files.join(staged_version.path, TextFolder.FILES)
        validation_dir = create_scratch_folder(spark, "trial-load")
        writer = valid_pairs.select(F.concat_ws("=", "prop_key", "prop_value")).write
        writer.option("maxRecordsPerFile", LINES_PER_FILE).text(
            text_dir, compression="none"
        )
        files.remove_checksums(spark, text_dir)
        reloaded_pairs, _ = load_text_files(
            spark, text_dir, f"{validation_dir}/pairs", f"{validation_dir}/failures"
        )
        signed_pairs = valid_pairs.withColumn("side", F.lit(1)).union(
            reloaded_pairs.withColumn("side", F.lit(-1))
        )
        if (
            mismatch := signed_pairs.groupBy(*valid_pairs.columns)
            .sum("side")
            .where("`sum(side)` != 0")
            .first()
        ):
            raise RoundTripError(
                f"the key {mismatch.prop_key!r} does not load as it was written"
            )
        quarantine_table.replace(
            pairs_with_status.where("status != 'ok'"), known_unique=True
        )
    return WriteResult(
        files.join(output.head.path, TextFolder.FILES),
        reloaded_pairs,
        quarantine_table.read(),
    )
