"""Migration of the count and pair tables to and from a binary key-value store."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.jobs.load_properties import PAIRS
from tallyloom.jobs.word_count import COUNTS
from tallyloom.operators import byte_store
from tallyloom.operators.byte_store import COUNT_STORE, PAIR_STORE
from tallyloom.sources import files
from tallyloom.sources.keyed_table import KeyedTable, TableSpec

BYTE_ROWS = TableSpec("row_key binary, row_value binary", key=["row_key"])
CORRUPT_ROWS = TableSpec(
    "store_name string, row_key binary, row_value binary, status string",
    key=["store_name", "row_key"],
)


class MigrationResult(NamedTuple):
    """The two migrated tables and the quarantined rows, all read back from storage."""

    counts: DataFrame
    pairs: DataFrame
    set_aside: DataFrame


def export_tables(
    counts: DataFrame, pairs: DataFrame, output_dir: str
) -> MigrationResult:
    """Export each keyed table to ``output_dir`` as a binary ``row_key, row_value`` table.

    Counts that overflow a signed 32-bit integer go to the ``too_large`` table instead of wrapping.
    """

    def write_table(name: str, spec: TableSpec, df: DataFrame) -> DataFrame:
        table = KeyedTable(df.sparkSession, files.join(output_dir, name), spec)
        table.replace(df, known_unique=True)
        return table.read()

    files.require_locations(folder=output_dir)
    encoded = byte_store.encode_counts(counts)
    fits_int32 = F.col("row_value").isNotNull()
    return MigrationResult(
        counts=write_table(COUNT_STORE, BYTE_ROWS, encoded.where(fits_int32)),
        pairs=write_table(PAIR_STORE, BYTE_ROWS, byte_store.encode_pairs(pairs)),
        set_aside=write_table("too_large", COUNTS, encoded.where(~fits_int32)),
    )


def import_dump(
    dump_df: DataFrame, counts_path: str, pairs_path: str, quarantine_path: str
) -> MigrationResult:
    """Upsert the valid rows of a binary dump into typed tables and quarantine the rest."""
    spark = dump_df.sparkSession
    count_table = KeyedTable(spark, counts_path, COUNTS)
    pair_table = KeyedTable(spark, pairs_path, PAIRS)
    quarantine_table = KeyedTable(spark, quarantine_path, CORRUPT_ROWS)
    decoded = byte_store.decode_dump(dump_df)
    quarantine_table.upsert(decoded.where(F.col("status") != "ok"))
    count_table.upsert(byte_store.select_valid_counts(decoded))
    pair_table.upsert(byte_store.select_valid_pairs(decoded))
    return MigrationResult(
        count_table.read(), pair_table.read(), quarantine_table.read()
    )
