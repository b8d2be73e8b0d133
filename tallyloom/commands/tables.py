"""Commands that import, export, compact, show and query tables."""

from pyspark.sql import SparkSession

from tallyloom.jobs import migration
from tallyloom.jobs.load_properties import PAIRS
from tallyloom.jobs.word_count import COUNTS, TOTALS
from tallyloom.plans.catalog import all_queries
from tallyloom.sources.dataset import LEGACY_ROWS_SCHEMA
from tallyloom.sources.keyed_table import KeyedTable

# Specs for the tables written by count-words, add-new-events and load-properties, respectively.
LAYOUTS = {"counts": COUNTS, "totals": TOTALS, "pairs": PAIRS}


def export_tables(spark: SparkSession, *, counts: str, pairs: str, output: str) -> None:
    """Export the count table and the pair table as binary keys and values."""
    result = migration.export_tables(
        KeyedTable(spark, counts).read(), KeyedTable(spark, pairs).read(), output
    )
    print(f"Counts too large to export: {result.set_aside.count()}")


def import_dump(
    spark: SparkSession, *, dump: str, counts: str, pairs: str, quarantine: str
) -> None:
    """Import a dump of binary keys and values into the count table and the pair table."""
    dump_df = spark.read.schema(LEGACY_ROWS_SCHEMA).parquet(dump)
    result = migration.import_dump(dump_df, counts, pairs, quarantine)
    print(f"Rows in quarantine: {result.set_aside.count()}")


def import_table(spark: SparkSession, *, parquet: str, kind: str, table: str) -> None:
    """Bootstrap a keyed table from plain Parquet for subsequent jobs to update."""
    keyed_table = KeyedTable(spark, table, LAYOUTS[kind])
    if keyed_table.kind:
        raise FileExistsError(f"there is a table at {table} already")
    keyed_table.replace(spark.read.parquet(parquet))


def compact_table(spark: SparkSession, *, table: str) -> None:
    """Compact a keyed table into a single version and list the superseded directories."""
    keyed_table = KeyedTable(spark, table)
    keyed_table.compact()
    print(*keyed_table.superseded(), sep="\n")


def show(spark: SparkSession, *, table: str, rows: int = 20) -> None:
    """Print the first rows of a keyed table in key order."""
    keyed_table = KeyedTable(spark, table)
    keyed_table.read().orderBy(*keyed_table.layout.key).show(rows, truncate=False)


def query(
    spark: SparkSession,
    *,
    name: str,
    data: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a predefined query and print its first rows, or write the full result as Parquet."""
    result = all_queries()[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(rows)
