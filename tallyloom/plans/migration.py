"""Migrate the count and pair tables to and from the binary format of a key/value store."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.jobs import migration
from tallyloom.jobs.word_count import COUNTS
from tallyloom.operators.byte_store import (
    COUNT_STORE,
    PAIR_STORE,
    decode_dump,
    select_valid_counts,
)
from tallyloom.plans.workspace import Workspace
from tallyloom.sources.dataset import Dataset
from tallyloom.sources.keyed_table import KeyedTable


def export_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both tables as bytes and return the rows; ``value_hex`` is null on count overflow."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "export")
    exported = migration.export_tables(
        data.stored_counts(), data.stored_pairs(), workspace.folder
    )
    value_hex = F.hex("row_value").alias("value_hex")
    return _union_all(
        exported.counts.select(
            *_build_key_columns(F.lit(COUNT_STORE), "row_key"), value_hex
        ),
        exported.pairs.select(
            *_build_key_columns(F.lit(PAIR_STORE), "row_key"), value_hex
        ),
        exported.set_aside.select(*_build_key_columns(F.lit(COUNT_STORE), "word")),
    )


def import_legacy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the binary dump into typed tables and return each row with its import status."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "import")
    imported = migration.import_dump(
        data.legacy_rows(),
        workspace.path("counts"),
        workspace.path("pairs"),
        workspace.path("quarantine"),
    )

    def format_valid_rows(
        df: DataFrame, store_name: str, key: str, value: str
    ) -> DataFrame:
        status = F.lit("ok").alias("status")
        key_text = F.col(key).alias("key_text")
        return df.select(
            *_build_key_columns(F.lit(store_name), key), status, key_text, value
        )

    return _union_all(
        format_valid_rows(imported.counts, COUNT_STORE, "word", "cnt"),
        format_valid_rows(imported.pairs, PAIR_STORE, "prop_key", "prop_value"),
        imported.set_aside.select(
            *_build_key_columns(F.col("store_name"), "row_key"), "status"
        ),
    )


def upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dump's valid counts into the stored count table, preserving unmatched rows."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "restore-counts")
    table = KeyedTable(
        spark, workspace.table_from("counts", COUNTS, data.stored_counts())
    )
    table.upsert(select_valid_counts(decode_dump(data.legacy_rows())))
    return table.read()


def _build_key_columns(store_name: Column, key: str) -> list[Column]:
    return [
        store_name.alias("store_name"),
        F.hex(F.col(key).cast("binary")).alias("key_hex"),
    ]


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
