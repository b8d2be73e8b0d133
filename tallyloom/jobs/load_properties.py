"""Strict, permissive and resumable loaders for key=value files.

See :mod:`tallyloom.operators.properties` for the ``lines`` and ``submitted`` inputs. All loaders
upsert in load order with last-write-wins semantics, leaving other keys unchanged.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import properties
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordered import OrderedRows
from tallyloom.operators.property_audit import history
from tallyloom.scratch import materialize
from tallyloom.sources import files
from tallyloom.sources.keyed_table import KeyedTable, TableSpec
from tallyloom.sources.text_files import read_property_files

PAIRS = TableSpec("prop_key string, prop_value string", key=["prop_key"])
PAIRS_WITH_LINEAGE = TableSpec(
    "prop_key string, prop_value string, file_id bigint, line_no bigint",
    key=["prop_key"],
)
FAILURES = TableSpec(
    "file_id bigint, file_path string, line_no bigint, line string",
    key=["file_id", "line_no"],
)
QUARANTINE = TableSpec(
    "file_id bigint, file_path string, line_no bigint, line string, reason string",
    key=["file_id", "line_no"],
)
LEDGER = TableSpec(
    "file_id bigint, load_no bigint, status string, n_lines bigint, bad_lines bigint, "
    "first_bad_line bigint, keys_written bigint, file_path string",
    key=["file_id"],
)
# The ``last_write`` struct starts with the load order fields, so ``max`` selects the latest write.
LAST_WRITES = TableSpec(
    "prop_key string, last_write struct<submitted_at: timestamp, tie_break: string, "
    "file_id: bigint, line_no: bigint, prop_value: string>",
    key=["prop_key"],
    merge={"last_write": "max"},
)
HISTORY = TableSpec(
    "prop_key string, version_no bigint, prop_value string, file_id bigint, "
    "valid_from timestamp, valid_to timestamp",
    key=["prop_key", "version_no"],
)


class LoadResult(NamedTuple):
    """The pair table and the rejected lines, both read back from storage."""

    pairs: DataFrame
    rejected: DataFrame


def load_files(
    lines: DataFrame, submitted: DataFrame, table_path: str, report_path: str
) -> LoadResult:
    """Load each file atomically, rejecting the whole file if any line is malformed.

    The table at ``report_path`` is overwritten with the malformed lines found in this run.
    """
    files.require_locations(table=table_path, report=report_path)
    pair_table = KeyedTable(lines.sparkSession, table_path, PAIRS)
    failure_table = KeyedTable(lines.sparkSession, report_path, FAILURES)
    failure_table.replace(properties.check_files(lines, submitted))
    valid_files = submitted.join(
        failure_table.read().select("file_id").distinct(), "file_id", "left_anti"
    )
    pair_table.upsert(
        properties.latest_by_key(properties.extract_writes(lines, valid_files))
    )
    return LoadResult(pair_table.read(), failure_table.read())


def load_text_files(
    spark: SparkSession, source_path: str, table_path: str, report_path: str
) -> LoadResult:
    """Run :func:`load_files` on a text file or a directory of text files, oldest first."""
    files.require_locations(source=source_path, table=table_path, report=report_path)
    return load_files(*read_property_files(spark, source_path), table_path, report_path)


def load_good_lines(
    lines: DataFrame, submitted: DataFrame, table_path: str, quarantine_path: str
) -> LoadResult:
    """Load the valid lines of submitted files and quarantine all other lines.

    The table records the source ``file_id`` and ``line_no`` of each value for lineage.
    """
    pair_table = KeyedTable(lines.sparkSession, table_path, PAIRS_WITH_LINEAGE)
    quarantine_table = KeyedTable(lines.sparkSession, quarantine_path, QUARANTINE)
    quarantine_table.upsert(properties.find_rejected_lines(lines, submitted))
    pair_table.upsert(
        properties.latest_by_key(properties.extract_writes(lines, submitted))
    )
    return LoadResult(pair_table.read(), quarantine_table.read())


def load_backlog(
    lines: DataFrame,
    submitted: DataFrame,
    table_path: str,
    ledger_path: str,
    max_files: int | None = None,
) -> DataFrame:
    """Atomically load each file not yet in the ledger, and record its outcome.

    ``max_files`` limits the batch size; the next run resumes with the remaining files. The ledger
    is the only record of progress. It is written after the pairs, so a run that fails between the
    two writes can simply be retried. Each key's last write is stored alongside the ledger so that
    a late-arriving older file cannot overwrite newer values. Returns the ledger, read from storage.
    """
    pair_table = KeyedTable(lines.sparkSession, table_path, PAIRS)
    ledger_table = KeyedTable(lines.sparkSession, ledger_path, LEDGER)
    batch = _select_pending_files(submitted, ledger_table.read(), max_files)
    batch_lines = lookup_join(lines, batch.select("file_id"), ["file_id"], "left_semi")
    outcomes = materialize(
        properties.file_outcomes(batch_lines, batch), "file-outcomes"
    )
    if not outcomes.isEmpty():
        order_cols = properties.get_file_order_columns(outcomes)
        valid_files = outcomes.where(F.col("status") == "loaded").select(*order_cols)
        last_write = F.max(F.struct(*order_cols, "line_no", "prop_value")).alias(
            "last_write"
        )
        last_write_table = KeyedTable(
            lines.sparkSession, files.join(ledger_path, "_last-writes"), LAST_WRITES
        )
        last_write_table.upsert(
            properties.extract_writes(lines, valid_files)
            .groupBy("prop_key")
            .agg(last_write)
        )
        latest_writes = last_write_table.read().select("prop_key", "last_write.*")
        pair_table.upsert(
            lookup_join(
                latest_writes, valid_files.select("file_id"), ["file_id"], "left_semi"
            )
        )
        ledger_table.upsert(outcomes)
    return ledger_table.read()


def record_history(
    lines: DataFrame, submitted: DataFrame, table_path: str
) -> DataFrame:
    """Write each key's full value history and return the stored history table."""
    history_table = KeyedTable(lines.sparkSession, table_path, HISTORY)
    history_table.replace(history(lines, submitted), known_unique=True)
    return history_table.read()


def _select_pending_files(
    submitted: DataFrame, ledger_df: DataFrame, max_files: int | None
) -> DataFrame:
    """Select the next batch of unprocessed files, continuing the ledger's ``load_no`` sequence."""
    if "tie_break" not in submitted.columns:
        submitted = submitted.withColumn("tie_break", F.lit(""))
    order_cols = properties.get_file_order_columns(submitted)
    pending_files = submitted.select(*order_cols, "file_path").join(
        ledger_df, "file_id", "left_anti"
    )
    ranked_files = OrderedRows.of(pending_files, [], order_cols).scan(
        totals={"place": F.lit(1)}
    )
    if max_files is not None:
        ranked_files = ranked_files.where(F.col("place") <= max_files)
    return ranked_files.rows().withColumn(
        "load_no", F.col("place") + ledger_df.agg(F.count("*")).scalar()
    )
