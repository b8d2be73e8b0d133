"""Commands that load and export key=value text files. Files are loaded oldest first."""

import logging

from pyspark.sql import SparkSession

from tallyloom.jobs import load_properties as loader
from tallyloom.jobs.write_properties import write_files
from tallyloom.sources.text_files import read_property_files

logger = logging.getLogger(__name__)


def load_properties(
    spark: SparkSession, *, source: str, table: str, report: str, rows: int = 20
) -> int:
    """Load each key=value file atomically. Exit with status 1 if any file is rejected."""
    rejected = loader.load_text_files(spark, source, table, report).rejected
    if rejected.isEmpty():
        return 0
    logger.error(
        "Files with malformed lines were not loaded; %s has all such lines", report
    )
    rejected.drop("file_id").orderBy("file_path", "line_no").show(rows, truncate=False)
    return 1


def load_good_lines(
    spark: SparkSession, *, source: str, table: str, quarantine: str
) -> None:
    """Load the valid lines of key=value files and quarantine the rest."""
    loader.load_good_lines(*read_property_files(spark, source), table, quarantine)


def load_backlog(
    spark: SparkSession,
    *,
    source: str,
    table: str,
    ledger: str,
    max_files: int | None = None,
) -> None:
    """Load the key=value files not yet recorded in the ledger."""
    loader.load_backlog(*read_property_files(spark, source), table, ledger, max_files)


def record_history(spark: SparkSession, *, source: str, table: str) -> None:
    """Store each key's value history from key=value files, with validity intervals."""
    loader.record_history(*read_property_files(spark, source), table)


def write_properties(
    spark: SparkSession, *, pairs: str, folder: str, quarantine: str
) -> None:
    """Export the pair table as key=value files, quarantining pairs that would not round-trip."""
    result = write_files(spark, pairs, folder, quarantine)
    print(
        f"The files are in {result.folder}. Pairs in quarantine: {result.set_aside.count()}"
    )
