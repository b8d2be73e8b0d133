"""Queries for the key=value property loader: the job, its variants, its steps and its audits."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.jobs import load_properties as jobs
from tallyloom.jobs.write_properties import write_files
from tallyloom.operators import aliases, properties, property_audit
from tallyloom.plans.workspace import Workspace
from tallyloom.sources.dataset import Dataset

# Default point in time to roll the pair table back to.
ROLLBACK_TIME = datetime(2025, 3, 15, tzinfo=timezone.utc)


def load_properties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file as a whole and upsert the pairs of valid files into the stored table."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "load-properties")
    table_path = workspace.table_from("pairs", jobs.PAIRS, dataset.stored_pairs())
    lines_df = dataset.property_lines()
    files_df = dataset.property_files()
    return jobs.load_files(
        lines_df, files_df, table_path, workspace.path("failures")
    ).pairs


def load_properties_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines, quarantine malformed ones, and record each value's source line."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "load-good-lines")
    null_bigint = F.lit(None).cast("bigint")
    stored_df = dataset.stored_pairs().withColumns(
        {"file_id": null_bigint, "line_no": null_bigint}
    )
    table_path = workspace.table_from("pairs", jobs.PAIRS_WITH_LINEAGE, stored_df)
    lines_df = dataset.property_lines()
    files_df = dataset.property_files()
    return jobs.load_good_lines(
        lines_df, files_df, table_path, workspace.path("quarantine")
    ).pairs


def load_properties_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the backlog, stop, resume, and return the per-file load ledger."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "load-backlog")
    table_path = workspace.table_from("pairs", jobs.PAIRS, dataset.stored_pairs())
    lines_df = dataset.property_lines()
    files_df = dataset.property_files()
    ledger_path = workspace.path("ledger")
    jobs.load_backlog(
        lines_df, files_df, table_path, ledger_path, max_files=files_df.count() // 2
    )
    return jobs.load_backlog(lines_df, files_df, table_path, ledger_path).drop(
        "file_path"
    )


def write_property_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pair table as key=value files and return each pair's status and reloaded value."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "write-properties")
    table_path = workspace.table_from("pairs", jobs.PAIRS, dataset.stored_pairs())
    result = write_files(
        spark, table_path, workspace.path("files"), workspace.path("quarantine")
    )
    loaded_df = result.loaded.selectExpr(
        "prop_key", "'ok' AS status", "prop_value AS loaded_value"
    )
    return loaded_df.unionByName(
        result.set_aside.drop("prop_value"), allowMissingColumns=True
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields the loader splits each line into, with 1-based positions."""
    split_df = properties.split_fields(Dataset(spark, data_dir).property_lines())
    fields_df = split_df.select(
        "file_id", "line_no", F.posexplode("pieces").alias("pos", "piece")
    )
    return fields_df.withColumn("pos", F.col("pos").cast("bigint") + 1)


def check_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines that would cause their file to be rejected."""
    dataset = Dataset(spark, data_dir)
    return properties.check_files(dataset.property_lines(), dataset.property_files())


def extract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line into its key, value and any text the loader silently discards."""
    return properties.extract_pairs(Dataset(spark, data_dir).property_lines())


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loader and return the latest write per key, with its file, line and timestamp."""
    dataset = Dataset(spark, data_dir)
    writes_df = properties.get_accepted_writes(
        dataset.property_lines(), dataset.property_files()
    )
    return properties.latest_by_key(writes_df)


def property_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting values within a file, where the result depends on line order."""
    return property_audit.find_conflicts(Dataset(spark, data_dir).property_lines())


def property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each key's value history with validity intervals."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "property-history")
    return jobs.record_history(
        dataset.property_lines(), dataset.property_files(), workspace.path("history")
    )


def property_rollback(
    spark: SparkSession, data_dir: str, moment: datetime = ROLLBACK_TIME
) -> DataFrame:
    """Return the writes and deletes that roll the fully loaded pair table back to ``moment``."""
    dataset = Dataset(spark, data_dir)
    lines_df = dataset.property_lines()
    files_df = dataset.property_files()
    return property_audit.plan_rollback(
        lines_df, files_df, dataset.stored_pairs(), moment
    )


def property_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys inserted, updated and left unchanged by each file's upsert."""
    dataset = Dataset(spark, data_dir)
    lines_df = dataset.property_lines()
    files_df = dataset.property_files()
    return property_audit.summarize_load_changes(
        lines_df, files_df, dataset.stored_pairs()
    )


def property_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys added, removed and changed between consecutive versions of each file."""
    dataset = Dataset(spark, data_dir)
    return property_audit.diff_file_versions(
        dataset.property_lines(), dataset.property_files()
    )


def orphaned_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the pair table that no current file sets."""
    dataset = Dataset(spark, data_dir)
    return property_audit.find_orphaned_keys(
        dataset.property_lines(), dataset.property_files(), dataset.stored_pairs()
    )


def contested_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that conflict across current files, where the result depends on load order."""
    dataset = Dataset(spark, data_dir)
    return property_audit.find_cross_file_conflicts(
        dataset.property_lines(), dataset.property_files()
    )


def lookalike_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that differ only by case, an invisible character or a leading ``#``."""
    dataset = Dataset(spark, data_dir)
    lines_df = dataset.property_lines()
    files_df = dataset.property_files()
    return property_audit.find_lookalike_keys(
        lines_df, files_df, dataset.stored_pairs()
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each word alias in the pair table to its final spelling, flagging cyclic chains."""
    return aliases.resolve_chains(
        aliases.extract_aliases(Dataset(spark, data_dir).stored_pairs())
    )
