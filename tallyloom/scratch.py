"""Scratch storage in the cluster's shared folder, so intermediate results survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SINGLE_MACHINE = re.compile(r"local(\[.*\])?")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may only be unset in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not _SINGLE_MACHINE.fullmatch(sc.master):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted when the application exits."""
    path = files.join(get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This truncates the lineage, freezes non-deterministic values, and gives the planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = files.join(create_scratch_folder(spark, label), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
