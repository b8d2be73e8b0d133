"""Materialize a job's intermediate tables and delete them once they are no longer needed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tallyloom.scratch import create_scratch_folder
from tallyloom.sources import files

_STEP_SETTINGS = {
    # A step's shuffle files are never read after its table is written, so delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Limit row group size: rows can be several megabytes, and readers buffer a whole row group.
_PARQUET_OPTIONS = {
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


class ScratchTables:
    """Temporary tables on shared storage, so losing an executor recomputes at most one step.

    Tables are deleted when the ``with`` block exits, except those kept because results read them.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a temporary Parquet table and return a DataFrame that reads it."""
        folder = create_scratch_folder(self._spark, self._label)
        path = files.join(folder, "rows")
        with _step_settings(self._spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        _enable_native_memory_trim(self._spark)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._folders[table] = folder
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a stored table beyond the ``with`` block, until the application exits."""
        del self._folders[table]
        return table

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and retain it until the application exits."""
        return self.keep(self.store(df))

    def release(self, *tables: DataFrame) -> None:
        """Delete stored tables that will not be read again."""
        for table in tables:
            files.remove_temporary_folder(self._spark, self._folders.pop(table))


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_STEP_SETTINGS`` without overriding values set by the user."""
    unset_keys = [key for key in _STEP_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STEP_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _enable_native_memory_trim(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the operating system.

    Compiling the planner's code leaves hundreds of megabytes held by the C allocator, which count
    against the container's memory limit. This is a no-op on JVMs without the trim command.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    with suppress(Py4JError):
        arguments = new_array(jvm.java.lang.Object, 4)
        arguments[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        # Py4J resolves methods on the concrete class, but ``invoke`` is only public via the interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        invoke_method.invoke(mbean_server, arguments)
