"""Helpers for building small test inputs and comparing results."""

import importlib.util
import uuid
from collections.abc import Callable
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.sources.event_log import EVENT_SCHEMA


def at(day: int = 1, hour: float = 0, microsecond: int = 0) -> datetime:
    """Return a UTC timestamp in March 2025."""
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    return start + timedelta(days=day - 1, hours=hour, microseconds=microsecond)


def arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def event(event_id, body, ts=None, logged_at=None, sender="feed", topic=None) -> tuple:
    ts = ts or at()
    body = body.encode() if isinstance(body, str) else body
    return event_id, ts, logged_at or ts, sender, topic, body


def events(spark: SparkSession, *rows: tuple) -> DataFrame:
    return frame(spark, EVENT_SCHEMA, rows)


def texts(spark: SparkSession, *values: str | None) -> DataFrame:
    return frame(spark, "text string", [(value,) for value in values])


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def as_dict(df: DataFrame) -> dict:
    """Collect a two-column DataFrame into a dict. The first column must be unique."""
    rows = collect_sorted_rows(df)
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def snapshot(directory: Path | str) -> dict[Path, bytes]:
    """Return the contents of every file under ``directory``, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def force_large_data_paths(spark: SparkSession):
    """Disable auto-broadcast and partition coalescing so small inputs use large-data code paths."""
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        },
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], list]
) -> tuple[list, int]:
    """Run ``action`` and return its result and the total size of the new shuffle files."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in block_manager.localDirsString():
            for path in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    before = get_shuffle_file_sizes()
    result = action()
    return result, sum(
        size for path, size in get_shuffle_file_sizes().items() if path not in before
    )


def collect_stage_metrics(spark: SparkSession, action: Callable) -> tuple:
    """Run ``action`` and return its result and the metrics of its Spark stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return result, [
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def get_reference_sql(query: Callable) -> str | None:
    """Return the SQL constant named after ``query`` in its sibling ``_sql`` module, if any."""
    if importlib.util.find_spec(f"{query.__module__}_sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a relative tolerance."""
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name for field in expected.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.schema.names:
        if not actual[name].equals(expected[name]):
            expected_values = expected[name].to_pylist()
            assert actual[name].to_pylist() == (
                expected_values
                if name in exact_cols
                else pytest.approx(expected_values, rel=1e-9)
            ), name
