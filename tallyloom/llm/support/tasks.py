"""Apply functions to Arrow batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyloom
from tallyloom.llm.support import arrays, worker_memory
from tallyloom.scratch import create_scratch_folder
from tallyloom.sources import files

Batches = Iterable[pa.RecordBatch]
# Maps column names to Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, object]


def map_batches(
    df: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, casting the columns it yields to ``schema``."""
    _distribute_library(df.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            batch = pa.RecordBatch.from_pydict(columns, arrow_schema)
            if batch.num_rows:
                yield batch
        worker_memory.end_task()

    return df.mapInArrow(map_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Group ``df`` by ``keys`` and call ``function(batch, offsets)``. Group sizes must be bounded.

    Each batch contains complete groups, sorted by ``order`` and delimited by ``offsets``. With many
    small groups this is far cheaper than ``applyInArrow``, which sends each group separately.
    """

    def map_partition(batches: Batches) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            if pending_group is not None:
                batch = pa.concat_batches([pending_group, batch])
            offsets = arrays.run_offsets(*(batch[key].to_numpy(False) for key in keys))
            last_group_start = offsets[-2]
            if last_group_start:
                yield from function(batch.slice(0, last_group_start), offsets[:-1])
            pending_group = batch.slice(last_group_start)
        if pending_group is not None:
            yield from function(pending_group, np.array([0, pending_group.num_rows]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order), map_partition, schema
    )


@lru_cache(maxsize=1)
def _distribute_library(context: SparkContext) -> None:
    """Ship this library to the executors so that they do not need it installed."""
    package_dir = Path(tallyloom.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    location = files.join(
        create_scratch_folder(spark, "library"), f"tallyloom-{uuid.uuid4().hex}.zip"
    )
    files.write_bytes(spark, location, buffer.getvalue())
    context.addPyFile(files.uri(spark, location))
