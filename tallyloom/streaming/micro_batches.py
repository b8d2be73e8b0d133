"""Shared streaming utilities: the file source, exactly-once writes and deduplication."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.joins import mark_candidates
from tallyloom.sources import files
from tallyloom.sources.daily_table import DailyTable
from tallyloom.sources.keyed_table import KeyedTable, TableSpec
from tallyloom.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

# A backlog is processed in batches of this size, each committed separately.
MAX_BYTES_PER_BATCH = 256 * 2**30

_QUERY_ID = "sql.streaming.queryId"
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. Spark replays the same batch after a failure."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def spark(self) -> SparkSession:
        """The session in which the batch runs."""
        return self.rows.sparkSession

    @property
    def receipt(self) -> dict:
        """Metadata to commit with the batch's rows so that :meth:`is_new_to` can detect replays."""
        return {"stream_id": self.stream_id, "batch": self.number}

    def is_new_to(self, table: VersionedFolder) -> bool:
        """Return whether this batch has not yet been committed to ``table``.

        Raises ``ValueError`` if the table was written under a different checkpoint, because this
        stream would reprocess its source from the beginning and write everything twice.
        """
        if table.notes.get("stream_id", self.stream_id) != self.stream_id:
            raise ValueError(f"{table.path} is fed by a stream with another checkpoint")
        is_new = self.number > table.notes.get("batch", -1)
        if not is_new:
            logger.info(
                "Batch %d is a replay; %s has it already", self.number, table.path
            )
        return is_new

    def first_deliveries(self, rows: DataFrame, key: str, checkpoint: str) -> DataFrame:
        """Deduplicate ``rows`` by ``key``, both within this batch and against earlier batches.

        Keys are stored under the checkpoint with the ID of the batch they first appeared in, so a
        replay returns the same rows. One Bloom filter excludes nearly all stored keys from the
        shuffle, and another excludes rows whose key occurred only once.
        """
        schema = f"{key} {dict(rows.dtypes)[key]}, batch bigint"
        spec = TableSpec(schema, key=[key], merge={"batch": "min"})
        seen_table = KeyedTable(self.spark, files.join(checkpoint, "seen"), spec)
        keys_df = rows.select(key, F.lit(self.number).cast("bigint").alias("batch"))
        seen_df = seen_table.writes().where(F.col("batch") < self.number)
        seen_df = (
            mark_candidates(seen_df, keys_df, key)
            .where("is_candidate")
            .drop("is_candidate")
        )
        if self.is_new_to(seen_table):
            seen_table.upsert(
                keys_df.groupBy(key).agg(F.min("batch").alias("batch")), self.receipt
            )
        duplicate_keys_df = (
            keys_df.union(seen_df).groupBy(key).count().where("count > 1")
        )
        flagged_df = mark_candidates(rows, duplicate_keys_df, key)
        candidates_df = flagged_df.where("is_candidate").dropDuplicates([key])
        unseen_df = candidates_df.join(seen_df.hint("shuffle_hash"), key, "left_anti")
        return (
            flagged_df.where("NOT is_candidate")
            .unionByName(unseen_df)
            .drop("is_candidate")
        )


def read_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream with an explicit schema."""
    files.require_locations(source=path)
    if VersionedFolder(spark, path).kind == DailyTable.KIND:
        raise ValueError(
            f"{path} gets rewritten, but a stream's source may only be appended to"
        )
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        # By default Spark ignores files more than a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        .parquet(files.to_glob_pattern(spark, path))
    )


def start(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a checkpointed query that passes each micro-batch of ``stream_df`` to ``handler``."""
    files.require_locations(checkpoint=checkpoint)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        handler(
            MicroBatch(
                df, df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID), batch_id
            )
        )
        logger.info(
            "Finished batch %d of the stream with progress in %s", batch_id, checkpoint
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless configured otherwise.

    Their state never expires and would outgrow the heap, where Spark keeps it by default.
    """
    unset_configs = [
        name for name in _STATE_ON_DISK if spark.conf.get(name, None) is None
    ]
    for name in unset_configs:
        spark.conf.set(name, _STATE_ON_DISK[name])
    try:
        yield
    finally:
        for name in unset_configs:
            spark.conf.unset(name)
