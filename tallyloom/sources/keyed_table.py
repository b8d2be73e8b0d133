"""Merge-on-read Parquet tables with one row per key.

An upsert adds a directory containing only the incoming rows, and a read merges the directories
with a join or an aggregation. Upsert cost therefore scales with the rows written, whereas
rewriting the table each time would make a small load as expensive as a full one.
"""

import logging
import operator
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.sources import files
from tallyloom.sources.versions import VersionedFolder, create_empty_df

logger = logging.getLogger(__name__)

_VERSION = "_version"
_MERGE_RULES = {
    "newest": lambda column: F.max_by(column, _VERSION),
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "union": F.hll_union_agg,
}

# Every 8th write compacts the previous 7, every 64th the previous 63, and so on. After n writes
# a read merges O(log n) versions, and each row has been rewritten O(log n) times.
FOLD_EVERY = 8


class InvalidKeysError(ValueError):
    """Raised when rows written to a keyed table have null or duplicate keys."""


@dataclass(frozen=True)
class TableSpec:
    """The schema, key columns and merge rules of a keyed table.

    ``merge`` maps a column to the rule that combines its existing and incoming values: ``"sum"``,
    ``"min"``, ``"max"``, or ``"union"`` for HyperLogLog sketches. In all other columns the
    incoming value overwrites the existing one.
    """

    schema: str
    key: list[str]
    merge: dict[str, str] = field(default_factory=dict)


class KeyedTable(VersionedFolder):
    """A persistent table with a unique key, created on the first write.

    The table spec is stored in the metadata, so an existing table can be opened by path alone.
    """

    KIND = "keyed table"

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec | None = None):
        super().__init__(spark, path)
        stored_spec = (
            TableSpec(**self.notes["layout"]) if "layout" in self.notes else None
        )
        if stored_spec is None and (layout is None or self.head.number):
            raise FileNotFoundError(f"there is no keyed table at {path}")
        if stored_spec and layout and stored_spec != layout:
            raise ValueError(f"the table at {path} has {stored_spec}, not {layout}")
        self.layout = stored_spec or layout
        self._schema = StructType.fromDDL(self.layout.schema)
        self._values = [
            name for name in self._schema.names if name not in self.layout.key
        ]

    def read(self) -> DataFrame:
        """Return the merged rows, or an empty DataFrame before the first write."""
        if not self._live:
            return create_empty_df(self.spark, self.layout.schema)
        version_dfs = {number: self._scan(number) for number in self._live}
        if self.layout.merge or len(version_dfs) == 1:
            return self._merged(version_dfs)
        # The oldest version tends to be the largest. It is not shuffled if the others are small.
        base_df = version_dfs.pop(self._live[0])
        delta_df = reduce(DataFrame.unionByName, version_dfs.values())
        return self._merged(version_dfs).unionByName(
            base_df.join(delta_df, self.layout.key, "left_anti")
        )

    def writes(self) -> DataFrame:
        """Return the unmerged rows. This avoids a shuffle but may include duplicate keys."""
        version_dfs = [self._scan(number) for number in self._live]
        return reduce(
            DataFrame.unionByName,
            version_dfs or [create_empty_df(self.spark, self.layout.schema)],
        )

    def upsert(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Insert new keys and merge existing ones. Keys absent from ``rows`` are unchanged.

        The ``notes`` metadata is committed atomically with the rows.
        """
        number = self.head.number + 1
        retained = [
            version
            for version in self._live
            if version <= number - _compaction_span(number)
        ]
        to_compact = {
            version: self._scan(version)
            for version in self._live
            if version not in retained
        }
        observed_df, observation = self._watch_keys(rows)
        if to_compact:
            observed_df = self._in_key_order(
                self._merged({**to_compact, number: observed_df})
            )
        self._write(observed_df, retained, notes, observation)

    def replace(
        self, rows: DataFrame, notes: dict | None = None, known_unique: bool = False
    ) -> None:
        """Overwrite the table with ``rows``.

        Set ``known_unique`` to skip the duplicate check and its shuffle when keys cannot repeat.
        """
        observed_df, observation = self._watch_keys(rows, known_unique)
        self._write(observed_df, [], notes, observation)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows whose key is in ``keys``."""
        self._write(self.read().join(keys, self.layout.key, "left_anti"), [])

    def compact(self) -> None:
        """Rewrite the table as a single version that any Parquet reader can read directly."""
        self._write(self._in_key_order(self.read()), [])

    def superseded(self) -> list[str]:
        """List version directories that new readers no longer need. Cleanup is up to the caller."""
        return self.versions_except(set(self._live))

    @property
    def _live(self) -> list[int]:
        return self.notes.get("live", [])

    def _scan(self, number: int) -> DataFrame:
        version_dir = files.literal(self.version_path(number))
        return self.spark.read.schema(self._schema).parquet(version_dir)

    def _in_key_order(self, rows: DataFrame) -> DataFrame:
        """Sort each partition by key to enable data skipping for filters on the key."""
        return rows.sortWithinPartitions(*self.layout.key)

    def _merged(self, version_dfs: dict[int, DataFrame]) -> DataFrame:
        if len(version_dfs) == 1:
            return next(iter(version_dfs.values()))
        tagged_dfs = (
            df.withColumn(_VERSION, F.lit(number)) for number, df in version_dfs.items()
        )
        return (
            reduce(DataFrame.unionByName, tagged_dfs)
            .groupBy(*self.layout.key)
            .agg(*map(self._merged_value, self._values))
            .select(*self._schema.names)
        )

    def _merged_value(self, name: str) -> Column:
        return _MERGE_RULES[self.layout.merge.get(name, "newest")](name).alias(name)

    def _watch_keys(
        self, rows: DataFrame, known_unique: bool = False
    ) -> tuple[DataFrame, Observation]:
        """Attach an observation that counts null and duplicate keys during the write.

        This avoids an extra scan of the source. Rows already aggregated by key are not reshuffled.
        """
        typed_df = rows.select(*self._schema.names).to(self._schema)
        if known_unique:
            by_key_df = typed_df.withColumn("_rows", F.lit(1))
        else:
            value_aggs = (F.first(name).alias(name) for name in self._values)
            by_key_df = typed_df.groupBy(*self.layout.key).agg(
                F.count("*").alias("_rows"), *value_aggs
            )
        has_null_key = reduce(
            operator.or_, (F.col(name).isNull() for name in self.layout.key)
        )
        observation = Observation()
        observed_df = by_key_df.observe(
            observation,
            F.count("*").alias("keys"),
            F.count_if(has_null_key).alias("null"),
            F.count_if(F.col("_rows") > 1).alias("repeated"),
        )
        return observed_df.select(*self._schema.names), observation

    def _write(
        self,
        rows: DataFrame,
        kept: list[int],
        notes: dict | None = None,
        observation: Observation | None = None,
    ) -> None:
        with self.next_version(notes) as staged:
            rows.write.parquet(staged.path)
            metrics = observation.get if observation else {}
            violations = " and ".join(
                kind for kind in ("null", "repeated") if metrics.get(kind)
            )
            if violations:
                raise InvalidKeysError(
                    f"refusing to write {violations} keys {self.layout.key} to {self.path}"
                )
            staged.notes.update(layout=asdict(self.layout), live=[*kept, staged.number])
        if observation:
            logger.info("Wrote %d keys to %s", metrics.get("keys", 0), self.head.path)
        else:
            logger.info("Rewrote the table as %s", self.head.path)


def _compaction_span(number: int) -> int:
    """Return how many writes are compacted into version ``number``, including its own."""
    span = 1
    while number % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return span
