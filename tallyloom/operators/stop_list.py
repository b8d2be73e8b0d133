"""Stop word filtering and flagging for lists of any size."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup_join
from tallyloom.scratch import materialize

# A list within both limits (2.5 MB at most) is inlined and sent to the tasks as a hash set.
MAX_INLINE_ENTRIES = 10_000
MAX_INLINE_ENTRY_BYTES = 256


class StopList:
    """A set of stop words. Matching is exact, so blank or padded entries never match a word.

    A small list is inlined as a filter, which Spark pushes down before any shuffle. A larger one
    is materialized to a scratch table and joined, with the same results. Either way the entries
    are snapshotted at construction, and later changes to their source have no effect.
    """

    def __init__(
        self, entries: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES
    ):
        """Create a stop list from the ``word`` column of ``entries``."""
        entries = entries.select("word").dropna()
        self._spark = entries.sparkSession
        self._inline = _collect_if_small(entries, max_inline_entries)
        if self._inline is None:
            self._stored = materialize(entries.distinct(), "stop-list")

    @classmethod
    def of(cls, spark: SparkSession, entries: Iterable[str]) -> StopList:
        """Create a stop list from Python strings."""
        return cls(_create_entries_df(spark, entries))

    @cached_property
    def words(self) -> DataFrame:
        """The distinct entries, as a DataFrame with a ``word`` column."""
        return (
            self._stored
            if self._inline is None
            else _create_entries_df(self._spark, self._inline)
        )

    def drop(self, df: DataFrame, column: str = "word") -> DataFrame:
        """Drop the rows whose ``column`` is a stop word."""
        if self._inline is not None:
            return df.where(f"NOT {self._sql_contains(column)}")
        return lookup_join(df, self.words.toDF(column), [column], "left_anti")

    def flag(self, df: DataFrame, column: str = "word") -> DataFrame:
        """Add a non-null ``is_stop`` flag indicating whether ``column`` is a stop word."""
        if self._inline is not None:
            return df.withColumn("is_stop", F.expr(self._sql_contains(column)))
        stop_words = self.words.toDF(column).withColumn("is_stop", F.lit(True))
        return lookup_join(df, stop_words, [column], "left").fillna({"is_stop": False})

    def keep_words(self, df: DataFrame, words: Column) -> DataFrame:
        """Add ``kept``: the ``words`` array without stop words, in order, or empty if it is null."""
        if self._inline is not None:
            non_stop_words = F.expr(
                f"filter(kept, each -> NOT {self._sql_contains('each')})"
            )
            filtered = df.withColumn("kept", words).withColumn("kept", non_stop_words)
        else:
            filtered = self._keep_words_by_join(df, words)
        return filtered.withColumn(
            "kept", F.coalesce("kept", F.array().cast("array<string>"))
        )

    def _keep_words_by_join(self, df: DataFrame, words: Column) -> DataFrame:
        """Explode each distinct word array, anti-join it with the list, and rebuild it in order."""
        hashed = df.withColumn("_digest", F.sha2(F.array_join(words, " "), 256))
        sequences = hashed.select("_digest", words.alias("words")).dropDuplicates(
            ["_digest"]
        )
        tokens = sequences.select("_digest", F.posexplode("words").alias("pos", "word"))
        # collect_list is bounded here because each group's words come from a single row.
        sorted_tokens = F.sort_array(F.collect_list(F.struct("pos", "word")))
        filtered = (
            self.drop(tokens)
            .groupBy("_digest")
            .agg(sorted_tokens["word"].alias("kept"))
        )
        return lookup_join(hashed, filtered, ["_digest"], "left").drop("_digest")

    def _sql_contains(self, column: str) -> str:
        if not self._inline:
            return "false"
        return f"coalesce(`{column}` IN ({_to_sql_literals(self._inline)}), false)"


def _collect_if_small(entries: DataFrame, max_entries: int) -> list[str] | None:
    """Collect the distinct entries, or return None if the list exceeds the inline limits.

    The same limits bound the amount of data fetched to the driver.
    """
    short_word = F.when(F.octet_length("word") <= MAX_INLINE_ENTRY_BYTES, F.col("word"))
    rows = entries.select(short_word).limit(max_entries + 1).collect()
    distinct = {entry for (entry,) in rows}
    return None if len(rows) > max_entries or None in distinct else sorted(distinct)


def _create_entries_df(spark: SparkSession, entries: Iterable[str]) -> DataFrame:
    values = _to_sql_literals(entries) or "CAST(NULL AS STRING)"
    return spark.sql(f"SELECT explode(array({values})) AS word").dropna()


def _to_sql_literals(values: Iterable[str]) -> str:
    """Format ``values`` as SQL literals, hex-encoded so that no character needs escaping.

    ``Column.isin`` and ``lit`` would make several calls to the JVM for each value.
    """
    return ", ".join(f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values)
