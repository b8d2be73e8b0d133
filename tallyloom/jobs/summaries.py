"""Persist sketches of the event log so that estimates can be computed without rescanning it."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import sketches
from tallyloom.operators.events import with_event_day
from tallyloom.operators.sketches import CountMinSketch
from tallyloom.operators.stop_list import StopList
from tallyloom.sources.keyed_table import KeyedTable, TableSpec

DAILY_VOCABULARY = TableSpec(
    "event_day date, summary binary", key=["event_day"], merge={"summary": "union"}
)
COUNT_CELLS = TableSpec("cell bigint, cnt bigint", key=["cell"])


def summarize_vocabulary(texts: DataFrame, stop_list: StopList, table: str) -> None:
    """Merge the words in ``texts`` into the daily distinct-count sketches.

    The merge is idempotent, so ``texts`` can be the full log or an incremental batch.
    """
    daily_sketches = sketches.build_daily_vocabulary_sketches(
        with_event_day(texts), stop_list
    )
    KeyedTable(texts.sparkSession, table, DAILY_VOCABULARY).upsert(daily_sketches)


def estimate_vocabulary(spark: SparkSession, table: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct words from the stored sketches."""
    return sketches.estimate_vocabulary_size(KeyedTable(spark, table).read())


def summarize_counts(
    texts: DataFrame,
    stop_list: StopList,
    table: str,
    sketch: CountMinSketch = CountMinSketch(),
) -> None:
    """Store a count-min sketch of the words, excluding stop words, along with its dimensions."""
    sketch_table = KeyedTable(texts.sparkSession, table, COUNT_CELLS)
    sketch_table.replace(
        sketch.summarize(texts, stop_list), notes={"sketch": asdict(sketch)}
    )


def estimate_counts(query_words: DataFrame, table: str) -> DataFrame:
    """Estimate the count of each ``word`` in ``query_words`` from the stored sketch."""
    sketch_table = KeyedTable(query_words.sparkSession, table)
    return CountMinSketch(**sketch_table.notes["sketch"]).estimate(
        sketch_table.read(), query_words
    )
