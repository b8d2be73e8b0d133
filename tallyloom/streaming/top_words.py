"""Streaming top-k words over sliding event-time windows.

The counts used for ranking are stored in a table rather than in the state store, so events are
counted no matter how late they arrive.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.counting import tokenize, word_count
from tallyloom.operators.events import decode_events
from tallyloom.operators.joins import mark_candidates
from tallyloom.operators.sliding_windows import SlidingWindows
from tallyloom.operators.stop_list import StopList
from tallyloom.operators.vocabulary import top_words_by
from tallyloom.sources import files
from tallyloom.sources.event_log import EVENT_SCHEMA
from tallyloom.sources.keyed_table import KeyedTable, TableSpec
from tallyloom.streaming.micro_batches import MicroBatch, read_stream, start

PANE_COUNTS = TableSpec(
    "pane bigint, word string, cnt bigint", key=["pane", "word"], merge={"cnt": "sum"}
)

# Keyed by window and rank, so an upsert overwrites the word that previously held that rank.
TOP_LISTS = TableSpec(
    "window_start timestamp, word string, word_rank bigint, cnt bigint",
    key=["window_start", "word_rank"],
)


def track_top_words(
    spark: SparkSession,
    log_path: str,
    stop_list: StopList,
    table: str,
    pane_table: str,
    checkpoint: str,
    interval: str | None = None,
    k: int = 10,
    windows: SlidingWindows = SlidingWindows(),
) -> StreamingQuery:
    """Maintain the top ``k`` words per window, re-ranking only windows that receive new events.

    Counts only increase, so only previously ranked words and words in the batch are candidates.
    """
    files.require_locations(table=table, pane_table=pane_table)

    def update_rankings(batch: MicroBatch) -> None:
        texts_df = decode_events(batch.rows).withColumn(
            "pane", windows.pane_of(F.col("ts"))
        )
        counts_table = KeyedTable(batch.spark, pane_table, PANE_COUNTS)
        if batch.is_new_to(counts_table):
            counts_table.upsert(
                word_count(texts_df, stop_list, by=["pane"]), batch.receipt
            )
        # Safe to collect: the number of panes is bounded by the time range, not the event count.
        changed_panes = [
            pane for (pane,) in texts_df.select("pane").distinct().collect()
        ]
        if changed_panes:
            flagged_df = mark_candidates(
                counts_table.writes(), tokenize(texts_df.select("text")), "word"
            )
            by_pane_word = (
                flagged_df.where("is_candidate")
                .repartition("word")
                .groupBy("pane", "word")
            )
            candidates_df = windows.top_words(
                by_pane_word.agg(F.sum("cnt").alias("cnt")), changed_panes, k
            )
            rankings_table = KeyedTable(batch.spark, table, TOP_LISTS)
            existing_df = rankings_table.writes().where(
                windows.holds_any(F.col("window_start"), changed_panes)
            )
            by_window_word = candidates_df.unionByName(existing_df).groupBy(
                "window_start", "word"
            )
            rankings_table.upsert(
                top_words_by(
                    by_window_word.agg(F.max("cnt").alias("cnt")), "window_start", k
                )
            )

    events_df = read_stream(spark, log_path, EVENT_SCHEMA).select("ts", "body")
    return start(events_df, update_rankings, checkpoint, interval)
