"""Detect retries and heartbeats that inflate word counts. ``texts`` holds decoded events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import has_words, words
from tallyloom.operators.counting import count_words_and_events
from tallyloom.operators.events import split_duplicate_candidates
from tallyloom.operators.stop_list import StopList
from tallyloom.scratch import materialize

# Maximum number of repeated-text hashes (8 bytes each) to broadcast as a prefilter.
MAX_BROADCAST_HASHES = 5_000_000


def compute_retry_overcount(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Compute how much retried writes inflate each word's count.

    ``surplus`` is the amount to subtract from the word count so that each event counts once, and
    ``n_events`` is the number of retried events containing the word.
    """
    _, candidates = split_duplicate_candidates(texts)
    events = candidates.groupBy("event_id", "text").agg(
        (F.count("*") - 1).alias("retries")
    )
    counts = count_words_and_events(
        events.where(F.col("retries") > 0), stop_list, copies="retries"
    )
    return counts.withColumnRenamed("cnt", "surplus")


def find_heartbeats(
    texts: DataFrame, stop_list: StopList, min_events: int = 10
) -> DataFrame:
    """Find non-blank texts that appear in at least ``min_events`` distinct events.

    ``n_kept`` is the total number of occurrences that the text's rows add to the word count.
    """
    heartbeats = (
        _prefilter_frequent_texts(texts.where(has_words(F.col("text"))), min_events)
        .groupBy("text", "sender")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("event_id").alias("n_events"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .groupBy("text")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_events").alias("n_events"),
            F.count("sender").alias("n_senders"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .where(F.col("n_events") >= min_events)
    )
    tokenized = stop_list.keep_words(heartbeats, words(F.col("text")))
    return tokenized.withColumn("n_kept", F.col("n_rows") * F.size("kept")).drop(
        "n_rows", "kept"
    )


def _prefilter_frequent_texts(texts: DataFrame, min_rows: int) -> DataFrame:
    """Return a superset of the rows whose text appears in at least ``min_rows`` rows.

    Counting hashes first avoids shuffling most texts. If there are too many hashes to broadcast,
    the input is returned unfiltered, as the join would shuffle a hot text's rows unaggregated.
    """
    hashed = texts.withColumn("_hash", F.xxhash64("text"))
    frequent = hashed.groupBy("_hash").count().where(F.col("count") >= min_rows)
    hashes = materialize(frequent.select("_hash"), "repeated-texts")
    if hashes.count() > MAX_BROADCAST_HASHES:
        return texts
    return hashed.join(F.broadcast(hashes), "_hash", "left_semi").drop("_hash")
