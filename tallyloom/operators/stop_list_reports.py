"""Reports for stop list maintainers.

``list_lines`` holds the lines of named lists: ``list_name, line_no, line``. ``token_counts``
holds the count of every word, stop words included, so the text is read once for all lists.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.evaluation import evaluate_once
from tallyloom.functions.text import fold, is_word, words
from tallyloom.operators.events import deduplicate_with_counts
from tallyloom.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from tallyloom.operators.sender_tasks import PART_COLUMN, SenderPartitioner
from tallyloom.operators.stop_list import StopList
from tallyloom.scratch import materialize

# Target text size per task, which bounds the aggregation state for per-sender word counts.
TEXT_BYTES_PER_TASK = 16 * 2**20
# Estimated broadcast size of one sender-to-group row, excluding the sender's name.
_MEMBER_BYTES = 48


def audit_lists(list_lines: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Report each distinct list entry's number of copies, whether it can match, and its hits."""
    entries = list_lines.groupBy("list_name", "line").agg(
        F.count("*").alias("copies"), F.min("line_no").alias("first_line_no")
    )
    # Semi-join to the listed words first to keep the full vocabulary out of the outer join.
    hits = token_counts.select(F.col("word").alias("line"), "cnt").join(
        list_lines, "line", "left_semi"
    )
    return lookup_join(entries, hits, ["line"], "left").select(
        "list_name",
        "line",
        "copies",
        "first_line_no",
        is_word(F.col("line")).alias("can_match"),
        F.coalesce("cnt", F.lit(0)).alias("hits"),
    )


def compare_lists(list_lines: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Count the occurrences and distinct words that each list would keep and drop."""
    counts = materialize(token_counts, "token-counts")
    totals = counts.agg(
        F.struct(
            F.coalesce(F.sum("cnt"), F.lit(0)).alias("cnt"),
            F.count("*").alias("n_words"),
        )
    )
    dropped_counts = (
        audit_lists(list_lines, counts)
        .groupBy("list_name")
        .agg(
            F.sum("hits").alias("n_dropped"),
            F.count_if(F.col("hits") > 0).alias("n_words"),
        )
    )
    return dropped_counts.withColumn("overall", totals.scalar()).select(
        "list_name",
        (F.col("overall.cnt") - F.col("n_dropped")).alias("n_kept"),
        "n_dropped",
        (F.col("overall.n_words") - F.col("n_words")).alias("distinct_kept"),
        F.col("n_words").alias("distinct_dropped"),
        F.try_divide("n_dropped", "overall.cnt").alias("dropped_share"),
    )


def find_candidates(
    texts: DataFrame, stop_list: StopList, min_share: float = 0.01
) -> DataFrame:
    """Find candidate stop words: unlisted words that occur in at least ``min_share`` of events.

    The share is relative to events with at least one word. Retried writes are deduplicated.
    """
    usage, totals = _aggregate_usage(
        count_usage_by_sender(texts, stop_list, in_parts=True), by=[]
    )
    return _filter_by_event_share(
        min_share, usage.withColumn("all_events", totals.scalar()), by=[]
    )


def find_group_candidates(
    sender_usage: DataFrame, groups: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find candidate stop words for each group of senders, as in :func:`find_candidates`.

    ``sender_usage`` comes from :func:`count_usage_by_sender`, and ``groups`` maps each ``sender``
    to a ``cluster_id``. Events from other senders are ignored.

    The counts far outnumber the senders, so a hash join with ``groups`` as the build side avoids
    sorting them. They are shuffled only if there are too many senders to broadcast.
    """
    by = ["cluster_id"]
    groups = materialize(groups.select("sender", *by), "sender-groups")
    n_bytes = (
        groups.agg(F.sum(_MEMBER_BYTES + F.octet_length("sender"))).first()[0] or 0
    )
    join_hint = "broadcast" if n_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
    member_usage = lookup_join(sender_usage, groups.hint(join_hint), ["sender"])
    usage, totals = _aggregate_usage(member_usage, by)
    return _filter_by_event_share(min_share, lookup_join(usage, totals, by), by)


def find_stop_word_variants(token_counts: DataFrame, stop_list: StopList) -> DataFrame:
    """Find capitalised or punctuated variants of stop words that exact matching misses."""
    stop_word = evaluate_once(fold(F.col("word"))).alias("stop_word")
    normalized = stop_list.drop(token_counts).select("word", stop_word, "cnt")
    variants = stop_list.flag(normalized, "stop_word").where(
        F.col("is_stop") & (F.col("stop_word") != "")
    )
    return variants.drop("is_stop")


def count_usage_by_sender(
    texts: DataFrame, stop_list: StopList, in_parts: bool = False
) -> DataFrame:
    """Return ``cnt`` and ``n_events`` per sender and non-stop word.

    A row with a null word counts the sender's events that contain any word.

    With ``in_parts``, the partial counts of skewed senders are left unmerged, one row per salt,
    which saves a scan of the text. If there are such senders, ``part`` holds their salt.
    """
    partitioner = SenderPartitioner(texts, TEXT_BYTES_PER_TASK)
    events = deduplicate_with_counts(texts.select("event_id", "sender", "text"))
    counts = _count_usage(
        partitioner.deal(events, to_merge=not in_parts), stop_list, partitioner.keys
    )
    return counts if in_parts else partitioner.merge_parts(counts)


def _count_usage(
    events: DataFrame, stop_list: StopList, by: Sequence[str]
) -> DataFrame:
    # In a sorted array, a word's first occurrence is the one that differs from the previous element.
    sorted_words = F.array_append(
        F.sort_array(words(F.col("text"))), F.lit(None).cast("string")
    )
    tokens = events.withColumn("words", sorted_words).select(
        "*", F.posexplode_outer("words")
    )
    is_first = ~F.col("col").eqNullSafe(F.get("words", F.col("pos") - 1))
    return stop_list.drop(
        tokens.where(F.col("col").isNotNull() | (F.col("pos") > 0))
        .groupBy(*by, F.col("col").alias("word"))
        .agg(F.sum("copies").alias("cnt"), F.count_if(is_first).alias("n_events"))
    )


def _aggregate_usage(
    sender_usage: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return per-word event and sender counts, and event totals, both grouped by ``by``.

    The total, ``all_events``, is the number of events with at least one word.
    """
    n_senders = F.count("sender")
    if PART_COLUMN in sender_usage.columns:
        # Only the few salted senders need the more expensive distinct count.
        is_unsalted = F.col(PART_COLUMN).isNull()
        sender = F.col("sender")
        n_senders = F.count(F.when(is_unsalted, sender)) + F.count_distinct(
            F.when(~is_unsalted, sender)
        )
    aggregated = sender_usage.groupBy(*by, "word").agg(
        F.sum("n_events").alias("n_events"), n_senders.alias("n_senders")
    )
    materialized = materialize(aggregated, "word-reach")
    is_total_row = F.col("word").isNull()
    totals = materialized.where(is_total_row).select(
        *by, F.col("n_events").alias("all_events")
    )
    return materialized.where(~is_total_row), totals


def _filter_by_event_share(
    min_share: float, reach: DataFrame, by: Sequence[str]
) -> DataFrame:
    share = (F.col("n_events") / F.col("all_events")).alias("event_share")
    shares = reach.select(*by, "word", "n_events", share, "n_senders")
    return shares.where(F.col("event_share") >= min_share)
