"""Vocabulary reports. Most take ``counts`` with ``word``, ``cnt`` and any grouping columns."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.counting import tokenize_filtered_outer
from tallyloom.operators.joins import (
    shuffle_hash_join,
    lookup_join,
    mark_candidates,
    build_hot_key_filter,
)
from tallyloom.operators.ordered import BLOCK_COLUMN, OrderedRows
from tallyloom.operators.ranking import order_by_count, top, top_per_group
from tallyloom.operators.stop_list import StopList
from tallyloom.scratch import materialize

# Broadcast size limit for the words with the most senders, used to prune keyword candidates.
MAX_COMMON_WORDS_BYTES = 4 * 2**20
# Estimated per-row overhead in that broadcast, excluding the word itself.
_COMMON_WORD_BYTES = 48
# Target input size per keyword scoring task, which bounds task memory usage.
SCORED_BYTES_PER_TASK = 64 * 2**20
# Estimated per-row overhead in a scoring task, excluding the sender and word strings.
_COUNT_BYTES = 48


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent words, each with its ``share`` of the total count."""
    share = F.col("cnt") / counts.agg(F.sum("cnt")).scalar()
    return top(counts, order_by_count(), k).select(
        "word", "word_rank", "cnt", share.alias("share")
    )


def top_words_by(counts: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words for each value of ``group_col``, including null."""
    return top_per_group(counts, [group_col], order_by_count(), k).select(
        group_col, "word", "word_rank", "cnt"
    )


def trending_words(
    daily_counts: DataFrame, k: int = 20, prior_days: int = 7, min_count: int = 3
) -> DataFrame:
    """Return each day's top ``k`` trending words versus the previous ``prior_days`` calendar days.

    ``score`` is the day's count divided by (prior daily mean + 1). The smoothing keeps a word's
    first few occurrences from outranking a real increase.
    """
    # Each word has one row per day, so window partitions stay small even for the most common word.
    prior_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-prior_days, -1)
    )
    scored = (
        daily_counts.withColumn(
            "prior_cnt", F.coalesce(F.sum("cnt").over(prior_window), F.lit(0))
        )
        .where(F.col("cnt") >= min_count)
        .withColumn(
            "score", prior_days * F.col("cnt") / (F.col("prior_cnt") + prior_days)
        )
    )
    top_k = top_per_group(scored, ["event_day"], [F.desc("score"), F.asc("word")], k)
    return top_k.select("event_day", "word", "word_rank", "cnt", "prior_cnt", "score")


def rank_coverage(token_counts: DataFrame, stop_list: StopList) -> DataFrame:
    """Return each word's frequency rank and the cumulative share of tokens up to that rank."""
    ordered = OrderedRows.of(token_counts, [], [-F.col("cnt"), "word"])
    ranked = ordered.scan(
        totals={"word_rank": F.lit(1), "covered": F.col("cnt")}
    ).rows()
    coverage = F.col("covered") / ordered.rows().agg(F.sum("cnt")).scalar()
    return stop_list.flag(
        ranked.select("word", "cnt", "word_rank", coverage.alias("coverage"))
    )


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Return the number of words per count, and what a cutoff at that count would retain."""
    spectrum = counts.groupBy("cnt").agg(F.count("*").alias("n_words"))
    occurrences = F.col("cnt") * F.col("n_words")
    # High counts are sparse, so log2 bucketing splits the rows into blocks without sampling.
    bucketed = spectrum.withColumn(BLOCK_COLUMN, -F.floor(F.log2("cnt")))
    cumulative = OrderedRows(bucketed, [], [-F.col("cnt")]).scan(
        totals={"words_at_least": F.col("n_words"), "occurrences": occurrences}
    )
    share = F.col("occurrences") / spectrum.agg(F.sum(occurrences)).scalar()
    return cumulative.rows().select(
        "cnt", "n_words", "words_at_least", share.alias("share_at_least")
    )


def vocabulary_growth(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Count tokens, distinct words, new words and cumulative vocabulary per ``event_day``."""
    tokens = tokenize_filtered_outer(texts, stop_list, ["event_day"])
    daily_counts = tokens.groupBy("event_day", "word").agg(F.count("word").alias("cnt"))
    # In both windows, a partition holds at most one row per day.
    first_day = F.min("event_day").over(Window.partitionBy("word"))
    cumulative_window = Window.orderBy("event_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        daily_counts.withColumn(
            "new_word", F.when(F.col("event_day") == first_day, F.col("word"))
        )
        .groupBy("event_day")
        .agg(
            F.sum("cnt").alias("n_kept"),
            F.count("word").alias("distinct_words"),
            F.count("new_word").alias("new_words"),
        )
        .withColumn("total_words", F.sum("new_words").over(cumulative_window))
    )


def vocabulary_drift(daily_counts: DataFrame) -> DataFrame:
    """Measure day-over-day drift in the word distribution, where both days have words.

    ``divergence`` is the Jensen-Shannon divergence in bits: 0 for identical distributions and
    1 for days with no words in common. It spikes when a sender changes what it logs.
    """
    counts = materialize(daily_counts, "daily-counts")
    totals = counts.groupBy("event_day").agg(F.sum("cnt").alias("total"))
    day = F.col("event_day")
    share = F.col("cnt") / F.col("total")
    zero = F.lit(0.0)
    # Emit each share twice: as the current value for its day and the previous value for the next.
    stacked_shares = F.stack(
        F.lit(2), day, share, zero, F.date_add(day, 1), zero, share
    )
    current, previous = F.col("now"), F.col("before")
    kl_terms = (
        F.when(p > 0, p * F.log2(2 * p / (current + previous)))
        for p in (current, previous)
    )
    return (
        lookup_join(counts, totals, ["event_day"])
        .select("word", stacked_shares.alias("event_day", "now", "before"))
        .groupBy("event_day", "word")
        .agg(F.sum(current).alias("now"), F.sum(previous).alias("before"))
        .groupBy("event_day")
        .agg(
            F.count_if((current > 0) & (previous > 0)).alias("shared_words"),
            F.count_if(previous == 0).alias("gained_words"),
            F.count_if(current == 0).alias("lost_words"),
            (sum(map(F.sum, kl_terms)) / 2).alias("divergence"),
        )
        .where(F.col("divergence").isNotNull())
    )


def sender_keywords(sender_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each sender's top ``k`` words by TF-IDF, treating each sender as one document.

    Words used by every sender have zero IDF and are excluded. Scores are rounded to six
    decimals for ranking, so that floating-point error does not break ties.
    """
    counts = materialize(
        sender_counts.where(F.col("sender").isNotNull()), "sender-counts"
    )
    senders_per_word = counts.groupBy("word").agg(F.count("*").alias("n_senders"))
    doc_freqs = materialize(
        senders_per_word.where(F.col("word").isNotNull()), "word-usage"
    )
    candidates, total_senders = _get_keyword_candidates(counts, doc_freqs, k)
    distinctive = candidates.where(F.col("n_senders") < total_senders)
    scored = distinctive.withColumn(
        "score", _tf_idf(F.col("cnt"), F.col("n_senders"), total_senders)
    )
    order = [_to_fixed_point(F.col("score")).desc(), F.asc("word")]
    top_k = top_per_group(scored, ["sender"], order, k)
    return top_k.select("sender", "word", "word_rank", "cnt", "n_senders", "score")


def _get_keyword_candidates(
    counts: DataFrame, doc_freqs: DataFrame, k: int
) -> tuple[DataFrame, int]:
    """Return the rows that may rank in their sender's top ``k``, and the total number of senders.

    Most rows belong to a few common words, which are scored here without a shuffle. The score of
    one occurrence of the least common of these is a lower bound for all other (rare) words. If a
    sender has at least ``k`` rare words, rows below that bound cannot be keywords and are pruned
    before the join and sort. The remaining rows include their word's ``n_senders``.
    """
    word_bytes = _COMMON_WORD_BYTES + F.octet_length("word")
    common_words = doc_freqs.where(
        build_hot_key_filter(
            doc_freqs, "word", "n_senders", word_bytes, MAX_COMMON_WORDS_BYTES
        )
    )
    joined = lookup_join(counts, F.broadcast(common_words), ["word"], "left")
    is_rare = F.col("n_senders").isNull()
    row_bytes = _COUNT_BYTES + F.octet_length("sender") + F.octet_length("word")
    per_sender = joined.groupBy("sender").agg(
        F.count(F.when(is_rare & (F.col("cnt") >= 1), F.col("word"))).alias("n_rare"),
        F.min("n_senders").alias("least_common"),
        F.sum(row_bytes).alias("n_bytes"),
    )
    sender_stats = materialize(per_sender, "senders")
    global_stats = sender_stats.agg(
        F.count("*"), F.min("least_common"), F.sum("n_bytes")
    )
    total_senders, min_common_doc_freq, n_bytes = global_stats.first()

    lower_bound = _tf_idf(F.lit(1), F.lit(min_common_doc_freq), total_senders)
    score = _tf_idf(F.col("cnt"), F.col("n_senders"), total_senders)
    unprunable_senders = sender_stats.where(F.col("n_rare") < k)
    candidates = mark_candidates(joined, unprunable_senders, "sender").where(
        is_rare
        | F.col("is_candidate")
        | (_to_fixed_point(score) >= _to_fixed_point(lower_bound))
    )
    n_tasks = math.ceil((n_bytes or 0) / SCORED_BYTES_PER_TASK)
    return _fill_rare_word_sender_counts(candidates, doc_freqs, n_tasks), total_senders


def _fill_rare_word_sender_counts(
    counts: DataFrame, doc_freqs: DataFrame, n_tasks: int
) -> DataFrame:
    """Fill in ``n_senders`` for the rare words in ``counts``, where it is still null.

    Rows for common words need no match, so they use the sender as the join key instead. This
    avoids skew, since a rare word has few senders and a sender has few common words.
    """
    is_common = F.col("n_senders").isNotNull()
    keyed = counts.where(F.col("word").isNotNull()).select(
        F.when(is_common, F.col("sender")).otherwise(F.col("word")).alias("key"),
        F.when(is_common, F.col("word")).alias("common_word"),
        "sender",
        "cnt",
        "n_senders",
    )
    return shuffle_hash_join(
        keyed, doc_freqs.toDF("key", "if_rare"), "key", n_tasks
    ).select(
        "sender",
        F.coalesce("common_word", "key").alias("word"),
        "cnt",
        F.coalesce("n_senders", "if_rare").alias("n_senders"),
    )


def _tf_idf(cnt: Column, n_senders: Column, total_senders: int) -> Column:
    return cnt * F.log(total_senders / n_senders)


def _to_fixed_point(score: Column) -> Column:
    return F.rint(score * 10**6)
