"""Word counts. ``texts`` is any DataFrame with a ``text`` column, such as decoded events.

All counts are partially aggregated before the shuffle, so even a very frequent word shuffles
only one row per task.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.evaluation import evaluate_once
from tallyloom.functions.text import (
    fold,
    adjacent_pairs,
    split_on_unicode_whitespace,
    words,
)
from tallyloom.operators.events import deduplicate_with_counts
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.stop_list import StopList

# Approximate bytes of first occurrences that a task buffers before merging or flushing them.
MAX_HELD_BYTES = 64 * 2**20
# Target bytes of input text per task when aggregating first occurrences. Bounds each task's sort.
SIGHTED_BYTES_PER_TASK = 32 * 2**20


def tokenize(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the text column with one row per ``word`` and its 1-based position ``pos``."""
    tokens = texts.select(
        "*", F.posexplode(words(F.col(text_column))).alias("pos", "word")
    )
    return tokens.drop(text_column).withColumn("pos", F.col("pos").cast("bigint") + 1)


def count_tokens(
    texts: DataFrame, by: Sequence[str] = (), text_column: str = "text"
) -> DataFrame:
    """Return ``cnt`` per ``word`` and ``by`` group, including stop words."""
    tokens = texts.select(*by, F.explode(words(F.col(text_column))).alias("word"))
    return tokens.groupBy(*by, "word").agg(F.count("*").alias("cnt"))


def word_count(
    texts: DataFrame,
    stop_list: StopList,
    by: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Return ``cnt`` per ``word`` and ``by`` group, excluding stop words."""
    return stop_list.drop(count_tokens(texts, by, text_column))


def count_words_and_events(
    texts: DataFrame,
    stop_list: StopList,
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Return :func:`word_count` plus ``n_events``, the number of input rows containing the word.

    ``copies`` optionally names a column that weights each row's contribution to ``cnt``. Sorting a
    row's words identifies the first occurrence of each, which avoids shuffling event IDs.
    """
    tokenized = texts.select(
        *by,
        (F.col(copies) if copies else F.lit(1)).alias("copies"),
        F.sort_array(words(F.col("text"))).alias("words"),
    )
    # With a plain posexplode, Spark would tokenize every text again just to skip the empty ones.
    tokens = tokenized.select("*", F.posexplode_outer("words").alias("pos", "word"))
    is_first = ~F.col("word").eqNullSafe(F.get("words", F.col("pos") - 1))
    counts = (
        tokens.where(F.col("word").isNotNull())
        .groupBy(*by, "word")
        .agg(F.sum("copies").alias("cnt"), F.count_if(is_first).alias("n_events"))
    )
    return stop_list.drop(counts)


def count_with_retries(
    texts: DataFrame, stop_list: StopList, by: Sequence[str] = ()
) -> DataFrame:
    """Count words, including retried writes in ``cnt`` but not in ``n_events``."""
    events = deduplicate_with_counts(texts.select("event_id", *by, "text"))
    return count_words_and_events(events, stop_list, by, copies="copies")


def tokenize_filtered_outer(
    texts: DataFrame, stop_list: StopList, by: Sequence[str]
) -> DataFrame:
    """Return ``by`` and ``word`` for each token, with a null word for stop words and empty texts.

    This preserves groups whose texts are empty or contain only stop words.
    """
    tokens = texts.select(*by, F.explode_outer(words(F.col("text"))).alias("word"))
    word_or_null = F.when(~F.col("is_stop"), F.col("word"))
    return stop_list.flag(tokens).select(*by, word_or_null.alias("word"))


def get_first_occurrences(
    texts: DataFrame, stop_list: StopList, max_buffer_bytes: int = MAX_HELD_BYTES
) -> DataFrame:
    """Return each non-stop word's first event as ``first_seen``: ``logged_at, event_id, sender``.

    Spark computes the minimum of a struct by sorting all rows in a task. To limit that sort, each
    task first pre-aggregates to about one row per word, in bounded memory. These rows are sorted
    only after repartitioning by word, with a partition count that scales with the text size.
    """
    order = ["logged_at", "event_id", "sender"]

    def sort_events(table: pa.Table) -> pa.Table:
        return table.sort_by(
            [(name, "ascending") for name in order], null_placement="at_start"
        )

    def merge_partials(tables: list[pa.Table]) -> pa.Table:
        combined = sort_events(pa.concat_tables(tables))
        return combined.take(pc.index_in(combined["word"].unique(), combined["word"]))

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            events = sort_events(pa.table(batch))
            tokens = events["words"].combine_chunks()
            vocab = tokens.flatten().unique()
            row_indices = tokens.value_parent_indices().take(
                pc.index_in(vocab, tokens.flatten())
            )
            buffer.append(
                events.select(order).take(row_indices).append_column("word", vocab)
            )
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes > max_buffer_bytes:
                buffer = [merge_partials(buffer)]
                if buffer[0].nbytes > max_buffer_bytes / 2:
                    yield from buffer.pop().to_batches()
                buffer_bytes = sum(table.nbytes for table in buffer)
        if buffer:
            yield from merge_partials(buffer).to_batches()

    tokenized = texts.select(*order, words(F.col("text")).alias("words"))
    schema = f"{texts.select(*order).schema.toNullable().toDDL()}, word string"
    first_seen = F.min(F.struct(*order)).alias("first_seen")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(text_bytes / SIGHTED_BYTES_PER_TASK))
    repartitioned = tokenized.mapInArrow(preaggregate, schema).repartition(
        n_tasks, "word"
    )
    return stop_list.drop(repartitioned.groupBy("word").agg(first_seen))


def remove_stop_words(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Add ``kept_text`` (the non-stop words joined by spaces), ``n_kept`` and ``n_dropped``."""
    tokenized = texts.withColumn("_words", words(F.coalesce("text", F.lit(""))))
    n_kept = F.size("kept").cast("bigint")
    cols = {
        "kept_text": F.concat_ws(" ", "kept"),
        "n_kept": n_kept,
        "n_dropped": F.size("_words") - n_kept,
    }
    return (
        stop_list.keep_words(tokenized, F.col("_words"))
        .withColumns(cols)
        .drop("_words", "kept")
    )


def merge_normalized_counts(token_counts: DataFrame, stop_list: StopList) -> DataFrame:
    """Merge the counts of words that differ only in case and attached punctuation.

    The stop list applies to the normalized form. ``n_forms`` is the number of surface forms, and
    ``top_form`` is the most frequent one.
    """
    forms = token_counts.select(
        F.col("word").alias("form"),
        evaluate_once(fold(F.col("word"))).alias("word"),
        "cnt",
    )
    merged = forms.groupBy("word").agg(
        F.sum("cnt").alias("cnt"),
        F.count("*").alias("n_forms"),
        F.min_by("form", F.struct(-F.col("cnt"), "form")).alias("top_form"),
    )
    return stop_list.drop(merged.where(F.col("word") != ""))


def count_concatenated_words(token_counts: DataFrame, stop_list: StopList) -> DataFrame:
    """Find words undercounted because of Unicode whitespace that the tokenizer does not split on.

    ``cnt`` is the regular word count, and ``glued_cnt`` is the number of occurrences it misses.
    """
    parts = token_counts.select(
        F.col("word").alias("token"),
        F.explode(split_on_unicode_whitespace(F.col("word"))).alias("word"),
        "cnt",
    )
    is_concatenated = F.col("word") != F.col("token")
    counts = parts.groupBy("word").agg(
        F.sum(F.when(is_concatenated, 0).otherwise(F.col("cnt"))).alias("cnt"),
        F.sum(F.when(is_concatenated, F.col("cnt"))).alias("glued_cnt"),
    )
    return stop_list.drop(counts.where(F.col("glued_cnt") > 0))


def count_bigrams(
    texts: DataFrame, stop_list: StopList, min_count: int = 3
) -> DataFrame:
    """Count bigrams that contain no stop word and occur at least ``min_count`` times.

    ``lift`` is the ratio of the observed count to the count expected for independent words.
    """
    word_pairs = texts.select(words(F.col("text")).alias("words")).select(
        F.inline(adjacent_pairs(F.col("words"))).alias("first_word", "second_word")
    )
    bigrams = word_pairs.groupBy("first_word", "second_word").agg(
        F.count("*").alias("cnt")
    )
    bigrams = bigrams.where(F.col("cnt") >= min_count)
    counts = word_count(texts, stop_list)
    for word, count in (("first_word", "first_cnt"), ("second_word", "second_cnt")):
        bigrams = lookup_join(
            stop_list.drop(bigrams, word), counts.toDF(word, count), [word]
        )
    total = counts.agg(F.sum("cnt")).scalar()
    count_product = F.col("first_cnt").cast("double") * F.col("second_cnt")
    lift = F.col("cnt").cast("double") * total / count_product
    return bigrams.select("first_word", "second_word", "cnt", lift.alias("lift"))


def diff_counts(
    stored_counts: DataFrame, new_counts: DataFrame, stop_list: StopList
) -> DataFrame:
    """Preview the per-word result of upserting ``new_counts`` into ``stored_counts``.

    ``outcome`` is ``insert``, ``update`` or ``same`` for words that would be written. The rest
    would go stale: ``stopped`` if now a stop word, or ``absent`` if no longer in the text.
    """
    before = stored_counts.select("word", F.col("cnt").alias("stored_cnt"))
    after = new_counts.select("word", F.col("cnt").alias("new_cnt"))
    outcome = (
        F.when(F.col("stored_cnt").isNull(), "insert")
        .when(F.col("new_cnt") == F.col("stored_cnt"), "same")
        .when(F.col("new_cnt").isNotNull(), "update")
        .when(F.col("is_stop"), "stopped")
        .otherwise("absent")
    )
    joined = stop_list.flag(before.join(after, "word", "full"))
    return joined.select("word", "stored_cnt", "new_cnt", outcome.alias("outcome"))
