"""Topic classification of events using multinomial naive Bayes with add-one smoothing.

The model is a table with one row per observed (word, topic) pair, so neither the vocabulary nor
the topics are truncated or hashed.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import words
from tallyloom.functions.times import timestamp_literal
from tallyloom.operators.joins import lookup_join, build_hot_key_filter
from tallyloom.operators.stop_list import StopList
from tallyloom.scratch import materialize
from tallyloom.sources.keyed_table import KeyedTable, TableSpec

# Broadcast size limit for the model, and estimated overheads on top of each word's own bytes.
MAX_BROADCAST_BYTES = 128 * 2**20
_ROW_OVERHEAD_BYTES = 64
_GAIN_BYTES = 32

# Up to this many topics, use one column per topic so a text's gains aggregate into a single row.
MAX_TOPIC_COLUMNS = 64

WORD_TOPIC_COUNTS = TableSpec(
    "word string, topic string, cnt bigint", key=["word", "topic"]
)
# Sentinel token added once per event to count events per topic. Real words are never empty.
_EVENT = ""

# Fixed-point scale for log-probabilities. Integer sums keep ties independent of word order.
_SCALE = 10**7


def train(texts: DataFrame, stop_list: StopList, path: str) -> None:
    """Train on the ``text`` of every row that has a ``topic`` and save the model to ``path``."""
    tokens = F.explode(
        F.array_append(words(F.coalesce("text", F.lit(""))), _EVENT)
    ).alias("word")
    labelled = texts.where(F.col("topic").isNotNull()).select("topic", tokens)
    counts = stop_list.flag(
        labelled.groupBy("word", "topic").agg(F.count("*").alias("cnt"))
    )
    model_table = KeyedTable(texts.sparkSession, path, WORD_TOPIC_COUNTS)
    model_table.replace(counts.where(~F.col("is_stop") | (F.col("word") == _EVENT)))


@dataclass(frozen=True)
class TopicModel:
    """A trained naive Bayes model, stored as fixed-point log-probabilities.

    A text's score for a topic is the prior, plus the floor (the zero-count log-likelihood) for each
    known token. Each token also adds its ``gains``: an increment for each topic it was seen with.

    The ``common`` words, which make up most of any text, are broadcast. A shuffle join is needed
    only for the ``rare`` words, if any did not fit in the broadcast.
    """

    topics: list[str]
    priors: list[int]
    floors: list[int]
    common: DataFrame
    rare: DataFrame | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> TopicModel:
        """Load the model that :func:`train` saved at ``path``. Collects one row per topic."""
        counts = KeyedTable(spark, path).read()
        is_word = F.col("word") != _EVENT
        agg_exprs = (
            F.sum(F.when(cond, F.col("cnt")).otherwise(0))
            for cond in (~is_word, is_word)
        )
        topic_totals = sorted(counts.groupBy("topic").agg(*agg_exprs).collect())
        topics = [topic for topic, _, _ in topic_totals]
        topic_ids = (
            spark.range(1)
            .select(F.posexplode(_array_literal(topics, "string")))
            .toDF("n", "topic")
        )
        gain = F.struct("n", (F.log1p("cnt") * _SCALE).cast("bigint").alias("gain"))
        by_word = counts.where(is_word).join(topic_ids, "topic").groupBy("word")
        word_gains = by_word.agg(
            F.sum("cnt").alias("cnt"), F.collect_list(gain).alias("gains")
        )
        word_gains = materialize(word_gains, "topic-gains")

        n_gains = len(topics) if len(topics) <= MAX_TOPIC_COLUMNS else F.size("gains")
        row_bytes = _ROW_OVERHEAD_BYTES + F.octet_length("word") + _GAIN_BYTES * n_gains
        vocab_size, n_bytes = word_gains.agg(F.count("*"), F.sum(row_bytes)).first()
        priors = [int(math.log(n_events) * _SCALE) for _, n_events, _ in topic_totals]
        floors = [
            -int(math.log(max(n_tokens + vocab_size, 1)) * _SCALE)
            for _, _, n_tokens in topic_totals
        ]
        if (n_bytes or 0) <= max_broadcast_bytes:
            return cls(topics, priors, floors, word_gains.drop("cnt"))
        is_common = build_hot_key_filter(
            word_gains, "word", "cnt", row_bytes, max_broadcast_bytes
        )
        common, rare = (
            word_gains.where(cond).drop("cnt") for cond in (is_common, ~is_common)
        )
        return cls(topics, priors, floors, common, rare)

    def predict(self, texts: DataFrame, stop_list: StopList) -> DataFrame:
        """Replace ``text`` with ``predicted_topic``. The other columns must form a unique key.

        Unknown words are ignored, so a text without known words gets the most common topic. Ties
        go to the first topic by name. A model trained on an empty dataset predicts null.
        """
        key_cols = [name for name in texts.columns if name != "text"]
        if not self.topics:
            return texts.select(
                *key_cols, F.lit(None).cast("string").alias("predicted_topic")
            )
        tokens = texts.select(
            *key_cols, F.explode_outer(words(F.col("text"))).alias("word")
        )
        sum_gains = (
            self._sum_columns
            if len(self.topics) <= MAX_TOPIC_COLUMNS
            else self._sum_entries
        )
        summed = sum_gains(tokens, key_cols, stop_list)
        return summed.select(*key_cols, self._likeliest().alias("predicted_topic"))

    def _evidence(
        self, tokens: DataFrame, stop_list: StopList, gains: Column
    ) -> DataFrame:
        """Left join ``tokens`` to their ``gains``. Rows with null gains do not affect the score."""
        common = stop_list.drop(self.common).withColumn("gains", gains)
        joined = tokens.join(F.broadcast(common), "word", "left")
        if self.rare is None:
            return joined
        unmatched = stop_list.drop(joined.where(F.col("gains").isNull()).drop("gains"))
        rare = self.rare.withColumn("gains", gains)
        return joined.unionByName(lookup_join(unmatched, rare, ["word"], "left"))

    def _sum_columns(
        self, tokens: DataFrame, by: list[str], stop_list: StopList
    ) -> DataFrame:
        """Aggregate ``gains`` and ``n_known`` per text, shuffling one row for its common words."""
        topic_ids = range(len(self.topics))
        by_topic = F.map_from_entries("gains")
        dense_gains = F.array(
            *(F.zeroifnull(F.try_element_at(by_topic, F.lit(n))) for n in topic_ids)
        )
        sums = (F.zeroifnull(F.sum(F.col("gains")[n])).alias("gain") for n in topic_ids)
        gains = F.array(
            *(F.struct(F.lit(n).alias("n"), gain) for n, gain in enumerate(sums))
        )
        by_text = self._evidence(tokens, stop_list, dense_gains).groupBy(*by)
        return by_text.agg(F.count("gains").alias("n_known"), gains.alias("gains"))

    def _sum_entries(
        self, tokens: DataFrame, by: list[str], stop_list: StopList
    ) -> DataFrame:
        """Aggregate like ``_sum_columns`` for any topic count, using sparse (text, topic) rows."""
        gain_entry = F.when(F.col("n").isNotNull(), F.struct("n", "gain"))
        return (
            self._evidence(tokens, stop_list, F.col("gains"))
            .select(*by, F.posexplode_outer("gains").alias("pos", "entry"))
            .groupBy(*by, "entry.n")
            .agg(
                F.sum("entry.gain").alias("gain"),
                F.count_if(F.col("pos") == 0).alias("n_known"),
            )
            .groupBy(*by)
            .agg(
                F.collect_list(gain_entry).alias("gains"),
                F.sum("n_known").alias("n_known"),
            )
        )

    def _likeliest(self) -> Column:
        priors = _array_literal(self.priors, "bigint")
        floors = _array_literal(self.floors, "bigint")

        def build_sort_key(topic_id: Column, gain: Column | int = 0) -> Column:
            score = priors[topic_id] + F.col("n_known") * floors[topic_id] + gain
            return F.struct((-score).alias("doubt"), topic_id.alias("n"))

        baseline = F.transform(priors, lambda _, topic_id: build_sort_key(topic_id))
        with_gains = F.transform(
            "gains", lambda entry: build_sort_key(entry["n"], entry["gain"])
        )
        return _array_literal(self.topics, "string")[
            F.array_min(F.concat(baseline, with_gains))["n"]
        ]


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal with one JVM call instead of several per value."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def with_roles(events: DataFrame, test_from: datetime) -> DataFrame:
    """Add ``event_role``: ``unlabelled`` without a topic, else ``train`` or ``test`` by time."""
    role = (
        F.when(F.col("topic").isNull(), "unlabelled")
        .when(F.col("ts") < timestamp_literal(test_from), "train")
        .otherwise("test")
    )
    return events.withColumn("event_role", role)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute ``n_events`` and ``accuracy`` per ``event_role`` for labelled events."""
    is_correct = (F.col("predicted_topic").eqNullSafe(F.col("topic"))).cast("double")
    return (
        predictions.where(F.col("topic").isNotNull())
        .groupBy("event_role")
        .agg(F.count("*").alias("n_events"), F.avg(is_correct).alias("accuracy"))
    )
