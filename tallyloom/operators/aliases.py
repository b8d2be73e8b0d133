"""Preferred spellings, stored in the key/value table as ``alias.WORD = SPELLING``."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyloom.functions.text import fold
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.stop_list import StopList
from tallyloom.scratch import materialize

ALIAS_PREFIX = "alias."


def extract_aliases(pairs: DataFrame) -> DataFrame:
    """Extract the ``word`` to ``target`` alias mappings from a key/value table."""
    word = F.substr("prop_key", F.lit(len(ALIAS_PREFIX) + 1))
    return pairs.where(F.col("prop_key").startswith(ALIAS_PREFIX)).select(
        word.alias("word"), F.col("prop_value").alias("target")
    )


def apply_aliases(
    token_counts: DataFrame, aliases: DataFrame, stop_list: StopList
) -> DataFrame:
    """Apply aliases once, re-aggregate the counts, then remove stop words.

    ``aliased_cnt`` is the part of ``cnt`` contributed by other spellings. Aliases are joined to
    the aggregated vocabulary, so the join does not grow with the text volume.
    """
    aliased = token_counts.join(aliases, "word", "left").select(
        F.coalesce("target", "word").alias("word"),
        "cnt",
        F.when(F.col("target") != F.col("word"), F.col("cnt"))
        .otherwise(0)
        .alias("aliased_cnt"),
    )
    counts = aliased.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.sum("aliased_cnt").alias("aliased_cnt")
    )
    return stop_list.drop(counts)


def suggest_aliases(
    token_counts: DataFrame, aliases: DataFrame, min_ratio: int = 20
) -> DataFrame:
    """Find likely typos: words one edit from a word at least ``min_ratio`` times as frequent.

    An edit is an insertion, deletion, substitution or adjacent transposition. ``suggestion`` is the
    most frequent match, with ties broken by ascending byte order. ``difference`` is ``form`` if
    the two differ only in case or attached punctuation, and ``spelling`` otherwise. Words of any
    length are considered, unless they already have an alias.

    To avoid pairwise comparison, each word looks up the most frequent word per blocking key.
    """
    candidates = materialize(
        token_counts.join(aliases, "word", "left_anti"), "spellings"
    )
    candidates = _filter_by_similar_length(candidates)
    sort_key = F.struct((-F.col("cnt")).alias("rarity"), "word", "cnt")
    top_words = (
        _with_blocking_keys(candidates.where(F.col("cnt") >= min_ratio))
        .groupBy("stencil")
        .agg(F.min(sort_key).alias("leader"))
    )
    top_words = materialize(top_words, "stencil-leaders")
    is_variant = (fold(F.col("word")) == fold(F.col("suggestion"))) & (
        fold(F.col("word")) != ""
    )
    # Keep the filters null-safe so that Spark does not rewrite this as an inner join.
    return (
        lookup_join(_with_blocking_keys(candidates), top_words, ["stencil"], "left")
        .where(F.coalesce("leader.cnt", F.lit(0)) >= min_ratio * F.col("cnt"))
        .where(~F.col("leader.word").eqNullSafe(F.col("word")))
        .groupBy("word", "cnt")
        .agg(F.min("leader").alias("best"))
        .select("word", "cnt", "best.word", "best.cnt")
        .toDF("word", "cnt", "suggestion", "suggestion_cnt")
        .withColumn("difference", F.when(is_variant, "form").otherwise("spelling"))
    )


def resolve_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias transitively to ``final_word``, which has no alias, in ``hops`` steps.

    Both are null for an ``endless`` chain, one that is part of a cycle or leads into one.

    Uses pointer jumping: each iteration replaces a word's target with that target's own target, so
    a chain of n links takes about log2(n) iterations. Every iteration resolves at least one word
    of each unresolved finite chain, so once an iteration resolves none, only endless chains remain.
    """
    aliased_words = aliases.select(
        F.col("word").alias("target"), F.lit(True).alias("continues")
    )
    chains = lookup_join(aliases, aliased_words, ["target"], "left").select(
        "word",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.col("continues").isNull().alias("finished"),
    )
    resolved_dfs = []
    while True:
        chains, has_converged = _materialize_iteration(chains)
        resolved_dfs.append(chains.where("finished"))
        unresolved = chains.where(~F.col("finished"))
        all_chains = reduce(DataFrame.unionByName, resolved_dfs, unresolved)
        if has_converged:
            break
        next_hops = all_chains.select(
            F.col("word").alias("target"),
            F.struct("target", "hops", "finished").alias("ahead"),
        )
        chains = lookup_join(unresolved, next_hops, ["target"]).select(
            "word",
            "ahead.target",
            (F.col("hops") + F.col("ahead.hops")).alias("hops"),
            "ahead.finished",
        )
    return all_chains.select(
        "word",
        F.when(F.col("finished"), F.col("target")).alias("final_word"),
        F.when(F.col("finished"), F.col("hops")).alias("hops"),
        (~F.col("finished")).alias("endless"),
    )


def _filter_by_similar_length(token_counts: DataFrame) -> DataFrame:
    """Keep only words whose length is within one character of another word's.

    The rest cannot be one edit from any word, and tend to be very long tokens, whose blocking keys
    are the most expensive to generate.
    """
    length = F.length("word")
    lengths = token_counts.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("length")
    )
    isolated_lengths = lengths.groupBy("length").count().where("count = 1")
    return token_counts.join(isolated_lengths, length == F.col("length"), "left_anti")


def _with_blocking_keys(token_counts: DataFrame) -> DataFrame:
    """Explode each word into one row per blocking key, in the ``stencil`` column.

    A key is the hash of the word with a span of up to two characters masked. A two-character span
    keeps its characters but not their order, so two distinct words share a key if and only if they
    are one edit apart.
    """
    span_ids = F.explode(F.sequence(F.lit(0), 3 * F.length("word")))
    start = F.floor(F.col("cut") / 3).cast("int")
    width = F.col("cut") % 3
    chars = [F.substr("word", start + offset, F.lit(1)) for offset in (1, 2)]
    middle = F.when(
        width == 2, F.concat(F.least(*chars), F.greatest(*chars))
    ).otherwise("")
    pattern = F.concat_ws(
        " ", F.left("word", start), middle, F.substr("word", start + width + 1)
    )
    spans = token_counts.withColumn("cut", span_ids).where(
        start + width <= F.length("word")
    )
    return spans.withColumn("stencil", F.unhex(F.md5(pattern))).drop("cut")


def _materialize_iteration(chains: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize an iteration and report convergence: it resolved all of its words or none."""
    metrics = Observation()
    finished = F.col("finished")
    observed = chains.observe(
        metrics, (F.bool_or(finished) & F.bool_or(~finished)).alias("mixed")
    )
    materialized = materialize(observed, "alias-chains")
    return materialized, not metrics.get.get("mixed")
