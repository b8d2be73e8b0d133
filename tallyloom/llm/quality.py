"""Filter low-quality text by its perplexity under a language model trained on trusted text.

All trusted documents are used: 80% of their distinct texts train the model, and the rest are held
out to calibrate the perplexity of good text per language, since training text scores far better
than unseen text. A language's threshold is a quantile of its held-out perplexities times a margin.

Languages with too few held-out texts use a fallback threshold. The model fits them less well, so
the quantile pooled across all languages could reject all of their documents. The fallback is
therefore the maximum of the pooled quantile, the language's worst trusted score, and the median
score of its unseen texts plus the amount by which good text exceeds such a median. A language with
no trusted texts and very few others uses only the pooled threshold. Using the median assumes that
most text in a language is good and that the model knows some of its words; if either assumption
fails, low-quality text passes until the language has more trusted texts.

Documents with no words have null perplexity and are rejected; long texts are not truncated. Null is
treated as a separate language. The threshold is inclusive. Rows with the same id are treated as one
document, using the maximum text; rows with a null id are not evaluated. An empty corpus produces no
rows. Other columns, regardless of name, do not affect filtering and are passed through.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.kneser_ney import KneserNey
from tallyloom.llm.support import corpus
from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.operators.joins import salted_join

ORDER = 2
QUANTILE = 0.99
MARGIN = 3.0
HELD_OUT_SHARE = 0.2
MIN_HELD_OUT = 5
# Quantiles are computed from a histogram of log perplexity, rounded up to a multiple of this width.
_HISTOGRAM_BIN_WIDTH = 0.001


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = ORDER,
    quantile: float = QUANTILE,
    margin: float = MARGIN,
) -> DataFrame:
    """Return ``doc_id, lang, n_words, perplexity, max_perplexity, kept`` for each document.

    ``trusted`` contains the ``doc_id`` of each known high-quality document.
    """
    if not 0 < quantile <= 1 or margin <= 0:
        raise ValueError("quantile or margin is out of range")
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    columns = (
        F.col("doc_id").cast("bigint"),
        F.col("lang").cast("string"),
        corpus.text(),
    )
    unique_docs = corpus.deduplicate_by_id(
        docs_with_id.select(*columns).toDF("doc_id", "lang", "text")
    )
    texts = unique_docs.select("doc_id", "text")
    digest = F.xxhash64("text").alias("digest")
    languages = unique_docs.select(
        "doc_id", "lang", F.array("lang").alias("language"), digest
    )
    with ScratchTables(docs.sparkSession, "quality") as scratch:
        training_texts, splits = _split_trusted(texts, trusted, scratch)
        model = KneserNey.fit(training_texts, order, scratch)
        scored = scratch.store(
            languages.join(model.perplexities(texts, scratch), "doc_id")
        )
        examples = scored.where("n_tokens > 1").join(splits, "doc_id", "left")
        thresholds = _compute_perplexity_thresholds(examples, quantile, margin, scratch)
        key_counts = scored.groupBy("language").count()
        with_thresholds = salted_join(
            scored, thresholds, ["language"], key_counts, F.col("doc_id")
        )
        has_words = F.col("n_tokens") > 1
        is_within_threshold = F.col("perplexity") <= F.col("max_perplexity")
        return scratch.result(
            with_thresholds.select(
                "doc_id",
                "lang",
                (F.col("n_tokens") - 1).alias("n_words"),
                F.when(has_words, F.col("perplexity")).alias("perplexity"),
                "max_perplexity",
                (has_words & is_within_threshold).alias("kept"),
            )
        )


def drop_low_quality(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`score_quality`. Rows with a null id are kept."""
    return corpus.filter_kept_documents(docs, score_quality(docs, trusted, **options))


def _split_trusted(
    texts: DataFrame, trusted: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return the training texts, and ``doc_id, is_held_out`` for each distinct trusted text."""
    digests = texts.select("doc_id", F.xxhash64("text").alias("digest"))
    trusted_digests = digests.join(trusted.select("doc_id"), "doc_id", "left_semi")
    trusted_digests = scratch.store(
        trusted_digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    is_held_out = corpus.deterministic_uniform("digest") < HELD_OUT_SHARE
    training_ids = trusted_digests.where(~is_held_out).select("doc_id")
    splits = trusted_digests.select("doc_id", is_held_out.alias("is_held_out"))
    return corpus.filter_texts_by_ids(texts, training_ids), splits


def _compute_perplexity_thresholds(
    examples: DataFrame, quantile: float, margin: float, scratch: ScratchTables
) -> DataFrame:
    """Compute ``max_perplexity`` per language. ``is_held_out`` is null for untrusted examples."""
    bin_index = F.col("step")
    count = F.col("count")
    is_held_out = F.col("is_held_out")
    distinct_texts = examples.groupBy("language", "digest").agg(
        F.ceil(F.log(F.min("perplexity")) / _HISTOGRAM_BIN_WIDTH).alias("step"),
        F.max(is_held_out).alias("is_held_out"),
    )
    histogram = scratch.store(
        distinct_texts.groupBy("language", "step", "is_held_out").count()
    )
    held_out = histogram.where(is_held_out)
    is_unseen = F.coalesce(is_held_out, F.lit(True))
    language_stats = histogram.groupBy("language").agg(
        F.percentile(F.when(is_unseen, bin_index), 0.5, count).alias("median"),
        F.sum(F.when(is_unseen, count)).alias("n_unseen"),
        F.max(F.when(is_held_out.isNotNull(), bin_index)).alias("worst_trusted"),
    )
    pooled = _pooled_quantile(held_out, bin_index, quantile)
    above_median = F.ceil(bin_index - F.col("median"))
    excess = _pooled_quantile(
        held_out.join(language_stats, "language"), above_median, quantile
    )

    language_quantile = F.col("own")
    worst_trusted = F.col("worst_trusted")
    use_median = (
        worst_trusted.isNotNull()
        | (F.col("n_unseen") >= MIN_HELD_OUT)
        | (pooled is None)
    )
    baseline = F.when(use_median, F.col("median"))
    fallback = F.greatest(F.lit(pooled), worst_trusted, baseline + max(excess or 0, 0))
    threshold_bin = F.when(
        F.col("n_held_out") >= MIN_HELD_OUT, language_quantile
    ).otherwise(fallback)
    with_quantiles = language_stats.join(
        _quantiles_by_language(held_out, quantile), "language", "left"
    )
    return with_quantiles.select(
        "language",
        (F.exp(threshold_bin * _HISTOGRAM_BIN_WIDTH) * margin).alias("max_perplexity"),
    )


def _pooled_quantile(
    held_out: DataFrame, bin_index: Column, quantile: float
) -> int | None:
    """Return the quantile across all languages, or None if there are no held-out texts.

    Only a bounded number of histogram bins is collected to the driver.
    """
    counts = dict(held_out.groupBy(bin_index).agg(F.sum("count")).collect())
    if not counts:
        return None
    weights = list(counts.values())
    return int(
        np.quantile(list(counts), quantile, weights=weights, method="inverted_cdf")
    )


def _quantiles_by_language(held_out: DataFrame, quantile: float) -> DataFrame:
    """Return the held-out quantile for each language.

    Each window partition holds one language's histogram bins, so its size is bounded.
    """
    window = Window.partitionBy("language")
    totals = {
        "n_up_to": F.sum("count").over(window.orderBy("step")),
        "n_held_out": F.sum("count").over(window),
    }
    return (
        held_out.withColumns(totals)
        .where(F.col("n_up_to") >= quantile * F.col("n_held_out"))
        .groupBy("language", "n_held_out")
        .agg(F.min("step").alias("own"))
    )
