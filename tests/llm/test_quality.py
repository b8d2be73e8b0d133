"""Tests for the Kneser-Ney language model and the perplexity-based quality filter."""

import pytest

from tallyloom.llm import kneser_ney, queries
from tallyloom.llm.kneser_ney import KneserNey
from tallyloom.llm.quality import drop_low_quality, score_quality
from tallyloom.llm.support import shards
from tallyloom.llm.support.scratch_tables import ScratchTables
from tests.helpers import as_dict, frame
from tests.llm import brute_force
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text, texts_by_id

TRAINING_TEXTS = [*(generate_text(n, 20 + n) for n in range(60)), "", "de de de", "de"]


def test_reference_model_probabilities_sum_to_one():
    model = brute_force.KneserNey(TRAINING_TEXTS, 3)
    vocab = [token for (token,) in model.counts[1]]
    for context in [
        ("begin", "begin"),
        ("begin", (0, "de")),
        ((0, "de"), (0, "fi")),
        ("x", "y"),
    ]:
        oov_mass = (2**32 - len(vocab)) * model.probability((*context, "unknown"))
        total = sum(model.probability((*context, token)) for token in vocab) + oov_mass
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_sharded_perplexities_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "_MAX_HOT_GRAMS", 20)
    if order == 2:
        monkeypatch.setattr(shards, "_MIN_PASS_BYTES", 1)
        monkeypatch.setattr(kneser_ney, "BYTES_PER_SHARD", 20)
    eval_texts = [
        *TRAINING_TEXTS[::7],
        *(generate_text(100 + n, 50) for n in range(9)),
        "",
        "NEW!! words",
        "de " * 9,
    ]
    train_df, eval_df = (
        frame(spark, "doc_id bigint, text string", list(enumerate(texts))).coalesce(2)
        for texts in (TRAINING_TEXTS, eval_texts)
    )
    with ScratchTables(spark, "model") as scratch:
        actual = KneserNey.fit(train_df, order, scratch).perplexities(
            eval_df, scratch, max_passes=2
        )
        actual = as_dict(actual.select("doc_id", "perplexity"))
    reference = brute_force.KneserNey(TRAINING_TEXTS, order)
    assert actual == pytest.approx(
        dict(enumerate(map(reference.perplexity, eval_texts))), rel=1e-5
    )


def test_perplexities_match_reference_when_shards_exceed_fan_out(spark, many_shards):
    eval_texts = [*TRAINING_TEXTS[:3], generate_text(100, 20), ""]
    eval_df = frame(
        spark, "doc_id bigint, text string", list(enumerate(eval_texts))
    ).coalesce(2)
    with ScratchTables(spark, "model") as scratch:
        model = KneserNey.fit(eval_df.where("doc_id < 3"), 2, scratch)
        actual = as_dict(
            model.perplexities(eval_df, scratch).select("doc_id", "perplexity")
        )
    assert model.n_shards > shards.FAN_OUT
    reference = brute_force.KneserNey(eval_texts[:3], 2)
    assert actual == pytest.approx(
        dict(enumerate(map(reference.perplexity, eval_texts))), rel=1e-5
    )


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    trusted_df = queries.read_trusted_doc_ids(spark, data_dir).where("doc_id % 4 > 0")
    scored_df = score_quality(
        queries.read_input_table(spark, data_dir, "documents"), trusted_df
    )
    held_out_df = queries.read_input_table(spark, data_dir, "labels").join(
        trusted_df, "doc_id", "left_anti"
    )
    predictions_df = scored_df.join(held_out_df, "doc_id")
    keep_rates = as_dict(
        predictions_df.selectExpr("quality", "int(kept) AS n")
        .groupBy("quality")
        .avg("n")
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.15


def test_filters_accurately_for_languages_with_few_trusted_texts(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df, labels_df = (
        queries.read_input_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    candidates_df = docs_df.where(
        "lang = 'en' OR lang IN ('de', 'es') AND doc_id % 6 = 0"
    )
    trusted_df = queries.read_trusted_doc_ids(spark, data_dir).join(
        candidates_df, "doc_id", "left_semi"
    )
    predictions_df = score_quality(docs_df, trusted_df).join(
        labels_df.join(trusted_df, "doc_id", "anti"), "doc_id"
    )
    grouped = predictions_df.selectExpr("lang", "quality", "int(kept) AS n").groupBy(
        "lang", "quality"
    )
    keep_rates = {
        (lang, quality): rate for lang, quality, rate in grouped.avg("n").collect()
    }
    assert keep_rates["de", 0] <= 0.15 and keep_rates["es", 0] <= 0.15
    assert all(keep_rates[lang, 1] >= 0.97 for lang in ("de", "es", "fr"))


def test_scores_edge_cases(spark):
    clean_rows = [
        (1000 + n, generate_text(n, 300), ["en", None][n % 2], "src")
        for n in range(120)
    ]
    spam_rows = [
        (n, "BUY!! NOW!! " * 20, lang, "s")
        for n, lang in enumerate(["en", None, "xx"], 2000)
    ]
    rows = [*make_edge_case_rows(), *clean_rows, *spam_rows]
    trusted_df = frame(
        spark,
        "doc_id long",
        [(None,), (-20,), (1000,), *((row[0],) for row in clean_rows)],
    )
    scores = {
        row.doc_id: row
        for row in score_quality(corpus(spark, rows), trusted_df).collect()
    }
    n_words = {
        n: len(brute_force.WORD_PATTERN.findall(text))
        for n, text in texts_by_id(rows).items()
    }
    assert {doc_id: row.n_words for doc_id, row in scores.items()} == n_words
    assert [(scores[n].perplexity, scores[n].kept) for n in (-20, -10, 0)] == [
        (None, False)
    ] * 3
    assert [scores[n].kept for n in (2000, 2001, 2002)] == [False, False, False]
    assert all(row.max_perplexity for row in scores.values())
    assert scores[40].perplexity == scores[50].perplexity
    assert all(scores[n].kept for n in (40, 120, *range(1000, 1120)))


def test_empty_corpus(spark):
    assert drop_low_quality(corpus(spark, []), corpus(spark, [])).isEmpty()
