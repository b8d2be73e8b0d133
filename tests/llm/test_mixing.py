"""Tests for mixing sources according to target weights."""

import math
from collections import Counter

import pytest

from tallyloom.llm.mixing import Mixture, cyclic_weights, named_weights
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Allocate the total size by weight, redistributing the excess until no target exceeds its cap."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def test_sampled_source_sizes_approximate_capped_targets(spark, at_scale):
    n_documents = {"B": 4, "a": 900, "c": 300, "é": 40, "😀": 200, None: 150}
    sources = [source for source, count in n_documents.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, 5 + n % 40), "en", source)
        for n, source in enumerate(sources)
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    targets = compute_expected_targets(
        sizes, dict(zip(n_documents, [5, 2, 1, 5, 2, 1]))
    )
    assert targets["B"] == 3 * sizes["B"] and targets["é"] == 3 * sizes["é"]

    docs_df = corpus(spark, rows)
    sampled_sizes = Counter()
    mixture = Mixture.plan(docs_df, cyclic_weights([5, 2, 1]))
    decisions = mixture.decisions().collect()
    for row in decisions:
        rate = targets[row.source] / sizes[row.source]
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert math.floor(rate) <= row.copies <= math.ceil(rate)
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
    copy_counts = Counter(
        doc_id for (doc_id,) in mixture.apply(docs_df).select("doc_id").collect()
    )
    assert copy_counts == Counter({row.doc_id: row.copies for row in decisions})
    replanned_df = Mixture.plan(
        docs_df.repartition(7), cyclic_weights([5, 2, 1])
    ).decisions()
    assert sorted(replanned_df.collect()) == sorted(decisions)


def test_upsampling_preserves_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1000, None, "en", "wordless"),
        (1001, "no weight", "en", "unwanted"),
    ]
    docs_df = corpus(spark, rows)
    mixture = Mixture.plan(
        docs_df, named_weights({"unwanted": 0, None: 2}, 1), share=9, max_repeats=2
    )
    eligible_df = docs_df.where("doc_id IS NULL OR doc_id NOT IN (1000, 1001)")
    assert collect_sorted_rows(mixture.apply(docs_df)) == collect_sorted_rows(
        eligible_df.union(eligible_df)
    )
    assert mixture.apply(docs_df).columns == docs_df.columns
    sizes = Counter(map(tuple, mixture.decisions().select("doc_id", "size").collect()))
    assert sizes == Counter(
        (row[0], len(WORD_PATTERN.findall(row[1] or ""))) for row in rows
    )


def test_empty_corpus(spark):
    mixture = Mixture.plan(corpus(spark, []), cyclic_weights([1]))
    assert mixture.decisions().isEmpty() and mixture.apply(corpus(spark, [])).isEmpty()
