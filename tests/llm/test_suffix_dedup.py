"""Tests for suffix array construction and byte-level substring deduplication."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.suffix_array import END, build_suffix_arrays
from tallyloom.llm.suffix_dedup import remove_repeated_strings
from tallyloom.llm.support import shards
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    edited,
    make_edge_case_rows,
    generate_text,
    texts_by_id,
)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=60), min_size=1, max_size=6))
def test_suffix_arrays_equal_sorted_suffixes(strings):
    symbols, expected = [], []
    for string in strings:
        terminated = [*string, END]
        expected += [
            len(symbols) + n
            for n in sorted(range(len(terminated)), key=lambda n: terminated[n:])
        ]
        symbols += terminated
    assert build_suffix_arrays(np.array(symbols, np.int16)).tolist() == expected


def test_edge_case_rows_match_brute_force(spark):
    rows = [*make_edge_case_rows(), (1000, "ab" * 500 + "abc" * 40), (999, "ba" * 25)]
    expected = brute_force.remove_repeated_substrings(texts_by_id(rows))
    assert collect_sorted_rows(remove_repeated_strings(corpus(spark, rows))) == expected


@pytest.mark.parametrize("fragments_per_shard", [128, 100_000])
def test_deduplicates_shared_passages_and_copies(
    spark, at_scale, monkeypatch, fragments_per_shard
):
    monkeypatch.setattr(shards, "_MIN_PASS_BYTES", 1)
    rng = random.Random(0)
    passage = generate_text(1, 15)
    base_text = generate_text(2, 60)
    texts = [
        f"{generate_text(n + 10, 8)} {passage} {generate_text(n + 500, 8)}"
        for n in range(150)
    ]
    texts += [
        edited(base_text, rng.randrange(60), mark=f"m{n % 50}") for n in range(100)
    ]
    texts += ["to " * rng.randrange(60) + "end" for _ in range(60)]
    texts += [base_text[:49], base_text[:50], base_text[:30], base_text[30:]]
    rng.shuffle(texts)
    docs_df = corpus(spark, list(enumerate(texts)))
    deduped_df = remove_repeated_strings(
        docs_df, fragments_per_shard=fragments_per_shard, max_passes=2
    )
    assert collect_sorted_rows(deduped_df) == brute_force.remove_repeated_substrings(
        dict(enumerate(texts))
    )


def test_deduplicates_when_shard_count_exceeds_fan_out(spark, many_shards):
    texts = {
        n: f"{generate_text(10 + n, 10)} {generate_text(n % 2, 20)}" for n in range(5)
    }
    deduped_df = remove_repeated_strings(corpus(spark, list(texts.items())))
    assert collect_sorted_rows(deduped_df) == brute_force.remove_repeated_substrings(
        texts
    )


@pytest.mark.parametrize("length", [1, 9, 17])
def test_deduplicates_with_custom_min_length(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(300))) for _ in range(40)]
    deduped_df = remove_repeated_strings(corpus(spark, list(enumerate(texts))), length)
    assert collect_sorted_rows(deduped_df) == brute_force.remove_repeated_substrings(
        dict(enumerate(texts)), length
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_strings(corpus(spark, [])).isEmpty()
