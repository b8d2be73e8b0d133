"""Tests for near-duplicate detection."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm.minhash import MinHash
from tallyloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallyloom.llm.support.texts import Texts
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    edited,
    make_edge_case_rows,
    generate_text,
    texts_by_id,
)


def make_numbered_text(start: int, n_shingles: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + n_shingles + 4))


def test_odd_sketches_separate_pairs_at_threshold_from_dissimilar_pairs():
    minhash = MinHash()
    texts = [
        make_numbered_text(1000 * n, size)
        for n in range(200)
        for size in (400, 300, 160)
    ]
    samples = minhash.samples(*minhash.shingle_sets(Texts.of(pa.array(texts))))
    sketches = minhash.odd_sketches(samples)
    bands = minhash.bands(samples)
    differing_bits = ((sketches[::3] ^ sketches[n::3]).view(np.uint64) for n in (1, 2))
    similar_distances, dissimilar_distances = (
        np.bitwise_count(bits).sum(axis=1) for bits in differing_bits
    )
    assert similar_distances.mean() == pytest.approx(
        minhash.expected_distance, rel=0.03
    )
    assert similar_distances.max() <= minhash.max_distance < dissimilar_distances.min()
    assert (bands[::3] == bands[1::3]).any(axis=1).all()


def test_edge_cases_match_reference(spark):
    rows = make_edge_case_rows()
    expected = brute_force.near_duplicates(texts_by_id(rows))
    assert collect_sorted_rows(find_near_duplicates(corpus(spark, rows))) == expected


def test_finds_all_duplicates_in_large_lsh_buckets(spark, at_scale):
    rng = random.Random(0)
    base = generate_text(1, 120)
    template = generate_text(2, 100)
    tight_cluster = [
        edited(base, rng.randrange(120), mark=f"t{n}-") for n in range(150)
    ]
    loose_cluster = [
        edited(template, *rng.sample(range(100), 2), mark=f"l{n}-") for n in range(120)
    ]
    chain = [make_numbered_text(12 * n, 100) for n in range(25)]
    boundary_cases = [
        make_numbered_text(*args)
        for args in ((5000, 100), (5000, 75), (6000, 100), (6000, 74))
    ]
    texts = [
        *tight_cluster,
        *loose_cluster,
        *chain,
        *boundary_cases,
        *[base.upper()] * 20,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        corpus(spark, list(enumerate(texts))), block_rows=16
    )
    assert collect_sorted_rows(result_df) == brute_force.near_duplicates(
        dict(enumerate(texts))
    )


def test_empty_corpus(spark):
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()
