"""Tests for near-duplicate detection on embeddings."""

import math

import numpy as np

from tallyloom.llm.embedding_dedup import find_similar_vectors
from tests.helpers import frame, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import with_clashing_columns


def vectors(spark, rows):
    schema = "vec_id bigint, embedding array<float>, label int"
    return with_clashing_columns(frame(spark, schema, rows).coalesce(3))


def make_vector_with_cosine(cosine: float) -> list[float]:
    return [cosine, math.sqrt(1 - cosine**2)]


def test_edge_cases_match_reference(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]] * 2
    valid = [
        [1.0, 0.0],
        [1.0, -0.0],
        [3e38, 0.0],
        make_vector_with_cosine(0.9301),
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate([*invalid, *valid])]
    rows += [
        (50, [1.0, 0.0], 2),
        (51, make_vector_with_cosine(0.9299), 2),
        (-1, [1.0], None),
        (-2, [1.0], None),
    ]
    input_rows = [*rows, rows[-3], (50, [0.0, 1.0], 2), (None, [1.0, 0.0], 1)]
    assert collect_sorted_rows(
        find_similar_vectors(vectors(spark, input_rows))
    ) == brute_force.similar_vectors(rows)


def test_finds_clusters_much_larger_than_window(spark, at_scale):
    rng = np.random.default_rng(0)

    def sample_around(centres: np.ndarray, count: int, noise: float) -> np.ndarray:
        return centres + noise * rng.standard_normal((count, 32))

    base_points = rng.standard_normal((600, 32))
    clusters = [
        sample_around(base_points[0], 300, 0.05),
        sample_around(base_points[1], 200, 0.27),
        sample_around(base_points[2], 30, 0),
    ]
    points = rng.permutation(
        np.vstack(
            [base_points, sample_around(base_points[3:103], 100, 0.35), *clusters]
        )
    )
    rows = [(n, point.tolist(), int(n % 10 == 0)) for n, point in enumerate(points)]
    result_df = find_similar_vectors(vectors(spark, rows), window=32)
    assert collect_sorted_rows(result_df) == brute_force.similar_vectors(rows)


def test_anisotropic_label_and_dense_cluster_match_reference(spark):
    rng = np.random.default_rng(1)
    anisotropic = 2.6 + rng.standard_normal((1200, 128))
    anisotropic /= np.linalg.norm(anisotropic, axis=1, keepdims=True)
    anchors = anisotropic[:40]
    orthogonal = rng.standard_normal((40, 128))
    orthogonal -= (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    cosine, sine = make_vector_with_cosine(0.931)
    neighbours = cosine * anchors + sine * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    dense_cluster = 1 + 0.02 * rng.standard_normal((2500, 128))
    points = np.vstack([anisotropic, neighbours, dense_cluster])
    rows = [(n, point.tolist(), int(n >= 1240)) for n, point in enumerate(points)]
    actual = collect_sorted_rows(find_similar_vectors(vectors(spark, rows), window=6))
    n_mismatches = len(set(brute_force.similar_vectors(rows)) - set(actual))
    assert (n_mismatches, len(actual)) == (0, len(rows))


def test_empty_table(spark):
    assert find_similar_vectors(vectors(spark, [])).isEmpty()
