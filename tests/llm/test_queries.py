"""Tests for the built-in corpus queries and the pipeline, run on the sample tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tallyloom.llm import queries
from tests.helpers import (
    as_dict,
    assert_same_table,
    frame,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)
from tests.llm import brute_force
from tests.llm.corpora import corpus, make_edge_case_rows, sample_rows, texts_by_id


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return texts_by_id(sample_rows(data_dir))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.near_dedup])
def test_dedup_queries_match_reference_sql(spark, data_dir, query):
    assert_same_table(
        query(spark, data_dir), run_sql(get_reference_sql(query), data_dir)
    )


def test_token_store_round_trips_all_documents(spark, data_dir, texts, encode):
    expected, start = [], 0
    for doc_id, ids in zip(texts, map(encode, texts.values())):
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.token_store(spark, data_dir)) == expected


def test_suffix_dedup_matches_reference(spark, data_dir, texts):
    assert collect_sorted_rows(queries.suffix_dedup(spark, data_dir)) == [
        (doc_id, length, length - len(deduped_bytes), len(spans), sha256(deduped_bytes))
        for doc_id, length, deduped_bytes, spans in brute_force.remove_repeated_substrings(
            texts
        )
    ]


def test_secret_scan_matches_reference(spark, data_dir, texts):
    actual = collect_sorted_rows(queries.secret_scan(spark, data_dir))
    for (_, *counts, digest, spans, _), text in zip(
        actual, texts.values(), strict=True
    ):
        expected = brute_force.secrets_by_form(text)
        expected_spans = [":".join(map(str, finding)) for finding in expected]
        kind_counts = Counter(kind for kind, *_ in expected)
        assert counts == [
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        ]
        assert digest == sha256(",".join(expected_spans).encode())
        assert set(expected_spans) <= set(spans.split(","))


def test_line_dedup_removes_all_lines_from_later_duplicates(spark, data_dir, texts):
    first_ids = {text: doc_id for doc_id, text in reversed(texts.items())}
    for row in queries.line_dedup(spark, data_dir).collect():
        text = texts[row.doc_id]
        assert (row.kept_sha256 == sha256(text.encode())) == (row.n_removed == 0)
        if first_ids[text] < row.doc_id:
            assert row.n_removed_lines == sum(
                bool(line.strip()) for line in text.split("\n")
            )


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample_dir, monkeypatch, encode
):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs_df, input_dir):
            assert (
                docs_df.columns
                == queries.read_input_table(spark, input_dir, "documents").columns
            )
            stage_inputs.append(collect_sorted_rows(docs_df))
            return stage(spark, docs_df, input_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = corpus_pipeline.run(spark, sample_dir).collect()

    raw, filtered, exact_deduped, near_deduped, mixed = stage_inputs
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    for before, after, reference_dedup in (
        (filtered, exact_deduped, brute_force.exact_duplicates),
        (exact_deduped, near_deduped, brute_force.near_duplicates),
    ):
        expected = [
            doc_id
            for doc_id, *_, is_kept in reference_dedup(texts_by_id(before))
            if is_kept
        ]
        assert [row[0] for row in after] == expected
    assert max(Counter(mixed).values()) in (2, 3)
    ids = {row[0]: encode(row[1]) for row in mixed}
    packed = Counter((c.doc_id, c.start + n) for c in chunks for n in range(c.length))
    assert packed == Counter(
        (row[0], n) for row in mixed for n in range(len(ids[row[0]]))
    )
    assert all(
        c.ids_crc32 == checksum(ids[c.doc_id][c.start :][: c.length]) for c in chunks
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_pipeline_runs_without_labels(spark, tmp_path, place, encode, rows):
    single_source_rows = [(*row[:3], None) for row in rows]
    corpus(spark, single_source_rows).write.parquet(place("documents.parquet"))
    frame(spark, "doc_id long, quality int, toxic int", []).write.parquet(
        place("labels.parquet")
    )
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))

    texts = {doc_id: text for doc_id, text in texts_by_id(rows).items() if text.strip()}
    for reference_dedup in (brute_force.exact_duplicates, brute_force.near_duplicates):
        texts = {
            doc_id: texts[doc_id]
            for doc_id, *_, is_kept in reference_dedup(texts)
            if is_kept
        }
    texts |= {None: text for doc_id, text, *_ in rows if doc_id is None}
    expected = {doc_id: len(encode(text)) for doc_id, text in texts.items()}
    assert as_dict(chunks_df.groupBy("doc_id").sum("length")) == expected
