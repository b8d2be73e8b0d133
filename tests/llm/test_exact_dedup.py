"""Tests for exact deduplication."""

from tallyloom.llm import exact_dedup
from tallyloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import as_dict, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text, texts_by_id


def test_edge_cases_match_reference(spark):
    rows = [*make_edge_case_rows(), (1000, "a " * 300_000, "en", "src")]
    docs_df = corpus(spark, rows)
    expected = brute_force.exact_duplicates(texts_by_id(rows))
    assert (
        collect_sorted_rows(find_exact_duplicates(docs_df).drop("fingerprint"))
        == expected
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [(doc_id,) for doc_id, *_, is_kept in expected if is_kept]
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [(None,), *expected_ids]


def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark):
    texts = {n: generate_text(n, 3 * n) + "ß" for n in range(12)}

    def compute_polynomial_hash(text: str) -> int:
        data = text.replace(" ", "").encode()
        return (
            sum(byte * exact_dedup.BASE**n for n, byte in enumerate(data))
            % exact_dedup.PRIME
        )

    result_df = find_exact_duplicates(
        corpus(spark, list(texts.items())), chunk_bytes=16
    )
    expected = {n: compute_polynomial_hash(text) for n, text in texts.items()}
    assert as_dict(result_df.select("doc_id", "fingerprint")) == expected


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, at_scale):
    texts = {n: f"{n % 5} same middle{' ' * (n % 2)} {n % 7}" for n in range(200)}
    texts |= {n: "the hot text" for n in range(200, 300)}
    result_df = find_exact_duplicates(
        corpus(spark, list(texts.items())), chunk_bytes=4, prime=2
    )
    assert collect_sorted_rows(
        result_df.drop("fingerprint")
    ) == brute_force.exact_duplicates(texts)


def test_empty_corpus(spark):
    assert drop_exact_duplicates(corpus(spark, [])).isEmpty()
