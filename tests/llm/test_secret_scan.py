"""Tests for secret detection. All keys, passwords and digests are synthetic test data."""

import hashlib
import random
import re
import string

import pytest

from tallyloom.llm.queries import TOKEN_RANKS
from tallyloom.llm.secret_scan import find_secrets
from tests.llm import brute_force
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text

HIGH_ENTROPY_STRING = "q7Zk2LmX9vTb4RwP1nHs8YcD"


def collect_findings(spark, texts: list[str]) -> list[list[tuple]]:
    rows = sorted(
        find_secrets(corpus(spark, list(enumerate(texts))), TOKEN_RANKS).collect()
    )
    return [list(map(tuple, row.findings)) for row in rows]


def test_pattern_findings_match_brute_force_on_random_input(spark):
    fragments = [
        *"TOKEN passwd Api_Key apikey ſecret toKen AKIA abc12 ABCDEFG8 é😀".split()
    ]
    fragments += [*" =:'\"\n", "=", " = ", "0123456789ab"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    expected = list(map(brute_force.secrets_by_form, texts))
    assert {kind for findings in expected for kind, *_ in findings} == {
        "assign",
        "access",
        "hex",
    }
    assert [
        [f for f in actual if f[0] != "random"]
        for actual in collect_findings(spark, texts)
    ] == expected


@pytest.mark.parametrize(
    "symbols, recall",
    [
        (string.ascii_letters + string.digits, 0.95),
        (string.ascii_letters, 0.9),
        (string.ascii_lowercase + string.digits, 0.9),
        (string.ascii_uppercase + "234567", 0.9),
    ],
    ids=["base62", "letters", "base36", "base32"],
)
def test_detects_random_strings_without_known_pattern(spark, symbols, recall):
    rng = random.Random(1)
    keys = ["".join(rng.choices(symbols, k=rng.randint(24, 64))) for _ in range(300)]
    actual = collect_findings(spark, [f"é😀 use {key}." for key in keys])
    hits = [
        findings == [("random", 7, 7 + len(key))] for key, findings in zip(keys, actual)
    ]
    assert sum(hits) >= recall * len(keys)


def test_digests_identifiers_and_words_are_not_flagged_as_random(spark):
    non_secrets = [
        hashlib.sha256(b"x").hexdigest().upper(),
        "commit/" + hashlib.sha1(b"x").hexdigest(),
        "123e4567-e89b-12d3-a456-426614174000",
        f"sha384-{HIGH_ENTROPY_STRING}{HIGH_ENTROPY_STRING}==",
        "parseHTTPResponseHeaders2Utf8",
        "xq_zk_vb_tmp_cfg_idx_ptr",
        "XQ_ZK_VB_TMP_CFG_IDX_V2",
        "usr/lib/x86_64-linux-gnu/libz",
        "ERTHHEONBLEWHNDSTOUHANT",
        "31415926535897932384626433".replace("9", "-"),
        "-" * 40,
        generate_text(1, 500),
    ]
    assert [
        f
        for findings in collect_findings(spark, non_secrets)
        for f in findings
        if f[0] == "random"
    ] == []


def test_masks_secrets_in_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        *make_edge_case_rows(),
        (
            None,
            f"token={HIGH_ENTROPY_STRING} {long_text} {HIGH_ENTROPY_STRING}",
            None,
            None,
        ),
    ]
    masked_rows = find_secrets(corpus(spark, rows), TOKEN_RANKS, mask="#").collect()
    expected = [
        (doc_id, re.sub(f"(token=)?{HIGH_ENTROPY_STRING}|a{{24,}}", "#", text or ""))
        for doc_id, text, *_ in rows
    ]
    assert [(row.doc_id, row.text) for row in masked_rows] == expected


def test_empty_corpus_has_no_findings(spark):
    assert collect_findings(spark, []) == []
