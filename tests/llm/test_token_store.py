"""Tests for tokenization, perfect hashing, and the token store built on them."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm import perfect_hash, token_store
from tallyloom.llm.queries import TOKENIZER
from tallyloom.llm.support.texts import Texts
from tallyloom.llm.support.tokenizing import (
    Encoder,
    BroadcastTokenizer,
    read_vocabulary,
)
from tallyloom.llm.token_store import TokenStore
from tests.helpers import frame, collect_sorted_rows, snapshot
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text, texts_by_id

TEXT_FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0 ᠎   　aé1'.中😀", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_vocabulary(request.param)
    return Encoder(tokenizer_json, np.dtype("<u2")), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    token_ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys) * 7 - 20
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.compute_buckets(keys, n_keys)]
    assert sorted(perfect_hash.compute_slots(keys, pilots, n_keys)) == list(
        range(n_keys)
    )


def test_edge_case_rows_round_trip(spark, at_scale, place, encode):
    rows = [
        *make_edge_case_rows(),
        *((1000 + 3 * n, generate_text(n, n), "en", "src") for n in range(100)),
    ]
    docs_df = corpus(spark, rows)
    store_dir = place("tökens 100%")
    store = TokenStore.write(
        docs_df, store_dir, TOKENIZER, ids_per_shard=2000, keys_per_part=2
    )
    expected, all_token_ids = [], []
    for doc_id, text in texts_by_id(rows).items():
        token_ids = encode(text)
        expected.append(
            (
                doc_id,
                len(all_token_ids),
                len(token_ids),
                np.array(token_ids, "<u4").tobytes(),
            )
        )
        all_token_ids += token_ids
        assert TokenStore.open(store_dir).get(doc_id).tolist() == token_ids
    assert collect_sorted_rows(store.fetch(docs_df)) == expected
    assert (store.n_documents, store.n_tokens) == (len(expected), len(all_token_ids))
    shard_paths = sorted(Path(store_dir, "ids").iterdir())
    assert len(shard_paths) > 5
    assert (
        np.concatenate([np.fromfile(path, "<u2") for path in shard_paths]).tolist()
        == all_token_ids
    )

    assert [store.get(1001 + 3 * n) for n in range(100)] == [None] * 100
    requested_ids = range(1000, 1100, 2)
    subset_df = store.fetch(
        frame(spark, "doc_id int", [(doc_id,) for doc_id in requested_ids])
    )
    assert collect_sorted_rows(subset_df) == [
        row for row in expected if row[0] in requested_ids
    ]


def test_shard_writes_are_idempotent_on_task_retry(spark, tmp_path):
    tokenizer = BroadcastTokenizer.load(spark, TOKENIZER, 0)
    batch = pa.record_batch(
        {"doc_id": list(range(30)), "text": [generate_text(n, 30) for n in range(30)]}
    )
    list(token_store._write_shards(str(tmp_path / "once"), tokenizer, 500, [batch]))
    aborted_attempt = token_store._write_shards(
        str(tmp_path / "twice"), tokenizer, 500, [batch]
    )
    next(aborted_attempt), next(aborted_attempt)
    aborted_attempt.close()
    list(
        token_store._write_shards(
            str(tmp_path / "twice"), tokenizer, 500, [batch[:7], batch[7:]]
        )
    )
    baseline_files, retry_files = (
        {path.name: path.read_bytes() for path in (tmp_path / name).glob("ids/*")}
        for name in ("once", "twice")
    )
    assert baseline_files == retry_files


def test_store_rejects_overwrite_and_detects_truncated_shard(spark, place):
    docs_df = corpus(spark, [(1, "some words")])
    store = TokenStore.write(docs_df, place("tokens"), TOKENIZER)
    initial_snapshot = snapshot(place("tokens"))
    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, place("tokens"), TOKENIZER)
    assert snapshot(place("tokens")) == initial_snapshot
    os.truncate(next(Path(place("tokens"), "ids").iterdir()), 2)
    with pytest.raises(ValueError):
        store.get(1)


def test_empty_corpus_creates_empty_store(spark, place):
    store = TokenStore.write(corpus(spark, []), place("tokens"), TOKENIZER)
    assert (store.n_documents, store.n_tokens, store.get(1)) == (0, 0, None)
    assert store.fetch(corpus(spark, [(1, "absent")])).isEmpty()
