"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyloom.llm.support import arrays, worker_memory
from tallyloom.llm.support.texts import Texts, is_white_space

VOCABULARY_DIR_ENV_VAR = "TOKENIZER_DIR"
# Larger batches have a higher share of repeated words, which are only encoded once.
BATCH_BYTES = 2 * 2**20
_MAX_VOCABULARY_BYTES = 2**27
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_BYTES = 32
_PIECES_PER_STRING = 64
_STRINGS_PER_CALL = 128
# Lookup table for the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file. Relative paths are resolved against ``$TOKENIZER_DIR``, if set."""
    file = Path(os.environ.get(VOCABULARY_DIR_ENV_VAR, ""), path)
    if file.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to be a vocabulary")
    return file.read_text("utf-8")


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer that is read once and broadcast to the executors."""

    definition: Broadcast
    digest: str
    id_type: np.dtype
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> BroadcastTokenizer:
        """Load and broadcast a tokenizer. ``end_id`` is the EOS token appended to every text."""
        definition = read_vocabulary(path)
        max_id = max(end_id, _max_token_id(json.loads(definition)))
        digest = hashlib.sha256(f"{end_id} {definition}".encode()).hexdigest()
        id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        return cls(spark.sparkContext.broadcast(definition), digest, id_type, end_id)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and the per-text offsets."""
        ids, offsets = worker_memory.kept(self.digest, self._new_encoder).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _new_encoder(self) -> Encoder:
        return Encoder(self.definition.value, self.id_type)


class Encoder:
    """A caching encoder that produces the same ids as running ``tokenizers`` on whole texts.

    A byte-level tokenizer never merges whitespace with the preceding character. Texts are split
    into pieces at those boundaries, and only pieces missing from this process's cache are
    tokenized. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str, id_type: np.dtype):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._token_bytes = _byte_level_lengths(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._token_bytes is None:
            return self._by_library(texts)
        split_points = _find_safe_split_points(texts.data)
        split_points[texts.offsets] = True
        split_points = np.flatnonzero(split_points)
        pieces = arrays.binary_column(texts.data, split_points).dictionary_encode()
        encoded = Texts.of(self._ids_of_pieces(pieces.dictionary).take(pieces.indices))
        offsets = encoded.offsets[np.searchsorted(split_points, texts.offsets)]
        return encoded.data.view(self._id_type), offsets // self._id_type.itemsize

    def _ids_of_pieces(self, pieces: pa.Array) -> pa.Array:
        keys = pieces.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, keys)), pa.large_binary())
        is_miss = cached.is_null().to_numpy(zero_copy_only=False)
        misses = Texts.of(pieces.filter(is_miss))
        encoded = self._encode_pieces(misses)
        if len(self._known) < _MAX_CACHED_PIECES:
            entries = zip(keys[is_miss], encoded.to_numpy(zero_copy_only=False))
            self._known.update(
                compress(entries, np.diff(misses.offsets) <= _MAX_CACHED_PIECE_BYTES)
            )
        indices = np.where(
            is_miss, len(cached) + np.cumsum(is_miss) - 1, np.arange(len(cached))
        )
        return pa.concat_arrays([cached, encoded]).take(indices)

    def _encode_pieces(self, pieces: Texts) -> pa.Array:
        """Encode many pieces per string, then split the ids by piece using token byte lengths."""
        is_string_start = ~_find_safe_split_points(pieces.data)[pieces.offsets]
        is_string_start[::_PIECES_PER_STRING] = True
        ids, _ = self._by_library(Texts(pieces.data, pieces.offsets[is_string_start]))
        offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), pieces.offsets
        )
        return arrays.binary_column(ids, offsets)

    def _by_library(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        data = texts.data.tobytes()
        strings = [
            data[start:end].decode() for start, end in pairwise(texts.offsets.tolist())
        ]
        ids, lengths = [np.zeros(0, self._id_type)], []
        for batch_start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[batch_start : batch_start + _STRINGS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), self._id_type))
            lengths += map(len, id_lists)
        return np.concatenate(ids), arrays.lengths_to_offsets(
            np.array(lengths, np.int64)
        )


def _max_token_id(definition: dict) -> int:
    """Return the largest token id. The vocabulary is a token-to-id dict or a list ordered by id."""
    vocabulary = definition["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max(chain(ids, (token["id"] for token in definition["added_tokens"])))


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace whose preceding character is definitely not whitespace."""
    is_space = is_white_space(data)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_space[1:] & (data[:-1] > 32)
    after_multibyte = np.flatnonzero(split_mask[1:-1] & (data[:-1] >= 0x80)) + 1
    split_mask[after_multibyte] = ~_IS_UNICODE_SPACE_BYTE[data[after_multibyte - 2]]
    return split_mask


def _byte_level_lengths(definition: dict) -> np.ndarray | None:
    """Return token byte lengths by id, or None if this is not a plain byte-level BPE tokenizer."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["normalizer"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    length_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    lengths = np.zeros(max(length_by_id) + 1, np.int64)
    lengths[list(length_by_id)] = list(length_by_id.values())
    return lengths
