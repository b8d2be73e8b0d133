"""Detect credentials in text.

Three kinds are detected by regex: ``assign``, a value assigned to a name such as ``password``;
``access``, a cloud access key id; and ``hex``, a long hexadecimal string.

The fourth, ``random``, has no fixed format. A BPE vocabulary encodes natural text as long tokens
and random data as short ones, so a string with few characters per token is probably generated.
Digests and identifiers also tokenize poorly but are not secrets, so they are excluded first. A key
made up only of same-case letters is mistaken for a foreign word and goes undetected.

Each row is scanned independently and in full, including duplicates and rows with a null id. Null or
empty text has no findings, and an empty corpus returns no rows. All other columns are ignored,
regardless of name.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyloom.llm.support import corpus
from tallyloom.llm.support.tasks import Batches, Columns, map_batches
from tallyloom.llm.support.texts import iter_text_batches
from tallyloom.llm.support.tokenizing import read_vocabulary

# Tie-break order for findings with the same start offset.
KINDS = ("assign", "access", "hex", "random")
MIN_RANDOM_LENGTH = 20
MAX_CHARS_PER_TOKEN = 1.8

_MIN_ASSIGNED_LENGTH = 6
_ASSIGNMENT_PATTERN = (
    r"(?i)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Hex MD5, SHA-1 and SHA-2 digests (matched by length), UUIDs, and Subresource Integrity hashes.
_DIGEST_PATTERN = re.compile(
    r"(?<![0-9a-z])(?:"
    + "|".join(f"[0-9a-f]{{{length}}}" for length in (32, 40, 56, 64, 96, 128))
    + r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    + r"|(?:md5|sha(?:1|256|384|512))-[0-9a-z+/]+=*"
    + r")(?![0-9a-z])",
    re.IGNORECASE,
)
# Splits identifiers such as parseHTTPResponse2 or src/main/user_v2 into words and numbers.
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_INNER_NUMBER_PATTERN = re.compile(r"(?<=[A-Za-z])[0-9]+(?=[A-Za-z])")
_MIN_MEAN_NAME_PART = 3
_PART_LENGTH = 4096


class Finding(NamedTuple):
    """A detected secret. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(
    docs: DataFrame,
    vocabulary: str,
    min_length: int = MIN_RANDOM_LENGTH,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    mask: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset and then by kind.

    ``vocabulary`` is a tiktoken rank file. If ``mask`` is given, the result also includes ``text``,
    with each contiguous span covered by findings replaced by the mask.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    schema = "doc_id bigint, findings array<struct<kind: string, start: bigint, end: bigint>>"
    if mask is not None:
        schema += ", text string"
    scan = partial(_scan, ranks, min_length, max_chars_per_token, mask)
    return map_batches(corpus.select_texts(docs), scan, schema)


def _scan(
    ranks: Broadcast,
    min_length: int,
    max_ratio: float,
    mask: str | None,
    batches: Batches,
) -> Iterator[Columns]:
    encoding = _load_encoding(ranks.value)

    def is_secret(kind: str, match: re.Match) -> bool:
        if kind == "assign":
            return len(match[2]) >= _MIN_ASSIGNED_LENGTH
        return kind != "random" or _looks_random(
            match[0], encoding, min_length, max_ratio
        )

    random_pattern = rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
    for batch, _ in iter_text_batches(batches):
        findings = [[] for _ in range(batch.num_rows)]
        for kind, pattern in zip(
            KINDS,
            (_ASSIGNMENT_PATTERN, _ACCESS_KEY_PATTERN, _HEX_PATTERN, random_pattern),
        ):
            # Prefilter with Arrow, which skips the many non-matching texts much faster than ``re``.
            has_match = pc.match_substring_regex(batch["text"], pattern)
            for row in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)):
                matches = re.finditer(pattern, batch["text"][row].as_py(), re.ASCII)
                findings[row] += [
                    Finding(kind, *m.span()) for m in matches if is_secret(kind, m)
                ]
        for row_findings in findings:
            row_findings.sort(key=lambda finding: finding.start)
        columns = {"doc_id": batch["doc_id"], "findings": findings}
        if mask is not None:
            texts = batch["text"].to_pylist()
            columns["text"] = [
                _mask_findings(*row, mask) for row in zip(texts, findings)
            ]
        yield columns


def _looks_random(
    candidate: str, encoding: tiktoken.Encoding, min_length: int, max_ratio: float
) -> bool:
    rest = _DIGEST_PATTERN.sub("", candidate)
    if len(rest) < min_length or _is_identifier(rest):
        return False
    # BPE merging is quadratic on long runs of letters, so tokenize large strings in chunks.
    chunks = (
        rest[start : start + _PART_LENGTH]
        for start in range(0, len(rest), _PART_LENGTH)
    )
    return len(rest) < max_ratio * sum(
        len(encoding.encode_ordinary(chunk)) for chunk in chunks
    )


def _is_identifier(candidate: str) -> bool:
    """Return whether ``candidate`` looks like an identifier rather than a random string.

    Identifiers switch between lowercase, uppercase and digits far less often than random strings.
    Random strings over a small alphabet, such as base32, have longer runs, but tend to have many
    uppercase letters or several numbers between letters. For such strings, the minimum mean part
    length is doubled.
    """
    parts = _NAME_PART_PATTERN.findall(candidate)
    n_transitions = len(parts) - len(re.findall("[A-Za-z0-9]+", candidate))
    n_uppercase = sum(map(str.isupper, candidate))
    is_unusual = (
        3 * n_uppercase > len(candidate)
        or len(_INNER_NUMBER_PATTERN.findall(candidate)) > 1
    )
    min_mean_length = _MIN_MEAN_NAME_PART * (2 if is_unusual else 1)
    return sum(map(len, parts)) >= min_mean_length * (n_transitions + 1) or not parts


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    unmasked_parts, position = [], 0
    for finding in findings:
        if finding.start > position or not unmasked_parts:
            unmasked_parts.append(text[position : finding.start])
        position = max(position, finding.end)
    return mask.join([*unmasked_parts, text[position:]])


@lru_cache(maxsize=1)
def _load_encoding(rank_file: str) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
