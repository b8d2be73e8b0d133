"""Exact deduplication of texts that are identical after removing all ASCII whitespace.

A text's fingerprint is the polynomial hash ``sum(byte[i] * BASE**i)`` modulo a prime. Each chunk
contributes its own hash times ``BASE**offset``, so the chunks of a large document can be hashed in
separate tasks and summed. Fingerprints only identify candidate groups: the texts in each group are
then compared chunk by chunk, and the group is split if they differ.

Null, empty and blank texts are treated as equal. Rows with the same id count as one document, using
the greatest text; rows with a null id are not evaluated. An empty corpus produces empty output.
Other columns, regardless of their names, do not affect deduplication and are passed through.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.support import arrays, corpus
from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.llm.support.tasks import Batches, Columns, map_batches
from tallyloom.llm.support.texts import WHITE_SPACE, Texts, iter_text_batches
from tallyloom.operators.joins import salted_join

CHUNK_BYTES = 2**16
PRIME = 2**61 - 1
BASE = 0x1B873593CC9E2D51
# Larger chunks could overflow the dot product of the bytes and the 31-bit halves of the powers.
_MAX_CHUNK_BYTES = 2**23
_CHUNKS_SCHEMA = "doc_id bigint, tag bigint, offset bigint, chunk binary"
_FINGERPRINTS_SCHEMA = (
    "doc_id bigint, n_chars bigint, length bigint, fingerprint bigint"
)


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, prime: int = PRIME
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``fingerprint`` per document.

    Each duplicate group keeps the document whose original text has the most code points, breaking
    ties by smallest id. ``chunk_bytes`` and ``prime`` affect performance but never the grouping.
    """
    if not (0 < chunk_bytes <= _MAX_CHUNK_BYTES and 1 < prime <= PRIME):
        raise ValueError("chunk_bytes or prime is out of range")
    texts = corpus.select_unique_texts(docs)
    with ScratchTables(docs.sparkSession, "exact-dedup") as scratch:
        fingerprints = scratch.store(_compute_fingerprints(texts, chunk_bytes, prime))
        groups = _with_duplicate_groups(
            fingerprints, ["fingerprint", "length"], scratch
        )
        variants = _resolve_hash_collisions(texts, groups, chunk_bytes, scratch)
        if variants is not None:
            fingerprints = fingerprints.join(variants, "doc_id", "left").fillna(
                "", ["variant"]
            )
            groups = _with_duplicate_groups(
                fingerprints, ["fingerprint", "length", "variant"], scratch
            )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return scratch.keep(groups).select(
            "doc_id", "keep_id", "group_size", is_kept, "fingerprint"
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with one row per duplicate group. Rows with a null id are retained."""
    return corpus.filter_kept_documents(docs, find_exact_duplicates(docs))


def _compute_fingerprints(texts: DataFrame, chunk_bytes: int, prime: int) -> DataFrame:
    """Hash single-chunk texts without a shuffle, and repartition longer texts by chunk."""
    split_chunks = partial(_split_into_chunks, chunk_bytes)
    hash_chunks = partial(_hash_chunks, chunk_bytes, prime)
    tagged = texts.withColumn("tag", F.length("text"))
    is_long = F.octet_length("text") > chunk_bytes
    short_text_hashes = map_batches(
        tagged.where(~is_long),
        lambda batches: hash_chunks(split_chunks(batches)),
        _FINGERPRINTS_SCHEMA,
    )
    chunks = map_batches(
        tagged.where(is_long), split_chunks, _CHUNKS_SCHEMA
    ).repartition("doc_id", "offset")
    combined_hash = (F.sum(F.col("fingerprint").cast("decimal(20, 0)")) % prime).cast(
        "bigint"
    )
    long_text_hashes = (
        map_batches(chunks, hash_chunks, _FINGERPRINTS_SCHEMA)
        .groupBy("doc_id", "n_chars")
        .agg(F.sum("length").alias("length"), combined_hash.alias("fingerprint"))
    )
    return short_text_hashes.unionByName(long_text_hashes)


def _split_into_chunks(chunk_bytes: int, batches: Batches) -> Iterator[Columns]:
    """Remove whitespace and split each text into chunks that inherit its ``tag``."""
    for batch, _ in iter_text_batches(batches):
        raw_texts = batch["text"].cast(pa.large_binary()).to_pylist()
        texts = Texts.of(
            pa.array([text.translate(None, WHITE_SPACE) for text in raw_texts])
        )
        n_chunks = np.maximum(1, -(-np.diff(texts.offsets) // chunk_bytes))
        doc_indices = arrays.parent_indices(n_chunks)
        chunk_offsets = arrays.concat_ranges(0, n_chunks) * chunk_bytes
        boundaries = np.append(
            texts.offsets[doc_indices] + chunk_offsets, len(texts.data)
        )
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "tag": batch["tag"].take(doc_indices),
            "offset": pa.array(chunk_offsets),
            "chunk": arrays.binary_column(texts.data, boundaries),
        }


def _hash_chunks(chunk_bytes: int, prime: int, batches: Batches) -> Iterator[Columns]:
    powers = _powers(chunk_bytes, prime)
    for batch in batches:
        partial_hashes = []
        for chunk, offset in zip(batch["chunk"], batch["offset"].to_pylist()):
            data = np.frombuffer(chunk.as_buffer(), np.uint8)
            high, low = (powers[:, : len(data)] @ data).tolist()
            partial_hashes.append(
                ((high << 31) + low) * pow(BASE, offset, prime) % prime
            )
        yield {
            "doc_id": batch["doc_id"],
            "n_chars": batch["tag"],
            "length": pc.binary_length(batch["chunk"]),
            "fingerprint": partial_hashes,
        }


@lru_cache(maxsize=1)
def _powers(count: int, prime: int) -> np.ndarray:
    """Return the high and low halves of the first ``count`` powers of ``BASE`` modulo ``prime``."""
    powers = accumulate(
        repeat(BASE, count - 1), lambda acc, base: acc * base % prime, initial=1
    )
    return np.stack(np.divmod(np.fromiter(powers, np.int64), 2**31))


def _with_duplicate_groups(
    fingerprints: DataFrame, key_cols: Sequence[str], scratch: ScratchTables
) -> DataFrame:
    """Group documents by ``key_cols`` and add each group's ``keep_id`` and ``group_size``."""
    canonical_id = F.min(F.struct((-F.col("n_chars")).alias("brevity"), "doc_id"))[
        "doc_id"
    ]
    groups = fingerprints.groupBy(*key_cols).agg(
        canonical_id.alias("keep_id"), F.count("*").alias("count")
    )
    groups = scratch.store(groups.where("count > 1"))
    members = salted_join(fingerprints, groups, key_cols, groups, F.col("doc_id"))
    keep_id = F.coalesce("keep_id", "doc_id").alias("keep_id")
    group_size = F.coalesce("count", F.lit(1)).alias("group_size")
    return scratch.store(members.select("doc_id", keep_id, group_size, "fingerprint"))


def _resolve_hash_collisions(
    texts: DataFrame, groups: DataFrame, chunk_bytes: int, scratch: ScratchTables
) -> DataFrame | None:
    """Return a ``variant`` key that distinguishes colliding texts, or None if there are none.

    Chunks stream through an aggregation that compares their bytes within each group and offset.
    Partial aggregation emits each distinct chunk once per task, regardless of group size.
    """
    candidates = groups.where("group_size > 1").select(
        "doc_id", F.col("keep_id").alias("tag")
    )
    chunks = map_batches(
        corpus.filter_texts_by_ids(texts, candidates),
        partial(_split_into_chunks, chunk_bytes),
        _CHUNKS_SCHEMA,
    )
    position_key = ["tag", "offset"]
    chunk_key = ["tag", "offset", "chunk"]
    distinct_counts = (
        chunks.select(*chunk_key).distinct().groupBy(*position_key).count()
    )
    mismatched_positions = scratch.store(
        distinct_counts.where("count > 1").select(*position_key)
    )
    if not mismatched_positions.count():
        return None
    agg_exprs = F.min("doc_id").alias("witness"), F.count("*").alias("count")
    chunk_variants = scratch.store(
        chunks.groupBy(*chunk_key)
        .agg(*agg_exprs)
        .join(mismatched_positions, position_key)
    )
    chunks_with_variants = salted_join(
        chunks, chunk_variants, chunk_key, chunk_variants, F.col("doc_id")
    )
    chunk_variant_id = F.when(
        F.col("witness").isNotNull(), F.concat_ws(":", "offset", "witness")
    )
    variant = F.array_join(F.sort_array(F.collect_list(chunk_variant_id)), ",")
    return scratch.store(
        chunks_with_variants.groupBy("doc_id").agg(variant.alias("variant"))
    )
