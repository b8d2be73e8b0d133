"""Store a corpus as raw token ids, with constant-time lookup by document id.

File layout (all numbers are little-endian):

``ids/NAME.ids``     A shard of raw 16- or 32-bit token ids. In name order, the shards contain the
                     documents by ascending ``doc_id``, each followed by the EOS token (``end_id``).
``index/PART.mph``   A minimal perfect hash table for the documents whose fingerprint modulo the
                     number of index partitions is ``PART``. Contains the document count, the
                     pilots, and one ``INDEX_ENTRY_DTYPE`` record per document.
``store.json``       Size metadata. It is written last and acts as the store's commit marker.

A fingerprint is the XXH64 hash of ``doc_id``. XXH64 is a bijection on 64-bit integers, so lookups
never return false positives.

A null or empty text is stored as just the EOS token; long texts are not truncated. Rows are
deduplicated by ``doc_id``, keeping the maximum text, and rows with a null id are dropped. An empty
corpus produces an empty store. All other columns are ignored, regardless of their names.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import perfect_hash
from tallyloom.llm.support import arrays, corpus, tokenizing
from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.llm.support.tasks import Batches, Columns, map_batches, map_groups
from tallyloom.llm.support.texts import iter_text_batches
from tallyloom.llm.support.tokenizing import BroadcastTokenizer
from tallyloom.operators.ordered import OrderedRows
from tallyloom.sources import files

IDS_PER_SHARD = 2**27
KEYS_PER_PARTITION = 2**16
# A shard is identified by its first ``doc_id``. ``offset`` is a document's token offset within its
# shard, and ``start`` is its token offset within the whole store.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("shard", "<i8"),
        ("start", "<i8"),
        ("offset", "<u4"),
        ("n", "<u4"),
    ]
)
_HEADER_BYTES = 8
_SPARK_HASH_SEED = 42
# Reads are coalesced for documents that start within the same chunk of this many token ids.
_IDS_PER_READ = 2**20
_LOCATIONS_SCHEMA = "doc_id bigint, shard bigint, offset bigint, n bigint"


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. Both Spark and Arrow must be able to open ``uri`` on every node."""

    uri: str
    id_type: str
    n_documents: int
    n_tokens: int
    n_parts: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        location: str,
        vocabulary_path: str,
        end_id: int = 0,
        ids_per_shard: int = IDS_PER_SHARD,
        keys_per_part: int = KEYS_PER_PARTITION,
    ) -> TokenStore:
        """Tokenize ``docs`` with a ``tokenizers`` vocabulary file into a new store at ``location``.

        Task retries are idempotent: they write the same files under the same names.
        """
        spark = docs.sparkSession
        if not 0 < ids_per_shard <= 2**31:
            raise ValueError("ids_per_shard is out of range")
        if files.has_data(spark, location):
            raise FileExistsError(location)
        uri = files.uri(spark, location)
        tokenizer = BroadcastTokenizer.load(spark, vocabulary_path, end_id)
        partitioned_df = corpus.select_unique_texts(docs).repartitionByRange("doc_id")
        sorted_df = partitioned_df.sortWithinPartitions("doc_id")
        write_shards = partial(_write_shards, uri, tokenizer, ids_per_shard)
        with ScratchTables(spark, "token-store") as scratch:
            locations_df = scratch.store(
                map_batches(sorted_df, write_shards, _LOCATIONS_SCHEMA)
            )
            n_parts = math.ceil(locations_df.count() / keys_per_part) or 1
            # Add a placeholder row per index partition so that empty partitions also get a file.
            entries_df = _with_index_partition(
                _with_start(locations_df, scratch), n_parts
            ).unionByName(spark.range(n_parts).toDF("part"), allowMissingColumns=True)
            write_index = partial(_write_index_partitions, uri)
            counts_df = map_groups(
                entries_df, ["part"], write_index, "keys bigint, ids bigint"
            )
            n_documents, n_tokens = counts_df.groupBy().sum().fillna(0).first()
        store = cls(uri, tokenizer.id_type.str, n_documents, n_tokens, n_parts)
        metadata = {
            name: value for name, value in asdict(store).items() if name != "uri"
        }
        with _create_file_atomically(uri, "store.json") as stream:
            stream.write(json.dumps(metadata).encode())
        return store

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        """Open the store at a URI or absolute path. Does not require a Spark session."""
        with _open_file(uri, "store.json") as file:
            return cls(uri, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes four small reads for any store size."""
        key = int(doc_id).to_bytes(8, "little", signed=True)
        fingerprint = np.array(
            [xxhash.xxh64_intdigest(key, _SPARK_HASH_SEED)], "u8"
        ).view("i8")
        with _open_file(
            self.uri, _index_partition_name(fingerprint[0] % self.n_parts)
        ) as index_file:
            n_keys = int.from_bytes(index_file.read_at(_HEADER_BYTES, 0), "little")
            if not n_keys:
                return None
            bucket = perfect_hash.compute_buckets(fingerprint, n_keys)[0]
            pilot = _read_array(
                index_file, perfect_hash.PILOT_DTYPE, _HEADER_BYTES, bucket, 1
            )
            slot = perfect_hash.compute_slots(fingerprint, pilot, n_keys)[0]
            entry = _read_array(
                index_file, INDEX_ENTRY_DTYPE, _entries_offset(n_keys), slot, 1
            )[0]
        if entry["fingerprint"] != fingerprint[0]:
            return None
        with _open_file(self.uri, _shard_name(entry["shard"])) as shard_file:
            return _read_array(
                shard_file, np.dtype(self.id_type), 0, entry["offset"], entry["n"]
            )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Read the document for each distinct ``keys_df.doc_id``, skipping ids not in the store.

        Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).
        """
        ids_df = (
            keys_df.select(F.col("doc_id").cast("bigint").alias("doc_id"))
            .dropna()
            .distinct()
        )
        requests_df = _with_index_partition(ids_df, self.n_parts)
        locations_df = map_groups(
            requests_df, ["part"], self._look_up, f"{_LOCATIONS_SCHEMA}, start bigint"
        )
        chunks_df = locations_df.withColumn(
            "stretch", F.floor(F.col("offset") / _IDS_PER_READ)
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_groups(
            chunks_df, ["shard", "stretch"], self._read_stretches, schema, ["offset"]
        )

    def _look_up(self, batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        for start, end in pairwise(offsets):
            requests = batch.slice(start, end - start)
            with _open_file(
                self.uri, _index_partition_name(requests["part"][0].as_py())
            ) as index_file:
                n_keys = int.from_bytes(index_file.read_at(_HEADER_BYTES, 0), "little")
                n_pilots = perfect_hash.count_buckets(n_keys)
                pilots = _read_array(
                    index_file, perfect_hash.PILOT_DTYPE, _HEADER_BYTES, 0, n_pilots
                )
                entries = _read_array(
                    index_file, INDEX_ENTRY_DTYPE, _entries_offset(n_keys), 0, n_keys
                )
            if n_keys:
                fingerprints = requests["fingerprint"].to_numpy()
                entries = entries[_slots(fingerprints, pilots, n_keys)]
                is_match = entries["fingerprint"] == fingerprints
                locations = {
                    name: entries[name][is_match] for name in INDEX_ENTRY_DTYPE.names
                }
                yield {"doc_id": requests["doc_id"].filter(is_match), **locations}

    def _read_stretches(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        for start, end in pairwise(offsets):
            rows = batch.slice(start, end - start)
            doc_offsets = rows["offset"].to_numpy()
            lengths = rows["n"].to_numpy()
            n_ids = doc_offsets[-1] + lengths[-1] - doc_offsets[0]
            with _open_file(
                self.uri, _shard_name(rows["shard"][0].as_py())
            ) as shard_file:
                ids = _read_array(
                    shard_file, np.dtype(self.id_type), 0, doc_offsets[0], n_ids
                )
            if lengths.sum() < n_ids:
                ids = ids[arrays.concat_ranges(doc_offsets - doc_offsets[0], lengths)]
            ids_column = arrays.binary_column(
                ids.astype("<u4"), arrays.lengths_to_offsets(lengths)
            )
            yield {
                "doc_id": rows["doc_id"],
                "start": rows["start"],
                "n_tokens": lengths,
                "ids": ids_column,
            }


def _with_index_partition(df: DataFrame, n_parts: int) -> DataFrame:
    fingerprint = F.xxhash64("doc_id")
    partition = F.pmod(fingerprint, F.lit(n_parts))
    return df.withColumns({"fingerprint": fingerprint, "part": partition})


def _with_start(locations_df: DataFrame, scratch: ScratchTables) -> DataFrame:
    shard_sizes_df = scratch.store(
        locations_df.groupBy("shard").agg(F.sum("n").alias("size"))
    )
    shard_ends_df = (
        OrderedRows.of(shard_sizes_df, [], ["shard"])
        .scan({"end": F.col("size")})
        .rows()
    )
    start = F.col("end") - F.col("size") + F.col("offset")
    return locations_df.join(shard_ends_df, "shard").select(
        *locations_df.columns, start.alias("start")
    )


def _write_shards(
    uri: str, tokenizer: BroadcastTokenizer, ids_per_shard: int, batches: Batches
) -> Iterator[Columns]:
    def iter_shard_runs() -> Iterator[tuple]:
        """Yield runs of documents in the same shard. Shard boundaries do not depend on batching."""
        base_offset, current_index, shard = 0, None, None
        for rows, texts in iter_text_batches(batches, tokenizing.BATCH_BYTES):
            ids, offsets = tokenizer.encode(texts)
            doc_ids = rows["doc_id"].to_numpy()
            shard_indices = (base_offset + offsets[:-1]) // ids_per_shard
            base_offset += len(ids)
            for start, end in pairwise(arrays.run_offsets(shard_indices)):
                if shard_indices[start] != current_index:
                    current_index = shard_indices[start]
                    shard = doc_ids[start]
                bounds = offsets[start : end + 1]
                yield shard, doc_ids[start:end], np.diff(bounds), ids[
                    bounds[0] : bounds[-1]
                ]

    for shard, shard_runs in groupby(iter_shard_runs(), itemgetter(0)):
        with _create_file_atomically(uri, _shard_name(shard)) as stream:
            for _, doc_ids, lengths, ids in shard_runs:
                offsets = (
                    stream.tell() // ids.itemsize
                    + arrays.lengths_to_offsets(lengths)[:-1]
                )
                stream.write(ids.tobytes())
                shards = np.full(len(doc_ids), shard)
                yield {
                    "doc_id": doc_ids,
                    "shard": shards,
                    "offset": offsets,
                    "n": lengths,
                }


def _write_index_partitions(
    uri: str, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    for start, end in pairwise(offsets):
        rows = batch.slice(start, end - start)
        name = _index_partition_name(rows["part"][0].as_py())
        rows = rows.drop_null()
        fingerprints = rows["fingerprint"].to_numpy()
        entries = np.zeros(rows.num_rows, INDEX_ENTRY_DTYPE)
        pilots = perfect_hash.find_pilots(fingerprints)
        slots = _slots(fingerprints, pilots, len(fingerprints))
        for field in INDEX_ENTRY_DTYPE.names:
            entries[field][slots] = rows[field].to_numpy()
        with _create_file_atomically(uri, name) as stream:
            stream.write(len(entries).to_bytes(_HEADER_BYTES, "little"))
            stream.write(pilots.tobytes() + entries.tobytes())
        yield {"keys": [len(entries)], "ids": [int(entries["n"].sum())]}


def _slots(fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    key_pilots = pilots[perfect_hash.compute_buckets(fingerprints, n_keys)]
    return perfect_hash.compute_slots(fingerprints, key_pilots, n_keys)


def _entries_offset(n_keys: int) -> int:
    return (
        _HEADER_BYTES
        + perfect_hash.count_buckets(n_keys) * perfect_hash.PILOT_DTYPE.itemsize
    )


def _shard_name(first_doc_id: int) -> str:
    return f"ids/{int(first_doc_id) + 2**63:016x}.ids"


def _index_partition_name(partition: int) -> str:
    return f"index/{partition:08d}.mph"


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, start: int, count: int
) -> np.ndarray:
    """Read ``count`` elements from index ``start`` of the array at ``byte_offset``.

    Raises an error if the file is too short.
    """
    content = file.read_at(
        int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(content, dtype, int(count))


def _open_file(uri: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(files.join(uri, name))
    return fs.open_input_file(path)


@contextmanager
def _create_file_atomically(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it into place, unless another attempt already has."""
    fs, path = FileSystem.from_uri(files.join(uri, name))
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    try:
        with fs.open_output_stream(temp_path) as stream:
            yield stream
        if fs.get_file_info(path).type == FileType.NotFound:
            fs.move(temp_path, path)
    finally:
        if fs.get_file_info(temp_path).type != FileType.NotFound:
            fs.delete_file(temp_path)
