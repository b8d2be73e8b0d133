"""Pack documents into fixed-length training sequences with little padding and few splits.

Each document's token ids are split into items: full windows plus a remainder. Only the item count
per size is collected to the driver, where :mod:`tallyloom.llm.bin_slack` builds a packing plan.
Each item is then placed by its rank among items of the same size, so the packing is global and
independent of how the corpus is partitioned.

Each row is a document, even if it is a duplicate or has a null id; ``row_id`` distinguishes such
rows. A null or empty text encodes to just the end token; long texts are not truncated. Items of
equal size are ranked by a hash of their document id and position. An empty corpus produces no
sequences. Other columns are ignored, regardless of name.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.bin_slack import ItemGroup, Placement, plan_windows
from tallyloom.llm.support import arrays, corpus, tokenizing
from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.llm.support.tasks import Batches, Columns, map_batches, map_groups
from tallyloom.llm.support.texts import Texts, iter_text_batches
from tallyloom.llm.support.tokenizing import BroadcastTokenizer
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.ordered import OrderedRows

CAPACITY = 1024
_IDS_PER_BATCH = 2**20
_ITEMS_SCHEMA = "row_id bigint, doc_id bigint, doc_tokens bigint, first bigint, size bigint, ids binary"
_PIECE_NUMERIC_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "row_id",
]


def pack(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize ``docs`` with the ``tokenizers`` file ``vocabulary`` and pack each token once.

    Returns one row per piece: ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at
    ``start``, are placed at ``offset`` in ``sequence_id``. ``ids`` holds the token ids as
    little-endian 32-bit integers.

    A remainder is split further only to fill a sequence whose padding fraction would otherwise
    exceed ``max_padding``. With ``max_padding=1``, documents that fit a sequence are never split.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer.load(spark, vocabulary, end_id)
    rows = corpus.select_texts(docs).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    with ScratchTables(spark, "packing") as scratch:
        items = scratch.result(
            map_batches(
                rows, partial(_tokenize_and_split, tokenizer, capacity), _ITEMS_SCHEMA
            )
        )
        placements = scratch.result(
            _assign_placements(items.drop("ids"), capacity, int(max_padding * capacity))
        )
    placed_items = items.join(placements.hint("shuffle_hash"), ["row_id", "first"])
    schema = ", ".join(
        [*(f"{name} bigint" for name in _PIECE_NUMERIC_COLUMNS), "ids binary"]
    )
    pieces = placed_items.withColumn("start", F.col("first") + F.col("skip"))
    return map_batches(pieces, partial(_slice_pieces, tokenizer.id_type), schema)


def build_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Assemble the pieces from :func:`pack` into rows of ``sequence_id``, ``ids`` and ``lengths``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """

    def assemble(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        n_tokens = arrays.segment_sums(batch["length"].to_numpy(), offsets)
        sequence_offsets = arrays.lengths_to_offsets(
            np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
        )
        ids = np.full(sequence_offsets[-1], pad_id, np.int32)
        ids[arrays.concat_ranges(sequence_offsets[:-1], n_tokens)] = Texts.of(
            batch["ids"]
        ).data.view("<u4")
        yield {
            "sequence_id": batch["sequence_id"].take(offsets[:-1]),
            "ids": pa.ListArray.from_arrays(sequence_offsets, ids),
            "lengths": pa.ListArray.from_arrays(offsets, batch["length"]),
        }

    projected = pieces.select("sequence_id", "offset", "length", "ids")
    schema = "sequence_id bigint, ids array<int>, lengths array<int>"
    return map_groups(projected, ["sequence_id"], assemble, schema, order=["offset"])


def _tokenize_and_split(
    tokenizer: BroadcastTokenizer, capacity: int, batches: Batches
) -> Iterator[Columns]:
    for rows, texts in iter_text_batches(batches, tokenizing.BATCH_BYTES):
        ids, offsets = tokenizer.encode(texts)
        n_tokens = np.diff(offsets)
        n_items = -(-n_tokens // capacity)
        doc_idx = arrays.parent_indices(n_items)
        starts = arrays.concat_ranges(0, n_items) * capacity
        item_offsets = np.append(offsets[doc_idx] + starts, len(ids))
        yield {
            "row_id": rows["row_id"].take(doc_idx),
            "doc_id": rows["doc_id"].take(doc_idx),
            "doc_tokens": n_tokens[doc_idx],
            "first": starts,
            "size": np.diff(item_offsets),
            "ids": arrays.binary_column(ids, item_offsets),
        }


def _assign_placements(items: DataFrame, capacity: int, max_slack: int) -> DataFrame:
    """Assign each item's slices (``skip``, ``length``) to an ``offset`` in a ``sequence_id``."""
    placements = plan_windows(
        dict(items.groupBy("size").count().collect()), capacity, max_slack
    )
    column_names = [*ItemGroup._fields, *Placement._fields[1:]]
    plan_values = np.array(
        [(*group, *placement) for group, *placement in placements], np.int64
    )
    plan = pa.table(list(plan_values.reshape(-1, len(column_names)).T), column_names)
    plan = broadcast_if_small(
        items.sparkSession.createDataFrame(plan), plan_values.nbytes
    )

    hashed = items.select(
        "row_id", "first", "size", F.xxhash64("doc_id", "first").alias("draw")
    )
    order = ["draw", "row_id", "first"]
    ranked = OrderedRows.of(hashed, ["size"], order).scan({"rank": F.lit(1)}).rows()
    index_in_group = F.col("rank") - 1 - F.col("first_rank")
    return (
        ranked.join(plan, "size")
        .where((index_in_group >= 0) & (index_in_group < F.col("n_items")))
        .withColumn("turn", F.col("first_turn") + index_in_group)
        .selectExpr(
            "row_id",
            "first",
            "skip",
            "length",
            "first_window + turn % n_windows AS sequence_id",
            "first_offset + turn DIV n_windows * length AS offset",
        )
    )


def _slice_pieces(id_type: np.dtype, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for start, end in arrays.batch_ranges(batch["size"].to_numpy(), _IDS_PER_BATCH):
            rows = batch.slice(start, end - start)
            items = Texts.of(rows["ids"])
            lengths = rows["length"].to_numpy()
            piece_starts = (
                items.offsets[:-1] // id_type.itemsize + rows["skip"].to_numpy()
            )
            ids = items.data.view(id_type)[
                arrays.concat_ranges(piece_starts, lengths)
            ].astype("<u4")
            numeric_columns = {name: rows[name] for name in _PIECE_NUMERIC_COLUMNS}
            yield {
                **numeric_columns,
                "ids": arrays.binary_column(ids, arrays.lengths_to_offsets(lengths)),
            }
