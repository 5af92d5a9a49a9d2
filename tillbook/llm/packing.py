"""Pack documents into training sequences with best-fit decreasing, splitting only those longer than a sequence.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillbook.llm.arrays import lengths_to_offsets, offsets_to_row_indices, to_bytes
from tillbook.llm.runtime import prepare_workers, iter_text_slices, sanitize_text
from tillbook.llm.tokenizing import WordwiseEncoder


class BestFitPacker:
    """Best-fit bin packer that indexes open bins by remaining capacity in a segment tree.

    Leaf ``r`` stores ``r`` if some bin has exactly that much free space, and 0 otherwise. Each internal node
    stores the maximum of its children, so placing an item takes O(log capacity) time.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.bin_count = 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins_with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and offset. Ties go to the most recently used bin."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of length {length} cannot go into sequences of {self.capacity}."
            )
        if self._tree[1] < length:
            bin_id, free_space = self.bin_count, self.capacity
            self.bin_count += 1
        else:
            free_space = self._tightest(length)
            bin_id = self._bins_with_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._bins_with_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree, node = self._tree, self._leaves + free_space
        value = free_space if self._bins_with_room[free_space] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def split_into_pieces(
    docs: DataFrame, encoder: WordwiseEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns one row per piece with ``doc_id``,
    the zero-based ``piece`` index, its ``start`` offset in the document, ``length``, and ``ids`` as little-endian
    unsigned 32-bit integers. Null or empty text produces one piece containing only ``end_id``. Every input row
    is treated as a document, even if its id is null or duplicated; other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                yield _pieces(
                    batch["doc_id"][rows],
                    *broadcast_encoder.value.encode(batch["text"][rows], end_id),
                    capacity,
                )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
    doc_idx = offsets_to_row_indices(piece_offsets)
    piece_idx = np.arange(len(doc_idx))
    token_offsets = np.append(
        0,
        doc_offsets[doc_idx + 1]
        - capacity * (piece_offsets[doc_idx + 1] - 1 - piece_idx),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": (piece_idx - piece_offsets[doc_idx]).astype(np.int32),
            "start": token_offsets[:-1] - doc_offsets[doc_idx],
            "length": np.diff(token_offsets),
            "ids": to_bytes(token_ids.astype("<u4"), token_offsets),
        }
    )


def compute_pool_count(docs: DataFrame, docs_per_pool: int = 1 << 15) -> int:
    """Return the number of packing pools for ``docs``. Each pool adds about one partially filled sequence."""
    return max(1, -(-docs.count() // docs_per_pool))


def pack_pieces(pieces: DataFrame, capacity: int, pools: int) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset`` within the sequence, preserving other columns.

    A single shuffle hash-partitions the pieces into ``pools`` pools by ``doc_id``, ``piece`` and ``length``, so
    each pool reflects the corpus's length distribution. Each pool is sorted by descending length, with ties
    broken by id, and streamed through ``BestFitPacker``, which keeps only the open bins in memory. Duplicate
    rows are packed separately.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    pool_col = F.expr(f"pmod(xxhash64(doc_id, piece, length), {pools}) AS pool")
    pooled_df = pieces.select(pool_col, F.struct("*").alias("row"))
    sorted_df = pooled_df.repartition("pool").sortWithinPartitions(
        "pool", F.desc("row.length"), "row.doc_id", "row.piece"
    )
    schema = (
        StructType(list(pieces.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return sorted_df.mapInArrow(partial(_assign_bins, capacity, pools), schema)


def _assign_bins(
    capacity: int, pools: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_pool, packer = None, None
    for batch in batches:
        pieces = pa.RecordBatch.from_struct_array(batch["row"])
        sequence_ids, offsets = np.empty((2, len(batch)), np.int64)
        for i, (pool, length) in enumerate(
            zip(batch["pool"].to_pylist(), pieces["length"].to_pylist())
        ):
            if pool != current_pool:
                current_pool = pool
                packer = BestFitPacker(capacity)
            bin_id, offsets[i] = packer.place(length)
            sequence_ids[i] = bin_id * pools + pool
        yield pieces.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, total ``length``, and ``pieces`` for attention masks."""
    return packed_df.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        F.expr("sum(length) AS length"),
        F.expr(
            "sort_array(collect_list(struct(offset, length, doc_id, piece))) AS pieces"
        ),
    )
