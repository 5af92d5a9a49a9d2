"""Sharded storage for a tokenized corpus. Each shard holds a wavelet matrix and its document boundaries.

A shard is a single-row Parquet file, so Spark can write it to any file system and commits it exactly once, even
if its task is retried. ``shards/`` holds these files, and ``starts/`` holds each shard's global token offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, run_offsets, to_bytes, to_lists
from tillbook.llm.runtime import (
    Columns,
    prepare_workers,
    iter_text_slices,
    sanitize_text,
)
from tillbook.llm.tokenizing import WordwiseEncoder
from tillbook.llm.wavelet import BitPlane, WaveletMatrix
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import running_totals

_SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_bounds array<long>, alphabet array<int>, "
    "planes array<struct<ones_before: array<long>, blocks: array<binary>>>"
)

# Approximate size of each result batch. The JVM holds these batches in off-heap memory.
_RESULT_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class Shard:
    """A deserialized shard. ``start`` is the total number of tokens in all preceding shards."""

    start: int
    doc_ids: pa.Array
    doc_bounds: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> Shard:
        length = batch["n_tokens"][row].as_py()
        planes = [
            BitPlane(length, np.array(plane["ones_before"]), plane["blocks"])
            for plane in batch["planes"][row].as_py()
        ]
        doc_ids, offsets, alphabet = (
            batch[name][row].values for name in ("doc_ids", "doc_bounds", "alphabet")
        )
        tokens = WaveletMatrix(np.asarray(alphabet), planes)
        return cls(batch["start"][row].as_py(), doc_ids, np.asarray(offsets), tokens)

    def locate(self, positions: np.ndarray) -> Columns:
        """Map shard-local positions to their corpus ``position``, ``doc_id`` and ``offset`` within the document."""
        doc_indices = np.searchsorted(self.doc_bounds, positions, "right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.doc_bounds[doc_indices],
        }


class TokenShards:
    """Reader for the shards under ``path``. Only ``documents`` fully decodes them; other queries use rank/select."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        prepare_workers(spark)
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        starts = spark.read.schema("shard long, start long").parquet(f"{path}/starts")
        self._shards = lookup(
            shards, starts, on=["shard"], spread_by=["shard"], how="inner"
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

        def decode_documents(shard: Shard) -> Columns:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_bounds[:-1],
                "n_tokens": np.diff(shard.doc_bounds),
                "ids": to_bytes(
                    shard.tokens.all_ids().astype("<i4", copy=False), shard.doc_bounds
                ),
            }

        return _query_shards(
            self._shards,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each corpus ``position`` in the range ``[start, end)``."""

        def read_tokens(shard: Shard) -> Columns:
            positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, len(shard.tokens))
            )
            return {**shard.locate(positions), "token": shard.tokens.access(positions)}

        overlapping_shards = self._shards.where(
            f"start < {end} AND start + n_tokens > {start}"
        )
        return _query_shards(
            overlapping_shards,
            read_tokens,
            "position long, doc_id long, offset long, token int",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each requested ``token``."""
        tokens = np.unique(np.array(tokens, np.int32))

        def count_tokens(shard: Shard) -> Columns:
            return {
                "token": tokens,
                "found": np.array(
                    [shard.tokens.count(token) for token in tokens], np.int64
                ),
            }

        shard_counts = _query_shards(
            self._shards, count_tokens, "token int, found long"
        )
        return shard_counts.groupBy("token").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of ``token``, with its ``doc_id`` and ``offset`` within the document."""

        def find_occurrences(shard: Shard) -> Columns:
            return shard.locate(shard.tokens.occurrences(token))

        return _query_shards(
            self._shards, find_occurrences, "position long, doc_id long, offset long"
        )


def _query_shards(
    shards: DataFrame, query_fn: Callable[[Shard], Columns], schema: str
) -> DataFrame:
    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                result = pa.table(query_fn(Shard.from_row(batch, row)))
                yield from result.to_batches(
                    len(result) * _RESULT_BATCH_BYTES // (result.nbytes + 1) + 1
                )

    return shards.mapInArrow(query_partition, schema)


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoder: WordwiseEncoder,
    end_id: int,
    tokens_per_shard: int = 1 << 22,
) -> TokenShards:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new directory in ``doc_id`` order.

    Each shard holds whole documents and about ``tokens_per_shard`` ids. Null or empty text yields only ``end_id``.
    Every row is treated as a document: null ``doc_id`` values sort first, and duplicates are ordered by text.
    Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The input is range-partitioned by doc_id, so shard ids also follow doc_id order.
        base_id = TaskContext.get().partitionId() << 32
        for shard_id, chunks in enumerate(
            _encode_shards(batches, encoder_bc.value, end_id, tokens_per_shard), base_id
        ):
            yield _shard_row(shard_id, chunks)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    shards = (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(build_shards, _SHARD_SCHEMA)
    )
    write_options = {
        "maxRecordsPerFile": "1",
        "compression": "none",
        "parquet.enable.dictionary": "false",
    }
    shards.write.options(**write_options).parquet(f"{path}/shards")

    sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "n_tokens")
    )
    totals = running_totals(sizes, order_by=["shard"], so_far="n_tokens")
    totals.selectExpr("shard", "so_far - n_tokens AS start").hint(
        "rebalance"
    ).write.parquet(f"{path}/starts")
    return TokenShards(spark, path)


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: WordwiseEncoder,
    end_id: int,
    tokens_per_shard: int,
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield each shard as a list of (document ids, document lengths, token ids) chunks."""
    chunks, current_shard, token_count = [], 0, 0
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][rows], end_id)
            shard_indices = (token_count + offsets[:-1]) // tokens_per_shard
            token_count += len(ids)
            for start, end in pairwise(run_offsets(shard_indices)):
                if shard_indices[start] != current_shard:
                    yield chunks
                    chunks, current_shard = [], shard_indices[start]
                doc_offsets = offsets[start : end + 1]
                chunks.append(
                    (
                        batch["doc_id"][rows][start:end],
                        np.diff(doc_offsets),
                        ids[doc_offsets[0] : doc_offsets[-1]],
                    )
                )
    if chunks:
        yield chunks


def _shard_row(
    shard_id: int, chunks: list[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    doc_ids, lengths, ids = zip(*chunks)
    tokens = WaveletMatrix.of(np.concatenate(ids))
    list_columns = {
        "doc_ids": pa.concat_arrays(doc_ids),
        "doc_bounds": lengths_to_offsets(np.concatenate(lengths)),
        "alphabet": tokens.alphabet,
        "planes": pa.StructArray.from_arrays(
            [
                [plane.ones_before for plane in tokens.planes],
                [plane.blocks for plane in tokens.planes],
            ],
            ["ones_before", "blocks"],
        ),
    }
    row = {
        name: to_lists(values, np.array([0, len(values)]))
        for name, values in list_columns.items()
    }
    return pa.record_batch({"shard": [shard_id], "n_tokens": [len(tokens)], **row})
