"""Convert documents to sets of word shingles, globally ordered by ascending document frequency.

A token stores a shingle's hash in its low 56 bits and its frequency level (log document frequency) in the high
byte, so sorting tokens sorts them by frequency. A shingle that appears in only one document cannot be part of
any intersection, so it is dropped after being counted.

Shingles are shuffled as packed rows, one per text slice and bucket, at about seven bytes per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    from_bytes,
    splitmix64,
    ranges,
    row_sums,
    run_offsets,
    sorted_distinct,
    to_bytes,
    to_lists,
)
from tillbook.llm.runtime import (
    prepare_workers,
    iter_text_slices,
    stored,
    collect_top_k,
    sanitize_text,
)
from tillbook.llm.words import split_on_whitespace, window_hashes

# Each set counts as at least this many tokens, which caps the number of sets per block.
MIN_SET_WEIGHT = 512

_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 3
_SHINGLES_PER_BUCKET = 1 << 20

# Each text's set size is shuffled with its tokens, tagged with a sentinel level that no frequency maps to.
_SIZE_LEVEL = 1

# A first pass samples 1 in 256 occurrences. Shingles sampled at least 32 times are hot keys, capped at about 1M.
_SAMPLE_ONE_IN = 256
_HOT_FROM = 32
_MAX_HOT_SHINGLES = 1 << 20

_PACKED_BUCKET_SCHEMA = (
    "bucket long, low_bytes binary, high_bytes binary, owners binary"
)
_SET_SCHEMA = "doc_id long, size long, tokens array<long>, cells array<long>"


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and row offsets of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    content, offsets = from_bytes(texts)
    words = split_on_whitespace(
        content | (content - ord("A") < 26).view(np.uint8) << 5, offsets
    )
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, width - word_counts, 0).clip(min=0)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    shingle_counts = (word_counts + padding - width + 1).clip(min=0)
    hashes = window_hashes(padded_hashes, width)[
        ranges(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ]
    return sorted_distinct(
        (splitmix64(hashes) >> (64 - _HASH_BITS)).view(np.int64),
        lengths_to_offsets(shingle_counts),
    )


def shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_tokens: int
) -> DataFrame:
    """Return a materialized DataFrame with one row per ``doc_id`` and the ``size`` of its shingle set.

    If a set shares enough shingles to possibly reach ``threshold`` with another, its row also contains the sorted
    shared ``tokens`` and ``cells``. Cells are locality-sensitive hashes that similar sets are likely to share,
    each covering at most about ``block_tokens`` tokens.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitize_text()
    )
    hot_shingles, total_shingles = _estimate_hot_shingles(texts, width)
    broadcast_hot_shingles = spark.sparkContext.broadcast(hot_shingles)
    buckets = max(
        -(-total_shingles // _SHINGLES_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_hashes, hot_levels = broadcast_hot_shingles.value
        for doc_ids, sizes, hashes in _iter_shingle_batches(batches, width):
            hot_idx = find_in_sorted(hot_hashes, hashes)
            hashes[hot_idx >= 0] |= hot_levels[hot_idx[hot_idx >= 0]]
            owners = np.append(np.repeat(doc_ids, sizes), doc_ids)
            values = np.append(hashes, sizes | _SIZE_LEVEL << _HASH_BITS)
            # Values that already have a level need no counting, so partition them by document id instead.
            route = values.view(np.uint64) << (64 - _HASH_BITS)
            has_level = np.flatnonzero(values >> _HASH_BITS)
            route[has_level] = splitmix64(owners[has_level])
            yield _pack_buckets(route, buckets, owners, values)

    def count_shingles(packed_rows: pa.Table) -> pa.Table:
        owners, tokens = _add_frequency_levels(*_unpack_buckets(packed_rows))
        return pa.table(_pack_buckets(splitmix64(owners), buckets, owners, tokens))

    def assemble_sets(packed_rows: pa.Table) -> pa.Table:
        return _build_sets(*_unpack_buckets(packed_rows), threshold, block_tokens)

    tokens_df = (
        texts.mapInArrow(bucket_shingles, _PACKED_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_shingles, _PACKED_BUCKET_SCHEMA)
    )
    sets_df = tokens_df.groupBy("bucket").applyInArrow(assemble_sets, _SET_SCHEMA)
    return stored(sets_df.withColumn("n_tokens", F.size("tokens")), "shingle-sets")


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, set sizes and flattened shingle hashes for each slice of texts."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            hashes, offsets = shingle_hashes(batch["text"][rows], width)
            yield np.asarray(batch["doc_id"][rows]), np.diff(offsets), hashes


def _estimate_hot_shingles(
    texts: DataFrame, width: int
) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """Sample the corpus to find shingles frequent enough to cause data skew.

    Returns their sorted hashes and frequency levels, plus the estimated total shingle count for the corpus.
    Estimation errors affect only partitioning and token order, never correctness.
    """

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sizes, hashes in _iter_shingle_batches(batches, width):
            yield pa.record_batch(
                {
                    "shingle": hashes[
                        splitmix64(hashes ^ np.repeat(doc_ids, sizes)) % _SAMPLE_ONE_IN
                        == 0
                    ]
                }
            )

    counts = stored(
        texts.mapInArrow(sample_shingles, "shingle long").groupBy("shingle").count(),
        "shingle-counts",
    )
    hot_shingles = collect_top_k(
        counts.where(f"count >= {_HOT_FROM}"), "count", "shingle", _MAX_HOT_SHINGLES
    )
    sample_size = counts.agg(F.sum("count")).first()[0] or 0
    return (
        hot_shingles["shingle"].to_numpy(),
        _frequency_level(hot_shingles["count"].to_numpy() * _SAMPLE_ONE_IN),
    ), sample_size * _SAMPLE_ONE_IN


def _frequency_level(frequencies: np.ndarray) -> np.ndarray:
    return (
        np.rint(_LEVELS_PER_DOUBLING * np.log2(frequencies)).astype(np.int64)
        << _HASH_BITS
    )


def _add_frequency_levels(
    owners: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add frequency levels to a bucket's untagged hashes, dropping those that occur only once."""
    order = np.argsort(tokens)
    frequencies = np.diff(run_offsets(tokens[order]))
    levels = np.empty_like(tokens)
    levels[order] = np.repeat(_frequency_level(frequencies), frequencies)
    tokens = np.where(tokens >> _HASH_BITS > 0, tokens, tokens | levels)
    has_level = tokens >> _HASH_BITS > 0
    return owners[has_level], tokens[has_level]


def _build_sets(
    owners: np.ndarray, values: np.ndarray, threshold: Fraction, block_tokens: int
) -> pa.Table:
    order = np.argsort(owners)
    owners, values = owners[order], values[order]
    doc_offsets = run_offsets(owners)
    doc_ids = owners[doc_offsets[:-1]]
    is_token = values >> _HASH_BITS != _SIZE_LEVEL
    raw_counts = row_sums(is_token, doc_offsets)
    tokens, offsets = sorted_distinct(values[is_token], lengths_to_offsets(raw_counts))
    shared_counts = np.diff(offsets)
    # Subtract duplicate tokens, which occur only when multiple texts with the same doc_id share a shingle.
    sizes = row_sums(values % (1 << _HASH_BITS) * ~is_token, doc_offsets) - (
        raw_counts - shared_counts
    )

    can_match = (sizes > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    tokens = tokens[np.repeat(can_match, shared_counts)]
    offsets = lengths_to_offsets(shared_counts * can_match)
    cells = np.zeros((len(sizes), 2), np.int64)
    cell_mask = np.zeros((len(sizes), 2), bool)
    weights = shared_counts[can_match].clip(min=MIN_SET_WEIGHT) / block_tokens
    cells[can_match], cell_mask[can_match] = _assign_cells(
        doc_ids[can_match], weights, tokens, offsets[:-1][can_match]
    )
    cell_lists = to_lists(cells[cell_mask], lengths_to_offsets(cell_mask.sum(axis=1)))
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "tokens": to_lists(tokens, offsets),
            "cells": cell_lists,
        }
    )


def _assign_cells(
    doc_ids: np.ndarray, weights: np.ndarray, tokens: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two cells per set and a mask of those in use. ``weights`` gives each set's fraction of a block.

    A cell is a MinHash of the set, salted into more parts the more frequent the minimum token is.
    Salted sets also use a second, independent cell, so that the parts of a large group overlap.
    """
    cells = []
    is_salted = np.zeros(len(doc_ids), bool)
    for seed in (1 << 60, 1 << 61):
        # Store the level in the low byte of the hash so the token's frequency can be recovered from the minimum.
        min_hashes = np.minimum.reduceat(
            splitmix64(tokens ^ seed) << 8 | (tokens >> _HASH_BITS).view(np.uint64),
            starts,
        )
        salt_bits = (
            np.ceil((min_hashes & 0xFF) / _LEVELS_PER_DOUBLING + np.log2(weights))
            .clip(min=0)
            .astype(np.uint64)
        )
        cells.append(
            splitmix64(min_hashes + splitmix64(doc_ids ^ seed) % (1 << salt_bits)).view(
                np.int64
            )
        )
        is_salted |= salt_bits > 0
    return np.column_stack(cells), np.column_stack([np.ones_like(is_salted), is_salted])


def _pack_buckets(
    route: np.ndarray, buckets: int, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Serialize values into one row per bucket, using the high bits of ``route`` as the partition key.

    Only the low-entropy fields (high bytes and delta-encoded document ids) are compressed.
    """
    bucket_ids = ((route >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    owners = owners[order]
    values_u16 = values[order].astype("<i8").view("<u2").reshape(-1, 4)
    offsets = run_offsets(bucket_ids)
    deltas = np.diff(owners, prepend=0)
    deltas[offsets[:-1]] = owners[offsets[:-1]]
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_by_bucket(column: np.ndarray) -> pa.Array:
        return pa.array(
            [
                compressor.compress(column[start:end])
                for start, end in pairwise(offsets)
            ],
            pa.binary(),
        )

    return pa.record_batch(
        {
            "bucket": bucket_ids[offsets[:-1]].astype(np.int64),
            "low_bytes": to_bytes(values_u16[:, :3].ravel(), 3 * offsets),
            "high_bytes": compress_by_bucket(values_u16[:, 3].copy()),
            "owners": compress_by_bucket(deltas),
        }
    )


def _unpack_buckets(packed_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    owners = [
        np.frombuffer(decompress(deltas), np.int64).cumsum()
        for deltas in packed_rows["owners"].to_pylist()
    ]
    low = np.frombuffer(b"".join(packed_rows["low_bytes"].to_pylist()), "<u2").reshape(
        -1, 3
    )
    high = np.frombuffer(
        b"".join(map(decompress, packed_rows["high_bytes"].to_pylist())), "<u2"
    )
    return np.concatenate(owners), np.column_stack([low, high]).view("<i8").ravel()
