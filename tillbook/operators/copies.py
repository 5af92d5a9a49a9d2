"""Deduplicate rows by key and distinguish exact duplicates from conflicts, without sending all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import with_columns, summarize
from tillbook.operators.joins import (
    fits_broadcast,
    lookup,
    materialize_for_size_estimate,
    split_by_bloom_filter,
    sifted_lookup,
)
from tillbook.operators.ranking import numbered
from tillbook.sources.scratch import materialize

_KEY_HASH = "key_hash"


def deduplicate(
    rows: DataFrame, key: str, content_hash: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key by the ``order_by`` expressions, adding ``source_row_count`` and ``has_conflict``.

    A key has a conflict if its rows differ in the ``content_hash`` expression. Only min, max and count are
    used, so partial aggregation emits one row per key from each map task regardless of the number of duplicates.
    """
    columns = rows.columns
    sort_fields = [
        *(
            f"{expression} AS preference_{index}"
            for index, expression in enumerate(order_by)
        ),
        *columns,
    ]
    groups = summarize(
        rows.selectExpr(
            key,
            f"{content_hash} AS content",
            f"struct({', '.join(sort_fields)}) AS candidate",
        ),
        [key],
        kept="min(candidate)",
        source_row_count="count(*)",
        has_conflict="min(content) <> max(content)",
    )
    return groups.selectExpr(
        *(f"kept.{column}" for column in columns), "source_row_count", "has_conflict"
    )


def split_duplicate_candidates(
    rows: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table with mostly unique keys into duplicate candidates and unique rows.

    Only 64-bit key hashes are shuffled to find duplicates; a collision just makes a unique row a candidate.
    Unique rows avoid the shuffle as long as the duplicate hashes, or a Bloom filter of them, can be
    broadcast to identify them.
    """
    hashed = rows.selectExpr("*", f"xxhash64({', '.join(key)}) AS {_KEY_HASH}")
    counts = summarize(hashed, [_KEY_HASH], copies="count(*)")
    duplicate_hashes = materialize(
        counts.where("copies > 1").select(_KEY_HASH), "repeated-keys"
    )
    if fits_broadcast(duplicate_hashes):
        candidates = hashed
        unique_rows = hashed.where("false")
        duplicate_hashes = F.broadcast(duplicate_hashes)
    else:
        candidates, unique_rows = split_by_bloom_filter(hashed, duplicate_hashes)
    unique_rows = unique_rows.unionByName(
        candidates.join(duplicate_hashes, _KEY_HASH, "left_anti")
    )
    return candidates.join(duplicate_hashes, _KEY_HASH, "left_semi").drop(
        _KEY_HASH
    ), unique_rows.drop(_KEY_HASH)


def deduplicate_mostly_unique(
    rows: DataFrame, key: str, content_hash: str, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate a wide materialized table with mostly unique keys, comparing only the duplicate candidates."""
    candidates, unique_rows = split_duplicate_candidates(rows, key)
    passthrough_rows = with_columns(
        unique_rows, source_row_count="1L", has_conflict="false"
    )
    return passthrough_rows.unionByName(
        deduplicate(candidates, key, content_hash, order_by)
    )


def count_variants(rows: DataFrame, key: str, content_hash: str) -> DataFrame:
    """Count the rows for each key and distinct ``content_hash``, returning the count as ``copies``."""
    return summarize(
        rows.selectExpr(key, f"{content_hash} AS content"),
        [key, "content"],
        copies="count(*)",
    )


def conflicting_rows(
    rows: DataFrame, deduplicated: DataFrame, key: str, content_hash: str, row_id: str
) -> DataFrame:
    """Return all rows of conflicting keys, with ``payload_hash`` and per-key row and distinct payload counts."""
    conflict_keys = materialize_for_size_estimate(
        deduplicated.where("has_conflict").select(key, "source_row_count")
    )
    matched = sifted_lookup(rows, conflict_keys, on=[key], spread_by=[row_id])
    conflicts = materialize(
        with_columns(matched, payload_hash=content_hash), "conflicting-rows"
    )
    payload_counts = summarize(
        conflicts, [key], distinct_payload_count="count(DISTINCT payload_hash)"
    )
    return lookup(conflicts, payload_counts, on=[key], spread_by=[row_id], how="inner")


def filter_exact_duplicates(deduplicated: DataFrame) -> DataFrame:
    """Filter the output of ``deduplicate`` to keys that had duplicates but no conflict."""
    return deduplicated.where("source_row_count > 1 AND NOT has_conflict")


def get_dropped_duplicates(
    rows: DataFrame, kept: DataFrame, key: str, order_by: Sequence[str], row_id: str
) -> DataFrame:
    """Return the rows that ``deduplicate`` dropped in favour of a ``kept`` row, with ``retry_rank`` starting at 2.

    ``kept`` contains the key and any columns of the retained row to attach to its dropped duplicates.
    """
    sort_columns = {
        f"preference_{index}": expression for index, expression in enumerate(order_by)
    }
    duplicates = with_columns(
        sifted_lookup(
            rows, materialize_for_size_estimate(kept), on=[key], spread_by=[row_id]
        ),
        **sort_columns,
    )
    ranked = numbered(
        duplicates, "retry_rank", within=[key], order_by=[*sort_columns, row_id]
    )
    return ranked.where("retry_rank > 1").drop(*sort_columns)
