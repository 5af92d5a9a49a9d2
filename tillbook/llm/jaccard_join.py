"""Exact Jaccard similarity self-join of documents on their word shingles.

Each shingle set is assigned to one bounded-size block, which tends to co-locate similar sets. A set probes
every block that indexes one of its prefix tokens, and that block's task counts matches and verifies candidates.
Spark therefore shuffles a set once per block and never shuffles a row per candidate pair.

All functions in this module split words on ASCII whitespace and lowercase A-Z. A text shorter than the shingle
size yields a single shingle; a null or empty text yields none and matches nothing. Rows with the same ``doc_id``
are treated as one document with the union of their shingles. Rows with a null id are excluded, and other
columns are ignored. Shingles are compared by 56-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import is_run_start, from_lists
from tillbook.llm.prefix_index import PrefixIndex
from tillbook.llm.runtime import stored, unique_column_name
from tillbook.llm.shingle_sets import MIN_SET_WEIGHT, shingle_sets
from tillbook.operators.components import connected_components
from tillbook.operators.frames import with_columns, union_all, summarize
from tillbook.operators.joins import ConditionalLookup, lookup, split_by_bloom_filter

_BLOCKS_PER_LIST = 1024

# Maximum number of ids (8 bytes each) to broadcast when filtering documents; above this, use a shuffle join.
_MAX_BROADCAST_IDS = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``block_tokens`` is the approximate number of shingles a task indexes at a time. It does not affect results.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    block_tokens: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie above 0 and at most at 1, and a shingle needs a word."
            )

    @property
    def share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def find_similarity_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its component.

    Pairs that are already connected are skipped. Sets are first joined within their cells, which connects most
    of a duplicate cluster in linear time regardless of its size. Only sets that still share a prefix token with
    another component enter the second, cross-block join, which finds all remaining edges.
    """
    sets = shingle_sets(docs, config.shingle_words, config.share, config.block_tokens)
    candidate_sets, num_blocks = _assign_blocks(sets, config)

    def compute_components(colocated: DataFrame) -> DataFrame:
        edges = _apply_per_block(
            colocated, _find_spanning_edges, config, "one long, other long"
        )
        return stored(
            connected_components(stored(edges, "links"), "one", "other"), "classes"
        )

    cell_blocks_expr = (
        f"explode(array_distinct(transform(cells, cell -> pmod(cell, {num_blocks}))))"
    )
    local_sets = with_columns(
        candidate_sets,
        block=cell_blocks_expr,
        shift="0L",
        component="doc_id",
        resides="true",
        visits="true",
    )
    local_components = compute_components(local_sets).withColumnRenamed(
        "node", "doc_id"
    )
    prefixes = _compute_prefixes(candidate_sets, config.share).join(
        local_components, "doc_id", "left"
    )
    prefixes = with_columns(prefixes, component="coalesce(component, doc_id)")
    component_merges = compute_components(
        _colocate_probes(prefixes, candidate_sets, config)
    ).toDF("component", "merged_into")

    doc_components = sets.select("doc_id", "size").join(
        local_components, "doc_id", "left"
    )
    doc_components = stored(
        with_columns(doc_components, component="coalesce(component, doc_id)"),
        "near-classes",
    )
    components = lookup(
        doc_components, component_merges, on=["component"], spread_by=["doc_id"]
    )
    return components.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(merged_into, component) AS component_id",
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of distinct sets: ``doc_id``, the smaller ``other_id``, ``n_shared`` and ``jaccard``.

    Among documents with identical sets, only the smallest id enters the join; the others are paired with that id.
    """
    sets = shingle_sets(docs, config.shingle_words, config.share, config.block_tokens)
    candidate_sets, _ = _assign_blocks(sets, config)
    fingerprint_expr = "if(size = n_tokens, sha2(string(tokens), 256), string(doc_id))"
    fingerprints = stored(
        candidate_sets.selectExpr("doc_id", "size", f"{fingerprint_expr} AS content"),
        "set-contents",
    )
    canonical_ids = stored(
        summarize(fingerprints, ["content"], other_id="min(doc_id)"), "first-copies"
    )
    duplicates = lookup(
        fingerprints, canonical_ids, on=["content"], spread_by=["doc_id"]
    ).where("doc_id != other_id")

    prefixes = _compute_prefixes(candidate_sets, config.share).join(
        canonical_ids.selectExpr("other_id AS doc_id"), "doc_id"
    )
    colocated = _colocate_probes(
        with_columns(prefixes, component="doc_id"), candidate_sets, config
    )
    pairs = _apply_per_block(
        colocated,
        _find_block_pairs,
        config,
        "doc_id long, other_id long, n_shared long, jaccard double",
    )
    return pairs.unionByName(
        duplicates.selectExpr("doc_id", "other_id", "size AS n_shared", "1D AS jaccard")
    )


def deduplicate_by_component(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per component and all rows with a null id, preserving all columns.

    If several rows share an id, keep the one whose text sorts first.
    """
    ids_to_drop = (
        find_similarity_components(docs, config)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    ids_to_drop = _broadcast_if_small(stored(ids_to_drop, "surplus-ids"))
    canonical_docs = docs.join(
        ids_to_drop, docs["doc_id"] == ids_to_drop["doc_id"], "left_anti"
    )
    id_counts = summarize(
        docs.where("doc_id IS NOT NULL"), ["doc_id"], copies="count(*)"
    )
    duplicate_ids = stored(
        id_counts.where("copies > 1").select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return canonical_docs
    duplicate_ids, row_number_col = _broadcast_if_small(
        duplicate_ids
    ), unique_column_name(docs, "turn")
    unique_rows, duplicate_rows = (
        canonical_docs.join(
            duplicate_ids, canonical_docs["doc_id"] == duplicate_ids["doc_id"], how
        )
        for how in ("anti", "semi")
    )
    ranked = duplicate_rows.withColumn(
        row_number_col,
        F.expr("row_number() OVER (PARTITION BY doc_id ORDER BY text NULLS LAST)"),
    )
    return unique_rows.union(ranked.where(f"{row_number_col} = 1").drop(row_number_col))


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids


def _assign_blocks(sets: DataFrame, config: SimilarityConfig) -> tuple[DataFrame, int]:
    """Return the sets that can have a match, with their ``weight`` and assigned ``block``, and the block count."""
    candidate_sets = with_columns(
        sets.where("n_tokens > 0"), weight=f"greatest(n_tokens, {MIN_SET_WEIGHT})"
    )
    num_blocks = (
        1 + (candidate_sets.agg(F.sum("weight")).first()[0] or 0) // config.block_tokens
    )
    return (
        with_columns(candidate_sets, block=f"pmod(get(cells, 0), {num_blocks})"),
        num_blocks,
    )


def _compute_prefixes(sets: DataFrame, share: Fraction) -> DataFrame:
    """Compute each set's minimal ``prefix`` and its ``head`` length for prefix filtering.

    The first common token of a matching pair is in both prefixes. It is also in the head of the smaller set,
    which needs a larger fraction of its tokens to overlap.
    """

    def prefix_length_expr(min_overlap: Fraction) -> str:
        return f"int(n_tokens - (size * {min_overlap.numerator} + {min_overlap.denominator - 1}) div {min_overlap.denominator} + 1)"

    prefix_expr = f"slice(tokens, 1, {prefix_length_expr(share)})"
    head_expr = prefix_length_expr(2 * share / (1 + share))
    return sets.selectExpr(
        "doc_id", "block", "weight", f"{prefix_expr} AS prefix", f"{head_expr} AS head"
    )


def _route_probes(prefixes: DataFrame) -> DataFrame:
    """Return the sets that share a prefix token with another ``component``, with the blocks they must probe.

    For any two components, the one with the larger id is the probe side. A large component almost always has the
    smaller id, so its members are not replicated to other blocks. Tokens that are in no set's head are skipped.
    """
    set_cols = ["doc_id", "component", "block", "weight"]
    prefix_tokens = stored(prefixes, "prefixes").selectExpr(
        *set_cols, "head", "posexplode(prefix) AS (place, token)"
    )
    prefix_tokens = prefix_tokens.selectExpr(
        *set_cols, "token", "place < head AS is_early"
    )

    token_blocks = summarize(
        prefix_tokens,
        ["token", "block"],
        low="min(component)",
        high="max(component)",
        early="any(is_early)",
    )
    token_window = "OVER (PARTITION BY token)"
    token_blocks = with_columns(
        token_blocks,
        is_open=f"min(low) {token_window} < max(high) {token_window} AND any(early) {token_window}",
        part=f"block % ceil(count(*) {token_window} / {_BLOCKS_PER_LIST})",
    )
    aggregates = {
        "homes": "collect_list(struct(block, low, early))",
        "lowest": "min(low)",
    }
    postings = stored(
        summarize(token_blocks.where("is_open"), ["token", "part"], **aggregates),
        "open-tokens",
    )
    # Every set joins to its token's empty posting list; only sets with blocks to probe join to the populated lists.
    empty_postings = with_columns(
        postings.select("token").distinct(), part="0L", homes="array()"
    )
    postings_lookup = ConditionalLookup(
        union_all([postings, empty_postings]), "isnull(lowest) OR lowest < component"
    )
    matched = lookup(
        split_by_bloom_filter(prefix_tokens, postings.select("token"))[0],
        postings_lookup,
        on=["token"],
        spread_by=["doc_id"],
        how="inner",
    )
    matched = with_columns(
        matched,
        targets="filter(homes, home -> home.low < component AND (home.early OR is_early)).block",
    )
    return summarize(
        matched,
        [*set_cols, "part"],
        targets="array_distinct(flatten(collect_list(targets)))",
    ).drop("part")


def _colocate_probes(
    prefixes: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the indexed and probe sets of each probed block, splitting large probe sides into batches (``shift``)."""
    routes = stored(_route_probes(prefixes), "itineraries")
    probe_side = routes.selectExpr(
        "doc_id", "component", "weight", "explode(targets) AS block", "true AS visits"
    )
    index_side = routes.selectExpr(
        "doc_id", "component", "weight", "block", "false AS visits"
    )
    batch_counts = stored(
        summarize(
            probe_side, ["block"], shifts=f"ceil(sum(weight) / {config.block_tokens})"
        ),
        "shifts",
    )
    assignments = lookup(
        probe_side.unionByName(index_side),
        batch_counts,
        on=["block"],
        spread_by=["doc_id"],
        how="inner",
    )
    batch_ids_expr = (
        "if(visits, array(pmod(xxhash64(doc_id), shifts)), sequence(0L, shifts - 1))"
    )
    assignments = assignments.selectExpr(
        "doc_id", "component", "block", "visits", f"explode({batch_ids_expr}) AS shift"
    )
    assignments = stored(
        with_columns(assignments, resides="NOT visits").distinct(), "seats"
    )
    candidate_sets, _ = split_by_bloom_filter(
        sets.select("doc_id", "size", "tokens"), routes.select("doc_id")
    )
    return candidate_sets.join(assignments, "doc_id")


def _apply_per_block(
    colocated: DataFrame,
    func: Callable[[pa.Table, Fraction], pa.Table],
    config: SimilarityConfig,
    schema: str,
) -> DataFrame:
    def apply_sorted(table: pa.Table) -> pa.Table:
        return func(table.sort_by("doc_id"), config.share)

    projected = colocated.select(
        "block", "shift", "doc_id", "component", "resides", "visits", "size", "tokens"
    )
    return projected.groupBy("block", "shift").applyInArrow(apply_sorted, schema)


def _build_prefix_index(table: pa.Table, share: Fraction) -> PrefixIndex:
    index_side = table.filter(table["resides"])
    return PrefixIndex(
        index_side["size"].to_numpy(), *from_lists(index_side["tokens"]), share
    )


def _iter_probes(
    table: pa.Table, index: PrefixIndex
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the row index, size and encoded tokens of each probe set."""
    sizes, (tokens, offsets) = table["size"].to_pylist(), from_lists(table["tokens"])
    for row in np.flatnonzero(np.asarray(table["visits"])):
        yield row, sizes[row], index.codes(tokens[offsets[row] : offsets[row + 1]])


def _find_spanning_edges(table: pa.Table, share: Fraction) -> pa.Table:
    """Return at most one edge per component, such that all matching probe and indexed sets are connected."""
    index = _build_prefix_index(table, share)
    indexed_rows = np.flatnonzero(np.asarray(table["resides"]))
    initial_components = table["component"].to_numpy()
    components = initial_components.copy()
    indexed_components = initial_components[indexed_rows]
    for row, size, codes in _iter_probes(table, index):
        candidates = index.candidates(
            size,
            codes,
            (indexed_components < initial_components[row])
            & (components[indexed_rows] != components[row]),
        )
        if not len(candidates.rows):
            continue
        # One match merges a whole component, so verify each component's best candidate first.
        ranked = candidates.rows[
            np.lexsort((-candidates.matches, components[indexed_rows[candidates.rows]]))
        ]
        is_top_candidate = is_run_start(components[indexed_rows[ranked]])
        for batch in (ranked[is_top_candidate], ranked[~is_top_candidate]):
            unmerged = batch[components[indexed_rows[batch]] != components[row]]
            if len(unmerged):
                to_merge = components[
                    np.append(indexed_rows[index.verify(size, codes, unmerged)[0]], row)
                ]
                components[np.isin(components, to_merge, kind="sort")] = to_merge.min()
    edges = np.unique(
        np.column_stack([initial_components, components])[
            initial_components != components
        ],
        axis=0,
    )
    return pa.table({"one": edges[:, 0], "other": edges[:, 1]})


def _find_block_pairs(table: pa.Table, share: Fraction) -> pa.Table:
    index = _build_prefix_index(table, share)
    doc_ids = table["doc_id"].to_numpy()
    indexed_ids = doc_ids[np.asarray(table["resides"])]
    pairs = [np.zeros((4, 0), np.int64)]
    for row, size, codes in _iter_probes(table, index):
        rows, overlap = index.verify(
            size, codes, index.candidates(size, codes, indexed_ids < doc_ids[row]).rows
        )
        pairs.append(
            [
                np.full(len(rows), doc_ids[row]),
                indexed_ids[rows],
                overlap,
                size + index.sizes[rows] - overlap,
            ]
        )
    doc_id, other_id, overlap, union_size = np.concatenate(pairs, axis=1)
    return pa.table(
        {
            "doc_id": doc_id,
            "other_id": other_id,
            "n_shared": overlap,
            "jaccard": overlap / union_size,
        }
    )
