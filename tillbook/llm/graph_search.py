"""Greedy beam search over a neighbour graph, batched across all queries and without broadcasts.

Each query keeps a beam of the best nodes visited so far. Each hop joins the beam's new nodes with their edges,
shuffles those neighbours to their blocks for scoring, and keeps the top candidates. A query has converged
when a hop adds no new nodes to its beam.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    from_lists,
    offsets_to_row_indices,
    run_offsets,
    sorted_distinct,
    to_lists,
)
from tillbook.llm.neighbour_graph import (
    NeighbourGraph,
    normalize_vectors,
    select_valid_vectors,
)
from tillbook.llm.runtime import stored
from tillbook.operators.frames import with_columns, union_all, summarize
from tillbook.operators.joins import lookup

# ``loss`` is the negated cosine similarity, so a beam sorts best first, with ties broken by node.
_BEAM_TYPE = "array<struct<loss: double, node: long, is_new: boolean>>"


def search(
    graph: NeighbourGraph,
    queries_df: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam_width: int = 192,
    exclude_own_id: bool = True,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision cosine similarity of the original vectors, and ties go to the smaller id.
    A query with fewer than ``k`` candidates returns them all. Queries dropped by ``select_valid_vectors``, or whose
    dimension differs from the graph's, return no rows. A wider beam improves recall at a proportional cost.
    """
    width = max(beam_width, k + 1)
    valid_df = select_valid_vectors(queries_df, id_col, vector_col).where(
        f"size(vector) = {graph.dimension} AND {graph.node_count} > 0"
    )
    valid_df = valid_df.selectExpr(
        "vec_id AS query_id", "vector", f"CAST(array() AS {_BEAM_TYPE}) AS beam"
    )
    # Give each query its own evenly spaced entry points to avoid skewing requests towards one block.
    node_count = max(graph.node_count, 1)
    entry_expr = f"(pmod(xxhash64(query_id), {node_count}) + step * {node_count}L div {min(width, node_count)}) % {node_count}"
    active_df = stored(valid_df, "queries")
    candidates_df = with_columns(
        active_df,
        nodes=f"transform(sequence(1, {min(width, node_count)}), step -> {entry_expr})",
    )

    converged_dfs = []
    while True:
        beams_df = stored(
            _advance_beams(graph, active_df, candidates_df, width), "beams"
        )
        converged_dfs.append(beams_df.where("NOT has_moved"))
        active_df = beams_df.where("has_moved").drop("has_moved")
        if active_df.isEmpty():
            return _resolve_top_k_rows(
                graph, union_all(converged_dfs), k, exclude_own_id
            )
        candidates_df = _expand_frontier(graph, active_df)


def _expand_frontier(graph: NeighbourGraph, active_df: DataFrame) -> DataFrame:
    """Add a ``nodes`` column with the neighbours of the new nodes in each query's beam."""
    frontier_df = active_df.selectExpr(
        "query_id", "explode(filter(beam, found -> found.is_new).node) AS node"
    )
    edges_df = frontier_df.join(graph.nodes.select("node", "edges"), "node").drop(
        "node"
    )
    return summarize(
        union_all([active_df, edges_df]),
        ["query_id"],
        vector="any_value(vector, true)",
        beam="any_value(beam, true)",
        nodes="flatten(collect_list(edges))",
    )


def _advance_beams(
    graph: NeighbourGraph, active_df: DataFrame, candidates_df: DataFrame, width: int
) -> DataFrame:
    """Score the candidate nodes and merge them into the beams, setting ``has_moved`` on beams that changed."""
    to_score_df = candidates_df.selectExpr(
        "query_id",
        "vector",
        f"coalesce(get(beam, {width - 1}).loss, double('inf')) AS worst",
        "array_except(nodes, beam.node) AS nodes",
    )
    request_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*to_score_df.dtypes, ("block", "long")]
    )
    requests_df = to_score_df.mapInArrow(
        partial(_split_requests_by_block, graph.block_nodes), request_schema
    )
    # Sort each block's vectors before its requests, so any number of requests can be streamed without buffering.
    vectors_df = graph.nodes.selectExpr(
        f"node div {graph.block_nodes} AS block", "node", "vector"
    )
    sorted_df = (
        union_all([requests_df, vectors_df])
        .repartition("block")
        .sortWithinPartitions("block", "query_id", "node")
    )
    score_fn = partial(_score_requests, graph.block_nodes, graph.dimension, width)
    scored_df = sorted_df.mapInArrow(score_fn, f"query_id long, beam {_BEAM_TYPE}")

    previous_df = with_columns(
        active_df,
        beam="transform(beam, found -> struct(found.loss, found.node, false AS is_new))",
    )
    beam_expr = f"slice(sort_array(flatten(collect_list(beam))), 1, {width})"
    beams_df = summarize(
        union_all([previous_df, scored_df]),
        ["query_id"],
        vector="any_value(vector, true)",
        beam=beam_expr,
    )
    return with_columns(beams_df, has_moved="exists(beam, found -> found.is_new)")


def _split_requests_by_block(
    block_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each query's nodes into one request per block."""
    for batch in batches:
        nodes, offsets = sorted_distinct(*from_lists(batch["nodes"]))
        query_idx = offsets_to_row_indices(offsets)
        block_ids = nodes // block_nodes
        starts = np.flatnonzero(is_run_start(query_idx) | is_run_start(block_ids))
        requests = batch.drop_columns("nodes").take(query_idx[starts])
        requests = requests.append_column(
            "nodes", to_lists(nodes, np.append(starts, len(nodes)))
        )
        yield requests.append_column("block", pa.array(block_ids[starts]))


def _score_requests(
    block_nodes: int, dimension: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    unit_vectors = np.zeros((block_nodes, dimension))
    for batch in batches:
        is_request = np.asarray(batch["query_id"].is_valid())
        for start, end in pairwise(run_offsets(is_request)):
            rows = batch[start:end]
            if is_request[start]:
                yield _select_top_candidates(rows, unit_vectors, width)
            else:
                unit_vectors[rows["node"].to_numpy() % block_nodes] = normalize_vectors(
                    rows["vector"]
                )


def _select_top_candidates(
    requests: pa.RecordBatch, unit_vectors: np.ndarray, width: int
) -> pa.RecordBatch:
    """Return each request's top ``width`` nodes among those that score well enough to enter the query's beam."""
    (nodes, offsets), queries = from_lists(requests["nodes"]), normalize_vectors(
        requests["vector"]
    )
    top_nodes, losses = [], []
    for query, max_loss, (start, end) in zip(
        queries, requests["worst"].to_numpy(), pairwise(offsets)
    ):
        loss = -np.einsum(
            "ij,j->i", unit_vectors[nodes[start:end] % len(unit_vectors)], query
        ).clip(-1, 1)
        eligible_idx = np.flatnonzero(loss <= max_loss)
        top_idx = eligible_idx[np.argsort(loss[eligible_idx], kind="stable")[:width]]
        top_nodes.append(nodes[start + top_idx])
        losses.append(loss[top_idx])
    offsets = lengths_to_offsets(
        np.array([len(request_nodes) for request_nodes in top_nodes])
    )
    fields = {
        "loss": np.concatenate(losses),
        "node": np.concatenate(top_nodes),
        "is_new": np.ones(offsets[-1], bool),
    }
    beams = to_lists(pa.StructArray.from_arrays(fields.values(), list(fields)), offsets)
    return pa.record_batch({"query_id": requests["query_id"], "beam": beams}).filter(
        np.diff(offsets) > 0
    )


def _resolve_top_k_rows(
    graph: NeighbourGraph, beams_df: DataFrame, k: int, exclude_own_id: bool
) -> DataFrame:
    """Map nodes back to rows. Among duplicate vectors, only the ``k + 1`` smallest ids can be in any top ``k``."""
    numbered_df = with_columns(
        graph.rows, turn="row_number() OVER (PARTITION BY vector ORDER BY vec_id)"
    )
    ids_df = stored(
        numbered_df.where(f"turn <= {k + 1}")
        .join(graph.nodes, "vector")
        .select("node", "vec_id"),
        "node-ids",
    )
    top_nodes_df = beams_df.selectExpr("query_id", f"inline(slice(beam, 1, {k + 1}))")
    matches_df = lookup(
        top_nodes_df, ids_df, on=["node"], spread_by=["query_id"], how="inner"
    )
    neighbours_df = (
        matches_df.where("vec_id != query_id") if exclude_own_id else matches_df
    )
    ranked_df = with_columns(
        neighbours_df,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY loss, vec_id)",
    )
    return ranked_df.where(f"rank <= {k}").selectExpr(
        "query_id", "rank", "vec_id", "0 - loss AS score"
    )
