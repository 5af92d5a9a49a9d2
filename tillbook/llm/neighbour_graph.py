"""Approximate k-nearest-neighbour graph construction by cosine distance, using NN-descent.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction" (WWW 2011). Each iteration joins
every node's neighbourhood (its neighbours and a sample of its reverse neighbours) with their vectors. Because a
neighbour's neighbour is likely to be a neighbour too, members of a neighbourhood are candidates for each other.
Neighbourhoods are processed in blocks, and a vector is shuffled once to each block that needs it. The number of
vectors shuffled per iteration is therefore at most the total neighbourhood size, and far lower with few blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    is_run_start,
    from_lists,
    ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_lists,
)
from tillbook.llm.runtime import prepare_workers, stored
from tillbook.operators.frames import with_columns, summarize
from tillbook.operators.ranking import numbered

# Cosine distance is at most 2, so any neighbour with a computed distance replaces a randomly initialized one.
_UNKNOWN_DISTANCE = 3.0

_CANDIDATES_PER_NEIGHBOURHOOD = 4
_NEIGHBOURHOOD_BATCH_SIZE = 64
_NODE_BITS = 40


@dataclass(frozen=True)
class NeighbourGraph:
    """``nodes`` has one row per distinct ``vector``, with its ``node`` id and its outgoing and incoming ``edges``.

    ``rows`` has every indexed ``vec_id`` with its vector. Nodes are numbered in order of their smallest ``vec_id``.
    """

    rows: DataFrame
    nodes: DataFrame
    node_count: int
    dimension: int
    block_nodes: int


def select_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Return the smallest valid ``vector`` per ``vec_id``: non-zero, with no null or non-finite values."""
    vectors = df.select(
        F.col(key_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")
    )
    finite_expr = (
        "forall(vector, value -> value IS NOT NULL AND abs(value) < double('inf'))"
    )
    valid_vectors = vectors.where(
        f"vec_id IS NOT NULL AND {finite_expr} AND exists(vector, value -> value != 0)"
    )
    return summarize(valid_vectors, ["vec_id"], vector="min(vector)")


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as L2-normalized rows of a float64 matrix. Requires at least one vector."""
    matrix = (
        np.asarray(pc.list_flatten(vectors))
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix


def build_graph(
    vectors: DataFrame,
    *,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    degree: int = 32,
    convergence_threshold: float = 0.15,
    max_iterations: int = 20,
    block_values: int = 1 << 19,
    seed: int = 0,
) -> NeighbourGraph:
    """Build the graph over all valid vectors, initializing each node with ``degree`` random neighbours.

    Stops when the fraction of neighbours replaced in an iteration falls below ``convergence_threshold``. Each
    iteration is materialized, so losing an executor reruns only its tasks. Identical vectors share one node, so
    duplicates add no cost. There is one block per core, or more if a block would exceed ``block_values`` vector
    elements. Vectors that do not have the most common dimension or are rejected by ``select_valid_vectors`` are
    excluded; other columns are ignored.
    """
    prepare_workers(vectors.sparkSession)
    valid_vectors = stored(
        select_valid_vectors(vectors, key_col, vector_col), "vectors"
    )
    dimension = (
        valid_vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    )
    valid_vectors = valid_vectors.where(f"size(vector) = {dimension}")
    nodes = numbered(
        summarize(valid_vectors, ["vector"], first_id="min(vec_id)"),
        "number",
        order_by=["first_id"],
    )
    node_count = nodes.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    nodes_per_block = max(
        1, min(block_values // max(dimension, 64), -(-node_count // parallelism))
    )

    random_neighbours_expr = f"transform(sequence(1, {degree}), draw -> pmod(xxhash64({seed}, number, draw), {max(node_count, 1)}))"
    graph = nodes.selectExpr(
        "number - 1 AS node",
        "vector",
        f"array_distinct({random_neighbours_expr}) AS neighbours",
    )
    graph = stored(
        with_columns(
            graph,
            distances=f"array_repeat(float({_UNKNOWN_DISTANCE}), size(neighbours))",
        ),
        "graph",
    )
    for iteration in range(max_iterations if node_count else 0):
        neighbourhoods = _with_edges(
            graph.drop("vector"), degree, f"xxhash64({seed}, {iteration}, node, source)"
        )
        graph = stored(
            _descend(graph, neighbourhoods, degree, nodes_per_block), "graph"
        )
        if (
            graph.agg(F.sum("gained")).first()[0]
            < convergence_threshold * degree * node_count
        ):
            break
    nodes_with_edges = _with_edges(graph, degree, "distance, source").select(
        "node", "vector", "edges"
    )
    return NeighbourGraph(
        valid_vectors,
        stored(nodes_with_edges, "graph"),
        node_count,
        dimension,
        nodes_per_block,
    )


def _with_edges(graph: DataFrame, degree: int, order_by: str) -> DataFrame:
    """Add ``edges``: the union of a node's neighbours and its first ``degree`` reverse neighbours by ``order_by``.

    Spark also applies this limit before the shuffle, so a node with a high in-degree does not skew a single task.
    """
    incoming = graph.selectExpr(
        "node AS source",
        "inline(arrays_zip(neighbours, distances)) AS (node, distance)",
    )
    row_number_expr = f"row_number() OVER (PARTITION BY node ORDER BY {order_by})"
    reverse_neighbours = summarize(
        with_columns(incoming, turn=row_number_expr).where(f"turn <= {degree}"),
        ["node"],
        sources="collect_list(source)",
    )
    edges_expr = "sort_array(array_union(neighbours, coalesce(sources, array())))"
    return with_columns(
        graph.join(reverse_neighbours, "node", "left"), edges=edges_expr
    )


def _descend(
    graph: DataFrame, neighbourhoods: DataFrame, degree: int, nodes_per_block: int
) -> DataFrame:
    """Run one NN-descent iteration and return the graph, with each node's count of new neighbours in ``gained``."""
    block_expr = f"node div {nodes_per_block} AS block"
    neighbourhoods = stored(
        neighbourhoods.selectExpr(
            block_expr, "array_union(edges, array(node)) AS members"
        ),
        "circles",
    )
    block_members = neighbourhoods.selectExpr(
        "block AS needed_in", "explode(members) AS member"
    ).distinct()
    member_vectors = graph.selectExpr(
        "node AS member",
        "vector",
        f"coalesce(get(distances, {degree - 1}), float({_UNKNOWN_DISTANCE})) AS farthest",
    )

    def generate_block_candidates(
        neighbourhoods: pa.Table, members: pa.Table
    ) -> pa.Table:
        return _generate_candidates(neighbourhoods, members.sort_by("member"), degree)

    def merge_block_candidates(current: pa.Table, candidates: pa.Table) -> pa.Table:
        return _merge_candidates(current.sort_by("node"), candidates, degree)

    adjacency_schema = "node long, neighbours array<long>, distances array<float>"
    grouped_members = block_members.join(member_vectors, "member").groupBy("needed_in")
    candidates = (
        neighbourhoods.groupBy("block")
        .cogroup(grouped_members)
        .applyInArrow(generate_block_candidates, adjacency_schema)
    )
    grouped_nodes, grouped_candidates = (
        df.selectExpr("*", block_expr).groupBy("block") for df in (graph, candidates)
    )
    return grouped_nodes.cogroup(grouped_candidates).applyInArrow(
        merge_block_candidates,
        f"{adjacency_schema}, gained long, vector {dict(graph.dtypes)['vector']}",
    )


def _generate_candidates(
    neighbourhoods: pa.Table, members: pa.Table, degree: int
) -> pa.Table:
    """Return each member's top ``degree`` candidates, taken from its nearest few in each neighbourhood.

    A candidate must be closer than the member's current farthest neighbour.
    """
    nodes = members["member"].to_numpy()
    max_distances = members["farthest"].to_numpy()
    unit_vectors = normalize_vectors(members["vector"])
    member_ids, offsets = from_lists(neighbourhoods["members"])
    sizes = np.diff(offsets)
    member_indices = np.full(
        (len(sizes), max(sizes.max(), _CANDIDATES_PER_NEIGHBOURHOOD + 1)), -1
    )
    member_indices[
        offsets_to_row_indices(offsets), ranges(np.zeros_like(sizes), sizes)
    ] = np.searchsorted(nodes, member_ids)
    diagonal = np.arange(member_indices.shape[1])

    candidates = []
    for start in range(0, len(member_indices), _NEIGHBOURHOOD_BATCH_SIZE):
        batch = member_indices[start : start + _NEIGHBOURHOOD_BATCH_SIZE]
        vectors = unit_vectors[batch]
        distances = np.where(batch < 0, np.inf, 1.0)[
            :, None, :
        ] - vectors @ vectors.transpose(0, 2, 1)
        distances[:, diagonal, diagonal] = np.inf
        nearest = np.argpartition(distances, _CANDIDATES_PER_NEIGHBOURHOOD, axis=2)[
            :, :, :_CANDIDATES_PER_NEIGHBOURHOOD
        ]
        distances = np.abs(np.take_along_axis(distances, nearest, axis=2)).astype(
            np.float32
        )
        row, member, candidate = np.nonzero(
            distances < np.where(batch < 0, 0, max_distances[batch])[:, :, None]
        )
        candidates.append(
            (
                batch[row, member],
                batch[row, nearest[row, member, candidate]],
                distances[row, member, candidate],
            )
        )
    sources, targets, distances = map(np.concatenate, zip(*candidates))
    top_indices, offsets = _top_k_per_node(sources, targets, distances, degree)
    return pa.table(
        {
            "node": nodes[sources[top_indices[offsets[:-1]]]],
            "neighbours": to_lists(nodes[targets[top_indices]], offsets),
            "distances": to_lists(distances[top_indices], offsets),
        }
    )


def _merge_candidates(current: pa.Table, candidates: pa.Table, degree: int) -> pa.Table:
    """Merge candidates into a block's current neighbour lists, keeping the nearest ``degree`` per node."""

    def flatten_edges(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        targets, offsets = from_lists(table["neighbours"])
        sources = np.searchsorted(current["node"].to_numpy(), table["node"].to_numpy())
        return (
            np.repeat(sources, np.diff(offsets)),
            targets,
            from_lists(table["distances"])[0],
        )

    current_edges = flatten_edges(current)
    sources, targets, distances = map(
        np.concatenate, zip(current_edges, flatten_edges(candidates))
    )
    scored_indices = np.flatnonzero(current_edges[2] < _UNKNOWN_DISTANCE)
    top_indices, offsets = _top_k_per_node(sources, targets, distances, degree)
    edge_keys = sources << _NODE_BITS | targets
    is_new_edge = ~np.isin(
        edge_keys[top_indices], edge_keys[scored_indices], assume_unique=True
    ) & (distances[top_indices] < _UNKNOWN_DISTANCE)
    return pa.table(
        {
            "node": current["node"],
            "neighbours": to_lists(targets[top_indices], offsets),
            "distances": to_lists(distances[top_indices], offsets),
            "gained": row_sums(is_new_edge, offsets),
            "vector": current["vector"],
        }
    )


def _top_k_per_node(
    sources: np.ndarray, targets: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each source's ``k`` nearest distinct targets, nearest first, and per-source offsets."""
    sort_keys = (sources << _NODE_BITS | targets) << 1 | (
        distances == _UNKNOWN_DISTANCE
    )
    order = np.argsort(sort_keys)
    order = order[is_run_start(sort_keys[order] >> 1)]
    # Non-negative floats sort in the same order as their bit patterns.
    order = order[np.argsort(sources[order] << 32 | distances[order].view(np.uint32))]
    group_offsets = run_offsets(sources[order])
    top_indices = order[ranges(group_offsets[:-1], np.diff(group_offsets).clip(max=k))]
    return top_indices, run_offsets(sources[top_indices])
