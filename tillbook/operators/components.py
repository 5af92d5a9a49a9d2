"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows
logarithmically with path length, and no iteration increases the edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.operators.frames import unpivot, summarize
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each ``node`` connected to another node, with the smallest reachable node as its ``component``."""
    current_edges = _materialize_edges(edges, src, dst)
    while not _is_star_forest(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    roots = current_edges.selectExpr("low AS node", "low AS component").distinct()
    return current_edges.selectExpr("high AS node", "low AS component").unionByName(
        roots
    )


def _materialize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    oriented = edges.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    return materialize(oriented.where("high != low").distinct(), "links")


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = summarize(edges, ["high"], lowest="min(low)").withColumnRenamed(
        "high", endpoint_col
    )
    return lookup(edges, min_neighbours, on=[endpoint_col], spread_by=["high", "low"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _materialize_edges(
        _with_min_neighbour(edges, "low"), "high", "coalesce(lowest, low)"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the node's minimum neighbour."""
    return _materialize_edges(
        _with_min_neighbour(edges, "high"), "if(low = lowest, high, low)", "lowest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = unpivot(
        edges,
        [{"node": "high", "is_leaf": "true"}, {"node": "low", "is_leaf": "false"}],
    )
    return (
        summarize(endpoints, ["node"], unsettled="bool_or(is_leaf) AND count(*) > 1")
        .where("unsettled")
        .isEmpty()
    )
