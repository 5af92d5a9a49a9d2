import numpy as np
import pytest

from tests.comparison import LARGE_DATA_CONF, settings
from tillbook.llm.graph_search import search
from tillbook.llm.neighbour_graph import build_graph


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def test_narrow_beam_search_has_high_recall_across_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 12)).astype(np.float32)
    vectors[2000:] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    with settings(spark, LARGE_DATA_CONF):
        graph = build_graph(embeddings_df, degree=12, block_values=64 * 300)
        neighbours = search(
            graph, embeddings_df.where("vec_id % 50 = 0"), k=5, beam_width=16
        ).collect()
    assert graph.node_count == 2000 and len(neighbours) == 60 * 5

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    similarities = (unit_vectors @ unit_vectors.T).round(13) - 9 * np.eye(
        len(unit_vectors)
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 50)
        for vec_id in np.argsort(-similarities[query_id], kind="stable")[:5]
    }
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.95 * len(ground_truth)
    assert [row.score for row in neighbours] == pytest.approx(
        [similarities[row[0], row.vec_id] for row in neighbours], abs=1e-12
    )
    assert [row.vec_id for row in sorted(neighbours) if row.query_id == 2000] == [
        0,
        2001,
        2002,
        2003,
        2004,
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [0.0, -2.0]),
        (9, [0.0, -2.0]),
        (4, [0.0, 1.0]),
        (7, [3e38, 0.0]),
        (5, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "'x' AS vector", "'x' AS node", "'x' AS score"
    )
    neighbours = search(
        build_graph(embeddings_df),
        embeddings_df.where("vec_id = 0 OR vec_id >= 10"),
        k=5,
    )
    assert sorted(neighbours.collect()) == [
        (0, 1, 7, 1.0),
        (0, 2, 4, 0.0),
        (0, 3, 9, 0.0),
        (0, 4, 5, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert search(build_graph(embeddings_df), embeddings_df, k=5).collect() == []
