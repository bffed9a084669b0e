import numpy as np
import pytest

from isopleth.llm.graph_search import nearest_neighbours
from isopleth.llm.neighbour_graph import build_graph
from tests.llm.corpus import create_df


def test_recall_against_brute_force_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4500, 24)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1:900:3] = vectors[1] + 0.02 * rng.normal(size=(300, 24))
    embeddings_df = create_df(spark, "embeddings", enumerate(vectors.tolist()))
    graph = build_graph(embeddings_df, degree=16)
    rows = sorted(
        nearest_neighbours(
            graph, embeddings_df.where("vec_id % 20 = 0"), beam_width=32
        ).collect()
    )

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    recalls = []
    for i, query_id in enumerate(range(0, len(vectors), 20)):
        neighbours, similarities = rows[5 * i : 5 * i + 5], (
            unit_vectors * unit_vectors[query_id]
        ).sum(axis=1)
        similarities[query_id] = -2
        actual_ids = [row.vec_id for row in neighbours]
        expected_ids = np.argsort(-similarities, kind="stable")[:5].tolist()
        assert [(row.query_id, row.rank) for row in neighbours] == [
            (query_id, rank) for rank in range(1, 6)
        ]
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(similarities[actual_ids], reverse=True), abs=1e-12
        )
        if query_id % 3:
            recalls.append(len(set(actual_ids) & set(expected_ids)) / 5)
        else:
            assert actual_ids == expected_ids
    assert graph.links.count() == graph.n_nodes == 3001
    assert np.mean(recalls) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (4, [0, 2]), (3, [0, -1]), (2, [4])]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [np.nan, 1]),
        (10, [np.inf, 1]),
        (None, [1, 1]),
    ]
    embeddings_df = create_df(spark, "embeddings", valid_rows + invalid_rows)
    rows = nearest_neighbours(
        build_graph(embeddings_df), embeddings_df.where("vec_id NOT IN (2, 3)")
    ).collect()
    assert sorted(rows) == [
        (1, 1, 2, 1),
        (1, 2, 3, 0),
        (1, 3, 4, 0),
        (4, 1, 1, 0),
        (4, 2, 2, 0),
        (4, 3, 3, -1),
    ]
