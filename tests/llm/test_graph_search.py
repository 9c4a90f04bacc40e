"""Test nearest-neighbour graph construction and search against brute force."""

import numpy as np
import pytest

from closecast.llm import graph_search
from closecast.llm.graph_search import (
    BeamSearchConfig,
    find_nearest_neighbours,
    search_graph,
)
from closecast.llm.nn_descent import NNDescentConfig, build_graph, keep_nearest
from closecast.llm.scratch import Scratch
from closecast.llm.stored_graph import load_graph, store_graph
from tests.llm.corpora import to_multiset, make_invalid_vectors, make_vectors_df

RNG = np.random.default_rng(0)
BASE_VECTORS = RNG.normal(size=(3000, 12))
# Add a tight cluster around the first vector, and enough duplicates of the second to make up a third of all rows.
VECTORS = np.vstack(
    [
        BASE_VECTORS,
        BASE_VECTORS[0] + 1e-3 * RNG.normal(size=(1000, 12)),
        np.tile(BASE_VECTORS[1], (2000, 1)),
    ]
)


def table(spark, vectors, first_id=0):
    return make_vectors_df(
        spark,
        [(first_id + i, vector, None) for i, vector in enumerate(vectors.tolist())],
    )


def find_exact_neighbours(vector, query_id, count=10):
    order = np.argsort(np.linalg.norm(VECTORS - vector, axis=1), kind="stable")
    return order[order != query_id][:count].tolist()


@pytest.fixture(scope="module")
def graph(spark):
    with Scratch(spark, "test") as scratch:
        yield build_graph(table(spark, VECTORS), scratch, NNDescentConfig(degree=12))


def test_nn_descent_converges_with_high_recall_on_distinct_vectors(graph):
    blocks = graph.blocks.toArrow().sort_by("bucket")
    rows = [blocks.slice(i, 1) for i in range(len(blocks))]
    points, links = (
        np.vstack(list(map(read, rows)))
        for read in (graph.layout.points, graph.layout.links)
    )
    assert len(points) == graph.layout.n_nodes == 4000 and graph.members.count() == len(
        VECTORS
    )
    exact_neighbours = [
        np.argsort(np.square(points - point).sum(axis=1))[1:11]
        for point in points[:300]
    ]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_neighbours, links)
            ]
        )
        > 0.9
    )
    assert len(graph.changes) > 2 and graph.changes[-1] < 0.05 < graph.changes[0]


def test_recall_order_and_scores_for_indexed_and_unseen_queries(
    spark, graph, monkeypatch
):
    monkeypatch.setattr(graph_search, "HOP_LINKS", 2**14)
    unseen_vectors = np.random.default_rng(1).normal(size=(40, 12))
    queries_df = (
        table(spark, VECTORS)
        .filter("vec_id % 40 = 0")
        .union(table(spark, unseen_vectors, len(VECTORS)))
    )
    results = {}
    all_vectors = np.vstack([VECTORS, unseen_vectors])
    for row in sorted(
        search_graph(
            graph, queries_df, BeamSearchConfig(beam=32, recall_sample=60)
        ).collect()
    ):
        results.setdefault(row.query_id, []).append((row.score, row.vec_id))
        assert row.rank == len(results[row.query_id]) and row.recall >= 0.95
        assert row.score == pytest.approx(
            np.linalg.norm(all_vectors[row.query_id] - VECTORS[row.vec_id]), rel=1e-12
        )
    assert len(results) == 190 and all(
        hits == sorted(set(hits)) and len(hits) == 10 for hits in results.values()
    )
    neighbour_ids = {
        query_id: [vec_id for _, vec_id in hits] for query_id, hits in results.items()
    }
    assert (
        np.mean(
            [
                np.isin(find_exact_neighbours(all_vectors[qid], qid), ids)
                for qid, ids in neighbour_ids.items()
            ]
        )
        > 0.95
    )
    assert neighbour_ids[4000] == [1, *range(4001, 4010)]


def test_widens_beam_and_warns_when_target_recall_is_not_reached(
    spark, graph, monkeypatch
):
    beam_widths = []

    def fake_walk(graph, block, targets, count, scratch, beam):
        beam_widths.append(beam)
        return graph_search._scan(graph, block, targets, 6, scratch)

    monkeypatch.setattr(graph_search, "_walk", fake_walk)
    with pytest.warns(UserWarning, match="recall is 0.500 with a beam of 30"):
        result_df = search_graph(
            graph,
            table(spark, VECTORS).filter("vec_id = 7"),
            BeamSearchConfig(beam=20, max_beam=30),
        )
    assert beam_widths == [20, 30] and result_df.first().recall == 0.5


def test_stored_graph_can_be_loaded_and_searched(spark, out_dir):
    vectors = BASE_VECTORS[:150]
    with pytest.raises(FileNotFoundError):
        load_graph(spark, out_dir)
    store_graph(table(spark, vectors), out_dir)
    with pytest.raises(FileExistsError):
        store_graph(table(spark, vectors), out_dir)
    rows = (
        search_graph(
            load_graph(spark, out_dir), table(spark, BASE_VECTORS[150:151], 150)
        )
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in rows] == np.argsort(
        np.linalg.norm(vectors - BASE_VECTORS[150], axis=1)
    )[:10].tolist()


def test_edge_cases_and_fewer_candidates_than_requested(spark):
    rows = [
        (0, [1.0, 0.0], 0),
        (0, [1.0, 0.0], 0),
        (1, [1.0], None),
        (2, [1.0, 2.0], 0),
        (2, [9.0, 9.0], 0),
    ]
    rows += [
        (3, [1.0, -2.0], 0),
        (4, [1e100, 0.0], 0),
        (10, [0.0, -0.0], 0),
        (20, [], 0),
        *make_invalid_vectors(30, 10),
    ]
    embeddings_df = make_vectors_df(spark, rows)
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0 OR vec_id IS NULL")
    ).drop("recall")
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 1, 0.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 4, 1e100)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)]])
def test_no_candidates(spark, rows):
    result_df = find_nearest_neighbours(
        make_vectors_df(spark, rows), make_vectors_df(spark, [(0, [1.0], 0)])
    )
    assert result_df.collect() == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
        "recall",
    ]


def test_existing_edge_is_not_marked_as_new():
    columns = (
        [5, 5, 5, 5, 6],
        [1, 2, 1, 3, 1],
        np.float32([2, 1, 2, 3, 9]),
        [True, True, False, True, True],
    )
    nearest_edges = keep_nearest(
        dict(zip(("node", "other", "distance", "is_new"), map(np.array, columns))),
        count=2,
    )
    assert to_multiset(zip(*nearest_edges.values())) == to_multiset(
        [(5, 2, 1, True), (5, 1, 2, False), (6, 1, 9, True)]
    )
