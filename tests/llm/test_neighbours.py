from math import inf, nan, sqrt

import numpy as np
import pytest

from aislewise.llm import neighbours, queries
from aislewise.llm.small_world import SmallWorldGraph
from tests.compare import assert_rows, rows_of
from tests.llm.corpora import read_rows, with_conflicting_columns
from tests.made_up import create_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows: list[tuple], k: int = 5) -> list[tuple]:
    ids, vectors = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    result = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [i for i in np.lexsort((ids, -scores)) if i != query_idx][:k]
        result += [
            (int(ids[query_idx]), rank, int(ids[i]), scores[i])
            for rank, i in enumerate(top_k, 1)
        ]
    return result


def compute_recall(approx_rows: list[tuple], exact_rows: list[tuple]) -> float:
    scores = {(query, neighbour): score for query, _, neighbour, score in exact_rows}
    hits = [
        (score, scores[q, neighbour])
        for q, _, neighbour, score in approx_rows
        if (q, neighbour) in scores
    ]
    assert all(
        actual == pytest.approx(expected, abs=1e-14) for actual, expected in hits
    )
    return len(hits) / len(exact_rows)


def test_query_has_high_recall(spark, medium_dir):
    result_df = queries.nearest_neighbours(spark, medium_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    exact_rows = brute_force_knn(
        read_rows(medium_dir, "embeddings", "vec_id", "embedding")
    )
    assert compute_recall(rows_of(result_df), exact_rows) >= 0.98


def test_merges_shard_results_with_many_duplicates_and_near_duplicates(strained):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4_500, 48))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 0.05 * vectors[1::3]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = create_df(strained, rows, EMBEDDINGS_SCHEMA)
    index_df = neighbours.build_index(embeddings_df, 1_500)
    query_df = embeddings_df.filter("vec_id % 50 = 0")
    shards = [ids for (ids,) in rows_of(index_df.select("ids"))]
    assert len(shards) == 3 and sorted(sum(shards, [])) == list(range(4_500))

    approx_df, exact_df = (
        neighbours.search_index(index_df, query_df, 5, beam_width)
        for beam_width in (160, None)
    )
    assert_rows(exact_df, brute_force_knn(rows))
    recall = compute_recall(rows_of(approx_df), brute_force_knn(rows))
    assert recall >= 0.95 and neighbours.recall(approx_df, exact_df) == pytest.approx(
        recall
    )


def test_high_dimensional_vectors_use_more_shards_and_query_blocks(spark, monkeypatch):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(500, 512)).tolist()))
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    index_df = neighbours.build_index(embeddings_df, shard_bytes=2**19)
    shard_sizes = [size for (size,) in rows_of(index_df.selectExpr("length(vectors)"))]
    assert (
        len(shard_sizes) == 4
        and sum(shard_sizes) == 500 * 512 * 8
        and max(shard_sizes) < 1.25 * 2**19
    )

    monkeypatch.setattr(neighbours, "_BLOCK_BYTES", 3 * 512 * 8)
    result_df = neighbours.search_index(
        index_df, embeddings_df.filter("vec_id % 50 = 0"), 5
    )
    assert_rows(result_df, brute_force_knn(rows))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e-200, 0.0]),
        (2, [1e200, 0.0]),
        (1, [-1.0, 1.0]),
        (1, [5.0, 1.0]),
        (4, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *((50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    embeddings_df = with_conflicting_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA))
    index_df = neighbours.build_index(embeddings_df)
    assert_rows(
        neighbours.search_index(index_df, embeddings_df.filter("vec_id % 50 = 0"), 5),
        [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -sqrt(0.5))],
    )


def test_graph_layers_shrink_and_links_stay_within_layer():
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    graph = SmallWorldGraph.build(
        vectors / np.linalg.norm(vectors, axis=1)[:, None], 4, 20
    )
    assert [layer.shape for layer in graph.layers] == [
        (600, 8),
        (150, 4),
        (37, 4),
        (9, 4),
        (2, 4),
    ]
    for layer in graph.layers:
        assert np.shares_memory(layer, graph.links) and layer.max() < len(layer)
        for node, row in enumerate(layer):
            adjacent = row[row >= 0].tolist()
            assert (
                adjacent
                and node not in adjacent
                and len(set(adjacent)) == len(adjacent)
            )
