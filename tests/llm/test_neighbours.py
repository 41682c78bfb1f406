import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import to_sorted_tuples, with_conflicting_columns
from trendspark.llm import queries
from trendspark.llm.graphs import ProximityGraph
from trendspark.llm.neighbours import (
    GraphSettings,
    build_index,
    find_nearest_neighbours,
)


def make_vectors_df(spark, rows, element_type=pa.float32()):
    ids, vectors = zip(*rows)
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(element_type)),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def brute_force_neighbours(rows, is_query, count=10):
    valid_rows = {
        (vec_id, tuple(vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and None not in vector
        and any(vector)
        and all(map(math.isfinite, vector))
    }
    result = []
    for query_id, query in filter(lambda row: is_query(row[0]), valid_rows):
        candidates = [
            (math.dist(query, v), vec_id)
            for vec_id, v in valid_rows
            if vec_id != query_id and len(v) == len(query)
        ]
        result += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:count], 1)
        ]
    return sorted(result)


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def assert_same_neighbours(actual, expected):
    assert [row[:3] for row in sorted(actual)] == [row[:3] for row in expected]
    assert [row[3] for row in sorted(actual)] == pytest.approx(
        [row[3] for row in expected], rel=1e-14, abs=0
    )


@pytest.mark.parametrize("element", [pa.float32(), pa.float64()])
def test_handles_edge_case_vectors_ties_and_duplicate_rows(
    spark, small_batches, element
):
    rows = [(n, [float(n % 3), float(n % 4), 1.0]) for n in range(60)] + [
        (100 + n, [5.0, 5.0, 5.0]) for n in range(30)
    ]
    rows += [
        (200, None),
        (201, []),
        (202, [0.0, -0.0, 0.0]),
        (203, [1.0, None, 1.0]),
        (204, [1.0, math.nan, 1.0]),
    ]
    rows += [
        (205, [math.inf, 1.0, 1.0]),
        (None, [1.0, 1.0, 1.0]),
        rows[0],
        (0, [-0.0, 0.0, 1.0]),
        (1, [9.0, 9.0, 9.0]),
    ]
    rows += [
        (-(2**63), [2.0**127, 0.0]),
        (2**63 - 1, [-(2.0**127), 0.0]),
        (206, [2.0**-140, 0.0]),
        (207, [1.0]),
    ]
    vectors_df = make_vectors_df(spark, rows, element)
    assert_same_neighbours(
        find_nearest_neighbours(build_index(vectors_df), vectors_df).collect(),
        brute_force_neighbours(rows, lambda _: True),
    )


@pytest.mark.parametrize("wanted", ["false", "vec_id = 1"])
def test_returns_no_rows_without_queries_or_candidates(spark, wanted):
    vectors_df = make_vectors_df(spark, [(1, [1.0, 2.0]), (2, None)])
    assert (
        find_nearest_neighbours(
            build_index(vectors_df), vectors_df.filter(wanted)
        ).collect()
        == []
    )


def test_search_on_clustered_data_has_high_recall_and_is_independent_of_wave_size(
    spark, output
):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    clustered = centres[rng.integers(40, size=2000)] + 0.1 * rng.normal(size=(2000, 24))
    near_duplicates = centres[0] + 1e-4 * rng.normal(size=(1000, 24))
    rows = list(
        enumerate(
            np.vstack([clustered, near_duplicates, [centres[1]] * 1000])
            .astype(np.float32)
            .tolist()
        )
    )
    vectors_df = make_vectors_df(spark, rows)
    build_index(vectors_df, GraphSettings(vectors_per_shard=400)).write.parquet(output)
    index_df = spark.read.parquet(output)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert sorted(
        vec_id for row in index_df.collect() for vec_id in row.vec_ids
    ) == list(range(4000))
    actual = find_nearest_neighbours(index_df, queries_df).collect()
    assert (
        recall(actual, brute_force_neighbours(rows, lambda vec_id: vec_id % 50 == 0))
        >= 0.99
    )
    assert to_sorted_tuples(
        find_nearest_neighbours(
            index_df, queries_df, settings=GraphSettings(first_wave=1)
        )
    ) == to_sorted_tuples(actual)


def test_full_shard_of_random_vectors_meets_target_recall():
    settings = GraphSettings()
    query_vectors, points = np.split(
        np.random.default_rng(2).standard_normal((settings.vectors_per_shard, 64), "f"),
        [100],
    )
    graph = ProximityGraph.build(
        points, settings.degree, settings.build_beam, settings.alpha
    )
    expected = [
        np.argsort(np.linalg.norm(points - query, axis=1))[:10]
        for query in query_vectors
    ]
    actual = graph.search(query_vectors, settings.search_beam)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids)
                for expected_ids, actual_ids in zip(expected, actual)
            ]
        )
        >= 0.95
    )


def test_pruning_drops_edges_occluded_by_selected_neighbours():
    points = np.array([[0.0, 0], [1, 0], [2, 0], [0, 3], [-4, 0], [20, 0]])
    for alpha, expected_edges in (
        (1.0, [1, 3, 4]),
        (1.2, [1, 3, 4, 5]),
        (3.0, [1, 3, 4, 2, 5]),
    ):
        graph = ProximityGraph(points, np.full((6, 9), -1))
        graph._prune(np.array([0]), np.array([[5, 2, -1, 4, 1, 3]]), alpha)
        assert graph.edges[0][graph.edges[0] >= 0].tolist() == expected_edges


def test_embedding_neighbours_query_has_high_recall_and_exact_distances(
    spark, medium_dir
):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet")
    vectors_by_id = dict(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())
    )
    actual = queries.embedding_neighbours(spark, medium_dir).collect()
    ranks = defaultdict(list)
    assert (
        recall(
            actual,
            brute_force_neighbours(
                vectors_by_id.items(), lambda vec_id: vec_id % 100 == 0
            ),
        )
        >= 0.99
    )
    for query_id, rank, vec_id, score in sorted(
        actual, key=lambda row: (row.score, row.vec_id)
    ):
        ranks[query_id].append(rank)
        assert score == pytest.approx(
            math.dist(vectors_by_id[query_id], vectors_by_id[vec_id]), rel=1e-14
        )
    assert list(ranks.values()) == [list(range(1, 11))] * 5
