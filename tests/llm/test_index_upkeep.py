import math

import numpy as np
import pytest

from tests.llm.test_neighbours import (
    assert_same_neighbours,
    brute_force_neighbours,
    recall,
    make_vectors_df,
)
from trendspark.llm.index_upkeep import RecallProbe, update_index
from trendspark.llm.neighbours import (
    GraphSettings,
    build_index,
    find_exact_neighbours,
    find_nearest_neighbours,
)


def make_random_rows(count, dim, first_id=0):
    return list(
        enumerate(
            np.random.default_rng(first_id).standard_normal((count, dim), "f").tolist(),
            first_id,
        )
    )


def test_exact_search_matches_brute_force_on_ties_and_edge_cases(spark):
    rows = [(n, [float(n % 3), float(n % 4), 1.0]) for n in range(60)] + [
        (7, [1.0, 3.0, n / 64]) for n in range(64)
    ]
    rows += [
        (200, None),
        (201, [0.0, 0.0, 0.0]),
        (202, [1.0, math.nan, 1.0]),
        (None, [1.0] * 3),
        rows[0],
        (203, [1.0]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    index_df = build_index(
        vectors_df, GraphSettings(degree=1, build_beam=1, vectors_per_shard=40)
    )
    assert_same_neighbours(
        find_exact_neighbours(index_df, vectors_df).collect(),
        brute_force_neighbours(rows, lambda _: True),
    )
    assert RecallProbe(index_df, vectors_df.filter("vec_id >= 200")).recall() == 1


def test_recall_probe_measures_low_recall_and_widens_search_beam(spark):
    rows = make_random_rows(1500, 32)
    low_recall_settings = GraphSettings(degree=9, build_beam=12, search_beam=50)
    vectors_df = make_vectors_df(spark, rows)
    index_df = build_index(vectors_df, low_recall_settings)
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    probe = RecallProbe(index_df, queries_df)
    expected = brute_force_neighbours(rows, lambda vec_id: vec_id % 25 == 0)
    initial_recall = recall(
        find_nearest_neighbours(
            index_df, queries_df, settings=low_recall_settings
        ).collect(),
        expected,
    )
    assert initial_recall < 0.9 and probe.recall(low_recall_settings) == pytest.approx(
        initial_recall
    )
    tuned_settings = probe.widen(0.95, low_recall_settings)
    assert tuned_settings.search_beam < len(rows)
    assert (
        recall(
            find_nearest_neighbours(
                index_df, queries_df, settings=tuned_settings
            ).collect(),
            expected,
        )
        >= 0.95
    )


def test_update_applies_upserts_and_deletes_without_rebuilding_full_shards(spark):
    settings = GraphSettings(vectors_per_shard=200)
    rows = make_random_rows(800, 8)
    index_df = build_index(make_vectors_df(spark, rows), settings)
    deleted_ids = [
        row.vec_ids[0]
        for row in index_df.filter("shard = 1 AND node >= 20 OR node = 0").collect()
    ]
    changes = {
        **dict(make_random_rows(60, 8, first_id=780)),
        **dict.fromkeys(deleted_ids),
    }
    changes_df = make_vectors_df(
        spark, [*changes.items(), *changes.items(), (None, rows[0][1])]
    )
    updated_once_df = update_index(index_df, changes_df, settings)
    updated_twice_df = update_index(updated_once_df, changes_df, settings)
    current_rows = list({**dict(rows), **changes}.items())

    assert (
        index_df.filter("shard != 1")
        .drop("vec_ids")
        .exceptAll(updated_twice_df.drop("vec_ids"))
        .isEmpty()
    )
    for updated_df in (updated_once_df, updated_twice_df):
        nodes = updated_df.collect()
        assert {node.shard for node in nodes} == {0, 2, 3, 4}
        assert sorted(vec_id for node in nodes for vec_id in node.vec_ids) == [
            n for n, vector in current_rows if vector
        ]
    queries_df = make_vectors_df(spark, current_rows).filter("vec_id % 10 = 0")
    expected = brute_force_neighbours(current_rows, lambda n: n % 10 == 0)
    assert_same_neighbours(
        find_exact_neighbours(updated_twice_df, queries_df).collect(), expected
    )
    assert_same_neighbours(
        find_nearest_neighbours(
            updated_twice_df, queries_df, settings=GraphSettings(first_wave=1)
        ).collect(),
        expected,
    )


def test_update_handles_empty_index_and_empty_changes(spark):
    rows = make_random_rows(30, 4)
    vectors_df = make_vectors_df(spark, rows)
    index_df = update_index(
        update_index(build_index(vectors_df.limit(0)), vectors_df), vectors_df.limit(0)
    )
    assert_same_neighbours(
        find_nearest_neighbours(index_df, vectors_df).collect(),
        brute_force_neighbours(rows, lambda _: True),
    )
