"""Tests for how column profiling partitions distinct counts across tasks."""

import re

import pytest

from tests.building import make_timestamp, make_df, collect_sorted_tuples
from tests.test_skew import make_skewed_df, get_query_plan
from trendspark.operators import profiling
from trendspark.operators.profiling import column_profile


def test_unique_column_partition_count_scales_with_size(spark, capsys):
    profile_df = column_profile(
        {"log": spark.range(3_000_000).selectExpr("id", "id % 5 AS rank")}
    )
    assert re.findall(
        r"Exchange hashpartitioning\(id#\w+, (\d+)\)",
        get_query_plan(profile_df, capsys),
    ) == ["6"]
    assert collect_sorted_tuples(
        profile_df.select("column_name", "distinct_count")
    ) == [("id", 3_000_000), ("rank", 5)]


def test_hot_value_is_aggregated_before_shuffle(spark, capsys, monkeypatch):
    monkeypatch.setattr(profiling, "VALUES_PER_TASK", 1000)
    profile_df = column_profile(
        {"log": make_skewed_df(spark, "video_id").select("video_id")}
    )
    assert "REPARTITION" not in get_query_plan(profile_df, capsys)
    assert collect_sorted_tuples(profile_df.select("distinct_count")) == [(5001,)]


@pytest.mark.parametrize("values_per_task", [1, 100])
def test_null_duplicate_and_edge_case_counts_are_independent_of_partitioning(
    spark, monkeypatch, values_per_task
):
    monkeypatch.setattr(profiling, "VALUES_PER_TASK", values_per_task)
    schema = "id bigint, word string, time timestamp, score double, blank string"
    nan = float("nan")
    rows = [
        (2**63 - 1, "", make_timestamp(1), nan, None),
        (-(2**63), "a ", make_timestamp(1, micros=1), nan, None),
        (0, "a", make_timestamp(1), 0.0, None),
        (1, "a", None, -0.0, None),
        (None, None, None, None, None),
    ]
    profile_df = column_profile(
        {
            "full": make_df(spark, schema, rows),
            "none": make_df(spark, "word string", []),
        }
    )
    assert collect_sorted_tuples(profile_df) == [
        ("full", "blank", 5, 5, 0, 0),
        ("full", "id", 5, 1, 4, None),
        ("full", "score", 5, 1, 2, None),
        ("full", "time", 5, 2, 2, None),
        ("full", "word", 5, 1, 3, 4),
        ("none", "word", 0, 0, 0, 0),
    ]
