"""Tests that hot keys are split across tasks and scans prune unused columns."""

import re
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.building import make_timestamp, make_df
from tests.comparing import assert_same_rows, run_sql_query
from trendspark.operators import (
    channels,
    dataset,
    evaluation,
    history,
    requests,
    skew,
    thumbnails,
    trends,
)
from trendspark.operators.skew import Slices, look_up_if_given, look_up_many
from trendspark.plans import datasets
from trendspark.plans.channels_sql import STATS_AT_PUBLICATION
from trendspark.plans.history_sql import POSITION_CHANGES, RANK_HISTORY
from trendspark.sources.stored import overwrite_table
from trendspark.sources.tables import read_tables

# Thresholds are scaled down so that a few hundred thousand rows behave like a large table.
LARGE_TABLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@contextmanager
def large_tables(spark):
    original_conf = {name: spark.conf.get(name) for name in LARGE_TABLE_SETTINGS}
    try:
        for name, value in LARGE_TABLE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_query_plan(df, capsys, run=False) -> str:
    if run:
        df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def make_skewed_df(spark, key_col):
    return spark.range(90_000, numPartitions=4).withColumn(
        key_col, expr("if(id % 3 = 0, 'hot', string(id % 5000))")
    )


@pytest.mark.parametrize(
    "time",
    ["timestamp_seconds(id)", "timestamp_seconds(0)"],
    ids=["spread", "one_instant"],
)
def test_hot_key_is_split_into_balanced_slices(spark, time):
    df = make_skewed_df(spark, "video_id").withColumn("updated_at", expr(time))
    slices = Slices.plan(df, "video_id", ["updated_at", "id"], slice_rows=2_000)
    slice_counts_df = slices.tag(df).groupBy(slices.columns).count()
    assert {boundary["key"] for boundary in slices.cuts} == {"hot"}
    assert slice_counts_df.agg(F.max("count")).first()[0] < 4_000


def test_precomputed_counts_limit_slice_planning_to_hot_keys(spark):
    df = make_skewed_df(spark, "video_id")
    key_counts_df = df.groupBy("video_id").count()
    slices = Slices.plan(df, "video_id", ["id"], 2_000, key_counts_df)
    assert (
        slices.tag(df).groupBy(slices.columns).count().agg(F.max("count")).first()[0]
        < 4_000
    )
    fail_on_scan_df = df.filter("assert_true(id < 0) IS NULL")
    assert not Slices.plan(
        fail_on_scan_df, "video_id", ["id"], 40_000, key_counts_df
    ).cuts
    assert not Slices.plan(
        fail_on_scan_df, "video_id", ["id"], sizes=key_counts_df.limit(0)
    ).cuts


def test_position_changes_with_titles_shuffle_samples_once(spark, data_dir, capsys):
    with large_tables(spark):
        video_stats_df, videos_df = read_tables(
            spark, data_dir, "video_stats", "videos"
        )
        assert (
            get_query_plan(
                history.position_changes(video_stats_df, videos_df), capsys
            ).count("Exchange")
            == 2
        )
        assert (
            get_query_plan(
                trends.trend_outcomes(history.position_changes(video_stats_df)), capsys
            ).count("Exchange")
            == 1
        )


def test_label_join_splits_skewed_video_partition(spark, capsys):
    predictions_df = make_skewed_df(spark, "video_id").selectExpr(
        "video_id", "'m' AS model_name", "rand(1) AS probability"
    )
    chart_df = predictions_df.selectExpr(
        "0L AS seq",
        "video_id",
        "1 AS current_position",
        "timestamp_seconds(0) AS updated_at",
    )
    with large_tables(spark):
        matrix_df = evaluation.confusion_matrix(
            evaluation.label_predictions(predictions_df, chart_df)
        )
        assert "skew=true" in get_query_plan(matrix_df, capsys, run=True)


def test_video_join_splits_skewed_channel_partition(spark, data_dir, capsys):
    *vector_dfs, channels_df, stats_log_df = read_tables(
        spark,
        data_dir,
        "image_vectors",
        "title_vectors",
        "channels",
        "channel_statistics_log",
    )
    videos_df = make_skewed_df(spark, "channel_id").selectExpr(
        "md5(string(id)) AS video_id", "channel_id"
    )
    with large_tables(spark):
        features = dataset.VideoFeatures(
            *vector_dfs,
            videos_df,
            channels.channel_features(channels_df, stats_log_df, make_timestamp(9)),
        )
        summary_df = features.described_videos.agg(
            F.max("video_id"), F.count("stats_seq")
        )
        assert "skew=true" in get_query_plan(summary_df, capsys, run=True)


def test_tied_snapshots_use_skew_join_and_are_all_retained(spark, capsys):
    counter_exprs = (
        f"id AS {name}"
        for name in ("seq", "view_count", "subscriber_count", "video_count")
    )
    stats_log_df = make_skewed_df(spark, "channel_id").selectExpr(
        "channel_id", "timestamp_seconds(id % 3) AS logged_at", *counter_exprs
    )
    channels_df = make_df(
        spark, "channels", [("hot", None, None, None), ("unlogged", None, None, None)]
    )
    with large_tables(spark):
        features_df = channels.channel_features(
            channels_df, stats_log_df, make_timestamp(9)
        )
        totals_df = features_df.agg(
            F.count("*"), F.count("stats_seq"), F.max("stats_seq")
        )
        assert "skew=true" in get_query_plan(totals_df, capsys, run=True)
        assert totals_df.first() == (30_001, 30_000, 89_997)


def test_image_bytes_are_neither_shuffled_nor_sorted(spark, data_dir, output, capsys):
    tables = {}
    for name in ("scoring_requests", "thumbnail_files", "videos"):
        read_tables(spark, data_dir, name)[0].repartition(8).write.parquet(
            f"{output}/{name}"
        )
        tables[name] = spark.read.parquet(f"{output}/{name}")
    embeddings_df = thumbnails.with_thumbnail_vectors(
        tables["videos"], tables["thumbnail_files"]
    )
    for encoded_df in (
        requests.encode_requests(tables["scoring_requests"]),
        embeddings_df,
    ):
        with large_tables(spark):
            encoded_df.explain("formatted")
        shuffle_and_sort_nodes = re.findall(
            r"\(\d+\) (?:Exchange|Sort)\nInput.*", capsys.readouterr().out
        )
        assert shuffle_and_sort_nodes and not any(
            re.search(r"\b(image|content)#", node) for node in shuffle_and_sort_nodes
        )


def test_rows_with_null_keys_bypass_join(spark):
    df = spark.range(9000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS channel_id"
    )
    with large_tables(spark):
        joined_df = look_up_if_given(
            df,
            spark.range(9000).selectExpr("id AS channel_id", "1 AS known"),
            "channel_id",
        )
        partition_counts = (
            joined_df.filter("channel_id IS NULL")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        assert joined_df.agg(F.count("*"), F.count("known")).first() == (9000, 6000)
    assert [count for _, count in partition_counts] == [500] * 6


def test_one_to_many_lookup_splits_skewed_channel_partition(spark, capsys):
    videos_df = make_df(
        spark,
        "video_id string, channel_id string",
        [("a", "hot"), ("b", "unknown"), ("c", None)],
    )
    with large_tables(spark):
        joined_df = look_up_many(
            videos_df, make_skewed_df(spark, "channel_id"), "channel_id"
        )
        counts_df = joined_df.groupBy("video_id").agg(F.count("*"), F.max("id"))
        assert "Join(skew=true)" in get_query_plan(counts_df, capsys, run=True)
    assert sorted(counts_df.collect()) == [
        ("a", 30_000, 89_997),
        ("b", 1, None),
        ("c", 1, None),
    ]


def test_sliced_stats_at_publication_match_reference_sql(spark, data_dir):
    sliced_df = channels.stats_at_publication(
        *read_tables(spark, data_dir, "videos", "channel_statistics_log"), 3
    )
    assert_same_rows(sliced_df, run_sql_query(data_dir, STATS_AT_PUBLICATION))


def test_task_retries_do_not_change_results(spark, data_dir, output):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    changes_df = history.position_changes(
        *read_tables(spark, data_dir, "video_stats", "videos"), slice_rows=40
    )
    stored_df = overwrite_table(
        changes_df.mapInArrow(fail_on_first_attempt, changes_df.schema), output
    )
    assert_same_rows(stored_df, run_sql_query(data_dir, POSITION_CHANGES))


@pytest.mark.parametrize(
    "query", [datasets.dataset_funnel, datasets.label_distribution]
)
def test_count_queries_prune_embedding_columns(spark, data_dir, capsys, query):
    assert "_emb" not in get_query_plan(query(spark, data_dir), capsys)


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (history.rank_history, RANK_HISTORY),
        (history.position_changes, POSITION_CHANGES),
    ],
    ids=["history", "changes"],
)
def test_large_history_uses_more_tasks_than_shuffle_partitions(
    spark, data_dir, monkeypatch, operator, sql
):
    video_stats_df, videos_df = read_tables(spark, data_dir, "video_stats", "videos")
    monkeypatch.setattr(skew, "WINDOW_TASK_ROWS", video_stats_df.count() // 16)
    result_df = operator(video_stats_df, videos_df, slice_rows=80)
    assert result_df.select(spark_partition_id()).distinct().count() >= 16
    assert_same_rows(result_df, run_sql_query(data_dir, sql))
