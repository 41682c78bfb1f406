from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.building import (
    make_arrow_table,
    make_timestamp,
    make_df,
    records,
    collect_sorted_tuples,
    make_data_dir_variant,
)
from tests.comparing import assert_same_rows, run_sql_query
from trendspark.errors import MissingColumnError, OutputPathConflictError
from trendspark.jobs.history import (
    export_rank_history,
    report_thumbnail_gaps,
    write_change_log,
)
from trendspark.operators import history, trends
from trendspark.plans import history_sql
from trendspark.plans.history import distinct_videos_approx
from trendspark.session import checkpoint_folder
from trendspark.sources.exports import list_stale_exports, export
from trendspark.sources.locations import Location
from trendspark.sources.tables import read_tables

RANK_HISTORIES = {
    "holds": [
        (20, make_timestamp(1)),
        (20, make_timestamp(1, 6)),
        (12, make_timestamp(2)),
        (12, make_timestamp(3)),
        (8, make_timestamp(4, 12)),
        (15, make_timestamp(5)),
    ],
    "opens_at_peak": [
        (3, make_timestamp(1)),
        (30, make_timestamp(2)),
        (25, make_timestamp(4)),
    ],
    "never_moves": [(1, make_timestamp(1)), (1, make_timestamp(2))],
    "seen_once": [(5, make_timestamp(1))],
    "overnight": [
        (11, make_timestamp(1, 23)),
        (14, make_timestamp(2, 1)),
        (10, make_timestamp(2, 1 + 1 / 3)),
    ],
    "tied_times": [(40, make_timestamp(1)), (11, make_timestamp(1))],
}
CHART_ROWS = [
    (seq, *row)
    for seq, row in enumerate(
        (video_id, *sample)
        for video_id, samples in RANK_HISTORIES.items()
        for sample in samples
    )
]


@pytest.fixture(scope="module")
def changes(spark):
    return history.position_changes(make_df(spark, "video_stats", CHART_ROWS))


def test_hours_since_last_change_start_at_first_sample_of_previous_rank(changes):
    hours = [row["hours_since_last_change"] for row in records(changes.orderBy("seq"))]
    assert hours == [24, 60, 12, 24, 48, 2, 0.33, 0]


def test_trend_outcomes_match_expected_values(changes):
    assert collect_sorted_tuples(trends.trend_outcomes(changes)) == [
        ("holds", 20, 15, 8, 3, 1, 1),
        ("opens_at_peak", 3, 25, 3, 2, 1, 1),
        ("overnight", 11, 10, 10, 2, 0, 1),
        ("tied_times", 40, 11, 11, 1, 0, 0),
    ]


def test_peak_metrics_handle_duplicates_filtered_rows_and_nulls(spark, changes):
    assert collect_sorted_tuples(
        trends.peak_metrics(changes.union(changes))
    ) == collect_sorted_tuples(trends.peak_metrics(changes))
    without_peak_df = changes.filter("video_id = 'holds' AND new_position != 8")
    assert collect_sorted_tuples(trends.peak_metrics(without_peak_df)) == [
        ("holds", 12, 2, 0)
    ]
    rows_with_nulls = [
        ("a", 7, None, make_timestamp(1)),
        ("a", 5, 30, make_timestamp(4)),
        ("a", 5, 2, None),
        ("a", None, 40, make_timestamp(4)),
        ("b", 9, 3, None),
    ]
    change_log_df = make_df(
        spark,
        "video_id string, new_position int, previous_position int, previous_timestamp timestamp",
        rows_with_nulls,
    )
    assert collect_sorted_tuples(trends.peak_metrics(change_log_df)) == [
        ("a", 5, 2, 3),
        ("b", 3, 0, None),
    ]


def test_trend_series_excludes_video_with_single_valid_sample(spark):
    chart_df = make_df(
        spark,
        "video_stats",
        [
            (seq, "hot", None if seq else 1, make_timestamp(1, seq))
            for seq in range(200)
        ],
    )
    assert history.trend_series(
        chart_df, make_df(spark, "videos", []), slice_rows=4
    ).isEmpty()


def test_trend_dynamics_match_expected_values(changes):
    dynamics = {
        video_id: metrics
        for video_id, *metrics in collect_sorted_tuples(trends.trend_dynamics(changes))
    }
    assert dynamics["holds"] == pytest.approx(
        [20, 15, 5, 96, 5 / 96, 12, 7, 2, 1, 12 / 84, 7 / 12]
    )
    assert dynamics["tied_times"] == [40, 11, 29, 0, None, 29, 0, 1, 0, None, None]


chart_row_strategy = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "Hot", "cold", None]),
    st.sampled_from([1, 1, 1, 1, 2, 11, None]),
    st.sampled_from([None, *(make_timestamp(1, hour, hour) for hour in range(12))]),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(chart_row_strategy, min_size=60, max_size=120), st.integers(2, 9))
def test_position_changes_are_independent_of_slice_size(spark, rows, slice_rows):
    numbered_rows = [(seq, *row) for seq, row in enumerate(rows)]
    actual_df = history.position_changes(
        make_df(spark, "video_stats", numbered_rows), slice_rows=slice_rows
    )
    assert_same_rows(actual_df, brute_force.compute_rank_changes(numbered_rows))


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (history.position_changes, history_sql.POSITION_CHANGES),
        (history.rank_history, history_sql.RANK_HISTORY),
        (history.trend_series, history_sql.TREND_SERIES),
    ],
    ids=["changes", "history", "series"],
)
def test_sliced_histories_match_reference_sql(spark, data_dir, operator, sql):
    actual_df = operator(
        *read_tables(spark, data_dir, "video_stats", "videos"), slice_rows=40
    )
    assert_same_rows(actual_df, run_sql_query(data_dir, sql))


def test_null_timestamps_are_numbered_first_across_slices(spark):
    timestamps = [None if seq % 2 else make_timestamp(1, seq % 7) for seq in range(60)]
    chart_df = make_df(
        spark,
        "video_stats",
        [
            (2**62 + seq, "hot", 1, timestamp)
            for seq, timestamp in enumerate(timestamps)
        ],
    )
    history_df = history.rank_history(
        chart_df, make_df(spark, "videos", []), slice_rows=4
    ).orderBy("history_number")
    expected = sorted(
        range(60), key=lambda seq: (timestamps[seq] or make_timestamp(0), seq)
    )
    assert [
        (row["seq"] - 2**62, row["history_number"]) for row in records(history_df)
    ] == list(zip(expected, count(1)))


def test_chart_spans_order_samples_by_timestamp_then_seq(spark):
    min_long = -(2**63)
    max_long = 2**63 - 1
    distant_past = make_timestamp(-700_000)
    rows = [
        (max_long, "a", 1, make_timestamp(1)),
        (min_long, "a", 2, make_timestamp(1, micros=1)),
        (max_long, "b", 4, make_timestamp(1)),
        (max_long - 1, "b", 3, make_timestamp(1)),
    ]
    rows += [
        (0, "c", 6, distant_past),
        (None, "c", 5, distant_past),
        (-1, "c", 7, make_timestamp(2_000_000)),
    ]
    spans_df = trends.chart_spans(make_df(spark, "video_stats", rows).repartition(3))
    assert collect_sorted_tuples(trends.moving_videos(spans_df)) == [
        ("a", 1, 1, 2),
        ("b", 1, 3, 4),
        ("c", 1, 5, 7),
    ]
    assert collect_sorted_tuples(
        spans_df.filter("video_id = 'a'").select("last_sample.*")
    ) == [(make_timestamp(1, micros=1), min_long, 2)]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnError, match="updated_at"):
        history.position_changes(
            make_df(spark, "video_stats", CHART_ROWS).drop("updated_at")
        )


def test_empty_change_log_is_not_written(spark, data_dir, tmp_path, output, job_log):
    constant_rank_table = make_arrow_table(
        "video_stats", [(1, "a", 1, make_timestamp(1)), (2, "a", 1, make_timestamp(2))]
    )
    folder = make_data_dir_variant(
        data_dir,
        tmp_path / "tables",
        video_stats=constant_rank_table,
        thumbnail_files=None,
    )
    assert write_change_log(spark, folder, output).isEmpty()
    assert not Path(output).exists()
    assert "Thumbnails were not checked" in job_log.text


def test_change_log_is_written_without_checkpoint_copy(spark, data_dir, output):
    checkpoint_dir = Location(spark, checkpoint_folder(spark))
    checkpoints_before = set(checkpoint_dir.names())
    changes_df = write_change_log(
        spark,
        make_data_dir_variant(
            data_dir, Path(output).with_name("tables"), thumbnail_files=None
        ),
        output,
    )
    assert set(checkpoint_dir.names()) <= checkpoints_before
    assert_same_rows(changes_df, run_sql_query(data_dir, history_sql.POSITION_CHANGES))


def test_thumbnail_gap_report_logs_counts_and_up_to_ten_examples(spark, job_log):
    charted_df = make_df(spark, "video_id string", [(f"v{n:02}",) for n in range(13)])
    report_thumbnail_gaps(
        charted_df,
        make_df(
            spark, "file_name string", [("v00.old.jpg",), ("v01.JPG",), ("z.jpg",)]
        ),
    )
    assert (
        f"12 missing thumbnails, such as {[f'v{n:02}' for n in range(1, 11)]}"
        in job_log.text
    )
    assert "1 orphan thumbnails, such as ['z']" in job_log.text


def test_export_overwrites_previous_output_with_sorted_files(spark, data_dir, output):
    first_count = export_rank_history(spark, data_dir, output).count()
    assert export_rank_history(spark, data_dir, output).count() == first_count
    exported_df = spark.read.option("recursiveFileLookup", True).parquet(output)
    assert_same_rows(exported_df, run_sql_query(data_dir, history_sql.RANK_HISTORY))
    files = list(Path(output).glob("*.parquet"))
    assert files
    for file in files:
        sort_keys = pq.read_table(file, columns=["video_id", "history_number"])
        assert sort_keys.equals(
            sort_keys.sort_by([(name, "ascending") for name in sort_keys.column_names])
        )


def test_export_preserves_output_on_failure_and_rejects_conflicting_path(
    spark, output, tmp_path
):
    export(spark.range(3), output)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        export(spark.range(3).selectExpr("1 div id AS id"), output)
    assert pq.read_table(output)["id"].to_pylist() == [0, 1, 2]
    assert len(list_stale_exports(spark, output)) <= 1
    with pytest.raises(OutputPathConflictError):
        export(spark.range(3), str(tmp_path))


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact_count_sql = f"""
        SELECT if(grouping(chart_date) = 1, 'overall', 'day') AS scope, chart_date,
               count(*) AS sample_count, count(DISTINCT video_id) AS video_estimate
        FROM (SELECT *, updated_at::DATE AS chart_date FROM ({history_sql.VALID_SAMPLES})) GROUP BY ROLLUP (chart_date)
    """
    assert_same_rows(
        distinct_videos_approx(spark, data_dir),
        run_sql_query(data_dir, exact_count_sql),
    )
    assert collect_sorted_tuples(
        trends.distinct_videos_approx(make_df(spark, "video_stats", []))
    ) == [("overall", None, 0, 0)]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    chart_df = spark.range(120_000).selectExpr(
        "id AS seq",
        "string(id) AS video_id",
        "1 AS current_position",
        "timestamp_seconds(id) AS updated_at",
    )
    estimates, estimates_with_duplicates = (
        [
            estimate
            for *_, estimate in collect_sorted_tuples(trends.distinct_videos_approx(df))
        ]
        for df in (chart_df, chart_df.union(chart_df).repartition(3))
    )
    assert (
        estimates
        == estimates_with_duplicates
        == pytest.approx([86_400, 33_600, 120_000], rel=0.03)
    )
