import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.building import (
    make_timestamp,
    make_df,
    read_table_records,
    collect_sorted_tuples,
    make_data_dir_variant,
)
from tests.comparing import assert_same_rows, run_sql_query
from trendspark.encoders.base import Encoders
from trendspark.errors import MissingColumnError, MissingInputError
from trendspark.jobs import datasets as jobs
from trendspark.operators import audits, dataset
from trendspark.operators.history import position_changes
from trendspark.plans import (
    channels_sql,
    datasets_sql,
    history_sql,
    thumbnails_sql,
    titles_sql,
)
from trendspark.plans.channels import AS_OF
from trendspark.plans.datasets import raw_to_labelled_dataset
from trendspark.sources.downloads import create_replay_fetcher
from trendspark.sources.tables import read_table


def read_table_without_column(data_dir, table, column):
    return {table: pq.read_table(f"{data_dir}/{table}.parquet").drop_columns(column)}


@pytest.fixture(scope="module")
def built_from_raw(data_dir):
    content_by_url = {
        row["url"]: row["content"]
        for row in read_table_records(data_dir, "thumbnail_responses")
    }
    downloaded_videos_sql = f"""
        SELECT outcomes.*, stats_seq, channel_id, title_emb, channel_total_view_count, channel_subscriber_count,
               channel_total_video_count, channel_age_days, thumbnail_maxres
        FROM ({history_sql.TREND_OUTCOMES}) AS outcomes
        JOIN ({thumbnails_sql.THUMBNAIL_DOWNLOAD}) USING (video_id) JOIN ({titles_sql.TITLE_FEATURES}) USING (video_id)
        JOIN videos USING (video_id) LEFT JOIN ({channels_sql.CHANNEL_FEATURES}) USING (channel_id)
        WHERE outcome = 'saved'
    """
    rows = run_sql_query(data_dir, downloaded_videos_sql).to_pylist()
    images = [
        brute_force.pixels(content_by_url[row.pop("thumbnail_maxres")]) for row in rows
    ]
    decoded_pairs = (
        (row, image) for row, image in zip(rows, images) if image is not None
    )
    return [
        row | {"image_emb": brute_force.image_vector(image)}
        for row, image in decoded_pairs
    ]


def test_builds_dataset_from_raw_tables(spark, data_dir, built_from_raw):
    assert_same_rows(raw_to_labelled_dataset(spark, data_dir), built_from_raw)


def test_restarted_build_reuses_only_completed_stages(
    spark, data_dir, built_from_raw, output, job_log
):
    class FailingEncoder:
        name, width = "broken", 48

        def encode(self, images):
            raise RuntimeError("stopped")

    fetcher = create_replay_fetcher(read_table(spark, data_dir, "thumbnail_responses"))
    remaining_fetchers = [fetcher]
    with pytest.raises(IndexError):
        jobs.build_dataset(
            spark,
            data_dir,
            output,
            lambda urls: remaining_fetchers.pop()(urls),
            AS_OF,
            download_waves=2,
        )
    with pytest.raises(Exception, match="stopped"):
        jobs.build_dataset(
            spark, data_dir, output, fetcher, AS_OF, Encoders(image=FailingEncoder())
        )
    resumed_df = jobs.build_dataset(
        spark, data_dir, output, lambda urls: pytest.fail("fetched again"), AS_OF
    )
    assert_same_rows(resumed_df.select(*built_from_raw[0]), built_from_raw)
    reused_stages = {
        message.split()[1]
        for message in job_log.messages
        if message.endswith("(reused)")
    }
    assert reused_stages == {
        "thumbnails:",
        "position_changes:",
        "title_vectors:",
        "channel_features:",
    }


def test_jobs_fail_on_missing_input_before_writing(spark, data_dir, tmp_path):
    incomplete_dir = make_data_dir_variant(
        data_dir,
        tmp_path / "tables",
        title_vectors=None,
        **read_table_without_column(data_dir, "channels", "country"),
    )
    with pytest.raises(MissingInputError, match="title_vectors"):
        jobs.write_feature_table(spark, incomplete_dir, AS_OF, str(tmp_path / "output"))
    with pytest.raises(MissingColumnError, match="country"):
        jobs.build_dataset(
            spark, incomplete_dir, str(tmp_path / "output"), lambda urls: urls, AS_OF
        )
    assert not (tmp_path / "output").exists()


def test_feature_table_job_logs_join_row_counts_and_null_counts(
    spark, data_dir, output, job_log
):
    jobs.write_feature_table(spark, data_dir, AS_OF, output)
    funnel = (
        run_sql_query(data_dir, datasets_sql.DATASET_FUNNEL)
        .sort_by("stage_number")
        .to_pylist()
    )
    null_profile = run_sql_query(data_dir, datasets_sql.NULL_PROFILE).to_pylist()
    assert [record.args for record in job_log.records] == [
        {stage["stage"]: stage["row_count"] for stage in funnel[3:]},
        {column["column_name"]: column["null_count"] for column in null_profile},
    ]


def test_training_rows_skip_missing_optional_columns_but_require_join_keys(
    spark, data_dir, tmp_path
):
    table_overrides = read_table_without_column(
        data_dir, "videos", "category_id"
    ) | read_table_without_column(data_dir, "channels", "country")
    table_overrides |= read_table_without_column(
        data_dir, "channel_statistics_log", "view_count"
    )
    training_df = jobs.read_training_rows(
        spark, make_data_dir_variant(data_dir, tmp_path / "optional", **table_overrides)
    )
    skipped_columns = {"category_id", "channel_country", "channel_total_view_count"}
    assert (
        set(dataset.TRAINING_COLUMNS).difference(training_df.columns) == skipped_columns
    )
    with pytest.raises(MissingColumnError, match="channel_id"):
        jobs.read_training_rows(
            spark,
            make_data_dir_variant(
                data_dir,
                tmp_path / "key",
                **read_table_without_column(data_dir, "videos", "channel_id"),
            ),
        )


def test_labelling_keeps_videos_without_changes_and_accepts_custom_threshold(
    spark, output, job_log
):
    features_df = make_df(spark, "video_id string", [("moves",), ("still",)])
    changes_df = position_changes(
        make_df(
            spark,
            "video_stats",
            [(1, "moves", 20, make_timestamp(1)), (2, "moves", 30, make_timestamp(2))],
        )
    )
    labelled_df = jobs.write_labelled_dataset(
        features_df, changes_df.drop("seq"), 20, output
    )
    assert collect_sorted_tuples(labelled_df) == [
        ("moves", 20, 1, 0, 1),
        ("still", None, None, None, 0),
    ]
    assert "did_it_reach_the_top20: {0: 1, 1: 1}" in job_log.text
    assert [
        row[-1]
        for row in collect_sorted_tuples(
            dataset.labelled_dataset(features_df, changes_df, unknown_as_null=True)
        )
    ] == [0, None]
    with pytest.raises(MissingColumnError, match="previous_position"):
        dataset.labelled_dataset(features_df, changes_df.drop("previous_position"))


def test_deduplicates_to_one_labelled_row_per_video(spark):
    rows = [
        ("tied", 1, 10, 1),
        ("tied", 2, None, 1),
        ("no_channel", None, None, 0),
        ("unlabelled", 3, 5, None),
    ]
    labelled_df = make_df(
        spark,
        "video_id string, stats_seq bigint, n int, did_it_reach_the_top10 double",
        rows,
    )
    assert collect_sorted_tuples(dataset.deduplicate_videos(labelled_df, ["n"])) == [
        ("no_channel", 0, None),
        ("tied", 1, None),
    ]


@pytest.mark.parametrize(
    ("positives", "verdict"),
    [(0, (False, False)), (1, (True, False)), (2, (True, True))],
)
def test_stratification_requires_minority_class_above_five_percent(
    spark, positives, verdict
):
    df = spark.range(20).selectExpr(
        "string(id) AS video_id", f"int(id < {positives}) AS label"
    )
    assert {
        row[-2:]
        for row in collect_sorted_tuples(audits.label_distribution(df, "label"))
    } == {verdict}
