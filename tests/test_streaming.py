"""Check that each stream matches its batch equivalent despite out-of-order data and a replayed micro-batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.building import read_table_records
from tests.comparing import assert_same_rows, run_sql_query
from trendspark.errors import ModelStoreError
from trendspark.jobs.incremental import ChangeLog
from trendspark.plans import channels_sql, history_sql
from trendspark.sources.tables import open_table, read_table, table_path
from trendspark.streaming import tables as streams
from trendspark.streaming.arrivals import read_parquet_stream


@pytest.fixture
def run_stream(spark, data_dir, tmp_path, output):
    def run(table_name, start_query):
        source_table = pq.read_table(table_path(data_dir, table_name))
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for file_index in (0, 1):
            pq.write_table(
                source_table.take(list(range(file_index, source_table.num_rows, 2))),
                landing_dir / f"{file_index}.parquet",
            )
            # Clear the checkpoint's commit log to simulate a crash just before the last micro-batch was committed.
            for commit_file in Path(output).glob("_checkpoint/commits/*"):
                commit_file.unlink()
            start_query(
                read_parquet_stream(
                    spark, table_name, str(landing_dir), files_per_batch=1
                )
            ).awaitTermination()

    return run


def test_change_log_stream_matches_batch(spark, data_dir, output, run_stream):
    run_stream("video_stats", lambda df: streams.start_change_log_stream(df, output))
    assert_same_rows(
        ChangeLog(spark, output).read(),
        run_sql_query(data_dir, history_sql.UNTITLED_CHANGES),
    )


def test_video_labels_stream_matches_batch(spark, data_dir, output, run_stream):
    run_stream("video_stats", lambda df: streams.start_video_labels_stream(df, output))
    assert_same_rows(
        open_table(spark, output), run_sql_query(data_dir, history_sql.CURRENT_LABELS)
    )


def test_channel_features_stream_matches_batch(spark, data_dir, output, run_stream):
    channels = read_table(spark, data_dir, "channels")
    run_stream(
        "channel_statistics_log",
        lambda df: streams.start_channel_features_stream(df, channels, output),
    )
    assert_same_rows(
        open_table(spark, output),
        run_sql_query(data_dir, channels_sql.CURRENT_CHANNEL_FEATURES),
    )


def test_scoring_stream_matches_batch(spark, data_dir, output, run_stream):
    model_path = table_path(data_dir, "serving_model")
    run_stream(
        "scoring_requests",
        lambda df: streams.start_scoring_stream(df, model_path, output),
    )
    requests, (model,) = (
        read_table_records(data_dir, table)
        for table in ("scoring_requests", "serving_model")
    )
    assert_same_rows(
        open_table(spark, output), brute_force.build_responses(requests, model)
    )


def test_scoring_stream_does_not_start_without_model(spark, tmp_path, output):
    with pytest.raises(ModelStoreError):
        streams.start_scoring_stream(
            read_parquet_stream(spark, "scoring_requests", str(tmp_path)),
            f"{output}/absent",
            output,
        )
    assert not spark.streams.active


def test_thumbnail_embeddings_stream_matches_batch(spark, data_dir, output, run_stream):
    run_stream(
        "thumbnail_files",
        lambda df: streams.start_thumbnail_embeddings_stream(df, output),
    )
    expected = [
        {
            "file_name": name,
            "video_id": name.partition(".")[0],
            "image_emb": None if image is None else brute_force.image_vector(image),
            "error": "unreadable_image" if image is None else None,
        }
        for name, image in brute_force.load_thumbnails(data_dir).items()
    ]
    assert_same_rows(open_table(spark, output), expected)
