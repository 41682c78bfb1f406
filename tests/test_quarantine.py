"""Tests that invalid images are quarantined with a reason instead of failing the job. All corrupt images are synthetic."""

import hashlib
from importlib.util import find_spec
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_if, expr

from tests import brute_force
from tests.awkward import MALFORMED_IMAGES, SAMPLE_JPEG, SAMPLE_PNG
from tests.building import (
    make_arrow_table,
    make_timestamp,
    make_df,
    random_uint8_array,
    png,
    make_png_file,
    read_table_records,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows
from trendspark import cli
from trendspark.encoders.base import ColourGridEncoder, Encoders, HashedWordEncoder
from trendspark.errors import MissingInputError, MissingImageDecoderError
from trendspark.jobs.features import visual_features
from trendspark.jobs.quarantine import Quarantine, quarantine_images
from trendspark.jobs.scoring import score_requests
from trendspark.operators import thumbnails
from trendspark.operators.membership import apply_bloom_filter
from trendspark.operators.requests import validate_requests
from trendspark.plans.thumbnails import picture_quarantine
from trendspark.sources.stored import StoredTable
from trendspark.sources.tables import open_table, table_path
from trendspark.streaming.arrivals import read_parquet_stream
from trendspark.streaming.tables import start_scoring_stream

OVERSIZED_PNG = make_png_file(1, 70_000, 0, bytes(140_000))
MIXED_IMAGES = [SAMPLE_PNG, OVERSIZED_PNG, *MALFORMED_IMAGES]
EXPECTED_FAULTS = [None, "too_large", *["damaged"] * len(MALFORMED_IMAGES)]
EXPECTED_ERRORS = [
    (index, fault and "unreadable_image") for index, fault in enumerate(EXPECTED_FAULTS)
]

skip_if_pillow_installed = pytest.mark.skipif(
    find_spec("PIL") is not None, reason="needs executors that lack a decoder"
)


@pytest.fixture
def model_path(data_dir):
    return table_path(data_dir, "serving_model")


def make_request_rows(images, first_id=0):
    return [
        (first_id + index, make_timestamp(1), "a title", "a.jpg", image, 1, 1, 1)
        for index, image in enumerate(images)
    ]


def make_thumbnail_files_df(spark, contents):
    return make_df(
        spark,
        "thumbnail_files",
        [(f"{index}.jpg", content) for index, content in enumerate(contents)],
    )


def read_quarantined_rows(spark, output):
    return collect_sorted_tuples(
        Quarantine.beside(spark, output).read().select("picture_id", "fault", "content")
    )


def build_expected_quarantine_rows(id_template):
    return [
        (id_template.format(index), fault, content)
        for index, (fault, content) in enumerate(zip(EXPECTED_FAULTS, MIXED_IMAGES))
        if fault
    ]


def test_quarantine_contains_unreadable_images_from_all_sources(spark, data_dir):
    def read_rows(table):
        return read_table_records(data_dir, table)

    responses = [
        row
        for row in read_rows("thumbnail_responses")
        if row["status_code"] == 200 and row["elapsed_ms"] <= 10_000
    ]
    content_by_url = {
        row["url"]: row["content"] or b"" for row in responses if row["url"].strip()
    }
    images = {
        ("file", row["file_name"]): row["content"]
        for row in read_rows("thumbnail_files")
    }
    images = {
        key: content for key, content in images.items() if key[1].endswith(".jpg")
    }
    images |= {
        ("download", row["video_id"]): content_by_url.get(row["thumbnail_maxres"])
        for row in read_rows("videos")
    }
    images |= {
        ("request", str(row["request_id"])): row["image"]
        for row in read_rows("scoring_requests")
    }
    reasons = {
        b"": "empty",
        b"\x89PNG\r\n\x1a\n": "unreadable_png",
        b"\xff\xd8\xff": "unreadable_jpeg",
    }
    expected = [
        {
            "source": source,
            "picture_id": picture_id,
            "reason": reasons.get(content[:8])
            or reasons.get(content[:3], "unknown_format"),
            "byte_count": len(content),
            "content_md5": hashlib.md5(content).hexdigest(),
        }
        for (source, picture_id), content in images.items()
        if content is not None and brute_force.pixels(content) is None
    ]
    assert {row["source"] for row in expected} == {"file", "download", "request"}
    assert_same_rows(picture_quarantine(spark, data_dir), expected)


def test_rerun_removes_fixed_images_and_preserves_other_sources(spark, output, job_log):
    requests_df = make_df(
        spark, "scoring_requests", make_request_rows([b"", None, SAMPLE_PNG]) * 2
    )
    quarantine_images(
        output,
        make_thumbnail_files_df(
            spark, [MALFORMED_IMAGES[0], MALFORMED_IMAGES[1], SAMPLE_PNG]
        ),
        requests=requests_df,
    )
    assert (
        "file pictures: 3 checked, 1 accepted, refused {'unreadable_jpeg': 1, 'unreadable_png': 1}"
        in job_log.text
    )
    assert (
        "request pictures: 2 checked, 1 accepted, refused {'empty': 1}" in job_log.text
    )
    quarantined_df = quarantine_images(
        output, make_thumbnail_files_df(spark, [SAMPLE_PNG, b"<html>"])
    )
    expected = [
        ("file", "1.jpg", "unknown_format", b"<html>"),
        ("request", "0", "empty", b""),
    ]
    assert (
        collect_sorted_tuples(
            quarantined_df.select("source", "picture_id", "reason", "content")
        )
        == expected
    )
    assert quarantine_images(output, make_thumbnail_files_df(spark, [])).count() == 1
    with pytest.raises(MissingInputError):
        quarantine_images(output)


@skip_if_pillow_installed
def test_missing_decoder_fails_only_in_strict_mode(
    spark, model_path, tmp_path, output, job_log
):
    quarantine_images(output, make_thumbnail_files_df(spark, MIXED_IMAGES), strict=True)
    pq.write_table(
        make_arrow_table(
            "scoring_requests", make_request_rows([SAMPLE_JPEG, SAMPLE_PNG])
        ),
        tmp_path / "requests",
    )
    command = [
        "check-pictures",
        "--requests",
        str(tmp_path / "requests"),
        "--output",
        output,
    ]
    assert (cli.main(command), cli.main([*command, "--strict"])) == (0, 1)
    assert "may be valid were refused: {'no_decoder': 1}" in job_log.text

    responses_path = str(tmp_path / "replies")
    with pytest.raises(MissingImageDecoderError, match="Pillow"):
        score_requests(
            open_table(spark, str(tmp_path / "requests")),
            model_path,
            responses_path,
            strict=True,
        )
    assert (
        read_quarantined_rows(spark, responses_path)
        == [("0", "no_decoder", SAMPLE_JPEG)]
        and not StoredTable(spark, responses_path).exists()
    )
    with pytest.raises(MissingImageDecoderError, match="Pillow"):
        start_scoring_stream(
            read_parquet_stream(spark, "scoring_requests", str(tmp_path)),
            model_path,
            responses_path,
            strict=True,
        )


def test_invalid_image_fails_only_its_own_request(spark, model_path, output):
    requests_df = make_df(spark, "scoring_requests", make_request_rows(MIXED_IMAGES))
    assert (
        collect_sorted_tuples(
            validate_requests(requests_df).select("request_id", "error")
        )
        == EXPECTED_ERRORS
    )
    assert (
        collect_sorted_tuples(
            score_requests(requests_df, model_path, output).select(
                "request_id", "error"
            )
        )
        == EXPECTED_ERRORS
    )
    assert read_quarantined_rows(spark, output) == build_expected_quarantine_rows("{}")


def test_invalid_image_drops_only_its_own_video(spark, output):
    files_df = make_thumbnail_files_df(spark, [*MIXED_IMAGES, MALFORMED_IMAGES[0]])
    assert collect_sorted_tuples(
        thumbnails.thumbnail_pixels(files_df).select("file_name")
    ) == [("0.jpg",)]
    videos_df = spark.range(len(MIXED_IMAGES)).selectExpr(
        "string(id) AS video_id", "'a title' AS title"
    )
    position_changes_df = videos_df.selectExpr(
        "video_id", "9 AS start_position", "1 AS end_position"
    )
    with visual_features(
        position_changes_df, videos_df, files_df, ColourGridEncoder(), output
    ) as features_df:
        assert collect_sorted_tuples(features_df.select("video_id")) == [("0",)]
    assert read_quarantined_rows(spark, output) == build_expected_quarantine_rows(
        "{}.jpg"
    )


def test_stream_reports_invalid_requests_and_continues_processing(
    spark, model_path, tmp_path, output
):
    (landing_dir := tmp_path / "landing").mkdir()
    for index, rows in enumerate(
        [
            make_request_rows(MIXED_IMAGES),
            make_request_rows(MIXED_IMAGES[:3])
            + make_request_rows([SAMPLE_PNG], first_id=9),
        ]
    ):
        pq.write_table(
            make_arrow_table("scoring_requests", rows), landing_dir / f"{index}.parquet"
        )
        start_scoring_stream(
            read_parquet_stream(spark, "scoring_requests", str(landing_dir)),
            model_path,
            output,
        ).awaitTermination()
    assert collect_sorted_tuples(
        open_table(spark, output).select("request_id", "error")
    ) == [*EXPECTED_ERRORS, (9, None)]
    assert read_quarantined_rows(spark, output) == build_expected_quarantine_rows("{}")


def test_partial_encoder_failure_fails_only_affected_requests(
    spark, model_path, output
):
    class PartiallyFailingImageEncoder(ColourGridEncoder):
        def encode(self, batch):
            if any(len(image) == 1 for image in batch):
                raise RuntimeError("too flat")
            return super().encode(batch) * [
                [np.nan if len(image) == 2 else 1] for image in batch
            ]

    class PartiallyFailingTitleEncoder(HashedWordEncoder):
        def encode(self, titles):
            return None if "poison" in titles else super().encode(titles)

    images = [png(random_uint8_array(height, 4, 3)) for height in (3, 1, 4, 2, 5)]
    requests_df = make_df(
        spark,
        "scoring_requests",
        [
            *make_request_rows(images),
            (5, make_timestamp(1), "Poison", None, SAMPLE_PNG, 1, 1, 1),
        ],
    )
    responses_df = score_requests(
        requests_df.coalesce(1),
        model_path,
        output,
        Encoders(PartiallyFailingTitleEncoder(), PartiallyFailingImageEncoder()),
    )
    errors = dict(
        collect_sorted_tuples(
            responses_df.dropna(subset="error").select("request_id", "error")
        )
    )
    assert errors == {
        1: "unreadable_image",
        3: "unreadable_image",
        5: "unreadable_title",
    }
    assert read_quarantined_rows(spark, output) == [
        (str(index), "encoder_failed", images[index]) for index in (1, 3)
    ]
    valid_df = requests_df.filter(~col("request_id").isin(*errors))
    assert_same_rows(
        responses_df.filter("error IS NULL"),
        score_requests(valid_df, model_path, output),
    )


def test_encoder_failure_on_all_inputs_fails_the_job(spark, model_path, output):
    class FailingImageEncoder(ColourGridEncoder):
        def encode(self, batch):
            raise RuntimeError("the weights are missing")

    requests_df = make_df(spark, "scoring_requests", make_request_rows([SAMPLE_PNG]))
    with pytest.raises(Exception, match="the weights are missing"):
        score_requests(
            requests_df, model_path, output, Encoders(image=FailingImageEncoder())
        )
    assert not Path(output).exists()


@pytest.mark.parametrize(("max_blocks", "most_strays"), [(1000, 200), (1, 95_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_blocks, most_strays
):
    df = spark.range(100_000).selectExpr("id", "string(id) AS key")
    filtered_df = apply_bloom_filter(
        df, df.filter("id % 20 = 0").select("key"), "key", max_blocks
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(expr("id % 20 = 0")), count_if(expr("id % 20 > 0"))
    ).first()
    assert true_positives == 5000 and false_positives <= most_strays
    assert apply_bloom_filter(df, df.limit(0), "key", max_blocks).isEmpty()


def test_unmatched_files_are_rarely_decoded_and_images_are_not_shuffled(
    spark, tmp_path
):
    counter_path = tmp_path / "tally"

    class CountingImageEncoder(ColourGridEncoder):
        def encode(self, batch):
            with counter_path.open("a") as counter_file:
                counter_file.write("x" * len(batch))
            return super().encode(batch)

    files_df = make_thumbnail_files_df(
        spark, [png(random_uint8_array(1, 2, 3, seed=seed)) for seed in range(3000)]
    )
    videos_df = spark.range(100).selectExpr("string(id) AS video_id")
    embeddings_df = thumbnails.with_thumbnail_vectors(
        videos_df, files_df, CountingImageEncoder()
    )
    plan = embeddings_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange"
        not in plan[plan.index("ArrowEvalPython") : plan.index("BroadcastExchange")]
    )
    assert sum(row.image_emb is not None for row in embeddings_df.collect()) == 100
    assert 100 <= len(counter_path.read_text()) <= 110
