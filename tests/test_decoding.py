"""Tests that all jobs handle JPEG and uncommon PNG formats, even without Pillow. All images are synthetic."""

import struct
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.awkward import MALFORMED_IMAGES, SAMPLE_JPEG, SAMPLE_PNG
from tests.building import (
    make_arrow_table,
    make_df,
    random_uint8_array,
    png,
    make_png_file,
    records,
    read_table_records,
    collect_sorted_tuples,
    make_data_dir_variant,
)
from tests.comparing import assert_same_rows
from tests.test_quarantine import (
    make_thumbnail_files_df,
    read_quarantined_rows,
    make_request_rows,
    skip_if_pillow_installed,
)
from trendspark.encoders.base import ColourGridEncoder
from trendspark.encoders.validity import read_jpeg_size
from trendspark.jobs.features import visual_features, write_thumbnail_embeddings
from trendspark.jobs.quarantine import quarantine_images
from trendspark.jobs.scoring import explain_requests, score_requests
from trendspark.operators import thumbnails
from trendspark.operators.decoding import decode_with_fallback
from trendspark.operators.requests import validate_requests
from trendspark.plans import scoring as scoring_queries
from trendspark.plans import thumbnails as thumbnail_queries
from trendspark.session import checkpoint_columns, checkpoint_folder
from trendspark.sources.images import ImageSource
from trendspark.sources.tables import open_table, table_path
from trendspark.streaming.arrivals import read_parquet_stream
from trendspark.streaming.tables import (
    start_scoring_stream,
    start_thumbnail_embeddings_stream,
)

HEIGHT, WIDTH = 18, 32
GRADIENT_IMAGE = np.fromfunction(
    lambda y, x, channel: 20 + 2 * y + x + 80 * channel, (HEIGHT, WIDTH, 3)
).astype(np.uint8)


def encode_with_jvm(spark, samples, image_format="jpeg", progressive=False):
    """Encode an image with the JVM's ImageIO writer. For PNG, ``progressive`` enables interlacing."""
    io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio
    image = image_io.ImageIO.read(io.ByteArrayInputStream(png(samples)))
    output_buffer = io.ByteArrayOutputStream()
    writer = spark._jvm.scala.jdk.javaapi.CollectionConverters.asScala(
        image_io.ImageIO.getImageWritersByFormatName(image_format)
    ).next()

    def invoke_writer(method_name, *args):
        # The concrete writer class is not exported, so invoke methods through its public base class.
        methods = spark._jvm.java.lang.Class.forName(
            "javax.imageio.ImageWriter"
        ).getMethods()
        (method,) = (
            m
            for m in methods
            if m.getName() == method_name and m.getParameterCount() == len(args)
        )
        java_args = spark.sparkContext._gateway.new_array(spark._jvm.Object, len(args))
        for index, arg in enumerate(args):
            java_args[index] = arg
        return method.invoke(writer, java_args)

    write_params = image_io.plugins.jpeg.JPEGImageWriteParam(None)
    write_params.setProgressiveMode(int(progressive))
    stream = image_io.stream.MemoryCacheImageOutputStream(output_buffer)
    invoke_writer("setOutput", stream)
    invoke_writer("write", None, image_io.IIOImage(image, None, None), write_params)
    stream.close()
    return bytes(output_buffer.toByteArray())


def decode_thumbnail_pixels(spark, contents):
    rows = records(
        thumbnails.thumbnail_pixels(make_thumbnail_files_df(spark, contents))
    )
    images = (
        np.frombuffer(row["rgb"], np.uint8).reshape(row["height"], row["width"], 3)
        for row in rows
    )
    return {
        int(row["file_name"].removesuffix(".jpg")): image
        for row, image in zip(rows, images)
    }


@pytest.fixture
def counting(tmp_path):
    """Return an encoder that counts images by appending one byte per image to its ``tally`` file."""

    class CountingEncoder(ColourGridEncoder):
        tally = tmp_path / "tally"

        def encode(self, images):
            with self.tally.open("a") as counter_file:
                counter_file.write("x" * len(images))
            return super().encode(images)

    return CountingEncoder()


@pytest.fixture(scope="module")
def photo(spark):
    return encode_with_jvm(spark, GRADIENT_IMAGE)


@pytest.fixture(scope="module")
def twin(spark, photo):
    """Return a standard PNG with pixels identical to the decoded ``photo`` JPEG."""
    return png(decode_thumbnail_pixels(spark, [photo])[0])


def test_decodes_baseline_progressive_and_greyscale_jpeg(spark, photo):
    greyscale = GRADIENT_IMAGE[..., :1]
    progressive = encode_with_jvm(spark, GRADIENT_IMAGE, progressive=True)
    assert b"\xff\xc2" in progressive
    decoded = decode_thumbnail_pixels(
        spark,
        [
            photo,
            progressive,
            encode_with_jvm(spark, greyscale),
            photo,
            photo[:-9],
            SAMPLE_JPEG,
            *MALFORMED_IMAGES,
        ],
    )
    assert sorted(decoded) == [0, 1, 2, 3]
    for index, original in enumerate(
        [GRADIENT_IMAGE, GRADIENT_IMAGE, greyscale, GRADIENT_IMAGE]
    ):
        assert (
            decoded[index].shape == GRADIENT_IMAGE.shape
            and np.abs(decoded[index] - original.astype(int)).max() <= 5
        )


def test_decodes_interlaced_1_bit_and_16_bit_png_exactly(spark):
    rgb = random_uint8_array(9, 11, 3)
    rgba = random_uint8_array(9, 11, 4)
    interlaced_pngs = [
        encode_with_jvm(spark, samples, "png", progressive=True)
        for samples in (rgb, rgba)
    ]
    assert all(content[28] for content in interlaced_pngs)
    png_1_bit = make_png_file(2, 1, 0, bytes([0, 0b0100_0000]), bits=1)
    png_16_bit = make_png_file(1, 1, 2, bytes([0, 10, 10, 20, 20, 30, 30]), bits=16)
    decoded = decode_thumbnail_pixels(spark, [*interlaced_pngs, png_1_bit, png_16_bit])
    expected = [
        rgb.tolist(),
        rgba[..., :3].tolist(),
        [[[0] * 3, [255] * 3]],
        [[[10, 20, 30]]],
    ]
    assert [decoded[index].tolist() for index in range(4)] == expected


def test_request_results_match_for_jpeg_and_equivalent_png(
    spark, data_dir, photo, twin, tmp_path
):
    model_path = table_path(data_dir, "serving_model")
    jpeg_df, png_df = (
        make_df(
            spark,
            "scoring_requests",
            make_request_rows([image, SAMPLE_PNG, MALFORMED_IMAGES[0], None, image])
            * 2,
        )
        for image in (photo, twin)
    )
    assert_same_rows(validate_requests(jpeg_df), validate_requests(png_df))
    for job in (score_requests, explain_requests):
        output = str(tmp_path / job.__name__)
        assert_same_rows(
            job(jpeg_df, model_path, output), job(png_df, model_path, f"{output}-png")
        )
        assert read_quarantined_rows(spark, output) == [
            ("2", "damaged", MALFORMED_IMAGES[0])
        ]


def test_scoring_stream_handles_jpeg_requests(
    spark, data_dir, photo, twin, tmp_path, output
):
    (landing_dir := tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table(
            "scoring_requests", make_request_rows([photo, twin, SAMPLE_JPEG])
        ),
        landing_dir / "0.parquet",
    )
    requests_df = read_parquet_stream(spark, "scoring_requests", str(landing_dir))
    start_scoring_stream(
        requests_df, table_path(data_dir, "serving_model"), output
    ).awaitTermination()
    jpeg_row, png_row, invalid_row = collect_sorted_tuples(
        open_table(spark, output).select(
            "request_id", "error", "probability_of_trending"
        )
    )
    assert (
        jpeg_row[1:] == png_row[1:]
        and jpeg_row[1] is None
        and invalid_row[1] == "unreadable_image"
    )


def test_thumbnail_stream_handles_jpeg_and_skips_replayed_batches(
    spark, photo, twin, counting, tmp_path, output
):
    def process_available_files():
        stream_df = read_parquet_stream(spark, "thumbnail_files", str(landing_dir))
        start_thumbnail_embeddings_stream(
            stream_df, output, counting
        ).awaitTermination()

    (landing_dir := tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table(
            "thumbnail_files", [("_a.jpg", photo), ("b.jpg", MALFORMED_IMAGES[0])]
        ),
        landing_dir / "0.parquet",
    )
    process_available_files()
    # Simulate a crash after the batch is published but before Spark commits it to the checkpoint.
    for commit_file in Path(output, "_checkpoint/commits").iterdir():
        commit_file.unlink()
    pq.write_table(
        make_arrow_table("thumbnail_files", [("c.jpg", twin)]),
        landing_dir / "1.parquet",
    )
    process_available_files()
    jpeg_row, invalid_row, png_row = collect_sorted_tuples(
        open_table(spark, output).select("file_name", "error", "image_emb")
    )
    assert (
        jpeg_row[1:] == png_row[1:]
        and jpeg_row[1] is None
        and invalid_row == ("b.jpg", "unreadable_image", None)
    )
    assert len(counting.tally.read_text()) == 2
    assert read_quarantined_rows(spark, output) == [
        ("b.jpg", "damaged", MALFORMED_IMAGES[0])
    ]


@pytest.mark.parametrize(
    "query",
    [
        thumbnail_queries.thumbnail_style_assignment,
        thumbnail_queries.cluster_trend_report,
        scoring_queries.deployed_model_audit,
        scoring_queries.request_features,
    ],
)
def test_query_results_match_for_jpeg_and_equivalent_png(
    spark, small_dir, photo, twin, tmp_path, query
):
    def make_data_dir_with_image(image, dir_name):
        original_rows = read_table_records(small_dir, "thumbnail_files")
        mixed_rows = [
            (row["file_name"], row["content"] if index % 3 else image)
            for index, row in enumerate(original_rows)
        ]
        tables = {
            "thumbnail_files": mixed_rows,
            "scoring_requests": make_request_rows([image, SAMPLE_PNG]),
        }
        return make_data_dir_variant(
            small_dir,
            tmp_path / dir_name,
            **{table: make_arrow_table(table, rows) for table, rows in tables.items()},
        )

    assert_same_rows(
        query(spark, make_data_dir_with_image(photo, "jpeg")),
        query(spark, make_data_dir_with_image(twin, "png")),
    )


@skip_if_pillow_installed
def test_images_unsupported_by_image_source_remain_quarantined(spark, photo, output):
    size_bytes = struct.pack(">HH", HEIGHT, WIDTH)
    oversized_header_jpeg = photo.replace(size_bytes, struct.pack(">HH", 9000, 9000), 1)
    greyscale_16_bit_png = make_png_file(1, 1, 0, bytes([0, 200, 7]), bits=16)
    contents = [
        photo,
        oversized_header_jpeg,
        greyscale_16_bit_png,
        SAMPLE_JPEG,
        b"GIF89a" + b"\xff" * 40,
    ]
    quarantined_df = quarantine_images(
        output, make_thumbnail_files_df(spark, contents)
    ).select("picture_id", "fault", "content")
    assert collect_sorted_tuples(quarantined_df) == [
        (f"{index}.jpg", "no_decoder", contents[index]) for index in range(1, 5)
    ]
    assert list(decode_thumbnail_pixels(spark, contents)) == [0]
    assert quarantine_images(
        output, make_thumbnail_files_df(spark, [photo]), strict=True
    ).isEmpty()


def test_read_jpeg_size_rejects_second_image_embedded_in_header():
    with pytest.raises(ValueError):
        read_jpeg_size(
            b"\xff\xd8\xff\xd9\xff\xd8" + bytes(0xFFD8 - 2) + SAMPLE_JPEG[2:]
        )


def test_encoder_failure_on_jpeg_drops_only_affected_video(spark, photo, output):
    class PartiallyFailingEncoder(ColourGridEncoder):
        def encode(self, images):
            return super().encode(images) * [
                [np.nan if len(image) == 2 else 1] for image in images
            ]

    failing_jpeg = encode_with_jvm(spark, GRADIENT_IMAGE[:2])
    videos_df = spark.range(3).selectExpr(
        "string(id) AS video_id", "'a title' AS title"
    )
    positions_df = videos_df.selectExpr(
        "video_id", "9 AS start_position", "1 AS end_position"
    )
    with visual_features(
        positions_df,
        videos_df,
        make_thumbnail_files_df(spark, [photo, failing_jpeg, SAMPLE_PNG]),
        PartiallyFailingEncoder(),
        output,
        strict=True,
    ) as features_df:
        assert collect_sorted_tuples(features_df.select("video_id")) == [("0",), ("2",)]
    assert read_quarantined_rows(spark, output) == [
        ("1.jpg", "encoder_failed", failing_jpeg)
    ]


@skip_if_pillow_installed
def test_duplicates_are_decoded_once_for_any_batch_size_and_temp_files_are_removed(
    spark, photo, counting
):
    contents = [photo + bytes(length) for length in range(12)] + [photo] * 300
    checkpointed_df = checkpoint_columns(
        thumbnails.encode_files(make_thumbnail_files_df(spark, contents))
    )
    batched_df = decode_with_fallback(
        checkpointed_df,
        counting,
        source=ImageSource(files_per_folder=50, folders_per_wave=2),
    )
    assert len(counting.tally.read_text()) == 12
    assert batched_df.filter(
        "refusal IS NULL AND image_emb IS NOT NULL"
    ).count() == len(contents)
    assert_same_rows(batched_df, decode_with_fallback(checkpointed_df))
    assert (
        decode_with_fallback(checkpointed_df, source=ImageSource(max_pixels=1))
        .filter("refusal IS NULL")
        .isEmpty()
    )
    assert not list(Path(urlparse(checkpoint_folder(spark)).path).glob("pictures-*"))


def test_thumbnail_embeddings_are_written_once_without_precision_loss(
    spark, tmp_path, output, photo
):
    def get_bytes_written() -> int:
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesWritten")

    class HighDimensionalEncoder:
        name, width = "wide", 10_000

        def encode(self, images):
            return [
                np.random.default_rng(len(image)).random(self.width, np.float32)
                for image in images
            ]

    rgb_images = [random_uint8_array(height, 2, 3) for height in range(1, 41)]
    make_thumbnail_files_df(
        spark, [*map(png, rgb_images), photo, b"junk"]
    ).write.parquet(table_path(str(tmp_path), "thumbnail_files"))
    bytes_before = get_bytes_written()
    embeddings_df = write_thumbnail_embeddings(
        spark, str(tmp_path), output, HighDimensionalEncoder()
    )
    assert (
        get_bytes_written() - bytes_before
        < 7 * len(rgb_images) * HighDimensionalEncoder.width
    )
    expected = [
        (str(index), vector.tolist())
        for index, vector in enumerate(
            HighDimensionalEncoder().encode([*rgb_images, GRADIENT_IMAGE])
        )
    ]
    assert sorted(map(tuple, embeddings_df.collect())) == sorted(expected)
    assert read_quarantined_rows(spark, output) == [("41.jpg", "damaged", b"junk")]
