import sys
import tracemalloc
from types import SimpleNamespace
from unittest.mock import MagicMock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.awkward import MALFORMED_IMAGES, SAMPLE_JPEG
from tests.building import random_uint8_array, png, make_png_file
from trendspark.encoders import pixels, pretrained
from trendspark.encoders.base import ColourGridEncoder, HashedWordEncoder
from trendspark.encoders.validity import ImageFault
from trendspark.functions.embeddings import embed_title


def decode_images(*contents):
    return [image for batch in pixels.decode_batches(contents) for image in batch]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 9),
    st.integers(1, 9),
    st.integers(1, 4),
    st.lists(st.integers(0, 4), min_size=1),
    st.integers(0),
)
def test_every_colour_type_and_filter_round_trips(
    height, width, channels, filters, seed
):
    samples = random_uint8_array(height, width, channels, seed=seed)
    expected = samples[..., [0, 0, 0] if channels < 3 else [0, 1, 2]]
    for image in decode_images(
        png(samples, filters), png(samples, filters[::-1]), png(samples)
    ):
        np.testing.assert_array_equal(image, expected)


def test_palettes_are_looked_up_per_image():
    indexes = random_uint8_array(4, 5, 1, below=7)
    palettes = [random_uint8_array(7, 3, seed=seed) for seed in (1, 2)]
    for image, palette in zip(
        decode_images(*(png(indexes, [4], palette) for palette in palettes)), palettes
    ):
        np.testing.assert_array_equal(image, palette[indexes[..., 0]])


def test_corrupt_files_are_reported_as_damaged():
    # These files are deliberately corrupted.
    valid_png = png(random_uint8_array(3, 3, 3))
    truncated = [valid_png[:length] for length in range(len(valid_png))]
    bit_flipped = [
        valid_png[:offset] + bytes([valid_png[offset] ^ 1]) + valid_png[offset + 1 :]
        for offset in range(len(valid_png))
    ]
    inconsistent = [
        make_png_file(1, 2, 0, b"\0\0"),
        make_png_file(1, 1, 0, b"\0\0\0\0"),
        make_png_file(1, 1, 0, b"\5\0"),
        make_png_file(0, 1, 0, b"\0"),
        make_png_file(1, 1, 5, b"\0\0"),
        make_png_file(1, 1, 3, b"\0\0"),
        make_png_file(1, 1, 3, b"\0\1", palette=b"abc"),
        make_png_file(100_000, 100_000, 0, b"\0"),
    ]
    *faults, valid_image = decode_images(
        None,
        b"<html></html>",
        *truncated,
        *bit_flipped,
        *inconsistent,
        *MALFORMED_IMAGES,
        valid_png,
    )
    assert all(fault is ImageFault.DAMAGED for fault in faults)
    assert valid_image.shape == (3, 3, 3)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sampled_from([png(random_uint8_array(2, 2, 3)), SAMPLE_JPEG, b"GIF89a"]),
    st.integers(0, 90),
    st.binary(),
    st.integers(0, 90),
)
def test_decoding_arbitrary_bytes_does_not_raise(content, start, random_bytes, end):
    assert len(decode_images(content[:start] + random_bytes + content[end:])) == 1


@settings(deadline=None, database=None, max_examples=500)
@given(
    *[st.integers(0, 3) | st.integers(0, 2**32 - 1)] * 2,
    st.integers(0, 7),
    st.binary(),
    st.binary(),
    st.booleans(),
)
def test_decoding_arbitrary_png_headers_does_not_raise(
    width, height, colour_type, scanlines, palette, interlaced
):
    files = [
        make_png_file(
            width, height, colour_type, scanlines, palette, bit_depth, interlaced
        )
        for bit_depth in (1, 8, 16)
    ]
    assert len(decode_images(*files)) == 3


def test_jpeg_decoding_is_delegated_to_pillow(monkeypatch):
    # Pillow is mocked, so no real decoder runs.
    mock_image = MagicMock(width=2, height=1)
    mock_image.__enter__.return_value = mock_image
    mock_image.convert.return_value = random_uint8_array(1, 2, 3)
    mock_open = MagicMock(side_effect=[mock_image, OSError, IndexError, OverflowError])
    mock_image_module = SimpleNamespace(
        open=mock_open, DecompressionBombError=OverflowError
    )
    monkeypatch.setitem(sys.modules, "PIL", SimpleNamespace(Image=mock_image_module))
    decoded_image, *faults = decode_images(*[SAMPLE_JPEG] * 4)
    np.testing.assert_array_equal(decoded_image, random_uint8_array(1, 2, 3))
    assert faults == [ImageFault.DAMAGED, ImageFault.DAMAGED, ImageFault.TOO_LARGE]


def test_no_decoder_is_reported_only_for_intact_images(monkeypatch):
    monkeypatch.setitem(sys.modules, "PIL", None)
    # An interlaced 3 x 3 image has 6 scanlines across all passes, and nine 1-bit pixels occupy 2 bytes.
    png_specs = [(3, 3, 15, 8, True), (9, 2, 6, 1, False), (1, 1, 3, 16, False)]
    for size_delta, fault in (
        (0, ImageFault.NO_DECODER),
        (1, ImageFault.DAMAGED),
        (-1, ImageFault.DAMAGED),
    ):
        files = (
            make_png_file(
                width, height, 0, bytes(size + size_delta), b"", bit_depth, interlaced
            )
            for width, height, size, bit_depth, interlaced in png_specs
        )
        assert decode_images(*files) == [fault] * 3
    assert decode_images(SAMPLE_JPEG, b"GIF89a") == [ImageFault.NO_DECODER] * 2
    assert set(
        decode_images(*(SAMPLE_JPEG[:length] for length in range(len(SAMPLE_JPEG))))
    ) == {ImageFault.DAMAGED}


def test_validation_precedes_size_check_and_uses_bounded_memory(monkeypatch):
    scanlines = bytes(8002 * 8000)
    large_png = make_png_file(8001, 8000, 0, scanlines)
    bad_last_row_png = make_png_file(8001, 8001, 0, scanlines + b"\5" * 8002)
    assert decode_images(large_png)[0].shape == (8000, 8001, 3)
    monkeypatch.setattr(pixels, "MAX_PICTURE_BYTES", 10**8)
    tracemalloc.start()
    faults = decode_images(
        large_png, bad_last_row_png, make_png_file(1, 70_000, 0, bytes(140_000))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert faults == [ImageFault.TOO_LARGE, ImageFault.DAMAGED, ImageFault.TOO_LARGE]
    assert peak_bytes < 8 * 2**20


def test_batches_are_bounded_and_preserve_order(monkeypatch):
    monkeypatch.setattr(pixels, "BATCH_BYTES", 100)
    images = [random_uint8_array(4, 4, 3, seed=seed) for seed in range(5)]
    batches = list(pixels.decode_batches(map(png, images)))
    assert [len(batch) for batch in batches] == [2, 2, 1]
    np.testing.assert_array_equal(
        [image for batch in batches for image in batch], images
    )


def test_colour_grid_handles_uneven_and_empty_cells():
    images = [
        random_uint8_array(*shape, 3, seed=seed)
        for seed, shape in enumerate([(1, 1), (3, 7), (18, 32), (3, 7), (5, 2)])
    ]
    np.testing.assert_allclose(
        ColourGridEncoder().encode(images), list(map(brute_force.image_vector, images))
    )


def test_hashed_word_encoder_averages_first_512_words():
    titles = ["a", "a b a", " ".join(map(str, range(600)))]
    np.testing.assert_allclose(
        HashedWordEncoder().encode(titles), list(map(brute_force.title_vector, titles))
    )


def test_large_arrow_batch_is_encoded_in_chunks(spark):
    class EchoEncoder:
        name, width = "echo", 2

        def encode(self, titles):
            return np.array([(int(title), len(titles)) for title in titles])

    titles_df = spark.range(3000, numPartitions=1).selectExpr(
        "string(nullif(id, 2000)) AS title"
    )
    vectors = [
        vector
        for (vector,) in titles_df.select(embed_title("title", EchoEncoder())).collect()
    ]
    assert [vector and vector[0] for vector in vectors] == [
        None if n == 2000 else n for n in range(3000)
    ]
    assert max(vector[1] for vector in vectors if vector) == 1024


def test_long_titles_use_smaller_inference_batches(monkeypatch):
    batch_shapes = []

    def mock_run(_, inputs):
        batch_shapes.append(inputs["input_ids"].shape)
        return [inputs["input_ids"][..., None]]

    mock_network = SimpleNamespace(
        run=mock_run, get_inputs=lambda: [SimpleNamespace(name="input_ids")]
    )
    mock_tokenizer = SimpleNamespace(
        encode=lambda title: SimpleNamespace(ids=[len(title)] * len(title))
    )
    monkeypatch.setattr(pretrained, "_network", lambda *_: mock_network)
    monkeypatch.setattr(pretrained, "_tokenizer", lambda _: mock_tokenizer)
    lengths = [512] * 10 + [5] * 70
    vectors = pretrained.PretrainedTitleEncoder("", "", width=1).encode(
        ["a" * length for length in lengths]
    )
    assert vectors.ravel().tolist() == lengths
    assert batch_shapes == [(64, 5), (8, 512), (8, 512)]
