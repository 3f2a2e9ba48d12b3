"""Tests for image decoding and resizing, using synthetic files, some of them deliberately corrupted."""

import random

import numpy as np
import pytest

from pulsemill.functions.images import preprocess_image
from tests.helpers.pictures import (
    decode_with_spark,
    encode_png,
    encode_with_jvm,
    build_png_bytes,
    make_smooth_image,
)
from tests.helpers.tables import evaluate

NOISE_IMAGE = np.random.default_rng(0).integers(0, 256, (11, 11, 3), np.uint8)


def decode(spark, files, size):
    """Decode each file to a ``(size, size, 3)`` RGB array with values from 0 to 255, or ``None`` if unreadable."""
    images = evaluate(spark, "binary", files, preprocess_image(spark, "x", size))
    return [
        image and 255 * np.reshape(image["pixels"], (size, size, 3)) for image in images
    ]


@pytest.fixture(scope="module")
def whole_files(spark):
    return [
        encode_with_jvm(spark, NOISE_IMAGE, fmt, progressive)
        for fmt in ("png", "jpeg")
        for progressive in (0, 1)
    ]


def test_png_decodes_losslessly_with_and_without_interlacing(spark, whole_files):
    assert (
        decode(spark, [encode_png(NOISE_IMAGE), *whole_files[:2]], 11)
        == [pytest.approx(NOISE_IMAGE, abs=1e-4)] * 3
    )


def test_all_colour_types_decode_to_rgb(spark):
    palette = [(b"PLTE", bytes([1, 2, 3, 4, 5, 6])), (b"tRNS", bytes(2))]
    cases = {
        build_png_bytes(1, 1, 8, 0, bytes([0, 100])): [100] * 3,
        build_png_bytes(1, 1, 4, 0, bytes([0, 0x50])): [85] * 3,
        build_png_bytes(1, 1, 16, 0, bytes([0, 128, 128])): [128] * 3,
        build_png_bytes(1, 1, 8, 4, bytes([0, 100, 7])): [100] * 3,
        build_png_bytes(1, 1, 8, 6, bytes([0, 10, 20, 30, 0])): [10, 20, 30],
        build_png_bytes(
            1, 1, 8, 2, bytes([0, 10, 20, 30]), [(b"gAMA", (100_000).to_bytes(4))]
        ): [10, 20, 30],
        build_png_bytes(1, 1, 1, 3, bytes([0, 0x80]), palette): [4, 5, 6],
    }
    assert np.reshape(decode(spark, cases, 1), (-1, 3)) == pytest.approx(
        np.array(list(cases.values()))
    )


def test_jpeg_matches_spark_image_source(spark, tmp_path):
    images = {
        "colour": make_smooth_image(20, 20),
        "gray": make_smooth_image(20, 20)[..., :1],
    }
    files = {
        (name, mode): encode_with_jvm(spark, images[name], "jpeg", mode)
        for name in images
        for mode in (0, 1)
    }
    expected = decode_with_spark(spark, files, tmp_path)
    assert decode(spark, files.values(), 20) == [
        pytest.approx(expected[name], abs=1e-4) for name in files
    ]


def test_resizing_samples_at_pixel_centres(spark):
    wide = encode_png(np.array([[[0], [4]]], np.uint8))
    tall = encode_png(np.arange(16, dtype=np.uint8).reshape(16, 1, 1))
    upsampled, downsampled = decode(spark, [wide, tall], 4)
    assert upsampled[2, :, 0] == pytest.approx([0, 1, 3, 4])
    assert downsampled[:, 2, 0] == pytest.approx([1.5, 5.5, 9.5, 13.5])


def test_truncated_and_unsupported_files_decode_to_null(spark, whole_files):
    truncated = [data[:length] for data in whole_files for length in range(len(data))]
    unsupported = [
        None,
        b"text",
        encode_with_jvm(spark, NOISE_IMAGE, "gif", 0),
        build_png_bytes(2**30, 2**30, 8, 2, bytes(100)),
    ]
    assert all(image is None for image in decode(spark, truncated + unsupported, 1))


def test_corrupted_files_do_not_fail_the_job(spark, whole_files):
    rng = random.Random(0)
    corrupted = [bytearray(data) for data in whole_files for _ in range(100)]
    for data in corrupted:
        data[rng.randrange(len(data))] = rng.randrange(256)
    assert {image is None for image in decode(spark, map(bytes, corrupted), 1)} == {
        False,
        True,
    }
