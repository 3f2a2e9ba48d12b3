"""Helpers to generate test images and decode them independently of the library under test."""

import struct
import zlib

import numpy as np


def make_smooth_image(height, width):
    y, x = np.mgrid[:height, :width]
    return np.dstack(
        [128 + 120 * np.sin(x / 5), 255 * y / height, 255 * ((x // 8 + y // 8) % 2)]
    ).astype(np.uint8)


def build_png_bytes(
    width, height, bit_depth, colour_type, filtered_scanlines, extra_chunks=()
):
    header = struct.pack(">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, 0)
    chunks = [
        (b"IHDR", header),
        *extra_chunks,
        (b"IDAT", zlib.compress(filtered_scanlines)),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks
    )


def encode_png(pixels):
    height, width, channels = pixels.shape
    return build_png_bytes(
        width,
        height,
        8,
        2 if channels == 3 else 0,
        b"".join(b"\0" + row.tobytes() for row in pixels),
    )


def encode_with_jvm(spark, pixels, file_format, progressive):
    java = spark._jvm.java
    imageio = spark._jvm.javax.imageio
    image = imageio.ImageIO.read(java.io.ByteArrayInputStream(encode_png(pixels)))
    writer = imageio.ImageIO.getImageWritersByFormatName(file_format)
    buffer = java.io.ByteArrayOutputStream()
    writer = spark._jvm.org.apache.commons.collections4.IteratorUtils.first(writer)
    options = writer.getDefaultWriteParam()
    stream = imageio.stream.MemoryCacheImageOutputStream(buffer)
    options.setProgressiveMode(int(progressive))
    writer.setOutput(stream)
    writer.write(None, imageio.IIOImage(image, None, None), options)
    stream.close()
    return bytes(buffer.toByteArray())


def decode_with_spark(spark, files, tmp_dir):
    """Decode files with Spark's image data source and return their RGB pixels by name, skipping unreadable files."""
    names = list(files)
    for index, name in enumerate(names):
        (tmp_dir / str(index)).write_bytes(files[name])
    decoded = {}
    for image in (
        spark.read.format("image")
        .load(str(tmp_dir), dropInvalid=True)
        .select("image.*")
        .collect()
    ):
        pixels = np.frombuffer(image.data, np.uint8).reshape(
            image.height, image.width, image.nChannels
        )
        decoded[names[int(image.origin.rsplit("/", 1)[1])]] = pixels[
            ..., [2, 1, 0] if image.nChannels > 1 else [0] * 3
        ]
    return decoded
