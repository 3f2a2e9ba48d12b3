"""Image decoding and preprocessing in the executor JVM.

Spark's image data source decodes files but not binary columns, and writing one file per row would
not scale. ``PrepareImage.java`` passes the column to the same decoder, Java's ImageIO.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName
from pulsemill.runtime.java_functions import register_java_source

IMAGE_SIDE = 32

# PNG and JPEG magic bytes, and the chunk that terminates a PNG file.
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_JPEG_SIGNATURE = b"\xff\xd8\xff"
_PNG_IEND_CHUNK = b"\0\0\0\0IEND\xaeB`\x82"


def preprocess_image(
    spark: SparkSession, file_bytes: ColumnOrName, size: int = IMAGE_SIDE
) -> Column:
    """Decode an image into a struct of its original ``height`` and ``width`` and its resized ``pixels``.

    Returns null unless the input is a complete PNG or JPEG. ``pixels`` holds the ``size`` by ``size`` image as
    row-major RGB values in ``[0, 1]``. The alpha channel is dropped without blending. A ``size`` of 0 only
    validates the file and reads its dimensions.
    """
    source = (
        resources.files(__package__).joinpath("PrepareImage.java").read_text("utf-8")
    )
    udf_name = register_java_source(
        spark,
        "pulsemill.PrepareImage",
        source,
        "height int, width int, pixels array<float>",
    )
    is_png = F.startswith(file_bytes, F.lit(_PNG_SIGNATURE)) & F.contains(
        file_bytes, F.lit(_PNG_IEND_CHUNK)
    )
    file_format = F.when(is_png, "png").when(
        F.startswith(file_bytes, F.lit(_JPEG_SIGNATURE)), "jpeg"
    )
    return F.call_udf(udf_name, file_bytes, file_format, F.lit(size))
