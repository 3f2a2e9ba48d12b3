"""Indexing and preprocessing for a table of image files: ``(file_path, content_type, file_bytes)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.columns import expand_struct_once
from pulsemill.functions.images import IMAGE_SIDE, preprocess_image
from pulsemill.runtime.session import ensure_min_partitions

# The content types that a sender may declare.
ACCEPTED_TYPES = ("image/png", "image/jpeg", "image/jpg")

_LABELLED_PATH = r"\A(train|test)/([^/]+)/[^/]*\.(?i:png|jpe?g)\z"


def is_accepted() -> Column:
    """Check whether a file's declared content type is accepted."""
    return F.coalesce(F.col("content_type").isin(*ACCEPTED_TYPES), F.lit(False))


def filter_labelled_files(files: DataFrame) -> DataFrame:
    """Keep the images at ``train/<class>/<file>`` and ``test/<class>/<file>``, adding ``split`` and ``class_name``."""
    split, class_name = (
        F.regexp_extract("file_path", _LABELLED_PATH, group) for group in (1, 2)
    )
    return files.filter(F.col("file_path").rlike(_LABELLED_PATH)).withColumns(
        {"split": split, "class_name": class_name}
    )


def decode_files(files: DataFrame, side: int = IMAGE_SIDE) -> DataFrame:
    """Replace ``file_bytes`` with ``height``, ``width`` and ``pixels``, which are null for an unreadable file."""
    other_cols = [name for name in files.columns if name != "file_bytes"]
    return files.select(
        *other_cols,
        expand_struct_once(preprocess_image(files.sparkSession, "file_bytes", side)),
    )


def preprocess_images(files: DataFrame, side: int = IMAGE_SIDE) -> DataFrame:
    """Return ``(file_path, height, width, pixels)`` for readable files with an accepted content type."""
    decoded = decode_files(
        ensure_min_partitions(
            files.filter(is_accepted()).select("file_path", "file_bytes")
        ),
        side,
    )
    return decoded.filter(F.isnotnull("pixels"))
