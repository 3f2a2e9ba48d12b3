"""Text expressions for documents and search records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName, to_column

_HTTP_URL_PATTERN = r"\A(?i)https?://[^/?#\p{IsWhite_Space}]\P{IsWhite_Space}*+\z"


def flatten_text(
    text: ColumnOrName,
    separator: str = " ",
    collapse: bool = True,
    prefix: str = "",
    suffix: str = "",
) -> Column:
    """Replace newlines with ``separator``. With ``collapse``, consecutive newlines produce a single separator."""
    lines = F.split(text, "\n+" if collapse else "\n")
    return F.concat(F.lit(prefix), F.array_join(lines, separator), F.lit(suffix))


def content_hash(text: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 digest of the UTF-8 text. The hash is case- and whitespace-sensitive."""
    return F.md5(text)


def is_http_url(text: ColumnOrName) -> Column:
    """Return whether a string is an HTTP or HTTPS URL with a host and no whitespace. Null returns false."""
    return F.coalesce(to_column(text).rlike(_HTTP_URL_PATTERN), F.lit(False))


def has_flag(flags: ColumnOrName, flag: str) -> Column:
    """Return whether an array contains an exact match for ``flag``. Null arrays and elements never match."""
    return F.coalesce(F.array_contains(flags, flag), F.lit(False))
