"""Building blocks for other column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def literal_array(values: Iterable, element_type: str) -> Column:
    """Return an array literal of any length, including empty. The values are sent to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct expression into its fields, evaluating it only once.

    Unlike ``struct.*`` this is a generator, so a downstream filter on a field cannot make Spark evaluate
    the struct a second time.
    """
    return F.inline(F.array(struct))


def with_pushdown_barrier(name: str, metadata: dict | None = None) -> Column:
    """Select a column and block predicate pushdown through it, so downstream filters use its computed value.

    For a feature vector, pushdown would duplicate the encoding expression, and planning time would double
    with each source column.
    """
    return expand_struct_once(F.struct(F.col(name).alias(name, metadata=metadata)))
