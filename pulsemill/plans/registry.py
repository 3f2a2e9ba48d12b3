"""Finding the queries and their equivalent SQL."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from pulsemill import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every query by name."""
    subjects = [
        found.name for found in pkgutil.iter_modules(plans.__path__) if found.ispkg
    ]
    modules = [
        import_module(f"{plans.__name__}.{subject}.queries") for subject in subjects
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB statement that gives a query's result, if it has one.

    ``${name}`` in a statement stands for the statement of that name in the same folder.
    """
    folder = resources.files(inspect.getmodule(query).__package__)

    def read(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda found: read(found[1]),
            (folder / f"{name}.sql").read_text("utf-8"),
        )

    return (
        read(query.__name__) if (folder / f"{query.__name__}.sql").is_file() else None
    )
