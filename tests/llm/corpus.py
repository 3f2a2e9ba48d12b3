"""Synthetic text and DataFrame helpers for the corpus tests."""

import re
from itertools import product
from random import Random

from pyspark import TaskContext

from tests.helpers.tables import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
VOCABULARY = [
    "".join(syllables)
    for syllables in product(
        "ba ce di fo gu ha ké li mo nu pä qui ro".split(), repeat=3
    )
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(n_words, seed):
    """Generate synthetic text by sampling the vocabulary with Zipf-like weights that favour earlier words."""
    weights = [1 / (rank + 8) for rank in range(len(VOCABULARY))]
    return " ".join(Random(seed).choices(VOCABULARY, weights, k=n_words))


def documents(spark, texts):
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_clashing_columns(df, *names):
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def fail_first_task_attempt(df):
    """Simulate executor loss by failing each task's first attempt after it has emitted its rows."""

    def yield_then_fail(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise ConnectionError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df):
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
