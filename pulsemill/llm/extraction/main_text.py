"""Train the block labeller on a bounded sample and use it to extract the main text of each page.

The model has roughly 10,000 weights and is shipped in the task closure, so extraction is a map-only transformation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, compress, islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.llm.extraction.blocks import (
    VECTOR_SIZE,
    Block,
    vectorize_blocks,
    extract_leaf_blocks,
)
from pulsemill.llm.extraction.layouts import SyntheticLayout
from pulsemill.llm.extraction.lstm import SequenceLabeller, train_labeller
from pulsemill.llm.texts import map_texts, sample_texts
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.session import ensure_min_partitions
from pulsemill.runtime.workspace import materialize

_EMBEDDING_BATCH_SIZE = 4096
_MAX_SYNTHETIC_ARTICLE_BLOCKS = 40


def fit_block_labeller(
    pages: DataFrame,
    sample_pages: int = 300,
    max_sample_bytes: int = 50_000,
    n_layouts: int = 3600,
    steps: int = 400,
    seed: int = 0,
    html_col: str = "html",
) -> SequenceLabeller:
    """Train a labeller without manual labels, on at most ``sample_pages`` pages of up to ``max_sample_bytes`` each.

    Sampled pages with article markup are used directly as training examples. Executors also render the sampled text
    into about ``n_layouts`` synthetic layouts. Only the vectorized examples are collected to the driver, and training
    is deterministic for the same pages and seed. If the sample is empty, the labeller learns from layout markup alone.
    """
    spark = pages.sparkSession
    raw_sample_df = sample_texts(pages, html_col, sample_pages, seed)
    sample_df = materialize(
        raw_sample_df.filter(F.octet_length("text") <= max_sample_bytes)
    )
    n_sampled = sample_df.count()
    sample_df = (
        sample_df
        if n_sampled
        else create_local_dataframe(spark, [("",)], "text string")
    )
    layouts_per_page = -(-n_layouts // max(n_sampled, 1))
    seeded_df = ensure_min_partitions(sample_df).withColumn(
        "seed", F.xxhash64("text", F.lit(seed))
    )
    examples = seeded_df.mapInArrow(
        partial(_generate_training_examples, layouts_per_page=layouts_per_page),
        "vectors binary, labels binary",
    ).collect()
    sequences = [
        (
            np.frombuffer(vectors, np.float16).reshape(-1, VECTOR_SIZE),
            np.frombuffer(labels, bool),
        )
        for vectors, labels in sorted(examples)
    ]
    return train_labeller(sequences, steps, seed)


def extract_main_text(
    pages: DataFrame, labeller: SequenceLabeller, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column of the blocks classified as article content, in page order and separated by blank lines.

    Pages are never truncated: every block is labelled in the context of the whole page. Null pages and pages with
    no article yield an empty string. Blocks exactly on the decision boundary are excluded. Duplicate rows get
    identical results, empty input gives empty output, and an existing ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text",
        map_texts(html_col, partial(main_texts, labeller=labeller), "string", 2**21),
    )


def main_texts(pages: pa.Array, labeller: SequenceLabeller) -> list[str]:
    """Return the main text of each page in a batch."""
    page_blocks = [extract_leaf_blocks(html) for html in pages.to_pylist()]
    if not any(page_blocks):
        return [""] * len(pages)
    block_batches = batched(chain.from_iterable(page_blocks), _EMBEDDING_BATCH_SIZE)
    embedded = np.vstack(
        [labeller.embed(vectorize_blocks(blocks)) for blocks in block_batches]
    )
    is_main = iter(
        (
            labeller.logits(embedded, np.array([len(blocks) for blocks in page_blocks]))
            > 0
        ).tolist()
    )
    main_blocks = (
        compress(blocks, list(islice(is_main, len(blocks)))) for blocks in page_blocks
    )
    return ["\n\n".join(block.text for block in blocks) for blocks in main_blocks]


def _generate_training_examples(
    batches: Iterator[pa.RecordBatch], layouts_per_page: int
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "vectors": vectorize_blocks(blocks).astype(np.float16).tobytes(),
                    "labels": bytes(labels),
                }
                for blocks, labels in _generate_labelled_pages(
                    row["text"], layouts_per_page, Random(row["seed"])
                )
            ]
        )


def _generate_labelled_pages(
    html: str, n_layouts: int, rng: Random
) -> Iterator[tuple[list[Block], list[bool]]]:
    blocks = extract_leaf_blocks(html)
    is_article = [block.is_marked_as_article for block in blocks]
    if any(is_article):
        yield blocks, is_article
    texts = [
        block.text
        for block in (compress(blocks, is_article) if any(is_article) else blocks)
    ]
    words = " ".join(texts).split() + [str(number) for number in range(20)]
    texts.append(" ".join(rng.choices(words, k=60)) + ".")
    for _ in range(n_layouts):
        n_blocks = rng.randint(
            1, rng.choice((4, 12, 12, _MAX_SYNTHETIC_ARTICLE_BLOCKS))
        )
        layout = SyntheticLayout(rng.choices(texts, k=n_blocks), words, rng)
        layout_blocks = extract_leaf_blocks(layout.html)
        article_texts = set(layout.main_text.split("\n\n"))
        yield layout_blocks, [block.text in article_texts for block in layout_blocks]
