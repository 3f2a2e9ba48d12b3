"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination, mixing and tokenization.

    python corpus_pipeline.py TABLES OUTPUT

TABLES contains ``documents.parquet`` and ``benchmark.parquet``. Each stage checkpoints its output as Parquet for the
next stage to read, so rerunning with the same OUTPUT resumes after the last completed stage.

Every stage processes texts without truncation, accepts null ids and sources, and returns empty output for empty input.
The first four stages pass all columns through unchanged, regardless of their names.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.llm import recipe
from pulsemill.llm.curriculum import build_training_order
from pulsemill.llm.decontamination import drop_contaminated
from pulsemill.llm.repetition import drop_repetitive
from pulsemill.llm.simhash import drop_near_duplicates
from pulsemill.llm.texts import word_count
from pulsemill.llm.token_files import read_token_files, write_token_files
from pulsemill.runtime import files
from pulsemill.runtime.session import build_session, ensure_min_partitions
from pulsemill.runtime.workspace import new_work_folder
from pulsemill.sources.tables import load_table, read_table, table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive or too-short documents, including null and empty ones. Duplicate rows get the same result."""
    return drop_repetitive(ensure_min_partitions(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Exact duplicates share a cluster, and all null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty documents are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each repeated as many times as the curriculum samples it.

    Null and empty texts are excluded, duplicate rows count separately, and position ties are broken by id.
    """
    nested_df = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return build_training_order(
        recipe.plan_corpus_mix(nested_df, word_count("document.text"))
    ).select("document.*")


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Tokenize the documents, write the token files in storage order, and return the token file index.

    A null or empty text is encoded as just the EOS token. Duplicate rows are all written.
    """
    folder = folder or new_work_folder(spark, "tokens")
    write = partial(
        write_token_files,
        docs,
        tokenizer_file=recipe.get_tokenizer_path(),
        end_id=recipe.EOS_TOKEN_ID,
        order=None,
    )
    if not files.exists(spark, folder):
        files.publish(spark, folder, write)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the index of the token files in ``<output_dir>/tokens``.

    ``output_dir`` defaults to a new directory in the shared workspace.
    """
    output_dir = output_dir or new_work_folder(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = table_path(output_dir, name)
        if not files.exists(spark, path):
            stage_kwargs = (
                {"folder": f"{output_dir}/tokens"} if stage is encode_tokens else {}
            )
            files.publish(
                spark, path, stage(spark, docs, sf_dir, **stage_kwargs).write.parquet
            )
        docs = read_table(spark, path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' tables and the token files"
    )
    args = parser.parse_args()
    index_df = run(build_session("corpus pipeline"), args.tables, args.output)
    n_docs, n_tokens = index_df.agg(
        F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))
    ).first()
    print(f"{n_docs} documents and {n_tokens} tokens are in {args.output}/tokens")


if __name__ == "__main__":
    main()
