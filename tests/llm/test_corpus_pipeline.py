"""End-to-end tests for the five pipeline stages, using synthetic documents with a case targeting each stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers.tables import records, create_df
from tests.llm.corpus import generate_text, with_clashing_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text(30, "item")


def write_tables(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, ("web", "web", "books", None)[(doc_id or 0) % 4], None)
        for doc_id, text in texts
    ]
    docs = with_clashing_columns(
        create_df(spark, SCHEMA, rows),
        "kept",
        "key",
        "leaks",
        "size",
        "position",
        "document",
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(
        spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs.columns


def read_stage_rows(output_dir, stage_name):
    return [
        row
        for path in sorted(output_dir.glob(f"{stage_name}.parquet/*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]


def test_pipeline_applies_every_stage_and_resumes_on_rerun(spark, tmp_path):
    clean = [(doc_id, generate_text(60 + doc_id, doc_id)) for doc_id in range(40)] + [
        (40, generate_text(30_000, 40)),
        (None, generate_text(80, "no id")),
    ]
    low_quality = [
        (50, None),
        (51, ""),
        (52, "too short"),
        (53, "again and again " * 40),
    ]
    duplicates = [clean[3], (60, clean[5][1]), (61, f"{clean[40][1]} end")]
    contaminated = [(70, f"{generate_text(70, 'before')} {BENCHMARK_ITEM}")]
    columns = write_tables(
        spark, tmp_path, clean + low_quality + duplicates + contaminated
    )
    output_dir = tmp_path / "output"
    index = records(
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir)).orderBy("start")
    )

    *filtered, mixed = (
        read_stage_rows(output_dir, name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for rows, expected in zip(
        filtered,
        (clean + duplicates + contaminated, clean + contaminated, clean),
        strict=True,
    ):
        assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
            expected
        )
    assert all(list(row) == columns and row in filtered[-1] for row in mixed)
    assert max(Counter(row["doc_id"] for row in mixed).values()) == 2
    assert [row["doc_id"] for row in index] == [row["doc_id"] for row in mixed]

    output_paths = sorted(output_dir.rglob("*"))
    assert (
        records(
            corpus_pipeline.run(spark, str(tmp_path), str(output_dir)).orderBy("start")
        )
        == index
    )
    assert sorted(output_dir.rglob("*")) == output_paths


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("quality_rules", [8, 8, 12, None]),
        ("simhash_near_dedup", [0, 8, 12, None]),
        ("benchmark_decontamination", [0, 4, 8, 8, 12, None]),
        ("source_mixing", [8, 8, 12, None]),
        ("token_output", [0, 4, 8, 8, 12, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, keys):
    texts = [
        (0, None),
        (4, ""),
        (8, generate_text(60, 1)),
        (8, generate_text(60, 1)),
        (12, generate_text(50_000, 2)),
        (None, generate_text(60, 3)),
    ]
    write_tables(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    doc_id_counts = Counter(
        row["doc_id"]
        for row in records(
            dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
        )
    )
    assert (
        Counter(keys)
        <= doc_id_counts
        <= Counter(keys * (2 if name == "source_mixing" else 1))
    )


def test_leak_search_fits_latent_space_on_all_documents(spark, tmp_path, fitted_spaces):
    unique_words = [f"word{doc_id}" for doc_id in range(1500)]
    write_tables(spark, tmp_path, enumerate(unique_words))
    corpus_pipeline.remove_benchmark_leaks(
        spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
    )
    [space] = fitted_spaces
    assert set(space.vocabulary.to_pylist()) == {*unique_words, *BENCHMARK_ITEM.split()}
    assert abs(space.loadings[:-1]).max(axis=1).min() > 1e-3


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
