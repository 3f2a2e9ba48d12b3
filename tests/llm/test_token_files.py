"""Tests for token files, using whole-text tokenization as the reference."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulsemill.llm import recipe, tokenizing
from pulsemill.llm.queries import token_file_index
from pulsemill.llm.token_files import read_token_files, write_token_files
from tests.helpers.tables import (
    records,
    read_parquet_records,
    create_df,
    collect_tuples,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    fail_first_task_attempt,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = "Été STRAßE Дом İ ΟΔΟΣ J \u030c \u0338 's ' ! ., < = 12 <|endoftext|> <|ENDOFTEXT|> 語 🙂 \0".split(
    " "
)
FRAGMENTS += [" ", "\n", "\u00a0", "\u2028", "\x1c", "\x0b"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(recipe.get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.TokenEncoder(
        Path(recipe.get_tokenizer_path()).read_text("utf-8"), recipe.EOS_TOKEN_ID
    )


def reference_token_ids(tokenizer, text, end_id=recipe.EOS_TOKEN_ID):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def read_document_token_ids(spark, token_dir):
    rows = sorted(
        records(read_token_files(spark, str(token_dir))), key=lambda row: row["start"]
    )
    assert [row["start"] for row in rows] == list(
        accumulate((row["n_tokens"] for row in rows), initial=0)
    )[:-1]
    return [(row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in rows]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_per_word_encoding_matches_whole_text_encoding(tokenizer, encoder, texts):
    token_ids, token_counts = encoder.encode(pa.array(texts))
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert (token_ids.tolist(), token_counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_word_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 3)
    for text in (generate_text(50, 1), generate_text(50, 2) + "!"):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
            tokenizer, text
        )


def test_edge_case_rows_round_trip_in_key_order_and_support_memmap(
    spark, tokenizer, tmp_path
):
    rows = [
        (None, "no id"),
        (-5, None),
        (2, ""),
        (3, "Twice."),
        (3, "Twice."),
        (7, generate_text(200_000, 1)),
        (2**40, "far"),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows[::-1]), "key", "run", "place"
    ).repartition(3)
    shards_df = write_token_files(
        docs_df, str(tmp_path / "a b"), recipe.get_tokenizer_path(), recipe.EOS_TOKEN_ID
    )
    expected = [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert read_document_token_ids(spark, tmp_path / "a b") == expected

    assert shards_df.count() > 1
    for shard in records(shards_df):
        token_ids = np.memmap(tmp_path / "a b" / f"{shard['shard']}.bin", "<u2", "r")
        offsets = np.memmap(tmp_path / "a b" / f"{shard['shard']}.idx", "<u8", "r")
        assert token_ids[: offsets[1]].tolist() == expected[shard["first_doc"]][1]
        assert offsets[-1] == len(token_ids) == shard["n_tokens"]
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df,
            str(tmp_path / "a b"),
            recipe.get_tokenizer_path(),
            recipe.EOS_TOKEN_ID,
        )


def test_preserves_input_order_with_custom_tokenizer_and_32_bit_ids(spark, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [generate_text(1 + 37 * i % 200, i) for i in range(60)]
    docs_df = documents(spark, texts).selectExpr("*", "-doc_id AS place")
    docs_df.repartitionByRange(12, "place").sortWithinPartitions("place").write.parquet(
        str(tmp_path / "sorted")
    )
    write_token_files(
        spark.read.parquet(str(tmp_path / "sorted")),
        str(tmp_path / "ids"),
        tokenizer_path,
        70_000,
        order=None,
    )
    byte_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, reference_token_ids(byte_tokenizer, text, 70_000))
        for doc_id, text in enumerate(texts)
    ]
    assert read_document_token_ids(spark, tmp_path / "ids") == expected[::-1]


def test_retried_tasks_write_each_document_exactly_once(spark, tokenizer, tmp_path):
    docs_df = spark.range(6000, numPartitions=2).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    write_token_files(
        fail_first_task_attempt(docs_df),
        str(tmp_path / "ids"),
        recipe.get_tokenizer_path(),
        recipe.EOS_TOKEN_ID,
        order=None,
    )
    assert read_document_token_ids(spark, tmp_path / "ids") == [
        (doc_id, reference_token_ids(tokenizer, str(doc_id))) for doc_id in range(6000)
    ]


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path / "ids"), recipe.get_tokenizer_path(), 1
        ).count()
        == 0
    )
    assert read_document_token_ids(spark, tmp_path / "ids") == []


def test_token_index_query_matches_reference_for_every_document(
    spark, small_data_dir, tokenizer
):
    expected = []
    offset = 0
    for document in sorted(
        read_parquet_records(small_data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = np.array(reference_token_ids(tokenizer, document["text"]), "<u4")
        expected.append(
            (document["doc_id"], offset, len(token_ids), zlib.crc32(token_ids))
        )
        offset += len(token_ids)
    assert sorted(collect_tuples(token_file_index(spark, small_data_dir))) == expected
