"""Tests for suffix arrays and repetition rules against naive reference implementations."""

from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemill.llm.queries import repetition_quality
from pulsemill.llm.repetition import RepetitionRules, drop_repetitive, score_repetition
from pulsemill.llm.suffix_arrays import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.helpers.tables import records, read_parquet_records, create_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
    split_words,
)


def find_repeated_ngram_positions(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(find_repeated_ngram_positions(words, 3))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
        "covered_fraction": sum(
            len(words[i]) for i in find_repeated_ngram_positions(words, 10)
        )
        / max(len("".join(words)), 1),
    }


def assert_metrics_match_reference(rows, texts):
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert reference_metrics(text).items() <= row.items()
        assert not find_repeated_ngram_positions(
            split_words(text), row["longest_repeat"] + 1
        )
        assert not row["longest_repeat"] or find_repeated_ngram_positions(
            split_words(text), row["longest_repeat"]
        )


@given(st.lists(st.integers(1, 3), max_size=40))
@settings(deadline=None, database=None, derandomize=True)
def test_suffix_array_lcp_and_maximal_repeats_match_brute_force(symbols):
    symbols = [*symbols, 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
    lcp_lengths = [
        len(commonprefix([symbols[i:], symbols[j:]]))
        for i, j in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(np.array(symbols), np.array(suffix_array)).tolist() == [
        0,
        *lcp_lengths,
    ]

    spans = [(start, end) for end in range(len(symbols)) for start in range(end)]
    counts = Counter(tuple(symbols[start:end]) for start, end in spans)
    repeats = {
        (start, end) for start, end in spans if counts[tuple(symbols[start:end])] > 1
    }
    maximal_repeats = sorted(
        (start, end)
        for start, end in repeats
        if not {(start - 1, end), (start, end + 1)} & repeats
    )
    assert list(zip(*find_maximal_repeats(np.array(symbols)))) == maximal_repeats


def test_edge_case_documents_are_scored_independently(spark):
    texts = [None, "", " \n\t\n \n", "a a a a", "x y z", "x y z", generate_text(80, 1)]
    texts.append("é# | b\né# | b\n\n\x0b\n\x0b\nb\r\nb")
    assert_metrics_match_reference(
        records(score_repetition(documents(spark, texts))), texts
    )


def test_thresholds_are_independent_and_allow_boundary_values(spark):
    def build_text_with_repeat(n_repeated, n_unique):
        repeated_words = [f"r{i:04d}" for i in range(n_repeated)]
        return " ".join(
            [*repeated_words, *(f"o{i:04d}" for i in range(n_unique)), *repeated_words]
        )

    texts = [
        build_text_with_repeat(20, 60),
        build_text_with_repeat(20, 59),
        build_text_with_repeat(200, 2000),
        build_text_with_repeat(201, 2000),
        build_text_with_repeat(0, 49),
    ]
    rows = records(score_repetition(documents(spark, texts)).orderBy("doc_id"))
    assert [row["base_failed"] for row in rows] == [False, False, False, False, True]
    assert [row["kept"] for row in rows] == [True, False, True, False, False]
    assert (
        drop_repetitive(
            documents(spark, texts), RepetitionRules(max_repeat_words=300)
        ).count()
        == 3
    )


def test_long_text_is_scored_without_truncation(spark):
    row = score_repetition(documents(spark, ["ab " * 300_000 + "end"])).first()
    assert (row.n_words, row.n_repeat_words, row.longest_repeat, row.kept) == (
        300_001,
        300_000,
        299_999,
        False,
    )


def test_filter_preserves_duplicate_rows_null_ids_and_columns_without_shuffle(spark):
    input_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (1, generate_text(60, 1)),
            (1, generate_text(60, 1)),
            (None, generate_text(60, 2)),
            (2, None),
        ],
    )
    docs_df = with_clashing_columns(input_df, "kept", "n_words")
    assert records(drop_repetitive(docs_df)) == records(docs_df)[:3]
    assert "Exchange" not in get_physical_plan(drop_repetitive(docs_df))
    assert [row["kept"] for row in records(score_repetition(docs_df))] == [
        True,
        True,
        True,
        False,
    ]
    assert score_repetition(documents(spark, [])).count() == 0


def test_repetition_query_matches_reference(spark, small_data_dir):
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in read_parquet_records(small_data_dir, "documents")
    }
    assert_metrics_match_reference(
        records(repetition_quality(spark, small_data_dir)), texts_by_id
    )
