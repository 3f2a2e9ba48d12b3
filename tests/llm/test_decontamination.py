"""Tests for decontamination, using benchmark leaks injected into synthetic documents."""

from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemill.llm import decontamination, latent_space
from pulsemill.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    lcs_length,
)
from pulsemill.llm.latent_space import (
    Passages,
    fit_latent_spaces,
    tokenize_terms,
    materialize_corpus,
)
from pulsemill.llm.queries import benchmark_leaks
from tests.helpers.tables import records, read_parquet_records, create_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    VOCABULARY,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    generate_text(15 + 2 * item_id, f"item {item_id}") for item_id in range(40)
]
LEAK_SEARCH = LeakSearchConfig()


def make_contaminated_text(passage, seed):
    return f"{generate_text(Random(seed).randrange(200), f'before {seed}')} {passage} {generate_text(90, f'after {seed}')}"


def collect_leaked_item_ids(leaks_df):
    return [
        [leak["item_id"] for leak in row["leaks"]]
        for row in records(leaks_df.orderBy("doc_id"))
    ]


@given(
    st.lists(st.integers(0, 3), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
@settings(deadline=None, database=None, derandomize=True)
def test_lcs_length_matches_dynamic_programming_reference(item, region):
    lengths = np.zeros((len(item) + 1, len(region) + 1), int)
    for i, j in np.ndindex(len(item), len(region)):
        lengths[i + 1, j + 1] = (
            lengths[i, j] + 1
            if item[i] == region[j]
            else max(lengths[i, j + 1], lengths[i + 1, j])
        )
    assert lcs_length(item, region) == lengths[-1, -1]


def test_tokenization_ignores_case_and_punctuation():
    terms, text_indices = tokenize_terms(
        pa.array(["x", "«Été», it’s 2+2…", "", "日本 ok"])[1:]
    )
    assert terms.to_pylist() == ["été", "it", "s", "2", "2", "日", "本", "ok"]
    assert text_indices.tolist() == [0] * 5 + [2] * 3


def test_randomized_svd_captures_nearly_as_much_energy_as_exact_svd(spark):
    texts = [generate_text(64, seed) for seed in range(100)]
    docs = documents(spark, texts)
    [space] = fit_latent_spaces(
        materialize_corpus(docs, 300), [pa.array(BENCHMARK_ITEMS[:10])], [20], seed=0
    )

    def build_tfidf_matrix(input_texts):
        passages = Passages(pa.array(input_texts), space.vocabulary)
        passage_terms = [
            passages.strides[start : start + 2].ravel() for start in passages.starts
        ]
        counts = [
            np.bincount(term_ids, minlength=len(space.idf))
            for term_ids in passage_terms
        ]
        rows = counts * space.idf
        return rows / np.linalg.norm(rows, axis=1, keepdims=True) / np.sqrt(len(rows))

    matrix = np.vstack(
        [build_tfidf_matrix(texts), build_tfidf_matrix(BENCHMARK_ITEMS[:10])]
    )[:, :-1]
    components = space.loadings[:-1] / space.idf[:-1, None]
    assert components.T @ components == pytest.approx(np.eye(20), abs=1e-4)
    assert (
        np.square(matrix @ components).sum()
        > 0.97 * np.square(np.linalg.svdvals(matrix)[:20]).sum()
    )


def test_vocabulary_and_svd_are_fitted_on_all_passages(
    spark, monkeypatch, fitted_spaces
):
    texts = [
        *(generate_text(seed % 70, seed) for seed in range(3000)),
        generate_text(140_000, "longer than one step"),
    ]
    config = LeakSearchConfig(rank=10, common_terms=150)
    # Randomized SVD is exact when the basis has as many dimensions as the vocabulary.
    monkeypatch.setattr(latent_space, "_OVERSAMPLING", 200)
    find_leaks(
        documents(spark, texts),
        create_df(spark, ITEM_SCHEMA, [(0, BENCHMARK_ITEMS[9])]),
        config,
    )
    [space] = fitted_spaces

    term_counts = Counter(" ".join(texts).split())
    top_terms = sorted(term_counts, key=lambda term: (-term_counts[term], term))[:150]
    assert set(space.vocabulary.to_pylist()) == {
        *top_terms,
        *BENCHMARK_ITEMS[9].split(),
    }

    def compute_mean_gram_matrix(input_texts):
        passages = Passages(pa.array(input_texts), space.vocabulary)
        passage_terms = [
            passages.strides[start : start + 2].ravel() for start in passages.starts
        ]
        rows = [
            np.bincount(term_ids, minlength=len(space.idf))
            for term_ids in passage_terms
        ] * space.idf
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        return (rows.T @ rows / len(rows))[:-1, :-1]

    exact = np.linalg.eigh(
        compute_mean_gram_matrix(texts)
        + compute_mean_gram_matrix([BENCHMARK_ITEMS[9], ""])
    ).eigenvectors[:, -10:]
    components = space.loadings[:-1] / space.idf[:-1, None]
    assert components @ components.T == pytest.approx(exact @ exact.T, abs=1e-4)


def test_hash_collisions_among_rare_terms_do_not_displace_frequent_term(spark):
    # The three terms for each letter have the same character bigrams, so they hash to the same bucket.
    rare_terms = [
        f"{letter}a{suffix}"
        for letter in "xyz"
        for suffix in ("bacada", "cadaba", "dabaca")
    ]
    assert materialize_corpus(
        documents(spark, [*rare_terms, "twice", "Twice", None]), 1
    ).common_terms == ["twice"]


def test_detects_copies_and_paraphrases_without_false_positives(spark):
    def paraphrase(item):
        words = item.split()
        rng = Random(item)
        for index in rng.sample(range(len(words)), len(words) // 5):
            words[index] = rng.choice(VOCABULARY)
        return (
            " ".join([*words[:4], "in other words", *words[4:]])
            .upper()
            .replace(" ", ", ", 3)
        )

    passages = [
        *BENCHMARK_ITEMS,
        *map(paraphrase, BENCHMARK_ITEMS),
        *(" ".join(item.split()[::-1]) for item in BENCHMARK_ITEMS),
        *[""] * 200,
    ]
    docs = documents(
        spark,
        [
            make_contaminated_text(passage, seed)
            for seed, passage in enumerate(passages)
        ],
    )
    leaked_ids = collect_leaked_item_ids(
        find_leaks(
            docs, create_df(spark, ITEM_SCHEMA, enumerate(BENCHMARK_ITEMS)), LEAK_SEARCH
        )
    )
    assert leaked_ids[:40] == [[item_id] for item_id in range(40)]
    assert (
        sum(item_ids == [item_id] for item_id, item_ids in enumerate(leaked_ids[40:80]))
        >= 38
    )
    assert not any(leaked_ids[80:])


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = "Which river flows through the old capital of the kingdom and into the northern salt lake"
    benchmark = create_df(
        spark,
        f"{ITEM_SCHEMA}, answer string",
        [(1, question, "Verrand"), (2, BENCHMARK_ITEMS[0], None)],
    )
    paraphrase = "What river runs through the former capital of the kingdom, then into a northern salt sea?"
    passages = [
        f"{paraphrase} The Verrand.",
        f"{paraphrase} Nobody knows.",
        *[""] * 200,
    ]
    docs = documents(
        spark,
        [
            make_contaminated_text(passage, seed)
            for seed, passage in enumerate(passages)
        ],
    )
    assert collect_leaked_item_ids(find_leaks(docs, benchmark, LEAK_SEARCH)) == [
        [1],
        *[[]] * 201,
    ]


def test_flags_long_item_excerpts_but_not_short_phrases_or_shuffled_words(spark):
    words = generate_text(900, "reading passage").split()
    excerpts = [words[start : start + 80] for start in range(0, 821, 41)]
    negatives = [
        *(part[:20] for part in excerpts),
        *(Random(0).sample(part, 80) for part in excerpts),
        *[[]] * 100,
    ]
    docs = documents(
        spark,
        [
            make_contaminated_text(" ".join(part), seed)
            for seed, part in enumerate(excerpts + negatives)
        ],
    )
    leaked_ids = collect_leaked_item_ids(
        find_leaks(
            docs, create_df(spark, ITEM_SCHEMA, [(7, " ".join(words))]), LEAK_SEARCH
        )
    )
    assert leaked_ids == [[7]] * len(excerpts) + [[]] * len(negatives)


def test_flags_partial_quotes_regardless_of_item_length(spark):
    sizes = [(59, 25), (900, 40), (900, 24), (30, 15), (16, 8)]
    items = [
        generate_text(n_words, f"quoted {item_id}").split()
        for item_id, (n_words, _) in enumerate(sizes)
    ]
    quotes = [
        (item_id, items[item_id][start : start + length])
        for item_id, (n_words, length) in enumerate(sizes)
        for start in np.linspace(0, n_words - length, 9, dtype=int)
    ]
    texts = [
        make_contaminated_text(" ".join(quote), seed)
        for seed, (_, quote) in enumerate(quotes)
    ]
    benchmark = create_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    leaks_df = find_leaks(
        documents(spark, [*texts, *(generate_text(200, seed) for seed in range(100))]),
        benchmark,
        LEAK_SEARCH,
    )
    assert (
        collect_leaked_item_ids(leaks_df)
        == [[item_id] for item_id, _ in quotes] + [[]] * 100
    )


def test_flags_lightly_edited_excerpt_but_not_quote_split_across_documents(spark):
    words = generate_text(300, "reading passage").split()
    edited_excerpt = [
        "other" if index % 12 == 11 else word
        for index, word in enumerate(words[100:140])
    ]
    halves = [" ".join(words[:16]), " ".join(words[16:32])] * 10
    texts = [
        make_contaminated_text(" ".join(edited_excerpt), 0),
        *halves,
        *(generate_text(200, seed) for seed in range(100)),
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        create_df(spark, ITEM_SCHEMA, [(7, " ".join(words))]),
        LEAK_SEARCH,
    )
    assert collect_leaked_item_ids(leaks_df) == [[7]] + [[]] * 120


def test_detects_short_item_in_corpus_of_near_duplicates(spark):
    item = generate_text(7, "short")
    docs = documents(
        spark, [f"{make_contaminated_text(item, 3)} {doc_id}" for doc_id in range(20)]
    )
    assert (
        collect_leaked_item_ids(
            find_leaks(docs, create_df(spark, ITEM_SCHEMA, [(1, item)]), LEAK_SEARCH)
        )
        == [[1]] * 20
    )


@pytest.mark.parametrize("blocks_per_pass", [1, 8])
def test_handles_edge_case_rows_with_multi_block_benchmark(
    spark, monkeypatch, blocks_per_pass
):
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", blocks_per_pass)
    long_item = generate_text(3000, "long")
    items = [
        (0, BENCHMARK_ITEMS[0]),
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (2, None),
        (3, ""),
        (4, VOCABULARY[0]),
        (5, long_item),
    ]
    texts = [
        None,
        "",
        f"{generate_text(100_000, 1)} {BENCHMARK_ITEMS[0]}",
        BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[1],
        f"{long_item} {BENCHMARK_ITEMS[0]}",
        generate_text(99, 2),
    ]
    docs = with_clashing_columns(documents(spark, texts), "leaks", "row")
    leaks_df = find_leaks(
        docs,
        create_df(spark, ITEM_SCHEMA, items),
        replace(LEAK_SEARCH, block_bytes=12_000),
    )
    assert collect_leaked_item_ids(leaks_df) == [
        [],
        [],
        [0],
        [None],
        [None],
        [0, 5],
        [],
    ]
    assert leaks_df.columns == ["doc_id", "text", "row", "a.b", "leaks"]


def test_multiple_blocks_do_not_add_corpus_scans(spark):
    source_df = documents(
        spark,
        [
            make_contaminated_text(item, seed)
            for seed, item in enumerate(BENCHMARK_ITEMS)
        ],
    )

    def count_rows_read(block_bytes):
        rows_read = spark.sparkContext.accumulator(0)

        def count_batch_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        docs = source_df.mapInArrow(count_batch_rows, source_df.schema)
        config = replace(LEAK_SEARCH, block_bytes=block_bytes)
        rows = records(
            find_leaks(
                docs, create_df(spark, ITEM_SCHEMA, enumerate(BENCHMARK_ITEMS)), config
            )
        )
        assert all(
            [leak["item_id"] for leak in row["leaks"]] == [row["doc_id"]]
            for row in rows
        )
        return rows_read.value

    assert count_rows_read(8000) == count_rows_read(2**20) > 0


def test_drop_contaminated_preserves_columns_avoids_shuffle_and_handles_empty_tables(
    spark,
):
    benchmark = create_df(spark, ITEM_SCHEMA, [(0, BENCHMARK_ITEMS[0])])
    docs = with_clashing_columns(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [(None, None), (1, make_contaminated_text(BENCHMARK_ITEMS[0], 1))],
        ),
        "leaks",
    )
    clean_df = drop_contaminated(docs, benchmark, LEAK_SEARCH)
    assert records(clean_df) == records(docs)[:1]
    assert "Exchange" not in get_physical_plan(clean_df)
    assert drop_contaminated(docs, benchmark.limit(0), LEAK_SEARCH).count() == 2
    assert drop_contaminated(documents(spark, []), benchmark, LEAK_SEARCH).count() == 0
    assert (
        drop_contaminated(
            documents(spark, [None]),
            create_df(spark, ITEM_SCHEMA, [(0, None)]),
            LEAK_SEARCH,
        ).count()
        == 1
    )


def test_benchmark_leaks_query_agrees_with_brute_force_comparison(spark, data_dir):
    items = read_parquet_records(data_dir, "benchmark")
    rows = {row["doc_id"]: row for row in records(benchmark_leaks(spark, data_dir))}
    assert any(row["contaminated"] for row in rows.values())
    for document in read_parquet_records(data_dir, "documents"):
        leaked_ids = rows.pop(document["doc_id"])["items"].split(",")
        text = document["text"] or ""
        for item in items:
            words = item["text"].split()
            if str(item["item_id"]) in leaked_ids:
                assert lcs_length(words, text.split()) >= len(words) / 2
            else:
                assert item["text"] not in text
    assert not rows
