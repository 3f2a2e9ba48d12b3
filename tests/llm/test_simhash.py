"""Tests for SimHash fingerprints, pivot tables and connected components against all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest
import xxhash

from pulsemill.llm import pivot_tables
from pulsemill.llm.components import find_connected_components
from pulsemill.llm.queries import simhash_components
from pulsemill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_components,
    simhash,
)
from tests.helpers.tables import (
    assert_same_rows,
    evaluate,
    read_parquet_records,
    create_df,
    collect_tuples,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def reference_fingerprint(text, shingle_size=3):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
            for i in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Map each key to the smallest key in its connected component."""
    components = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_cases(spark, width):
    texts = [
        None,
        "",
        " \t",
        "One",
        "one\x0bTWO",
        "É a\u00a0b c",
        "a b c d",
        "a a a a a b",
        generate_text(100_000, 1),
        "x y z",
    ]
    actual = evaluate(spark, "string", texts, simhash("x", width))
    assert [value % 2**64 for value in actual] == [
        reference_fingerprint(text, width) for text in texts
    ]


def test_pivots_prune_most_distant_pairs_without_false_negatives():
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(-(2**63), 2**63, 300)
    fingerprints = np.append(
        fingerprints,
        fingerprints
        ^ (1 << rng.integers(64, size=300))
        ^ (1 << rng.integers(64, size=300)),
    )
    distances = pivot_tables.hamming_distance(
        fingerprints[:, None], pivot_tables.sample_pivots(rng)
    )
    batches = pivot_tables.iter_candidate_pairs(np.zeros(600, int), distances, 2)
    candidate_pairs = {
        frozenset(pair)
        for left, right in batches
        for pair in zip(left, right, strict=True)
    }
    assert candidate_pairs >= {frozenset((i, i + 300)) for i in range(300)}
    assert len(candidate_pairs) < 0.01 * 600 * 599 / 2


@pytest.mark.parametrize(("max_distance", "max_cell"), [(1, 1024), (2, 60), (3, 1024)])
def test_near_duplicate_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, max_distance, max_cell
):
    monkeypatch.setattr(pivot_tables, "MAX_CELL", max_cell)
    rng = np.random.default_rng(max_distance)
    dense_cluster = np.bitwise_or.reduce(
        1 << rng.choice(rng.permutation(64)[:22], (600, 5)), axis=1
    )
    chains = np.bitwise_xor.accumulate(1 << rng.integers(64, size=(30, 20)), axis=1)[
        :, rng.random(20) < 0.6
    ]
    fingerprints = np.unique(
        np.append(dense_cluster, chains ^ rng.integers(-(2**63), 2**63, (30, 1)))
    ).tolist()
    edges_df = pivot_tables.find_near_duplicate_edges(
        create_df(spark, "fingerprint bigint", zip(fingerprints)), max_distance
    )
    expected = reference_connected_components(
        dict(zip(fingerprints, fingerprints, strict=True)), max_distance
    )
    assert dict(collect_tuples(find_connected_components(edges_df))) == {
        node: root for node, root in expected.items() if node != root
    }


def test_path_and_star_graphs_each_form_one_component(spark):
    chain = np.random.default_rng(0).permutation(200).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (900, node) for node in range(500, 800)
    ] * 2
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in (*range(501, 800), 900)
    ]
    assert_same_rows(
        find_connected_components(
            create_df(spark, "node bigint, parent bigint", edges)
        ),
        expected,
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_deduplication_keeps_one_row_per_component(spark, request, is_large):
    if is_large:
        request.getfixturevalue("nothing_fits_broadcast")
    text = generate_text(5000, 1)
    retained_rows = [
        (1, None),
        (4, text),
        (7, "same row"),
        (8, "one id"),
        (8, "but another text"),
        (None, "without an id"),
    ]
    duplicate_rows = [
        (2, ""),
        (5, f"{text} end"),
        (None, text),
        (7, "same row"),
        *((doc_id, text) for doc_id in range(10, 20)),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, duplicate_rows + retained_rows),
        "key",
        "row",
        "fingerprint",
        "first",
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, *["mine"] * 5) for row in retained_rows]
    )

    expected = [(doc_id, doc_id) for doc_id, _ in retained_rows] + [
        (2, 1),
        (7, 7),
        *((doc_id, 4) for doc_id in (5, None, *range(10, 20))),
    ]
    assert_same_rows(
        find_near_duplicate_components(docs_df).drop("fingerprint"), expected
    )


def test_handles_empty_input_and_rejects_excessive_max_distance(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="distance"):
        find_near_duplicate_components(documents(spark, []), max_distance=9)


def test_simhash_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_parquet_records(data_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints, 2).items()
    ]
    assert_same_rows(simhash_components(spark, data_dir), expected)
