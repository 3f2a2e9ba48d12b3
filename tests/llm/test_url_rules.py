"""Tests for static and mined URL rules. All URLs are synthetic."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest

from pulsemill.llm.queries import url_verdicts
from pulsemill.llm.recipe import STATIC_URL_RULES
from pulsemill.llm.url_rules import (
    RULE_SCHEMA,
    host_has_word,
    classify_urls,
    mine_url_rules,
    url_tokens,
)
from tests.helpers.tables import (
    assert_same_rows,
    evaluate,
    records,
    read_parquet_records,
    create_df,
    collect_tuples,
)
from tests.llm.corpus import uses_python_workers, with_clashing_columns

# A page is labeled bad only when its URL contains both "free" and "bets".
EXAMPLES = [
    (f"https://{host}.test/{path}/{i}", (host, path) == ("free", "bets"))
    for host, path, i in product(
        ("free", "daily", "city"), ("bets", "news", "maps"), range(6)
    )
]


def judged(spark, urls, mined_rules_df, static_rules=()):
    pages_df = with_clashing_columns(
        create_df(spark, "n int, url string", enumerate(urls)),
        "host",
        "row",
        "token",
        "mined",
    )
    result_df = classify_urls(pages_df, mined_rules_df, static_rules)
    assert not uses_python_workers(result_df)
    return records(result_df.orderBy("n"))


@pytest.fixture(scope="module")
def mined(spark):
    examples_df = create_df(
        spark,
        "url string, bad boolean",
        [*EXAMPLES, ("https://free.test/bets", None), (None, False)],
    )
    return mine_url_rules(examples_df, "bad", min_examples=5, min_confidence=0.9)


def test_mined_rules_match_brute_force(spark, mined):
    baskets = [
        set(tokens)
        for tokens in evaluate(
            spark, "string", [url for url, _ in EXAMPLES], url_tokens("x")
        )
    ]
    rules = {}
    for tokens in {
        itemset
        for basket in baskets
        for size in range(1, 5)
        for itemset in combinations(sorted(basket), size)
    }:
        labels = [
            is_bad
            for basket, (_, is_bad) in zip(baskets, EXAMPLES, strict=True)
            if basket >= set(tokens)
        ]
        for verdict, support in (
            ("block", labels.count(True)),
            ("allow", labels.count(False)),
        ):
            if support >= 5 and support / len(labels) >= 0.9:
                rules[tokens, verdict] = support / len(labels), support
    expected = [
        (list(tokens), verdict, confidence, support)
        for (tokens, verdict), (confidence, support) in rules.items()
        if all(
            rules.get((subset, verdict), [0])[0] < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]
    assert_same_rows(mined.drop("token"), expected)
    assert all(rule["token"] in rule["tokens"] for rule in records(mined))


@pytest.mark.parametrize("n_words", [8, 12])
def test_mining_counts_all_tokens_of_long_urls(spark, n_words):
    rng = Random(n_words)
    paths = [
        [word for word in "abcdefghijkl"[:n_words] if rng.random() < 0.85]
        for _ in range(40)
    ]
    examples = [
        (f"http://x/{'/'.join(path)}", rng.random() < 0.6) for path in paths
    ] + [("http://rare", False)]
    baskets = evaluate(spark, "string", [url for url, _ in examples], url_tokens("x"))
    itemset_counts, supports = Counter(), Counter()
    for basket, (_, is_bad) in zip(baskets, examples, strict=True):
        itemsets = [
            itemset
            for size in range(len(basket))
            for itemset in combinations(sorted(basket), size + 1)
        ]
        itemset_counts.update(itemsets)
        supports.update(
            (itemset, "block" if is_bad else "allow") for itemset in itemsets
        )
    confidences = {
        rule: support / itemset_counts[rule[0]]
        for rule, support in supports.items()
        if support >= 10
    }
    expected = [
        (list(tokens), verdict, confidence, supports[tokens, verdict])
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.6
        and all(
            confidences.get((subset, verdict), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]
    assert expected and max(map(len, baskets)) > 8
    rules_df = mine_url_rules(
        create_df(spark, "url string, bad boolean", examples), "bad", min_confidence=0.6
    )
    assert_same_rows(rules_df.drop("token"), expected)


def test_many_co_occurring_tokens_each_produce_a_rule(spark):
    words = list(map("".join, product("abcdefgh", repeat=2)))
    path = "/".join(words)
    examples = [
        (f"http://x/{path}?win", True),
        (f"http://x/{path}", False),
        ("http://x/?win", False),
    ] * 10
    rules_df = mine_url_rules(
        create_df(spark, "url string, bad boolean", examples), "bad"
    )
    assert_same_rows(
        rules_df.drop("token"),
        [([f"path:{word}", "query:win"], "block", 1.0, 10) for word in words],
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_mined_rule_blocks_unseen_urls_only_when_all_tokens_match(
    spark, mined, request, is_large
):
    if is_large:
        request.getfixturevalue("nothing_fits_broadcast")
    blocked_urls = ["http://FREE-stuff.example/top/bets?x=1"] * 2 + [
        "http://free.example/" + "far/" * 50_000 + "bets"
    ]
    rows = judged(
        spark,
        [*blocked_urls, "http://free.example/art", "http://art.example/bets", None, ""],
        mined,
    )
    assert [row["verdict"] for row in rows] == ["block"] * 3 + ["allow"] * 4
    assert (rows[0]["mined_rule"], rows[0]["row"], rows[0]["a.b"]) == (
        "host:free path:bets",
        "mine",
        "mine",
    )


def test_longest_static_rule_takes_precedence_over_mined_rules(spark, mined):
    cases = {
        "https://Free.Example.NET/en/bets?q=/de/#x": (
            "free.example.net",
            "/en/bets",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "https://example.net?u=http://a.net/": ("example.net", "", None, "allow"),
        "https://a.net:80/": ("a.net:80", "/", None, "allow"),
        "https://É.internet/a\nb": ("É.internet", "/a\nb", None, "allow"),
        "a.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judged(spark, cases, mined, STATIC_URL_RULES)
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(cases.values())


def test_tied_rules_block_and_empty_input_returns_no_rows(spark):
    tied_rules_df = create_df(
        spark,
        RULE_SCHEMA,
        [(["path:a"], verdict, 0.9, 9, "path:a") for verdict in ("allow", "block")],
    )
    assert judged(spark, ["http://x/a"], tied_rules_df)[0]["verdict"] == "block"
    empty_rules_df = mine_url_rules(
        create_df(spark, "url string, bad boolean", []), "bad"
    )
    assert collect_tuples(empty_rules_df) == judged(spark, [], empty_rules_df) == []


def test_confident_low_support_rule_does_not_override_high_support_rule(spark):
    rules = [
        (["path:a"], "allow", 1.0, 10, "path:a"),
        (["path:b"], "block", 0.9, 900, "path:b"),
        (["path:c"], "allow", 1.0, 100, "path:c"),
    ]
    rows = judged(
        spark, ["http://x/a/b", "http://x/b/c"], create_df(spark, RULE_SCHEMA, rules)
    )
    assert [row["verdict"] for row in rows] == ["block", "allow"]


def test_host_has_word_matches_only_whole_words_in_host(spark):
    urls = [
        "http://m.POKER-24.test/",
        "http://pokerface.test/",
        "http://news.test/poker",
        None,
    ]
    assert evaluate(spark, "string", urls, host_has_word("x", ["poker"])) == [
        True,
        False,
        False,
        False,
    ]


def test_url_query_classifies_every_page(spark, data_dir):
    rows_by_id = {row["page_id"]: row for row in records(url_verdicts(spark, data_dir))}
    for page in read_parquet_records(data_dir, "pages"):
        row = rows_by_id.pop(page["page_id"])
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in STATIC_URL_RULES
            if f".{row['host']}".endswith(f".{rule.host}")
            and row["path"].startswith(rule.path)
        ]
        assert (row["host"] + row["path"]).lower() in (page["url"] or "").lower()
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, default=(0, None, row["verdict"])
        )[1:]
    assert not rows_by_id
