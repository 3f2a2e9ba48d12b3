"""URL filtering with static rules and mined association rules, using only DataFrame functions and Spark ML.

FP-growth mines the sets of URL tokens associated with a verdict in labelled examples. Each rule is indexed by its
rarest token, so a URL is checked only against the rules indexed under one of its tokens. URLs with identical
tokens, such as those that differ only by a number, are evaluated once.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName, to_column, literal_array
from pulsemill.operators.joins import join_lookup
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.workspace import materialize

ALLOW = "allow"
BLOCK = "block"

RULE_SCHEMA = "tokens array<string>, verdict string, confidence double, support bigint, token string"
# FP-growth enumerates every subset of a frequent basket, so mine level-wise when many baskets exceed this length.
LONG_BASKET_TOKENS = 12

_VERDICT_COLUMNS = ("host", "path", "rule", "mined_rule", "verdict")
# Z-score for a 95% confidence interval.
_WILSON_Z_SCORE = 1.96


@dataclass(frozen=True)
class StaticUrlRule:
    """A verdict for URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def url_tokens(url: ColumnOrName) -> Column:
    """Return a URL's distinct tokens: the full host, plus the lowercase words in its host, path and query."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    site = F.array(F.concat(F.lit("site:"), url_host(url)))
    return F.array_distinct(
        F.concat(
            site,
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def host_has_word(url: ColumnOrName, words: Sequence[str]) -> Column:
    """Return whether the URL's host contains any of the lowercase ``words`` as a whole word."""
    return F.arrays_overlap(
        url_tokens(url), literal_array([f"host:{word}" for word in words], "string")
    )


def mine_url_rules(
    examples: DataFrame,
    blocked: ColumnOrName,
    min_support: float = 0.002,
    min_examples: int = 10,
    min_confidence: float = 0.8,
    url: str = "url",
) -> DataFrame:
    """Mine ``tokens -> verdict`` rules from URLs labelled by ``blocked``. The result follows ``RULE_SCHEMA``.

    A rule must meet ``min_confidence``, and its support must meet both ``min_support`` (a fraction of the examples)
    and ``min_examples`` (a count). It is pruned unless its confidence exceeds that of each rule with one token
    removed. Support and confidence are exact, computed over all tokens of every example. If there are too many long
    URLs for FP-growth, level-wise joins produce the same rules while skipping itemsets that would be pruned.

    Rows with a null label are dropped and duplicate rows are each counted. Too few examples give an empty result.
    """
    is_blocked = to_column(blocked)
    labelled = examples.filter(F.isnotnull(is_blocked)).select(
        is_blocked.alias("blocked"), F.col(url).alias("url")
    )
    with_ids = materialize(
        labelled.withColumn("example", F.monotonically_increasing_id())
    )
    num_examples = with_ids.count()
    min_count = max(min_examples, math.ceil(min_support * num_examples), 1)
    if num_examples < min_count:
        return create_local_dataframe(examples.sparkSession, [], RULE_SCHEMA)

    example_tokens = with_ids.select(
        "example", "blocked", F.explode(url_tokens("url")).alias("token")
    )
    frequent_tokens = materialize(
        example_tokens.groupBy("token")
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") >= min_count)
    )
    basket_tokens = F.sort_array(
        F.collect_list(F.when(F.isnotnull("uses"), F.col("token")))
    ).alias("own")
    baskets = materialize(
        join_lookup(example_tokens, frequent_tokens, ["token"])
        .groupBy("example", "blocked")
        .agg(basket_tokens)
    )

    # If short baskets supply half of each itemset's support, there are at most 2 ** (length + 2) / min_support itemsets.
    if baskets.filter(F.size("own") > LONG_BASKET_TOKENS).count() <= min_count / 2:
        rules = _mine_rules_fp_growth(baskets, num_examples, min_count, min_confidence)
    else:
        rules = _mine_rules_levelwise(baskets, min_count, min_confidence)
    return materialize(
        _index_by_rarest_token(
            _prune_redundant_rules(materialize(rules)), frequent_tokens
        )
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    static_rules: Sequence[StaticUrlRule] = (),
    url: str = "url",
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` columns.

    The longest matching static rule takes precedence. Otherwise the matching mined rule with the highest lower bound
    on its confidence applies, so a few examples that agree by chance cannot override a well-supported rule. URLs
    that match no rule are allowed. Ties resolve to ``BLOCK``.

    A null URL, or one without ``://``, has an empty host and path. URLs are never truncated, duplicate rows get
    identical results, and empty input gives empty output.
    """
    rows = pages.select(
        F.struct("*").alias("row"), F.coalesce(F.col(url), F.lit("")).alias("url")
    )
    parsed = rows.withColumns(
        {"host": url_host("url"), "path": url_path("url")}
    ).withColumn("listed", _longest_matching_rule(static_rules))
    parsed = parsed.withColumn("own", F.when(F.isnull("listed"), url_tokens("url")))

    token_sets = parsed.select("own").distinct()
    candidates = join_lookup(
        token_sets.withColumn("token", F.explode_outer("own")),
        mined_rules,
        ["token"],
        "inner",
    )
    matches = candidates.filter(F.size(F.array_except("tokens", "own")) == 0)
    best_matches = matches.groupBy("own").agg(
        F.max(F.struct(_wilson_lower_bound(), "verdict", "tokens")).alias("mined")
    )

    return join_lookup(parsed, materialize(best_matches), ["own"]).select(
        *(
            F.col("row")[name].alias(name)
            for name in pages.columns
            if name.lower() not in _VERDICT_COLUMNS
        ),
        "host",
        "path",
        F.col("listed.name").alias("rule"),
        F.array_join("mined.tokens", " ").alias("mined_rule"),
        F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
    )


def _extract_url_part(url: ColumnOrName, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(to_column(url), F.lit("")),
        "://([^/?#]*)([^?#]*)([^#]*)",
        group_index,
    )


def _longest_matching_rule(rules: Sequence[StaticUrlRule]) -> Column:
    def match_rule(rule: StaticUrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    by_precedence = sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
    )
    return F.coalesce(
        *map(match_rule, by_precedence),
        F.lit(None).cast("struct<name string, verdict string>"),
    )


def _wilson_lower_bound() -> Column:
    """Return the lower bound of the Wilson score interval for a rule's confidence."""
    confidence = F.col("confidence")
    z2_over_n = _WILSON_Z_SCORE**2 * confidence / F.col("support")
    margin = F.sqrt(z2_over_n * (confidence * (1 - confidence) + z2_over_n / 4))
    return ((confidence + z2_over_n / 2 - margin) / (1 + z2_over_n)).alias("assured")


def _mine_rules_fp_growth(
    baskets: DataFrame, num_examples: int, min_count: int, min_confidence: float
) -> DataFrame:
    items = baskets.select(
        F.array_append("own", F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)).alias(
            "items"
        )
    )
    model = FPGrowth(
        minSupport=(min_count - 0.5) / num_examples, minConfidence=min_confidence
    ).fit(items)
    rules = model.associationRules.select(
        F.sort_array("antecedent").alias("tokens"),
        F.col("consequent")[0].alias("verdict"),
        "confidence",
        F.round(F.col("support") * num_examples).cast("bigint").alias("support"),
    )
    return rules.filter(F.col("verdict").isin(ALLOW, BLOCK))


def _mine_rules_levelwise(
    baskets: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Count itemsets of increasing size, Apriori-style, until no extension could yield a non-redundant rule.

    An itemset is not extended if all its examples share a label, or if removing a token matches the same examples,
    as when two tokens always co-occur. Every superset then has the same confidence as a rule with one token fewer.
    """
    block_count = F.col(BLOCK)
    allow_count = F.col(ALLOW)
    label_counts = F.count_if("blocked").alias(BLOCK), F.count_if(
        ~F.col("blocked")
    ).alias(ALLOW)
    prefixes = (
        baskets.groupBy("own")
        .agg(*label_counts)
        .withColumn("tokens", F.array().cast("array<string>"))
    )
    extension_exprs = {
        "tokens": F.array_append("tokens", F.col("col")),
        "own": F.slice("own", F.col("pos") + 2, F.size("own")),
    }
    levels = []
    frontier = None
    while True:
        candidates = (
            prefixes.select("*", F.posexplode("own"))
            .withColumns(extension_exprs)
            .select(prefixes.columns)
        )
        counts = candidates.groupBy("tokens").agg(
            F.sum(block_count).alias(BLOCK), F.sum(allow_count).alias(ALLOW)
        )
        counts = counts.filter(F.greatest(block_count, allow_count) >= min_count)
        if frontier is not None:
            subsets = frontier.select(
                F.col("tokens").alias("fewer"),
                (block_count + allow_count).alias("uses"),
            )
            more_selective = (
                _explode_subsets(counts)
                .join(subsets, "fewer")
                .filter(block_count + allow_count < F.col("uses"))
            )
            counts = (
                more_selective.groupBy(counts.columns)
                .count()
                .filter(F.col("count") == F.size("tokens"))
                .drop("count")
            )
        levels.append(materialize(counts))
        frontier = levels[-1].filter(F.least(block_count, allow_count) > 0)
        if frontier.isEmpty():
            break
        prefixes = materialize(
            join_lookup(candidates, frontier.select("tokens"), ["tokens"], "left_semi")
        )

    itemsets = reduce(DataFrame.unionByName, levels).withColumn(
        "uses", block_count + allow_count
    )
    rules = itemsets.unpivot(["tokens", "uses"], [BLOCK, ALLOW], "verdict", "support")
    rules = rules.select(
        "tokens",
        "verdict",
        (F.col("support") / F.col("uses")).alias("confidence"),
        "support",
    )
    return rules.filter(
        (F.col("support") >= min_count) & (F.col("confidence") >= min_confidence)
    )


def _explode_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per token, with the remaining tokens in ``fewer``."""
    exploded = itemsets.withColumn("left_out", F.explode("tokens"))
    return exploded.withColumn("fewer", F.array_except("tokens", F.array("left_out")))


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    parent_rules = rules.select(
        F.col("tokens").alias("fewer"), "verdict", F.col("confidence").alias("to_beat")
    )
    redundant = (
        _explode_subsets(rules)
        .join(parent_rules, ["fewer", "verdict"])
        .filter(F.col("confidence") <= F.col("to_beat"))
    )
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def _index_by_rarest_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    postings = join_lookup(
        rules.withColumn("token", F.explode("tokens")), frequent_tokens, ["token"]
    )
    return postings.groupBy(*rules.columns).agg(
        F.min(F.struct("uses", "token")).token.alias("token")
    )
