"""Production settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from pulsemill.functions.columns import ColumnOrName
from pulsemill.llm.curriculum import assign_schedules_round_robin, plan_mix
from pulsemill.llm.url_rules import ALLOW, BLOCK, StaticUrlRule

# Tokenizer file and the end-of-sequence token appended to each document.
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Decreasing, constant and increasing schedules, assigned to sources round-robin. Their mean weights are 5, 2 and 1.
MIX_SCHEDULES = ((7.0, 5.0, 3.0), (2.0,), (0.25, 0.75, 2.25))
# The mix is 1.5 times the corpus size, with at most two epochs per source.
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0

STATIC_URL_RULES = (
    StaticUrlRule(BLOCK, "net"),
    StaticUrlRule(ALLOW, "example.net", "/en/"),
    StaticUrlRule(BLOCK, "example.com", "/de/"),
    StaticUrlRule(ALLOW, "org", "/fr/"),
)
# Gambling, adult and spam keywords. A labelled page on a matching host is a bad example regardless of text quality.
BLOCKED_HOST_KEYWORDS = "adult bets betting casino escort gambling jackpot pills poker porn slots viagra xxx".split()


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the tokenizer path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def plan_corpus_mix(docs: DataFrame, size: ColumnOrName) -> DataFrame:
    """Plan the training mix for ``docs`` using the production settings."""
    return plan_mix(
        docs,
        assign_schedules_round_robin(docs, MIX_SCHEDULES),
        size,
        MIX_BUDGET,
        MAX_EPOCHS,
    )
