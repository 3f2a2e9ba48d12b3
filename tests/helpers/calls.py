"""A synthetic search log and random API calls against it, many of them deliberately invalid."""

import random

from tests.helpers.tables import at

SEARCH_HIT = {"title": "", "uri": "HTTP://a.test"}
INITIAL_LOG = [
    {"record_id": key, "query_text": "stored", "results": [SEARCH_HIT], "link_pos": 1}
    for key in ("hot", "a", "idle")
]


def make_random_calls(count):
    """Generate calls with many tied timestamps and some duplicates. About half target a single hot key."""
    rng = random.Random(count)
    results = [None, [], [SEARCH_HIT], [SEARCH_HIT, SEARCH_HIT]] * 3 + [
        [None],
        [SEARCH_HIT, SEARCH_HIT | {"title": None}],
        [SEARCH_HIT | {"uri": "a.test"}],
    ]
    calls = [
        {
            "call_id": call_id,
            "called_at": at(rng.randrange(20)),
            "verb": rng.choice(["POST"] * 4 + ["PUT"] * 6 + ["DELETE", "GET", "post"]),
            "record_id": rng.choice(["hot"] * 12 + list("aAbcdefghijk")),
            "query_text": rng.choice([None, "", f"q{call_id}", f"q{call_id}"]),
            "results": rng.choice(results),
            "link_pos": rng.choice([None, None, -1, 0, 1, 2, 5, 6]),
        }
        for call_id in range(count)
    ]
    return calls + calls[::10]
