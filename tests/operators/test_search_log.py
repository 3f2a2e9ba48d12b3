"""Tests for click attribution, search quality metrics and API call replay."""

import pytest

from pulsemill.operators import clicks, joins, search_calls
from tests.helpers import plain
from tests.helpers.calls import SEARCH_HIT, INITIAL_LOG, make_random_calls
from tests.helpers.tables import assert_same_rows, at, create_df, collect_tuples


@pytest.mark.parametrize(
    "count, hot_rows", [(40, joins.HOT_KEY_ROWS), (600, joins.HOT_KEY_ROWS), (600, 100)]
)
def test_outcomes_and_merge_match_sequential_replay(
    spark, monkeypatch, count, hot_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_rows)
    calls = make_random_calls(count)
    log_df = create_df(
        spark, clicks.LOG_SCHEMA, [tuple(record.values()) for record in INITIAL_LOG]
    )
    validated_df = search_calls.validate_calls(
        create_df(spark, search_calls.CALL_SCHEMA, [tuple(c.values()) for c in calls])
    )
    outcomes_df = search_calls.call_outcomes(log_df, validated_df)
    expected_log, expected_outcomes = plain.replay_calls(INITIAL_LOG, calls)
    assert_same_rows(
        outcomes_df.select("call_id", "outcome"), expected_outcomes.items()
    )
    assert_same_rows(search_calls.merge_calls(log_df, outcomes_df), expected_log)


def test_attribute_clicks_uses_first_tap_on_a_shown_position(spark):
    searches_df = create_df(
        spark, "search_id bigint, query_text string", [(1, "a"), (2, "b"), (3, "")]
    )
    events_df = create_df(
        spark,
        "event_id bigint, search_id bigint, event_at timestamp, event_kind string, "
        "link_pos int, title string, uri string",
        [
            (1, 1, at(5), "shown", 4, "late", "u"),
            (2, 1, at(4), "shown", 4, None, None),
            (3, 1, at(9), "shown", 2, "second", "u"),
            (4, 1, at(0), "tap", 3, None, None),
            (6, 1, at(1), "tap", 2, None, None),
            (5, 1, at(1), "tap", 4, None, None),
            (5, 1, at(1), "tap", 4, None, None),
            (7, 2, at(0), "shown", 6, "beyond", "u"),
            (8, 2, at(0), "Shown", 1, "other kind", "u"),
            (9, 2, at(1), "tap", 1, None, None),
            (10, 7, at(0), "shown", 1, "unknown search", "u"),
        ],
    )
    impressions = [{"title": "second", "uri": "u"}, {"title": None, "uri": None}]
    assert_same_rows(
        clicks.attribute_clicks(searches_df, events_df),
        [(1, "a", impressions, 4), (2, "b", [], 0), (3, "", [], 0)],
    )


@pytest.mark.parametrize(
    ("positions", "expected"),
    [
        ([0, 0, 1, 1, 2, 5], (6, 0.3333, 0.5, 0.5, 0.5, 0.6667, 2.25)),
        ([-1, 9, 1, 0], (4, 0.25, 0.25, 0.25, 0.25, 0.25, 3.0)),
        ([], (0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)),
    ],
)
def test_click_metrics(spark, positions, expected):
    assert collect_tuples(
        clicks.click_metrics(
            create_df(spark, "link_pos int", [(p,) for p in positions])
        )
    ) == [expected]


def test_position_counts_include_zero_counts_and_out_of_range_positions(spark):
    counts_df = clicks.click_position_counts(
        create_df(spark, "link_pos int", [(0,), (2,), (2,), (9,)])
    )
    assert_same_rows(
        counts_df, [(0, 1), (1, 0), (2, 2), (3, 0), (4, 0), (5, 0), (9, 1)]
    )


def test_validate_calls_reports_first_failed_check(spark):
    cases = [
        (("POST", "", [], 5), None),
        (("PUT", None, None, 9), None),
        (("DELETE", None, [None], 9), None),
        (("post", "q", [], 0), "bad_verb"),
        (("POST", None, None, None), "no_query"),
        (("POST", "q", None, None), "no_results"),
        (("PUT", None, [SEARCH_HIT | {"uri": "x"}, None], 0), "no_title"),
        (("POST", "q", [SEARCH_HIT | {"uri": "ftp://a.test"}], 6), "bad_uri"),
        (("POST", "q", [SEARCH_HIT], 6), "bad_position"),
    ]
    rows = [
        (n, at(0), verb, "r", *fields) for n, ((verb, *fields), _) in enumerate(cases)
    ]
    validated_df = search_calls.validate_calls(
        create_df(spark, search_calls.CALL_SCHEMA, rows)
    )
    assert_same_rows(
        validated_df.select("call_id", "reason"),
        enumerate(reason for _, reason in cases),
    )
