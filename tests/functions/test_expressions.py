"""Tests for time, number, text and vector expressions."""

import hashlib
import math
from datetime import date

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pulsemill.functions import numbers, text, times, vectors
from pulsemill.functions.columns import literal_array
from pulsemill.functions.draws import deterministic_uniform
from tests.helpers.tables import NAN, at, evaluate


def test_hours_and_days_are_utc(spark):
    millis = [0, times.HOUR_MS - 1, times.HOUR_MS, times.DAY_MS - 1, -1, None]
    assert evaluate(spark, "bigint", millis, times.hour_of_day("x")) == [
        0,
        0,
        1,
        23,
        23,
        None,
    ]
    days = evaluate(spark, "bigint", millis, times.calendar_date("x"))
    assert days == [date(1970, 1, 1)] * 4 + [date(1969, 12, 31), None]


def test_time_units(spark):
    assert evaluate(spark, "int", [2_000_000_000], times.hour_of_day("x", "s")) == [3]
    assert evaluate(
        spark, "timestamp", [at(7200)], times.hour_of_day("x", "timestamp")
    ) == [2]
    assert evaluate(
        spark, "bigint", [36 * times.HOUR_MS], times.days_between("x", F.lit(0))
    ) == [1.5]
    with pytest.raises(ValueError, match="unit"):
        times.hour_of_day("x", "weeks")


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1.0, " -2.5e1 ": -25.0, "+.5": 0.5, "7.": 7.0}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x1p3",
        "1.2.3",
        "\t1",
        "1\n",
        "٣",
        "9" * 100_000 + "x",
        None,
    ]
    assert evaluate(spark, "string", [*valid, *invalid], numbers.parse_number("x")) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_clamping_and_scaling_handle_nan_and_null(spark):
    values = [-5.0, 8.5, 34.0, NAN, None]
    assert evaluate(spark, "double", values, numbers.clamp("x", 0, 17)) == [
        0.0,
        8.5,
        17.0,
        None,
        None,
    ]
    assert evaluate(spark, "double", values, numbers.scale_fixed_range("x", 0, 17)) == [
        -5 / 17,
        0.5,
        2.0,
        0.5,
        0.5,
    ]
    assert evaluate(spark, "double", values, numbers.min_max_scale("x", 3, 3)) == [
        0.0,
        0.0,
        0.0,
        None,
        None,
    ]


def test_rounded_ratio_rounds_half_to_even(spark):
    pairs = [
        [1, 32],
        [3, 32],
        [1, 20_000],
        [3, 20_000],
        [-1, 32],
        [2, 3],
        [5, 0],
        [None, 0],
    ]
    ratio = numbers.rounded_ratio(F.col("x")[0], F.col("x")[1])
    assert evaluate(spark, "array<bigint>", pairs, ratio) == [
        0.0312,
        0.0938,
        0.0,
        0.0002,
        -0.0312,
        0.6667,
        0.0,
        0.0,
    ]


def test_chi_square_p_value_matches_closed_forms(spark):
    cases = [[3.0, 1], [3.0, 2], [0.0, 4], [5.0, 0], [1e7, 198]]
    p_values = evaluate(
        spark,
        "array<double>",
        cases,
        numbers.chi_square_p_value(F.col("x")[0], F.col("x")[1]),
    )
    assert p_values == pytest.approx(
        [math.erfc(math.sqrt(1.5)), math.exp(-1.5), 1, 1, 0], abs=1e-12
    )


def test_flatten_text(spark):
    assert evaluate(spark, "string", ["a\n\nb\n", None], text.flatten_text("x")) == [
        "a b ",
        None,
    ]
    assert evaluate(
        spark, "string", ["a\n\nb"], text.flatten_text("x", "$-", False, "<", ">")
    ) == ["<a$-$-b>"]


def test_content_hash_does_not_normalise(spark):
    titles = ["Кофе 🎁", "кофе 🎁", "Кофе 🎁 ", ""]
    expected = [hashlib.md5(title.encode()).hexdigest() for title in titles]
    assert evaluate(spark, "string", titles, text.content_hash("x")) == expected


def test_is_http_url(spark):
    valid = ["http://a", "HTTPS://a.test/b?c#d"]
    invalid = [None, "", "ftp://a", "http://", "http:///a", "http://?a", "http://#a"]
    invalid += ["http://a b", "http://a\n", "http://a\xa0"]
    assert evaluate(spark, "string", valid + invalid, text.is_http_url("x")) == [
        True
    ] * len(valid) + [False] * len(invalid)


def test_has_flag(spark):
    flag_lists = [["Liked", "Liked"], [None, "Liked"], ["liked"], [None], [], None]
    assert (
        evaluate(spark, "array<string>", flag_lists, text.has_flag("x", "Liked"))
        == [True, True] + [False] * 4
    )


def test_one_hot(spark):
    assert (
        evaluate(spark, "int", [0, 1, 2, -1, None], vectors.one_hot("x", 2))
        == [[1, 0], [0, 1]] + [[0, 0]] * 3
    )
    assert evaluate(spark, "int", [0], vectors.one_hot("x", 0)) == [[]]
    encoded = evaluate(
        spark,
        "string",
        ["MOB", "TV", None],
        vectors.one_hot_fixed("x", ["WEB", "MOB", "API"]),
    )
    assert encoded == [[0, 0, 1, 0], [1, 0, 0, 0], [1, 0, 0, 0]]


def test_softmax_does_not_overflow(spark):
    typical, extreme = evaluate(
        spark,
        "array<double>",
        [[0.0, math.log(3)], [1e300, 1e300, -1e300]],
        vectors.softmax("x"),
    )
    assert typical == pytest.approx([0.25, 0.75])
    assert extreme == pytest.approx([0.5, 0.5, 0])


def test_top_class_returns_first_class_on_tie(spark):
    predictions = evaluate(
        spark,
        "array<double>",
        [[0.1112, 0.4444, 0.4444], None],
        vectors.top_class("x", ["a", "b", "c"]),
    )
    assert predictions == [
        {"pred_class": "b", "pred_proba": 0.444},
        {"pred_class": None, "pred_proba": None},
    ]


def test_vector_element(spark):
    element = vectors.vector_element(array_to_vector(F.col("x")), 1)
    assert evaluate(spark, "array<double>", [[1.0, 2.0], [1.0]], element) == [2.0, None]


def test_literal_array_preserves_exact_values(spark):
    doubles = [0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    strings = ['"', "\\", "\0", "🎁", ""]
    assert evaluate(spark, "int", [0], literal_array(doubles, "double")) == [doubles]
    assert evaluate(spark, "int", [0], literal_array(strings, "string")) == [strings]


def test_samples_are_uniform_and_independent_across_seeds_and_purposes(spark):
    samples = [
        deterministic_uniform(["id"], seed, purpose)
        for seed, purpose in ((1, "a"), (2, "a"), (1, "b"))
    ]
    stats = [
        F.avg(samples[0]),
        F.var_pop(samples[0]),
        *[F.corr(samples[0], other) for other in (*samples[1:], "id")],
    ]
    assert list(spark.range(100_000).agg(*stats).first()) == pytest.approx(
        [1 / 2, 1 / 12, 0, 0, 0], abs=0.01
    )
