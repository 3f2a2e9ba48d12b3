"""Tests for profiling, quantiles, cleaning, contingency tables, churn labels and metrics."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from pulsemill.functions.times import DAY_MS
from pulsemill.kinds import FeatureType
from pulsemill.ml import categories
from pulsemill.ml.design import one_hot_columns
from pulsemill.operators import (
    churn,
    cleaning,
    contingency,
    metrics,
    profiling,
    quantiles,
)
from tests.helpers.tables import (
    NAN,
    assert_same_rows,
    pairwise_auc,
    create_df,
    collect_tuples,
)


def create_numeric_df(spark, **columns):
    return create_df(
        spark,
        ", ".join(f"{name} double" for name in columns),
        zip(*columns.values(), strict=True),
    )


def test_profiling_treats_nan_as_missing_and_signed_zeros_as_equal(spark):
    df = create_numeric_df(
        spark, a=[0.0, -0.0, NAN, None, 2.0], b=[None] * 5, c=[1.0] * 5
    )
    assert_same_rows(
        profiling.column_profile(df, df.columns),
        [("a", 2, 2, True), ("b", 0, 5, True), ("c", 1, 0, False)],
    )
    assert_same_rows(
        profiling.value_counts(df, ["a", "b"]), [("a", 0.0, 2), ("a", 2.0, 1)]
    )


def test_histogram_puts_maximum_in_separate_bin(spark):
    df = create_numeric_df(
        spark, a=[0.0, 1.0, 4.0, NAN], empty=[None] * 4, flat=[7.0] * 4
    )
    expected = [("a", 0, 0.0, 2), ("a", 1, 2.0, 0), ("a", 2, 4.0, 1)]
    expected += [("flat", 0, 7.0, 4), ("flat", 1, 7.0, 0), ("flat", 2, 7.0, 0)]
    assert_same_rows(profiling.histogram(df, df.columns, bins=2), expected)


def test_vector_mean_of_ragged_vectors(spark):
    df = create_df(
        spark, "v array<float>", [([1.0, NAN, None],), ([3.0, 5.0],), (None,), ([],)]
    )
    assert_same_rows(
        profiling.vector_mean(df, "v"), [(0, 2, 2.0), (1, 1, 5.0), (2, 0, None)]
    )


def test_correlation_is_null_for_constant_feature(spark):
    df = create_df(
        spark, "x array<double>, y double", [([-n, 0.1], n) for n in range(7)]
    )
    slots_df = create_df(
        spark, "slot int, feature string", enumerate(["falling", "flat"])
    )
    actual = profiling.target_correlations(df, "x", slots_df, "y")
    assert_same_rows(actual, [(0, "falling", -1.0, True), (1, "flat", None, False)])


def test_exact_quantiles_of_small_columns(spark):
    df = create_numeric_df(
        spark, a=[10.0, 1.0, NAN, 4.0, 2.0], one=[None] * 4 + [-0.0], none=[NAN] * 5
    )
    expected = [
        ("a", 4, 1.75, 3.0, 5.5),
        ("one", 1, 0.0, 0.0, 0.0),
        ("none", 0, None, None, None),
    ]
    assert collect_tuples(quantiles.exact_quantiles(df, df.columns)) == expected


def test_exact_quantiles_of_pathological_distributions(spark):
    rng, size = np.random.default_rng(0), 3001
    columns = {
        "adjacent": 1e9 + np.arange(size) * 2.0**-23,
        "nested": 1 + 2.0 ** -rng.uniform(8, 52, size),
        "wide": rng.choice([-1, 1], size) * 10 ** rng.uniform(-320, 300, size),
        "hot": np.where(rng.random(size) < 0.6, 5.0, rng.normal(5, 0.001, size)),
    }
    probabilities = [0, 0.001, 0.25, 1 / 3, 0.5, 0.9, 1]
    actual = quantiles.SortedColumns(
        create_numeric_df(spark, **columns), list(columns)
    ).quantiles(probabilities)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-15, abs=0
        ), name


def test_approx_quantiles_stay_within_rank_error_bound(spark):
    df = spark.range(30_000, numPartitions=20).select(
        F.when(F.col("id") < 20_000, 1).alias("g"), "id"
    )
    for group, n_rows, _, *quartiles in collect_tuples(
        quantiles.approx_quantiles(df, "id", ["g"])
    ):
        ranks = np.array(quartiles) - (0 if group else 20_000)
        assert (
            np.abs(ranks - n_rows * np.array(quantiles.QUARTILES)).max()
            <= 0.01 * n_rows
        )


def test_clip_outliers_then_minmax_scale(spark):
    df = create_numeric_df(
        spark,
        a=[1.0, 2.0, 3.0, 4.0, 100.0, NAN],
        spike=[0.0] * 5 + [9.0],
        none=[None] * 6,
    )
    clipped_df = cleaning.clip_outliers(df, df.columns)
    assert collect_tuples(clipped_df) == [
        (a, 0.0, None) for a in (1.0, 2.0, 3.0, 4.0, 10.0, None)
    ]
    scaled_df = cleaning.minmax_scale(clipped_df, df.columns)
    assert collect_tuples(scaled_df) == [
        (a, 0.0, None) for a in (0.0, 1 / 9, 2 / 9, 1 / 3, 1.0, None)
    ]


def test_imputation_by_feature_type_and_custom_rule(spark):
    values = [1.0, 4.0, NAN]
    df = create_numeric_df(
        spark,
        q=values,
        none=[None] * 3,
        c=values,
        b=values,
        ruled=values,
        other=[None] * 3,
    )
    spec = {"c": FeatureType.CATEGORICAL, "b": FeatureType.BINARY} | dict.fromkeys(
        ["q", "none", "ruled"], FeatureType.QUANTITATIVE
    )
    imputed_df = cleaning.impute_by_kind(
        df, spec, {"ruled": lambda x: F.nanvl(x, F.lit(-1.0))}
    )
    assert collect_tuples(imputed_df)[1:] == [
        (4.0, 0.0, 4.0, 4.0, 4.0, None),
        (2.5, 0.0, 0.0, 0.5, -1.0, None),
    ]
    assert collect_tuples(
        cleaning.impute_by_kind(df.select("b"), {"b": FeatureType.BINARY})
    ) == [(1.0,), (4.0,), (0.5,)]


@pytest.mark.parametrize("inline_values", [1, 2])
def test_one_hot_columns(spark, monkeypatch, inline_values):
    monkeypatch.setattr(categories, "INLINE_VALUES", inline_values)
    encoded_df = one_hot_columns(
        create_numeric_df(spark, c=[24.0, 3.5, None], x=[1.0, 2.0, 3.0]), ["c"]
    )
    assert encoded_df.columns == ["x", "c_flags"]
    assert_same_rows(encoded_df, [(1.0, [0, 1]), (2.0, [1, 0]), (3.0, [0, 0])])


def test_chi_square_matches_spark_ml_and_contingency_cells(
    spark, nothing_fits_broadcast, monkeypatch
):
    monkeypatch.setattr(contingency, "TOTALS_PER_PAGE", 3)
    rng = np.random.default_rng(0)
    df = create_numeric_df(
        spark,
        label=rng.integers(0, 9, 80) * 1.0,
        x=rng.geometric(0.3, 80) * 1.0,
        flat=[1.0] * 80,
    )
    features_df = df.withColumn("features", array_to_vector(F.array("x", "flat")))
    expected = collect_tuples(
        ChiSquareTest.test(features_df, "features", "label", True).select(
            "statistic", "degreesOfFreedom", "pValue"
        )
    )
    df = df.union(
        create_numeric_df(
            spark, label=[None, 1.0, 1.0], x=[1.0, None, NAN], flat=[1.0] * 3
        )
    )
    assert_same_rows(
        contingency.chi_square_test(df, ["x", "flat"], "label").select(
            "statistic", "dof", "p_value"
        ),
        expected,
    )
    observed, statistic = (
        contingency.contingency_cells(df, "label", "x")
        .agg(F.sum("observed"), F.sum("chi_term"))
        .first()
    )
    assert (observed, statistic) == pytest.approx((80, max(expected)[0]))


def test_churn_starts_one_millisecond_after_inactivity_threshold(
    spark, nothing_fits_broadcast
):
    now = 20 * DAY_MS
    events_df = create_df(
        spark,
        "user int, ms bigint",
        [(1, now), (2, 6 * DAY_MS), (3, 6 * DAY_MS - 1)] + [(1, 0), (3, 0)] * 4,
    )
    labelled_df = churn.attach_labels(
        events_df, churn.churn_labels(events_df, "user", "ms"), "user"
    )
    assert_same_rows(
        labelled_df.drop("ms"), [(1, 0.0)] * 5 + [(2, 0.0)] + [(3, 1.0)] * 5
    )
    assert collect_tuples(churn.class_balance(labelled_df)) == [(5, 6, 1.2)]
    assert collect_tuples(churn.class_balance(labelled_df.filter("user = 2"))) == [
        (0, 1, None)
    ]


def test_roc_auc_matches_pairwise_reference(spark):
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 40, 500) / 40
    labels = rng.random(500) < scores
    rows = [
        ("mixed", *pair) for pair in zip(scores.tolist(), labels.tolist(), strict=True)
    ]
    rows += [
        ("mixed", NAN, False),
        ("mixed", None, True),
        (None, 0.7, True),
        ("unscored", None, True),
    ]
    rows += [("zeros", 0.0, True), ("zeros", -0.0, False)]
    actual = metrics.roc_auc(
        create_df(spark, "g string, s double, y boolean", rows),
        "s",
        F.col("y"),
        by=["g"],
    )
    expected_mixed = (
        "mixed",
        int(labels.sum()),
        int((~labels).sum()),
        pairwise_auc(scores, labels),
    )
    assert_same_rows(
        actual,
        [
            expected_mixed,
            (None, 1, 0, None),
            ("unscored", 0, 0, None),
            ("zeros", 1, 1, 0.5),
        ],
    )


def test_binary_metrics_without_predicted_positives(spark):
    df = create_df(
        spark, "s double, y boolean", [(0.5, True), (0.1, False), (NAN, True)]
    )
    assert collect_tuples(metrics.binary_metrics(df, "s", F.col("y"))) == [
        (0, 0, 1, 1, 0.5, None, 0.0, 1.0)
    ]


def test_regression_metrics_with_constant_predictions(spark):
    df = create_numeric_df(
        spark, p=[0.1, 0.1, 0.1, NAN, 0.1], y=[0.1, 1.1, -0.9, 5.0, None]
    )
    assert_same_rows(
        metrics.regression_metrics(df, "p", "y"),
        [(3, 1 / 3, math.sqrt(2 / 3), 0.0, None)],
    )


def test_multiclass_metrics(spark):
    df = create_df(
        spark,
        "logits array<double>, y int",
        [([0.0, 0.0], 1), ([1000.0, 0.0], 0), ([1000.0, 0.0], 1)],
    )
    assert_same_rows(
        metrics.multiclass_metrics(df, "logits", "y"),
        [(3, 1 / 3, (math.log(2) + 1000) / 3)],
    )
