"""Tests for churn sampling, models and explanations on the impression log."""

import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from pulsemill.declarations import FEED_FEATURES
from pulsemill.functions.times import DAY_MS
from pulsemill.functions.vectors import vector_element
from pulsemill.jobs.churn_data import (
    ChurnConfig,
    prepare_sampling_table,
    run_churn_sample,
    split_then_balance,
)
from pulsemill.jobs.churn_model import run_churn_scoring, run_churn_training
from pulsemill.jobs.churn_study import run_model_comparison
from pulsemill.kinds import FeatureType, get_feature_columns
from pulsemill.ml.stages import load_model
from pulsemill.plans.churn import queries
from pulsemill.plans.features.queries import linear_feature_vectors
from pulsemill.sources.tables import load_table
from tests.helpers.tables import (
    assert_same_rows,
    to_pandas,
    pairwise_auc,
    read_parquet_pandas,
)


def load_labeled_impressions(input_dir):
    rows = read_parquet_pandas(input_dir, "impressions")
    inactivity_ms = rows.audit_timestamp.max() - rows.groupby(
        "user_id"
    ).audit_timestamp.transform("max")
    return (
        rows.assign(label=inactivity_ms > 14 * DAY_MS)
        .drop_duplicates("impression_id")
        .set_index("impression_id")
    )


def assert_beats_every_single_feature(scores, column, data_dir):
    test = scores[scores.split == "test"].join(
        load_labeled_impressions(data_dir), on="impression_id"
    )
    imputed = [
        test[name].fillna(test[name].mean())
        for name in get_feature_columns(FEED_FEATURES, FeatureType.QUANTITATIVE)
    ]
    assert (test.is_churn == test.label).all()
    assert pairwise_auc(test[column], test.label) >= 0.5 + max(
        abs(pairwise_auc(x, test.label) - 0.5) for x in imputed
    )


@pytest.fixture(scope="module")
def copied_dir(data_dir, tmp_path_factory):
    """Write an impression log in which a third of the rows are duplicates of one retained user's row."""
    output_dir = tmp_path_factory.mktemp("copied")
    rows = pq.read_table(f"{data_dir}/impressions.parquet")
    latest_index = int(np.argmax(rows["audit_timestamp"]))
    pq.write_table(
        rows.take([*range(len(rows)), *[latest_index] * (len(rows) // 2)]),
        output_dir / "impressions.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def report(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("comparison"))
    run_model_comparison(spark, f"{data_dir}/impressions.parquet", output_dir)
    return output_dir


def test_undersampling_samples_duplicates_independently(spark, copied_dir, tmp_path):
    rows = to_pandas(
        run_churn_sample(spark, f"{copied_dir}/impressions.parquet", str(tmp_path))
    )
    rows = rows.join(load_labeled_impressions(copied_dir), on="impression_id")
    assert rows.kept[rows.label].all()
    for _, is_sampled in rows[~rows.label].groupby(rows.audit_timestamp // DAY_MS).kept:
        expected = len(is_sampled) * rows.label.mean()
        assert abs(is_sampled.sum() - expected) <= 5 * expected**0.5 + 5
    assert read_parquet_pandas(tmp_path, "balanced").shape == (
        rows.kept.sum(),
        len(FEED_FEATURES) + 2,
    )


def test_stratified_split_is_exact_per_class_and_uniform_across_days(spark, copied_dir):
    rows = to_pandas(queries.churn_stratified_split(spark, copied_dir)).join(
        load_labeled_impressions(copied_dir), on="impression_id"
    )
    is_train = rows.split == "train"
    assert sorted(rows.impression_id) == sorted(
        read_parquet_pandas(copied_dir, "impressions").impression_id
    )
    assert all(
        group.sum() == 7 * len(group) // 10 for _, group in is_train.groupby(rows.label)
    )
    by_day = is_train.groupby(rows.audit_timestamp // DAY_MS)
    assert all(
        abs(group.sum() - 0.7 * len(group)) <= 3 * len(group) ** 0.5 + 2
        for _, group in by_day
    )


def test_split_by_user_holds_out_test_users(spark, small_data_dir):
    split_df = split_then_balance(
        prepare_sampling_table(load_table(spark, small_data_dir, "impressions")),
        seed=1,
        user="user_id",
    )
    users = to_pandas(split_df).groupby("split").user_id.agg(set)
    assert users["test"].isdisjoint(users["train"] | users["unused"])


def test_logistic_weights_minimize_log_loss(spark, data_dir):
    vectors = to_pandas(linear_feature_vectors(spark, data_dir))
    x = np.zeros((len(vectors), vectors.width[0] + 1))
    y = load_labeled_impressions(data_dir).label[vectors.impression_id].to_numpy()
    for row, indices, values in zip(x, vectors.slots, vectors.slot_values, strict=True):
        row[indices], row[-1] = values, 1
    optimal_weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ optimal_weights))
        optimal_weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + 1e-6 * np.eye(len(optimal_weights)), x.T @ (p - y)
        )

    def log_loss(weights):
        return np.mean(np.logaddexp(0, x @ weights) - y * (x @ weights))

    coefficients = to_pandas(
        queries.churn_logistic_weights(spark, data_dir)
    ).sort_values("slot")
    assert coefficients.feature.iloc[[0, 12, -1]].tolist() == [
        "user_age",
        "object_type=Post",
        "intercept",
    ]
    assert log_loss(coefficients.weight.to_numpy()) < log_loss(optimal_weights) + 0.001


def test_boosted_study_stratifies_balanced_rows_by_class(spark, data_dir):
    scores = to_pandas(queries.churn_boosted_study(spark, data_dir))
    balanced = scores[scores.split != "unused"]
    assert balanced.is_churn.sum() == scores.is_churn.sum()
    assert all(
        (group == "train").sum() == 7 * len(group) // 10
        for _, group in balanced.groupby("is_churn").split
    )
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert_beats_every_single_feature(scores, "probability", data_dir)


@pytest.mark.parametrize("model", ["tree", "logistic"])
def test_comparison_evaluates_each_model_on_holdout_set(spark, data_dir, report, model):
    scores = read_parquet_pandas(report, "scores")
    column = f"{model}_probability"
    train = scores[scores.split == "train"]
    test = scores[scores.split == "test"]
    assert len(test) / len(scores) == pytest.approx(0.3, abs=0.02)
    assert test.is_churn.mean() == pytest.approx(scores.is_churn.mean(), abs=0.03)
    assert_beats_every_single_feature(scores, column, data_dir)

    predicted = test[column] > 0.5
    churned = test.is_churn == 1
    expected = [
        pairwise_auc(train[column], train.is_churn),
        pairwise_auc(test[column], churned),
        (predicted == churned).mean(),
    ]
    expected += [churned[predicted].mean(), predicted[churned].mean()]
    assert read_parquet_pandas(report, "comparison").set_index("model").loc[
        model
    ].tolist() == pytest.approx(expected)
    rescored_df = load_model(spark, f"{report}/{model}_model").transform(
        load_table(spark, data_dir, "impressions")
    )
    probabilities_df = rescored_df.select(
        "impression_id", vector_element("class_probabilities", 1)
    )
    assert_same_rows(
        probabilities_df, scores[["impression_id", column]].itertuples(index=False)
    )


@pytest.mark.parametrize("model", ["tree", "logistic"])
def test_shapley_values_cover_highest_risk_rows_and_sum_to_prediction(report, model):
    scores = read_parquet_pandas(report, "scores")
    explanations = read_parquet_pandas(report, f"{model}_riskiest")
    test = scores[scores.split == "test"].sort_values(
        [f"{model}_probability", "impression_id"], ascending=[False, True]
    )
    by_rank = explanations.groupby("risk_rank")
    probability = by_rank.probability.first().to_numpy()
    total = (by_rank.base_value.first() + by_rank.shapley_value.sum()).to_numpy()
    assert by_rank.impression_id.first().tolist() == test.impression_id[:40].tolist()
    assert all(sorted(names) == sorted(FEED_FEATURES) for _, names in by_rank.feature)
    assert total == pytest.approx(
        np.log(probability / (1 - probability)) if model == "tree" else probability,
        abs=1e-9,
    )


def test_sampled_shapley_values_match_permutation_estimate(report):
    by_rank = read_parquet_pandas(report, "logistic_riskiest").groupby("risk_rank")
    permutations = (
        np.random.default_rng(0).random((4000, len(FEED_FEATURES))).argsort(axis=1)
    )
    for _, explanation in by_rank:
        background = np.stack(explanation.background_terms)
        intercept = explanation.intercept.iloc[0]
        deltas = (explanation.term.to_numpy()[:, None] - background)[permutations]
        logits = intercept + background.sum(axis=0) + deltas.cumsum(axis=1)
        contributions = (np.tanh(logits / 2) - np.tanh((logits - deltas) / 2)).mean(
            axis=2
        ) / 2
        estimate = np.bincount(permutations.ravel(), contributions.ravel()) / len(
            permutations
        )
        assert 1 / (1 + np.exp(-intercept - explanation.term.sum())) == pytest.approx(
            explanation.probability.iloc[0]
        )
        assert explanation.shapley_value.to_numpy() == pytest.approx(
            estimate, abs=0.025
        )


def test_refitting_reproduces_comparison_driver_summary(spark, data_dir, report):
    expected = []
    for model in ("tree", "logistic"):
        explanations = read_parquet_pandas(report, f"{model}_riskiest")
        means = (
            explanations.groupby("feature")
            .shapley_value.mean()
            .sort_values(kind="stable")
        )
        expected += [
            (model, rank, *entry)
            for rank, entry in enumerate(means.items(), start=1)
            if not 6 < rank < 25
        ]
    summaries = pd.concat(
        read_parquet_pandas(report, f"{model}_summary")
        for model in ("tree", "logistic")
    )
    assert_same_rows(list(summaries.itertuples(index=False, name=None)), expected)
    assert_same_rows(queries.churn_driver_summary(spark, data_dir), expected)


def test_single_class_input_yields_null_scores_and_no_weights(
    spark, small_data_dir, tmp_path
):
    pq.write_table(
        pq.read_table(f"{small_data_dir}/impressions.parquet").take([0] * 20),
        tmp_path / "impressions.parquet",
    )
    scores = to_pandas(queries.churn_model_comparison(spark, str(tmp_path)))
    assert len(scores) == 20
    assert scores[["tree_probability", "logistic_probability"]].isna().all(axis=None)
    assert queries.churn_logistic_weights(spark, str(tmp_path)).isEmpty()
    assert to_pandas(
        queries.churn_log_scoring(spark, str(tmp_path))
    ).isna().sum().tolist() == [0, 20, 20, 20, 20]


def test_trains_and_evaluates_on_small_log_with_unique_countries(
    spark, small_data_dir, tmp_path
):
    base_df = (
        load_table(spark, small_data_dir, "impressions")
        .limit(1)
        .selectExpr("*", "explode(sequence(0L, 19L)) AS n")
    )
    unique_columns = dict.fromkeys(
        ["impression_id", "user_id", "user_country"], base_df.n
    )
    impressions_df = base_df.withColumns(
        unique_columns | {"audit_timestamp": base_df.n % 2 * 20 * DAY_MS}
    )
    impressions_df.write.parquet(f"{tmp_path}/impressions.parquet")
    scores = to_pandas(
        run_model_comparison(
            spark, f"{tmp_path}/impressions.parquet", f"{tmp_path}/report", by_user=True
        )
    )
    assert len(scores) == 20 and scores.tree_probability.between(0, 1).all()

    test = scores[scores.split == "test"]
    metrics = to_pandas(
        queries.churn_unseen_user_metrics(spark, str(tmp_path))
    ).set_index("model")
    for model in ("tree", "logistic"):
        assert (
            metrics.accuracy[model]
            == ((test[f"{model}_probability"] > 0.5) == test.is_churn).mean()
        )
    # Country is the only feature that varies, so the logistic model memorizes its training users and cannot generalize.
    assert metrics.loc[
        ["tree", "logistic"], ["train_auc", "test_auc"]
    ].to_numpy().tolist() == [[0.5, 0.5], [1, 0.5]]


def test_saved_tree_model_scores_and_explanations_match_comparison(
    spark, data_dir, report
):
    rows = to_pandas(queries.churn_log_scoring(spark, data_dir)).sort_values(
        "impression_id"
    )
    expected = read_parquet_pandas(report, "scores").sort_values("impression_id")
    log_odds = np.log(
        expected.tree_probability / (1 - expected.tree_probability)
    ).to_numpy()
    assert rows.probability.to_numpy() == pytest.approx(
        expected.tree_probability.to_numpy(), abs=1e-9
    )
    assert (rows.base_value + rows.shapley_values.map(sum)).to_numpy() == pytest.approx(
        log_odds, abs=1e-9
    )
    assert rows.base_value.iloc[0] == pytest.approx(
        log_odds[expected.split == "train"].mean()
    )


def test_training_applies_config_and_scoring_requires_only_features(
    spark, small_data_dir, tmp_path
):
    impressions_df = load_table(spark, small_data_dir, "impressions")
    renamed_df = impressions_df.selectExpr(
        "impression_id", "user_id who", "audit_timestamp ms", "platform", "user_age"
    )
    renamed_df.write.parquet(f"{tmp_path}/a")
    impressions_df.selectExpr("impression_id", "'unseen' platform", "user_age").limit(
        7
    ).write.parquet(f"{tmp_path}/b")
    features = {
        "platform": FeatureType.CATEGORICAL,
        "user_age": FeatureType.QUANTITATIVE,
    }
    config = ChurnConfig(features, user="who", time="ms", wait_days=3, trees=2, depth=2)
    run_churn_training(spark, f"{tmp_path}/a", f"{tmp_path}/model", settings=config)
    assert (
        json.loads((tmp_path / "model/version=0/settings.json").read_text())[
            "wait_days"
        ]
        == 3
    )
    assert load_model(spark, f"{tmp_path}/model/version=0").stages[-1].getNumTrees == 2
    scores = to_pandas(
        run_churn_scoring(spark, f"{tmp_path}/model", f"{tmp_path}/b", str(tmp_path))
    )
    assert np.stack(scores.shapley_values).shape == (7, 2)
    assert read_parquet_pandas(tmp_path, "features").sort_values(
        "position"
    ).feature.tolist() == ["user_age", "platform"]
