"""Tests for feed queries and message jobs whose expected results cannot be expressed in SQL."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from pulsemill.declarations import MESSAGE_FIELDS, MESSAGE_LAYOUT
from pulsemill.jobs.feature_encoding import run_feature_encoding
from pulsemill.jobs.feed_report import run_feed_report
from pulsemill.plans.features import queries as features
from pulsemill.plans.messages import queries as messages
from tests.helpers import plain
from tests.helpers.tables import (
    assert_same_rows,
    to_pandas,
    read_parquet_pandas,
    read_parquet_records,
    collect_tuples,
)


@pytest.fixture(scope="module")
def log(data_dir):
    return read_parquet_pandas(data_dir, "impressions")


@pytest.fixture(scope="module")
def topic(data_dir):
    return read_parquet_records(data_dir, "feed_messages")


@pytest.fixture(scope="module")
def report(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("report")
    run_feed_report(spark, f"{data_dir}/impressions.parquet", str(output_dir))
    return output_dir


def chi_square_survival(statistic, dof):
    """Compute the chi-square survival function using the closed form for integer degrees of freedom."""
    half_statistic = statistic / 2
    powers = np.arange(dof % 2 / 2, dof / 2)
    terms = [
        math.exp(k * math.log(half_statistic) - half_statistic - math.lgamma(k + 1))
        for k in powers
    ]
    return dof % 2 * math.erfc(half_statistic**0.5) + sum(terms)


def test_report_previews_first_impression(report, log):
    preview = read_parquet_pandas(report, "preview").sort_values("position")
    assert preview.column_name.tolist() == log.columns.tolist()
    assert preview.value_text.iloc[0] == str(log.impression_id.min())


def test_report_age_quartiles_are_within_rank_error(report, log):
    for group in (
        read_parquet_pandas(report, "gender").fillna({"user_gender": -1}).itertuples()
    ):
        ages = log.user_age[log.user_gender.fillna(-1) == group.user_gender].dropna()
        assert group.n_ages == len(ages)
        for quantile, age in ((0.25, group.q25), (0.5, group.q50), (0.75, group.q75)):
            assert (ages < age).sum() <= (quantile + 0.01) * len(ages)
            assert (ages <= age).sum() >= (quantile - 0.01) * len(ages)


def test_report_chi_square_uses_full_contingency_tables(report, log):
    counts = (
        log.user_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
    )
    rows = log[log.user_id.isin(counts.index[:100])].assign(constant=1)
    for result in read_parquet_pandas(report, "chi_square").itertuples():
        observed = pd.crosstab(
            rows.user_id.to_numpy(), rows[result.feature].to_numpy()
        ).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        assert (result.n_rows, result.dof) == (
            observed.sum(),
            np.prod(np.array(observed.shape) - 1),
        )
        assert result.statistic == pytest.approx(
            ((observed - expected) ** 2 / expected).sum()
        )
        assert result.p_value == pytest.approx(
            chi_square_survival(result.statistic, result.dof) if result.dof else 1,
            abs=1e-6,
        )


def test_user_split_has_disjoint_train_and_test_users(spark, data_dir, log):
    rows = to_pandas(features.user_random_split(spark, data_dir))
    users = rows.drop_duplicates(["user_id", "split"])
    assert (len(rows), len(users)) == (len(log), log.user_id.nunique())
    assert (
        abs((users.split == "train").sum() - 0.7 * len(users))
        <= 2.5 * len(users) ** 0.5
    )


def test_shuffle_preserves_all_rows(spark, data_dir, log):
    rows = to_pandas(features.shuffle_impressions(spark, data_dir))
    assert sorted(rows.impression_id) == sorted(log.impression_id)
    assert sorted(rows.position) == list(range(1, len(log) + 1))
    assert abs(rows.position.corr(rows.impression_id.rank())) < 4 / len(log) ** 0.5


def test_background_sample_has_ten_distinct_impressions(spark, data_dir, log):
    sample = to_pandas(features.background_sample(spark, data_dir))
    assert sorted(sample.draw) == list(range(1, 11))
    assert sample.merge(log).impression_id.nunique() == 10


def test_saved_encoding_is_applied_to_new_data_without_refitting(
    spark, data_dir, small_data_dir, log, tmp_path
):
    run_feature_encoding(
        spark, "scaled", f"{data_dir}/impressions.parquet", str(tmp_path)
    )
    encoded = to_pandas(
        run_feature_encoding(
            spark, "scaled", f"{small_data_dir}/impressions.parquet", str(tmp_path)
        )
    )
    mean = log.user_age.mean()
    expected = (
        read_parquet_pandas(small_data_dir, "impressions").user_age.fillna(mean)
        / log.user_age.fillna(mean).std()
    )
    assert sorted(encoded.user_age) == pytest.approx(sorted(expected))


def test_published_messages_round_trip_to_source_rows(spark, data_dir):
    published = [
        (key, repr(json.loads(value)))
        for key, value in collect_tuples(messages.feed_message_publish(spark, data_dir))
    ]
    expected = [
        (
            str(row["impression_id"]),
            repr(
                {
                    name: None if pd.isna(row[name]) else row[name]
                    for name in MESSAGE_FIELDS
                }
            ),
        )
        for row in read_parquet_records(data_dir, "impressions")
    ]
    assert_same_rows(published, expected)


def test_decoded_messages_match_reference(spark, data_dir, topic):
    expected = []
    for message in topic:
        fields = plain.parse_message_fields(message["msg_value"])
        raw_values = {name: (fields or {}).get(name) for name in MESSAGE_FIELDS}
        values = [
            plain.number(text) if name in MESSAGE_LAYOUT.ranges else text
            for name, text in raw_values.items()
        ]
        expected.append((message["message_id"], fields is not None, *values))
    assert_same_rows(messages.stream_decode_messages(spark, data_dir), expected)


def test_featurized_messages_match_reference(spark, data_dir, topic):
    decoded = [
        (message["message_id"], plain.parse_message_fields(message["msg_value"]))
        for message in topic
    ]
    expected = [
        (message_id, *plain.featurize_message(fields))
        for message_id, fields in decoded
        if fields is not None
    ]
    assert_same_rows(messages.stream_featurize_messages(spark, data_dir), expected)


def test_online_regressions_match_reference(spark, data_dir, topic):
    assert_same_rows(
        messages.online_photo_regression(spark, data_dir), plain.online_weights(topic)
    )
    assert_same_rows(
        messages.online_regression_anchored(spark, data_dir),
        plain.online_weights(topic, 0.01, 0.05),
    )
