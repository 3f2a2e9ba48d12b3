"""Tests for feature scaling, category indexing, feature vectors and the design matrix."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression

from pulsemill.kinds import FeatureType
from pulsemill.ml import categories, features
from pulsemill.ml.categories import CategoryIndexer
from pulsemill.ml.design import DesignMatrix
from pulsemill.ml.features import LINEAR, TREE, feature_pipeline, describe_feature_slots
from pulsemill.ml.scaling import MeanScaler
from pulsemill.ml.stages import load_model, save_model
from tests.helpers.tables import NAN, assert_same_rows, create_df, collect_tuples

SCHEMA = "id int, colour string, code int, void string, x double, flat double"
ROWS = [
    (0, "b", 3, None, 0.0, 0.1),
    (1, "b", 14, None, NAN, 0.1),
    (2, "a", None, None, 4.0, 0.1),
]
UNSEEN_ROW = (3, "B", 3, "new", None, 7.0)
SPEC = dict.fromkeys(
    ["colour", "code", "void"], FeatureType.CATEGORICAL
) | dict.fromkeys(["x", "flat"], FeatureType.QUANTITATIVE)
LINEAR_VECTORS = [
    [0, 0, 1, 0, 0, 1],
    [1, 0, 1, 0, 1, 0],
    [2, 0, 0, 1, 0, 0],
    [1, 0, 0, 0, 0, 1],
]


@pytest.fixture(scope="module")
def train(spark):
    return create_df(spark, SCHEMA, ROWS)


@pytest.fixture(scope="module")
def later(spark):
    return create_df(spark, SCHEMA, [*ROWS, UNSEEN_ROW])


def collect_feature_vectors(model, df):
    return [
        row.features
        for row in sorted(model.transform(df).select("id", "features").collect())
    ]


def test_scaler_returns_zero_for_constant_and_null_columns(spark):
    df = create_df(spark, "one double, none double", [(5.0, None)])
    assert collect_tuples(MeanScaler(inputCols=df.columns).fit(df).transform(df)) == [
        (0.0, 0.0)
    ]


def test_handle_invalid_policies_for_null_and_unseen_values(train, later):
    def encode(policy):
        model = CategoryIndexer(inputCols=["colour", "code"], handleInvalid=policy).fit(
            train
        )
        return sorted(
            map(
                tuple,
                model.transform(later)
                .select("id", "colour_index", "code_index")
                .collect(),
            )
        )

    assert encode("keep") == [(0, 0, 1), (1, 0, 0), (2, 1, 2), (3, 2, 1)]
    assert encode("skip") == [(0, 0, 1), (1, 0, 0)]
    with pytest.raises(SparkRuntimeException, match="unknown value of"):
        encode("error")
    with pytest.raises(ValueError, match="handleInvalid"):
        encode("ignore")


def test_tree_vectors_include_categorical_metadata(train, later):
    model = feature_pipeline(SPEC, TREE).fit(train)
    expected = [
        [0, 0.1, 0, 1, 0],
        [2, 0.1, 0, 0, 0],
        [4, 0.1, 1, 2, 0],
        [2, 7, 2, 1, 0],
    ]
    assert [
        list(vector) for vector in collect_feature_vectors(model, later)
    ] == expected
    nominal_attrs = (
        model.transform(later)
        .schema["features"]
        .metadata["ml_attr"]["attrs"]["nominal"]
    )
    assert nominal_attrs == [{"idx": 2, "num_vals": 3}, {"idx": 3, "num_vals": 3}]


def test_linear_vectors_match_across_output_formats(train, later, monkeypatch):
    def encode(output_format):
        return collect_feature_vectors(
            feature_pipeline(SPEC, LINEAR, form=output_format).fit(train), later
        )

    assert encode("array") == LINEAR_VECTORS
    assert [list(vector) for vector in encode("vector")] == LINEAR_VECTORS
    assert encode("sparse") == [
        (6, np.flatnonzero(v).tolist(), [x for x in v if x]) for v in LINEAR_VECTORS
    ]
    monkeypatch.setattr(features, "MAX_DENSE_WIDTH", 0)
    assert [vector.toArray().tolist() for vector in encode("vector")] == LINEAR_VECTORS


def test_large_vocabularies_round_trip_as_lookup_tables(
    spark, train, later, tmp_path, monkeypatch
):
    expected_slots = collect_tuples(
        describe_feature_slots(spark, feature_pipeline(SPEC, LINEAR).fit(train))
    )
    monkeypatch.setattr(categories, "INLINE_VALUES", 1)
    save_model(
        spark,
        feature_pipeline(SPEC, LINEAR, form="array").fit(train),
        str(tmp_path / "model"),
    )
    loaded_model = load_model(spark, str(tmp_path / "model"))
    assert loaded_model.stages[1].get("longSizes") == {"colour": 2, "code": 2}
    assert collect_feature_vectors(loaded_model, later) == LINEAR_VECTORS
    assert_same_rows(describe_feature_slots(spark, loaded_model), expected_slots)


def test_stages_support_spark_ml_pipelines_and_persistence(train, later, tmp_path):
    model = feature_pipeline(
        SPEC, LINEAR, LogisticRegression(labelCol="id", maxIter=5)
    ).fit(train)
    model.save(str(tmp_path / "model"))
    predictions_df = (
        PipelineModel.load(str(tmp_path / "model")).transform(later).where("id < 3")
    )
    assert_same_rows(
        predictions_df.select("id", "prediction"), [(0, 0.0), (1, 1.0), (2, 2.0)]
    )


def test_design_matrix_statistics_match_imputed_columns(spark):
    rng = np.random.default_rng(0)
    raw = pd.DataFrame(
        {
            f"gaps_{n_missing}": [NAN] * n_missing
            + list(rng.standard_cauchy(14 - n_missing))
            for n_missing in range(15)
        }
    )
    df = create_df(
        spark, ", ".join(f"{name} double" for name in raw), raw.to_numpy().tolist()
    )
    model = DesignMatrix(
        spec=dict.fromkeys(raw, FeatureType.QUANTITATIVE), targetCol="gaps_0", reach=0.5
    ).fit(df)

    imputed = raw.fillna(raw.quantile(0.5)).fillna(0)
    q25 = imputed.quantile(0.25)
    q75 = imputed.quantile(0.75)
    clipped = imputed.clip(q25 - 0.5 * (q75 - q25), q75 + 0.5 * (q75 - q25), axis=1)
    expected = ((clipped - clipped.min()) / (clipped.max() - clipped.min())).fillna(0)
    actual = [
        [target, *vector]
        for target, vector in collect_tuples(
            model.transform(df).select("target", "features")
        )
    ]
    assert np.array(actual) == pytest.approx(expected.to_numpy(), abs=1e-12)
    assert "target" not in model.transform(df.drop("gaps_0")).columns
