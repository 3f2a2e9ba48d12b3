"""Feature preparation queries over ``impressions``. Duplicate rows are kept and included in statistics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import DEFAULT_SEED, FEED_FEATURES
from pulsemill.functions.vectors import one_hot
from pulsemill.jobs.feature_encoding import SCALED_COL, run_feature_encoding
from pulsemill.kinds import FeatureType, get_feature_columns
from pulsemill.ml.categories import CategoryIndexer, index_categories
from pulsemill.ml.features import LINEAR, TREE, feature_pipeline, describe_feature_slots
from pulsemill.operators import sampling
from pulsemill.runtime.workspace import new_work_folder
from pulsemill.sources.tables import load_table, table_path

_VOCABULARY_CUTOFF_MS = int(datetime(2024, 3, 1, tzinfo=UTC).timestamp()) * 1000


def _load_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "impressions")


def _encode_impressions(spark: SparkSession, data_dir: str, encoding: str) -> DataFrame:
    folder = new_work_folder(spark, "encodings")
    return run_feature_encoding(
        spark, encoding, table_path(data_dir, "impressions"), folder
    )


def user_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log approximately 70/30 by user, so that no user appears in both splits."""
    impressions = _load_impressions(spark, data_dir).select("impression_id", "user_id")
    return sampling.random_split(impressions, ["user_id"], DEFAULT_SEED)


def shuffle_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the log into a reproducible random order."""
    impressions = sampling.number_duplicates(
        _load_impressions(spark, data_dir).select("impression_id")
    )
    return sampling.shuffle_rows(impressions, impressions.columns, DEFAULT_SEED).drop(
        sampling.DUPLICATE_INDEX
    )


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten distinct impressions as background data for model explanations."""
    impressions = _load_impressions(spark, data_dir).select(
        "impression_id", "user_id", "object_id", "audit_timestamp"
    )
    return sampling.sample_distinct(impressions, "impression_id", DEFAULT_SEED)


def impute_mean_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-impute the quantitative features and scale them to unit standard deviation."""
    return _encode_impressions(spark, data_dir, SCALED_COL)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature by descending frequency."""
    return index_categories(
        _load_impressions(spark, data_dir),
        get_feature_columns(FEED_FEATURES, FeatureType.CATEGORICAL),
    )


def unseen_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ``client_type`` for the full log using a vocabulary fitted on data before March 2024."""
    impressions = _load_impressions(spark, data_dir)
    before_cutoff = impressions.filter(F.col("audit_timestamp") < _VOCABULARY_CUTOFF_MS)
    indexer = CategoryIndexer(inputCols=["client_type"]).fit(before_cutoff)
    index = F.col("client_type_index")
    vocab_size = indexer.size("client_type")
    return indexer.transform(impressions).select(
        "impression_id",
        (index < vocab_size).alias("is_known"),
        index.alias("client_index"),
        one_hot(index, vocab_size).alias("client_slots"),
    )


def tree_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble imputed numeric features and category indexes into one vector per impression."""
    return _encode_impressions(spark, data_dir, TREE)


def linear_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble scaled numeric features and one-hot categories into one sparse vector per impression."""
    return _encode_impressions(spark, data_dir, LINEAR)


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every slot of the tree and linear feature vectors to its source column."""
    tree_pipeline = feature_pipeline(FEED_FEATURES, TREE).fit(
        _load_impressions(spark, data_dir)
    )
    # Both pipelines share the fitted vocabularies; only the last stage determines the slot layout.
    linear_pipeline = PipelineModel(
        [
            *tree_pipeline.stages[:-1],
            feature_pipeline(FEED_FEATURES, LINEAR).getStages()[-1],
        ]
    )
    tree_slots, linear_slots = (
        describe_feature_slots(spark, model).select(F.lit(family).alias("family"), "*")
        for family, model in ((TREE, tree_pipeline), (LINEAR, linear_pipeline))
    )
    return tree_slots.unionByName(linear_slots)
