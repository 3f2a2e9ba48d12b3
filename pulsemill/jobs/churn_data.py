"""Training data preparation for churn models: labelling, class balancing and train/test splitting."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import DEFAULT_SEED, FEED_FEATURES
from pulsemill.kinds import FeatureSpec
from pulsemill.operators import sampling
from pulsemill.operators.churn import (
    LABEL,
    INACTIVITY_DAYS,
    attach_labels,
    churn_labels,
)
from pulsemill.operators.sampling import DUPLICATE_INDEX, SPLIT, TEST, TRAIN
from pulsemill.operators.selection import select_features
from pulsemill.runtime.workspace import materialize
from pulsemill.sources.tables import read_table, write_table

# Unique row key of ``prepare_sampling_table``, so that duplicate impressions are sampled independently.
ROW_KEY = ("impression_id", DUPLICATE_INDEX)
# Split value for rows excluded by undersampling.
UNUSED = "unused"


@dataclass(frozen=True)
class ChurnConfig:
    """Configuration for churn labelling and model training.

    Attributes:
        features: The feature columns available to the models.
        user: The user id column.
        time: The event time column, in epoch milliseconds.
        wait_days: The maximum number of inactive days that does not count as churn.
        trees: The number of boosted trees.
        depth: The maximum tree depth.
        rate: The boosting learning rate.
    """

    features: FeatureSpec = field(default_factory=FEED_FEATURES.copy)
    user: str = "user_id"
    time: str = "audit_timestamp"
    wait_days: float = INACTIVITY_DAYS
    trees: int = 10
    depth: int = 5
    rate: float = 0.3


FEED_CHURN_CONFIG = ChurnConfig()


def label_impressions(
    impressions_df: DataFrame, settings: ChurnConfig = FEED_CHURN_CONFIG
) -> DataFrame:
    """Add the user's churn label to each impression."""
    labels_df = churn_labels(
        impressions_df, settings.user, settings.time, settings.wait_days
    )
    return attach_labels(impressions_df, labels_df, settings.user)


def build_training_table(
    impressions_df: DataFrame, settings: ChurnConfig = FEED_CHURN_CONFIG
) -> DataFrame:
    """Return ``impression_id``, the user id, the features and ``is_churn`` for every impression."""
    features_df = select_features(
        impressions_df,
        settings.features,
        keep=["impression_id", settings.user, settings.time],
    )
    return label_impressions(features_df, settings).drop(settings.time)


def prepare_sampling_table(
    impressions_df: DataFrame, settings: ChurnConfig = FEED_CHURN_CONFIG
) -> DataFrame:
    """Return the rows of ``build_training_table`` with a unique ``ROW_KEY``, optimized for repeated scans."""
    labels_df = churn_labels(
        impressions_df, settings.user, settings.time, settings.wait_days
    )
    features_df = select_features(
        impressions_df, settings.features, keep=["impression_id", settings.user]
    )
    return sampling.number_duplicates_and_join(
        features_df,
        "impression_id",
        materialize(labels_df.select(settings.user, LABEL)),
        settings.user,
    )


def balance_then_split(df: DataFrame, seed: int) -> DataFrame:
    """Undersample the non-churn rows, then apply a stratified 70/30 train/test split. Both sets are balanced."""
    is_sampled = sampling.build_undersampling_filter(df, LABEL, ROW_KEY, seed)
    split_df = sampling.exact_split(
        df.withColumn("kept", is_sampled), ROW_KEY, seed, 0.7, strata=[LABEL, "kept"]
    )
    return split_df.withColumn(
        SPLIT, F.when(is_sampled, F.col(SPLIT)).otherwise(UNUSED)
    ).drop("kept")


def split_then_balance(df: DataFrame, seed: int, user: str | None = None) -> DataFrame:
    """Hold out 30 percent for testing, then undersample the rest. The test set keeps the original class distribution.

    A row-level split can leak labels: all rows of a user share a label, so a model can score well by memorizing users.
    Pass the ``user`` column to split by user and evaluate on unseen users.
    """
    split_df = sampling.random_split(df, [user] if user else ROW_KEY, seed)
    is_sampled = sampling.build_undersampling_filter(
        split_df.filter(F.col(SPLIT) == TRAIN), LABEL, ROW_KEY, seed
    )
    return split_df.withColumn(
        SPLIT,
        F.when((F.col(SPLIT) == TEST) | is_sampled, F.col(SPLIT)).otherwise(UNUSED),
    )


def run_churn_sample(
    spark: SparkSession,
    impressions_path: str,
    folder: str,
    seed: int = DEFAULT_SEED,
    settings: ChurnConfig = FEED_CHURN_CONFIG,
) -> DataFrame:
    """Write the ``balanced`` table: features and label for all churn rows and a random sample of non-churn rows.

    Returns every impression with its label and a ``kept`` flag indicating whether it was sampled.
    """
    labelled_df = prepare_sampling_table(read_table(spark, impressions_path), settings)
    is_sampled = sampling.build_undersampling_filter(labelled_df, LABEL, ROW_KEY, seed)
    write_table(
        labelled_df.filter(is_sampled).drop(settings.user, DUPLICATE_INDEX),
        folder,
        "balanced",
    )
    return labelled_df.select("impression_id", LABEL, is_sampled.alias("kept"))
