"""Queries over ``impressions``, one row per object shown to a user. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import FEED_FEATURES, LIKED
from pulsemill.jobs import feed_report
from pulsemill.kinds import FeatureType, get_feature_columns
from pulsemill.operators import (
    activity,
    contingency,
    metrics,
    ordering,
    quantiles,
    ranking,
    selection,
)
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.workspace import new_work_folder
from pulsemill.sources.tables import load_table, table_path


def _load_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "impressions")


def feed_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full feed report and return its results by section, subject and item."""
    folder = new_work_folder(spark, "feed_report")
    return feed_report.run_feed_report(
        spark, table_path(data_dir, "impressions"), folder
    )


def impression_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's schema with the values of its first impression."""
    return selection.preview_row(_load_impressions(spark, data_dir), "impression_id")


def liked_segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to photos and videos liked by users with gender 1 and a non-null country."""
    segment = selection.filter_segment(
        selection.filter_flag(_load_impressions(spark, data_dir), "feedback", LIKED),
        equals={"user_gender": 1},
        isin={"object_type": ["Photo", "Video"]},
        not_null=["user_country"],
    )
    return segment.select(
        "impression_id",
        "user_id",
        "object_id",
        "object_type",
        "user_country",
        "audit_timestamp",
    )


def object_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all liked objects, ordered by type and then by descending like count."""
    counts = feed_report.count_likes(_load_impressions(spark, data_dir))
    numbered = ordering.number_rows(
        counts, ["object_type", F.desc("likes"), "object_id"], "position"
    )
    return numbered.select("position", *counts.columns)


def top_liked_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most-liked objects of each type."""
    return feed_report.top_liked(_load_impressions(spark, data_dir))


def top_liked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each type's five most-liked objects into one row of arrays for a bar chart."""
    series = {"ranks": "rank", "object_ids": "object_id", "likes": "likes"}
    return activity.collect_series(
        top_liked_objects(spark, data_dir), ["object_type"], series
    ).drop("ranks")


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 users by impression count."""
    return ranking.top_keys(
        _load_impressions(spark, data_dir), "user_id", feed_report.NUM_ACTIVE_USERS
    )


def top_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all impressions of the 100 most active users."""
    impressions = feed_report.filter_active_users(_load_impressions(spark, data_dir))
    return impressions.select(
        "impression_id", "user_id", "object_type", "user_gender", "owner_id"
    )


def object_hourly_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impression counts by hour of day for the three most-liked objects, as parallel arrays."""
    hourly_counts = feed_report.object_hours(_load_impressions(spark, data_dir))
    return activity.collect_series(
        hourly_counts, ["object_id", "likes"], {"hours": "hour", "counts": "n_rows"}
    )


def user_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the impressions of the three most active users by hour of day."""
    return feed_report.user_hours(_load_impressions(spark, data_dir))


def country_gender_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impression counts by gender for each country, as parallel arrays."""
    counts = feed_report.country_genders(_load_impressions(spark, data_dir))
    return activity.collect_series(
        counts, ["user_country"], {"genders": "user_gender", "counts": "n_rows"}
    )


def age_quartiles_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impression count and approximate age quartiles per gender."""
    return feed_report.gender_ages(_load_impressions(spark, data_dir))


def exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of every quantitative feature."""
    return quantiles.exact_quantiles(
        _load_impressions(spark, data_dir),
        get_feature_columns(FEED_FEATURES, FeatureType.QUANTITATIVE),
    )


def user_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate impressions by user and object type (photo, post, video or other)."""
    object_types = {"photo": "Photo", "post": "Post", "video": "Video"}
    return contingency.crosstab(
        _load_impressions(spark, data_dir), "user_id", "object_type", object_types
    )


def contingency_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's deviation from independence in the contingency table of user by object type."""
    cells = contingency.contingency_cells(
        _load_impressions(spark, data_dir), "user_id", "object_type"
    )
    return cells.withColumnsRenamed(
        {"row_total": "user_total", "column_total": "type_total"}
    )


def top_user_chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square independence tests of features against user, for the 100 most active users."""
    return feed_report.run_independence_tests(_load_impressions(spark, data_dir))


def all_user_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square statistics for object type and owner against user, over all users."""
    test_results = contingency.chi_square_test(
        _load_impressions(spark, data_dir), ["object_type", "owner_id"], "user_id"
    )
    return test_results.withColumnRenamed("n_labels", "n_users").drop("p_value")


def like_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each of the ranker's two CTR estimates as a predictor of likes."""
    impressions = _load_impressions(spark, data_dir).withColumn(
        "is_liked", feed_report.is_liked()
    )
    score_columns = ["ctr_gender", "ctr_high"]
    placeholder_rows = create_local_dataframe(
        spark, zip(score_columns), "score_column string"
    )
    estimates = impressions.unpivot(
        "is_liked", score_columns, "score_column", "estimate"
    ).unionByName(placeholder_rows, allowMissingColumns=True)
    return metrics.roc_auc(
        estimates, "estimate", F.col("is_liked"), by=["score_column"]
    )


def like_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary classification metrics for ``ctr_high > 0.5`` as a predictor of likes."""
    return metrics.binary_metrics(
        _load_impressions(spark, data_dir), "ctr_high", feed_report.is_liked()
    )


def top_scored_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 40 impressions by the ranker's predicted like probability."""
    probability = F.col("ctr_high").alias("probability")
    impressions = _load_impressions(spark, data_dir).select(
        "impression_id", "user_id", "object_id", probability
    )
    return ranking.top_scored(impressions, "probability", "impression_id")
