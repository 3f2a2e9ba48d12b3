"""Build the feed report: most-liked objects, hourly activity, user demographics and independence tests."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import LIKED
from pulsemill.functions.text import has_flag
from pulsemill.operators.activity import (
    count_by_hour,
    hourly_activity,
    segment_breakdown,
)
from pulsemill.operators.contingency import chi_square_test
from pulsemill.operators.joins import join_lookup
from pulsemill.operators.quantiles import approx_quantiles
from pulsemill.operators.ranking import (
    count_by,
    restrict_to_top_keys,
    rank_top_rows,
    top_keys,
    top_n_per_group,
)
from pulsemill.operators.selection import preview_row
from pulsemill.runtime.session import run_concurrently
from pulsemill.runtime.workspace import materialize
from pulsemill.sources.tables import read_table, write_tables

# Number of top users in the independence tests, and of top users and objects in the hourly breakdowns.
NUM_ACTIVE_USERS = 100
HOURLY_TOP_N = 3

# SQL expressions for each section's (subject, item, value) columns in the report summary.
_SUMMARY_COLUMNS = {
    "top_liked": ("object_type", "object_id", "likes"),
    "object_hours": ("object_id", "hour", "n_rows"),
    "user_hours": ("user_id", "hour", "n_rows"),
    "gender": ("user_gender", "'rows'", "n_rows"),
    "country_gender": ("user_country", "user_gender", "n_rows"),
    "chi_square": ("feature", "'statistic'", "statistic"),
}


def is_liked() -> Column:
    """Return a boolean column indicating whether an impression was liked."""
    return has_flag("feedback", LIKED)


def count_likes(impressions: DataFrame) -> DataFrame:
    """Count likes by object type and ID, omitting objects with no likes."""
    return count_by(impressions, ["object_type", "object_id"], is_liked(), "likes")


def top_liked(impressions: DataFrame, n: int = 5) -> DataFrame:
    """Rank the ``n`` most-liked objects of each type."""
    return _rank_by_likes(count_likes(impressions), n)


def object_hours(impressions: DataFrame) -> DataFrame:
    """Count all impressions, liked or not, by hour of day for the three most-liked objects."""
    hourly_df = hourly_activity(
        impressions, "object_id", "audit_timestamp", HOURLY_TOP_N, is_liked()
    )
    return hourly_df.withColumnRenamed("key_rows", "likes")


def user_hours(impressions: DataFrame) -> DataFrame:
    """Count impressions by hour of day for the three most active users."""
    return hourly_activity(
        impressions, "user_id", "audit_timestamp", HOURLY_TOP_N
    ).drop("key_rows")


def gender_ages(impressions: DataFrame) -> DataFrame:
    """Compute impression counts and approximate age quartiles by gender."""
    return approx_quantiles(impressions, "user_age", ["user_gender"]).withColumnRenamed(
        "n_values", "n_ages"
    )


def country_genders(impressions: DataFrame) -> DataFrame:
    """Count impressions by country and known gender."""
    return segment_breakdown(impressions, "user_country", "user_gender")


def filter_active_users(impressions: DataFrame) -> DataFrame:
    """Filter impressions to the most active users."""
    return restrict_to_top_keys(impressions, "user_id", NUM_ACTIVE_USERS).drop(
        "key_rows"
    )


def run_independence_tests(impressions: DataFrame) -> DataFrame:
    """Test features for independence from ``user_id`` among top users; ``user_id`` and a constant are controls."""
    return _run_chi_square_tests(filter_active_users(impressions))


def run_feed_report(
    spark: SparkSession, impressions_path: str, report_folder: str
) -> DataFrame:
    """Write each section of the feed report to its own table.

    Likes per object and rows per user are counted once and reused by all sections that rank by them.
    Returns a summary of the written sections as ``(section, subject, item, value)``.
    """
    impressions = read_table(spark, impressions_path)
    unranked_sections = {
        "preview": partial(preview_row, impressions, "impression_id"),
        "gender": partial(gender_ages, impressions),
        "country_gender": partial(country_genders, impressions),
    }
    tables_by_group = run_concurrently(
        spark,
        {
            "unranked": lambda: write_tables(spark, report_folder, unranked_sections),
            "objects": lambda: write_tables(
                spark, report_folder, _build_object_sections(impressions)
            ),
            "users": lambda: write_tables(
                spark, report_folder, _build_user_sections(impressions)
            ),
        },
    )
    tables = {
        name: table
        for group in tables_by_group.values()
        for name, table in group.items()
    }
    summary_dfs = [
        tables[section].selectExpr(
            f"'{section}' AS section",
            f"string({subject}) AS subject",
            f"string({item}) AS item",
            f"double({value}) AS value",
        )
        for section, (subject, item, value) in _SUMMARY_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def _build_object_sections(
    impressions: DataFrame,
) -> dict[str, Callable[[], DataFrame]]:
    likes = materialize(count_likes(impressions))
    total_likes_df = likes.groupBy("object_id").agg(F.sum("likes").alias("likes"))
    top_objects_df = rank_top_rows(
        total_likes_df, [F.desc("likes"), "object_id"], HOURLY_TOP_N
    )
    top_object_impressions = join_lookup(
        impressions, top_objects_df, ["object_id"], "inner", max_rows=HOURLY_TOP_N
    )
    return {
        "top_liked": partial(_rank_by_likes, likes),
        "object_hours": partial(
            count_by_hour,
            top_object_impressions,
            ["object_id", "likes"],
            "audit_timestamp",
        ),
    }


def _build_user_sections(impressions: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    user_ids = [
        row.user_id
        for row in sorted(top_keys(impressions, "user_id", NUM_ACTIVE_USERS).collect())
    ]
    top_users_df, active_users_df = (
        impressions.filter(F.col("user_id").isin(ids))
        for ids in (user_ids[:HOURLY_TOP_N], user_ids)
    )
    return {
        "user_hours": partial(
            count_by_hour, top_users_df, ["user_id"], "audit_timestamp"
        ),
        "chi_square": partial(_run_chi_square_tests, active_users_df),
    }


def _rank_by_likes(likes: DataFrame, n: int = 5) -> DataFrame:
    ranked_df = top_n_per_group(
        likes, ["object_type"], [F.desc("likes"), "object_id"], n
    )
    return ranked_df.select("object_type", "rank", "object_id", "likes")


def _run_chi_square_tests(rows: DataFrame) -> DataFrame:
    features = ["object_type", "user_gender", "user_id", "owner_id", "constant"]
    results_df = chi_square_test(
        rows.withColumn("constant", F.lit(1)), features, "user_id"
    )
    return results_df.select(
        "feature", "n_rows", "statistic", "dof", F.bround("p_value", 6).alias("p_value")
    )
