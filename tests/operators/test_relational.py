"""Tests for selection, joins, ranking, ordering and keyed record operations."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsemill.kinds import FeatureType
from pulsemill.operators import activity, joins, ordering, ranking, records, selection
from tests.helpers.shuffles import get_shuffle_columns
from tests.helpers.tables import NAN, assert_same_rows, create_df, collect_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """A skewed DataFrame with unique ids: about half the rows share one hot key and some have a null key."""
    rng = random.Random(0)
    rows = [
        (n, rng.choice([0, 0, 0, 0, 1, 2, 3, None]), rng.choice([None] * 30 + [1, 2]))
        for n in range(240)
    ]
    return create_df(
        spark, "id int, key bigint, value int", rng.sample(rows, len(rows))
    )


def test_select_features_and_transform_columns(spark):
    df = create_df(spark, "id int, a double, b string, c int", [(1, NAN, "x", 5)])
    spec = {"b": FeatureType.CATEGORICAL, "a": FeatureType.QUANTITATIVE}
    assert collect_tuples(selection.select_features(df, spec, keep=["id"])) == [
        (1, "x", None)
    ]
    assert selection.select_features(df, spec, [FeatureType.CATEGORICAL]).columns == [
        "b"
    ]
    assert collect_tuples(
        selection.transform_columns(df, ["id", "c"], lambda x: -x).drop("a")
    ) == [(-1, "x", -5)]


def test_preview_shows_single_row_with_smallest_key(spark):
    first_row = (1, NAN, None, ["a", None])
    df = create_df(
        spark,
        "id bigint, x double, s string, tags array<string>",
        [(2, 1.0, "b", []), first_row, first_row],
    )
    assert collect_tuples(selection.preview_row(df, "id")) == [
        ("id", 1, "bigint", "1", False),
        ("x", 2, "double", "NaN", False),
        ("s", 3, "string", None, True),
        ("tags", 4, "array<string>", "[a, null]", False),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, nothing_fits_broadcast, how):
    lookup_df = create_df(
        spark,
        "key int, name string",
        [(0, "hot"), (0, "twice"), (1, "one"), (9, "unused"), (None, "null")],
    )
    assert_same_rows(
        joins.join_lookup(skewed, lookup_df, ["key"], how),
        collect_tuples(skewed.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_identical_rows_across_partitions(
    spark, nothing_fits_broadcast
):
    facts_df = spark.range(120, numPartitions=12).select((F.col("id") * 0).alias("id"))
    joined_df = joins.salted_join(facts_df, spark.range(2).hint("merge"), ["id"])
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 1


def test_salt_buckets_scale_with_row_count_for_any_number_of_hot_keys(
    spark, nothing_fits_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 1000)
    key_counts_df = create_df(
        spark,
        "key int, n int",
        [(0, 4000), *((key, 8) for key in range(1, 1500)), (1500, 4), (1501, 4)],
    )
    facts_df = key_counts_df.select(
        "key", F.explode(F.sequence(F.lit(1), "n")).alias("place")
    )
    salted_df, replicated_df = joins.add_join_salt(
        facts_df, key_counts_df, ["key"], F.col("place")
    )
    assert collect_tuples(
        salted_df.groupBy("key", joins.SALT).count().select("count").distinct()
    ) == [(4,)]
    assert_same_rows(
        replicated_df.select("key", joins.SALT),
        collect_tuples(salted_df.select("key", joins.SALT).distinct()),
    )


def test_broadcast_size_check_includes_nested_data(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    schema = "items array<struct<text:string>>, tags map<string,string>"
    assert joins.fits_broadcast(
        create_df(spark, schema, [([("short",)], [("a", "b")]), (None, None)])
    )
    assert not joins.fits_broadcast(
        create_df(spark, schema, [([("long" * 300,)], None)])
    )
    assert not joins.fits_broadcast(
        create_df(spark, schema, [(None, [("a", "long" * 300)])])
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_number_rows_matches_window_function(skewed, by):
    order_by = [F.desc("value"), "id"]
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    assert_same_rows(
        ordering.number_rows(skewed, order_by, "n", by), collect_tuples(expected_df)
    )


def test_previous_non_null_matches_window_function(skewed):
    expected_df = skewed.withColumn(
        "seen",
        F.last("value", True).over(ordering.preceding_rows_window(["key"], ["id"])),
    )
    assert_same_rows(
        ordering.with_previous_non_null(
            skewed, ["key"], ["id"], F.col("value"), "seen"
        ),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize("by, hot_key", [(["key"], 0), (["key"], None), ([], 0)])
def test_previous_non_null_splits_only_hot_keys_across_partitions(
    skewed, monkeypatch, by, hot_key
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 60)
    df = skewed.replace(0, hot_key, "key")
    result_df = ordering.with_previous_non_null(df, by, ["id"], F.col("value"), "seen")
    expected_df = df.withColumn(
        "seen", F.last("value", True).over(ordering.preceding_rows_window(by, ["id"]))
    )
    assert_same_rows(result_df, collect_tuples(expected_df))
    group_partitions = {
        (tuple(group), partition)
        for *group, partition, _ in collect_tuples(
            result_df.select(*by, F.spark_partition_id(), "seen")
        )
    }
    partition_counts = Counter(group for group, _ in group_partitions)
    assert [group for group, count in partition_counts.items() if count > 1] == [
        (hot_key,) * len(by)
    ]


def test_previous_non_null_without_hot_keys_shares_shuffle_with_aggregation(skewed):
    result_df = ordering.with_previous_non_null(
        skewed, ["key"], ["id"], F.col("value"), "seen"
    )
    assert len(get_shuffle_columns(result_df.groupBy("key").agg(F.max("seen")))) == 1


def test_range_partitioning_splits_hot_key(skewed):
    partitioned_df = ordering.with_range_id(skewed, ["key", "id"])
    assert (
        len(
            {row[ordering.RANGE_ID] for row in partitioned_df.collect() if row.key == 0}
        )
        > 1
    )


def test_top_n_per_group_applies_limit_before_shuffle(skewed, capsys, monkeypatch):
    top_df = ranking.top_n_per_group(skewed, ["key"], ["id"], 2)
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    monkeypatch.setattr(ranking, "MAP_SIDE_RANK", 0)
    assert_same_rows(
        ranking.top_n_per_group(skewed, ["key"], ["id"], 2), collect_tuples(top_df)
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_top_keys_are_ranked_by_filtered_count_and_retain_all_rows(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("nothing_fits_broadcast")
    rows = [(3, True), (2, True), (2, False), (1, False), (None, True), (None, True)]
    result_df = ranking.restrict_to_top_keys(
        create_df(spark, "key int, counts boolean", rows), "key", 1, F.col("counts")
    )
    assert_same_rows(result_df, [(2, True, 1), (2, False, 1)])


def test_top_scored_skips_missing_scores_and_ranks_duplicates(spark):
    df = create_df(
        spark,
        "id int, p double",
        [(1, NAN), (2, None), (3, 0.5), (5, 0.9), (4, 0.9), (4, 0.9)],
    )
    assert collect_tuples(ranking.top_scored(df, "p", "id")) == [
        (1, 4, 0.9),
        (2, 4, 0.9),
        (3, 5, 0.9),
    ]


def test_filter_segment_applies_all_conditions(spark):
    rows = [
        (1, "a", 1, 0),
        (2, "a", 2, 0),
        (3, "A", 1, 0),
        (4, "a", 3, 0),
        (5, "a", 1, None),
        (6, None, None, 0),
    ]
    df = create_df(spark, "id int, kind string, code int, age int", rows)
    segment_df = selection.filter_segment(
        df, equals={"kind": "a"}, isin={"code": [1, 2]}, not_null=["age"]
    )
    assert_same_rows(segment_df, rows[:2])


def test_hourly_activity_series_and_segment_breakdown(spark):
    hour_ms = 3_600_000
    rows = [
        (1, 23 * hour_ms, "x", 1),
        (1, 24 * hour_ms, "x", 1),
        (1, 48 * hour_ms + 1, "x", None),
        (2, hour_ms, None, 2),
    ]
    df = create_df(
        spark,
        "user int, ms bigint, country string, gender int",
        [*rows, (3, 0, "x", 2), (None, 0, "y", None)],
    )
    hourly_df = activity.hourly_activity(df, "user", "ms", k=2)
    assert_same_rows(hourly_df, [(1, 3, 0, 2), (1, 3, 23, 1), (2, 1, 1, 1)])
    series_df = activity.collect_series(
        hourly_df, ["user"], {"hours": "hour", "counts": "n_rows"}
    )
    assert_same_rows(series_df, [(1, [0, 23], [2, 1]), (2, [1], [1])])
    assert_same_rows(
        activity.segment_breakdown(df, "country", "gender"),
        [("x", 1, 2), ("x", 2, 1), (None, 2, 1)],
    )


def test_daily_totals(spark):
    df = create_df(
        spark, "user int, ms bigint", [(1, 0), (1, 0), (2, 86_399_999), (1, 86_400_000)]
    )
    totals_df = activity.daily_totals(df, "user", "ms").drop("day")
    assert_same_rows(totals_df, [(3, 2, 0, 86_399_999), (1, 1, 86_400_000, 86_400_000)])


def test_lookup_delete_append_and_patch_records_by_key(spark):
    existing_df = create_df(
        spark, "id int, a string, b int", [(1, "x", 1), (2, "y", 2)]
    )
    rows = [(1, "p", 7, 1), (1, "", None, 2), (3, "n", 3, 4), (3, "m", None, 3)]
    changes_df = create_df(spark, "id int, a string, b int, n int", rows)
    assert records.lookup_records(existing_df, "id") is existing_df
    assert collect_tuples(records.lookup_records(existing_df, "id", [2, 9])) == [
        (2, "y", 2)
    ]
    assert collect_tuples(records.lookup_records(existing_df, "id", changes_df)) == [
        (1, "x", 1)
    ]
    assert collect_tuples(records.delete_records(existing_df, changes_df, "id")) == [
        (2, "y", 2)
    ]
    assert_same_rows(
        records.append_records(existing_df, changes_df, "id", ["n"]),
        [(1, "x", 1), (2, "y", 2), (3, "m", None)],
    )
    assert_same_rows(
        records.patch_records(existing_df, changes_df, "id", ["n"]),
        [(1, "", 7), (2, "y", 2)],
    )
