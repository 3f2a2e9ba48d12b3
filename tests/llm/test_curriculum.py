"""Tests for curriculum mixing: per-source targets, whole-document sampling and training positions."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from pulsemill.llm.curriculum import (
    assign_schedules_round_robin,
    plan_mix,
    build_training_order,
)
from pulsemill.llm.queries import curriculum_mix
from tests.helpers.tables import (
    assert_same_rows,
    records,
    read_parquet_records,
    create_df,
    collect_tuples,
)
from tests.llm.corpus import uses_python_workers, with_clashing_columns, split_words

DOC_SIZE_SCHEMA = "doc_id bigint, source string, words bigint"


def create_schedules_df(spark, schedules):
    return create_df(spark, "source string, schedule array<double>", schedules.items())


def reference_targets(sizes, weights, budget, max_epochs):
    """Reshare the excess again and again until no source is above its cap."""
    capped = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_near_targets(rows, weights, budget, max_epochs):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes, weights, budget, max_epochs).items():
        source_rows = by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert all(
            row["taken"]
            == row["size"] * len(row["positions"])
            <= max_epochs * row["size"]
            for row in source_rows
        )


def test_cumulative_source_size_tracks_schedule_integral(spark):
    schedules = {"fading": [4.0, 0.0], "steady": [2.0], "late": [0.0, 0.0, 6.0, 0.0]}
    docs = create_df(
        spark,
        DOC_SIZE_SCHEMA,
        [(n, list(schedules)[n % 3], 1 + n % 7) for n in range(1500)],
    )
    ordered_df = build_training_order(
        plan_mix(
            docs,
            create_schedules_df(spark, schedules),
            "words",
            budget=1.5,
            max_epochs=2,
        )
    )
    assert not uses_python_workers(ordered_df)
    rows = records(ordered_df)
    assert [row["position"] for row in rows] == sorted(row["position"] for row in rows)
    positions = np.linspace(0, 1, 6001)
    for source, knots in schedules.items():
        source_rows = [row for row in rows if row["source"] == source]
        weights = np.interp(positions, np.linspace(0, 1, len(knots)), knots)
        for end in range(601, 6002, 600):
            expected_size = (
                source_rows[0]["target"]
                * np.trapezoid(weights[:end])
                / np.trapezoid(weights)
            )
            actual_size = sum(
                row["size"]
                for row in source_rows
                if row["position"] <= positions[end - 1]
            )
            assert actual_size == pytest.approx(expected_size, abs=3.6)
        assert len({row["doc_id"] for row in source_rows[:500]}) == 500


@pytest.mark.parametrize("budget", [0.3, 1.5, 5.0])
def test_excess_over_caps_is_redistributed_by_weight(spark, budget):
    rows = [
        (n, "hot" if n % 3 else ("a", "B", None, "é")[n % 4], n % 11 * (1 + n % 4) ** 2)
        for n in range(300)
    ]
    docs = create_df(spark, DOC_SIZE_SCHEMA, rows)
    plan = plan_mix(
        docs,
        assign_schedules_round_robin(docs, [[5.0], [1.0, 3.0], [1.0]]),
        "words",
        budget,
        max_epochs=2,
    )
    assert_near_targets(
        records(plan), {"B": 5, "a": 2, "hot": 1, "é": 5, None: 2}, budget, 2
    )


def test_plan_for_edge_case_rows_is_independent_of_order_and_partitioning(
    spark, request
):
    rows = [
        (None, "a", 5),
        (None, "a", 7),
        (1, "a", 4),
        (1, "a", 4),
        (2, "a", None),
        (3, "void", 0),
    ]
    rows += [(4, "unlisted", 9), (5, None, 10**12)]
    schedules = create_schedules_df(
        spark, {"a": [1.0], "void": [1.0], None: [1.0], "absent": [1.0]}
    )

    def build_plan(docs):
        return plan_mix(
            with_clashing_columns(docs, "size", "row", "bucket"),
            schedules,
            "words",
            2.0,
            2.0,
        )

    plan = build_plan(create_df(spark, DOC_SIZE_SCHEMA, rows))
    assert Counter(row["taken"] for row in records(plan)) == Counter(
        [10, 14, 8, 8, 0, 0, 0, 2 * 10**12]
    )
    assert set(collect_tuples(plan.select("row", "bucket", "`a.b`"))) == {("mine",) * 3}
    request.getfixturevalue("nothing_fits_broadcast")
    assert_same_rows(
        build_plan(create_df(spark, DOC_SIZE_SCHEMA, rows[::-1]).repartition(5)),
        collect_tuples(plan),
    )
    assert (
        build_training_order(build_plan(create_df(spark, DOC_SIZE_SCHEMA, []))).count()
        == 0
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="finite weights"):
        plan_mix(
            create_df(spark, DOC_SIZE_SCHEMA, [(1, "a", 1)]),
            create_schedules_df(spark, {"a": [1.0, -1.0]}),
            "words",
        )


def test_curriculum_mix_query_covers_all_documents(spark, data_dir):
    input_rows = read_parquet_records(data_dir, "documents")
    rows = records(curriculum_mix(spark, data_dir))
    assert {row["doc_id"]: row["size"] for row in rows} == {
        row["doc_id"]: len(split_words(row["text"])) for row in input_rows
    }
    sources = sorted(
        {row["source"] for row in input_rows},
        key=lambda source: (source is None, source),
    )
    assert_near_targets(
        rows,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)},
        1.5,
        2,
    )
