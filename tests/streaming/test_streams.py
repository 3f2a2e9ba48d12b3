"""Check that streams match batch results after every micro-batch, including with late data, restarts and replays."""

import json
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulsemill.declarations import MESSAGE_FIELDS, MESSAGE_LAYOUT, PORTAL_RULES
from pulsemill.functions.times import DAY_MS
from pulsemill.jobs import feed_streams
from pulsemill.operators.catalog import CATALOG_SCHEMA
from pulsemill.operators.clicks import LOG_SCHEMA, click_metrics
from pulsemill.operators.embedding import Encoder
from pulsemill.operators.pages import FETCH_SCHEMA
from pulsemill.operators.search_calls import CALL_SCHEMA
from pulsemill.plans.messages.queries import feed_topic_learning
from pulsemill.sources.tables import stream_table
from pulsemill.sources.topics import MESSAGE_SCHEMA, FolderTopic
from pulsemill.sources.versions import ChangeLog
from pulsemill.streaming import catalog
from pulsemill.streaming.catalog import CatalogRefresher
from pulsemill.streaming.churn import VISIT_SCHEMA
from pulsemill.streaming.messages import MessageTable
from pulsemill.streaming.online_regression import OnlineRegression
from pulsemill.streaming.search_log import SearchLogTracker
from pulsemill.streaming.topic_learning import TopicLearner
from tests.helpers import plain
from tests.helpers.calls import SEARCH_HIT, INITIAL_LOG, make_random_calls
from tests.helpers.portal import detail, make_fetch, listing
from tests.helpers.tables import (
    assert_same_rows,
    at,
    to_pandas,
    records,
    read_parquet_pandas,
    create_df,
    collect_tuples,
)

LENGTH_ENCODER = Encoder(
    "length", lambda: lambda texts: [[len(text)] for text in texts]
)


class StreamSourceFolder:
    """An input directory for a Parquet file stream, with a sibling state directory."""

    def __init__(self, spark, root, schema):
        self._spark = spark
        self._schema = schema
        self.rows = []
        self.path = str(root / "inbox")
        self.state = str(root / "state")
        (root / "inbox").mkdir()

    def deliver(self, rows):
        batch_df = create_df(
            self._spark, self._schema, [tuple(row.values()) for row in rows]
        )
        pq.write_table(batch_df.toArrow(), f"{self.path}/{len(self.rows)}.parquet")
        self.rows += rows

    def stream(self):
        return stream_table(self._spark, self.path, self._schema)


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a helper that runs a stream and fails it after a partial micro-batch write, forcing a replay."""
    original_put = ChangeLog.put

    def put_and_fail(self, changes, version):
        original_put(self, changes, version)
        raise InterruptedError("stopped by the test")

    def run_with_failure(run_stream):
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patched.setattr(ChangeLog, "put", put_and_fail)
            run_stream()

    return run_with_failure


def messages(first_id, seconds):
    """Return synthetic messages arriving in the given seconds; the first has deliberately truncated JSON."""
    rng = random.Random(first_id)
    fields = [
        {"client_type": rng.choice(["WEB", "TV"]), "num_photos": rng.randrange(326)}
        for _ in seconds
    ]
    payloads = ['{"num_photos": 3', *map(json.dumps, fields[1:])]
    return [
        {
            "message_id": n,
            "topic_lane": 0,
            "arrived_at": at(second + rng.random()),
            "msg_key": "1",
            "msg_value": payload,
        }
        for n, (second, payload) in enumerate(
            zip(seconds, payloads, strict=True), start=first_id
        )
    ]


def test_messages_are_appended_exactly_once_within_rate_limit(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, MESSAGE_SCHEMA)
    topic = FolderTopic(source.path, max_messages=3)
    decoded_table = MessageTable.decoded(
        topic.read_stream(spark), MESSAGE_LAYOUT, source.state
    )
    source.deliver(messages(0, [0, 0]))
    decoded_table.start().awaitTermination()
    source.deliver(messages(10, [1, 1, 1]))
    source.deliver(messages(20, [2, 2, 2]))
    resumed_query = decoded_table.start(interval="100 milliseconds")
    resumed_query.processAllAvailable()
    resumed_query.stop()
    assert [
        progress.numInputRows
        for progress in resumed_query.recentProgress
        if progress.numInputRows
    ] == [3, 3]
    expected = [(row["message_id"], row["message_id"] % 10 > 0) for row in source.rows]
    assert_same_rows(decoded_table.read().select("message_id", "is_valid"), expected)


def test_online_regression_trains_in_timestamp_order_despite_late_data(
    spark, tmp_path, crash_after_writing
):
    source = StreamSourceFolder(spark, tmp_path, MESSAGE_SCHEMA)

    def run_stream():
        return feed_streams.run_online_regression(
            spark, source.path, source.state, [0.01] * 18, penalty=0.05
        )

    for batch_id, seconds in enumerate(
        [[9, 2, 2, 3, 7], [3, 3, 5], [4], [0, 0, 7], [8, 8]]
    ):
        source.deliver(messages(10 * batch_id, seconds))
        if batch_id == 1:
            crash_after_writing(run_stream)
        assert_same_rows(
            run_stream(), plain.online_weights(source.rows, base=0.01, penalty=0.05)
        )
    assert spark.read.parquet(f"{source.state}/invalid").count() == 5


def test_online_regression_per_second_counts_are_exact_across_partitions(
    spark, tmp_path
):
    # Second s contains the 2s + 1 messages where floor(sqrt(id)) == s.
    batch_df = spark.range(3600).selectExpr(
        "timestamp_seconds(floor(sqrt(id))) AS arrived_at", "'{}' AS msg_value"
    )
    learner = OnlineRegression(spark, str(tmp_path), MESSAGE_LAYOUT)
    learner.take_delivery(batch_df.repartition(7), 0)
    counts_df = learner.weight_updates().where("slot = 0").select("n_rows")
    assert_same_rows(counts_df, [(2 * second + 1,) for second in range(60)])


def assert_predictions_use_updated_weights(predictions, payloads):
    events = [
        {"arrived_at": at(batch_no), "msg_value": payload}
        for batch_no, payload in zip(predictions.batch_no, payloads, strict=True)
    ]
    weights = np.reshape(
        [weight for *_, weight in plain.online_weights(events)], (-1, 18)
    )
    features, labels = zip(
        *(
            plain.featurize_message(plain.parse_message_fields(payload))
            for payload in payloads
        ),
        strict=True,
    )
    assert predictions.label.tolist() == pytest.approx(labels)
    assert predictions.prediction.to_numpy() == pytest.approx(
        (features * weights[predictions.batch_no - 1]).sum(axis=1), abs=1e-9
    )


def test_topic_learner_splits_large_micro_batches_and_is_idempotent(spark, tmp_path):
    learner = TopicLearner(spark, str(tmp_path), MESSAGE_LAYOUT, batch_limit=3)
    batches = [messages(0, [0] * 8), messages(10, [0]), messages(20, [0] * 3)]
    for batch_id in (0, 0, 1, 2):
        learner.take_delivery(
            create_df(
                spark,
                MESSAGE_SCHEMA,
                [tuple(row.values()) for row in batches[batch_id]],
            ),
            batch_id,
        )
    predictions = to_pandas(learner.predictions()).sort_values("message_id")
    assert predictions.batch_no.tolist() == [1, 1, 1, 2, 2, 2, 3, 4, 4]
    assert_predictions_use_updated_weights(
        predictions, [row["msg_value"] for batch in batches for row in batch[1:]]
    )


def test_topic_learner_repartitions_single_partition_batch_across_all_cores(
    spark, tmp_path
):
    learner = TopicLearner(spark, str(tmp_path), MESSAGE_LAYOUT, batch_limit=100)
    batch_df = create_df(
        spark, MESSAGE_SCHEMA, [tuple(row.values()) for row in messages(0, [0] * 41)]
    )
    learner.take_delivery(batch_df.coalesce(1), 0)
    assert learner.predictions().count() == 40
    assert (
        len(learner.predictions().inputFiles()) == spark.sparkContext.defaultParallelism
    )


def test_large_published_file_is_splittable(spark, tmp_path):
    df = spark.range(100_000, numPartitions=1)
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(
        df.selectExpr("string(id) AS msg_key", "sha2(string(id), 512) AS msg_value")
    )
    assert len(topic.read(spark).inputFiles()) == 1
    assert topic.read(spark).selectExpr("spark_partition_id()").distinct().count() >= 3


def test_topic_learning_processes_two_publishes_exactly_once_within_rate_limit(
    spark, small_data_dir
):
    impressions = read_parquet_pandas(small_data_dir, "impressions").sort_values(
        "impression_id"
    )
    predictions = to_pandas(feed_topic_learning(spark, small_data_dir)).sort_values(
        "impression_id"
    )
    batch_sizes = predictions.batch_no.value_counts().sort_index()
    assert (
        predictions.impression_id.tolist() == impressions.impression_id.tolist()
        and predictions.message_id.is_unique
    )
    assert batch_sizes.index.tolist() == list(
        range(1, len(batch_sizes) + 1)
    ) and batch_sizes.max() <= max(100, -(-len(impressions) // 10))
    fields = impressions[list(MESSAGE_FIELDS)].astype({"resource_type": "Int64"})
    payloads = fields.to_json(
        orient="records", lines=True, double_precision=15
    ).splitlines()
    assert_predictions_use_updated_weights(predictions, payloads)


def test_churn_inactivity_grows_without_visits_and_late_rows_do_not_change_last_visit(
    spark, tmp_path, crash_after_writing
):
    source = StreamSourceFolder(spark, tmp_path, VISIT_SCHEMA)

    def run_stream():
        return feed_streams.run_churn_stream(spark, source.path, source.state).drop(
            "last_ms"
        )

    def make_visits(*user_day_pairs):
        return [
            {"user_id": user_id, "audit_timestamp": day * DAY_MS}
            for user_id, day in user_day_pairs
        ]

    source.deliver(make_visits((1, 10), (2, 12)))
    assert_same_rows(run_stream(), [(1, 2.0, 0.0), (2, 0.0, 0.0)])
    source.deliver(make_visits((3, 25), (2, 0), (4, 1)))
    crash_after_writing(run_stream)
    assert_same_rows(
        run_stream(), [(1, 15.0, 1.0), (2, 13.0, 0.0), (3, 0.0, 0.0), (4, 24.0, 1.0)]
    )


def test_search_log_applies_late_and_duplicate_calls_in_event_order(
    spark, tmp_path, crash_after_writing
):
    source = StreamSourceFolder(spark, tmp_path, CALL_SCHEMA)
    calls = make_random_calls(110)
    tracker = SearchLogTracker(
        create_df(
            spark, LOG_SCHEMA, [tuple(record.values()) for record in INITIAL_LOG]
        ),
        source.state,
    )
    for batch_id in range(3):
        source.deliver(calls[batch_id::3])
        if batch_id == 1:
            crash_after_writing(
                lambda: tracker.start(source.stream()).awaitTermination()
            )
        tracker.start(source.stream()).awaitTermination()
        expected, outcomes = plain.replay_calls(INITIAL_LOG, source.rows)
        assert_same_rows(tracker.log(), expected)
        assert collect_tuples(tracker.metrics()) == collect_tuples(
            click_metrics(create_df(spark, LOG_SCHEMA, expected))
        )
    quarantined_ids = {
        row.call_id
        for row in spark.read.parquet(f"{source.state}/invalid").collect()
        if row.reason
    }
    assert quarantined_ids == {
        call_id for call_id, outcome in outcomes.items() if outcome == "invalid"
    }


def test_later_batch_does_not_read_initial_log_and_writes_only_changed_records(
    spark, tmp_path
):
    def make_put_call(call_id, position):
        return create_df(
            spark,
            CALL_SCHEMA,
            [(call_id, at(call_id), "PUT", "7", None, None, position)],
        )

    results_expr = "cast(array() AS array<struct<title:string,uri:string>>) results"
    initial_df = spark.range(2000).selectExpr(
        "string(id) record_id", "'q' query_text", results_expr, "0 link_pos"
    )
    SearchLogTracker(initial_df, str(tmp_path)).take_delivery(make_put_call(0, 1), 0)
    resumed_tracker = SearchLogTracker(
        initial_df.where("raise_error(record_id) IS NULL"), str(tmp_path)
    )
    resumed_tracker.take_delivery(make_put_call(1, 2), 1)
    assert collect_tuples(resumed_tracker.metrics()) == [
        (2000, 0, 0.0005, 0.0005, 0.0005, 0.0005, 2)
    ]
    assert spark.read.parquet(f"{tmp_path}/records/version=1").count() == 1


def test_search_log_shuffles_result_arrays_only_when_needed(spark, tmp_path, shuffles):
    tracker = SearchLogTracker(
        create_df(
            spark, LOG_SCHEMA, [tuple(record.values()) for record in INITIAL_LOG]
        ),
        str(tmp_path),
    )
    tracker.take_delivery(
        create_df(
            spark, CALL_SCHEMA, [tuple(call.values()) for call in make_random_calls(40)]
        ),
        0,
    )
    assert (
        sum("array<struct<title" in schema.simpleString() for schema in shuffles) == 2
    )


def test_partial_updates_preserve_omitted_fields(spark, tmp_path):
    tracker = SearchLogTracker(
        create_df(spark, LOG_SCHEMA, [("a", "stored", [SEARCH_HIT], 1)]), str(tmp_path)
    )
    updates = [("new", None, None), (None, None, 2), ("", None, None)]
    expected = [
        ("a", "new", [SEARCH_HIT], 1),
        ("a", "new", [SEARCH_HIT], 2),
        ("a", "", [SEARCH_HIT], 2),
    ]
    for batch_id, (fields, record) in enumerate(zip(updates, expected, strict=True)):
        tracker.take_delivery(
            create_df(
                spark, CALL_SCHEMA, [(batch_id, at(batch_id), "PUT", "a", *fields)]
            ),
            batch_id,
        )
        assert collect_tuples(tracker.log()) == [record]
        assert collect_tuples(tracker.metrics().select("searches_count", "ahc")) == [
            (1, record[-1])
        ]


def test_search_log_handles_nulls_duplicate_ids_and_empty_batch(spark, tmp_path):
    initial_rows = [
        (None, "no id", [], 1),
        ("bare", None, None, None),
        ("gone", "q", [], 1),
        ("reborn", "q", [SEARCH_HIT], 1),
    ]
    initial_rows += [
        ("twice", "first", [SEARCH_HIT], 1),
        ("twice", "second", [SEARCH_HIT], 2),
    ]
    calls = [
        ("POST", None, "no id either", [], 5),
        ("PUT", "bare", "", None, None),
        ("DELETE", "gone", None, None, None),
        ("DELETE", "reborn", None, None, None),
        ("POST", "reborn", "", [], 0),
        ("PUT", "twice", None, [], None),
        ("PUT", "unknown", None, None, 4),
    ]
    expected = [initial_rows[0], ("bare", "", None, None), ("reborn", "", [], 0)]
    expected += [("twice", "first", [], 1), ("twice", "second", [], 2)]
    tracker = SearchLogTracker(
        create_df(spark, LOG_SCHEMA, initial_rows), str(tmp_path)
    )
    tracker.take_delivery(
        create_df(
            spark, CALL_SCHEMA, [(n, at(n), *call) for n, call in enumerate(calls)] * 2
        ),
        0,
    )
    assert_same_rows(tracker.log(), expected)
    tracker.take_delivery(create_df(spark, CALL_SCHEMA, []), 1)
    assert collect_tuples(tracker.metrics()) == [(5, 0.4, 0.6, 0.6, 0.6, 0.6, 1.3333)]


def test_late_external_page_rebuilds_only_referencing_card(
    spark, tmp_path, monkeypatch
):
    refresher = CatalogRefresher(
        create_df(spark, CATALOG_SCHEMA, []),
        str(tmp_path),
        PORTAL_RULES,
        LENGTH_ENCODER,
    )
    first_batch = [
        listing(1, "shop", *map(str, range(200))),
        detail(2, "shop", site="https://shop.test/"),
    ]
    late_batch = [make_fetch(3, "external", "https://shop.test/", "<body>Shop text")]
    original_describe = catalog.describe_cards
    captured_dfs = []
    monkeypatch.setattr(
        catalog,
        "describe_cards",
        lambda *args: captured_dfs.append(args[0]) or original_describe(*args),
    )
    for batch_id, fetches in enumerate((first_batch, late_batch)):
        refresher.take_delivery(
            create_df(spark, FETCH_SCHEMA, [tuple(row.values()) for row in fetches]),
            batch_id,
        )
    assert [card.title for cards_df in captured_dfs for card in cards_df.collect()] == [
        "shop"
    ]
    assert_same_rows(
        refresher.catalog().drop("encoder_id", "embedding"),
        plain.catalog([], first_batch + late_batch),
    )


def test_catalog_handles_late_pages_old_crawls_and_removed_cards(
    spark, tmp_path, crash_after_writing
):
    source = StreamSourceFolder(spark, tmp_path, FETCH_SCHEMA)
    initial_rows = [
        (*row[:-1], "length", [0.0])
        for row in plain.catalog([], [listing(0, "stored", "untouched", crawl=-9)])
    ]
    initial_df = create_df(spark, CATALOG_SCHEMA, initial_rows)
    refresher = CatalogRefresher(initial_df, source.state, PORTAL_RULES, LENGTH_ENCODER)
    batches = [
        [
            listing(20, "stored", "both", "only", crawl=2),
            listing(21, "steady", crawl=2, path="second"),
        ],
        [
            detail(22, "steady", "B", crawl=2),
            listing(10, "both", "steady", crawl=1),
            detail(11, "both", "A", crawl=1),
        ],
        [
            make_fetch(23, "listing", "list", None, crawl=2),
            listing(1, "steady", crawl=0),
        ],
        [listing(24, "only", crawl=2)],
    ]
    for batch_id, fetches in enumerate(batches):
        source.deliver(fetches)
        if batch_id == 2:
            crash_after_writing(
                lambda: refresher.start(source.stream()).awaitTermination()
            )
        refresher.start(source.stream()).awaitTermination()
        expected = [
            (
                key,
                title,
                uri,
                content,
                written_at,
                "length",
                [len(f"{title} {content}") if n_crawls else 0],
                n_crawls,
            )
            for key, title, uri, content, written_at, n_crawls in plain.catalog(
                records(initial_df), source.rows
            )
        ]
        assert_same_rows(refresher.catalog(), expected)
