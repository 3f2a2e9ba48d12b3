"""Tests for table I/O, versioned storage, CSV exports, topics and image folders."""

import pytest
from pyspark.errors import AnalysisException

from pulsemill.sources import csv_exports, topics
from pulsemill.sources.image_folders import read_image_files
from pulsemill.sources.tables import read_table, write_table
from pulsemill.sources.versions import ChangeLog, VersionStore, read_latest_version
from tests.helpers.tables import assert_same_rows, at, create_df, collect_tuples

# Synthetic CSV exports; the malformed lines are deliberate.
GOOD_EXPORT = "a,b\r\n1,2\r\n ,\t-.5e1 \r\n1,2\r\n"
BAD_EXPORT = 'a,b\n3,\n\n1,2,3\na,b\n1e999,1\nNaN,1\n"1",2\n'


def test_recursive_read_loads_only_parquet_files_at_any_depth(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "a"))
    spark.range(2, 5).write.parquet(str(tmp_path / "b" / "day=1" / "c"))
    (tmp_path / "b" / "notes.txt").write_text("not a table")
    assert sorted(collect_tuples(read_table(spark, str(tmp_path), recursive=True))) == [
        (n,) for n in range(5)
    ]


def test_write_table_does_not_overwrite(spark, tmp_path):
    assert write_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(3), str(tmp_path), "numbers")


def test_read_latest_version_selects_highest_version(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    store.put(spark.range(1), 9)
    store.add(spark.range(2))
    assert store.newest() == 10
    counts = [
        read_latest_version(spark, path, "id bigint").count()
        for path in (str(tmp_path), store.path(9), None)
    ]
    assert counts == [2, 1, 0]


def test_change_log_returns_latest_row_per_key_as_of_any_version(spark, tmp_path):
    schema = "key int, value int"
    log = ChangeLog(spark, str(tmp_path), schema, ["key"])
    snapshots = [{}]
    for version, keys in enumerate([[0, 1, 2], [1], [], [2, 3], [0], [4], [0, 4]]):
        log.put(create_df(spark, schema, [(key, version) for key in keys]), version)
        snapshots.append(snapshots[-1] | dict.fromkeys(keys, version))
    log.put(create_df(spark, schema, [(0, -1)]), 6)
    assert [
        dict(collect_tuples(log.read(version))) for version in range(-1, 7)
    ] == snapshots
    assert len({path.rsplit("/", 1)[0] for path in log.read().inputFiles()}) == 3
    assert collect_tuples(log.read(narrow=lambda df: df.filter("key = 0"))) == [(0, 6)]


def test_export_lines_are_numbered_across_file_splits(spark, tmp_path):
    for name, count in (("long.csv", 300), ("short.csv", 2)):
        (tmp_path / name).write_text(
            "".join(f"{name} {n}\n" for n in range(1, count + 1))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    lines = collect_tuples(csv_exports.read_export_lines(session, str(tmp_path)))
    assert len({line_id for line_id, *_ in lines}) == 302
    assert all(
        text == f"{file_name.rsplit('/', 1)[1]} {line_no}"
        for _, file_name, line_no, text in lines
    )


def test_malformed_lines_are_quarantined_with_line_number_and_reason(spark, tmp_path):
    (tmp_path / "bad.csv").write_text(BAD_EXPORT)
    parsed_df = csv_exports.parse_export_lines(
        csv_exports.read_export_lines(spark, str(tmp_path)), 2
    )
    expected = [
        (3, "bad_width"),
        (4, "bad_width"),
        *[(line_no, "bad_number") for line_no in range(5, 9)],
    ]
    assert_same_rows(
        csv_exports.bad_lines(parsed_df).select("line_no", "reason"), expected
    )
    assert collect_tuples(
        csv_exports.good_rows(parsed_df, ["a", "b"]).drop("line_id")
    ) == [(3.0, None)]


def test_strict_read_fails_on_first_malformed_line(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(GOOD_EXPORT.encode())
    df = csv_exports.read_numeric_csv(spark, str(tmp_path), ["a", "b"])
    assert_same_rows(df.drop("line_id"), [(1.0, 2.0), (None, -5.0), (1.0, 2.0)])
    (tmp_path / "bad.csv").write_text(BAD_EXPORT)
    with pytest.raises(csv_exports.BadLineError, match="bad.csv, line 3: bad_width"):
        csv_exports.read_numeric_csv(spark, str(tmp_path), ["a", "b"])


def test_open_topic_parses_uri():
    assert topics.open_topic("kafka://a:1,b:2/feed") == topics.KafkaTopic(
        "a:1,b:2", "feed"
    )
    assert topics.open_topic("hdfs://a/feed") == topics.FolderTopic("hdfs://a/feed")
    assert (
        topics.open_topic("kafka://a:1/feed", 100).max_messages
        == topics.open_topic("feed", 100).max_messages
        == 100
    )
    with pytest.raises(ValueError, match="kafka://host"):
        topics.open_topic("kafka://a:1")


def test_kafka_and_folder_topics_have_same_schema(spark, tmp_path):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = topics.from_kafka_records(
        create_df(spark, schema, [(b"7", "шаг".encode(), 2, 41, at(0))])
    )
    assert collect_tuples(kafka_df) == [(41 * 2**22 + 2, 2, at(0), "7", "шаг")]
    folder_topic = topics.FolderTopic(str(tmp_path))
    folder_topic.publish(kafka_df)
    folder_topic.publish(kafka_df)
    assert (
        folder_topic.read(spark).dtypes
        == folder_topic.read_stream(spark).dtypes
        == kafka_df.dtypes
    )
    assert (
        collect_tuples(folder_topic.read(spark).select("msg_key", "msg_value"))
        == [("7", "шаг")] * 2
    )
    assert folder_topic.read(spark).select("message_id").distinct().count() == 2


def test_read_image_files_returns_relative_paths_and_mime_types_by_extension(
    spark, tmp_path
):
    mime_types = {
        "train/big cat/1 %.PNG": "image/png",
        "upload/b.jpeg": "image/jpeg",
        "notes.txt": None,
    }
    root = tmp_path / "my images"
    for name in mime_types:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"x")
    assert_same_rows(
        read_image_files(spark, str(root)),
        [(name, mime_type, b"x") for name, mime_type in mime_types.items()],
    )
