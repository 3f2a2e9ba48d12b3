"""Tests for WARC round trips, record format and corruption. Pages are synthetic and deliberately malformed."""

import base64
import gzip
import hashlib
import io
import re

import duckdb
import pytest

from pulsemill.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from pulsemill.llm.warc import read_archives, resolve_revisits, write_archives
from pulsemill.llm.warc_records import Capture, read_records, build_response_record
from tests.helpers.tables import assert_same_rows, records, create_df
from tests.llm.corpus import fail_first_task_attempt, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
LARGE_HTML = "<p>long</p>" * 300_000
PAGES = [
    (1, "https://a.test/", WARC_LIKE_PAYLOAD),
    (9, "https://b.test/ü x\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (None, None, WARC_LIKE_PAYLOAD),
    (2, "https://c.test/", None),
    (2, "https://c.test/", None),
    (3, "https://d.test/", ""),
    (4, "https://e.test/", LARGE_HTML),
]


def read_resolved_archives(spark, archive_dir):
    return resolve_revisits(read_archives(spark, str(archive_dir)))


@pytest.mark.parametrize("is_large", [False, True])
def test_payloads_are_deduplicated_on_write_and_restored_on_read(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("nothing_fits_broadcast")
    pages_df = with_clashing_columns(
        create_df(spark, PAGE_SCHEMA, PAGES), "payload", "sha1", "original"
    ).repartition(3)
    assert write_archives(pages_df, str(tmp_path / "a b")) == len(PAGES)
    expected = []
    for (page_id, _, html), refers_to in zip(
        PAGES, [9, None, 9, 3, 3, None, None], strict=True
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                "revisit" if refers_to else "response",
                digest,
                len(payload),
                payload,
                refers_to,
            )
        )
    assert_same_rows(
        read_resolved_archives(spark, tmp_path / "a b").drop("url"), expected
    )

    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "a b").glob("*.warc.gz")
    )
    assert warc_bytes.count(WARC_LIKE_PAYLOAD.encode()) == 1
    response_ids = set(
        re.findall(rb"WARC-Type: response\r\nWARC-Record-ID: (\S+)", warc_bytes)
    )
    assert len(response_ids) == 3
    assert (
        len(response_ids & set(re.findall(rb"WARC-Refers-To: (\S+)", warc_bytes))) == 2
    )


def test_payloads_below_min_size_skip_deduplication_until_rewritten(spark, tmp_path):
    write_archives(
        create_df(spark, PAGE_SCHEMA, PAGES),
        str(tmp_path / "first"),
        min_payload_bytes=1,
    )
    first_pass_df = read_resolved_archives(spark, tmp_path / "first")
    assert first_pass_df.filter("record_type = 'revisit'").count() == 2
    write_archives(first_pass_df, str(tmp_path / "second"), payload="payload")
    assert (
        read_resolved_archives(spark, tmp_path / "second")
        .filter("record_type = 'revisit'")
        .count()
        == 4
    )


def test_orphaned_revisit_remains_unresolved(spark, tmp_path):
    write_archives(create_df(spark, PAGE_SCHEMA, PAGES[:2]), str(tmp_path / "warc"))
    (row,) = records(
        resolve_revisits(
            read_archives(spark, str(tmp_path / "warc")).filter("page_id = 1")
        )
    )
    assert (row["record_type"], row["refers_to"], row["payload"]) == (
        "revisit",
        None,
        None,
    )


def test_retried_tasks_write_each_record_exactly_once_with_skewed_payloads(
    spark, tmp_path
):
    pages_df = spark.range(6000, numPartitions=2).selectExpr(
        "id page_id", "'u' url", "string(id * sign(id % 3)) html"
    )
    write_archives(fail_first_task_attempt(pages_df), str(tmp_path / "warc"))
    expected = [
        (page_id, 5997 if page_id % 3 == 0 and page_id != 5997 else None)
        for page_id in range(6000)
    ]
    assert_same_rows(
        read_resolved_archives(spark, tmp_path / "warc").select("page_id", "refers_to"),
        expected,
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_archives(create_df(spark, PAGE_SCHEMA, []), str(tmp_path / "warc")) == 0
    )
    assert read_resolved_archives(spark, tmp_path / "warc").count() == 0


def test_corrupt_records_raise_value_error():
    record = gzip.decompress(
        build_response_record(
            Capture(1, "u"), "2024", hashlib.sha1(b"payload").digest(), b"payload"
        )
    )
    for corrupt_record in (
        record[:-8],
        record.replace(b"payload", b"poyload"),
        b"junk\r\n" + record,
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupt_record)))


def test_archived_pages_query_matches_reference_sql(spark, small_data_dir, tmp_path):
    pages_df = spark.read.parquet(f"{small_data_dir}/pages.parquet")
    pages_df.union(
        pages_df.limit(5).selectExpr("-1 - page_id", "url", "html")
    ).write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
        assert_same_rows(
            archived_pages(spark, str(tmp_path)),
            conn.sql(ARCHIVED_PAGES_SQL).fetchall(),
        )
