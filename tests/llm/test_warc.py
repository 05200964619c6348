"""Tests for WARC archives. All pages and records, including the corrupt ones, are synthetic."""

import gzip
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import substring

from aislewise.llm import queries
from aislewise.llm.warc import Archive, header_fields
from tests.compare import assert_rows, rows_of
from tests.llm.corpora import (
    write_tables,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.made_up import create_df

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_DATE = "2025-01-01T00:00:00Z"
EDGE_CASE_PAGES = [
    (2, "http://a.example/", "é" * 50),
    (1, "http://b.example/", "é" * 50),
    (1, "http://b.example/", "é" * 50),
    (None, None, "é" * 50),
    (3, "http://a.example/\r\nWARC-Type: revisit", "x" * 99),
    (4, "", "x" * 99),
    (5, None, None),
    (6, "http://a.example/ü", ""),
    (
        7,
        "http://a.example/",
        "\r\n\r\nWARC/1.1\r\nPage-ID: 0\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (None, "http://a.example/", generate_text(1, 200_000)),
    *((n, f"http://a.example/{n}", generate_text(2, 50)) for n in range(100, 160)),
]


def make_warc_record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def test_query_matches_sql(spark, small_dir):
    expected = run_duckdb_query(queries.ARCHIVED_PAGES_SQL, small_dir, "pages")
    assert_rows(queries.archived_pages(spark, small_dir), expected)


def test_edge_case_pages_match_sql(strained, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pages=with_conflicting_columns(
            create_df(strained, EDGE_CASE_PAGES, PAGES_SCHEMA)
        ),
    )
    expected = run_duckdb_query(queries.ARCHIVED_PAGES_SQL, data_dir, "pages")
    assert Counter(row[4] for row in expected) == {None: 8, 1: 3, 100: 59}
    assert_rows(queries.archived_pages(strained, data_dir), expected)


def test_records_round_trip_through_warc_files_and_payloads_are_deduplicated(
    spark, tmp_path
):
    archive = Archive.of_pages(
        create_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), WARC_DATE
    )
    archive.export(f"{tmp_path}/files", records_per_file=20)
    Archive.of_files(spark, f"{tmp_path}/files").save(f"{tmp_path}/archive")
    reloaded = Archive.load(spark, f"{tmp_path}/archive")
    assert_rows(reloaded.records(), rows_of(archive.records()))
    assert_rows(
        reloaded.payloads.select("payload"),
        {((p[2] or "").encode(),) for p in EDGE_CASE_PAGES},
    )
    record_ids = reloaded.records().select(header_fields("record")["warc-record-id"])
    assert len(set(rows_of(record_ids))) == len(EDGE_CASE_PAGES)


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path):
    response_headers = (
        b"WARC-Type: response\r\nX: 1\r\nx: \xff\r\nContent-Type:application/http\r\n"
    )
    records = [
        make_warc_record(b"WARC-Type: warcinfo\r\n", b"software: none\r\n"),
        make_warc_record(
            response_headers,
            b"HTTP/1.0 200 OK\r\nServer: \xe9\r\n\r\n" + bytes(range(256)),
        ),
        make_warc_record(
            response_headers, b"HTTP/1.1 404 Gone\r\n\r\n" + bytes(range(256))
        ),
        make_warc_record(
            b"WARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ELSEWHERE\r\n", b""
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive = Archive.of_files(spark, str(tmp_path))
    assert_rows(
        archive.records().select("record"), [(record,) for record in records * 2]
    )
    assert archive.payloads.count() == 2


def test_corrupt_missing_or_truncated_data_raises(spark, tmp_path):
    archive = Archive.of_pages(
        create_df(spark, EDGE_CASE_PAGES[:2], PAGES_SCHEMA), WARC_DATE
    )
    corrupted = archive.payloads.withColumn("payload", substring("payload", 2, 200))
    for payloads, error_kind in (
        (corrupted, "corrupt"),
        (archive.payloads.limit(0), "missing"),
    ):
        with pytest.raises(Exception, match=f"{error_kind} payload"):
            Archive(archive.heads, payloads).records().collect()
    (tmp_path / "cut.warc").write_bytes(make_warc_record(b"", b"0123456789")[:-7])
    with pytest.raises(Exception, match="incomplete WARC record"):
        Archive.of_files(spark, str(tmp_path))


def test_edge_case_pages_match_sequential_reference(spark, tmp_path):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(
        EDGE_CASE_PAGES, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        is_revisit = len(payload) >= 100 and payload in first_id_by_payload
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_reference)
        )
        first_id_by_payload.setdefault(payload, page_id)
    data_dir = write_tables(
        tmp_path, pages=create_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
    )
    assert_rows(queries.archived_pages(spark, data_dir), expected)
