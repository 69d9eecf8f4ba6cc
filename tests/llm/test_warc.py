"""Round-trip tests for the WARC writer and chunked reader."""

import base64
import gzip
import hashlib
import http.client
import io
import random
import tracemalloc
from datetime import UTC, datetime

import pytest

from orderpulse.llm import jobs, jobs_sql
from orderpulse.llm.rows import MAX_BROADCAST_ROWS_SETTING
from orderpulse.llm.warc.format import ArchiveError, to_arrow_uri
from orderpulse.llm.warc.reader import (
    list_archives,
    extract_page_records,
    read_chunks,
    stream_chunks,
)
from orderpulse.llm.warc.writer import write_pages
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import generate_text, run_sql, table, add_conflicting_columns

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


def make_pages_df(spark, rows):
    return table(spark, "page_id bigint, url string, html string", rows)


def make_resource_record(payload: bytes, extra_headers: bytes = b"") -> bytes:
    header_template = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n%bcontent-length: %d\r\n\r\n"
    return header_template % (extra_headers, len(payload)) + payload + b"\r\n\r\n"


def test_chunks_contain_payload_and_running_digest(spark, tmp_path):
    # The second payload deliberately mimics a WARC record boundary.
    payloads = [
        "",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "ü" * 500,
        "x" * 333,
        generate_text(1, 30_000),
    ]
    pages_df = make_pages_df(
        spark, [(n, f"http://a.io/{n}", html) for n, html in enumerate(payloads)]
    ).coalesce(1)
    archives = write_pages(
        pages_df, str(tmp_path), CAPTURED_AT, chunk_bytes=333, archive_bytes=500
    )
    assert archives.count() > 1
    payload_by_id = {}
    for chunk in read_chunks(archives, 1000).orderBy("chunk_no").collect():
        accumulated = payload_by_id[chunk.record_id] = (
            payload_by_id.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 1000
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(accumulated),
            hashlib.sha1(accumulated).hexdigest(),
        )
    assert sorted(payload_by_id.values()) == sorted(html.encode() for html in payloads)


def test_record_follows_standard_warc_layout(spark, tmp_path):
    archives = write_pages(
        make_pages_df(spark, [(7, "http://a.io/x y\r\n", "abc")]),
        str(tmp_path),
        CAPTURED_AT,
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    assert collect_sorted(archives) == [(f"file:{archive}", 1, archive.stat().st_size)]
    header, block = gzip.decompress(archive.read_bytes()).decode().split("\r\n\r\n", 1)
    assert (
        block
        == "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    assert header.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert set(header.split("\r\n")) > {
        "WARC-Date: 2024-05-06T07:08:09Z",
        "WARC-Target-URI: http://a.io/x%20y%0D%0A",
        "WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        f"Content-Length: {len(block) - 4}",
    }


def parse_with_stdlib(data: bytes) -> list[tuple[http.client.HTTPMessage, bytes]]:
    """Return each record's WARC headers and HTTP body, using the standard library's header parser."""
    stream, records = io.BytesIO(data), []
    while version := stream.readline():
        headers = http.client.parse_headers(stream)
        records.append(
            (
                headers,
                stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")[2],
            )
        )
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    return records


def test_stdlib_parser_recovers_all_pages_including_revisits(spark, tmp_path):
    htmls = random.Random(5).choices(
        ["", "é" * 499, "é" * 500, *(generate_text(n, 400) for n in range(5))], k=80
    )
    pages_df = make_pages_df(
        spark, [(n, f"http://a.io/{n}", html) for n, html in enumerate(htmls)]
    ).repartition(3)
    write_pages(pages_df, str(tmp_path), CAPTURED_AT, chunk_bytes=700)
    records = parse_with_stdlib(
        b"".join(
            gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
        )
    )
    records_by_id = {
        headers["WARC-Record-ID"]: (headers, body) for headers, body in records
    }
    records_by_url = {
        headers["WARC-Target-URI"]: (headers, body) for headers, body in records
    }
    assert len(records) == len(records_by_id) == len(htmls)
    for page_id, payload in enumerate(map(str.encode, htmls)):
        response_page_id = (
            max(n for n, html in enumerate(htmls) if html == htmls[page_id])
            if len(payload) >= 1000
            else page_id
        )
        headers, body = records_by_url[f"http://a.io/{page_id}"]
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        )
        if response_page_id != page_id:
            assert (headers["WARC-Type"], body) == ("revisit", b"")
            headers, body = records_by_id[headers["WARC-Refers-To"]]
        assert (headers["WARC-Type"], headers["WARC-Target-URI"], body) == (
            "response",
            f"http://a.io/{response_page_id}",
            payload,
        )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_revisits_and_edge_case_rows(spark, configure, tmp_path, broadcast_rows):
    configure(
        {
            MAX_BROADCAST_ROWS_SETTING: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (None, "u", large_html),
        (1, "u", large_html),
        (2, "u", small_html),
        (3, None, large_html),
        (4, "u", small_html),
        (5, "", None),
    ]
    pages_df = add_conflicting_columns(
        make_pages_df(spark, rows + rows[1:4]),
        "payload digest size record_id record refers_to",
    )
    actual = collect_sorted(
        extract_page_records(
            read_chunks(write_pages(pages_df, str(tmp_path), CAPTURED_AT))
        )
    )
    assert [row[:3] for row in actual] == [
        (
            page_id,
            len((html or "").encode()),
            hashlib.sha1((html or "").encode()).hexdigest(),
        )
        for page_id, _, html in rows
    ]
    responses = [("response", None, url) for url in ("u", "about:blank") * 2]
    assert [row[3:] for row in actual] == [("revisit", 3, "u")] * 2 + responses


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = write_pages(make_pages_df(spark, []), str(tmp_path), CAPTURED_AT)
    assert (
        collect_sorted(archives)
        == collect_sorted(extract_page_records(read_chunks(archives)))
        == []
    )


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain one.warc").write_bytes(
        make_resource_record(b"one", b"Note: folded\r\n line\r\n")
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(make_resource_record(b"two") + make_resource_record(b"three"))
    )
    chunks = read_chunks(list_archives(spark, tmp_path)).selectExpr(
        "string(data)", "fields.note"
    )
    assert collect_sorted(chunks) == [
        ("one", "folded line"),
        ("three", None),
        ("two", None),
    ]


def test_streams_large_record_with_bounded_memory():
    archive = io.BytesIO(make_resource_record(bytes(50 << 20)))
    tracemalloc.start()
    try:
        assert sum(1 for _ in stream_chunks(archive, 1 << 16)) == 800
        assert tracemalloc.get_traced_memory()[1] < 1 << 20
    finally:
        tracemalloc.stop()


# Records that are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "damaged",
    [
        make_resource_record(b"payload")[:-8],
        make_resource_record(b"a", b"WARC-Payload-Digest: sha1:AAAA\r\n"),
        b"WARC/1.1\r\n\r\n",
        b"<html>",
    ],
)
def test_corrupt_record_raises_archive_error(damaged):
    with pytest.raises(ArchiveError):
        list(stream_chunks(io.BytesIO(damaged), 4))


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.archive_pages(spark, medium_dir),
        run_sql(medium_dir, jobs_sql.ARCHIVED_PAGES),
    )


def test_converts_hadoop_paths_to_arrow_uris():
    assert to_arrow_uri("s3a://bucket/first crawl") == "s3://bucket/first%20crawl"
    assert (
        to_arrow_uri("hdfs://cluster:8020/s3a/100%") == "hdfs://cluster:8020/s3a/100%25"
    )
