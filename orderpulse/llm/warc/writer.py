"""WARC writer: Spark builds records from pages and splits them into chunks, which tasks stream to archive files."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.rows import broadcast_if_small, materialize_table
from orderpulse.llm.warc.format import (
    CHUNK_BYTES,
    LINE_END,
    PAGE_ID_FIELD,
    ArchiveError,
    resolve_filesystem,
)
from orderpulse.operators.skew import attach
from orderpulse.sources.stored import StoredTable
from orderpulse.sources.versions import get_file_system

# A task rolls over to a new file once the current one reaches this size.
ARCHIVE_BYTES = 256 << 20

COMPRESSION_LEVEL = 3

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# URI characters exempt from percent-encoding, in addition to letters and digits.
URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC records and return the archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written
    as the response and the rest as revisits that reference it. The highest record id breaks ties.

    Null HTML becomes an empty payload, and large payloads span multiple chunks. A null or empty URL is written as
    ``about:blank``, and a null id is omitted from the record. Rows identical in all three columns produce one
    record. Empty input produces no archives, and other columns are not read.
    """
    chunks = split_into_chunks(build_records(pages, min_revisit_bytes), chunk_bytes)
    return write_chunks(chunks, folder, captured_at, archive_bytes)


def build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per record, with a ``record`` struct of header values and a ``payload`` (empty for revisits).

    Duplicates are detected by grouping on digests. Payloads are shuffled only when very many are duplicated.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    records = records.withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("bigint")}
    )
    records = records.withColumn(
        "record_id", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )

    response_id = F.max(F.struct("page_id", "record_id"))["record_id"].alias("last_id")
    duplicate_digests = materialize_table(
        records.groupBy("digest")
        .agg(response_id, F.count("*").alias("rows"))
        .filter("rows > 1"),
        "payloads",
    )
    output_records = records.withColumn("refers_to", F.lit(None).cast("string"))
    if not duplicate_digests.isEmpty():
        duplicate_digests = broadcast_if_small(duplicate_digests.drop("rows"))
        is_revisit = (F.col("size") >= min_revisit_bytes) & (
            F.col("record_id") != F.col("last_id")
        )
        revisit_columns = {
            "refers_to": F.when(is_revisit, F.col("last_id")),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
        duplicate_records = (
            attach(output_records, duplicate_digests, ["digest"], "inner")
            .withColumns(revisit_columns)
            .drop("last_id")
        )
        output_records = attach(
            output_records, duplicate_digests, ["digest"], "left_anti"
        ).unionByName(duplicate_records.distinct())
    record = F.struct("record_id", "page_id", "url", "digest", "size", "refers_to")
    return output_records.select(
        record.alias("record"), F.coalesce("payload", F.lit(b"")).alias("payload")
    )


def split_into_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split payloads into chunk rows with ``record_id``, ``chunk_no``, ``is_last`` and ``data``.

    The ``record`` struct is set only on each record's first chunk.
    """
    last_chunk_no = F.greatest(
        F.ceil(F.octet_length("payload") / chunk_bytes) - 1, F.lit(0)
    ).cast("int")
    chunk_no = F.col("chunk_no")
    return records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    ).select(
        "record.record_id",
        chunk_no,
        (chunk_no == last_chunk_no).alias("is_last"),
        F.substring("payload", chunk_no * chunk_bytes + 1, chunk_bytes).alias("data"),
        F.when(chunk_no == 0, F.col("record")).alias("record"),
    )


def write_chunks(
    chunks: DataFrame,
    folder: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Stream the output of :func:`split_into_chunks` to ``.warc.gz`` files, with one gzip member per record.

    A record's chunks must be contiguous and ordered within one partition, and are verified against its digest
    while writing. The returned manifest lists each file's ``path``, ``n_records`` and ``n_bytes``, and is committed
    as the stored table ``<folder>/manifest``. Each task attempt uses unique file names, so files from failed
    attempts never appear in the manifest.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    filesystem, fs_path = get_file_system(chunks.sparkSession, str(folder))
    folder = filesystem.makeQualified(fs_path).toString()
    write_partition = partial(
        _write_files, folder=folder, date=date, archive_bytes=archive_bytes
    )
    manifest = chunks.mapInArrow(
        write_partition, "path string, n_records bigint, n_bytes bigint"
    )
    return StoredTable(chunks.sparkSession, f"{folder}/manifest").replace(manifest)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = resolve_filesystem(folder)
    chunks = (
        row
        for batch in batches
        for start in range(0, len(batch), 64)
        for row in batch[start:][:64].to_pylist()
    )
    for first_chunk in chunks:
        name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
        filesystem.create_dir(fs_path)
        with filesystem.open_output_stream(
            f"{fs_path}/{name}", compression=None, buffer_size=1 << 20
        ) as archive:
            for chunk in chain([first_chunk], chunks):
                _write_record(archive, chunk, chunks, date)
                n_records, n_bytes = n_records + 1, archive.tell()
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {
                "path": [f"{folder}/{name}"],
                "n_records": [n_records],
                "n_bytes": [n_bytes],
            }
        )


def _write_record(
    archive: BinaryIO, first_chunk: dict, remaining_chunks: Iterable[dict], date: str
) -> None:
    """Write the record that starts at ``first_chunk``, consuming ``remaining_chunks`` until the record ends."""
    record = first_chunk["record"]
    if record is None:
        raise ArchiveError(
            f"record {first_chunk['record_id']} begins with chunk {first_chunk['chunk_no']}"
        )
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=31)
    digest = hashlib.sha1()
    archive.write(compressor.compress(_build_record_headers(record, date)))
    for chunk in chain([first_chunk], remaining_chunks):
        digest.update(chunk["data"])
        archive.write(compressor.compress(chunk["data"]))
        if chunk["is_last"]:
            break
    if record["refers_to"] is None and digest.hexdigest() != record["digest"]:
        raise ArchiveError(
            f"the chunks of record {record['record_id']} are incomplete or out of order"
        )
    archive.write(compressor.compress(2 * LINE_END.encode()) + compressor.flush())


def _build_record_headers(record: dict, date: str) -> bytes:
    """Build the record's WARC header followed by the HTTP header that starts its content block."""
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": record["size"]},
    )
    is_revisit = record["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_urn(record["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or "about:blank", URI_CHARACTERS),
        PAGE_ID_FIELD: record["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(record['digest'])).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _format_urn(record["refers_to"]) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if is_revisit else record["size"]),
    }
    return _encode_header("WARC/1.1", fields) + http_header


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return LINE_END.join([first_line, *lines, "", ""]).encode()


def _format_urn(record_id: str) -> str:
    return f"<{uuid.UUID(record_id, version=3).urn}>"
