"""Streaming WARC reader that emits payload chunks instead of loading whole records into memory."""

import base64
import hashlib
import io
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderpulse.llm.rows import materialize_table
from orderpulse.llm.warc.format import (
    CHUNK_BYTES,
    PAGE_ID_FIELD,
    ArchiveError,
    resolve_filesystem,
)
from orderpulse.operators.skew import attach

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
    }
)

# A task flushes its buffered chunks at BATCH_BYTES, counting ROW_BYTES of header overhead per row.
BATCH_BYTES, ROW_BYTES = 4 << 20, 1024

# Headers longer than this are treated as corrupt.
MAX_HEADER_BYTES = 16 << 20


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every ``.warc`` and ``.warc.gz`` file in ``folder``, for use when it has no manifest."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(str(folder)).select("path")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives listed in the ``path`` column into one row per payload chunk, using one task per file.

    Each chunk has a ``record_id``, a zero-based ``chunk_no``, its ``data``, and the payload's running length and
    SHA-1 hex digest. The final chunk (``is_last``) also has the WARC ``fields``, keyed by lowercase name, and the
    ``http_header`` if present. An empty payload produces one empty chunk. Null and duplicate paths are ignored.
    Corrupt records and SHA-1 digest mismatches raise an error.
    """
    paths = materialize_table(
        archives.select("path").dropna().distinct(), "archive-paths"
    )
    read_partition = partial(_read_files, chunk_bytes=chunk_bytes)
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def extract_page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    Lengths and digests are computed from the bytes read. A revisit inherits both from the response it references,
    and ``refers_to`` is that response's page id. All three are null if the response is missing from ``chunks``.
    """
    fields = F.col("fields")
    records = chunks.where("is_last").select(
        "record_id",
        fields[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["warc-refers-to"].alias("response_id"),
        fields["warc-target-uri"].alias("url"),
    )
    records = materialize_table(records, "records")
    responses = records.where("record_type = 'response'")
    payloads = responses.select(
        "record_id", "page_id", "payload_bytes", "payload_digest"
    )
    payloads = payloads.withColumnsRenamed(
        {"record_id": "response_id", "page_id": "refers_to"}
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    page_records = responses.unionByName(
        attach(revisits, payloads, ["response_id"]), allowMissingColumns=True
    )
    return page_records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def stream_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from one uncompressed WARC stream, as described in :func:`read_chunks`."""
    while line := archive.readline(MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record_chunks(archive, chunk_bytes)
        elif line.strip():
            raise ArchiveError(f"a record cannot begin with {line[:40]!r}")


def _read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, fs_path = resolve_filesystem(path)
        with filesystem.open_input_stream(fs_path, compression="detect") as stream:
            for row in stream_chunks(
                io.BufferedReader(stream, CHUNK_BYTES), chunk_bytes
            ):
                rows.append(row)
                buffered_bytes += len(row["data"]) + ROW_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _read_record_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields = _parse_fields(_read_header(archive, MAX_HEADER_BYTES))
    record_id = fields.get("warc-record-id")
    content_length = fields.get("content-length", "")
    if not content_length.isdecimal():
        raise ArchiveError(f"record {record_id} does not state its length")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header = (
        _read_header(archive, min(int(content_length), MAX_HEADER_BYTES))
        if is_http
        else None
    )
    payload_bytes = int(content_length) - len(http_header or b"")
    bytes_read = 0
    digest = hashlib.sha1()

    for chunk_no in count():
        read_size = min(chunk_bytes, payload_bytes - bytes_read)
        if len(data := archive.read(read_size)) < read_size:
            raise ArchiveError(f"record {record_id} is cut short")
        digest.update(data)
        bytes_read += read_size
        chunk = dict(
            zip(
                CHUNK_SCHEMA.names,
                (
                    record_id,
                    chunk_no,
                    bytes_read == payload_bytes,
                    data,
                    bytes_read,
                    digest.hexdigest(),
                ),
            )
        )
        if bytes_read == payload_bytes:
            _check_digest(fields, digest.digest())
            yield chunk | {"fields": fields, "http_header": http_header}
            return
        yield chunk


def _read_header(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes`` bytes."""
    header = bytearray()
    while (line := archive.readline(max_bytes - len(header))).strip():
        header += line
    return bytes(header + line)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip() for name, colon, value in parts if colon
    }


def _check_digest(fields: dict[str, str], actual_digest: bytes) -> None:
    """Verify the SHA-1 payload digest of a complete response or resource record.

    Other records are skipped because they do not contain the full payload that their digest describes.
    """
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    is_complete = "warc-truncated" not in fields and "warc-segment-number" not in fields
    if (
        algorithm == "SHA1"
        and is_complete
        and fields.get("warc-type") in ("response", "resource")
    ):
        if expected_digest not in (
            base64.b32encode(actual_digest).decode(),
            actual_digest.hex().upper(),
        ):
            raise ArchiveError(
                f"record {fields.get('warc-record-id')} does not match its digest"
            )
