"""Constants, errors and filesystem helpers shared by the WARC reader and writer."""

import re
from urllib.parse import quote

from pyarrow import fs

CHUNK_BYTES = 1 << 16

LINE_END = "\r\n"

# WARC extension field that links a record to its row in the pages table.
PAGE_ID_FIELD = "WARC-Page-ID"


class ArchiveError(ValueError):
    """Raised when a record is truncated, malformed, or does not match its digest."""


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow filesystem and a path within it.

    The filesystem must be accessible from every executor.
    """
    return fs.FileSystem.from_uri(to_arrow_uri(path))


def to_arrow_uri(path: str) -> str:
    """Convert a path to a percent-encoded Arrow URI, mapping Hadoop's ``s3a`` and ``s3n`` schemes to ``s3``."""
    return quote(re.sub(r"^s3[an]://", "s3://", path), safe="/:@")
