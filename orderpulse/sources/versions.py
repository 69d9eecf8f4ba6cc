"""Atomic publishing: data is written to a new directory, then a small commit record makes it the current version."""

import json
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can access."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class VersionedFolder:
    """A directory versioned through a commit log.

    Nothing is overwritten or deleted. A run that stops before committing leaves an orphaned directory,
    and readers still see the previous commit. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._files, self._location = get_file_system(spark, self.path)
        commits = self._files.globStatus(self._locate("_commits/*.json"))
        # Hadoop sorts glob matches by name, so the last one is the latest commit.
        self._version = (
            int(commits[-1].getPath().getName().removesuffix(".json")) if commits else 0
        )
        self.record: dict | None = self._read_record() if self._version else None

    def list_names(self, pattern: str) -> list[str]:
        """List the file and directory names matching a glob pattern relative to this directory."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._locate(pattern)) or ()
        ]

    def size_of(self, name: str) -> int:
        """Return the size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def new_folder(self) -> str:
        """Generate a unique directory name that sorts after those of all earlier commits."""
        return f"_version=v{self._version + 1:09d}-{uuid.uuid4().hex[:8]}"

    def commit(self, record: dict) -> None:
        """Commit ``record`` as the current version with a single rename."""
        temp_path = self._locate(f"_commits/{uuid.uuid4().hex}.draft")
        commit_path = self._record_path(self._version + 1)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(record).encode())
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise RuntimeError(f"another writer has changed {self.path}")
        self._version += 1
        self.record = record

    def _read_record(self) -> dict:
        with closing(self._files.open(self._record_path(self._version))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def _record_path(self, version: int) -> JavaObject:
        return self._locate(f"_commits/{version:09d}.json")

    def _locate(self, name: str) -> JavaObject:
        return self._location.suffix(f"/{name}")
