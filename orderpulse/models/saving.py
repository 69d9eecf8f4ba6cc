"""Versioned model persistence: partial writes are never loaded and earlier versions are never overwritten."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from orderpulse.sources.versions import VersionedFolder


class ModelNotFittedError(RuntimeError):
    """Raised when no fitted model of the requested kind exists at the given path."""


@contextmanager
def saving_model(
    spark: SparkSession, path: str, kind: str, parameters: Mapping
) -> Iterator[str]:
    """Yield a new folder for a model's files and, on success, commit it as the current version at ``path``.

    ``parameters`` is read at commit time, so the ``with`` block may add to it.
    """
    root = VersionedFolder(spark, path)
    folder = root.new_folder()
    yield f"{root.path}/{folder}"
    root.commit({"kind": kind, "folder": folder, "parameters": dict(parameters)})


def load_model_metadata(spark: SparkSession, path: str, kind: str) -> tuple[str, dict]:
    """Return the folder and parameters of the latest model at ``path``, which must be of the given ``kind``."""
    root = VersionedFolder(spark, path)
    if root.record is None:
        raise ModelNotFittedError(f"no fitted model at {path}; fit one first")
    if root.record.get("kind") != kind:
        raise ModelNotFittedError(
            f"{path} holds a model of the kind {root.record.get('kind')!r}, not {kind!r}"
        )
    return f"{root.path}/{root.record['folder']}", root.record["parameters"]


def save_parameters(
    spark: SparkSession, path: str, kind: str, parameters: Mapping
) -> None:
    """Save a model that has only parameters and no data files."""
    VersionedFolder(spark, path).commit(
        {"kind": kind, "folder": "", "parameters": dict(parameters)}
    )
