"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderpulse.sources.versions import get_file_system

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Parquet v2 delta-encodes integers, which is compact for sorted data.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="orderpulse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        checkpoint_dir = Path(temp_dir).as_uri()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_scratch_paths.get()) is not None:
        scoped_paths.append(path)
    return path


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_metrics(
    df: DataFrame, path: str, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    """Like :func:`write_and_read`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]
    written_df = write_and_read(df.observe(observation, *aggregates), path)
    return written_df, observation.get


def materialize(
    df: DataFrame,
    prefix: str,
    spark: SparkSession | None = None,
    *,
    compact: bool = False,
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back using ``spark``, which defaults to the DataFrame's session.

    This truncates the lineage, so the data is computed once and survives executor loss. Downstream steps also get
    column pruning and accurate size statistics for join planning. ``compact`` trades time for disk space.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths that :func:`new_scratch_path` generated within the block."""
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = get_file_system(spark, path)
            fs.delete(hadoop_path, True)
