"""Helpers shared by the corpus operators for reading, materializing, sampling and filtering DataFrames."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.skew import attach
from orderpulse.session import temporary_settings
from orderpulse.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_and_read,
)

# Tables of ids and digests are broadcast up to this row count; larger ones use a shuffle join.
MAX_BROADCAST_ROWS_SETTING = "spark.orderpulse.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage by writing to the shared scratch directory, and clean up the shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def materialize_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark), temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return write_and_read(compute(), path)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a materialized table of narrow rows and add a broadcast hint if it is within the row limit."""
    max_rows = int(
        materialized_df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def exclude_by_doc_id(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` is in ``rejected_df``, preserving all columns. The id match is null-safe."""
    return _join_on_doc_id(docs_df, rejected_df, "left_anti")


def filter_by_doc_id(docs_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``selected_df``. This is the complement of :func:`exclude_by_doc_id`."""
    return _join_on_doc_id(docs_df, selected_df, "left_semi")


def _join_on_doc_id(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    ids_df = broadcast_if_small(
        materialize_table(ids_df.select("doc_id").distinct(), "ids")
    )
    return attach(
        docs_df.select("doc_id", F.struct("*").alias("row")), ids_df, ["doc_id"], how
    ).select("row.*")


def unpacked(df: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct, which protects the caller's columns from name clashes, and add ``extra_columns``."""
    original_columns = [
        F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *original_columns,
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by taking those with the smallest hashes. The result is independent of partitioning."""
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    # Pre-filter to rows likely to be selected, so the final sort stays close to the sample size.
    is_candidate = row_hash <= 2.0**63 * (2 * limit + 100) / max(df.count(), 1)
    return df.filter(is_candidate).orderBy(row_hash, *df.columns).limit(limit)


def get_consistent_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids, labels other than 0 or 1, and ids with both labels."""
    valid_df = (
        labels_df.select("doc_id", F.col("label").cast("int"))
        .dropna()
        .filter(F.col("label").isin(0, 1))
    )
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_range_df.filter("label = highest").drop("highest")


def sample_labelled_rows(
    df: DataFrame, labels_df: DataFrame, value_col: str, limit: int
) -> DataFrame:
    """Sample ``doc_id``, ``label`` and ``value_col`` for up to ``limit`` rows labelled by :func:`get_consistent_labels`.

    Rows that share an id are deduplicated by keeping the greatest value.
    """
    matched_labels_df = get_consistent_labels(labels_df).join(
        df.select("doc_id"), "doc_id", "left_semi"
    )
    examples_df = df.select("doc_id", value_col).join(
        F.broadcast(
            bounded_sample(materialize_table(matched_labels_df, "labels"), limit)
        ),
        "doc_id",
    )
    return examples_df.groupBy("doc_id", "label").agg(F.max(value_col).alias(value_col))
