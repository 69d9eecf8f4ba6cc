"""File pruning for key lookups in a large sorted directory, without listing or opening the skipped files.

Parquet skips row groups and pages only after a task has opened the file, which is itself expensive
across 100,000 files. A small sidecar index therefore stores each file's min and max key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from orderpulse.operators.scans import MAX, apply_prefix_scans, so_far
from orderpulse.sources.scratch import new_scratch_path
from orderpulse.sources.skipping import (
    is_small_table,
    lookup,
    get_small_table_bytes,
    write_sorted,
)
from orderpulse.sources.versions import get_file_system

# If more files than this match, read their directories instead of passing individual file paths.
MAX_LISTED_FILES = 10_000

# The leading underscore hides the index from readers of the data directory.
_RANGE_INDEX_DIR = "_index/ranges"


class SortedLookupTable:
    """A copy of a DataFrame in shared scratch storage, sorted by ``key`` for repeated lookups."""

    _FOLDER = "rows"

    def __init__(self, df: DataFrame, key: str):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._root = new_scratch_path(self._spark, "sorted")
        write_sorted(df, f"{self._root}/{self._FOLDER}", [key])
        write_range_index(self._spark, self._root, self._FOLDER, key)
        self._whole = self._read([self._FOLDER])

    def covering(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, or all rows if the table is small."""
        if is_small_table(self._whole):
            return self._whole
        return lookup(self._read(prune_files(self._root, [self._FOLDER], keys)), keys)

    def _read(self, relative_paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._root}/{path}" for path in relative_paths)
        )


def write_range_index(spark: SparkSession, root: str, folder: str, key: str) -> None:
    """Index the min and max ``key`` per file of a fully written directory under ``root``, unless it is small."""
    path = f"{root}/{folder}"
    fs, hadoop_path = get_file_system(spark, path)
    if fs.getContentSummary(hadoop_path).getLength() > get_small_table_bytes(spark):
        file_col = F.concat(F.lit(f"{folder}/"), "_metadata.file_name").alias("file")
        ranges_df = (
            spark.read.parquet(path)
            .groupBy(file_col)
            .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        )
        ranges_df.write.parquet(f"{path}/{_RANGE_INDEX_DIR}")


def prune_files(root: str, folders: Sequence[str], keys: DataFrame) -> list[str]:
    """Return ``folders``, replacing each indexed directory with its files whose range contains any of ``keys``.

    ``keys`` has one column and any number of rows. Nothing is pruned if its type sorts differently from the stored key.
    """
    spark = keys.sparkSession
    fs, hadoop_path = get_file_system(spark, root)
    indexed_folders = {
        folder
        for folder in folders
        if fs.exists(hadoop_path.suffix(f"/{folder}/{_RANGE_INDEX_DIR}"))
    }
    if indexed_folders:
        ranges_df = spark.read.parquet(
            *(f"{root}/{folder}/{_RANGE_INDEX_DIR}" for folder in indexed_folders)
        )
        if _have_same_ordering(
            ranges_df.schema["low"].dataType, keys.schema[0].dataType
        ):
            matching_files = (
                _find_matching_files(ranges_df, keys)
                .limit(MAX_LISTED_FILES + 1)
                .toArrow()["file"]
                .to_pylist()
            )
            if len(matching_files) <= MAX_LISTED_FILES:
                return [
                    *(folder for folder in folders if folder not in indexed_folders),
                    *matching_files,
                ]
    return list(folders)


def _have_same_ordering(left: DataType, right: DataType) -> bool:
    return (
        left == right
        or isinstance(left, IntegralType)
        and isinstance(right, IntegralType)
    )


def _find_matching_files(ranges_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Sort keys and file upper bounds together, and return files where the largest key <= ``high`` is >= ``low``."""
    lookup_keys_df = (
        keys.toDF("key").dropna().distinct().withColumn("high", F.col("key"))
    )
    merged_df = lookup_keys_df.unionByName(
        ranges_df.dropna(), allowMissingColumns=True
    ).withColumn("group", F.lit(0))
    running_max_df = apply_prefix_scans(
        merged_df, ["group"], ["high", "file"], {"last_key": so_far(MAX, "key")}
    )
    return running_max_df.filter(F.col("last_key") >= F.col("low")).select("file")
