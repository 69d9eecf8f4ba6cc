"""A table bucketed by key at write time, so downstream jobs can group by that key without a shuffle.

Non-skewed groups are stored in a bucketed, sorted catalog table. Each heavy (skewed) group would create an oversized
bucket and a straggler task in every job, so those are stored separately as plain Parquet. Reads union the two parts,
which a literal flag column can distinguish. Filtering on the flag lets Spark prune the plan to just the bucketed scan.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.skew import (
    heavy_flag_column,
    get_shuffle_partitions,
    split_heavy,
)
from orderpulse.sources.versions import VersionedFolder


class BucketedTable:
    """An external bucketed table that any session can register in its own catalog."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the directory contains a bucketed table."""
        return "bucket_key" in (self._root.record or {})

    def replace(
        self, df: DataFrame, key: str, then_by: Sequence[str] = (), buckets: int = 0
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. Defaults to one bucket per shuffle partition."""
        buckets = buckets or get_shuffle_partitions(self.spark)
        folder = self._root.new_folder()
        path, (regular_df, heavy_df) = f"{self._root.path}/{folder}", split_heavy(
            df, [key]
        )
        writer = (
            regular_df.repartition(buckets, key)
            .write.bucketBy(buckets, key)
            .sortBy(key, *then_by)
        )
        writer.saveAsTable(
            _catalog_table_name(path), "parquet", path=f"{path}/ordinary"
        )
        (df.limit(0) if heavy_df is None else heavy_df).write.parquet(f"{path}/heavy")
        bucket_spec = {"bucket_key": key, "then_by": list(then_by), "buckets": buckets}
        self._root.commit(
            bucket_spec | {"folder": folder, "schema": df.schema.toNullable().toDDL()}
        )
        return self.read()

    def read(self, with_heavy_flag: bool = False) -> DataFrame:
        """Read all rows. ``with_heavy_flag`` adds the flag that ``apply_skew_aware`` uses to find the bucketed rows."""
        manifest = self._root.record
        key = manifest["bucket_key"]
        path = f"{self._root.path}/{manifest['folder']}"
        sort_columns = ", ".join(f"`{name}`" for name in (key, *manifest["then_by"]))
        location = f"{path}/ordinary".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_catalog_table_name(path)} ({manifest['schema']}) USING parquet "
            f"CLUSTERED BY (`{key}`) SORTED BY ({sort_columns}) INTO {manifest['buckets']} BUCKETS LOCATION '{location}'"
        )
        parts = self.spark.table(_catalog_table_name(path)), self.spark.read.schema(
            manifest["schema"]
        ).parquet(f"{path}/heavy")
        if with_heavy_flag:
            parts = [
                part.withColumn(heavy_flag_column([key]), F.lit(part is parts[1]))
                for part in parts
            ]
        return DataFrame.unionByName(*parts)


def _catalog_table_name(path: str) -> str:
    return f"orderpulse_{hashlib.sha256(path.encode()).hexdigest()[:20]}"
