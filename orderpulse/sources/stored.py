"""Parquet result tables with crash-safe commits and idempotent batch writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpulse.sources.file_ranges import prune_files, write_range_index
from orderpulse.sources.skipping import lookup, write_sorted
from orderpulse.sources.versions import VersionedFolder

# When a keyed table has more delta directories than this, the most recent ones are compacted.
MAX_CHANGE_FOLDERS = 16


class _VersionedParquetTable:
    """A table defined by a manifest of Parquet directories. Each write adds directories, then commits a new manifest.

    Writes may carry consecutive ``batch`` IDs. Replaying the latest batch writes nothing and returns
    the rows it originally wrote, so a job that writes several tables can resume after a partial failure.

    With ``sort_by``, every directory is sorted for lookups on those columns. The first write fixes the sort columns.
    """

    keys: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str, sort_by: Sequence[str] = ()):
        self.spark = spark
        self._root = VersionedFolder(spark, path)
        self._blank = {
            "keys": list(self.keys),
            "sort_by": list(sort_by),
            "folders": [],
            "latest": [],
            "batch": None,
        }
        if self._record["keys"] != list(self.keys):
            raise ValueError(
                f"the table at {path} has the keys {self._record['keys']}, not {list(self.keys)}"
            )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._root.record is not None

    def holds(self, batch: int | None) -> bool:
        """Return whether this batch has already been committed."""
        return (
            None not in (batch, self._record["batch"])
            and batch <= self._record["batch"]
        )

    @property
    def sort_key(self) -> str | None:
        """The leading sort column, used for file and page skipping, or None if the table is unsorted."""
        return next(iter(self._record["sort_by"]), None)

    @property
    def _record(self) -> dict:
        return self._blank | (self._root.record or {})

    @property
    def _folders(self) -> list[str]:
        return self._record["folders"]

    def _add(self, df: DataFrame, batch: int | None) -> DataFrame:
        last_batch = self._record["batch"]
        if None not in (batch, last_batch) and batch - last_batch not in (0, 1):
            raise ValueError(
                f"batch {batch} cannot follow batch {last_batch} in {self._root.path}"
            )
        if not self.holds(batch):
            new_folders = [self._write(df)]
            batch = last_batch if batch is None else batch
            self._commit(
                df.schema,
                folders=self._folders + new_folders,
                latest=new_folders,
                batch=batch,
            )
        return self._scan(self._record["latest"]).drop("_version")

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = self._root.new_folder()
        path = f"{self._root.path}/{folder}"
        if self._record["sort_by"]:
            write_sorted(df, path, self._record["sort_by"], partition_by)
            if not partition_by:
                write_range_index(self.spark, self._root.path, folder, self.sort_key)
        else:
            df.write.parquet(path, partitionBy=list(partition_by))
        return folder

    def _commit(self, schema: StructType, **updates) -> None:
        self._root.commit(self._record | {"schema": schema.jsonValue()} | updates)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``, exposing each directory's version as the ``_version`` column."""
        if not self.exists():
            raise FileNotFoundError(f"no table is stored at {self._root.path}")
        schema = StructType.fromJson(self._record["schema"]).add("_version", "string")
        reader = self.spark.read.schema(schema).option("basePath", self._root.path)
        df = reader.parquet(*(f"{self._root.path}/{folder}" for folder in folders))
        for field in (field for field in schema if field.metadata):
            df = df.withMetadata(field.name, field.metadata)
        return df.select(*schema.names)

    def _find(self, folders: Sequence[str], keys_df: DataFrame) -> DataFrame:
        if self.sort_key in keys_df.columns:
            folders = prune_files(
                self._root.path, folders, keys_df.select(self.sort_key)
            )
        return lookup(self._scan(folders), keys_df)


def _get_partition(folder: str) -> str:
    return folder.partition("/")[2]


class StoredTable(_VersionedParquetTable):
    """A table that supports full overwrite, partition overwrite and append."""

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        return self._scan(self._folders).drop("_version")

    def lookup(self, keys_df: DataFrame, without_latest: bool = False) -> DataFrame:
        """Return the rows matching ``keys_df`` on all of its columns. ``without_latest`` excludes the latest append."""
        excluded = self._record["latest"] if without_latest else ()
        return self._find(
            [folder for folder in self._folders if folder not in excluded], keys_df
        ).drop("_version")

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self._commit(df.schema, folders=[self._write(df, partition_by)])
        return self.read()

    def replace_partitions(
        self, df: DataFrame, partition_column: str, emptied: Sequence[object] = ()
    ) -> DataFrame:
        """Overwrite the partitions present in ``df``, drop any others listed in ``emptied``, and return the table."""
        folder = self._write(df.hint("rebalance", partition_column), [partition_column])
        new_folders = [
            f"{folder}/{partition}"
            for partition in self._root.list_names(f"{folder}/{partition_column}=*")
        ]
        replaced_partitions = {
            *map(_get_partition, new_folders),
            *(f"{partition_column}={value}" for value in emptied),
        }
        retained_folders = [
            folder
            for folder in self._folders
            if _get_partition(folder) not in replaced_partitions
        ]
        self._commit(df.schema, folders=retained_folders + new_folders)
        return self.read()

    def partition_values(self) -> list[str]:
        """Return the partition values written by :meth:`replace_partitions`, as strings."""
        return [_get_partition(folder).partition("=")[2] for folder in self._folders]

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self._add(df, batch)

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], batch: int | None = None
    ) -> DataFrame:
        """Append the rows whose key is not already in the table, and return the written rows."""
        if self.exists():
            df = df.join(self.read(), list(keys), "left_anti")
        return self._add(df, batch)


class KeyedTable(_VersionedParquetTable):
    """A merge-on-read table with one row per non-null key, updated by upserts.

    An upsert writes only the changed rows without reading existing ones, so its cost scales with the change size
    rather than the table size. Reads merge the deltas onto the base (first) directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.keys = list(keys)
        super().__init__(spark, path, sort_by)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        df = self._scan(self._folders[:1])
        delta_folders = self._folders[1:]
        if delta_folders:
            changes_df = self._scan(delta_folders)
            latest_df = (
                changes_df if len(delta_folders) == 1 else self._newest(changes_df)
            )
            df = (
                df.join(changes_df, self.keys, "left_anti")
                .unionByName(latest_df)
                .select(*df.columns)
            )
        return _drop_tombstones(df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df`` on all of its columns, which must be a subset of the key columns."""
        return _drop_tombstones(self._newest(self._find(self._folders, keys_df)))

    def upsert(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert ``df`` and return the upserted rows. Rows flagged ``_removed`` are tombstones that delete their key."""
        if not self.holds(batch) and len(self._folders) > MAX_CHANGE_FOLDERS:
            self._merge_newest_folders()
        changes_df = (
            df if "_removed" in df.columns else df.withColumn("_removed", F.lit(False))
        )
        return _drop_tombstones(self._add(changes_df, batch))

    def _merge_newest_folders(self) -> None:
        """Compact the most recent directories.

        To limit write amplification, an older directory is included only if it is no larger than the newer ones combined.
        """
        sizes = list(map(self._root.size_of, self._folders))
        start = len(self._folders) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted_df = self._newest(self._scan(self._folders[start:])).drop("_version")
        folder = self._write(
            compacted_df if start else compacted_df.filter(~F.col("_removed"))
        )
        self._commit(compacted_df.schema, folders=[*self._folders[:start], folder])

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return (
            changes_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )


def _drop_tombstones(latest_df: DataFrame) -> DataFrame:
    return latest_df.filter(~F.col("_removed")).drop("_removed", "_version")


def open_table(spark: SparkSession, path: str) -> StoredTable | KeyedTable:
    """Open ``path`` as a ``KeyedTable`` if it was written with keys, otherwise as a ``StoredTable``. It need not exist."""
    keys = (VersionedFolder(spark, path).record or {}).get("keys")
    return KeyedTable(spark, path, keys) if keys else StoredTable(spark, path)
