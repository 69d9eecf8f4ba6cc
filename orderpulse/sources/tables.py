"""Input and output directories that jobs read tables from and write results to."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderpulse.sources.bucketed import BucketedTable
from orderpulse.sources.schemas import (
    TABLE_SCHEMAS,
    to_ddl,
    enforce_schema,
    apply_column_mapping,
)
from orderpulse.sources.scratch import new_scratch_path
from orderpulse.sources.skipping import lookup
from orderpulse.sources.stored import KeyedTable, StoredTable, open_table


@dataclass(frozen=True)
class InputFolder:
    """A ``data_dir`` with per-table overrides for paths and column names. Accepted by every batch job.

    ``tables`` maps a table name to its path, without the ``.parquet`` suffix. ``columns`` maps a table name to its
    column mapping, which gives the source names of declared columns.
    """

    path: str
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def __str__(self) -> str:
        return str(self.path)


def read_raw_table(
    spark: SparkSession, data_dir: str | InputFolder, name: str, flagged: bool = False
) -> DataFrame:
    """Read another job's stored table at ``<data_dir>/<name>``, falling back to ``<data_dir>/<name>.parquet``."""
    path, column_mapping = _locate(data_dir, name)
    if not (stored_table := open_table(spark, path)).exists():
        df = spark.read.parquet(f"{path}.parquet")
    elif (bucketed_table := BucketedTable(spark, path)).exists():
        df = bucketed_table.read(flagged)
    else:
        df = stored_table.read()
    return apply_column_mapping(df, name, column_mapping)


def _locate(data_dir: str | InputFolder, name: str) -> tuple[str, Mapping[str, str]]:
    folder = data_dir if isinstance(data_dir, InputFolder) else InputFolder(data_dir)
    return folder.tables.get(name, f"{folder}/{name}"), folder.columns.get(name, {})


def read_table(
    spark: SparkSession,
    data_dir: str | InputFolder,
    name: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Read an input table and enforce its declared schema. If ``columns`` is given, read only those columns."""
    return enforce_schema(read_raw_table(spark, data_dir, name), name, columns)


def lookup_rows(
    spark: SparkSession, data_dir: str | InputFolder, name: str, keys: DataFrame
) -> DataFrame:
    """Return the :func:`read_table` rows matching the single-column ``keys``. Sorted tables use file skipping."""
    (path, column_mapping), (key,) = _locate(data_dir, name), keys.columns
    stored_table = open_table(spark, path)
    if (
        stored_table.sort_key == key
        and key in (stored_table.keys or [key])
        and not column_mapping
    ):
        return enforce_schema(stored_table.lookup(keys), name)
    return lookup(read_table(spark, data_dir, name), keys)


def read_customer_histories(
    spark: SparkSession, data_dir: str | InputFolder
) -> DataFrame:
    """Read ``invoice_lines`` for grouping by customer, which needs no shuffle if the table is bucketed."""
    return enforce_schema(
        read_raw_table(spark, data_dir, "invoice_lines", flagged=True), "invoice_lines"
    )


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``landing_dir``, using the named table's schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(landing_dir))


class OutputFolder:
    """Output directory for one job's tables and models. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = str(path) if path else new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the named table or model."""
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the current version of the named table, regardless of table type."""
        bucketed_table = BucketedTable(self.spark, self.path(name))
        return (
            bucketed_table
            if bucketed_table.exists()
            else open_table(self.spark, self.path(name))
        ).read()

    def table(self, name: str, sort_by: Sequence[str] = ()) -> StoredTable:
        """Return a handle to the named table, which need not exist yet."""
        return StoredTable(self.spark, self.path(name), sort_by)

    def keyed_table(
        self, name: str, keys: Sequence[str], sort_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a handle for upserting into the named table, which need not exist yet."""
        return KeyedTable(self.spark, self.path(name), keys, sort_by)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the contents of the named table with ``df`` and return the stored rows."""
        return self.table(name).replace(df, partition_by)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Publish independent tables concurrently to keep the cluster fully utilised."""
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(self.publish, tables.keys(), tables.values()))
