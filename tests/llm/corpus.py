"""Synthetic text and small DataFrames for testing the corpus operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba ke li mo nu pa re si to vu".split()


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, count: int = 60) -> str:
    """Generate ``count`` words of synthetic text in sentences of up to ten words."""
    tokens = words(seed, count)
    return " ".join(
        f"{' '.join(tokens[start : start + 10]).capitalize()}."
        for start in range(0, count, 10)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that Spark can scan it without Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return table(spark, "doc_id bigint, text string", rows)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal or output columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("clash")))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()
