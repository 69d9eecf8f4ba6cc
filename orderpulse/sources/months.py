"""Monthly partitioning and date filters that enable partition pruning.

Spark cannot infer that a partition column is derived from a date column. The month column therefore records its
source in column metadata, which stored tables preserve, and date filters are also applied to the month column.
"""

import datetime as dt
from collections.abc import Collection
from operator import ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.dates import month_label

MONTH_SOURCE_KEY = "month_of"

DateBound = Column | dt.date | None


def add_month_column(df: DataFrame, date: str = "invoice_date") -> DataFrame:
    """Add a ``month`` partition column in ``yyyy-MM`` format."""
    return df.withColumn("month", month_label(F.col(date))).withMetadata(
        "month", {MONTH_SOURCE_KEY: date}
    )


def find_month_columns(df: DataFrame, date_columns: Collection[str]) -> list[str]:
    """Return the names of the columns that :func:`add_month_column` derived from any of ``date_columns``."""
    return [
        field.name
        for field in df.schema
        if field.metadata.get(MONTH_SOURCE_KEY) in date_columns
    ]


def filter_date_range(
    df: DataFrame,
    start: DateBound = None,
    end: DateBound = None,
    date: str = "invoice_date",
) -> DataFrame:
    """Filter to dates from ``start`` to ``end`` inclusive. Each bound is a constant, or None if unbounded."""
    for bound, compare in ((start, ge), (end, le)):
        if bound is not None:
            df = df.filter(compare(F.col(date), F.lit(bound)))
            for month_column in find_month_columns(df, [date]):
                df = df.filter(compare(F.col(month_column), month_label(F.lit(bound))))
    return df
