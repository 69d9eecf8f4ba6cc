"""Purchase filters and aggregation grains for features. Repeats and returns are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.operators.scans import LAST, before, apply_prefix_scans
from orderpulse.operators.skew import heavy_flag_column

CUSTOMER_KEY = ("customer_id",)
PRODUCT_KEY = ("product_id",)
PAIR_KEY = ("customer_id", "product_id")
ORDER_KEY = ("invoice", "customer_id", "invoice_date")


def is_purchase() -> Column:
    """Return whether a line has a non-null customer, product and date."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("invoice_date").isNotNull()
    )


def has_time_of_day(lines: DataFrame) -> bool:
    """Return whether ``invoice_date`` is a ``timestamp_ntz`` column rather than a date column."""
    return dict(lines.dtypes)["invoice_date"] == "timestamp_ntz"


def select_purchases(lines: DataFrame, *columns: str) -> DataFrame:
    """Filter to purchases and select the order key, product, ``columns`` and the heavy-customer flag, if present."""
    flag_columns = {heavy_flag_column(CUSTOMER_KEY)}.intersection(lines.columns)
    return lines.filter(is_purchase()).select(
        *ORDER_KEY, "product_id", *columns, *flag_columns
    )


def aggregate_pair_totals(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the line count, order count and reorder flag (bought on multiple dates) per customer and product.

    Counting orders requires a second shuffle, unless the input already has the count or the column is pruned.
    """
    has_order_count = "cxp_times_bought" in lines.columns
    order_count = (
        F.max("cxp_times_bought")
        if has_order_count
        else F.count_distinct("invoice", "invoice_date")
    )
    return lines.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("line_count"),
        (F.min("invoice_date") < F.max("invoice_date"))
        .cast("int")
        .alias("product_reordered_by_customer"),
        order_count.alias("cxp_times_bought"),
        *aggregates,
    )


def get_purchase_dates(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and date, with the key's ``previous_date``.

    Distinct dates per key are bounded by the calendar. Timestamps are not, so heavy keys are range-partitioned.
    """
    dates = lines.select(*keys, "invoice_date")
    if has_time_of_day(lines):
        scans = {"previous_date": before(LAST, "invoice_date")}
        return apply_prefix_scans(
            dates, keys, ["invoice_date"], scans, condense=DataFrame.distinct
        )
    window = Window.partitionBy(*keys).orderBy("invoice_date")
    return dates.distinct().withColumn(
        "previous_date", F.lag("invoice_date").over(window)
    )
