"""Churn detection from a timestamped purchase log, where a day is 24 elapsed hours.

A customer can have any number of orders per day, so windows run over fixed-size blocks instead of the full history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, NumericType, StringType

from orderpulse.functions.dates import TIME_TYPES, elapsed_days, epoch_micros
from orderpulse.functions.numeric import sum_or_zero
from orderpulse.operators.churn import (
    SOFT_CHURN_ORDERS,
    soft_churn_columns,
    usual_pause,
    with_churn_label,
)
from orderpulse.operators.ordering import add_group_row_number
from orderpulse.operators.skew import attach
from orderpulse.sources.schemas import SchemaError
from orderpulse.sources.scratch import materialize

# Number of a customer's orders per window partition. Each block overlaps the end of the previous one for lookback.
BLOCK_ORDERS = 2_000


def timed_orders(log_df: DataFrame, customer: str, time: str, amount: str) -> DataFrame:
    """Aggregate to one row per ``customer_id`` and timestamp (``epoch_us``), summing finite amounts as ``amount``.

    Ids may be integers or strings and are returned as strings. Rows with a null customer or time are dropped.
    """
    column_types = {field.name: field.dataType for field in log_df.schema}
    type_checks = [
        (
            customer,
            "ids",
            isinstance(column_types.get(customer), IntegralType | StringType),
        ),
        (
            time,
            "dates or timestamps",
            time in column_types and column_types[time].simpleString() in TIME_TYPES,
        ),
        (amount, "numbers", isinstance(column_types.get(amount), NumericType)),
    ]
    if errors := [
        f"{name} must be a column of {expected}"
        for name, expected, is_valid in type_checks
        if not is_valid
    ]:
        raise SchemaError("; ".join(errors))

    customer_col, time_col, amount_col = (
        log_df[f"`{name}`"] for name in (customer, time, amount)
    )
    if not isinstance(column_types[amount], DecimalType):
        amount_col = F.when(
            F.abs(amount_col.cast("double")) < float("inf"), amount_col.cast("double")
        )
    keys = [
        customer_col.cast("string").alias("customer_id"),
        epoch_micros(time_col, dict(log_df.dtypes)[time]).alias("epoch_us"),
    ]
    return (
        log_df.filter(customer_col.isNotNull() & time_col.isNotNull())
        .groupBy(*keys)
        .agg(sum_or_zero(amount_col).alias("amount"))
    )


def build_order_history(orders: DataFrame) -> DataFrame:
    """Add days since the previous order (``time_difference``), soft churn columns and the ``used`` flag.

    ``used`` marks orders that count towards time bounds. When orders share a timestamp, only the one with
    the smallest customer id is used. Numeric ids are compared numerically and sort before non-numeric ids.
    """
    orders = materialize(orders, "timed-orders")
    numeric_id = F.col("customer_id").try_cast("decimal(38,0)")
    min_customer_id = F.min(F.struct(numeric_id.isNull(), numeric_id, "customer_id"))[
        "customer_id"
    ].alias("_buyer")
    duplicate_timestamps = (
        orders.groupBy("epoch_us")
        .agg(min_customer_id, F.count("*").alias("_orders"))
        .filter(F.col("_orders") > 1)
    )

    primary_block, overlap_block = (
        F.floor((F.col("position") + offset) / BLOCK_ORDERS)
        for offset in (0, SOFT_CHURN_ORDERS)
    )
    block_window = Window.partitionBy("customer_id", "_block").orderBy("position")
    timestamp = F.col("epoch_us")
    gap_cols = {
        "time_difference": elapsed_days(timestamp, F.lag(timestamp).over(block_window))
    }
    flagged_orders = (
        add_group_row_number(orders, ["customer_id"], ["epoch_us"])
        .withColumn("_block", F.explode(F.sequence(primary_block, overlap_block)))
        .withColumns(gap_cols | soft_churn_columns("amount", block_window))
        .filter(F.col("_block") == primary_block)
        .drop("_block", "position", "group_rows")
    )
    is_used = F.coalesce(F.col("_buyer") == F.col("customer_id"), F.lit(True))
    return attach(flagged_orders, duplicate_timestamps, ["epoch_us"]).select(
        *flagged_orders.columns, is_used.alias("used")
    )


def compute_customer_status(history: DataFrame) -> DataFrame:
    """Compute each customer's order count, typical purchase interval, recency, churn label and soft churn count.

    ``history`` should be the materialized output of :func:`build_order_history`.
    """
    customers = history.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        usual_pause().alias("time_bounds"),
        F.max("epoch_us").alias("_last"),
        F.sum("churn_soft").alias("total_soft_churn"),
    )
    recency_days = elapsed_days(history.agg(F.max("epoch_us")).scalar(), F.col("_last"))
    return with_churn_label(
        customers.withColumn("days_from_last_order", recency_days)
    ).select(
        "customer_id",
        "order_count",
        "time_bounds",
        "days_from_last_order",
        "churn",
        "total_soft_churn",
    )
