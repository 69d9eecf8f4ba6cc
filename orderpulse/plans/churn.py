"""Churn jobs: day-order features, expected gaps between orders, and the churn labels derived from them."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import churn, dayorders, purchase_log
from orderpulse.operators.dayorders import latest_order_date
from orderpulse.plans.defaults import CHURN_BACKTEST_DATE
from orderpulse.sources.tables import (
    OutputFolder,
    read_customer_histories,
    read_raw_table,
    read_table,
)

PURCHASE_EVENT_FILTER = {"event_type": "purchase"}


def dayorder_features(
    spark: SparkSession,
    data_dir: str,
    *,
    customer: str = "customer_id",
    date: str = "invoice_date",
    measures: Sequence[str] = dayorders.MEASURES,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate invoice lines to one row per customer and day, with five statistics per measure and their deltas.

    Writes the ``dayorders`` table.
    """
    lines = read_customer_histories(spark, data_dir).drop("posted_at")
    features = dayorders.compute_dayorder_features(
        lines, measures, customer=customer, date=date
    )
    return OutputFolder(spark, output_dir).publish("dayorders", features)


def line_dayorder_differences(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str = "cost",
    statistics: Sequence[str] = ("sum", "max", "median"),
) -> DataFrame:
    """Enrich each line with daily statistics of one measure, their deltas, and the days since the previous order."""
    lines = read_table(spark, data_dir, "invoice_lines").select(
        "line_id", "customer_id", "invoice_date", measure
    )
    return dayorders.with_dayorder_features(lines, [measure], statistics).drop(measure)


def order_time_bounds(
    spark: SparkSession, data_dir: str, *, one_buyer_per_date: bool = False
) -> DataFrame:
    """Compute each customer's expected order gap over an expanding window, with a churn label per order day."""
    lines = _lines(spark, data_dir)
    order_days = churn.order_days(lines, one_buyer_per_date=one_buyer_per_date)
    return churn.with_churn_label(
        churn.with_running_bounds(order_days, latest_order_date(lines))
    ).drop("used")


def order_time_bounds_one_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-day history underlying :func:`churn_status`, where each date counts for only one buyer."""
    return order_time_bounds(spark, data_dir, one_buyer_per_date=True)


def churn_status(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Label each customer with orders as active (1), borderline (0) or churned (-1), using one buyer per date.

    Each date's gap counts only for its lowest customer ID, so in a high-volume ledger most customers get a
    bound of 0; :func:`churn_status_own_history` does not apply this rule. Writes the ``churn_status`` table.
    """
    status = churn.churn_status(_lines(spark, data_dir), one_buyer_per_date=True)
    return OutputFolder(spark, output_dir).publish("churn_status", status)


def churn_status_own_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all ``customers`` as active (1), borderline (0) or churned (-1) based on their own order frequency."""
    lines = _lines(spark, data_dir)
    customers = read_table(spark, data_dir, "customers")
    return churn.listed_churn_status(lines, customers)


def hard_churn(spark: SparkSession, data_dir: str, *, factor: float = 2.0) -> DataFrame:
    """Flag customers who have been inactive for more than ``factor`` times their mean order gap."""
    lines = _lines(spark, data_dir)
    return churn.with_hard_churn(
        churn.usual_pauses(churn.order_days(lines), latest_order_date(lines)), factor
    )


def widened_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label churn using each customer's longest gap between orders as a more lenient bound."""
    lines = _lines(spark, data_dir)
    return churn.with_churn_label(
        churn.longest_pauses(churn.order_days(lines), latest_order_date(lines))
    )


def soft_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and count the order days on which a customer spends less than 10% of their rolling average."""
    flagged_days = churn.with_soft_churn(
        churn.daily_spending(_lines(spark, data_dir, "price"))
    )
    return flagged_days.select(
        "customer_id",
        "invoice_date",
        F.col("price_sum").cast("double").alias("price_sum_per_dayorder"),
        F.col("recent_average").alias("average_sales_12_transactions"),
        "churn_soft",
        "total_soft_churn",
    )


def gap_upper_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's upper Tukey fence, above which a gap between orders is an outlier."""
    return churn.gap_fences(churn.order_days(_lines(spark, data_dir)))


def churn_backtest(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = CHURN_BACKTEST_DATE
) -> DataFrame:
    """Compute churn labels as of ``cutoff`` and count, per label, the customers who ordered again afterwards."""
    return churn.backtest_churn(_lines(spark, data_dir, "posted_at"), cutoff)


def event_log_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "events",
    customer: str = "user_id",
    time: str = "ts",
    amount: str = "value",
    purchase_when: Mapping[str, str] = PURCHASE_EVENT_FILTER,
    output_dir: str | None = None,
) -> DataFrame:
    """Label churn for the customers in an external purchase log, based on the elapsed time between their orders.

    Purchases are the rows that match the column values in ``purchase_when``. IDs may be integers or strings, times
    dates or timestamps, and amounts any numeric type. Writes the ``log_orders`` and ``log_churn_status`` tables.
    """
    events = read_raw_table(spark, data_dir, table)
    output = OutputFolder(spark, output_dir)
    for column, value in purchase_when.items():
        events = events.filter(F.col(column) == value)
    orders = purchase_log.timed_orders(events, customer, time, amount)
    history = output.publish("log_orders", purchase_log.build_order_history(orders))
    return output.publish(
        "log_churn_status", purchase_log.compute_customer_status(history)
    )


def _lines(spark: SparkSession, data_dir: str, *further_columns: str) -> DataFrame:
    return read_table(
        spark, data_dir, "invoice_lines", [*churn.LINE_COLUMNS, *further_columns]
    )
