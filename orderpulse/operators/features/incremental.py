"""Incremental customer-product features that always match a full recomputation over all lines loaded so far.

Order items are grouped by customer in tasks of bounded size. Skewed customers are detected from row counts
unless ``heavy`` is provided.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numeric import sum_or_zero
from orderpulse.operators.features.grains import CUSTOMER_KEY, PAIR_KEY, is_purchase
from orderpulse.operators.skew import HeavyGroups, apply_skew_aware

PAIR_DAY_KEY = (*PAIR_KEY, "invoice_date")
COUNTER_COLUMNS = ("purchase_dates", "order_count", "line_count", "quantity_sum")


def aggregate_order_items(
    lines: DataFrame, heavy: HeavyGroups | None = None
) -> DataFrame:
    """Aggregate a batch's valid purchase lines to one row per order and product."""

    def aggregate_lines(df: DataFrame) -> DataFrame:
        items = df.groupBy(*PAIR_DAY_KEY, "invoice")
        return items.agg(
            F.count("*").alias("line_count"),
            sum_or_zero("quantity").alias("quantity_sum"),
        )

    return apply_skew_aware(
        lines.filter(is_purchase()),
        CUSTOMER_KEY,
        aggregate_lines,
        aggregate_lines,
        heavy,
    )


def compute_pair_increments(
    new_items: DataFrame, existing_items: DataFrame, heavy: HeavyGroups | None = None
) -> DataFrame:
    """Compute the feature increments that ``new_items`` contribute to each customer-product pair.

    Distinct counts are not additive, so a date or order is counted only if it is absent from ``existing_items``.
    """
    items = new_items.unionByName(
        existing_items.select(*PAIR_DAY_KEY, "invoice"), allowMissingColumns=True
    )
    return apply_skew_aware(
        items, CUSTOMER_KEY, _aggregate_increments, _aggregate_increments, heavy
    )


def merge_pair_features(partial_features: DataFrame) -> DataFrame:
    """Merge increments and stored features into one row per customer-product pair."""
    return _aggregate_by_pair(partial_features).withColumn(
        "reordered", (F.col("purchase_dates") > 1).cast("int")
    )


def _aggregate_increments(items: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("line_count", "quantity_sum")]
    return _aggregate_by_pair(
        items.groupBy(*PAIR_DAY_KEY, "invoice")
        .agg(F.bool_and(F.col("line_count").isNotNull()).alias("_new"), *sums)
        .groupBy(*PAIR_DAY_KEY)
        .agg(
            F.bool_and("_new").alias("_new"),
            F.count_if("_new").alias("order_count"),
            *sums,
        )
        .filter(F.col("line_count").isNotNull())
        .select(
            *PAIR_KEY,
            F.col("invoice_date").alias("first_date"),
            F.col("invoice_date").alias("last_date"),
            F.col("_new").cast("bigint").alias("purchase_dates"),
            *COUNTER_COLUMNS[1:],
        )
    )


def _aggregate_by_pair(partial_features: DataFrame) -> DataFrame:
    return partial_features.groupBy(*PAIR_KEY).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(F.sum(name).alias(name) for name in COUNTER_COLUMNS),
    )
