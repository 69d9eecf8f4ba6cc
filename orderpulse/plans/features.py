"""Feature engineering jobs. All use the invoice lines with a non-null customer, product and date."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.dates import utc_midnight
from orderpulse.operators.features import (
    incremental,
    orders,
    reorders,
    seasonality,
    table,
    timing,
)
from orderpulse.operators.features.grains import (
    CUSTOMER_KEY,
    ORDER_KEY,
    PAIR_KEY,
    aggregate_pair_totals,
    select_purchases,
)
from orderpulse.operators.features.point_in_time import build_labelled_features
from orderpulse.operators.features.preference import pair_preferences
from orderpulse.operators.features.timestamps import timed_feature_table
from orderpulse.operators.rating import with_implicit_rating
from orderpulse.operators.skew import heavy_groups
from orderpulse.plans.defaults import LOAD_BOUNDARIES
from orderpulse.sources.schemas import enforce_schema
from orderpulse.sources.scratch import materialize
from orderpulse.sources.tables import (
    OutputFolder,
    read_customer_histories,
    read_raw_table,
    read_table,
)

_GRAINS = ("customer", "customer_product", "product")

# The features most sensitive to the time of day.
TIMED_FEATURES = (
    *(
        f"{name}_{grain}"
        for grain in _GRAINS
        for name in ("previous_purchase_date", "time_diff")
    ),
    "reordered",
    *(f"total_transaction_dates{suffix}" for suffix in ("", "_cxp", "_product")),
    *(f"days_between_first_last_{grain}" for grain in ("customer", "cxp", "product")),
    "order_number",
    "product_order_number",
    "total_orders_customer",
    "dow_with_most_orders_per_customer",
    "customer_reordered_product_ratio",
    "cxp_times_bought",
    "uxp_reorder_ratio",
    *(
        f"{statistic}_days_between_trans_{grain}"
        for grain in _GRAINS
        for statistic in ("median", "mean")
    ),
    "time_bounds",
    "preference_score",
    "rating",
)

POINT_IN_TIME_FEATURES = (
    "total_orders_customer",
    "avg_number_of_products_per_customer_order",
    "dow_with_most_orders_per_customer",
    "total_customer_products",
    "customer_reordered_product_ratio",
    "total_orders_product",
    "total_product_customers",
    "product_reordered_by_customer_ratio",
    "cxp_times_bought",
    "order_range",
    "uxp_reorder_ratio",
    "mean_quantity_cxp",
    "median_quantity_cxp",
    "mean_days_between_trans_customer_product",
    "preference_score",
)


def _read_purchases(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return select_purchases(read_customer_histories(spark, data_dir), *columns)


def line_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's previous purchase date and days since it, by customer, customer-product pair and product."""
    grains = ("customer", "customer_product", "product")
    columns = [
        f"{feature}_{grain}"
        for grain in grains
        for feature in ("previous_purchase_date", "time_diff")
    ]
    return timing.line_time_features(
        _read_purchases(spark, data_dir, "line_id")
    ).select("line_id", *columns, "reordered")


def order_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with a sequential ID, its size and its calendar attributes."""
    return orders.order_register(
        _read_purchases(spark, data_dir, "line_id")
    ).withColumns(orders.calendar_columns())


def line_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's invoice sequence number per customer (ascending and descending) and per product."""
    numbered = orders.line_order_numbers(_read_purchases(spark, data_dir, "line_id"))
    return numbered.select(
        "line_id", "order_number", "order_number_back", "product_order_number"
    )


def pair_date_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first and last date, purchase day count and date span for each pair, its customer and its product."""
    return timing.pair_date_spans(_read_purchases(spark, data_dir))


def customer_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order count, basket size, most frequent weekday, product count and reorder ratio."""
    lines = _read_purchases(spark, data_dir)
    return orders.order_habits(lines).join(
        reorders.customer_reorder_summary(aggregate_pair_totals(lines)), "customer_id"
    )


def customer_reorder_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's reordered and non-reordered products, with one row per reorder flag value present."""
    summary = reorders.customer_reorder_summary(
        aggregate_pair_totals(_read_purchases(spark, data_dir))
    )
    by_flag = reorders.split_by_reorder_flag(summary)
    return by_flag.select(
        "customer_id",
        "reorder_flag",
        "total_not_reordered_customer",
        "total_reordered_customer",
    )


def product_reorder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's orders, customers and repeat customers."""
    return reorders.product_reorder_summary(
        aggregate_pair_totals(_read_purchases(spark, data_dir))
    )


def pair_reorder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder frequency and quantity statistics for each customer-product pair since its first purchase."""
    return reorders.pair_reorder_features(
        _read_purchases(spark, data_dir, "quantity")
    ).select(
        *PAIR_KEY,
        "product_reordered_by_customer",
        "cxp_times_bought",
        "cxp_first_order_number",
        "order_range",
        "uxp_reorder_ratio",
        "mean_quantity_cxp",
        "median_quantity_cxp",
        "max_quantity_cxp",
    )


def product_reorder_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean and median reorder metrics across its customers, weighted by line count."""
    ratios = reorders.pair_reorder_ratios(_read_purchases(spark, data_dir))
    ratios = materialize(
        ratios.select("product_id", "line_count", *reorders.PAIR_MEASURES),
        "pair-ratios",
    )
    return reorders.product_reorder_statistics(ratios)


def customer_gap_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-customer statistics of the days between purchases at customer, product and pair grain."""
    return timing.customer_gap_statistics(_read_purchases(spark, data_dir))


def line_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the customer's and the pair's orders that fall in each line's quarter and month."""
    lines = _read_purchases(spark, data_dir, "line_id", "posting_month")
    return seasonality.line_seasonality(lines).select(
        "line_id", *seasonality.SEASON_COLUMNS
    )


def preference_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a preference score from 1 to 5 for each purchased customer-product pair."""
    return pair_preferences(_read_purchases(spark, data_dir))


def reorders_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regularly purchased products that active customers are overdue to reorder."""
    return timing.overdue_reorders(_read_purchases(spark, data_dir))


def sales_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with all order, pair, customer and product features and its preference score."""
    return table.sales_feature_table(read_customer_histories(spark, data_dir))


def sales_feature_table_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with two rows per line for customers with both reordered and non-reordered products.

    Use it for models that were trained on data with this fan-out.
    """
    return table.sales_feature_table(
        read_customer_histories(spark, data_dir), fanout=True
    )


def timestamp_feature_run(
    spark: SparkSession,
    data_dir: str,
    *,
    time: str = "posted_at",
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each line's features, preference score and rating from elapsed time instead of calendar dates.

    ``time`` is the date or timestamp column used as the event time. Purchases two hours apart across midnight have
    a gap of 0 days. Writes all features to ``timestamp_features`` and returns the most time-sensitive ones.
    """
    raw_lines = read_raw_table(spark, data_dir, "invoice_lines", flagged=True)
    lines = enforce_schema(
        raw_lines.withColumn("sold_at", F.col(time)), "invoice_lines"
    )
    rated = with_implicit_rating(timed_feature_table(lines, "sold_at"), wide=True)
    published = OutputFolder(spark, output_dir).publish("timestamp_features", rated)
    return published.select("line_id", *PAIR_KEY, *TIMED_FEATURES)


def point_in_time_feature_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute point-in-time features for each purchase, labelled with the days until the pair's next purchase.

    Later lines never leak into a row's features, so they are safe to train on. Writes ``point_in_time_features``.
    """
    labelled = build_labelled_features(_read_purchases(spark, data_dir, "quantity"))
    examples = labelled.select(
        *PAIR_KEY, "invoice_date", *POINT_IN_TIME_FEATURES, "days_to_next_purchase"
    )
    return OutputFolder(spark, output_dir).publish("point_in_time_features", examples)


def apply_load(lines: DataFrame, batch_id: int, output: OutputFolder) -> DataFrame:
    """Merge one batch of lines into the ``pair_features`` table and return that table.

    Batch IDs are consecutive, and reapplying an ID is a no-op. The ``order_items`` table stores the
    order history, so earlier lines are never reread. Both tables are sorted by customer, so a small
    batch reads only the files and pages that contain its customers.
    """
    features = output.keyed_table("pair_features", PAIR_KEY, sort_by=PAIR_KEY)
    if not features.holds(batch_id):
        order_items = output.table(
            "order_items",
            sort_by=[*CUSTOMER_KEY, "invoice_date", "product_id", "invoice"],
        )
        skewed_keys = heavy_groups(select_purchases(lines), CUSTOMER_KEY)
        batch = order_items.append(
            incremental.aggregate_order_items(lines, skewed_keys), batch_id
        )
        if features.exists():
            history = order_items.lookup(
                batch.select(*CUSTOMER_KEY, "invoice_date"), without_latest=True
            )
            existing = features.lookup(batch.select(*PAIR_KEY)).drop("reordered")
            partial_aggs = incremental.compute_pair_increments(
                batch, history, skewed_keys
            ).unionByName(existing)
        else:
            partial_aggs = incremental.compute_pair_increments(
                batch, batch.limit(0), skewed_keys
            )
        features.upsert(incremental.merge_pair_features(partial_aggs), batch_id)
    return features.read()


def pair_features_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    boundaries: Sequence[dt.date] = LOAD_BOUNDARIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each pair's dates and counts from batches of the ledger, including late-arriving lines.

    Lines are batched by posting time, and each UTC date in ``boundaries`` starts a new batch.
    """
    remaining = read_table(
        spark,
        data_dir,
        "invoice_lines",
        [*ORDER_KEY, "product_id", "quantity", "posted_at"],
    )
    output = OutputFolder(spark, output_dir)
    for batch_id, boundary in enumerate(sorted(boundaries)):
        posted_before = F.col("posted_at") < utc_midnight(boundary)
        apply_load(remaining.filter(posted_before), batch_id, output)
        remaining = remaining.filter(~posted_before)
    return apply_load(remaining, len(boundaries), output)
