"""Point-in-time features as of each purchase date, for training without data leakage.

Features are built from daily increments, such as orders, first purchases and first reorders of a product.
Order lines are aggregated by day, and cumulative sums produce the features for all dates at once.
The size of each window partition is therefore bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderpulse.functions.dates import DAY_NAMES
from orderpulse.functions.numeric import ratio
from orderpulse.operators.features.grains import (
    CUSTOMER_KEY,
    ORDER_KEY,
    PAIR_KEY,
    PRODUCT_KEY,
)
from orderpulse.operators.features.histories import Histories, apply_to_histories
from orderpulse.operators.features.orders import with_order_number
from orderpulse.operators.features.preference import with_preference_score
from orderpulse.operators.features.timing import NO_GAP
from orderpulse.operators.running_medians import compute_running_medians
from orderpulse.operators.skew import (
    DetailTable,
    HeavyGroups,
    attach,
    heavy_groups,
    apply_skew_aware,
)
from orderpulse.sources.scratch import materialize

DATE_COLUMN = "invoice_date"


def build_labelled_features(lines: DataFrame) -> DataFrame:
    """Return one row per customer, product and purchase date, with features computed as of that date.

    Only the label ``days_to_next_purchase`` uses future data; it is null on a pair's last purchase date.
    """
    daily_pairs = materialize(
        apply_to_histories(lines, CUSTOMER_KEY, _daily_pair_features), "pair-days"
    )
    medians = DetailTable(
        compute_running_medians(
            lines, PAIR_KEY, DATE_COLUMN, "quantity", "median_quantity_cxp"
        ),
        [*PAIR_KEY, DATE_COLUMN],
    )
    customers = _daily_customer_features(lines, daily_pairs)
    products = _daily_product_features(daily_pairs)

    # Join the wide customer features last to avoid carrying them through later shuffles.
    customer_join_keys = [*CUSTOMER_KEY, DATE_COLUMN]
    product_join_keys = [*PRODUCT_KEY, DATE_COLUMN]
    features = _join_daily_features(
        daily_pairs,
        products,
        product_join_keys,
        heavy_groups(daily_pairs, product_join_keys),
    )
    features = _join_daily_features(
        features,
        customers,
        customer_join_keys,
        heavy_groups(daily_pairs, customer_join_keys),
        medians,
    )
    features = features.select(
        *dict.fromkeys(
            daily_pairs.columns
            + medians.table.columns
            + customers.columns
            + products.columns
        )
    )
    order_range = F.col("total_orders_customer") - F.col("_first_order") + 1
    features = features.withColumns(
        {
            "order_range": order_range,
            "uxp_reorder_ratio": F.col("cxp_times_bought") / order_range,
        }
    )
    return with_preference_score(
        features.drop(*(name for name in features.columns if name.startswith("_")))
    )


def _join_daily_features(
    df: DataFrame,
    daily_features: DataFrame,
    keys: list[str],
    skewed_groups: HeavyGroups,
    details: DetailTable | None = None,
) -> DataFrame:
    """Join daily features, handling skewed keys separately to bound task size."""
    join_strategies = (
        lambda regular_df: regular_df.join(daily_features, keys, "left"),
        lambda skewed_df: attach(skewed_df, daily_features, keys),
    )
    return apply_skew_aware(df, keys, *join_strategies, skewed_groups, details)


def _date_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(DATE_COLUMN)


def _cumulative_sum(column: Column | str, keys: Sequence[str]) -> Column:
    return F.sum(column).over(_date_window(keys))


def _daily_pair_features(customers: Histories) -> DataFrame:
    """Compute features for each customer-product pair and purchase date.

    Includes the date's sequence number ``_day`` and the daily increments used by other features.
    """
    numbered_lines = with_order_number(customers).lines
    daily_stats = numbered_lines.groupBy(*PAIR_KEY, DATE_COLUMN).agg(
        F.count("*").alias("_lines"),
        F.count_distinct("invoice").alias("_orders"),
        F.min("order_number").alias("_first_order"),
        F.sum("quantity").alias("_units"),
        F.count("quantity").alias("_quantities"),
    )
    gap_days = F.coalesce(
        F.datediff(DATE_COLUMN, F.lag(DATE_COLUMN).over(_date_window(PAIR_KEY))),
        F.lit(NO_GAP),
    )
    return daily_stats.select(
        *PAIR_KEY,
        DATE_COLUMN,
        "_orders",
        F.row_number().over(_date_window(PAIR_KEY)).alias("_day"),
        (gap_days * F.col("_lines")).alias("_gap_days"),
        F.min("_first_order").over(_date_window(PAIR_KEY)).alias("_first_order"),
        _cumulative_sum("_orders", PAIR_KEY).alias("cxp_times_bought"),
        ratio(
            _cumulative_sum("_units", PAIR_KEY),
            _cumulative_sum("_quantities", PAIR_KEY),
        ).alias("mean_quantity_cxp"),
        F.datediff(F.lead(DATE_COLUMN).over(_date_window(PAIR_KEY)), DATE_COLUMN).alias(
            "days_to_next_purchase"
        ),
    )


def _first_purchase_and_reorder_counts() -> list[Column]:
    """Return aggregate expressions counting pairs on their first and second purchase dates."""
    return [
        F.count_if(F.col("_day") == 1).alias("_begun"),
        F.count_if(F.col("_day") == 2).alias("_reordered"),
    ]


def _daily_customer_features(lines: DataFrame, daily_pairs: DataFrame) -> DataFrame:
    order_size = F.col("count")
    order_aggs = [
        F.count("*").alias("_orders"),
        F.sum(order_size).alias("_lines"),
        F.sum(order_size * order_size).alias("_squares"),
    ]
    order_stats = (
        lines.groupBy(*ORDER_KEY)
        .count()
        .groupBy(*CUSTOMER_KEY, DATE_COLUMN)
        .agg(*order_aggs)
    )
    product_stats = daily_pairs.groupBy(*CUSTOMER_KEY, DATE_COLUMN).agg(
        F.sum("_gap_days").alias("_gap_days"), *_first_purchase_and_reorder_counts()
    )

    weekday_counts = (
        F.when(F.weekday(DATE_COLUMN) == day, F.col("_lines")).otherwise(0)
        for day in range(len(DAY_NAMES))
    )
    lines_by_weekday = F.array(
        *(_cumulative_sum(count, CUSTOMER_KEY) for count in weekday_counts)
    )
    n_lines = _cumulative_sum("_lines", CUSTOMER_KEY)
    busiest_weekday = (
        F.array_position(lines_by_weekday, F.array_max(lines_by_weekday)) - 1
    ).cast("int")
    return order_stats.join(product_stats, [*CUSTOMER_KEY, DATE_COLUMN]).select(
        *CUSTOMER_KEY,
        DATE_COLUMN,
        _cumulative_sum("_orders", CUSTOMER_KEY).alias("total_orders_customer"),
        (_cumulative_sum("_squares", CUSTOMER_KEY) / n_lines).alias(
            "avg_number_of_products_per_customer_order"
        ),
        busiest_weekday.alias("dow_with_most_orders_per_customer"),
        _cumulative_sum("_begun", CUSTOMER_KEY).alias("total_customer_products"),
        (
            _cumulative_sum("_reordered", CUSTOMER_KEY)
            / _cumulative_sum("_begun", CUSTOMER_KEY)
        ).alias("customer_reordered_product_ratio"),
        (_cumulative_sum("_gap_days", CUSTOMER_KEY) / n_lines).alias(
            "mean_days_between_trans_customer_product"
        ),
    )


def _daily_product_features(daily_pairs: DataFrame) -> DataFrame:
    daily_stats = daily_pairs.groupBy(*PRODUCT_KEY, DATE_COLUMN).agg(
        F.sum("_orders").alias("_orders"), *_first_purchase_and_reorder_counts()
    )
    return daily_stats.select(
        *PRODUCT_KEY,
        DATE_COLUMN,
        _cumulative_sum("_orders", PRODUCT_KEY).alias("total_orders_product"),
        _cumulative_sum("_begun", PRODUCT_KEY).alias("total_product_customers"),
        (
            _cumulative_sum("_reordered", PRODUCT_KEY)
            / _cumulative_sum("_begun", PRODUCT_KEY)
        ).alias("product_reordered_by_customer_ratio"),
    )
