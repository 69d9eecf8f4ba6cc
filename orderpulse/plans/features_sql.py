"""DuckDB reference queries for the feature jobs with their default options.

Each feature is a window function over the invoice lines, which is its most direct definition.
"""

PURCHASES = """(
    SELECT * FROM invoice_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND invoice_date IS NOT NULL)"""

_GRAINS = {
    "customer": "customer_id",
    "product": "product_id",
    "customer_product": "customer_id, product_id",
}
_DATE_SPAN_GRAINS = {
    "customer": ("", "customer"),
    "cxp": ("_cxp", "pair"),
    "product": ("_product", "product"),
}
_PERIODS = {"quarter": "quarter", "month": "posting_month"}
_GAP_STATISTICS = {
    "median": "median",
    "mean": "avg",
    "max": "max",
    "min": "min",
    "std": "stddev_samp",
}
_WINDOWS = """WINDOW customer AS (PARTITION BY customer_id), product AS (PARTITION BY product_id),
                     pair AS (PARTITION BY customer_id, product_id)"""


def _aliased_columns_sql(exprs: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())


def _days_between_sql(end: str, start: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)::INT"


_TIME_FEATURES = {
    name: expr
    for grain in ("customer", "customer_product", "product")
    for name, expr in {
        f"previous_purchase_date_{grain}": f"""max(invoice_date) OVER (
            PARTITION BY {_GRAINS[grain]} ORDER BY invoice_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)""",
        f"time_diff_{grain}": f"coalesce({_days_between_sql('invoice_date', f'previous_purchase_date_{grain}')}, -1)",
    }.items()
}

_DATE_SPAN_FEATURES = {
    name: expr
    for grain, (suffix, window) in _DATE_SPAN_GRAINS.items()
    for name, expr in {
        f"first_transaction_date{suffix}": f"min(invoice_date) OVER {window}",
        f"last_transaction_date{suffix}": f"max(invoice_date) OVER {window}",
        f"total_transaction_dates{suffix}": f"count(DISTINCT invoice_date) OVER {window}",
        f"days_between_first_last_{grain}": _days_between_sql(
            f"max(invoice_date) OVER {window}", f"min(invoice_date) OVER {window}"
        ),
    }.items()
}

_SEASONAL_RATIO_FEATURES = {
    name: expr
    for period, column in _PERIODS.items()
    for name, expr in {
        f"total_orders_in_{period}": f"count(DISTINCT order_id) OVER (PARTITION BY customer_id, {column})",
        f"orders_ratio_in_{period}": f"total_orders_in_{period} / total_orders_customer",
        f"total_orders_in_{period}_cxp": (
            f"count(DISTINCT order_id) OVER (PARTITION BY customer_id, product_id, {column})"
        ),
        f"orders_ratio_in_{period}_cxp": f"total_orders_in_{period}_cxp / cxp_times_bought",
    }.items()
}

_SEASONAL_MEAN_FEATURES = {
    f"mean_ratio_in_{period}_{grain}": f"avg(orders_ratio_in_{period}{suffix}) OVER pair"
    for period in _PERIODS
    for grain, suffix in (("customer", ""), ("cxp", "_cxp"))
}

_PRODUCT_STATISTICS = {
    f"{statistic}_{measure}_for_product": f"{statistic}({measure}) OVER product"
    for statistic in ("mean", "median")
    for measure in ("uxp_reorder_ratio", "order_range", "cxp_times_bought")
}

_GAP_FEATURES = {
    f"{statistic}_days_between_trans_{grain}": f"{agg_func}(time_diff_{grain}) OVER customer"
    for grain in _GRAINS
    for statistic, agg_func in _GAP_STATISTICS.items()
}


def _feature_table_sql(reorder_summary_keys: str) -> str:
    return f"""
    WITH dated AS (
        SELECT *, {_aliased_columns_sql(_TIME_FEATURES)}, (time_diff_customer_product <> -1)::INT AS reordered, {_aliased_columns_sql(_DATE_SPAN_FEATURES)},
               (isodow(invoice_date) - 1)::INT AS order_dow, dayname(invoice_date) AS order_day_name,
               quarter(invoice_date)::INT AS quarter, epoch(invoice_date)::BIGINT AS epoch_s,
               min(line_id) OVER (PARTITION BY invoice, customer_id, invoice_date) AS order_start,
               min(invoice_date) OVER (PARTITION BY customer_id, invoice) AS customer_start,
               min(invoice_date) OVER (PARTITION BY product_id, invoice) AS product_start
        FROM {PURCHASES} {_WINDOWS}),
    numbered AS (
        SELECT * EXCLUDE (order_start, customer_start, product_start),
               dense_rank() OVER (ORDER BY order_start) AS order_id,
               dense_rank() OVER (customer ORDER BY customer_start, invoice) AS order_number,
               dense_rank() OVER (product ORDER BY product_start, invoice) AS product_order_number,
               count(*) OVER (PARTITION BY order_start) AS total_products_in_order,
               count(*) OVER (PARTITION BY customer_id, order_dow) AS weekday_lines,
               max(reordered) OVER pair AS product_reordered_by_customer
        FROM dated {_WINDOWS}),
    counted AS (
        SELECT * EXCLUDE (weekday_lines),
               max(order_number) OVER customer - order_number + 1 AS order_number_back,
               count(DISTINCT order_id) OVER customer AS total_orders_customer,
               count(DISTINCT order_id) OVER product AS total_orders_product,
               avg(total_products_in_order) OVER customer AS avg_number_of_products_per_customer_order,
               first_value(order_dow) OVER (customer ORDER BY weekday_lines DESC, order_dow)
                   AS dow_with_most_orders_per_customer,
               count(DISTINCT product_id) OVER customer AS total_customer_products,
               count(DISTINCT customer_id) OVER product AS total_product_customers,
               count(DISTINCT CASE WHEN reordered = 1 THEN customer_id END) OVER product AS total_reordered_product,
               total_product_customers - total_reordered_product AS total_not_reordered_product,
               total_reordered_product / total_product_customers AS product_reordered_by_customer_ratio,
               count(DISTINCT order_id) OVER pair AS cxp_times_bought,
               min(order_number) OVER pair AS cxp_first_order_number,
               total_orders_customer - cxp_first_order_number + 1 AS order_range,
               cxp_times_bought / order_range AS uxp_reorder_ratio,
               {_aliased_columns_sql(_SEASONAL_RATIO_FEATURES)}
        FROM numbered {_WINDOWS}),
    reorder_summary AS (
        SELECT {reorder_summary_keys},
               count(*) FILTER (reorder_flag = 1) AS total_reordered_customer,
               count(*) FILTER (reorder_flag = 0) AS total_not_reordered_customer
        FROM (SELECT customer_id, (count(DISTINCT invoice_date) > 1)::INT AS reorder_flag
              FROM {PURCHASES} GROUP BY customer_id, product_id)
        GROUP BY {reorder_summary_keys})
    SELECT *, total_reordered_customer / total_customer_products AS customer_reordered_product_ratio,
           {_aliased_columns_sql(_PRODUCT_STATISTICS)}, {_aliased_columns_sql(_GAP_FEATURES)}, {_aliased_columns_sql(_SEASONAL_MEAN_FEATURES)},
           avg(quantity) OVER pair AS mean_quantity_cxp, median(quantity) OVER pair AS median_quantity_cxp,
           max(quantity) OVER pair AS max_quantity_cxp,
           least(5, greatest(1, 5 * (0.3 * ln(1 + cxp_times_bought) / ln(51) + 0.3 * uxp_reorder_ratio
                                     + 0.2 * (1 - least(mean_days_between_trans_customer_product / 100, 1))
                                     + 0.2 * customer_reordered_product_ratio))) AS preference_score
    FROM counted JOIN reorder_summary USING (customer_id) {_WINDOWS}"""


SALES_FEATURE_TABLE = _feature_table_sql("customer_id")

SALES_FEATURE_TABLE_FANOUT = _feature_table_sql("customer_id, reorder_flag")

LINE_TIME_FEATURES = f"SELECT line_id, {', '.join(_TIME_FEATURES)}, reordered FROM ({SALES_FEATURE_TABLE})"

ORDER_REGISTER = f"""
SELECT DISTINCT invoice, customer_id, invoice_date, order_id, total_products_in_order, order_dow, order_day_name,
                quarter, epoch_s
FROM ({SALES_FEATURE_TABLE})"""

LINE_ORDER_NUMBERS = f"""
SELECT line_id, order_number, order_number_back, product_order_number FROM ({SALES_FEATURE_TABLE})"""

PAIR_DATE_SPANS = f"SELECT DISTINCT customer_id, product_id, {', '.join(_DATE_SPAN_FEATURES)} FROM ({SALES_FEATURE_TABLE})"

CUSTOMER_HABITS = f"""
SELECT DISTINCT customer_id, total_orders_customer, avg_number_of_products_per_customer_order,
                dow_with_most_orders_per_customer, total_customer_products, total_reordered_customer,
                total_not_reordered_customer, customer_reordered_product_ratio
FROM ({SALES_FEATURE_TABLE})"""

CUSTOMER_REORDER_BY_FLAG = f"""
SELECT DISTINCT customer_id, reorder_flag, total_not_reordered_customer, total_reordered_customer
FROM ({SALES_FEATURE_TABLE_FANOUT})"""

PRODUCT_REORDER_SUMMARY = f"""
SELECT DISTINCT product_id, total_orders_product, total_product_customers, total_reordered_product,
                total_not_reordered_product, product_reordered_by_customer_ratio
FROM ({SALES_FEATURE_TABLE})"""

PAIR_REORDER_FEATURES = f"""
SELECT DISTINCT customer_id, product_id, product_reordered_by_customer, cxp_times_bought, cxp_first_order_number,
                order_range, uxp_reorder_ratio, mean_quantity_cxp, median_quantity_cxp, max_quantity_cxp
FROM ({SALES_FEATURE_TABLE})"""

PRODUCT_REORDER_STATISTICS = f"""
SELECT DISTINCT product_id, {", ".join(_PRODUCT_STATISTICS)} FROM ({SALES_FEATURE_TABLE})"""

CUSTOMER_GAP_STATISTICS = f"SELECT DISTINCT customer_id, {', '.join(_GAP_FEATURES)} FROM ({SALES_FEATURE_TABLE})"

LINE_SEASONALITY = f"""
SELECT line_id,
       total_orders_in_quarter, orders_ratio_in_quarter, mean_ratio_in_quarter_customer,
       total_orders_in_quarter_cxp, orders_ratio_in_quarter_cxp, mean_ratio_in_quarter_cxp,
       total_orders_in_month, orders_ratio_in_month, mean_ratio_in_month_customer,
       total_orders_in_month_cxp, orders_ratio_in_month_cxp, mean_ratio_in_month_cxp
FROM ({SALES_FEATURE_TABLE})"""

PREFERENCE_SCORE = f"SELECT DISTINCT customer_id, product_id, preference_score FROM ({SALES_FEATURE_TABLE})"

REORDERS_OVERDUE = f"""
SELECT customer_id, product_id, count(DISTINCT invoice_date) AS purchase_dates, max(invoice_date) AS last_date,
       (last_date - min(invoice_date)) / nullif(purchase_dates - 1, 0) AS mean_gap,
       (max(max(invoice_date)) OVER () - last_date)::INT AS days_since_last
FROM {PURCHASES} GROUP BY customer_id, product_id
QUALIFY purchase_dates >= 3 AND days_since_last > 1.5 * mean_gap
        AND max(max(invoice_date)) OVER () - max(max(invoice_date)) OVER (PARTITION BY customer_id) <= 120"""

PAIR_FEATURES_INCREMENTAL = f"""
SELECT customer_id, product_id, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       count(DISTINCT invoice_date) AS purchase_dates, count(DISTINCT (invoice, invoice_date)) AS order_count,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS quantity_sum,
       (purchase_dates > 1)::INT AS reordered
FROM {PURCHASES} GROUP BY customer_id, product_id"""

RATING_SIGNALS = {
    "score_freq": (0.26, "ln(1 + cxp_times_bought)"),
    "score_recency": (0.21, "exp(-time_diff_customer_product / 30)"),
    "score_reorder": (0.16, "product_reordered_by_customer_ratio"),
    "score_quantity": (0.11, "ln(1 + greatest(quantity::DOUBLE, 0))"),
    "score_monetary": (0.11, "coalesce(margin, 0)"),
    "score_user_activity": (0.08, "total_orders_customer"),
    "score_product_pop": (0.07, "total_orders_product"),
}


def _min_max_scale_sql(expr: str) -> str:
    return f"({expr} - min({expr}) OVER ()) / (max({expr}) OVER () - min({expr}) OVER () + 1e-9)"


def implicit_rating_sql(select_list: str, signals: dict[str, tuple[float, str]]) -> str:
    """Build a feature table query for ``select_list``, the scaled signals, their weighted sum and the rating."""
    scores = ", ".join(
        f"{_min_max_scale_sql(f'({expr})::DOUBLE')} AS {name}"
        for name, (_, expr) in signals.items()
    )
    weighted_sum = " + ".join(
        f"{weight} * {name}" for name, (weight, _) in signals.items()
    )
    return f"""
    SELECT *, round_even((1 + 4 * ({_min_max_scale_sql("combined_raw")})) * 1000, 0) / 1000 AS rating
    FROM (SELECT {select_list}, {scores}, {weighted_sum} AS combined_raw FROM ({SALES_FEATURE_TABLE}))"""


_TIMESTAMP_FEATURE_COLUMNS = f"""
    line_id, customer_id, product_id, invoice_date, reordered, order_number, product_order_number,
    {", ".join(f"timezone('UTC', {name}) AS {name}" if name.startswith("previous") else name for name in _TIME_FEATURES)},
    {", ".join(name for name in _DATE_SPAN_FEATURES if name.startswith(("total", "days")))},
    {", ".join(name for name in _GAP_FEATURES if name.startswith(("median", "mean")))},
    total_orders_customer, dow_with_most_orders_per_customer, customer_reordered_product_ratio, cxp_times_bought,
    uxp_reorder_ratio, preference_score"""

TIMESTAMP_FEATURE_RUN = f"""
WITH timed AS (SELECT * REPLACE (make_timestamp(epoch_us(posted_at)) AS invoice_date) FROM invoice_lines)
SELECT * FROM (
    WITH invoice_lines AS (SELECT * FROM timed),
    visits AS (
        SELECT customer_id, invoice_date, last(quantity ORDER BY line_id) IS DISTINCT FROM 0 AS eligible
        FROM {PURCHASES} GROUP BY ALL),
    gaps AS (
        SELECT customer_id, invoice_date,
               customer_id = min(customer_id) FILTER (eligible) OVER (PARTITION BY invoice_date) AS used,
               {_days_between_sql("invoice_date", "lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)")} AS gap
        FROM visits),
    means AS (
        SELECT customer_id, invoice_date, if(count(gap) OVER so_far >= 2, avg(gap) OVER so_far, NULL) AS mean_gap
        FROM gaps WHERE used WINDOW so_far AS (PARTITION BY customer_id ORDER BY invoice_date)),
    bounds AS (
        SELECT customer_id, invoice_date, coalesce(mean_gap, avg(mean_gap) OVER (PARTITION BY customer_id)) AS bound
        FROM means)
    SELECT * EXCLUDE (invoice_date, bound, combined_raw, {", ".join(RATING_SIGNALS)}), coalesce(bound, 0) AS time_bounds
    FROM ({implicit_rating_sql(_TIMESTAMP_FEATURE_COLUMNS, RATING_SIGNALS)}) ASOF LEFT JOIN bounds USING (customer_id, invoice_date))"""

# Join each purchase date to the full history up to and including it, and recompute the features from scratch.
POINT_IN_TIME_FEATURE_RUN = f"""
WITH lines AS (
    SELECT customer_id, product_id, invoice, invoice_date AS sold, quantity, order_number, order_dow,
           total_products_in_order, time_diff_customer_product AS gap
    FROM ({SALES_FEATURE_TABLE})),
days AS (SELECT DISTINCT customer_id, product_id, sold AS invoice_date FROM lines),
customer_history AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, invoice_date, order_dow) AS weekday_lines
    FROM (SELECT DISTINCT customer_id, invoice_date FROM days) JOIN lines USING (customer_id)
    WHERE sold <= invoice_date),
customer_days AS (
    SELECT customer_id, invoice_date, count(DISTINCT (invoice, sold)) AS total_orders_customer,
           avg(total_products_in_order) AS avg_number_of_products_per_customer_order,
           arg_max(order_dow, 7 * weekday_lines - order_dow) AS dow_with_most_orders_per_customer,
           count(DISTINCT product_id) AS total_customer_products,
           count(DISTINCT product_id) FILTER (gap > 0) / total_customer_products AS customer_reordered_product_ratio,
           avg(gap) AS mean_days_between_trans_customer_product
    FROM customer_history GROUP BY customer_id, invoice_date),
product_days AS (
    SELECT product_id, invoice_date, count(DISTINCT (invoice, customer_id, sold)) AS total_orders_product,
           count(DISTINCT customer_id) AS total_product_customers,
           count(DISTINCT customer_id) FILTER (gap > 0) / total_product_customers AS product_reordered_by_customer_ratio
    FROM (SELECT DISTINCT product_id, invoice_date FROM days) JOIN lines USING (product_id)
    WHERE sold <= invoice_date GROUP BY product_id, invoice_date),
pair_days AS (
    SELECT customer_id, product_id, invoice_date, count(DISTINCT (invoice, sold)) AS cxp_times_bought,
           min(order_number) AS first_order, avg(quantity) AS mean_quantity_cxp, median(quantity) AS median_quantity_cxp
    FROM days JOIN lines USING (customer_id, product_id) WHERE sold <= invoice_date GROUP BY ALL)
SELECT * EXCLUDE (first_order), total_orders_customer - first_order + 1 AS order_range,
       cxp_times_bought / order_range AS uxp_reorder_ratio,
       least(5, greatest(1, 5 * (0.3 * ln(1 + cxp_times_bought) / ln(51) + 0.3 * uxp_reorder_ratio
                                 + 0.2 * (1 - least(mean_days_between_trans_customer_product / 100, 1))
                                 + 0.2 * customer_reordered_product_ratio))) AS preference_score,
       (lead(invoice_date) OVER (PARTITION BY customer_id, product_id ORDER BY invoice_date) - invoice_date)::INT
           AS days_to_next_purchase
FROM pair_days JOIN customer_days USING (customer_id, invoice_date) JOIN product_days USING (product_id, invoice_date)
"""
