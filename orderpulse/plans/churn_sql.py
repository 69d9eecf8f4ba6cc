"""DuckDB reference queries for the churn jobs with their default options."""

from collections.abc import Sequence

DATED_LINES = "(SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL)"
LATEST_DATE = f"(SELECT max(invoice_date) FROM {DATED_LINES})"
CUSTOMER_WINDOW = "PARTITION BY customer_id ORDER BY invoice_date"
ORDER_GAP = f"(invoice_date - lag(invoice_date) OVER ({CUSTOMER_WINDOW}))::INT"

CHURN_LABEL = """CASE WHEN time_bounds IS NULL OR days_from_last_order > 120 THEN -1
                WHEN days_from_last_order < time_bounds THEN 1
                WHEN days_from_last_order > 1.5 * time_bounds THEN -1
                ELSE 0 END"""


def _order_days_sql(lines: str = DATED_LINES, one_buyer: bool = False) -> str:
    first_buyer_condition = "AND customer_id = min(customer_id) FILTER (eligible) OVER (PARTITION BY invoice_date)"
    return f"""(
        SELECT customer_id, invoice_date, {ORDER_GAP} AS gap, eligible {first_buyer_condition if one_buyer else ""} AS used
        FROM (SELECT customer_id, invoice_date, quantity IS DISTINCT FROM 0 AS eligible
              FROM {lines}
              QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id, invoice_date)))"""


def _mean_order_gaps_sql(order_days: str, as_of_date: str = LATEST_DATE) -> str:
    return f"""(
        SELECT customer_id,
               CASE WHEN count(gap) FILTER (used) >= 2 THEN avg(gap) FILTER (used) ELSE 0 END AS time_bounds,
               ({as_of_date} - max(invoice_date))::INT AS days_from_last_order
        FROM {order_days} GROUP BY ALL)"""


def _running_bounds_sql(order_days: str) -> str:
    return f"""
    WITH running AS (
        SELECT customer_id, invoice_date,
               CASE WHEN count(gap) OVER ({CUSTOMER_WINDOW}) >= 2 THEN avg(gap) OVER ({CUSTOMER_WINDOW}) END AS mean
        FROM {order_days} WHERE used),
    filled AS (
        SELECT customer_id, invoice_date, coalesce(mean, avg(mean) OVER (PARTITION BY customer_id)) AS bound
        FROM running)
    SELECT *, {CHURN_LABEL} AS churn
    FROM (SELECT customer_id, d.invoice_date, gap AS time_difference, coalesce(bound, 0) AS time_bounds,
                 ({LATEST_DATE} - max(d.invoice_date) OVER (PARTITION BY customer_id))::INT AS days_from_last_order
          FROM {order_days} d ASOF LEFT JOIN filled USING (customer_id, invoice_date))"""


def _daily_statistics_sql(measures: Sequence[str], statistics: Sequence[str]) -> str:
    sql_templates = {"sum": "coalesce(sum({}), 0)", "median": "median({}::DOUBLE)"}
    columns = []
    for measure in measures:
        for statistic in statistics:
            agg_expr = (
                sql_templates.get(statistic, statistic + "({})").format(measure)
                + "::DOUBLE"
            )
            columns.append(f"{agg_expr} AS {measure}_{statistic}_per_dayorder")
            columns.append(
                f"{agg_expr} - lag({agg_expr}) OVER ({CUSTOMER_WINDOW}) AS {measure}_{statistic}_difference"
            )
    return f"""(
        SELECT customer_id, invoice_date, {", ".join(columns)}, {ORDER_GAP} AS time_difference
        FROM {DATED_LINES} GROUP BY customer_id, invoice_date)"""


DAYORDER_FEATURES = f"""
SELECT customer_id, invoice_date, * EXCLUDE (customer_id, invoice_date, posted_at)
FROM invoice_lines
JOIN {_daily_statistics_sql(["price", "quantity", "margin"], ["mean", "sum", "max", "min", "median"])}
USING (customer_id, invoice_date)
QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id, invoice_date)"""

LINE_DAYORDER_DIFFERENCES = f"""
SELECT line_id, days.*
FROM invoice_lines JOIN {_daily_statistics_sql(["cost"], ["sum", "max", "median"])} days USING (customer_id, invoice_date)"""

ORDER_TIME_BOUNDS = _running_bounds_sql(_order_days_sql())

ORDER_TIME_BOUNDS_ONE_BUYER = _running_bounds_sql(_order_days_sql(one_buyer=True))

CHURN_STATUS = f"SELECT *, {CHURN_LABEL} AS churn FROM {_mean_order_gaps_sql(_order_days_sql(one_buyer=True))}"

CHURN_STATUS_OWN_HISTORY = f"""
SELECT customer_id, time_bounds, days_from_last_order, {CHURN_LABEL} AS churn
FROM customers LEFT JOIN {_mean_order_gaps_sql(_order_days_sql())} USING (customer_id)"""

HARD_CHURN = f"SELECT *, (days_from_last_order > 2 * time_bounds)::INT AS churn FROM {_mean_order_gaps_sql(_order_days_sql())}"

WIDENED_BOUNDS = f"""
SELECT *, {CHURN_LABEL} AS churn
FROM (SELECT customer_id, max(gap)::DOUBLE AS time_bounds,
             ({LATEST_DATE} - max(invoice_date))::INT AS days_from_last_order
      FROM {_order_days_sql()} GROUP BY ALL)"""

RECENT_SPENDING = f"""(
    SELECT *, sum(price_sum) OVER recent AS recent_sum, count(*) OVER recent AS recent_count
    FROM (SELECT customer_id, invoice_date, coalesce(sum(price), 0)::DECIMAL(22, 2) AS price_sum
          FROM {DATED_LINES} GROUP BY ALL)
    WINDOW recent AS ({CUSTOMER_WINDOW} ROWS 11 PRECEDING))"""

SOFT_CHURN = f"""
SELECT customer_id, invoice_date, price_sum::DOUBLE AS price_sum_per_dayorder,
       recent_sum::DOUBLE / recent_count AS average_sales_12_transactions,
       (price_sum * (10 * recent_count)::INT < recent_sum)::INT AS churn_soft,
       (sum(churn_soft) OVER (PARTITION BY customer_id))::BIGINT AS total_soft_churn
FROM {RECENT_SPENDING}"""

GAP_UPPER_FENCE = f"""
WITH fences AS (
    SELECT customer_id, count(gap) AS gap_count, quantile_cont(gap, 0.25) AS q1, quantile_cont(gap, 0.75) AS q3,
           q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {_order_days_sql()} GROUP BY customer_id)
SELECT fences.*, count(*) FILTER (gap > upper_fence) AS outlier_gaps
FROM fences JOIN {_order_days_sql()} USING (customer_id) GROUP BY ALL"""

_KNOWN_LINES = f"""(
    SELECT * FROM {DATED_LINES}
    WHERE invoice_date <= DATE '2024-08-31' AND posted_at < TIMESTAMPTZ '2024-09-01 00:00:00+00')"""

CHURN_BACKTEST = f"""
WITH returned AS (
    SELECT DISTINCT customer_id, true AS came_back
    FROM {DATED_LINES} WHERE invoice_date - DATE '2024-08-31' BETWEEN 1 AND 120)
SELECT {CHURN_LABEL} AS churn, count(*) AS customer_count, count(came_back) AS returned_count,
       returned_count / customer_count AS return_rate
FROM {_mean_order_gaps_sql(_order_days_sql(_KNOWN_LINES), "DATE '2024-08-31'")} LEFT JOIN returned USING (customer_id)
GROUP BY churn"""

EVENT_LOG_CHURN = f"""
WITH timed AS (
    SELECT user_id, epoch_us(ts) AS instant, coalesce(sum(value) FILTER (isfinite(value)), 0) AS amount
    FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
history AS (
    SELECT *, (instant - lag(instant) OVER own) // 86400000000 AS gap, max(instant) OVER () AS latest,
           user_id = min(user_id) OVER (PARTITION BY instant) AS used,
           amount < avg(amount) OVER (own ROWS 11 PRECEDING) / 10 AS collapsed
    FROM timed WINDOW own AS (PARTITION BY user_id ORDER BY instant))
SELECT user_id::VARCHAR AS customer_id, count(*) AS order_count,
       CASE WHEN count(gap) FILTER (used) >= 2 THEN avg(gap) FILTER (used) ELSE 0 END AS time_bounds,
       ((max(latest) - max(instant)) // 86400000000)::INT AS days_from_last_order,
       {CHURN_LABEL} AS churn, count(*) FILTER (collapsed) AS total_soft_churn
FROM history GROUP BY user_id"""
