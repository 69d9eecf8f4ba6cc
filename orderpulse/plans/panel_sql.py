"""DuckDB SQL equivalents of the panel jobs with their default options."""

from orderpulse.plans.churn_sql import DATED_LINES, LATEST_DATE
from orderpulse.plans.risk_sql import risk_scores_sql

MONTHLY_PANEL_BUILD = f"""
WITH months AS (
    SELECT customer_id,
           last_day(unnest(generate_series(date_trunc('month', min(invoice_date)), {LATEST_DATE}, INTERVAL 1 MONTH)))
               AS date_to_check
    FROM {DATED_LINES} GROUP BY customer_id)
SELECT customer_id, date_to_check, year(date_to_check)::INT AS panel_year,
       quarter(date_to_check)::INT AS panel_quarter, month(date_to_check)::INT AS panel_month,
       count(line_id) AS line_count, count(DISTINCT invoice_date) AS order_days,
       coalesce(sum(price), 0)::DECIMAL(22, 2) AS price, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(margin), 0)::DECIMAL(22, 2) AS margin
FROM months
LEFT JOIN (SELECT *, last_day(invoice_date) AS date_to_check FROM {DATED_LINES}) USING (customer_id, date_to_check)
GROUP BY customer_id, date_to_check"""

_LAG_COLUMNS = ", ".join(
    f"lag({measure}, {offset}) OVER history AS {measure}_lag_{offset}"
    for offset in range(1, 13)
    for measure in ("price", "quantity", "margin")
)

PANEL_LAGS = f"""
SELECT *, {_LAG_COLUMNS} FROM (SELECT DISTINCT * FROM customer_months)
WINDOW history AS (PARTITION BY customer_id ORDER BY date_to_check)"""

ZERO_MONTH_STREAKS = """
WITH months AS (SELECT DISTINCT * FROM customer_months),
runs AS (
    SELECT customer_id, min(date_to_check) AS run_start, max(date_to_check) AS run_end, count(*) AS run_length
    FROM (SELECT *, 12 * year(date_to_check) + month(date_to_check)
                    - row_number() OVER (PARTITION BY customer_id ORDER BY date_to_check) AS run
          FROM months WHERE price = 0)
    GROUP BY customer_id, run)
SELECT customer_id, month_count, min(run_start) AS first_zero_month, max(run_end) AS last_zero_month,
       coalesce(max(run_length), 0) AS max_consecutive_zero_months, max(run_start) AS last_run_start,
       coalesce(arg_max(run_length, run_start), 0) AS last_run_length
FROM (SELECT customer_id, count(*) AS month_count FROM months GROUP BY ALL) LEFT JOIN runs USING (customer_id)
GROUP BY ALL"""

_LINES_TO_DATE = f"""(
    SELECT lines.*, date_to_check, date_to_check - invoice_date AS age
    FROM months JOIN {DATED_LINES} lines USING (customer_id)
    WHERE invoice_date BETWEEN date_to_check - INTERVAL 2 YEAR AND date_to_check)"""

CHURN_PANEL_RUN = f"""
WITH months AS MATERIALIZED (SELECT * EXCLUDE (line_count, order_days) FROM ({MONTHLY_PANEL_BUILD})),
zeros AS (
    SELECT customer_id, date_to_check AS zero_month, min(date_to_check) OVER run AS run_start,
           count(*) OVER run AS run_length
    FROM (SELECT *, count(*) FILTER (price <> 0) OVER (PARTITION BY customer_id ORDER BY date_to_check) AS sold
          FROM months)
    WHERE price = 0 WINDOW run AS (PARTITION BY customer_id, sold ORDER BY date_to_check)),
streaks AS (
    SELECT months.customer_id, date_to_check, min(zero_month) AS first_zero_month, max(zero_month) AS last_zero_month,
           coalesce(max(run_length), 0) AS max_consecutive_zero_months, max(run_start) AS last_run_start,
           coalesce(arg_max(run_length, zero_month), 0) AS last_run_length
    FROM months LEFT JOIN zeros ON months.customer_id = zeros.customer_id AND zero_month <= date_to_check
    GROUP BY ALL),
labelled AS (
    SELECT customer_id, date_to_check,
           CASE WHEN date_to_check + 120 <= {LATEST_DATE}
                THEN (NOT bool_or(invoice_date - date_to_check BETWEEN 1 AND 120))::INT END AS churned
    FROM months JOIN {DATED_LINES} USING (customer_id) GROUP BY customer_id, date_to_check)
SELECT customer_id, date_to_check, panel_year, panel_quarter, panel_month, price, quantity, margin,
       avg_half, avg_year, avg_two_years, risk AS risk_value, streaks.* EXCLUDE (customer_id, date_to_check),
       churned, {_LAG_COLUMNS}
FROM {risk_scores_sql("months", "customer_id, date_to_check", _LINES_TO_DATE)}
JOIN streaks USING (customer_id, date_to_check) JOIN labelled USING (customer_id, date_to_check)
WINDOW history AS (PARTITION BY customer_id ORDER BY date_to_check)"""
