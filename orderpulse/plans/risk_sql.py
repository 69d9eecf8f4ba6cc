"""DuckDB SQL equivalents of the risk jobs with their default options."""

from orderpulse.plans.churn_sql import CHURN_STATUS_OWN_HISTORY

FIRST_RISK_ENTRIES = """(
    SELECT customer_number, if(isnan(risk), NULL, risk) AS risk
    FROM risk_table WHERE customer_number IS NOT NULL
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY customer_number))"""

RISK_BAND_EXPR = "CASE WHEN risk > 1.3 THEN 'low_risk' WHEN risk >= 0.7 THEN 'medium_risk' ELSE 'high_risk' END"
RISK_BAND_OR_UNSCORED_EXPR = (
    f"CASE WHEN customer_number IS NULL THEN 'unscored' ELSE {RISK_BAND_EXPR} END"
)

_PERIOD_FILTERS = {
    "cur": "age <= 120",
    "prev": "age BETWEEN 120 AND 240",
    "old": "age BETWEEN 240 AND 365",
}
_LINES_WITH_AGE = (
    "(SELECT *, DATE '2024-12-31' - invoice_date AS age FROM invoice_lines)"
)


def _trend_sql(measure: str) -> str:
    cur, prev = f"{measure}_cur", f"{measure}_prev"
    return f"""CASE WHEN {cur} IS NULL OR {cur} = 0 THEN -1 WHEN {prev} IS NULL THEN 1 WHEN {prev} = 0 THEN -1
                    ELSE sin(radians(least(greatest(100 * ({cur} - {prev}) / {prev}, -90), 90))) END"""


def risk_scores_sql(
    entities: str, keys: str, lines_with_age: str = _LINES_WITH_AGE
) -> str:
    period_totals = ", ".join(
        f"""(sum(price) FILTER ({predicate}))::DOUBLE AS price_{period},
            (sum(quantity) FILTER ({predicate}))::BIGINT AS quantity_{period},
            CASE WHEN bool_or({predicate}) THEN count(quantity) FILTER ({predicate}) END AS count_{period}"""
        for period, predicate in _PERIOD_FILTERS.items()
    )
    return f"""(
        SELECT *,
               CASE WHEN avg_half IS NULL OR avg_half = 0 THEN -1
                    ELSE atan2(avg_half - avg_year, 185) / (pi() / 2) END AS risk_avg,
               {_trend_sql("price")} AS risk_sum,
               {_trend_sql("quantity")} AS risk_quantity,
               {_trend_sql("count")} AS risk_total_transactions,
               (risk_avg + risk_sum + risk_quantity + risk_total_transactions) / 5 AS risk
        FROM {entities}
        LEFT JOIN (SELECT {keys}, avg(price) FILTER (age <= 180) AS avg_half,
                          avg(price) FILTER (age <= 365) AS avg_year,
                          avg(price) FILTER (age <= 731) AS avg_two_years, {period_totals}
                   FROM {lines_with_age} GROUP BY {keys}) USING ({keys}))"""


CUSTOMER_SCORES = risk_scores_sql("customers", "customer_id")

CUSTOMER_RISK = f"""
SELECT customer_id, customer_name,
       coalesce(avg_year, 0) AS avg_year, coalesce(avg_half, 0) AS avg_half, avg_two_years, risk_avg,
       coalesce(price_prev, 0) AS price_prev, coalesce(price_cur, 0) AS price_cur, price_old, risk_sum,
       coalesce(quantity_prev, 0) AS quantity_prev, coalesce(quantity_cur, 0) AS quantity_cur, quantity_old,
       risk_quantity,
       coalesce(count_prev, 0) AS count_prev, coalesce(count_cur, 0) AS count_cur, count_old,
       risk_total_transactions, risk
FROM {CUSTOMER_SCORES}"""

PRODUCT_RISK = f"""
SELECT product_id, risk_avg, risk_sum, risk_quantity, risk_total_transactions, risk
FROM {risk_scores_sql("products", "product_id")}"""

RISK_WITH_CHURN = f"""
SELECT customer_id, churn, risk + churn / 5 AS risk
FROM {CUSTOMER_SCORES} JOIN ({CHURN_STATUS_OWN_HISTORY}) USING (customer_id)"""

_MONTH_ENDS = "unnest([last_day(make_date(2024, m, 1)) FOR m IN range(1, 13)]) AS as_of"
_LINES_BY_MONTH_END = f"""(
    SELECT *, as_of - invoice_date AS age FROM (SELECT *, {_MONTH_ENDS} FROM invoice_lines) WHERE age >= 0)"""

RISK_HISTORY = f"""
SELECT customer_id, as_of, risk, risk - lag(risk) OVER (PARTITION BY customer_id ORDER BY as_of) AS risk_change
FROM {risk_scores_sql(f"(SELECT customer_id, {_MONTH_ENDS} FROM customers)", "customer_id, as_of", _LINES_BY_MONTH_END)}"""

RISK_TABLE_REFRESH = f"""
SELECT coalesce(customer_id, customer_number) AS customer_number, coalesce(fresh.risk, entry.risk) AS risk,
       CASE WHEN customer_id IS NULL THEN 'kept' WHEN entry.customer_number IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin
FROM {CUSTOMER_SCORES} fresh FULL JOIN {FIRST_RISK_ENTRIES} entry ON customer_id = customer_number"""

RISK_LOOKUP = f"""
SELECT DISTINCT request_id, customer_id, customer_number IS NOT NULL AS found, risk
FROM risk_requests LEFT JOIN {FIRST_RISK_ENTRIES} ON customer_id = customer_number"""

CHURNERS_BELOW = "SELECT entry_id, customer_number, risk FROM risk_table WHERE risk < 0.7 AND NOT isnan(risk)"

RISK_BANDS = f"""
SELECT *, {RISK_BAND_EXPR} AS band FROM (SELECT entry_id, customer_number, if(isnan(risk), NULL, risk) AS risk FROM risk_table)"""

MANAGER_REVENUE_AT_RISK = f"""
WITH buyers AS (
    SELECT customer_id, last(kam_id ORDER BY invoice_date, line_id) FILTER (kam_id IS NOT NULL) AS kam_id,
           sum(price) AS price, sum(margin) AS margin
    FROM invoice_lines WHERE customer_id IS NOT NULL AND year(invoice_date) = 2024 GROUP BY customer_id)
SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY kam_id) AS customer_share
FROM (SELECT kam_id, {RISK_BAND_OR_UNSCORED_EXPR} AS band, count(*) AS customer_count,
             coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue, coalesce(sum(margin), 0)::DECIMAL(22, 2) AS margin
      FROM buyers LEFT JOIN {FIRST_RISK_ENTRIES} ON customer_id = customer_number GROUP BY ALL)"""

RISK_TABLE_INDEX = "SELECT * FROM risk_table"
