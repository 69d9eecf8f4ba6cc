"""DuckDB SQL equivalents of the ledger jobs with their default options."""

from orderpulse.plans.churn_sql import CHURN_STATUS_OWN_HISTORY
from orderpulse.plans.risk_sql import CUSTOMER_SCORES
from orderpulse.sources.schemas import LINE_CONTENT_SCHEMA

_CONTENT_COLUMNS = ", ".join(LINE_CONTENT_SCHEMA)

SALES_PROFILE = """
SELECT count(DISTINCT customer_id) AS total_customers, count(DISTINCT product_id) AS total_products,
       min(invoice_date) AS first_date, max(invoice_date) AS last_date, count(*) AS total_transactions,
       (SELECT count(*) FROM (DESCRIBE invoice_lines))::INT AS total_columns
FROM invoice_lines"""

SALES_QUALITY_AUDIT = f"""
WITH flags AS (
    SELECT customer_id IS NULL AS null_customer, product_id IS NULL AS null_product, invoice_date IS NULL AS null_date,
           customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) AS unknown_customer,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) AS unknown_product,
           invoice_date > DATE '2024-12-31' AS future_date, posting_month <> month(invoice_date) AS month_mismatch,
           quantity = 0 AS zero_quantity,
           count(DISTINCT invoice_date) OVER (PARTITION BY invoice) > 1
               OR count(DISTINCT customer_id) OVER (PARTITION BY invoice) > 1 AS split_invoice,
           line_id > min(line_id) OVER (PARTITION BY {_CONTENT_COLUMNS}) AS repeated_line
    FROM invoice_lines)
SELECT *, failed_lines / nullif((SELECT count(*) FROM invoice_lines), 0) AS failed_share
FROM (UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM flags)
      ON COLUMNS(*) INTO NAME check_name VALUE failed_lines)"""

_REQUIRED_COLUMNS = (
    "invoice",
    "customer_id",
    "product_id",
    "invoice_date",
    "posting_month",
)
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}(\.0)?",
    "int": r"-?[0-9]{1,9}(\.0)?",
    "decimal(12,2)": r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?",
}
_VALID_RANGES = {
    "posting_month": "BETWEEN 1 AND 12",
    "invoice_date": ">= DATE '0001-01-01'",
}


def _cast_column_sql(name: str) -> str:
    trimmed = f"trim({name}, ' ')"
    data_type = LINE_CONTENT_SCHEMA[name]
    cast_expr = f"try_cast({trimmed} AS {data_type})"
    in_range = f"{cast_expr} {_VALID_RANGES.get(name, 'IS NOT NULL')}"
    return f"CASE WHEN regexp_full_match({trimmed}, '{_TYPE_PATTERNS[data_type]}') AND {in_range} THEN {cast_expr} END"


def _invalid_column_case_sql(name: str) -> str:
    should_validate = (
        "true" if name in _REQUIRED_COLUMNS else f"trim({name}, ' ') <> ''"
    )
    return f"WHEN {should_validate} AND {_cast_column_sql(name)} IS NULL THEN '{name}'"


PARSED_EXPORT = f"""(
    SELECT row_id, file_name, line_id, {", ".join(f"{_cast_column_sql(name)} AS {name}" for name in LINE_CONTENT_SCHEMA)},
           CASE WHEN line_id IS NULL THEN 'line_id' {" ".join(map(_invalid_column_case_sql, LINE_CONTENT_SCHEMA))} END AS bad_column
    FROM (SELECT DISTINCT * FROM export_rows))"""

EXPORT_INGEST = f"SELECT * EXCLUDE (file_name) FROM {PARSED_EXPORT}"

EXPORT_MERGE = f"""
WITH newest AS (
    SELECT line_id, {_CONTENT_COLUMNS} FROM {PARSED_EXPORT} WHERE bad_column IS NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY line_id))
SELECT *, CASE WHEN line_id IN (SELECT line_id FROM invoice_lines) THEN 'updated' ELSE 'inserted' END AS origin
FROM newest
UNION ALL
SELECT line_id, {_CONTENT_COLUMNS}, 'kept' FROM invoice_lines ANTI JOIN newest USING (line_id)"""


def _customer_metrics_sql(ledger: str, suffix: str) -> str:
    return f"""(
        WITH invoice_lines AS (FROM {ledger})
        SELECT customer_id, coalesce(lines, 0) AS lines_{suffix}, coalesce(revenue, 0)::DECIMAL(22, 2) AS revenue_{suffix},
               risk AS risk_{suffix}, churn AS churn_{suffix}
        FROM {CUSTOMER_SCORES} JOIN ({CHURN_STATUS_OWN_HISTORY}) USING (customer_id)
        LEFT JOIN (SELECT customer_id, count(*) AS lines, sum(price) AS revenue FROM invoice_lines GROUP BY ALL)
        USING (customer_id))"""


LEDGER_CORRECTION_RUN = f"""
WITH original AS (FROM invoice_lines), merged AS MATERIALIZED ({EXPORT_MERGE}),
touched AS (
    SELECT unnest(list_distinct([merged.customer_id, original.customer_id])) AS customer_id
    FROM merged LEFT JOIN original USING (line_id) WHERE origin <> 'kept')
SELECT * REPLACE (coalesce(touched_lines, 0) AS touched_lines)
FROM {_customer_metrics_sql("original", "before")} JOIN {_customer_metrics_sql("merged", "after")} USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS touched_lines FROM touched GROUP BY ALL) USING (customer_id)"""

LEDGER_BY_CUSTOMER = "SELECT * FROM invoice_lines"

# Scale amounts to eighths of a cent so that quartiles and IQR fences are exact integers.
LEDGER_OUTLIER_SCREEN = """
WITH scoped AS (
    SELECT unnest(['ledger', 'customer', 'product']) AS scope, unnest([0, customer_id, product_id]) AS group_id, *
    FROM invoice_lines),
measured AS (
    SELECT scope, group_id, unnest(['price', 'quantity', 'margin']) AS measure,
           unnest([price, quantity::DECIMAL(12, 2), margin]) AS amount
    FROM scoped WHERE group_id IS NOT NULL),
quartiles AS (
    SELECT scope, group_id, measure, quantile_cont((800 * amount)::DOUBLE, 0.25) AS low,
           quantile_cont((800 * amount)::DOUBLE, 0.75) AS high, (high + 1.5 * (high - low))::BIGINT AS fence
    FROM measured GROUP BY scope, group_id, measure)
SELECT scope, group_id, measure, count(amount) AS value_count, low / 800 AS q1, high / 800 AS q3,
       fence / 800 AS upper_fence, count(*) FILTER (800 * amount > fence) AS outlier_count,
       coalesce(sum(amount) FILTER (800 * amount > fence), 0)::DECIMAL(22, 2) AS outlier_sum
FROM measured JOIN quartiles USING (scope, group_id, measure) GROUP BY scope, group_id, measure, low, high, fence"""

_PRICE_STATISTICS = {
    "count": "count(unit_price)",
    "nunique": "count(DISTINCT unit_price)",
    "std": "stddev_samp(unit_price)",
    "last": "(last(unit_price ORDER BY line_id) FILTER (unit_price IS NOT NULL))::DOUBLE",
    "weighted": """(sum(unit_price::DECIMAL(28, 2) * quantity) FILTER (quantity > 0))::DOUBLE
                   / sum(quantity) FILTER (quantity > 0 AND unit_price IS NOT NULL)""",
}
_PRICE_MOVEMENTS = ", ".join(
    f"{agg_expr} AS unit_price_{name}, {agg_expr} - lag({agg_expr}) OVER history AS unit_price_{name}_difference"
    for name, agg_expr in _PRICE_STATISTICS.items()
)

PRODUCT_PRICE_MOVEMENTS = f"""
SELECT product_id, invoice_date, {_PRICE_MOVEMENTS},
       (invoice_date - lag(invoice_date) OVER history)::INT AS time_difference
FROM invoice_lines WHERE product_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY product_id, invoice_date WINDOW history AS (PARTITION BY product_id ORDER BY invoice_date)"""
