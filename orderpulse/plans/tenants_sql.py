"""DuckDB SQL equivalent of the multi-tenant scoring job with its default options.

The single-tenant queries run once per tenant, over only that tenant's invoice lines.
"""

from orderpulse.plans.churn_sql import CHURN_STATUS
from orderpulse.plans.ratings_sql import RATED_INTERACTIONS
from orderpulse.plans.recommendations_sql import normalised_recommendations_sql
from orderpulse.plans.risk_sql import CUSTOMER_SCORES

_TENANT_LINES_CTE = """invoice_lines AS (
    SELECT * EXCLUDE (tenant) FROM ledgers WHERE ledgers.tenant = names.name)"""

TENANT_SCORING_RUN = f"""
WITH ledgers AS (SELECT * FROM invoice_lines JOIN customer_tenants USING (customer_id)),
names AS (SELECT DISTINCT tenant AS name FROM customer_tenants),
labels AS (SELECT own.* FROM names, LATERAL (WITH {_TENANT_LINES_CTE} SELECT * FROM ({CHURN_STATUS})) own),
rated AS (SELECT * FROM names, LATERAL (WITH {_TENANT_LINES_CTE} SELECT * FROM ({RATED_INTERACTIONS}))),
lists AS (
    SELECT user_id AS customer_id, rank, item_id AS product_id, prediction
    FROM names, LATERAL {normalised_recommendations_sql("(SELECT * EXCLUDE (name) FROM rated WHERE rated.name = names.name)")})
SELECT tenant, customer_id, risk, time_bounds, days_from_last_order, coalesce(churn, -1) AS churn,
       coalesce(rank, 0) AS rank, product_id, prediction
FROM {CUSTOMER_SCORES} JOIN customer_tenants USING (customer_id)
LEFT JOIN labels USING (customer_id) LEFT JOIN lists USING (customer_id)"""
