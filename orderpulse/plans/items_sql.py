"""DuckDB reference queries for the item jobs with their default options."""

from orderpulse.plans.features_sql import PURCHASES


def similarities(ratings: str) -> str:
    """Build a subquery of co-occurrence, Jaccard and lift for all ordered item pairs sharing a user in ``ratings``."""
    return f"""(
        WITH members AS (
            SELECT *, count(*) OVER (PARTITION BY item_id) AS users
            FROM (SELECT DISTINCT user_id, item_id FROM {ratings}))
        SELECT a.item_id, b.item_id AS other_item_id, count(*) AS cooccurrence,
               cooccurrence / (a.users + b.users - cooccurrence) AS jaccard, cooccurrence / (a.users * b.users) AS lift
        FROM members a JOIN members b USING (user_id) GROUP BY a.item_id, b.item_id, a.users, b.users)"""


SIMILAR_ITEMS_TOP = f"""
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY jaccard DESC, other_item_id))::INT AS rank,
       other_item_id, cooccurrence, jaccard
FROM {similarities("ratings")} WHERE item_id <> other_item_id QUALIFY rank <= 10"""

ITEM_FAMILIES = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM {similarities("ratings")} WHERE jaccard >= 0.2),
reached(root, item_id) AS (
    SELECT item_id, item_id FROM ratings
    UNION
    SELECT root, other_item_id FROM reached JOIN links USING (item_id) WHERE other_item_id > root)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT item_id, min(root) AS family_id FROM reached GROUP BY ALL)"""

_ORDER_ITEMS = f"(SELECT (invoice, customer_id, invoice_date)::TEXT AS user_id, product_id AS item_id FROM {PURCHASES})"

BOUGHT_TOGETHER = f"""
SELECT item_id AS product_id, other_item_id AS other_product_id, cooccurrence, jaccard, lift
FROM {similarities(_ORDER_ITEMS)} WHERE item_id < other_item_id"""
