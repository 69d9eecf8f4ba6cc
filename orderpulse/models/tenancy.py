"""Multi-tenant scoring: process all tenants in the same passes, scoring customers on their own tenant's sales only.

Each customer belongs to one tenant, so per-customer computations are already isolated. Products are shared, so
they get a separate item ID per tenant. The remaining ledger-wide aggregates are computed per tenant.
"""

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.labels import CHURNED
from orderpulse.models.item_similarity import ItemRecommender, normalised_score
from orderpulse.operators import churn, rating, risk
from orderpulse.operators.blocked_scoring import BlockScorer
from orderpulse.operators.features.grains import CUSTOMER_KEY, is_purchase
from orderpulse.operators.ordering import add_global_row_number
from orderpulse.operators.skew import attach
from orderpulse.sources.scratch import materialize
from orderpulse.sources.tables import OutputFolder

TENANT_KEY = ("tenant",)
SCORES = "tenant_scores"
LISTS = "tenant_recommendations"


def build_tenant_ledgers(lines: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each line's ``tenant``, dropping unassigned customers, and materialise the result for reuse."""
    return materialize(
        attach(lines, assignments, CUSTOMER_KEY, "inner"), "tenant-ledgers"
    )


def score_tenant_customers(
    ledgers: DataFrame, customers: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compute the risk score and churn label for all ``customers``.

    The latest date and the single buyer kept for each date are determined per tenant.
    """
    order_days = churn.order_days(ledgers, one_buyer_per_date=True, ledger=TENANT_KEY)
    last_order = F.max("invoice_date").alias("_last")
    buyers = order_days.groupBy(*TENANT_KEY, *CUSTOMER_KEY).agg(
        churn.usual_pause().alias("time_bounds"), last_order
    )
    buyers = attach(
        buyers,
        buyers.groupBy(*TENANT_KEY).agg(F.max("_last").alias("_today")),
        TENANT_KEY,
    )
    recency_df = buyers.select(
        *CUSTOMER_KEY,
        "time_bounds",
        F.datediff("_today", "_last").alias("days_from_last_order")
    )
    labelled_df = churn.with_churn_label(recency_df)
    scored_df = risk.score_risk(
        ledgers,
        customers.join(labelled_df, "customer_id", "left"),
        "customer_id",
        as_of,
    )
    return scored_df.select(
        *TENANT_KEY, *CUSTOMER_KEY, "risk", *labelled_df.columns[1:]
    ).fillna({"churn": CHURNED})


def recommend_for_tenant_customers(ledgers: DataFrame, k: int) -> DataFrame:
    """Recommend up to ``k`` new products per buyer, using a model fitted on their tenant's full purchase history."""
    tenant_product_key = [*TENANT_KEY, "product_id"]
    purchases = ledgers.filter(is_purchase())
    items = add_global_row_number(
        purchases.select(*tenant_product_key).distinct(), tenant_product_key, "item_id"
    )
    indexed_df = attach(purchases, items, tenant_product_key).withColumn(
        "product_id", F.col("item_id")
    )
    rated_df = rating.with_rating_per_group(
        rating.rating_features(indexed_df, carry=TENANT_KEY), TENANT_KEY
    )

    # Make dates relative to each tenant's latest purchase, so a single fit applies time decay per tenant.
    latest_dates = materialize(
        purchases.groupBy(*TENANT_KEY).agg(F.max("invoice_date").alias("_today")),
        "latest-dates",
    )
    relative_date = F.date_from_unix_date(F.datediff("invoice_date", "_today"))
    model = ItemRecommender.fit(
        rating.interactions(
            attach(rated_df, latest_dates, TENANT_KEY).withColumn(
                "invoice_date", relative_date
            )
        )
    )

    item_tenants = items.drop("product_id")
    similarities, affinity = (
        attach(table, item_tenants, ["item_id"])
        for table in (model.links(), model.affinity)
    )
    top_items = BlockScorer(
        similarities, items, symmetric=True, catalogue=TENANT_KEY
    ).best_items(affinity, k, unit_range=True)
    bounds = affinity.groupBy(*TENANT_KEY).agg(
        F.min("affinity").alias("_low"), F.max("affinity").alias("_high")
    )
    recommendations = attach(
        top_items.withColumnRenamed("user_id", "customer_id"),
        attach(items, bounds, TENANT_KEY),
        item_tenants.columns,
    )
    prediction = normalised_score(F.col("_low"), F.col("_high")).alias("prediction")
    return recommendations.select(
        *TENANT_KEY, *CUSTOMER_KEY, "rank", "product_id", prediction
    )


class TenantResults:
    """Published scores and recommendations, partitioned by tenant and sorted by customer.

    The partition key is a hash, because tenant names may be empty, long, or differ only in case.
    """

    def __init__(self, output: OutputFolder):
        self._output = output

    def publish(
        self, table_name: str, df: DataFrame, tenants: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the partitions of the given tenants (default: all) and return their stored rows."""
        table = self._output.table(table_name, sort_by=CUSTOMER_KEY)
        keys = list(map(_partition_key, tenants))
        keyed_df = df.withColumn("tenant_key", F.sha2("tenant", 256))
        stored_df = table.replace_partitions(
            keyed_df, "tenant_key", emptied=keys or table.partition_values()
        )
        return (
            stored_df.filter(F.col("tenant_key").isin(keys)) if keys else stored_df
        ).drop("tenant_key")

    def risk_of(self, tenant: str, customer_id: int | str) -> float | None:
        """Look up a customer's risk from one data page of the tenant's scores. Return None if not found."""
        rows = (
            self._of(SCORES, tenant)
            .filter(F.col("customer_id") == customer_id)
            .select("risk")
            .collect()
        )
        return rows[0].risk if rows else None

    def recommendations_for(self, tenant: str, customer_id: int | str) -> DataFrame:
        """Return a customer's recommendations, ordered by rank."""
        return (
            self._of(LISTS, tenant)
            .filter(F.col("customer_id") == customer_id)
            .orderBy("rank")
        )

    def customers_below(self, tenant: str, threshold: float) -> DataFrame:
        """Return the scores of the tenant's customers whose risk is below ``threshold``."""
        return self._of(SCORES, tenant).filter(F.col("risk") < threshold)

    def _of(self, table_name: str, tenant: str) -> DataFrame:
        return (
            self._output.read(table_name)
            .filter(F.col("tenant_key") == _partition_key(tenant))
            .drop("tenant_key")
        )


def _partition_key(tenant: str) -> str:
    return hashlib.sha256(tenant.encode()).hexdigest()
