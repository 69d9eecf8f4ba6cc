"""Features and labels for predicting which products a customer will reorder soon."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.features.grains import CUSTOMER_KEY, PAIR_KEY, PRODUCT_KEY
from orderpulse.operators.skew import attach
from orderpulse.sources.scratch import materialize

HORIZON_DAYS = 90

# Smoothing term added to tenure so that the purchase rate is not overestimated for short histories.
RATE_PRIOR_DAYS = 30

_CADENCE_FEATURES = (
    "silence",
    "tenure",
    "days",
    "days_in_quarter",
    "days_in_year",
    "missed_days",
)
FEATURES = (
    *(
        f"{grain}_{name}"
        for grain in ("pair", "customer")
        for name in _CADENCE_FEATURES
    ),
    "pair_share_of_days",
    "product_customers",
    "product_reorder_share",
)


@dataclass(frozen=True)
class BuyingDates:
    """Distinct purchase ``dates`` per customer-product pair and per customer.

    The arrays stay small because they hold at most one entry per calendar day.
    """

    pairs: DataFrame
    customers: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "BuyingDates":
        """Aggregate and materialise the purchase dates once for reuse across cutoffs."""
        dates = F.collect_set("invoice_date").alias("dates")
        return cls(
            *(
                materialize(lines.groupBy(*keys).agg(dates), "buying-dates")
                for keys in (PAIR_KEY, CUSTOMER_KEY)
            )
        )

    def examples(self, cutoff: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
        """Return one row per customer-product pair purchased by ``cutoff``, with point-in-time ``FEATURES``.

        Only the ``bought_again`` label uses later data, from the ``horizon_days`` after the cutoff.
        """
        days_ago = F.transform("dates", lambda date: F.datediff(F.lit(cutoff), date))
        pairs, customers = (
            df.filter(F.array_min("dates") <= cutoff).withColumn(
                "_ages", F.filter(days_ago, lambda age: age >= 0)
            )
            for df in (self.pairs, self.customers)
        )
        products = pairs.groupBy("product_id").agg(
            F.log1p(F.count("*")).alias("product_customers"),
            F.avg((F.size("_ages") > 1).cast("double")).alias("product_reorder_share"),
        )
        label = (
            F.exists(days_ago, lambda age: age.between(-horizon_days, -1))
            .cast("int")
            .alias("bought_again")
        )
        examples = pairs.select(*PAIR_KEY, label, *_build_cadence_features("pair"))
        examples = attach(
            examples,
            customers.select(*CUSTOMER_KEY, *_build_cadence_features("customer")),
            CUSTOMER_KEY,
        )
        share_of_days = F.exp(
            F.col("pair_days_in_year") - F.col("customer_days_in_year")
        )
        return attach(examples, products, PRODUCT_KEY).withColumn(
            "pair_share_of_days", share_of_days
        )


def _build_cadence_features(grain: str) -> list[Column]:
    """Build log-transformed cadence features for a pair or customer from ``_ages`` (days since each purchase date)."""
    recency = F.array_min("_ages")
    tenure = F.array_max("_ages")
    purchase_days = F.size("_ages")
    days_in_quarter = F.size(F.filter("_ages", lambda age: age < 90))
    days_in_year = F.size(F.filter("_ages", lambda age: age < 365))
    missed_purchase_days = recency * (purchase_days / (tenure + RATE_PRIOR_DAYS))
    features = (
        recency,
        tenure,
        purchase_days,
        days_in_quarter,
        days_in_year,
        missed_purchase_days,
    )
    return [
        F.log1p(feature).alias(f"{grain}_{name}")
        for name, feature in zip(_CADENCE_FEATURES, features)
    ]
