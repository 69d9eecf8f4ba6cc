"""Per-customer impact of ledger corrections."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numeric import sum_money
from orderpulse.operators.churn import listed_churn_status
from orderpulse.operators.risk import score_risk

MEASURES = ("lines", "revenue", "risk", "churn")


def build_correction_report(
    before: DataFrame, after: DataFrame, customers: DataFrame, as_of: dt.date
) -> DataFrame:
    """Report ``touched_lines`` and the ``MEASURES`` before and after correction for each customer in ``customers``.

    ``after`` must have an ``origin`` column. A line reassigned to another customer counts for both customers.
    """
    report = (
        customers.select("customer_id")
        .join(_count_affected_lines(before, after), "customer_id", "left")
        .fillna(0)
    )
    ledgers = {"before": before, "after": after}
    for side, lines in ledgers.items():
        renames = {measure: f"{measure}_{side}" for measure in MEASURES}
        report = report.join(
            _compute_customer_measures(lines, customers, as_of).withColumnsRenamed(
                renames
            ),
            "customer_id",
        )
    return report.select(
        "customer_id",
        "touched_lines",
        *(f"{name}_{side}" for name in MEASURES for side in ledgers),
    )


def _compute_customer_measures(
    lines: DataFrame, customers: DataFrame, as_of: dt.date
) -> DataFrame:
    totals = lines.groupBy("customer_id").agg(
        F.count("*").alias("lines"), sum_money("price").alias("revenue")
    )
    scored = score_risk(
        lines, listed_churn_status(lines, customers), "customer_id", as_of
    )
    return (
        scored.join(totals, "customer_id", "left")
        .fillna(0, ["lines", "revenue"])
        .select("customer_id", *MEASURES)
    )


def _count_affected_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    corrected = after.filter(F.col("origin") != "kept").select("line_id", "customer_id")
    replaced = before.select("line_id", "customer_id").join(
        corrected, "line_id", "left_semi"
    )
    return (
        corrected.union(replaced)
        .distinct()
        .groupBy("customer_id")
        .agg(F.count("*").alias("touched_lines"))
    )
