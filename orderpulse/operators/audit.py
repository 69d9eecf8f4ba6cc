"""Data profiling and quality checks to run on the ledger before modelling."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numeric import sum_or_zero
from orderpulse.operators.skew import attach
from orderpulse.sources.schemas import LINE_CONTENT_SCHEMA


def profile_lines(lines: DataFrame) -> DataFrame:
    """Return a single row with the customer, product, row and column counts and the date range."""
    return lines.agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("product_id").alias("total_products"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.count("*").alias("total_transactions"),
        F.lit(len(lines.columns)).alias("total_columns"),
    )


def run_quality_checks(
    lines: DataFrame, customers: DataFrame, products: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return one row per data quality check, with the count and fraction of lines that fail it."""
    date = F.col("invoice_date")
    line_checks = {
        "null_customer": F.col("customer_id").isNull(),
        "null_product": F.col("product_id").isNull(),
        "null_date": date.isNull(),
        "future_date": date > as_of,
        "month_mismatch": F.col("posting_month") != F.month(date),
        "zero_quantity": F.col("quantity") == 0,
    }
    line_counts = lines.groupBy(*LINE_CONTENT_SCHEMA).agg(F.count("*").alias("_lines"))
    failure_aggs = [
        sum_or_zero(F.when(condition, F.col("_lines"))).alias(check)
        for check, condition in line_checks.items()
    ]
    line_failures = line_counts.agg(
        *failure_aggs, sum_or_zero(F.col("_lines") - 1).alias("repeated_line")
    )

    # Grouping sets compute all three groupings in one scan, and only aggregated rows are shuffled.
    id_cols = ["invoice", "customer_id", "product_id"]
    is_split = (F.min(date) < F.max(date)) | (F.min("_buyer") < F.max("_buyer"))
    groups = lines.withColumn("_buyer", F.col("customer_id")).groupingSets(
        [[name] for name in id_cols], *id_cols
    )
    groups = groups.agg(
        F.count("*").alias("_lines"),
        (is_split & (F.grouping("invoice") == 0)).alias("split_invoice"),
    )
    groups = groups.filter(F.col("split_invoice") | F.col("invoice").isNull())
    for name, dimension_df in (("customer", customers), ("product", products)):
        known_ids = dimension_df.select(f"{name}_id", F.lit(True).alias("_listed"))
        is_unknown = F.col(f"{name}_id").isNotNull() & F.col("_listed").isNull()
        groups = (
            attach(groups, known_ids, [f"{name}_id"])
            .withColumn(f"unknown_{name}", is_unknown)
            .drop("_listed")
        )
    group_checks = ("split_invoice", "unknown_customer", "unknown_product")
    group_failures = groups.agg(
        *(
            sum_or_zero(F.when(F.col(check), F.col("_lines"))).alias(check)
            for check in group_checks
        )
    )

    line_failures, group_failures = (
        df.unpivot([], None, "check_name", "failed_lines")
        for df in (line_failures, group_failures)
    )
    results = line_failures.unionByName(group_failures)
    return results.withColumn(
        "failed_share",
        F.try_divide(F.col("failed_lines"), lines.agg(F.count("*")).scalar()),
    )
