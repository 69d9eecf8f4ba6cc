"""Jobs that trade a small, known error for much less shuffling than their exact counterparts."""

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators import sketches
from orderpulse.operators.features.grains import select_purchases
from orderpulse.sources.tables import OutputFolder, read_table


def sales_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, product and invoice counts per month and overall, with about 1% error."""
    return sketches.estimate_monthly_profile(
        read_table(spark, data_dir, "invoice_lines")
    )


def product_reach_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = 12,
    output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per product over a rolling window of months. Writes and uses ``monthly_sketches``."""
    monthly_sketches = sketches.build_monthly_customer_sketches(
        select_purchases(read_table(spark, data_dir, "invoice_lines"))
    )
    return sketches.estimate_rolling_reach(
        OutputFolder(spark, output_dir).publish("monthly_sketches", monthly_sketches),
        months,
    )


def product_gap_fence_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the upper outlier fence of each product's reorder gaps."""
    return sketches.estimate_product_gap_fences(
        select_purchases(read_table(spark, data_dir, "invoice_lines"))
    )


def similar_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with a Jaccard index of about 0.3 or more using LSH, which avoids a self-join on user."""
    return sketches.find_similar_items_lsh(read_table(spark, data_dir, "ratings"))
