"""Score lookups against a stored risk table, which may have zero or more entries per customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.labels import risk_band
from orderpulse.functions.numeric import sum_money, nan_to_null
from orderpulse.operators.dayorders import filter_dated_lines
from orderpulse.operators.skew import attach


def deduplicate_risk_scores(risk_table: DataFrame) -> DataFrame:
    """Return the score of the first entry for each ``customer_number``, even if that score is missing."""
    entries = risk_table.filter(F.col("customer_number").isNotNull())
    return entries.groupBy("customer_number").agg(
        F.min_by(nan_to_null("risk"), "entry_id").alias("risk")
    )


def extract_lookup_keys(requests: DataFrame) -> DataFrame:
    """Select each request's ``customer_id`` as ``customer_number``, the key of the risk table."""
    return requests.select(F.col("customer_id").alias("customer_number"))


def with_stored_risk(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Add ``found``, ``risk`` and ``band`` by joining on ``customer_id``. Expects one score per customer."""
    lookup = scores.select(
        F.col("customer_number").alias("customer_id"),
        F.lit(True).alias("found"),
        "risk",
    )
    joined = attach(rows, lookup, ["customer_id"]).fillna({"found": False})
    return joined.withColumn(
        "band", F.when(F.col("found"), risk_band(F.col("risk"))).otherwise("unscored")
    )


def filter_below_threshold(risk_table: DataFrame, threshold: float) -> DataFrame:
    """Return the entries with a score below the threshold, excluding null and NaN scores."""
    return risk_table.filter(F.col("risk") < threshold)


def with_risk_bands(risk_table: DataFrame) -> DataFrame:
    """Add the ``band`` column and replace NaN scores with null."""
    return risk_table.withColumns(
        {"risk": nan_to_null("risk"), "band": risk_band(F.col("risk"))}
    )


def revenue_by_manager_and_band(lines: DataFrame, risk_table: DataFrame) -> DataFrame:
    """Aggregate customer count, revenue and margin by key account manager and risk band.

    Each customer is attributed to the manager on their latest line with a non-null ``kam_id``.
    """
    sort_key = F.when(F.col("kam_id").isNotNull(), F.struct("invoice_date", "line_id"))
    amount_sums = [
        sum_money("price").alias("price"),
        sum_money("margin").alias("margin"),
    ]
    customers = (
        filter_dated_lines(lines)
        .groupBy("customer_id")
        .agg(F.max_by("kam_id", sort_key).alias("kam_id"), *amount_sums)
    )
    customers_per_manager = F.sum("customer_count").over(Window.partitionBy("kam_id"))
    return (
        with_stored_risk(customers, deduplicate_risk_scores(risk_table))
        .groupBy("kam_id", "band")
        .agg(F.count("*").alias("customer_count"), *amount_sums)
        .withColumnRenamed("price", "revenue")
        .withColumn("customer_share", F.col("customer_count") / customers_per_manager)
    )
