"""Risk jobs that score customers and products, and maintain and query the stored scores."""

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.labels import MEDIUM_RISK_FROM, origin_after_upsert
from orderpulse.operators import risk, stored_risk
from orderpulse.operators.churn import listed_churn_status
from orderpulse.plans.defaults import REPORTING_DATE
from orderpulse.sources.months import filter_date_range
from orderpulse.sources.tables import OutputFolder, lookup_rows, read_table

ALL_MONTHS = tuple(range(1, 13))
RISK_TABLE_KEY = ("customer_number",)


def customer_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = REPORTING_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every customer from their changes in mean price, revenue, quantity and line count.

    The last 120 days are compared with the preceding 120. Writes the table ``customer_risk``.
    """
    lines_df, customers_df = _read_lines_and_customers(spark, data_dir)
    report_df = risk.risk_report(
        risk.score_risk(lines_df, customers_df, "customer_id", as_of),
        ["customer_id", "customer_name"],
    )
    return OutputFolder(spark, output_dir).publish("customer_risk", report_df)


def product_risk(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Score every catalogue product with the customer risk formula to detect declining sales."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    products_df = read_table(spark, data_dir, "products")
    scores_df = risk.score_risk(lines_df, products_df, "product_id", as_of)
    return scores_df.select("product_id", "risk_avg", *risk.TRENDS.values(), "risk")


def risk_with_churn(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Score every customer with their churn label as the fifth term, which widens the score range to [-1, 1]."""
    lines_df, customers_df = _read_lines_and_customers(spark, data_dir, "line_id")
    scores_df = risk.score_risk(
        lines_df,
        listed_churn_status(lines_df, customers_df),
        "customer_id",
        as_of,
        extra_terms=["churn"],
    )
    return scores_df.select("customer_id", "churn", "risk")


def risk_history(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORTING_DATE.year,
    months: Sequence[int] = ALL_MONTHS,
    only_missing: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill month-end customer risk scores, and return them with month-over-month changes to reveal declines.

    The ``risk_history`` table is partitioned by ``as_of``, and a run atomically overwrites only the
    partitions for ``months``. ``only_missing`` resumes a backfill by skipping existing partitions.
    Changes are computed on read, so they stay correct when a single month is rerun.
    """
    lines_df, customers_df = _read_lines_and_customers(spark, data_dir)
    month_ends = [
        dt.date(year, month, calendar.monthrange(year, month)[1]) for month in months
    ]
    table = OutputFolder(spark, output_dir).table("risk_history")
    backfill_dates = [
        day
        for day in month_ends
        if not (only_missing and day.isoformat() in table.partition_values())
    ]
    if backfill_dates:
        table.replace_partitions(
            risk.risk_at_dates(lines_df, customers_df, backfill_dates), "as_of"
        )
    return risk.with_risk_change(table.read())


def risk_table_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = REPORTING_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute risk scores for the ``customers`` table and upsert them into a stored copy of ``risk_table``.

    The first run seeds the copy with each customer's first entry. If ``output_dir`` equals ``data_dir``,
    subsequent lookup jobs read from the copy. ``origin`` records whether a score was ``kept``,
    ``updated``, or ``inserted`` for a customer without an entry.
    """
    lines_df, customers_df = _read_lines_and_customers(spark, data_dir)
    table = OutputFolder(spark, output_dir).keyed_table(
        "risk_table", RISK_TABLE_KEY, sort_by=RISK_TABLE_KEY
    )
    # There is one entry per customer, so customer_number can serve as entry_id.
    entry_columns = [
        F.col("customer_number").alias("entry_id"),
        "customer_number",
        "risk",
    ]
    if not table.exists():
        seed_df = stored_risk.deduplicate_risk_scores(
            read_table(spark, data_dir, "risk_table")
        )
        table.upsert(seed_df.select(*entry_columns, F.lit("kept").alias("origin")))

    scores_df = risk.score_risk(
        lines_df, customers_df, "customer_id", as_of
    ).withColumnRenamed("customer_id", "customer_number")
    updates_df = scores_df.join(
        table.read().select("customer_number", "origin"), "customer_number", "left"
    )
    table.upsert(
        updates_df.select(
            *entry_columns, origin_after_upsert(F.col("origin")).alias("origin")
        )
    )
    return table.read().drop("entry_id")


def risk_table_index(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``risk_table`` as ``risk_index``, sorted by customer so that point lookups avoid a full scan.

    Pass that table to the lookup jobs as their ``risk_table``.
    """
    table = OutputFolder(spark, output_dir).table(
        "risk_index", sort_by=[*RISK_TABLE_KEY, "entry_id"]
    )
    return table.replace(read_table(spark, data_dir, "risk_table"))


def risk_lookup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Look up the customer's stored risk score for each distinct request.

    Writes the table ``risk_answers``, and the requests whose customer has no entry as ``unanswered_requests``.
    For tables written by ``risk_table_index`` or ``risk_table_refresh``, a small batch reads one page per customer.
    """
    requests_df = (
        read_table(spark, data_dir, "risk_requests")
        .select("request_id", "customer_id")
        .distinct()
    )
    scores_df = stored_risk.deduplicate_risk_scores(
        lookup_rows(
            spark, data_dir, "risk_table", stored_risk.extract_lookup_keys(requests_df)
        )
    )
    output = OutputFolder(spark, output_dir)
    results_df = output.publish(
        "risk_answers",
        stored_risk.with_stored_risk(requests_df, scores_df).drop("band"),
    )
    output.publish(
        "unanswered_requests",
        results_df.filter(~F.col("found")).select(*requests_df.columns),
    )
    return results_df


def churners_below(
    spark: SparkSession, data_dir: str, *, threshold: float = MEDIUM_RISK_FROM
) -> DataFrame:
    """Return the stored risk entries with a score below ``threshold``."""
    entries_df = read_table(spark, data_dir, "risk_table").select(
        "entry_id", "customer_number", "risk"
    )
    return stored_risk.filter_below_threshold(entries_df, threshold)


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every stored risk entry as low, medium or high risk."""
    entries_df = read_table(spark, data_dir, "risk_table").select(
        "entry_id", "customer_number", "risk"
    )
    return stored_risk.with_risk_bands(entries_df)


def manager_revenue_at_risk(
    spark: SparkSession, data_dir: str, *, year: int = REPORTING_DATE.year
) -> DataFrame:
    """Aggregate customer counts and revenue for ``year`` by key account manager and risk band."""
    lines_df = filter_date_range(
        read_table(spark, data_dir, "invoice_lines"),
        dt.date(year, 1, 1),
        dt.date(year, 12, 31),
    )
    return stored_risk.revenue_by_manager_and_band(
        lines_df, read_table(spark, data_dir, "risk_table")
    )


def _read_lines_and_customers(
    spark: SparkSession, data_dir: str, *further_columns: str
) -> tuple[DataFrame, DataFrame]:
    lines_df = read_table(
        spark, data_dir, "invoice_lines", [*risk.LINE_COLUMNS, *further_columns]
    )
    return lines_df, read_table(spark, data_dir, "customers")
