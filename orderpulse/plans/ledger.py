"""Jobs that ingest invoice lines from files and spreadsheets, profile them and check their data quality."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.numeric import sum_money, or_zero, sum_or_zero
from orderpulse.operators import audit, corrections, exports, outliers, sketches
from orderpulse.operators.dayorders import compute_dayorder_features
from orderpulse.operators.features.grains import is_purchase
from orderpulse.operators.skew import attach
from orderpulse.operators.statistics import Statistic, weighted_mean_statistic
from orderpulse.plans.defaults import REPORTING_DATE
from orderpulse.sources.bucketed import BucketedTable
from orderpulse.sources.months import add_month_column
from orderpulse.sources.sales_files import RAW_RECORD_COLUMN, read_sales_files
from orderpulse.sources.scratch import materialize, new_scratch_path, write_with_metrics
from orderpulse.sources.tables import OutputFolder, read_table

# Grouping columns for each outlier detection scope.
OUTLIER_SCOPES = {
    "ledger": (),
    "customer": ("customer_id",),
    "product": ("product_id",),
}

PRICE_STATISTICS = (
    "count",
    "nunique",
    "std",
    "last",
    weighted_mean_statistic("quantity"),
)


def sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sales history in one row: customers, products, date range and size."""
    return audit.profile_lines(read_table(spark, data_dir, "invoice_lines"))


def sales_quality_audit(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Count the lines that the other jobs would drop, double-count or handle as special cases."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("invoice_lines", "customers", "products")
    )
    return audit.run_quality_checks(*tables, as_of)


def ledger_outlier_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = ("price", "quantity", "margin"),
    scopes: Mapping[str, Sequence[str]] = OUTLIER_SCOPES,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect outliers above each group's upper IQR fence for each measure, using exact quartiles.

    Writes ``outlier_lines``, with one row for each scope and measure in which a line is an outlier, and
    ``outlier_fences``, with one row per scope, group and measure.
    """
    lines = read_table(spark, data_dir, "invoice_lines")
    output = OutputFolder(spark, output_dir)
    (fences, outlier_lines), keys = (
        outliers.detect_outliers(lines, measures, scopes),
        outliers.GROUP_MEASURE_KEY,
    )
    outlier_lines = output.publish("outlier_lines", outlier_lines)
    totals = outlier_lines.groupBy(*keys).agg(
        F.count("*").alias("outlier_count"), F.sum("value").alias("outlier_sum")
    )
    report = attach(fences, totals, keys).withColumns(
        {name: F.col(name).cast("double") for name in ("q1", "q3", "upper_fence")}
        | {name: or_zero(name) for name in ("outlier_count", "outlier_sum")}
    )
    return output.publish("outlier_fences", report)


def product_price_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "product_id",
    date: str = "invoice_date",
    measure: str = "unit_price",
    statistics: Sequence[str | Statistic] = PRICE_STATISTICS,
) -> DataFrame:
    """Compute daily unit price statistics per product and their change from the previous sales day.

    Specify statistics by pandas name (e.g. mean, median, nunique, std, skew or last) or as percentiles (e.g. p90).
    Python callers can also pass a custom ``Statistic``. The defaults include the quantity-weighted mean price.
    """
    lines = read_table(spark, data_dir, "invoice_lines")
    return compute_dayorder_features(
        lines, [measure], statistics, customer=key, date=date, carry=(), suffix=""
    )


def ledger_by_customer(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the lines to ``customer_ledger``, bucketed and sorted by customer, with one bucket per task by default.

    With this table as their ``invoice_lines``, the feature and rating jobs process each non-skewed customer's
    history without a shuffle.
    """
    table = BucketedTable(
        spark, OutputFolder(spark, output_dir).path("customer_ledger")
    )
    return table.replace(
        read_table(spark, data_dir, "invoice_lines"),
        "customer_id",
        ["invoice_date"],
        buckets,
    )


def export_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse spreadsheet rows into typed invoice lines and quarantine the invalid rows.

    Appends rows that are not already stored to the ``accepted_rows`` and ``rejected_rows`` tables.
    Returns every distinct row with its typed values and, if it was rejected, its ``bad_column``.
    """
    parsed = _load_parsed_export(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    output.table("accepted_rows").append_missing(
        exports.accepted_rows(parsed), ["row_id"]
    )
    output.table("rejected_rows").append_missing(
        exports.rejected_rows(parsed), ["row_id"]
    )
    return parsed.drop("file_name", "cells")


def export_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the spreadsheet's corrected and new lines into ``merged_lines``, a copy of the ledger.

    Keeps the latest valid version of each line, regardless of the order in which exports are applied. Invalid rows
    are appended to ``rejected_rows``. ``origin`` records whether a line was ``kept``, ``updated`` or ``inserted``.
    """
    parsed = _load_parsed_export(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    ledger = output.keyed_table("merged_lines", ["line_id"])
    if not ledger.exists():
        ledger.upsert(
            exports.initialise_ledger(read_table(spark, data_dir, "invoice_lines"))
        )
    output.table("rejected_rows").append_missing(
        exports.rejected_rows(parsed), ["row_id"]
    )
    ledger.upsert(
        exports.build_ledger_upserts(ledger.read(), exports.accepted_rows(parsed))
    )
    return ledger.read().drop("export_row_id")


def ledger_correction_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = REPORTING_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the spreadsheet export into the ledger and report how each customer's totals, risk and churn change.

    Writes ``correction_report`` and the outputs of :func:`export_merge`. Other jobs accept ``merged_lines`` in place
    of ``invoice_lines``, except those that need the posting timestamp.
    """
    corrected = export_merge(spark, data_dir, output_dir=output_dir)
    lines = read_table(spark, data_dir, "invoice_lines")
    customers = read_table(spark, data_dir, "customers")
    report = corrections.build_correction_report(lines, corrected, customers, as_of)
    return OutputFolder(spark, output_dir).publish("correction_report", report)


def _load_parsed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        exports.parse_export(read_table(spark, data_dir, "export_rows").distinct()),
        "parsed-export",
    )


def load_sales_files(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Load the CSV files in ``data_dir`` into the ``invoice_lines`` table, partitioned by month, and return totals.

    Overwrites the month partitions present in the files, restricted to ``months`` (``yyyy-MM``) if given.
    Malformed lines and those missing a customer, product or date are appended to the ``quarantine`` table.
    The totals cover all stored data, with one ``bucket`` per month and one for the quarantine.

    Also writes ``load_profile``, a single-row profile of the input files collected during parsing.
    """
    parsed = read_sales_files(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    is_valid = is_purchase() & F.col(RAW_RECORD_COLUMN).isNull()
    metric_exprs = sketches.profile_aggregates() | {
        "unusable_lines": F.count_if(~is_valid)
    }
    lines, metrics = write_with_metrics(
        parsed, new_scratch_path(spark, "sales-files"), metric_exprs
    )
    valid_lines = add_month_column(lines.where(is_valid).drop(RAW_RECORD_COLUMN))
    if months:
        valid_lines = valid_lines.where(F.col("month").isin(*months))
    stored = output.table("invoice_lines").replace_partitions(valid_lines, "month")

    quarantine = output.table("quarantine")
    invalid_lines = lines.where(~is_valid)
    quarantine.append(
        invalid_lines.exceptAll(quarantine.read())
        if quarantine.exists()
        else invalid_lines
    )
    profile_schema = lines.agg(*metric_exprs.values()).toDF(*metric_exprs).schema
    output.publish(
        "load_profile", spark.createDataFrame([metrics], profile_schema).coalesce(1)
    )

    all_lines = stored.unionByName(
        quarantine.read()
        .drop(RAW_RECORD_COLUMN)
        .withColumn("month", F.lit("quarantine"))
    )
    return all_lines.groupBy(F.col("month").alias("bucket")).agg(
        F.count("*").alias("line_count"),
        sum_or_zero("quantity").alias("quantity_sum"),
        sum_money("price").alias("price_sum"),
        sum_money("margin").alias("margin_sum"),
        F.count_if(F.col("price").isNull()).alias("null_prices"),
    )
