"""Streaming job entry points. Each source table is streamed from the directory ``<data_dir>/<name>.parquet``.

Each call processes the files that arrived since the last call with the same ``output_dir`` and then
stops, which suits scheduled runs. To run a stream continuously, use the job class's ``start`` method.

By default, late rows are always processed. Some jobs accept ``max_lateness_days``, which limits lateness so that state
does not grow with history. A stream started with a limit must be resumed with one, and vice versa.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderpulse.plans.defaults import REPORTING_DATE
from orderpulse.sources.tables import OutputFolder, read_table, stream_table
from orderpulse.streaming import intake, lines, ratings
from orderpulse.streaming.job import StreamJob


def stream_export_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Validate and cast incoming spreadsheet rows, and return control totals per sheet."""
    return _run_available_now(
        intake.ExportIngest(OutputFolder(spark, output_dir)), data_dir, "export_rows"
    )


def stream_risk_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Look up incoming requests in the risk table, and count the responses per hour and risk band."""
    job = intake.RiskLookupStream(
        OutputFolder(spark, output_dir), read_table(spark, data_dir, "risk_table")
    )
    return _run_available_now(job, data_dir, "risk_requests")


def stream_dayorder_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Update each customer's daily totals as invoice lines are posted."""
    return _run_available_now(
        lines.DayorderTotals(OutputFolder(spark, output_dir)), data_dir, "invoice_lines"
    )


def stream_customer_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    as_of: dt.date = REPORTING_DATE,
) -> DataFrame:
    """Update customer risk scores as invoice lines are posted. A new ``as_of`` reprocesses all lines."""
    job = lines.CustomerRisk(
        OutputFolder(spark, output_dir), read_table(spark, data_dir, "customers"), as_of
    )
    return _run_available_now(job, data_dir, "invoice_lines")


def stream_active_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    max_lateness_days: int | None = None,
) -> DataFrame:
    """Track each customer's activity periods as invoice lines are posted.

    With ``max_lateness_days``, lines beyond the limit are dropped and inactive customers are evicted from state.
    """
    return _run_available_now(
        lines.ActiveSpells(OutputFolder(spark, output_dir), max_lateness_days),
        data_dir,
        "invoice_lines",
    )


def stream_soft_churn_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    max_lateness_days: int | None = None,
) -> DataFrame:
    """Emit an alert when a customer's spend on an order day drops sharply, and retract it if late data invalidates it.

    With ``max_lateness_days``, lines beyond the limit are dropped and state retains only the history that open days need.
    """
    job = lines.SoftChurnAlerts(OutputFolder(spark, output_dir), max_lateness_days)
    return _run_available_now(job, data_dir, "invoice_lines")


def stream_user_affinity(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Update time-decayed user-item affinities as ratings arrive."""
    return _run_available_now(
        ratings.UserAffinity(OutputFolder(spark, output_dir)), data_dir, "ratings"
    )


def stream_item_cooccurrence(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Update item co-occurrence and similarity as ratings arrive, without refitting."""
    return _run_available_now(
        ratings.ItemCooccurrence(OutputFolder(spark, output_dir)), data_dir, "ratings"
    )


def stream_recommendation_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    max_lateness_days: int | None = None,
) -> DataFrame:
    """Match served recommendations to ratings from the next 30 days, and track the daily hit rate.

    With ``max_lateness_days``, rows beyond the limit may be dropped and old impressions and ratings are evicted from state.
    """
    job = ratings.RecommendationHits(OutputFolder(spark, output_dir), max_lateness_days)
    return _run_available_now(job, data_dir, "served_lists", "ratings")


def _run_available_now(job: StreamJob, data_dir: str, *tables: str) -> DataFrame:
    return job.catch_up(
        *(
            stream_table(job.output.spark, f"{data_dir}/{name}.parquet", name)
            for name in tables
        )
    )
