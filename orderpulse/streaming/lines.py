"""Streaming jobs over invoice lines: daily totals, risk scores, activity spells and soft-churn alerts."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.dates import utc_date
from orderpulse.functions.labels import MAX_INACTIVE_DAYS
from orderpulse.functions.numeric import exact_mean, sum_money, sum_or_zero
from orderpulse.operators import risk
from orderpulse.operators.dayorders import filter_dated_lines
from orderpulse.operators.features.grains import CUSTOMER_KEY
from orderpulse.sources.stored import KeyedTable
from orderpulse.sources.tables import OutputFolder
from orderpulse.streaming.customer_days import (
    compute_alert_changes,
    compute_spell_changes,
)
from orderpulse.streaming.job import StreamJob

DAY_ORDER_KEY = ("customer_id", "invoice_date")


class DayorderTotals(StreamJob):
    """Maintains daily totals per customer in ``dayorder_totals``. Late lines update their invoice date's totals."""

    name = "dayorder_totals"

    def changes(self, lines: DataFrame) -> DataFrame:
        grouped_by_day = filter_dated_lines(lines).groupBy(*DAY_ORDER_KEY)
        return grouped_by_day.agg(
            F.count("*").alias("line_count"),
            F.count_if(utc_date(F.col("posted_at")) > F.col("invoice_date")).alias(
                "late_lines"
            ),
            sum_money("price").alias("price_sum"),
            sum_or_zero("quantity").alias("quantity_sum"),
            sum_money("margin").alias("margin_sum"),
            F.min("price").alias("price_min"),
            F.max("price").alias("price_max"),
            exact_mean("price").alias("price_mean"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals().upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._totals().read()

    def _totals(self) -> KeyedTable:
        return self.output.keyed_table("dayorder_totals", DAY_ORDER_KEY)


class CustomerRisk(StreamJob):
    """Keeps every listed customer's score in the table ``<as_of>/customer_risk``.

    The first batch gives all of them a row, and each later one rescores those whom it touches. A customer who is
    listed afterwards gets a row with their next line. The running totals hold for one ``as_of`` date only, so every
    date has a folder and a checkpoint of its own.
    """

    name = "customer_risk"

    def __init__(self, output: OutputFolder, customers: DataFrame, as_of: dt.date):
        super().__init__(OutputFolder(output.spark, output.path(as_of.isoformat())))
        self.customers = customers
        self.as_of = as_of

    def changes(self, lines: DataFrame) -> DataFrame:
        totals = risk.period_totals(
            filter_dated_lines(lines), ["customer_id"], self.as_of
        )
        return risk.with_risk_scores(totals).select("customer_id", "risk")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scores = self.customers.select("customer_id").join(
            batch_df, "customer_id", "inner" if batch_id else "left"
        )
        self._scores().upsert(
            scores.fillna({"risk": risk.RISK_WITHOUT_SALES}), batch_id
        )

    def result(self) -> DataFrame:
        """The table as it is served. Until the first batch, everyone has the score of a customer without sales."""
        if not self._scores().exists():
            return self.customers.select(
                "customer_id", F.lit(risk.RISK_WITHOUT_SALES).alias("risk")
            )
        return self._scores().read()

    def _scores(self) -> KeyedTable:
        return self.output.keyed_table("customer_risk", CUSTOMER_KEY)


class ActiveSpells(StreamJob):
    """Maintains each customer's activity spells in the ``spells`` table. Late lines can extend or merge spells."""

    name = "active_spells"
    output_mode = "append"

    def __init__(self, output: OutputFolder, max_lateness_days: int | None = None):
        super().__init__(output)
        self.max_lateness_days = max_lateness_days

    def changes(self, lines: DataFrame) -> DataFrame:
        return compute_spell_changes(lines, self.max_lateness_days)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._spells().upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return all spells, flagged as churned if they ended over ``MAX_INACTIVE_DAYS`` before the latest activity."""
        spells = self._spells().read()
        latest_date = spells.agg(F.max("spell_end")).scalar()
        return spells.withColumn(
            "churned", F.datediff(latest_date, "spell_end") > MAX_INACTIVE_DAYS
        )

    def _spells(self) -> KeyedTable:
        return self.output.keyed_table("spells", ["customer_id", "spell_start"])


class SoftChurnAlerts(StreamJob):
    """Records order days with a sharp spending drop in ``alerts``, retracting alerts that late lines invalidate."""

    name = "soft_churn_alerts"
    output_mode = "append"

    def __init__(self, output: OutputFolder, max_lateness_days: int | None = None):
        super().__init__(output)
        self.max_lateness_days = max_lateness_days

    def changes(self, lines: DataFrame) -> DataFrame:
        return compute_alert_changes(lines, self.max_lateness_days)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts().upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts().read()

    def _alerts(self) -> KeyedTable:
        return self.output.keyed_table("alerts", DAY_ORDER_KEY)
