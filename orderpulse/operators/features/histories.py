"""Skew-aware enrichment of lines with features of their purchase history, such as their customer's.

Nearly all histories are short. A single shuffle co-locates their rows, after which every feature is a
window function and further grouping is partition-local. The few heavy histories stay distributed across
the cluster and get the same features from aggregates that are joined back. Each feature is written once,
against :class:`Histories`, and :func:`apply_to_histories` runs it on both implementations.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.dates import epoch_micros
from orderpulse.operators.features.grains import get_purchase_dates, has_time_of_day
from orderpulse.operators.medians import aggregate_with_medians
from orderpulse.operators.ordering import add_row_number_by_range
from orderpulse.operators.skew import (
    MAX_BROADCAST_SUMMARIES,
    DetailTable,
    HeavyGroups,
    attach,
    limit_task_size,
    apply_skew_aware,
)
from orderpulse.sources.scratch import materialize


class Histories(ABC):
    """Interface for adding features to purchase lines. ``keys`` must include the histories' grouping key."""

    @property
    @abstractmethod
    def lines(self) -> DataFrame:
        """The lines with all features added so far."""

    @abstractmethod
    def with_order_count(self, name: str, keys: Sequence[str]) -> Self:
        """Add the number of distinct (invoice, date) pairs per ``keys`` group."""

    @abstractmethod
    def with_date_count(self, name: str, keys: Sequence[str]) -> Self:
        """Add the number of distinct dates per ``keys`` group."""

    @abstractmethod
    def with_previous_date(self, name: str, keys: Sequence[str]) -> Self:
        """Add the previous distinct date within the ``keys`` group, or null if there is none."""

    @abstractmethod
    def with_invoice_number(
        self, name: str, count_name: str, keys: Sequence[str]
    ) -> Self:
        """Add the invoice's rank within its ``keys`` group, by first date then ID, and the group's invoice count."""

    @abstractmethod
    def with_median(self, name: str, keys: Sequence[str], column: str) -> Self:
        """Add the median of an input column per ``keys`` group."""

    @abstractmethod
    def with_aggregates(
        self, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> Self:
        """Add aggregates per ``keys`` group. Each must be a single aggregate function and may use added features."""

    @abstractmethod
    def with_summary(self, keys: Sequence[str], summary: DataFrame) -> Self:
        """Join a summary with one row per history. ``keys`` must be the histories' grouping key."""


def apply_to_histories(
    lines: DataFrame,
    keys: Sequence[str],
    compute: Callable[[Histories], DataFrame],
    heavy: HeavyGroups | None = None,
    details: DetailTable | None = None,
    *,
    condenses: bool = False,
) -> DataFrame:
    """Apply ``compute`` to the histories grouped by ``keys``. It must process each history independently.

    Set ``condenses`` if ``compute`` aggregates the lines. Its small result for heavy histories is then materialized
    eagerly, so the upstream joins and aggregations run with a bounded task size.
    """
    invoice_date = F.col("invoice_date")
    epoch_value = (
        epoch_micros(invoice_date, "timestamp_ntz")
        if has_time_of_day(lines)
        else F.unix_date(invoice_date)
    )

    def compute_colocated(regular_lines: DataFrame) -> DataFrame:
        return compute(
            ColocatedHistories(regular_lines.withColumn("_day", epoch_value))
        )

    def compute_distributed(heavy_lines: DataFrame) -> DataFrame:
        materialized = materialize(heavy_lines, "heavy-histories", compact=True)
        with limit_task_size(materialized.sparkSession, materialized.count()):
            result = compute(DistributedHistories(materialized))
            return materialize(result, "heavy-totals") if condenses else result

    return apply_skew_aware(
        lines, keys, compute_colocated, compute_distributed, heavy, details
    )


class ColocatedHistories(Histories):
    """Histories that each reside in a single partition. ``_day`` holds each row's date or timestamp as an integer."""

    def __init__(self, df: DataFrame):
        self._rows = df

    @property
    def lines(self) -> DataFrame:
        return self._rows.drop("_day", "_rank", "_first_day")

    def with_order_count(self, name: str, keys: Sequence[str]) -> Self:
        return self._with_dense_rank("_rank", name, keys, ["_day", "invoice"])

    def with_date_count(self, name: str, keys: Sequence[str]) -> Self:
        return self._with_dense_rank("_rank", name, keys, ["_day"])

    def with_previous_date(self, name: str, keys: Sequence[str]) -> Self:
        window = (
            Window.partitionBy(*keys)
            .orderBy("_day")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return self._with({name: F.max("invoice_date").over(window)})

    def with_invoice_number(
        self, name: str, count_name: str, keys: Sequence[str]
    ) -> Self:
        with_first_day = self.with_aggregates(
            [*keys, "invoice"], {"_first_day": F.min("_day")}
        )
        return with_first_day._with_dense_rank(
            name, count_name, keys, ["_first_day", "invoice"]
        )

    def with_median(self, name: str, keys: Sequence[str], column: str) -> Self:
        return self.with_aggregates(keys, {name: F.median(column)})

    def with_aggregates(
        self, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> Self:
        return self._with(
            {
                name: aggregate.over(Window.partitionBy(*keys))
                for name, aggregate in aggregates.items()
            }
        )

    def with_summary(self, keys: Sequence[str], summary: DataFrame) -> Self:
        return ColocatedHistories(self._rows.join(summary, list(keys), "left"))

    def _with_dense_rank(
        self, name: str, count_name: str, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        ranked = self._with(
            {
                name: F.dense_rank()
                .over(Window.partitionBy(*keys).orderBy(*order_by))
                .cast("bigint")
            }
        )
        return ranked.with_aggregates(keys, {count_name: F.max(name)})

    def _with(self, columns: Mapping[str, Column]) -> Self:
        return ColocatedHistories(self._rows.withColumns(columns))


class DistributedHistories(Histories):
    """Histories of any size. Features accumulate in one summary per set of keys and are joined to the lines last.

    Summaries are materialized and counted. Only large ones need a shuffle join, which runs before the broadcast
    joins of the small ones widen the rows.
    """

    def __init__(
        self,
        df: DataFrame,
        summaries: Mapping[tuple[str, ...], DataFrame] | None = None,
    ):
        self._rows = df
        self._summaries = dict(summaries or {})

    @property
    def lines(self) -> DataFrame:
        # Merge coarse-grained summaries into finer ones, so the lines need fewer joins, on less skewed join keys.
        coarse_to_fine = sorted(
            self._summaries, key=lambda keys: ("invoice" in keys, len(keys))
        )
        df = self._rows
        summaries = dict(self._summaries)
        broadcast_summaries = {}
        for keys in coarse_to_fine:
            if finer_keys := next(
                (other for other in coarse_to_fine if set(keys) < set(other)), None
            ):
                summaries[finer_keys] = attach(
                    summaries[finer_keys], summaries[keys], keys
                )
            elif (
                materialized := materialize(summaries[keys], "heavy-summary")
            ).count() <= MAX_BROADCAST_SUMMARIES:
                broadcast_summaries[keys] = F.broadcast(materialized)
            else:
                df = attach(df, materialized, keys)
        for keys, summary in broadcast_summaries.items():
            df = attach(df, summary, keys)
        return df

    def with_order_count(self, name: str, keys: Sequence[str]) -> Self:
        return self._with(
            keys,
            self._rows.groupBy(*keys).agg(
                F.count_distinct("invoice", "invoice_date").alias(name)
            ),
        )

    def with_date_count(self, name: str, keys: Sequence[str]) -> Self:
        return self._with(
            keys,
            self._rows.groupBy(*keys).agg(F.count_distinct("invoice_date").alias(name)),
        )

    def with_previous_date(self, name: str, keys: Sequence[str]) -> Self:
        purchase_dates = get_purchase_dates(self._rows, keys).withColumnRenamed(
            "previous_date", name
        )
        return self._with([*keys, "invoice_date"], purchase_dates)

    def with_invoice_number(
        self, name: str, count_name: str, keys: Sequence[str]
    ) -> Self:
        invoices = self._rows.groupBy(*keys, "invoice").agg(
            F.min("invoice_date").alias("_first_date")
        )
        numbered = add_row_number_by_range(
            invoices, keys, ["_first_date", "invoice"]
        ).drop("_first_date")
        return self._with(
            [*keys, "invoice"],
            numbered.withColumnsRenamed({"position": name, "group_rows": count_name}),
        )

    def with_median(self, name: str, keys: Sequence[str], column: str) -> Self:
        return self._with(
            keys, aggregate_with_medians(self._rows, keys, [], {name: column})
        )

    def with_aggregates(
        self, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> Self:
        df = (
            materialize(self.lines, "heavy-histories", compact=True)
            if self._summaries
            else self._rows
        )
        summary = df.groupBy(*keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return DistributedHistories(df, {tuple(keys): summary})

    def with_summary(self, keys: Sequence[str], summary: DataFrame) -> Self:
        return self._with(keys, summary)

    def _with(self, keys: Sequence[str], summary: DataFrame) -> Self:
        if (existing := self._summaries.get(tuple(keys))) is not None:
            summary = existing.join(summary, list(keys))
        return DistributedHistories(
            self._rows, self._summaries | {tuple(keys): summary}
        )
