"""Incremental updates to each customer's activity spells and soft-churn alerts from streaming invoice lines.

Dates are epoch days and amounts are exact decimals. State holds at most one row per customer and calendar day.

With ``max_lateness_days``, lines more than that many days older than the latest line of previous batches are dropped,
and state that only such lines could affect is evicted. A future-dated line uses its posting date as event time, so a
mistyped year cannot push the watermark ahead.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.dates import SECONDS_PER_DAY, utc_date
from orderpulse.functions.labels import MAX_INACTIVE_DAYS
from orderpulse.functions.numeric import MONEY_TOTAL, or_zero
from orderpulse.operators.churn import SOFT_CHURN_ORDERS, SOFT_CHURN_PARTS
from orderpulse.operators.dayorders import filter_dated_lines
from orderpulse.streaming.state import (
    StateExpiryPolicy,
    Rows,
    pre_aggregate_partitions,
    diff_rows,
    apply_with_bucketed_state,
    with_watermark,
)

_SPELL_SCHEMA = (
    f"spell_start int, spell_end int, line_count bigint, price_sum {MONEY_TOTAL}"
)
_DAY_SCHEMA = f"invoice_date int, price_sum {MONEY_TOTAL}"


def compute_spell_changes(
    lines: DataFrame, max_lateness_days: int | None = None
) -> DataFrame:
    """Emit each micro-batch's new and updated spells, flagging those merged into another as ``_removed``."""
    partials_df = _daily_partial_aggregates(lines, max_lateness_days)
    expiry = StateExpiryPolicy(
        open_spells, lambda spells: _last_continuation_day(spells[-1])
    )
    changes_df = apply_with_bucketed_state(
        partials_df,
        "customer_id",
        advance_spells,
        _SPELL_SCHEMA,
        f"{_SPELL_SCHEMA}, _removed boolean",
        expiry,
    )
    return changes_df.withColumns(
        {name: F.date_from_unix_date(name) for name in ("spell_start", "spell_end")}
    )


def compute_alert_changes(
    lines: DataFrame, max_lateness_days: int | None = None
) -> DataFrame:
    """Emit each micro-batch's new and updated alerts, flagging retracted ones as ``_removed``."""
    partials_df = _daily_partial_aggregates(lines, max_lateness_days)
    alert_schema = f"{_DAY_SCHEMA}, recent_average double, _removed boolean"
    changes_df = apply_with_bucketed_state(
        partials_df,
        "customer_id",
        advance_alerts,
        _DAY_SCHEMA,
        alert_schema,
        StateExpiryPolicy(days_in_open_averages),
    )
    return changes_df.withColumn("invoice_date", F.date_from_unix_date("invoice_date"))


def advance_spells(spells: Rows, parts: Iterator[tuple]) -> tuple[Rows, list[Rows]]:
    """Merge partial daily aggregates into the spells. Spells never split, so no per-day state is needed."""
    merged: Rows = []
    for start, end, count, amount in sorted(
        [*spells, *((day, day, *totals) for day, totals in _sum_by_day(parts).items())]
    ):
        if merged and start - merged[-1][1] <= MAX_INACTIVE_DAYS:
            start, prev_end, prev_count, prev_amount = merged.pop()
            end = max(end, prev_end)
            count = count + prev_count
            amount = amount + prev_amount
        merged.append((start, end, count, amount))
    return merged, [diff_rows(spells, merged)]


def advance_alerts(days: Rows, parts: Iterator[tuple]) -> tuple[Rows, list[Rows]]:
    """Add partial aggregates to the daily spending. Alerts before the earliest updated day cannot change."""
    daily_spending = dict(days)
    batch_totals = _sum_by_day(parts)
    for day, (_, amount) in batch_totals.items():
        daily_spending[day] = daily_spending.get(day, 0) + amount
    updated_days = sorted(daily_spending.items())
    return updated_days, [
        diff_rows(
            _compute_alerts_since(days, min(batch_totals)),
            _compute_alerts_since(updated_days, min(batch_totals)),
        )
    ]


def open_spells(spells: Rows, first_open_day: int) -> Rows:
    """Return the spells that a line dated on or after ``first_open_day`` could still update."""
    return [
        spell for spell in spells if _last_continuation_day(spell) >= first_open_day
    ]


def days_in_open_averages(days: Rows, first_open_day: int) -> Rows:
    """Return the days from ``first_open_day`` onwards, plus the lookback days needed for their moving averages."""
    return days[max(bisect_left(days, (first_open_day,)) - SOFT_CHURN_ORDERS + 1, 0) :]


def _last_continuation_day(spell: tuple) -> int:
    """Return the last day on which a line would extend the spell."""
    return spell[1] + MAX_INACTIVE_DAYS


def _daily_partial_aggregates(
    lines: DataFrame, max_lateness_days: int | None
) -> DataFrame:
    measures = {
        "count": F.lit(1).cast("bigint"),
        "amount": or_zero("price").cast(MONEY_TOTAL),
    }
    partials_df = filter_dated_lines(lines).withColumns(
        {"day": F.unix_date("invoice_date"), **measures}
    )
    keys = ["customer_id", "day"]
    aggregates = dict.fromkeys(measures, "sum")
    if max_lateness_days is None:
        return pre_aggregate_partitions(partials_df, keys, aggregates)
    event_day = F.least("day", F.unix_date(utc_date(F.col("posted_at")))).cast("bigint")
    partials_df = pre_aggregate_partitions(
        partials_df.withColumn("known_s", event_day * SECONDS_PER_DAY),
        [*keys, "known_s"],
        aggregates,
    )
    return with_watermark(
        partials_df, F.col("known_s"), max_lateness_days, SECONDS_PER_DAY
    ).drop("known_s")


def _sum_by_day(parts: Iterator[tuple]) -> dict[int, tuple[int, Decimal]]:
    totals = defaultdict(lambda: (0, 0))
    for day, count, amount in parts:
        totals[day] = totals[day][0] + count, totals[day][1] + amount
    return totals


def _compute_alerts_since(days: Rows, first_day: int) -> Rows:
    prefix_sums = [0, *accumulate(amount for _, amount in days)]
    alerts = []
    for i in range(bisect_left(days, (first_day,)), len(days)):
        window_size = min(i + 1, SOFT_CHURN_ORDERS)
        window_sum = prefix_sums[i + 1] - prefix_sums[i + 1 - window_size]
        if days[i][1] * window_size * SOFT_CHURN_PARTS < window_sum:
            alerts.append((*days[i], float(window_sum) / window_size))
    return alerts
