"""Day-order features. A day-order consists of all of a customer's lines on one date.

A customer has at most one day-order per calendar day, so window partitions over day-orders stay
small regardless of the customer's line count.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.numeric import nan_to_null
from orderpulse.operators.medians import (
    Quantile,
    aggregate_small_groups,
    aggregate_with_quantiles,
)
from orderpulse.operators.skew import attach, heavy_flag_column, apply_skew_aware
from orderpulse.operators.statistics import (
    NAMED_STATISTICS,
    INTEGER_STATISTICS,
    Statistic,
    parse_quantile,
)

MEASURES = ("price", "quantity", "margin")
STATISTICS = ("mean", "sum", "max", "min", "median")


def filter_dated_lines(
    lines: DataFrame, customer: str = "customer_id", date: str = "invoice_date"
) -> DataFrame:
    """Return the lines that belong to a day-order: those with a non-null customer and date."""
    return lines.filter(F.col(customer).isNotNull() & F.col(date).isNotNull())


def latest_order_date(lines: DataFrame) -> Column:
    """Return the latest order date across all customers as a scalar subquery."""
    return filter_dated_lines(lines).agg(F.max("invoice_date")).scalar()


def days_since_previous_order(
    customer: str = "customer_id", date: str = "invoice_date"
) -> Column:
    """Return the days since the customer's previous day-order, or null for the first. Expects one row per day-order."""
    return F.datediff(
        date, F.lag(date).over(Window.partitionBy(customer).orderBy(date))
    )


def compute_dayorder_features(
    lines: DataFrame,
    measures: Sequence[str] = MEASURES,
    statistics: Sequence[str | Statistic] = STATISTICS,
    *,
    customer: str = "customer_id",
    date: str = "invoice_date",
    line_order: str = "line_id",
    carry: Sequence[str] | None = None,
    suffix: str = "_per_dayorder",
) -> DataFrame:
    """Aggregate lines to one row per day-order.

    For every measure and statistic, ``<measure>_<statistic><suffix>`` holds the day's value and
    ``<measure>_<statistic>_difference`` its change since the customer's previous day-order.
    ``time_difference`` holds the days between the two. The ``carry`` columns (by default, all non-key columns)
    are taken from the day's last line by ``line_order``. ``customer`` can name any grouping key.

    A statistic is one of ``NAMED_STATISTICS``, ``median``, an exact percentile such as ``p90``, or a
    custom :class:`Statistic`.
    """
    dtypes = dict(lines.dtypes)
    statistic_names = [name for name in statistics if isinstance(name, str)]
    quantile_levels = {
        name: parse_quantile(name)
        for name in statistic_names
        if name not in NAMED_STATISTICS
    }
    if unknown := [name for name, level in quantile_levels.items() if level is None]:
        raise ValueError(
            f"unknown statistics {unknown}; choose from {', '.join(NAMED_STATISTICS)}, median, p0 to p100"
        )
    if dtypes.get(date) != "date":
        raise ValueError(f"{date} must be a column of dates")
    keys = [customer, date]
    window = Window.partitionBy(customer).orderBy(date)
    carry = (
        lines.drop(*keys, heavy_flag_column([customer])).columns
        if carry is None
        else carry
    )
    statistics_by_name = {getattr(stat, "name", stat): stat for stat in statistics}

    aggregates = [F.max_by(name, line_order).alias(name) for name in carry]
    quantiles = {}
    features = []
    for measure, (statistic_name, statistic) in product(
        measures, statistics_by_name.items()
    ):
        name, result_type = f"{measure}_{statistic_name}", (
            "bigint" if statistic_name in INTEGER_STATISTICS else "double"
        )
        if statistic_name in quantile_levels:
            quantiles[name] = Quantile(f"_{measure}", quantile_levels[statistic_name])
        else:
            statistic = (
                NAMED_STATISTICS[statistic_name]
                if isinstance(statistic, str)
                else statistic
            )
            aggregates.append(
                statistic.of(F.col(f"_{measure}"), F.col(line_order)).alias(name)
            )
        features.append(F.col(name).cast(result_type).alias(f"{name}{suffix}"))
        features.append(
            (F.col(name) - F.lag(name).over(window))
            .cast(result_type)
            .alias(f"{name}_difference")
        )

    columns = [
        *keys,
        *carry,
        *features,
        days_since_previous_order(customer, date).alias("time_difference"),
    ]
    normalised_measures = {
        f"_{name}": _normalise_measure(name, dtypes[name]) for name in measures
    }
    lines = filter_dated_lines(lines, customer, date).withColumns(normalised_measures)
    if not quantiles:
        return lines.groupBy(*keys).agg(*aggregates).select(*columns)
    return apply_skew_aware(
        lines,
        [customer],
        lambda regular: aggregate_small_groups(
            regular, keys, aggregates, quantiles
        ).select(*columns),
        lambda heavy: aggregate_with_quantiles(
            heavy, keys, aggregates, quantiles
        ).select(*columns),
    )


def with_dayorder_features(
    lines: DataFrame,
    measures: Sequence[str] = MEASURES,
    statistics: Sequence[str | Statistic] = STATISTICS,
    *,
    customer: str = "customer_id",
    date: str = "invoice_date",
) -> DataFrame:
    """Join the output of :func:`compute_dayorder_features` to each line that has a customer and date."""
    features = compute_dayorder_features(
        lines, measures, statistics, customer=customer, date=date, carry=()
    )
    return attach(filter_dated_lines(lines, customer, date), features, [customer, date])


def _normalise_measure(name: str, data_type: str) -> Column:
    """Convert NaN to null and widen integers to bigint, so the measure is safe to sum and subtract."""
    if data_type in ("float", "double"):
        return nan_to_null(name)
    return F.col(name).cast("bigint") if data_type.endswith("int") else F.col(name)
