"""Exact medians and other quantiles, with linear interpolation, for groups of any size."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.operators.ordering import add_running_totals
from orderpulse.operators.selection import by_narrowing
from orderpulse.operators.skew import (
    HeavyGroups,
    attach,
    limit_task_size,
    apply_skew_aware,
)
from orderpulse.sources.scratch import materialize


class Quantile(NamedTuple):
    """A quantile of the non-null values in ``column``, where ``share`` is the quantile level between 0 and 1."""

    column: str
    share: float = 0.5


def is_median_bin(count: Column, running_total: Column, group_total: Column) -> Column:
    """Check whether a bin of an ascending histogram holds a middle value. The median is the mean of those values."""
    return group_total.between(2 * (running_total - count), 2 * running_total)


def compute_weighted_medians(
    rows: DataFrame, keys: Sequence[str], medians: Mapping[str, str], weight: Column
) -> DataFrame:
    """Compute weighted medians per group, using ``weight`` as each row's frequency.

    ``medians`` maps output names to input columns. Rows are aggregated into a histogram and the median
    is located from its running total, so no task holds all of a group's values. Groups with only null
    values are omitted.
    """
    histogram = (
        rows.select(*keys, weight.alias("_count"), _explode_measures(medians.values()))
        .filter(F.col("_value").isNotNull())
        .groupBy(*keys, "_measure", "_value")
        .agg(F.sum("_count").alias("_count"))
    )
    with limit_task_size(rows.sparkSession, rows.count() * len(medians)):
        histogram = materialize(histogram, "histogram")
        cumulative_df = add_running_totals(
            histogram, [*keys, "_measure"], ["_value"], F.col("_count")
        )
    median_bins = cumulative_df.filter(
        is_median_bin(F.col("_count"), F.col("running_total"), F.col("group_total"))
    )
    return _pivot_medians(median_bins, keys, medians)


def _compute_quantiles_by_selection(
    rows: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute quantiles by pivot-based selection, sharing passes across all quantiles of a column."""

    def quantile_index(
        level: float, round_fn: Callable[[Column], Column], size: Column
    ) -> Column:
        return round_fn(F.greatest(size - 1, F.lit(0)) * level)

    columns, levels = (
        list(dict.fromkeys(values)) for values in zip(*quantiles.values())
    )
    index_fns, quantile_exprs = {}, []
    for name, (column, level) in quantiles.items():
        lower, upper = (f"_{side}_{levels.index(level)}" for side in ("lower", "upper"))
        index_fns |= {
            lower: partial(quantile_index, level, F.floor),
            upper: partial(quantile_index, level, F.ceil),
        }
        fraction = (F.col("value_count") - 1) * level % 1
        interpolated = F.when(
            F.col(lower) < F.col(upper),
            (1 - fraction) * F.col(lower) + fraction * F.col(upper),
        )
        matches_measure = F.col("_measure") == columns.index(column)
        quantile_exprs.append(
            F.max(F.when(matches_measure, interpolated.otherwise(F.col(lower)))).alias(
                name
            )
        )
    values = rows.select(*keys, _explode_measures(columns))
    return (
        by_narrowing(values, [*keys, "_measure"], index_fns)
        .groupBy(*keys)
        .agg(*quantile_exprs)
    )


def _explode_measures(columns: Iterable[str]) -> Column:
    values = F.array(*(F.col(column).cast("double") for column in columns))
    return F.posexplode(values).alias("_measure", "_value")


def _pivot_medians(
    median_bins: DataFrame, keys: Sequence[str], medians: Mapping[str, str]
) -> DataFrame:
    """Average each group's median bin values into one column per measure."""
    return median_bins.groupBy(*keys).agg(
        *(
            F.avg(F.when(F.col("_measure") == index, F.col("_value"))).alias(name)
            for index, name in enumerate(medians)
        )
    )


def aggregate_with_medians(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    medians: Mapping[str, str],
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` and medians. ``medians`` maps output names to input columns."""
    quantiles = {name: Quantile(column) for name, column in medians.items()}
    return aggregate_with_quantiles(rows, keys, aggregates, quantiles, heavy)


def aggregate_with_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    quantiles: Mapping[str, Quantile],
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` and the named ``quantiles``, which are null for all-null input.

    Each regular group is sorted in a single task. Skewed groups use pivot-based selection.
    """
    if not quantiles:
        return rows.groupBy(*keys).agg(*aggregates)

    def aggregate_skewed(skewed_df: DataFrame) -> DataFrame:
        groups = (
            skewed_df.groupBy(*keys).agg(*aggregates)
            if aggregates
            else skewed_df.select(*keys).distinct()
        )
        return attach(
            groups, _compute_quantiles_by_selection(skewed_df, keys, quantiles), keys
        )

    aggregate_regular = partial(
        aggregate_small_groups, keys=keys, aggregates=aggregates, quantiles=quantiles
    )
    return apply_skew_aware(rows, keys, aggregate_regular, aggregate_skewed, heavy)


def aggregate_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Aggregate as in :func:`aggregate_with_quantiles`, assuming each group fits in a single task.

    Quantiles are computed in a window first so that the aggregation itself can use whole-stage codegen.
    """
    window = Window.partitionBy(*keys)
    quantile_exprs = {
        name: F.percentile(F.col(column).cast("double"), level).over(window)
        for name, (column, level) in quantiles.items()
    }
    return (
        rows.withColumns(quantile_exprs)
        .groupBy(*keys)
        .agg(*aggregates, *(F.max(name).alias(name) for name in quantiles))
    )
