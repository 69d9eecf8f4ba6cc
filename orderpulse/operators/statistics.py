"""Statistics that support partial aggregation, so that no task has to process a whole group."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpulse.functions.numeric import or_zero, ratio


@dataclass(frozen=True, repr=False)
class Statistic:
    """A statistic computed in three steps, each built from column expressions.

    ``partial`` maps a row's value and sort key to the aggregation inputs; it may also read other
    columns. ``merge`` holds one Spark aggregate function per input, and ``finish`` computes the result from
    the aggregates. Spark aggregates within each task first and shuffles only the partial results.
    """

    name: str
    merge: Sequence[Callable[[Column], Column]]
    partial: Callable[[Column, Column], Sequence[Column]] | None = None
    finish: Callable[..., Column] = lambda merged: merged

    def __repr__(self) -> str:
        return f"Statistic({self.name!r})"

    def of(self, value: Column, sort_key: Column) -> Column:
        """Build the aggregate expression for one measure. Without ``partial``, every input is the value itself."""
        inputs = (
            self.partial(value, sort_key) if self.partial else [value] * len(self.merge)
        )
        return self.finish(
            *(
                agg_func(column)
                for agg_func, column in zip(self.merge, inputs, strict=True)
            )
        )


def weighted_mean_statistic(weight_column: str, name: str = "weighted") -> Statistic:
    """Build a weighted mean of the values whose ``weight_column`` is positive. It is null if there are none."""

    def build_inputs(value: Column, _sort_key: Column) -> list[Column]:
        valid_weight = F.when(
            value.isNotNull() & (F.col(weight_column) > 0), F.col(weight_column)
        )
        return [value * valid_weight, valid_weight]

    return Statistic(name, [F.sum, F.sum], build_inputs, ratio)


def _ordered_statistic(
    name: str, agg_func: Callable[[Column, Column], Column]
) -> Statistic:
    def build_inputs(value: Column, sort_key: Column) -> list[Column]:
        return [
            F.struct(
                value.alias("value"), F.when(value.isNotNull(), sort_key).alias("order")
            )
        ]

    return Statistic(
        name, [lambda pair: agg_func(pair["value"], pair["order"])], build_inputs
    )


def _arg_extremum_statistic(name: str, sign: int) -> Statistic:
    """Build an argmin (argmax if ``sign`` is -1) that returns the sort key of the first row with the extreme value."""

    def build_inputs(value: Column, sort_key: Column) -> list[Column]:
        return [
            F.when(
                value.isNotNull(),
                F.struct((sign * value).alias("value"), sort_key.alias("order")),
            )
        ]

    return Statistic(name, [F.min], build_inputs, lambda extremum: extremum["order"])


def _boolean_statistic(
    name: str, agg_func: Callable[[Column], Column], default: bool
) -> Statistic:
    return Statistic(
        name,
        [agg_func],
        lambda value, _sort_key: [F.coalesce(value != 0, F.lit(default)).cast("int")],
    )


def _sample_skew(skewness: Column, count: Column) -> Column:
    n = count.cast("double")
    return F.when(n > 2, or_zero(skewness * F.sqrt(n * (n - 1)) / (n - 2)))


def _sample_kurtosis(excess: Column, count: Column) -> Column:
    n = count.cast("double")
    return F.when(
        n > 3, or_zero(((n + 1) * excess + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )


# Names and semantics follow pandas. All except ``size`` ignore nulls. With no values, ``sum``, the counts and ``any``
# are 0, ``prod`` and ``all`` are 1, and the rest are null. Constant values have zero skewness and kurtosis.
NAMED_STATISTICS = {
    statistic.name: statistic
    for statistic in (
        Statistic("mean", [F.sum, F.count], finish=ratio),
        Statistic("sum", [F.sum], finish=or_zero),
        Statistic(
            "prod", [F.product], finish=lambda product: F.coalesce(product, F.lit(1.0))
        ),
        Statistic("max", [F.max]),
        Statistic("min", [F.min]),
        Statistic("size", [F.count], lambda _value, _sort_key: [F.lit(1)]),
        Statistic("count", [F.count]),
        Statistic("nunique", [F.count_distinct]),
        Statistic("std", [F.stddev_samp]),
        Statistic("var", [F.var_samp]),
        Statistic(
            "sem",
            [F.var_samp, F.count],
            finish=lambda variance, count: F.sqrt(ratio(variance, count)),
        ),
        Statistic("skew", [F.skewness, F.count], finish=_sample_skew),
        Statistic("kurt", [F.kurtosis, F.count], finish=_sample_kurtosis),
        _ordered_statistic("first", F.min_by),
        _ordered_statistic("last", F.max_by),
        _arg_extremum_statistic("idxmin", 1),
        _arg_extremum_statistic("idxmax", -1),
        _boolean_statistic("any", F.max, False),
        _boolean_statistic("all", F.min, True),
    )
}

# Statistics that return integers regardless of the measure's type.
INTEGER_STATISTICS = ("size", "count", "nunique", "idxmin", "idxmax", "any", "all")

_PERCENTILE_PATTERN = re.compile(r"p(100|[0-9]{1,2}(?:_[0-9]+)?)")


def parse_quantile(name: str) -> float | None:
    """Parse ``median``, ``quantile`` or a percentile like ``p90`` or ``p99_5`` into a fraction; else return None."""
    if name in ("median", "quantile"):
        return 0.5
    match = _PERCENTILE_PATTERN.fullmatch(name)
    return float(match[1].replace("_", ".")) / 100 if match else None
