"""Sums, means, quantiles and scaling functions with explicit handling of missing values."""

from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Score = TypeVar("Score", Column, np.ndarray)

MONEY_TOTAL = "decimal(22,2)"

# Added to the range in min-max scaling, so that a constant column scales to 0.
SCALE_EPSILON = 1e-9


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return or_zero(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Aggregate function: sum the non-null amounts exactly, returning 0 if there are none."""
    return sum_or_zero(amount).cast(MONEY_TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(value: Column | str) -> Column:
    """Aggregate function: divide the exact sum by the count. Spark's decimal mean keeps only six decimal places."""
    return ratio(F.sum(value), F.count(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: compute the weighted mean, where each value represents ``weight`` rows."""
    return ratio(F.sum(value.cast("double") * weight), F.sum(weight))


def array_sum(values: Column) -> Column:
    """Sum a numeric array, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def quantile(sorted_values: Column, probability: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array, or null if it is empty."""
    position = (F.size(sorted_values) - 1) * probability
    lower = F.get(sorted_values, F.floor(position).cast("int")).cast("double")
    upper = F.get(sorted_values, F.ceil(position).cast("int")).cast("double")
    return lower + (position - F.floor(position)) * (upper - lower)


def upper_fence(q1: Column, q3: Column) -> Column:
    """Return Tukey's upper fence, ``q3 + 1.5 * IQR``. Values above it are outliers."""
    return q3 + 1.5 * (q3 - q1)


def clamped_log1p(value: Column) -> Column:
    """Compute ``ln(1 + value)``, treating null, NaN and negative values as 0."""
    return F.log1p(F.greatest(nan_to_null(value.cast("double")), F.lit(0.0)))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def min_max_scale(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    """Scale the value to ``[0, 1)`` using the column's minimum and maximum. Null scales to 0."""
    if low is None or high is None:
        return F.lit(0.0)
    return F.coalesce((value - low) / (high - low + SCALE_EPSILON), F.lit(0.0))


def half_life_decay(age: Column, half_life: float) -> Column:
    """Return an exponential decay weight that starts at 1 and halves every ``half_life``."""
    return F.pow(F.lit(2.0), -age / half_life)


def round_score(score: Score) -> Score:
    """Round off the low 11 of 53 significand bits of a Spark column or NumPy array, using Veltkamp splitting.

    Sums that differ only in summation order become equal, so tie-breakers apply and results are reproducible.
    """
    scaled = score * float(2**11 + 1)
    return scaled - (scaled - score)
