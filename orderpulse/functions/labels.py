"""Business rules that convert customer metrics into scores and labels."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpulse.functions.numeric import clip, nan_to_null, ratio

ACTIVE, BORDERLINE, CHURNED = 1, 0, -1

# A customer has churned once inactivity exceeds this many days, or this multiple of their typical purchase gap.
MAX_INACTIVE_DAYS = 120
OVERDUE_FACTOR = 1.5

# Inclusive bounds of the medium risk band. Higher scores mean lower risk.
MEDIUM_RISK_FROM, MEDIUM_RISK_TO = 0.7, 1.3

# Difference in days between the lengths of the one-year and half-year price windows.
PRICE_LEVEL_RUN_DAYS = 185


def trend_score(current: Column, previous: Column) -> Column:
    """Score a period's total against the previous period, from -1 (sharp decline) to 1 (sharp growth or new activity).

    The score is the sine of the percentage change, treated as an angle and clipped to 90 degrees in either direction.
    A null total means that the period had no values.
    """
    pct_change = 100 * ratio(current - previous, previous)
    return (
        F.when(current.isNull() | (current == 0) | (previous == 0), -1.0)
        .when(previous.isNull(), 1.0)
        .otherwise(F.sin(F.radians(clip(pct_change, -90.0, 90.0))))
    )


def price_level_score(half_year_mean: Column, year_mean: Column) -> Column:
    """Score the slope from the one-year to the half-year mean price, from -1 to 1. No recent prices scores -1."""
    slope = F.atan2(half_year_mean - year_mean, F.lit(PRICE_LEVEL_RUN_DAYS)) / (
        math.pi / 2
    )
    return F.when(half_year_mean != 0, slope).otherwise(-1.0)


def risk_band(score: Column) -> Column:
    """Bucket a score into ``low_risk``, ``medium_risk`` or ``high_risk``. Null and NaN are high risk."""
    cleaned = nan_to_null(score)
    return (
        F.when(cleaned > MEDIUM_RISK_TO, "low_risk")
        .when(cleaned >= MEDIUM_RISK_FROM, "medium_risk")
        .otherwise("high_risk")
    )


def churn_label(inactive_days: Column, typical_gap_days: Column) -> Column:
    """Label a customer active, borderline or churned by comparing days of inactivity with their typical purchase gap.

    Customers with no typical gap, or inactive for more than ``MAX_INACTIVE_DAYS``, are always churned.
    """
    return (
        F.when(typical_gap_days.isNull() | (inactive_days > MAX_INACTIVE_DAYS), CHURNED)
        .when(inactive_days < typical_gap_days, ACTIVE)
        .when(inactive_days > OVERDUE_FACTOR * typical_gap_days, CHURNED)
        .otherwise(BORDERLINE)
    )


def origin_after_upsert(origin: Column) -> Column:
    """Return ``updated`` for rows from the table's initial load, else ``inserted``, even after repeated upserts."""
    return F.when(origin.isin("kept", "updated"), "updated").otherwise("inserted")
