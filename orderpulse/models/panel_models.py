"""Cancellation prediction and next-month revenue forecasting from the lagged monthly panel.

Customer revenue varies by orders of magnitude, so both models use monthly log revenue relative to
the customer's own baseline and handle months without revenue separately.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numeric import array_sum, clip, or_zero
from orderpulse.models.linear import LinearModel
from orderpulse.operators.panel import LAG_MONTHS

# Number of recent months whose revenue is compared individually with the baseline.
RECENT_MONTHS = 3


def cancellation_features() -> dict[str, Column]:
    """Build features comparing the current and previous two months with the older lags, plus seasonality."""
    recent_lags = range(RECENT_MONTHS)
    older_lags = range(RECENT_MONTHS, LAG_MONTHS + 1)
    baseline = F.coalesce(
        _array_mean(_log_revenue_array(older_lags)),
        _array_mean(_log_revenue_array(recent_lags)),
    )
    month_angle = F.col("panel_month") * (2 * math.pi / 12)
    return _deviation_features(recent_lags, baseline) | {
        "idle_share": _inactive_month_share(older_lags),
        "known_months": F.size(_revenue_array(range(1, LAG_MONTHS + 1))).cast("double"),
        "season_sine": F.sin(month_angle),
        "season_cosine": F.cos(month_angle),
    }


def forecast_features() -> dict[str, Column]:
    """Build features for the revenue baseline, recent deviations from it, and the one-hot encoded month."""
    lags = range(1, LAG_MONTHS + 1)
    baseline = _array_mean(_log_revenue_array(lags))
    month_indicators = {
        f"month_{month}": (F.col("panel_month") == month).cast("double")
        for month in range(1, 13)
    }
    history = {
        "level": or_zero(baseline),
        "no_level": baseline.isNull().cast("double"),
        "idle_share": _inactive_month_share(lags),
    }
    return (
        history | _deviation_features(lags[:RECENT_MONTHS], baseline) | month_indicators
    )


@dataclass(frozen=True)
class RevenueForecaster:
    """A two-part model of monthly purchase probability and log revenue given a purchase.

    ``spread`` is the standard deviation of the log revenue residuals.
    """

    buys: LinearModel
    log_revenue: LinearModel
    spread: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_cols: Sequence[str]
    ) -> "RevenueForecaster":
        """Fit the forecaster on the rows with a non-null ``price``."""
        log_price = F.log("price")
        revenue_model = LinearModel.fit_least_squares(train_df, feature_cols, log_price)
        residual_std = train_df.agg(
            or_zero(F.stddev_pop(log_price - revenue_model.value()))
        ).first()[0]
        return cls(
            LinearModel.fit_least_squares(train_df, feature_cols, F.col("price") > 0),
            revenue_model,
            residual_std,
        )

    def forecast(self) -> Column:
        """Predict the median revenue, which minimises absolute error. It is 0 unless purchase probability exceeds 0.5.

        With purchase probability ``p`` and log-logistic revenue of scale ``s``, the unconditional median
        is the median given a purchase times ``(2p - 1) ** s``.
        """
        probability_margin = 2 * clip(self.buys.value(), 0.0, 1.0) - 1
        scale = self.spread * math.sqrt(3) / math.pi
        return F.when(
            probability_margin > 0,
            F.exp(self.log_revenue.value()) * probability_margin**scale,
        ).otherwise(0.0)


def _lagged_revenue(lag: int) -> Column:
    return F.col(f"price_lag_{lag}" if lag else "price").cast("double")


def _revenue_array(lags: Sequence[int]) -> Column:
    return F.array_compact(F.array(*map(_lagged_revenue, lags)))


def _log_revenue_array(lags: Sequence[int]) -> Column:
    return F.array_compact(F.array(*(F.log(_lagged_revenue(lag)) for lag in lags)))


def _array_mean(values: Column) -> Column:
    return F.try_divide(array_sum(values), F.size(values))


def _inactive_month_share(lags: Sequence[int]) -> Column:
    return or_zero(
        1 - F.try_divide(F.size(_log_revenue_array(lags)), F.size(_revenue_array(lags)))
    )


def _deviation_features(lags: Sequence[int], baseline: Column) -> dict[str, Column]:
    features = {}
    for lag in lags:
        features[f"deviation_{lag}"] = or_zero(F.log(_lagged_revenue(lag)) - baseline)
        features[f"idle_{lag}"] = F.when(_lagged_revenue(lag) <= 0, 1.0).otherwise(0.0)
    return features
