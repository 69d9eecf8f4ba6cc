"""Built-in and custom statistics match pandas on both the regular and skew paths."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderpulse.operators.dayorders import compute_dayorder_features
from orderpulse.operators.skew import MAX_GROUP_ROWS_SETTING
from orderpulse.operators.statistics import (
    NAMED_STATISTICS,
    Statistic,
    weighted_mean_statistic,
)
from orderpulse.sources.tables import read_table
from tests.comparing import collect_sorted
from tests.reading import measured_reads
from tests.tables import TODAY

KEYS = ["customer_id", "invoice_date"]

SPAN = Statistic(
    "span", [F.max, F.min], finish=lambda max_value, min_value: max_value - min_value
)
ROOT_MEAN_SQUARE = Statistic(
    "rms", [F.avg], lambda value, _order: [value.cast("double") ** 2], F.sqrt
)

PERCENTILES = {"p0": 0.0, "p10": 0.1, "p75": 0.75, "p99_5": 0.995, "p100": 1.0}
STATISTIC_NAMES = [*NAMED_STATISTICS, "median", "quantile", *PERCENTILES]

# Series-based equivalents for statistics that pandas cannot compute by name for every group.
PANDAS_AGGREGATIONS = {
    "kurt": pd.Series.kurt,
    "idxmin": lambda values: values.idxmin() if values.count() else np.nan,
    "idxmax": lambda values: values.idxmax() if values.count() else np.nan,
    **{name: lambda values, q=q: values.quantile(q) for name, q in PERCENTILES.items()},
}


def reference_statistics(lines_pdf: pd.DataFrame) -> pd.DataFrame:
    lines_pdf = lines_pdf.sort_values("line_id").astype({"price": float})
    grouped_prices = lines_pdf.set_index("line_id").groupby(KEYS)["price"]
    daily_stats = grouped_prices.agg(
        **{name: PANDAS_AGGREGATIONS.get(name, name) for name in STATISTIC_NAMES}
    ).astype(float)
    grouped_valid = (
        lines_pdf[(lines_pdf.quantity > 0) & lines_pdf.price.notna()]
        .assign(paid=lines_pdf.price * lines_pdf.quantity)
        .groupby(KEYS)
    )
    mean_squares = (
        lines_pdf.assign(square=lines_pdf.price**2).groupby(KEYS)["square"].mean()
    )
    weighted_means = grouped_valid.paid.sum() / grouped_valid.quantity.sum()
    return daily_stats.assign(
        span=daily_stats["max"] - daily_stats["min"],
        rms=mean_squares**0.5,
        weighted=weighted_means,
    )


@pytest.mark.parametrize("max_group_rows", [10_000, 5])
def test_statistics_and_differences_match_pandas(
    spark, odd_dir, configure, max_group_rows
):
    configure({MAX_GROUP_ROWS_SETTING: max_group_rows})
    lines_df = read_table(
        spark, odd_dir, "invoice_lines", ["line_id", *KEYS, "price", "quantity"]
    )
    statistics = [
        *STATISTIC_NAMES,
        SPAN,
        ROOT_MEAN_SQUARE,
        weighted_mean_statistic("quantity"),
    ]
    actual_pdf = (
        compute_dayorder_features(
            lines_df.repartition(5), ["price"], statistics, carry=()
        )
        .orderBy(*KEYS)
        .toPandas()
    )
    expected_pdf = reference_statistics(lines_df.toPandas())
    expected_diffs_pdf = expected_pdf.groupby("customer_id").diff()
    for name in expected_pdf.columns:
        np.testing.assert_allclose(
            actual_pdf[f"price_{name}_per_dayorder"],
            expected_pdf[name],
            atol=1e-7,
            err_msg=name,
        )
        np.testing.assert_allclose(
            actual_pdf[f"price_{name}_difference"],
            expected_diffs_pdf[name],
            atol=1e-7,
            err_msg=name,
        )


def test_handles_constant_and_all_null_groups(spark):
    rows = [(line_id, 1, TODAY, 3) for line_id in range(4)] + [(4, 2, TODAY, None)]
    lines_df = spark.createDataFrame(
        rows, "line_id bigint, customer_id bigint, invoice_date date, units int"
    )
    statistic_names = [
        "skew",
        "kurt",
        "idxmin",
        "idxmax",
        "prod",
        "any",
        "all",
        "size",
        "p90",
    ]
    features_df = compute_dayorder_features(
        lines_df, ["units"], statistic_names, carry=(), suffix=""
    )
    actual = collect_sorted(
        features_df, "customer_id", *(f"units_{name}" for name in statistic_names)
    )
    assert actual == [
        (1, 0.0, 0.0, 0, 0, 81.0, 1, 1, 4, 3.0),
        (2, None, None, None, None, 1.0, 0, 1, 1, None),
    ]


def test_skewed_group_percentiles_are_exact_without_full_shuffle(
    spark, configure, tmp_path
):
    configure({MAX_GROUP_ROWS_SETTING: 5_000})
    prices = np.random.default_rng(5).lognormal(3, 1, 300_000)
    lines_pdf = pd.DataFrame(
        {
            "line_id": range(len(prices)),
            "customer_id": 1,
            "invoice_date": TODAY,
            "price": prices,
        }
    )
    lines_pdf.to_parquet(tmp_path / "day.parquet")
    with measured_reads(spark) as read_metrics:
        lines_df = spark.read.parquet(str(tmp_path / "day.parquet"))
        (actual,) = compute_dayorder_features(
            lines_df, ["price"], ["p10", "p99_5"], carry=(), suffix=""
        ).collect()
    assert [actual.price_p10, actual.price_p99_5] == pytest.approx(
        np.quantile(prices, [0.1, 0.995]), rel=1e-12
    )
    assert read_metrics.shuffled_rows < len(prices) / 10


@pytest.mark.parametrize("name", ["mode", "p101", "p", "p9.5"])
def test_rejects_unknown_statistic(spark, odd_dir, name):
    with pytest.raises(ValueError, match=f"unknown statistics .'{name}'."):
        compute_dayorder_features(
            read_table(spark, odd_dir, "invoice_lines"), statistics=["std", SPAN, name]
        )
