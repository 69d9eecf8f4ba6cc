"""Check day-orders, churn bounds, labels and the monthly panel against manually calculated values."""

import datetime as dt

import pytest

from orderpulse.operators import dayorders
from orderpulse.plans.churn_sql import ORDER_TIME_BOUNDS_ONE_BUYER
from tests.comparing import collect_sorted, run_sql
from tests.tables import NAN, days_ago, make_df, make_ledger, make_line


def make_lines_df(spark, *lines):
    return make_df(spark, "invoice_lines", make_ledger(*lines))


def test_dayorder_features_accept_custom_column_names_and_ignore_nan(spark):
    rows = [
        (seq, "a", days_ago(age), net)
        for seq, age, net in [(1, 3, 1.0), (2, 3, 4.0), (3, 3, NAN), (4, 0, None)]
    ]
    sales = spark.createDataFrame(rows, "seq int, client string, day date, net double")
    features = dayorders.compute_dayorder_features(
        sales, ["net"], customer="client", date="day", line_order="seq"
    )
    feature_columns = [
        "net_sum_per_dayorder",
        "net_sum_difference",
        "net_median_per_dayorder",
        "time_difference",
    ]
    actual = collect_sorted(features, "seq", *feature_columns)
    assert actual == [(3, 5.0, None, 2.5, None), (4, 0.0, -5.0, None, 3)]
    with pytest.raises(ValueError, match="mode"):
        dayorders.compute_dayorder_features(sales, ["net"], ["mode"])


def test_differences_of_extreme_quantities_do_not_overflow(spark):
    lines = make_lines_df(
        spark, make_line(age=1, quantity=-(2**31)), make_line(age=0, quantity=2**31 - 1)
    )
    features = dayorders.compute_dayorder_features(lines, ["quantity"], ["max"])
    assert collect_sorted(features, "quantity_max_difference") == [
        (None,),
        (2**32 - 1,),
    ]
