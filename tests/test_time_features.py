"""Elapsed-time and point-in-time features match hand-calculated values."""

import datetime as dt

import pytest
from orderpulse.plans import features, features_sql
from tests.comparing import assert_same_rows, collect_sorted, run_sql
from tests.tables import (
    DAY_S,
    days_ago,
    make_ledger,
    make_line,
    utc_timestamp,
    write_tables,
)

SECONDS_PER_HOUR = 3600


def test_day_differences_use_elapsed_24_hour_periods(spark, tmp_path):
    monday = days_ago(8)
    offsets_s = [
        23 * SECONDS_PER_HOUR,
        25 * SECONDS_PER_HOUR,
        25 * SECONDS_PER_HOUR + DAY_S - 1e-6,
        25 * SECONDS_PER_HOUR + 4 * DAY_S - 1e-6,
    ]
    lines = make_ledger(
        *(
            make_line(age=None, invoice=1, posted_at=utc_timestamp(monday, offset))
            for offset in offsets_s
        )
    )
    features_df = features.timestamp_feature_run(
        spark, write_tables(tmp_path, invoice_lines=lines)
    )
    actual = features_df.orderBy("line_id").toArrow().to_pydict()
    assert actual["previous_purchase_date_product"] == [
        None,
        *(utc_timestamp(monday, offset) for offset in offsets_s[:-1]),
    ]
    assert (actual["time_diff_customer"], actual["reordered"]) == (
        [-1, 0, 0, 3],
        [0, 1, 1, 1],
    )
    assert actual["time_bounds"] == [0.5, 0.5, 0.0, 1.0]
    constant_cols = [
        "total_orders_customer",
        "order_number",
        "days_between_first_last_cxp",
    ]
    assert [
        actual[name][0]
        for name in [*constant_cols, "dow_with_most_orders_per_customer"]
    ] == [4, 1, 4, 0]


def test_date_column_produces_date_based_features(spark, odd_dir):
    actual_df = features.timestamp_feature_run(
        spark, odd_dir, time="invoice_date"
    ).drop("time_bounds", "rating")
    assert_same_rows(
        actual_df,
        run_sql(odd_dir, features_sql.SALES_FEATURE_TABLE).select(actual_df.columns),
    )
    with pytest.raises(ValueError, match="dates or timestamps"):
        features.timestamp_feature_run(spark, odd_dir, time="quantity")


def test_point_in_time_features_do_not_leak_future_data(spark, tmp_path):
    earlier_lines = [
        make_line(1, 20, 7, quantity=1),
        make_line(1, 20, 7, quantity=9),
        make_line(2, 15, 7),
        make_line(1, 10, 7, quantity=2),
    ]
    later_lines = [
        make_line(1, 3, 7, quantity=None),
        make_line(1, 3, 8),
        make_line(2, 1, 7),
    ]
    feature_dfs = []
    for name, lines in {
        "earlier": earlier_lines,
        "all": earlier_lines + later_lines,
    }.items():
        data_dir = write_tables(tmp_path / name, invoice_lines=make_ledger(*lines))
        feature_dfs.append(features.point_in_time_feature_run(spark, data_dir))
    earlier_df, full_df = feature_dfs
    label_col = "days_to_next_purchase"
    assert_same_rows(
        full_df.filter(full_df.invoice_date <= days_ago(10)).drop(label_col),
        earlier_df.drop(label_col),
    )

    checked_cols = [
        "total_orders_product",
        "product_reordered_by_customer_ratio",
        "median_quantity_cxp",
    ]
    checked_cols += [
        "avg_number_of_products_per_customer_order",
        "mean_days_between_trans_customer_product",
        label_col,
    ]
    assert collect_sorted(
        full_df.filter("customer_id = 1 AND product_id = 7"), *checked_cols
    ) == [
        (1, 0.0, 5.0, 2.0, -1.0, 10),
        (3, 0.5, 2.0, 5 / 3, 8 / 3, 7),
        (4, 0.5, 2.0, 9 / 5, 14 / 5, None),
    ]
