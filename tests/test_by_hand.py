"""Check job outputs against manually calculated values for a ledger of six invoice lines and five ratings."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderpulse.cli import discover_jobs
from tests.comparing import collect_sorted
from tests.tables import (
    NAN,
    TODAY,
    days_ago,
    make_ledger,
    make_line,
    utc_timestamp,
    write_tables,
)

NOW_S = int(utc_timestamp(TODAY).timestamp())

INPUT_TABLES = {
    "invoice_lines": make_ledger(
        make_line(1, 100, 1, quantity=2),
        make_line(1, 100, 2),
        make_line(1, 90, 1, quantity=4),
        make_line(1, 60, 1, quantity=12),
        make_line(2, 95, 1),
        make_line(2, 0, 2),
    ),
    "customers": [(1, "one"), (2, "two")],
    "products": [(1, "sold"), (10, "rated")],
    "risk_table": [(1, 1, 1.5), (2, 2, 0.1)],
    # The Jaccard index is 1/3 for items 10 and 11, and 1/2 for 10 and 12. Their lift is 1/4 and 1/2.
    "ratings": [
        (1, 10, NOW_S, 4),
        (1, 11, NOW_S, 2),
        (2, 10, NOW_S, 1),
        (2, 12, NOW_S, 5),
        (3, 11, NOW_S, 3),
    ],
    "served_lists": [
        (1, 10, 3.0, utc_timestamp(TODAY)),
        (1, 11, 2.0, utc_timestamp(TODAY)),
        (2, 12, NAN, utc_timestamp(TODAY)),
    ],
}

JOB_OPTIONS = {
    "churn_backtest": {"cutoff": days_ago(60)},
    "line_dayorder_differences": {"measure": "quantity"},
}


def expected_preference_score(
    order_count: int, reorder_ratio: float, mean_gap: float, reordered_share: float
) -> float:
    frequency = math.log(1 + order_count) / math.log(51)
    return 5 * (
        0.3 * frequency
        + 0.3 * reorder_ratio
        + 0.2 * (1 - mean_gap / 100)
        + 0.2 * reordered_share
    )


def fallback_blend(is_repeated_pair: int, gap: int) -> float:
    """Return the expected raw blended score.

    Only the first customer-product pair has multiple dates and a mean quantity above 1. Gaps range from -1 to 95 days.
    """
    recency = (math.exp(-gap / 60) - math.exp(-95 / 60)) / (
        math.exp(1 / 60) - math.exp(-95 / 60)
    )
    return (0.4 + 0.11) * is_repeated_pair + 0.21 * recency


EXPECTED = {
    "bought_together": {
        "product_id": [1],
        "other_product_id": [2],
        "jaccard": [1 / 5],
        "lift": [1 / 8],
    },
    "similar_items_top": {
        "item_id": [10, 10, 11, 12],
        "rank": [1, 2, 1, 1],
        "other_item_id": [12, 11, 10, 10],
        "jaccard": [1 / 2, 1 / 3, 1 / 3, 1 / 2],
    },
    "line_dayorder_differences": {
        "line_id": [1, 2, 3, 4, 5, 6],
        "quantity_sum_per_dayorder": [3, 3, 4, 12, 1, 1],
        "quantity_max_difference": [None, None, 2, 8, None, 0],
        "quantity_median_difference": [None, None, 2.5, 8, None, 0],
        "time_difference": [None, None, 10, 30, None, 95],
    },
    "rating_with_fallbacks": {
        "line_id": [1, 2, 3, 4, 5, 6],
        "score_monetary": [0] * 6,
        "combined_raw": list(
            map(fallback_blend, [1, 0, 1, 1, 0, 0], [-1, -1, 10, 30, -1, 95])
        ),
        "rating": [5.0, 2.167, 4.755, 4.41, 2.167, 1.0],
    },
    "line_time_features": {
        "line_id": [1, 2, 3, 4, 5, 6],
        "time_diff_customer": [-1, -1, 10, 30, -1, 95],
        "time_diff_customer_product": [-1, -1, 10, 30, -1, -1],
        "time_diff_product": [-1, -1, 5, 30, 5, 100],
        "reordered": [0, 0, 1, 1, 0, 0],
    },
    "line_seasonality": {
        "line_id": [1, 2, 3, 4, 5, 6],
        "total_orders_in_quarter": [1, 1, 2, 2, 1, 1],
        "mean_ratio_in_quarter_customer": [5 / 9, 1 / 3, 5 / 9, 5 / 9, 1 / 2, 1 / 2],
        "orders_ratio_in_quarter_cxp": [1 / 3, 1, 2 / 3, 2 / 3, 1, 1],
        "orders_ratio_in_month": [1 / 3, 1 / 3, 1 / 3, 1 / 3, 1 / 2, 1 / 2],
    },
    "pair_date_spans": {
        "customer_id": [1, 1, 2, 2],
        "product_id": [1, 2, 1, 2],
        "days_between_first_last_customer": [40, 40, 95, 95],
        "days_between_first_last_cxp": [40, 0, 0, 0],
        "days_between_first_last_product": [40, 100, 40, 100],
        "total_transaction_dates_product": [4, 2, 4, 2],
    },
    "pair_reorder_features": {
        "customer_id": [1, 1, 2, 2],
        "product_id": [1, 2, 1, 2],
        "cxp_first_order_number": [1, 1, 1, 2],
        "order_range": [3, 3, 2, 1],
        "uxp_reorder_ratio": [1, 1 / 3, 1 / 2, 1],
        "mean_quantity_cxp": [6, 1, 1, 1],
        "median_quantity_cxp": [4, 1, 1, 1],
    },
    "customer_gap_statistics": {
        "customer_id": [1, 2],
        "median_days_between_trans_customer": [4.5, 47],
        "std_days_between_trans_customer": [math.sqrt(641 / 3), math.sqrt(4608)],
        "mean_days_between_trans_product": [8.25, 52.5],
        "max_days_between_trans_customer_product": [30, -1],
    },
    "customer_reorder_by_flag": {
        "customer_id": [1, 1, 2],
        "reorder_flag": [0, 1, 0],
        "total_not_reordered_customer": [1, 0, 2],
        "total_reordered_customer": [0, 1, 0],
    },
    "product_reorder_summary": {
        "product_id": [1, 2],
        "total_orders_product": [4, 2],
        "total_not_reordered_product": [1, 2],
        "product_reordered_by_customer_ratio": [0.5, 0],
    },
    "product_reorder_statistics": {
        "product_id": [1, 2],
        "mean_uxp_reorder_ratio_for_product": [7 / 8, 2 / 3],
        "mean_cxp_times_bought_for_product": [2.5, 1],
        "median_order_range_for_product": [3, 2],
    },
    "sales_feature_table": {
        "line_id": [1, 2, 3, 4, 5, 6],
        "order_number_back": [3, 3, 2, 1, 2, 1],
        "avg_number_of_products_per_customer_order": [1.5, 1.5, 1.5, 1.5, 1, 1],
        "preference_score": [
            expected_preference_score(3, 1, 9.5, 0.5),
            expected_preference_score(1, 1 / 3, 9.5, 0.5),
            *[expected_preference_score(3, 1, 9.5, 0.5)] * 2,
            expected_preference_score(1, 1 / 2, -1, 0),
            expected_preference_score(1, 1, -1, 0),
        ],
    },
    "sales_feature_table_fanout": {
        "line_id": [1, 1, 2, 2, 3, 3, 4, 4, 5, 6],
        "reorder_flag": [0, 1] * 4 + [0, 0],
        "customer_reordered_product_ratio": [0, 0.5] * 4 + [0, 0],
        "mean_uxp_reorder_ratio_for_product": [13 / 14] * 2
        + [5 / 9] * 2
        + [13 / 14] * 5
        + [5 / 9],
        "std_days_between_trans_customer": [math.sqrt(1282 / 7)] * 8
        + [math.sqrt(4608)] * 2,
    },
    "reorders_overdue": {
        "customer_id": [1],
        "product_id": [1],
        "mean_gap": [20],
        "days_since_last": [60],
    },
    "gap_upper_fence": {
        "customer_id": [1, 2],
        "q1": [15, 95],
        "q3": [25, 95],
        "upper_fence": [40, 95],
    },
    "widened_bounds": {
        "customer_id": [1, 2],
        "time_bounds": [30, 95],
        "churn": [-1, 1],
    },
    "churn_backtest": {
        "churn": [-1, 1],
        "customer_count": [1, 1],
        "return_rate": [1, 0],
    },
    "risk_with_churn": {"customer_id": [1, 2], "churn": [-1, 0], "risk": [0.4, 0.6]},
    "manager_revenue_at_risk": {
        "band": ["high_risk", "low_risk"],
        "revenue": [20, 40],
        "customer_share": [0.5, 0.5],
    },
    "sales_quality_audit": {
        "failed_lines": [0] * 9 + [2],
        "failed_share": [0] * 9 + [1 / 3],
    },
    "recommender_predict": {
        "user_id": [1, 2, 3],
        "item_id": [12, 11, 10],
        "prediction": [1 + 36 / 37, 1, 1.8],
    },
    "recommend_lift_no_decay": {
        "user_id": [1, 2, 3],
        "item_id": [12, 11, 10],
        "prediction": [2, 0.25, 0.75],
    },
    "item_prospects": {
        "item_id": [10, 11, 12],
        "user_id": [3, 2, 1],
        "score": [1, 1 / 3, 2],
    },
    "winback_offers": {"customer_name": ["two"], "item_id": [11], "score": [1 / 3]},
    "rating_errors": {
        "rmse": [math.sqrt(0.5)],
        "mae": [0.5],
        "r_squared": [0.5],
        "explained_variance": [0.75],
    },
    "catalogue_coverage": {
        "product_id": [1, 10],
        "exposure_share": [0, 0.5],
        "rating_users": [0, 2],
    },
    "split_chrono_by_item": {
        "user_id": [1, 1, 2, 2, 3],
        "item_id": [10, 11, 10, 12, 11],
        "side": ["train", "train", "test", "train", "unknown_user"],
    },
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future of each job's output rows. Small jobs spend most of their time waiting, so run them concurrently."""
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), **INPUT_TABLES)

    def run_job(name: str) -> list[tuple]:
        return collect_sorted(
            discover_jobs()[name](spark, data_dir, **JOB_OPTIONS.get(name, {})),
            *EXPECTED[name]
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_values(results, name):
    actual = dict(zip(EXPECTED[name], map(list, zip(*results[name].result()))))
    assert actual == {
        column: pytest.approx(values) for column, values in EXPECTED[name].items()
    }


def test_recommender_comparison_recalls_half_of_held_out_items_for_all_settings(
    spark, tmp_path
):
    histories = {1: (10, 11, 12), 2: (10, 12, 13)}
    ratings = [
        (user, item, epoch_s, 3.0)
        for user, items in histories.items()
        for epoch_s, item in enumerate(items)
    ]
    comparison = discover_jobs()["recommender_comparison"](
        spark, write_tables(tmp_path, ratings=ratings)
    )
    assert (
        collect_sorted(comparison, "user_count", "precision_at_10", "recall_at_10")
        == [(2, 0.05, 0.5)] * 6
    )
