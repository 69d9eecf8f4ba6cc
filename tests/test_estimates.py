"""Check that approximate results are within their documented error bounds of the exact results."""

import math

import pytest

from orderpulse.models.item_similarity import ItemRecommender
from orderpulse.operators.rough_scoring import PruningSettings
from orderpulse.operators.scoring import MAX_MATRIX_ITEMS_SETTING
from orderpulse.operators.sketches import (
    estimate_monthly_profile,
    find_similar_items_lsh,
)
from orderpulse.plans import estimates, recommendations
from orderpulse.plans.features_sql import PURCHASES
from orderpulse.plans.items_sql import similarities
from orderpulse.plans.recommendations_sql import top_k_unseen_sql, scores
from orderpulse.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate, exact, rel_tol: float, abs_tol: int):
    return (estimate - exact).abs() <= (rel_tol * exact).clip(lower=abs_tol)


def test_monthly_profile(spark, data_dir):
    sql = """
    SELECT * FROM found FULL JOIN (
        SELECT period, count(*) AS lines, count(DISTINCT customer_id) AS customers,
               count(DISTINCT product_id) AS products, count(DISTINCT invoice) AS invoices
        FROM (SELECT *, unnest(['all', coalesce(strftime(invoice_date, '%Y-%m'), 'undated')]) AS period
              FROM invoice_lines)
        GROUP BY ALL) USING (period)"""
    periods = run_sql(
        data_dir, sql, found=estimates.sales_profile_approx(spark, data_dir)
    ).to_pandas()
    assert (periods.line_count == periods.lines).all()
    for entity in ("customer", "product", "invoice"):
        assert is_close(
            periods[f"{entity}_count"], periods[f"{entity}s"], 0.05, 2
        ).all()


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, large_dir):
    lines = read_table(spark, large_dir, "invoice_lines")
    baseline = estimate_monthly_profile(lines)
    with_duplicates = estimate_monthly_profile(lines.union(lines).repartition(5))
    assert_same_rows(
        with_duplicates, baseline.withColumn("line_count", 2 * baseline.line_count)
    )


def test_rolling_reach(spark, data_dir):
    sql = f"""
    SELECT * FROM found FULL JOIN (
        SELECT DISTINCT product_id, last_day(invoice_date) AS month_end,
               count(*) OVER (PARTITION BY product_id, last_day(invoice_date)) AS lines,
               count(DISTINCT customer_id) OVER (
                   PARTITION BY product_id ORDER BY 12 * year(invoice_date) + month(invoice_date) RANGE 11 PRECEDING
               ) AS customers
        FROM {PURCHASES}) USING (product_id, month_end)"""
    monthly_reach = run_sql(
        data_dir, sql, found=estimates.product_reach_approx(spark, data_dir)
    ).to_pandas()
    assert (monthly_reach.line_count == monthly_reach.lines).all()
    assert is_close(monthly_reach.reach, monthly_reach.customers, 0.05, 2).all()


def test_gap_quartiles(spark, data_dir):
    sql = f"""
    SELECT * FROM found FULL JOIN (
        SELECT product_id, list(gap ORDER BY gap) AS gaps
        FROM (SELECT product_id, invoice_date - lag(invoice_date) OVER (
                         PARTITION BY customer_id, product_id ORDER BY invoice_date) AS gap
              FROM {PURCHASES})
        WHERE gap > 0 GROUP BY ALL) USING (product_id)"""
    for row in run_sql(
        data_dir, sql, found=estimates.product_gap_fence_approx(spark, data_dir)
    ).to_pylist():
        gaps, count = row["gaps"], row["gap_count"]
        assert count == len(gaps)
        assert row["upper_fence"] == row["q3"] + 1.5 * (row["q3"] - row["q1"])
        for column, quantile in (("q1", 0.25), ("median_gap", 0.5), ("q3", 0.75)):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert gaps[min_rank - 1] <= row[column] <= gaps[max_rank - 1]


def test_approx_similarity_finds_high_jaccard_pairs(spark, data_dir):
    actual = estimates.similar_items_approx(spark, data_dir)
    sql = f"""
    SELECT found.jaccard AS estimate, coalesce(exact.jaccard, 0) AS truth
    FROM found FULL JOIN (FROM {similarities("ratings")} WHERE item_id < other_item_id) exact
    USING (item_id, other_item_id)"""
    pairs = run_sql(data_dir, sql, found=actual).to_pandas()
    retrieved_pairs = pairs.dropna()
    assert pairs[pairs.truth >= 0.35].estimate.notna().mean() >= 0.97
    assert retrieved_pairs.truth.min() >= 0.2
    assert (retrieved_pairs.estimate - retrieved_pairs.truth).abs().max() <= 0.1


def test_lsh_handles_user_counts_above_sketch_capacity(spark):
    ratings = spark.range(60_000).selectExpr(
        "id div 20000 AS item_id", "id - id div 20000 * 12000 AS user_id"
    )
    actual = find_similar_items_lsh(ratings.coalesce(1)).toArrow()
    expected_jaccard = pytest.approx(3 / 7, abs=0.05)
    assert sorted(zip(*actual.to_pydict().values())) == [
        (0, 1, expected_jaccard),
        (1, 2, expected_jaccard),
    ]
    assert_same_rows(
        find_similar_items_lsh(ratings.repartition(5)), actual, tolerance=0
    )


def test_approx_recommendations_have_near_optimal_scores(spark, data_dir):
    sql = f"""
    WITH scored AS MATERIALIZED {scores("ratings")}
    SELECT coalesce(reached, 0) / possible AS quality, valid
    FROM (SELECT user_id, sum(score) AS possible FROM {top_k_unseen_sql("scored")} GROUP BY ALL)
    FULL JOIN (SELECT user_id, sum(score) AS reached,
                      bool_and(seen IS FALSE AND estimate > 0) AND max(rank) = count(DISTINCT item_id) AS valid
               FROM found LEFT JOIN scored USING (user_id, item_id) GROUP BY ALL) USING (user_id)"""
    user_metrics = run_sql(
        data_dir, sql, found=recommendations.recommend_approx(spark, data_dir)
    ).to_pandas()
    assert user_metrics.valid.dropna().all()
    assert user_metrics.quality.mean() >= 0.98


def test_approx_recommendations_match_across_scoring_strategies(
    spark, odd_dir, configure
):
    model = ItemRecommender.fit(read_table(spark, odd_dir, "ratings"))
    pruning = PruningSettings(neighbours=6, faded=0.5)
    expected = model.recommend_roughly(4, pruning).toArrow()
    for max_matrix_items in (20, 0):
        configure({MAX_MATRIX_ITEMS_SETTING: max_matrix_items})
        assert_same_rows(model.recommend_roughly(4, pruning), expected)
