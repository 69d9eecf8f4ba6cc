"""Test the item-similarity recommender, its metrics and the item graph against hand-computed and brute-force results."""

import math
import random

import numpy as np
import pytest

from orderpulse.models.item_similarity import ItemRecommender, RecommenderSettings
from orderpulse.models.saving import ModelNotFittedError
from orderpulse.operators import item_graph, metrics
from orderpulse.operators.blocked_scoring import BlockScorer
from orderpulse.operators.fallback import fill_with_popular
from orderpulse.operators.scoring import MAX_MATRIX_ITEMS_SETTING, MatrixScorer
from orderpulse.plans import evaluation, items, items_sql, recommendations
from orderpulse.sources.tables import OutputFolder
from tests.comparing import collect_sorted, run_sql
from tests.tables import DAY_S, make_df

MONTH_S = 30 * DAY_S


@pytest.mark.parametrize(("max_items", "route"), [(3, MatrixScorer), (2, BlockScorer)])
def test_scores_match_hand_computed_values_with_string_ids(
    spark, tmp_path, configure, max_items, route
):
    configure({MAX_MATRIX_ITEMS_SETTING: max_items})
    rows = [
        ("ann", "tea", 0, 4.0),
        ("bo", "tea", MONTH_S, 4.0),
        ("bo", "jam", 2 * MONTH_S, 3.0),
    ]
    rows += [("cy", "jam", 2 * MONTH_S, 1.0), ("cy", "oat", MONTH_S, 2.0)]
    ratings_df = spark.createDataFrame(
        rows * 2, "user_id string, item_id string, epoch_s bigint, rating double"
    )
    ItemRecommender.fit(ratings_df, RecommenderSettings(normalize=False), tmp_path)

    model = ItemRecommender.load(spark, tmp_path)
    assert isinstance(model.scorer, route)
    assert [
        weight
        for *_, weight in collect_sorted(
            model.affinity, "user_id", "item_id", "affinity"
        )
    ] == [1, 3, 2, 1, 1]
    assert collect_sorted(model.recommend(k=1)) == [
        ("ann", 1, "jam", pytest.approx(1 / 3)),
        ("bo", 1, "oat", pytest.approx(3 / 2)),
        ("cy", 1, "tea", pytest.approx(1 / 3)),
    ]


def test_fully_decayed_ratings_produce_no_recommendations(spark):
    far_future_s = 2000 * MONTH_S
    ratings = [
        (1, 10, 0, 5.0),
        (2, 10, 0, 5.0),
        (2, 11, 0, 5.0),
        (3, 11, far_future_s, 5.0),
    ]
    model = ItemRecommender.fit(make_df(spark, "ratings", ratings))
    assert collect_sorted(model.recommend(), "user_id", "item_id") == [(3, 10)]


def test_predict_raises_when_model_is_not_fitted(spark, odd_dir, tmp_path):
    with pytest.raises(ModelNotFittedError, match="fit one first"):
        recommendations.recommender_predict(
            spark, odd_dir, refit=False, output_dir=tmp_path
        )


def test_rejects_unknown_similarity():
    with pytest.raises(ValueError, match="cosine"):
        RecommenderSettings("cosine")


def test_ranking_metrics_match_hand_computed_values(spark):
    rows = [(1, 1, 10), (1, 2, 11), (2, 1, 10), (3, 1, 10)]
    recs_df = spark.createDataFrame(rows, "user_id int, rank int, item_id int")
    ground_truth_df = spark.createDataFrame(
        [(1, 11), (1, 11), (1, 12), (1, 13), (2, 12), (4, 10)],
        "user_id int, item_id int",
    )
    ndcg = (1 / math.log(3)) / (1 / math.log(2) + 1 / math.log(3))
    (actual,) = collect_sorted(
        metrics.compute_ranking_metrics(recs_df, ground_truth_df, [2])
    )
    assert actual == pytest.approx((2, 2, 1 / 12, ndcg / 2, 1 / 4, 1 / 6))
    assert (
        metrics.compute_ranking_metrics(
            recs_df, ground_truth_df, [2], map_over_reachable=True
        )
        .first()
        .map_at_k
        == 1 / 8
    )


def test_popularity_fallback_fills_to_k_unless_candidates_are_exhausted(spark):
    recs_df = spark.createDataFrame(
        [(1, 1, 12, 0.5)], "user_id int, rank int, item_id int, score double"
    )
    seen_df = spark.createDataFrame([(1, 10), (1, 13)], "user_id int, item_id int")
    catalogue_df = spark.createDataFrame(
        [(10, 9), (11, 5), (12, 5), (13, 1)], "item_id int, frequency bigint"
    )
    filled_df = fill_with_popular(
        recs_df,
        spark.createDataFrame([(1,), (2,)], "user_id int"),
        seen_df,
        catalogue_df,
        3,
    )
    assert collect_sorted(filled_df, "user_id", "rank", "item_id") == [
        (1, 1, 12),
        (1, 2, 11),
        (2, 1, 10),
        (2, 2, 11),
        (2, 3, 12),
    ]


def test_recommendation_run_writes_consistent_reports(spark, odd_dir, tmp_path):
    output = OutputFolder(spark, tmp_path)
    recs_pdf = recommendations.recommendation_run(
        spark, odd_dir, k=3, output_dir=tmp_path
    ).toPandas()
    metrics_by_name = dict(output.read("metrics").collect())
    hits_pdf = output.read("customer_hits").toPandas()
    assert metrics_by_name["precision_at_3"] == pytest.approx(
        recs_pdf.hit.sum() / 3 / recs_pdf.customer_id.nunique()
    )
    assert {"map_at_3", "ndcg_at_3", "recall_at_3", "rmse", "mae"} <= set(
        metrics_by_name
    )
    assert hits_pdf.total_recommendations.sum() == len(recs_pdf)
    assert hits_pdf.total_correct.sum() == metrics_by_name["pair_count"] > 0
    assert (
        hits_pdf.total_transactions.sum()
        == output.read("interactions").where("side = 'test'").count()
    )
    assert output.read("input_profile").first().total_columns == 13


def test_hit_report_writes_totals(spark, odd_dir, tmp_path):
    report_pdf = evaluation.hit_report(spark, odd_dir, output_dir=tmp_path).toPandas()
    totals_df = OutputFolder(spark, tmp_path).read("hit_totals")
    assert collect_sorted(totals_df) == [
        (len(report_pdf), report_pdf.total_correct.sum())
    ]


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(3).sample(range(1, 301), 300)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (400, 401)], "item_id int, other_item_id int"
    )
    vertices_df = spark.createDataFrame(
        [(item,) for item in (0, *chain, 400, 401)], "item_id int"
    )
    components_df = (
        item_graph.find_connected_components(vertices_df, edges_df)
        .groupBy("family_id", "family_size")
        .count()
    )
    assert collect_sorted(components_df) == [(0, 1, 1), (1, 300, 300), (400, 2, 2)]


def test_centrality_matches_exact_pagerank(spark, odd_dir):
    actual_pdf = items.item_centrality(spark, odd_dir).orderBy("item_id").toPandas()
    edges_pdf = run_sql(odd_dir, items_sql.SIMILAR_ITEMS_TOP).to_pandas()
    n_items = len(actual_pdf)
    weights = np.zeros((n_items, n_items))
    weights[
        actual_pdf.item_id.searchsorted(edges_pdf.item_id),
        actual_pdf.item_id.searchsorted(edges_pdf.other_item_id),
    ] = edges_pdf.jaccard
    assert list(actual_pdf.in_links) == list((weights > 0).sum(axis=0))

    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(n_items) - 0.85 * transition_matrix.T, np.full(n_items, 0.15 / n_items)
    )
    np.testing.assert_allclose(actual_pdf.centrality, expected, rtol=1e-4)
    assert actual_pdf.centrality.sum() == pytest.approx(1, abs=1e-12)
