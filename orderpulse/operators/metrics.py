"""Metrics for evaluating recommendations and predicted ratings against held-out user interactions."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numeric import array_sum, nan_to_null
from orderpulse.operators.affinity import USER_ITEM_KEY
from orderpulse.operators.ordering import top_k
from orderpulse.operators.skew import attach

RANKING_METRICS = ("map", "ndcg", "precision", "recall")


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Return the highest ``prediction`` for each user and item, ignoring nulls and NaNs."""
    valid_df = predictions.filter(nan_to_null("prediction").isNotNull())
    return valid_df.groupBy(*USER_ITEM_KEY).agg(F.max("prediction").alias("prediction"))


def rank_predictions(predictions: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` predicted items with their ``rank``, breaking ties by ascending item id."""
    return top_k(
        deduplicate_predictions(predictions),
        ["user_id"],
        [F.desc("prediction"), "item_id"],
        k,
    )


def compute_ranking_metrics(
    recommendations: DataFrame,
    ground_truth: DataFrame,
    cutoffs: Sequence[int],
    *,
    by: Sequence[str] = (),
    variants: Sequence[tuple] = ((),),
    map_over_reachable: bool = False,
) -> DataFrame:
    """Compute MAP, NDCG, precision and recall at each cutoff ``k``.

    Metrics are averaged over users who have both recommendations and relevant items. Ranks start at 1.
    Average precision is divided by the user's relevant item count, capped at ``k`` if ``map_over_reachable``
    is set. To evaluate several variants at once, pass their values of the ``by`` columns as ``variants``.
    Every variant and cutoff gets a row, even if no users qualify.
    """
    relevant_items = ground_truth.select(
        *USER_ITEM_KEY, F.lit(True).alias("_true")
    ).distinct()
    hit_ranks = F.sort_array(F.collect_list(F.when(F.col("_true"), F.col("rank"))))
    user_hits = (
        recommendations.filter(F.col("rank") <= max(cutoffs))
        .join(relevant_items, list(USER_ITEM_KEY), "left")
        .filter(F.col("_true") | (F.col("rank") == 1))
        .groupBy(*by, "user_id")
        .agg(hit_ranks.alias("_ranks"))
        .join(
            relevant_items.groupBy("user_id").agg(F.count("*").alias("_wanted")),
            "user_id",
        )
    )
    # A placeholder row with a null user keeps each variant in the output without affecting any aggregate.
    placeholders = [F.struct(*map(F.lit, variant), F.lit(None)) for variant in variants]
    placeholders = (
        recommendations.sparkSession.range(1, numPartitions=1)
        .select(F.inline(F.array(*placeholders)))
        .toDF(*by, "user_id")
    )
    user_hits = user_hits.unionByName(placeholders, allowMissingColumns=True)

    k, n_relevant = F.col("k"), F.col("_wanted")
    hits = F.filter("_ranks", lambda rank: rank <= k)
    max_hits = F.least(n_relevant, k)
    precision_sum = array_sum(
        F.transform(hits, lambda rank, hit_index: (hit_index + 1) / rank)
    )
    dcg = array_sum(F.transform(hits, lambda rank: 1 / F.log1p(rank)))
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log1p(rank) for rank in range(1, max(cutoffs) + 1)))
    )
    return (
        user_hits.withColumn("k", F.explode(F.lit(sorted(set(cutoffs)))))
        .groupBy(*by, "k")
        .agg(
            F.count("user_id").alias("user_count"),
            F.avg(
                precision_sum / (max_hits if map_over_reachable else n_relevant)
            ).alias("map_at_k"),
            F.avg(dcg / F.element_at(ideal_dcgs, max_hits.cast("int"))).alias(
                "ndcg_at_k"
            ),
            F.avg(F.array_size(hits) / k).alias("precision_at_k"),
            F.avg(F.array_size(hits) / n_relevant).alias("recall_at_k"),
        )
    )


def add_cutoff_suffix(metrics: DataFrame, k: int) -> DataFrame:
    """Rename single-cutoff metric columns to include the cutoff, such as ``map_at_10``, and drop ``k``."""
    return metrics.withColumnsRenamed(
        {f"{name}_at_k": f"{name}_at_{k}" for name in RANKING_METRICS}
    ).drop("k")


def rating_errors(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return one row of RMSE, MAE, R squared and explained variance over the ratings that have a prediction."""
    valid_predictions = predictions.select(*USER_ITEM_KEY, "prediction").filter(
        F.col("prediction").isNotNull()
    )
    error = F.col("rating") - F.col("prediction")
    variance = F.when(F.min("rating") < F.max("rating"), F.var_pop("rating"))
    return attach(ground_truth, valid_predictions, USER_ITEM_KEY, "inner").agg(
        F.count("*").alias("pair_count"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        (1 - F.try_divide(F.avg(error * error), variance)).alias("r_squared"),
        (1 - F.try_divide(F.var_pop(error), variance)).alias("explained_variance"),
    )


def build_scorecard(
    recommendations: DataFrame, ground_truth: DataFrame, k: int
) -> DataFrame:
    """Return the ranking metrics at ``k`` and the rating errors as rows of ``metric`` and ``value``."""
    ranking = add_cutoff_suffix(
        compute_ranking_metrics(recommendations, ground_truth, [k]), k
    )
    errors = rating_errors(recommendations, ground_truth)
    return ranking.unpivot([], None, "metric", "value").unionByName(
        errors.unpivot([], None, "metric", "value")
    )


def build_hit_report(recommendations: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Count transactions, recommendations and correctly predicted transactions for each user in the ground truth."""
    relevant_items = ground_truth.groupBy(*USER_ITEM_KEY).agg(
        F.count("*").alias("_rows")
    )
    is_recommended = F.col("rank").isNotNull()
    return (
        relevant_items.join(
            recommendations.select(*USER_ITEM_KEY, "rank"), list(USER_ITEM_KEY), "full"
        )
        .fillna({"_rows": 0})
        .groupBy("user_id")
        .agg(
            F.sum("_rows").alias("total_transactions"),
            F.count_if(is_recommended).alias("total_recommendations"),
            F.sum(F.when(is_recommended, F.col("_rows")).otherwise(0)).alias(
                "total_correct"
            ),
        )
        .filter(F.col("total_transactions") > 0)
    )


def catalogue_coverage(
    recommendations: DataFrame, ratings: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each product's recommendation count, mean rank, share of all recommendations and distinct rater count."""
    product_id = F.col("item_id").alias("product_id")
    exposure = recommendations.groupBy(product_id).agg(
        F.count("*").alias("listed_users"), F.avg("rank").alias("mean_rank")
    )
    rater_counts = ratings.groupBy(product_id).agg(
        F.count_distinct("user_id").alias("rating_users")
    )
    total_recommendations = exposure.agg(F.sum("listed_users")).scalar()
    coverage = products.join(exposure, "product_id", "left").join(
        rater_counts, "product_id", "left"
    )
    return coverage.fillna({"listed_users": 0, "rating_users": 0}).select(
        *products.columns,
        "listed_users",
        "mean_rank",
        F.try_divide(F.col("listed_users"), total_recommendations).alias(
            "exposure_share"
        ),
        "rating_users",
    )
