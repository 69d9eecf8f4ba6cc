"""Jobs that evaluate the recommender on a chronological split, and recommendation lists served by other systems."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.dates import midnight_epoch
from orderpulse.functions.numeric import sum_or_zero
from orderpulse.models.item_similarity import (
    DEFAULT_SETTINGS,
    DEFAULT_TOP_K,
    ItemRecommender,
    RecommenderSettings,
)
from orderpulse.operators import metrics
from orderpulse.operators.splits import SplitSettings
from orderpulse.plans.defaults import SERVED_LISTS_EVAL_START
from orderpulse.sources.schemas import RATING_COLUMNS
from orderpulse.sources.tables import OutputFolder, read_table


def recommender_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    settings: RecommenderSettings = DEFAULT_SETTINGS,
    split: SplitSettings = SplitSettings(),
    refit: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit on the training set (by default each user's earlier ratings) and evaluate the top ``k`` on the test set.

    Saves ``evaluation_model``. With ``refit=False``, evaluates the previously saved model and fails if there is none.
    """
    train, test = split.stored(read_table(spark, data_dir, "ratings"))
    model_path = OutputFolder(spark, output_dir).path("evaluation_model")
    model = (
        ItemRecommender.fit(train, settings, model_path)
        if refit
        else ItemRecommender.load(spark, model_path)
    )
    return metrics.add_cutoff_suffix(model.evaluate(test, k), k)


def recommender_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Compare precision and recall of the three similarity measures, with and without time decay, on one split."""
    train, test = split.stored(read_table(spark, data_dir, "ratings"))
    return metrics.add_cutoff_suffix(
        ItemRecommender.fit(train).compare(test, k).drop("map_at_k", "ndcg_at_k"), k
    )


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[int] = (1, 5, 10),
    since: dt.date = SERVED_LISTS_EVAL_START,
) -> DataFrame:
    """Compute MAP, NDCG, precision and recall of the served lists against the holdout ratings."""
    recommendations = metrics.rank_predictions(
        read_table(spark, data_dir, "served_lists"), max(cutoffs)
    )
    return metrics.compute_ranking_metrics(
        recommendations, _read_holdout_ratings(spark, data_dir, since), cutoffs
    )


def rating_errors(
    spark: SparkSession, data_dir: str, *, since: dt.date = SERVED_LISTS_EVAL_START
) -> DataFrame:
    """Compute error metrics for the served predictions against the holdout ratings."""
    predictions = metrics.deduplicate_predictions(
        read_table(spark, data_dir, "served_lists")
    )
    return metrics.rating_errors(
        predictions, _read_holdout_ratings(spark, data_dir, since)
    )


def hit_report(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    since: dt.date = SERVED_LISTS_EVAL_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Count each user's holdout ratings that match an item on their served list.

    Writes the result to the ``user_hits`` table, and the total user and hit counts to ``hit_totals``.
    """
    recommendations = metrics.rank_predictions(
        read_table(spark, data_dir, "served_lists"), k
    )
    output = OutputFolder(spark, output_dir)
    report = output.publish(
        "user_hits",
        metrics.build_hit_report(
            recommendations, _read_holdout_ratings(spark, data_dir, since)
        ),
    )
    totals = report.agg(
        F.count("*").alias("user_count"),
        sum_or_zero("total_correct").alias("total_correct"),
    )
    output.publish("hit_totals", totals)
    return report


def catalogue_coverage(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Report each catalogue product's popularity and exposure in the served lists, even if never recommended."""
    recommendations = metrics.rank_predictions(
        read_table(spark, data_dir, "served_lists"), k
    )
    products = read_table(spark, data_dir, "products").select(
        "product_id", "product_name"
    )
    return metrics.catalogue_coverage(
        recommendations, read_table(spark, data_dir, "ratings"), products
    )


def _read_holdout_ratings(
    spark: SparkSession, data_dir: str, since: dt.date
) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    return ratings.filter(F.col("epoch_s") >= midnight_epoch(F.lit(since))).distinct()
