"""Jobs that train a model on an earlier period and score a later one."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.functions.dates import midnight_epoch
from orderpulse.models import panel_models, reorder, segments
from orderpulse.models.factors import FactorRecommender
from orderpulse.models.item_similarity import DEFAULT_TOP_K
from orderpulse.models.linear import LinearModel
from orderpulse.models.rating_biases import RatingPredictor
from orderpulse.models.rating_tuning import search_rating_settings
from orderpulse.operators.features.grains import PAIR_KEY, select_purchases
from orderpulse.operators.panel import with_lags
from orderpulse.operators.splits import DEFAULT_SEED, Split
from orderpulse.plans.defaults import (
    CHURN_LABELS_END,
    PANEL_SCORING_START,
    RATINGS_HOLDOUT_START,
    REORDER_CUTOFF,
)
from orderpulse.sources.schemas import RATING_COLUMNS
from orderpulse.sources.scratch import materialize
from orderpulse.sources.tables import OutputFolder, read_table

PANEL_KEY = ("customer_id", "date_to_check")


def churn_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_until: dt.date = CHURN_LABELS_END,
    score_from: dt.date = PANEL_SCORING_START,
    refit: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the churn probability for each customer-month in the scoring period.

    Saves the model as ``cancellation_model``. If ``refit`` is false, scores with the previously saved model.
    """
    features = panel_models.cancellation_features()
    lagged = with_lags(
        read_table(
            spark,
            data_dir,
            "customer_months",
            [*PANEL_KEY, "panel_month", "price", "risk"],
        )
    )
    panel = materialize(
        lagged.withColumns(features).select(*PANEL_KEY, "risk", *features),
        "panel-features",
    )
    month = F.col("date_to_check")
    model_path = OutputFolder(spark, output_dir).path("cancellation_model")
    if refit:
        model = LinearModel.fit_logistic(
            panel.filter(month <= learn_until), list(features), F.col("risk") == 1
        )
        model.save(spark, model_path, "cancellation")
    probability = LinearModel.load(spark, model_path, "cancellation").probability()
    return panel.filter(month >= score_from).select(
        *PANEL_KEY, "risk", probability.alias("probability")
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, *, score_from: dt.date = PANEL_SCORING_START
) -> DataFrame:
    """Forecast revenue from lag features for each customer-month in the scoring period, alongside the actuals."""
    features = panel_models.forecast_features()
    has_history = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy("date_to_check"))
        > 1
    )
    lagged = with_lags(read_table(spark, data_dir, "customer_months")).withColumns(
        features | {"previous_price": F.col("price_lag_1"), "has_history": has_history}
    )
    output_columns = [*PANEL_KEY, "price", "previous_price"]
    panel = materialize(
        lagged.select(*output_columns, "has_history", *features), "panel-features"
    )
    is_holdout = F.col("date_to_check") >= score_from
    model = panel_models.RevenueForecaster.fit(
        panel.filter(~is_holdout), list(features)
    )
    return panel.filter(is_holdout & F.col("has_history")).select(
        *output_columns, model.forecast().alias("forecast")
    )


def reorder_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = REORDER_CUTOFF,
    horizon_days: int = reorder.HORIZON_DAYS,
    refit: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each pair purchased by ``cutoff`` is reordered within ``horizon_days``.

    The model is trained on a snapshot from one horizon earlier, so all labels are known at ``cutoff``. It is
    saved as ``reorder_model``. If ``refit`` is false, scores with the previously saved model.
    """
    history = reorder.BuyingDates.of(
        select_purchases(read_table(spark, data_dir, "invoice_lines"))
    )
    model_path = OutputFolder(spark, output_dir).path("reorder_model")
    if refit:
        train = materialize(
            history.examples(cutoff - dt.timedelta(horizon_days), horizon_days),
            "reorder-examples",
        )
        LinearModel.fit_logistic(train, reorder.FEATURES, F.col("bought_again")).save(
            spark, model_path, "reorder"
        )
    probability = (
        LinearModel.load(spark, model_path, "reorder")
        .probability()
        .alias("probability")
    )
    return history.examples(cutoff, horizon_days).select(
        *PAIR_KEY, "bought_again", probability
    )


def factor_recommender(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    learn_before: dt.date = RATINGS_HOLDOUT_START,
) -> DataFrame:
    """Recommend ``k`` unseen items from latent user and item factors, as a challenger to the item similarity model."""
    return FactorRecommender.fit(
        _split_ratings_by_date(spark, data_dir, learn_before).train
    ).recommend(k)


def rating_predictor(
    spark: SparkSession, data_dir: str, *, learn_before: dt.date = RATINGS_HOLDOUT_START
) -> DataFrame:
    """Train on the ratings before ``learn_before`` and predict the holdout ratings on the same scale."""
    train, test = _split_ratings_by_date(spark, data_dir, learn_before)
    return RatingPredictor.fit(train).predict(test)


def customer_segments(
    spark: SparkSession, data_dir: str, *, count: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster customers into ``count`` segments by recency, order count, distinct products and revenue."""
    measures = segments.compute_customer_measures(
        select_purchases(read_table(spark, data_dir, "invoice_lines"), "price")
    )
    return segments.assign_segments(measures, count, seed)


def rating_weight_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    generations: int = 2,
    population: int = 8,
    k: int = DEFAULT_TOP_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the implicit rating's weights and decay to maximise recommendation quality on later purchases."""
    return search_rating_settings(
        read_table(spark, data_dir, "invoice_lines"), generations, population, k, seed
    )


def _split_ratings_by_date(spark: SparkSession, data_dir: str, day: dt.date) -> Split:
    ratings = read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS).distinct()
    is_train = F.col("epoch_s") < midnight_epoch(F.lit(day))
    return Split(ratings.filter(is_train), ratings.filter(~is_train))
