"""Jobs that fit the item-similarity recommender and generate recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.labels import MEDIUM_RISK_FROM
from orderpulse.models.item_similarity import (
    DEFAULT_SETTINGS,
    DEFAULT_TOP_K,
    ItemRecommender,
    RecommenderSettings,
)
from orderpulse.operators import affinity, audit, metrics
from orderpulse.operators.affinity import HALF_LIFE_DAYS, USER_ITEM_KEY
from orderpulse.operators.arrays import TIE_TOLERANCE
from orderpulse.operators.fallback import fill_with_popular
from orderpulse.operators.features.grains import CUSTOMER_KEY, select_purchases
from orderpulse.operators.rating import interactions, rate_lines
from orderpulse.operators.rough_scoring import PruningSettings
from orderpulse.operators.skew import limit_task_size, heavy_groups
from orderpulse.operators.splits import SplitSettings, split_train_test
from orderpulse.operators.stored_risk import filter_below_threshold
from orderpulse.sources.schemas import (
    RATING_COLUMNS,
    enforce_schema,
    apply_column_mapping,
)
from orderpulse.sources.scratch import materialize
from orderpulse.sources.tables import (
    OutputFolder,
    read_customer_histories,
    read_raw_table,
    read_table,
)

RAW_SCORE_SETTINGS = RecommenderSettings(normalize=False)
LONG_HALF_LIFE_SETTINGS = RecommenderSettings(half_life_days=180.0, normalize=False)
RELEASE_SPLIT = SplitSettings("chrono", train_share=0.8, by="item")
LEDGER_COLUMN_MAPPING = {"user_id": "customer_id", "item_id": "product_id"}


def user_affinity(
    spark: SparkSession, data_dir: str, *, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Aggregate ratings into an affinity score per user-item pair, with and without time decay."""
    return affinity.compute_user_affinity(
        read_table(spark, data_dir, "ratings"), half_life_days
    )


def recommender_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: RecommenderSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the recommender on all ratings, save it as ``recommender_model``, and return its item similarities."""
    model_path = OutputFolder(spark, output_dir).path("recommender_model")
    ItemRecommender.fit(read_table(spark, data_dir, "ratings"), settings, model_path)
    return ItemRecommender.load(spark, model_path).similarities()


def recommender_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    settings: RecommenderSettings = DEFAULT_SETTINGS,
    refit: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend ``k`` unseen items to every user from the saved ``recommender_model``. Writes ``recommendations``.

    If ``refit`` is false, the job loads a previously saved model with its own settings, and fails if none exists.
    """
    output = OutputFolder(spark, output_dir)
    model_path = output.path("recommender_model")
    if refit:
        model = ItemRecommender.fit(
            read_table(spark, data_dir, "ratings"), settings, model_path
        )
    else:
        model = ItemRecommender.load(spark, model_path)
    return output.publish("recommendations", model.recommend(k=k))


def recommender_release(
    spark: SparkSession,
    data_dir: str,
    *,
    incumbent: RecommenderSettings = RAW_SCORE_SETTINGS,
    challenger: RecommenderSettings = LONG_HALF_LIFE_SETTINGS,
    split: SplitSettings = RELEASE_SPLIT,
    user: str = "user_id",
    item: str = "item_id",
    time: str = "epoch_s",
    rating: str = "rating",
    k: int = DEFAULT_TOP_K,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate challenger and incumbent settings, refit the best on all ratings and publish its recommendations.

    The challenger is promoted only if its NDCG is higher. Saves ``incumbent_model``, ``challenger_model`` and, once
    it is complete, ``released_model``. Writes the tables ``release_metrics`` and ``released_recommendations``.
    """
    column_mapping = dict(zip(RATING_COLUMNS, (user, item, time, rating)))
    ratings_df = enforce_schema(
        apply_column_mapping(
            read_raw_table(spark, data_dir, "ratings"), "ratings", column_mapping
        ),
        "ratings",
    )
    (train_df, test_df), output = split.stored(ratings_df), OutputFolder(
        spark, output_dir
    )
    candidates = {"incumbent": incumbent, "challenger": challenger}
    metric_dfs = []
    for name, settings in candidates.items():
        model = ItemRecommender.fit(train_df, settings, output.path(f"{name}_model"))
        metric_dfs.append(
            model.evaluate(test_df, k).select(F.lit(name).alias("setting"), "*")
        )
    report_df = output.publish("release_metrics", DataFrame.unionByName(*metric_dfs))
    ndcg = dict(report_df.select("setting", "ndcg_at_k").collect())

    should_promote = None not in ndcg.values() and ndcg["challenger"] > ndcg[
        "incumbent"
    ] * (1 + TIE_TOLERANCE)
    best_name = "challenger" if should_promote else "incumbent"
    ItemRecommender.fit(
        ratings_df, candidates[best_name], output.path("released_model")
    )
    recs_df = ItemRecommender.load(spark, output.path("released_model")).recommend(k=k)
    release_columns = {"released": F.lit(best_name)} | {
        f"{name}_ndcg": F.lit(ndcg[name]).cast("double") for name in candidates
    }
    recs_df = recs_df.withColumnRenamed("prediction", "score").withColumns(
        release_columns
    )
    return output.publish("released_recommendations", recs_df)


def recommend_lift_no_decay(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend niche items using lift, which favours rare items, weighted by the user's latest rating of each item."""
    settings = RecommenderSettings("lift", time_decay=False, normalize=False)
    return ItemRecommender.fit(
        read_table(spark, data_dir, "ratings"), settings
    ).recommend(k=k)


def recommend_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    pruning: PruningSettings = PruningSettings(),
) -> DataFrame:
    """Approximate the top ``k`` items using only each user's highest-affinity items and their nearest neighbours."""
    return ItemRecommender.fit(
        read_table(spark, data_dir, "ratings")
    ).recommend_roughly(k, pruning)


def recommend_with_fallback(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend ``k`` items to everyone in ``customers``, padding with popular items if the model returns too few."""
    model = ItemRecommender.fit(
        read_table(spark, data_dir, "ratings"), RAW_SCORE_SETTINGS
    )
    users_df = read_table(spark, data_dir, "customers").select(
        F.col("customer_id").alias("user_id")
    )
    recs_df = materialize(
        model.recommend(users_df, k).withColumnRenamed("prediction", "score"),
        "model-lists",
    )
    return fill_with_popular(
        recs_df, users_df, model.affinity, model.items, k
    ).withColumnRenamed("user_id", "customer_id")


def item_prospects(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` users per item who have not interacted with it, as leads for account managers."""
    return ItemRecommender.fit(read_table(spark, data_dir, "ratings")).prospects(k)


def winback_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = MEDIUM_RISK_FROM,
    k: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend ``k`` new products to each customer with a stored risk below ``threshold``. Writes ``call_list``."""
    at_risk_df = filter_below_threshold(
        read_table(spark, data_dir, "risk_table"), threshold
    )
    min_risk_df = at_risk_df.groupBy(F.col("customer_number").alias("user_id")).agg(
        F.min("risk").alias("risk")
    )
    targets_df = read_table(spark, data_dir, "customers").join(
        min_risk_df, F.col("customer_id") == F.col("user_id")
    )
    offers_df = ItemRecommender.fit(
        read_table(spark, data_dir, "ratings"), RAW_SCORE_SETTINGS
    ).recommend(targets_df, k)
    call_list_df = targets_df.join(offers_df, "user_id").select(
        "customer_id",
        "customer_name",
        "risk",
        "rank",
        "item_id",
        F.col("prediction").alias("score"),
    )
    return OutputFolder(spark, output_dir).publish("call_list", call_list_df)


def recommendation_run(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    settings: RecommenderSettings = DEFAULT_SETTINGS,
    split: SplitSettings = SplitSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend ``k`` new products per customer from invoice lines, and evaluate them on held-out purchases.

    Lines are rated and split. By default ``ledger_model`` is trained on each customer's earliest 70%. Writes the
    tables ``input_profile``, ``interactions``, ``customer_recommendations``, ``metrics`` and ``customer_hits``.
    Returns the recommendations, where ``hit`` flags a product that the customer bought in the test set.
    """
    lines_df = read_table(spark, data_dir, "invoice_lines")
    output = OutputFolder(spark, output_dir)
    heavy_customers = heavy_groups(select_purchases(lines_df), CUSTOMER_KEY)
    with limit_task_size(spark, heavy_customers.n_rows):
        ratings_df = interactions(
            rate_lines(
                read_customer_histories(spark, data_dir),
                heavy_customers=heavy_customers,
            )
        )
        split_df = split.sides(ratings_df, heavy_customers)
        train_df, test_df = split_train_test(
            output.publish("interactions", split_df, partition_by=["side"])
        )

        ground_truth_df = test_df.select(
            *USER_ITEM_KEY, F.lit(True).alias("hit")
        ).distinct()
        recs_df = ItemRecommender.fit(
            train_df, settings, output.path("ledger_model")
        ).recommend(test_df, k)
        recs_df = (
            recs_df.join(ground_truth_df, list(USER_ITEM_KEY), "left")
            .fillna({"hit": False})
            .select(*recs_df.columns, "hit")
        )
        customer_recs_df = output.publish(
            "customer_recommendations",
            recs_df.withColumnsRenamed(LEDGER_COLUMN_MAPPING),
        )

        recs_df = customer_recs_df.toDF(*recs_df.columns)
        output.publish_all(
            {
                "input_profile": audit.profile_lines(lines_df),
                "metrics": metrics.build_scorecard(recs_df, test_df, k),
                "customer_hits": metrics.build_hit_report(
                    recs_df, test_df
                ).withColumnsRenamed(LEDGER_COLUMN_MAPPING),
            }
        )
    return customer_recs_df
