"""Jobs that derive implicit ratings from invoice lines and split ratings into train and test sets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import rating, splits
from orderpulse.operators.features.grains import PAIR_KEY
from orderpulse.operators.splits import DEFAULT_SEED, TRAIN_SHARES
from orderpulse.sources.schemas import RATING_COLUMNS
from orderpulse.sources.scratch import materialize
from orderpulse.sources.tables import OutputFolder, read_customer_histories, read_table

# Without the reorder and activity signals, frequency and monetary value get higher weights and recency decays slower.
FALLBACK_WEIGHTS = {"freq": 0.4, "monetary": 0.2}
FALLBACK_DECAY_DAYS = 60.0


def implicit_rating(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] = rating.DEFAULT_WEIGHTS,
    decay_days: float = rating.DEFAULT_DECAY_DAYS,
) -> DataFrame:
    """Compute a 1-5 rating per invoice line from seven weighted signals, and include each signal's score."""
    rated_df = rating.rate_lines(
        read_customer_histories(spark, data_dir), weights, decay_days
    )
    return rated_df.select(
        "line_id", *PAIR_KEY, *rating.SCORE_COLUMNS.values(), "combined_raw", "rating"
    )


def rating_with_fallbacks(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] = FALLBACK_WEIGHTS,
    decay_days: float = FALLBACK_DECAY_DAYS,
) -> DataFrame:
    """Rate invoice lines using fallback features instead of margins, line quantities and order counts."""
    features_df = rating.substitute_features(read_customer_histories(spark, data_dir))
    rated_df = rating.with_implicit_rating(features_df, weights, decay_days)
    return rated_df.select(
        "line_id",
        "score_freq",
        "score_recency",
        "score_quantity",
        "score_monetary",
        "combined_raw",
        "rating",
    )


def rated_interactions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the ``ratings`` table from invoice lines, so that every recommender job can run on the ledger."""
    rated_df = rating.rate_lines(read_customer_histories(spark, data_dir))
    return OutputFolder(spark, output_dir).publish(
        "ratings", rating.interactions(rated_df).distinct()
    )


def split_chrono_by_user(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_SHARES["chrono"],
    output_dir: str | None = None,
) -> DataFrame:
    """Split ratings chronologically per user, training on the earliest. Writes ``split``, partitioned by ``side``."""
    split_df = splits.assign_split(
        read_table(spark, data_dir, "ratings"), "chrono", train_share
    )
    return _publish_split(split_df.select(*RATING_COLUMNS, "side"), output_dir)


def split_chrono_by_item(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_SHARES["chrono"],
    output_dir: str | None = None,
) -> DataFrame:
    """Split ratings chronologically per item, training on the earliest. Writes ``split``, partitioned by ``side``.

    Cold-start users (absent from the training set) cannot be scored, so their rows are labelled ``unknown_user``.
    """
    split_df = splits.assign_split(
        read_table(spark, data_dir, "ratings"), "chrono", train_share, by="item"
    )
    split_df = materialize(split_df.select(*RATING_COLUMNS, "side"), "split")
    return _publish_split(splits.mark_unknown_users(split_df), output_dir)


def split_random(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_SHARES["random"],
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Split ratings randomly, reproducibly for a given seed. Writes ``split``, partitioned by ``side``."""
    split_df = splits.assign_split(
        read_table(spark, data_dir, "ratings"), "random", train_share, seed=seed
    )
    return _publish_split(split_df, output_dir)


def split_stratified(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_SHARES["stratified"],
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Split ratings randomly, stratified by user. Writes ``split``, partitioned by ``side``."""
    split_df = splits.assign_split(
        read_table(spark, data_dir, "ratings"), "stratified", train_share, seed=seed
    )
    count_columns = [
        F.col("group_rows").alias("user_rows"),
        F.col("group_train_rows").alias("user_train_rows"),
    ]
    return _publish_split(
        split_df.select(*RATING_COLUMNS, "side", *count_columns), output_dir
    )


def _publish_split(split_df: DataFrame, output_dir: str | None) -> DataFrame:
    return OutputFolder(split_df.sparkSession, output_dir).publish(
        "split", split_df, partition_by=["side"]
    )
