"""Predict ratings as the global mean plus user, item and user-item biases."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numeric import clip, or_zero, weighted_mean
from orderpulse.operators.affinity import USER_ITEM_KEY
from orderpulse.operators.skew import attach
from orderpulse.sources.scratch import materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

# Regularisation pseudo-count: each bias shrinks towards 0 as if it had this many extra ratings with zero residual.
PRIOR_RATINGS = 2.0


@dataclass(frozen=True)
class RatingPredictor:
    """A fitted bias model: the training mean and the ``user_bias``, ``item_bias`` and ``pair_bias`` tables."""

    mean: float
    users: DataFrame
    items: DataFrame
    pairs: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, num_iterations: int = 3) -> "RatingPredictor":
        """Fit user and item biases by alternating least squares, then fit pair biases on the residuals."""
        pairs = ratings.groupBy(*USER_ITEM_KEY).agg(
            F.count("*").alias("ratings"), F.avg("rating").alias("rating")
        )
        pairs = materialize(pairs, "pair-ratings")
        mean = pairs.agg(weighted_mean(F.col("rating"), F.col("ratings"))).first()[0]
        mean = (LOWEST_RATING + HIGHEST_RATING) / 2 if mean is None else mean
        deviation = F.col("rating") - mean

        with_item_bias = pairs.withColumn("item_bias", F.lit(0.0))
        for _ in range(num_iterations):
            users = with_item_bias.groupBy("user_id").agg(
                _regularised_mean(deviation - F.col("item_bias")).alias("user_bias")
            )
            users = materialize(users, "user-biases")
            with_user_bias = attach(pairs, users, ["user_id"])
            items = with_user_bias.groupBy("item_id").agg(
                _regularised_mean(deviation - F.col("user_bias")).alias("item_bias")
            )
            items = materialize(items, "item-biases")
            with_item_bias = attach(pairs, items, ["item_id"])

        residual = deviation - F.col("user_bias") - F.col("item_bias")
        pair_bias = residual * F.col("ratings") / (F.col("ratings") + PRIOR_RATINGS)
        pair_biases = attach(with_item_bias, users, ["user_id"]).select(
            *USER_ITEM_KEY, pair_bias.alias("pair_bias")
        )
        return cls(mean, users, items, pair_biases)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` for each row's user and item. Biases default to 0 for keys not seen in training."""
        joined_df = attach(
            attach(attach(df, self.pairs, USER_ITEM_KEY), self.users, ["user_id"]),
            self.items,
            ["item_id"],
        )
        prediction = (
            self.mean
            + or_zero("user_bias")
            + or_zero("item_bias")
            + or_zero("pair_bias")
        )
        return joined_df.select(
            *df.columns,
            clip(prediction, LOWEST_RATING, HIGHEST_RATING).alias("prediction")
        )


def _regularised_mean(residual: Column) -> Column:
    return F.sum(residual * F.col("ratings")) / (F.sum("ratings") + PRIOR_RATINGS)
