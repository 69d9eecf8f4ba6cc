"""User-item affinity: aggregate a user's ratings of an item into a single weight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.dates import SECONDS_PER_DAY
from orderpulse.functions.numeric import half_life_decay
from orderpulse.sources.schemas import RATING_COLUMNS

USER_ITEM_KEY = ("user_id", "item_id")
HALF_LIFE_DAYS = 30.0


def time_decay_weight(
    as_of_s: Column, rated_at_s: Column, half_life_days: float = HALF_LIFE_DAYS
) -> Column:
    """Return the time-decay weight at ``as_of_s`` of a rating given at ``rated_at_s``, both in epoch seconds."""
    return half_life_decay(as_of_s - rated_at_s, half_life_days * SECONDS_PER_DAY)


def compute_user_affinity(
    ratings: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Aggregate deduplicated ratings per user and item, as of the latest timestamp in the dataset.

    ``affinity`` is the time-decayed sum of the ratings, ``unit_affinity`` is the same sum with every rating
    set to 1, and ``latest_rating`` is the most recent rating, with timestamp ties broken by highest rating.
    """
    as_of_s = ratings.agg(F.max("epoch_s")).scalar()
    weighted_df = ratings.select(*RATING_COLUMNS).distinct()
    weighted_df = weighted_df.withColumn(
        "_weight", time_decay_weight(as_of_s, F.col("epoch_s"), half_life_days)
    )
    return weighted_df.groupBy(*USER_ITEM_KEY).agg(
        F.sum(F.col("rating") * F.col("_weight")).alias("affinity"),
        F.sum("_weight").alias("unit_affinity"),
        F.max(F.struct("epoch_s", "rating"))["rating"].alias("latest_rating"),
    )


def count_item_frequencies(interactions: DataFrame) -> DataFrame:
    """Count rows per item as ``frequency``. This is the user count if the rows are distinct user-item pairs."""
    return interactions.groupBy("item_id").agg(F.count("*").alias("frequency"))
