"""Popularity fallback for short or missing recommendation lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.affinity import USER_ITEM_KEY
from orderpulse.operators.ordering import add_global_row_number, top_k
from orderpulse.operators.skew import attach


def fill_with_popular(
    recs: DataFrame, users: DataFrame, seen: DataFrame, items: DataFrame, k: int
) -> DataFrame:
    """Pad the recommendations of every ``user_id`` in ``users`` to ``k`` items that they have not ``seen``.

    Rows from ``recs`` rank first, with ``origin`` set to ``model``. The most frequent remaining ``items`` follow,
    with ``origin`` set to ``popular`` and a score of 0. For a user who has seen ``n`` items, the ``n + k`` most
    popular items provide enough candidates, which avoids a cross join with the whole catalogue.
    """
    rec_counts = recs.groupBy("user_id").agg(F.count("*").alias("_listed"))
    seen_counts = seen.groupBy("user_id").agg(F.count("*").alias("_seen"))
    user_counts = (
        users.select("user_id")
        .join(rec_counts, "user_id", "left")
        .join(seen_counts, "user_id", "left")
    )
    candidate_ranks = (
        user_counts.fillna({"_listed": 0, "_seen": 0})
        .filter(F.col("_listed") < k)
        .withColumn("_place", F.explode(F.sequence(F.lit(1), F.col("_seen") + k)))
    )
    popularity = add_global_row_number(
        items, [F.desc("frequency"), "item_id"], "_place"
    )
    excluded = seen.select(*USER_ITEM_KEY).unionByName(recs.select(*USER_ITEM_KEY))
    candidates = attach(candidate_ranks, popularity, ["_place"], "inner").join(
        excluded, list(USER_ITEM_KEY), "left_anti"
    )
    fallback_recs = (
        top_k(candidates, ["user_id"], ["_place"], k)
        .withColumns(
            {
                "rank": (F.col("rank") + F.col("_listed")).cast("int"),
                "score": F.lit(0.0),
            }
        )
        .filter(F.col("rank") <= k)
        .select(*recs.columns, F.lit("popular").alias("origin"))
    )
    return recs.withColumn("origin", F.lit("model")).unionByName(fallback_recs)
