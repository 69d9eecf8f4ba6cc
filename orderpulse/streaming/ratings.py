"""Streaming jobs over ratings: user-item affinities, item co-occurrences and recommendation hits."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.dates import SECONDS_PER_DAY, utc_date
from orderpulse.operators.affinity import (
    HALF_LIFE_DAYS,
    USER_ITEM_KEY,
    time_decay_weight,
)
from orderpulse.operators.cooccurrence import (
    ITEM_PAIR_KEY,
    MAX_BASKET_ITEMS,
    count_tile_pairs,
    with_similarities,
)
from orderpulse.operators.skew import max_group_rows
from orderpulse.sources.schemas import RATING_COLUMNS
from orderpulse.sources.stored import KeyedTable
from orderpulse.sources.tables import OutputFolder
from orderpulse.streaming.job import StreamJob
from orderpulse.streaming.state import (
    EVENT_TIME,
    Rows,
    pre_aggregate_partitions,
    apply_with_state,
    with_watermark,
)

# Attribution window: a rating counts as a hit if it follows the impression within this many seconds.
HIT_WINDOW_S = 30 * SECONDS_PER_DAY

# A period of 512 half-lives (42 years) keeps decay weights well within the range of a double.
DECAY_PERIOD_S = int(512 * HALF_LIFE_DAYS * SECONDS_PER_DAY)

IMPRESSION_KEY = (*USER_ITEM_KEY, "served_at")


class UserAffinity(StreamJob):
    """Maintains time-decayed user-item affinities in the ``affinities`` table.

    Each rating is decayed to the end of its decay period, ``as_of_s``, so a pair's state is a simple sum that does
    not depend on arrival order. Affinities are rescaled to the latest rating time on read, so pairs without new
    ratings decay without being rewritten.
    """

    name = "user_affinity"

    def changes(self, ratings: DataFrame) -> DataFrame:
        rated_s = F.col("epoch_s")
        period_end_s = rated_s - F.pmod(rated_s, F.lit(DECAY_PERIOD_S)) + DECAY_PERIOD_S
        deduplicated_df = pre_aggregate_partitions(
            ratings, RATING_COLUMNS, {}
        ).dropDuplicates()
        return deduplicated_df.groupBy(
            *USER_ITEM_KEY, period_end_s.alias("as_of_s")
        ).agg(
            F.count("*").alias("rating_count"),
            F.max(rated_s).alias("last_epoch_s"),
            F.sum(F.col("rating") * time_decay_weight(period_end_s, rated_s)).alias(
                "affinity"
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._affinities().upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        stored_df = self._affinities().read()
        latest_rating_s = stored_df.agg(F.max("last_epoch_s")).scalar()
        rescaled_df = stored_df.withColumn(
            "affinity",
            F.col("affinity") * time_decay_weight(latest_rating_s, F.col("as_of_s")),
        )
        return rescaled_df.groupBy(*USER_ITEM_KEY).agg(
            F.sum("rating_count").alias("rating_count"),
            F.max("last_epoch_s").alias("last_epoch_s"),
            F.sum("affinity").alias("affinity"),
        )

    def _affinities(self) -> KeyedTable:
        return self.output.keyed_table("affinities", [*USER_ITEM_KEY, "as_of_s"])


class ItemCooccurrence(StreamJob):
    """Incrementally updates ``pair_counts`` by pairing each user's newly rated items with all of that user's items.

    One stateful operator tracks each user's items, bounded by the catalogue size, and a second tracks the counts.
    Between them, pairs are shuffled as tiles spread across all tasks. An item's self-pair holds its user count.
    """

    name = "item_cooccurrence"

    def changes(self, ratings: DataFrame) -> DataFrame:
        item_type = dict(ratings.dtypes)["item_id"]
        update_fn = partial(
            advance_items, min(MAX_BASKET_ITEMS, max_group_rows(self.output.spark))
        )
        tile_schema = f"items array<{item_type}>, leading int, partners_from int"
        tiles = apply_with_state(
            pre_aggregate_partitions(ratings, USER_ITEM_KEY, {}),
            "user_id",
            update_fn,
            f"item_id {item_type}",
            tile_schema,
        )
        repartitioned_tiles = tiles.withColumn(
            "_lot", F.xxhash64("user_id", "items")
        ).repartition("_lot")
        return count_tile_pairs(repartitioned_tiles, with_diagonal=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._pair_counts().upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return item pairs with their Jaccard index, computed on read because one new user affects many pairs."""
        pair_counts = self._pair_counts().read()
        is_self_pair = F.col("item_id") == F.col("other_item_id")
        item_frequencies = pair_counts.filter(is_self_pair).select(
            "item_id", F.col("cooccurrence").alias("frequency")
        )
        return with_similarities(
            pair_counts.filter(~is_self_pair), item_frequencies
        ).drop("lift")

    def _pair_counts(self) -> KeyedTable:
        return self.output.keyed_table("pair_counts", ITEM_PAIR_KEY)


def advance_items(
    piece_items: int, known: Rows, rated: Iterator[tuple]
) -> tuple[Rows, Iterator[Rows]]:
    """Return a user's items with new ones prepended, and tiles pairing each new item with all items after it."""
    new_items = sorted(set(rated).difference(known))
    items = [item for (item,) in new_items + known]

    def generate_tiles() -> Iterator[Rows]:
        for start in range(0, len(new_items), piece_items):
            end = min(start + piece_items, len(new_items))
            yield [(items[start : end + piece_items], end - start, 0)]
            for offset in range(end + piece_items, len(items), piece_items):
                yield [
                    (
                        items[start:end] + items[offset : offset + piece_items],
                        end - start,
                        end - start,
                    )
                ]

    return new_items + known, generate_tiles()


class RecommendationHits(StreamJob):
    """Joins recommendation impressions to subsequent ratings and writes the ``showings`` and ``hits`` tables.

    Both streams are buffered in the state of an interval join, so either side may arrive first. Time is binned into
    periods as long as the attribution window, and the join key is user, item and period. An impression's window spans
    two periods and reaches a boundary of each, so each task only needs to join its first and last rating per join key.

    With ``max_lateness_days``, a whole period is evicted from state once both streams have advanced far enough that
    none of its rows could still be on time. Rows within the lateness limit always count; later rows may be dropped.
    """

    name = "recommendation_hits"
    output_mode = "append"

    def __init__(self, output: OutputFolder, max_lateness_days: int | None = None):
        super().__init__(output)
        self.max_lateness_days = max_lateness_days

    def changes(self, served: DataFrame, ratings: DataFrame) -> DataFrame:
        impressions = pre_aggregate_partitions(served, IMPRESSION_KEY, {})
        join_keys = [*USER_ITEM_KEY, "period"]
        served_s = F.unix_seconds("served_at")
        first_period = F.floor(served_s / HIT_WINDOW_S)
        binned_impressions = impressions.withColumn(
            "period", F.explode(F.array(first_period, first_period + 1))
        )

        rated_s = F.col("epoch_s")
        binned_ratings = ratings.withColumns(
            {
                "period": F.floor(rated_s / HIT_WINDOW_S),
                "first": rated_s,
                "last": rated_s,
            }
        )
        binned_ratings = pre_aggregate_partitions(
            binned_ratings, join_keys, {"first": "min", "last": "max"}
        )
        rating_bounds = binned_ratings.select(
            *join_keys,
            F.explode(F.array_distinct(F.array("first", "last"))).alias("epoch_s"),
        )

        window_start_s = served_s + (
            F.col("served_at") > F.timestamp_seconds(served_s)
        ).cast("int")
        is_hit = rated_s.between(window_start_s, served_s + HIT_WINDOW_S)
        if self.max_lateness_days is None:
            return _union_impressions_and_hits(
                impressions,
                binned_impressions.join(rating_bounds, join_keys).filter(is_hit),
            ).dropDuplicates()

        # Allow two windows of slack: a period starts up to one window before its rows, and an impression's
        # second period starts up to one window after the impression.
        binned_impressions, rating_bounds = (
            with_watermark(
                df,
                F.col("period") * HIT_WINDOW_S,
                self.max_lateness_days,
                2 * HIT_WINDOW_S,
            )
            for df in (binned_impressions, rating_bounds)
        )
        hits = binned_impressions.join(rating_bounds, [*join_keys, EVENT_TIME]).filter(
            is_hit
        )
        return _union_impressions_and_hits(
            binned_impressions, hits, EVENT_TIME
        ).dropDuplicatesWithinWatermark([*IMPRESSION_KEY, "is_hit"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.table("showings").append(
            batch_df.filter("NOT is_hit").select(*IMPRESSION_KEY), batch_id
        )
        self.output.table("hits").append(
            batch_df.filter("is_hit").select(*IMPRESSION_KEY), batch_id
        )

    def result(self) -> DataFrame:
        """Return the impression count, hit count and hit rate per UTC impression date."""
        hits = self.output.read("hits").withColumn("_hit", F.lit(True))
        return (
            hits.unionByName(self.output.read("showings"), allowMissingColumns=True)
            .groupBy(utc_date(F.col("served_at")).alias("served_date"))
            .agg(
                F.count_if(F.col("_hit").isNull()).alias("showing_count"),
                F.count("_hit").alias("hit_count"),
            )
            .withColumn("hit_rate", F.col("hit_count") / F.col("showing_count"))
        )


def _union_impressions_and_hits(
    impressions: DataFrame, hits: DataFrame, *extra_columns: str
) -> DataFrame:
    flagged_dfs = [
        df.select(*IMPRESSION_KEY, *extra_columns, F.lit(df is hits).alias("is_hit"))
        for df in (impressions, hits)
    ]
    return DataFrame.unionByName(*flagged_dfs)
