"""Item-similarity recommender: recommend items that co-occur with a user's recent, highly rated items."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.models.saving import load_model_metadata, saving_model
from orderpulse.operators.affinity import (
    HALF_LIFE_DAYS,
    count_item_frequencies,
    compute_user_affinity,
)
from orderpulse.operators.blocked_scoring import BlockScorer
from orderpulse.operators.cooccurrence import (
    ITEM_PAIR_KEY,
    SIMILARITY_MEASURES,
    symmetrise_pairs,
    count_cooccurrence,
    build_self_pairs,
    with_similarities,
)
from orderpulse.operators.metrics import compute_ranking_metrics
from orderpulse.operators.rough_scoring import PruningSettings, approximate_top_items
from orderpulse.operators.scaling import MinMaxBounds, min_max_aggregates
from orderpulse.operators.scoring import MatrixScorer, Scorer, get_max_matrix_items
from orderpulse.operators.skew import attach
from orderpulse.sources.scratch import (
    new_scratch_path,
    write_and_read,
    write_with_metrics,
)

DEFAULT_TOP_K = 10

MODEL_KIND = "item similarity"


@dataclass(frozen=True)
class RecommenderSettings:
    """Settings for the similarity measure, time decay and score normalisation."""

    similarity: str = "jaccard"
    time_decay: bool = True
    half_life_days: float = HALF_LIFE_DAYS
    normalize: bool = True

    def __post_init__(self):
        if self.similarity not in SIMILARITY_MEASURES:
            raise ValueError(
                f"unknown similarity {self.similarity!r}; choose from {SIMILARITY_MEASURES}"
            )
        if self.half_life_days <= 0:
            raise ValueError("half_life_days must be positive")


DEFAULT_SETTINGS = RecommenderSettings()


def normalised_score(min_affinity: Column, max_affinity: Column) -> Column:
    """Rescale ``score`` from the score range implied by the affinity bounds to the affinity range."""
    min_score = min_affinity * F.col("unit_min")
    max_score = max_affinity * F.col("unit_max")
    return min_affinity + F.try_divide(
        F.col("score") - min_score, max_score - min_score
    ) * (max_affinity - min_affinity)


@dataclass(frozen=True)
class ItemRecommender:
    """A fitted recommender, consisting of its settings and three Parquet tables.

    ``affinity`` has one row per user and item, ``items`` holds the user count per item, and ``pairs``
    holds the similarities of co-occurring items, with the lower item ID first. The item count and the
    min/max bounds of both affinity columns (``extremes``) are collected while the tables are written.
    """

    settings: RecommenderSettings
    affinity: DataFrame
    items: DataFrame
    pairs: DataFrame
    item_count: int
    extremes: MinMaxBounds

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: RecommenderSettings = DEFAULT_SETTINGS,
        path: str | None = None,
    ) -> "ItemRecommender":
        """Fit on the deduplicated ratings and save the model to ``path`` (default: the shared scratch folder)."""
        spark = ratings.sparkSession
        metadata = {"settings": asdict(settings)}
        bounds_aggs = min_max_aggregates(
            {name: F.col(name) for name in ("affinity", "latest_rating")}
        )
        with saving_model(
            spark, path or new_scratch_path(spark, "recommender"), MODEL_KIND, metadata
        ) as folder:
            affinity = compute_user_affinity(ratings, settings.half_life_days)
            affinity, bounds = write_with_metrics(
                affinity, f"{folder}/affinity", bounds_aggs
            )
            items, metrics = write_with_metrics(
                count_item_frequencies(affinity),
                f"{folder}/items",
                {"items": F.count("*")},
            )
            metadata |= {"item_count": metrics["items"], "extremes": bounds}
            pairs = with_similarities(
                count_cooccurrence(affinity, ["user_id"], item_count=metrics["items"]),
                items,
            )
            return cls(
                settings,
                affinity,
                items,
                write_and_read(pairs, f"{folder}/pairs"),
                metrics["items"],
                bounds,
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ItemRecommender":
        """Load the model saved at ``path``. Raises ``ModelNotFittedError`` if there is none."""
        folder, metadata = load_model_metadata(spark, path, MODEL_KIND)
        tables = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("affinity", "items", "pairs")
        )
        return cls(
            RecommenderSettings(**metadata["settings"]),
            *tables,
            metadata["item_count"],
            metadata["extremes"],
        )

    def similarities(self) -> DataFrame:
        """Return the symmetric item-to-item similarity table, including self-pairs."""
        return symmetrise_pairs(self.pairs).unionByName(build_self_pairs(self.items))

    def links(self) -> DataFrame:
        """Return the configured ``similarity`` for the upper triangle of the item matrix, including self-pairs."""
        similarity = F.col(self.settings.similarity).cast("double").alias("similarity")
        return self.pairs.unionByName(build_self_pairs(self.items)).select(
            *ITEM_PAIR_KEY, similarity
        )

    @cached_property
    def scorer(self) -> Scorer:
        """The scorer for this model's items and similarity measure, selected by item count."""
        scorer_cls = (
            MatrixScorer
            if self.item_count <= get_max_matrix_items(self.items.sparkSession)
            else BlockScorer
        )
        return scorer_cls(self.links(), self.items, symmetric=True)

    def recommend(
        self, users: DataFrame | None = None, k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Return up to ``k`` unseen items per user with ``rank`` and ``prediction``, optionally only for ``users``.

        Normalisation rescales each user's scores from the range implied by the affinity bounds to
        the affinity range. Users unknown to the model get no rows.
        """
        top_items = self.scorer.best_items(
            self._weights(users), k, unit_range=self.settings.normalize
        )
        prediction = F.col("score")
        if self.settings.normalize:
            min_affinity, max_affinity = self.extremes[
                "affinity" if self.settings.time_decay else "latest_rating"
            ]
            prediction = normalised_score(F.lit(min_affinity), F.lit(max_affinity))
        return top_items.select(
            "user_id", "rank", "item_id", prediction.alias("prediction")
        )

    def recommend_roughly(
        self, k: int = DEFAULT_TOP_K, pruning: PruningSettings = PruningSettings()
    ) -> DataFrame:
        """Return the approximate top ``k`` items per user, with a score ``estimate`` from a pruned set of terms."""
        pairs = self.pairs.select(
            *ITEM_PAIR_KEY,
            F.col(self.settings.similarity).cast("double").alias("similarity"),
        )
        return approximate_top_items(
            pairs, self.items, self._weights(), k, pruning
        ).withColumnRenamed("score", "estimate")

    def prospects(self, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top ``k`` users by ``score`` for each item, excluding users who have already rated it."""
        return self.scorer.best_users(self._weights(), k)

    def evaluate(self, test_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Compute MAP, NDCG, precision and recall at ``k`` against the items in ``test_df``."""
        return compute_ranking_metrics(
            self.scorer.best_items(self._weights(test_df), k), test_df, [k]
        )

    def compare(
        self,
        test_df: DataFrame,
        k: int = DEFAULT_TOP_K,
        measures: Sequence[str] = SIMILARITY_MEASURES,
    ) -> DataFrame:
        """Compute ranking metrics for each ``similarity`` measure with ``time_decay`` on and off, without refitting."""
        decayed, undecayed = (
            self._with(time_decay=decay)
            ._weights(test_df)
            .withColumn("time_decay", F.lit(decay))
            for decay in (True, False)
        )
        recommendation_dfs = []
        for measure in measures:
            top_items = self._with(similarity=measure).scorer.best_items(
                decayed.unionByName(undecayed), k, ["time_decay"]
            )
            recommendation_dfs.append(
                top_items.withColumn("similarity", F.lit(measure))
            )
        variants = list(product(measures, (True, False)))
        recommendations = reduce(DataFrame.unionByName, recommendation_dfs)
        return compute_ranking_metrics(
            recommendations,
            test_df,
            [k],
            by=["similarity", "time_decay"],
            variants=variants,
        )

    def _with(self, **settings) -> "ItemRecommender":
        return replace(self, settings=replace(self.settings, **settings))

    def _weights(self, users: DataFrame | None = None) -> DataFrame:
        weights = self.affinity
        if not self.settings.time_decay:
            weights = weights.withColumns(
                {"affinity": F.col("latest_rating"), "unit_affinity": F.lit(1.0)}
            )
        if users is not None:
            weights = attach(
                weights, users.select("user_id").distinct(), ["user_id"], "left_semi"
            )
        return weights.drop("latest_rating")
