"""Hyperparameter search for the implicit rating's weights and decay, evaluated on held-out purchases.

The history is split by date into training, validation and test sets. Ratings use training lines only.
Candidates are selected on validation NDCG; the test set plays no part in selection, so it gives an
unbiased estimate for the best candidate. Item similarity does not depend on rating values, so it is
fitted once, and all candidates in a generation are rated and scored in the same passes.
"""

import datetime as dt
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.dates import midnight_epoch
from orderpulse.models.item_similarity import ItemRecommender
from orderpulse.operators import rating
from orderpulse.operators.affinity import USER_ITEM_KEY, time_decay_weight
from orderpulse.operators.features.grains import CUSTOMER_KEY, is_purchase
from orderpulse.operators.metrics import compute_ranking_metrics
from orderpulse.operators.scaling import (
    MinMaxBounds,
    min_max_aggregates,
    with_min_max_scaled,
)
from orderpulse.operators.skew import (
    HeavyGroups,
    attach,
    heavy_groups,
    apply_skew_aware,
)
from orderpulse.sources.scratch import materialize

# Invoice date quantiles at which the training and validation periods end.
SPLIT_QUANTILES = (0.70, 0.85)

_USER_ITEM_RENAMES = {"customer_id": "user_id", "product_id": "item_id"}


@dataclass(frozen=True)
class Candidate:
    """One set of rating hyperparameters."""

    number: int
    generation: int
    weights: Mapping[str, float]
    decay_days: float

    def varied(self, number: int, generation: int, rng: random.Random) -> "Candidate":
        """Return a randomly perturbed candidate whose weights sum to 1. Later generations are perturbed less."""
        sigma = 1 / (generation + 1)
        weights = {
            signal: weight * rng.lognormvariate(0, sigma)
            for signal, weight in self.weights.items()
        }
        normalised_weights = {
            signal: weight / sum(weights.values()) for signal, weight in weights.items()
        }
        return Candidate(
            number,
            generation,
            normalised_weights,
            self.decay_days * rng.lognormvariate(0, sigma),
        )

    def as_column(self) -> Column:
        """Return the generation and hyperparameters as a struct column for the report."""
        values = {f"weight_{signal}": weight for signal, weight in self.weights.items()}
        values = {
            "generation": self.generation,
            **values,
            "decay_days": self.decay_days,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))


def search_rating_settings(
    lines: DataFrame, num_generations: int, population_size: int, k: int, seed: int
) -> DataFrame:
    """Return each candidate's settings and NDCG at ``k``, flagging the ``best`` one. Candidate 0 uses the defaults."""
    purchases = lines.filter(is_purchase())
    date = F.col("invoice_date")
    train_end, validation_end = _compute_split_dates(purchases)
    features = rating.rating_features(purchases.filter(date <= train_end))
    scorer = ItemRecommender.fit(
        rating.interactions(features.withColumn("rating", F.lit(1.0)))
    ).scorer
    interactions = purchases.withColumnsRenamed(_USER_ITEM_RENAMES)
    validation_df = interactions.filter((date > train_end) & (date <= validation_end))
    test_df = interactions.filter(date > validation_end)
    holdout_pairs = materialize(
        interactions.filter(date > train_end).select(*USER_ITEM_KEY).distinct(),
        "bought-later",
    )
    holdout_customers = materialize(
        holdout_pairs.select("user_id").distinct().toDF(*CUSTOMER_KEY), "returning"
    )
    skewed_groups = heavy_groups(features, CUSTOMER_KEY)

    rng = random.Random(seed)
    best = Candidate(0, 0, rating.DEFAULT_WEIGHTS, rating.DEFAULT_DECAY_DAYS)
    candidates, validation_ndcg, recommendation_dfs = [best], {}, []
    for generation in range(num_generations):
        candidate_ids = range(len(candidates), (generation + 1) * population_size)
        candidates += [
            best.varied(candidate_id, generation, rng) for candidate_id in candidate_ids
        ]
        affinities = _affinities(
            features,
            holdout_customers,
            skewed_groups,
            candidates[-population_size:],
            train_end,
        )
        ranked_df = scorer.ranks_by_variant(
            affinities, k, affinities.drop(*USER_ITEM_KEY).columns
        )
        recommendation_dfs.append(
            materialize(
                _filter_top_and_relevant(
                    ranked_df, holdout_pairs, candidates[-population_size].number
                ),
                "candidate-lists",
            )
        )
        validation_ndcg |= dict(
            _compute_ndcg(
                recommendation_dfs[-1], validation_df, candidates[-population_size:], k
            ).collect()
        )
        best = max(
            candidates, key=lambda candidate: validation_ndcg[candidate.number] or 0.0
        )

    candidate_id = F.col("candidate")
    return _compute_ndcg(
        reduce(DataFrame.unionByName, recommendation_dfs), test_df, candidates, k
    ).select(
        candidate_id,
        F.inline(
            F.array(
                F.array(*(candidate.as_column() for candidate in candidates))[
                    candidate_id
                ]
            )
        ),
        F.lit([validation_ndcg[candidate.number] for candidate in candidates])[
            candidate_id
        ]
        .cast("double")
        .alias("validation_ndcg"),
        F.col("ndcg_at_k").alias("test_ndcg"),
        (candidate_id == best.number).alias("best"),
    )


def _compute_split_dates(purchases: DataFrame) -> list[dt.date]:
    """Compute the split dates as exact quantiles. The histogram is bounded by the number of distinct dates."""
    epoch_days = purchases.agg(
        F.percentile(F.unix_date("invoice_date"), list(SPLIT_QUANTILES))
    ).first()[0] or (0, 0)
    return [dt.date(1970, 1, 1) + dt.timedelta(days=int(day)) for day in epoch_days]


def _affinities(
    features: DataFrame,
    customers: DataFrame,
    skewed_groups: HeavyGroups,
    candidates: Sequence[Candidate],
    as_of: dt.date,
) -> DataFrame:
    """Compute time-decayed user-item affinities for the given customers, with one column per candidate."""
    signals = rating.rating_signals(features.columns)
    scores = {rating.SCORE_COLUMNS[signal]: value for signal, value in signals.items()}
    blends = {}
    for candidate in candidates:
        recency_col = f"_recency_{candidate.number}"
        scores[recency_col] = rating.rating_signals(
            features.columns, candidate.decay_days
        )["recency"]
        score_cols = rating.SCORE_COLUMNS | {"recency": recency_col}
        blends[f"_blend_{candidate.number}"] = rating.blend(
            candidate.weights, score_cols
        )
    score_bounds = _collect_min_max(features, scores)
    blend_bounds = _collect_min_max(
        with_min_max_scaled(features, scores, score_bounds), blends
    )

    def aggregate_affinities(lines: DataFrame) -> DataFrame:
        weight = time_decay_weight(
            midnight_epoch(F.lit(as_of)), midnight_epoch(F.col("invoice_date"))
        )
        ratings = (rating.to_rating_scale(F.col(name)).alias(name) for name in blends)
        return (
            with_min_max_scaled(
                with_min_max_scaled(lines, scores, score_bounds), blends, blend_bounds
            )
            .withColumnsRenamed(_USER_ITEM_RENAMES)
            .select(*USER_ITEM_KEY, weight.alias("_weight"), *ratings)
            .distinct()
            .groupBy(*USER_ITEM_KEY)
            .agg(
                *(F.sum(F.col(name) * F.col("_weight")).alias(name) for name in blends)
            )
        )

    return apply_skew_aware(
        features,
        CUSTOMER_KEY,
        lambda regular_df: aggregate_affinities(
            regular_df.join(customers, list(CUSTOMER_KEY))
        ),
        lambda skewed_df: aggregate_affinities(
            attach(
                skewed_df,
                F.broadcast(skewed_groups.split(customers, CUSTOMER_KEY)[1]),
                CUSTOMER_KEY,
                "inner",
            )
        ),
        skewed_groups,
    )


def _collect_min_max(df: DataFrame, expressions: Mapping[str, Column]) -> MinMaxBounds:
    return dict(
        zip(expressions, df.agg(*min_max_aggregates(expressions).values()).first())
    )


def _filter_top_and_relevant(
    ranked_df: DataFrame, relevant_pairs: DataFrame, first_candidate_id: int
) -> DataFrame:
    """Keep only the recommendations that ranking metrics need for each candidate: rank 1 and purchased items."""
    flagged_df = ranked_df.join(
        relevant_pairs.withColumn("_bought", F.lit(True)), list(USER_ITEM_KEY), "left"
    )
    exploded_df = flagged_df.select(
        *USER_ITEM_KEY, "_bought", F.posexplode("ranks").alias("candidate", "rank")
    )
    filtered_df = exploded_df.filter(
        (F.col("rank") == 1) | (F.col("_bought") & (F.col("rank") > 0))
    )
    return filtered_df.select(
        (F.col("candidate") + first_candidate_id).alias("candidate"),
        *USER_ITEM_KEY,
        "rank",
    )


def _compute_ndcg(
    recommendations: DataFrame,
    ground_truth: DataFrame,
    candidates: Sequence[Candidate],
    k: int,
) -> DataFrame:
    variants = [(candidate.number,) for candidate in candidates]
    return compute_ranking_metrics(
        recommendations, ground_truth, [k], by=["candidate"], variants=variants
    ).select("candidate", "ndcg_at_k")
