"""Approximate top-k item scoring using only each user's high-affinity items and their nearest neighbours.

Exact scoring multiplies all of a user's items by the whole catalogue. Here a subset is multiplied by truncated
neighbour lists. The lists grow linearly rather than quadratically with the catalogue, so they can be broadcast for
much larger catalogues. Above the broadcast limit, tiled matrix multiplication produces the same rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numeric import round_score
from orderpulse.operators.arrays import (
    BLOCK_CELLS,
    TIE_TOLERANCE,
    TopKResult,
    top_k_per_group,
    get_list_offsets_and_sizes,
    slice_by_cost,
)
from orderpulse.operators.blocked_scoring import BlockScorer
from orderpulse.operators.cooccurrence import ITEM_PAIR_KEY, find_nearest_items
from orderpulse.operators.scoring import (
    build_similarity_matrix,
    get_max_matrix_items,
    collect_sorted_catalogue,
)
from orderpulse.operators.skew import attach
from orderpulse.sources.scratch import materialize


@dataclass(frozen=True)
class PruningSettings:
    """Keep the nearest ``neighbours`` per item and prune affinities at or below ``faded`` times the user's maximum.

    Users left with fewer than ``k`` recommendations are rescored without affinity pruning.
    """

    neighbours: int = 50
    faded: float = 0.02

    def __post_init__(self):
        if self.neighbours < 1 or not 0 <= self.faded < 1:
            raise ValueError("neighbours must be at least 1, and faded a share below 1")


class NeighbourIndex(NamedTuple):
    """Neighbour indices and similarities for each catalogue item, padded with the index ``len(catalogue)``."""

    catalogue: pa.Array
    places: np.ndarray
    similarities: np.ndarray


def approximate_top_items(
    pairs: DataFrame,
    items: DataFrame,
    affinity: DataFrame,
    k: int,
    pruning: PruningSettings,
) -> DataFrame:
    """Return each user's top ``k`` unseen items with ``rank`` and ``score``. ``pairs`` lists each item pair once."""
    spark = items.sparkSession
    item_count = items.count()
    if item_count * pruning.neighbours > get_max_matrix_items(spark) ** 2:
        return _score_in_tiles(pairs, items, affinity, k, pruning)
    model = spark.sparkContext.broadcast(
        _build_neighbour_index(
            pairs, collect_sorted_catalogue(items), pruning.neighbours
        )
    )
    profiles = affinity.groupBy("user_id").agg(
        F.collect_list(F.struct("item_id", "affinity")).alias("profile")
    )
    dtypes = dict(affinity.dtypes)
    schema = f"user_id {dtypes['user_id']}, rank int, item_id {dtypes['item_id']}, score double"
    return profiles.mapInArrow(
        partial(_select_top_items, model=model, k=k, faded=pruning.faded), schema
    )


def _score_in_tiles(
    pairs: DataFrame,
    items: DataFrame,
    affinity: DataFrame,
    k: int,
    pruning: PruningSettings,
) -> DataFrame:
    neighbours = materialize(
        find_nearest_items(pairs, pruning.neighbours, "similarity").drop("rank"),
        "neighbours",
    )
    scorer = BlockScorer(neighbours, items, symmetric=False)
    max_affinity = affinity.groupBy("user_id").agg(F.max("affinity").alias("_highest"))
    pruned_weight = F.when(
        F.col("affinity") > pruning.faded * F.col("_highest"), F.col("affinity")
    ).otherwise(0.0)
    pruned_affinity = attach(affinity, max_affinity, ["user_id"]).withColumn(
        "affinity", pruned_weight
    )
    top_items = materialize(scorer.best_items(pruned_affinity, k), "rough-lists")
    users_with_k_items = top_items.filter(F.col("rank") == k).select("user_id")
    fallback_items = scorer.best_items(
        attach(affinity, users_with_k_items, ["user_id"], "left_anti"), k
    )
    return top_items.join(users_with_k_items, "user_id", "left_semi").unionByName(
        fallback_items
    )


def _build_neighbour_index(
    pairs: DataFrame, catalogue: pa.Array, n_neighbours: int
) -> NeighbourIndex:
    """Build the neighbour index. If the matrix fits on the driver, prune it there to avoid a Spark sort of all pairs."""
    if 0 < len(catalogue) <= get_max_matrix_items(pairs.sparkSession):
        matrix = build_similarity_matrix(pairs, catalogue, symmetric=True)
        cutoffs = np.sort(matrix, axis=1)[:, [-min(n_neighbours, len(catalogue))]]
        cells = np.nonzero((matrix >= cutoffs) & (matrix > 0))
        nearest = top_k_per_group(*cells, matrix[cells], n_neighbours)
    else:
        neighbours = find_nearest_items(pairs, n_neighbours, "similarity").toArrow()
        pair_indices = (
            pc.index_in(neighbours[name], catalogue).to_numpy()
            for name in ITEM_PAIR_KEY
        )
        nearest = TopKResult(
            *pair_indices,
            neighbours["similarity"].to_numpy(),
            neighbours["rank"].to_numpy(),
        )
    indices = np.full((len(catalogue), n_neighbours), len(catalogue), np.int32)
    similarities = np.zeros((len(catalogue), n_neighbours))
    indices[nearest.groups, nearest.ranks - 1] = nearest.members
    similarities[nearest.groups, nearest.ranks - 1] = nearest.scores
    return NeighbourIndex(catalogue, indices, similarities)


def _select_top_items(
    batches: Iterable[pa.RecordBatch], model: Broadcast, k: int, faded: float
) -> Iterator[pa.RecordBatch]:
    neighbour_index = model.value
    for batch in batches:
        costs = get_list_offsets_and_sizes(batch["profile"])[
            1
        ] * neighbour_index.places.shape[1] + len(neighbour_index.catalogue)
        results = []
        for block in slice_by_cost(costs, BLOCK_CELLS):
            top_items = _rank_candidates(
                batch["profile"][block], neighbour_index, k, faded
            )
            results.append(top_items._replace(groups=top_items.groups + block.start))
        users, item_indices, scores, ranks = map(np.concatenate, zip(*results))
        columns = [
            batch["user_id"].take(users),
            ranks,
            neighbour_index.catalogue.take(item_indices),
            scores,
        ]
        yield pa.record_batch(columns, ["user_id", "rank", "item_id", "score"])


def _rank_candidates(
    profiles: pa.ListArray, neighbour_index: NeighbourIndex, k: int, faded: float
) -> TopKResult:
    offsets, sizes = get_list_offsets_and_sizes(profiles)
    items, weights = profiles.flatten().flatten()
    items, weights = (
        pc.index_in(items, neighbour_index.catalogue).to_numpy(),
        weights.to_numpy(),
    )
    users = np.repeat(np.arange(len(sizes)), sizes)
    width = len(neighbour_index.catalogue) + 1
    max_weights = np.maximum.reduceat(weights, offsets)[users]

    def compute_scores(mask: np.ndarray) -> np.ndarray:
        cells = users[mask, None] * width + neighbour_index.places[items[mask]]
        terms = weights[mask, None] * neighbour_index.similarities[items[mask]]
        scores = np.bincount(cells.ravel(), terms.ravel(), len(sizes) * width).reshape(
            -1, width
        )
        scores[users, items] = 0
        return scores

    scores = compute_scores(weights > faded * max_weights)
    # The k-th best score among the neighbours of a user's highest-affinity item is a cutoff that prunes most candidates.
    top_affinity_items = np.maximum.reduceat(
        np.where(weights == max_weights, items, 0), offsets
    )
    neighbour_scores = np.sort(
        np.take_along_axis(scores, neighbour_index.places[top_affinity_items], axis=1)
    )
    cutoffs = (
        neighbour_scores[:, -k] * (1 - TIE_TOLERANCE)
        if k <= neighbour_scores.shape[1]
        else np.zeros(len(sizes))
    )
    needs_fallback = cutoffs == 0
    needs_fallback[needs_fallback] = (
        np.count_nonzero(scores[needs_fallback], axis=1) < k
    )
    if needs_fallback.any():
        scores[needs_fallback] = compute_scores(needs_fallback[users])[needs_fallback]
    cells = np.divmod(
        np.flatnonzero(scores >= np.maximum(cutoffs, np.nextafter(0, 1))[:, None]),
        width,
    )
    return top_k_per_group(*cells, round_score(scores[cells]), k)
