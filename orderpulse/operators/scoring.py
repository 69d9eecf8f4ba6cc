"""Item-based scoring: an item's score for a user is the sum of affinity times similarity over the user's items.

Two strategies produce the same rows. If the item count is small enough, the similarity matrix is
broadcast and each task scores its own users, so only the top-k results are written. Larger catalogues
use tiled matrix multiplication in ``blocked_scoring``.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.numeric import round_score
from orderpulse.operators.arrays import (
    BLOCK_CELLS,
    TIE_TOLERANCE,
    top_k_per_row,
    top_k_per_group,
    concatenate_ranges,
    get_list_offsets_and_sizes,
    slice_by_cost,
)
from orderpulse.operators.cooccurrence import ITEM_PAIR_KEY
from orderpulse.operators.ordering import top_k

MAX_MATRIX_ITEMS_SETTING = "spark.orderpulse.maxMatrixItems"

# A square matrix of doubles for this many items takes 72 MB.
DEFAULT_MAX_MATRIX_ITEMS = 3000


class Scorer(ABC):
    """Base class for ranking by score. Candidates are unseen items with a positive score; ties break by ascending id.

    ``similarity`` is directed from ``item_id`` to ``other_item_id``; if ``symmetric``, it lists each pair only once.
    ``affinity`` has one row per user and seen item. An affinity of 0 marks the item as seen and adds no scoring cost.
    """

    @abstractmethod
    def best_items(
        self,
        affinity: DataFrame,
        k: int,
        by: Sequence[str] = (),
        unit_range: bool = False,
    ) -> DataFrame:
        """Return the top ``k`` items with ``rank`` and ``score`` for each user and combination of ``by`` values.

        ``unit_range`` adds ``unit_min`` and ``unit_max``, the user's minimum and maximum scores over the whole
        catalogue when scored by ``unit_affinity``.
        """

    def ranks_by_variant(
        self, affinity: DataFrame, k: int, variants: Sequence[str]
    ) -> DataFrame:
        """Run :meth:`best_items` for several affinity columns, returning one row per user and item in any top ``k``.

        ``ranks`` holds the item's rank for each of the ``variants``, or 0 if it is not in that variant's top ``k``.
        """
        unpivoted = affinity.select(
            "user_id",
            "item_id",
            F.posexplode(F.array(*variants)).alias("variant", "affinity"),
        )
        variant, rank = F.col("variant"), F.col("rank")
        ranks = F.array(
            *(
                F.max(F.when(variant == index, rank).otherwise(0))
                for index in range(len(variants))
            )
        )
        return (
            self.best_items(unpivoted, k, ["variant"])
            .groupBy("user_id", "item_id")
            .agg(ranks.alias("ranks"))
        )

    def best_users(self, affinity: DataFrame, k: int) -> DataFrame:
        """Return each item's top ``k`` users with ``rank`` and ``score``."""
        top_users = top_k(
            self._contenders(affinity, k), ["item_id"], [F.desc("score"), "user_id"], k
        )
        return top_users.select("item_id", "rank", "user_id", "score")

    @abstractmethod
    def _contenders(self, affinity: DataFrame, k: int) -> DataFrame:
        """Return a candidate set that includes the top ``k`` users of every item."""


def get_max_matrix_items(spark: SparkSession) -> int:
    """Return the maximum number of items allowed in an in-memory similarity matrix."""
    return int(spark.conf.get(MAX_MATRIX_ITEMS_SETTING, str(DEFAULT_MAX_MATRIX_ITEMS)))


class MatrixScorer(Scorer):
    """Scores Arrow batches against a broadcast matrix. The catalogue size limit also bounds each user's profile."""

    def __init__(self, similarity: DataFrame, items: DataFrame, *, symmetric: bool):
        catalogue = collect_sorted_catalogue(items)
        matrix = build_similarity_matrix(similarity, catalogue, symmetric)
        self._model = items.sparkSession.sparkContext.broadcast((catalogue, matrix))

    def best_items(
        self,
        affinity: DataFrame,
        k: int,
        by: Sequence[str] = (),
        unit_range: bool = False,
    ) -> DataFrame:
        keys = [*by, "user_id"]
        score_cols = ["score", "unit_min", "unit_max"] if unit_range else ["score"]
        dtypes = (
            dict(affinity.dtypes)
            | {"rank": "int"}
            | dict.fromkeys(score_cols, "double")
        )
        schema = ", ".join(
            f"{name} {dtypes[name]}" for name in [*keys, "rank", "item_id", *score_cols]
        )
        profiles = build_user_profiles(
            affinity,
            keys,
            ["affinity", "unit_affinity"] if unit_range else ["affinity"],
        )
        return profiles.mapInArrow(
            partial(_select_top_items, model=self._model, k=k), schema
        )

    def ranks_by_variant(
        self, affinity: DataFrame, k: int, variants: Sequence[str]
    ) -> DataFrame:
        dtypes = dict(affinity.dtypes)
        schema = f"user_id {dtypes['user_id']}, item_id {dtypes['item_id']}, ranks array<int>"
        max_abs_affinity = F.array_max(F.array(*map(F.abs, variants)))
        profiles = build_user_profiles(
            affinity.withColumn("affinity", max_abs_affinity), ["user_id"], variants
        )
        return profiles.mapInArrow(
            partial(_rank_variants, model=self._model, k=k, n_variants=len(variants)),
            schema,
        )

    def _contenders(self, affinity: DataFrame, k: int) -> DataFrame:
        dtypes = dict(affinity.dtypes)
        schema = (
            f"item_id {dtypes['item_id']}, user_id {dtypes['user_id']}, score double"
        )
        profiles = build_user_profiles(
            affinity, ["user_id"], ["affinity"]
        ).sortWithinPartitions("user_id")
        return profiles.mapInArrow(
            partial(_select_top_users, model=self._model, k=k), schema
        )


def collect_sorted_catalogue(items: DataFrame) -> pa.Array:
    """Collect the sorted item ids to the driver. The caller must have checked that the catalogue is small."""
    return items.select("item_id").toArrow()["item_id"].combine_chunks().sort()


def build_similarity_matrix(
    similarity: DataFrame, catalogue: pa.Array, symmetric: bool
) -> np.ndarray:
    """Build a dense similarity matrix for a small catalogue, indexed by catalogue position."""
    pairs = similarity.toArrow()
    rows, columns = (
        pc.index_in(pairs[name], catalogue).to_numpy() for name in ITEM_PAIR_KEY
    )
    matrix = np.zeros((len(catalogue), len(catalogue)))
    matrix[rows, columns] = pairs["similarity"].to_numpy()
    if symmetric:
        matrix[columns, rows] = matrix[rows, columns]
    return matrix


def build_user_profiles(
    affinity: DataFrame, keys: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Collect items and weights into one list per key, sorted deterministically with zero-affinity items last."""
    entry = F.struct(F.col("affinity") == 0, "item_id", *weight_cols)
    return affinity.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry)).alias("profile")
    )


def _score_blocks(
    profiles: pa.ListArray, model: Broadcast, n_ranked: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and their scores, shaped (row, weight column, item).

    Seen items score 0 for the first ``n_ranked`` weight columns.
    Users with the same number of nonzero-affinity items are scored together in a batched matrix multiplication.
    """
    catalogue, matrix = model.value
    offsets, sizes = get_list_offsets_and_sizes(profiles)
    is_zero_affinity, items, *weights = profiles.flatten().flatten()
    item_indices = pc.index_in(items, catalogue).to_numpy()
    weights = np.stack(weights)
    nonzero_counts = sizes - np.add.reduceat(
        np.asarray(is_zero_affinity, dtype=np.int64), offsets
    )
    for size in np.unique(nonzero_counts):
        same_size_rows = np.flatnonzero(nonzero_counts == size)
        for block in slice_by_cost(
            np.full(len(same_size_rows), (size + 1) * len(catalogue)), BLOCK_CELLS
        ):
            rows = same_size_rows[block]
            entries = offsets[rows, None] + np.arange(size)
            scores = (
                np.ascontiguousarray(weights[:, entries].swapaxes(0, 1))
                @ matrix[item_indices[entries]]
            )
            seen_items = item_indices[concatenate_ranges(offsets[rows], sizes[rows])]
            scores[
                np.repeat(np.arange(len(rows)), sizes[rows]), :n_ranked, seen_items
            ] = 0.0
            yield rows, scores


def _select_top_items(
    batches: Iterable[pa.RecordBatch], model: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Select each user's top ``k`` items."""
    catalogue, _ = model.value
    for batch in batches:
        results = []
        for rows, scores in _score_blocks(batch["profile"], model):
            top_items = top_k_per_row(scores[:, 0], k, above=0.0)
            result = {
                "row": rows[top_items.groups],
                "rank": top_items.ranks,
                "item_id": top_items.members,
                "score": top_items.scores,
            }
            if scores.shape[1] > 1:
                result["unit_min"] = scores[:, 1].min(axis=1)[top_items.groups]
                result["unit_max"] = scores[:, 1].max(axis=1)[top_items.groups]
            results.append(result)
        columns = {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
        key_batch = batch.drop_columns("profile").take(columns.pop("row"))
        columns["item_id"] = catalogue.take(columns["item_id"])
        yield pa.record_batch(
            dict(zip(key_batch.column_names, key_batch.columns)) | columns
        )


def _rank_variants(
    batches: Iterable[pa.RecordBatch], model: Broadcast, k: int, n_variants: int
) -> Iterator[pa.RecordBatch]:
    """Rank each user's top ``k`` items for every variant, sharing one similarity lookup across variants."""
    catalogue, _ = model.value
    for batch in batches:
        results = []
        for rows, scores in _score_blocks(batch["profile"], model, n_variants):
            top_items = top_k_per_row(scores.reshape(-1, len(catalogue)), k, above=0.0)
            block_rows, variants = np.divmod(top_items.groups, n_variants)
            results.append(
                (
                    rows[block_rows] * len(catalogue) + top_items.members,
                    variants,
                    top_items.ranks,
                )
            )
        cells, variants, ranks = map(np.concatenate, zip(*results))
        unique_cells, inverse_indices = np.unique(cells, return_inverse=True)
        rank_matrix = np.zeros((len(unique_cells), n_variants), dtype=np.int32)
        rank_matrix[inverse_indices, variants] = ranks
        rank_lists = pa.ListArray.from_arrays(
            np.arange(len(unique_cells) + 1, dtype=np.int32) * n_variants,
            rank_matrix.ravel(),
        )
        users, items = np.divmod(unique_cells, len(catalogue))
        pairs = {
            "user_id": batch["user_id"].take(users),
            "item_id": catalogue.take(items),
        }
        yield pa.record_batch(pairs | {"ranks": rank_lists})


def _select_top_users(
    batches: Iterable[pa.RecordBatch], model: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Select each item's top ``k`` users per batch, using the item's ``k``-th best score so far as a cutoff."""
    catalogue, _ = model.value
    cutoffs = np.zeros(len(catalogue))

    def prune(candidates: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        top_users = top_k_per_group(*map(np.concatenate, zip(*candidates)), k)
        np.maximum.at(
            cutoffs,
            top_users.groups[top_users.ranks == k],
            top_users.scores[top_users.ranks == k] * (1 - TIE_TOLERANCE),
        )
        return top_users.groups, top_users.members, top_users.scores

    for batch in batches:
        candidates, n_added = [], 0
        for rows, scores in _score_blocks(batch["profile"], model):
            users, items = np.divmod(
                np.flatnonzero(scores[:, 0] > cutoffs), len(catalogue)
            )
            candidates.append(
                (items, rows[users], round_score(scores[users, 0, items]))
            )
            n_added += len(items)
            if n_added > k * len(catalogue):
                candidates, n_added = [prune(candidates)], 0
        items, rows, scores = prune(candidates)
        users = batch["user_id"].take(rows)
        yield pa.record_batch(
            {"item_id": catalogue.take(items), "user_id": users, "score": scores}
        )
