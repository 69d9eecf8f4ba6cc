"""Matrix factorization recommender trained with implicit-feedback alternating least squares (ALS).

Follows Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets". Each task solves for its
users' factors and immediately accumulates their contributions to the item normal equations. Only these partial sums
are shuffled, so no task has to hold all users of a popular item. Factors are initialized from hashes of the ids, so
the result is independent of partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.affinity import USER_ITEM_KEY
from orderpulse.operators.arrays import (
    BLOCK_CELLS,
    top_k_per_row,
    get_list_offsets_and_sizes,
)
from orderpulse.operators.ordering import add_global_row_number, top_k
from orderpulse.operators.skew import (
    attach,
    broadcast_if_small,
    max_group_rows,
    get_shuffle_partitions,
    spread,
    estimate_task_count,
)
from orderpulse.sources.scratch import materialize

# Sentinel item index for the user Gram matrix, which all item equations share. Real item indices start at 1.
ALL_USERS = 0

# A task flushes its buffered partial sums once they reach this size.
MAX_BUFFER_BYTES = 64 << 20

_EQUATIONS_SCHEMA = "item bigint, equations binary"


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: factor dimension, iteration count, L2 penalty and confidence weight for observed pairs."""

    rank: int = 32
    iterations: int = 8
    regularization: float = 0.3
    confidence: float = 20.0
    seed: int = 42


@dataclass(frozen=True)
class FactorRecommender:
    """ALS model holding user and item factors (``features``) and training interactions. Item indices start at 1."""

    users: DataFrame
    items: DataFrame
    seen: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: FactorSettings = FactorSettings()
    ) -> "FactorRecommender":
        """Fit the model to ``ratings``. Each iteration is materialized so that it survives executor loss."""
        catalogue = add_global_row_number(
            ratings.select("item_id").distinct(), ["item_id"], "item"
        )
        strengths = ratings.groupBy(*USER_ITEM_KEY).agg(
            F.log1p(F.sum("rating")).alias("strength")
        )
        interactions = materialize(
            attach(strengths, catalogue, ["item_id"]).drop("item_id"), "numbered-pairs"
        )

        init_scale = math.sqrt(3 / settings.rank) / 2**63
        init_values = (
            F.xxhash64(F.lit(settings.seed), "item_id", F.lit(n)) * init_scale
            for n in range(settings.rank)
        )
        item_factors = catalogue.select(
            "item", F.array(*init_values).cast("array<float>").alias("features")
        )
        item_factors = materialize(item_factors, "item-profiles")
        interactions_by_user = _repartition_by_user(interactions)
        for _ in range(settings.iterations):
            item_factors = _update_item_factors(
                interactions_by_user, item_factors, settings
            )

        solve_users = partial(
            _compute_user_factors,
            items_gram=_compute_gram_matrix(item_factors, settings.rank),
            settings=settings,
        )
        schema = (
            f"user_id {dict(interactions.dtypes)['user_id']}, features array<float>"
        )
        user_factors = _build_user_histories(
            interactions_by_user, item_factors
        ).mapInArrow(solve_users, schema)
        return cls(
            materialize(user_factors, "user-profiles"),
            catalogue.join(item_factors, "item"),
            interactions,
        )

    def recommend(self, k: int) -> DataFrame:
        """Return the top ``k`` unseen items for each user, with ``rank`` and ``score``.

        The catalogue is broadcast one bounded slice at a time, and the per-slice candidates are merged into a
        final top ``k``.
        """
        slice_size = max_group_rows(self.items.sparkSession)
        slice_starts = range(1, max(self.items.count(), 1) + 1, slice_size)
        candidates = [
            self._best_of_slice(start, start + slice_size - 1, k)
            for start in slice_starts
        ]
        top_items = top_k(
            reduce(DataFrame.unionByName, candidates),
            ["user_id"],
            [F.desc("score"), "item_id"],
            k,
        )
        return top_items.select("user_id", "rank", "item_id", "score")

    def _best_of_slice(self, first_item: int, last_item: int, k: int) -> DataFrame:
        in_slice = F.col("item").between(first_item, last_item)
        items = self.items.filter(in_slice).toArrow().sort_by("item")
        catalogue = self.items.sparkSession.sparkContext.broadcast(
            items.combine_chunks()
        )
        seen_items = (
            self.seen.filter(in_slice)
            .groupBy("user_id")
            .agg(F.collect_list(F.col("item") - first_item).alias("seen"))
        )
        users = self.users.join(seen_items, "user_id", "left").withColumn(
            "seen", F.coalesce("seen", F.array())
        )
        dtypes = dict(self.users.dtypes + self.items.dtypes)
        schema = (
            f"user_id {dtypes['user_id']}, item_id {dtypes['item_id']}, score double"
        )
        candidates = materialize(
            users.mapInArrow(
                partial(_select_top_items, catalogue=catalogue, k=k), schema
            ),
            "slice-winners",
        )
        catalogue.destroy()
        return candidates


def _repartition_by_user(interactions: DataFrame) -> DataFrame:
    """Repartition by user into only as many partitions as the row count and cores require.

    Each task emits one matrix per item it sees, so extra partitions increase shuffle volume.
    """
    spark = interactions.sparkSession
    n_partitions = estimate_task_count(spark, interactions.count()) or min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return interactions.repartition(n_partitions, "user_id")


def _build_user_histories(
    interactions: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Collect each user's items, strengths and item factors into a ``history`` list, bounded by the catalogue size."""
    grouped_by_user = attach(
        interactions, broadcast_if_small(item_factors), ["item"]
    ).groupBy("user_id")
    return grouped_by_user.agg(
        F.collect_list(F.struct("item", "strength", "features")).alias("history")
    )


def _compute_gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix as the sum of the factor vectors' outer products."""

    def compute_partial_grams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matrix in (_to_matrix(batch["features"]) for batch in batches):
            yield pa.record_batch(
                {"cell": np.arange(rank * rank), "value": (matrix.T @ matrix).ravel()}
            )

    cells = factors.select("features").mapInArrow(
        compute_partial_grams, "cell bigint, value double"
    )
    sums = dict(cells.groupBy("cell").agg(F.sum("value")).collect())
    return np.array([sums.get(cell, 0.0) for cell in range(rank * rank)]).reshape(
        rank, rank
    )


def _update_item_factors(
    interactions: DataFrame, item_factors: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Run one ALS iteration: solve for user factors given the item factors, then for new item factors."""
    items_gram = _compute_gram_matrix(item_factors, settings.rank)

    def compute_batch_sums(histories: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
        user_factors = _solve_user_factors(histories, items_gram, settings)
        entries = histories.flatten()
        item_order = np.argsort(entries.field("item").to_numpy())
        item_indices, group_sizes = np.unique(
            entries.field("item").to_numpy(), return_counts=True
        )
        fixed_factors = np.repeat(
            user_factors, get_list_offsets_and_sizes(histories)[1], axis=0
        )[item_order]
        equations = _build_normal_equations(
            fixed_factors,
            entries.field("strength").to_numpy()[item_order],
            group_sizes,
            settings,
        )
        return zip(
            [ALL_USERS, *item_indices.tolist()],
            [user_factors.T @ user_factors, *equations],
        )

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _combine_partial_equations(
            partial_sum
            for batch in batches
            for partial_sum in compute_batch_sums(batch["history"])
        )

    partial_sums = spread(
        _build_user_histories(interactions, item_factors).mapInArrow(
            compute_partial_sums, _EQUATIONS_SCHEMA
        ),
        ["item"],
    ).sortWithinPartitions("item")
    item_equations = materialize(
        partial_sums.mapInArrow(_sum_sorted_equations, _EQUATIONS_SCHEMA),
        "item-equations",
    )
    gram_rows = item_equations.filter(F.col("item") == ALL_USERS).collect()
    users_gram = sum(
        np.frombuffer(row.equations).reshape(items_gram.shape) for row in gram_rows
    )

    def solve_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            equations = np.frombuffer(b"".join(batch["equations"].to_pylist())).reshape(
                len(batch), settings.rank, -1
            )
            yield pa.record_batch(
                {
                    "item": batch["item"],
                    "features": _to_list_array(
                        _solve_normal_equations(equations, users_gram)
                    ),
                }
            )

    updated_factors = item_equations.filter(F.col("item") != ALL_USERS).mapInArrow(
        solve_items, "item bigint, features array<float>"
    )
    return materialize(updated_factors, "item-profiles")


def _combine_partial_equations(
    partial_sums: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's partial sums by item before the shuffle, flushing whenever the buffer is full."""

    def to_record_batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "item": list(sums),
                "equations": [matrix.tobytes() for matrix in sums.values()],
            }
        )

    buffer = {}
    for item, partial_sum in partial_sums:
        buffer[item] = buffer.get(item, 0.0) + partial_sum
        if len(buffer) * partial_sum.nbytes >= MAX_BUFFER_BYTES:
            yield to_record_batch(buffer)
            buffer = {}
    if buffer:
        yield to_record_batch(buffer)


def _sum_sorted_equations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each item's partial sums in one streaming pass. The input must be sorted by item."""
    partial_sums = (
        pair
        for batch in batches
        for pair in zip(batch["item"].to_pylist(), batch["equations"])
    )
    totals = (
        {
            "item": item,
            "equations": sum(
                np.frombuffer(partial_sum.as_buffer()) for _, partial_sum in group
            ).tobytes(),
        }
        for item, group in groupby(partial_sums, itemgetter(0))
    )
    while rows := list(islice(totals, 1000)):
        yield pa.RecordBatch.from_pylist(rows)


def _compute_user_factors(
    batches: Iterable[pa.RecordBatch], items_gram: np.ndarray, settings: FactorSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        user_factors = _solve_user_factors(batch["history"], items_gram, settings)
        yield pa.record_batch(
            {"user_id": batch["user_id"], "features": _to_list_array(user_factors)}
        )


def _solve_user_factors(
    histories: pa.ListArray, items_gram: np.ndarray, settings: FactorSettings
) -> np.ndarray:
    entries = histories.flatten()
    group_sizes = get_list_offsets_and_sizes(histories)[1]
    equations = _build_normal_equations(
        _to_matrix(entries.field("features")),
        entries.field("strength").to_numpy(),
        group_sizes,
        settings,
    )
    return _solve_normal_equations(equations, items_gram)


def _build_normal_equations(
    fixed_factors: np.ndarray,
    strengths: np.ndarray,
    group_sizes: np.ndarray,
    settings: FactorSettings,
) -> np.ndarray:
    """Compute the contribution of each contiguous group of interactions to its user's or item's normal equations.

    Each contribution is an augmented matrix with the right-hand side as its last column.
    """
    confidence = settings.confidence * strengths[:, None]
    weighted = np.hstack([confidence * fixed_factors, 1 + confidence])
    group_ends = np.cumsum(group_sizes)
    equations = np.stack(
        [
            fixed_factors[start:end].T @ weighted[start:end]
            for start, end in zip(group_ends - group_sizes, group_ends)
        ]
    )
    equations[:, range(settings.rank), range(settings.rank)] += (
        settings.regularization * group_sizes[:, None]
    )
    return equations


def _solve_normal_equations(equations: np.ndarray, gram: np.ndarray) -> np.ndarray:
    return np.linalg.solve(equations[:, :, :-1] + gram, equations[:, :, -1:])[:, :, 0]


def _to_list_array(factors: np.ndarray) -> pa.ListArray:
    """Convert factors to a float32 Arrow list array. The downcast masks rounding differences from summation order."""
    offsets = np.arange(len(factors) + 1, dtype=np.int32) * factors.shape[1]
    return pa.ListArray.from_arrays(offsets, factors.astype(np.float32).ravel())


def _select_top_items(
    batches: Iterable[pa.RecordBatch], catalogue: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    item_ids, item_factors = (
        catalogue.value[name].combine_chunks() for name in ("item_id", "features")
    )
    for batch in batches:
        item_matrix = _to_matrix(item_factors)
        block_size = BLOCK_CELLS // len(item_matrix) + 1
        for start in range(0, len(batch), block_size):
            users = batch.slice(start, block_size)
            scores = _to_matrix(users["features"]) @ item_matrix.T
            _, seen_counts = get_list_offsets_and_sizes(users["seen"])
            scores[
                np.repeat(np.arange(len(users)), seen_counts),
                users["seen"].flatten().to_numpy(),
            ] = -np.inf
            top_items = top_k_per_row(scores, k, above=-np.inf)
            id_columns = {
                "user_id": users["user_id"].take(top_items.groups),
                "item_id": item_ids.take(top_items.members),
            }
            yield pa.record_batch(id_columns | {"score": top_items.scores})


def _to_matrix(factors: pa.ListArray) -> np.ndarray:
    return factors.flatten().to_numpy().astype(np.float64).reshape(len(factors), -1)
