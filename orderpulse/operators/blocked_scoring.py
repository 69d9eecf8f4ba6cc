"""Exact scoring for catalogues of any size, using tiled sparse matrix multiplication.

Candidate items are hash-partitioned into bands and users into lanes, each with a bounded number of entries. A tile is
one (lane, band) pair. Each task multiplies a lane's affinities by a band's similarities and emits one row per user
with their top items in that band. All other scores are discarded within the task.

Within a band, items are split into blocks by descending degree. A user's affinities multiplied by each source item's
maximum similarity to a block give an upper bound on their scores in it, so blocks that cannot beat their k-th score
are pruned. To find the top users per item, users are scored against a block in batches by descending upper bound,
stopping once no remaining user can enter the top k of any item in the block.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from orderpulse.functions.numeric import round_score
from orderpulse.operators.arrays import (
    BLOCK_CELLS,
    TIE_TOLERANCE,
    TopKResult,
    top_k_per_group,
    concatenate_ranges,
    get_list_offsets_and_sizes,
    slice_by_cost,
)
from orderpulse.operators.cooccurrence import symmetrise_pairs
from orderpulse.operators.scoring import Scorer, build_user_profiles
from orderpulse.operators.skew import Transform, attach, get_shuffle_partitions, spread
from orderpulse.sources.scratch import materialize

# Approximate number of entries per task from each of the similarity and affinity matrices.
TILE_ENTRIES_SETTING = "spark.orderpulse.tileEntries"
DEFAULT_TILE_ENTRIES = 4_000_000

BLOCKS_PER_BAND = 8

# The first batch has k times this many users, and each subsequent batch grows by the same factor.
BATCH_GROWTH_FACTOR = 4

_TILE_KEY = ("_lane", "_band")


class BlockScorer(Scorer):
    """Tile-based scorer. ``items`` must have a row for every item, and ``similarity`` must be non-negative.

    The optional ``catalogue`` columns identify the catalogue in all three tables. Catalogues never share a tile.
    """

    def __init__(
        self,
        similarity: DataFrame,
        items: DataFrame,
        *,
        symmetric: bool,
        catalogue: Sequence[str] = (),
    ):
        self._items = items
        self._catalogue = list(catalogue)
        self._tile_entries = int(
            items.sparkSession.conf.get(TILE_ENTRIES_SETTING, str(DEFAULT_TILE_ENTRIES))
        )
        self._with_link_count = self._counter(similarity, "_links")
        self._n_bands = F.ceil(
            (1 + symmetric) * F.greatest("_links", F.lit(1)) / self._tile_entries
        )
        if symmetric:
            is_diagonal = F.col("item_id") == F.col("other_item_id")
            similarity = symmetrise_pairs(similarity.where(~is_diagonal)).unionByName(
                similarity.where(is_diagonal)
            )
        band = _hash_bucket(["other_item_id"], self._n_bands).alias("_band")
        grouped = self._with_link_count(similarity).groupBy(
            *catalogue, "_links", band, "item_id"
        )
        targets = F.collect_list(F.struct("other_item_id", "similarity"))
        self._links = materialize(grouped.agg(targets.alias("to")), "links")

    def best_items(
        self,
        affinity: DataFrame,
        k: int,
        by: Sequence[str] = (),
        unit_range: bool = False,
    ) -> DataFrame:
        user_keys = [*self._catalogue, *by, "user_id"]
        dtypes = dict(affinity.dtypes)
        fields = [f"{name} {dtypes[name]}" for name in user_keys]
        fields += [
            f"best array<struct<negated: double, item_id: {dtypes['item_id']}>>",
            "reached bigint",
        ]
        tiles = self._tiles(
            affinity,
            user_keys,
            ["affinity", "unit_affinity"] if unit_range else ["affinity"],
        )
        candidates = tiles.applyInArrow(
            lambda profiles, links: _select_top_items(profiles, links, k),
            ", ".join([*fields, "unit_min double", "unit_max double"]),
        )
        aggregates = {
            "best": F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        }
        if unit_range:
            candidates = self._counter(self._items, "_items")(candidates)
            unit_min = F.when(F.sum("reached") < F.max("_items"), 0.0).otherwise(
                F.min("unit_min")
            )
            aggregates |= {"unit_min": unit_min, "unit_max": F.max("unit_max")}
        per_user = candidates.groupBy(*user_keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        exploded = per_user.select("*", F.posexplode("best").alias("_place", "_pick"))
        rank = (F.col("_place") + 1).alias("rank")
        score = (-F.col("_pick.negated")).alias("score")
        return exploded.select(
            *user_keys, rank, "_pick.item_id", score, *list(aggregates)[1:]
        )

    def _contenders(self, affinity: DataFrame, k: int) -> DataFrame:
        dtypes = dict(affinity.dtypes)
        return self._tiles(
            affinity, [*self._catalogue, "user_id"], ["affinity"]
        ).applyInArrow(
            lambda profiles, links: _select_top_users(profiles, links, k),
            f"item_id {dtypes['item_id']}, user_id {dtypes['user_id']}, score double",
        )

    def _tiles(
        self, affinity: DataFrame, user_keys: list[str], weights: list[str]
    ) -> PandasCogroupedOps:
        """Cogroup each lane's profiles with each band's links, using enough lanes to give every task a tile."""
        tile_keys = [*self._catalogue, *_TILE_KEY]
        with_entry_count = self._counter(affinity, "_entries")
        total_entries = (
            F.lit(affinity.count()) if self._catalogue else F.col("_entries")
        )
        entries_per_task = (
            F.floor(
                total_entries
                * self._n_bands
                / get_shuffle_partitions(affinity.sparkSession)
            )
            + 1
        )
        n_lanes = F.ceil(
            F.greatest("_entries", F.lit(1))
            / F.least(entries_per_task, F.lit(self._tile_entries))
        )

        profiles = with_entry_count(
            self._with_link_count(build_user_profiles(affinity, user_keys, weights))
        )
        tile_columns = [
            _hash_bucket(user_keys, n_lanes).alias("_lane"),
            _explode_buckets(self._n_bands).alias("_band"),
        ]
        profiles = spread(
            profiles.select(*user_keys, "profile", *tile_columns), tile_keys
        )
        links = spread(
            with_entry_count(self._links).withColumn(
                "_lane", _explode_buckets(n_lanes)
            ),
            tile_keys,
        )
        return profiles.groupBy(*tile_keys).cogroup(links.groupBy(*tile_keys))

    def _counter(self, df: DataFrame, name: str) -> Transform:
        """Return a transform that adds the per-catalogue row count of ``df`` as the column ``name``."""
        if not self._catalogue:
            return partial(
                DataFrame.withColumn, colName=name, col=F.lit(df.count()).cast("bigint")
            )
        counts = materialize(
            df.groupBy(*self._catalogue).agg(F.count("*").alias(name)),
            "catalogue-sizes",
        )
        return partial(attach, summary=counts, keys=self._catalogue, how="inner")


def _hash_bucket(columns: Sequence[str], n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), n_buckets)


def _explode_buckets(n_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_buckets - 1))


class SimilarityBlock(NamedTuple):
    """The similarities to a subset of a band's ``items``, in a CSR-style layout with one row per source item."""

    items: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray
    similarities: np.ndarray


class CandidateScores(NamedTuple):
    """Scored user-item pairs, with one row of ``sums`` per weight and a mask of the ``unseen`` pairs."""

    users: np.ndarray
    items: np.ndarray
    sums: np.ndarray
    unseen: np.ndarray


class Tile:
    """One lane and one band as arrays. Users are indexed by row position, and the band's ``items`` by sort order."""

    def __init__(self, profiles: pa.Table, links: pa.Table):
        sources, adjacency_lists = (
            links[name].combine_chunks() for name in ("item_id", "to")
        )
        targets, similarities = adjacency_lists.flatten().flatten()
        self.items = targets.unique().sort()
        self._targets = _find_indices(targets, self.items)
        self._similarities = similarities.to_numpy()
        self._origins = np.repeat(
            np.arange(len(sources)), get_list_offsets_and_sizes(adjacency_lists)[1]
        )
        # Append a sentinel source for profile items that have no links into this band.
        self._source_items = np.append(
            _find_indices(sources, self.items), len(self.items)
        )

        entries = profiles["profile"].combine_chunks()
        _, profile_items, *weights = entries.flatten().flatten()
        self.n_users = len(entries)
        self.weights = np.stack(weights)
        self._starts, self._sizes = get_list_offsets_and_sizes(entries)
        self._users = np.repeat(np.arange(self.n_users), self._sizes)
        self._sources, self._seen = _find_indices(
            profile_items, sources
        ), _find_indices(profile_items, self.items)

    def blocks(self) -> Iterator[SimilarityBlock]:
        """Yield blocks with roughly equal link counts, in descending order of item degree."""
        degrees = np.bincount(self._targets)
        by_degree = np.argsort(-degrees, kind="stable")
        for chunk in slice_by_cost(
            degrees[by_degree], len(self._targets) // BLOCKS_PER_BAND + 1
        ):
            columns = self._columns_of(by_degree[chunk])[self._targets]
            mask = columns >= 0
            sizes = np.bincount(self._origins[mask], minlength=len(self._source_items))
            yield SimilarityBlock(
                by_degree[chunk],
                np.cumsum(sizes) - sizes,
                sizes,
                columns[mask],
                self._similarities[mask],
            )

    def bounds(
        self, block: SimilarityBlock, weight_index: int, with_seen: bool
    ) -> np.ndarray:
        """Return each user's score upper bound in the block for one weight. Covers seen items only if ``with_seen``."""
        sources = np.repeat(np.arange(len(block.sizes)), block.sizes)
        included = with_seen | (
            self._source_items[sources] != block.items[block.columns]
        )
        row_max = np.zeros(len(block.sizes))
        np.maximum.at(row_max, sources, block.similarities * included)
        return np.bincount(
            self._users,
            np.maximum(self.weights[weight_index], 0) * row_max[self._sources],
            self.n_users,
        )

    def multiply(
        self, block: SimilarityBlock, selected: np.ndarray
    ) -> Iterator[CandidateScores]:
        """Yield the ``selected`` users' scores for a block, in chunks with a bounded number of multiplications."""
        width = len(block.items)
        seen_columns = self._columns_of(block.items)[self._seen]
        fanouts = block.sizes[self._sources] * self.weights.any(axis=0)
        costs = np.bincount(self._users, fanouts, self.n_users)
        selected = np.flatnonzero(selected & (costs > 0))
        for chunk in (
            slice_by_cost(costs[selected], BLOCK_CELLS) if len(selected) else ()
        ):
            users = selected[chunk]
            entries = concatenate_ranges(self._starts[users], self._sizes[users])
            row_starts = np.repeat(np.arange(len(users)) * width, self._sizes[users])
            fanout = fanouts[entries]
            links = concatenate_ranges(block.starts[self._sources[entries]], fanout)
            cells, inverse = _unique_with_inverse(
                np.repeat(row_starts, fanout) + block.columns[links], len(users) * width
            )
            products = (
                np.repeat(self.weights[:, entries], fanout, axis=1)
                * block.similarities[links]
            )
            sums = np.stack(
                [np.bincount(inverse, terms, len(cells)) for terms in products]
            )
            seen = (row_starts + seen_columns[entries])[seen_columns[entries] >= 0]
            yield CandidateScores(
                users[cells // width],
                block.items[cells % width],
                sums,
                np.isin(cells, seen, invert=True),
            )

    def _columns_of(self, items: np.ndarray) -> np.ndarray:
        columns = np.full(len(self.items) + 1, -1)
        columns[items] = np.arange(len(items))
        return columns


class TopKAccumulator:
    """The running top ``k`` members per group. ``floors`` holds the score thresholds that candidates must exceed."""

    def __init__(self, n_groups: int, k: int):
        self._k, self.floors = k, np.zeros(n_groups)
        self._pool = [
            top_k_per_group(
                np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), k
            )
        ]

    def offer(
        self, groups: np.ndarray, members: np.ndarray, scores: np.ndarray
    ) -> None:
        """Buffer the candidates that exceed their group's threshold, compacting the buffer when it grows too large."""
        eligible = scores > self.floors[groups]
        self._pool.append(
            top_k_per_group(
                groups[eligible],
                members[eligible],
                round_score(scores[eligible]),
                self._k,
            )
        )
        if sum(len(chunk.groups) for chunk in self._pool) > 2 * self._k * len(
            self.floors
        ):
            self.ranked()

    def ranked(self) -> TopKResult:
        """Return the current top ``k``, ordered by group and rank, and update the score thresholds."""
        top = top_k_per_group(
            *map(np.concatenate, zip(*(chunk[:3] for chunk in self._pool))), self._k
        )
        self.floors[top.groups[top.ranks == self._k]] = top.scores[
            top.ranks == self._k
        ] * (1 - TIE_TOLERANCE)
        self._pool = [top]
        return top


def _find_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if it is missing."""
    return (
        pc.index_in(values, value_set)
        .fill_null(len(value_set))
        .to_numpy()
        .astype(np.int64)
    )


def _unique_with_inverse(
    cells: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique cells and their inverse indices. For dense input, a boolean mask is faster than sorting."""
    if n_cells > 8 * len(cells):
        return np.unique(cells, return_inverse=True)
    present = np.zeros(n_cells, bool)
    present[cells] = True
    return np.flatnonzero(present), (np.cumsum(present) - 1)[cells]


def _select_top_items(profiles: pa.Table, links: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` items in the band and, given a second weight, its range over the scored items."""
    if not profiles.num_rows or not links.num_rows:
        return pa.table({})
    tile = Tile(profiles, links)
    accumulator = TopKAccumulator(tile.n_users, k)
    has_unit_weights = len(tile.weights) > 1
    n_processed = 0
    n_scored, unit_min, unit_max = (
        np.full(tile.n_users, initial) for initial in (0, np.inf, 0.0)
    )
    for block in tile.blocks():
        selected = tile.bounds(block, 0, with_seen=False) > accumulator.floors
        if has_unit_weights:
            # Once a user has an unscored item, their minimum unit score is known to be 0.
            selected |= (n_scored == n_processed) | (
                tile.bounds(block, 1, with_seen=True) > unit_max
            )
        for candidates in tile.multiply(block, selected):
            accumulator.offer(
                candidates.users,
                candidates.items,
                candidates.sums[0] * candidates.unseen,
            )
            if has_unit_weights:
                np.add.at(n_scored, candidates.users, 1)
                np.minimum.at(unit_min, candidates.users, candidates.sums[1])
                np.maximum.at(unit_max, candidates.users, candidates.sums[1])
        n_processed += len(block.items)
        accumulator.ranked()

    top = accumulator.ranked()
    entries = pa.StructArray.from_arrays(
        [pa.array(-top.scores), tile.items.take(top.members)], ["negated", "item_id"]
    )
    lists = pa.ListArray.from_arrays(
        np.searchsorted(top.groups, np.arange(tile.n_users + 1)).astype(np.int32),
        entries,
    )
    user_keys = profiles.drop_columns(["profile", *_TILE_KEY])
    result_columns = {
        "best": lists,
        "reached": n_scored,
        "unit_min": unit_min,
        "unit_max": unit_max,
    }
    return pa.table(
        dict(zip(user_keys.column_names, user_keys.columns)) | result_columns
    )


def _select_top_users(profiles: pa.Table, links: pa.Table, k: int) -> pa.Table:
    """Return the lane's top ``k`` users for each item in the band."""
    if not profiles.num_rows or not links.num_rows:
        return pa.table({})
    profiles = profiles.sort_by("user_id")
    tile = Tile(profiles, links)
    accumulator = TopKAccumulator(len(tile.items), k)
    for block in tile.blocks():
        upper_bounds = tile.bounds(block, 0, with_seen=False)
        for batch_mask in _batch_by_upper_bound(upper_bounds, BATCH_GROWTH_FACTOR * k):
            selected = batch_mask & (
                upper_bounds > accumulator.floors[block.items].min()
            )
            if not selected.any():
                break
            for candidates in tile.multiply(block, selected):
                accumulator.offer(
                    candidates.items,
                    candidates.users,
                    candidates.sums[0] * candidates.unseen,
                )
            accumulator.ranked()
    top = accumulator.ranked()
    user_ids = profiles["user_id"].take(top.members)
    return pa.table(
        {
            "item_id": tile.items.take(top.groups),
            "user_id": user_ids,
            "score": top.scores,
        }
    )


def _batch_by_upper_bound(
    upper_bounds: np.ndarray, initial_size: int
) -> Iterator[np.ndarray]:
    """Yield masks for exponentially growing batches of users, in descending order of upper bound."""
    ranks = np.argsort(np.argsort(-upper_bounds))
    start = 0
    size = max(initial_size, 1)
    while start < len(upper_bounds):
        yield (ranks >= start) & (ranks < start + size)
        start = start + size
        size = size * BATCH_GROWTH_FACTOR
