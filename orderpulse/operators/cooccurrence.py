"""Exact co-occurrence counts: the number of groups, such as users or orders, that contain both items of a pair.

This is the sparse product of the group-by-item matrix with its transpose. Spark collects the groups
into baskets of bounded size and distributes them across tasks. Each task pre-aggregates its pair
counts and Spark sums the partial counts, so a group's pairs are never exploded into individual rows.
A group too large for one basket is split into chunks, and each pair of chunks is processed as one
tile. No data is truncated or dropped.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.arrays import (
    concatenate_ranges,
    get_list_offsets_and_sizes,
    slice_by_cost,
)
from orderpulse.operators.ordering import add_group_row_number, top_k
from orderpulse.operators.skew import attach, max_group_rows, split_heavy, spread
from orderpulse.sources.scratch import materialize

ITEM_PAIR_KEY = ("item_id", "other_item_id")
SIMILARITY_MEASURES = ("cooccurrence", "jaccard", "lift")

MAX_BASKET_ITEMS = 2048

# Number of basket entries a task buffers, and of pairs it generates, before aggregating.
WORKING_SET = 4_000_000


def count_cooccurrence(
    memberships: DataFrame,
    group: Sequence[str],
    *,
    is_new: Column | None = None,
    item_count: float = math.inf,
) -> DataFrame:
    """Count the groups that contain each item pair, where ``item_id`` < ``other_item_id``.

    ``memberships`` has the ``group`` columns and ``item_id``; duplicate rows count once. For incremental
    updates, ``is_new`` flags the added memberships, and only pairs with at least one of them are counted.
    Skew detection is skipped if the total ``item_count`` is known and fits in one basket.
    """
    df = memberships.select(
        *group, "item_id", (F.lit(True) if is_new is None else is_new).alias("_new")
    )
    max_basket_size = min(MAX_BASKET_ITEMS, max_group_rows(df.sparkSession))
    regular, heavy = (
        (df, None)
        if item_count <= max_basket_size
        else split_heavy(df, group, max_basket_size)
    )
    tiles = _collect_baskets(regular, group).select(
        "items", "leading", F.lit(0).alias("partners_from")
    )
    if heavy is not None:
        tiles = tiles.unionByName(_tile_heavy_groups(heavy, group, max_basket_size))
    return count_tile_pairs(tiles)


def count_tile_pairs(tiles: DataFrame, with_diagonal: bool = False) -> DataFrame:
    """Count pairs of each tile's first ``leading`` ``items`` with its later items, from index ``partners_from`` on.

    ``with_diagonal`` includes self-pairs, which count the groups that contain each item.
    """
    item_type = tiles.schema["items"].dataType.elementType.simpleString()
    count_pairs = partial(_count_pairs_in_batches, distance=0 if with_diagonal else 1)
    partial_counts = tiles.mapInArrow(
        count_pairs, f"first {item_type}, second {item_type}, groups bigint"
    )
    pair_key = [
        F.least("first", "second").alias("item_id"),
        F.greatest("first", "second").alias("other_item_id"),
    ]
    return partial_counts.groupBy(*pair_key).agg(F.sum("groups").alias("cooccurrence"))


def with_similarities(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``jaccard`` and ``lift`` to pair counts. ``items`` holds each ``item_id``'s group count as ``frequency``."""
    for key, alias in zip(ITEM_PAIR_KEY, ("_own", "_other")):
        pairs = attach(
            pairs,
            items.select(F.col("item_id").alias(key), F.col("frequency").alias(alias)),
            [key],
        )
    return pairs.select(
        *ITEM_PAIR_KEY,
        *_similarities(F.col("cooccurrence"), F.col("_own"), F.col("_other")),
    )


def compute_pair_similarities(
    memberships: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Compute co-occurrence, Jaccard index and lift for co-occurring pairs, where ``item_id`` < ``other_item_id``."""
    items = memberships.groupBy("item_id").agg(
        F.count_distinct(*group).alias("frequency")
    )
    items = materialize(items, "item-frequencies")
    return with_similarities(
        count_cooccurrence(memberships, group, item_count=items.count()), items
    )


def build_self_pairs(items: DataFrame) -> DataFrame:
    """Return the similarity measures of each item with itself."""
    frequency = F.col("frequency")
    return items.select(
        "item_id",
        F.col("item_id").alias("other_item_id"),
        *_similarities(*[frequency] * 3),
    )


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions."""
    swapped = F.struct(
        F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")
    )
    return pairs.select(
        F.inline(F.array(F.struct(*ITEM_PAIR_KEY), swapped)),
        *pairs.drop(*ITEM_PAIR_KEY).columns,
    )


def find_nearest_items(pairs: DataFrame, k: int, measure: str = "jaccard") -> DataFrame:
    """Return each item's ``k`` nearest neighbours with their ``rank``, breaking ties by ascending item ID."""
    return top_k(
        symmetrise_pairs(pairs), ["item_id"], [F.desc(measure), "other_item_id"], k
    )


def _similarities(cooccurrence: Column, own: Column, other: Column) -> list[Column]:
    return [
        cooccurrence.alias("cooccurrence"),
        (cooccurrence / (own + other - cooccurrence)).alias("jaccard"),
        (cooccurrence / (own.cast("double") * other)).alias("lift"),
    ]


def _collect_baskets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the distinct ``items`` per key, new items first, with the number of new items as ``leading``."""
    new_items = F.collect_set(F.when(F.col("_new"), F.col("item_id")))
    old_items = F.collect_set(F.when(~F.col("_new"), F.col("item_id")))
    return df.groupBy(*keys).agg(
        F.concat(new_items, old_items).alias("items"),
        F.size(new_items).alias("leading"),
    )


def _tile_heavy_groups(
    df: DataFrame, group: Sequence[str], chunk_size: int
) -> DataFrame:
    """Split groups into chunks and pair each chunk with itself and every later one, distributed across tasks."""
    members = materialize(
        df.withColumn("_old", ~F.col("_new")).distinct(), "heavy-members"
    )
    numbered = add_group_row_number(members, group, ["_old", "item_id"]).withColumns(
        {
            "_piece": F.floor((F.col("position") - 1) / chunk_size),
            "_last": F.floor((F.col("group_rows") - 1) / chunk_size),
        }
    )
    chunks = _collect_baskets(numbered, [*group, "_piece", "_last"])
    row_chunks = chunks.select(
        *group,
        F.col("_piece").alias("_row"),
        F.explode(F.sequence("_piece", "_last")).alias("_column"),
        "items",
        "leading",
    )
    column_chunks = chunks.select(
        *group,
        F.explode(F.sequence(F.lit(0), "_piece")).alias("_row"),
        F.col("_piece").alias("_column"),
        F.col("items").alias("_partners"),
    )
    is_diagonal = F.col("_row") == F.col("_column")
    tile_keys = [*group, "_row", "_column"]
    tiles = spread(row_chunks, tile_keys).join(
        spread(column_chunks, tile_keys), tile_keys
    )
    return tiles.select(
        F.when(is_diagonal, F.col("items"))
        .otherwise(F.concat("items", "_partners"))
        .alias("items"),
        "leading",
        F.when(is_diagonal, 0).otherwise(F.size("items")).alias("partners_from"),
    )


def _count_pairs_in_batches(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Pair each tile's leading items with partners at least ``distance`` positions later, and yield partial counts."""
    for tiles in _coalesce_batches(batches):
        encoded = tiles["items"].flatten().dictionary_encode()
        items = encoded.dictionary
        codes = encoded.indices.to_numpy().astype(np.int64)
        starts, sizes = get_list_offsets_and_sizes(tiles["items"])
        leading = tiles["leading"].to_numpy()
        entries = concatenate_ranges(starts, leading)
        partner_starts = np.maximum(
            entries + distance,
            np.repeat(starts + tiles["partners_from"].to_numpy(), leading),
        )
        fanout = np.repeat(starts + sizes, leading) - partner_starts
        for chunk in slice_by_cost(fanout, WORKING_SET):
            left_codes = np.repeat(codes[entries[chunk]], fanout[chunk])
            right_codes = codes[
                concatenate_ranges(partner_starts[chunk], fanout[chunk])
            ]
            pair_codes = np.minimum(left_codes, right_codes) * len(items) + np.maximum(
                left_codes, right_codes
            )
            pair_codes, counts = np.unique(pair_codes, return_counts=True)
            first, second = np.divmod(pair_codes, len(items))
            yield pa.record_batch(
                {
                    "first": items.take(first),
                    "second": items.take(second),
                    "groups": counts,
                }
            )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``WORKING_SET`` entries, to pre-aggregate more pairs before the shuffle."""
    buffer, n_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        n_entries += len(batch["items"].flatten())
        if n_entries >= WORKING_SET:
            yield pa.concat_batches(buffer)
            buffer, n_entries = [], 0
    if n_entries:
        yield pa.concat_batches(buffer)
