"""Exact order statistics for groups of any size, without fully sorting heavy groups.

Each target position in a heavy group has a search range known to contain it. Sampled pivots split the range into
buckets, tasks count their rows per bucket, and the bucket containing the position becomes the next range. Only pivots
and counts are shuffled. Each iteration shrinks a range about 100x, until it is a single value or small enough to sort.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.operators.skew import (
    HeavyGroups,
    attach,
    broadcast_if_small,
    max_group_rows,
    apply_skew_aware,
)
from orderpulse.sources.scratch import materialize

# Each search range is split into at most 2**PART_BITS buckets.
PART_BITS = 8

# Maps a group's value count to a zero-based position in ascending sort order.
PositionFunction = Callable[[Column], Column]


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    places: Mapping[str, PositionFunction],
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Return each group's ``value_count`` and one column per entry in ``places`` with the value at that position.

    Values may be of any orderable type. Nulls are ignored and duplicates are counted. A group with no values gets a
    count of 0 and null statistics. Heavy groups are detected by counting rows unless ``heavy`` is given.
    """

    def select_by_sorting(regular_df: DataFrame) -> DataFrame:
        value_count = F.size("_values").cast("bigint")
        statistics = (
            F.get("_values", position_fn(value_count).cast("int")).alias(name)
            for name, position_fn in places.items()
        )
        return _collect_sorted_values(regular_df, keys).select(
            *keys, value_count.alias("value_count"), *statistics
        )

    values = df.select(*keys, F.col(value_col).alias("_value"))
    return apply_skew_aware(
        values,
        keys,
        select_by_sorting,
        partial(by_narrowing, keys=keys, places=places),
        heavy,
    )


def _collect_sorted_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_value")).alias("_values")
    )


def by_narrowing(
    values: DataFrame, keys: Sequence[str], places: Mapping[str, PositionFunction]
) -> DataFrame:
    """Compute order statistics of ``_value`` for groups known to be heavy. See :func:`compute_order_statistics`.

    Each search has a ``_name``, a range from ``_low`` to ``_high`` containing ``_rows`` values, and a target offset
    (``_place``) within that range.
    """
    value_count = F.col("value_count")
    range_keys = [*keys, "_low"]
    group_stats = values.groupBy(*keys).agg(
        F.count("_value").alias("value_count"), *_ends("_low", "_high")
    )
    target_positions = F.create_map(
        *(
            entry
            for name, position_fn in places.items()
            for entry in (F.lit(name), position_fn(value_count))
        )
    )
    searches = group_stats.select(
        "*",
        value_count.alias("_rows"),
        F.explode(target_positions).alias("_name", "_place"),
    )
    searches = materialize(searches, "places")

    needs_narrowing = _is_unresolved() & (
        F.col("_rows") > max_group_rows(values.sparkSession)
    )
    for iteration in count():
        candidates = _filter_to_search_ranges(values, searches, keys)
        if searches.filter(needs_narrowing).isEmpty():
            break
        if iteration:
            candidates = materialize(candidates, "candidates")
            values = candidates.drop("_low")
        searches = materialize(
            _narrow_search_ranges(
                searches,
                _count_pivot_buckets(candidates, range_keys, iteration),
                range_keys,
            ),
            "places",
        )

    with_values = attach(
        searches, _collect_sorted_values(candidates, range_keys), range_keys
    )
    selected_value = F.coalesce(F.get("_values", F.col("_place").cast("int")), "_low")
    statistics = (
        F.max(F.when(F.col("_name") == name, selected_value)).alias(name)
        for name in places
    )
    return with_values.groupBy(*keys, value_count).agg(*statistics)


def _is_unresolved() -> Column:
    return ~F.col("_low").eqNullSafe(F.col("_high"))


def _ends(min_col: str, max_col: str) -> list[Column]:
    return [F.min("_value").alias(min_col), F.max("_value").alias(max_col)]


def _filter_to_search_ranges(
    values: DataFrame, searches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return values within an unresolved search range, tagged with its ``_low``. A group's ranges never overlap."""
    ranges = searches.filter(_is_unresolved()).select(*keys, "_low", "_high").distinct()
    in_range = F.col("_value").between(F.col("_low"), F.col("_high"))
    return (
        attach(values, broadcast_if_small(ranges), keys, "inner")
        .filter(in_range)
        .drop("_high")
    )


def _count_pivot_buckets(
    candidates: DataFrame, range_keys: Sequence[str], iteration: int
) -> DataFrame:
    """Split each range at its pivots and return each bucket's bounds, row count and preceding row count (``_before``).

    Pivots are sampled from distinct values so that duplicates cannot dominate the sample. The minimum is always
    a pivot, which guarantees that every bucket is smaller than its range.
    """
    value_hash = F.xxhash64(F.lit(iteration), "_value")
    hash_groups = candidates.groupBy(
        *range_keys, F.pmod(value_hash, F.lit(2**PART_BITS - 2))
    )
    sampled = hash_groups.agg(F.min_by("_value", value_hash).alias("_value"))
    pivots = _collect_sorted_values(sampled, range_keys).withColumn(
        "_values", F.array_prepend("_values", F.col("_low"))
    )

    # Binary search for the bucket index: the number of pivots below the value.
    pivots = broadcast_if_small(materialize(pivots, "pivots"))
    bucket = F.col("_part")
    bucketed = attach(candidates, pivots, range_keys).withColumn("_part", F.lit(0))
    for stride in (2**bit for bit in reversed(range(PART_BITS))):
        above_pivot = F.get("_values", bucket + (stride - 1)) < F.col("_value")
        bucketed = bucketed.withColumn(
            "_part", F.when(above_pivot, bucket + stride).otherwise(bucket)
        )
    buckets = bucketed.groupBy(*range_keys, bucket).agg(
        F.count("*").alias("_part_rows"), *_ends("_part_low", "_part_high")
    )
    running_count = F.sum("_part_rows").over(
        Window.partitionBy(*range_keys).orderBy(bucket)
    )
    return buckets.withColumn("_before", running_count - F.col("_part_rows"))


def _narrow_search_ranges(
    searches: DataFrame, buckets: DataFrame, range_keys: Sequence[str]
) -> DataFrame:
    subranges = attach(
        searches.filter(_is_unresolved()), buckets, range_keys, "inner"
    ).withColumns(
        {name: F.col(f"_part{name}") for name in ("_low", "_high", "_rows")}
        | {"_place": F.col("_place") - F.col("_before")}
    )
    narrowed = subranges.filter(
        (F.col("_place") >= 0) & (F.col("_place") < F.col("_rows"))
    )
    return narrowed.select(*searches.columns).unionByName(
        searches.filter(~_is_unresolved())
    )
