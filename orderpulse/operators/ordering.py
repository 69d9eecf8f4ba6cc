"""Exact row numbers, running totals and top-k selection for groups of any size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.operators.skew import (
    HeavyGroups,
    Transform,
    attach,
    apply_skew_aware,
    estimate_task_count,
)
from orderpulse.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the upper bits.
ROW_BITS = 33


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group with their ``rank``. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def sort_globally(
    rows: DataFrame, order: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Sort all rows, using the estimate ``n_rows`` to size range partitions so they can be sorted in memory."""
    n_partitions = estimate_task_count(rows.sparkSession, n_rows)
    return (
        rows.repartitionByRange(n_partitions, *order).sortWithinPartitions(*order)
        if n_partitions
        else rows.orderBy(*order)
    )


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. ``order`` must have no ties.

    Each task numbers one range partition; only the partition row counts are collected to the driver.
    """
    partitioned_df = in_sorted_ranges(rows, order)
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_range")
    ]
    return partitioned_df.withColumn(output_col, offset + F.col("_index")).drop(
        "_range", "_index"
    )


def add_group_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    pre_aggregate: Transform = lambda rows: rows,
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the group size as ``group_rows``.

    ``pre_aggregate`` may first merge rows within groups; for regular groups it shares the window's shuffle.
    ``order`` must have no ties after this step.
    """

    def number_with_window(regular_df: DataFrame) -> DataFrame:
        numbered_df = _add_window_totals(
            pre_aggregate(regular_df), keys, order, F.lit(1)
        )
        return numbered_df.withColumnsRenamed(
            {"running_total": "position", "group_total": "group_rows"}
        )

    return apply_skew_aware(
        rows,
        keys,
        number_with_window,
        lambda skewed_df: add_row_number_by_range(
            pre_aggregate(skewed_df), keys, order
        ),
        heavy,
    )


def add_row_number_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Number rows as in :func:`add_group_row_number`, using range partitions and offsets for skewed groups."""
    partitioned_df = _with_range_offsets(
        in_sorted_ranges(rows, [*keys, *order]), keys, F.lit(1)
    )
    position = F.col("_before") + F.col("_index") - F.col("_first_index") + 1
    return partitioned_df.select(
        *rows.columns,
        position.alias("position"),
        F.col("group_total").alias("group_rows"),
    )


def add_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Add the cumulative sum (``running_total``) and overall sum (``group_total``) of ``weight`` per group.

    ``order`` must have no ties. Skewed groups are range-partitioned as in :func:`add_row_number_by_range`.
    """

    def add_totals_by_range(heavy: DataFrame) -> DataFrame:
        partitioned_df = _with_range_offsets(
            in_sorted_ranges(heavy, [*keys, *order]), keys, weight
        )
        local_running_total = F.sum(weight).over(
            Window.partitionBy(*keys, "_range").orderBy("_index")
        )
        return partitioned_df.select(
            *rows.columns,
            (F.col("_before") + local_running_total).alias("running_total"),
            "group_total",
        )

    return apply_skew_aware(
        rows,
        keys,
        lambda regular_df: _add_window_totals(regular_df, keys, order, weight),
        add_totals_by_range,
    )


def _add_window_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "running_total": F.sum(weight).over(running_window),
            "group_total": F.sum(weight).over(full_window),
        }
    )


def in_sorted_ranges(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id ``_range`` and the row's ``_index`` within it.

    The rows are materialized so that both values stay stable across actions.
    """
    row_id = F.col("_mark")
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn("_mark", F.monotonically_increasing_id()), "ranges"
    )
    position_cols = {
        "_range": F.shiftright(row_id, ROW_BITS).cast("int"),
        "_index": row_id.bitwiseAND((1 << ROW_BITS) - 1),
    }
    return indexed_df.withColumns(position_cols).drop("_mark")


def _with_range_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Add the group's ``_first_index`` per range, its weight in preceding ranges (``_before``) and ``group_total``."""
    range_totals = partitioned_df.groupBy(*keys, "_range").agg(
        F.sum(weight).alias("_weight"), F.min("_index").alias("_first_index")
    )
    range_totals = _add_window_totals(range_totals, keys, ["_range"], F.col("_weight"))
    return attach(
        partitioned_df,
        range_totals.withColumn("_before", F.col("running_total") - F.col("_weight")),
        [*keys, "_range"],
    )
