"""Skew handling for tables in which one customer, product or day holds a large share of the rows.

The operators follow three rules. Aggregations use map-side partial aggregation. A window or collected list spans
a whole group only if the calendar bounds its size or :func:`heavy_groups` has measured it. Aggregates are
joined back to their rows with :func:`attach`.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.functions.numeric import sum_or_zero
from orderpulse.session import temporary_settings
from orderpulse.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.orderpulse.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

TASK_ROWS_SETTING = "spark.orderpulse.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Approximate compressed shuffle size of a row with a few key and numeric columns.
SHUFFLED_ROW_BYTES = 16

# A group with this share of all rows causes a straggler even if it fits in one task, unless it is tiny.
DOMINANT_SHARE, MIN_DOMINANT_ROWS = 0.2, 2_000

# Maximum number of heavy keys for a pushed-down filter and for a broadcast. Larger sets use a regular join.
MAX_LITERAL_KEYS = 16
MAX_BROADCAST_KEYS = 1_000_000

# Maximum row count for broadcasting a materialized summary.
MAX_BROADCAST_SUMMARIES = 100_000

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort or buffer."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task after a shuffle."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def attach(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a summary with one or two rows per key to potentially skewed rows, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the summary if it is small at runtime, and otherwise splits
    skewed partitions. Skew join optimization only applies if both sides come directly from a shuffle
    and no later step reuses the partitioning. A plain join against an aggregate on the same keys
    does not qualify. This join does, because null-safe keys hash differently from plain ones.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition small but compute-heavy data over all shuffle partitions, preventing AQE from coalescing them."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a materialized summary and add a broadcast hint if it is small, before Spark shuffles the other side."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_SUMMARIES
        else materialized_df
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return a task count that bounds the rows per task and uses every core, or None if one task is enough."""
    n_tasks = math.ceil(n_rows / get_rows_per_task(spark))
    return max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else None


def gather(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the approximate total row count ``n_rows``.

    Spark would size partitions by compressed bytes, a poor estimate of the memory that consecutive sorts need.
    """
    n_tasks = estimate_task_count(rows.sparkSession, n_rows)
    return rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)


def limit_task_size(spark: SparkSession, n_rows: int) -> AbstractContextManager[None]:
    """Tune AQE so that joins and aggregations over about ``n_rows`` narrow rows use the task size of :func:`gather`.

    Map-side aggregation and skew join optimization still apply. The settings only affect queries executed inside
    the ``with`` block, not DataFrames that are defined there and evaluated later.
    """
    n_tasks = estimate_task_count(spark, n_rows)
    partition_bytes = get_rows_per_task(spark) * SHUFFLED_ROW_BYTES
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            n_tasks or 1, get_shuffle_partitions(spark)
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": partition_bytes // 4,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_bytes
        * 4,
    }
    return temporary_settings(spark, settings if n_tasks else {})


class DetailTable(NamedTuple):
    """A lookup table with one row per ``keys``, at a finer grain than the groups of the rows it enriches."""

    table: DataFrame
    keys: Sequence[str]


@dataclass(frozen=True)
class HeavyGroups:
    """Keys of the groups that are too large for one task or dominate their table, as a short list or a DataFrame.

    The keys only affect the execution path, never the result, so they can be reused for any table whose groups are
    no larger than the counted ones, regardless of key column names. ``n_rows`` is the counted table's row count.
    """

    listed: Sequence[tuple] = ()
    table: DataFrame | None = None
    n_rows: int = 0

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into regular and heavy groups. The second element is None if no group is heavy."""
        if self.table is not None:
            heavy_keys = self.table.toDF(*keys)
            return attach(rows, heavy_keys, keys, "left_anti"), attach(
                rows, heavy_keys, keys, "left_semi"
            )
        if not self.listed:
            return rows, None
        matches = (
            [F.col(key).eqNullSafe(value) for key, value in zip(keys, group)]
            for group in self.listed
        )
        is_heavy = reduce(or_, (reduce(and_, match) for match in matches))
        return rows.filter(~is_heavy), rows.filter(is_heavy)


def heavy_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None, copies: int = 1
) -> HeavyGroups:
    """Detect heavy groups by row count. ``rows`` may contain several ``copies`` of a table under different keys."""
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    heavy_keys = group_sizes.filter(
        _is_heavy(group_sizes, max_rows, DOMINANT_SHARE / copies)
    ).select(*keys)
    limited_keys = heavy_keys.orderBy(*keys).limit(MAX_BROADCAST_KEYS + 1)
    collected = limited_keys.unionByName(
        group_sizes.agg(sum_or_zero("_rows").alias("_rows")), allowMissingColumns=True
    ).toArrow()
    (n_rows,) = collected["_rows"].drop_null().to_pylist()
    return replace(
        _choose_key_representation(
            heavy_keys,
            collected.filter(collected["_rows"].is_null()).drop_columns("_rows"),
        ),
        n_rows=n_rows,
    )


def split_heavy(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Run :func:`heavy_groups` on the rows and split them into regular and heavy groups."""
    return heavy_groups(rows, keys, max_rows).split(rows, keys)


def heavy_flag_column(keys: Sequence[str]) -> str:
    """Return the name of the column that flags rows stored outside the buckets of a table bucketed by ``keys``."""
    return "_".join(["_heavy", *keys])


def apply_skew_aware(
    rows: DataFrame,
    keys: Sequence[str],
    regular_transform: Transform,
    heavy_transform: Transform,
    heavy: HeavyGroups | None = None,
    details: DetailTable | None = None,
) -> DataFrame:
    """Apply one of two equivalent transforms by group size. Groups are counted unless ``heavy`` is given.

    ``regular_transform`` receives the regular groups partitioned by ``keys``, so its windows and aggregations need
    no further shuffle. ``heavy_transform`` receives the heavy groups, if any, and must keep them distributed.
    Both inputs include the columns of ``details``. Without ``details``, rows that have the :func:`heavy_flag_column`
    for ``keys`` are neither counted nor shuffled.
    """
    if (flag_column := heavy_flag_column(keys)) in rows.columns and details is None:
        regular_rows, flagged_rows = (
            rows.filter(F.col(flag_column) == is_heavy).drop(flag_column)
            for is_heavy in (False, True)
        )
        heavy_rows = None if flagged_rows.isEmpty() else flagged_rows
    else:
        regular_rows, heavy_rows = _route_by_group_size(
            rows.drop(flag_column), keys, heavy or heavy_groups(rows, keys), details
        )
    result = regular_transform(regular_rows)
    return (
        result
        if heavy_rows is None
        else result.unionByName(heavy_transform(heavy_rows))
    )


def _route_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    heavy: HeavyGroups,
    details: DetailTable | None,
) -> tuple[DataFrame, DataFrame | None]:
    regular_rows, heavy_rows = heavy.split(rows, keys)
    if details is None:
        return gather(regular_rows, keys, heavy.n_rows), heavy_rows

    # Union the details with the rows so that they share one shuffle; a join would need an extra one.
    regular_details, heavy_details = heavy.split(details.table, keys)
    combined = regular_rows.withColumn("_is_row", F.lit(True)).unionByName(
        regular_details, allowMissingColumns=True
    )
    detail_window = Window.partitionBy(*details.keys)
    detail_columns = {
        name: F.max(name).over(detail_window)
        for name in details.table.drop(*details.keys).columns
    }
    regular_rows = (
        gather(combined, keys, heavy.n_rows)
        .withColumns(detail_columns)
        .filter("_is_row")
        .drop("_is_row")
    )
    if heavy_rows is not None:
        heavy_rows = attach(
            heavy_rows,
            broadcast_if_small(
                materialize(heavy_details, "heavy-details", compact=True)
            ),
            details.keys,
        )
    return regular_rows, heavy_rows


def _is_heavy(
    group_sizes: DataFrame, max_rows: int | None, dominant_share: float
) -> Column:
    dominant_threshold = F.greatest(
        dominant_share * group_sizes.agg(F.sum("_rows")).scalar(),
        F.lit(MIN_DOMINANT_ROWS),
    )
    return F.col("_rows") > F.least(
        F.lit(max_rows or max_group_rows(group_sizes.sparkSession)), dominant_threshold
    )


def _choose_key_representation(heavy_keys: DataFrame, found: pa.Table) -> HeavyGroups:
    """Choose the cheapest representation of the keys. ``found`` holds them, capped at ``MAX_BROADCAST_KEYS + 1``."""
    if found.num_rows <= MAX_LITERAL_KEYS:
        return HeavyGroups(
            listed=[tuple(group.values()) for group in found.to_pylist()]
        )
    if found.num_rows <= MAX_BROADCAST_KEYS:
        return HeavyGroups(
            table=F.broadcast(heavy_keys.sparkSession.createDataFrame(found))
        )
    return _materialize_heavy_keys(heavy_keys)


def _materialize_heavy_keys(heavy_keys: DataFrame) -> HeavyGroups:
    return HeavyGroups(table=materialize(heavy_keys, "heavy-keys"))
