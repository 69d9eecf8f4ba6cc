"""Exact running medians per group and day, in roughly linear time.

Rows are aggregated into histogram bins (``bars``): counts per group, day and value. Groups with few bins use a window
percentile, which re-sorts the bins for each day. Larger groups rank their distinct values and use radix selection to
find the median's rank for all days at once. Cumulative counts among ranks that share a prefix determine each day's
next digit. Those window partitions are bounded by the number of dates, regardless of row count or value cardinality.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.numeric import or_zero
from orderpulse.operators.ordering import add_group_row_number
from orderpulse.operators.skew import (
    attach,
    heavy_groups,
    max_group_rows,
    apply_skew_aware,
)
from orderpulse.sources.scratch import materialize, new_scratch_path, write_with_metrics

MAX_WINDOW_BINS = 512

RADIX_BITS = 4
RADIX = 2**RADIX_BITS


def compute_running_medians(
    df: DataFrame, keys: Sequence[str], date: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the median of non-null values up to and including each ``date``, per group, as ``output_col``.

    Dates before a group's first non-null value are omitted. Null keys are grouped like any other key.
    """
    bars = df.groupBy(*keys, date, F.col(value_col).cast("double").alias("_value")).agg(
        F.count(value_col).alias("_count")
    )
    bars = materialize(bars, "bars")
    heavy = heavy_groups(
        bars, keys, min(MAX_WINDOW_BINS, max_group_rows(df.sparkSession))
    )
    strategies = (
        partial(strategy, keys=keys, date=date)
        for strategy in (_medians_by_window, _medians_by_radix_select)
    )
    return apply_skew_aware(bars, keys, *strategies, heavy).withColumnRenamed(
        "_median", output_col
    )


def _medians_by_window(bars: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    median = F.percentile("_value", 0.5, F.col("_count")).over(
        Window.partitionBy(*keys).orderBy(date)
    )
    return (
        bars.select(*keys, date, median.alias("_median"))
        .filter(F.col("_median").isNotNull())
        .distinct()
    )


def _medians_by_radix_select(
    bars: DataFrame, keys: Sequence[str], date: str
) -> DataFrame:
    """Compute running medians by radix selection over value ranks.

    Each search tracks the target rank's ``_prefix`` and its offset (``_place``) among values to date with that prefix.
    """
    value_ranks = add_group_row_number(
        bars.filter("_count > 0").select(*keys, "_value").distinct(), keys, ["_value"]
    )
    value_ranks = value_ranks.select(
        *keys, "_value", (F.col("position") - 1).cast("bigint").alias("_rank")
    )
    value_ranks, metrics = write_with_metrics(
        value_ranks,
        new_scratch_path(bars.sparkSession, "ranks"),
        {"last": or_zero(F.max("_rank"))},
    )
    ranked = materialize(
        attach(bars, value_ranks, [*keys, "_value"], "inner"), "ranked-bars"
    )

    daily_counts = bars.groupBy(*keys, date).agg(F.sum("_count").alias("_count"))
    daily_counts = daily_counts.withColumn(
        "_size", F.sum("_count").over(Window.partitionBy(*keys).orderBy(date))
    ).filter("_size > 0")
    median_positions = F.array_distinct(
        F.array(F.shiftright(F.col("_size") - 1, 1), F.shiftright("_size", 1))
    )
    searches = daily_counts.select(
        *keys,
        date,
        F.lit(0).cast("bigint").alias("_prefix"),
        F.explode(median_positions).alias("_place"),
    )
    for shift in reversed(range(0, metrics["last"].bit_length(), RADIX_BITS)):
        searches = _extend_radix_prefix(searches, ranked, keys, date, shift)
    middle_values = attach(
        searches.withColumnRenamed("_prefix", "_rank"), value_ranks, [*keys, "_rank"]
    )
    return middle_values.groupBy(*keys, date).agg(F.avg("_value").alias("_median"))


def _extend_radix_prefix(
    searches: DataFrame, ranked: DataFrame, keys: Sequence[str], date: str, shift: int
) -> DataFrame:
    digit = F.shiftright("_rank", shift) % RADIX
    prefix = F.shiftright("_rank", shift + RADIX_BITS).alias("_prefix")
    count_exprs = {
        f"_up_to_{max_digit}": F.when(digit <= max_digit, F.col("_count"))
        for max_digit in range(RADIX - 1)
    }
    daily_counts = ranked.groupBy(*keys, date, prefix).agg(
        *(F.sum(count).alias(name) for name, count in count_exprs.items())
    )

    running_window = Window.partitionBy(*keys, "_prefix").orderBy(date)
    position = F.col("_place")
    running_counts = F.array(
        *(or_zero(F.sum(name).over(running_window)) for name in count_exprs)
    )
    with_counts = searches.unionByName(
        daily_counts, allowMissingColumns=True
    ).withColumn("_counts", running_counts)
    preceding_counts = F.filter("_counts", lambda count: count <= position)
    return with_counts.filter(position.isNotNull()).select(
        *keys,
        date,
        (F.col("_prefix") * RADIX + F.size(preceding_counts)).alias("_prefix"),
        (position - or_zero(F.array_max(preceding_counts))).alias("_place"),
    )
