"""Skew-aware prefix scans: running sums, minima, maxima and as-of values over ordered groups of any size.

A window function can aggregate a row's preceding rows, but processes the whole group in one task. Heavy groups are
range-partitioned instead. Each range is reduced to a partial aggregate, the partials are scanned in order, and the
result is carried into the next range and combined with its local window aggregate.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderpulse.operators.ordering import in_sorted_ranges
from orderpulse.operators.skew import (
    HeavyGroups,
    Transform,
    attach,
    gather,
    heavy_groups,
)
from orderpulse.sources.scratch import materialize


class ScanOperator(NamedTuple):
    """An associative aggregation that ignores nulls.

    ``in_order`` is the window aggregate, ``unordered`` is the group aggregate for rows with an ``_index`` column,
    and ``join`` merges an earlier partial result with a later one.
    """

    in_order: Callable[[Column], Column]
    unordered: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


SUM = ScanOperator(
    F.sum, F.sum, lambda earlier, later: F.coalesce(earlier + later, earlier, later)
)
MIN = ScanOperator(F.min, F.min, F.least)
MAX = ScanOperator(F.max, F.max, F.greatest)
LAST = ScanOperator(
    lambda value: F.last(value, ignorenulls=True),
    lambda value: F.max_by(value, F.when(value.isNotNull(), F.col("_index"))),
    lambda earlier, later: F.coalesce(later, earlier),
)


class Scan(NamedTuple):
    """An aggregation of ``value`` from the start of the group to ``end``, an offset from the current row."""

    fold: ScanOperator
    value: Column | str
    end: int

    @property
    def column(self) -> Column:
        """The column to aggregate."""
        return F.col(self.value) if isinstance(self.value, str) else self.value

    @property
    def is_whole(self) -> bool:
        """Whether the window frame covers the entire group."""
        return self.end == Window.unboundedFollowing

    def over(self, window: WindowSpec) -> Column:
        """Return the scan expression over an ordered window."""
        return self.fold.in_order(self.column).over(
            window.rowsBetween(Window.unboundedPreceding, self.end)
        )


def before(fold: ScanOperator, value: Column | str) -> Scan:
    """Build an exclusive scan, which is null for the first row. With ``LAST`` this is the previous non-null value."""
    return Scan(fold, value, -1)


def so_far(fold: ScanOperator, value: Column | str) -> Scan:
    """Build an inclusive scan, ending at the current row. With ``LAST`` this forward-fills nulls."""
    return Scan(fold, value, Window.currentRow)


def whole(fold: ScanOperator, value: Column | str) -> Scan:
    """Build a scan that aggregates the entire group."""
    return Scan(fold, value, Window.unboundedFollowing)


def apply_prefix_scans(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *passes: Mapping[str, Scan],
    condense: Transform = lambda df: df,
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Add a column per scan, sorting each group by ``order_by``. Later ``passes`` may read columns from earlier ones.

    ``condense`` can pre-aggregate rows within groups; for non-heavy groups it shares a single shuffle with all passes.
    Ties are ordered arbitrarily. Nulls sort first, and null keys are grouped like any other key.
    Heavy groups are detected by counting rows unless ``heavy`` is given.
    """
    heavy = heavy or heavy_groups(df, keys)
    regular_df, heavy_df = heavy.split(df, keys)
    result, window = condense(
        gather(regular_df, keys, heavy.n_rows)
    ), Window.partitionBy(*keys).orderBy(*order_by)
    for scans in passes:
        result = result.withColumns(
            {name: scan.over(window) for name, scan in scans.items()}
        )
    if heavy_df is None:
        return result

    ranges = in_sorted_ranges(condense(heavy_df), [*keys, *order_by])
    for pass_index, scans in enumerate(passes):
        ranges = _scan_across_ranges(
            materialize(ranges, "ranges") if pass_index else ranges, keys, scans
        )
        ranges = ranges.withColumns(
            {name: F.col(name).cast(result.schema[name].dataType) for name in scans}
        )
    return result.unionByName(ranges.select(*result.columns))


def _scan_across_ranges(
    ranges: DataFrame, keys: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    range_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys).orderBy("_range")
    range_window = Window.partitionBy(*range_keys).orderBy("_index")
    partial_aggs = []
    carry_exprs = []
    result_exprs = {}
    for name, scan in scans.items():
        carry_col = f"_carried_{name}"
        partial_aggs.append(scan.fold.unordered(scan.column).alias(carry_col))
        carry_exprs.append(
            (whole if scan.is_whole else before)(scan.fold, carry_col)
            .over(group_window)
            .alias(carry_col)
        )
        result_exprs[name] = (
            F.col(carry_col)
            if scan.is_whole
            else scan.fold.join(F.col(carry_col), scan.over(range_window))
        )
    carry_df = (
        ranges.groupBy(*range_keys).agg(*partial_aggs).select(*range_keys, *carry_exprs)
    )
    return (
        attach(ranges, carry_df, range_keys)
        .withColumns(result_exprs)
        .drop(*carry_df.columns[len(range_keys) :])
    )
