"""Outlier detection for any numeric columns and grouping, using Tukey's upper fence with exact quartiles."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from orderpulse.functions.numeric import nan_to_null
from orderpulse.operators.selection import compute_order_statistics
from orderpulse.operators.skew import (
    MAX_BROADCAST_SUMMARIES,
    HeavyGroups,
    heavy_groups,
    apply_skew_aware,
)
from orderpulse.sources.scratch import materialize

# Quantile level of each quartile, in quarters: q1 is 1/4 and q3 is 3/4.
QUARTILES = {"q1": 1, "q3": 3}

IQR_MULTIPLIER = Decimal("1.5")

GROUP = ("scope", "group_id")
GROUP_MEASURE_KEY = (*GROUP, "measure")


def unpivot_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot each row into one row per ``measure`` with its ``value``, converting NaN to null.

    Integer and decimal values stay exact unless one of the measures is floating-point.
    """
    entries = []
    for name in measures:
        data_type = df.schema[name].dataType
        if not isinstance(data_type, NumericType):
            raise ValueError(f"{name} holds no numbers")
        value = (
            nan_to_null(name)
            if isinstance(data_type, FloatType | DoubleType)
            else F.col(name)
        )
        entries.append(F.struct(F.lit(name).alias("measure"), value.alias("value")))
    return df.select("*", F.inline(F.array(*entries)))


def explode_scopes(df: DataFrame, scopes: Mapping[str, Sequence[str]]) -> DataFrame:
    """Explode each row into one row per ``scope`` with its ``group_id``, skipping scopes with a null grouping value.

    The id is 0 for no grouping columns, the column value for one, and JSON for several.
    Ids with incompatible types across scopes are cast to string.
    """
    scope_structs = (
        F.struct(*scope_cols)
        for scope_cols in _build_scope_columns(df, scopes).values()
    )
    return df.select("*", F.inline(F.array(*scope_structs))).filter(
        F.col("group_id").isNotNull()
    )


def _build_scope_columns(
    df: DataFrame, scopes: Mapping[str, Sequence[str]]
) -> dict[str, list[Column]]:
    group_ids = {}
    for scope, columns in scopes.items():
        composite_id = F.when(
            ~F.array_contains(F.array(*map(F.isnull, columns)), True),
            F.to_json(F.struct(*columns)),
        )
        group_ids[scope] = (
            composite_id
            if len(columns) > 1
            else F.col(columns[0]) if columns else F.lit(0).cast("bigint")
        )
    dtypes = {dtype for _, dtype in df.select(*group_ids.values()).dtypes}
    common_type = (
        "bigint"
        if all(dtype.endswith("int") for dtype in dtypes)
        else dtypes.pop() if len(dtypes) == 1 else "string"
    )
    return {
        scope: [
            F.lit(scope).alias("scope"),
            group_id.cast(common_type).alias("group_id"),
        ]
        for scope, group_id in group_ids.items()
    }


def compute_upper_fences(
    values: DataFrame, keys: Sequence[str], heavy: HeavyGroups | None = None
) -> DataFrame:
    """Compute ``value_count``, quartiles ``q1`` and ``q3``, and ``upper_fence`` of the ``value`` column per group.

    Quartiles are interpolated linearly, using decimal arithmetic unless the values are floating-point.
    They are null for groups with only null values.
    """

    def quartile_index(quartile: int, rounding_offset: int, size: Column) -> Column:
        return F.call_function(
            "div", quartile * F.greatest(size - 1, F.lit(0)) + rounding_offset, F.lit(4)
        )

    index_fns, quartile_exprs = {}, {}
    for name, quartile in QUARTILES.items():
        lower, upper = f"_{name}_below", f"_{name}_above"
        index_fns |= {
            lower: partial(quartile_index, quartile, 0),
            upper: partial(quartile_index, quartile, 3),
        }
        fraction = (quartile * (F.col("value_count") - 1) % 4).cast(
            "decimal(1,0)"
        ) * Decimal("0.25")
        delta = F.when(
            F.col(upper) > F.col(lower),
            fraction * F.col(upper) - fraction * F.col(lower),
        ).otherwise(0)
        quartile_exprs[name] = F.col(lower) + delta
    fence = F.col("q3") + (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    group_stats = compute_order_statistics(
        values, keys, "value", index_fns, heavy
    ).withColumns(quartile_exprs)
    return group_stats.select(
        *keys, "value_count", *QUARTILES, fence.alias("upper_fence")
    )


def detect_outliers(
    df: DataFrame, measures: Sequence[str], scopes: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized fences per scope, group and measure, and the rows strictly above their fence.

    Fences come from :func:`compute_upper_fences`, and each outlier row includes the fence it exceeds.
    Each scope is joined separately, so only high-cardinality scopes require shuffling the input rows.
    """
    values = unpivot_measures(explode_scopes(df, scopes), measures)
    heavy = heavy_groups(values, GROUP_MEASURE_KEY, copies=len(scopes) * len(measures))
    fences = materialize(
        compute_upper_fences(values, GROUP_MEASURE_KEY, heavy), "fences"
    )

    fence_by_measure = F.map_from_entries(
        F.collect_list(F.struct("measure", "upper_fence"))
    )
    group_fences = fences.groupBy(*GROUP).agg(fence_by_measure.alias("_fences"))
    joined_dfs = []
    for scope, scope_cols in _build_scope_columns(df, scopes).items():
        scoped_df = df.select("*", *scope_cols).filter(F.col("group_id").isNotNull())
        joined_dfs.append(
            _join_fences(
                scoped_df, group_fences.filter(F.col("scope") == scope).drop("scope")
            )
        )
    unpivoted_df = unpivot_measures(reduce(DataFrame.unionByName, joined_dfs), measures)
    unpivoted_df = unpivoted_df.withColumn(
        "upper_fence", F.col("_fences")[F.col("measure")]
    ).drop("_fences")
    return fences, unpivoted_df.filter(F.col("value") > F.col("upper_fence"))


def _join_fences(df: DataFrame, fences: DataFrame) -> DataFrame:
    """Join one scope's fences. Fences for skewed groups are broadcast to avoid shuffling those groups' rows."""

    def join_on_group(values_df: DataFrame, fences_df: DataFrame) -> DataFrame:
        return values_df.join(fences_df, keys).select(*df.columns, "_fences")

    def broadcast_join(skewed_df: DataFrame) -> DataFrame:
        return join_on_group(skewed_df, F.broadcast(heavy.split(fences, keys)[1]))

    keys = ["group_id"]
    if fences.count() <= MAX_BROADCAST_SUMMARIES:
        return join_on_group(df, F.broadcast(fences))
    heavy = heavy_groups(df, keys)
    return apply_skew_aware(
        df, keys, partial(join_on_group, fences_df=fences), broadcast_join, heavy
    )
