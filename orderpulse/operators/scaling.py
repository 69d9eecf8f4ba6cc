"""Min-max scaling of columns, globally or per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numeric import min_max_scale
from orderpulse.operators.skew import attach
from orderpulse.sources.scratch import materialize, new_scratch_path, write_with_metrics

# Maps each output column name to its (min, max) bounds.
MinMaxBounds = Mapping[str, Sequence[float | None]]


def min_max_aggregates(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Build a ``[min, max]`` aggregate per column. These can be collected as observed metrics on an existing write."""
    return {
        name: F.array(F.min(column), F.max(column)) for name, column in columns.items()
    }


def with_min_max_scaled(
    df: DataFrame, columns: Mapping[str, Column], bounds: MinMaxBounds | None = None
) -> DataFrame:
    """Add ``columns`` scaled to [0, 1]. If ``bounds`` is not given, compute all bounds in a single pass."""
    bounds = bounds or dict(
        zip(columns, df.agg(*min_max_aggregates(columns).values()).first())
    )
    return df.withColumns(
        {name: min_max_scale(column, *bounds[name]) for name, column in columns.items()}
    )


def materialize_and_scale(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Materialize ``df`` and add the scaled columns. Bounds are observed during the write to avoid an extra pass."""
    materialized_df, bounds = write_with_metrics(
        df, new_scratch_path(df.sparkSession, "scaled"), min_max_aggregates(columns)
    )
    return with_min_max_scaled(materialized_df, columns, bounds)


def with_scaled_per_group(
    df: DataFrame, columns: Mapping[str, Column], keys: Sequence[str]
) -> DataFrame:
    """Add ``columns`` scaled to [0, 1] using each group's minimum and maximum."""
    bounds_struct = F.struct(
        *(min_max.alias(name) for name, min_max in min_max_aggregates(columns).items())
    )
    bounds_df = materialize(
        df.groupBy(*keys).agg(bounds_struct.alias("_ends")), "extremes"
    )
    bounds = F.col("_ends")
    scaled = {
        name: min_max_scale(column, bounds[name][0], bounds[name][1])
        for name, column in columns.items()
    }
    return attach(df, bounds_df, keys).withColumns(scaled).drop("_ends")
