"""Data skipping: look up a few keys in a large Parquet table without a full scan.

The table is written range-partitioned and sorted, with small pages and Bloom filters. Lookup keys are pushed down to
the scan as a predicate. Parquet skips row groups using min/max statistics and Bloom filters, then reads only the
pages whose min/max range contains a key. Each key therefore costs about one page read, regardless of table size.

When there are too many keys to push down individually, they are pushed down as ranges, split at the widest gaps. A
batch with one week of dates, or the newest customers plus a few old ones, can then still skip the rest of the table.
"""

import datetime as dt
import threading
from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.scans import LAST, before, apply_prefix_scans
from orderpulse.operators.skew import HeavyGroups
from orderpulse.session import temporary_settings
from orderpulse.sources.scratch import materialize

PAGE_ROWS, ROW_GROUP_ROWS = 128, 1 << 18

# Maximum distinct values per column to push down. Larger sets use ranges, which are more expensive to plan.
MAX_PUSHED_KEYS_SETTING = "spark.orderpulse.maxPushedKeys"
DEFAULT_MAX_PUSHED_KEYS = 2_000
MAX_PUSHED_RANGES = 200

# Up to this table size, a full scan is faster than computing and planning range predicates.
SMALL_TABLE_BYTES_SETTING = "spark.orderpulse.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 128 << 20

# A multi-range predicate is only worthwhile if its gaps skip at least this fraction of the min-to-max key span.
MIN_SKIPPED_FRACTION = 0.5

# Number of bytes after the common prefix used to estimate the distance between string keys.
_POSITION_BYTES = 6

# Spark pushes IN lists of up to ten values to Parquet as equality filters. Longer lists skip pages only by min/max.
_IN_LIST_SIZE = 10

# Number of candidate Bloom filter sizes, halving from 1 MB. Parquet keeps the smallest that suffices for a row group.
_BLOOM_FILTER_SIZES = 10

_PUSHDOWN_TYPES = ("tinyint", "smallint", "int", "bigint", "date", "string")

# Whole-stage codegen would inline all the keys into a single method that is too large to compile.
_LONG_FILTER_SETTINGS = {"spark.sql.codegen.wholeStage": "false"}
_LONG_FILTER_LOCK = threading.Lock()

Key = int | str | dt.date


def write_sorted(
    df: DataFrame, path: str, sort_by: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` sorted for :func:`lookup` on the leading ``sort_by`` columns. The rest spread hot keys across files."""
    sort_columns = [*partition_by, *sort_by]
    options = {
        "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.enabled#{sort_by[0]}": "true",
        f"parquet.bloom.filter.candidates.number#{sort_by[0]}": _BLOOM_FILTER_SIZES,
        f"parquet.enable.dictionary#{sort_by[0]}": "false",
    }
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    sorted_df.write.options(**options).parquet(path, partitionBy=list(partition_by))


def lookup(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys_df`` on all columns of ``keys_df``. Null keys never match.

    The table layout and the number of keys affect only how much data is scanned, not correctness.
    """
    ranges_by_column = {}
    for name in (name for name, dtype in keys_df.dtypes if dtype in _PUSHDOWN_TYPES):
        if (keys := _collect_keys_within_limit(keys_df, name)) is not None:
            ranges_by_column[name] = list(zip(keys, keys))
        elif not is_small_table(df):
            ranges_by_column[name] = compute_covering_ranges(keys_df, name)
    for name, ranges in ranges_by_column.items():
        df = df.filter(
            _build_range_predicate(f"`{name}`", ranges) if ranges else F.lit(False)
        )
    matched_df = df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(
        *df.columns
    )
    if all(len(ranges) <= 1 for ranges in ranges_by_column.values()):
        return matched_df
    with _LONG_FILTER_LOCK, temporary_settings(df.sparkSession, _LONG_FILTER_SETTINGS):
        return materialize(matched_df, "lookup")


def get_small_table_bytes(spark: SparkSession) -> int:
    """Return the table size in bytes up to which data skipping is not worth its overhead."""
    return int(
        spark.conf.get(SMALL_TABLE_BYTES_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
    )


def is_small_table(df: DataFrame) -> bool:
    """Return whether a stored table is small enough for a full scan, based on its file size statistics."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= get_small_table_bytes(df.sparkSession)


def compute_covering_ranges(keys_df: DataFrame, column: str) -> list[tuple[Key, Key]]:
    """Return a bounded number of ascending, inclusive ranges that cover every non-null value of the column."""
    keys = _distinct_keys(keys_df, column)
    limit = min(_get_max_pushed_keys(keys_df), MAX_PUSHED_RANGES)
    low, high = keys_df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return []
    bounds = [
        low,
        *(bound for gap in _find_widest_gaps(keys, low, high, limit) for bound in gap),
        high,
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _get_max_pushed_keys(keys_df: DataFrame) -> int:
    return int(
        keys_df.sparkSession.conf.get(
            MAX_PUSHED_KEYS_SETTING, str(DEFAULT_MAX_PUSHED_KEYS)
        )
    )


def _distinct_keys(keys_df: DataFrame, column: str) -> DataFrame:
    return keys_df.select(column).toDF("key").dropna().distinct()


def _collect_keys_within_limit(keys_df: DataFrame, column: str) -> list[Key] | None:
    """Collect the distinct non-null keys in ascending order, or return None if they exceed the pushdown limit."""
    limit = _get_max_pushed_keys(keys_df)
    keys = (
        _distinct_keys(keys_df, column)
        .orderBy("key")
        .limit(limit + 1)
        .toArrow()["key"]
        .to_pylist()
    )
    return keys if len(keys) <= limit else None


def _find_widest_gaps(
    keys: DataFrame, low: Key, high: Key, limit: int
) -> list[tuple[Key, Key]]:
    """Return the widest gaps (fewer than ``limit``) as sorted pairs of adjacent keys, or ``[]`` if they skip too little."""

    def distance(start: Column, end: Column) -> Column:
        return _key_position(end, low, high) - _key_position(start, low, high)

    single_group_df = keys.withColumn("group", F.lit(0))
    lag_scan = {"previous": before(LAST, "key")}
    adjacent_df = apply_prefix_scans(
        single_group_df, ["group"], ["key"], lag_scan, heavy=HeavyGroups([(0,)])
    )
    gap_fraction = F.try_divide(
        distance(F.col("previous"), F.col("key")), distance(F.lit(low), F.lit(high))
    ).alias("share")
    widest_gaps = (
        adjacent_df.select("previous", "key", gap_fraction)
        .dropna()
        .orderBy(F.desc("share"))
        .limit(limit)
        .collect()
    )
    gaps = [gap for gap in widest_gaps if gap.share > widest_gaps[-1].share]
    meets_skip_threshold = sum(gap.share for gap in gaps) >= MIN_SKIPPED_FRACTION
    return (
        sorted((gap.previous, gap.key) for gap in gaps) if meets_skip_threshold else []
    )


def _key_position(key: Column, low: Key, high: Key) -> Column:
    """Map a key to a numeric position that is monotonically non-decreasing from ``low`` to ``high``."""
    if isinstance(low, str):
        prefix_length = len(commonprefix([low.encode(), high.encode()]))
        hex_digits = F.hex(
            F.substring(key.cast("binary"), prefix_length + 1, _POSITION_BYTES)
        )
        return F.conv(F.rpad(hex_digits, 2 * _POSITION_BYTES, "0"), 16, 10).cast(
            "double"
        )
    return (F.unix_date(key) if isinstance(low, dt.date) else key).cast("double")


def _build_range_predicate(column: str, ranges: Sequence[tuple[Key, Key]]) -> str:
    """Build a SQL predicate matching exactly the ascending ``ranges``, using binary search to limit comparisons per row."""
    if len(ranges) <= _IN_LIST_SIZE and all(low == high for low, high in ranges):
        return f"{column} IN ({', '.join(_to_sql_literal(key) for key, _ in ranges)})"
    mid = len(ranges) // 2
    low, high = map(_to_sql_literal, ranges[mid])
    if not mid:
        return f"({column} >= {low} AND {column} <= {high})"
    return f"({column} < {low} AND {_build_range_predicate(column, ranges[:mid])} OR {_build_range_predicate(column, ranges[mid:])})"


def _to_sql_literal(value: Key) -> str:
    if isinstance(value, str):
        return f"STRING(X'{value.encode().hex()}')"
    return f"DATE '{value.isoformat()}'" if isinstance(value, dt.date) else str(value)
