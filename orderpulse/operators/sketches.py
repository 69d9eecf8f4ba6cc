"""Approximate aggregations using sketches: fixed-size summaries that merge map-side regardless of skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.dates import month_index, month_label
from orderpulse.functions.numeric import upper_fence
from orderpulse.operators.cooccurrence import ITEM_PAIR_KEY, count_cooccurrence
from orderpulse.operators.features.grains import PAIR_KEY, get_purchase_dates
from orderpulse.operators.skew import attach, spread
from orderpulse.sources.scratch import materialize

# HyperLogLog sketches use 2**HLL_BITS registers, for a standard error of 0.8%.
HLL_BITS = 14

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Theta sketches retain 2**THETA_BITS users: exact below that, with a Jaccard error of about 0.015 above it.
THETA_BITS = 10

# LSH uses BANDS bands of two MinHash values; pairs matching in at least MIN_SHARED_BANDS become candidates.
# This selects over 99% of pairs with a Jaccard index of 0.35, and under 1% of those with 0.05.
BANDS, MIN_SHARED_BANDS = 96, 3

# Number of bins that users are hashed into. Each item keeps the minimum user hash per bin.
USER_BINS = 512


def estimate_monthly_profile(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct customers, products and invoices per month, plus ``undated`` and ``all``."""
    id_cols = {
        "customer_count": "customer_id",
        "product_count": "product_id",
        "invoice_count": "invoice",
    }
    monthly_sketches = lines.groupBy(
        F.trunc("invoice_date", "month").alias("_month")
    ).agg(
        F.count("*").alias("line_count"),
        *(
            F.hll_sketch_agg(column, HLL_BITS).alias(name)
            for name, column in id_cols.items()
        ),
    )
    periods = F.array(
        F.coalesce(month_label(F.col("_month")), F.lit("undated")), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                _estimate_distinct_count(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ),
        )
    )


def profile_aggregates() -> dict[str, Column]:
    """Build metrics to observe when writing lines: exact row count and date range, and approximate distinct ids."""
    id_cols = {
        "customers": "customer_id",
        "products": "product_id",
        "invoices": "invoice",
    }
    exact_aggs = {
        "line_count": F.count("*"),
        "first_date": F.min("invoice_date"),
        "last_date": F.max("invoice_date"),
    }
    sketches = {
        name: F.hll_sketch_agg(column, HLL_BITS) for name, column in id_cols.items()
    }
    return exact_aggs | {
        f"estimated_{name}": _estimate_distinct_count(sketch)
        for name, sketch in sketches.items()
    }


def build_monthly_customer_sketches(lines: DataFrame) -> DataFrame:
    """Return the exact ``line_count`` and an HLL sketch of ``customers`` per product and ``month_end``."""
    by_product_month = lines.groupBy(
        "product_id", F.last_day("invoice_date").alias("month_end")
    )
    return by_product_month.agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_id", HLL_BITS).alias("customers"),
    )


def estimate_rolling_reach(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Merge monthly sketches to estimate each product's distinct customers over a trailing window of ``months``."""
    rolling_window = (
        Window.partitionBy("product_id")
        .orderBy(month_index(F.col("month_end")))
        .rangeBetween(1 - months, 0)
    )
    merged = sketches.withColumn(
        "customers", F.hll_union_agg("customers").over(rolling_window)
    )
    return merged.select(
        "product_id",
        "month_end",
        "line_count",
        _estimate_distinct_count(F.col("customers")).alias("reach"),
    )


def estimate_product_gap_fences(lines: DataFrame) -> DataFrame:
    """Estimate the quartiles and upper outlier fence of customer reorder gaps for each product."""
    gap = F.datediff("invoice_date", "previous_date").cast("double")
    quartiles = F.percentile_approx(gap, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        get_purchase_dates(lines, PAIR_KEY)
        .filter(F.col("previous_date").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("gap_count"), quartiles.alias("_quartiles"))
        .withColumns(
            {
                name: F.col("_quartiles")[index]
                for index, name in enumerate(("q1", "median_gap", "q3"))
            }
        )
        .withColumn("upper_fence", upper_fence(F.col("q1"), F.col("q3")))
        .drop("_quartiles")
    )


def find_similar_items_lsh(ratings: DataFrame, min_jaccard: float = 0.3) -> DataFrame:
    """Find item pairs whose user sets have an estimated Jaccard index of at least ``min_jaccard``.

    Two aggregations reduce each item to a MinHash signature and a theta sketch, so later work scales with
    catalogue size. Matching LSH bands generate candidate pairs, and the sketches estimate their similarity.
    """
    item_sketches = ratings.groupBy("item_id").agg(
        F.theta_sketch_agg("user_id", THETA_BITS).alias("users")
    )
    buckets = materialize(_assign_lsh_buckets(ratings), "band-buckets")
    pairs = count_cooccurrence(buckets, ["bucket"]).filter(
        F.col("cooccurrence") >= MIN_SHARED_BANDS
    )
    for item_col, sketch_col in zip(ITEM_PAIR_KEY, ("_own", "_other")):
        pairs = attach(
            pairs,
            item_sketches.select(
                F.col("item_id").alias(item_col), F.col("users").alias(sketch_col)
            ),
            [item_col],
        )
    union_sketch = F.theta_union("_own", "_other", THETA_BITS + 2)
    jaccard = F.theta_sketch_estimate(
        F.theta_intersection("_own", "_other")
    ) / F.theta_sketch_estimate(union_sketch)
    return pairs.select(*ITEM_PAIR_KEY, jaccard.alias("jaccard")).filter(
        F.col("jaccard") >= min_jaccard
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate an HLL sketch's distinct count. The self-union makes the estimate independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _assign_lsh_buckets(ratings: DataFrame) -> DataFrame:
    """Assign each item an LSH ``bucket`` per band.

    Each rating is hashed only once, as in Li et al., "One Permutation Hashing". Each MinHash then
    applies its own permutation to the bins and takes the user hash from the item's first non-empty bin.
    """
    user_hash = F.xxhash64("user_id")
    bins = ratings.groupBy(
        "item_id", F.pmod(user_hash, F.lit(USER_BINS)).alias("bin")
    ).agg(F.min(user_hash).alias("user"))
    min_hashes = [
        F.min(
            F.shiftleft(F.xxhash64("band", F.lit(band_row), "bin"), 32).bitwiseOR(
                F.shiftrightunsigned("user", 32)
            )
        )
        for band_row in range(2)
    ]
    bands = spread(bins, ["item_id"]).withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(BANDS)))
    )
    return (
        bands.groupBy("item_id", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
