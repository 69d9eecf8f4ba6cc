"""Sample documents from overlapping sources to match target mixture weights.

Documents with the same set of sources share a membership pattern. Spark aggregates the size of each pattern, a
minimum-cost flow over those totals allocates each pattern to its sources, and Spark then samples the documents.
"""

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.flow import allocate_capped_shares, solve_min_cost_flow
from orderpulse.llm.rows import materialize_table
from orderpulse.operators.skew import get_shuffle_partitions

# A document above this fraction of its pattern's size makes a target hard to hit if it straddles the boundary.
LARGE_DOCUMENT_SHARE = 0.02

# Maximum number of copies a route may add or remove to get closer to its allocated size.
TRIM_MOVES = 3

_ROUTE_KEYS = ["pattern", "route"]
_ROUTE_TYPE = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_PLAN_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "pattern_size": pa.int64(),
        "passes": pa.float64(),
        "routes": pa.list_(_ROUTE_TYPE),
    }
)


@dataclass(frozen=True)
class SourcePool:
    """The documents to sample from and the total size of each JSON-encoded membership pattern."""

    documents: DataFrame
    pattern_sizes: dict[str, int]

    @classmethod
    def gather(cls, docs: DataFrame, max_patterns: int = 200_000) -> "SourcePool":
        """Build a pool from ``docs``, which has a ``doc_id``, a ``sources`` array and a ``size`` in tokens or words.

        Null is a valid id and a valid source. A document with a null or empty array belongs to no source, and
        null and negative sizes count as 0; such documents are never sampled. Rows are deduplicated on these three
        columns, and other columns are ignored. An empty table produces an empty mix.

        Only the pattern totals are collected to the driver. Raises ValueError if there are more than ``max_patterns``.
        """
        sources = F.coalesce(F.col("sources").cast("array<string>"), F.array())
        pattern = F.to_json(F.sort_array(F.array_distinct(sources))).alias("pattern")
        size = F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size")
        documents = materialize_table(
            docs.select("doc_id", pattern, size).distinct(), "mix-pool"
        )
        sizes = (
            documents.groupBy("pattern")
            .agg(F.sum("size"))
            .orderBy("pattern")
            .limit(max_patterns + 1)
            .collect()
        )
        if len(sizes) > max_patterns:
            raise ValueError(
                f"the documents have more than {max_patterns} combinations of sources"
            )
        return cls(documents, dict(sizes))

    @property
    def source_sizes(self) -> dict[str | None, int]:
        """The total size of each source's documents, including those shared with other sources."""
        sizes = Counter()
        for pattern, size in self.pattern_sizes.items():
            sizes.update(dict.fromkeys(json.loads(pattern), size))
        return dict(sizes)

    def mix(
        self,
        weights: Mapping[str | None, float],
        budget: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> DataFrame:
        """Return each document's ``doc_id``, ``size`` and number of ``copies`` in the mix.

        ``budget`` defaults to the pool size and is split across sources by weight; unlisted sources get nothing. Each
        target is capped at ``max_epochs`` times its source's size, and no document is sampled more than ``max_epochs``
        times. If overlap makes the targets infeasible, as much as possible is sampled. For each of the document's
        sources, ``shares`` holds the ``source_size``, the ``target`` and the ``copies`` attributed to that source.

        A pattern's documents are concatenated in seeded order, with ties broken by id, and repeated for each pass. Its
        sources get consecutive offset ranges, and each copy is assigned to the range containing its midpoint. Documents
        are never split, so a range is off by at most half a document at each end. Copies are then added or removed to
        reduce that error, so a large pool meets its targets exactly. The result is independent of partitioning.
        """
        plan_df = F.broadcast(self._plan(weights, budget, max_epochs))
        routes = plan_df.select("pattern", "routes")
        offsets_df = _with_cumulative_offsets(
            self.documents.join(plan_df.drop("routes"), "pattern"), seed
        )
        allocated_df = _rebalance_copies(
            materialize_table(
                _allocate_copies(offsets_df.join(routes, "pattern")), "mix-copies"
            ),
            routes,
        )

        def build_share(route: Column, copies: Column) -> Column:
            return route.dropFields("start", "end").withField("copies", copies)

        shares = F.zip_with("routes", "dealt", build_share).alias("shares")
        return allocated_df.join(routes, "pattern").select(
            "doc_id", "size", shares, _total_copies().alias("copies")
        )

    def _plan(
        self, weights: Mapping[str | None, float], budget: int | None, max_epochs: int
    ) -> DataFrame:
        """Return one row per pattern with its size, the number of ``passes`` over it and each source's offset range."""
        sizes = {
            tuple(json.loads(pattern)): size
            for pattern, size in self.pattern_sizes.items()
        }
        source_sizes = self.source_sizes
        caps = {source: max_epochs * size for source, size in source_sizes.items()}
        targets = allocate_capped_shares(
            weights, caps, sum(sizes.values()) if budget is None else budget
        )
        flow = solve_min_cost_flow(
            sizes,
            {source: round(target) for source, target in targets.items()},
            max_epochs,
        )
        routes = [
            [
                (source, source_sizes[source], float(targets[source]), *offset_range)
                for source, offset_range in zip(
                    allocation, pairwise(accumulate(allocation.values(), initial=0))
                )
            ]
            for allocation in flow.values()
        ]
        passes = [
            sum(flow[pattern].values()) / (size or 1) for pattern, size in sizes.items()
        ]
        columns = [list(self.pattern_sizes), list(sizes.values()), passes, routes]
        return self.documents.sparkSession.createDataFrame(
            pa.table(columns, schema=_PLAN_SCHEMA)
        )


def _with_cumulative_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``reaches``, each document's cumulative end offset in its pattern's seeded order.

    The hashes are uniform, so equal hash ranges split a pattern of any size into balanced buckets. Each bucket's running
    total is offset by the total of the preceding buckets, so no window partition holds more than one bucket of documents.
    Large documents move to the start or end of the order, depending on their hash, so the last pass ends among small ones.
    """
    doc_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    size = F.col("size")
    bucket_bits = get_shuffle_partitions(documents.sparkSession).bit_length() + 2
    large_doc_bucket = F.when(
        doc_hash < F.col("passes") % 1 * 2.0**63, -size
    ).otherwise(2**bucket_bits + size)
    bucket = F.when(
        size > LARGE_DOCUMENT_SHARE * F.col("pattern_size"), large_doc_bucket
    )
    bucketed_df = documents.withColumns(
        {
            "draw": doc_hash,
            "section": bucket.otherwise(F.shiftright(doc_hash, 63 - bucket_bits)),
        }
    )

    def running_total(partition_cols: list[str], order_cols: list[str]) -> Column:
        return F.sum(size).over(
            Window.partitionBy(partition_cols)
            .orderBy(order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    bucket_keys = ["pattern", "section"]
    buckets_df = bucketed_df.groupBy(bucket_keys).agg(F.sum(size).alias("size"))
    buckets_df = buckets_df.select(
        *bucket_keys, (running_total(["pattern"], ["section"]) - size).alias("before")
    )
    offsets_df = bucketed_df.withColumn(
        "within", running_total(bucket_keys, ["draw", "doc_id", "size"])
    ).join(buckets_df, bucket_keys)
    return offsets_df.withColumn("reaches", F.col("before") + F.col("within"))


def _allocate_copies(offsets_df: DataFrame) -> DataFrame:
    """Compute ``dealt``, the number of each document's copies whose midpoint falls in each route's offset range."""

    def count_copies_before(offset: Column) -> Column:
        doubled_midpoint = 2 * F.col("reaches") - F.col("size")
        doubled_pass_size = 2 * F.col("pattern_size")
        passes = F.call_function(
            "div",
            2 * offset - doubled_midpoint + doubled_pass_size - 1,
            doubled_pass_size,
        )
        return F.when(F.col("size") > 0, passes).otherwise(0).cast("int")

    copies_per_route = F.transform(
        "routes",
        lambda route: count_copies_before(route["end"])
        - count_copies_before(route["start"]),
    )
    return offsets_df.select(
        "doc_id", "size", "pattern", "passes", "draw", copies_per_route.alias("dealt")
    )


def _rebalance_copies(allocated_df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add or remove a few copies per route to bring its total closer to the length of its offset range.

    Each route greedily takes its best adjustment even if it overshoots, since the next one may turn it into a swap, and
    then keeps the adjustments up to the one with the smallest error. A document's hash makes it a candidate for only
    one route. The adjustments are broadcast because they have at most one row per route in the plan.
    """
    copies_df = allocated_df.select(
        "pattern", "size", F.posexplode("dealt").alias("route", "copies")
    )
    totals_df = copies_df.groupBy(_ROUTE_KEYS).agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken")
    )
    ranges_df = routes.select(
        "pattern", F.posexplode("routes").alias("route", "stretch")
    )
    deficit = F.col("stretch.end") - F.col("stretch.start") - F.col("taken")
    noop_adjustments = F.array(
        _build_adjustment(deficit, draw=F.lit(-1), size=F.lit(0))
    ).alias("moves")
    adjustments_df = totals_df.join(ranges_df, _ROUTE_KEYS).select(
        *_ROUTE_KEYS, noop_adjustments
    )

    candidates_df = allocated_df.withColumn(
        "route", F.try_mod("draw", F.size("dealt")).cast("int")
    )
    for _ in range(TRIM_MOVES):
        adjustments_df = materialize_table(
            _with_next_adjustment(adjustments_df, candidates_df), "mix-trims"
        )
    accepted_adjustments = F.slice(
        "moves", 1, F.array_position("moves.miss", F.array_min("moves.miss"))
    )
    doc_adjustments = F.filter(
        accepted_adjustments,
        lambda adjustment: (adjustment["draw"] == F.col("draw"))
        & (adjustment["size"] == F.col("size")),
    )
    step = F.coalesce(F.get(doc_adjustments, 0)["step"], F.lit(0))
    adjusted_copies = F.transform(
        "dealt",
        lambda count, route: count + step * (route == F.col("route")).cast("int"),
    )
    return (
        candidates_df.join(F.broadcast(adjustments_df), _ROUTE_KEYS, "left")
        .withColumn("dealt", adjusted_copies)
        .select(allocated_df.columns)
    )


def _with_next_adjustment(
    adjustments_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Append to each route's ``moves`` the best adjustment that keeps a document within one copy of ``passes``."""
    deficit = F.element_at("moves", -1)["lack"]
    size = F.col("size")
    adjustment = _build_adjustment(deficit, F.col("draw"), size)
    is_within_bounds = (_total_copies() + adjustment["step"]).between(
        F.floor("passes"), F.ceil("passes")
    )
    is_available = (
        F.get("dealt", "route") + adjustment["step"] >= 0
    ) & ~F.array_contains("moves.draw", F.col("draw"))
    best_adjustment = F.min(
        F.when(
            (deficit != 0) & (size > 0) & is_within_bounds & is_available, adjustment
        )
    )
    candidates_by_route = candidates_df.join(
        F.broadcast(adjustments_df), _ROUTE_KEYS
    ).groupBy(_ROUTE_KEYS)
    return candidates_by_route.agg(
        F.array_compact(F.concat(F.any_value("moves"), F.array(best_adjustment))).alias(
            "moves"
        )
    )


def _build_adjustment(lack: Column, draw: Column, size: Column) -> Column:
    """Build a struct with the one-copy change (``step``) against the token deficit ``lack`` and the remaining deficit."""
    step = F.signum(lack).cast("int")
    remaining_deficit = lack - step * size
    fields = {
        "miss": F.abs(remaining_deficit),
        "draw": draw,
        "size": size,
        "lack": remaining_deficit,
    }
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in fields.items()),
        step.alias("step"),
    )


def _total_copies() -> Column:
    return F.aggregate("dealt", F.lit(0), lambda acc, x: acc + x)
