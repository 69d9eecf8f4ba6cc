"""Exact top-k inner product search with block-max pruning.

Candidates are split into blocks of consecutive ids. Each block has a forward index and the minimum and maximum
of every term, which give an upper bound on its members' scores. A query visits blocks in descending order of
upper bound and stops when a bound falls below its k-th score (Mallia, Suel and Tonellotto, "Faster
Learned Sparse Retrieval with Block-Max Pruning").

The same pruning is applied one level up in Spark. Blocks are batched into segments and queries into groups, and a task
processes a tile (one segment and one group), so neither side is broadcast or held fully in memory. A query first
searches its home segment, the one with the highest upper bound. Its k-th hit there sets the score threshold (``floor``)
for all other segments, and a segment is sent to a group only if its bound beats the threshold of some query in the group.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orderpulse.llm.block_index import (
    NO_ID,
    NO_SCORE,
    BlockIndex,
    ScoreThresholds,
    to_exact_matrices,
    pad_vectors,
    compute_upper_bounds,
)
from orderpulse.llm.rows import materialize_table, materialize_result
from orderpulse.llm.texts import to_list_array
from orderpulse.operators.ordering import top_k
from orderpulse.operators.skew import spread

# Number of queries that scan a segment together. Kept small so that their blocks stay in the CPU cache.
QUERY_BATCH_SIZE = 256

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

TileKernel = Callable[[pa.StructArray, pa.StructArray], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class TilingConfig:
    """Block, segment and query group sizes for partitioning the search. They do not affect the result."""

    block_rows: int = 32
    segment_rows: int = 8192
    group_queries: int = 8192


def top_k_search(
    candidates_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    skip_own: bool = False,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, and all candidates
    are returned if there are fewer than ``k``. ``skip_own`` excludes the candidate with the same id as the query.

    Rows with a null id, vector or component are dropped. Shorter and empty vectors are zero-padded. Rows that share
    an id are deduplicated by keeping the greatest vector. If either input is empty, so is the result. Other
    columns are ignored. Components large enough that a score could overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def compute() -> DataFrame:
        index = SegmentIndex.build(candidates_df, tiling)
        home_hits_df, groups_df = index.search_homes(queries_df, k, skip_own)
        hits_df = home_hits_df.union(
            index.search_tiles(
                groups_df, index.open_tiles(groups_df), k, skip_own, at_home=False
            )
        )
        return top_k(hits_df, ["query_id"], [F.desc("score"), "vec_id"], k).select(
            "query_id", "rank", "vec_id", "score"
        )

    return materialize_result(candidates_df.sparkSession, "nearest", compute)


@dataclass(frozen=True)
class SegmentIndex:
    """Candidates materialized as ``segments``, with each segment's per-term minima and maxima in ``outlines``."""

    segments: DataFrame
    outlines: DataFrame
    tiling: TilingConfig

    @classmethod
    def build(
        cls, candidates_df: DataFrame, tiling: TilingConfig = TilingConfig()
    ) -> "SegmentIndex":
        """Index all valid rows. Each segment is keyed by its smallest id."""
        segments_df = _pack_vectors(
            _get_valid_vectors(candidates_df), ["vec_id"], tiling.segment_rows
        )
        extremes_df = segments_df.mapInArrow(
            _compute_segment_extremes,
            "vec_id bigint, maxima array<bigint>, minima array<bigint>",
        )
        return cls(
            segments_df,
            _pack_vectors(extremes_df, ["vec_id"], tiling.segment_rows),
            tiling,
        )

    def search_homes(
        self, queries_df: DataFrame, k: int, skip_own: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Search each query's home segment. Return the hits and the query groups with the resulting score thresholds.

        Queries with the same home segment are grouped together, as they tend to need the same additional segments.
        """
        queries_df = materialize_table(_get_valid_vectors(queries_df), "queries")
        group_size = self.tiling.group_queries
        best_segments_df = self._against_outlines(
            _pack_vectors(queries_df, ["vec_id"], group_size),
            _find_best_segments,
            _HITS_SCHEMA,
        )
        home_segments_df = top_k(
            best_segments_df, ["query_id"], [F.desc("score"), "vec_id"], 1
        ).select("query_id", "vec_id")
        groups_df = _pack_vectors(
            queries_df.join(home_segments_df.toDF("vec_id", "home"), "vec_id"),
            ["home", "vec_id"],
            group_size,
        )
        tiles_df = groups_df.select(
            F.explode(F.array_distinct("members.home")), "pack"
        ).toDF("segment", "group")
        hits_df = materialize_table(
            self.search_tiles(groups_df, tiles_df, k, skip_own, at_home=True),
            "home-hits",
        )

        kth_hits_df = top_k(
            hits_df, ["query_id"], [F.desc("score"), "vec_id"], k
        ).filter(F.col("rank") == k)
        thresholds_df = kth_hits_df.select("query_id", "score", "vec_id").toDF(
            "vec_id", "floor", "floor_id"
        )
        query_thresholds_df = groups_df.select(F.inline("members")).join(
            thresholds_df, "vec_id", "left"
        )
        threshold_columns = {
            "floor": F.coalesce("floor", F.lit(NO_SCORE)),
            "floor_id": F.coalesce("floor_id", F.lit(NO_ID)),
        }
        return hits_df, _pack_vectors(
            query_thresholds_df.withColumns(threshold_columns),
            ["home", "vec_id"],
            group_size,
        )

    def open_tiles(self, groups_df: DataFrame) -> DataFrame:
        """Return the ``segment`` and ``group`` pairs where a query could beat its threshold outside its home segment."""
        return materialize_table(
            self._against_outlines(
                groups_df, _find_candidate_segments, "segment bigint, group bigint"
            ),
            "tiles",
        )

    def search_tiles(
        self,
        groups_df: DataFrame,
        tiles_df: DataFrame,
        k: int,
        skip_own: bool,
        at_home: bool,
    ) -> DataFrame:
        """Return the top hits per tile, for queries in their home segment if ``at_home`` and for the rest otherwise."""
        tile_keys = ["segment", "group"]
        segments_df = spread(
            tiles_df.join(
                self.segments.toDF("segment", "indexed").hint("merge"), "segment"
            ),
            tile_keys,
        )
        groups_df = spread(
            tiles_df.join(groups_df.toDF("group", "queries").hint("merge"), "group"),
            tile_keys,
        )
        search_kernel = partial(
            _search_segment,
            k=k,
            skip_own=skip_own,
            at_home=at_home,
            block_rows=self.tiling.block_rows,
        )
        return _map_tiles(
            segments_df.join(groups_df.hint("merge"), tile_keys),
            search_kernel,
            _HITS_SCHEMA,
        )

    def _against_outlines(
        self, groups_df: DataFrame, kernel: TileKernel, schema: str
    ) -> DataFrame:
        """Run ``kernel`` on every pair of query group and ``outlines`` pack. One pack covers thousands of segments."""
        bucket_counts = {
            "outline_lane": max(self.outlines.count(), 1),
            "group_lane": max(groups_df.count(), 1),
        }

        def bucket_and_replicate(
            packs_df: DataFrame, members_alias: str, bucket_col: str, replica_col: str
        ) -> DataFrame:
            bucket = (
                F.pmod(F.xxhash64("pack"), F.lit(bucket_counts[bucket_col]))
                .cast("int")
                .alias(bucket_col)
            )
            replicas = F.explode(
                F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1))
            ).alias(replica_col)
            return spread(
                packs_df.select(
                    F.col("members").alias(members_alias), bucket, replicas
                ),
                list(bucket_counts),
            )

        outlines_df = bucket_and_replicate(
            self.outlines, "indexed", "outline_lane", "group_lane"
        )
        groups_df = bucket_and_replicate(
            groups_df, "queries", "group_lane", "outline_lane"
        )
        return _map_tiles(
            outlines_df.join(groups_df.hint("merge"), list(bucket_counts)),
            kernel,
            schema,
        )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda value: value.isNotNull())
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _pack_vectors(df: DataFrame, order_by: Sequence[str], pack_size: int) -> DataFrame:
    """Materialize runs of about ``pack_size`` sorted rows as the ``members`` of a ``pack``, keyed by its first ``vec_id``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "pack": batch["vec_id"][:1],
                    "members": to_list_array(batch["member"], [len(batch)]),
                }
            )

    df = materialize_table(df, "unpacked")
    partitioned_df = df.repartitionByRange(
        max(math.ceil(df.count() / pack_size), 1), *order_by
    ).sortWithinPartitions(*order_by)
    schema = StructType().add("pack", "long").add("members", ArrayType(df.schema))
    return materialize_table(
        partitioned_df.select("vec_id", F.struct("*").alias("member")).mapInArrow(
            pack_batches, schema
        ),
        "packs",
    )


def _map_tiles(tiles_df: DataFrame, kernel: TileKernel, schema: str) -> DataFrame:
    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indexed, queries in zip(batch["indexed"], batch["queries"]):
                yield from kernel(indexed.values, queries.values)

    return tiles_df.select("indexed", "queries").mapInArrow(apply_kernel, schema)


def _compute_segment_extremes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment_id, members in zip(batch["pack"].to_pylist(), batch["members"]):
            vectors = pad_vectors(members.values.field("vector"))
            yield pa.record_batch(
                {
                    "vec_id": [segment_id],
                    "maxima": [vectors.max(0)],
                    "minima": [vectors.min(0)],
                }
            )


def _find_best_segments(
    outlines: pa.StructArray, group: pa.StructArray
) -> Iterator[pa.RecordBatch]:
    for queries, upper_bounds in _iter_segment_bounds(outlines, group):
        best_segment_ids = outlines.field("vec_id").take(upper_bounds.argmax(axis=1))
        yield pa.record_batch(
            {
                "query_id": queries.field("vec_id"),
                "vec_id": best_segment_ids,
                "score": upper_bounds.max(axis=1),
            }
        )


def _find_candidate_segments(
    outlines: pa.StructArray, group: pa.StructArray
) -> Iterator[pa.RecordBatch]:
    segment_ids = outlines.field("vec_id").to_numpy()
    is_candidate = np.zeros(len(outlines), bool)
    for queries, upper_bounds in _iter_segment_bounds(outlines, group):
        is_non_home = segment_ids[:, None] != queries.field("home").to_numpy()
        is_candidate |= (
            is_non_home
            & _get_score_thresholds(queries).beaten_by(
                upper_bounds.T, segment_ids[:, None]
            )
        ).any(axis=1)
    group_ids = np.full(is_candidate.sum(), group.field("vec_id")[0].as_py())
    yield pa.record_batch({"segment": segment_ids[is_candidate], "group": group_ids})


def _iter_segment_bounds(
    outlines: pa.StructArray, group: pa.StructArray
) -> Iterator[tuple[pa.StructArray, np.ndarray]]:
    extremes = pa.concat_arrays([outlines.field("maxima"), outlines.field("minima")])
    extremes, query_vectors = to_exact_matrices(extremes, group.field("vector"))
    for query_slice in _iter_query_slices(group):
        yield group[query_slice], compute_upper_bounds(
            query_vectors[query_slice], *np.split(extremes, 2)
        )


def _search_segment(
    segment: pa.StructArray,
    group: pa.StructArray,
    k: int,
    skip_own: bool,
    at_home: bool,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    candidate_ids = segment.field("vec_id").to_numpy()
    group = group.filter(
        (group.field("home").to_numpy() == candidate_ids[0]) == at_home
    )
    candidate_vectors, query_vectors = to_exact_matrices(
        segment.field("vector"), group.field("vector")
    )
    index = BlockIndex(candidate_ids, candidate_vectors, block_rows)
    for query_slice in _iter_query_slices(group):
        query_ids = group[query_slice].field("vec_id").to_numpy()
        thresholds = None if at_home else _get_score_thresholds(group[query_slice])
        hits = index.search(
            query_vectors[query_slice], k, query_ids if skip_own else None, thresholds
        )
        hit_indices = np.nonzero(hits.scores != NO_SCORE)
        yield pa.record_batch(
            {
                "query_id": query_ids[hit_indices[0]],
                "vec_id": hits.ids[hit_indices],
                "score": hits.scores[hit_indices],
            }
        )


def _get_score_thresholds(queries: pa.StructArray) -> ScoreThresholds:
    return ScoreThresholds(
        queries.field("floor").to_numpy(), queries.field("floor_id").to_numpy()
    )


def _iter_query_slices(group: pa.StructArray) -> Iterator[slice]:
    return (
        slice(start, start + QUERY_BATCH_SIZE)
        for start in range(0, len(group), QUERY_BATCH_SIZE)
    )
