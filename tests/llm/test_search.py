"""Test top-k search with block pruning against brute-force scoring of every candidate."""

import random

import numpy as np
import pytest

from orderpulse.llm import jobs, jobs_sql
from orderpulse.llm.block_index import NO_SCORE, BlockIndex, ScoreThresholds
from orderpulse.llm.search import SegmentIndex, TilingConfig, top_k_search
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import run_sql, table, add_conflicting_columns


def make_vectors_df(spark, rows):
    return table(spark, "vec_id bigint, vector array<bigint>", rows)


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    hits = []
    for query_id, query in rows:
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("largest", [1, 10_000, 500_000_000])
def test_small_tiles_match_brute_force_with_ties_negatives_and_large_values(
    spark, largest
):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(rng.randint(0, 4))])
        for n in range(-20, 130)
    ]
    hits_df = top_k_search(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows),
        5,
        skip_own=True,
        tiling=TilingConfig(4, 37, 60),
    )
    assert collect_sorted(hits_df) == brute_force_top_k(rows, 5)


def test_prunes_blocks_from_unrelated_topics():
    topic_vectors = np.repeat(np.eye(50), 16, axis=0) * np.random.default_rng(
        0
    ).integers(1, 99, (800, 1))
    hits = BlockIndex(np.arange(800), topic_vectors, 8).search(np.eye(50), 3)
    assert hits.blocks_scored <= 2 * 50
    assert (hits.scores == -np.sort(-topic_vectors.T)[:, :3]).all()


def test_search_stops_after_one_block_for_identical_vectors():
    hits = BlockIndex(np.arange(800), np.ones((800, 4)), 8).search(np.ones((1, 4)), 3)
    assert hits.blocks_scored == 1 and hits.ids.tolist() == [[0, 1, 2]]


def test_returns_only_hits_ranked_above_threshold():
    index = BlockIndex(
        np.arange(10, 18), np.array([[1], [5], [5], [9], [2], [5], [1], [1]]), 2
    )
    hits = index.search(
        np.ones((2, 1), int),
        4,
        floors=ScoreThresholds(np.array([5, 10]), np.array([12, 0])),
    )
    assert hits.scores.tolist() == [[9, 5, NO_SCORE, NO_SCORE], [NO_SCORE] * 4]
    assert hits.ids[0, :2].tolist() == [13, 11] and hits.blocks_scored == 2


def test_prunes_unrelated_segments_for_each_query_group(spark):
    rng = random.Random(0)
    tiling = TilingConfig(4, 20, 20)
    rows = [
        (n, [rng.randint(1, 99) * (dim == n // 40) for dim in range(10)])
        for n in range(400)
    ]
    index = SegmentIndex.build(make_vectors_df(spark, rows), tiling)
    _, query_groups_df = index.search_homes(
        make_vectors_df(spark, rows), 3, skip_own=True
    )
    assert (
        0
        < index.open_tiles(query_groups_df).count()
        <= index.segments.count() * query_groups_df.count() / 5
    )
    assert collect_sorted(
        top_k_search(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows), 3, True, tiling
        )
    ) == brute_force_top_k(rows, 3)


def test_duplicate_vectors_form_bounded_groups_and_skip_other_segments(spark):
    duplicates_df = make_vectors_df(spark, [(n, [3, -1]) for n in range(200)])
    index = SegmentIndex.build(duplicates_df, TilingConfig(4, 20, 20))
    hits_df, query_groups_df = index.search_homes(duplicates_df, 3, skip_own=False)
    assert collect_sorted(hits_df.select("vec_id").distinct()) == [(0,), (1,), (2,)]
    assert query_groups_df.count() == 10 and index.open_tiles(query_groups_df).isEmpty()


def test_initial_segment_with_fewer_than_k_candidates_sets_no_threshold(spark):
    rows = [(n, [n - 6, 1]) for n in range(12)]
    hits_df = top_k_search(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows),
        7,
        skip_own=True,
        tiling=TilingConfig(2, 2, 5),
    )
    assert collect_sorted(hits_df) == brute_force_top_k(rows, 7)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (1, [0, 9]),
        (2, []),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
    ]
    vectors_df = add_conflicting_columns(
        make_vectors_df(spark, rows), "score rank query_id lane group"
    )
    assert collect_sorted(top_k_search(vectors_df, vectors_df, 5)) == [
        (1, 1, 1, 5),
        (1, 2, 2, 0),
        (2, 1, 1, 0),
        (2, 2, 2, 0),
    ]
    assert (
        collect_sorted(top_k_search(vectors_df.limit(0), vectors_df, 5))
        == collect_sorted(top_k_search(vectors_df, vectors_df.limit(0), 5))
        == []
    )


def test_job_skips_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (2, [float("nan"), 1.0]),
        (50, [float("-inf"), 1.0]),
        (100, None),
    ]
    table(spark, "vec_id bigint, embedding array<float>", rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert collect_sorted(jobs.nearest_vectors(spark, str(tmp_path))) == [
        (0, 1, 1, 256 * 128 - 256)
    ]


def test_job_matches_reference_sql(spark, large_dir):
    assert_same_rows(
        jobs.nearest_vectors(spark, large_dir),
        run_sql(large_dir, jobs_sql.NEAREST_VECTORS),
    )
