"""Tests that tiled scoring matches the full matrix product, prunes blocks and shuffles only top-k candidates."""

import numpy as np
import pyarrow as pa
import pytest

from orderpulse.models.item_similarity import ItemRecommender
from orderpulse.operators import blocked_scoring
from orderpulse.operators.blocked_scoring import TILE_ENTRIES_SETTING, BlockScorer, Tile
from orderpulse.operators.scoring import MAX_MATRIX_ITEMS_SETTING
from orderpulse.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_sorted
from tests.reading import measured_reads

K = 3


def make_matrices(
    n_users: int, n_items: int, density: float
) -> tuple[np.ndarray, np.ndarray]:
    """Generate the affinity matrix (NaN for unseen items) and the item similarity matrix.

    All values are multiples of 1/8, so sums are exact and ties are common.
    """
    rng = np.random.default_rng(6)
    similarity = np.triu(
        rng.integers(1, 5, (n_items, n_items))
        / 8
        * (rng.random((n_items, n_items)) < density),
        1,
    )
    seen = rng.random((n_users, n_items)) < 6 / n_items
    affinity = np.where(seen, rng.integers(0, 9, seen.shape), np.nan)
    return affinity / 8, similarity + similarity.T + np.eye(n_items)


def matrices_to_dfs(spark, affinity: np.ndarray, similarity: np.ndarray):
    users, items = np.nonzero(~np.isnan(affinity))
    affinity_columns = {
        "affinity": affinity[users, items],
        "unit_affinity": np.ones(len(users)),
    }
    item_ids, other_item_ids = np.nonzero(np.triu(similarity))
    similarity_table = pa.table(
        {
            "item_id": item_ids,
            "other_item_id": other_item_ids,
            "similarity": similarity[item_ids, other_item_ids],
        }
    )
    return map(
        spark.createDataFrame,
        (
            pa.table({"user_id": users, "item_id": items} | affinity_columns),
            similarity_table,
        ),
    )


def top_k_per_row(scores: np.ndarray) -> list[tuple]:
    return [
        (row, rank, column, row_scores[column])
        for row, row_scores in enumerate(scores)
        for rank, column in enumerate(np.argsort(-row_scores, kind="stable")[:K], 1)
        if row_scores[column] > 0
    ]


@pytest.mark.parametrize(
    ("n_items", "density", "tile_entries"), [(40, 0.7, 300), (900, 0.004, 1500)]
)
def test_top_k_matches_full_matrix_product(
    spark, configure, n_items, density, tile_entries
):
    configure({TILE_ENTRIES_SETTING: tile_entries})
    affinity, similarity = make_matrices(300, n_items, density)
    scores = np.nan_to_num(affinity) @ similarity * np.isnan(affinity)
    unit_scores = ~np.isnan(affinity) @ similarity
    affinity_df, similarity_df = matrices_to_dfs(spark, affinity, similarity)
    scorer = BlockScorer(similarity_df, spark.range(n_items), symmetric=True)
    expected = [
        (*row, unit_scores[row[0]].min(), unit_scores[row[0]].max())
        for row in top_k_per_row(scores)
    ]
    assert (
        collect_sorted(scorer.best_items(affinity_df, K, unit_range=True)) == expected
    )
    assert collect_sorted(scorer.best_items(affinity_df, K)) == top_k_per_row(scores)
    assert collect_sorted(scorer.best_users(affinity_df, K)) == top_k_per_row(scores.T)


def test_shuffles_only_profiles_similarities_and_top_k_candidates(spark, configure):
    n_users = 4000
    n_items = 200
    n_bands = 4
    n_lanes = 3
    affinity, similarity = make_matrices(n_users, n_items, 1.0)
    configure({TILE_ENTRIES_SETTING: n_items * (n_items + 1) // n_bands})
    affinity_df, similarity_df = matrices_to_dfs(spark, affinity, similarity)
    top_items_df = BlockScorer(
        similarity_df, spark.range(n_items), symmetric=True
    ).best_items(affinity_df, K)
    with measured_reads(spark) as metrics:
        top_items_df.toArrow()
    profile_rows = 1.01 * n_users
    tile_input_rows = n_bands * (n_users + n_lanes * n_items)
    candidate_rows = n_bands * n_users
    assert (
        metrics.shuffled_rows
        <= profile_rows + tile_input_rows + candidate_rows
        < n_users * n_items / 20
    )


def test_upper_bounds_prune_low_similarity_item_blocks(monkeypatch):
    def get_similarity(item_id: int, other_item_id: int) -> float:
        return (
            1.0
            if item_id == other_item_id
            else (
                0.5
                if other_item_id < 20
                else 0.001 * ((item_id + other_item_id) % 3 > 0)
            )
        )

    neighbors = [
        [
            {"other": j, "similarity": get_similarity(i, j)}
            for j in range(300)
            if get_similarity(i, j)
        ]
        for i in range(300)
    ]
    entry_type = pa.struct(
        {"weightless": pa.bool_(), "item_id": pa.int64(), "affinity": pa.float64()}
    )
    profiles = pa.array(
        [[(False, item, 1.0)] for item in range(300)], pa.list_(entry_type)
    )
    original_multiply = Tile.multiply
    scored_user_counts = []
    monkeypatch.setattr(
        Tile,
        "multiply",
        lambda *args: scored_user_counts.append(args[2].sum())
        or original_multiply(*args),
    )
    users = pa.table(
        {
            "user_id": range(300),
            "profile": profiles,
            "_lane": [0] * 300,
            "_band": [0] * 300,
        }
    )
    top_items = blocked_scoring._select_top_items(
        users, pa.table({"item_id": range(300), "to": neighbors}), K
    )
    assert [candidate["item_id"] for candidate in top_items["best"][1].as_py()] == [
        0,
        2,
        3,
    ]
    assert (
        scored_user_counts[0] == 300
        and len(scored_user_counts) > 5
        and sum(scored_user_counts[1:]) == 0
    )


def test_upper_bounds_prune_low_affinity_users(monkeypatch):
    affinity, similarity = make_matrices(5000, 60, 1.0)
    affinity *= 0.5 ** np.random.default_rng(1).integers(0, 30, (len(affinity), 1))
    entry_type = pa.struct(
        {"weightless": pa.bool_(), "item_id": pa.int64(), "affinity": pa.float64()}
    )
    profiles = [
        [(False, item, row[item]) for item in np.flatnonzero(~np.isnan(row))]
        for row in affinity
    ]
    tile_keys = dict.fromkeys(["_lane", "_band"], [0] * len(affinity))
    users = pa.table(
        {
            "user_id": range(len(affinity)),
            "profile": pa.array(profiles, pa.list_(entry_type)),
            **tile_keys,
        }
    )
    neighbors = [
        [
            {"other": other_item_id, "similarity": value}
            for other_item_id, value in enumerate(row)
        ]
        for row in similarity
    ]
    original_multiply = Tile.multiply
    scored_user_counts = []
    monkeypatch.setattr(
        Tile,
        "multiply",
        lambda *args: scored_user_counts.append(args[2].sum())
        or original_multiply(*args),
    )
    top_users = blocked_scoring._select_top_users(
        users, pa.table({"item_id": range(len(neighbors)), "to": neighbors}), K
    )
    expected = top_k_per_row(
        (np.nan_to_num(affinity) @ similarity * np.isnan(affinity)).T
    )
    assert list(zip(*top_users.to_pydict().values())) == [
        (item, user, score) for item, _, user, score in expected
    ]
    assert (
        sum(scored_user_counts) < len(affinity) * blocked_scoring.BLOCKS_PER_BAND / 20
    )


def test_blocked_and_full_matrix_scoring_match_on_real_ratings(
    spark, medium_dir, configure, tmp_path
):
    expected = (
        ItemRecommender.fit(read_table(spark, medium_dir, "ratings"), path=tmp_path)
        .recommend()
        .toArrow()
    )
    configure({MAX_MATRIX_ITEMS_SETTING: 0, TILE_ENTRIES_SETTING: 50_000})
    assert_same_rows(ItemRecommender.load(spark, tmp_path).recommend(), expected)
