"""Block-max index for top-k inner product search, using per-block score upper bounds to prune blocks."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

NO_SCORE, NO_ID = -(2**63 - 1), 2**63 - 1


class ScoreThresholds(NamedTuple):
    """Per-query score and id of the hit that a candidate must outrank."""

    scores: np.ndarray
    ids: np.ndarray

    def beaten_by(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that outrank the thresholds by a higher score, or a smaller id on ties."""
        return (scores > self.scores) | (scores == self.scores) & (ids < self.ids)


class TopKHits(NamedTuple):
    """Per-query top-k scores (padded with ``NO_SCORE``) and ids, plus the total number of blocks scored."""

    scores: np.ndarray
    ids: np.ndarray
    blocks_scored: int


class BlockIndex:
    """Forward index of vectors, split into blocks in ascending id order, with per-block term maxima and minima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        slots = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        self.filled = slots < len(ids)
        self.ids = ids.take(slots, mode="clip")
        self.forward = vectors.take(slots, axis=0, mode="clip")
        self.maxima, self.minima = self.forward.max(axis=1), self.forward.min(axis=1)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        query_ids: np.ndarray | None = None,
        floors: ScoreThresholds | None = None,
    ) -> TopKHits:
        """Return each query's top ``k`` candidates that outrank its threshold in ``floors``.

        Ties are broken by the smaller id. If ``query_ids`` is given, self-matches are excluded.
        """
        floors = floors or ScoreThresholds(
            np.full(len(queries), NO_SCORE), np.full(len(queries), NO_ID)
        )
        bounds = compute_upper_bounds(queries, self.maxima, self.minima)
        scores, ids = (np.repeat(values[:, None], k, axis=1) for values in floors)
        active, blocks_scored = np.arange(len(queries)), 0
        for next_blocks in np.argsort(-bounds, axis=1, kind="stable").T:
            # Blocks with equal bounds are visited in id order, so losing the tie-break also ends a query's search.
            kth_best = ScoreThresholds(scores[active, -1], ids[active, -1])
            active = active[
                kth_best.beaten_by(
                    bounds[active, next_blocks[active]],
                    self.ids[next_blocks[active], 0],
                )
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            blocks_scored += len(blocks)
            block_scores = (self.forward[blocks] @ queries[active, :, None])[
                :, :, 0
            ].astype(np.int64)
            block_scores[~self.filled[blocks]] = NO_SCORE
            if query_ids is not None:
                block_scores[self.ids[blocks] == query_ids[active, None]] = NO_SCORE

            may_improve = block_scores.max(axis=1) >= scores[active, -1]
            rows = active[may_improve]
            merged_scores = np.hstack([scores[rows], block_scores[may_improve]])
            merged_ids = np.hstack([ids[rows], self.ids[blocks[may_improve]]])
            top_k = np.lexsort((merged_ids, -merged_scores))[:, :k]
            scores[rows], ids[rows] = np.take_along_axis(
                merged_scores, top_k, 1
            ), np.take_along_axis(merged_ids, top_k, 1)
        return TopKHits(
            np.where(floors.beaten_by(scores.T, ids.T).T, scores, NO_SCORE),
            ids,
            blocks_scored,
        )


def compute_upper_bounds(
    queries: np.ndarray, maxima: np.ndarray, minima: np.ndarray
) -> np.ndarray:
    """Compute each query's score upper bound for each range of vectors. Negative terms use the range's minimum."""
    return (
        np.maximum(queries, 0) @ maxima.T + np.minimum(queries, 0) @ minima.T
    ).astype(np.int64)


def pad_vectors(vectors: pa.ListArray, width: int = 1) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with at least ``width`` columns."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def to_exact_matrices(vectors: pa.ListArray, queries: pa.ListArray) -> list[np.ndarray]:
    """Pad both inputs to the same width and cast them to the fastest dtype that keeps all inner products exact."""
    width = max(
        array.value_lengths().to_numpy().max(initial=1) for array in (vectors, queries)
    )
    matrices = [pad_vectors(array, width) for array in (vectors, queries)]
    score_bound = np.dot(
        *(np.abs(matrix, dtype=float).max(axis=0, initial=0) for matrix in matrices)
    )
    for limit, dtype in ((2**24, np.float32), (2**53, np.float64), (2**62, np.int64)):
        if score_bound < limit:
            return [matrix.astype(dtype) for matrix in matrices]
    raise OverflowError(
        f"inner products may reach {score_bound:.3g}, which does not fit 64 bits"
    )
