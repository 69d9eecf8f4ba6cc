"""Array helpers shared by the Arrow counting and scoring tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderpulse.functions.numeric import round_score

# Scores within this relative tolerance of a cutoff may tie with it after rounding.
TIE_TOLERANCE = 1e-12

# Number of matrix cells a task multiplies at a time, small enough to fit in the CPU cache.
BLOCK_CELLS = 500_000


class TopKResult(NamedTuple):
    """Parallel arrays holding the top-k members of each group, with their scores and 1-based ranks."""

    groups: np.ndarray
    members: np.ndarray
    scores: np.ndarray
    ranks: np.ndarray


def get_list_offsets_and_sizes(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's offset into the flattened values and its length."""
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    return np.cumsum(sizes) - sizes, sizes


def concatenate_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices that each cost about ``budget`` in total, exceeding it by at most one entry."""
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(np.cumsum(costs) // budget)) + 1),
        len(costs),
    ]
    return map(slice, boundaries, boundaries[1:])


def top_k_per_group(
    groups: np.ndarray, members: np.ndarray, scores: np.ndarray, k: int
) -> TopKResult:
    """Return the ``k`` highest-scoring members of each group, breaking ties by lowest member ID."""
    order = np.lexsort((members, -scores, groups))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(groups[order], groups[order])
    top_indices = order[ranks <= k]
    return TopKResult(
        groups[top_indices],
        members[top_indices],
        scores[top_indices],
        ranks[ranks <= k].astype(np.int32),
    )


def top_k_per_row(scores: np.ndarray, k: int, above: float) -> TopKResult:
    """Return the top ``k`` columns of each matrix row, considering only scores greater than ``above``."""
    kth = max(scores.shape[1] - k, 0)
    cutoff = np.partition(scores, kth, axis=1)[:, [kth]]
    threshold = np.maximum(
        cutoff - np.abs(cutoff) * TIE_TOLERANCE, np.nextafter(above, np.inf)
    )
    rows, columns = np.divmod(np.flatnonzero(scores >= threshold), scores.shape[1])
    return top_k_per_group(rows, columns, round_score(scores[rows, columns]), k)
