"""Prefix-filter signatures: any two matching sets are guaranteed to share at least one.

Rare shingles are indexed individually. Shingles of the k-th frequency class are indexed as k-combinations, within
cells that keep the number of combinations linear in the set size. Another set that shares no combination contains
fewer than k shingles of each cell, so every additional shingle in the cell is a guaranteed miss. A set's prefix is
extended until it has more guaranteed misses than the threshold allows
(Wang et al., "Local Similarity Search for Unstructured Text").
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.jaccard.shingles import mixed
from orderpulse.llm.jaccard.threshold import min_required_overlap
from orderpulse.llm.texts import to_list_array
from orderpulse.operators.arrays import concatenate_ranges


def build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one posting per set and ``signature``, with the set's ``doc_id``, ``size`` and ``typicality``.

    ``reach`` is an upper bound on the overlap with any set whose first common signature is this one.
    """

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                batch["shingles"],
                batch["class_sizes"].to_pylist(),
                batch["n_shingles"].to_pylist(),
            )
            results = [
                compute_signatures(shingles.values.to_numpy(), *rest, threshold)
                for shingles, *rest in rows
            ]
            counts = [len(signatures) for signatures, _ in results]
            list_arrays = [
                to_list_array(np.concatenate(column), counts)
                for column in zip(*results)
            ]
            columns = [
                batch["doc_id"],
                batch["n_shingles"],
                batch["typicality"],
                *list_arrays,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "size", "typicality", "signature", "reach"]
            )

    schema = "doc_id bigint, size bigint, typicality double, signature array<bigint>, reach array<bigint>"
    exploded_signatures = F.inline(F.arrays_zip("signature", "reach"))
    return sets.mapInArrow(compute_batch_signatures, schema).select(
        "doc_id", "size", "typicality", exploded_signatures
    )


def compute_signatures(
    shared_shingles: np.ndarray, class_sizes: list[int], size: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct signatures of one set and the overlap upper bound (``reach``) of each.

    ``shared_shingles`` holds the set's shingles in global frequency order, excluding those unique to it. Two sets are
    matched using the cells of the smaller one, so signatures are generated for every cell count that a smaller
    matching set could use.
    """
    combination_sizes = np.repeat(np.arange(1, len(class_sizes) + 1), class_sizes)
    min_level, max_level = (
        _choose_level(n, len(class_sizes), threshold)
        for n in (min_required_overlap(size, threshold), size)
    )
    required_misses = len(shared_shingles) - min_required_overlap(size, threshold) + 1
    chunks = [
        chunk
        for level in range(min_level, max_level + 1)
        for chunk in _iter_prefix_combinations(
            shared_shingles.view(np.uint64), combination_sizes, level, required_misses
        )
    ]
    signatures, prior_misses = map(np.concatenate, zip(*chunks))
    sort_order = np.argsort(prior_misses, kind="stable")
    signatures, first_indices = np.unique(signatures[sort_order], return_index=True)
    return (
        signatures.view(np.int64),
        len(shared_shingles) - prior_misses[sort_order][first_indices],
    )


def _choose_level(size: int, n_classes: int, threshold: Fraction) -> int:
    """Return the level L of a set, which gives ``2 ** (L - 1)`` cells per frequency class.

    Level 0 means the set is too small for combinations. The first k - 1 shingles of a cell are not guaranteed misses.
    With this many cells they make up at most half of the minimum overlap, so the prefix can always be extended
    far enough.
    """
    return (
        min_required_overlap(size, threshold) // (n_classes * (n_classes - 1))
    ).bit_length()


def _iter_prefix_combinations(
    shingles: np.ndarray,
    combination_sizes: np.ndarray,
    level: int,
    required_misses: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed combinations in the prefix that has ``required_misses`` guaranteed misses.

    Each combination is paired with the number of misses before its last shingle.
    """
    if level == 0 or combination_sizes[required_misses - 1] == 1:
        yield shingles[:required_misses], np.arange(required_misses)
        return
    n_cells = 2 ** (level - 1)
    cells = combination_sizes * n_cells + (shingles % n_cells).astype(np.int64)
    cell_order = np.argsort(cells, kind="stable")
    rank_in_cell = np.arange(len(cells)) - np.searchsorted(
        cells[cell_order], cells[cell_order]
    )
    positions = np.argsort(cell_order)

    last_indices = np.flatnonzero(rank_in_cell[positions] >= combination_sizes - 1)[
        :required_misses
    ]
    hashes = shingles[last_indices]
    positions = positions[last_indices]
    n_remaining = combination_sizes[last_indices] - 1
    prior_misses = np.arange(required_misses)
    while len(hashes):
        is_incomplete = n_remaining > 0
        yield hashes[~is_incomplete], prior_misses[~is_incomplete]
        n_choices = rank_in_cell[positions] * is_incomplete
        positions = concatenate_ranges(positions - n_choices, n_choices)
        hashes = mixed(np.repeat(hashes, n_choices)) + shingles[cell_order[positions]]
        n_remaining = np.repeat(n_remaining - 1, n_choices)
        prior_misses = np.repeat(prior_misses, n_choices)
