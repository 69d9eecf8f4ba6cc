"""Jaccard threshold checks in exact integer arithmetic."""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction, so that floating-point error cannot exclude pairs exactly at it."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a Jaccard threshold lies above 0 and up to 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def min_required_overlap(
    size: int | np.ndarray, threshold: Fraction
) -> int | np.ndarray:
    """Return the minimum overlap a set needs for a match, which is also the minimum size of a matching set."""
    return -(-size * threshold.numerator // threshold.denominator)


def meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Return whether two sets of the given sizes meet the threshold when they share ``overlap`` elements."""
    return threshold.denominator * overlap >= threshold.numerator * (
        size + other_size - overlap
    )
