"""Wavelet matrix for rank and select queries over a sequence of small integers.

Stores one bit per symbol per level, plus a cumulative count for every 64 bits (Claude, Navarro and Ordóñez,
"The Wavelet Matrix"). All queries are vectorized, so one call handles every text in a batch.
"""

from collections.abc import Sequence

import numpy as np


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in ``places``. Positions range from 0 to the length, inclusive."""
        word_index = places >> 6
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletMatrix:
    """Rank/select index over a symbol sequence.

    Each level stores one bit of every symbol and stably partitions the symbols by that bit, zeros first, for the
    next level.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            self._levels.append((1 << shift, BitVector(bits)))
            if shift:
                symbols = np.concatenate(
                    [symbols.compress(~bits), symbols.compress(bits)]
                )
        self._firsts = [
            self._descend(symbol, np.zeros(1, np.int64))[0]
            for symbol in range(alphabet_size)
        ]

    def rank(self, symbols: Sequence[int], places: np.ndarray) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` before each position in ``places``."""
        return sum(
            self._descend(symbol, places) - self._firsts[symbol] for symbol in symbols
        )

    def select(
        self,
        symbols: Sequence[int],
        ranks: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Return the position of the n-th occurrence of any of ``symbols``, for each zero-based n in ``ranks``.

        Uses binary search on :meth:`rank` between ``low`` and ``high``. The rank at ``low`` must not exceed n.
        """
        while (low < high).any():
            mid = (low + high + 1) >> 1
            search_right = self.rank(symbols, mid) <= ranks
            low = np.where(search_right, mid, low)
            high = np.where(search_right, high, mid - 1)
        return low

    def _descend(self, symbol: int, places: np.ndarray) -> np.ndarray:
        for mask, level in self._levels:
            n_ones = level.rank(places)
            places = level.n_zeros + n_ones if symbol & mask else places - n_ones
        return places
