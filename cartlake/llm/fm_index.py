"""An FM-index (Ferragina and Manzini, FOCS 2000) with vectorized batch queries."""

from __future__ import annotations

import numpy as np

from cartlake.llm.arrays import lengths_to_offsets

# Only every Nth text position is stored. Locating an occurrence takes fewer than N steps.
SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol of the text must be unique.

    Each iteration sorts only the suffixes that are still tied, a set that shrinks quickly in prose.
    """
    n = len(symbols)
    suffix_array = np.arange(n)
    tied = np.arange(n)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_boundary = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length *= 2
    return suffix_array


class BitVector:
    """A packed bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        counts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(counts, dtype=np.int64) - counts
        self.n_zeros = len(bits) - np.count_nonzero(bits)

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit and the rank (number of preceding ones) at each position."""
        words = self._words[positions >> 6]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        ranks = self._ones_before[positions >> 6] + np.bitwise_count(
            words & (mask - np.uint64(1))
        )
        return words & mask != 0, ranks


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, with all left children first.

    Levels run from the least to the most significant bit, which leaves the symbols sorted.
    Descending from a position therefore gives the number of smaller symbols plus the symbol's rank
    at that position, which is exactly the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping for ``symbols``, which default to the symbols at ``positions``."""
        for level, vector in enumerate(self._levels):
            stored_bits, ranks = vector.probe(positions)
            bits = stored_bits if symbols is None else symbols >> level & 1
            positions = np.where(bits, vector.n_zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """An FM-index over a text of non-negative symbols whose last symbol is unique."""

    def __init__(self, symbols: np.ndarray):
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._first_rows = lengths_to_offsets(np.bincount(symbols))
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search and return each phrase's first matching row and row count.

        A phrase is a non-empty slice of ``symbols``. Phrases containing a negative symbol, or one
        greater than any in the text, are skipped and match no rows.
        """
        ends = starts + lengths
        invalid_cumsum = lengths_to_offsets(
            (symbols < 0) | (symbols >= len(self._first_rows) - 1)
        )
        active = np.flatnonzero(invalid_cumsum[starts] == invalid_cumsum[ends])
        rows = np.zeros((2, len(starts)), np.int64)
        last_symbols = symbols[ends[active] - 1]
        rows[:, active] = (
            self._first_rows[last_symbols],
            self._first_rows[last_symbols + 1],
        )
        for n_matched in range(1, lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (rows[0, active] < rows[1, active])
            ]
            query_symbols = symbols[ends[active] - n_matched - 1]
            rows[:, active] = self._preceding.descend(rows[:, active], query_symbols)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by stepping back to the nearest suffix array sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled, sample_indices = self._sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
        return positions
