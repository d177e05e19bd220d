"""An FM-index over integer symbols with batched pattern search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree uses the pointer-free layout of Claude and Navarro, "The Wavelet Matrix" (2012).
"""

from __future__ import annotations

import numpy as np

from shipstop.llm.words import concat_ranges

# Right-padding value for shorter patterns in a batch.
NO_SYMBOL = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. The last symbol must be smaller than all others.

    Each pass sorts only the suffixes that are still tied, so prose takes about two full passes.
    """
    last_index = len(symbols) - 1
    suffix_array = np.arange(last_index + 1)
    tied_indices = np.arange(last_index + 1)
    rank, prefix_length = symbols.astype(np.int64), 1
    while len(tied_indices):
        suffixes = suffix_array[tied_indices]
        keys = (
            rank[suffixes] << 32
            | rank[np.minimum(suffixes + prefix_length, last_index)]
        )
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied_indices] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied_indices * is_group_start[:-1])
        tied_indices = tied_indices[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_length *= 2
    return suffix_array


class BitVector:
    """A packed bit vector with constant-time access and rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._blocks).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit position.

    Levels partition by the least significant bit first, so the leaves are in symbol order, and a
    descent ends at the count of all smaller symbols plus the rank of the queried symbol.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self._levels = []
        for level in range(alphabet.bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaf level, following ``symbols`` or, by default, the stored symbols."""
        for level, vector in enumerate(self._levels):
            bits = vector[positions] if symbols is None else symbols >> level & 1
            ranks = vector.rank(positions)
            positions = np.where(bits, vector.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """An FM-index over a sequence of symbols from 1 through ``alphabet``.

    The suffix array is sampled: only positions divisible by ``sampling`` are stored.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, sampling: int = 16) -> None:
        terminated_symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated_symbols)
        is_sampled = suffix_array % sampling == 0
        self._size = len(terminated_symbols)
        self._preceding = WaveletTree(terminated_symbols[suffix_array - 1], alphabet)
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index in ``patterns`` and the start position of every match."""
        low, high = self._search_backward(patterns)
        pattern_indices = np.repeat(np.arange(len(patterns)), high - low)
        return pattern_indices, self._locate(concat_ranges(low, high - low))

    def _search_backward(self, patterns: np.ndarray) -> np.ndarray:
        """Return the suffix array range of the suffixes that start with each pattern."""
        bounds = np.repeat([[0], [self._size]], len(patterns), axis=1)
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (symbols != NO_SYMBOL))
            bounds[:, active] = self._preceding.descend(
                bounds[:, active], symbols[active]
            )
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to positions by applying LF-mapping until a sample is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
            steps += 1
        return positions
