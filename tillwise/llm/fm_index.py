"""An FM-index (Ferragina and Manzini, 2000) over one shard's words, with batched phrase search."""

from __future__ import annotations

import numpy as np

from tillwise.llm.batches import lengths_to_offsets, concat_ranges


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (Claude and Navarro, 2012).

    Levels partition on the least significant bit first, so the symbols are sorted after the last level. A traversal
    from a position therefore ends at the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in range(int(symbols.max()).bit_length()):
            is_set = symbols & 1 << shift != 0
            self._levels.append(RankedBits(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF-mapping at ``positions`` for ``symbols``, defaulting to the symbols stored there."""
        for shift, level in enumerate(self._levels):
            is_set = level.at(positions) if symbols is None else symbols >> shift & 1
            ones_before = level.rank(positions)
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of non-negative symbols, with a suffix array sampled every ``sample_rate`` positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols + 1, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._size, self._largest = len(text), text.max()
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (phrase index, text position) for every occurrence of each phrase's first ``lengths`` symbols."""
        bounds = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((lengths > column) & (bounds[0] < bounds[1]))
            symbols = phrases[active, column] + 1
            in_alphabet = (symbols > 0) & (symbols <= self._largest)
            bounds[:, active[~in_alphabet]] = 0
            bounds[:, active[in_alphabet]] = self._transform.sorted_rank(
                bounds[:, active[in_alphabet]], symbols[in_alphabet]
            )
        counts = bounds[1] - bounds[0]
        return np.repeat(np.arange(len(phrases)), counts), self._locate(
            concat_ranges(bounds[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF-mapping to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            positions[pending] += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. ``text`` must end in a unique zero sentinel."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]
    ranks = np.empty(size, np.int64)
    result = np.empty(size, np.int64)
    suffixes = positions = np.arange(size)
    while len(positions):
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes], result[positions] = (
            np.maximum.accumulate(positions * is_boundary[:-1]),
            suffixes,
        )
        tied_indices = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions = positions[tied_indices]
        suffixes = suffixes[tied_indices]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return result
