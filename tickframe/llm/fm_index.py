"""A word-level FM-index (Ferragina and Manzini, 2000) over one shard. All operations are vectorized over queries."""

from __future__ import annotations

import numpy as np

from tickframe.operators.arrays import sizes_to_offsets

_SAMPLE_EVERY = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `symbols` must be positive, except for a trailing 0 sentinel."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    index_bits = size.bit_length()
    prefix_len = max((63 - index_bits) // symbol_bits, 1)
    padded = np.append(symbols, np.zeros(prefix_len, np.int64))
    keys = np.zeros(size, np.int64)
    for step in range(prefix_len):
        keys = keys << symbol_bits | padded[step : step + size]

    order = np.arange(size)
    rank = np.empty(size, np.int64)
    unsorted = np.arange(size)
    while len(unsorted):
        # np.sort is several times faster than np.argsort, so pack the index into the key when it fits.
        if int(keys.max()).bit_length() + index_bits < 64:
            key_order = np.sort(keys << index_bits | np.arange(len(keys))) & (
                (1 << index_bits) - 1
            )
        else:
            key_order = np.argsort(keys)
        order[unsorted] = suffixes = order[unsorted][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[suffixes] = ranks = np.maximum.accumulate(unsorted * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted = unsorted[tied]
        keys = ranks[tied] << index_bits | rank[suffixes[tied] + prefix_len]
        prefix_len *= 2
    return order


class _BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        self.blocks = np.packbits(
            np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        self.ones_before = sizes_to_offsets(np.bitwise_count(self.blocks))
        self.zeros = len(bits) - self.ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.blocks[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position to the next wavelet level, among the symbols with the given bit."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FMIndex:
    """The Burrows-Wheeler transform (BWT) of positive `symbols` in a wavelet tree, sampling every 16th text position.

    The tree is stored level by level, least significant bit first, so its last level is the sorted BWT. A single
    descent therefore yields a symbol's rank plus the number of smaller symbols, which is one full backward search
    step.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % _SAMPLE_EVERY == 0
        self.size = len(symbols)
        self.sampled = _BitVector(is_sampled)
        self.samples = suffixes[is_sampled]

        self.levels = []
        bwt = symbols.astype(np.int32)[suffixes - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self.levels.append(_BitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first BWT row and match count. `offsets` delimits the phrases in `symbols`."""
        lengths = np.diff(offsets)
        bounds = np.repeat([[0], [self.size]], len(lengths), axis=1)
        active, n_matched = np.flatnonzero(lengths), 0
        while len(active):
            n_matched += 1
            query_symbols = symbols[offsets[active + 1] - n_matched]
            rows = bounds[:, active]
            for level, vector in enumerate(self.levels):
                rows = vector.descend(rows, query_symbols >> level & 1)
            bounds[:, active] = rows = np.where(
                query_symbols >> len(self.levels), 0, rows
            )
            active = active[(rows[0] < rows[1]) & (lengths[active] > n_matched)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each BWT row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for vector in self.levels:
                rows = vector.descend(rows, vector.get(rows))
        return positions
