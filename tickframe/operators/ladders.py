"""Vectorized replay of one side of an order book over a batch of messages.

Each price update creates a level that is active from its message until the price is updated again or the book is
cleared. The output for a message is the best levels active at that point. The search is coarse-to-fine: a level can
be pruned from a block of messages if enough better levels stay active for the entire block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickframe.operators.arrays import sizes_to_offsets, concat_ranges, to_numpy

# Messages per block in each pass, from coarsest to finest.
_BLOCK_SIZES = (2048, 128, 8, 1)


class Ladder:
    """One side of the order book as of the end of the last batch, best price first. `sign` is -1 for bids."""

    def __init__(self, sign: int, depth: int):
        self.sign = sign
        self.depth = depth
        self.prices = np.empty(0)
        self.sizes = np.empty(0)

    def replay(
        self,
        messages: pa.ListArray,
        clears_book: np.ndarray,
        keeps_zeros: np.ndarray,
        is_full_depth: np.ndarray,
    ) -> tuple[pa.Array, pa.Array]:
        """Apply lists of (price, size) updates. Return the visible levels and total level count after each message.

        The flags are per message: `clears_book` empties the book first, `keeps_zeros` treats a size of 0 as a level
        rather than a deletion, and `is_full_depth` outputs all levels instead of the top `depth`.
        """
        n_messages = len(messages)
        message_idx = np.repeat(
            np.arange(len(messages)), to_numpy(messages.value_lengths())
        )
        prices, sizes = map(to_numpy, messages.flatten().flatten())
        is_resting = np.append(
            np.full(len(self.prices), not clears_book[0]),
            (sizes != 0) | keeps_zeros[message_idx],
        )
        start = np.append(np.zeros(len(self.prices), np.int64), message_idx)
        prices = np.append(self.prices, prices)
        sizes = np.append(self.sizes, sizes)

        level_idx = np.argsort(prices * self.sign, kind="stable")
        start = start[level_idx]
        end = np.append(np.flatnonzero(clears_book), n_messages)[
            np.cumsum(clears_book)[start]
        ]
        replaced = np.flatnonzero(np.diff(prices[level_idx]) == 0)
        end[replaced] = np.minimum(end[replaced], start[replaced + 1])
        is_active = is_resting[level_idx] & (start < end)
        level_idx = level_idx[is_active]
        start = start[is_active]
        end = end[is_active]
        self.prices, self.sizes = (
            prices[level_idx[end == n_messages]],
            sizes[level_idx[end == n_messages]],
        )

        n_active = np.cumsum(
            np.bincount(start, minlength=n_messages)
            - np.bincount(end, minlength=n_messages)[:n_messages]
        )
        n_visible = np.where(is_full_depth, n_active, np.minimum(n_active, self.depth))
        visible_idx = _top_active_levels(level_idx, start, end, n_visible)
        levels = pa.StructArray.from_arrays(
            [prices[visible_idx], sizes[visible_idx]], names=["price", "size"]
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(n_visible), levels), pa.array(
            n_active, pa.int32()
        )


def _top_active_levels(
    level_idx: np.ndarray, start: np.ndarray, end: np.ndarray, n_visible: np.ndarray
) -> np.ndarray:
    """Return the indices of each message's best `n_visible` active levels, concatenated in message order.

    A level is active for the messages in [start, end).
    """
    for block_size in _BLOCK_SIZES:
        max_depth = np.maximum.reduceat(
            n_visible, np.arange(0, len(n_visible), block_size)
        )
        n_blocks = (end - 1) // block_size - start // block_size + 1
        block_idx = concat_ranges(start // block_size, n_blocks)
        # Downcast because NumPy uses a linear-time radix sort for small integer types.
        block_order = np.argsort(
            block_idx.astype(np.min_scalar_type(len(max_depth))), kind="stable"
        )
        source_idx = np.repeat(np.arange(len(level_idx)), n_blocks)
        n_levels = np.bincount(block_idx, minlength=len(max_depth))
        block_offsets = sizes_to_offsets(n_levels)[:-1]
        if block_size > 1:
            source_idx = source_idx[block_order]
            block_start = block_idx[block_order] * block_size
            start = np.maximum(start[source_idx], block_start)
            end = np.minimum(end[source_idx], block_start + block_size)
            n_spanning = sizes_to_offsets(end - start == block_size)
            is_candidate = n_spanning[:-1] < np.repeat(
                n_spanning[block_offsets] + max_depth, n_levels
            )
            level_idx = level_idx[source_idx[is_candidate]]
            start = start[is_candidate]
            end = end[is_candidate]
    return level_idx[source_idx[block_order[concat_ranges(block_offsets, n_visible)]]]
