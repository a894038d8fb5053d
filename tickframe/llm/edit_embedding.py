"""Embed edit distance into Hamming distance with shared random walks (Chakraborty, Goldenberg and Koucký, 2016).

At each step a walk emits its current character, and a random bit that depends only on the step and the character
decides whether it advances. Walks over similar texts diverge at an edit, soon resynchronize by chance, and then
emit the same output. Texts at edit distance k therefore typically differ in about k^2 steps.

Walks are vectorized across a batch of texts. Their full output is never materialized: only sampled steps are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tickframe.llm.tokens import mix64, utf8_bytes
from tickframe.operators.arrays import sizes_to_offsets

# The random bits repeat every `_PERIOD` steps and are shared within a character class (code point modulo `_KINDS`).
_PERIOD, _KINDS = 1024, 251

# Steps are counted per block of characters. Steps per character are capped so that no block takes a full period.
_BLOCK, _LONGEST_STAY = 16, 32

# A sample jumps to a later step about log(steps) times as the walk grows.
_SAMPLE_MOVES = 64

LETTER_COUNTERS = 64


@dataclass(frozen=True)
class EditEmbedding:
    """An embedding of `walks` independent random walks with `samples` sampled steps each.

    Fingerprints are comparable only if their embeddings have identical parameters.
    """

    walks: int = 8
    samples: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.walks <= 64 or self.samples < 1:
            raise ValueError(
                "An embedding needs 1 to 64 walks, and at least 1 sample of each."
            )

    @property
    def digits(self) -> int:
        return self.walks * self.samples

    def moves_on(
        self, walk: np.ndarray, step: np.ndarray, code_point: np.ndarray
    ) -> np.ndarray:
        """Return whether the walk advances past `code_point` after this step."""
        key = ((code_point % _KINDS) * self.walks + walk) * _PERIOD + step % _PERIOD
        return (self._hash(key, 0) & np.uint64(1) == 1) | (
            (step + code_point % _KINDS) % _LONGEST_STAY == 0
        )

    def sampled_steps(self, walk: int, lengths: np.ndarray) -> np.ndarray:
        """Select one step uniformly for each sample and walk length, using jump consistent hashing.

        A longer walk samples the same step as a shorter one, unless that step is past the end of the shorter walk.
        """
        jumps = self._sample_moves[walk * self.samples : (walk + 1) * self.samples]
        return np.stack(
            [
                steps[np.searchsorted(steps, np.maximum(lengths, 1)) - 1]
                for steps in jumps
            ]
        )

    def digit(self, walk: int, steps: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Hash the code point emitted at each sampled step to four bits. Empty texts emit the code point -1."""
        sample_idx = walk * self.samples + np.arange(self.samples)[:, None]
        return (
            mix64(
                self._hash(steps * self.digits + sample_idx, 1)
                ^ chars.astype(np.uint64)
            )
            & 15
        ).astype(np.uint8)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Fingerprint each full text with one hex digit per sample per walk. Nulls are treated as empty strings."""
        chars, lengths = code_points(texts)
        chars = np.concatenate([chars, np.zeros(_BLOCK, chars.dtype)])
        starts = sizes_to_offsets(lengths)[:-1]
        first_blocks = sizes_to_offsets(-(-lengths // _BLOCK))
        block_steps = self._steps_per_block(chars, starts, lengths, first_blocks)
        digits = []
        for walk in range(self.walks):
            block_offsets = sizes_to_offsets(block_steps[walk])
            text_offsets = block_offsets[first_blocks]
            steps = self.sampled_steps(walk, np.diff(text_offsets))
            block = (
                np.searchsorted(block_offsets, text_offsets[:-1] + steps, side="right")
                - 1
            )
            entry_step = block_offsets[block] - text_offsets[:-1]
            pos = starts + (block - first_blocks[:-1]) * _BLOCK
            pos = self._find(walk, chars, pos, entry_step, steps)
            digits.append(
                self.digit(walk, steps, np.where(lengths > 0, chars[pos], -1))
            )
        hex_chars = np.frombuffer(b"0123456789abcdef", np.uint8)[
            np.concatenate(digits).T.ravel()
        ]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * self.digits
        return pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(hex_chars)
        )

    def _steps_per_block(
        self,
        chars: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        first_blocks: np.ndarray,
    ) -> np.ndarray:
        """Count each walk's steps per block. Texts are sorted longest first so finished ones can be sliced off."""
        order = np.argsort(-lengths)
        starts = starts[order]
        lengths = lengths[order]
        blocks = first_blocks[order]
        offsets = np.arange(0, lengths.max(initial=0), _BLOCK)
        windows = sliding_window_view(chars, _BLOCK)
        state = np.repeat(
            np.arange(self.walks, dtype=np.uint16)[:, None] * _PERIOD,
            len(lengths),
            axis=1,
        )
        steps = np.empty((self.walks, first_blocks[-1]), np.uint16)
        positions = np.arange(_BLOCK)[:, None]
        for offset, n in zip(
            offsets.tolist(), np.searchsorted(-lengths, -offsets).tolist()
        ):
            char_classes = np.where(
                offset + positions < lengths[:n],
                windows[starts[:n] + offset].T % _KINDS,
                _KINDS,
            )
            entry_state = state = state[:, :n]
            for row in char_classes.astype(np.intp, order="C") * (self.walks * _PERIOD):
                state = self._after_character.take(row + state)
            steps[:, blocks[:n] + offset // _BLOCK] = (state - entry_state) % _PERIOD
        return steps

    def _find(
        self,
        walk: int,
        chars: np.ndarray,
        pos: np.ndarray,
        step: np.ndarray,
        target: np.ndarray,
    ) -> np.ndarray:
        """Return the walk's position at step `target`, given that it reached `pos` at `step` in the same block."""
        for _ in range(_BLOCK - 1):
            state = walk * _PERIOD + (step & (_PERIOD - 1))
            next_state = self._after_character.take(
                chars[pos] % _KINDS * (self.walks * _PERIOD) + state
            )
            step = step + ((next_state - state) & (_PERIOD - 1))
            pos = pos + (step <= target)
        return pos

    @cached_property
    def _after_character(self) -> np.ndarray:
        """Transition table from (character class, state) to the state on reaching the next character.

        A state is (walk, step within the period). An extra end-of-text class leaves the state unchanged.
        """
        char_class, walk, step = np.ogrid[
            :_KINDS, : self.walks, : _PERIOD + _LONGEST_STAY
        ]
        exit_step = np.where(
            self.moves_on(walk, step, char_class), step.astype(np.uint16), 2 * _PERIOD
        )
        next_step = (
            np.minimum.accumulate(exit_step[..., ::-1], axis=2)[
                ..., : _LONGEST_STAY - 1 : -1
            ]
            + 1
        ) % _PERIOD
        return np.append(
            walk * _PERIOD + next_step, np.arange(self.walks * _PERIOD)
        ).astype(np.uint16)

    @cached_property
    def _sample_moves(self) -> np.ndarray:
        draws = self._hash(np.arange(self.digits * _SAMPLE_MOVES), 2).reshape(
            _SAMPLE_MOVES, -1
        )
        steps = [np.zeros(self.digits)]
        for uniform in ((draws >> np.uint64(11)) + 1) / 2**53:
            steps.append(np.minimum(np.floor((steps[-1] + 1) / uniform), 2**53))
        return np.column_stack(steps).astype(np.int64)

    def _hash(self, values: np.ndarray, salt: int) -> np.ndarray:
        return mix64(values.astype(np.uint64) ^ mix64(np.array([3 * self.seed + salt])))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    chars = np.frombuffer(
        utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    return chars, pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)


def letter_counts(texts: pa.Array) -> pa.Array:
    """Return each text's character histogram, with counts modulo 256. An edit changes at most two bins, each by one."""
    chars, lengths = code_points(texts)
    bin_idx = (
        np.repeat(np.arange(len(texts)) * LETTER_COUNTERS, lengths)
        + chars % LETTER_COUNTERS
    )
    counts = np.bincount(bin_idx, minlength=len(texts) * LETTER_COUNTERS).astype(
        np.uint8
    )
    return pa.Array.from_buffers(
        pa.binary(LETTER_COUNTERS), len(texts), [None, pa.py_buffer(counts)]
    ).cast(pa.binary())


def edit_distance(left: str, right: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds `max_edits`.

    Uses the diagonal transition algorithm (Ukkonen, 1985).
    """
    frontier = {0: -1}
    for edits in range(max_edits + 1):
        previous, frontier = frontier, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            row = max(
                previous.get(diagonal, -1) + 1,
                previous.get(diagonal - 1, 0),
                previous.get(diagonal + 1, -1) + 1,
            )
            row = min(row, len(left), len(right) - diagonal)
            frontier[diagonal] = row + _common_prefix_length(
                left, right, row, row + diagonal
            )
        if frontier.get(len(right) - len(left)) == len(left):
            return edits
    return None


def _common_prefix_length(left: str, right: str, i: int, j: int) -> int:
    """Return the common prefix length of `left[i:]` and `right[j:]`, using galloping search."""
    length = 0
    size = 1
    max_length = min(len(left) - i, len(right) - j)
    while size:
        if (
            length + size <= max_length
            and left[i + length : i + length + size]
            == right[j + length : j + length + size]
        ):
            length, size = length + size, 2 * size
        else:
            size //= 2
    return length
