"""Sets of word shingles inside a task: their MinHash signatures, and their exact overlaps."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickframe.llm.tokens import Words, chunk_slices, mix64
from tickframe.operators.arrays import sizes_to_offsets, concat_ranges

SIGNATURE_TOKENS = 128
TOKEN_BYTES = 2

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Text i has the distinct 64-bit `hashes` from `offsets[i]` up to the next offset."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """The runs of `width` words, with A-Z in lower case. A shorter text is one shingle, unless it has no words."""
        hashes, sizes = zip(
            *(_distinct_shingles(texts[piece], width) for piece in chunk_slices(texts))
        )
        return cls(np.concatenate(hashes), sizes_to_offsets(np.concatenate(sizes)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """A 64-bit hash of each whole set."""
        return np.diff(
            np.cumulative_sum(self.hashes, include_initial=True)[self.offsets]
        ).view(np.int64)

    def signatures(self) -> np.ndarray:
        """One row per set, with 16 bits of its least shingle under each of 128 orders. An empty set has zeros."""
        filled = np.flatnonzero(self.sizes)
        values = self.hashes.astype(np.uint32)
        least = np.zeros((SIGNATURE_TOKENS, len(self.sizes)), np.uint32)
        starts = self.offsets[filled]
        for token, factor in enumerate(
            mix64(np.arange(SIGNATURE_TOKENS)).astype(np.uint32) | 1
        ):
            least[token, filled] = np.minimum.reduceat(values * factor, starts)
        return least.T.astype("<u2", order="C")

    def overlaps(self, probes: np.ndarray) -> np.ndarray:
        """How many shingles each of the sets `probes` shares with every other set, as products of 0-1 matrices."""
        n_sets = len(self.sizes)
        shingle = pd.factorize(self.hashes)[0]
        shared = np.bincount(shingle) > 1
        entries = np.flatnonzero(shared[shingle])
        entries = entries[np.argsort(shingle[entries])]
        rows = np.repeat(np.arange(n_sets), self.sizes)[entries]
        columns = np.cumsum(shared)[shingle[entries]] - 1

        common = np.zeros((len(probes), n_sets), np.int64)
        step = max(_MATRIX_CELLS // n_sets, 1)
        for first in range(0, shared.sum(), step):
            part = slice(*np.searchsorted(columns, [first, first + step]))
            holds = np.zeros((n_sets, columns[part][-1] - first + 1), np.float32)
            holds[rows[part], columns[part] - first] = 1
            common += (holds[probes] @ holds.T).astype(np.int64)
        return common


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
        -1, SIGNATURE_TOKENS
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    rolling = np.zeros(len(padded), np.uint64)
    for place, factor in enumerate(mix64(np.arange(width)) | 1):
        rolling[: len(padded) - place] += padded[place:] * factor
    hashes = mix64(
        rolling[
            concat_ranges(
                words.offsets[:-1] + (width - 1) * np.arange(len(counts)), counts
            )
        ]
    )

    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    new = np.diff(hashes, prepend=np.uint64(0)) != 0
    new[offsets[:-1][counts > 0]] = True
    return hashes[new], np.diff(sizes_to_offsets(new)[offsets])
