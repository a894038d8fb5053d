"""Splitting and hashing of whole Arrow batches of text inside a task, with no Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.operators.arrays import sizes_to_offsets, concat_ranges

WHITESPACE = b" \t\n\v\f\r"

# Work on a piece of text takes some thirty times its size in memory.
CHUNK_BYTES = 1 << 20

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, which maps 64-bit integers one to one onto well-mixed ones."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about `max_bytes`. There is always at least one run."""
    before = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(before // max_bytes)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def chunked_udf(
    work: Callable[..., pa.Array], schema: str, max_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that applies `work` to a text column, and to any further ones, a piece at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        runs = chunk_slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [work(*(column[run] for column in columns)) for run in runs]
        )

    return F.arrow_udf(apply, schema)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets of the texts in them. Nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each given range of `data`, which is read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        eights[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) // 8
    skipped = 8 * concat_ranges(np.ones_like(more), more)
    left = np.minimum(np.repeat(lengths[long], more) - skipped, 8)
    parts = eights[np.repeat(starts[long], more) + skipped] & _BYTE_MASKS[left]
    hashes[long] += np.add.reduceat(
        mix64(parts ^ mix64(skipped)), sizes_to_offsets(more)[:-1]
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of some texts, as ranges of the bytes `data`.

    Text i has the words from `offsets[i]` and the bytes from `text_offsets[i]`, each up to the next entry.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
        """Split at runs of spaces and of the ASCII characters `separators`. A null text has no words."""
        data, text_offsets = utf8_bytes(
            pc.binary_join_element_wise(texts.fill_null("").cast(pa.string()), "", " ")
        )
        inside = np.frombuffer(
            data.tobytes().translate(
                bytes(b not in separators + b" " for b in range(256))
            ),
            bool,
        )
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        with_gaps = pa.LargeStringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))
