"""Deduplication of boilerplate lines repeated across many documents, such as menus, footers and licences.

Most lines are unique, and two Bloom filters exclude those from the exact count: one tracks bits set at least once,
the other bits set at least twice. Both are blocked Bloom filters, where all of a line's bits fall in one 64-bit
block, so tasks can build partial filters and merge them block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import bind
from tickframe.llm.corpus import row_key, text_or_empty
from tickframe.llm.joins import annotate, skew_aware_join
from tickframe.llm.tokens import hash_bytes, chunk_slices, mix64, utf8_bytes
from tickframe.session import materialize

_LINES_PER_BLOCK = 4
_BITS_PER_LINE = 4
_PARTIAL_FILTER_SCHEMA = "block bigint, once bigint, twice bigint"


def dedup_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep: str = "first",
    max_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Deduplicate lines across documents, adding `kept_text`, `n_lines` and `n_dropped` to every row.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least `min_length` code
    points and occurs in at least `min_documents` documents, its lines are dropped from all but the document with the
    smallest `doc_id`, or the largest if `keep` is "last". Keys are compared by SHA-256 digest.

    The Bloom filter of duplicates is folded to at most `max_filter_bytes` before it is broadcast. An undersized
    filter sends more false positives to the exact count, but never changes the result.

    Null or empty text counts as one empty line, and null text stays null. Rows that share a `doc_id` count as one
    document and are all returned. A null `doc_id` is treated as a single id that sorts first.
    Texts are never truncated, empty input returns no rows, and existing columns with the output names are replaced.
    """
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError(
            "min_documents must be 2 or more, and keep must be 'first' or 'last'."
        )
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        build_duplicate_filter(texts, min_length, max_filter_bytes)
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                lines = _Lines.of(batch["text"][chunk], min_length)
                block, bits = lines.bloom_bits(len(bloom_filter.value))
                hit_indices = np.flatnonzero(bloom_filter.value[block] & bits == bits)
                line_keys = lines.keys.take(hit_indices).cast(pa.binary()).to_pylist()
                digests = pa.array(
                    [hashlib.sha256(key).digest() for key in line_keys], pa.binary()
                )
                row_keys = batch["key"][chunk].take(lines.rows[hit_indices])
                yield pa.record_batch(
                    {
                        "key": row_keys,
                        "line": lines.numbers[hit_indices],
                        "digest": digests,
                    }
                )

    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, line int, digest binary"
    )
    candidates = materialize(texts.mapInArrow(find_candidates, schema))
    doc_key = F.struct("key.doc_id")
    duplicates = (
        candidates.select("digest", doc_key.alias("holder"))
        .distinct()
        .groupBy("digest")
        .agg(
            F.count("*").alias("holders"),
            (F.min if keep == "first" else F.max)("holder").alias("keeper"),
        )
        .filter(F.col("holders") >= min_documents)
    )
    lines_to_drop = skew_aware_join(candidates, duplicates, "digest").filter(
        doc_key != F.col("keeper")
    )
    return annotate(
        docs,
        row_key(),
        lines_to_drop.groupBy("key").agg(F.collect_set("line")),
        _drop_lines,
    )


def build_duplicate_filter(
    texts: DataFrame, min_length: int, max_bytes: int
) -> np.ndarray:
    """Build a blocked Bloom filter of the line keys of at least `min_length` that occur more than once."""
    n_lines = texts.agg(F.sum(F.size(F.split("text", "\n")))).first()[0] or 0
    n_blocks = 1 << (n_lines // _LINES_PER_BLOCK).bit_length()
    folded_filter = np.zeros(
        min(n_blocks, 1 << (max_bytes // 16).bit_length()), np.int64
    )

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_chunks = (
                _Lines.of(batch["text"][chunk], min_length)
                for chunk in chunk_slices(batch["text"])
            )
            block, bits = np.hstack(
                [lines.bloom_bits(n_blocks) for lines in line_chunks]
            )
            yield _merge_filter_blocks(
                pa.record_batch(
                    {"block": block, "once": bits, "twice": np.zeros_like(bits)}
                )
            )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            merged = _merge_filter_blocks(pa.concat_batches([*carryover, batch]))
            carryover = [merged[-1:]]
            yield merged

    partials = texts.select("text").mapInArrow(build_partials, _PARTIAL_FILTER_SCHEMA)
    blocks = (
        partials.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(merge_partials, _PARTIAL_FILTER_SCHEMA)
    )
    duplicate_blocks = (
        blocks.filter("twice != 0")
        .groupBy(F.col("block") % len(folded_filter))
        .agg(F.bit_or("twice"))
        .toArrow()
    )
    folded_filter[duplicate_blocks[0].to_numpy()] = duplicate_blocks[1].to_numpy()
    return folded_filter


def _merge_filter_blocks(partials: pa.RecordBatch) -> pa.RecordBatch:
    """Merge rows pairwise into one row per block. A bit set in `once` in both rows is also set in `twice`."""
    block, once, twice = (
        column.to_numpy().copy() for column in partials.sort_by("block").columns
    )
    while True:
        is_second = (np.arange(len(block)) - np.searchsorted(block, block)) % 2 == 1
        if not is_second.any():
            return pa.record_batch([block, once, twice], schema=partials.schema)
        first_indices = np.flatnonzero(is_second) - 1
        twice[first_indices] |= twice[is_second] | (
            once[first_indices] & once[is_second]
        )
        once[first_indices] |= once[is_second]
        block = block[~is_second]
        once = once[~is_second]
        twice = twice[~is_second]


@dataclass(frozen=True)
class _Lines:
    """Line keys that meet the minimum length, each with its row index in the batch and its line number in that row."""

    keys: pa.Array
    rows: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_length: int) -> _Lines:
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        rows = pc.list_parent_indices(lines).to_numpy()[line_indices]
        return cls(
            keys.take(line_indices),
            rows,
            (line_indices - lines.offsets.to_numpy()[rows]).astype(np.int32),
        )

    def bloom_bits(self, n_blocks: int) -> np.ndarray:
        """Return a two-row array of each key's block index and its bitmask within that block."""
        data, offsets = utf8_bytes(self.keys)
        hashes = hash_bytes(data, offsets[:-1], np.diff(offsets))
        bit_positions = (
            mix64(hashes)[:, None]
            >> np.arange(0, 6 * _BITS_PER_LINE, 6, dtype=np.uint64)
            & 63
        )
        return np.stack(
            [
                hashes % n_blocks,
                np.bitwise_or.reduce(np.uint64(1) << bit_positions, axis=1),
            ]
        ).view(np.int64)


def _drop_lines(dropped: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    all_lines = F.split(text_or_empty(), "\n")
    return {
        "kept_text": F.when(
            F.size(dropped) > 0, bind(all_lines, join_remaining_lines)
        ).otherwise(F.col("text")),
        "n_lines": F.size(all_lines).cast("bigint"),
        "n_dropped": F.size(dropped).cast("bigint"),
    }
