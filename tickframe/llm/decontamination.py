"""Detect and remove benchmark contamination from training text.

Each task splits its documents into shards, builds a word-level FM-index per shard, and queries it for every
benchmark phrase. The corpus is searched partition by partition and is never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.corpus import row_key
from tickframe.llm.expressions import replace_spans
from tickframe.llm.fm_index import FMIndex
from tickframe.llm.joins import annotate
from tickframe.llm.tokens import Words, chunked_udf
from tickframe.llm.totals import with_exclusive_prefix_sum
from tickframe.operators.arrays import sizes_to_offsets, concat_ranges
from tickframe.session import materialize, unique_name

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Out-of-vocabulary words can never match, so they share a symbol with the document separator.
_NO_MATCH = 1
_FIRST_WORD = 2

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: int, end: int>>"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_characters: int = 2_000_000,
) -> DataFrame:
    """Match documents against a benchmark, adding `n_words`, `n_hit`, `item_ids`, `spans` and `clean_text`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. The phrases of a `benchmark`
    item (item_id, text) are its n-grams of `window` words, or the whole item if it is shorter. `n_hit` counts the
    words covered by a phrase match. `spans` holds the merged ranges of those words as (first_word, end_word, start,
    end), and `clean_text` is the text with them removed. `item_ids` lists the matched items as sorted, distinct
    strings.

    The benchmark is broadcast in blocks of at most `block_characters` plus one item, with one corpus scan per block.
    Only matches are retained between scans, and only documents that may have a match are shuffled for the join.

    Null texts have no words in either input and stay null. An item with a null ID still matches, but is omitted
    from `item_ids`. Rows are searched independently, so duplicate rows get the same result. Texts are never
    truncated, empty input gives empty output, and existing columns with the output names are overwritten.
    """
    *first_blocks, last_block = _split_benchmark(benchmark, block_characters)
    no_matches = F.struct(
        F.array().cast(_SPANS_TYPE).alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    temp_name = unique_name("found")
    matches = F.col(temp_name)

    def search_block(items: DataFrame, prior_matches: Column) -> Column:
        return _search(
            docs, _Phrases.of(items.toArrow(), window), prior_matches, shard_bytes
        )

    def materialize_matches(items: DataFrame) -> DataFrame:
        non_empty = F.filter(
            F.array(search_block(items, no_matches)),
            lambda result: F.size(result["spans"]) > 0,
        )
        matches_df = docs.select(
            row_key().alias("key"), F.explode(non_empty).alias(temp_name)
        )
        return materialize(matches_df.distinct())

    def merge_results(results: Column) -> dict[str, Column]:
        return {
            temp_name: F.struct(
                *(
                    F.flatten(results[field]).alias(field)
                    for field in ("spans", "item_ids")
                )
            )
        }

    df = docs.withColumn(temp_name, no_matches)
    if first_blocks:
        prior_matches_df = reduce(
            DataFrame.union, map(materialize_matches, first_blocks)
        )
        df = annotate(
            docs,
            row_key(),
            prior_matches_df.groupBy("key").agg(F.collect_list(temp_name)),
            merge_results,
        )
    df = df.withColumn(temp_name, search_block(last_block, matches))

    zero = F.lit(0).cast("bigint")
    columns = {
        "n_words": matches["n_words"],
        "n_hit": F.aggregate(
            matches["spans"],
            zero,
            lambda acc, span: acc + span["end_word"] - span["first_word"],
        ),
        "item_ids": F.sort_array(matches["item_ids"]),
        "spans": matches["spans"],
        "clean_text": replace_spans(
            F.col("text"), matches["spans"], lambda span: F.lit("")
        ),
    }
    return df.withColumns(columns).drop(temp_name)


def _split_benchmark(benchmark: DataFrame, max_characters: int) -> list[DataFrame]:
    """Split the benchmark into size-bounded blocks. An empty benchmark yields one empty block."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct()
    )
    items = with_exclusive_prefix_sum(
        items, F.length("text") + 1, ["item_id", "text"], "before"
    )
    items = materialize(
        items.withColumn("block", F.floor(F.col("before") / max_characters))
    )
    blocks = sorted(items.select("block").distinct().collect()) or [(0,)]
    return [items.filter(F.col("block") == block) for (block,) in blocks]


@dataclass(frozen=True)
class _Phrases:
    """Deduplicated benchmark phrases. The offset arrays delimit each phrase's slice of `symbols` and `item_ids`."""

    vocabulary: pa.Array
    symbols: np.ndarray
    symbol_offsets: np.ndarray
    item_ids: pa.Array
    item_offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Phrases:
        words = Words.of(pc.ascii_lower(items["text"].combine_chunks()), _SEPARATORS)
        encoded = words.strings().dictionary_encode()
        phrase_counts = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        item_idx = np.repeat(np.arange(len(items)), phrase_counts)
        positions = concat_ranges(words.offsets[:-1], phrase_counts)[
            :, None
        ] + np.arange(window)
        in_bounds = positions < words.offsets[item_idx + 1][:, None]
        padded = np.where(
            in_bounds,
            encoded.indices.to_numpy()[positions * in_bounds] + _FIRST_WORD,
            0,
        )

        phrases, phrase_idx = np.unique(padded, axis=0, return_inverse=True)
        return cls(
            encoded.dictionary,
            phrases[phrases > 0],
            sizes_to_offsets(np.count_nonzero(phrases, axis=1)),
            items["item_id"].combine_chunks().take(item_idx[np.argsort(phrase_idx)]),
            sizes_to_offsets(np.bincount(phrase_idx)),
        )


def _search(
    docs: DataFrame, phrases: _Phrases, prior_matches: Column, shard_bytes: int
) -> Column:
    """Search each text for one block of phrases and merge the results with `prior_matches`."""
    broadcast_phrases = docs.sparkSession.sparkContext.broadcast(vars(phrases))

    def search(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        return _search_shard(
            _Phrases(**broadcast_phrases.value), texts, spans, item_ids
        )

    schema = f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"
    return chunked_udf(search, schema, shard_bytes)(
        "text", prior_matches["spans"], prior_matches["item_ids"]
    )


def _search_shard(
    phrases: _Phrases, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts), _SEPARATORS)
    symbols = pc.add(
        pc.index_in(words.strings(), phrases.vocabulary), _FIRST_WORD
    ).fill_null(_NO_MATCH)
    index = FMIndex(np.insert(symbols.to_numpy(), words.offsets[1:], _NO_MATCH))

    first_rows, match_counts = index.search(phrases.symbols, phrases.symbol_offsets)
    phrase_idx = np.repeat(np.arange(len(match_counts)), match_counts)
    positions = index.locate(concat_ranges(first_rows, match_counts))
    text_idx = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, side="right"
        )
        - 1
    )

    starts = positions - text_idx
    lengths = np.diff(phrases.symbol_offsets)[phrase_idx]
    base = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    prior_spans = spans.flatten()
    all_spans = _merge_spans(
        words,
        np.append(starts, base + prior_spans.field("first_word").to_numpy()),
        np.append(starts + lengths, base + prior_spans.field("end_word").to_numpy()),
    )
    all_item_ids = _append_item_ids(
        phrases, *np.unique(np.stack([text_idx, phrase_idx]), axis=1), item_ids
    )
    return pa.StructArray.from_arrays(
        [words.counts, all_spans, all_item_ids], ["n_words", "spans", "item_ids"]
    )


def _append_item_ids(
    phrases: _Phrases, text_idx: np.ndarray, phrase_idx: np.ndarray, prior_ids: pa.Array
) -> pa.Array:
    """Add the item IDs of each text's matched phrases to its `prior_ids`, dropping nulls and duplicates."""
    item_counts = np.diff(phrases.item_offsets)[phrase_idx]
    parent_idx = np.append(
        np.repeat(text_idx, item_counts), pc.list_parent_indices(prior_ids).to_numpy()
    )
    item_ids = pa.concat_arrays(
        [
            phrases.item_ids.take(
                concat_ranges(phrases.item_offsets[phrase_idx], item_counts)
            ),
            prior_ids.flatten(),
        ]
    )
    pairs = pa.table({"text": parent_idx, "item": item_ids}).drop_null()
    pairs = pairs.group_by(["text", "item"]).aggregate([]).sort_by("text")
    return _group_by_text(
        pairs["item"].combine_chunks(), pairs["text"].to_numpy(), len(prior_ids)
    )


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Merge a shard's overlapping or adjacent word ranges into a list of spans per text."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    text_idx = np.searchsorted(words.offsets, starts, side="right") - 1
    is_span_start = (np.diff(text_idx, prepend=-1) != 0) | (starts > np.roll(ends, 1))
    text_idx, starts, ends = (
        text_idx[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )

    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        absolute, origin = (
            i - np.searchsorted(continuations, i)
            for i in (byte_offsets, words.text_offsets[text_idx])
        )
        return (absolute - origin).astype(np.int32)

    base = words.offsets[text_idx]
    fields = [
        starts - base,
        ends - base,
        to_char_offsets(words.starts[starts]),
        to_char_offsets(words.ends[ends - 1]),
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["first_word", "end_word", "start", "end"]
    )
    return _group_by_text(spans, text_idx, len(words.counts))


def _group_by_text(values: pa.Array, text_idx: np.ndarray, n_texts: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(n_texts + 1)).astype(np.int32), values
    )
