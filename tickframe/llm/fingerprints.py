"""Locality-sensitive fingerprints for edit distance, and near-duplicate clustering of a corpus.

A fingerprint has one hex digit per sampled step of the `EditEmbedding` walks. An LSH band is a run of digits.
Texts that share a band are candidate pairs, which are verified by exact edit distance (Zhang and Zhang, 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import EDGE_SCHEMA, connected_components
from tickframe.llm.corpus import text_or_empty
from tickframe.llm.edit_embedding import (
    LETTER_COUNTERS,
    EditEmbedding,
    edit_distance,
    letter_counts,
)
from tickframe.llm.joins import skew_aware_join, split_by_bloom_filter
from tickframe.llm.tokens import chunked_udf
from tickframe.operators.arrays import to_matrix
from tickframe.session import materialize

# A walk has the same Python overhead for one text as for thousands, so use large chunks.
_PIECE_BYTES = 8 << 20

_DIGITS_PER_WORD = 15
_TILE_KEY = ["bucket", "stray_block", "member_block"]


@dataclass(frozen=True)
class Fingerprinter:
    """Detect near-duplicates, i.e. texts at most `max_edits` apart. Each band has `band_digits` digits of one walk.

    With the defaults, over 90% of pairs share a band as long as their edit distance is below sqrt(length) / 5.
    Wider bands produce fewer false-positive candidates, but lower the edit distance that is reliably detected.
    """

    embedding: EditEmbedding = EditEmbedding()
    max_edits: int = 8
    band_digits: int = 8

    def __post_init__(self) -> None:
        if (
            self.max_edits < 0
            or self.band_digits < 1
            or self.embedding.samples % self.band_digits
        ):
            raise ValueError(
                "max_edits must not be negative, and bands must divide the samples of a walk."
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute a deterministic fingerprint of the full, untruncated text. Nulls are treated as empty strings."""
        return chunked_udf(self.embedding.fingerprints, "string", _PIECE_BYTES)(
            F.make_valid_utf8(text)
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate similarity (0 to 1) from two fingerprints, as the fraction of the longer walk's steps that match."""

        def xor_words(a: Column, b: Column) -> Column:
            return (
                F.conv(a, 16, 10)
                .cast("bigint")
                .bitwiseXOR(F.conv(b, 16, 10).cast("bigint"))
            )

        def add_mismatches(count: Column, bits: Column) -> Column:
            any_bit = reduce(
                lambda acc, shift: acc.bitwiseOR(F.shiftright(bits, shift)),
                (1, 2, 3),
                bits,
            )
            return count + F.bit_count(
                any_bit.bitwiseAND(int("1" * _DIGITS_PER_WORD, 16))
            )

        diffs = F.zip_with(
            _split_fingerprint(left, _DIGITS_PER_WORD),
            _split_fingerprint(right, _DIGITS_PER_WORD),
            xor_words,
        )
        # Correct for hash collisions: 1 in 16 differing steps produces the same digit.
        baseline = self.embedding.digits * 15 / 16
        return F.aggregate(
            diffs,
            F.lit(0),
            add_mismatches,
            lambda count: F.greatest(1 - count / baseline, F.lit(0.0)),
        )

    def bands(self, fingerprint: Column) -> Column:
        return _split_fingerprint(fingerprint, self.band_digits)

    def verified_edits(
        self, left: Column, right: Column, left_fp: Column, right_fp: Column
    ) -> Column:
        """Return the exact edit distance, or null if the fingerprints share no band or it exceeds `max_edits`."""
        band_matches = F.zip_with(
            self.bands(left_fp), self.bands(right_fp), lambda a, b: a == b
        )
        is_candidate = F.array_contains(band_matches, True)
        return self._edits(
            *(
                F.when(is_candidate, F.coalesce(text, F.lit("")))
                for text in (left, right)
            )
        )

    def groups(self, docs: DataFrame, tile_rows: int = 512) -> DataFrame:
        """Cluster near-duplicates and return (doc_id, fingerprint, group_id) for every row.

        `group_id` is the minimum `doc_id` in the row's connected component of near-duplicates.

        Identical texts, including null and empty ones, are deduplicated first. The members of each LSH bucket are
        then verified against one pivot text. Texts outside the bucket's largest component are compared with the
        rest of the bucket in tiles of `tile_rows`, which covers every candidate without materializing all pairs.

        Rows are clustered by text, even if their IDs are null or duplicated. Other columns are not read, and empty
        input gives empty output.
        """
        digest = F.unhex(F.sha2("text", 256))
        docs = docs.select(
            "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
        ).withColumn("digest", digest)
        sketch_columns = {
            "fingerprint": self.fingerprint(F.col("text")),
            "letters": chunked_udf(letter_counts, "binary")("text"),
            "length": F.length("text"),
        }
        sketches = materialize(docs.withColumns(sketch_columns).drop("text"))
        nodes = sketches.groupBy("digest", *sketch_columns).agg(
            F.min("doc_id").alias("doc_id")
        )
        nodes = materialize(
            materialize(nodes).withColumn("node", F.monotonically_increasing_id())
        )

        members = nodes.select(
            "node", F.posexplode(self._buckets()).alias("band", "bucket")
        )
        pivot = F.min_by("node", F.xxhash64("bucket", "node")).alias("pivot")
        pivots = (
            members.groupBy("bucket")
            .agg(pivot, F.count("*").alias("size"))
            .filter("size > 1")
            .drop("size")
        )
        members = materialize(skew_aware_join(members, pivots, "bucket"))
        candidates = nodes.join(members.select("node").distinct(), "node")
        texts, _ = split_by_bloom_filter(
            docs.select("digest", "text"), F.col("digest"), candidates.select("digest")
        )
        texts = materialize(
            texts.distinct()
            .join(candidates, "digest")
            .withColumn("buckets", self._buckets())
        )

        pivot_edges = materialize(self._links_to_pivots(members, texts))
        tile_edges = self._links_in_tiles(
            _with_roots(members, pivot_edges), texts, tile_rows
        )
        clusters = materialize(
            _with_roots(
                nodes.select("node", "digest", "doc_id"), pivot_edges.union(tile_edges)
            )
        )
        labeled = skew_aware_join(
            clusters,
            clusters.groupBy("root").agg(F.min("doc_id").alias("group_id")),
            "root",
        )
        sketches = skew_aware_join(
            sketches, labeled.select("digest", "group_id"), "digest"
        )
        return sketches.select("doc_id", "fingerprint", "group_id")

    def _buckets(self) -> Column:
        """Return one bucket key per band. Keys include a text length bin, with boundaries staggered across bands."""
        bin_width = 8 * (self.max_edits + 1)
        n_bands = self.embedding.digits // self.band_digits

        def hash_band(band: Column, band_idx: Column) -> Column:
            return F.xxhash64(
                band_idx,
                band,
                F.floor(F.col("length") / bin_width + band_idx / n_bands),
            )

        return F.transform(self.bands(F.col("fingerprint")), hash_band)

    def _edits(self, left: Column, right: Column) -> Column:
        def compute_distances(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            pairs = zip(left_texts.to_pylist(), right_texts.to_pylist())
            return pa.array(
                [
                    None if None in pair else edit_distance(*pair, self.max_edits)
                    for pair in pairs
                ],
                "int32",
            )

        return chunked_udf(compute_distances, "int")(
            F.make_valid_utf8(left), F.make_valid_utf8(right)
        )

    def _links_to_pivots(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        pairs = (
            members.filter("node != pivot")
            .select("node", "pivot")
            .distinct()
            .join(texts, "node")
        )
        pairs = pairs.join(
            texts.selectExpr("node AS pivot", "text AS pivot_text"), "pivot"
        )
        return pairs.filter(
            self._edits(F.col("text"), F.col("pivot_text")).isNotNull()
        ).select("node", "pivot")

    def _links_in_tiles(
        self, members: DataFrame, texts: DataFrame, tile_rows: int
    ) -> DataFrame:
        """Find edges between components that share a bucket, in two passes over the tiles.

        The first pass prunes candidates without reading text, so the second only has to compare the few remaining.
        """
        component_sizes = members.groupBy("bucket", "root").count()
        bucket_stats = component_sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "root"))["root"].alias("main"),
            F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias("stray_blocks"),
            F.ceil(F.sum("count") / tile_rows).alias("member_blocks"),
        )
        pending = skew_aware_join(
            members, bucket_stats.filter("stray_blocks > 0"), "bucket"
        )
        pending = pending.join(
            texts.select("node", "length", "letters", "buckets"), "node"
        )

        def to_tiles(df: DataFrame, side: str, other: str) -> DataFrame:
            df = df.withColumn(
                f"{other}_block",
                F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)),
            )
            df = df.withColumn(
                f"{side}_block", F.pmod(F.xxhash64("node"), f"{side}_blocks")
            )
            columns = ("band", "node", "root", "length", "letters", "buckets")
            return df.select(
                *_TILE_KEY, F.lit(side == "stray").alias("is_stray"), *columns
            )

        def prune_tile(tile: pa.Table) -> pa.Table:
            is_candidate = np.zeros(len(tile), bool)
            for probe, candidates in self._candidates(tile):
                is_candidate[probe] = is_candidate[candidates] = True
            return tile.filter(is_candidate)

        def verify(tile: pa.Table) -> pa.Table:
            roots = tile["root"].to_numpy().copy()
            texts = tile["text"].to_pylist()
            edges = []
            for probe, candidates in self._candidates(tile):
                for candidate in candidates:
                    edge = roots[probe], roots[candidate]
                    if (
                        edge[0] != edge[1]
                        and edit_distance(
                            texts[probe], texts[candidate], self.max_edits
                        )
                        is not None
                    ):
                        edges.append(edge)
                        roots[roots == edge[0]] = edge[1]
            return pa.table(
                list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
            )

        tiles = to_tiles(pending.filter("root != main"), "stray", "member").union(
            to_tiles(pending, "member", "stray")
        )
        pruned = tiles.groupBy(_TILE_KEY).applyInArrow(prune_tile, tiles.schema)
        return (
            pruned.join(texts.select("node", "text"), "node")
            .groupBy(_TILE_KEY)
            .applyInArrow(verify, EDGE_SCHEMA)
        )

    def _candidates(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each probe row (`is_stray`) with the indices of its candidates in other components.

        Pairs are pruned if their lengths and character histograms prove that they are over `max_edits` apart.
        A pair that shares several bands is only considered in the first one.
        """
        is_probe, roots, lengths = (
            tile[name].to_numpy() for name in ("is_stray", "root", "length")
        )
        histograms = np.frombuffer(
            b"".join(tile["letters"].to_pylist()), np.int8
        ).reshape(-1, LETTER_COUNTERS)
        prior_buckets = to_matrix(tile["buckets"])[:, : tile["band"][0].as_py()]
        for probe in np.flatnonzero(is_probe):
            length_diff = abs(lengths - lengths[probe])
            candidates = np.flatnonzero(
                ~is_probe & (roots != roots[probe]) & (length_diff <= self.max_edits)
            )
            histogram_diff = np.abs(
                (histograms[candidates] - histograms[probe]).astype(np.int16)
            ).sum(axis=1)
            candidates = candidates[
                histogram_diff + length_diff[candidates] <= 2 * self.max_edits
            ]
            candidates = candidates[
                (prior_buckets[candidates] != prior_buckets[probe]).all(axis=1)
            ]
            if len(candidates):
                yield probe, candidates


def _split_fingerprint(fingerprint: Column, digits: int) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit(f".{{1,{digits}}}"), 0)


def _with_roots(df: DataFrame, edges: DataFrame) -> DataFrame:
    return df.join(connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
