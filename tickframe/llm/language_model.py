"""An n-gram language model with Katz backoff (Katz, 1987), stored as plain Parquet tables.

    P(w | h) = d(c(h w)) * c(h w) / c(h)          if the n-gram h w was seen, with a Good-Turing discount d
             = backoff(h) * P(w | h shortened)    otherwise

Each backoff weight normalizes its context's probabilities to sum to exactly 1. Unigrams back off to the unknown
word, which receives their discounted probability mass. Nothing is pruned.

Scoring applies this recursion to each token. Texts are tokenized once, and tokens with a frequent n-gram are scored
map-side from a broadcast. The rest are shuffled to the shard that holds their n-gram and its context. There they get
either their probability or their context's backoff weight, in which case they move on to the shard of the lower-order
n-gram. Each shard's partial scores are also shuffled back in batches, and summed in the shard that owns the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.parcels import (
    MAX_BATCH_ROWS,
    map_to_shard_payloads,
    release_memory,
    deserialize_table,
    deserialize_in_batches,
)
from tickframe.llm.tokens import CHUNK_BYTES, Words, chunk_slices, mix64
from tickframe.operators.arrays import concat_ranges
from tickframe.operators.conform import combine_bars
from tickframe.session import draft_folder, materialize, new_scratch_path

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

MAX_BROADCAST = 1 << 19

# The id of the end-of-text token, which also pads the context before the first word.
_BOUNDARY_ID = 0

# Training tokens per shard. A context with over a sixteenth of that is a hot key and is spread across all shards.
_SHARD_TOKENS = 3 << 20
_HOT_TOKENS = _SHARD_TOKENS // 16

_SUM_TYPES = {
    "copies": "bigint",
    "n_tokens": "bigint",
    "n_known": "bigint",
    "log_counts": "double",
    "score": "double",
}
_SUM_COLUMNS = ["owner bigint", "doc_id bigint", *map(" ".join, _SUM_TYPES.items())]

# Payload kinds, in the order a shard must process them.
_NGRAMS, _CONTEXTS, _TOKENS = range(3)

# Delete each query's shuffle files as soon as its result is written, and limit Arrow batches to a few chunks of text.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES),
}


def good_turing_discounts(frequencies: Mapping[int, int]) -> np.ndarray:
    """Return the discount for each count up to `MAX_DISCOUNTED_COUNT` + 1, given the number of n-grams per count.

    A count is left undiscounted if the frequencies are too irregular to give a factor between 0 and 1.
    """
    discounts = np.ones(MAX_DISCOUNTED_COUNT + 2)
    n = [frequencies.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    cutoff_ratio = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1] if n[1] else 1
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if n[count] and cutoff_ratio < 1:
            factor = (
                (count + 1) * n[count + 1] / (count * n[count]) - cutoff_ratio
            ) / (1 - cutoff_ratio)
            discounts[count] = factor if 0 < factor < 1 else 1
    return discounts


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model. Its tables are stored in `folder`, with one `order=n` partition per order:

    - `ngrams`: the word ids `w1` to `wn` and their `count`. Unigrams also store their text in `word`.
    - `contexts`: all but the last of those word ids, `total` and the backoff `weight`.

    A word's id is its rank if it is in the `vocabulary` table of frequent words, and its 64-bit hash otherwise. The
    end-of-text token has id 0 and a null `word`. N-grams and scored rows are also identified by 64-bit hashes.
    `frequencies` holds the count-of-counts for each order: how many n-grams have each count.
    """

    folder: str
    max_broadcast: int
    frequencies: tuple[dict[int, int], ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        folder: str | None = None,
        max_broadcast: int = MAX_BROADCAST,
    ) -> KatzModel:
        """Count all n-grams up to `order` in all texts, and write the model to a new `folder`.

        Texts are split on ASCII whitespace with A-Z lowercased, and each row gets an end-of-text token. Null text is
        treated as empty. At most `max_broadcast` rows per table are broadcast; this does not affect probabilities.
        A model trained on no rows has an empty vocabulary and gives every text probability 1.
        """
        if order < 1:
            raise ValueError("order must be 1 or more.")
        spark = docs.sparkSession
        texts = docs.select("text")
        model = cls(folder or new_scratch_path(spark, "language_model"), max_broadcast)
        with _low_footprint_session(spark):
            for length in range(1, order + 1):
                if length == 1:
                    model._store_words(texts)
                else:
                    model._store_ngrams(texts, length)
                frequencies = _count_frequencies(
                    model._table(spark, "ngrams", length), "count"
                )
                model = replace(model, frequencies=(*model.frequencies, frequencies))
                model._store_contexts(spark, length)
        metadata = spark.sql(
            "SELECT ? AS `order`, ? AS max_broadcast", [order, max_broadcast]
        )
        metadata.write.parquet(f"{model.folder}/shape")
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a model written by `fit`."""
        metadata = spark.read.parquet(f"{folder}/shape").first()
        model = cls(folder, metadata["max_broadcast"])
        tables = (
            model._table(spark, "ngrams", length)
            for length in range(1, metadata["order"] + 1)
        )
        return cls(
            folder,
            model.max_broadcast,
            tuple(_count_frequencies(table, "count") for table in tables),
        )

    @property
    def order(self) -> int:
        return len(self.frequencies)

    @property
    def n_tokens(self) -> int:
        return sum(count * n for count, n in self.frequencies[0].items())

    @property
    def n_types(self) -> int:
        return sum(self.frequencies[0].values())

    def probabilities(self, spark: SparkSession, length: int) -> DataFrame:
        """Return the observed n-grams of one order, with the `probability` of the last word given its context."""
        ngrams, contexts = (
            self._table(spark, name, length) for name in ("ngrams", "contexts")
        )
        if length == 1:
            with_totals = ngrams.withColumn(
                "total", F.lit((contexts.first() or [1])[0])
            )
        else:
            context_cols = _word_columns(length - 1)
            is_frequent = self._is_frequent(
                "total", _count_frequencies(contexts, "total")
            )
            with_totals = _join_lookup_table(
                ngrams,
                context_cols,
                contexts.select(_ngram_key_column(context_cols), is_frequent, "total"),
            )
        return with_totals.select(
            *ngrams.columns, (self._kept(length) / F.col("total")).alias("probability")
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, base_score, score) for every row, including null and duplicate ids.

        `score` is the log10 probability of the text and its end token; null text is treated as empty. `n_known` counts
        the tokens seen in training. `base_score` is a baseline score from a unigram model with add-one smoothing.
        Only `doc_id` and `text` are read, and empty input returns no rows.
        """
        spark = docs.sparkSession
        keyed_docs = docs.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("doc_id", "text").alias("owner"),
            "text",
        )
        broadcast_model = spark.sparkContext.broadcast(self._frequent_part(spark))
        tokens = map_to_shard_payloads(
            keyed_docs,
            lambda batches: broadcast_model.value.start(batches),
            _SUM_COLUMNS,
        )
        has_scores = F.array_contains("holds", "score")
        with draft_folder(spark, "token_sums") as temp_dir, _low_footprint_session(
            spark
        ):
            for length in range(self.order, 0, -1):
                self._visit_shards(tokens, length, broadcast_model).write.parquet(
                    f"{temp_dir}/order={length}"
                )
                tokens = spark.read.parquet(f"{temp_dir}/order={length}").filter(
                    ~has_scores
                )
            shard_output = spark.read.parquet(temp_dir).drop("order")
            payloads = (
                shard_output.filter(has_scores)
                .repartitionById(self._n_shards(spark), "shard")
                .select("parcel")
            )
            partial_sums = map_to_shard_payloads(
                payloads,
                lambda batches: map(
                    _aggregate_by_owner, deserialize_in_batches(batches)
                ),
                _SUM_COLUMNS,
            )
            grouped = (
                shard_output.filter("owner IS NOT NULL")
                .union(partial_sums)
                .groupBy("owner")
            )
            sums = materialize(
                grouped.agg(
                    F.max("doc_id").alias("doc_id"),
                    *(F.sum(name).alias(name) for name in _SUM_TYPES),
                )
            )
        broadcast_model.unpersist()
        return sums.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
        ).selectExpr(
            *(
                "doc_id",
                "n_tokens div copies AS n_tokens",
                "n_known div copies AS n_known",
            ),
            f"(log_counts - n_tokens * log10({self.n_tokens + self.n_types + 1})) / copies AS base_score",
            "score / copies AS score",
        )

    def _table(self, spark: SparkSession, name: str, length: int) -> DataFrame:
        word_cols = _word_columns(length if name == "ngrams" else length - 1)
        ngram_fields = "word string, count bigint" if length == 1 else "count bigint"
        value_fields = (
            ngram_fields if name == "ngrams" else "total bigint, weight double"
        )
        schema = ", ".join(
            [*(f"{word_col} bigint" for word_col in word_cols), value_fields]
        )
        return spark.read.schema(schema).parquet(f"{self.folder}/{name}/order={length}")

    def _store(self, rows: DataFrame, name: str, length: int) -> None:
        rows.write.parquet(f"{self.folder}/{name}/order={length}", compression="zstd")

    def _is_frequent(self, column: str, frequencies: Mapping[int, int]) -> Column:
        return (
            F.col(column) >= _min_count_threshold(frequencies, self.max_broadcast)
        ).alias("frequent")

    def _kept(self, length: int) -> Column:
        discounts = F.lit(good_turing_discounts(self.frequencies[length - 1]).tolist())
        return F.col("count") * F.get(
            discounts, F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 1)).cast("int")
        )

    def _n_shards(self, spark: SparkSession) -> int:
        return max(
            spark.sparkContext.defaultParallelism,
            math.ceil(self.n_tokens / _SHARD_TOKENS),
        )

    def _vocabulary(self, spark: SparkSession) -> pd.Index:
        """Return the hashes of the frequent words, ordered by word id."""
        return pd.Index(
            spark.read.parquet(f"{self.folder}/vocabulary")
            .toArrow()
            .sort_by("id")["hash"]
            .to_numpy()
        )

    def _store_words(self, texts: DataFrame) -> None:
        spark = texts.sparkSession
        with draft_folder(spark, "word_counts") as temp_dir:
            _count_words(texts).write.parquet(temp_dir)
            counts_df = spark.read.parquet(temp_dir)
            frequent = counts_df.filter(
                self._is_frequent("count", _count_frequencies(counts_df, "count"))
            ).dropna(subset="word")
            hashes, counts = (
                column.to_numpy()
                for column in frequent.select("hash", "count").toArrow().columns
            )
            ranked = pa.table(
                {
                    "hashes": [
                        np.append(_BOUNDARY_ID, hashes[np.lexsort((hashes, -counts))])
                    ]
                }
            )
            vocabulary = spark.createDataFrame(ranked).select(
                F.posexplode("hashes").alias("id", "hash")
            )
            vocabulary.write.parquet(f"{self.folder}/vocabulary")
            with_ids = counts_df.join(
                F.broadcast(spark.read.parquet(f"{self.folder}/vocabulary")),
                "hash",
                "left",
            )
            self._store(
                with_ids.select(F.coalesce("id", "hash").alias("w1"), "word", "count"),
                "ngrams",
                1,
            )

    def _store_ngrams(self, texts: DataFrame, length: int) -> None:
        spark = texts.sparkSession
        is_hot = self._is_frequent("count", self.frequencies[-1]) & (
            F.col("count") >= _HOT_TOKENS
        )
        hot_contexts = _word_id_matrix(
            self._table(spark, "ngrams", length - 1).filter(is_hot).toArrow(),
            length - 1,
        )
        start_context = np.full((length - 1, 1), _BOUNDARY_ID)
        partitioner = _ShardPartitioner(
            self._n_shards(spark), _ngram_keys(np.hstack([hot_contexts, start_context]))
        )
        vocabulary = self._vocabulary(spark)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            ngram_chunks = (
                ngrams
                for batch in batches
                for _, ngrams in _ngrams(batch["text"], length, vocabulary)
            )
            for ngrams in _coalesce_arrays(ngram_chunks):
                yield partitioner.address(
                    _sum_ngram_counts(ngrams, np.ones(ngrams.shape[1], np.int64)),
                    length,
                )

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if partial_counts := [
                deserialize_table(payload)
                for batch in batches
                for payload in batch["parcel"]
            ]:
                word_ids = np.hstack(
                    [_word_id_matrix(table, length) for table in partial_counts]
                )
                counts = np.concatenate(
                    [table["count"].to_numpy() for table in partial_counts]
                )
                partial_counts.clear()
                release_memory()
                yield from _sum_ngram_counts(word_ids, counts).to_batches(1 << 16)

        partitioned = map_to_shard_payloads(texts, count_ngrams).repartitionById(
            partitioner.number, "shard"
        )
        schema = ", ".join(
            f"{name} bigint" for name in [*_word_columns(length), "count"]
        )
        self._store(partitioned.mapInArrow(merge_counts, schema), "ngrams", length)

    def _store_contexts(self, spark: SparkSession, length: int) -> None:
        """Write context totals and backoff weights (discounted mass over the lower-order mass of unseen words)."""
        ngrams = self._table(spark, "ngrams", length)
        word_cols = _word_columns(length)
        lower_order_mass = F.lit(1)
        if length > 1:
            is_frequent = self._is_frequent("count", self.frequencies[length - 2])
            lower_order = self.probabilities(spark, length - 1).select(
                _ngram_key_column(word_cols[:-1]), is_frequent, "probability"
            )
            ngrams = _join_lookup_table(ngrams, word_cols[1:], lower_order)
            lower_order_mass = F.greatest(1 - F.sum("probability"), F.lit(math.ulp(1)))

        # A context with no discounted mass would give unseen words zero probability, so add a pseudocount of 1.
        discounted_mass = F.sum(F.col("count") - self._kept(length))
        pseudocount = (discounted_mass == 0).cast("int")
        total = F.sum("count") + pseudocount
        weight = (discounted_mass + pseudocount) / total / lower_order_mass
        contexts = ngrams.groupBy(*word_cols[:-1]).agg(
            total.alias("total"), weight.alias("weight")
        )
        self._store(contexts.dropna(), "contexts", length)

    def _frequent_part(self, spark: SparkSession) -> _BroadcastModel:
        levels, partitioners = [], []
        for length, frequencies in enumerate(self.frequencies, 1):
            ngrams, contexts = (
                self._table(spark, name, length) for name in ("ngrams", "contexts")
            )
            ngrams = ngrams.filter(self._is_frequent("count", frequencies)).drop("word")
            if length > 1:
                contexts = contexts.filter(
                    self._is_frequent("total", _count_frequencies(contexts, "total"))
                )
            ngrams = _index_by_key(ngrams.toArrow(), length)
            contexts = _index_by_key(contexts.toArrow(), length - 1)
            levels.append(
                _NgramLevel(ngrams, contexts, good_turing_discounts(frequencies))
            )
            hot_keys = contexts.index[
                (contexts["total"] >= _HOT_TOKENS) | (length == 1)
            ]
            partitioners.append(
                _ShardPartitioner(self._n_shards(spark), hot_keys.to_numpy())
            )
        return _BroadcastModel(self._vocabulary(spark), levels, partitioners)

    def _visit_shards(
        self,
        tokens: DataFrame,
        length: int,
        broadcast_model: Broadcast[_BroadcastModel],
    ) -> DataFrame:
        """Score tokens at one order. Each task loads one model shard and streams the tokens routed to it."""
        spark = tokens.sparkSession
        partitioner = broadcast_model.value.shards[length - 1]

        def shard_table(name: str, n_words: int) -> DataFrame:
            def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
                return (
                    partitioner.address(
                        pa.table(batch), n_words, are_contexts=n_words < length
                    )
                    for batch in batches
                )

            return map_to_shard_payloads(
                self._table(spark, name, length).drop("word"), assign_shards
            )

        inputs = {
            _TOKENS: tokens,
            _NGRAMS: shard_table("ngrams", length),
            _CONTEXTS: shard_table("contexts", length - 1),
        }
        combined = combine_bars(
            *(df.withColumn("kind", F.lit(kind)) for kind, df in inputs.items())
        )
        shard_id = F.coalesce(
            "shard", F.pmod("owner", F.lit(partitioner.number)).cast("int")
        )
        sorted_df = combined.repartitionById(
            partitioner.number, shard_id
        ).sortWithinPartitions("kind")
        return map_to_shard_payloads(
            sorted_df,
            lambda batches: broadcast_model.value.visit(batches, length),
            _SUM_COLUMNS,
        )


@dataclass(frozen=True)
class _ShardPartitioner:
    """Hash-partitions n-grams by context. The `hot` contexts, known to every task, are salted with the last word."""

    number: int
    hot: np.ndarray

    def address(
        self, rows: pa.Table, length: int, are_contexts: bool = False
    ) -> pa.Table:
        word_ids = _word_id_matrix(rows, length)
        keys = _ngram_keys(word_ids if are_contexts else word_ids[:-1])
        if not are_contexts:
            keys = np.where(
                pd.Index(keys).isin(self.hot), _ngram_keys(word_ids[-1:]) + keys, keys
            )
        return rows.append_column(
            "shard", [(keys % np.uint64(self.number)).astype(np.int32)]
        )


@dataclass(frozen=True)
class _NgramLevel:
    """A subset of the n-grams and contexts of one order, indexed by hash key."""

    ngrams: pd.DataFrame
    contexts: pd.DataFrame
    discounts: np.ndarray

    def counts(self, word_ids: np.ndarray) -> np.ndarray:
        return (
            self.ngrams["count"].reindex(_ngram_keys(word_ids), fill_value=0).to_numpy()
        )

    def evaluate(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each n-gram and its context were found, and its log probability (log backoff if not)."""
        count = self.counts(word_ids)
        context = self.contexts.reindex(_ngram_keys(word_ids[:-1]))
        probability = (
            count
            * self.discounts[np.minimum(count, MAX_DISCOUNTED_COUNT + 1)]
            / context["total"].to_numpy()
        )
        is_seen = probability > 0
        return is_seen, np.log10(
            np.where(is_seen, probability, context["weight"].fillna(1).to_numpy())
        )


@dataclass(frozen=True)
class _BroadcastModel:
    """The part of the model that is broadcast to every task, along with the executor-side scoring logic.

    `is_open` marks tokens that have no probability yet. Rare words are forwarded even after that, to get their count.
    """

    vocabulary: pd.Index
    levels: Sequence[_NgramLevel]
    shards: Sequence[_ShardPartitioner]

    def start(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in filter(len, batches):
            for text_indices, word_ids in _ngrams(
                batch["text"], len(self.levels), self.vocabulary
            ):
                owner = batch["owner"].to_numpy()[text_indices]
                ones = np.ones(len(text_indices), np.int64)
                score, pending = self._settle(owner, ones > 0, word_ids)
                counts = _count_terms(self.levels[0].counts(word_ids[-1:]))
                sums = _sum_owner_runs(
                    text_indices,
                    copies=ones * (word_ids[-1] == _BOUNDARY_ID),
                    n_tokens=ones,
                    score=score,
                    **counts,
                )
                row_indices = sums.pop("owner")
                yield pa.table(
                    {
                        **{
                            name: batch[name].take(row_indices)
                            for name in ("owner", "doc_id")
                        },
                        **sums,
                    }
                )
                yield pending

    def visit(
        self, batches: Iterator[pa.RecordBatch], length: int
    ) -> Iterator[pa.Table]:
        model_tables = {_NGRAMS: [], _CONTEXTS: []}
        level = None
        for batch in batches:
            yield pa.table(
                batch.select(["owner", "doc_id", *_SUM_TYPES]).filter(
                    batch["owner"].is_valid()
                )
            )
            for row_index in np.flatnonzero(batch["parcel"].is_valid()):
                kind = batch["kind"][row_index].as_py()
                rows = deserialize_table(batch["parcel"][row_index])
                if kind != _TOKENS:
                    model_tables[kind].append(rows)
                    continue
                level = level or self._shard_level(
                    length, model_tables.pop(_NGRAMS), model_tables.pop(_CONTEXTS)
                )
                owner = rows["owner"].to_numpy()
                is_unscored = rows["is_open"].to_numpy()
                word_ids = _word_id_matrix(rows, length)
                is_seen, log_score = level.evaluate(word_ids)
                if length == 1:
                    yield self._sent_back(
                        owner,
                        score=log_score * is_unscored,
                        **_count_terms(level.counts(word_ids)),
                    )
                else:
                    lower_order_score, pending = self._settle(
                        owner, is_unscored & ~is_seen, word_ids[1:]
                    )
                    yield from (
                        self._sent_back(
                            owner, score=log_score * is_unscored + lower_order_score
                        ),
                        pending,
                    )

    def _sent_back(self, owner: np.ndarray, **terms: np.ndarray) -> pa.Table:
        sums = _sum_owner_runs(owner, **terms)
        return pa.table(
            {**sums, "shard": (sums["owner"] % self.shards[0].number).astype(np.int32)}
        )

    def _shard_level(
        self, length: int, ngrams: list[pa.Table], contexts: list[pa.Table]
    ) -> _NgramLevel:
        def build_lookup(
            base: pd.DataFrame, tables: list[pa.Table], n_words: int
        ) -> pd.DataFrame:
            rows = (
                pd.concat([base, _index_by_key(pa.concat_tables(tables), n_words)])
                if tables
                else base
            )
            return rows if rows.index.is_unique else rows[~rows.index.duplicated()]

        level = self.levels[length - 1]
        hot_contexts = level.contexts.loc[self.shards[length - 1].hot]
        return _NgramLevel(
            build_lookup(level.ngrams.iloc[:0], ngrams, length),
            build_lookup(hot_contexts, contexts, length - 1),
            level.discounts,
        )

    def _settle(
        self, owner: np.ndarray, is_unscored: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.Table]:
        """Return log probabilities for unscored tokens found in the broadcast, and the tokens that need a shard."""
        is_seen, log_score = self.levels[len(word_ids) - 1].evaluate(word_ids)
        still_unscored = is_unscored & ~is_seen
        tokens = pa.table(
            [owner, still_unscored, *word_ids],
            ["owner", "is_open", *_word_columns(len(word_ids))],
        )
        pending = tokens.filter(
            still_unscored | (self.levels[0].counts(word_ids[-1:]) == 0)
        )
        return log_score * (is_unscored & is_seen), self.shards[
            len(word_ids) - 1
        ].address(pending, len(word_ids))


@contextmanager
def _low_footprint_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply session settings that reduce executor disk and memory usage."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _word_id_matrix(rows: pa.Table, length: int) -> np.ndarray:
    return np.array(
        [rows[name].to_numpy() for name in _word_columns(length)], np.int64
    ).reshape(length, len(rows))


def _ngram_keys(word_ids: np.ndarray) -> np.ndarray:
    keys = np.zeros(word_ids.shape[1], np.uint64)
    for ids in word_ids:
        keys = mix64(keys ^ ids.view(np.uint64))
    return keys


def _index_by_key(rows: pa.Table, length: int) -> pd.DataFrame:
    values = {name: rows[name].to_numpy() for name in rows.column_names[length:]}
    return pd.DataFrame(values, index=_ngram_keys(_word_id_matrix(rows, length)))


def _coalesce_arrays(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for ngrams in chunks:
        buffer.append(ngrams)
        if sum(chunk.shape[1] for chunk in buffer) >= MAX_BATCH_ROWS:
            yield np.hstack(buffer)
            buffer = []
    if any(chunk.size for chunk in buffer):
        yield np.hstack(buffer)


def _sum_ngram_counts(word_ids: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Sum the counts per distinct n-gram. The result is clustered by context so that it compresses well."""
    keys = _ngram_keys(word_ids)
    sort_order = np.argsort(keys)
    starts = _run_starts(keys[sort_order])
    word_ids, counts = word_ids[:, sort_order[starts]], np.add.reduceat(
        counts[sort_order], starts
    )
    sort_order = np.argsort(word_ids[-2] << 32 | word_ids[-1] & 0xFFFFFFFF)
    return pa.table(
        [column[sort_order] for column in (*word_ids, counts)],
        [*_word_columns(len(word_ids)), "count"],
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _sum_owner_runs(owner: np.ndarray, **terms: np.ndarray) -> dict[str, np.ndarray]:
    """Sum `terms` over each run of consecutive tokens with the same `owner`."""
    starts = _run_starts(owner)
    return {
        "owner": owner[starts],
        **{name: np.add.reduceat(values, starts) for name, values in terms.items()},
    }


def _aggregate_by_owner(sums: pa.Table) -> pa.Table:
    value_cols = sums.drop_columns("owner").column_names
    aggregated = sums.group_by("owner", use_threads=False).aggregate(
        [(name, "sum") for name in value_cols]
    )
    return aggregated.rename_columns({f"{name}_sum": name for name in value_cols})


def _count_terms(counts: np.ndarray) -> dict[str, np.ndarray]:
    return {"n_known": np.minimum(counts, 1), "log_counts": np.log10(counts + 1)}


def _word_columns(length: int) -> list[str]:
    return [f"w{position}" for position in range(1, length + 1)]


def _ngram_key_column(word_cols: Sequence[str]) -> Column:
    return (
        F.xxhash64(*word_cols) if len(word_cols) > 1 else F.col(word_cols[0])
    ).alias("key")


def _join_lookup_table(
    rows: DataFrame, word_cols: Sequence[str], table: DataFrame
) -> DataFrame:
    """Left-join `rows` to a lookup `table` of (key, frequent, non-null values) on the key built from `word_cols`.

    Frequent keys use a broadcast join, so most rows are not shuffled and the remaining shuffle join has no hot keys.
    """
    rows = rows.withColumn("key", _ngram_key_column(word_cols))
    value_cols = table.columns[2:]
    frequent, rare = (
        table.filter(F.col("frequent") == flag).drop("frequent")
        for flag in (True, False)
    )
    probed = rows.join(F.broadcast(frequent), "key", "left")
    is_match = F.col(value_cols[0]).isNotNull()
    return (
        probed.filter(is_match)
        .unionByName(
            probed.filter(~is_match).drop(*value_cols).join(rare, "key", "left")
        )
        .drop("key")
    )


def _ngrams(
    texts: pa.Array, length: int, vocabulary: pd.Index
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, each token's text index and the word ids of the n-gram ending at that token."""
    for chunk in chunk_slices(texts):
        words = Words.of(pc.ascii_lower(texts[chunk]))
        boundaries = np.append(
            np.repeat(words.offsets[:-1], length - 1), words.offsets[1:]
        )
        hashes = words.hashes().view(np.int64)
        ranks = vocabulary.get_indexer(hashes)
        tokens = np.insert(np.where(ranks < 0, hashes, ranks), boundaries, _BOUNDARY_ID)
        starts = concat_ranges(
            words.offsets[:-1] + length * np.arange(len(words.counts)), words.counts + 1
        )
        text_indices = np.repeat(np.arange(chunk.start, chunk.stop), words.counts + 1)
        yield text_indices, tokens[starts + np.arange(length)[:, None]]


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            words, counts = pc.value_counts(
                Words.of(pc.ascii_lower(chunk)).strings().cast(pa.string())
            ).flatten()
            hashes = np.append(Words.of(words).hashes().view(np.int64), _BOUNDARY_ID)
            token_strings = pa.concat_arrays([words, pa.nulls(1, pa.string())])
            yield pa.record_batch(
                {
                    "hash": hashes,
                    "word": token_strings,
                    "count": np.append(counts, len(chunk)),
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "hash bigint, word string, count bigint"
    )
    return partial_counts.groupBy("hash", "word").agg(F.sum("count").alias("count"))


def _count_frequencies(table: DataFrame, column: str) -> dict[int, int]:
    """Return the number of rows per count. Safe to collect: N tokens give fewer than sqrt(2N) distinct counts."""
    return dict(table.groupBy(column).agg(F.count("*")).collect())


def _min_count_threshold(frequencies: Mapping[int, int], max_ngrams: int) -> int:
    """Return the lowest count threshold that at most `max_ngrams` n-grams meet."""
    for count in sorted(frequencies, reverse=True):
        max_ngrams -= frequencies[count]
        if max_ngrams < 0:
            return count + 1
    return 1
