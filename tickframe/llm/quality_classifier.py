"""Quality classifier based on multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The model encodes every passage, pools the
encodings with learned attention weights, and scores the result. Long documents are never truncated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.llm.learning import Parameters, labelled_sample, minimise, sigmoid
from tickframe.llm.tokens import Words, chunk_slices, chunked_udf
from tickframe.operators.arrays import sizes_to_offsets, concat_ranges

PASSAGE_WORDS = 48

# Each ASCII character gets its own class; the remaining UTF-8 bytes are bucketed into eight classes.
_BYTE_CLASSES = np.concatenate([np.arange(128), 128 + np.arange(128) // 16])
_LENGTH_CLASSES = 16
_WORD_BUCKETS = 96

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAGS_PER_STEP = 48
_WEIGHT_DECAY = 1e-4

_SAMPLE_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class Bags:
    """Passage features for a batch of texts. The rows for text i start at `offsets[i]`; every text has at least one."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Bags:
        """Split each text into evenly sized passages and extract byte, word length, word and repetition features."""
        words = Words.of(texts)
        sizes = _passage_counts(words)
        offsets = sizes_to_offsets(sizes)
        text_ids = words.owners
        hashes = words.hashes()
        word_pos = np.arange(len(text_ids)) - words.offsets[text_ids]
        passage_ids = (
            offsets[text_ids] + word_pos * sizes[text_ids] // words.counts[text_ids]
        )
        n_rows = offsets[-1]
        n_words = np.bincount(passage_ids, minlength=n_rows)

        first_byte = np.append(words.starts, 0)[sizes_to_offsets(n_words)[:-1]]
        first_byte[offsets[:-1]] = words.text_offsets[:-1]
        byte_passage_ids = np.repeat(
            np.arange(n_rows), np.diff(first_byte, append=len(words.data))
        )

        def histogram(rows: np.ndarray, classes: np.ndarray, width: int) -> np.ndarray:
            counts = (
                np.bincount(rows * width + classes, minlength=n_rows * width)
                .reshape(n_rows, width)
                .astype("f4")
            )
            return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

        word_keys = passage_ids << 32 | (hashes >> 32).astype(np.int64)
        feature_blocks = [
            histogram(
                byte_passage_ids, _BYTE_CLASSES[words.data], _BYTE_CLASSES[-1] + 1
            ),
            histogram(
                passage_ids,
                np.minimum(words.ends - words.starts, _LENGTH_CLASSES) - 1,
                _LENGTH_CLASSES,
            ),
            histogram(
                passage_ids,
                (word_keys & 0xFFFFFFFF) * _WORD_BUCKETS >> 32,
                _WORD_BUCKETS,
            ),
            histogram(passage_ids, np.diff(word_keys, prepend=-1) == 0, 2),
            histogram(passage_ids, np.diff(np.sort(word_keys), prepend=-1) == 0, 2),
            n_words[:, None] / PASSAGE_WORDS,
        ]
        return cls(np.hstack(feature_blocks, dtype=np.float32), offsets)

    @classmethod
    def of_many(cls, texts: pa.Array) -> Bags:
        """Compute the same result as `of` in chunks, keeping peak memory close to the size of the output."""
        chunks = list(chunk_slices(texts, _SAMPLE_CHUNK_BYTES))
        offsets = sizes_to_offsets(
            np.hstack([_passage_counts(Words.of(texts[chunk])) for chunk in chunks])
        )
        features = np.empty(
            (offsets[-1], cls.of(texts[:0]).features.shape[1]), np.float32
        )
        for chunk in chunks:
            features[offsets[chunk.start] : offsets[chunk.stop]] = cls.of(
                texts[chunk]
            ).features
        return cls(features, offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> Bags:
        sizes = self.sizes[indices]
        return Bags(
            self.features[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def per_text(self, reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        return reduction.reduceat(values, self.offsets[:-1], axis=0)

    def per_passage(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.sizes, axis=0)


class AttentionPass:
    """A forward pass over a batch of bags that stores the activations needed for backpropagation."""

    def __init__(self, weights: Parameters, bags: Bags) -> None:
        self.weights, self.bags = weights, bags
        self.encoded = np.tanh(
            bags.features @ weights["encoder"] + weights["encoder_bias"]
        )
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        salience = (self.content * self.gate) @ weights["salience"]
        exp_salience = np.exp(
            salience - bags.per_passage(bags.per_text(np.maximum, salience))
        )
        self.attention = exp_salience / bags.per_passage(
            bags.per_text(np.add, exp_salience)
        )
        self.pooled = bags.per_text(np.add, self.attention[:, None] * self.encoded)
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradient(self, labels: np.ndarray) -> Parameters:
        """Return the gradient of the mean cross-entropy loss with respect to the weights."""
        weights, bags = self.weights, self.bags
        d_logit = (self.scores - labels) / len(labels)
        d_pooled = bags.per_passage(np.outer(d_logit, weights["output"]))
        d_salience = self.attention * (
            d_pooled * (self.encoded - bags.per_passage(self.pooled))
        ).sum(axis=1)
        d_gated = np.outer(d_salience, weights["salience"]) * self.gate
        d_content = d_gated * (1 - self.content**2)
        d_gate = d_gated * self.content * (1 - self.gate)
        d_encoded = (
            self.attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_input = d_encoded * (1 - self.encoded**2)
        return {
            "encoder": bags.features.T @ d_input,
            "encoder_bias": d_input.sum(axis=0),
            "content": self.encoded.T @ d_content,
            "gate": self.encoded.T @ d_gate,
            "salience": d_salience @ (self.content * self.gate),
            "output": d_logit @ self.pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityClassifier:
    """A trained document quality model with roughly ten thousand parameters."""

    weights: Parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 8_000,
        max_characters: int = 16_000_000,
        steps: int = 800,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on a sample of the documents that `labels` (doc_id, label) marks as high (1) or low (0) quality.

        The sample contains untruncated texts and is capped at `max_documents` documents and `max_characters` total
        characters. If there are no labels, the classifier scores every document 0.5.
        """
        bags, targets = _labelled_bags(
            labelled_sample(docs, labels, max_documents, max_characters)
        )
        # Otherwise Arrow retains the sample's freed memory on the driver for the rest of the application.
        pa.default_memory_pool().release_unused()

        rng = np.random.default_rng(seed)
        weights = initial_weights(bags.features.shape[1], rng)
        if not len(targets):
            return cls(weights)

        def compute_batch_gradient(params: Parameters) -> Parameters:
            batch = rng.integers(len(targets), size=_BAGS_PER_STEP)
            grads = AttentionPass(params, bags.take(batch)).gradient(targets[batch])
            return {
                name: grad + _WEIGHT_DECAY * params[name]
                for name, grad in grads.items()
            }

        # Centre the features for faster convergence, then fold the shift into the encoder bias.
        feature_means = bags.features.mean(axis=0)
        bags.features[:] -= feature_means
        weights = minimise(weights, compute_batch_gradient, steps, rate=0.02)
        weights["encoder_bias"] -= feature_means @ weights["encoder"]
        return cls(weights)

    @property
    def is_trained(self) -> bool:
        return bool(self.weights["output_bias"].any())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that each document is high quality.

        Rows are scored independently, without truncation or deduplication. Null or empty text is scored as one empty
        passage. Empty input produces empty output, and an existing `score` column is overwritten.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                AttentionPass(self.weights, Bags.of(texts)).scores.astype(np.float64)
            )

        return docs.withColumn("score", chunked_udf(score_batch, "double")("text"))


def initial_weights(n_features: int, rng: np.random.Generator) -> Parameters:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return {
        "encoder": sample_normal(n_features, _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE, np.float32),
        "content": sample_normal(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": sample_normal(_ENCODING_SIZE, _ATTENTION_SIZE),
        "salience": sample_normal(_ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def _labelled_bags(sample: DataFrame) -> tuple[Bags, np.ndarray]:
    table = sample.toArrow().sort_by("lot")
    return Bags.of_many(table["text"].combine_chunks()), table[
        "label"
    ].to_numpy().astype(np.float32)


def _passage_counts(words: Words) -> np.ndarray:
    return np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
