"""Toxicity scoring based on fuzzy lexicon matching and the context around each match.

The lexicon is learned from labelled data: it contains the words that are significantly overrepresented in toxic
texts. A hit is a token within a small edit distance of a lexicon term. Context features determine the probability
that a hit is abusive rather than quoted, reported or negated. A text is toxic if any of its hits is abusive.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.expressions import with_fields
from tickframe.llm.learning import Parameters, labelled_sample, minimise, sigmoid
from tickframe.llm.lexicon import Lexicon
from tickframe.llm.tokens import WHITESPACE, Words, chunk_slices, chunked_udf
from tickframe.session import materialize

# English, German, French and Spanish cue words for reported speech, negation and direct address.
CUES = {
    "reported": "said says wrote called calling quoted word term sagte nannte wort dit écrit mot dijo llamó palabra",
    "denied": "not never isn't aren't wasn't nicht kein keine jamais nunca",
    "addressed": "you your you're yourself dich dein bist toi vous eres tú",
}

# Prior mean of each feature's weight in the log-odds that a hit is abusive.
PRIOR_WEIGHTS = {
    "hit": 2.0,
    "spelling_log_odds": 0.5,
    "edits": -0.75,
    "quoted": -6.0,
    "near_other_hits": 1.0,
    "reported": -1.5,
    "denied": -1.5,
    "addressed": 1.5,
}
_PRIOR_BACKGROUND = -4.0
_PRIOR_VARIANCE = 2.0

# Other punctuation may replace a letter, as in "id!ot", so it is only stripped from the ends of a token.
_SEPARATORS = WHITESPACE + b",.;:?()[]{}<>/|"
_STRIP_CHARS = string.punctuation + "“”„‘’«»¡¿…"
_OPENING_QUOTE = "^([“„‘«]|[\"'].)"
_CLOSING_QUOTE = "([\"”“’»]|')[!*_]*$"

_CHUNK_BYTES = 4 << 20

_SCORE_SCHEMA = "score double, n_hits bigint, hits array<struct<word: string, edits: int, quoted: boolean, abuse: double>>"


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    Token i belongs to text `text[i]`, with normalized form `forms[form[i]]` and raw spelling `written[spelling[i]]`.
    """

    forms: pa.Array
    form: np.ndarray
    text: np.ndarray
    written: pa.Array
    spelling: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = Words.of(texts, _SEPARATORS)
        raw = words.strings().dictionary_encode()
        normalized = (
            pc.utf8_lower(pc.utf8_trim(raw.dictionary, _STRIP_CHARS))
            .cast(pa.string())
            .dictionary_encode()
        )
        raw_ids = raw.indices.to_numpy()
        return cls(
            normalized.dictionary,
            normalized.indices.to_numpy()[raw_ids],
            words.owners,
            raw.dictionary,
            raw_ids,
        )

    def places(self, mask: np.ndarray, gap: int) -> np.ndarray:
        """Return the positions of the tokens selected by `mask`, offset so that texts are more than `gap` apart."""
        indices = np.flatnonzero(mask)
        return indices + self.text[indices] * (gap + 1)

    def among(self, forms: list[str]) -> np.ndarray:
        return pc.is_in(self.forms, pa.array(forms)).to_numpy(zero_copy_only=False)[
            self.form
        ]

    def written_like(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self.written, pattern).to_numpy(
            zero_copy_only=False
        )[self.spelling]


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier over lexicon hits.

    `spellings` holds (form, toxic, clean): the per-class document frequency of each word that fuzzy-matches a term.
    """

    lexicon: Lexicon
    spellings: pa.Table
    window: int
    quotation_words: int
    weights: Parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        terms: Iterable[str] = (),
        window: int = 5,
        max_documents: int = 40_000,
        max_characters: int = 200_000_000,
        quotation_words: int = 40,
    ) -> ToxicityModel:
        """Fit the model on a sample of the documents that `labels` (doc_id, label) marks as toxic (1) or clean (0).

        The sample contains whole texts, capped at `max_documents` documents and `max_characters` total characters.
        The model stores the seed `terms`, all learned terms, and counts for every sampled word that fuzzy-matches one.
        `window` is the number of context words on each side of a hit. An opening quote only counts if it is closed
        within `quotation_words` words, which limits the effect of an unbalanced quote. Without labels, the model
        falls back to the seed terms and prior weights.
        """
        sample = labelled_sample(docs, labels, max_documents, max_characters)
        form_counts = materialize(_form_counts(sample))
        lexicon = Lexicon(
            [*(term.lower() for term in terms), *_significant_toxic_forms(form_counts)]
        )
        matches_lexicon = chunked_udf(
            lambda words: pa.array(lexicon.distances(words) >= 0), "boolean"
        )
        spellings = (
            form_counts.filter(matches_lexicon("form"))
            .select("form", "toxic", "clean")
            .toArrow()
        )

        prior = {
            "features": np.array(list(PRIOR_WEIGHTS.values())),
            "background": np.array([_PRIOR_BACKGROUND]),
        }
        untrained = cls(lexicon, spellings, window, quotation_words, prior)
        return replace(untrained, weights=untrained._fitted_weights(sample))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity probability `score`, the contributing `hits` and their count `n_hits`.

        Hits are (word, edits, quoted, abuse) structs in text order, where `abuse` is the probability that the hit is
        abusive given its context. Texts without hits, including null and empty ones, get the background rate. Each
        row is scored independently, with no truncation or deduplication, and empty input gives empty output.
        Existing columns with these names are overwritten.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            text_ids, words, features = self._hits(texts, np.full(len(texts), -1))
            scores = -np.expm1(-_hazard(self.weights, text_ids, features, len(texts)))
            by_name = dict(zip(PRIOR_WEIGHTS, features.T))
            abuse_probs = sigmoid(features @ self.weights["features"])
            fields = [
                words,
                by_name["edits"].astype(np.int32),
                by_name["quoted"] > 0,
                abuse_probs,
            ]
            hits = pa.StructArray.from_arrays(
                fields, ["word", "edits", "quoted", "abuse"]
            )
            offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
            columns = [
                scores,
                np.diff(offsets),
                pa.ListArray.from_arrays(offsets.astype(np.int32), hits),
            ]
            return pa.StructArray.from_arrays(columns, ["score", "n_hits", "hits"])

        return with_fields(
            docs,
            chunked_udf(score_batch, _SCORE_SCHEMA, _CHUNK_BYTES)(
                F.make_valid_utf8("text")
            ),
        )

    def _hits(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return each hit's text index, word and features. Training texts use leave-one-out counts to avoid leakage."""
        tokens = _Tokens.of(texts)
        edits = self.lexicon.distances(tokens.forms)[tokens.form]
        is_hit = edits >= 0
        text_ids = tokens.text[is_hit]
        words = tokens.forms.take(tokens.form[is_hit])
        edits = edits[is_hit]

        spelling_counts = self.spellings.take(
            pc.index_in(words, self.spellings["form"])
        )
        n_toxic, n_clean = (
            np.maximum(
                spelling_counts[class_name].fill_null(0).to_numpy()
                - (labels[text_ids] == label),
                0,
            )
            for class_name, label in (("toxic", 1), ("clean", 0))
        )
        # A fuzzy match seen mostly in clean texts is a different word, not a misspelling: "closer" is not "loser".
        is_valid = (edits == 0) | (n_clean <= n_toxic)
        is_hit[is_hit] = is_valid

        gap = max(self.window, self.quotation_words)
        hit_pos = tokens.places(is_hit, gap)

        def count_in_window(pos: np.ndarray) -> np.ndarray:
            return np.searchsorted(pos, hit_pos + self.window + 1) - np.searchsorted(
                pos, hit_pos - self.window
            )

        quote_pos = (
            tokens.places(tokens.written_like(pattern), gap)
            for pattern in (_OPENING_QUOTE, _CLOSING_QUOTE)
        )
        features = {
            "hit": np.ones(len(hit_pos)),
            "spelling_log_odds": np.clip(
                np.log((n_toxic + 0.5) / (n_clean + 0.5)), -4, 4
            )[is_valid],
            "edits": edits[is_valid],
            "quoted": _is_quoted(hit_pos, *quote_pos, self.quotation_words),
            "near_other_hits": count_in_window(hit_pos) > 1,
            **{
                name: count_in_window(tokens.places(tokens.among(cues.split()), gap))
                > 0
                for name, cues in CUES.items()
            },
        }
        return (
            text_ids[is_valid],
            words.filter(is_valid),
            np.column_stack([features[name] for name in PRIOR_WEIGHTS]),
        )

    def _fitted_weights(self, sample: DataFrame) -> Parameters:
        """Return the MAP estimate of the weights, using a Gaussian prior centered on the current weights."""
        width = 1 + len(PRIOR_WEIGHTS)

        def encode_hits(texts: pa.Array, labels: pa.Array) -> pa.Array:
            """Encode each text's distinct hit feature vectors as a flat list of (count, *features) records."""
            text_ids, _, features = self._hits(texts, labels.to_numpy())
            unique_hits, counts = np.unique(
                np.column_stack([text_ids, features]), axis=0, return_counts=True
            )
            offsets = (
                np.searchsorted(unique_hits[:, 0], np.arange(len(texts) + 1)) * width
            )
            records = np.column_stack([counts, unique_hits[:, 1:]]).astype(np.float32)
            return pa.ListArray.from_arrays(offsets.astype(np.int32), records.ravel())

        hits = chunked_udf(encode_hits, "array<float>", _CHUNK_BYTES)("text", "label")
        table = (
            sample.select("lot", "label", hits.alias("hits")).toArrow().sort_by("lot")
        )
        labels = table["label"].to_numpy()
        encoded = table["hits"].combine_chunks()
        records = encoded.flatten().to_numpy().reshape(-1, width).astype(np.float64)
        text_ids = pc.list_parent_indices(encoded).to_numpy()[::width]
        counts = records[:, 0]
        features = records[:, 1:]

        def compute_gradient(weights: Parameters) -> Parameters:
            hazard = _hazard(weights, text_ids, features, len(labels), counts)
            d_hazard = 1 + labels / np.expm1(-hazard)
            grads = {
                "features": (
                    d_hazard[text_ids]
                    * counts
                    * sigmoid(features @ weights["features"])
                )
                @ features,
                "background": d_hazard.sum() * sigmoid(weights["background"]),
            }
            return {
                name: grads[name]
                + (weights[name] - self.weights[name]) / _PRIOR_VARIANCE
                for name in grads
            }

        return minimise(self.weights, compute_gradient, steps=400, rate=0.15)


def _hazard(
    weights: Parameters,
    text_ids: np.ndarray,
    features: np.ndarray,
    n_texts: int,
    counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Return -log P(not toxic) for each text, combining its hits with the background rate."""
    hit_hazard = np.bincount(
        text_ids,
        counts * np.logaddexp(0, features @ weights["features"]),
        minlength=n_texts,
    )
    return hit_hazard + np.logaddexp(0, weights["background"])


def _is_quoted(
    positions: np.ndarray, open_pos: np.ndarray, close_pos: np.ndarray, max_words: int
) -> np.ndarray:
    """Check whether each position is inside the most recently opened quote, which must close within `max_words`."""
    quote_start = np.append(-np.inf, open_pos)[
        np.searchsorted(open_pos, positions, side="right")
    ]
    quote_end = np.append(close_pos, np.inf)[np.searchsorted(close_pos, quote_start)]
    return (positions <= quote_end) & (quote_end <= quote_start + max_words)


def _form_counts(sample: DataFrame) -> DataFrame:
    """Return (form, toxic, clean, contexts) with the per-class document frequencies of each word.

    `contexts` counts the distinct words that directly precede the word's first occurrence in each toxic text.
    """

    def count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
                tokens = _Tokens.of(batch["text"][chunk])
                _, first_idx = np.unique(
                    tokens.text * len(tokens.forms) + tokens.form, return_index=True
                )
                is_toxic = (
                    batch["label"][chunk]
                    .to_numpy()[tokens.text[first_idx]]
                    .astype(np.int64)
                )
                has_context = (is_toxic == 1) & (np.diff(tokens.text, prepend=-1) == 0)[
                    first_idx
                ]
                form_ids = tokens.form[first_idx]
                context_ids = pa.array(tokens.form[first_idx - 1], mask=~has_context)
                pairs = pa.table(
                    {
                        "form": form_ids,
                        "context": context_ids,
                        "toxic": is_toxic,
                        "clean": 1 - is_toxic,
                    }
                )
                counts = pairs.group_by(["form", "context"]).aggregate(
                    [("toxic", "sum"), ("clean", "sum")]
                )
                columns = [
                    *(pc.take(tokens.forms, column) for column in counts.columns[:2]),
                    *counts.columns[2:],
                ]
                yield from pa.table(columns, names=pairs.column_names).to_batches()

    partial_counts = sample.mapInArrow(
        count_forms, "form string, context string, toxic bigint, clean bigint"
    )
    sum_exprs = (
        F.sum(class_name).alias(class_name) for class_name in ("toxic", "clean")
    )
    return partial_counts.groupBy("form").agg(
        *sum_exprs, F.count_distinct("context").alias("contexts")
    )


def _significant_toxic_forms(counts: DataFrame) -> list[str]:
    """Return the words overrepresented in toxic texts, at a threshold giving under one expected false positive."""
    n_toxic, n_clean, n_tests = counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count_if(F.expr("toxic + clean > 2"))
    ).first()
    if not n_toxic or not n_clean:
        return []
    base_rate = n_toxic / (n_toxic + n_clean)
    rate = F.expr("toxic / (toxic + clean)")
    kl_div = rate * F.log(rate / base_rate) + F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - base_rate)), F.lit(0.0)
    )
    # Weight by distinct contexts so that near-duplicates of a toxic text count as a single observation.
    evidence = kl_div * F.try_divide("contexts", rate)
    significant = counts.filter(
        (rate >= (1 + base_rate) / 2)
        & (evidence >= math.log(n_tests + 1))
        & (F.length("form") > 1)
        & ~F.col("form").isin(" ".join(CUES.values()).split())
    )
    return significant.select("form").toArrow()["form"].to_pylist()
