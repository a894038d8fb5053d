"""Tests that the array kernels match pure Python reference implementations."""

import itertools
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import ascii_lower, split_words
from tickframe.llm.components import find_component_roots
from tickframe.llm.fm_index import FMIndex, suffix_array
from tickframe.llm.lexicon import Lexicon, max_edits_for_term
from tickframe.llm.shingles import SIGNATURE_TOKENS, ShingleSets
from tickframe.llm.tokens import Words, chunk_slices
from tickframe.operators.arrays import sizes_to_offsets, concat_ranges

TEXTS = st.lists(st.none() | st.text("aAbé😀\x00 \t\n", max_size=40), max_size=8)

no_deadline = settings(deadline=None, derandomize=True)


def edit_distance(left: str, right: str) -> int:
    """Count insertions, deletions, substitutions and adjacent transpositions using the full distance matrix."""
    dist = [[i + j for j in range(len(right) + 1)] for i in range(len(left) + 1)]
    for i, j in itertools.product(range(len(left)), range(len(right))):
        costs = [
            dist[i][j] + (left[i] != right[j]),
            dist[i][j + 1] + 1,
            dist[i + 1][j] + 1,
        ]
        if i and j and (left[i - 1], left[i]) == (right[j], right[j - 1]):
            costs.append(dist[i - 1][j - 1] + 1)
        dist[i + 1][j + 1] = min(costs)
    return dist[-1][-1]


@no_deadline
@given(TEXTS)
def test_tokenizes_and_hashes_words(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@no_deadline
@given(TEXTS, st.integers(1, 50))
def test_chunk_slices_cover_batch_in_order(texts, max_bytes):
    assert [
        text
        for chunk in chunk_slices(pa.array(texts, pa.string()), max_bytes)
        for text in texts[chunk]
    ] == texts


@no_deadline
@given(st.lists(st.sampled_from([1, 2, 3, 2**30]), max_size=200))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@no_deadline
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4)),
)
def test_fm_index_finds_all_occurrences(text, phrases):
    index = FMIndex(np.array(text, np.int64))
    starts, counts = index.search(
        np.array(sum(phrases, []), np.int64),
        sizes_to_offsets([len(phrase) for phrase in phrases]),
    )
    for i, phrase in enumerate(phrases):
        positions = index.locate(concat_ranges(starts[i : i + 1], counts[i : i + 1]))
        assert sorted(positions) == [
            start
            for start in range(len(text))
            if text[start : start + len(phrase)] == phrase
        ]


@no_deadline
@given(st.lists(st.text("abé", min_size=1, max_size=11), max_size=6), st.randoms())
def test_lexicon_distances_match_reference_edit_distance(terms, rng):
    words = ["", "x" * 40, *terms]
    for word in itertools.islice(words, 2, 40):
        pos = rng.randint(0, len(word))
        words.append(
            word[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + word[pos + rng.randint(0, 1) :]
        )
    expected = [
        min(
            (
                distance
                for term in terms
                if (distance := edit_distance(word, term)) <= max_edits_for_term(term)
            ),
            default=-1,
        )
        for word in words
    ]
    assert Lexicon(terms).distances(pa.array(words)).tolist() == expected


@no_deadline
@given(TEXTS.filter(len), st.integers(1, 4))
def test_shingle_sets_have_exact_sizes_and_overlaps(texts, width):
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    expected = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    shingle_sets = ShingleSets.of(pa.array(texts, pa.string()), width)
    overlaps = shingle_sets.overlaps(np.arange(len(texts)))
    digests = shingle_sets.digests()
    assert shingle_sets.sizes.tolist() == [len(shingles) for shingles in expected]
    assert shingle_sets.signatures().shape == (len(texts), SIGNATURE_TOKENS)
    for i, j in itertools.permutations(range(len(texts)), 2):
        assert overlaps[i, j] == len(expected[i] & expected[j])
        assert (digests[i] == digests[j]) == (expected[i] == expected[j])


def test_signature_match_rate_is_consistent_with_independent_hashes():
    paired_texts = [
        " ".join(f"w{pair}.{n}" for n in range(start, start + 90))
        for pair in range(400)
        for start in (0, 10)
    ]
    signatures = ShingleSets.of(pa.array(paired_texts), 1).signatures()
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(match_rates.mean() - 0.8) < 0.01
    assert match_rates.std() < 1.15 * (0.8 * 0.2 / SIGNATURE_TOKENS) ** 0.5


def test_shuffled_path_graph_is_one_connected_component():
    nodes = random.Random(0).sample(range(1, 500), 499)
    assert find_component_roots(501, np.array([nodes[:-1], nodes[1:]])).tolist() == [
        0,
        *[1] * 499,
        500,
    ]
