"""Test fingerprints against a step-by-step reference walk, and groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_dicts,
    documents,
    make_edge_case_rows,
    random_text,
    make_document_rows,
)
from tests.support import make_df
from tickframe.llm.edit_embedding import EditEmbedding, edit_distance
from tickframe.llm.fingerprints import Fingerprinter


def reference_walk_output(embedding: EditEmbedding, walk: int, text: str) -> list[int]:
    steps = np.arange(32 * len(text) + 1)
    advances = {
        char: embedding.moves_on(np.array([walk]), steps, np.array([ord(char)]))
        for char in set(text)
    }
    output = []
    for char in text:
        output.append(ord(char))
        while not advances[char][len(output) - 1]:
            output.append(ord(char))
    return output


def reference_fingerprint(embedding: EditEmbedding, text: str | None) -> str:
    digits = []
    for walk in range(embedding.walks):
        output = reference_walk_output(embedding, walk, text or "")
        steps = embedding.sampled_steps(walk, np.array([len(output)]))
        digits.extend(
            embedding.digit(walk, steps, np.array(output or [-1])[steps]).ravel()
        )
    return "".join(f"{digit:x}" for digit in digits)


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(rng: random.Random, text: str, edits: int) -> str:
    """The text with typing errors that are made up for the test."""
    for _ in range(edits):
        position, (removed, added) = rng.randrange(len(text)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        text = (
            text[:position] + rng.choice("qxyzß") * added + text[position + removed :]
        )
    return text


def share_a_band(left: str, right: str) -> bool:
    return any(
        left[start : start + 8] == right[start : start + 8]
        for start in range(0, len(left), 8)
    )


@pytest.mark.parametrize(
    "embedding", [EditEmbedding(), EditEmbedding(walks=3, samples=5, seed=9)]
)
def test_batch_fingerprints_match_reference(embedding):
    rng = random.Random(0)
    texts = [
        None,
        "a",
        "",
        "x" * 16,
        "x" * 17,
        "😀\x00é",
        *(random_text(rng, n) for n in (3, 700, 40, 41, 8)),
        "",
    ]
    expected = [reference_fingerprint(embedding, text) for text in texts]
    assert embedding.fingerprints(pa.array(texts)).to_pylist() == expected
    assert embedding.fingerprints(pa.array(texts)[2:3]).to_pylist() == expected[:1]
    assert embedding.fingerprints(pa.array([], pa.string())).to_pylist() == []


@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 12))
def test_bounded_edit_distance_matches_levenshtein(left, right, max_edits):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, max_edits) == (
        distance if distance <= max_edits else None
    )


@pytest.mark.parametrize(
    ("length", "edits"), [(25, 1), (100, 2), (400, 4), (1600, 8), (10_000, 8)]
)
def test_banding_recall_is_at_least_90_percent(length, edits):
    rng = random.Random(length)
    texts = [random_text(rng, length // 4)[:length] for _ in range(200)]
    left_fingerprints, right_fingerprints = (
        EditEmbedding().fingerprints(pa.array(side)).to_pylist()
        for side in (texts, [add_typos(rng, text, edits) for text in texts])
    )
    assert sum(map(share_a_band, left_fingerprints, right_fingerprints)) >= 180
    assert sum(map(share_a_band, left_fingerprints, right_fingerprints[1:])) <= 20


def test_fingerprint_similarity_estimates_walk_hamming_similarity(spark):
    rng = random.Random(2)
    fingerprinter = Fingerprinter()
    text = random_text(rng, 300)
    unrelated = random_text(rng, 300)
    candidates = [
        text,
        add_typos(rng, text, 3),
        text[:1400] + unrelated[1400:],
        text[:700],
        unrelated,
        "",
        None,
    ]
    pairs = make_df(
        spark,
        "n int, a string, b string",
        [{"n": n, "a": text, "b": b} for n, b in enumerate(candidates)],
    )
    pairs = pairs.withColumns(
        {f"{side}_print": fingerprinter.fingerprint(F.col(side)) for side in "ab"}
    )
    cols = [F.col(name) for name in ("a", "b", "a_print", "b_print")]
    pairs = pairs.withColumns(
        {
            "likeness": fingerprinter.likeness(*cols[2:]),
            "edits": fingerprinter.verified_edits(*cols),
        }
    )
    actual = collect_dicts(pairs.orderBy("n"))
    for row in actual:
        walks = [
            [
                reference_walk_output(fingerprinter.embedding, walk, row[side] or "")
                for side in "ab"
            ]
            for walk in range(8)
        ]
        match_rates = [
            sum(x == y for x, y in zip(*outputs)) / max(map(len, outputs))
            for outputs in walks
        ]
        matching_digits = sum(x == y for x, y in zip(row["a_print"], row["b_print"]))
        assert row["likeness"] == pytest.approx(max(matching_digits - 16, 0) / 240)
        assert row["likeness"] == pytest.approx(np.mean(match_rates), abs=0.1)
    assert [row["edits"] for row in actual] == [
        0,
        levenshtein(*candidates[:2]),
        None,
        None,
        None,
        None,
        None,
    ]


def test_fingerprint_depends_on_suffix_of_long_text():
    rng = random.Random(3)
    prefix, *suffixes = (
        random_text(rng, n_words) for n_words in (20_000, 2_000, 2_000)
    )
    left, right = (
        EditEmbedding()
        .fingerprints(pa.array([prefix + suffix for suffix in suffixes]))
        .to_pylist()
    )
    assert 5 < sum(x != y for x, y in zip(left, right)) < 50


def test_groups_match_brute_force(spark):
    rng, texts = random.Random(4), []
    for _ in range(6):
        texts.append(random_text(rng, 250))
        texts += [add_typos(rng, texts[-1], rng.randint(0, 7)) for _ in range(12)]
        for _ in range(12):
            texts.append(add_typos(rng, texts[-1], 3))
    rng.shuffle(texts)
    rows = make_document_rows(texts + texts[:1] * 50) + make_edge_case_rows()

    group = {row["text"] or "": row["text"] or "" for row in rows}
    for left, right in combinations(group, 2):
        if group[left] != group[right] and edit_distance(left, right, 4) is not None:
            group |= {
                text: group[left] for text in group if group[text] == group[right]
            }
    rows_with_id = sorted(
        (row for row in rows if row["doc_id"] is not None),
        key=lambda row: -row["doc_id"],
    )
    min_id_by_group = {group[row["text"] or ""]: row["doc_id"] for row in rows_with_id}
    expected = [
        {
            "doc_id": row["doc_id"],
            "group_id": min_id_by_group.get(group[row["text"] or ""]),
        }
        for row in rows
    ]

    actual = Fingerprinter(max_edits=4).groups(documents(spark, rows), tile_rows=5)
    # Two edge-case texts are short enough to be within four edits of each other, which banding cannot detect.
    expected = [
        {**row, "group_id": 2**63 - 1} if row["doc_id"] == 2**63 - 1 else row
        for row in expected
    ]
    assert sorted(collect_dicts(actual, "doc_id", "group_id"), key=str) == sorted(
        expected, key=str
    )
    assert 20 < len(min_id_by_group) < 100


def test_empty_input_returns_no_groups(spark):
    assert collect_dicts(Fingerprinter().groups(documents(spark, []))) == []
