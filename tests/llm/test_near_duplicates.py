"""Test Chosen Path near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.llm.support import (
    ascii_lower,
    run_duckdb_query,
    collect_dicts,
    documents,
    make_edge_case_rows,
    random_text,
    make_document_rows,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_tuples
from tickframe.llm import chosen_paths, components, queries, sql
from tickframe.llm import near_duplicates as dedup
from tickframe.llm.prefix_filter import find_prefix_tokens


def reference_component_roots(edges) -> dict[int, int]:
    groups = {}
    for src, dst in edges:
        if dst not in groups.get(src, ()):
            merged = groups.get(src, {src}) | groups.get(dst, {dst})
            groups.update(dict.fromkeys(merged, merged))
    return {member: min(group) for member, group in groups.items()}


def brute_force_groups(rows: list[dict], width: int, threshold_pct: int) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = split_words(ascii_lower(text))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        } - {()}

    shingle_sets = [(row["doc_id"], extract_shingles(row["text"])) for row in rows]
    eligible = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = itertools.combinations(eligible, 2)
    roots = reference_component_roots(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    return [
        (doc_id, len(shingles), roots.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    ]


def perturb_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def assert_groups_match(
    spark, rows: list[dict], width: int, threshold_pct: int
) -> None:
    actual = collect_dicts(
        dedup.near_duplicates(documents(spark, rows), width, threshold_pct / 100)
    )
    groups = [(row["doc_id"], row["n_shingles"], row["component_id"]) for row in actual]
    assert sorted(groups, key=str) == sorted(
        brute_force_groups(rows, width, threshold_pct), key=str
    )
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in actual)


def test_groups_match_brute_force_on_duplicates_chains_and_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        perturb_text(rng, text, n)
        for text in [random_text(rng, 100) for _ in range(15)]
        for n in (0, 0, 1, 2, 3, 9)
    ]
    texts += itertools.accumulate(
        range(25),
        lambda text, _: perturb_text(rng, text, 2),
        initial=random_text(rng, 120),
    )
    words = [f"w{n}" for n in range(22)]
    # The second and third texts share 17 of 20 shingles (exactly the threshold) and 16 of 20 with the first.
    texts += [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        "A b",
        "a\nB ",
        "a",
        "É",
        "é",
        "",
    ]
    rng.shuffle(texts)
    rows = make_document_rows(texts)
    rows += [
        {**rows[0], "doc_id": None},
        {**rows[1], "doc_id": 500},
        {**rows[2], "doc_id": 500},
        *make_edge_case_rows(),
    ]
    assert_groups_match(spark, rows, 3, 85)


def test_splitting_large_groups_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(chosen_paths, "LEAF_SETS", 12)
    monkeypatch.setattr(dedup, "BLOCK_TEXTS", 8)
    rng = random.Random(1)
    base_text = random_text(rng, 150)
    template = random_text(rng, 120)
    cluster = [perturb_text(rng, base_text, rng.randint(0, 5)) for _ in range(200)]
    variants = [perturb_text(rng, text, 2) for text in cluster[:40]]
    pages = [f"{template} {random_text(rng, 35)}" for _ in range(150)]
    assert_groups_match(
        spark,
        make_document_rows(
            [*cluster, *variants, *pages, *(f"{page} end" for page in pages[:20])]
        ),
        5,
        80,
    )


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Provide a function that verifies grouping with small tiles and returns the number of pairs compared."""
    monkeypatch.setattr(dedup, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(dedup, "_BLOCKS_PER_SIDE", 1)
    pair_counter = spark.sparkContext.accumulator(0)
    original_linker = dedup._linker

    def counting_linker(*args):
        link = original_linker(*args)

        def count_and_link(tile):
            pair_counter.add(sum(tile["probe"].to_pylist()) * len(tile))
            return link(tile)

        return count_and_link

    def count_comparisons(texts: list[str], threshold_pct: int) -> int:
        before = pair_counter.value
        assert_groups_match(spark, make_document_rows(texts), 1, threshold_pct)
        return pair_counter.value - before

    monkeypatch.setattr(dedup, "_linker", counting_linker)
    return count_comparisons


def test_comparisons_scale_linearly_for_version_chains(comparisons):
    versions = [
        " ".join(f"w{n}" for n in range(4 * step, 4 * step + 60)) for step in range(900)
    ]
    # Brute force would need nine times as many comparisons for a chain three times as long.
    assert comparisons(versions, 80) < 4 * comparisons(versions[:300], 80)


def test_comparisons_scale_linearly_for_templated_pages(comparisons):
    # Any two pages have a Jaccard similarity of 0.75, and every fifth page has a near-duplicate.
    template = " ".join(f"t{n}" for n in range(60))
    pages = [
        " ".join([template, *(f"p{page}.{n}" for n in range(10))])
        for page in range(750)
    ]
    texts = [
        text
        for n, page in enumerate(pages)
        for text in ([page] if n % 5 else [page, f"{page} end"])
    ]
    assert comparisons(texts, 85) < 4 * comparisons(texts[:300], 85)


def test_prefix_filter_has_no_false_negatives(spark):
    rng = random.Random(2)
    sets = [set(rng.sample(range(14), rng.randint(1, 13))) for _ in range(300)]
    rows = [
        {"group": n % 2, "block": n % 3, "id": n, "text": " ".join(map(str, sets[n]))}
        for n in range(len(sets))
    ]
    blocks = make_df(spark, "group bigint, block bigint, id bigint, text string", rows)
    prefixes = defaultdict(set)
    short_prefixes = defaultdict(set)
    for row in collect_dicts(find_prefix_tokens(blocks, 1, Fraction(4, 5))):
        prefixes[row["id"]].add(row["clue"])
        short_prefixes[row["id"]].update([row["clue"]] * row["is_early"])

    pairs = list(itertools.combinations(range(len(sets)), 2))
    candidates = {
        (a, b)
        for a, b in pairs
        if short_prefixes[a] & prefixes[b] or short_prefixes[b] & prefixes[a]
    }
    same_group = {(a, b) for a, b in pairs if a % 2 == b % 2}
    similar = {
        (a, b)
        for a, b in same_group
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert similar and similar <= candidates < same_group


def test_pairs_at_threshold_meet_target_recall(spark):
    texts = [
        " ".join(f"w{pair}.{n}" for n in range(start, start + 45))
        for pair in range(600)
        for start in (0, 5)
    ]
    actual = dedup.near_duplicates(
        documents(spark, make_document_rows(texts)), width=1, threshold=0.8, recall=0.9
    )
    assert actual.filter("NOT kept").count() >= 0.9 * 600


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    docs = documents(
        spark, make_document_rows(["a b c", "A  b c", "d"]) + make_edge_case_rows()
    )
    deduplicated = dedup.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    ids = [row["doc_id"] for row in collect_dicts(deduplicated, "doc_id")]
    assert sorted(ids, key=str) == sorted(
        [0, 2, *range(9000, 9006), None, None, -(2**63), 2**63 - 1], key=str
    )


def test_connected_components_handles_hubs_and_chains_across_partitions(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 9})
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 2)
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((999, n) for n in range(100, 300)),
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    edges_df = make_df(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges]
    ).repartition(5)
    expected = sorted(
        (node, root)
        for node, root in reference_component_roots(edges).items()
        if node != root
    )
    assert collect_tuples(components.connected_components(edges_df)) == expected


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert collect_dicts(dedup.near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        dedup.near_duplicates(documents(spark, []), threshold=0)


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        run_duckdb_query(sample_dir, sql.NEAR_DUPLICATE_GROUPS),
    )
