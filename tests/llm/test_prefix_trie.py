"""Test the prefix trie against a pure-Python reference built node by node. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_dicts, make_conversations_df, sha256
from tests.support import collect_tuples
from tickframe.llm import prefix_trie as module
from tickframe.llm.prefix_trie import prefix_trie

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def reference_trie(sequences: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def get_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    return sorted(
        (
            ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(
                (len(conv_ids_by_node[descendant]) - 1)
                * len(descendant[-1][1].encode())
                for descendant in get_subtree(node)
                if descendant
            ),
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(sequences[conv_id]) == len(node)
                )
            ),
        )
        for node, ids in conv_ids_by_node.items()
    )


def test_trie_matches_hand_computed_example(spark):
    rows = [(1, 0, "user", "é"), (2, 0, "user", "é"), (2, 1, "assistant", "yes")]
    rows += [(3, 5, "user", "é"), (4, 0, "tool", "é")]
    trie = prefix_trie(make_conversations_df(spark, rows))
    assert collect_tuples(trie.nodes, *COLUMNS[:-1]) == [
        (1, 0, None, 4, 2, 2, 4),
        (1, 1, 1, 3, 1, 1, 4),
        (2, 2, 1, 1, 0, 1, 0),
        (4, 1, 1, 1, 0, 1, 0),
    ]
    assert sorted(row["conv_ids"] for row in collect_dicts(trie.ends)) == [
        [1, 3],
        [2],
        [4],
    ]
    unit_weight_nodes = prefix_trie(
        make_conversations_df(spark, rows), tokens=F.lit(1)
    ).nodes
    assert unit_weight_nodes.filter("depth = 0").first()["saved_tokens"] == 2


@pytest.mark.parametrize("part_rows", [512, 3])
def test_trie_matches_reference_regardless_of_chunk_size(spark, monkeypatch, part_rows):
    monkeypatch.setattr(module, "_IDS_PER_LIST", part_rows)
    rng = random.Random(1)
    choices = [
        ("user", "Hi"),
        ("user", "Hi"),
        ("use", "rHi"),
        ("assistant", "Größe 😀"),
        (None, None),
        ("", ""),
    ]
    conversations = {
        rng.randint(-999, 999): rng.choices(choices, k=rng.randint(0, 6))
        for _ in range(300)
    }
    long_conv = rng.choices(choices, k=40)
    conversations |= {
        2000: long_conv,
        2001: long_conv[:33],
        2002: [*long_conv[:21], *long_conv],
        -(2**63): long_conv,
        2**63 - 1: long_conv[::-1],
    }
    conversations |= {
        3000 + n: [("user", "long " * 200_000 + suffix)]
        for n, suffix in enumerate("aab")
    }
    rows = [
        (conv_id, 3 * n or None, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rows += [(4000, 1, "user", "Hi")] * 5 + [(None, 0, "user", "Nobody's")]
    conversations[4000] = [("user", "Hi")] * 5

    conv_ids = make_conversations_df(
        spark,
        [(conv_id, 0, "", "") for conv_id in [None, *conversations, *conversations]],
    )
    trie = prefix_trie(
        make_conversations_df(spark, rows), conv_ids, part_turns=part_rows
    )
    sequences = {
        conv_id: [(role or "", text or "") for role, text in turns]
        for conv_id, turns in conversations.items()
    }
    assert sorted(collect_tuples(trie.with_end_digests(), *COLUMNS)) == reference_trie(
        sequences
    )


def test_turn_order_ties_break_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 4, "user", "b"),
        (2, 4, "user", "a"),
    ]
    assert collect_tuples(
        prefix_trie(make_conversations_df(spark, rows)).nodes, "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]


def test_empty_input_returns_no_nodes(spark):
    assert (
        collect_dicts(prefix_trie(make_conversations_df(spark, [])).with_end_digests())
        == []
    )
