"""Build a trie of conversation prefixes and compute the tokens that a prefix cache would save at each node.

Identical conversations are deduplicated into one weighted sequence before prefixes are generated. A node's key is
the XOR of the 128-bit hashes of its turns, each hashed with its depth, so the parts of a long conversation can be
keyed in parallel. Every subtree metric is a sum over the sequences that pass through the subtree's root, so no
level-by-level traversal is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.corpus import turn_digest, text_or_empty
from tickframe.llm.expressions import prefix_scan
from tickframe.llm.parts import digest_parts, empty_digest, collect_in_parts
from tickframe.session import materialize

_IDS_PER_LIST = 65_536

# Values accumulated along a path, each mapped to its (pairwise combiner, aggregate function).
_RUNNING_AGGREGATES = {
    "high": (lambda left, right: left.bitwiseXOR(right), F.bit_xor),
    "low": (lambda left, right: left.bitwiseXOR(right), F.bit_xor),
    "tokens": (add, F.sum),
}


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix.

    A node's members are the conversations that start with its prefix. The root is the empty prefix and contains
    every conversation.

    `nodes` has, for each `node` and its `parent`:

    - `conv_id` and `parent_conv_id`, the minimum member id of each, and `depth`, the number of turns in the prefix
    - `n_convs`, `n_children`, and `n_leaves`, the number of leaf nodes in its subtree
    - `saved_tokens`: the sum over its subtree of each node's last-turn tokens times (`n_convs` - 1)

    `ends` has the members that end at each node, as sorted `conv_ids` in `n_parts` numbered lists of bounded size.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, the digest of the comma-joined ids of the members ending at each node."""
        digests = digest_parts(
            self.ends, "node", F.col("conv_ids").cast("array<string>"), ","
        )
        nodes = self.nodes.join(digests, "node", "left")
        return nodes.withColumn(
            "ends_sha256", F.coalesce("sha256", empty_digest())
        ).drop("sha256")


def prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    part_turns: int = 512,
) -> PrefixTrie:
    """Build a trie from `turns` (conv_id, turn, role, text). `conv_ids` may include conversations with no turns.

    `tokens` is the size of a turn and defaults to the UTF-8 byte length of its text. Other columns are ignored.
    Turns are equal if their role and full text match, treating nulls as empty strings. Rows are ordered by `turn`,
    nulls first, and then by digest, so a duplicated row counts as two turns. Rows with a null `conv_id` are dropped.
    If there are no conversations, the trie has no nodes, not even a root. `part_turns` limits the turns stored per
    row for long conversations and does not affect the result.
    """
    paths = materialize(
        _build_paths(
            turns,
            conv_ids,
            F.octet_length("text") if tokens is None else tokens,
            part_turns,
        )
    )
    end_lists = collect_in_parts(
        paths.filter("part = 0").selectExpr("sequence AS node", "conv_id"),
        "node",
        _IDS_PER_LIST,
    )
    by_path = paths.groupBy([name for name in paths.columns if name != "conv_id"])
    sequences = materialize(
        by_path.agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    )

    min_conv_id = F.min("conv_id").alias("conv_id")
    edges = materialize(
        _explode_prefixes(sequences, part_turns)
        .groupBy("node", "parent", "last_turn")
        .agg(min_conv_id)
    )
    child_counts = edges.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    leaves = sequences.filter("part = 0").join(
        child_counts, F.col("sequence") == F.col("node"), "left_anti"
    )

    # A node's cache miss is attributed to its minimum `conv_id`, which then also misses every later node on its path.
    # Within any subtree, a sequence's uncached tokens are therefore the smaller of its total uncached tokens (`paid`)
    # and the tokens remaining on its path (`rest`).
    uncached_tokens = edges.groupBy("conv_id").agg(F.sum("last_turn").alias("paid"))
    sequence_stats = uncached_tokens.join(
        leaves.select("conv_id", F.lit(True).alias("is_leaf")), "conv_id", "left"
    )
    nodes = (
        _explode_prefixes(
            sequences.join(materialize(sequence_stats), "conv_id", "left"), part_turns
        )
        .groupBy("node", "parent", "depth")
        .agg(
            min_conv_id,
            F.sum("weight").alias("n_convs"),
            F.count("is_leaf").alias("n_leaves"),
            F.sum(F.expr("weight * rest - least(rest, nvl(paid, 0))")).alias(
                "saved_tokens"
            ),
        )
        .join(
            edges.selectExpr("node AS parent", "conv_id AS parent_conv_id"),
            "parent",
            "left",
        )
        .join(child_counts, "node", "left")
        .fillna({"n_children": 0})
    )
    output_cols = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    ends = end_lists.withColumn("conv_ids", F.col("items.conv_id")).drop("items")
    return PrefixTrie(nodes.select("node", "parent", *output_cols), ends)


def _build_paths(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column, part_turns: int
) -> DataFrame:
    """Return one row per conversation part, with running aggregates at the start of the part and after each turn.

    Each row also has the full conversation's node key (`sequence`) and token count (`total`).
    """
    digest = turn_digest(F.coalesce("role", F.lit("")), text_or_empty())
    n_tokens = F.zeroifnull(tokens).cast("bigint")
    rows = turns.select(
        "conv_id", "turn", digest.alias("digest"), n_tokens.alias("tokens")
    )
    rows = materialize(rows.dropna(subset="conv_id"))
    parts = collect_in_parts(rows, "conv_id", part_turns)
    if conv_ids is not None:
        empty_convs = (
            conv_ids.select("conv_id")
            .dropna()
            .distinct()
            .subtract(rows.select("conv_id").distinct())
        )
        parts = parts.unionByName(
            empty_convs.selectExpr(
                "conv_id", "0L AS part", "1L AS n_parts", "array() AS items"
            )
        )

    def hash_turns(salt: str) -> Column:
        offset = F.col("part") * part_turns
        return F.transform(
            "items",
            lambda turn, index: F.xxhash64(F.lit(salt), offset + index, turn["digest"]),
        )

    turn_values = {
        "high": hash_turns("high"),
        "low": hash_turns("low"),
        "tokens": F.col("items.tokens"),
    }
    scan_inputs = {
        name: F.array_prepend(values, F.lit(0).cast("bigint"))
        for name, values in turn_values.items()
    }
    parts = parts.withColumns(
        {
            name: prefix_scan(scan_inputs[name], combine)
            for name, (combine, _) in _RUNNING_AGGREGATES.items()
        }
    )

    # For multi-part conversations, only the final values of each part go through the window aggregation.
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    window_cols = {
        f"{name}_{scope}": agg_func(F.element_at(name, -1)).over(window)
        for name, (_, agg_func) in _RUNNING_AGGREGATES.items()
        for scope, window in (("before", preceding_window), ("in_all", conv_window))
    }
    part_offsets = (
        parts.filter("n_parts > 1")
        .withColumns(window_cols)
        .select("conv_id", "part", *window_cols)
    )

    def apply_offset(name: str) -> Column:
        return F.transform(
            name,
            lambda value: _RUNNING_AGGREGATES[name][0](
                value, F.zeroifnull(f"{name}_before")
            ),
        ).alias(name)

    high, low, total = (
        F.coalesce(f"{name}_in_all", F.element_at(name, -1))
        for name in _RUNNING_AGGREGATES
    )
    columns = (
        *map(apply_offset, _RUNNING_AGGREGATES),
        _node_key(high, low).alias("sequence"),
        total.alias("total"),
    )
    return parts.join(part_offsets, ["conv_id", "part"], "left").select(
        "conv_id", "part", *columns
    )


def _explode_prefixes(sequences: DataFrame, part_turns: int) -> DataFrame:
    """Explode each sequence into one row per node on its path.

    `last_turn` is the token count of the node's last turn, and `rest` is the token count from that turn onward.
    """
    index = F.col("place")
    start_index = (F.col("part") > 0).cast("int")
    tokens_before = F.zeroifnull(F.get("tokens", index - 1))
    return sequences.withColumn(
        "place", F.explode(F.sequence(start_index, F.size("tokens") - 1))
    ).withColumns(
        {
            "node": _node_key(F.get("high", index), F.get("low", index)),
            "parent": F.when(
                index > 0, _node_key(F.get("high", index - 1), F.get("low", index - 1))
            ),
            "depth": F.col("part") * part_turns + index,
            "last_turn": F.get("tokens", index) - tokens_before,
            "rest": F.col("total") - tokens_before,
        }
    )


def _node_key(high: Column, low: Column) -> Column:
    return F.struct(high.alias("high"), low.alias("low"))
