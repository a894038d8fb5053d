"""Detect structural faults in chat conversations and repair them with minimum-cost edits.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. Roles are identified
by their first letter. Text stays in the JVM: Python receives a two-letter code per row and solves each distinct
pattern once per batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickframe.llm import derivations
from tickframe.llm.corpus import turn_digest, text_or_empty
from tickframe.llm.derivations import END, START, Derive, EditCosts
from tickframe.llm.expressions import with_fields
from tickframe.llm.joins import skew_aware_join
from tickframe.llm.parts import digest_parts, collect_in_parts
from tickframe.llm.tokens import WHITESPACE
from tickframe.session import materialize

FAULTS = ("blank", "duplicate", "truncated")

# Allowed role transitions (as pairs of initials), and the punctuation that marks a text as complete.
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_SENTENCE_ENDS = (".", "!", "?")

_PART_KEY = ["conversation", "part"]


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations, with one row per part of at most `part_turns` input rows."""

    parts: DataFrame
    part_turns: int

    def turns(self) -> DataFrame:
        """Return the repaired turns as (conv_id, position, turn, role, text, edit). Inserted turns have a null `turn`.

        `position` increases within a conversation, and `edit` is `keep`, `rerole` or `insert`.
        """
        exploded = self.parts.select(
            *_PART_KEY, F.posexplode("turns").alias("place", "repaired")
        )
        position = F.col("part") * (2 * self.part_turns + 2) + F.col("place")
        return exploded.select(
            "conversation.conv_id", position.alias("position"), "repaired.*"
        )

    def summary(self) -> DataFrame:
        """Return one row per conversation with its fault counts and the repair's `cost`, `audit` and `repaired_sha256`.

        `gaps` counts missing turn numbers between the minimum and maximum, and `illegal` counts invalid role
        transitions between adjacent turns. The digest covers the repaired turns, formatted as `role:text` lines.
        """
        gaps_sql = "max(array_max(numbers)) + 1BD - min(array_min(numbers)) - sum(size(numbers))"
        counts = [F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost")]
        audit = F.array_join(
            F.sort_array(F.collect_list(F.struct("part", "audit")))["audit"], ""
        )
        aggregates = (
            F.expr(f"try_cast(nvl({gaps_sql}, 0) AS bigint) AS gaps"),
            *counts,
            audit.alias("audit"),
        )
        lines = F.transform(
            "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
        )
        summary = digest_parts(self.parts, "conversation", lines, "\n", *aggregates)
        return summary.select(
            "conversation.conv_id",
            *summary.columns[1:-1],
            F.col("sha256").alias("repaired_sha256"),
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = 512
) -> RepairResult:
    """Repair every conversation in `turns` (conv_id, turn, role, text). Other columns are ignored.

    Each row gets the first fault that applies: `blank` if it has no words, `duplicate` if an earlier row has the same
    role and text, or `truncated` if it lacks sentence-ending punctuation. Blank and duplicate rows are deleted. The
    rest are kept, reassigned a role or deleted, and empty turns are inserted, to minimize the total cost. Ties go to
    the repair whose audit string (the initials of its edits) sorts first.

    Rows are ordered by `turn` (nulls first), role and text, so a repeated row is a duplicate. A null role or text is
    treated as empty, and rows with a null `conv_id` form one conversation. Texts are processed in full, and empty
    input returns no rows. Conversations longer than `part_turns` rows are split across tasks, with the same result.
    """
    normalized = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    parts = _with_states(
        _with_faults(collect_in_parts(normalized, "conversation", part_turns)),
        costs.derive,
        part_turns,
    )

    def repair_part(pattern: str, entry_state: int, exit_state: int) -> tuple:
        cost, audit = costs.derive(pattern, entry_state, [exit_state])[exit_state]
        return cost, audit, derivations.edited_turns(pattern, entry_state, audit)

    def apply_edit(edit: Column) -> Column:
        original = F.get("items", edit["row"])
        edit_type = (
            F.when(edit["row"].isNull(), "insert")
            .when(edit["role"].isNull(), "keep")
            .otherwise("rerole")
        )
        role = F.coalesce(edit["role"], original["role"])
        text = F.coalesce(original["text"], F.lit(""))
        return F.struct(
            original["turn"].alias("turn"),
            role.alias("role"),
            text.alias("text"),
            edit_type.alias("edit"),
        )

    schema = "struct<cost: bigint, audit: string, edits: array<struct<row: int, role: string>>>"
    parts = with_fields(
        parts, _solve_per_pattern(repair_part, schema, F.col("entry"), F.col("exit"))
    )
    return RepairResult(
        parts.withColumn("turns", F.transform("edits", apply_edit)), part_turns
    )


def _with_faults(parts: DataFrame) -> DataFrame:
    """Add each part's fault counts, the turn `numbers` that first appear in it, and its rows encoded as a `pattern`."""
    parts = parts.withColumn(
        "digests",
        F.transform("items", lambda row: turn_digest(row["role"], row["text"])),
    )
    rows, previous = F.col("items"), F.col("previous")

    def classify_fault(last_char: Column, index: Column) -> Column:
        digest = F.get("digests", index)
        is_duplicate = (
            F.array_position("digests", digest) <= index
        ) | F.array_contains("seen", digest)
        is_truncated = ~last_char.isin(*_SENTENCE_ENDS)
        return (
            F.when(last_char == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(is_truncated, "truncated")
        )

    def is_invalid_transition(initial: Column, index: Column) -> Column:
        previous_initial = F.when(index > 0, F.get("initials", index - 1)).otherwise(
            previous["initial"]
        )
        return ~F.concat(previous_initial, initial).isin(*_VALID_ROLE_PAIRS)

    def encode_turn(initial: Column, fault: Column) -> Column:
        fault_code = (
            F.when(fault.isNull(), "o").when(fault == "truncated", "t").otherwise("d")
        )
        return F.concat(
            F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault_code
        )

    def count_faults(name: str) -> Column:
        return F.size(F.filter("faults", lambda fault: fault == name))

    last_chars = F.transform(
        rows,
        lambda row: F.substring(
            F.rtrim(row["text"], F.lit(WHITESPACE.decode())), -1, 1
        ),
    )
    initials = F.transform(rows, lambda row: F.substring(row["role"], 1, 1))
    parts = _with_context(parts).withColumns(
        {"faults": F.transform(last_chars, classify_fault), "initials": initials}
    )
    return parts.withColumns(
        {
            **{name: count_faults(name) for name in FAULTS},
            "illegal": F.size(F.filter("initials", is_invalid_transition)),
            "numbers": F.array_compact(
                F.array_except(rows["turn"], F.array(previous["turn"]))
            ),
            "pattern": F.array_join(F.zip_with("initials", "faults", encode_turn), ""),
        }
    )


def _with_context(parts: DataFrame) -> DataFrame:
    """Add `previous` (the preceding part's last row) and `seen` (this part's digests that occur in earlier parts)."""
    multipart = parts.filter("n_parts > 1")
    last_row = F.element_at("items", -1)
    previous = F.struct(
        last_row["turn"].alias("turn"),
        F.substring(last_row["role"], 1, 1).alias("initial"),
    )
    multipart = materialize(
        multipart.select(*_PART_KEY, "digests", previous.alias("previous"))
    )
    if multipart.isEmpty():
        context_types = {
            "previous": multipart.schema["previous"].dataType,
            "seen": multipart.schema["digests"].dataType,
        }
        return parts.withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in context_types.items()
            }
        )

    digests = multipart.select(
        *_PART_KEY, F.explode(F.array_distinct("digests")).alias("digest")
    )
    key = ["conversation", "digest"]
    duplicates = skew_aware_join(
        digests, digests.groupBy(key).agg(F.min("part").alias("first")), key
    ).filter("part > first")
    seen = duplicates.groupBy(_PART_KEY).agg(F.collect_list("digest").alias("seen"))
    previous_rows = multipart.select(
        "conversation", (F.col("part") + 1).alias("part"), "previous"
    )
    return parts.join(
        materialize(previous_rows.join(seen, _PART_KEY, "left")), _PART_KEY, "left"
    )


def _with_states(parts: DataFrame, derive: Derive, part_turns: int) -> DataFrame:
    """Add each part's `entry` and `exit` states in the minimum-cost repair of its conversation.

    The spans of a conversation's parts are treated as the rows of a shorter conversation, which is solved recursively.
    """
    is_last = (F.col("part") == F.col("n_parts") - 1).cast("int")
    spans = _solve_per_pattern(
        lambda pattern, last: derivations.encode_part_spans(
            derive, pattern, bool(last)
        ),
        "string",
        is_last,
    )
    multipart = parts.filter("n_parts > 1").select(
        "conversation", F.col("part").alias("index"), spans.alias("spans")
    )
    multipart = materialize(multipart)
    if multipart.isEmpty():
        return parts.withColumns({"entry": F.lit(START), "exit": F.lit(END)})

    def select_spans(
        pattern: str, entry_state: int, exit_state: int
    ) -> list[tuple[int, int]]:
        _, audit = derivations.derive_from_spans(pattern, entry_state, [exit_state])[
            exit_state
        ]
        return derivations.chosen_spans(pattern, entry_state, audit)

    parent_parts = collect_in_parts(multipart, "conversation", part_turns).withColumn(
        "pattern", F.array_join("items.spans", ",")
    )
    parent_parts = _with_states(parent_parts, derivations.derive_from_spans, part_turns)
    best_spans = _solve_per_pattern(
        select_spans,
        "array<struct<entry: int, exit: int>>",
        F.col("entry"),
        F.col("exit"),
    )
    states = parent_parts.select(
        *_PART_KEY, F.posexplode(best_spans).alias("place", "span")
    )
    states = states.select(
        "conversation",
        (F.col("part") * part_turns + F.col("place")).alias("part"),
        "span.*",
    )
    return parts.join(materialize(states), _PART_KEY, "left").fillna(
        {"entry": START, "exit": END}
    )


def _solve_per_pattern(
    solve: Callable[..., object], schema: str, *int_cols: Column
) -> Column:
    """Apply `solve(pattern, *int_cols)` to each row. Most inputs repeat, so each is solved only once per batch."""
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def solve_batch(inputs: pa.Array) -> pa.Array:
        encoded = inputs.dictionary_encode()
        arguments = (value.split(" ") for value in encoded.dictionary.to_pylist())
        results = pa.array(
            [solve(pattern, *map(int, rest)) for pattern, *rest in arguments],
            arrow_type,
        )
        return results.take(encoded.indices)

    return F.arrow_udf(solve_batch, return_type)(F.concat_ws(" ", "pattern", *int_cols))
