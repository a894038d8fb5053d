"""Test that repairs match an exhaustive search regardless of part size. All chat turns are synthetic."""

import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product

import pytest

from tests.llm.support import collect_dicts, make_conversations_df, sha256
from tickframe.llm.conversation_repair import FAULTS, repair_conversations
from tickframe.llm.derivations import (
    END,
    START,
    Deduction,
    EditCosts,
    lightest_derivations,
)

ROLES = {"u": "user", "a": "assistant"}
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")


def candidate_edits(
    role: str, fault: str | None, costs: EditCosts
) -> list[tuple[int, str, str | None]]:
    """Return all possible edits for one row as (cost, edit code, resulting role) tuples."""
    penalty = costs.truncated * (fault == "truncated")
    keep_edits = [
        (penalty, "K", role),
        *((costs.rerole + penalty, "R", name) for name in ROLES.values()),
    ]
    return [
        (costs.delete, "D", None),
        *([] if fault in ("blank", "duplicate") else keep_edits),
    ]


def exhaustive_repair(
    rows: list[tuple[str, str | None]], costs: EditCosts
) -> tuple[int, str]:
    """Find the minimum-cost repair by trying every edit of every row, with up to two inserted turns per gap."""
    insertions = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [
        insertions,
        *(
            options
            for row in rows
            for options in (candidate_edits(*row, costs), insertions)
        ),
    ]
    return min(
        (sum(cost for cost, _, _ in edits), "".join(audit for _, audit, _ in edits))
        for edits in product(*choices)
        if VALID_ROLE_SEQUENCE.fullmatch(
            "".join(
                role if "I" in audit else (role or "")[:1] for _, audit, role in edits
            )
        )
    )


def reference_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[dict, list[tuple[str, str]]]:
    """Return the summary and repaired turns for one conversation's (turn, role, text) rows, using backward DP."""
    rows = sorted(
        ((turn, role or "", text or "") for turn, role, text in rows),
        key=lambda r: (r[0] is not None, *r),
    )
    faults = []
    for pos, (_, role, text) in enumerate(rows):
        stripped = text.strip(" \t\n\v\f\r")
        is_duplicate = any(row[1:] == (role, text) for row in rows[:pos])
        fault_flags = [
            not stripped,
            is_duplicate,
            not stripped.endswith((".", "!", "?")),
        ]
        faults.append(
            next(
                (name for name, has_fault in zip(FAULTS, fault_flags) if has_fault),
                None,
            )
        )

    @cache
    def repair_suffix(pos: int, prev_role: str, n_inserted: int) -> tuple:
        def apply_edit(
            cost: int, edit: str, role: str | None, text: str, step: int
        ) -> tuple:
            suffix = repair_suffix(
                pos + step,
                prev_role if role is None else role[0],
                0 if step else n_inserted + 1,
            )
            return (
                cost + suffix[0],
                edit + suffix[1],
                (() if role is None else ((role, text),)) + suffix[2],
            )

        options = [
            (costs.insert, "I", name, "", 0)
            for name in ROLES.values()
            if n_inserted < 2
        ]
        if pos < len(rows):
            options += [
                (*edit, rows[pos][2], 1)
                for edit in candidate_edits(rows[pos][1], faults[pos], costs)
            ]
        allowed = [
            o
            for o in options
            if o[2] is None or prev_role + o[2][:1] in ("^s", "^u", "su", "ua", "au")
        ]
        base_case = (0 if pos == len(rows) and prev_role in "^a" else 10**9, "", ())
        return min([base_case, *(apply_edit(*option) for option in allowed)])

    for pos in reversed(range(len(rows))):
        for prev_role in "^sua":
            repair_suffix(pos, prev_role, 0)
    cost, audit, turns = repair_suffix(0, "^", 0)
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    summary = {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: Counter(faults)[name] for name in FAULTS},
        "illegal": sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256("\n".join(map(":".join, turns))),
    }
    return summary, list(turns)


def make_faulty_rows(
    rng: random.Random, conv_id: int | None, n_rows: int
) -> list[tuple]:
    def make_row(pos: int) -> tuple:
        role = rng.choice(
            [ROLES["ua"[pos % 2]]] * 8
            + ["user", "system", "agent", "tool", "", None, "Ünknown"]
        )
        text = rng.choice(
            [f"Turn {pos}."] * 6
            + [f"Cut {pos}", "Again?", "Fine! \n", "😀", " \t", "", None]
        )
        return conv_id, rng.choice([pos] * 8 + [pos + 1, 2 * pos, None]), role, text

    return [make_row(pos) for pos in range(n_rows)]


def test_hyperedge_requires_all_premises():
    deductions = [
        Deduction("left", ("start", "two")),
        Deduction("right", ("start", "five")),
        Deduction("right", ("left", "two")),
        Deduction("goal", ("left", "right")),
        Deduction("never", ("goal", "unknown")),
    ]
    axioms = {"two": (2, "b"), "five": (5, "e")}
    goals = ["goal", "never"]
    result = lightest_derivations(
        axioms,
        "start",
        lambda item: [d for d in deductions if item in d.premises],
        goals,
    )
    assert result == {"goal": (6, "bbb")}


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=1, insert=1, truncated=0)]
)
def test_agenda_search_matches_exhaustive_search(costs):
    row_types = [
        (role_code, fault)
        for role_code in "suax"
        for fault in (None, "truncated", "duplicate")
    ]
    cases = [rows for n_rows in range(3) for rows in product(row_types, repeat=n_rows)]
    for rows in cases + random.Random(0).sample(list(product(row_types, repeat=3)), 12):
        pattern = "".join(role_code + (fault or "o")[0] for role_code, fault in rows)
        assert costs.derive(pattern, START, [END]) == {
            END: exhaustive_repair(list(rows), costs)
        }


def test_repair_matches_hand_computed_example(spark):
    rows = [
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "It is"),
        ("assistant", " "),
        ("user", "Why?"),
    ]
    repairs = repair_conversations(
        make_conversations_df(
            spark, [(7, 2 * pos, *row) for pos, row in enumerate(rows)]
        )
    )
    faults = {"gaps": 4, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2}
    assert collect_dicts(repairs.summary()) == [
        {
            "conv_id": 7,
            **faults,
            "cost": 15,
            "audit": "KDDDR",
            "repaired_sha256": sha256("user:Hi.\nassistant:Why?"),
        }
    ]
    assert collect_dicts(
        repairs.turns().orderBy("position"), "turn", "role", "text", "edit"
    ) == [
        {"turn": 0, "role": "user", "text": "Hi.", "edit": "keep"},
        {"turn": 8, "role": "assistant", "text": "Why?", "edit": "rerole"},
    ]


@pytest.mark.parametrize(
    ("part_turns", "costs"),
    [(512, EditCosts()), (4, EditCosts()), (7, EditCosts(1, 1, 1, 0))],
)
def test_repair_has_minimum_cost_for_any_part_size(spark, part_turns, costs):
    rng = random.Random(part_turns)
    rows = [
        row
        for conv_id in [None, *range(150)]
        for row in make_faulty_rows(rng, conv_id, rng.randint(1, 12))
    ]
    rows += (
        make_faulty_rows(rng, -(2**63), 60)
        + [(500, 1, "user", "Same.")] * 30
        + [(501, None, None, None)] * 9
    )
    rows += [
        (502, 0, "user", "long " * 200_000 + "end."),
        (502, 1, "user", "long " * 200_000 + "end"),
    ]
    rows_by_conv = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv[conv_id].append(tuple(row))
    expected = {
        conv_id: reference_repair(conv_rows, costs)
        for conv_id, conv_rows in rows_by_conv.items()
    }

    repairs = repair_conversations(
        make_conversations_df(spark, rows), costs, part_turns
    )
    summary = {row.pop("conv_id"): row for row in collect_dicts(repairs.summary())}
    turns = defaultdict(list)
    for row in collect_dicts(repairs.turns().orderBy("position")):
        turns[row["conv_id"]].append((row["role"], row["text"]))
    assert {
        conv_id: (row, turns[conv_id]) for conv_id, row in summary.items()
    } == expected
    assert repairs.parts.selectExpr("max(size(items))").first()[0] <= part_turns


def test_handles_empty_input_extreme_turn_numbers_and_invalid_costs(spark):
    assert (
        collect_dicts(repair_conversations(make_conversations_df(spark, [])).summary())
        == []
    )
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    summary = repair_conversations(make_conversations_df(spark, rows)).summary()
    assert collect_dicts(summary, "gaps", "audit") == [{"gaps": None, "audit": "KK"}]
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
