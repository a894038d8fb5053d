"""Find minimum-cost edits that make conversation roles alternate, using lightest derivation (Knuth, 1977).

The item `(i, state)` means that the first i rows can be edited into turns that leave the automaton for the role
pattern `(system? (user assistant)+)?` in `state`. Single edits are axioms, and each deduction is a hyperedge:

    (i, state)    keep, rerole or delete row i        (i, state)    insert        (n, accepting state)
    ------------------------------------------        --------------------        --------------------
                (i + 1, next state)                      (i, next state)                (n, END)

Long conversations are split into parts. Each part's state-to-state transitions then become axioms for the same
kind of deduction at the next level up.

A weight is (cost, audit), where the audit is an edit script with one initial per edit. Deductions sum the costs and
concatenate the audits. This weight function is superior in Knuth's sense, because it only extends the derived
premise. It is also monotone: if one audit is a proper prefix of another for the same rows, the longer one has extra
inserts, so the two cannot tie on cost.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
OPEN_STATES = (START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)

# Maps (state, role initial) to the next state.
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

Weight = tuple[int, str]


class Deduction(NamedTuple):
    conclusion: Hashable
    premises: tuple[Hashable, ...]


def lightest_derivations(
    axioms: Mapping[Hashable, Weight],
    start: Hashable,
    expand: Callable[[Hashable], Iterable[Deduction]],
    goals: Collection[Hashable],
) -> dict[Hashable, Weight]:
    """Return the minimum weight of each goal derivable from `axioms` and the zero-weight `start` item.

    Each iteration finalizes the lowest-weight item on the agenda, then applies the deductions from `expand(item)`
    whose premises are all finalized.
    """
    finalized = dict(axioms)
    agenda = [((0, ""), start)]
    remaining_goals = set(goals)
    while agenda and remaining_goals:
        weight, item = heapq.heappop(agenda)
        if item in finalized:
            continue
        finalized[item] = weight
        remaining_goals.discard(item)
        for conclusion, premises in expand(item):
            if conclusion not in finalized and all(
                premise in finalized for premise in premises
            ):
                costs, audits = zip(*(finalized[premise] for premise in premises))
                heapq.heappush(agenda, ((sum(costs), "".join(audits)), conclusion))
    return {goal: finalized[goal] for goal in goals if goal in finalized}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, and a truncated row adds the `truncated` penalty unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and a truncated row at least 0."
            )

    def derive(
        self, encoded_rows: str, entry: int, exits: Collection[int]
    ) -> dict[int, Weight]:
        """Return the minimum-cost edits from the `entry` state to each reachable state in `exits`.

        `encoded_rows` has two characters per row: the role initial and a status (`t` if truncated, `d` if it must
        be deleted, otherwise `o`). Turns are inserted after the last row only when `exits` includes `END`.
        """
        roles = encoded_rows[::2]
        statuses = encoded_rows[1::2]
        axioms: dict[Hashable, Weight] = {
            "insert": (self.insert, "I"),
            "delete": (self.delete, "D"),
        }
        for status, penalty in (("o", 0), ("t", self.truncated)):
            axioms |= {
                ("keep", status): (penalty, "K"),
                ("rerole", status): (self.rerole + penalty, "R"),
            }

        def expand(item: tuple[int, int]) -> Iterator[Deduction]:
            i, state = item
            if state == END or (i == len(statuses) and END not in exits):
                return
            next_state = _TRANSITIONS[state, _expected_role(state)[0]]
            yield Deduction((i, next_state), (item, "insert"))
            if i < len(statuses):
                yield Deduction((i + 1, state), (item, "delete"))
                yield Deduction((i + 1, next_state), (item, ("rerole", statuses[i])))
                if (state, roles[i]) in _TRANSITIONS:
                    yield Deduction(
                        (i + 1, _TRANSITIONS[state, roles[i]]),
                        (item, ("keep", statuses[i])),
                    )
            elif state in (START, AFTER_ASSISTANT):
                yield Deduction((i, END), (item,))

        return _weights_by_exit_state(axioms, entry, expand, len(statuses), exits)


def edited_turns(
    encoded_rows: str, entry: int, audit: str
) -> list[tuple[int | None, str | None]]:
    """Replay an audit and return (row index, new role) for each resulting turn.

    The row index is None for inserted turns, and the new role is None for turns that keep their role.
    """
    turns, row_idx, state = [], 0, entry
    for edit in audit:
        if edit != "D":
            role = None if edit == "K" else _expected_role(state)
            turns.append((None if edit == "I" else row_idx, role))
            state = _TRANSITIONS[state, role[0] if role else encoded_rows[2 * row_idx]]
        row_idx += edit != "I"
    return turns


Derive = Callable[[str, int, Collection[int]], dict[int, Weight]]


def encode_part_spans(derive: Derive, part: str, is_last: bool) -> str:
    """Serialize a part's spans as JSON: for each entry state, its (exit state, cost) pairs sorted by audit.

    A span's rank replaces its audit at the next level up, so spans stay small regardless of the part's length.
    """
    weights = (
        derive(part, entry, [END] if is_last else OPEN_STATES) for entry in OPEN_STATES
    )
    sorted_spans = (
        sorted((audit, state, cost) for state, (cost, audit) in exits.items())
        for exits in weights
    )
    return json.dumps(
        [[span[1:] for span in spans] for spans in sorted_spans], separators=(",", ":")
    )


def derive_from_spans(
    parts: str, entry: int, exits: Collection[int]
) -> dict[int, Weight]:
    """Like `EditCosts.derive`, but over the comma-joined spans of consecutive parts. Audits have one digit per part."""
    spans = json.loads(f"[{parts}]")
    axioms = {
        (part_idx, state, rank): (cost, str(rank))
        for part_idx, part in enumerate(spans)
        for state in OPEN_STATES
        for rank, (_, cost) in enumerate(part[state])
    }

    def expand(item: tuple[int, int]) -> Iterator[Deduction]:
        part_idx, state = item
        for rank, (next_state, _) in enumerate(
            spans[part_idx][state] if part_idx < len(spans) else ()
        ):
            yield Deduction((part_idx + 1, next_state), (item, (part_idx, state, rank)))

    return _weights_by_exit_state(axioms, entry, expand, len(spans), exits)


def chosen_spans(parts: str, entry: int, audit: str) -> list[tuple[int, int]]:
    """Return each part's (entry state, exit state) for an audit produced by `derive_from_spans`."""
    states = [entry]
    for part, rank in zip(json.loads(f"[{parts}]"), audit):
        states.append(part[states[-1]][int(rank)][0])
    return list(zip(states, states[1:]))


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _weights_by_exit_state(
    axioms: Mapping, entry: int, expand: Callable, length: int, exits: Collection[int]
) -> dict[int, Weight]:
    weights = lightest_derivations(
        axioms, (0, entry), expand, [(length, state) for state in exits]
    )
    return {state: weight for (_, state), weight in weights.items()}
