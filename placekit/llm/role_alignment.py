"""Minimum-cost edits that make the roles in a short sequence of turns alternate.

A valid conversation is empty or matches ``s?(ua)+``, where the letters stand for system, user and
assistant. Turns are aligned to a target of every feasible length with the Wagner-Fischer algorithm
(1974). The best cost found so far prunes most lengths and restricts the rest to a diagonal band
(Ukkonen, 1985).

A *pattern* has one character per turn: 's', 'u', 'a' or 'x' for its role (uppercase if the turn is
truncated), or :data:`DOOMED`. An *audit* is an edit script with one letter per operation: Keep,
Rerole, Delete or Insert.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

# Marks a turn that must be deleted.
DOOMED = "-"
# A state is the last role emitted at a block boundary, if any. Conversations end in a final state.
STATES = ("", "s", "u", "a")
FINAL_STATES = ("", "a")

REROLE_COST = 2
DELETE_COST = 3
INSERT_COST = 2
TRUNCATED_COST = 1
# Minimum cost of moving to an adjacent diagonal, on top of a turn's unavoidable cost.
_SHIFT_COST = min(INSERT_COST, DELETE_COST - TRUNCATED_COST)


class Edits(NamedTuple):
    """An edit script with its cost and the role each edit emits. Better repairs sort first."""

    cost: int
    audit: str
    roles: str


@lru_cache(maxsize=1 << 16)
def cheapest_edits(
    pattern: str,
    before: str = "",
    after: tuple[str, ...] = FINAL_STATES,
    is_last: bool = True,
) -> Edits | None:
    """Return the minimum-cost repair from state ``before`` to any state in ``after``, or None.

    An insertion belongs to the turn that follows it, so only the last block can end with one.
    """
    num_unusable = pattern.count(DOOMED)
    num_usable = len(pattern) - num_unusable
    base_cost = DELETE_COST * num_unusable + TRUNCATED_COST * sum(
        map(str.isupper, pattern)
    )
    targets = (
        t for t in _candidate_targets(pattern, before) if (t[-1:] or before) in after
    )
    best = None
    for target in sorted(targets, key=lambda target: abs(len(target) - num_usable)):
        max_shifts = (
            (best.cost - base_cost) // _SHIFT_COST if best else num_usable + len(target)
        )
        if abs(len(target) - num_usable) > max_shifts:
            break
        if candidate := _align(pattern, target, max_shifts, is_last):
            best = min(best or candidate, candidate)
    return best


def _candidate_targets(pattern: str, before: str) -> set[str]:
    """Return all target role sequences, up to a length that no optimal repair exceeds."""
    longest = ("au" if before == "u" else "ua") * (len(pattern) + 1)
    sequences = (
        [longest, f"s{longest}"] if not before and "s" in pattern.lower() else [longest]
    )
    return {
        sequence[:length]
        for sequence in sequences
        for length in range(len(sequence) + 1)
    }


def _align(pattern: str, target: str, max_shifts: int, is_last: bool) -> Edits | None:
    """Return the best alignment within the band reachable in ``max_shifts`` diagonal shifts.

    The DP table stores suffix costs, so the traceback starts at the first edit and can break ties
    alphabetically by operation at every step.
    """

    def get_transitions(
        turn: int, target_pos: int
    ) -> Iterator[tuple[str, int, tuple[int, int]]]:
        role = pattern[turn : turn + 1]
        target_role = target[target_pos : target_pos + 1]
        truncation_cost = TRUNCATED_COST * role.isupper()
        diagonal = (turn + 1, target_pos + 1)
        if role:
            yield "D", DELETE_COST, (turn + 1, target_pos)
        if role and role.lower() == target_role:
            yield "K", truncation_cost, diagonal
        if target_role in ("u", "a"):
            if role or is_last:
                yield "I", INSERT_COST, (turn, target_pos + 1)
            if role not in ("", DOOMED):
                yield "R", REROLE_COST + truncation_cost, diagonal

    usable_counts = list(accumulate((role != DOOMED for role in pattern), initial=0))
    length_diff = len(target) - usable_counts[-1]
    slack = (max_shifts - abs(length_diff)) // 2
    end = len(pattern), len(target)
    table = {end: (0, "", end)}
    for turn in range(len(pattern), -1, -1):
        band_start = max(0, usable_counts[turn] + min(0, length_diff) - slack)
        band_end = min(len(target), usable_counts[turn] + max(0, length_diff) + slack)
        for target_pos in range(band_end, band_start - 1, -1):
            candidates = [
                (cost + table[cell][0], edit, cell)
                for edit, cost, cell in get_transitions(turn, target_pos)
                if cell in table
            ]
            if candidates:
                table[turn, target_pos] = min(candidates)
    if (0, 0) not in table:
        return None
    cell, audit, roles = (0, 0), "", ""
    while cell != end:
        target_pos, (_, edit, cell) = cell[1], table[cell]
        audit = audit + edit
        roles = roles + (DOOMED if edit == "D" else target[target_pos])
    return Edits(table[0, 0][0], audit, roles)
