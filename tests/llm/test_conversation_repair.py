"""Tests for conversation repair against an exhaustive edit search. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from placekit.llm import queries
from placekit.llm.conversation_repair import ConversationRepair
from placekit.llm.role_alignment import cheapest_edits
from tests.llm.support import create_df, add_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
ALLOWED_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def find_violations(turns):
    for i, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in turns[:i]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def find_best_repair(turns, violations):
    """Try every edit in every state and return (cost, audit, result) for the cheapest repair."""

    def extend_paths(paths, edit, cost, role, text):
        for state, (path_cost, audit, result) in paths:
            if role and role[0] in ALLOWED_TRANSITIONS[state]:
                yield role[0], (path_cost + cost, audit + edit, (*result, (role, text)))

    def add_insertions(paths):
        for _ in range(3):
            paths += [
                p
                for r in ("user", "assistant")
                for p in extend_paths(paths, "I", 2, r, "")
            ]
        return paths

    paths = [("", (0, "", ()))]
    for (role, text), violation in zip(turns, violations):
        paths = add_insertions(paths)
        next_paths = [
            (state, (cost + 3, audit + "D", result))
            for state, (cost, audit, result) in paths
        ]
        if violation in (None, "truncated"):
            next_paths += extend_paths(paths, "K", bool(violation), role, text)
            for new_role in ("user", "assistant"):
                next_paths += extend_paths(
                    paths, "R", 2 + bool(violation), new_role, text
                )
        paths = list(dict(sorted(next_paths, reverse=True)).items())
    return min(path for state, path in add_insertions(paths) if state in ("", "a"))


def brute_force(rows):
    """Yield the expected report and repaired turns for each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    conversations.pop(None, None)
    for conv_id, turn_rows in conversations.items():
        turn_numbers = {row[1] for row in turn_rows} - {None}
        turns = [row[2:] for row in sorted(turn_rows)]
        violations = list(find_violations(turns))
        cost, audit, result = find_best_repair(turns, violations)
        report = (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(violations.count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(turns)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, result)).encode()).hexdigest(),
        )
        yield report, [(conv_id, i, *turn) for i, turn in enumerate(result)]


def random_turns(rng, conv_id, count):
    for i in range(count):
        expected_role = ("user", "assistant")[i % 2]
        role = rng.choice(
            [expected_role] * 5 + ["user", "assistant", "system", "tool", "", None]
        )
        text = f"t{rng.randrange(4 * count)}{rng.choice(['.', '?', '! ', '', ','])}"
        text = rng.choice([text] * 12 + ["", " \x0b\n", None, "\xa0"])
        yield conv_id, rng.choice([2 * i] * 12 + [2 * i - 2, None]), role, text


def test_short_patterns_get_minimum_cost_edits_with_lexicographic_tiebreak():
    for size in range(5):
        for letters in product("suaxSUA-", repeat=size):
            violations = [
                "truncated" if c.isupper() else {"-": "blank"}.get(c) for c in letters
            ]
            expected = find_best_repair(
                [(letter.lower(), "") for letter in letters], violations
            )
            assert cheapest_edits("".join(letters))[:2] == expected[:2]


@pytest.mark.parametrize(
    ("session", "block_turns"), [("spark", 32), ("large_spark", 3)]
)
def test_reports_and_repairs_match_brute_force_across_block_sizes(
    request, session, block_turns
):
    rng = random.Random(0)
    sizes = [*(rng.randint(1, 12) for _ in range(120)), 33, 64, 500]
    rows = [
        row
        for conv_id, size in enumerate(sizes)
        for row in random_turns(rng, conv_id, size)
    ]
    rows += [(-1, 7, "user", "Again.")] * 100 + [(-2, i, "user", "") for i in range(70)]
    rows += [(-3, i, "system", "Late." * (i == 40)) for i in range(70)]
    rng.shuffle(rows)
    repair = ConversationRepair(
        create_df(request.getfixturevalue(session), rows, SCHEMA), block_turns
    )
    reports, repaired = zip(*brute_force(rows))
    assert sorted(map(tuple, repair.report().collect())) == sorted(reports)
    assert sorted(map(tuple, repair.repaired().collect())) == sorted(sum(repaired, []))


def test_edits_include_the_affected_turn(spark):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hi."),
        ("user", " "),
        ("user", "Why"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate([*turns, ("tool", "So.")])]
    edits = (
        ConversationRepair(create_df(spark, rows, SCHEMA))
        .edits()
        .orderBy("block", "step")
    )
    assert [row[3:] for row in edits.collect()] == [
        ("K", 0, None, "system", "system", "Be brief."),
        ("I", None, None, None, "user", ""),
        ("K", 1, None, "assistant", "assistant", "Hi."),
        ("D", 2, "blank", "user", None, None),
        ("K", 3, "truncated", "user", "user", "Why"),
        ("R", 4, None, "tool", "assistant", "So."),
    ]


def test_edge_case_turns_and_empty_conversations(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 0, "user", long_text),
        (1, 1, "user", long_text),
        (1, 2, "user", long_text + "!"),
    ]
    rows += [
        (None, 0, "user", "Lost."),
        (2, None, None, None),
        (3, 2**62, "system", "Alone."),
    ]
    repair = ConversationRepair(add_conflicting_columns(create_df(spark, rows, SCHEMA)))
    expected = [report for report, _ in brute_force(rows)]
    assert sorted(map(tuple, repair.report().collect())) == expected
    empty_repair = ConversationRepair(create_df(spark, [], SCHEMA))
    assert empty_repair.report().count() == empty_repair.repaired().count() == 0
    reports = empty_repair.report(
        create_df(spark, [(9,), (9,)], "conv_id long")
    ).collect()
    assert reports == [(9, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]


def test_sample_conversations_match_brute_force(spark, medium):
    rows = [tuple(row.values()) for row in medium.conversations]
    expected = sorted(turn for _, turns in brute_force(rows) for turn in turns)
    assert (
        sorted(queries.repaired_conversations(spark, medium.folder).collect())
        == expected
    )
