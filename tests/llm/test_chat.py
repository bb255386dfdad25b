"""Tests for conversation snapshot deduplication and chat formatting. All turns are synthetic."""

import random

import duckdb

from placekit.llm import queries, sql
from placekit.llm.chat import Template, format_chats
from tests.llm.support import get_executed_plan, create_df, add_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = Template("[", "]", ";")


def test_removes_duplicate_and_prefix_conversations(either_spark):
    rng = random.Random(0)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [rng.choices(turns, k=rng.randint(1, 5)) for _ in range(150)]
    chats += [turns * 20, (turns * 20)[:59]]
    rows = [
        (n, n + 2 * i, *turn)
        for n, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = {
        (chats.index(chat), start // 25): "".join(
            f"[{r}]{t};" for r, t in chat[start : start + 25]
        )
        for chat in chats
        if not any(other[: len(chat)] == chat != other for other in chats)
        for start in range(0, len(chat), 25)
    }
    actual = format_chats(
        create_df(either_spark, rows, SCHEMA), PLAIN_TEMPLATE, part_turns=25
    ).collect()
    assert sorted(((row.conv_id, row.part), row.text) for row in actual) == sorted(
        expected.items()
    )


def test_long_conversation_is_formatted_as_a_single_row(spark):
    rows = [(1, i, "user", str(i)) for i in range(1030)]
    (actual,) = format_chats(create_df(spark, rows, SCHEMA), PLAIN_TEMPLATE).collect()
    assert actual.text == "".join(f"[user]{i};" for i in range(1030))


def test_edge_case_turns_and_trained_spans(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (1, None, "assistant", "ok"),
    ]
    rows += [
        (2, 5, "user", long_text),
        (3, 0, "user", long_text + "!"),
        (None, 0, "user", "lost"),
    ]
    rows += [(4, 0, None, None), (5, 0, "", ""), (6, 0, "ab", "c"), (7, 0, "a", "bc")]
    rows += [(8, 0, "x", "1"), (8, 0, "x", "2"), (9, 0, "x", "2"), (9, 0, "x", "1")]
    formatted = format_chats(
        add_conflicting_columns(create_df(spark, rows, SCHEMA)), PLAIN_TEMPLATE
    )
    actual = {row.conv_id: row for row in formatted.collect()}
    assert {id_: row.turns for id_, row in actual.items()} == {
        1: 2,
        3: 1,
        4: 1,
        6: 1,
        7: 1,
        8: 2,
    }
    assert (
        actual[1].text == f"[user]{long_text};[assistant]ok;"
        and actual[4].text == "[];"
    )
    assert [actual[1].text[start:end] for start, end in actual[1].trained_spans] == [
        "ok;"
    ]
    assert format_chats(create_df(spark, [], SCHEMA)).count() == 0


def test_query_matches_reference_sql_without_python_udfs(spark, medium):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium.folder}/conversations.parquet").create_view(
        "conversations"
    )
    actual = queries.chat_formatting(spark, medium.folder).select(
        "conv_id", "turns", "text"
    )
    assert sorted(actual.collect()) == sorted(
        connection.sql(sql.MAXIMAL_CONVERSATIONS).fetchall()
    )
    assert "Python" not in get_executed_plan(
        actual
    ) and "Arrow" not in get_executed_plan(actual)
