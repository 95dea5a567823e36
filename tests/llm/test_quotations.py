"""Tests for linking quotes to their source messages and stripping them from the text. All messages are synthetic."""

import pytest

from filedocket.llm.quotations import build_dialogues, link_quotations, parse_message
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import create_df, to_row_multiset

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"

THREAD_ROWS = [
    (1, 10, "ann", "Shall we meet on Monday? The hall is free then."),
    (1, 11, "bo", "Ann wrote:\n> SHALL we meet\n> on monday?\n\nMonday suits me."),
    (1, 12, "cy", "Which hall?\n\n> The hall is free then."),
    (1, 13, "ann", "> > Shall we meet on Monday?\n> Monday suits me.\nGood."),
    (1, 14, "bo", "> Nobody said this.\nSee you."),
    (2, 0, "di", "> Monday suits me.\n> Said only later.\nWrong thread."),
    (2, 1, "ed", "Said only later."),
]


def test_replies_are_linked_by_quote_level_and_ordered_into_dialogues(spark):
    linked_df = link_quotations(create_df(spark, THREAD_ROWS[::-1], MESSAGES_SCHEMA))
    assert [row[3:] for row in linked_df.orderBy("conv_id", "turn").collect()] == [
        (THREAD_ROWS[0][3], 0, [], None, 0, 0, 2),
        ("Monday suits me.", 1, [(1, 0)], 0, 0, 1, 1),
        ("Which hall?", 2, [(1, 0)], 0, 2, 0, 0),
        ("Good.", 3, [(1, 1), (2, 0)], 1, 0, 2, 1),
        ("See you.", 4, [], 3, 0, 3, 0),
        ("Wrong thread.", 0, [], None, 0, 0, 1),
        ("Said only later.", 1, [], 0, 0, 1, 0),
    ]
    assert set(
        to_row_multiset(
            build_dialogues(
                linked_df.filter("conv_id = 1"), template="%s: %s|", part_messages=3
            )
        )
    ) == {
        (
            1,
            0,
            0,
            3,
            2,
            (10, 11, 13),
            f"ann: {THREAD_ROWS[0][3]}|bo: Monday suits me.|ann: Good.|",
        ),
        (1, 0, 1, 1, 0, (14,), "bo: See you.|"),
        (1, 2, 0, 2, 1, (10, 12), f"ann: {THREAD_ROWS[0][3]}|cy: Which hall?|"),
    }


def test_handles_nulls_ties_duplicates_and_long_inputs(at_scale):
    long_quote_reply = "> " + LONG_TEXT.replace("\n", "\n> ") + "\nToo long."
    edge_case_rows = [
        (None, 0, "a", LONG_TEXT),
        (None, 1, None, None),
        (None, 1, None, ""),
        (None, 1, "b", "tie"),
    ]
    long_conversation = [(7, turn, "user", "Same again.") for turn in range(20)]
    rows = [
        *edge_case_rows,
        (None, None, "c", long_quote_reply),
        *long_conversation,
        *long_conversation[:3],
    ]
    dialogues = build_dialogues(
        link_quotations(
            with_conflicting_columns(create_df(at_scale, rows, MESSAGES_SCHEMA))
        ),
        template="%s=%s;",
    )
    assert set(to_row_multiset(dialogues)) == {
        (None, 0, 0, 3, 0, (0, 1, 1), f"a={LONG_TEXT};b=tie;unknown=;"),
        (None, 3, 0, 2, 1, (0, None), f"a={LONG_TEXT};c=Too long.;"),
        (7, 0, 0, 20, 0, tuple(range(20)), "user=Same again.;" * 20),
    }


def test_message_with_many_replies_starts_each_dialogue(at_scale):
    question = (1, 0, "ann", "Who is coming?")
    answers = [
        (1, turn, "guest", f"> Who is coming?\nGuest {turn} is.")
        for turn in range(1, 201)
    ]
    linked_df = link_quotations(
        create_df(at_scale, [*[question] * 100, *answers], MESSAGES_SCHEMA)
    )
    assert linked_df.filter("n_replies > 0").select("turn", "n_replies").collect() == [
        (0, 200)
    ]
    transcripts = [
        row.transcript
        for row in build_dialogues(linked_df, template="%s=%s;")
        .orderBy("dialogue")
        .collect()
    ]
    assert transcripts == [
        f"ann=Who is coming?;guest=Guest {turn} is.;" for turn in range(1, 201)
    ]


@pytest.mark.parametrize(
    "text",
    ["", "\n a > b \n", "```\n>>> 1 + 1\n```", "This is what she wrote:\nnothing"],
)
def test_text_without_quotes_is_unchanged(text):
    unquoted_text, passages = parse_message(text)
    assert (unquoted_text, {level for level, _ in passages} - {0}) == (text, set())


def test_normalises_passages_and_strips_attributions_at_every_level():
    unquoted_text, passages = parse_message(
        "Bo wrote:\r\n\r\n> Ann wrote:\r\n>> Ｓtraße,  one. Two!\r\n> Yes\r\nNo"
    )
    assert (unquoted_text, passages) == (
        "No",
        [(0, "no"), (1, "yes"), (2, "strasse one"), (2, "strasse one two"), (2, "two")],
    )


def test_empty_input_returns_no_dialogues(spark):
    assert (
        build_dialogues(
            link_quotations(create_df(spark, [], MESSAGES_SCHEMA))
        ).collect()
        == []
    )
