"""Tests for linking replies to their parent messages by quoted text. All messages are synthetic."""

import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from riglake.llm.quotes import strip_quoted_lines, extract_passages
from riglake.llm.threads import group_into_chats, link_replies
from riglake.operators.rows import create_local_df
from tests.llm.corpus import random_text
from tests.support import collect_dicts, collect_tuples


def make_messages_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).withColumn("id", lit("clash"))


def quote_message(text: str) -> str:
    return "Someone wrote:\n" + textwrap.indent(text, "> ", lambda _: True)


def test_parses_quote_levels_and_strips_quoted_lines():
    text = "Hello.\n\nOn Monday, Kim wrote:\n\n> Lee a écrit :\n> > Old  WORDS,\n>> here.\n"
    text += "> Newer.\nYes.\n> More.\nNo: 2 > 1"
    assert strip_quoted_lines(text) == "Hello.\nYes.\nNo: 2 > 1"
    assert (
        strip_quoted_lines("As Kim wrote:\n\nnothing\n") == "As Kim wrote:\n\nnothing\n"
    )
    assert extract_passages("old words here")[0]._replace(level=2) in extract_passages(
        text
    )


def test_passages_use_only_alphanumeric_characters():
    assert extract_passages("« Été 2 » — naïve_cœur…") == extract_passages(
        "ÉTÉ2 naïve, cœur"
    )
    assert sorted(
        passage.weight for passage in extract_passages("One. . Three!\tÉté。 1.5")
    ) == [2, 3, 3, 5, 13]
    assert extract_passages("— ... _") == []


@pytest.mark.parametrize("block_messages", [4, 1000])
def test_reconstructs_reply_trees_from_quotes(spark, block_messages):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in enumerate([1, 2, 7, 60]):
        parents = [
            None,
            *(
                rng.choice([turn - 1, turn - 1, 0, rng.randrange(turn), None])
                for turn in range(1, size)
            ),
        ]
        bodies = [
            f"{random_text((conv_id, turn), 12)}. Thanks a lot to all."
            for turn in range(size)
        ]
        for turn, parent in enumerate(parents):
            nested_quote = (
                ""
                if parent is None or parents[parent] is None
                else quote_message(bodies[parents[parent]]) + "\n"
            )
            quote = (
                ""
                if parent is None
                else quote_message(nested_quote + textwrap.fill(bodies[parent], 30))
                + "\n\n"
            )
            rows.append((conv_id, turn, "user", quote + bodies[turn]))
        stack = [(turn, 0) for turn in reversed(range(size)) if parents[turn] is None]
        offset = len(expected)
        while stack:
            turn, depth = stack.pop()
            expected.append(
                (
                    conv_id,
                    len(expected) - offset,
                    depth,
                    turn,
                    parents[turn],
                    "user",
                    bodies[turn],
                )
            )
            stack += [
                (reply, depth + 1)
                for reply in reversed(range(size))
                if parents[reply] == turn
            ]

    linked_df = link_replies(
        make_messages_df(spark, rng.sample(rows, len(rows))),
        block_messages=block_messages,
    )
    assert collect_tuples(linked_df) == expected
    chats = sorted(
        collect_dicts(group_into_chats(linked_df, max_messages=25)),
        key=lambda chat: (chat["conv_id"], chat["part"]),
    )
    assert [len(chat["messages"]) for chat in chats] == [1, 2, 7, 25, 25, 10]
    assert [message["text"] for chat in chats for message in chat["messages"]] == [
        row[-1] for row in expected
    ]


def test_links_deep_and_wide_threads_across_blocks(spark):
    size = 3000
    parent_fns = {0: lambda turn: turn - 1, 1: lambda turn: 0}
    rows = [
        (
            conv_id,
            turn,
            "user",
            f"> message number {get_parent(turn)}\nmessage number {turn}",
        )
        for conv_id, get_parent in parent_fns.items()
        for turn in range(size)
    ]
    expected_deep = [
        (0, turn, turn, turn, turn - 1 if turn else None) for turn in range(size)
    ]
    expected_wide = [
        (1, turn, turn, min(turn, 1), 0 if turn else None) for turn in range(size)
    ]
    linked_df = link_replies(make_messages_df(spark, rows), block_messages=256)
    assert (
        collect_tuples(linked_df, "conv_id", "turn", "position", "depth", "reply_to")
        == expected_deep + expected_wide
    )


def test_long_shared_signature_does_not_link_reply_to_first_occurrence(spark):
    signature = "Kind regards from the whole capture team in Lyon"
    originals = [
        f"{body}\n{signature}"
        for body in (
            "When shall we meet?",
            "Any day.",
            "Tuesday suits me.",
            "Not Friday.",
        )
    ]
    texts = [
        *originals,
        f"{quote_message(originals[2])}\nAgreed.",
        f"{quote_message(signature)}\nLikewise.",
    ]
    linked_df = link_replies(
        make_messages_df(
            spark, [(1, turn, "user", text) for turn, text in enumerate(texts)]
        )
    )
    assert collect_tuples(
        linked_df.filter("reply_to IS NOT NULL"), "turn", "reply_to"
    ) == [(4, 2), (5, 3)]


def parent_by_brute_force(text: str, earlier_texts: list[str]) -> int | None:
    unquoted_digests = [
        {passage.digest for passage in extract_passages(other) if not passage.level}
        for other in earlier_texts
    ]
    for level in (1, 2):
        quoted = [
            passage for passage in extract_passages(text) if passage.level == level
        ]
        weights = [
            sum(passage.weight for passage in quoted if passage.digest in digests)
            for digests in unquoted_digests
        ]
        if max(weights, default=0) >= 8:
            return max(
                range(len(unquoted_digests)), key=lambda turn: (weights[turn], turn)
            )
    return None


def test_reply_links_match_brute_force_with_repeated_lines(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, pool_size in enumerate([5, 12, 150]):
        line_pool = [f"stock line {i} {'x' * (i % 3)}" for i in range(pool_size)]
        texts = [
            "\n".join(
                prefix + line
                for prefix in (">> ", "> ", "")
                for line in rng.sample(line_pool, rng.randint(0, 5))
            )
            for _ in range(70)
        ]
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
        expected += [
            (conv_id, turn, parent_by_brute_force(text, texts[:turn]))
            for turn, text in enumerate(texts)
        ]
    assert (
        collect_tuples(
            link_replies(make_messages_df(spark, rows), block_messages=32),
            "conv_id",
            "turn",
            "reply_to",
        )
        == expected
    )


def test_short_quote_must_match_full_line_of_exactly_one_earlier_message(spark):
    cases = [
        ("When shall we meet?", None),
        ("> When shall we meet?\nNoon.", 0),
        ("> > When shall we meet?\n> Noon.\nFine. See you there.", 1),
        ("> Fine.\nThat was only part of a line.", None),
        ("> From elsewhere. Noon. Or later.\nSo is this.", None),
        ("> Noon.\nNoon!", 1),
        ("> Noon.\nTwo have said so by now.", None),
    ]
    linked_df = link_replies(
        make_messages_df(
            spark, [(1, turn, "user", text) for turn, (text, _) in enumerate(cases)]
        )
    )
    assert collect_tuples(linked_df, "turn", "reply_to") == [
        (turn, parent) for turn, (_, parent) in enumerate(cases)
    ]


def test_handles_nulls_duplicates_long_text_and_unmatched_quotes(spark):
    long_text = random_text("long", 200_000)
    rows = [
        (None, 0, None, long_text),
        (None, None, "user", f"> {long_text}\nSeen."),
        (1, 0, "user", "> Said only afterwards.\nEarly."),
        (1, 1, "user", "Said only afterwards."),
        (1, 1, "user", "Said only afterwards."),
        (2, 0, "user", None),
        (2, 1, "user", "> Said only afterwards."),
    ]
    assert collect_tuples(
        link_replies(make_messages_df(spark, rows)),
        "conv_id",
        "position",
        "reply_to",
        "text",
    ) == [
        (1, 0, None, "Early."),
        (1, 1, None, "Said only afterwards."),
        (2, 0, None, ""),
        (2, 1, None, ""),
        (None, 0, None, long_text),
        (None, 1, 0, "Seen."),
    ]


def test_empty_input_produces_no_chats(spark):
    assert (
        collect_dicts(group_into_chats(link_replies(make_messages_df(spark, [])))) == []
    )
