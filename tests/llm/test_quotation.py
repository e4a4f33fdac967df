"""Tests for reconstructing conversations from quoted text. All messages are synthetic."""

import random
import textwrap
from collections import Counter

from pyspark.sql import functions as F

from pagemill.llm.quotation import format_chat_turn, link_quotations
from pagemill.llm.quote_levels import Message
from tests.llm.texts import prose
from tests.support.rows import assert_same_rows

MESSAGE_SCHEMA = (
    "message_id long, channel string, sent_at long, role string, text string"
)
CODE_MESSAGE = "Try this:\n>>> print(1)\n1\n>>>\n>= 5 is needed\n"


def quote_message(text):
    return "Ann wrote:\n" + textwrap.indent(text, "> ", lambda line: True)


def test_parses_quote_levels_in_interleaved_reply():
    text = "On Monday, Bo wrote:\r\n> Ann wrote:\n> > Lunch?\n>Yes.\nGood.\n> At one?\nI wrote:\nno"
    expected = [
        (2, "lunch?"),
        (1, "yes."),
        (0, "good."),
        (1, "at one?"),
        (0, "i wrote: no"),
    ]
    assert Message(text).passages == expected
    assert Message(text).without_quotes() == "Good.\nI wrote:\nno"
    assert Message(text).without_quotes({3}) == "Good.\n> At one?\nI wrote:\nno"


def test_keeps_entire_line_if_any_passage_is_unlinked():
    message = Message(
        "Ann wrote:\n\n> One. Two\n> halves. Three.\n>\n> Four.\n>\nFine."
    )
    assert (
        message.without_quotes({1})
        == "Ann wrote:\n\n> One. Two\n> halves. Three.\nFine."
    )
    assert message.without_quotes() == "Fine."


def reference_quote_links(messages):
    """Yield (ID, parent ID, quote level, text) for messages given as (level, sentence) lists."""

    def get_reply_context(message, level):
        return next(
            (sentence for quote_level, sentence in message if quote_level == level + 1),
            None,
        )

    for message_id, message in enumerate(messages):
        matched_chars, total_chars, retained_lines = Counter(), Counter(), []
        for level, sentence in message:
            source_ids = [
                n for n in range(message_id) if level and (0, sentence) in messages[n]
            ]
            context = get_reply_context(message, level)
            context_matches = [
                n
                for n in source_ids
                if context and get_reply_context(messages[n], 0) == context
            ]
            total_chars[level] += len(sentence)
            if source_ids:
                matched_chars[level, max(context_matches or source_ids)] += len(
                    sentence
                )
            else:
                retained_lines.append("> " * level + sentence)
        candidates = [
            (-lvl, n, src, lvl)
            for (lvl, src), n in matched_chars.items()
            if 2 * n >= total_chars[lvl]
        ]
        yield message_id, *max(candidates, default=(None,) * 4)[2:], "\n".join(
            retained_lines
        )


def test_links_match_reference_for_frequently_repeated_sentences(spark):
    rng = random.Random(1)
    sentences = ["Yes."] * 20 + [f"Point {n}{'!' * (1 + n % 3)}" for n in range(60)]
    messages = [
        [(rng.randrange(4), rng.choice(sentences)) for _ in range(rng.randrange(6))]
        for _ in range(300)
    ]
    rows = [
        (
            n,
            "a",
            n // 3,
            "user",
            "\n".join("> " * level + sentence for level, sentence in message),
        )
        for n, message in enumerate(messages)
    ]
    linked_df = link_quotations(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    actual = linked_df.select("message_id", "parent_id", "quote_level", "text")
    assert_same_rows(actual, reference_quote_links(messages))


def test_reconstructs_random_reply_trees(spark):
    rng = random.Random(1)
    rows, expected, bodies, positions = [], [], [], []
    for index in range(120):
        new_text = f"Note {index} " + " ".join(prose(index, 25).split())
        parent = rng.randrange(index) if index % 10 else None
        body = (
            new_text
            if parent is None
            else f"{new_text}\n\n{quote_message(bodies[parent])}"
        )
        root, depth = (
            (index, 0)
            if parent is None
            else (positions[parent][0], positions[parent][1] + 1)
        )
        # Replies quote this text re-wrapped and uppercased.
        bodies.append(
            body.replace(
                new_text, textwrap.fill(new_text.upper(), 30, break_long_words=False)
            )
        )
        positions.append((root, depth))
        rows.append((-index, None, index, "user", body))
        expected.append(
            (-root, -index, None if parent is None else -parent, depth, new_text)
        )
    result = link_quotations(
        spark.createDataFrame(rows + rows[:7], MESSAGE_SCHEMA)
    ).collect()
    actual = [
        (r.conversation_id, r.message_id, r.parent_id, r.depth, r.text) for r in result
    ]
    assert_same_rows(actual, expected)
    turns = {row.message_id: row.turn for row in result}
    assert all(row.turn > turns.get(row.parent_id, -1) for row in result)
    assert len({(row.conversation_id, row.turn) for row in result}) == len(rows)


def test_thread_edge_cases(spark):
    long_text = prose(1, 20_000).strip()
    rows = [
        (1, "a", 1, "user", "Is it red? Is it round?"),
        (2, "a", 1, "user", "Is it blue?"),
        (3, "a", 2, "assistant", "> Is it round?\nYes."),
        (4, "a", 2, "assistant", "> Is it blue?\nYes."),
        (5, "a", 3, "user", ">> Is it blue?\n> Yes.\nThe second yes."),
        (6, "a", 3, None, ">> Is it blue?\n> This message was lost.\nAn ancestor."),
        (7, "b", 3, "user", "> Is it blue?\nAnother channel."),
        (8, "a", None, "user", "> Is it blue?\nToo early."),
        (9, "a", 4, "user", None),
        (10, "a", 4, "user", long_text),
        (11, "a", 4, "user", quote_message(long_text)),
        (None, "a", 0, "user", "Is it blue?"),
        (12, "a", 5, "user", CODE_MESSAGE),
        (13, "a", 5, "user", "> Yes.\nThe later yes."),
        (14, "a", 6, None, "> An ancestor.\n> Is it round?\nA tie."),
    ]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
        "depth", F.lit("x")
    )
    linked_df = link_quotations(messages)
    assert_same_rows(
        linked_df.select(
            "message_id", "parent_id", "quote_level", "conversation_id", "turn", "text"
        ),
        [
            (1, None, None, 1, 0, "Is it red? Is it round?"),
            (3, 1, 1, 1, 1, "Yes."),
            (2, None, None, 2, 0, "Is it blue?"),
            (4, 2, 1, 2, 1, "Yes."),
            (6, 2, 2, 2, 2, "> This message was lost.\nAn ancestor."),
            (5, 4, 1, 2, 3, "The second yes."),
            (7, None, None, 7, 0, "> Is it blue?\nAnother channel."),
            (8, None, None, 8, 0, "> Is it blue?\nToo early."),
            (9, None, None, 9, 0, ""),
            (10, None, None, 10, 0, long_text),
            (11, 10, 1, 10, 1, ""),
            (12, None, None, 12, 0, CODE_MESSAGE),
            (13, 4, 1, 2, 4, "The later yes."),
            (14, 6, 1, 2, 5, "A tie."),
        ],
    )
    formatted_df = linked_df.filter("message_id = 14").select(format_chat_turn())
    assert_same_rows(formatted_df, [("<|im_start|>user\nA tie.<|im_end|>\n",)])


def test_empty_input_returns_no_rows(spark):
    assert link_quotations(spark.createDataFrame([], MESSAGE_SCHEMA)).collect() == []
