"""All messages and people in these tests are fictional."""

from collections import defaultdict

import pytest

from orbitherm.llm.quotations import conversations
from orbitherm.llm.quote_levels import Passage, parse_message
from orbitherm.llm.reply_order import with_reply_order
from orbitherm.sources.literal import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import collect_sorted_tuples


def messages(spark, rows):
    return create_literal_df(
        spark, rows, "thread string, sequence bigint, role string, text string"
    )


def test_parses_quote_levels_attributions_and_unquoted_text():
    parsed = parse_message(
        "Bo wrote:\r\n> Ann wrote:\n>\n> > Is it\n>> raining?\n>\n> It is.\n\nTake a coat.\n"
        "> And cold.\nAnd a hat: 2 > 1.\nAs I wrote:"
    )
    assert parsed.own_text == "Take a coat.\n\nAnd a hat: 2 > 1.\nAs I wrote:"
    assert parsed.quoted == [
        Passage.of("is it raining", 2),
        Passage.of("IT IS!", 1),
        Passage.of("and, cold", 1),
    ]


def test_each_line_is_hashed_with_or_without_terminal_punctuation():
    for lines in (
        ["Bring tea.", "Bring cups!\r", "And jam"],
        ["Bring tea", "and cups.", "Or jam"],
    ):
        sentence_hashes = parse_message("\n".join(lines)).own_sentences
        assert all(Passage.of(line).hash in sentence_hashes for line in lines)


def test_texts_without_quotes_are_unchanged():
    for text in filter(None, EDGE_CASE_TEXTS):
        assert (parse_message(text).own_text, parse_message(text).quoted) == (text, [])


def test_replies_are_threaded_under_quoted_messages(spark):
    rows = [
        ("t", 1, "ann", "Where shall we meet? Any day suits me."),
        ("t", 2, "bo", "Who has the key? Thanks."),
        ("t", 3, "cy", "> where shall\n> we meet?\nAt the mill. Thanks."),
        ("t", 4, "di", "Friday.\n\nAnn wrote:\n> Any day suits me."),
        ("t", 5, "ann", "> > Where shall we meet?\n> At the mill. Thanks.\n\nToo far."),
        (
            "t",
            6,
            "bo",
            "> > Who has the key?\n> This one was never archived. Thanks.\nFound it.",
        ),
        ("u", 7, "ed", "> Where shall we meet?\nAnother thread."),
        ("t", 0, "flo", "> Too far.\nBefore it was said."),
    ]
    result_df = conversations(with_clashing_columns(messages(spark, rows)))
    assert collect_sorted_tuples(result_df) == [
        ("t", 0, 0, 0, 0, None, "flo", "Before it was said.", 1, 0),
        ("t", 1, 0, 0, 1, None, "ann", "Where shall we meet? Any day suits me.", 0, 0),
        ("t", 1, 1, 1, 3, 1, "cy", "At the mill. Thanks.", 1, 1),
        ("t", 1, 2, 2, 5, 3, "ann", "Too far.", 2, 2),
        ("t", 1, 3, 1, 4, 1, "di", "Friday.", 1, 1),
        ("t", 2, 0, 0, 2, None, "bo", "Who has the key? Thanks.", 0, 0),
        ("t", 2, 1, 1, 6, 2, "bo", "Found it.", 2, 1),
        ("u", 7, 0, 0, 7, None, "ed", "Another thread.", 1, 0),
    ]


def test_full_quotes_match_by_passage_and_partial_quotes_by_sentence(
    spark, no_broadcast
):
    partial_quote_row = (
        None,
        6,
        "flo",
        "> It is locked.\n>\n> Never said.\n\nUse the window.",
    )
    rows = [
        (None, 1, "ann", "Thanks."),
        (None, 2, "bo", "See you."),
        (None, 3, "cy", "Thanks. See you."),
        (None, 4, "di", "> Thanks. See\n> you.\n\nBye."),
        (None, 5, "ed", "I tried the door. It is locked."),
        partial_quote_row,
        partial_quote_row,
    ]
    replies_df = conversations(messages(spark, rows)).filter("n_quoted > 0")
    actual = collect_sorted_tuples(
        replies_df, "sequence", "reply_to", "n_quoted", "n_linked"
    )
    assert actual == [(4, 3, 1, 1), (6, 5, 2, 1)]


def test_nulls_ties_duplicates_and_long_texts(spark, rng):
    long_text = generate_text(rng, 100_000)
    rows = [
        (None, None, None, long_text),
        (None, 1, "a", f"> {long_text}\nShort."),
        (None, 1, "a", f"> {long_text}\nShort."),
        (None, 2, "a", None),
        (None, 2, "b", "> Short."),
    ]
    result_df = conversations(messages(spark, rows))
    assert collect_sorted_tuples(
        result_df, "sequence", "role", "depth", "length(text)"
    ) == [
        (None, None, 0, len(long_text)),
        (1, "a", 1, 6),
        (2, "a", 0, 0),
        (2, "b", 2, 0),
    ]
    assert collect_sorted_tuples(conversations(messages(spark, []))) == []


@pytest.mark.parametrize("block_steps", [1, 37, 10_000])
def test_reply_order_of_deep_wide_and_random_trees(spark, rng, block_steps):
    parents = {n: n - 1 if n else None for n in range(100)}
    parents |= {n: 50 for n in range(100, 400)}
    parents |= {
        n: rng.choice([None, *range(max(400, n - 20), n)]) for n in range(400, 700)
    }
    children = defaultdict(list)
    for node, parent in parents.items():
        children[parent].append(node)

    def traverse_preorder(node: int, depth: int):
        yield node, depth
        for child in children[node]:
            yield from traverse_preorder(child, depth + 1)

    expected = [
        (node, parents[node], root, position, depth)
        for root in children[None]
        for position, (node, depth) in enumerate(traverse_preorder(root, 0))
    ]
    tree_df = create_literal_df(
        spark, list(parents.items()), "node bigint, parent bigint"
    )
    assert collect_sorted_tuples(with_reply_order(tree_df, block_steps)) == sorted(
        expected
    )
