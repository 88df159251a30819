"""Reconstruct clean conversations from messages that quote each other, as in email and forums.

Each message has a `thread` that scopes its quotes (a mailing list, board or topic), a `sequence`
for ordering (a number or timestamp), a `role` and a `text`. Each normalised quoted passage is
joined by hash to the earliest message in the thread that wrote it. Only unmatched passages, which
were trimmed or edited, fall back to a sentence-level join. Text repeated by a million messages
therefore still has a single source, and no thread is collected into one task. Quoted text is never
shuffled, and the author's own text is shuffled once.
"""

from pyspark.sql import DataFrame

from orbitherm.functions.sql import aliased_columns
from orbitherm.llm.joins import find_hot_keys, lookup, salted_join
from orbitherm.llm.quote_levels import ParsedMessage, parse_message
from orbitherm.llm.reply_order import with_reply_order
from orbitherm.llm.tasks import map_texts
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.storage import materialize

_PARSED_DDL = (
    "own_text string, own_passages array<bigint>, own_sentences array<bigint>,"
    " quoted array<struct<passage: int, level: int, hash: bigint, sentences: map<bigint, int>>>"
)


def conversations(messages_df: DataFrame) -> DataFrame:
    """Return one row per message, with its quotes removed and its position in its conversation.

    The columns are `thread`, `conversation` (the root message's sequence), `position` (depth-first
    pre-order), `depth`, `sequence`, `reply_to`, `role`, `text`, `n_quoted` (the number of quoted
    passages) and `n_linked` (the number traced to a source message).

    A message's parent is the source of its least nested traced passage; ties go to the latest
    source. A message with no traced passage starts a conversation. Duplicate rows are dropped. Null
    text is treated as empty, null threads form one thread, and null sequences sort first. Equal
    sequences are ordered by a hash.
    """
    parsed_df = materialize(_parse_messages(messages_df))
    link_aggs = aliased_columns(
        parent="(max(struct(-level, original)) FILTER (WHERE original IS NOT NULL)).original",
        n_quoted="bigint(size(collect_set(passage)))",
        n_linked="bigint(size(collect_set(passage) FILTER (WHERE original IS NOT NULL)))",
    )
    tree_df = (
        union_by_name([parsed_df.select("node"), _trace_quoted_passages(parsed_df)])
        .groupBy("node")
        .agg(*link_aggs)
    )
    texts_df = parsed_df.select("node", "role", "own_text").dropDuplicates(["node"])
    positions_df = with_reply_order(materialize(tree_df))
    return positions_df.join(texts_df, "node").selectExpr(
        "node.thread",
        "root.sequence AS conversation",
        "position",
        "depth",
        "node.sequence",
        "parent.sequence AS reply_to",
        "role",
        "own_text AS text",
        "n_quoted",
        "n_linked",
    )


def _parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each message into its own text, hashes and quotes. `node` is its ID and sort key."""

    def to_row(message: ParsedMessage) -> tuple:
        quoted = [
            (index, passage.level, passage.hash, list(passage.sentences.items()))
            for index, passage in enumerate(message.quoted)
        ]
        return message.own_text, message.own_passages, message.own_sentences, quoted

    def parse_block(texts: list[bytes]) -> list:
        return list(zip(*(to_row(parse_message(text.decode())) for text in texts)))

    node_expr = (
        "struct(thread, sequence, xxhash64(role, role IS NULL, text) AS digest) AS node"
    )
    return map_texts(
        messages_df.selectExpr(node_expr, "role", "text"), parse_block, _PARSED_DDL
    )


def _trace_quoted_passages(parsed_df: DataFrame) -> DataFrame:
    """Return each quoted passage's `node`, index, `level` and `original` (null if untraced).

    A passage with no exact match is traced if earlier messages wrote at least half of it. The
    latest of those is its source, since the others only happened to use some sentences first.
    """
    passage_cols = ["node", "passage", "level"]
    quoted_df = parsed_df.selectExpr("node", "inline(quoted)")
    passages_df = materialize(
        _with_source_messages(quoted_df, parsed_df, "own_passages").selectExpr(
            *passage_cols,
            "writer AS original",
            "if(writer IS NULL, sentences, NULL) AS sentences",
        )
    )
    unmatched_df = passages_df.filter("original IS NULL")
    sentences_df = unmatched_df.selectExpr(
        *passage_cols, "explode(sentences) AS (hash, size)"
    )
    original_expr = "if(2 * sum(size) FILTER (WHERE writer IS NOT NULL) >= sum(size), max(writer), NULL)"
    fallback_df = (
        _with_source_messages(
            sentences_df, _get_thread_messages(unmatched_df, parsed_df), "own_sentences"
        )
        .groupBy(*passage_cols)
        .agg(*aliased_columns(original=original_expr))
    )
    return union_by_name(
        [passages_df.filter("original IS NOT NULL").drop("sentences"), fallback_df]
    )


def _with_source_messages(
    quoted_df: DataFrame, messages_df: DataFrame, hashes_col: str
) -> DataFrame:
    """Add `writer`, the thread's first message to write the `hash`, if it precedes the quote."""
    join_key = "struct(node.thread, hash) AS wording"
    authored_df = messages_df.selectExpr("node", f"explode({hashes_col}) AS hash")
    quoted_df = quoted_df.selectExpr("*", join_key).drop("hash")
    sources_df = materialize(
        union_by_name(
            [
                authored_df.selectExpr(join_key, "node AS writer"),
                quoted_df.select("wording"),
            ]
        )
        .groupBy("wording")
        .agg(
            *aliased_columns(
                n_rows="count_if(writer IS NULL)", first_writer="min(writer)"
            )
        )
        .filter("n_rows > 0")
    )
    joined_df = salted_join(
        quoted_df,
        sources_df,
        "wording",
        find_hot_keys(sources_df, "wording"),
        "node, passage",
    )
    return joined_df.selectExpr(
        "*", "if(first_writer < node, first_writer, NULL) AS writer"
    )


def _get_thread_messages(passages_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return `node` and `own_sentences` for all messages whose thread appears in `passages_df`."""
    scope_expr = "struct(node.thread) AS scope"
    messages_df = parsed_df.selectExpr(scope_expr, "node", "own_sentences")
    threads_df = (
        union_by_name(
            [messages_df.select("scope"), passages_df.selectExpr(scope_expr, "passage")]
        )
        .groupBy("scope")
        .agg(
            *aliased_columns(
                n_rows="count_if(passage IS NULL)", n_passages="count(passage)"
            )
        )
        .filter("n_passages > 0")
    )
    return lookup(messages_df, materialize(threads_df), "scope", "node", "semi")
