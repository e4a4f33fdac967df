"""Reconstruct conversation threads from the text that replies quote (see `quote_levels`).

Each passage is hashed on its own and, if the message includes the passage it replies to, again with
that context. The contextual hash disambiguates common short replies such as "Yes." An as-of join
then matches each quoted hash to the latest earlier message that contains it as original text.
"""

from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.llm.batches import make_text_udf, sanitise_text, expand_struct
from pagemill.llm.quote_levels import Message
from pagemill.operators.graphs import find_roots
from pagemill.operators.sequences import GroupOrder
from pagemill.workspace import materialize_and_clean_up, materialize

_QUOTE_SCHEMA = (
    "hash:long, in_context:boolean, passage:int, level:int, size:int, level_size:int"
)
_PARSED_SCHEMA = f"bare string, says array<long>, quotes array<struct<{_QUOTE_SCHEMA}>>"


def link_quotations(messages: DataFrame, min_percent: int = 50) -> DataFrame:
    """Thread messages into conversations and strip their quoted text.

    Each message has a `message_id`, a `channel` within which it can be quoted, a sortable `sent_at`,
    a `role` and a `text`. A quoted passage is matched to the latest earlier message in the channel
    that contains it unquoted in the same context, falling back to any context. A line is removed only
    if all its passages are matched, so code prompts and external quotes are preserved.

    A message's parent is the source of the largest share of its shallowest quote level, provided that
    share is at least `min_percent`; ties go to the later message. If none qualifies, a deeper level
    links it to an ancestor.

    Each message gets `parent_id` and `quote_level` (null for a root), the `conversation_id` of its
    root, its `depth`, and a zero-based `turn` that orders the conversation by depth, time and id. A
    null `sent_at` sorts first, null channels count as one channel, and rows with a null id are
    dropped. Duplicate ids keep the first row ordered by `sent_at`, `channel`, `role` and `text`.
    """
    content = F.min(F.struct("sent_at", "channel", "role", "text")).alias("content")
    deduplicated = (
        messages.dropna(subset="message_id").groupBy("message_id").agg(content)
    )
    parse_udf = make_text_udf(_parse_messages, _PARSED_SCHEMA)
    strip_udf = make_text_udf(_strip_quotes, "text string")

    def build_conversations() -> DataFrame:
        flattened = deduplicated.select("message_id", "content.*")
        parsed = materialize(
            expand_struct(flattened, parse_udf(sanitise_text(), F.xxhash64("channel")))
        )
        links = materialize(_link_to_parents(_find_originals(parsed), min_percent))
        parents = links.dropna(subset="parent_id").drop("unlinked")
        roots = find_roots(
            parents.selectExpr("message_id AS node", "parent_id AS parent")
        )
        threaded = (
            parsed.select("message_id", "sent_at")
            .join(parents, "message_id", "left")
            .join(roots.withColumnRenamed("node", "message_id"), "message_id", "left")
            .withColumns(
                {
                    "root": F.coalesce("root", "message_id"),
                    "depth": F.zeroifnull("depth"),
                }
            )
        )
        turn_order = GroupOrder(["root"], ["depth", "sent_at", "message_id"])
        numbered = turn_order.position(materialize(threaded), "position").drop(
            "sent_at"
        )
        unmatched = materialize(
            links.filter("size(unlinked) > 0").select("message_id", "unlinked")
        )
        partially_stripped = parsed.join(unmatched, "message_id").select(
            "message_id",
            strip_udf(sanitise_text(), "unlinked")["text"].alias("partly_bare"),
        )
        joined = parsed.join(numbered, "message_id").join(
            partially_stripped, "message_id", "left"
        )
        return joined.selectExpr(
            "root AS conversation_id",
            "position - 1 AS turn",
            *("message_id", "parent_id", "quote_level", "depth", "channel", "role"),
            "coalesce(partly_bare, bare) AS text",
        )

    return materialize_and_clean_up(messages.sparkSession, build_conversations)


def format_chat_turn(role: str = "role", text: str = "text") -> Column:
    """Format a message as ChatML. A null role defaults to `user`."""
    speaker = F.coalesce(role, F.lit("user"))
    return F.format_string(
        "<|im_start|>%s\n%s<|im_end|>\n", speaker, sanitise_text(text)
    )


def _find_originals(parsed: DataFrame) -> DataFrame:
    """Match each quoted hash to its `original` message, if any. Skewed hashes are sorted in slices."""
    message = F.struct("sent_at", "message_id").alias("message")
    authored = parsed.select(
        message, F.lit(True).alias("is_said"), F.explode("says").alias("hash")
    )
    quoted = parsed.select(message, F.lit(False).alias("is_said"), F.inline("quotes"))
    occurrences = quoted.unionByName(authored, allowMissingColumns=True)
    time_order = GroupOrder(["hash"], ["message", "is_said"])
    joined = time_order.latest(
        occurrences, F.when(F.col("is_said"), F.col("message")), "original"
    )
    return joined.filter("NOT is_said").withColumn(
        "message_id", F.col("message.message_id")
    )


def _link_to_parents(quotes: DataFrame, min_percent: int) -> DataFrame:
    """Return each quoting message's `parent_id`, `quote_level` and `unlinked` passage indices."""
    original = F.col("original")
    best_match = F.max(
        F.when(original.isNotNull(), F.struct("in_context", "original"))
    )["original"]
    meets_threshold = original.isNotNull() & (
        100 * F.col("size") / F.col("level_size") >= min_percent
    )
    best_parent = F.max(
        F.when(meets_threshold, F.struct(-F.col("level"), "size", "original", "level"))
    )
    return (
        quotes.repartition("message_id")
        .groupBy("message_id", "level", "level_size", "passage", "size")
        .agg(best_match.alias("original"))
        .groupBy("message_id", "level", "level_size", "original")
        .agg(
            F.sum("size").alias("size"),
            F.collect_list(F.when(original.isNull(), F.col("passage"))).alias(
                "unlinked"
            ),
        )
        .groupBy("message_id")
        .agg(
            best_parent["original"]["message_id"].alias("parent_id"),
            best_parent["level"].alias("quote_level"),
            F.flatten(F.collect_list("unlinked")).alias("unlinked"),
        )
    )


def _parse_messages(texts: pa.Array, channels: pa.Array) -> list:
    return list(
        zip(*map(_describe, texts.to_pylist(), channels.to_pylist()), strict=True)
    )


def _describe(text: str, channel: int) -> tuple[str, list[int], list[tuple]]:
    """Parse one message into a row matching `_PARSED_SCHEMA`."""
    message = Message(text)
    context_hashes = {}
    level_sizes = Counter()
    for level, words in message.passages:
        if level not in level_sizes:
            context_hashes[level - 1] = _hash_words(words, channel)
        level_sizes[level] += len(words)
    authored_hashes, quotes = set(), []
    for passage_idx, (level, words) in enumerate(message.passages):
        for in_context, seed in ((False, channel), (True, context_hashes.get(level))):
            if seed is None:
                continue
            digest = _hash_words(words, seed)
            if level:
                quotes.append(
                    (
                        digest,
                        in_context,
                        passage_idx,
                        level,
                        len(words),
                        level_sizes[level],
                    )
                )
            else:
                authored_hashes.add(digest)
    return message.without_quotes(), sorted(authored_hashes), quotes


def _strip_quotes(texts: pa.Array, unlinked: pa.Array) -> tuple:
    rows = zip(texts.to_pylist(), unlinked.to_pylist(), strict=True)
    return ([Message(text).without_quotes(set(indices)) for text, indices in rows],)


def _hash_words(words: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(words.encode(), seed % 2**64) - 2**63
