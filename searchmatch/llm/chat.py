"""Formats conversations as training examples, one for each reply of the assistant.

A conversation is written once, its turns one after another. An example is a reply together with the
length of the text before it: the prefix of that many characters is its context, which carries no
loss, and only the reply is trained on. So a conversation of any number of turns stays as long as its
texts, although each reply has all preceding turns as context.

A turn reads <|turn|>role<|says|>text<|end|>. Control strings of this template and of other common
ones are broken up inside roles and texts by a backslash after their first character, and those that
already hold backslashes there get one more; reading takes one away, so every text comes back.

Turns are ordered by number, then role and text; repeated rows are repeated turns. Null roles and
texts count as empty, and rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: After an opening character: the rest of <|..., <s>, </s>, [INST] and [/INST].
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted``, and ``replies`` with context_chars and reply."""
    opening = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    written = turns.select("conv_id", "turn", "role", "text", opening.alias("opening"), escape(F.col("text")).alias("said"))
    length = F.length("opening") + F.length("said") + len(END)
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.select("conv_id", "role", "opening", "said", F.coalesce(F.sum(length).over(before), F.lit(0)).alias("at"))
    ordered = F.array_sort(F.collect_list(F.struct("at", "role", "opening", "said")))
    replies = F.filter("turns", lambda t: t["role"] == "assistant")
    return (
        placed.groupBy("conv_id")
        .agg(ordered.alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.transform("turns", lambda t: F.concat(t["opening"], t["said"], F.lit(END))), "").alias("formatted"),
            F.transform(
                replies, lambda t: F.struct((t["at"] + F.length(t["opening"])).alias("context_chars"), t["said"].alias("reply"))
            ).alias("replies"),
        )
    )


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per reply: conv_id, context_chars and the reply, the only part under the loss."""
    return conversations.select("conv_id", F.inline("replies"))


def example_texts(conversations: DataFrame) -> DataFrame:
    """Examples written out in full: conv_id, context, reply. Each context repeats all turns before it."""
    context = F.expr("substring(formatted, 1, context_chars)")
    return conversations.select("conv_id", "formatted", F.inline("replies")).select("conv_id", context.alias("context"), "reply")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    parts = F.split(formatted, r"<\|end\|>")
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.split(F.substr(p, F.lit(len(TURN) + 1)), r"<\|says\|>"))
    return F.transform(turns, lambda t: F.struct(unescape(t[0]).alias("role"), unescape(t[1]).alias("text")))
