"""Chat formatting by prefix-target expansion.

Each turn is written as ``### role: text</turn>``. Every assistant turn becomes an
example of its own: all turns before it are context and only the reply is trainable.
Turns after the last reply (or a conversation without one) end in an example with
nothing to train on, so that the examples hold every turn.

The strings that mark turns are escaped inside roles and texts, which
:func:`read_turns` undoes exactly.

Defined results: rows are read in order of ``turn`` (nulls first), then role and
text; repeated rows are turns of their own; null roles and texts are empty; rows
with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, NAMED = "### ", "</turn>", ": "

# Each marker and what stands for it inside a text. The backslash comes first.
ESCAPES = (("\\", "\\-"), ("###", "\\h"), (CLOSE, "\\e"), (NAMED, "\\n"))


def escape(text: Column, role: bool = False) -> Column:
    for plain, safe in ESCAPES if role else ESCAPES[:3]:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def format_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: ``conv_id``, ``example_no`` from 0, ``context``, ``reply``, ``is_last``.

    The text to train on is ``context`` followed by ``reply``; the loss covers
    ``reply`` alone, which is the escaped text of one assistant turn (the closing
    marker belongs to the template). ``reply`` is null in an example without one.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    written = whole.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == "assistant").alias("trains"),
                F.concat(F.lit(OPEN), escape(t["role"], role=True), F.lit(NAMED)).alias("head"),
                escape(t["text"]).alias("body"),
            ),
        ).alias("turns"),
    )
    closed = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE)))
    last = F.size("turns") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("turns", i)["trains"] | (i == last))
    examples = written.select("conv_id", "turns", closed.alias("closed"), F.posexplode(ends).alias("example_no", "at"))
    turn = F.get("turns", F.col("at"))
    before = F.array_join(F.slice("closed", F.lit(1), F.col("at")), "")
    return examples.select(
        "conv_id",
        "example_no",
        F.concat(before, F.when(turn["trains"], turn["head"]).otherwise(F.get("closed", F.col("at")))).alias("context"),
        F.when(turn["trains"], turn["body"]).alias("reply"),
        (F.col("at") == last).alias("is_last"),
    )


def example_text(context: Column, reply: Column) -> Column:
    """The whole text of an example, closed after the reply."""
    return F.when(reply.isNull(), context).otherwise(F.concat(context, reply, F.lit(CLOSE)))


def read_turns(text: Column) -> Column:
    """Array of (role, text) read back from a formatted text."""
    turns = F.filter(F.split(text, CLOSE), lambda t: t != "")
    name_end = lambda t: F.instr(t, NAMED)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substr(t, F.lit(len(OPEN) + 1), name_end(t) - len(OPEN) - 1)).alias("role"),
            unescape(F.substr(t, name_end(t) + len(NAMED))).alias("text"),
        ),
    )
