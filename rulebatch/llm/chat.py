"""Chat examples for training: one for each assistant reply, with all that led to it.

Prefix-target expansion turns a conversation into as many examples as it has
assistant turns. Each holds the conversation up to and with that reply, and only
the reply's own text is trainable. Turns after the last reply make one more row
with nothing trainable, so that no text is lost.

The template marks turns by control strings, all of which start with ``<|``. A
``<|`` inside a text gets a backslash (``<\\|``; one more if it has some), which
reading back removes.

An example holds its whole context in one row, so a conversation has to fit in a
row. Defined results: null text or role counts as empty; turns without a number
come first; equal turn numbers are ordered by role and text; repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
REPLY = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def expand_replies(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per example: conversation, ``turns`` held, ``text``, ``loss_start``, ``loss_end``, ``last``.

    The trainable part runs from ``loss_start`` to ``loss_end`` (code points, end
    exclusive; null if there is none). ``last`` marks the row with all turns.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    row = F.struct(F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    talks = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    marked = talks.select(
        "conv_id",
        F.transform("rows", lambda r: r["role"] == REPLY).alias("replies"),
        F.transform(
            "rows", lambda r: F.concat(F.lit(TURN), escape(r["role"]), F.lit(TEXT), escape(r["text"]), F.lit(END))
        ).alias("parts"),
    )
    count = F.size("parts")
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: F.element_at("replies", i) | (i == count))
    examples = marked.withColumn("turns", F.explode(ends))
    examples = examples.withColumn("text", F.array_join(F.slice("parts", F.lit(1), F.col("turns")), ""))
    reply = F.element_at("replies", F.col("turns"))
    head = len(TURN) + len(REPLY) + len(TEXT)
    start = F.length("text") - F.length(F.element_at("parts", F.col("turns"))) + head
    return examples.select(
        "conv_id",
        "turns",
        "text",
        F.when(reply, start).alias("loss_start"),
        F.when(reply, F.length("text") - len(END)).alias("loss_end"),
        (F.col("turns") == count).alias("last"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example as structs of role and text, unescaped."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda p: p != "")
    cut = len(TURN) + 1
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(F.substring(p, cut, 1 << 30), TEXT, 1)).alias("role"),
            unescape(F.substring_index(p, TEXT, -1)).alias("text"),
        ),
    )


def conversation_report(turns: DataFrame) -> DataFrame:
    """Checksums of each conversation, read back from its formatted examples."""
    examples = expand_replies(turns)
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    rows = examples.withColumn("read", F.when(F.col("last"), read_turns(F.col("text")))).select(
        "conv_id",
        "turns",
        F.size("read").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.coalesce(unescape(loss), F.lit("")).alias("loss"),
        F.length("text").cast("long").alias("chars"),
    )
    by_conversation = rows.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("turns", "loss"))), lambda r: r["loss"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return by_conversation.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
