"""Training examples from conversations, one for each assistant turn.

An example holds all turns up to and including one reply.  Only that reply is
trainable, so each reply is learned exactly once.  Turns after the last reply
form one more example with nothing to learn.

The template marks turns as ``<|start|>role<|message|>text<|end|>``.  If a text
itself holds such a mark, or one of the marks that other templates use, a
backslash after its first character makes it harmless.  A mark that already has
backslashes there gets one more, so that reading back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TRAINED_ROLE = "assistant"

#: What follows the first character (and any backslashes) of a control string.
_REST = r"(?=\|(?:start|message|end|im_start|im_end|endoftext)\|>|/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples ``conv_id, example, text, loss_start, loss_chars, complete``.

    ``turns`` has ``conv_id, turn, role, text``.  Characters ``loss_start`` (from 0)
    up to ``loss_start + loss_chars`` of ``text`` are trainable.  ``complete`` marks
    the example that holds the whole conversation.  Turns are ordered by ``turn``,
    null first, then by role and text.  Repeated rows are turns of their own, and a
    null role or text is empty.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    marked = conversations.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == TRAINED_ROLE).alias("trained"),
        F.transform("turns", lambda t: F.char_length(escape(t["text"]))).alias("chars"),
        F.transform(
            "turns",
            lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE), escape(t["text"]), F.lit(END)),
        ).alias("marked"),
    )
    count = F.size("marked")
    last_turns = F.filter(F.sequence(F.lit(1), count), lambda i: F.element_at("trained", i) | (i == count))
    examples = marked.select("*", F.posexplode(last_turns).alias("example", "last"))
    loss_chars = F.when(F.element_at("trained", F.col("last")), F.element_at("chars", F.col("last"))).otherwise(0)
    return examples.select(
        "conv_id",
        "example",
        F.array_join(F.slice("marked", F.lit(1), F.col("last")), "").alias("text"),
        loss_chars.cast("long").alias("loss_chars"),
        (F.col("last") == count).alias("complete"),
    ).select(
        "conv_id",
        "example",
        "text",
        (F.char_length("text") - len(END) - F.col("loss_chars")).alias("loss_start"),
        "loss_chars",
        "complete",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``."""
    marked = F.filter(F.split(text, r"<\|end\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        sides = F.split(F.substring(part, len(START) + 1, F.char_length(part)), r"<\|message\|>")
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    return F.transform(marked, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation, read back from its formatted examples."""
    examples = format_conversations(turns)
    back = read_turns(F.col("text"))
    lines = F.transform(back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = unescape(F.substring(F.col("text"), F.col("loss_start").cast("int") + 1, F.col("loss_chars").cast("int")))
    read = examples.select(
        "conv_id",
        F.when(F.col("complete"), F.size(back)).cast("long").alias("n_turns"),
        F.when(F.col("complete"), F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.struct("example", learned.alias("text")).alias("learned"),
        F.char_length("text").cast("long").alias("chars"),
    )
    whole = F.array_join(F.transform(F.sort_array("learned"), lambda e: e["text"]), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.collect_list("learned").alias("learned"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.char_length(whole).cast("long").alias("loss_chars"),
            F.sha2(whole, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
