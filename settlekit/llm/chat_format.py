"""Chat conversations as training texts with a loss mask.

A conversation becomes ``<|turn|>role<|text|>first text<|next|>second text<|end|>...``:
neighbouring turns of one role share a block. Control strings inside roles and texts,
of this template and of other common ones, are escaped, so that the output has control
strings only where the template puts them and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
#: First characters of <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>)"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Double every backslash, then put one after the first character of each control string."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    r"""The text that ``escape`` was given: of two backslashes one stays, a single one goes."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, formatted and pieces.

    ``pieces`` are the parts of ``formatted`` in order, each with ``loss``: true for the
    texts a model learns to write, those of the assistant. Turns run by ``turn``, null first;
    equal turn numbers run by role and text, and repeated rows are repeated turns. A null role
    or text is an empty one. Rows without a conv_id are one conversation. Other columns are
    ignored. A conversation is one row of the result, so it has to fit in a row.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))

    def parts(all_turns: Column, turn: Column, i: Column) -> Column:
        same = lambda other: F.coalesce(other["role"] == turn["role"], F.lit(False))
        lead = F.when((i > 0) & same(F.get(all_turns, i - 1)), F.lit(NEXT)).otherwise(
            F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)))
        close = F.when(same(F.get(all_turns, i + 1)), F.lit("")).otherwise(F.lit(END))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(lead, F.lit(False)), piece(escape(turn["text"]), turn["role"] == LEARNT_ROLE),
                       piece(close, F.lit(False)))

    # Binding the sorted turns to a lambda variable sorts them once.
    pieces = F.transform(F.array("turns"), lambda ts: F.flatten(F.transform(ts, lambda t, i: parts(ts, t, i))))[0]
    return (turns.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.filter(pieces, lambda p: p["text"] != "").alias("pieces"))
            .select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(F.substr(block, F.lit(len(TURN) + 1)), r"<\|text\|>")
        return F.transform(F.split(halves[1], r"<\|next\|>"),
                           lambda text: F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learnt_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and describes what the output holds, read back from it.

    Per conversation: its turns and a digest of their roles and texts, the length and a
    digest of the text under the loss mask, and the length of the formatted text.
    """
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), learnt_text(F.col("pieces")).alias("learnt"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
