"""Chat formatting with Spark expressions only.

A conversation's turns are collected as structs and sorted, neighbours of the
same role are merged into one block, and everything is joined into one string:

    <|role|>user<|text|>first text<|and|>second text<|end|><|role|>assistant<|text|>...<|end|>

``<|`` occurs only in these marks: inside roles and texts a backslash is put
between the two characters (and one more where there are some already), which
``unescape`` takes out again.  So texts cannot forge marks, and the turns can
be read back from the string exactly.

The loss mask comes as ``pieces``: the string cut at the borders of the mask,
each piece with a flag that says whether it is trained on.  The texts of the
trained role are; marks and everything else are not.

Null roles and texts count as empty.  Turns with equal numbers are ordered by
role and text, null numbers come first, repeated rows stay.  A conversation is
one row, so it must fit Spark's limit for a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, AND, END = "<|role|>", "<|text|>", "<|and|>", "<|end|>"


def escape(text: Column) -> Column:
    """Break every ``<|`` in a text; one more backslash where there are some already."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"), -1)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, pieces`` of ``turns`` (``conv_id, turn, role, text``), one row per conversation."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    turn_list = F.col("turns")
    # A block starts where the role differs from the turn before.
    firsts = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (
        F.element_at(turn_list, i)["role"] != F.element_at(turn_list, F.greatest(i - 1, F.lit(1)))["role"]))
    starts = sorted_turns.select("conv_id", "turns", firsts.alias("firsts"))

    def block(first: Column, k: Column) -> Column:
        after = F.coalesce(F.get("firsts", k + 1), F.size("turns") + 1)
        members = F.slice(turn_list, first, after - first)
        return F.struct(F.element_at(turn_list, first)["role"].alias("role"),
                        F.transform(members, lambda t: escape(t["text"])).alias("texts"))

    merged = starts.select("conv_id", F.transform("firsts", block).alias("blocks"))

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def pieces(b: Column) -> Column:
        trained = b["role"] == trained_role
        texts = F.flatten(F.transform(b["texts"], lambda t, i: F.array(
            piece(F.when(i == 0, "").otherwise(AND), F.lit(False)), piece(t, trained))))
        return F.concat(F.array(piece(F.concat(F.lit(ROLE), escape(b["role"]), F.lit(TEXT)), F.lit(False))),
                        texts, F.array(piece(F.lit(END), F.lit(False))))

    cut = merged.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces"))
    return cut.select("conv_id", F.array_join("pieces.text", "").alias("formatted"),
                      F.filter("pieces", lambda p: p["text"] != "").alias("pieces"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: array of ``role, text``."""
    def turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        texts = F.substring(block, F.length(role) + len(TEXT) + 1, F.length(block) - F.length(role) - len(TEXT) - len(END))
        return F.transform(_split(texts, AND), lambda t: F.struct(
            unescape(role).alias("role"), unescape(t).alias("text")))

    blocks = F.filter(_split(formatted, ROLE), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns))


def read_trained_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was before formatting, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["trained"]), lambda p: unescape(p["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read the result back: one row of counts and checksums per conversation.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask.
    """
    formatted = format_conversations(turns)
    read = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                            read_turns(F.col("formatted")).alias("turns"),
                            read_trained_text(F.col("pieces")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
