r"""Conversations as training text, with a mask for what the model should learn to say.

A turn is written as::

    ### role: text
    </turn>

``### `` and ``</turn>`` are marks, and a mark behind a backslash is text. Whether a text needs escaping is not
guessed: each turn is written plainly, read back with the parser, and compared with its source. Where they differ, one backslash
is put before every mark in the text, and the turn is read back again. The parser takes one backslash away from each escaped
mark, so this second form always comes back as it was, and texts without marks stay as they are.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>"
MARKS = f"(?:{START}|{END})"
#: Between a text and its end mark, so that a backslash at the end of a text doesn't escape the mark.
BREAK = "\n"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash before every mark."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*+{MARKS})", r"\\$1")


def unescape(text: Column) -> Column:
    """Take one backslash away from every escaped mark."""
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+{MARKS})", "$1")


def header(role: Column) -> Column:
    """The start of a turn. Roles are written URL-encoded, which leaves ordinary ones as they are."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit(": "))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text, up to the first unescaped end mark of each."""
    parts = F.filter(F.split(formatted, rf"(?<!\\){START}"), lambda _, place: place > 0)

    def turn(part: Column) -> Column:
        colon = F.instr(part, ": ")
        body = F.element_at(F.split(F.substring(part, colon + 2, F.length(part)), rf"(?<!\\){END}", 2), 1)
        text = F.substring(body, F.lit(1), F.length(body) - len(BREAK))
        return F.struct(F.url_decode(F.substring(part, F.lit(1), colon - 1)).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation (conv_id, turn, role, text) as ``segments``: pieces of text in order, each with ``learnt``.

    Joined, the pieces are the formatted text; those that are learnt are the texts of the assistant.
    Turns are in order of their number, nulls first, then of role and text; repeated rows count each
    time. A null role or text counts as empty. A conversation is one row, so it has to fit one: up to 2 GB.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    tail = F.lit(f"{BREAK}{END}\n")
    plain = F.concat(header(F.col("role")), F.col("text"), tail)
    comes_back = parse(plain) == F.array(F.struct("role", "text"))
    written = source.select("conv_id", "turn", "role", F.when(comes_back, F.col("text")).otherwise(escape(F.col("text"))).alias("text"))
    turns = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    piece = lambda text, learnt: F.struct(text.alias("text"), learnt.alias("learnt"))
    pieces = lambda t: F.array(
        piece(header(t["role"]), F.lit(False)), piece(t["text"], t["role"] == LEARNT_ROLE), piece(tail, F.lit(False)))
    return turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def format_summary(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: their turns, and the text under the mask.

    Returns conv_id, n_turns, turns_sha256 (of role and text, a line feed behind each), loss_chars, loss_sha256 (of the
    unescaped learnt texts, joined) and formatted_chars.
    """
    read = formatted.select(
        "conv_id",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["learnt"]), lambda s: unescape(s["text"])), "").alias("loss"))
    lines = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.withColumn("turns", parse(F.col("formatted"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
