"""Conversations as training text that parses back to its turns.

Control strings mark where a turn starts and ends::

    [SYSTEM_PROMPT]text[/SYSTEM_PROMPT]   [INST]text[/INST]   <s>text</s>

for system, user and assistant; any other role is written as
``[ROLE]name[TEXT]text[/ROLE]``.  A conversation is first written as it is and parsed
again.  Where the parser finds other turns than the source has, a text holds something
that reads as control strings; these get a backslash after their first character, which
the parser takes away.  Everything is built of SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_MARKS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_ROLE, OTHER_TEXT, OTHER_END = "[ROLE]", "[TEXT]", "[/ROLE]"
TRAINED_ROLE = "assistant"

# What follows the first character of a control string.
_SQUARE, _ANGLE = r"(?:/?(?:SYSTEM_PROMPT|INST|ROLE)|TEXT)\]", "/?s>"
_CONTROL = rf"(?=\[{_SQUARE}|<{_ANGLE})"
_ESCAPABLE = rf"(\[(?=\\*+{_SQUARE})|<(?=\\*+{_ANGLE}))"
_ESCAPED = rf"(\[(?=\\++{_SQUARE})|<(?=\\++{_ANGLE}))\\"


def escape(text: Column) -> Column:
    """``text`` with one more backslash in all that reads as a control string or as an
    escaped one; the rest stays as it is."""
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def _written(role: Column, text: Column) -> Column:
    """The segments of one turn: control strings and text, and whether to train on it."""
    start, end = F.concat(F.lit(OTHER_ROLE), role, F.lit(OTHER_TEXT)), F.lit(OTHER_END)
    for name, (opening, closing) in ROLE_MARKS.items():
        start = F.when(role == name, F.lit(opening)).otherwise(start)
        end = F.when(role == name, F.lit(closing)).otherwise(end)
    parts = ((start, F.lit(False)), (text, role == TRAINED_ROLE), (end, F.lit(False)))
    return F.array(*[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts])


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, ``array<struct<role, text>>``."""
    pieces = F.split(formatted, _CONTROL)

    def turn(piece, i):
        def text_after(mark):
            return unescape(F.substr(piece, F.lit(len(mark) + 1)))

        role = F.when(piece.startswith(OTHER_TEXT), unescape(F.substr(F.get(pieces, i - 1), F.lit(len(OTHER_ROLE) + 1))))
        text = text_after(OTHER_TEXT)
        for name, (opening, _) in ROLE_MARKS.items():
            role = F.when(piece.startswith(opening), F.lit(name)).otherwise(role)
            text = F.when(piece.startswith(opening), text_after(opening)).otherwise(text)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.filter(F.transform(pieces, turn), lambda t: t["role"].isNotNull())


def trained_text(segments: Column) -> Column:
    """All text that the loss mask covers, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``formatted`` is the training text and ``segments`` the same text cut where the loss
    mask changes: ``loss`` is true for what the assistant says.  ``identical`` tells
    whether ``formatted`` parses back to the source turns.

    Turns are in order of ``turn``, nulls first, then of role and text, so repeated turn
    numbers have one order; repeated rows stay.  Null roles and texts are taken as empty;
    other columns are left out.  A conversation is one value, so its turns meet in one task.
    """
    source = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = (turns.select("conv_id", source.alias("row")).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("row")).alias("rows"))
             .select("conv_id", F.transform("rows", lambda r: r.dropFields("turn")).alias("source")))

    def segments(change):
        return F.flatten(F.transform("source", lambda t: _written(change(t["role"]), change(t["text"]))))

    def same(text):
        return parse_turns(F.col(text)) == F.col("source")

    plain = chats.withColumn("plain", segments(lambda c: c)).withColumn("formatted", joined(F.col("plain")))
    settled = plain.withColumn("kept", same("formatted")).select(
        "conv_id", "source", F.when(F.col("kept"), F.col("plain")).otherwise(segments(escape)).alias("segments"), "kept")
    return settled.withColumn("formatted", joined(F.col("segments"))).select(
        "conv_id", "formatted", "segments", (F.col("kept") | same("formatted")).alias("identical"))
