"""Conversations as one training text each, with the spans that count for the loss.

The grammar of a turn is ``<|role|>text</s>``.  The markers, and those of another common
template, are control strings that must not occur inside a role or text.  Every turn is
written as it is, parsed, and compared with its source; where the two differ, the turn is
written with a backslash after the first character of each control string.  A text that
already has such backslashes gets one more, so reading always gives the source back.

Turns follow their number, a missing one first; equal numbers follow role, then text.
A null role or text counts as empty.  Extra columns are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"

_OPEN, _CLOSE, _END = "<|", "|>", "</s>"
_REST = r"(?:\||>|/?s>|/?INST\])"                 # of a control string, after its first character
_CONTROL = r"[<|\[]" + _REST
_TO_ESCAPE = r"([<|\[])(?=\\*" + _REST + ")"
_ESCAPED = r"([<|\[])\\(?=\\*" + _REST + ")"
_TURN = r"(?s)^<\|(.*?)\|>(.*)$"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` undoes it."""
    return F.regexp_replace(text, _TO_ESCAPE, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(_OPEN), role, F.lit(_CLOSE), text, F.lit(_END))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; null where it breaks the grammar."""

    def turn(part: Column) -> Column:
        role, text = F.regexp_extract(part, _TURN, 1), F.regexp_extract(part, _TURN, 2)
        valid = part.rlike(_TURN) & ~role.rlike(_CONTROL) & ~text.rlike(_CONTROL)
        return F.when(valid, F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    parts = F.split(formatted, _END)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``turns`` (conv_id, turn, role, text).

    Returns conv_id, formatted, and loss_spans: start and end (exclusive), in characters of
    ``formatted``, of every text by ``LEARNED_ROLE``.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    plain = _written(F.col("role"), F.col("text"))
    same = F.coalesce(parse_turns(plain) == F.array(F.struct("role", "text")), F.lit(False))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    written = (source.withColumn("same", same)
               .select("conv_id", "turn", "role", "text",
                       F.when(F.col("same"), F.col("role")).otherwise(escape(F.col("role")))
                       .alias("out_role"),
                       F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text")))
                       .alias("out_text"))
               .withColumn("written", _written(F.col("out_role"), F.col("out_text")))
               .withColumn("place", F.row_number().over(order))
               .withColumn("end", F.sum(F.length("written")).over(
                   order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                   - len(_END)))
    span = F.struct((F.col("end") - F.length("out_text")).alias("start"), F.col("end"))
    return (written.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("place", "written"))).alias("all"),
                 F.array_sort(F.collect_list(F.when(F.col("role") == LEARNED_ROLE, span)))
                 .alias("loss_spans"))
            .select("conv_id", F.array_join("all.written", "").alias("formatted"), "loss_spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What reading every formatted conversation back gives: turns and loss text, as digests."""
    formatted = F.col("formatted")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))),
        "")
    turn_lines = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_conversations(turns)
            .select("*", parse_turns(formatted).alias("turns"), learned.alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turn_lines.cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
