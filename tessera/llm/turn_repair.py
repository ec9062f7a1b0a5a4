"""Repair of conversations that do not alternate, at the least cost.

A sound conversation has an optional system turn, then user and assistant in turn, the
assistant last; an empty one is sound too.  Edits and their costs:

* K keeps a turn (0), R gives it the role user or assistant (1), D deletes it (2);
* I inserts an empty turn by user or assistant (5);
* a turn that stays although its text breaks off costs 5 more; blank and repeated turns go.

The turns are aligned with the alternating role sequence as words are in an edit distance:
one table holds the cost for every length that the sequence may have.  A first simple repair
bounds the cost, and with it the band of the table that can matter.  Each entry keeps the
alphabetically least of its cheapest audits, the letters of the edits in order, so the result
is unique.  Long conversations are aligned in stretches, for every role that may be due at
their ends, which keeps the work in proportion to the number of turns.

Turns follow their number, missing ones first; equal numbers follow role, then text.  A null
role or text counts as empty.  Rows without a conv_id and extra columns are left out.  The
turns of a conversation are held in one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 64
DELETE, INSERT, REROLE, BROKEN_OFF = 2, 5, 1, 5

# What has been written when a stretch begins or ends.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
_NEXT = {NOTHING: "ua", SYSTEM: "ua", USER: "au", ASSISTANT: "ua"}
_NAMES = {"u": "user", "a": "assistant"}
_BLANK = r"[\x20\x09-\x0D]"


def _keep(code: str, role: str) -> tuple[int, str] | None:
    """Cost and letter of a turn that takes ``role``: u, a, s, o for others; - must go, capitals break off."""
    if code == "-" or (role == SYSTEM and code.lower() != role):
        return None
    cost, letter = (0, "K") if code.lower() == role else (REROLE, "R")
    return cost + (BROKEN_OFF if code.isupper() else 0), letter


def _align(codes: str, roles: str, most: int) -> dict[int, tuple[int, str]]:
    """Cost and audit of turning all turns into the first n of ``roles``, by n, where at most ``most``."""
    row: dict[int, tuple[int, str]] = {}
    for i in range(len(codes) + 1):
        above, row = row, {} if i else {0: (0, "")}
        for n in range(max(0, i - most // DELETE), min(len(roles), i + most // INSERT) + 1):
            options = [row[n]] if n in row else []
            if n in above:
                options.append((above[n][0] + DELETE, above[n][1] + "D"))
            if n - 1 in above and (kept := _keep(codes[i - 1], roles[n - 1])):
                options.append((above[n - 1][0] + kept[0], above[n - 1][1] + kept[1]))
            if n - 1 in row and roles[n - 1] != SYSTEM:
                options.append((row[n - 1][0] + INSERT, row[n - 1][1] + "I"))
            if options and min(options)[0] <= most:
                row[n] = min(options)
    return row


@lru_cache(1 << 15)
def _ways(codes: str, before: str) -> dict[str, tuple[int, str]]:
    """The cheapest repair (cost, audit) of a stretch, by the role that it ends with."""
    roles = _NEXT[before] * (len(codes) + 2)
    whole = [c for c in codes if c.islower()]
    # Drop what is broken, give the rest the roles due; one or two inserts then reach any last role.
    most = DELETE * (len(codes) - len(whole)) + 2 * INSERT + REROLE * sum(c != r for c, r in zip(whole, roles))
    found = [(before, (DELETE * len(codes), "D" * len(codes)))]
    found += [(roles[n - 1], way) for n, way in _align(codes, roles, most).items() if n]
    if before == NOTHING and SYSTEM in codes.lower():
        found += [((SYSTEM + roles)[n - 1], way) for n, way in _align(codes, SYSTEM + roles, most).items() if n]
        found += [(SYSTEM, (DELETE * (len(codes) - 1) + _keep(c, SYSTEM)[0], "D" * i + "K" + "D" * (len(codes) - 1 - i)))
                  for i, c in enumerate(codes) if c in "sS"]
    return {end: min(way for e, way in found if e == end) for end, _ in found}


def cheapest_repair(codes: str) -> tuple[int, str]:
    """Cost and audit for the turns of a conversation, one letter each (see ``_keep``)."""
    best = {NOTHING: (0, "")}
    for at in range(0, len(codes), STRETCH):
        options: dict[str, tuple[int, str]] = {}
        for before, (cost, audit) in best.items():
            for end, (more, part) in _ways(codes[at:at + STRETCH], before).items():
                way = (cost + more, audit + part)
                options[end] = min(way, options.get(end, way))
        best = options
    return min(way for end, way in best.items() if end in (NOTHING, ASSISTANT))


def _written(codes: str, audit: str) -> Iterator[dict]:
    """The turn (from 0, null if new) and new role (null if kept) of each turn that a repair leaves."""
    turn, due = 0, "u"
    for edit in audit:
        if edit != "D":
            yield {"turn": None if edit == "I" else turn, "role": None if edit == "K" else _NAMES[due]}
            due = "a" if due == "u" and not (edit == "K" and codes[turn] in "sS") else "u"
        turn += edit != "I"


_REPAIR = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("written", pa.list_(
    pa.struct([("turn", pa.int32()), ("role", pa.string())])))])


def _repairs(codes: pa.Array) -> pa.Array:
    out = []
    for c in codes.to_pylist():
        cost, audit = cheapest_repair(c)
        out.append({"cost": cost, "audit": audit, "written": list(_written(c, audit))})
    return pa.array(out, _REPAIR)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, gaps (missing turn numbers), the turns that are blank, else duplicate
    (same role and text as an earlier one), else truncated (no closing ``.``, ``!`` or ``?``),
    the illegal pairs of neighbours, cost, audit, and repaired, the turns (role, text) left.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial, text = F.substring("role", 1, 1), F.col("text")
    fault = (F.when(~text.rlike(_BLANK.replace("[", "[^")), "blank")
             .when(F.col("copy") > 1, "duplicate")
             .when(~text.rlike(rf"[.!?]{_BLANK}*\z"), "truncated").otherwise(""))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    rows = (turns.filter("conv_id IS NOT NULL")
            .select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
            .repartition("conv_id")  # serves both windows and the grouping
            .withColumn("copy", F.row_number().over(alike)).withColumn("fault", fault)
            .select("*", code.alias("code"), F.row_number().over(order).alias("place"),
                    F.lag("turn").over(order).alias("last"),
                    F.concat(F.lag(initial).over(order), initial).alias("pair")))
    found = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "code", "role", "text"))).alias("all"),
        F.coalesce(F.max("turn") - F.min("turn") + 1
                   - F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last"))),
                   F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"))
    repaired = F.transform("r.written", lambda w: F.struct(
        F.coalesce(w["role"], F.get("all", w["turn"])["role"]).alias("role"),
        F.coalesce(F.get("all", w["turn"])["text"], F.lit("")).alias("text")))
    repair = F.arrow_udf(_repairs, "struct<cost:bigint,audit:string,written:array<struct<turn:int,role:string>>>")
    return (found.withColumn("r", repair(F.array_join("all.code", "")))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "r.cost", "r.audit",
                    repaired.alias("repaired")))


def repair_digests(turns: DataFrame) -> DataFrame:
    """``repair_conversations`` with a digest of the repaired lines ``role:text`` in place of the turns."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns).withColumn("repaired_sha256", F.sha2(lines.cast("binary"), 256)).drop("repaired")
