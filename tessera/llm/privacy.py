"""Personal data in texts: found by pattern, confirmed by checksum, weighed by context.

Each detector's regular expression proposes spans.  A check on the span (digit count,
value range, Luhn, the remainder modulo 97 of an IBAN) must hold, and words shortly before
the span can raise its score.  Spans that reach ``MIN_SCORE`` count.  The first four kinds
need no context; the others are weaker patterns that do, and they give way to any of the
first four that they overlap.

Positions are in characters.  Matches of one kind do not overlap, and a match that fails
its check is dropped as a whole.  A null text has no spans and stays null when masked.

The expressions avoid repeated scans: a run of characters is tried from its start only (or
from the end of the match before), which finds the same matches as trying every character.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.4

_MARK, _NOT_MARK = "\u0001", "\u0002"  # set around matches; never part of one
_SUM_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _ip_parts_in_range(text: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return text.rlike(rf"^{part}\.{part}\.{part}\.{part}$")


def luhn_holds(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits ends in zero."""

    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1))
        return F.when(i % 2 == 1, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")).cast("int")

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                       lambda total, i: total + value(i)) % 10 == 0


def _card(least: int, most: int) -> Callable[[Column], Column]:
    return lambda text: _let(_digits(text), lambda d: F.when(
        F.length(d).between(least, most), luhn_holds(d)).otherwise(False))


def iban_holds(text: Column) -> Column:
    """Whether an IBAN, moved round and read as a number, leaves 1 modulo 97."""
    plain = F.regexp_replace(text, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Detector:
    kind: str
    worth_a_look: Callable[[Column], Column]  # cheap test of the whole text
    pattern: str
    holds: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""


#: Countries by the length of their IBANs, so that a match ends where the number ends.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "CV GW LY MZ PT ST AO", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                 for length, countries in IBAN_COUNTRIES.items())

_LOCAL = "[A-Za-z0-9._%+-]"
_DIGITS_HOLD = lambda low, high: lambda text: F.length(_digits(text)).between(low, high)

BASE_DETECTORS = (
    Detector("email", lambda t: t.contains("@"),
             rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             lambda t: F.lit(True)),
    Detector("ip", lambda t: t.rlike(r"[0-9]\.[0-9]"),
             r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip_parts_in_range),
    Detector("card", lambda t: t.rlike("[0-9]"), "[0-9](?:[ -]?[0-9])++", _card(16, 19)),
    Detector("phone", lambda t: t.contains("+"), r"\+[0-9][ ().0-9-]+[0-9]", _DIGITS_HOLD(8, 15)),
)
CONTEXT_DETECTORS = (
    Detector("iban", lambda t: t.rlike("[A-Z]{2}[0-9]{2}"),
             rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", iban_holds),
    Detector("short_card", lambda t: t.rlike("[0-9]"), "[0-9](?:[ -]?[0-9])++", _card(13, 15), 0.3,
             r"(?i)\b(card|credit|debit|visa|amex)\b"),
    Detector("local_phone", lambda t: t.rlike("[0-9]"),
             r"(?<![0-9+])\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}(?![0-9])", lambda t: F.lit(True),
             0.3, r"(?i)\b(phone|tel|call|fax|mobile)\b"),
)


def _parts(text: Column, detector: Detector) -> Column:
    """The text cut at the detector's matches; matches are the elements 1, 3, 5, ..."""
    marked = F.regexp_replace(F.translate(text, _MARK, _NOT_MARK), detector.pattern,
                              f"{_MARK}$0{_MARK}")
    return F.split(marked, _MARK)


def _score(parts: Column, i: Column, detector: Detector) -> Column:
    """Score of match ``i`` of ``parts``; 0 if its check fails."""
    score = F.lit(detector.score)
    if detector.context:
        near = F.right(parts[i - 1], F.lit(CONTEXT_CHARS)).rlike(detector.context)
        score += F.when(near, CONTEXT_SCORE).otherwise(0.0)
    return F.when(detector.holds(parts[i]), score).otherwise(0.0)


def _starts(lengths: Column) -> Column:
    """Sum of the elements before each element, block by block, so that long arrays stay cheap."""

    def sums(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0)), lambda done, n: F.concat(
            done, F.array(F.element_at(done, -1) + n)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _SUM_BLOCK).cast("int")),
                         lambda b: sums(F.slice(lengths, b * _SUM_BLOCK + 1, _SUM_BLOCK)))
    return _let(blocks, lambda inner: F.flatten(F.zip_with(
        inner, F.slice(sums(F.transform(inner, lambda x: F.element_at(x, -1))), F.lit(1), F.size(inner)),
        lambda x, before: F.transform(F.slice(x, F.lit(1), F.size(x) - 1), lambda n: n + before))))


def _spans(text: Column, detector: Detector) -> Column:
    def located(parts: Column) -> Column:
        return _let(_starts(F.transform(parts, F.length)), lambda starts: F.transform(
            F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), lambda i: F.struct(
                F.lit(detector.kind).alias("kind"), starts[i].alias("start"),
                (starts[i] + F.length(parts[i])).alias("end"),
                _score(parts, i, detector).alias("score"))))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    found = _let(_parts(text, detector), lambda p: F.when(F.size(p) > 1, located(p)).otherwise(none))
    return F.when(detector.worth_a_look(text), F.filter(
        found, lambda s: s["score"] >= MIN_SCORE)).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans (kind, start, end, score) of the kinds that need no context, kind by kind."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*(_spans(text, d) for d in BASE_DETECTORS))


def with_more_spans(text: Column, base: Column) -> Column:
    """``base`` and then the spans of the other kinds that overlap none of it."""
    text = F.coalesce(text, F.lit(""))
    more = F.concat(*(_spans(text, d) for d in CONTEXT_DETECTORS))
    return F.concat(base, F.filter(more, lambda m: ~F.exists(
        base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))))


def _masked(text: Column, detector: Detector) -> Column:
    def replaced(parts: Column) -> Column:
        return F.array_join(F.transform(parts, lambda p, i: F.when(
            (i % 2 == 1) & (_score(parts, i, detector) >= MIN_SCORE), f"[{detector.kind.upper()}]")
            .otherwise(p)), "")

    return F.when(detector.worth_a_look(text), _let(
        _let(_parts(text, detector), replaced),
        lambda new: F.when(new == F.translate(text, _MARK, _NOT_MARK), text).otherwise(new)
    )).otherwise(text)


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind, such as ``[EMAIL]``.

    A text without spans stays as it is.  In the others the control character 1 becomes 2.
    """
    for detector in BASE_DETECTORS + CONTEXT_DETECTORS:
        documents = documents.withColumn(text, _masked(F.col(text), detector))
    return documents


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = (documents.withColumn("base", base_spans(F.col("text")))
             .withColumn("all", with_more_spans(F.col("text"), F.col("base"))))
    return found.select(
        "doc_id", *(number(d.kind).alias(f"n_{d.kind}") for d in BASE_DETECTORS),
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("all").alias("spans"))
