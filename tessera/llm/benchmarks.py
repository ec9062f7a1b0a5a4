"""Documents that contain benchmark questions, also with other numbers, names or units.

Both texts become templates: numbers, names (capitalised words that start no sentence) and
units after a number turn into typed placeholders, everything else is lower-cased, and
punctuation goes.  Windows of ``WINDOW`` template words are compared by hash, every window of
a question with every window of a document.  So are windows of the plain lower-cased words,
which finds copies whatever their case.  Windows on the same diagonal are one occurrence; it counts if each value that a placeholder stands for in the question
corresponds to one value in the document.  A document is contaminated when the occurrences
of a question match at least ``MIN_COVERED`` of its windows, or of those searched as templates.

Questions with the same template and the same pattern of equal values are reported as one,
under the smallest item_id.  Questions shorter than a window are searched whole, with their
own values only, as are windows with few words besides placeholders.  Null and empty texts
contain nothing.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import broadcast_if_small, saved
from tessera.sources.tables import read_table

WINDOW = 8
MIN_COVERED = 0.5
MIN_PLAIN_WORDS = 4           # words of a window that are not placeholders
MAX_BROADCAST_WINDOWS = 500_000  # windows of questions sent to every task at once

#: Units that follow a number.
UNITS = ("mm", "cm", "m", "km", "in", "ft", "mi", "miles", "mg", "g", "kg", "lb", "pounds", "ml", "l",
         "litres", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars",
         "cents", "euros", "percent", "degrees", "mph", "kmh")

_NUMBER, _NAME, _UNIT = "0", "ℕ", "ℤ"  # letters and digits, so that they stay single words
_BLANKS = r"[\s\p{Z}]{2,}|[\s\p{Z}&&[^ ]]"  # all but single spaces
_NAMES = r"(?<=[\p{Ll}\p{N}][,;]? )\p{Lu}\p{L}*"
_UNIT_WORDS = rf"(?<= {_NUMBER} |^{_NUMBER} )(?:{'|'.join(UNITS)})(?= |$)"


def _words(text: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))


def template(text: Column) -> Column:
    """The words of ``text`` with placeholders, joined by spaces; as many as it has words."""
    text = F.regexp_replace(text, _BLANKS, " ")
    marked = F.regexp_replace(F.regexp_replace(text, _NAMES, _NAME), "[0-9]+", _NUMBER)
    return F.regexp_replace(_words(marked), _UNIT_WORDS, _UNIT)


def _with_words(texts: DataFrame, key: str) -> DataFrame:
    """``texts`` with their template words (kinds) and the words as they are."""
    return texts.select(key, "text", F.split(template(F.col("text")), " ").alias("kinds"),
                        F.split(_words(F.col("text")), " ").alias("words"))


def _hash(hashes: str, place: Column, size: Column) -> Column:
    return F.xxhash64(F.slice(hashes, place + 1, size))


def _with_hashes(texts: DataFrame, key: str) -> DataFrame:
    """``_with_words`` and a hash for each word, so that windows are hashed from numbers."""
    return _with_words(texts, key).withColumns({
        f"{c}_hashes": F.transform(c, lambda w: F.xxhash64(w)) for c in ("kinds", "words")})


def _document_windows(documents: DataFrame, sizes: list[int]) -> DataFrame:
    """Rows (doc_id, place, size, window): every window of each text, for each size."""
    none = F.array().cast("array<struct<place:int,size:int,window:bigint>>")

    def of_size(hashes: str, size: int) -> Column:
        return F.when(F.size(hashes) >= size, F.transform(F.sequence(F.lit(0), F.size(hashes) - size), lambda i: F.struct(
            i.alias("place"), F.lit(size).alias("size"), _hash(hashes, i, F.lit(size)).alias("window")))).otherwise(none)

    def windows(hashes: str) -> Column:
        return F.concat(*(of_size(hashes, size) for size in sizes))

    plain = F.when(F.col("kinds") != F.col("words"), windows("words_hashes")).otherwise(none)
    return (_with_hashes(documents, "doc_id")
            .select("doc_id", F.explode(F.concat(windows("kinds_hashes"), plain)).alias("x")).select("doc_id", "x.*"))


def _found_words(documents: DataFrame, hits: DataFrame) -> DataFrame:
    """The words of each window (doc_id, place, size) of ``hits``, splitting each text once."""
    places = saved(hits.groupBy("doc_id").agg(F.collect_set(F.struct("place", "size")).alias("places")))
    found = F.transform("places", lambda p: F.struct(
        p["place"].alias("place"), p["size"].alias("size"), F.slice("words", p["place"] + 1, p["size"]).alias("found")))
    texts = documents.join(broadcast_if_small(places.select("doc_id")), "doc_id", "left_semi")
    return (texts.select("doc_id", F.split(_words(F.col("text")), " ").alias("words")).join(places, "doc_id")
            .select("doc_id", F.explode(found).alias("x")).select("doc_id", "x.*").distinct())


def _question_windows(benchmark: DataFrame) -> DataFrame:
    """Windows to search for; ``same`` has a number per value of a placeholder, 0 for other words."""
    placeholders = F.array(*map(F.lit, (_NUMBER, _NAME, _UNIT)))
    same = F.transform("words", lambda w, i: F.when(
        F.array_contains(placeholders, F.col("kinds")[i]), F.array_position("words", w)).otherwise(0))
    items = _with_hashes(benchmark, "item_id").filter("words[0] <> ''").withColumn("same", same)
    first = items.groupBy("kinds", "same").agg(F.min("item_id").alias("item_id"))
    items = (items.select("kinds", "same", "words", "kinds_hashes", "words_hashes").distinct()
             .join(first, ["kinds", "same"]))

    length = F.size("words")
    items = (items.withColumn("size", F.least(length, F.lit(WINDOW)))
             .withColumn("places", F.sequence(F.lit(0), length - F.col("size"))))

    def as_template(place: Column) -> Column:
        plain = F.filter(F.slice("same", place + 1, F.col("size")), lambda v: v == 0)
        return (F.col("size") == WINDOW) & (F.size(plain) >= MIN_PLAIN_WORDS)

    place = F.col("item_place")
    ways = F.array(*(F.struct(F.lit(way == "kinds").alias("templated"),
                              _hash(f"{way}_hashes", place, F.col("size")).alias("window")) for way in ("kinds", "words")))
    return (items.withColumn("n_templated", F.size(F.filter("places", as_template)))
            .withColumn("item_place", F.explode("places")).withColumn("as_template", as_template(place))
            .withColumn("way", F.explode(F.filter(ways, lambda w: F.when(w["templated"], F.col("as_template"))
                                                  .otherwise(~F.col("as_template") | (F.array_max(F.slice(
                                                      "same", place + 1, F.col("size"))) > 0)))))
            .select("item_id", "item_place", "size", F.size("places").alias("n_windows"), "n_templated",
                    "way.*", F.slice("same", place + 1, F.col("size")).alias("same")).distinct())


def find_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id and item_ids (in order) of every document that contains benchmark questions."""
    questions = saved(_question_windows(benchmark))
    sizes = questions.groupBy("size").count().collect()
    # Each part is small enough to be sent to every task; a larger benchmark takes more scans.
    parts = sum(n for _, n in sizes) // MAX_BROADCAST_WINDOWS + 1
    windows = _document_windows(documents, [size for size, _ in sizes] or [WINDOW])
    hits = saved(functools.reduce(DataFrame.unionByName, (
        windows.join(F.broadcast(questions.filter(F.pmod("window", F.lit(parts)) == part)), ["window", "size"])
        for part in range(parts))).withColumn("placed", F.array_max("same") > 0))
    # Per placeholder, its number in the question and the value in the document.
    values = F.filter(F.zip_with("same", F.coalesce("found", F.array()), lambda q, d: F.struct(
        q.alias("q"), d.alias("d"))), lambda v: v["q"] > 0)
    placed = hits.filter("placed").join(_found_words(documents, hits.filter("placed")), ["doc_id", "place", "size"])
    found = (hits.filter("NOT placed").withColumn("found", F.lit(None).cast("array<string>")).unionByName(placed)
             .select("doc_id", "item_id", "item_place", "n_windows", "n_templated", "templated", values.alias("values"),
                     (F.col("place") - F.col("item_place")).alias("diagonal")))
    item = ("n_windows", "n_templated")
    occurrences = (found.groupBy("doc_id", "item_id", "diagonal")
                   .agg(F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"),
                        F.collect_set("item_place").alias("places"),
                        F.collect_set(F.when(F.col("templated"), F.col("item_place"))).alias("templated"),
                        *(F.first(c).alias(c) for c in item))
                   .filter(F.size("values") == F.size(F.array_distinct("values.q"))))

    def covered(places: str, of: str) -> Column:
        return (F.col(places) > 0) & (F.col(places) >= MIN_COVERED * F.col(of))

    return (occurrences.groupBy("doc_id", "item_id")
            .agg(*(F.size(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("places", "templated")),
                 *(F.first(c).alias(c) for c in item))
            .filter(covered("places", "n_windows") | covered("templated", "n_templated"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain benchmark questions."""
    found = saved(find_contaminated(documents, benchmark).select("doc_id"))
    return documents.join(broadcast_if_small(found), "doc_id", "left_anti").select(*documents.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that contain questions of the benchmark, with the questions."""
    return find_contaminated(read_table(spark, tables_dir, "documents"),
                             read_table(spark, tables_dir, "benchmark"))
