"""Language identification: multinomial naive Bayes over hashed character n-grams.

Runs of one to three letters (lower-cased, anything else counts as a gap) fall into
``BUCKETS`` buckets.  Training counts the buckets per language over every labelled
text; the model is one matrix of log probabilities, sent to every task.

A text that is null or has no letter gets the language ``und`` and the score 0, as does
every text when there was nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import small_batches
from tessera.sources.tables import read_table

BUCKETS = 1 << 15
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_BLOCK_CHARS = 1 << 18
_LANGUAGES_HELD = 64  # count vectors a training task holds before it passes them on


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of ``text``, a block of characters at a time."""
    text = " " + text.lower() + " "
    for at in range(0, len(text) - 2, _BLOCK_CHARS):
        c = np.frombuffer(text[at:at + _BLOCK_CHARS + 2].encode("utf-32-le", "replace"), np.uint32)
        c = np.where((c < 128) & ((c < 97) | (c > 122)), np.uint32(32), c)
        one, two, three = c[1:-1], c[:-2], c[2:]
        pair = one * np.uint32(0x9E3779B1) + two * np.uint32(0x85EBCA77)
        grams = np.concatenate([one * np.uint32(0xC2B2AE3D), pair,
                                pair + three * np.uint32(0x27D4EB2F)])
        grams = grams[np.tile(one != 32, 3)]
        yield ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(17)


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray  # a row per language, a column per bucket

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its posterior probability."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total = self.log_prior.copy()
        for grams in ngram_buckets(text):
            for i, row in enumerate(self.log_probability):
                total[i] += row[grams].sum(dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learn from every row of ``documents`` (text, lang) whose lang is not null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def passed_on():
            for lang, n in held.items():
                full = np.flatnonzero(n)
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(full), "bucket": full.astype(np.int32), "n": n[full]})
            held.clear()

        for b in batches:
            for text, lang in zip(b.column("text"), b.column("lang").to_pylist()):
                if lang not in held and len(held) == _LANGUAGES_HELD:
                    yield from passed_on()
                # The place after the buckets keeps the number of texts, for the prior.
                n = held.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                n[BUCKETS] += 1
                for grams in ngram_buckets(text.as_py() or ""):
                    n[:BUCKETS] += np.bincount(grams, minlength=BUCKETS)
        yield from passed_on()

    counts = (documents.filter(F.col("lang").isNotNull()).select("text", "lang")
              .mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names, code = np.unique(np.array(counts["lang"].to_pylist(), dtype=object).astype(str),
                            return_inverse=True)
    table = np.zeros((len(names), BUCKETS + 1))
    table[code, counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    texts, grams = table[:, BUCKETS], table[:, :BUCKETS] + 0.5
    return LanguageModel([str(n) for n in names], np.log(texts / max(1, texts.sum())),
                         np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with the columns ``predicted_lang`` and ``lang_score`` (0 to 1)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_batches(batches):
            found = [shared.value.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    return (documents.withColumn("_predicted", predict("text"))
            .select(*(c for c in documents.columns if c not in ("predicted_lang", "lang_score")),
                    F.col("_predicted.lang").alias("predicted_lang"),
                    F.col("_predicted.score").alias("lang_score")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter, chosen by id, is held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(documents.filter(~held_out))
    return with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("predicted_lang").alias("lang_pred"),
        F.col("lang_score").alias("score"))
