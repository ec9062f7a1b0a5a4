"""Passages that a document repeats from another with a smaller id.

Comparing every window of ``WINDOW`` words would move each word many times.  Instead,
shorter anchors of ``ANCHOR`` words are hashed, only where the word number modulo
``PERIOD`` lies in a difference cover.  Any two positions can be moved on by the same
number of words, less than ``PERIOD``, so that both land on the cover; so two equal
windows always share an anchor at the same place within them.  Windows are then compared
only around anchors that some other document has too, and a window's smallest document
decides who keeps it.

Whole copies are found first, by a hash of all their words; they are removed entirely and
take no part in the search.  Every later step sends one row per document and distinct
hash, so a passage repeated within a document counts once, and the smallest document of a
hash is found before the shuffle where possible.  A null text has no words.  Rows that share a
doc_id stay as many as they are, and none counts as a repeat of another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import saved
from tessera.llm.hashing import scramble, sequence_hashes, word_hashes
from tessera.session import limit_python_batches
from tessera.sources.tables import read_table

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every number below 31 is a difference of two of these
ANCHOR = WINDOW - PERIOD + 1
_ON_COVER = np.isin(np.arange(PERIOD), COVER)
_ROWS = 1 << 18


def _anchors(words: np.ndarray) -> np.ndarray:
    """Hashes of the anchors, with 0 where none starts."""
    hashes = sequence_hashes(words, ANCHOR)
    return hashes * np.resize(_ON_COVER, len(hashes))


def _marked(words: np.ndarray, hashes: np.ndarray, length: int, found: np.ndarray) -> np.ndarray:
    """Which words lie in a run of ``length`` words whose hash is in ``found``."""
    step = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(hashes, found))
    step[starts] += 1
    np.subtract.at(step, starts + length, 1)
    return np.cumsum(step[:-1]) > 0


def _per_document(rows: Callable[[np.ndarray, np.ndarray], list[np.ndarray]], names: list[str]):
    """A mapInArrow function giving ``rows(words, found)`` of each document with its id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def batch() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", *names])

        for b in batches:
            found = b.column("found") if "found" in b.schema.names else None
            for i, (doc, text) in enumerate(zip(b.column("doc_id"), b.column("text"))):
                words = word_hashes((text.as_py() or "").encode())
                if len(words) < WINDOW:  # too short to hold a window
                    continue
                known = found[i].values.to_numpy().view(np.uint64) if found is not None else None
                columns = rows(words, known)
                held.append([np.full(len(columns[0]), doc.as_py()), *(c.view(np.int64) for c in columns)])
                size += len(columns[0])
                if size > _ROWS:
                    yield batch()
                    held, size = [], 0
        if held:
            yield batch()

    return run


def _whole_rows(words: np.ndarray, _: None) -> list[np.ndarray]:
    """Two hashes of all words in their order."""
    placed = words + np.arange(1, len(words) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [scramble(placed).sum(keepdims=True), scramble(~placed).sum(keepdims=True)]


def _anchor_rows(words: np.ndarray, _: None) -> list[np.ndarray]:
    hashes = np.unique(_anchors(words))
    return [hashes[hashes != 0]]


def _window_rows(words: np.ndarray, found: np.ndarray) -> list[np.ndarray]:
    """Two hashes of each distinct window that holds an anchor of ``found``."""
    starts = np.flatnonzero(np.isin(_anchors(words), found))
    near = np.zeros(len(words) + 1, np.int64)
    np.add.at(near, np.maximum(starts - (WINDOW - ANCHOR), 0), 1)
    np.subtract.at(near, starts + 1, 1)
    windows = np.flatnonzero(np.cumsum(near)[:len(words) - WINDOW + 1] > 0)
    first, at = np.unique(sequence_hashes(words, WINDOW)[windows], return_index=True)
    # 16 bits more make false matches as good as impossible, and travel in two bytes.
    return [first, sequence_hashes(words, WINDOW, seed=1)[windows[at]] & np.uint64(0xFFFF)]


def _kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        n_words, n_removed, kept = [], [], []
        for text, found, copied in zip(b.column("text"), b.column("found"), b.column("copied")):
            words = (text.as_py() or "").encode().split()
            marked = np.full(len(words), copied.is_valid)
            if found.is_valid:
                hashes = word_hashes(text.as_py().encode())
                marked = _marked(hashes, sequence_hashes(hashes, WINDOW), WINDOW,
                                 found.values.to_numpy().view(np.uint64))
            n_words.append(len(words))
            n_removed.append(int(marked.sum()))
            kept.append(b" ".join([w for w, m in zip(words, marked.tolist()) if not m]).decode())
        yield pa.RecordBatch.from_pydict({
            "doc_id": b.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text) without the words that they repeat.

    A word goes if a window of ``WINDOW`` words around it also starts in a document with a
    smaller id.  Returns doc_id, n_words, n_removed and kept_text (words joined by a space).
    """
    limit_python_batches(documents.sparkSession)
    # All joins with the texts are on doc_id, so they share one shuffle.
    texts = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())

    def smallest(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"))

    def found(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id").agg(F.collect_list("h").alias("found"))

    whole = saved(texts.mapInArrow(_per_document(_whole_rows, ["h", "g"]), "doc_id long, h long, g long"))
    copies = (whole.join(smallest(whole, ["h", "g"]), ["h", "g"])
              .filter("smallest < doc_id").select("doc_id", F.lit(True).alias("copied")).distinct())
    originals = texts.join(copies, "doc_id", "left_anti")
    anchors = originals.mapInArrow(_per_document(_anchor_rows, ["h"]), "doc_id long, h long")
    shared = smallest(anchors, ["h"]).filter("smallest < largest").select("h")
    near = texts.join(found(anchors.join(shared, "h")), "doc_id")
    windows = near.mapInArrow(_per_document(_window_rows, ["h", "g"]), "doc_id long, h long, g long")
    repeated = (windows.join(smallest(windows, ["h", "g"]).drop("largest"), ["h", "g"])
                .filter("smallest < doc_id"))
    return (texts.join(found(repeated), "doc_id", "left").join(copies, "doc_id", "left")
            .mapInArrow(_kept_text, "doc_id long, n_words long, n_removed long, kept_text string"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once repeated passages are removed."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256)
        .alias("kept_sha256"))
