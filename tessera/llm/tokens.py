"""Byte-pair encoding that encodes text shared by many documents once.

A rolling hash over the characters cuts every text into chunks, so equal passages give
equal chunks wherever they stand.  A task keeps the token ids of the chunks it has met,
up to a fixed amount of text, and encodes only new ones.  A chunk's ids are certain only
between its first and last safe cut: a space after a letter or digit, where the
tokenizer always starts anew.  The stretch around each chunk joint is encoded again,
widened until both of its ends are safe cuts, which makes the result equal to that of
encoding the whole text.

Token ids travel as binary: unsigned 32-bit little-endian integers, one after the other.
A null text has no tokens and decodes to an empty text.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import small_batches
from tessera.sources.tables import read_table

#: How the vocabulary splits text before it merges bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"  # its id follows the vocabulary

CHUNK_CHARS = 256          # mean length of a chunk
REMEMBERED_CHARS = 1 << 22  # text of the chunks that a task remembers
_BLOCK_CHARS = 1 << 20
_WINDOW = 16                # characters under the rolling hash

_SAFE_CUT = re.compile(r"(?<=[^\W_])(?= )")
# The splitter looks back over white space and fails on runs of a million characters.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def chunk_ends(text: str) -> list[int]:
    """Where the chunks of ``text`` end; depends only on the characters before each end."""
    ends = []
    for at in range(0, len(text), _BLOCK_CHARS):
        before = min(at, _WINDOW)
        h = np.frombuffer(text[at - before:at + _BLOCK_CHARS].encode("utf-32-le", "replace"),
                          np.uint32) * np.uint32(0x9E3779B1)
        h, step, span = h ^ (h >> np.uint32(13)), 0x01000193, 1
        while span < _WINDOW:  # hashes of 1, 2, 4, ... characters
            h[span:] = h[span:] + h[:-span] * np.uint32(step)
            step, span = step * step % 2**32, span * 2
        found = np.flatnonzero((h >> np.uint32(8)) % np.uint32(CHUNK_CHARS) == 0)
        ends.extend((found[found >= before] + (at - before + 1)).tolist())
    if not ends or ends[-1] != len(text):
        ends.append(len(text))
    return ends


class Encoder:
    """Encodes texts and remembers the chunks that it has encoded."""

    def __init__(self, folder: str):
        with open(f"{folder}/{VOCABULARY}", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                     special_tokens={})
        self.unsplit = tiktoken.Encoding("byte_bpe_unsplit", pat_str=r"\s+", mergeable_ranks=ranks,
                                         special_tokens={})
        self.end_of_text = len(ranks)
        self.bytes_of = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
        self.bytes_of.append(END_OF_TEXT.encode())
        self.recent: dict[str, tuple[str, np.ndarray, str] | None] = {}
        self.older: dict[str, tuple[str, np.ndarray, str] | None] = {}
        self.recent_chars = self.encoded = self.reused = 0

    def _ids(self, text: str) -> np.ndarray:
        ids, start = [], 0
        for space in _LONG_SPACE.finditer(text):
            # Its last character goes with what follows.
            end = space.end() - (space.end() < len(text))
            ids += self.bpe.encode_ordinary(text[start:space.start()])
            ids += self.unsplit.encode_ordinary(text[space.start():end])
            start = end
        return np.array(ids + self.bpe.encode_ordinary(text[start:]), "<u4")

    def _chunk(self, text: str) -> tuple[str, np.ndarray, str] | None:
        """Text up to the first safe cut, ids up to the last, the text after it."""
        found = self.recent.get(text, 0)
        if found == 0:
            found = self.older.get(text, 0)
            if found == 0:
                cuts = [m.start() for m in _SAFE_CUT.finditer(text)]
                found = (text[:cuts[0]], self._ids(text[cuts[0]:cuts[-1]]),
                         text[cuts[-1]:]) if cuts else None
                self.encoded += 1
            else:
                self.reused += 1
            if self.recent_chars > REMEMBERED_CHARS // 2:
                self.older, self.recent, self.recent_chars = self.recent, {}, 0
            self.recent[text] = found
            self.recent_chars += len(text)
        else:
            self.reused += 1
        return found

    def _encode_part(self, text: str, ids: list[np.ndarray]) -> None:
        start, pending = 0, ""
        for end in chunk_ends(text) if text else ():
            chunk = self._chunk(text[start:end])
            if chunk is None:  # no safe cut: the stretch to encode anew grows
                pending += text[start:end]
            else:
                ids += [self._ids(pending + chunk[0]), chunk[1]]
                pending = chunk[2]
            start = end
        ids.append(self._ids(pending))

    def encode(self, text: str | None) -> np.ndarray:
        ids: list[np.ndarray] = []
        for i, part in enumerate((text or "").split(END_OF_TEXT)):
            if i:
                ids.append(np.array([self.end_of_text], "<u4"))
            self._encode_part(part, ids)
        return np.concatenate(ids)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.bytes_of[i] for i in ids.tolist()]).decode("utf-8", "replace")


@functools.cache
def encoder(folder: str) -> Encoder:
    """One encoder per Python worker, so that its memory of chunks serves all its tasks."""
    return Encoder(folder)


def with_token_ids(documents: DataFrame, tokenizer_folder: str, text: str = "text") -> DataFrame:
    """``documents`` with the column ``token_ids``.

    ``tokenizer_folder`` must hold the vocabulary file on every executor.
    """

    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in small_batches(texts):
            own = encoder(tokenizer_folder)
            yield pa.array([own.encode(t.as_py()).tobytes() for t in rows], pa.binary())

    return documents.withColumn("token_ids", encode(text))


def with_decoded_text(tokens: DataFrame, tokenizer_folder: str,
                      token_ids: str = "token_ids") -> DataFrame:
    """``tokens`` with the column ``decoded_text``."""

    @F.arrow_udf("string")
    def decode(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in small_batches(packed):
            own = encoder(tokenizer_folder)
            yield pa.array([own.decode(np.frombuffer(p.as_py() or b"", "<u4")) for p in rows],
                           pa.string())

    return tokens.withColumn("decoded_text", decode(token_ids))


def with_round_trip(documents: DataFrame, tokenizer_folder: str, text: str = "text") -> DataFrame:
    """Both ``token_ids`` and the ``decoded_text`` they give, in one pass over the texts."""

    @F.arrow_udf("token_ids binary, decoded_text string")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in small_batches(texts):
            own = encoder(tokenizer_folder)
            ids = [own.encode(t.as_py()) for t in rows]
            yield pa.StructArray.from_arrays(
                [pa.array([i.tobytes() for i in ids], pa.binary()),
                 pa.array([own.decode(i) for i in ids], pa.string())],
                ["token_ids", "decoded_text"])

    return (documents.withColumn("_tokens", both(text))
            .select(*(c for c in documents.columns if c not in ("token_ids", "decoded_text")),
                    "_tokens.token_ids", "_tokens.decoded_text"))


def document_tokens(spark: SparkSession, tables_dir: str,
                    tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them.

    Without ``tokenizer_folder`` the environment variable TOKENIZER_DIR names it.
    """
    folder = tokenizer_folder or default_tokenizer_folder()
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_round_trip(documents, folder).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))


def default_tokenizer_folder() -> str:
    """The folder that the environment variable TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]
