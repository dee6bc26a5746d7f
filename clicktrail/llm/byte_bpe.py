"""Encodes texts to byte-level BPE ids by a tree reduction, and decodes them.

A text is halved until the parts are short, the parts are encoded on their
own, and neighbours are joined up the tree. A join encodes a window around the
seam again. The window grows on either side until it ends where a word does
(a character that is not white space before one that is). The split pattern
can never match across such a place, so the tokens outside the window are
those of the whole text. Decoding concatenates bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: What one match of this pattern covers is merged on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 4096
FIRST_WINDOW = 32

_WORD_END = re.compile(r"(?<=[^\s])(?=[ \n])")


class ByteBpe:
    """An encoder over the merge ranks of a .tiktoken file's contents."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.tokens = [b""] * (max(table.values(), default=-1) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        if len(text) <= LEAF_CHARS:
            return self._leaf.encode_ordinary(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        size = FIRST_WINDOW
        while True:
            ends = [m.start() for m in _WORD_END.finditer(left, max(0, len(left) - size))]
            if ends or size >= len(left):
                start = ends[-1] if ends else 0
                break
            size *= 2
        size = FIRST_WINDOW
        while True:
            found = _WORD_END.search(right, 0, min(len(right), size))
            if found or size >= len(right):
                end = found.start() if found else len(right)
                break
            size *= 2
        keep = len(left_ids) - self._count(reversed(left_ids), len(left[start:].encode()))
        skip = self._count(iter(right_ids), len(right[:end].encode()))
        return left_ids[:keep] + self._leaf.encode_ordinary(left[start:] + right[:end]) + right_ids[skip:]

    def _count(self, ids: Iterator[int], size: int) -> int:
        """How many of the leading ids make up `size` bytes."""
        count = 0
        while size > 0:
            size -= len(self.tokens[next(ids)])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids."""
        if len(ids) <= LEAF_CHARS:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _codec(ranks: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(ranks, pattern)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The contents of a rank file of under 1 MB, from `folder` or else from where TOKENIZER_DIR points."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _texts(column: pa.Array) -> Iterator[str]:
    for at in range(0, len(column), 256):
        for text in column.slice(at, 256).to_pylist():
            yield text or ""


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, n_tokens, ids) for every row; a null or empty text has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [codec.encode(t) for t in _texts(rows.column(1))]
                counts = np.array([len(x) for x in ids], dtype=np.int64)
                flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=int(counts.sum()))
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(counts), pa.ListArray.from_arrays(offsets, pa.array(flat))],
                    names=["doc_id", "n_tokens", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, text) for rows with `ids`; bytes that are not valid UTF-8 become U+FFFD, null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, pattern)
        for batch in batches:
            texts = [codec.decode(ids or []).decode(errors="replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def token_digests(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): fingerprints of each text's ids and of the bytes they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, pattern)
        decimals = list(map(str, range(len(codec.tokens))))
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in _texts(batch.column(1)):
                ids = codec.encode(text)
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(",".join(map(decimals.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(text_digests)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def tokenize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token fingerprints of the whole documents table."""
    return token_digests(spark.read.parquet(os.path.join(source_dir, "documents.parquet")), read_ranks())
