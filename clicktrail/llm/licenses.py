"""Finds short license notices in texts, misspelt ones included.

A notice of n characters found with at most k edits holds at least one of
k + 1 equal pieces of itself unchanged. Those pieces are searched as exact
strings, which is fast, and only around their places does the regex library
look for the whole notice with up to k edits.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F


class Notice(NamedTuple):
    """A phrase in lower-case words, its license label and the edits allowed in it. Its digits must stand as they are."""

    phrase: str
    label: str
    edits: int


#: Phrases whose exact places are also counted on their own.
BASE_NOTICES = (
    Notice("under the mit license", "mit", 2),
    Notice("apache license version 2", "apache-2", 2),
    Notice("cc by nc", "cc-by-nc", 0),
)

NOTICES = (
    *BASE_NOTICES,
    Notice("gnu general public license version 2", "gpl-2", 2),
    Notice("gnu general public license version 3", "gpl-3", 2),
    Notice("gnu general public license", "gpl", 2),
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("gnu affero general public license", "agpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("bsd 3 clause license", "bsd-3-clause", 2),
    Notice("bsd 2 clause license", "bsd-2-clause", 2),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("all rights reserved", "all-rights-reserved", 2),
)

_WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20
    for c in range(256)
)

MATCH_TYPE = "array<struct<label: string, phrase: string, first_word: bigint, last_word: bigint, edits: int, found: string>>"


def normalise(text: bytes | None) -> bytes:
    """Lower-case words joined by single spaces, with one space at either end."""
    return b" " + b" ".join((text or b"").translate(_WORD_BYTES).split()) + b" "


def _pieces(notice: Notice) -> list[tuple[int, bytes]]:
    """The notice cut into edits + 1 pieces, each with its place."""
    phrase, parts = notice.phrase.encode(), notice.edits + 1
    cuts = [len(phrase) * i // parts for i in range(parts + 1)]
    return [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


def _places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


class NoticeFinder:
    """Finds the given notices in normalised texts."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.notices = [
            (n, _pieces(n), regex.compile(rf"(?b)(?<= )(?:{regex.escape(n.phrase)}){{e<={n.edits}}}(?= )"))
            for n in notices
        ]

    def find(self, text: bytes) -> list[dict]:
        """Every place of every notice, with the words it spans, its edits and the text found."""
        found = []
        for notice, pieces, pattern in self.notices:
            exact, size = f" {notice.phrase} ".encode(), len(notice.phrase.encode())
            # Disjoint (start, end, edits) in text order.
            spans = [(at + 1, at + 1 + size, 0) for at in _places(text, exact)]
            if notice.edits:
                known = {a for a, _, _ in spans}
                for at in sorted({p - shift for shift, piece in pieces for p in _places(text, piece)} - known):
                    start = text.rfind(b" ", 0, max(1, at - notice.edits))
                    end = text.find(b" ", min(len(text) - 1, at + size + notice.edits))
                    window = text[max(0, start) : end + 1].decode(errors="replace")
                    m = pattern.search(window)
                    if m and _digits(m[0]) == _digits(notice.phrase):
                        a = max(0, start) + len(window[: m.start()].encode())
                        b = a + len(m[0].encode())
                        i = bisect_left(spans, (a,))
                        if not (i and spans[i - 1][1] > a or i < len(spans) and spans[i][0] < b):
                            spans.insert(i, (a, b, sum(m.fuzzy_counts)))
            words, counted = -1, 0
            for a, b, edits in spans:
                words, counted = words + text.count(b" ", counted, a), a
                found.append(
                    {
                        "label": notice.label,
                        "phrase": notice.phrase,
                        "first_word": words,
                        "last_word": words + text.count(b" ", a, b),
                        "edits": edits,
                        "found": text[a:b].decode(errors="replace"),
                    }
                )
        return found


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def find_notices(
    docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """License notices of every text: (id, n_words, matches).

    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased; what stands between words does not matter. Each match names
    its label, its first and last word counted from 0, its edits and the text
    found. There is one row per input row: a null or empty text has no words
    and no matches, repeated ids stay apart, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            for part in range(0, batch.num_rows, 512):
                rows = batch.slice(part, 512)
                texts = [normalise(t) for t in rows.column(1).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array([max(0, t.count(b" ") - 1) if len(t) > 2 else 0 for t in texts], pa.int64()),
                        pa.array([finder.find(t) for t in texts], _MATCH_ARROW),
                    ],
                    names=[id_column, "n_words", "matches"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {kind}, n_words bigint, matches {MATCH_TYPE}"
    )


_MATCH_ARROW = pa.list_(
    pa.struct(
        [
            ("label", pa.string()),
            ("phrase", pa.string()),
            ("first_word", pa.int64()),
            ("last_word", pa.int64()),
            ("edits", pa.int32()),
            ("found", pa.string()),
        ]
    )
)


def license_labels(docs: DataFrame) -> DataFrame:
    """License labels of each document.

    The base columns count exact places of the base notices only; labels and
    score use every match. The score is the share of the best match's
    characters that needed no edit, 0 without a match.
    """
    phrases = [n.phrase for n in BASE_NOTICES]
    matches = F.col("matches")
    base = F.filter(matches, lambda m: m.phrase.isin(phrases) & (m.edits == 0))
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m.label))), ",")
    closeness = F.transform(matches, lambda m: F.greatest(F.lit(0.0), 1 - m.edits / F.length(m.phrase)))
    return find_notices(docs).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m.first_word)).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m.first_word)).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(matches).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
        "matches",
    )


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License labels of the whole documents table."""
    return license_labels(spark.read.parquet(os.path.join(source_dir, "documents.parquet")))
