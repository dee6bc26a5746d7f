"""Removes passages that already stand in an earlier document.

Lines are normalised to lower-case words and cut into short units, at places
that only the words nearby decide, so that a passage is cut alike wherever it
stands. Pairs of neighbouring units are hashed and grouped over the whole
corpus, and the earliest place of each is kept. Later places that touch form a
run. Only then are words looked up: each end of a run is extended word by word
as far as it agrees with the words beside the earliest place. Runs that touch
are removed if they make up a passage of enough words, so that a short line
which many texts share stays.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clicktrail.llm.text import SPACED, blocks, find_words, hash_runs, mix, span_hasher

#: Repeated words in a row go only if there are at least this many.
PASSAGE_WORDS = 50

#: In every WINDOW successive places of a line, a unit starts where the GRAM words from there on have the smallest hash. So three
#: units fit into PASSAGE_WORDS words, and a passage within a line holds a whole pair of them.
GRAM, WINDOW = 4, 14

#: A passage can reach so many words beyond its pairs: a part of a unit, and one unit more beside a line's end.
REACH = 2 * (WINDOW + GRAM)

SPANS = "array<struct<start: bigint, end: bigint>>"

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _smallest(values: np.ndarray) -> np.ndarray:
    """Marks the last smallest value of every WINDOW successive ones; no window spans a 0."""
    before, after = (np.full(len(values), WINDOW) for _ in range(2))
    for k in range(min(WINDOW - 1, len(values) - 1), 0, -1):
        before[k:][values[:-k] < values[k:]] = k
        after[:-k][values[k:] <= values[:-k]] = k
    edge = np.arange(len(values))
    return (values > 0) & (np.minimum(before, edge + 1) + np.minimum(after, len(values) - edge) > WINDOW)


def hash_places(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, digest) for every pair of units in a line, and every line of one unit.

    Bounds count the document's words from 0. Words are equal if they are so
    with A-Z read as a-z. Digests have 64 bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = find_words(block, SPACED)
                n = len(words.starts)
                if not n:
                    continue
                hashes = span_hasher(block)(words.starts, words.ends)
                line_starts = np.union1d(block.offsets[:-1], np.flatnonzero(block.data == 10) + 1)
                line_of = np.searchsorted(line_starts, words.starts, side="right")
                opens_line = np.concatenate(([True], line_of[1:] != line_of[:-1]))
                opens_unit = opens_line.copy()
                if n >= GRAM:
                    grams = hash_runs(hashes, GRAM) | np.uint64(1)
                    grams[line_of[: len(grams)] != line_of[GRAM - 1 :]] = 0
                    opens_unit[: len(grams)] |= _smallest(grams)
                bounds = np.append(np.flatnonzero(opens_unit), n)
                order = np.arange(n) - np.repeat(bounds[:-1], np.diff(bounds))
                units = mix(np.add.reduceat(mix(hashes + order.astype(np.uint64)), bounds[:-1]))
                paired = np.append(~opens_line[bounds[1:-1]], False)
                pairs = mix(units * np.uint64(3) + np.roll(units, -1))
                at = np.flatnonzero(paired | opens_line[bounds[:-1]])
                starts, ends = bounds[at], bounds[at + 1 + paired[at]]
                rows = np.searchsorted(words.row_starts, starts, side="right") - 1
                row_starts = words.row_starts[rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows + block.first)),
                        pa.array((starts - row_starts).astype(np.int32)),
                        pa.array((ends - row_starts).astype(np.int32)),
                        pa.array(np.where(paired, pairs, units)[at].view(np.int64)),
                    ],
                    names=["doc_id", "start", "end", "digest"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, start int, end int, digest bigint")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, left, right): touching places that stand earlier, as one run of words.

    `left` and `right` say where the words beside the run continue earlier:
    the document and the word at which the earliest place of the run's first
    pair starts, and at which that of its last pair ends. The earliest place
    is the one with the smallest doc_id, then the smallest word number. Rows
    with a null id are left alone and never the earliest. Rows that share an id
    are one document: words at the same place in each of them are one place.
    """
    places = hash_places(docs.where("doc_id is not null"))
    place = F.struct("doc_id", "start")
    later = places.join(places.groupBy("digest").agg(F.min(place).alias("first")), "digest").where(place != F.col("first"))
    in_doc = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    first_end = (F.col("first.start") + F.col("end") - F.col("start")).alias("at")
    return (
        later.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("bigint"))
        .withColumn("run", F.sum("apart").over(in_doc.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min_by(F.struct("first.doc_id", F.col("first.start").alias("at")), "start").alias("left"),
            F.max_by(F.struct("first.doc_id", first_end), "end").alias("right"),
        )
        .drop("run")
    )


def _hashed_rows(column: pa.Array, wanted: list) -> Iterator[tuple[int, np.ndarray]]:
    """(row, its word hashes) for every row of a text column that has something in `wanted`."""
    for block in blocks(column):
        rows = [r for r in range(block.rows) if wanted[block.first + r]]
        if rows:
            words = find_words(block, SPACED)
            hashes = span_hasher(block)(words.starts, words.ends).view(np.int64)
            for r in rows:
                yield block.first + r, hashes[words.row_starts[r] : words.row_starts[r + 1]]


def _beside(hashes: np.ndarray, at: int, onward: bool) -> np.ndarray:
    """Up to REACH words from a place on, nearest first."""
    return hashes[at : at + REACH] if onward else hashes[max(at - REACH, 0) : at][::-1]


def _words_beside(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, at, onward, words): the hashes of the words before or after each of some places."""
    asked = places.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("at", "onward")).alias("_asked"))
    rows = docs.join(asked, "doc_id", "left")
    asked_at, text_at, id_at = (rows.columns.index(c) for c in ("_asked", "text", "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column(asked_at).to_pylist()
            for row, hashes in _hashed_rows(batch.column(text_at), asked):
                at, onward = ([a[k] for a in asked[row]] for k in ("at", "onward"))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(id_at).take(pa.array([row] * len(at))),
                        pa.array(at, pa.int32()),
                        pa.array(onward),
                        pa.array([_beside(hashes, a, o) for a, o in zip(at, onward)], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "at", "onward", "words"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"doc_id {kind}, at int, onward boolean, words array<bigint>")
    return found.groupBy("doc_id", "at", "onward").agg(F.max("words").alias("words"))


def _agreeing(own: np.ndarray, earlier: list[int]) -> int:
    size = min(len(own), len(earlier))
    differ = np.flatnonzero(own[:size] != np.array(earlier[:size], dtype=np.int64))
    return int(differ[0]) if len(differ) else size


def _passages(hashes: np.ndarray, runs: list[dict], passage_words: int) -> list[dict]:
    """The runs, extended and joined where they touch, that have enough words."""
    joined: list[dict] = []
    bounds = [
        (
            run["start"] - _agreeing(_beside(hashes, run["start"], False), run["before"] or []),
            run["end"] + _agreeing(_beside(hashes, run["end"], True), run["after"] or []),
        )
        for run in runs
        if run["end"] <= len(hashes)
    ]
    for start, end in sorted(bounds):
        if joined and start <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], end)
        else:
            joined.append({"start": start, "end": end})
    return [p for p in joined if p["end"] - p["start"] >= passage_words]


def _cut(text: str, passages: list[dict]) -> tuple[str, list[dict]]:
    """The text without the given passages, and their bounds in the original text, line by line.

    A line of which no word is left goes as a whole.
    """
    gone = np.zeros(max(p["end"] for p in passages) + 1, dtype=bool)
    for passage in passages:
        gone[passage["start"] : passage["end"]] = True
    kept, spans, at, number = [], [], 0, 0
    for line in text.split("\n"):
        starts = [word.start() for word in _WORD.finditer(line)]
        cut = gone[number : number + len(starts)].tolist()
        cut += [False] * (len(starts) - len(cut))
        number += len(starts)
        if starts and all(cut):
            spans.append({"start": at, "end": at + len(line)})
        else:
            left, done = [], 0
            edges = np.flatnonzero(np.diff([False, *cut, False])).tolist()
            for first, after in zip(edges[::2], edges[1::2]):
                end = starts[after] if after < len(starts) else len(line)
                left.append(line[done : starts[first]])
                spans.append({"start": at + starts[first], "end": at + end})
                done = end
            kept.append("".join(left) + line[done:])
        at += len(line) + 1
    return "\n".join(kept), spans


def remove_repeats(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Every row of `docs` with the repeated passages taken out of its text, and `removed`.

    `removed` lists what was removed of each line as character bounds in the
    original text. Other columns stay as they are; one named removed gives way. A null
    text stays null, and a text that only repeats earlier ones becomes empty.
    """
    columns = [c for c in docs.columns if c != "removed"]
    runs = repeated_runs(docs).checkpoint()
    # Both joins below read the same exchange of the texts, since neither drops a column or a row before it.
    dealt = docs.select(*columns).repartition("doc_id")
    ends = runs.select("left.doc_id", "left.at", F.lit(False).alias("onward")).unionByName(
        runs.select("right.doc_id", "right.at", F.lit(True).alias("onward"))
    )
    words = _words_beside(dealt, ends)
    for side, onward, name in (("left", False, "before"), ("right", True, "after")):
        found = words.where(F.col("onward") == onward).select(F.struct("doc_id", "at").alias(side), F.col("words").alias(name))
        runs = runs.join(found, side, "left")
    listed = runs.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "end", "before", "after")).alias("_runs"))
    rows = dealt.join(listed, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    text_at = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                texts, found = batch.column(text_at).to_pylist(), batch.column(len(columns)).to_pylist()
                spans: list[list[dict]] = [[] for _ in texts]
                for row, hashes in _hashed_rows(batch.column(text_at), found):
                    passages = _passages(hashes, found[row], passage_words)
                    if passages:
                        texts[row], spans[row] = _cut(texts[row], passages)
                out = batch.columns[:-1]
                out[text_at] = pa.array(texts, pa.string())
                bounds = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays([*out, bounds], names=[*columns, "removed"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(run, ", ".join([*fields, f"removed {SPANS}"]))


def dedup_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole documents table without repeated passages."""
    return remove_repeats(spark.read.parquet(os.path.join(source_dir, "documents.parquet"))).select(
        "doc_id", "text", "removed"
    )
