"""Finds benchmark passages in training texts with a positional inverted index.

The index is split by document: each block of training texts lists, for every
term that the benchmark uses, the positions where it stands. A benchmark
window is searched from its rarest term: that term's positions, shifted by its
place in the window, are intersected with the shifted lists of the other
terms, rarest first, until a start is refuted or all terms agree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from clicktrail.llm.text import PLAIN, Block, blocks, find_words, span_hasher

WINDOW_WORDS = 13

#: Text bytes indexed at a time.
INDEX_BYTES = 4 << 20

#: Benchmark text sent to the tasks at a time; a larger benchmark takes several searches.
BENCHMARK_BYTES = 16 << 20

_POSITION_BITS = np.uint64(40)

SPAN_TYPE = "array<struct<first_word: bigint, last_word: bigint>>"


def _flat(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ragged groups of the given sizes: each entry's group and its number inside the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


class Queries(NamedTuple):
    """Benchmark items as term numbers: all their windows, and their distinct terms for nearness."""

    ids: list[str]
    terms: np.ndarray
    windows: np.ndarray
    window_items: np.ndarray
    item_terms: list[np.ndarray]
    spans: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[str, str]], window: int) -> Queries:
        texts = pa.array([text or "" for _, text in rows], pa.string())
        items = []
        for block in blocks(texts):
            words = find_words(block, PLAIN)
            hashes = span_hasher(block)(words.starts, words.ends)
            items += np.split(hashes, words.row_starts[1:-1])
        terms, uses = np.unique(np.concatenate([*items, np.zeros(0, np.uint64)]), return_counts=True)
        windows, owners, distinct = [], [], []
        for i, hashes in enumerate(items):
            numbers = np.searchsorted(terms, hashes)
            if len(numbers):
                padded = np.concatenate([numbers, np.full(max(0, window - len(numbers)), -1)])
                own = np.unique(np.lib.stride_tricks.sliding_window_view(padded, window), axis=0)
                windows.append(own)
                owners.append(np.full(len(own), i))
            own_terms = np.unique(numbers)
            distinct.append(own_terms[np.lexsort((own_terms, uses[own_terms]))])
        return cls(
            [str(item) for item, _ in rows],
            terms,
            np.concatenate([*windows, np.zeros((0, window), np.int64)]),
            np.concatenate([*owners, np.zeros(0, np.int64)]),
            distinct,
            np.array([2 * len(h) for h in items], dtype=np.int64),
        )


class Postings:
    """Positions of the query terms in a block of texts; rows stand `gap` positions apart."""

    def __init__(self, block: Block, queries: Queries, gap: int):
        words = find_words(block, PLAIN)
        hashes = span_hasher(block)(words.starts, words.ends)
        self.n_words = np.diff(words.row_starts)
        self.row_positions = words.row_starts[:-1] + gap * np.arange(block.rows)
        self.size = len(hashes) + gap * (block.rows + 1)
        self.counts = np.zeros(len(queries.terms) + 1, dtype=np.int64)
        self.keys = np.zeros(0, dtype=np.uint64)
        if not len(queries.terms) or not len(hashes):
            return
        terms = np.minimum(np.searchsorted(queries.terms, hashes), len(queries.terms) - 1)
        known = np.flatnonzero(queries.terms[terms] == hashes)
        positions = known + gap * (np.searchsorted(words.row_starts, known, side="right") - 1)
        self.keys = np.sort((terms[known].astype(np.uint64) << _POSITION_BITS) | positions.astype(np.uint64))
        self.counts[:-1] = np.bincount(terms[known], minlength=len(queries.terms))
        self.firsts = np.cumsum(self.counts) - self.counts

    def next_place(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """The first position of each term at or after the given one; a very large number if there is none."""
        wanted = (terms.astype(np.uint64) << _POSITION_BITS) | np.maximum(positions, 0).astype(np.uint64)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at]
        good = (found >> _POSITION_BITS == terms.astype(np.uint64)) & (found >= wanted)
        return np.where(good, (found & np.uint64((1 << 40) - 1)).astype(np.int64), np.int64(1) << 60)

    def places(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of the terms, as (index into terms, position)."""
        owner, number = _flat(self.counts[terms])
        keys = self.keys[self.firsts[terms][owner] + number]
        return owner, (keys & np.uint64((1 << 40) - 1)).astype(np.int64)

    def phrases(self, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
        """(window, start position) of every place where a whole window stands."""
        counts = np.where(queries.windows < 0, np.int64(1) << 60, self.counts[queries.windows])
        possible = np.flatnonzero(counts.min(axis=1) > 0)
        order = np.argsort(counts[possible], axis=1, kind="stable")
        rarest = queries.windows[possible, order[:, 0]]
        owner, starts = self.places(rarest)
        starts = starts - order[owner, 0]
        for rank in range(1, queries.windows.shape[1]):
            offset = order[owner, rank]
            terms = queries.windows[possible[owner], offset]
            wanted = starts + offset
            stays = (terms < 0) | ((starts >= 0) & (self.next_place(np.maximum(terms, 0), wanted) == wanted))
            owner, starts = owner[stays], starts[stays]
        return possible[owner], starts

    def near(self, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
        """(item, position) where all terms of an item stand close to its least used term, in any order."""
        items = np.array(
            [i for i, terms in enumerate(queries.item_terms) if len(terms) and self.counts[terms].min() > 0], np.int64
        )
        if not len(items):
            return items, items
        owner, positions = self.places(np.array([queries.item_terms[i][0] for i in items]))
        sizes = np.array([len(queries.item_terms[i]) for i in items])
        table = np.full((len(items), sizes.max()), -1)
        for row, i in enumerate(items):
            terms = queries.item_terms[i][1:]
            table[row, : len(terms)] = terms[np.argsort(self.counts[terms], kind="stable")]
        for rank in range(table.shape[1]):
            terms, reach = table[owner, rank], queries.spans[items[owner]]
            stays = (terms < 0) | (self.next_place(np.maximum(terms, 0), positions - reach) <= positions + reach)
            owner, positions = owner[stays], positions[stays]
        return items[owner], positions


def _search(block: Block, queries: Queries) -> tuple[np.ndarray, np.ndarray, list, list]:
    """Per row of the block: its words, a flag per word that is hit (rows apart), the items found and the items near."""
    gap = int(max([queries.windows.shape[1], *queries.spans])) + 1
    index = Postings(block, queries, gap)
    edges = np.zeros(index.size + 1, dtype=np.int32)
    found, near = [set() for _ in range(block.rows)], [set() for _ in range(block.rows)]
    if len(index.keys):
        windows, starts = index.phrases(queries)
        lengths = (queries.windows[windows] >= 0).sum(axis=1)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + lengths, -1)
        for out, (items, positions) in (
            (found, (queries.window_items[windows], starts)),
            (near, index.near(queries)),
        ):
            rows = np.searchsorted(index.row_positions, positions, side="right") - 1
            for row, item in np.unique(np.stack([rows, items], axis=1), axis=0).tolist():
                out[row].add(queries.ids[item])
    hit = np.cumsum(edges) > 0
    return index.n_words, [hit[a : a + n] for a, n in zip(index.row_positions, index.n_words)], found, near


def _runs(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"first_word": int(a), "last_word": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def _benchmark_parts(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The items that have an id and a text, in parts of at most about `limit` bytes."""
    part, size = [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        part.append((row["item_id"], row["text"]))
        size += len(row["text"]) + 100
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, benchmark_bytes: int = BENCHMARK_BYTES
) -> DataFrame:
    """(doc_id, n_words, hits, items, near_items) for every row of `docs`.

    Words are runs of digits, letters and characters beyond ASCII, A-Z read as
    a-z. `hits` are the runs of document words that lie in a place of any
    `window` consecutive words of an item, or of a whole shorter item; `items`
    are the ids, as text, of the items found so. `near_items` are those whose
    words all stand close together in any order. Null texts have no words,
    repeated rows are answered alike, and items without id, text or words find
    nothing. The benchmark goes to the tasks in parts of bounded size.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, hits {SPAN_TYPE}, items array<string>, near_items array<string>"
    span_arrow = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64())]))
    found = docs.select(
        "doc_id",
        F.lit(0).cast("bigint").alias("n_words"),
        F.expr(f"cast(array() as {SPAN_TYPE})").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
        F.expr("cast(array() as array<string>)").alias("near_items"),
        "text",
    )
    context = docs.sparkSession.sparkContext

    def search(found: DataFrame, part: list[tuple[str, str]], last: bool) -> DataFrame:
        queries_sent = context.broadcast(Queries.build(part, window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = queries_sent.value
            for batch in batches:
                for block in blocks(batch.column(5), INDEX_BYTES):
                    rows = batch.slice(block.first, block.rows)
                    n_words, hits, items, near = _search(block, queries)
                    spans, before = [], rows.column(2).to_pylist()
                    for old, hit in zip(before, hits):
                        for span in old:
                            hit[span["first_word"] : span["last_word"] + 1] = True
                        spans.append(_runs(hit) if hit.any() else [])
                    merged = [
                        pa.array([sorted({*a, *b}) for a, b in zip(column.to_pylist(), new)], pa.list_(pa.string()))
                        for column, new in ((rows.column(3), items), (rows.column(4), near))
                    ]
                    columns = [rows.column(0), pa.array(n_words), pa.array(spans, span_arrow), *merged]
                    names = ["doc_id", "n_words", "hits", "items", "near_items"]
                    if not last:
                        columns, names = [*columns, rows.column(5)], [*names, "text"]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

        return found.mapInArrow(run, schema if last else f"{schema}, text string")

    waiting: list[tuple[str, str]] = []
    for part in _benchmark_parts(benchmark, benchmark_bytes):
        if waiting:
            found = search(found, waiting, last=False)
        waiting = part
    return search(found, waiting, last=True)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document the benchmark covers; one with a twentieth of its words hit is contaminated."""
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s.last_word - s.first_word + 1)
    return (
        find_passages(docs, benchmark)
        .withColumn("n_hit", n_hit)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("bigint").alias("n_items"),
            F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
            "hits",
            "items",
            "near_items",
        )
    )


def decontaminate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in the whole documents table."""
    read = lambda name: spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    return contamination(read("documents"), read("benchmark"))
