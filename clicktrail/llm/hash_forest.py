"""Nearest vectors by inner product, found in a forest of sorted hash strings.

Rows are dealt into blocks. Each block keeps its vectors and, for every tree,
a sorted array of long bit strings, one bit for each of the tree's random
hyperplanes. A query first descends: its neighbours in a sorted array are the
rows that share the longest prefix with it, however long that is. Their scores
tell how far off a row may lie that still belongs to the answer. All trees then
ascend together to the prefix length at which such a row is missed by every
tree with a small chance only, and all rows below are scored. Queries meet the
blocks one by one, so a task holds one block and a slice of the queries.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

NEIGHBOURS = 20

#: The rows whose id is a multiple of this are the queries of `search_embeddings`.
QUERY_EVERY = 20

TREES, BITS = 16, 32

#: Chance that all trees miss a row as near as the last of the rows found by descending.
MISS = 0.05

#: Rows looked at on each side of a query's place in every sorted array when descending.
BESIDE = 12

#: A block holds this many times the square root of the number of rows, so that neither blocks nor their number grow with the table alone.
BLOCK_ROWS_PER_ROOT = 64

#: No block holds more numbers than this on average (256 MB of floats).
BLOCK_NUMBERS = 1 << 26

#: So many queries descend at once that the vectors looked at hold about this many numbers.
SLICE_NUMBERS = 1 << 22


def _vectors(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


class Forest:
    """One block's vectors with their sorted hash strings.

    For inner products, lengths matter as well as angles. Every vector gets one
    more component that brings it to the length of the block's longest one;
    then the largest inner product is the smallest angle.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.longest = lengths.max()
        rest = np.sqrt(np.maximum(self.longest**2 - lengths**2, 0))
        self.planes = np.random.default_rng(0).standard_normal((TREES, vectors.shape[1] + 1, BITS)).astype(np.float32)
        self.sorted, self.order = [], []
        for planes in self.planes:
            codes = self._codes(vectors @ planes[:-1] + np.outer(rest, planes[-1]))
            order = np.argsort(codes, kind="stable")
            self.order.append(order.astype(np.int32))
            self.sorted.append(codes[order])

    @staticmethod
    def _codes(sides: np.ndarray) -> np.ndarray:
        """Bit strings as numbers that sort like them."""
        return np.packbits(sides > 0, axis=1).view(">u4")[:, 0].astype(np.int64)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(row of the query, ids, scores) of the `count` nearest rows of the block, best first, ties to smaller ids."""
        codes = [self._codes(queries @ planes[:-1]) for planes in self.planes]
        lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
        last = self._descend(query_ids, queries, codes, count)
        angle = np.arccos(np.clip(last / (lengths * self.longest), -1, 1))
        with np.errstate(divide="ignore"):
            levels = np.log(1 - MISS ** (1 / TREES)) / np.log(np.maximum(1 - angle / math.pi, 1e-9))
        levels = np.where(np.isfinite(last), np.clip(levels, 0, BITS), 0).astype(int)
        for at, level in enumerate(levels):
            found = self._ascend([tree[at] for tree in codes], level)
            found = found[self.ids[found] != query_ids[at]]
            scores = self.vectors[found] @ queries[at]
            if len(found) > count:
                # Rounding may swap near ties, so that all that come close to the last place are scored again in full.
                least = np.partition(scores, len(scores) - count)[len(scores) - count]
                found = found[scores >= least - 1e-5 * lengths[at] * self.longest]
            exact = (self.vectors[found].astype(np.float64) * queries[at].astype(np.float64)).sum(axis=1)
            best = np.lexsort((self.ids[found], -exact))[:count]
            yield at, self.ids[found[best]], exact[best]

    def _descend(self, query_ids: np.ndarray, queries: np.ndarray, codes: list[np.ndarray], count: int) -> np.ndarray:
        """The score of the last of `count` rows among those that share the longest prefixes with each query."""
        beside = np.arange(-BESIDE, BESIDE)
        near = [
            order[np.clip(np.searchsorted(ranked, code)[:, None] + beside, 0, len(order) - 1)]
            for order, ranked, code in zip(self.order, self.sorted, codes)
        ]
        near = np.sort(np.concatenate(near, axis=1), axis=1)
        scores = np.einsum("qcd,qd->qc", self.vectors[near], queries).astype(np.float64)
        scores[:, 1:][near[:, 1:] == near[:, :-1]] = -np.inf
        scores[self.ids[near] == query_ids[:, None]] = -np.inf
        if scores.shape[1] < count:
            return np.full(len(queries), -np.inf)
        return np.partition(scores, scores.shape[1] - count, axis=1)[:, scores.shape[1] - count]

    def _ascend(self, codes: list[int], level: int) -> np.ndarray:
        """Rows that share the first `level` bits with the query in any tree."""
        if level == 0:
            return np.arange(len(self.ids))
        reached = np.zeros(len(self.ids), dtype=bool)
        width = 1 << (BITS - level)
        for order, ranked, code in zip(self.order, self.sorted, codes):
            start = code // width * width
            first, last = np.searchsorted(ranked, [start, start + width])
            reached[order[first:last]] = True
        return np.flatnonzero(reached)


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the `count` rows of `vectors` with the largest inner product with each query.

    Both tables have vec_id (a whole number) and embedding; other columns are
    ignored. A row is no neighbour of a query with its own id. Scores are inner
    products in double precision, and equal ones go by vec_id. Rows without an
    id take no part, nor do vectors that are null, zero, or hold null or
    non-finite components. Vectors of different lengths never meet. Where
    fewer rows exist, all are returned; empty tables give an empty result.
    """
    def usable(table: DataFrame) -> DataFrame:
        wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        filled = F.exists("embedding", lambda x: x != 0)
        return table.where(F.col("vec_id").isNotNull() & ~wrong & filled).select(
            F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.size("embedding").alias("dimension")
        )

    rows = usable(vectors)
    total, widest = rows.agg(F.count(F.lit(1)), F.coalesce(F.max("dimension"), F.lit(1))).first()
    block_rows = max(1, min(BLOCK_ROWS_PER_ROOT * math.isqrt(total), BLOCK_NUMBERS // widest))
    blocks = max(1, math.ceil(total / block_rows))
    dealt = rows.select("dimension", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(0).alias("asks"), "vec_id", "embedding")
    asked = usable(queries).select(
        "dimension", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), F.lit(1).alias("asks"), "vec_id", "embedding"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, parts, forest = None, [], [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], axis=1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for first, last in zip([0, *edges], [*edges, batch.num_rows]):
                block, asks = tuple(keys[first, :2]), keys[first, 2]
                if block != at:
                    at, ids, parts, forest = block, [], [], None
                piece = batch.slice(first, last - first)
                names, matrix = piece.column(3).to_numpy(zero_copy_only=False), _vectors(piece.column(4))
                if not asks:
                    ids.append(names)
                    parts.append(matrix)
                    continue
                if forest is None:
                    if not ids:
                        continue
                    forest, ids, parts = Forest(np.concatenate(ids), np.concatenate(parts)), [], []
                step = max(1, SLICE_NUMBERS // (2 * BESIDE * TREES * matrix.shape[1]))
                for start in range(0, len(names), step):
                    some = slice(start, start + step)
                    found = list(forest.search(names[some], matrix[some], count))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(names[some], [len(f[1]) for f in found])),
                            pa.array(np.concatenate([f[1] for f in found])),
                            pa.array(np.concatenate([f[2] for f in found])),
                        ],
                        names=["query_id", "vec_id", "score"],
                    )

    found = (
        dealt.unionByName(asked)
        .repartition(3 * blocks, "dimension", "block")
        .sortWithinPartitions("dimension", "block", "asks")
        .mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest neighbours of every row of the embeddings table whose id is a multiple of QUERY_EVERY."""
    vectors = spark.read.parquet(os.path.join(source_dir, "embeddings.parquet"))
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
