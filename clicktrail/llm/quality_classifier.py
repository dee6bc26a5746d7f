"""Scores text quality with a convolutional network over raw bytes, in numpy.

A text is read as one symbol per byte. Bytes of a word that only repeats the
word before it share one symbol of their own, so that a filter can see
stuttering text. Filters four symbols wide slide over the whole text. Their
responses are max-pooled in chunks of 256 bytes that overlap by half, and the
mean and the maximum over all chunks give one probability.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from clicktrail.llm.text import SPACED, Block, blocks, find_words, span_hasher
from clicktrail.llm.training import Adam, in_fold, labelled_sample, sigmoid

WIDTH = 4
HALF_CHUNK = 128
REPEATED, PAD = 256, 257
SYMBOLS = 258

#: Labelled texts that the network is fitted on, at most.
SAMPLE_ROWS = 2000

#: Scores from here on count as good text.
KEEP_SCORE = 0.3


def symbols(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The block's symbols, each row followed by WIDTH pads, and the rows' offsets in them."""
    words = find_words(block, SPACED)
    hashes = span_hasher(block)(words.starts, words.ends)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    firsts = words.row_starts[:-1]
    again[firsts[firsts < len(again)]] = False
    edges = np.zeros(len(block.data) + 1, dtype=np.int8)
    np.add.at(edges, words.starts[again], 1)
    np.add.at(edges, words.ends[again], -1)
    read = np.where(np.cumsum(edges[:-1], dtype=np.int8) > 0, np.uint16(REPEATED), block.data.astype(np.uint16))
    offsets = block.offsets + WIDTH * np.arange(len(block.offsets))
    out = np.full(offsets[-1], PAD, dtype=np.uint16)
    out[np.arange(len(read)) + np.repeat(WIDTH * np.arange(block.rows), np.diff(block.offsets))] = read
    return out, offsets


def _halves(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the half chunks of every row, and each row's first half chunk.

    A filter's window may start at any byte of its row and at the first pad.
    """
    counts = -(-(np.diff(offsets) - WIDTH + 1) // HALF_CHUNK)
    rows = np.concatenate([[0], np.cumsum(counts)])
    inside = np.arange(rows[-1]) - np.repeat(rows[:-1], counts)
    return np.repeat(offsets[:-1], counts) + HALF_CHUNK * inside, rows


def _pool(halves: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Mean and maximum per row over chunks of two neighbouring half chunks."""
    chunks = halves.copy()
    np.maximum(chunks[:-1], halves[1:], out=chunks[:-1])
    last = rows[1:] - 1
    chunks[last] = halves[last]
    counts = np.diff(rows)[:, None]
    mean = np.add.reduceat(chunks, rows[:-1]) / counts
    return np.concatenate([mean, np.maximum.reduceat(halves, rows[:-1])], axis=1)


class ByteConvNet:
    """The network: `fit` learns it from texts and 0/1 labels, `score` gives probabilities of label 1."""

    def __init__(self, filters: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.weights = {
            "filters": draw.normal(0, 0.3, (WIDTH, SYMBOLS, filters)).astype(np.float32),
            "head": draw.normal(0, 0.1, 2 * filters).astype(np.float32),
            "bias": np.zeros(1, dtype=np.float32),
        }

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 6, rate: float = 0.02) -> ByteConvNet:
        block_texts = [next(blocks(pa.array([t]))) for t in texts]
        prepared = [symbols(b) for b in block_texts]
        draw, step = np.random.default_rng(1), Adam(self.weights, rate)
        for _ in range(epochs):
            order = draw.permutation(len(texts))
            for at in range(0, len(order), 32):
                chosen = order[at : at + 32]
                step.update(self._gradients([prepared[i][0] for i in chosen], labels[chosen]))
            step.rate *= 0.85
        return self

    def _gradients(self, rows: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        filters = self.weights["filters"]
        count = filters.shape[2]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        read = np.concatenate([*rows, np.full(HALF_CHUNK + WIDTH, PAD, np.uint16)])
        starts, row_halves = _halves(offsets)
        ends = np.minimum(starts + HALF_CHUNK, np.repeat(offsets[1:], np.diff(row_halves)) - WIDTH + 1)
        places = starts[:, None] + np.arange(HALF_CHUNK)
        response = sum(filters[j][read[places + j]] for j in range(WIDTH))
        response[places >= ends[:, None]] = -1e9
        best = response.argmax(axis=1)
        halves = np.take_along_axis(response, best[:, None], axis=1)[:, 0]
        pooled = _pool(halves, row_halves)
        error = (sigmoid(pooled @ self.weights["head"] + self.weights["bias"]) - labels) / len(labels)
        flow = error[:, None] * self.weights["head"]
        # The mean's share goes to the half chunk that gave each chunk's maximum, the maximum's share to the row's best.
        counts = np.diff(row_halves)
        row_of = np.repeat(np.arange(len(rows)), counts)
        following = np.minimum(np.arange(len(halves)) + 1, row_halves[1:][row_of] - 1)
        share = (flow[:, :count] / counts[:, None])[row_of]
        wins = halves >= halves[following]
        back = np.where(wins, share, 0)
        np.add.at(back, following, np.where(wins, 0, share))
        top = halves == np.maximum.reduceat(halves, row_halves[:-1])[row_of]
        top_counts = np.add.reduceat(top, row_halves[:-1], dtype=np.int64)
        back += np.where(top, (flow[:, count:] / top_counts)[row_of], 0)
        gradient = np.zeros_like(filters)
        at = starts[:, None] + best
        for j in range(WIDTH):
            np.add.at(gradient[j], (read[at + j], np.arange(count)[None, :]), back)
        return {
            "filters": gradient + 1e-5 * filters,
            "head": (error @ pooled).astype(np.float32) + 1e-4 * self.weights["head"],
            "bias": np.array([error.sum()], dtype=np.float32),
        }

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text of an Arrow column; null reads as empty."""
        filters = self.weights["filters"]
        pairs = [
            (filters[j][:, None, :] + filters[j + 1][None, :, :]).reshape(SYMBOLS * SYMBOLS, -1) for j in (0, 2)
        ]
        scores = [np.zeros(0)]
        for block in blocks(column, 1 << 18):
            read, offsets = symbols(block)
            pair = read[:-1].astype(np.int32) * SYMBOLS + read[1:]
            response = pairs[0].take(pair[:-2], axis=0)
            response += pairs[1].take(pair[2:], axis=0)
            starts, row_halves = _halves(offsets)
            blocked = (offsets[1:, None] - np.arange(1, WIDTH)).ravel()
            response[blocked[blocked < len(response)]] = -1e9
            halves = np.maximum.reduceat(response, starts)
            scores.append(sigmoid(_pool(halves, row_halves) @ self.weights["head"] + self.weights["bias"]))
        return np.concatenate(scores)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteConvNet:
    """Fit the network on at most `sample_rows` texts whose `quality` is labelled 0 or 1."""
    sample = labelled_sample(docs, labels, "quality", sample_rows)
    return ByteConvNet().fit(sample["text"].tolist(), sample["label"].to_numpy(np.float32))


def score_texts(docs: DataFrame, network: ByteConvNet, columns: list[str] | None = None) -> DataFrame:
    """The given columns (default: doc_id) of every row with `score`, the probability of good text.

    Only the text is read to score it: null reads as empty, an empty text has
    a score like any other, and equal texts have equal scores. A column of the
    input that is named score gives way to the new one.
    """
    columns = [c for c in columns or ["doc_id"] if c != "score"]
    read_text = [] if "text" in columns else ["text"]
    kept = docs.select(*columns, *read_text)
    text_at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(network.score(batch.column(text_at)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], scores], names=[*columns, "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[: len(columns)]]
    return kept.mapInArrow(run, ", ".join([*fields, "score double"]))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; labels of one fold in five are never learned from."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(source_dir, "labels.parquet"))
    held_out = in_fold("doc_id", 5, 0)
    scored = score_texts(docs, fit_quality(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
