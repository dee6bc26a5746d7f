"""Finds toxic texts with a convolutional network over hashed words, in numpy.

A word's vector is the sum of three hashed vectors: of the whole word, of its
first four bytes and of its last four, so that unseen forms of a known word
are still recognised. Filters one, two and three words wide slide over the
whole text, each filter's largest response is kept, and a linear layer turns
them into one probability. A threshold for each language is calibrated on
labelled texts that the network was not fitted on.

All labelled texts are learned from. Counts of the words under each label give
a common start, tasks fit the network on parts of the texts, and the mean of
what they learned is the result.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from clicktrail.llm.text import PLAIN, Block, blocks, find_words, span_hasher
from clicktrail.llm.training import Adam, in_fold, labelled_texts, sigmoid
from clicktrail.sources.storage import stored_rows

WIDTHS = (1, 2, 3)
PARTS = 3
SLOTS = 1 << 15
PAD_SLOT = SLOTS

#: Texts that one task fits the network on, on average.
PART_TEXTS = 4000

#: Thresholds that are tried for each language.
GRID = np.linspace(0.05, 0.95, 19)

#: What tasks learned is added up in whole numbers of this size, so that the order of a sum does not matter.
STEP = 2.0**-30

#: Scores from here on count as toxic where no language threshold is known.
TOXIC_SCORE = 0.7


def word_slots(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots (words x PARTS) of the block, each row followed by pads, and the rows' offsets in them."""
    words, hasher = find_words(block, PLAIN), span_hasher(block)
    pads = max(WIDTHS)
    counts = np.diff(words.row_starts)
    offsets = words.row_starts + pads * np.arange(block.rows + 1)
    out = np.full((offsets[-1], PARTS), PAD_SLOT, dtype=np.int32)
    at = np.arange(len(words.starts)) + np.repeat(pads * np.arange(block.rows), counts)
    spans = (
        (words.starts, words.ends),
        (words.starts, np.minimum(words.starts + 4, words.ends)),
        (np.maximum(words.ends - 4, words.starts), words.ends),
    )
    for part, (starts, ends) in enumerate(spans):
        out[at, part] = (hasher(starts, ends) + np.uint64(part)) % np.uint64(SLOTS)
    return out, offsets


def text_slots(text: str) -> np.ndarray:
    return word_slots(next(blocks(pa.array([text]))))[0]


def count_slots(rows: Iterable[np.ndarray], labels: Iterable[float]) -> np.ndarray:
    """How many texts of each label hold a slot (label x part x slot); every text holds the pad slot."""
    seen = np.zeros((2, PARTS, SLOTS + 1), dtype=np.int64)
    for row, label in zip(rows, labels):
        for part in range(PARTS):
            seen[int(label), part, np.unique(row[:, part])] += 1
    return seen


class WordConvNet:
    """The network: `fit` learns it from texts and 0/1 labels, `score` gives probabilities of label 1."""

    def __init__(self, size: int = 8, filters: int = 4, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.weights = {
            "words": draw.normal(0, 0.05, (PARTS, SLOTS + 1, size)).astype(np.float32),
            "head": np.full(filters * len(WIDTHS), 0.5, dtype=np.float32),
            "bias": np.full(1, -2, dtype=np.float32),
        }
        for width in WIDTHS:
            self.weights[f"filters{width}"] = draw.normal(0, 0.3, (width, size, filters)).astype(np.float32)

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 8, rate: float = 0.02) -> WordConvNet:
        prepared = [text_slots(t) for t in texts]
        self.start_from_counts(count_slots(prepared, labels))
        return self.improve(prepared, labels, epochs, rate)

    def improve(self, prepared: list[np.ndarray], labels: np.ndarray, epochs: int = 8, rate: float = 0.02) -> WordConvNet:
        """Fit the network further, from where it stands, on texts given by their slots."""
        draw, step = np.random.default_rng(1), Adam(self.weights, rate)
        for _ in range(epochs):
            order = draw.permutation(len(prepared))
            for at in range(0, len(order), 64):
                chosen = order[at : at + 64]
                step.update(self._gradients([prepared[i] for i in chosen], labels[chosen]))
            step.rate *= 0.8
        return self

    def start_from_counts(self, seen: np.ndarray) -> None:
        """Let the first number of each hashed vector start as the log odds of label 1 in texts that hold it."""
        totals = seen[:, 0, PAD_SLOT] + 2.0
        odds = np.log((seen[1] + 1) / totals[1]) - np.log((seen[0] + 1) / totals[0])
        odds[seen.sum(axis=0) < 3] = 0
        self.weights["words"][:, :, 0] = np.clip(odds, -3, 3) / 3
        self.weights["words"][:, PAD_SLOT] = 0
        for width in WIDTHS:
            self.weights[f"filters{width}"][:, 0] = 1

    def _responses(self, slots: np.ndarray) -> list[np.ndarray]:
        """Per width, every filter's response at each word; the last windows of a block are left out."""
        vectors = sum(self.weights["words"][part].take(slots[:, part], axis=0) for part in range(PARTS))
        out = []
        for width in WIDTHS:
            filters = self.weights[f"filters{width}"]
            count = len(vectors) - max(WIDTHS) + 1
            out.append(sum(vectors[j : j + count] @ filters[j] for j in range(width)))
        return out

    @staticmethod
    def _pool(responses: list[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Each row's largest response per filter; windows that reach into the next row start later than any used here."""
        blocked = (offsets[1:, None] - np.arange(1, max(WIDTHS))).ravel()
        for response in responses:
            response[blocked[blocked < len(response)]] = -1e9
        return np.concatenate([np.maximum.reduceat(r, offsets[:-1]) for r in responses], axis=1)

    def _gradients(self, rows: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        slots = np.concatenate(rows)
        responses = self._responses(slots)
        pooled = self._pool(responses, offsets)
        error = (sigmoid(pooled @ self.weights["head"] + self.weights["bias"]) - labels) / len(labels)
        flow = error[:, None] * self.weights["head"]
        gradients = {k: np.zeros_like(w) for k, w in self.weights.items()}
        gradients["head"] += error @ pooled
        gradients["bias"] += error.sum()
        words, done = self.weights["words"], 0
        for width, response in zip(WIDTHS, responses):
            filters = self.weights[f"filters{width}"]
            for f in range(filters.shape[2]):
                best = np.array([a + response[a:b, f].argmax() for a, b in zip(offsets, offsets[1:])])
                back = flow[:, done + f]
                for j in range(width):
                    at = slots[best + j]
                    vectors = sum(words[part][at[:, part]] for part in range(PARTS))
                    gradients[f"filters{width}"][j, :, f] += back @ vectors
                    for part in range(PARTS):
                        np.add.at(gradients["words"][part], at[:, part], back[:, None] * filters[j, :, f])
            done += filters.shape[2]
        gradients["words"][:, PAD_SLOT] = 0
        return gradients

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text of an Arrow column; null reads as empty."""
        scores = [np.zeros(0)]
        for block in blocks(column, 1 << 19):
            slots, offsets = word_slots(block)
            pooled = self._pool(self._responses(slots), offsets)
            scores.append(sigmoid(pooled @ self.weights["head"] + self.weights["bias"]))
        return np.concatenate(scores)


def _slot_counts(texts: DataFrame) -> np.ndarray:
    """`count_slots` of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, PARTS, SLOTS + 1), dtype=np.int64)
        for batch in batches:
            seen += count_slots(map(text_slots, batch.column(0).to_pylist()), batch.column(1).to_pylist())
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen.ravel()[at])], names=["place", "n"])

    return _sums(texts.select("text", "label").mapInArrow(run, "place bigint, n bigint"), 2 * PARTS * (SLOTS + 1)).reshape(
        2, PARTS, SLOTS + 1
    )


def _sums(rows: DataFrame, size: int) -> np.ndarray:
    """The sum of n at each place, of which there are `size`."""
    found = rows.groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, dtype=np.int64)
    out[found["place"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def _fit_in_parts(texts: DataFrame, part_texts: int) -> WordConvNet:
    """The network after a common start and the mean step of all parts, weighed by their numbers of texts."""
    network = WordConvNet()
    seen = _slot_counts(texts)
    network.start_from_counts(seen)
    count = int(seen[:, 0, PAD_SLOT].sum())
    names = list(network.weights)
    flat = lambda net: np.concatenate([net.weights[k].ravel() for k in names]).astype(np.float64)
    start = flat(network)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        own = WordConvNet()
        own.weights = {k: w.copy() for k, w in network.weights.items()}
        labels = table.column("label").to_numpy().astype(np.float32)
        own.improve([text_slots(t) for t in table.column("text").to_pylist()], labels)
        moved = np.rint((flat(own) - start) * len(labels) / count / STEP).astype(np.int64)
        at = np.flatnonzero(moved)
        return pa.table({"place": pa.array(at), "n": pa.array(moved[at])})

    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(max(1, round(count / part_texts))))
    steps = texts.select("doc_id", "text", "label", part.alias("part")).groupBy("part").applyInArrow(run, "place bigint, n bigint")
    fitted, at = start + _sums(steps, len(start)) * STEP, 0
    learned = WordConvNet()
    for k in names:
        old = network.weights[k]
        learned.weights[k] = fitted[at : at + old.size].reshape(old.shape).astype(np.float32)
        at += old.size
    return learned


def calibrate(texts: DataFrame, network: WordConvNet) -> dict[str, float]:
    """Per language, the threshold in the middle of those with the best F1 on labelled texts.

    Languages without a labelled text of either kind keep the general threshold.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = np.searchsorted(GRID, network.score(batch.column(2)), side="right")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(passed, pa.int32())], names=["lang", "label", "passed"]
            )

    scored = texts.select("lang", F.col("label").cast("int"), "text").mapInArrow(run, "lang string, label int, passed int")
    out = {}
    for lang, rows in scored.groupBy("lang", "label", "passed").count().toPandas().groupby("lang"):
        counts = np.zeros((2, len(GRID) + 1))
        counts[rows["label"], rows["passed"]] = rows["count"]
        if not counts.sum(axis=1).all():
            continue
        # flagged[label, i]: texts of the label that reach threshold i
        flagged = counts[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
        f1 = 2 * flagged[1] / (flagged.sum(axis=0) + counts[1].sum())
        out[lang] = float(np.median(GRID[f1 >= f1.max() - 1e-9]))
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, part_texts: int = PART_TEXTS) -> tuple[WordConvNet, dict[str, float]]:
    """The network and its thresholds by language, from all texts with a `toxic` label.

    Four fifths of the texts fit the network, in parts of about `part_texts`; the rest calibrate the thresholds.
    """
    texts = stored_rows(labelled_texts(docs, labels, "toxic"), "toxicity_labels")
    spare = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4
    network = _fit_in_parts(texts.where(~spare), part_texts)
    return network, calibrate(texts.where(spare), network)


def score_toxicity(docs: DataFrame, network: WordConvNet, thresholds: dict[str, float]) -> DataFrame:
    """(doc_id, score, threshold, toxic) for every row.

    The score depends on the text alone; null and empty texts have no words
    and score alike. `threshold` is that of the row's language, or the general
    one, and `toxic` says whether the score reaches it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network.score(batch.column(2))
            limits = np.array([thresholds.get(x, TOXIC_SCORE) for x in batch.column(1).to_pylist()], dtype=float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(limits), pa.array(scores >= limits)],
                names=["doc_id", "score", "threshold", "toxic"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, threshold double, toxic boolean"
    return docs.select("doc_id", "lang", "text").mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in three are never learned from."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(source_dir, "labels.parquet"))
    held_out = in_fold("doc_id", 3, 1)
    scored = score_toxicity(docs, *fit_toxicity(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "threshold",
        "toxic",
    )
