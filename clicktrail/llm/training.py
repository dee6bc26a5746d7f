"""What the trained text classifiers share: labelled samples and the optimiser."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """True for rows whose id, hashed as text, falls in the given fold; null ids are in no fold."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Every labelled text once, as (doc_id, text, lang, label); a text that is null reads as empty."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    return _texts_of(docs, known.groupBy("doc_id").agg(F.max(label).alias("label")))


def _texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    found = docs.join(chosen, "doc_id").groupBy("doc_id").agg(
        F.max_by(F.struct("text", "lang", "label"), F.coalesce("text", F.lit(""))).alias("row")
    )
    return found.select("doc_id", F.coalesce("row.text", F.lit("")).alias("text"), "row.lang", "row.label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """At most `rows` labelled texts with their language, as (text, lang, label) in a fixed order.

    The rows are those with the smallest hashed ids, so the choice does not
    depend on partitioning. A text that is null reads as empty.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    sample = _texts_of(docs, F.broadcast(chosen)).toPandas().sort_values("doc_id")
    return sample[["text", "lang", "label"]].reset_index(drop=True)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam steps on a dict of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            m, s = self.mean[k], self.square[k]
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            rate = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
            self.weights[k] -= rate * m / (np.sqrt(s) + 1e-8)
