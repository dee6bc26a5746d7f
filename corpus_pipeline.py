"""Turns a raw corpus into token ids: filter, deduplicate, decontaminate, tokenize.

Each stage takes (spark, docs, source_dir) and works on all that the stage
before it kept. `run` stores every stage's result as Parquet in the session's
checkpoint folder and reads it again, so a lost executor never costs more than
one stage. All stages but the last keep the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from clicktrail.llm.byte_bpe import encode_texts, read_ranks
from clicktrail.llm.decontamination import contamination
from clicktrail.llm.jaccard_join import near_duplicates
from clicktrail.llm.line_dedup import remove_repeats
from clicktrail.llm.quality_classifier import KEEP_SCORE, fit_quality, score_texts
from clicktrail.sources.storage import new_workspace


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the texts that the quality classifier, fitted on the labelled documents, scores as poor."""
    labels = spark.read.parquet(os.path.join(source_dir, "labels.parquet"))
    return score_texts(docs, fit_quality(docs, labels), docs.columns).where(F.col("score") >= KEEP_SCORE).drop("score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id are one document, of which one row stays. Rows
    without an id belong to no group and stay.
    """
    identified = docs.where("doc_id is not null")
    kept = near_duplicates(identified).where("doc_id = component_id").select("doc_id").distinct()
    return identified.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns).unionByName(
        docs.where("doc_id is null")
    )


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left."""
    cut = remove_repeats(docs).where("size(removed) = 0 or text rlike '\\\\S'")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.expr("if(size(removed) = 0, n_chars, length(text))"))
    return cut.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages make up to a noticeable part."""
    benchmark = spark.read.parquet(os.path.join(source_dir, "benchmark.parquet"))
    found = contamination(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of every text."""
    return encode_texts(docs, read_ranks())


STAGES = [
    ("quality_classifier", keep_good_texts),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_contaminated),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's stored result."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
