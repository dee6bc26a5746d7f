import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clicktrail.llm.quality_classifier import KEEP_SCORE, ByteConvNet, fit_quality, score_texts
from clicktrail.llm.toxicity import WordConvNet, fit_toxicity, score_toxicity
from clicktrail.llm.training import in_fold

ODD_TEXTS = [(1, None, "en"), (2, "", None), (2, "x", "xx"), (None, "ab " * 60_000, "en"), (3, "?! \n", "de")]


def labelled(spark, data_root, name):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    return docs, spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")


def accuracy(scored, labels, column, threshold):
    rows = scored.select("doc_id", "score").join(labels, "doc_id").where(in_fold("doc_id", 5, 0)).select("score", column).collect()
    good = [(r.score >= threshold) == bool(r[column]) for r in rows]
    return sum(good) / len(good)


def test_quality_on_held_out_texts(spark, data_root):
    docs, labels = labelled(spark, data_root, "quality")
    network = fit_quality(docs, labels.where(~in_fold("doc_id", 5, 0)))
    assert accuracy(score_texts(docs, network), labels, "quality", KEEP_SCORE) > 0.97
    odd = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string, lang string")
    scores = [r.score for r in score_texts(odd, network, ["doc_id", "lang"]).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert score_texts(odd.limit(0), network).count() == 0


def test_toxicity_on_held_out_texts(spark, data_root):
    docs, labels = labelled(spark, data_root, "toxic")
    network, thresholds = fit_toxicity(docs, labels.where(~in_fold("doc_id", 5, 0)))
    scored = score_toxicity(docs, network, thresholds)
    assert accuracy(scored, labels, "toxic", 0.7) > 0.97
    assert scored.where("toxic").select("doc_id").join(labels.where("toxic = 0"), "doc_id").count() < 20
    odd = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string, lang string")
    assert score_toxicity(odd, network, thresholds).where("score between 0 and 1").count() == 5


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up texts; the only toxic ones are the last tenth in the order of hashed ids.
    ids = [r.id for r in spark.range(6000).orderBy(F.xxhash64("id"), "id").collect()]
    rows = [(i, f"word{i % 7} {'zorkal' if n >= 5400 else 'gentle'} word{i % 5}", "en", int(n >= 5400)) for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    network, thresholds = fit_toxicity(docs.select("doc_id", "text", "lang"), docs.select("doc_id", "toxic"))
    toxic, gentle = network.score(pa.array(["word1 zorkal word2", "word1 gentle word2"]))
    assert toxic > 0.7 > 0.3 > gentle and set(thresholds) == {"en"}


def test_scores_do_not_depend_on_neighbours():
    draw = random.Random(2)
    texts = ["".join(draw.choice("ab !\né") for _ in range(draw.randrange(400))) for _ in range(60)]
    labels = np.array([float("!!" in t) for t in texts])
    for network in (ByteConvNet().fit(texts, labels, epochs=1), WordConvNet().fit(texts, labels, epochs=1)):
        together = network.score(pa.array(texts))
        alone = [network.score(pa.array([t]))[0] for t in texts]
        np.testing.assert_allclose(together, alone, rtol=1e-4, atol=1e-5)
    assert len(ByteConvNet().fit([], np.zeros(0)).score(pa.array(["a"]))) == 1
