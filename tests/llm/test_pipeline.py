import os

import corpus_pipeline


def test_every_stage(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.dtypes == docs.dtypes, name
        docs = out.checkpoint()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0], counts
    assert len(set(counts)) > 3, counts
    odd = docs.limit(3).unionByName(docs.limit(2)).selectExpr("if(doc_id % 2 = 0, null, doc_id) doc_id", "text", "lang", "source", "n_chars", "1 score")
    for table in (odd.where("false"), odd):
        for name, stage in corpus_pipeline.STAGES[1:]:
            stage(spark, table, sf001).collect()


def test_run(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == ["doc_id", "n_tokens", "ids"] and out.where("n_tokens <> size(ids)").count() == 0 < out.count()
