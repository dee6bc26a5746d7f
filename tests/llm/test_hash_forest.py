import numpy as np
from pyspark.sql import functions as F

from clicktrail.llm.hash_forest import NEIGHBOURS, QUERY_EVERY, nearest, search_embeddings

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, query_id, count):
    vectors = dict(rows)
    asked = np.array(vectors[query_id], dtype=np.float64)
    scored = [(-float(np.dot(np.array(v, dtype=np.float64), asked)), i) for i, v in rows if i != query_id and len(v) == len(asked)]
    return [i for _, i in sorted(scored)[:count]]


def test_recall_on_the_embeddings_table(spark, data_root):
    for size in ("sf0.01", "sf0.1"):
        table = spark.read.parquet(f"{data_root}/{size}/embeddings.parquet")
        rows = [(r.vec_id, r.embedding) for r in table.collect()]
        found = {}
        for r in search_embeddings(spark, f"{data_root}/{size}").orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
        assert sorted(found) == sorted(i for i, _ in rows if i % QUERY_EVERY == 0)
        hits = sum(len(set(ids) & set(brute_force(rows, q, NEIGHBOURS))) for q, ids in found.items())
        assert hits >= 0.9 * NEIGHBOURS * len(found)


def test_near_rows_are_found_without_scoring_all(spark):
    """Clusters of unequally long vectors, in several blocks."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((200, 16))
    matrix = (np.repeat(centres, 40, axis=0) + 0.1 * rng.standard_normal((8000, 16))) * rng.uniform(0.9, 1.1, (8000, 1))
    rows = [(i, [float(x) for x in v.astype(np.float32)]) for i, v in enumerate(matrix)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    found = {}
    for r in nearest(table, table.where("vec_id % 400 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = sum(len(set(ids) & set(brute_force(rows, q, 10))) for q, ids in found.items())
    assert len(found) == 20 and hits >= 0.95 * 200


def test_ties_and_odd_rows(spark):
    rows = [(20, [1.0, 0.0]), (3, [1.0, 1.0]), (1, [1.0, -5.0]), (2, [2.0, 0.0]), (40, [-1.0, 0.0]), (7, [1.0, 2.0, 3.0])]
    odd = [(4, None), (5, [0.0, 0.0]), (6, [1.0, None]), (8, [float("nan"), 1.0]), (9, [float("inf"), 1.0]), (None, [9.0, 9.0]), (10, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA)
    out = nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in out] == [
        (20, 1, 2, 2.0), (20, 2, 1, 1.0), (20, 3, 3, 1.0), (20, 4, 40, -1.0),
        (40, 1, 1, -1.0), (40, 2, 3, -1.0), (40, 3, 20, -1.0), (40, 4, 2, -2.0),
    ]
    copies = spark.range(3000).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("embedding"))
    assert [r.vec_id for r in nearest(copies, copies.where("vec_id = 5"), 6).orderBy("rank").collect()] == [0, 1, 2, 3, 4, 6]
    assert nearest(table.limit(0), table).count() == 0 and nearest(table, table.limit(0)).count() == 0
