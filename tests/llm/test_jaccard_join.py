import random

import numpy as np
import pytest

from clicktrail.llm import jaccard_join
from clicktrail.operators.components import connected_components
from clicktrail.llm.jaccard_join import join_documents, near_duplicates


def brute_force(rows):
    """Compare every pair of texts; components by relabelling."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = [min((rows[j][0] for j in range(len(rows)) if label[j] == label[i]), default=None) for i in range(len(rows))]
    return sorted((rows[i][0], len(sets[i]), ids[i]) for i in range(len(rows)))


def made_up(draw, families, copies):
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(3))
    shared = " ".join(word() for _ in range(12))
    rows = []
    for _ in range(families):
        base = [word() for _ in range(draw.choice([3, 8, 30, 90]))]
        for _ in range(draw.randrange(1, copies)):
            text = list(base)
            for _ in range(draw.randrange(4)):
                text[draw.randrange(len(text))] = word()
            rows.append(" ".join(text) + draw.choice(["", f"\n{shared}", f" {shared} {shared}"]))
    draw.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("part_sets", [1000, 7])
def test_against_all_pairs(spark, monkeypatch, part_sets):
    monkeypatch.setattr(jaccard_join, "PART_SETS", part_sets)
    rows = made_up(random.Random(part_sets), 40, 20) + [(9001, None), (9002, ""), (9003, "One two"), (9004, "one  TWO")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect())
    assert got == brute_force(rows)


def test_odd_rows(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "x y z"), (1, "x y z"), (None, None)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, size int")
    out = [(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(out, key=str) == [(1, 1), (1, 1), (1, 1), (None, 1), (None, None)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 100), (7, 7), (200, 7)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(61)}, 200: 0, 90: 90, 100: 90}
    assert len(rows) == 64


def test_documents_table(spark, sf001):
    rows = [(d.doc_id, d.text) for d in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in join_documents(spark, sf001).collect())
    assert got == brute_force(rows)


def test_sets_without_links_share_walks(monkeypatch):
    walks, search = [], jaccard_join.PrefixTree.search
    monkeypatch.setattr(jaccard_join.PrefixTree, "search", lambda *args: walks.append(1) or search(*args))
    # All sets share 60 n-grams; the last five also share the 40 others that each of the rest has alone.
    own = [range(100 + 40 * min(i, 300), 140 + 40 * min(i, 300)) for i in range(305)]
    ngrams = [np.array([*o, *range(60)]) for o in own]
    uses = [np.array([1] * 40 + [305] * 60)] * 305
    links = jaccard_join.spanning_links(ngrams, uses, np.full(305, 100), 75)
    assert len(links) == 4 and {s for link in links for s in link} == set(range(300, 305))
    assert len(walks) < 30
