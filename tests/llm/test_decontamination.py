import random
import re

from clicktrail.llm.decontamination import contamination, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(window, len(w))
        wanted = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1 if size else 0):
            if tuple(doc[i : i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def compare(spark, texts, items, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in find_passages(docs, benchmark, **options).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n_hit = sum(s.last_word - s.first_word + 1 for s in rows[i].hits)
        assert (rows[i].n_words, n_hit, rows[i].items) == brute_force(text, items), (i, text)
    return rows


def test_random_texts(spark):
    draw = random.Random(5)
    make = lambda n: " ".join(draw.choice("a b c the of x1 É".split()) for _ in range(n))
    items = [(i, make(draw.choice([1, 5, 13, 14, 30]))) for i in range(12)] + [(98, ""), (99, None), (None, "a b")]
    known = [(i, t) for i, t in items if i is not None]
    texts = [make(draw.randrange(60)) for _ in range(40)] + [None, "", "?!"]
    texts += [f"{make(9)}. {t}, {make(9)}" for _, t in known if t] + [f"{known[3][1]} {known[4][1]}"] * 3
    compare(spark, texts, known)
    compare(spark, texts, known, benchmark_bytes=150)


def test_near_items_and_verdict(spark):
    item = "red green blue cyan pink grey black white brown olive teal navy gold lime"
    texts = [" ".join(reversed(item.split())), "red " + "x " * 500 + item[4:], f"{item} " + "word " * 400, "word"]
    rows = compare(spark, texts, [(7, item)])
    assert [rows[i].near_items for i in range(4)] == [["7"], [], ["7"], []]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [r.contaminated for r in contamination(docs, benchmark).orderBy("doc_id").collect()] == [False] * 4
    assert contamination(docs, benchmark.limit(0)).where("n_hit = 0 and n_items = 0").count() == 4
    assert contamination(docs.limit(0), benchmark).count() == 0
