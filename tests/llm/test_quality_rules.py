import re
from collections import Counter

from pyspark.sql import functions as F

from clicktrail.llm.quality_rules import apply_rules, judge_documents, thresholds

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == counts(texts[r.doc_id]), (r, texts[r.doc_id][:200])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_small_texts(spark):
    texts = {
        1: None, 2: "", 3: "a b", 4: "a a a a", 5: "a b c a b c a b", 6: "x\n\n x\nx\n \t\nx", 7: "é<|#> $%&*\x0b\x1cz q",
        8: "one two three " * 20_000, 9: " ".join(f"w{i}" for i in range(70)), 10: "a b c d e a b c",
    }
    rows = [(k, v, "en" if k % 2 else None, None, "clash") for k, v in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")
    out = apply_rules(docs).collect()
    check(out, texts)
    assert {r.doc_id for r in out if r.kept} == {9}
    assert apply_rules(docs.limit(0)).count() == 0


def test_documents_table(spark, sf001):
    texts = {d.doc_id: d.text for d in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = judge_documents(spark, sf001).collect()
    check(rows, texts)
    clean = [r for r in rows if not r.base_failed and r.n_symbols < 5]
    assert sum(r.kept for r in clean) > 0.98 * len(clean)
    assert not any(r.kept for r in rows if r.n_symbols > r.n_words)


def test_symbol_heavy_texts_go(spark):
    # Texts made up for this test: most are prose, every twentieth has a bar after every other or every third word.
    def text(i):
        gap = 0 if i % 20 else 2 + i // 20 % 2
        return " ".join(f"w{i * k % 9973}" + (" |" if gap and k % gap == 0 else "") for k in range(1, 80 + i % 50))

    rows = [(i, text(i), "en", "web") for i in range(1, 401)] + [(0, text(1).replace("w", "$", 3), "en", "web")]
    out = apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in out)
    assert {r.doc_id for r in out if not r.kept} == set(range(20, 401, 20))


def rates(spark, sizes):
    """Made-up rates of texts for each (lang, source), whose words grow longer with the language."""
    rows = [
        (lang, source, 100, 4.0 + i % 50 / 25 + 3 * (source == "b"), i % 7 / 100, 0.0, i % 11 / 100)
        for (lang, source), n in sizes.items()
        for i in range(n)
    ]
    names = "lang string, source string, n_words long, word_length double, symbol_rate double, dup_line_rate double, repeat_rate double"
    return spark.createDataFrame(rows, names)


def test_thresholds_do_not_depend_on_how_rows_are_dealt(spark):
    rows = rates(spark, {("en", "a"): 5000, ("en", "b"): 3000, (None, None): 70})
    found = [thresholds(rows.repartition(n, F.rand(n))).orderBy("lang", "source").collect() for n in (1, 7, 16)]
    assert found[0] == found[1] == found[2] and len(found[0]) == 3


def test_thresholds_change_smoothly_with_the_size_of_a_source(spark):
    def high(n):
        found = thresholds(rates(spark, {("en", "a"): 5000, ("en", "b"): n})).where("source = 'b'").first()
        return found.high_word_length

    small, below, above, large = high(10), high(99), high(101), high(4000)
    assert abs(below - above) < 0.1 * abs(large - small)
