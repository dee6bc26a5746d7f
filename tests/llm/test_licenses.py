import re
import time

from clicktrail.llm.licenses import BASE_NOTICES, NoticeFinder, license_labels, normalise, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def exact_places(text):
    """All (start word, label) of the base phrases, by comparing word lists."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for notice in BASE_NOTICES:
        phrase = notice.phrase.split()
        places += [(i, notice.label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    return len(words), places


def check(rows, texts):
    assert len(rows) == len(texts)
    for row in rows:
        n_words, places = exact_places(texts[row.doc_id])
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (n_words, len(places)), row
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_small_texts(spark):
    texts = {
        1: "Released UNDER the--MIT\n license. cc-by-nc, CC BY NC; under the mit license!",
        2: "Permission is given undr the MIT licence",
        3: "under the mit licenses cc by ncx Éunder the mit license",
        4: None,
        5: "",
        6: "apache license version 2 " * 3000,
        7: "the the the license license under under mit mit",
    }
    docs = spark.createDataFrame([(k, v, 0.5) for k, v in texts.items()], "doc_id long, text string, score double")
    rows = {r.doc_id: r for r in license_labels(docs).collect()}
    check(rows.values(), texts)
    assert rows[2].labels == "mit" and rows[2].n_base == 0 and 0.8 < rows[2].score < 1
    assert rows[2].matches[0].found == "undr the mit licence" and rows[2].matches[0].edits == 2
    assert rows[6].n_base == 3000 and rows[7].labels == "" and rows[7].score == 0
    assert license_labels(docs.limit(0)).count() == 0


def test_documents_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    check(scan_licenses(spark, sf001).collect(), {d.doc_id: d.text for d in docs})


def test_misspelt_words_beside_exact_digits(spark):
    cases = {
        "BSD 3-Clause Licence": "bsd-3-clause",
        "bsd 2 clase license": "bsd-2-clause",
        "bsd 4 clause license": "",
        "GNU General Public Licence, version 3": "gpl,gpl-3",
        "gnu general public license version": "gpl",
        "gnu general public license version 21": "gpl",
        "cc by nd": "",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert [r.labels for r in license_labels(docs).orderBy("doc_id").collect()] == list(cases.values())


def test_many_notices_in_one_text_take_linear_time():
    finder, text = NoticeFinder(), normalise(b"undr the mit license " * 40_000)
    start = time.process_time()
    found = finder.find(text)
    assert len(found) == 40_000 and found[-1]["first_word"] == 4 * 39_999
    assert time.process_time() - start < 10
