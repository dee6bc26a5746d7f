import re
import string

from clicktrail.llm.line_dedup import dedup_documents, remove_repeats

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, passage_words):
    """Walk all documents in order and drop runs of lines that were seen before."""
    seen, out = set(), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        lines, run, gone = text.split("\n"), [], set()
        keys = [tuple(line.lower().split()) for line in lines]
        for i in range(len(lines) + 1):
            if i < len(lines) and (not keys[i] or keys[i] in seen):
                run += [i] if keys[i] else []
                continue
            if sum(len(keys[j]) for j in run) >= passage_words:
                gone.update(run)
            run = []
            if i < len(lines) and keys[i]:
                seen.add(keys[i])
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_small_rows(spark):
    rows = [
        (3, "b c d\nx y\nnew\nB  c D"),
        (1, "x Y\nb c d\n\nx y"),
        (2, "b c\nonly"),
        (4, "b c d\n\nx y"),
        (5, ""),
        (6, "x y\n" * 2000),
    ]
    docs = spark.createDataFrame([(i, t, "r") for i, t in rows], "doc_id long, text string, removed string")
    for words in (1, 3, 5):
        out = {r.doc_id: r for r in remove_repeats(docs, words).collect()}
        assert {i: r.text for i, r in out.items()} == brute_force(rows, words), words
    assert remove_repeats(docs, 5).where("doc_id = 3").first().removed == [(0, 5), (6, 9)]
    odd = spark.createDataFrame([(None, "b c d"), (7, None), (7, "b c d"), (7, "b c d"), (8, "b c d")], "doc_id long, text string")
    assert [(r.doc_id, r.text) for r in remove_repeats(odd, 2).orderBy("doc_id", "text").collect()] == [
        (None, "b c d"), (7, None), (7, "b c d"), (7, "b c d"), (8, "")
    ]
    assert remove_repeats(odd.limit(0)).count() == 0


def test_passages_inside_lines(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passages = {i: words(f"p{i}x", 50 + i % 3) for i in range(300)}
    rows = [(i, f"{words(f'a{i}x', 9)} {p} {words(f'b{i}x', 9)}") for i, p in passages.items()]
    rows += [(1000 + i, f"{words(f'c{i}x', 30)} {p.upper()} {words(f'd{i}x', 7)}") for i, p in passages.items()]
    rows += [(2000, f"{words('e', 5)} {words('p7x', 49)} {words('f', 5)}"), (2001, f"{words('g', 5)}\n{passages[8]} end")]
    out = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert all(out[i].text == texts[i] for i in [*passages, 2000]) and out[2001].text == f"{words('g', 5)}\nend"
    whole = [i for i in passages if out[1000 + i].text == f"{words(f'c{i}x', 30)} {words(f'd{i}x', 7)}"]
    assert len(whole) >= 297
    assert all(out[1000 + i].text == texts[1000 + i] for i in passages if i not in whole)


def test_repetitive_passages(spark):
    """Copies of 120 words that repeat after 1, 3, 10 and 60 words are found like any other, but for part of a unit at an end."""
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    for cycle in (1, 3, 10, 60):
        passages = {i: " ".join(f"p{i}x{k % cycle}" for k in range(120)) for i in range(100)}
        rows = [(i, f"{words(f'a{i}x', 9)} {p} {words(f'b{i}x', 9)}") for i, p in passages.items()]
        rows += [(1000 + i, f"{words(f'c{i}x', 30)} {p} {words(f'd{i}x', 7)}") for i, p in passages.items()]
        out = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        found = 0
        for i in passages:
            left = out[1000 + i].split()
            found += sum(w.startswith("p") for w in left) < 14
            assert [w for w in left if not w.startswith("p")] == f"{words(f'c{i}x', 30)} {words(f'd{i}x', 7)}".split()
        assert found >= 95, (cycle, found)


def test_documents_table(spark, sf001):
    docs = {d.doc_id: d.text for d in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    out = dedup_documents(spark, sf001).collect()
    by_line = brute_force(docs.items(), 50)
    seen, pairs, found, missed, removed_words, unseen = set(), set(), 0, 0, 0, 0
    for r in sorted(out, key=lambda r: r.doc_id):
        text = docs[r.doc_id]
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
        gone = [any(s.start <= w.start() < s.end for s in r.removed) for w in words]
        names = [w[0].translate(LOWER) for w in words]
        # All that goes by whole lines goes, and what stays is in order.
        assert len(r.text.split()) <= len(by_line[r.doc_id].split())
        assert [w[0] for w, g in zip(words, gone) if not g] == re.findall(r"[^\x20\x09-\x0D]+", r.text)
        keys = [hash(tuple(names[i : i + 50])) for i in range(len(words) - 49)]
        for i, key in enumerate(keys):
            if key in seen:
                found += 1
                missed += not all(gone[i : i + 50])
        seen.update(keys)
        for i in range(len(words) - 1):
            if gone[i] and gone[i + 1] and "\n" not in text[words[i].end() : words[i + 1].start()]:
                removed_words += 1
                unseen += (names[i], names[i + 1]) not in pairs
            pairs.add((names[i], names[i + 1]))
    assert missed <= 0.005 * found and unseen <= 0.001 * removed_words, (found, missed, removed_words, unseen)
    for r in out:
        removed = sum(s.end - s.start for s in r.removed)
        assert removed + len(r.text) <= len(docs[r.doc_id]) <= removed + len(r.text) + len(r.removed)
