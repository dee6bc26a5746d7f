import random

import pytest

from clicktrail.llm import byte_bpe
from clicktrail.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, read_ranks, token_digests


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(read_ranks())


def test_joined_parts_equal_one_pass(codec, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 7)
    monkeypatch.setattr(byte_bpe, "FIRST_WINDOW", 2)
    draw = random.Random(3)
    # Made-up strings full of white space, quotes and runs that are hard to cut.
    for alphabet in ("ab 's\n", "  \n\t'll12", "aaaa", "é ü　ß,.", " ", "\x1c \x85a", "🙂a 1"):
        for size in (0, 1, 8, 30, 200):
            text = "".join(draw.choice(alphabet) for _ in range(size))
            ids = codec.encode(text)
            assert ids == codec._leaf.encode_ordinary(text), repr(text)
            assert codec.decode(ids) == text.encode()


def test_tables(spark, codec):
    rows = [(1, "Don't stop  now\n"), (2, None), (3, ""), (3, "x" * 20_000), (None, "a b " * 5_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encoded = encode_texts(docs, read_ranks())
    assert sorted(r.ids for r in encoded.collect()) == sorted(codec._leaf.encode_ordinary(t or "") for _, t in rows)
    assert sorted(r.text for r in decode_ids(encoded, read_ranks()).collect()) == sorted(t or "" for _, t in rows)
    by_hash = docs.selectExpr("sha2(coalesce(text, ''), 256) h").collect()
    assert sorted(r.decoded_sha256 for r in token_digests(docs, read_ranks()).collect()) == sorted(r.h for r in by_hash)
    assert encode_texts(docs.limit(0), read_ranks()).count() == 0
