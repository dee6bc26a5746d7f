import hashlib
import random
import re

from clicktrail.llm.prefix_trie import HEIGHT, conversation_trie


def brute_force(conversations):
    """Every prefix as a tuple of turns, with sums over all prefixes that begin with it."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    saved = {p: (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0 for p, m in members.items()}
    children = {p: 0 for p in members}
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves, below = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for p in members:
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            below[p[:depth]] += saved[p]
    out = set()
    for p, m in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in m if len(conversations[c]) == len(p)))
        parent = min(members[p[:-1]]) if p else None
        out.add((min(m), len(p), parent, len(m), children[p], leaves[p], below[p], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def check(spark, conversations, height=HEIGHT):
    turns = [(c, i, role, text, "x") for c, ts in conversations.items() for i, (role, text) in enumerate(ts)]
    table = spark.createDataFrame(turns, "conv_id long, position int, role string, text string, node string")
    found = conversation_trie(table, spark.createDataFrame([(c,) for c in conversations], "conv_id long"), height).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(conversations)


def test_random_conversations_in_low_bands(spark):
    """Conversations made up for this test, far deeper than a band."""
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["a b", "", "\x1c c d", "é\ne  f"]))
    conversations = {}
    for c in range(60):
        opening = conversations[rng.randrange(c)] if c else []
        conversations[c * 7 % 61] = conversations.get(c * 7 % 61) or opening[: rng.randrange(len(opening) + 1)] + [turn() for _ in range(rng.randrange(4))]
        conversations.setdefault(c, [turn()])
    check(spark, conversations, 2)
    check(spark, conversations, 3)


def test_deep_and_empty_conversations(spark):
    """Turns made up for this test."""
    same = [("user", f"w{i} x") for i in range(300)]
    check(spark, {5: same, 11: same[:17] + [("user", "other")], 2: same[:257], 9: [], 30: same, 4: []})
    nothing = spark.createDataFrame([], "conv_id long, position int, role string, text string")
    assert conversation_trie(nothing, nothing).count() == 0
    one = spark.createDataFrame([(1, None, None, None), (1, 3, "user", "hi"), (1, 3, "user", "hi")], nothing.schema)
    assert [r.n_convs for r in conversation_trie(one, one).collect()] == [1, 1, 1, 1]
