import hashlib
import heapq
import random
import re

from clicktrail.llm.turn_repair import repair_conversations, repair_report

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, fault string"


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns, found):
    """The cheapest edits and their result, by trying all edits in order of cost, then letters."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, roles, out = heapq.heappop(queue)
        if (at, roles) in seen:
            continue
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits, out
        seen.add((at, roles))
        if len(roles) > 2 * len(turns) + 2:
            continue
        for name in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, edits + "I", at, roles + name[0], (*out, f"{name}:")))
        if at == len(turns):
            continue
        _, role, text = turns[at]
        heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles, out))
        if found[at] in ("blank", "duplicate"):
            continue
        extra = 3 * (found[at] == "truncated")
        heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + (role[:1] or "?"), (*out, f"{role}:{text}")))
        for name in ("user", "assistant"):
            heapq.heappush(queue, (cost + extra + 3, edits + "R", at + 1, roles + name[0], (*out, f"{name}:{text}")))


def test_random_conversations(spark):
    """Turns made up for this test; costs are stored at every square number."""
    rng = random.Random(11)
    conversations = {
        c: [
            (turn, rng.choice(["user", "assistant", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No! ", "and so", " \n", f"{turn}?"]))
            for turn in sorted(rng.sample(range(20), rng.randrange(1, 8)))
        ]
        for c in range(250)
    }
    table = spark.createDataFrame([(c, *t, "x") for c, ts in conversations.items() for t in ts], SCHEMA)
    reports = [{r.conv_id: r for r in repair_report(repair_conversations(table, first)).collect()} for first in (1, 64)]
    assert reports[0] == reports[1] and len(reports[0]) == len(conversations)
    for c, turns in conversations.items():
        found, row = faults(turns), reports[0][c]
        cost, edits, out = cheapest(turns, found)
        roles = [role[:1] for _, role, _ in turns]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest()), turns
        assert (row.blank, row.duplicate, row.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert row.gaps == turns[-1][0] - turns[0][0] + 1 - len(turns)


def test_long_conversation_and_odd_rows(spark):
    """Turns made up for this test."""
    long = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.", None) for i in range(5000) if i != 2001]
    odd = [(2, None, None, None, None), (2, None, "user", "A.", None), (2, None, "user", "A.", None), (None, 3, "system", "B.", None), (None, 3, "user", "C", None)]
    report = {r.conv_id: r for r in repair_report(repair_conversations(spark.createDataFrame(long + odd, SCHEMA))).collect()}
    assert (report[1].gaps, report[1].illegal, report[1].cost) == (1, 1, 3)
    assert report[1].audit == "K" * 2001 + "I" + "K" * 2998
    assert (report[2].gaps, report[2].blank, report[2].duplicate, report[2].audit) == (0, 1, 1, "DKDI")
    assert (report[None].gaps, report[None].truncated, report[None].cost) == (0, 1, 6)
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(repair_conversations(empty)).count() == 0
