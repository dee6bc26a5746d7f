"""Streamed facts store new versions of the users a batch touches, and nothing else."""

import datetime as dt
from pathlib import Path

import pytest

from clicktrail.plans import facts
from clicktrail.streaming.jobs import compact_streamed_fact
from clicktrail.streaming.versioned import StreamedFact

EVENTS = "event_id long, user_id long, session_id long, time timestamp_ntz, event_table_name string"


def events(spark, rows):
    start = dt.datetime(2026, 4, 1)
    made = [(e, u, 10, start + dt.timedelta(minutes=m), "add_to_cart") for e, u, m in rows]
    return spark.createDataFrame(made, EVENTS)


def stream(spark, root, copy_key=None):
    schemas = {"all_events": events(spark, []).schema}
    return StreamedFact(spark, root, schemas, lambda d: facts.events_fact(d["all_events"]), {"all_events": copy_key})


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_a_small_batch_adds_only_its_users(spark, tmp_path):
    root = str(tmp_path)
    first, late = [(i, i % 50, i) for i in range(500)] + [(900, None, 1)], [(901, 7, -5), (7, 7, 7)]
    fact = stream(spark, root)
    fact.process("all_events", events(spark, first), 0)
    before = files(root)
    fact.process("all_events", events(spark, late), 1)
    after = files(root)
    assert before.items() <= after.items()
    newest = max((tmp_path / "fact/versions").iterdir())
    assert {r.user_id for r in spark.read.parquet(str(newest / "rows")).collect()} == {7}
    assert same(fact.read(), facts.events_fact(events(spark, first + late)))


def test_a_stopped_batch_is_repeated(spark, tmp_path, monkeypatch):
    first, late = [(1, 1, 0), (2, 2, 0)], [(3, 1, 5)]
    fact = stream(spark, str(tmp_path))
    fact.process("all_events", events(spark, first), 0)
    with monkeypatch.context() as patched:
        patched.setattr(fact, "rebuild", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            fact.process("all_events", events(spark, late), 1)
    assert same(fact.read(), facts.events_fact(events(spark, first)))
    fact.process("all_events", events(spark, late), 1)
    assert same(fact.read(), facts.events_fact(events(spark, first + late)))


def test_compaction_keeps_the_fact_and_later_batches_follow(spark, tmp_path):
    rows = [(i, i % 5, i) for i in range(40)]
    fact = stream(spark, str(tmp_path))
    for i in range(4):
        fact.process("all_events", events(spark, rows[i * 8 : i * 8 + 8]), i)
    assert same(compact_streamed_fact(spark, str(tmp_path)), facts.events_fact(events(spark, rows[:32])))
    assert len(fact.table._versions(spark)) == 1
    fact.process("all_events", events(spark, rows[32:]), 4)
    assert same(fact.read(), facts.events_fact(events(spark, rows)))


def test_no_batch_yet_means_an_empty_fact(spark, tmp_path):
    assert stream(spark, str(tmp_path)).read().isEmpty()
