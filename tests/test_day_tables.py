"""Tables in day partitions: merges, stopped runs, and which files stay."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.plans import facts
from clicktrail.sources import day_tables
from clicktrail.sources.day_tables import DayTable
from clicktrail.sources.tables import Sources

SCHEMA = "id long, at timestamp_ntz, value string"


def rows_of(spark, rows):
    return spark.createDataFrame([(i, None, v) if d is None else (i, d, v) for i, d, v in rows], "id long, at string, value string").selectExpr(
        "id", "cast(at as timestamp_ntz) at", "value"
    )


def stored(spark, table):
    return sorted(((r.id, r["at"] and str(r["at"].date()), r.value) for r in table.read(spark).collect()), key=str)


OLD = [(1, "2026-01-01", "a"), (2, "2026-01-01", "b"), (3, "2026-01-02", "c"), (4, "2026-01-03", "d"), (5, None, "e"), (None, "2026-01-02", "f")]
# Row 1 as it is, row 3 moved to another day, row 5 changed, row 6 new.
NEW = [(1, "2026-01-01", "a"), (3, "2026-01-04", "c"), (5, None, "E"), (6, "2026-01-03", "g")]


def test_merge_writes_changed_days_only(spark, tmp_path):
    table = DayTable(str(tmp_path / "t"), "at", "id")
    table.replace(rows_of(spark, OLD))
    held = {r.fact_date: r.folder for r in table.partitions(spark).collect()}
    changes = {str(r.fact_date): r for r in table.merge(rows_of(spark, NEW)).collect()}
    assert stored(spark, table) == sorted(
        [(1, "2026-01-01", "a"), (2, "2026-01-01", "b"), (None, "2026-01-02", "f"), (3, "2026-01-04", "c"), (4, "2026-01-03", "d"), (6, "2026-01-03", "g"), (5, None, "E")],
        key=str,
    )
    assert {d: (r.rows_before, r.rows_after, r.rows_merged) for d, r in changes.items()} == {
        "2026-01-01": (2, 2, 1), "2026-01-02": (2, 1, 0), "2026-01-03": (1, 2, 1), "2026-01-04": (0, 1, 1), "None": (1, 1, 1),
    }
    same = [str(d) for d, folder in held.items() if changes[str(d)].folder == folder]
    assert same == ["2026-01-01"]


def test_stopped_merge_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    table = DayTable(str(tmp_path / "t"), "at", "id")
    table.replace(rows_of(spark, OLD))
    before = stored(spark, table)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(DayTable, "_list", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(rows_of(spark, NEW), "monday")
    assert stored(spark, table) == before
    first = table.merge(rows_of(spark, NEW), "monday").collect()
    after = stored(spark, table)
    # The same run once more adds nothing, not even rows without a key.
    assert table.merge(rows_of(spark, [(None, "2026-01-09", "x")]), "monday").collect() == first and stored(spark, table) == after
    # A day whose last row goes stays in the report once, and a table can be emptied.
    assert table.replace(rows_of(spark, OLD).limit(0)).where("rows_after > 0").count() == 0 and stored(spark, table) == []


def test_facts_are_stored_sorted_and_builds_can_be_repeated(spark, odd, tmp_path):
    first = jobs.build_all_facts(spark, odd, str(tmp_path)).collect()
    assert jobs.build_all_facts(spark, odd, str(tmp_path)).collect() == first
    for name, table in facts.stored_tables(str(tmp_path)).items():
        assert table.read(spark).count() == next(r.rows for r in first if r.fact_name == name)
        files = list(Path(table.path).glob("days/*/*/*.parquet"))
        assert len({f.parent.name for f in files}) > 5
        for file in files:
            keys = [k for k in pq.ParquetFile(file).read([table.key]).column(0).to_pylist() if k is not None]
            assert keys == sorted(keys)


@pytest.mark.parametrize("most_sent_ids", [facts.MOST_SENT_IDS, 0])
def test_facts_end_up_lying_by_time(spark, odd, monkeypatch, most_sent_ids):
    """Same rows as otherwise, but each task holds a stretch of time, so that storing them by day needs no other shuffle."""
    monkeypatch.setattr(facts, "MOST_SENT_IDS", most_sent_ids)
    src = Sources(spark, odd)
    events = facts.flagged_events(src.all_events)
    for build, time_col in (
        (lambda **how: facts.events_fact(src.all_events, **how), "event_time"),
        (lambda **how: facts.pageview_sessions_fact(src.pageviews, **how), "pageview_time"),
        (lambda **how: facts.sessions_fact(src.sessions, events, **how), "session_start_time"),
    ):
        plain, laid_out = build(), build(by_time=True)
        assert laid_out.schema.simpleString() == plain.schema.simpleString()
        assert laid_out.exceptAll(plain).isEmpty() and plain.exceptAll(laid_out).isEmpty()
        hour = F.date_trunc("hour", time_col)
        tasks = laid_out.where(F.col(time_col).isNotNull()).groupBy(F.spark_partition_id().alias("task"))
        spans = sorted((r.first, r.last) for r in tasks.agg(F.min(hour).alias("first"), F.max(hour).alias("last")).collect())
        assert len(spans) > 3 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_nightly_run_finishes_a_stopped_one(spark, odd, tmp_path, monkeypatch):
    """The run stops after the events fact; repeated, it gives the same tables and the same report as one that never stopped."""
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    src = Sources(spark, odd)
    early = lambda name: getattr(src, name).where(F.col("time") < F.lit("2026-04-01").cast("timestamp_ntz"))
    for base in (whole, parts):
        tables = facts.stored_tables(base)
        tables["events_fact"].replace(facts.events_fact(early("all_events")))
        tables["pageview_sessions_fact"].replace(facts.pageview_sessions_fact(early("pageviews")))
        tables["sessions_fact"].replace(facts.sessions_fact(early("sessions"), tables["events_fact"].read(spark)))
    expected = jobs.nightly_facts_run(spark, odd, whole, "monday").collect()
    merge = DayTable.merge

    def stops_at_pageviews(table, updates, run=None):
        if table.key == "pageview_id":
            raise KeyboardInterrupt
        return merge(table, updates, run)

    with monkeypatch.context() as patched:
        patched.setattr(day_tables.DayTable, "merge", stops_at_pageviews)
        with pytest.raises(KeyboardInterrupt):
            jobs.nightly_facts_run(spark, odd, parts, "monday")
    assert sorted(jobs.nightly_facts_run(spark, odd, parts, "monday").collect(), key=str) == sorted(expected, key=str)
    for name, table in facts.stored_tables(parts).items():
        assert table.read(spark).exceptAll(facts.stored_tables(whole)[name].read(spark)).isEmpty()
