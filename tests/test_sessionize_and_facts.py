"""Edge cases of the fact models on small hand-built rows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktrail.operators.ordering import bucketed_row_number, bucketed_running_sum
from clicktrail.plans import facts
from clicktrail.sources.tables import ALL_EVENTS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA


def t(h, m, s=0, us=0, day=1):
    return dt.datetime(2024, 1, day, h, m, s, us)


def pageviews(spark, rows):
    """rows: (event_id, user_id, time); the other columns stay NULL."""
    full = [(e, tm, u, None, None, "/p", None, None, None, None, None, None, None, None, None) for e, u, tm in rows]
    return spark.createDataFrame(full, PAGEVIEWS_SCHEMA)


def test_session_gap_rules(spark):
    pv = pageviews(
        spark,
        [
            (1, 1, t(10, 0)),
            (2, 1, t(10, 30)),
            (3, 1, t(11, 0, 0, 900000)),
            (4, 1, t(11, 30, 1)),
            (5, 1, t(11, 30, 1)),
            (6, 2, t(10, 0)),
        ],
    )
    got = {
        r.pageview_id: r
        for r in facts.pageview_sessions_fact(pv).collect()
    }
    assert [got[i].pageview_session_index for i in range(1, 7)] == [0, 0, 0, 1, 1, 0]
    assert [got[i].pageview_session_sequence_number for i in range(1, 7)] == [1, 2, 3, 1, 2, 1]
    assert [got[i].pageview_session_first_pageview_id for i in range(1, 7)] == [1, 1, 1, 4, 4, 6]
    assert [got[i].pageview_session_last_pageview_id for i in range(1, 7)] == [3, 3, 3, 5, 5, 6]
    assert got[1].pageview_session_start_epoch == 1704103200
    assert got[1].pageview_session_id == "eca26941bc5187d1e2983961edb6dbb6"
    assert got[4].pageview_session_id == "ea66c06c1e1c05fa9f1aa39d98dc5bc1"
    assert got[3].pageview_session_end_time == t(11, 0, 0, 900000)


def test_null_times_sort_last_and_gap_is_null(spark):
    pv = pageviews(spark, [(1, 1, t(10, 0)), (2, 1, None), (3, 1, t(12, 0)), (4, None, t(9, 0)), (5, None, t(9, 10))])
    got = {r.pageview_id: r for r in facts.pageview_sessions_fact(pv).collect()}
    assert got[3].pageview_session_index == 1
    assert got[2].pageview_session_index == 1 and got[2].pageview_session_sequence_number == 2
    assert got[2].pageview_session_end_time is None and got[3].pageview_session_last_pageview_id == 2
    assert got[4].pageview_session_index == got[5].pageview_session_index == 0
    assert got[4].pageview_session_id == got[5].pageview_session_id


def test_dedupe_keeps_latest_timed_copy(spark):
    ev = spark.createDataFrame(
        [(7, 1, 10, t(10, 0), "a"), (7, 1, 10, t(10, 5), "a"), (7, 1, 10, None, "a")], ALL_EVENTS_SCHEMA
    )
    rows = facts.events_fact(ev).collect()
    assert len(rows) == 1 and rows[0].event_time == t(10, 5)


def test_same_event_under_two_users_survives_twice(spark):
    ev = spark.createDataFrame([(7, 1, 10, t(10, 0), "a"), (7, 2, 10, t(10, 0), "a")], ALL_EVENTS_SCHEMA)
    assert facts.events_fact(ev).count() == 2


def test_funnel_counts_and_flags(spark):
    names = {
        1: ["add_to_cart", "add_to_cart", "order_submitted"],
        2: ["order_submitted", "add_to_cart"],
        3: ["add_to_cart", "account_created"],
        4: ["account_created"],
        5: [None],
        6: [],
    }
    rows, eid = [], 0
    for session, ns in names.items():
        for i, n in enumerate(ns):
            eid += 1
            rows.append((eid, 1, session, t(10, i, 0, 0, session), n))
    ev = facts.events_fact(spark.createDataFrame(rows, ALL_EVENTS_SCHEMA))
    sessions = spark.createDataFrame(
        [(s, 1, t(9, 0, 0, 0, s)) + (None,) * 18 for s in names], SESSIONS_SCHEMA
    )
    funnel = {r.session_id: r for r in facts.sessions_fact(sessions, ev).collect()}
    every = {r.session_id: r for r in facts.sessions_fact(sessions, ev, scope="all").collect()}
    assert (funnel[1].funnel_position_1, funnel[1].funnel_position_2, funnel[1].funnel_position_3) == (2, 0, 1)
    assert (funnel[2].funnel_position_1, funnel[2].funnel_position_3, funnel[2].session_is_conversion) == (1, 1, 1)
    assert (funnel[3].funnel_position_1, funnel[3].session_conversion_cnt, funnel[3].session_is_conversion) == (1, 0, 0)
    assert funnel[4].funnel_position_1 is None and funnel[4].session_is_conversion == 0
    assert every[3].session_is_conversion == 1 and every[4].session_is_conversion == 1
    assert every[4].funnel_position_1 == 0
    assert every[5].session_is_conversion == 0 and every[6].funnel_position_1 is None
    assert [funnel[s].session_sequence_num for s in range(1, 7)] == [1, 2, 3, 4, 5, 6]
    assert funnel[1].session_conversion_lookback_14d == dt.datetime(2023, 12, 18, 9, 0)


def test_bucketed_ordering_equals_single_window(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(3000):
        user = rng.choice([1, 2, 3, None]) if rng.random() < 0.9 else 99
        when = None if rng.random() < 0.03 else base + dt.timedelta(seconds=rng.choice([0, 1, 5, 1800, 1801]) * rng.randint(0, 400))
        rows.append((i, user, when, rng.randint(0, 3)))
    df = spark.createDataFrame(rows, "id long, user long, time timestamp_ntz, v int")
    w = Window.partitionBy("user").orderBy(F.col("time").asc_nulls_last(), F.col("id"))
    expect = df.select(
        "id",
        F.row_number().over(w).alias("rn"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"),
    )
    rn = bucketed_row_number(df, ["user"], "time", ["id"], "rn", bucket_seconds=600)
    rs = bucketed_running_sum(df, ["user"], "time", ["id"], "rs", F.col("v"), bucket_seconds=600)
    got = rn.select("id", "rn").join(rs.select("id", "rs"), "id")
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_sessionize_with_small_buckets_equals_default(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(2000):
        user = rng.choice([1, 2, None])
        secs = sum(rng.choice([5, 60, 1800, 1801, 7200]) for _ in range(1)) * i // 3
        when = None if rng.random() < 0.02 else base + dt.timedelta(seconds=secs, microseconds=rng.choice([0, 900000]))
        rows.append((i, user, when))
    pv = pageviews(spark, rows)
    cfg_small = facts.DEFAULT_CONFIG.with_(order_bucket_seconds=900)
    cfg_large = facts.DEFAULT_CONFIG.with_(order_bucket_seconds=10**8)
    a = facts.pageview_sessions_fact(pv, cfg_small)
    b = facts.pageview_sessions_fact(pv, cfg_large)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ordered_funnel_needs_steps_in_order(spark):
    from clicktrail.plans.sessions_reports import ordered_funnel_reach

    rows = [
        (1, 1, 10, t(10, 0), "order_submitted"),
        (2, 1, 10, t(10, 1), "add_to_cart"),
        (3, 1, 10, t(10, 2), "checkout_step_viewed"),
        (4, 1, 11, t(10, 0), "add_to_cart"),
        (5, 1, 11, t(10, 0), "checkout_step_viewed"),
        (6, 1, 11, t(10, 1), "order_submitted"),
        (7, 1, 12, t(10, 0), "checkout_step_viewed"),
        (8, 1, 12, None, "add_to_cart"),
    ]
    ev = facts.events_fact(spark.createDataFrame(rows, ALL_EVENTS_SCHEMA))
    got = {r.session_id: r.ordered_step for r in ordered_funnel_reach(ev).collect()}
    # Session 11: checkout has the same time as add-to-cart but a larger event id, so it follows it.
    assert got == {10: 2, 11: 3}
