"""Channel rules, identity resolution, joins, checks, URLs and sketches on small inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clicktrail.functions.columns import channel
from clicktrail.functions.urls import url_parts
from clicktrail.operators import identity as idn
from clicktrail.operators import quality
from clicktrail.operators.lookup import match_patterns
from clicktrail.operators.ordering import sessionize_by_gap
from clicktrail.operators.quality import freshness
from clicktrail.operators.sketches import heavy_hitters
from clicktrail.plans import pageview_reports, sessions_reports


def test_channel_profiles(spark):
    cases = [
        ("facebook", "cpc", "https://www.facebook.com/", None, "Facebook Paid"),
        ("bing", "cpc", "https://www.bing.com/", None, "Paid Bing Search"),
        ("google", "cpc", "https://www.google.com/", None, "Paid Google Search"),
        (None, None, "https://www.google.com/", "?gclid=abc", "Paid Google Search"),
        (None, None, None, None, "Direct"),
        (None, None, "https://duckduckgo.com/", None, "Organic Search"),
        (None, None, "https://shop.example.com/cart", None, "shop.example.com"),
        ("newsletter", "email", "https://mail.example.org/", None, "Unattributed"),
        ("Facebook", "cpc", "https://www.facebook.com/", None, "Unattributed"),
        (None, None, None, "?gclid=abc", "Direct"),
        (None, None, "https://plumbing.example/", None, "Organic Search"),
        (None, None, "", None, "Unattributed"),
    ]
    df = spark.createDataFrame(cases, "s string, m string, r string, q string, want string")
    got = df.select("want", channel("s", "m", "r", "q").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def _walk(edges, start):
    targets = {}
    for a, b in edges:
        targets.setdefault(a, set()).add(b)
    seen, cur, hops = {start}, start, 0
    while True:
        nxt = targets.get(cur, set())
        if len(nxt) >= 2:
            return None, None, "several_targets"
        if not nxt:
            return cur, hops, "resolved"
        cur = next(iter(nxt))
        hops += 1
        if cur in seen:
            return None, None, "cycle"
        seen.add(cur)


def test_identity_resolution_matches_brute_force_walk(spark):
    rng = random.Random(11)
    edges = [(2, 1), (1, 0), (5, 6), (6, 5), (7, 7), (8, 9), (8, 10), (11, 8), (2, 1)]
    edges += [(i + 100, i + 101) for i in range(40)]
    edges += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(80)]
    df = spark.createDataFrame(edges + [(None, 3), (4, None)], "from_user_id long, to_user_id long")
    got = {r.user_id: (r.canonical_user_id, r.hops, r.status) for r in idn.resolve_identities(df).collect()}
    starts = {a for a, _ in edges}
    assert set(got) == starts
    for s in starts:
        assert got[s] == _walk(edges, s), s
    assert got[2] == (0, 2, "resolved") and got[5][2] == "cycle" and got[100] == (140, 40, "resolved")


def test_cycle_members_lengths(spark):
    edges = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 5), (6, 7), (7, 6), (7, 8)]
    df = spark.createDataFrame(edges, "from_user_id long, to_user_id long")
    got = {r.user_id: r.cycle_length for r in idn.cycle_members(df).collect()}
    assert got == {1: 3, 2: 3, 3: 3, 5: 1, 6: 2, 7: 2}


def _brute_force_cycles(edges):
    """Ids that reach themselves, with the edge count of their strongly connected component."""
    edges = {(a, b) for a, b in edges if a is not None and b is not None}
    out = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)

    def reach(x):
        seen, todo = set(), [x]
        while todo:
            for y in out.get(todo.pop(), ()):
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        return seen

    r = {x: reach(x) for x in {a for a, _ in edges} | {b for _, b in edges}}
    got = {}
    for x, rx in r.items():
        if x in rx:
            comp = {y for y in rx if x in r[y]}
            got[x] = sum(1 for a, b in edges if a in comp and b in comp)
    return got


def test_cycle_members_match_brute_force_on_forked_graphs(spark):
    rng = random.Random(5)
    # Long chains between forks: 1000 -> 1001 -> ... -> 1040 -> fork 2000 -> back to 1000 or out.
    edges = [(1000 + i, 1001 + i) for i in range(40)] + [(1040, 2000), (2000, 1000), (2000, 3000)]
    # A fork with a self-edge and a fork on a three-id cycle that also leaves it.
    edges += [(4000, 4000), (4000, 4001), (5000, 5001), (5001, 5002), (5002, 5000), (5000, 5003)]
    # Two cycles joined through one fork (a figure eight), plus a tail into it.
    edges += [(6000, 6001), (6001, 6000), (6000, 6002), (6002, 6000), (6003, 6002)]
    # A pure single-target cycle next to a fork that feeds it.
    edges += [(7000, 7001), (7001, 7002), (7002, 7000), (7003, 7000), (7003, 7004)]
    edges += [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(90)]
    edges += [(5000, 5001), (None, 5000), (6000, None)]
    df = spark.createDataFrame(edges, "from_user_id long, to_user_id long")
    got = {r.user_id: r.cycle_length for r in idn.cycle_members(df).collect()}
    want = _brute_force_cycles(edges)
    assert got == want
    assert got[1020] == 42 and got[4000] == 1 and 4001 not in got and got[5001] == 3 and got[6000] == 4
    assert got[7000] == 3 and 7003 not in got


def _sessions_fact_rows(spark, rows):
    schema = (
        "session_id long, user_id long, session_start_time timestamp_ntz, "
        "session_conversion_lookback_14d timestamp_ntz, session_conversion_lookforward_14d timestamp_ntz, "
        "session_is_conversion int, session_defined_channel_attribution string"
    )
    full = [
        (sid, u, st, st - dt.timedelta(days=14), st + dt.timedelta(days=14), conv, ch) for sid, u, st, conv, ch in rows
    ]
    return spark.createDataFrame(full, schema)


def test_touches_window_bounds_are_inclusive(spark):
    c = dt.datetime(2026, 4, 20, 12, 0)
    sf = _sessions_fact_rows(
        spark,
        [
            (1, 1, c, 1, "Direct"),
            (2, 1, c - dt.timedelta(days=14), 0, "Paid Google Search"),
            (3, 1, c - dt.timedelta(days=14, seconds=1), 0, "Facebook Paid"),
            (4, 2, c - dt.timedelta(days=1), 0, "Direct"),
        ],
    )
    pairs = {(r.conversion_session_id, r.touch_session_id) for r in sessions_reports.touches_before_conversion(sf).collect()}
    assert pairs == {(1, 1), (1, 2)}


def test_paid_session_conversions_counts_window(spark):
    p = dt.datetime(2026, 4, 1, 8, 0)
    sf = _sessions_fact_rows(
        spark,
        [
            (1, 1, p, 1, "Paid Bing Search"),
            (2, 1, p + dt.timedelta(days=14), 1, "Direct"),
            (3, 1, p + dt.timedelta(days=14, seconds=1), 1, "Direct"),
            (4, 1, p - dt.timedelta(seconds=1), 1, "Direct"),
            (5, 2, p, 0, "Facebook Paid"),
        ],
    )
    got = {r.session_id: r.conversions_14d for r in sessions_reports.paid_session_conversions(sf).collect()}
    assert got == {1: 2, 5: 0}


def test_assign_events_to_sessions_bounds(spark):
    start, end = dt.datetime(2026, 4, 1, 10, 0), dt.datetime(2026, 4, 1, 10, 20)
    summary = spark.createDataFrame(
        [("s1", 1, start, end)], "pageview_session_id string, user_id long, session_start_time timestamp_ntz, session_end_time timestamp_ntz"
    )
    ev = spark.createDataFrame(
        [(1, 1, end, "x"), (2, 1, end + dt.timedelta(seconds=1), "x"), (3, None, start, "x"), (4, 1, None, "x")],
        "event_id long, user_id long, event_time timestamp_ntz, event_name string",
    )
    got = {r.event_id: r.pageview_session_id for r in pageview_reports.assign_events_to_pageview_sessions(ev, summary).collect()}
    assert got == {1: "s1", 2: None, 3: None, 4: None}


def test_not_null_and_unique_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k long")
    summary = quality.not_null_summary([("t", "k", df)]).collect()
    assert [(r.null_rows, r.passed) for r in summary] == [(2, False)]
    assert [(r.value, r.row_count) for r in quality.repeated_values(df, "k").collect()] == [(1, 2)]


def test_freshness_pass_and_warn(spark):
    as_of = dt.datetime(2026, 5, 1, 12, 0)
    def status(times):
        df = spark.createDataFrame([(x,) for x in times], "time timestamp_ntz")
        return quality.freshness(df, "time", "t", as_of, 86400).first().status
    assert status([as_of - dt.timedelta(hours=23)]) == "pass"
    assert status([as_of - dt.timedelta(hours=25)]) == "warn"
    assert status([]) == "warn"


def test_url_parts(spark):
    urls = [
        "https://Shop.Example.com/a?utm_source=Face%20book&utm_medium=cpc+x&utm_source=2#top",
        "https://shop.example.com",
        "not a url with spaces",
        None,
    ]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    parts = url_parts("u")
    rows = df.select(*[v.alias(k) for k, v in parts.items()]).collect()
    assert (rows[0].domain, rows[0].path, rows[0].hash) == ("shop.example.com", "/a", "top")
    assert (rows[0].utm_source, rows[0].utm_medium, rows[0].utm_term) == ("Face book", "cpc x", None)
    assert rows[1].path is None and rows[1].query is None
    assert all(v is None for v in rows[2].asDict().values())
    assert all(v is None for v in rows[3].asDict().values())


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    values = [f"/p{min(int(rng.paretovariate(1.1)), 500)}" for _ in range(20000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "path string").repartition(8)
    exact = {r.path: r["count"] for r in df.where("path is not null").groupBy("path").count().collect()}
    n = sum(exact.values())
    top = heavy_hitters(df, "path", 20, count_error=0.001)
    assert "Python" not in top._jdf.queryExecution().executedPlan().toString()
    top = top.collect()
    c20 = sorted(exact.values(), reverse=True)[19]
    assert [r.rank for r in top] == list(range(1, 21))
    for r in top:
        assert abs(exact[r.value] - r.estimate) <= 0.001 * n
        assert exact[r.value] >= c20 - 0.002 * n
    returned = {r.value for r in top}
    assert all(p in returned for p, c in exact.items() if c > c20 + 0.002 * n)


def test_lookup_of_many_equal_rows(spark):
    rows = [("face", None, None, None, "Paid", 2)] * 20_001 + [(None, "cpc", None, None, "Any", 3)]
    pairs = [(p, v) for p, v in zip("abcd", ("source", "medium", "referrer", "query"))]
    mapping = spark.createDataFrame(rows, "a string, b string, c string, d string, channel string, priority int")
    sessions = spark.createDataFrame(
        [(1, "facebook", None, None, None), (2, None, "cpc", "x", None), (3, None, None, None, None)],
        "id long, source string, medium string, referrer string, query string",
    )
    got = {r.id: (r._lk_channel, r._lk_priority) for r in match_patterns(sessions, "id", mapping, pairs).collect()}
    assert got == {1: ("Paid", 2), 2: ("Any", 3)}


def test_freshness_age_is_rounded_down(spark):
    check = dt.datetime(2026, 5, 1, 12)
    for newest, age in ((check - dt.timedelta(microseconds=1_500_000), 1), (check + dt.timedelta(microseconds=1), -1), (check, 0)):
        df = spark.createDataFrame([(newest,)], "t timestamp_ntz")
        assert freshness(df, "t", "x", check, 60).first().age_seconds == age


def test_lookup_meets_values_by_runs_of_characters(spark):
    """Equal to testing every pattern on every value; no nested loop unless a pattern is shorter than a run."""
    rng = random.Random(2)
    text = lambda n: None if rng.random() < 0.1 else "".join(rng.choice("abé.\n") for _ in range(rng.randrange(n)))
    values = [(i, text(12), text(12)) for i in range(400)]
    long_only = [(p, q, rng.randrange(5), rng.choice("xyz")) for p, q in ((text(6), text(6)) for _ in range(80)) if max(len(p or ""), len(q or "")) >= 3]
    df = spark.createDataFrame(values, "key int, a string, b string")
    for rows in (long_only, long_only + [("a", None, 3, "short"), (None, None, 9, "any"), (None, "ab", None, "unusable")]):
        mapping = spark.createDataFrame(rows, "pa string, pb string, priority int, channel string")
        found = match_patterns(df, "key", mapping, [("pa", "a"), ("pb", "b")])
        want = {}
        for key, a, b in values:
            fits = [(pr, c) for p, q, pr, c in rows if pr is not None and (p is None or (a is not None and p in a)) and (q is None or (b is not None and q in b))]
            if fits:
                want[key] = min(fits)
        assert {r.key: (r._lk_priority, r._lk_channel) for r in found.collect()} == want
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert ("NestedLoop" in plan or "Cartesian" in plan) == (len(rows) > len(long_only))


def test_sessions_of_rows_with_text_ids(spark):
    rows = [(1, f"2026-03-01 00:{m:02d}:00", i) for i, m in enumerate((0, 0, 10, 45, 45, 59))] + [(1, None, 9), (2, "2026-03-01 00:00:00", 7)]
    df = spark.createDataFrame(rows, "user int, t string, n long").selectExpr("user", "cast(t as timestamp_ntz) t", "n", "concat('id', n) as id")
    by_text = sessionize_by_gap(df, "user", "t", "id", 1800).drop("_epoch").collect()
    by_number = sessionize_by_gap(df, "user", "t", "n", 1800).drop("_epoch").collect()
    as_text = [r.asDict() | {"_first_id": f"id{r._first_id}", "_last_id": f"id{r._last_id}"} for r in by_number]
    assert sorted((r.asDict() for r in by_text), key=lambda r: r["id"]) == sorted(as_text, key=lambda r: r["id"])
