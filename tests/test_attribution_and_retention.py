"""Markov attribution, rolling users and identity history against plain Python."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.operators.identity_history import person_as_of
from clicktrail.plans.markov import removal_credits
from clicktrail.plans.timed_funnel import funnel_within


def paths_of(fact):
    """Every path of a sessions fact, cut as the report says."""
    users = {}
    for r in fact:
        if r.user_id is not None and r.session_start_time is not None:
            users.setdefault(r.user_id, []).append(r)
    for rows in users.values():
        piece = []
        for r in sorted(rows, key=lambda r: r.session_sequence_num):
            piece.append(r)
            if r.session_is_conversion:
                early = [p for p in piece if p.session_start_time < r.session_conversion_lookback_14d]
                if early:
                    yield [p.session_defined_channel_attribution for p in early] + ["none"]
                yield [p.session_defined_channel_attribution for p in piece[len(early):]] + ["conversion"]
                piece = []
        if piece:
            yield [p.session_defined_channel_attribution for p in piece] + ["none"]


def converts(paths, without=None):
    """The chance of converting, by letting all walkers take steps until hardly any is left."""
    moves = Counter((a, b) for p in paths for a, b in zip(["start", *p], p))
    leaving = Counter()
    for (a, _), n in moves.items():
        leaving[a] += n
    at, done = {"start": 1.0}, 0.0
    while sum(at.values()) > 1e-13:
        after = Counter()
        for (a, b), n in moves.items():
            if b != without and a in at:
                after[b] += at[a] * n / leaving[a]
        done += after.pop("conversion", 0)
        after.pop("none", 0)
        at = after
    return done


def test_markov_attribution_equals_a_walk(spark, sf001, odd):
    for folder in (sf001, odd):
        fact = jobs.sessions_fact(spark, folder).collect()
        paths = list(paths_of(fact))
        found = {r.channel: r for r in jobs.markov_channel_attribution(spark, folder).collect()}
        sessions = Counter(c for p in paths for c in p[:-1])
        assert {c: r.sessions for c, r in found.items()} == sessions
        everyone, total = converts(paths), sum(p[-1] == "conversion" for p in paths)
        effects = {c: 1 - converts(paths, c) / everyone for c in sessions}
        for c, r in found.items():
            assert abs(r.removal_effect - effects[c]) < 1e-8
            assert abs(r.conversions - total * effects[c] / sum(effects.values())) < 1e-6
        assert abs(sum(r.conversions for r in found.values()) - total) < 1e-6


def test_markov_attribution_without_conversions():
    assert removal_credits([(None, "a", 3, 0), ("a", "b", 2, 0)]) == [("a", 3, 0.0, 0.0), ("b", 2, 0.0, 0.0)]


def test_rolling_users_from_stored_summaries(spark, sf001, tmp_path):
    days = {}
    for r in jobs.events_fact(spark, sf001).select("user_id", F.to_date("event_time").alias("day")).distinct().collect():
        if r.day is not None:
            days.setdefault(r.day, set()).add(r.user_id)
    found = jobs.rolling_active_users(spark, sf001, str(tmp_path)).collect()
    assert {r.event_date for r in found} == set(days)
    for r in found:
        for width, estimate in ((7, r.users_7d), (30, r.users_30d)):
            exact = len(set().union(*(days.get(r.event_date - dt.timedelta(d), set()) for d in range(width))) - {None})
            assert abs(estimate - exact) <= 0.05 * exact
    # The last days once more, from their events alone: all earlier windows stay as they are.
    since = max(days) - dt.timedelta(2)
    again = {r.event_date: r for r in jobs.rolling_active_users(spark, sf001, str(tmp_path), since).collect()}
    assert again.keys() == days.keys() and all(again[r.event_date] == r for r in found if r.event_date < since)
    for r in found:
        assert abs(again[r.event_date].users_30d - r.users_30d) <= 0.05 * r.users_30d


def test_funnel_of_a_late_first_attempt(spark):
    """The first attempt times out before a second one succeeds; another user has every step at once."""
    rows = [
        (1, 1, 1, "2026-03-01 00:00:00"), (1, 2, 2, "2026-03-02 00:00:00"), (1, 3, 1, "2026-03-14 00:00:00"),
        (1, 4, 2, "2026-03-15 00:00:00"), (1, 5, 3, "2026-03-20 00:00:00"), (1, 6, 3, "2026-03-28 00:00:01"),
        (2, 1, 1, "2026-03-01 00:00:00"), (2, 2, 2, "2026-03-01 00:00:00"), (2, 0, 3, "2026-03-01 00:00:00"), (2, 9, 3, "2026-03-15 00:00:00"),
        (3, 1, 2, "2026-03-01 00:00:00"),
    ]
    events = spark.createDataFrame(rows, "user_id long, event_id long, event_funnel_position int, t string").withColumn(
        "event_time", F.col("t").cast("timestamp_ntz")
    )
    found = {r.user_id: (r.steps, str(r.started_at), str(r.finished_at)) for r in funnel_within(events).collect()}
    assert found == {
        1: (3, "2026-03-14 00:00:00", "2026-03-20 00:00:00"),
        2: (3, "2026-03-01 00:00:00", "2026-03-15 00:00:00"),
    }


def test_person_as_of_random_merges(spark):
    """Long chains, cycles and later merges of the same id, against a walk for each event."""
    rng = random.Random(4)
    at = lambda hour: dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour)
    log = [(i, i + 1, at(i % 7)) for i in range(100, 140)]
    log += [(rng.randrange(30), rng.randrange(30), at(rng.randrange(50))) for _ in range(60)] + [(3, 4, None)]
    events = [(n, rng.choice([*range(30), *range(100, 141)]), at(rng.randrange(-2, 55))) for n in range(400)]

    def person(user, when):
        current, seen = user, {user}
        while True:
            known = [(t, -b) for a, b, t in log if a == current and a != b and t is not None and t <= when]
            if not known:
                return current
            current = -max(known)[1]
            if current in seen:
                return user
            seen.add(current)

    table = spark.createDataFrame(log, "from_user_id long, to_user_id long, time timestamp_ntz")
    found = person_as_of(spark.createDataFrame(events, "event_id long, user_id long, event_time timestamp_ntz"), table).collect()
    assert len(found) == len(events)
    for r in found:
        assert (r.person_then, r.person_now) == (person(r.user_id, r.event_time), person(r.user_id, at(999))), r
