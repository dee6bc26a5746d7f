"""Queries whose result has no exact SQL form: error bounds, held-out accuracy, laws."""

import datetime as dt
import random
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.plans import facts, propensity
from clicktrail.sources.storage import upsert
from clicktrail.sources.tables import Sources
from clicktrail.streaming import jobs as streaming_jobs


def test_approx_daily_active_users_within_five_percent(spark, sf001):
    est = jobs.approx_daily_active_users(spark, sf001)
    exact = jobs.daily_active_users(spark, sf001)
    rows = est.join(exact, "event_date").collect()
    assert rows and all(abs(r.users_estimate - r.users_raw) <= 0.05 * r.users_raw for r in rows)
    events = facts.events_fact(Sources(spark, sf001).all_events).groupBy(F.to_date("event_time").alias("d")).count()
    exact_events = {r.d: r["count"] for r in events.collect()}
    assert all(r.events == exact_events[r.event_date] for r in est.collect())


def test_approx_users_per_channel_within_five_percent(spark, sf001):
    est = {r.channel: r for r in jobs.approx_users_per_channel(spark, sf001).collect()}
    sf = jobs.sessions_fact(spark, sf001)
    exact = sf.groupBy(F.col("session_defined_channel_attribution").alias("channel")).agg(
        F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")
    )
    for r in exact.collect():
        assert abs(est[r.channel].users_estimate - r.u) <= 0.05 * r.u
        assert est[r.channel].sessions == r.n


def test_approx_duration_quantiles_rank_error(spark, sf001):
    summary = jobs.pageview_session_summary(spark, sf001).where(
        F.col("duration_seconds").isNotNull() & F.col("session_start_time").isNotNull()
    )
    values = {}
    for r in summary.select(F.to_date("session_start_time").alias("d"), "duration_seconds").collect():
        values.setdefault(r.d, []).append(r.duration_seconds)
    for r in jobs.approx_session_duration_quantiles(spark, sf001).collect():
        vals = sorted(values[r.session_date])
        n = len(vals)
        assert r.sessions == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_pages_bounds(spark, sf001):
    pv = jobs.pageview_sessions_fact(spark, sf001).where(F.col("pageview_path").isNotNull())
    exact = {r.pageview_path: r["count"] for r in pv.groupBy("pageview_path").count().collect()}
    n = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    top = jobs.approx_top_pages(spark, sf001).collect()
    assert [r.rank for r in top] == list(range(1, 21))
    for r in top:
        assert abs(exact[r.path] - r.pageviews_estimate) <= 0.001 * n
        assert exact[r.path] >= c20 - 0.002 * n


def _held_out_auc(scored):
    held = scored.where(~F.col("in_training")).select(
        F.col("is_conversion").cast("double").alias("label"), F.col("propensity").alias("rawPrediction")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held)


def test_propensity_learns_what_early_activity_tells(spark):
    # Made-up sessions in which carts and one channel raise the chance of an order.
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        cart, channel = rng.randrange(2), rng.choice(["Direct", "Organic Search"])
        ordered = rng.random() < 0.05 + 0.5 * cart + 0.3 * (channel == "Direct")
        rows.append((i, i % 800, float(ordered), channel, "Chile", "Mobile", "home", 1.0, float(cart), 0.0))
    features = spark.createDataFrame(
        rows,
        "session_id long, user_id long, label double, channel string, country string, device_type string, "
        "landing_section string, session_sequence_num double, add_to_cart_events double, checkout_views double",
    )
    assert _held_out_auc(propensity.session_conversion_propensity(features)) > 0.75


def test_propensity_scores_every_session(spark, sf001):
    scored = jobs.session_conversion_propensity(spark, sf001)
    assert scored.count() == jobs.sessions_fact(spark, sf001).count()
    assert scored.where("propensity between 0 and 1").count() == scored.count()


def test_facts_are_stored_with_their_reports(spark, odd, tmp_path):
    fact = jobs.events_fact(spark, odd, str(tmp_path / "events"))
    ids = fact.where("event_id is not null").groupBy("event_id").count().where("count > 1")
    repeated = spark.read.parquet(str(tmp_path / "events/repeated_event_ids"))
    assert repeated.exceptAll(ids).count() == 0 and repeated.count() == ids.count() > 0
    for name in ("pageview_sessions_fact", "sessions_fact"):
        made = getattr(jobs, name)(spark, odd, str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name / name)).count() == made.count() > 0


def test_ordered_funnel_never_exceeds_the_unordered_one(spark, sf001):
    plain = {r.step: r.sessions_reached for r in jobs.funnel_report(spark, sf001).collect()}
    ordered = {r.step: r.sessions_reached for r in jobs.ordered_funnel_report(spark, sf001).collect()}
    assert plain.keys() == ordered.keys() and all(ordered[k] <= plain[k] for k in plain)


def test_an_empty_fact_makes_every_user_active(spark, odd):
    events = Sources(spark, odd).all_events
    empty = facts.events_fact(events.where("false"))
    users = events.where("user_id is not null").select("user_id").distinct().count()
    assert jobs.active_users_since_mark(spark, odd, empty).count() == users


def test_upsert_replaces_by_key_and_keeps_the_rest(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "null key")], "k long, v string")
    updates = spark.createDataFrame([(1, "new"), (3, "insert"), (3, "insert again")], "k long, v string")
    got = sorted((r.k or 0, r.v) for r in upsert(target, updates, "k").collect())
    assert got == [(0, "null key"), (1, "new"), (2, "keep"), (3, "insert"), (3, "insert again")]


def _split_table(spark, source_dir, name, out_dir, parts):
    df = spark.read.parquet(f"{source_dir}/{name}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=1)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/_parts/{name}/{i}")
    target = Path(out_dir) / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    return [next(Path(f"{out_dir}/_parts/{name}/{i}").glob("*.parquet")) for i in range(parts)], target


@pytest.mark.parametrize(
    "stream_name, batch_name",
    [
        ("streaming_events_fact", "events_fact"),
        ("streaming_pageview_sessions", "pageview_sessions_fact"),
        ("streaming_sessions_fact", "sessions_fact"),
        ("streaming_funnel_counts", "funnel_counts_per_session"),
        ("streaming_hourly_event_counts", None),
        ("streaming_channel_mix_daily", "channel_mix_daily"),
    ],
)
def test_stream_in_batches_with_restart_equals_batch(spark, odd, stream_name, batch_name):
    work = tempfile.mkdtemp(prefix="run-stream-")
    tables = ["all_events", "pageviews", "sessions"]
    pieces = {t: _split_table(spark, odd, t, work, 3) for t in tables}
    # First run sees the first two files of every table, in reverse order.
    for t, (files, target) in pieces.items():
        for i, f in enumerate(reversed(files[:2])):
            shutil.copy(f, target / f"part-{i}.parquet")
    root = f"{work}/state"
    getattr(streaming_jobs, stream_name)(spark, work, root=root, max_files=1)
    # The last file arrives after a stop; the rerun resumes from the checkpoint.
    for t, (files, target) in pieces.items():
        shutil.copy(files[2], target / "part-9.parquet")
    got = getattr(streaming_jobs, stream_name)(spark, work, root=root, max_files=1)
    if batch_name is None:
        ev = jobs.events_fact(spark, odd).where(F.col("event_time").isNotNull())
        want = ev.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "event_name").agg(
            F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
        )
    else:
        want = getattr(jobs, batch_name)(spark, odd)
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
