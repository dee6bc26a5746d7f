"""Plan shape of the facts and invariance of results to layout and settings."""

import re

import pytest
from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.operators import identity
from clicktrail.plans import facts
from clicktrail.sources.tables import Sources, read_channel_mapping_csv

FACTS = {
    "events_fact": lambda src: facts.events_fact(src.all_events),
    "pageview_sessions_fact": lambda src: facts.pageview_sessions_fact(src.pageviews),
    "sessions_fact": lambda src: facts.sessions_fact(src.sessions, facts.flagged_events(src.all_events)),
}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACTS)
def test_fact_plans_stay_in_the_jvm(spark, sf001, name):
    plan = plan_of(FACTS[name](Sources(spark, sf001)))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "rangepartitioning" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_counts_do_not_number_events(spark, sf001):
    sessions = plan_of(FACTS["sessions_fact"](Sources(spark, sf001)))
    assert len(re.findall(r"Scan parquet .*all_events", sessions)) == 1
    assert "Join" not in plan_of(jobs.funnel_counts_per_session(spark, sf001))


def test_narrow_report_scans_only_needed_columns(spark, sf001):
    plan = jobs.orphan_user_references(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<user_id:bigint>"}


def test_date_filter_reaches_the_scan(spark, sf001):
    src = Sources(spark, sf001)
    plan = src.sessions.where(F.col("time") >= F.lit("2026-04-08").cast("timestamp_ntz"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan


def test_results_ignore_row_order_partitions_and_time_zone(spark, odd):
    src = Sources(spark, odd)
    base = facts.events_fact(src.all_events)
    shuffled = src.all_events.repartition(7).orderBy(F.rand(5))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = facts.events_fact(shuffled)
        assert other.exceptAll(base).count() == 0 and base.exceptAll(other).count() == 0
        pv_a = facts.pageview_sessions_fact(src.pageviews)
        pv_b = facts.pageview_sessions_fact(src.pageviews.repartition(5).orderBy(F.rand(9)))
        assert pv_a.exceptAll(pv_b).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sequences_have_no_gaps(spark, sf001):
    ev = jobs.events_fact(spark, sf001)
    per = ev.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_session_sequence").alias("mx"), F.min("event_session_sequence").alias("mn")
    )
    assert per.where((F.col("n") != F.col("mx")) | (F.col("mn") != 1)).count() == 0


def test_channel_mapping_from_csv(spark, tmp_path):
    path = tmp_path / "mapping.csv"
    path.write_text(
        "attribution_utm_source,attribution_utm_medium,attribution_referrer,attribution_landing_page_query,channel,priority\n"
        "facebook,cpc,,,Facebook Paid,10\n,,google,gclid,Paid Google Search,31\n,,,,,\n"
    )
    df = read_channel_mapping_csv(spark, str(path))
    rows = df.collect()
    assert len(rows) == 3 and rows[0].priority == 10 and rows[1].attribution_utm_source is None


@pytest.fixture
def low_broadcast_limit(spark):
    """A limit that the tables of the smallest test data exceed, and the ids found in them do not."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_few_merged_ids_leave_rows_in_place(spark, sf001, low_broadcast_limit):
    src = Sources(spark, sf001)
    resolved = identity.resolve_user_ids(src.pageviews, identity.resolve_identities(src.user_migration_log))
    assert "BroadcastHashJoin" in plan_of(resolved) and "hashpartitioning" not in plan_of(resolved)
