"""One configuration reaches reports, refreshes and streams, and a second shop with its own tables."""

import pytest
from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.config import OUTLET_SHOP, SETTINGS_PREFIX
from clicktrail.plans import facts, reference_sql
from clicktrail.sources.tables import Sources
from clicktrail.streaming import jobs as streaming_jobs


@pytest.fixture
def outlet_settings(spark):
    """The second shop's configuration as session settings."""
    changed = {
        f"{SETTINGS_PREFIX}{name}": ",".join(value) if isinstance(value, tuple) else value
        for name, value in vars(OUTLET_SHOP).items()
        if name in ("funnel_steps", "conversion_events", "self_referrer", "pageview_properties", "events_table", "pageviews_table", "sessions_table")
    }
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key in changed:
        spark.conf.unset(key)


def outlet_sql() -> str:
    """The first shop's reference SQL with the second one's names."""
    sql = reference_sql("sessions_fact")
    names = ", ".join(f"'{n}'" for n in OUTLET_SHOP.funnel_steps)
    first, last = sql.index("CASE event_table_name"), sql.index("ELSE 0 END AS pos")
    sql = f"{sql[:first]}coalesce(list_position([{names}], event_table_name), 0){sql[last + len('ELSE 0 END'):]}"
    line = "           CAST(sum(CASE WHEN pos = 3 THEN 1 ELSE 0 END) AS BIGINT) AS funnel_position_3,\n"
    swaps = {
        line: "".join(line.replace("3", str(k)) for k in (3, 4, 5)),
        "c.funnel_position_3,": "c.funnel_position_3, c.funnel_position_4, c.funnel_position_5,",
        "('account_created', 'order_submitted')": "('order_submitted', 'gift_card_bought')",
        "'shop.example.com'": "'blog.shop.example.com'",
        "FROM all_events": "FROM outlet_events",
        "FROM sessions)": "FROM outlet_sessions)",
    }
    for old, new in swaps.items():
        assert old in sql
        sql = sql.replace(old, new)
    return sql


def test_settings_reach_reports_refreshes_and_streams(spark, odd, outlet_settings, tmp_path):
    report = jobs.funnel_report(spark, odd).orderBy("step").collect()
    assert [r.step_name for r in report] == list(OUTLET_SHOP.funnel_steps)
    src = Sources(spark, odd)
    assert src.config == OUTLET_SHOP
    whole = jobs.pageview_sessions_fact(spark, odd)
    assert {"page_type", "item_price"} <= set(whole.columns)
    early = facts.pageview_sessions_fact(src.pageviews.where(F.col("time") < F.lit("2026-04-01").cast("timestamp_ntz")), src.config)
    refreshed = jobs.pageview_sessions_fact_refresh(spark, odd, early.checkpoint())
    assert refreshed.columns == whole.columns and refreshed.count() >= early.count()
    # A second run into a folder that an earlier one has left is no error.
    for _ in range(2):
        again = jobs.pageview_sessions_fact_refresh(spark, odd, early.checkpoint(), str(tmp_path / "again"))
        assert again.exceptAll(refreshed).isEmpty()
    streamed = streaming_jobs.streaming_pageview_sessions(spark, odd)
    assert streamed.select(*whole.columns).exceptAll(whole).isEmpty() and streamed.count() == whole.count()
