"""Job entry points: one function per query, each taking (spark, source_dir).

``source_dir`` is a folder holding the raw tables as ``<table>.parquet``.
Every function reads the tables it needs with their declared schemas and
returns a DataFrame. Jobs that store tables write below the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is shared
storage, and return what they read back from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, OUTLET_SHOP, AnalyticsConfig, config_of
from clicktrail.functions.urls import url_parts
from clicktrail.operators import identity as idn
from clicktrail.operators import identity_history
from clicktrail.operators import quality
from clicktrail.operators.ordering import keep_latest, latest_first_order
from clicktrail.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from clicktrail.plans import (
    audit,
    facts,
    incremental,
    journeys,
    markov,
    pageview_reports,
    people,
    propensity,
    retention,
    sessions_reports,
    timed_funnel,
)
from clicktrail.sources.day_tables import DayTable
from clicktrail.sources.storage import (
    complete_folders,
    new_workspace,
    repeated_keys,
    shared_dir,
    stored_rows,
    upsert,
    write_partitioned_by_day,
    write_table,
)
from clicktrail.sources.tables import Sources, table_path
from clicktrail.sources.tables import read_channel_mapping as split_channel_mapping

CFG: AnalyticsConfig = DEFAULT_CONFIG

# Default check time of the freshness report and the warning age of every source.
FRESHNESS_AS_OF = dt.datetime(2026, 5, 1, 12, 0, 0)
FRESHNESS_WARN_SECONDS = 24 * 3600

# People not seen since then are erased by default.
RETENTION_START = dt.datetime(2026, 4, 1)

# A funnel that starts at product pages, and its conversions.
BROWSING_FUNNEL = ("view_product", "add_to_cart", "checkout_step_viewed", "order_submitted")
BROWSING_CONVERSIONS = ("add_to_cart", "order_submitted")


def _events(src: Sources) -> DataFrame:
    return facts.events_fact(src.all_events, src.config)


def _flagged(src: Sources) -> DataFrame:
    return facts.flagged_events(src.all_events, src.config)


def _sessions_fact(src: Sources, scope: str | None = None) -> DataFrame:
    return facts.sessions_fact(src.sessions, _flagged(src), src.config, scope)


def _pv_fact(src: Sources) -> DataFrame:
    return facts.pageview_sessions_fact(src.pageviews, src.config)


def _store_facts(src: Sources, target_dir: str) -> dict[str, DayTable]:
    """Stores the three facts below a folder, the sessions fact from the stored events fact."""
    tables = facts.stored_tables(target_dir)
    tables["events_fact"].replace(facts.events_fact(src.all_events, src.config, by_time=True), by_time=True)
    pageviews = facts.pageview_sessions_fact(src.pageviews, src.config, by_time=True)
    tables["pageview_sessions_fact"].replace(pageviews, by_time=True)
    events = tables["events_fact"].read(src.spark)
    tables["sessions_fact"].replace(facts.sessions_fact(src.sessions, events, src.config, by_time=True), by_time=True)
    return tables


def _identities(src: Sources) -> DataFrame:
    return idn.resolve_identities(src.user_migrations)


# --- facts -----------------------------------------------------------------


def events_fact(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Deduplicated, sequenced events with funnel step and conversion flag, as a stored table.

    Event ids that the fact holds under more than one user are stored beside
    it, in repeated_event_ids.
    """
    base = target_dir or new_workspace(spark, "events_fact")
    stored = write_table(_events(Sources(spark, source_dir)), f"{base}/events_fact")
    write_table(repeated_keys(stored, "event_id"), f"{base}/repeated_event_ids")
    return stored


def pageview_sessions_fact(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Pageviews with sessions derived from a 30-minute inactivity gap, as a stored table."""
    base = target_dir or new_workspace(spark, "pageview_sessions_fact")
    return write_table(_pv_fact(Sources(spark, source_dir)), f"{base}/pageview_sessions_fact")


def pageview_sessions_mobile_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pageview sessions with the five-minute gap used for mobile apps."""
    return facts.pageview_sessions_fact(
        Sources(spark, source_dir).pageviews, config_of(spark), gap_seconds=config_of(spark).mobile_session_gap_seconds
    )


def sessions_fact(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Client sessions with numbering, funnel counts, flag, bounds and channel, as a stored table."""
    base = target_dir or new_workspace(spark, "sessions_fact")
    return write_table(_sessions_fact(Sources(spark, source_dir)), f"{base}/sessions_fact")


def sessions_fact_all_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions fact in which any conversion event makes a session converting."""
    return _sessions_fact(Sources(spark, source_dir), scope="all")


def configured_sessions_fact(
    spark: SparkSession,
    source_dir: str,
    funnel_steps: tuple[str, ...] = BROWSING_FUNNEL,
    conversion_events: tuple[str, ...] = BROWSING_CONVERSIONS,
    target_dir: str | None = None,
) -> DataFrame:
    """Funnel counts and conversion flag of every session for the caller's own funnel and conversion events.

    Has one count column for each step. Configured names that no event carries
    are stored beside the fact, in unused_event_names.
    """
    src = Sources(spark, source_dir)
    config = src.config.with_(funnel_steps=tuple(funnel_steps), conversion_events=tuple(conversion_events))
    base = target_dir or new_workspace(spark, "configured_sessions_fact")
    write_table(_unused_event_names(src, config), f"{base}/unused_event_names")
    fact = facts.sessions_fact(src.sessions, facts.flagged_events(src.all_events, config), config)
    steps = [f"funnel_position_{k}" for k in range(1, len(config.funnel_steps) + 1)]
    columns = ["session_id", "user_id", "session_start_time", *steps, "session_conversion_cnt", "session_is_conversion"]
    return write_table(fact.select(*columns), f"{base}/sessions_fact")


def _unused_event_names(src: Sources, config: AnalyticsConfig) -> DataFrame:
    """Configured event names that no event carries, letter for letter."""
    wanted = dict.fromkeys([*config.funnel_steps, *config.conversion_events])
    names = src.spark.createDataFrame([(n,) for n in wanted], "event_name string")
    carried = src.all_events.select(F.col("event_table_name").alias("event_name")).distinct()
    return names.join(carried, "event_name", "left_anti")


def outlet_shop_facts(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, config: AnalyticsConfig = OUTLET_SHOP
) -> DataFrame:
    """Stores the three facts of another shop and returns its sessions with the page each was entered by.

    ``config`` names the shop's tables, funnel, conversions, own host and page
    properties. Configured event names that no event carries are stored beside
    the facts, in unused_event_names. The entry page is the earliest pageview
    of the session, with its derived session and page properties.
    """
    src = Sources(spark, source_dir, config)
    base = target_dir or new_workspace(spark, "outlet_shop_facts")
    write_table(_unused_event_names(src, config), f"{base}/unused_event_names")
    tables = _store_facts(src, base)
    return journeys.sessions_with_entry_page(
        tables["sessions_fact"].read(spark), tables["pageview_sessions_fact"].read(spark), config
    )


def funnel_counts_per_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel step and conversion counts per user and client session."""
    return facts.funnel_counts(_flagged(Sources(spark, source_dir)), config_of(spark), "funnel")


# --- channels and attribution ------------------------------------------------


def session_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketing channel of every deduplicated session by the built-in rules."""
    return sessions_reports.session_channel_attribution(
        facts.deduplicate_sessions(Sources(spark, source_dir).sessions), config_of(spark)
    )


def read_channel_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable rows of the channel lookup table (rows lacking channel or priority are set aside)."""
    usable, _rejected = split_channel_mapping(Sources(spark, source_dir).utm_channel_mapping)
    return usable


def rejected_channel_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the channel lookup table that lack a channel or a priority."""
    _usable, rejected = split_channel_mapping(Sources(spark, source_dir).utm_channel_mapping)
    return rejected


def channel_mapping_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel from the lookup table with the built-in rules as fallback."""
    src = Sources(spark, source_dir)
    return sessions_reports.channel_mapping_attribution(
        facts.deduplicate_sessions(src.sessions), src.utm_channel_mapping, src.config
    )


def channel_mix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, users and converting sessions per day and channel."""
    return sessions_reports.channel_mix_daily(_sessions_fact(Sources(spark, source_dir)))


def new_vs_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sessions, users and conversion of first visits, repeat visits and anonymous sessions."""
    return sessions_reports.new_vs_returning_daily(_sessions_fact(Sources(spark, source_dir)))


def touches_before_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each converting session paired with the user's sessions of its 14-day lookback."""
    return sessions_reports.touches_before_conversion(_sessions_fact(Sources(spark, source_dir)), config_of(spark))


def conversion_touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Touch count, first touch and last prior touch channel per converting session."""
    sf = _sessions_fact(Sources(spark, source_dir))
    return sessions_reports.conversion_touch_attribution(sessions_reports.touch_pairs(sf, config_of(spark)))


def conversion_linear_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear credit of converting sessions over their touches, per channel."""
    sf = _sessions_fact(Sources(spark, source_dir))
    return sessions_reports.conversion_linear_attribution(sessions_reports.touches_per_channel(sf, config_of(spark)))


def markov_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversions credited to channels by their removal from a Markov chain of session paths."""
    return markov.markov_channel_attribution(_sessions_fact(Sources(spark, source_dir)), config_of(spark))


def paid_session_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converting sessions within 14 days after each paid session."""
    return sessions_reports.paid_session_conversions(_sessions_fact(Sources(spark, source_dir)), config_of(spark))


def paid_channel_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per paid channel: paid sessions, those followed by a conversion, conversions."""
    sf = _sessions_fact(Sources(spark, source_dir))
    return sessions_reports.paid_channel_conversions(sessions_reports.paid_session_conversions(sf, config_of(spark)))


def utm_campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, users and conversion rate per raw UTM combination."""
    return sessions_reports.utm_campaign_performance(_sessions_fact(Sources(spark, source_dir)))


def country_conversion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, users and conversion rate per country and region."""
    return sessions_reports.country_conversion_rates(_sessions_fact(Sources(spark, source_dir)))


# --- funnel and conversion -------------------------------------------------


def funnel_position_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel positions present in the events fact, most frequent first."""
    return pageview_reports.funnel_position_values(_flagged(Sources(spark, source_dir)))


def funnel_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions and users reaching each funnel step with step-to-step rates."""
    return sessions_reports.funnel_report(_sessions_fact(Sources(spark, source_dir)), config_of(spark))


def funnel_report_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The funnel report per marketing channel."""
    return sessions_reports.funnel_report_by_channel(_sessions_fact(Sources(spark, source_dir)), config_of(spark))


def ordered_funnel_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel reach where each step must follow the previous one within the session."""
    src = Sources(spark, source_dir)
    ev = _flagged(src)
    return sessions_reports.ordered_funnel_report(facts.sessions_fact(src.sessions, ev, src.config), ev, src.config)


def weekly_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly cohorts by first session and the share of users active in later weeks."""
    return sessions_reports.weekly_retention_cohorts(_sessions_fact(Sources(spark, source_dir)))


def conversion_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sessions, converting sessions and conversion rate."""
    return sessions_reports.conversion_rate_daily(_sessions_fact(Sources(spark, source_dir)))


def conversion_by_session_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion rate by the ordinal of the session in the user's history."""
    return sessions_reports.conversion_by_session_number(_sessions_fact(Sources(spark, source_dir)))


def days_to_first_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time and sessions from each user's first session to the first conversion."""
    return sessions_reports.days_to_first_conversion(_sessions_fact(Sources(spark, source_dir)))


def time_to_conversion_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of users not yet converted by days since their first session, per first channel."""
    return retention.time_to_conversion_curve(_sessions_fact(Sources(spark, source_dir)))


def funnel_within_14_days(
    spark: SparkSession,
    source_dir: str,
    funnel_steps: tuple[str, ...] | None = None,
    limit: dt.timedelta = timed_funnel.LIMIT,
) -> DataFrame:
    """How far each user gets through the funnel, in order and across sessions, within a time limit of the first step."""
    src = Sources(spark, source_dir)
    config = src.config.with_(funnel_steps=tuple(funnel_steps or src.config.funnel_steps))
    events = facts.flagged_events(src.all_events, config)
    return timed_funnel.funnel_within(events, config, limit)


def cart_abandonment_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions that added to cart but submitted no order."""
    return sessions_reports.cart_abandonment_sessions(_sessions_fact(Sources(spark, source_dir)))


def user_funnel_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deepest funnel step per user with session and conversion counts."""
    return sessions_reports.user_funnel_progress(_sessions_fact(Sources(spark, source_dir)), config_of(spark))


def event_volume_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily events, users and sessions per raw event name."""
    return pageview_reports.event_volume_daily(_flagged(Sources(spark, source_dir)))


def event_name_near_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event names that miss a configured name only by case or surrounding spaces."""
    return pageview_reports.event_name_near_matches(_flagged(Sources(spark, source_dir)), config_of(spark))


def session_conversion_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion propensity of every session from a model fit on the sessions of most users."""
    src = Sources(spark, source_dir)
    features = propensity.session_features(_sessions_fact(src), facts.deduplicate_sessions(src.sessions), _flagged(src))
    # Stored, since each step of the fit reads the features.
    base = new_workspace(spark, "session_conversion_propensity")
    return propensity.session_conversion_propensity(write_table(features, f"{base}/features"))


# --- pageview sessions -------------------------------------------------------


def pageview_session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per derived session with bounds, pageviews and duration."""
    return pageview_reports.pageview_session_summary(_pv_fact(Sources(spark, source_dir)))


def avg_session_duration_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average derived-session duration and depth per start date."""
    summary = pageview_reports.pageview_session_summary(_pv_fact(Sources(spark, source_dir)))
    return pageview_reports.avg_session_duration_daily(summary)


def assign_events_to_pageview_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event with the derived session whose bounds enclose it."""
    src = Sources(spark, source_dir)
    summary = pageview_reports.pageview_session_summary(_pv_fact(src))
    return pageview_reports.assign_events_to_pageview_sessions(_flagged(src), summary)


def session_definition_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, client-side sessions against derived sessions."""
    src = Sources(spark, source_dir)
    return pageview_reports.session_definition_comparison(_sessions_fact(src), _pv_fact(src))


def landing_page_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, bounces and depth per landing path of derived sessions."""
    return pageview_reports.landing_page_performance(_pv_fact(Sources(spark, source_dir)))


def exit_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exits and exit share per page path."""
    return pageview_reports.exit_pages(_pv_fact(Sources(spark, source_dir)))


def daily_page_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pageviews, users and derived sessions per path and day."""
    return pageview_reports.daily_page_views(_pv_fact(Sources(spark, source_dir)))


def top_pages_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most viewed paths of each day."""
    views = facts.deduplicate_pageviews(Sources(spark, source_dir).pageviews, config_of(spark))
    return pageview_reports.top_pages_daily(pageview_reports.daily_path_counts(views))


def top_session_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most frequent opening sequences of three page paths in derived sessions."""
    return pageview_reports.top_session_paths(_pv_fact(Sources(spark, source_dir)))


def opening_path_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion rate of client sessions by the first three pages of the derived session they opened in."""
    src = Sources(spark, source_dir)
    shared_dir(spark)
    viewed = _pv_fact(src).select(
        "user_id",
        "session_id",
        "pageview_id",
        "pageview_time",
        "pageview_path",
        "pageview_session_id",
        "pageview_session_sequence_number",
    )
    return journeys.opening_path_conversion(_sessions_fact(src), viewed.checkpoint())


def order_cart_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every submitted order with the cart value last seen in its session and the session's channel."""
    src = Sources(spark, source_dir)
    channels = sessions_reports.session_channel_attribution(facts.deduplicate_sessions(src.sessions), src.config)
    views = facts.deduplicate_pageviews(src.pageviews, src.config)
    return journeys.order_cart_values(_flagged(src), views, channels, "order_submitted")


def page_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of moves between consecutive pages of derived sessions."""
    return pageview_reports.page_transitions(_pv_fact(Sources(spark, source_dir)))


# --- approximate reports -------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct users per day (HyperLogLog++, 1% standard error)."""
    ev = _flagged(Sources(spark, source_dir))
    return ev.where(F.col("event_time").isNotNull()).groupBy(F.to_date("event_time").alias("event_date")).agg(
        approx_distinct("user_id").alias("users_estimate"), F.count(F.lit(1)).alias("events")
    )


def approx_users_per_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct users per marketing channel."""
    sf = _sessions_fact(Sources(spark, source_dir))
    return sf.groupBy(F.col(sessions_reports.CHANNEL).alias("channel")).agg(
        approx_distinct("user_id").alias("users_estimate"), F.count(F.lit(1)).alias("sessions")
    )


def approx_session_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of derived-session duration per day."""
    summary = pageview_reports.pageview_session_summary(_pv_fact(Sources(spark, source_dir)))
    q = approx_quantiles("duration_seconds", [0.5, 0.9, 0.99], rank_error=0.001)
    agg = (
        summary.where(F.col("duration_seconds").isNotNull() & F.col("session_start_time").isNotNull())
        .groupBy(F.to_date("session_start_time").alias("session_date"))
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    )
    return agg.select(
        "session_date",
        "sessions",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def products_viewed_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every product page the ten products most often viewed in the same visits."""
    return journeys.products_viewed_together(_pv_fact(Sources(spark, source_dir)))


def approx_top_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most viewed paths with counts that are off by less than 0.05% of all views."""
    pv = facts.deduplicate_pageviews(Sources(spark, source_dir).pageviews, config_of(spark))
    top = heavy_hitters(pv, "pageview_path", 20, count_error=0.0005)
    return top.select("rank", F.col("value").alias("path"), F.col("estimate").cast("long").alias("pageviews_estimate"))


# --- identities --------------------------------------------------------------


def identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final identity of every merged user id, with hops and status."""
    return _identities(Sources(spark, source_dir))


def resolved_events_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events fact built on resolved user ids."""
    src = Sources(spark, source_dir)
    return facts.events_fact(idn.resolve_user_ids(src.all_events, _identities(src)), src.config)


def resolved_pageview_sessions_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pageview-sessions fact built on resolved user ids."""
    src = Sources(spark, source_dir)
    return facts.pageview_sessions_fact(idn.resolve_user_ids(src.pageviews, _identities(src)), src.config)


def resolved_sessions_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions fact built on resolved user ids, with counts from resolved events."""
    src = Sources(spark, source_dir)
    ids = _identities(src)
    ev = facts.flagged_events(idn.resolve_user_ids(src.all_events, ids), src.config)
    return facts.sessions_fact(idn.resolve_user_ids(src.sessions, ids), ev, src.config)


def resolved_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, sessions, first and last event and merged ids per resolved person."""
    src = Sources(spark, source_dir)
    ids = _identities(src)
    ev = facts.flagged_events(idn.resolve_user_ids(src.all_events, ids), src.config).where(F.col("user_id").isNotNull())
    activity = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    raw_ids = src.all_events.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("raw_id")).distinct()
    mapped = idn.resolve_user_ids(raw_ids.withColumn("user_id", F.col("raw_id")), ids)
    merged = mapped.groupBy("user_id").agg(F.count(F.lit(1)).alias("merged_ids"))
    return activity.join(merged, "user_id", "left").select(
        "user_id",
        "events",
        "sessions",
        "first_event_time",
        "last_event_time",
        F.coalesce("merged_ids", F.lit(0)).cast("long").alias("merged_ids"),
    )


def event_person_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event with the person its user id stood for then, and stands for now."""
    src = Sources(spark, source_dir)
    shared_dir(spark)
    return identity_history.person_as_of(facts.deduplicate_events(src.all_events), src.user_migration_log)


def rolling_active_users(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, since: dt.date | None = None
) -> DataFrame:
    """Estimated users of the last 7 and 30 days for every day, from one small stored summary per day.

    With ``since``, only events from that day on are read; their days'
    summaries in ``target_dir`` are replaced and older ones used as they are.
    """
    events = Sources(spark, source_dir).all_events
    if since is not None:
        events = events.where(F.col("time") >= F.lit(since.isoformat()).cast("timestamp_ntz"))
    summaries = DayTable(target_dir or new_workspace(spark, "rolling_active_users"), "event_date", "event_date")
    days = retention.daily_user_sketches(facts.deduplicate_events(events))
    if since is None:
        summaries.replace(days)
    else:
        shared_dir(spark)
        summaries.merge(days.checkpoint())
    return retention.rolling_active_users(summaries.read(spark))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact daily active users on raw and on resolved ids."""
    src = Sources(spark, source_dir)
    resolved = facts.flagged_events(idn.resolve_user_ids(src.all_events, _identities(src)), src.config)
    return pageview_reports.daily_active_users(_flagged(src), resolved)


def user_migrations_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge edges that break identity resolution: repeated targets, forks, cycles, copies."""
    mig = Sources(spark, source_dir).user_migrations
    raw = mig.where(F.col("from_user_id").isNotNull() & F.col("to_user_id").isNotNull())
    edges = idn.distinct_edges(mig)
    repeated_target = (
        edges.groupBy("dst").agg(F.count(F.lit(1)).alias("edge_count")).where(F.col("edge_count") > 1)
    ).select(F.lit("repeated_target").alias("problem"), F.col("dst").alias("user_id"), "edge_count")
    several = (
        edges.groupBy("src").agg(F.count(F.lit(1)).alias("edge_count")).where(F.col("edge_count") > 1)
    ).select(F.lit("several_targets").alias("problem"), F.col("src").alias("user_id"), "edge_count")
    cycles = idn.cycle_members(mig).select(
        F.lit("in_cycle").alias("problem"), "user_id", F.col("cycle_length").alias("edge_count")
    )
    self_edge = edges.where(F.col("src") == F.col("dst")).select(
        F.lit("self_edge").alias("problem"), F.col("src").alias("user_id"), F.lit(1).cast("long").alias("edge_count")
    )
    copies = raw.groupBy("from_user_id", "to_user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    repeated_row = copies.groupBy("from_user_id").agg(F.sum("n").alias("edge_count")).select(
        F.lit("repeated_row").alias("problem"), F.col("from_user_id").alias("user_id"), "edge_count"
    )
    out = repeated_target
    for part in (several, cycles, self_edge, repeated_row):
        out = out.unionByName(part)
    return out.select("problem", "user_id", F.col("edge_count").cast("long"))


# --- sources and quality -------------------------------------------------------


def users_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current row of each user id, with the number of raw versions."""
    users = Sources(spark, source_dir).users
    latest = keep_latest(
        users, ["user_id"], latest_first_order("last_modified", ["joindate", "identity", "email"])
    )
    versions = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("versions"))
    return latest.join(versions, latest["user_id"].eqNullSafe(versions["user_id"])).select(
        latest["user_id"], "joindate", "last_modified", "identity", "email", "versions"
    )


def people_dimension(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """One row per person, tying user ids by merges and shared identities.

    The map from each user id to its person is stored in person_ids.
    """
    src = Sources(spark, source_dir)
    base = target_dir or new_workspace(spark, "people_dimension")
    persons = write_table(people.person_ids(src.users, src.user_migrations), f"{base}/person_ids")
    return people.people_dimension(src.users, persons)


def purge_inactive_people(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, before: dt.datetime = RETENTION_START
) -> DataFrame:
    """Erases everybody last seen before a date from all source tables, under all of their ids; returns whom.

    Each run writes the six tables to a new folder below ``target_dir``, with
    the report last, so one that stops halfway is never taken for a result.
    ``purged_source_dir`` names the newest whole folder, which serves as a
    source folder. The given tables are left as they are.
    """
    src = Sources(spark, source_dir)
    base = target_dir or new_workspace(spark, "purge_inactive_people")
    folder = f"{base}/{len(complete_folders(spark, f'{base}/*/erased_people')) + 1:06d}-{uuid.uuid4().hex}"
    # Read with all columns that the files have, declared or not.
    names = (*people.USER_TABLES, "user_migrations", "user_migration_log")
    tables = {name: spark.read.parquet(src.path(name)) for name in names}

    persons = write_table(people.person_ids(src.users, src.user_migrations), f"{folder}/person_ids")
    seen = write_table(people.last_seen_by_user(tables), f"{folder}/last_seen")
    inactive = people.persons_last_seen_before(seen, persons, before)
    ids = seen.select("user_id").join(persons, "user_id", "full")
    ids = ids.select("user_id", F.coalesce("person_id", "user_id").alias("person_id"))
    erased = write_table(ids.join(inactive, "person_id", "left_semi").select("user_id"), f"{folder}/erased_ids")
    for name, table in tables.items():
        kept = write_table(people.without_users(table, erased), table_path(folder, src.file_name(name)))
        for column in people.user_columns(kept):
            if not kept.join(erased.select(F.col("user_id").alias(column)), column, "left_semi").isEmpty():
                raise RuntimeError(f"{name} still holds erased ids in {column}")
    return write_table(inactive, f"{folder}/erased_people")


def purged_source_dir(spark: SparkSession, target_dir: str) -> str:
    """The folder with the tables of the newest complete purge below ``target_dir``."""
    return max(complete_folders(spark, f"{target_dir}/*/erased_people")).removesuffix("/erased_people")


NOT_NULL_CHECKS = (
    ("user_migrations", "from_user_id"),
    ("user_migrations", "to_user_id"),
    ("users", "user_id"),
    ("sessions", "session_id"),
    ("pageviews", "event_id"),
)

UNIQUE_CHECKS = (
    ("user_migrations", "to_user_id"),
    ("users", "user_id"),
    ("sessions", "session_id"),
    ("pageviews", "event_id"),
)


def source_not_null_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows violating each declared not-null test, always one row per test."""
    src = Sources(spark, source_dir)
    return quality.not_null_summary([(t, c, src.table(t)) for t, c in NOT_NULL_CHECKS])


def source_not_null_failures(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The failing rows of each not-null test, keyed by 'table.column'."""
    src = Sources(spark, source_dir)
    return {f"{t}.{c}": quality.not_null_failures(src.table(t), c) for t, c in NOT_NULL_CHECKS}


def source_unique_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated value of each declared unique column, with its count."""
    src = Sources(spark, source_dir)
    parts = [
        quality.repeated_values(src.table(t), c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col("value").cast("long"), "row_count"
        )
        for t, c in UNIQUE_CHECKS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness_checks(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime = FRESHNESS_AS_OF,
    warn_after_seconds: int = FRESHNESS_WARN_SECONDS,
) -> DataFrame:
    """Newest row of each source against the check time ``as_of``; warns after ``warn_after_seconds``."""
    src = Sources(spark, source_dir)
    parts = [
        quality.freshness(src.table(t), col, t, as_of, warn_after_seconds)
        for t, col in (("all_events", "time"), ("pageviews", "time"), ("sessions", "time"), ("users", "last_modified"))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_user_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """User ids of events, pageviews and sessions with no row in users."""
    src = Sources(spark, source_dir)
    parts = [quality.orphan_references(src.table(t), src.users, t) for t in ("all_events", "pageviews", "sessions")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def landing_url_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, query, fragment and decoded UTM tags of each landing URL."""
    sessions = Sources(spark, source_dir).sessions
    parts = url_parts("landing_page")
    return sessions.select("session_id", "landing_page", *[v.alias(k) for k, v in parts.items()])


# --- stored tables and refreshes -------------------------------------------------


def build_all_facts(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Builds and stores the three facts in day partitions, the sessions fact from the stored events fact.

    Returns rows, distinct keys and repeated keys of each stored table. A run
    into the folder of an earlier one, whole or stopped, replaces its tables.
    """
    src = Sources(spark, source_dir)
    tables = _store_facts(src, target_dir or new_workspace(spark, "build_all_facts"))

    def report(name: str, df: DataFrame, key: str) -> DataFrame:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.count(key).alias("distinct_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
        ).select(F.lit(name).alias("fact_name"), "rows", "distinct_keys", "repeated_keys")

    parts = [report(name, table.read(spark), table.key) for name, table in tables.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def nightly_facts_run(spark: SparkSession, source_dir: str, stored_dir: str, run: str | None = None) -> DataFrame:
    """Merges new activity into the three facts that build_all_facts has stored below ``stored_dir``.

    Each fact is rebuilt for the users active since its newest row and merged
    by key, the events fact before the sessions fact. Days on which nothing
    changes keep their files. A run that has stopped can be repeated: under
    the same name, ``run``, facts that it has finished are left alone.

    Returns, for every fact and day, the rows before and after the run and how
    many of the latter came from the rebuilt users.
    """
    src = Sources(spark, source_dir)
    shared_dir(spark)

    def sessions_of(users: DataFrame | None) -> DataFrame:
        events = facts.flagged_events(incremental.restrict_to_users(src.all_events, users), src.config)
        return facts.sessions_fact(incremental.restrict_to_users(src.sessions, users), events, src.config)

    rebuild = {
        "events_fact": lambda users: facts.events_fact(incremental.restrict_to_users(src.all_events, users), src.config),
        "pageview_sessions_fact": lambda users: facts.pageview_sessions_fact(
            incremental.restrict_to_users(src.pageviews, users), src.config
        ),
        "sessions_fact": sessions_of,
    }
    report = None
    for name, table in facts.stored_tables(stored_dir).items():
        changes = table.partitions(spark)
        if run is None or changes.where(F.col("run") == run).isEmpty():
            updates, full = incremental.active_user_updates(table.read(spark), table.time_col, src.all_events, rebuild[name])
            changes = table.replace(updates, run) if full else table.merge(updates, run)
        rows = changes.select(F.lit(name).alias("fact_name"), "fact_date", "rows_before", "rows_after", "rows_merged")
        report = rows if report is None else report.unionByName(rows)
    return report


def stored_facts_audit(
    spark: SparkSession,
    source_dir: str,
    stored_events: DataFrame,
    stored_pageview_sessions: DataFrame,
    stored_sessions: DataFrame,
    target_dir: str | None = None,
) -> DataFrame:
    """Rows per fact and day that refreshes have missed, left over or hold in an old version.

    Each stored fact is compared with a fresh build from the sources. The keys
    of all rows that differ are stored with the kind of difference, in one
    table per fact, so that they can be repaired.
    """
    src = Sources(spark, source_dir)
    shared_dir(spark)
    base = target_dir or new_workspace(spark, "stored_facts_audit")
    compared = {
        "events_fact": (stored_events, _events(src), ["user_id", "event_id"], "event_time"),
        "pageview_sessions_fact": (stored_pageview_sessions, _pv_fact(src), ["pageview_id"], "pageview_time"),
        "sessions_fact": (stored_sessions, _sessions_fact(src), ["session_id"], "session_start_time"),
    }
    report = None
    for name, (stored, fresh, keys, time_col) in compared.items():
        rows = stored_rows(audit.compare_rows(stored, fresh, keys, time_col), "compared_facts")
        write_table(rows.where(F.col("difference") != audit.UNCHANGED), f"{base}/{name}")
        days = audit.differences_by_day(rows).select(F.lit(name).alias("fact_name"), "*")
        report = days if report is None else report.unionByName(days)
    return report


def fact_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys held by more than one row in each built fact."""
    src = Sources(spark, source_dir)
    parts = [
        repeated_keys(df, key).select(F.lit(name).alias("fact_name"), F.col(key).alias("key_value"), "row_count")
        for name, df, key in (
            ("events_fact", _events(src), "event_id"),
            ("pageview_sessions_fact", _pv_fact(src), "pageview_id"),
            ("sessions_fact", _sessions_fact(src), "session_id"),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_events_fact_by_day(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stores the events fact by event date, sorted by key; reports each stored partition."""
    base = target_dir or new_workspace(spark, "write_events_fact_by_day")
    stored = write_partitioned_by_day(
        _events(Sources(spark, source_dir)), f"{base}/events_fact", "event_time", "event_date", "event_id"
    )
    return stored.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
    )


def events_fact_refresh(
    spark: SparkSession,
    source_dir: str,
    stored: DataFrame,
    target_dir: str | None = None,
    lateness: dt.timedelta = dt.timedelta(0),
) -> DataFrame:
    """Refreshes a stored events fact for users active since its mark (minus the allowed lateness)."""
    src = Sources(spark, source_dir)
    base = target_dir or new_workspace(spark, "events_fact_refresh")
    merged = incremental.refresh(
        stored,
        "event_time",
        "event_id",
        src.all_events,
        lambda users: facts.events_fact(incremental.restrict_to_users(src.all_events, users), src.config),
        lateness,
    )
    return write_table(merged, f"{base}/events_fact")


def pageview_sessions_fact_refresh(
    spark: SparkSession, source_dir: str, stored: DataFrame, target_dir: str | None = None
) -> DataFrame:
    """Refreshes a stored pageview-sessions fact for users active since its mark."""
    src = Sources(spark, source_dir)
    base = target_dir or new_workspace(spark, "pageview_sessions_fact_refresh")
    merged = incremental.refresh(
        stored,
        "pageview_time",
        "pageview_id",
        src.all_events,
        lambda users: facts.pageview_sessions_fact(incremental.restrict_to_users(src.pageviews, users), src.config),
    )
    return write_table(merged, f"{base}/pageview_sessions_fact")


def sessions_fact_refresh(
    spark: SparkSession,
    source_dir: str,
    stored_events: DataFrame,
    stored_sessions: DataFrame,
    target_dir: str | None = None,
) -> DataFrame:
    """Refreshes the stored events fact, then the stored sessions fact for users active since its mark."""
    src = Sources(spark, source_dir)
    base = target_dir or new_workspace(spark, "sessions_fact_refresh")
    events_fact_refresh(spark, source_dir, stored_events, f"{base}/events")

    def rebuild(users):
        ev = facts.flagged_events(incremental.restrict_to_users(src.all_events, users), src.config)
        return facts.sessions_fact(incremental.restrict_to_users(src.sessions, users), ev, src.config)

    merged = incremental.refresh(stored_sessions, "session_start_time", "session_id", src.all_events, rebuild)
    return write_table(merged, f"{base}/sessions_fact")


def resolved_sessions_fact_refresh(
    spark: SparkSession, source_dir: str, stored: DataFrame, prior_migrations: DataFrame, target_dir: str | None = None
) -> DataFrame:
    """Brings a stored resolved sessions fact up to date after new merge edges arrive.

    ``stored`` was built on the identities of ``prior_migrations``; the
    current merge table comes from the sources. Only the people whose merged
    ids changed, and people sharing a session id with them, are rebuilt from
    their whole history; every other stored row stays as it is.
    """
    src = Sources(spark, source_dir)
    base = target_dir or new_workspace(spark, "resolved_sessions_fact_refresh")
    shared_dir(spark)
    ids = _identities(src)
    sessions = idn.resolve_user_ids(src.sessions, ids)
    events = idn.resolve_user_ids(src.all_events, ids)
    changed = incremental.people_changed_by_merges(idn.resolve_identities(prior_migrations), ids)
    people = incremental.close_over_shared_keys(changed, sessions, "session_id")

    def rebuild(who: DataFrame) -> DataFrame:
        ev = facts.flagged_events(incremental.restrict_to_people(events, who), src.config)
        return facts.sessions_fact(incremental.restrict_to_people(sessions, who), ev, src.config)

    merged = incremental.refresh_after_merges(stored, "session_id", people, rebuild)
    return write_table(merged, f"{base}/resolved_sessions_fact")


def _merges_until(src: Sources, merged_until: dt.datetime) -> DataFrame:
    return src.user_migration_log.where(F.col("time") <= incremental.as_time(merged_until))


def resolved_events_fact_refresh(
    spark: SparkSession, source_dir: str, stored: DataFrame, merged_until: dt.datetime, target_dir: str | None = None
) -> DataFrame:
    """Brings a stored resolved events fact up to date with the merge log.

    ``stored`` was built on the merges logged up to ``merged_until``. People
    whose merged ids changed since are rebuilt from their whole history; rows
    of ids merged away go, and other people's rows stay as they are.
    """
    src = Sources(spark, source_dir)
    base = target_dir or new_workspace(spark, "resolved_events_fact_refresh")
    ids = idn.resolve_identities(src.user_migration_log)
    changed = incremental.people_changed_by_merges(idn.resolve_identities(_merges_until(src, merged_until)), ids)
    changed = changed.checkpoint()
    events = incremental.restrict_to_people(idn.resolve_user_ids(src.all_events, ids), changed)
    merged = incremental.replace_people(stored, changed, facts.events_fact(events, src.config))
    return write_table(merged, f"{base}/resolved_events_fact")


def resolved_pageview_sessions_fact_refresh(
    spark: SparkSession, source_dir: str, stored: DataFrame, merged_until: dt.datetime, target_dir: str | None = None
) -> DataFrame:
    """Brings a stored resolved pageview-sessions fact up to date with the merge log.

    Works like the refresh of the resolved events fact. A pageview synced under
    several ids belongs to one of them, so the people who share such a pageview
    with a changed person are sessionized anew too.
    """
    src = Sources(spark, source_dir)
    base = target_dir or new_workspace(spark, "resolved_pageview_sessions_fact_refresh")
    ids = idn.resolve_identities(src.user_migration_log)
    changed = incremental.people_changed_by_merges(idn.resolve_identities(_merges_until(src, merged_until)), ids)
    views = idn.resolve_user_ids(src.pageviews, ids)
    who = stored_rows(incremental.close_over_shared_keys(changed, views, "event_id"), "affected_people")
    rebuilt = facts.pageview_sessions_fact(incremental.restrict_to_people(views, who), src.config)
    return write_table(incremental.replace_people(stored, who, rebuilt), f"{base}/resolved_pageview_sessions_fact")


def active_users_since_mark(spark: SparkSession, source_dir: str, stored_events: DataFrame) -> DataFrame:
    """Users with raw events after a stored events fact's mark, with their new events.

    An empty fact has no mark, and a refresh then rebuilds every user.
    """
    ev = Sources(spark, source_dir).all_events.where(F.col("user_id").isNotNull())
    mark = incremental.high_water_mark(stored_events, "event_time")
    newer = ev if mark is None else ev.where(F.col("time") > incremental.as_time(mark))
    return newer.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("new_events"), F.min("time").alias("first_new_time")
    )


def upsert_sessions_by_key(
    spark: SparkSession, target: DataFrame, updates: DataFrame, target_dir: str | None = None
) -> DataFrame:
    """Merges a batch of session rows into a stored session table by session_id.

    Keys repeated inside the updates are all inserted and are written beside
    the result as a report.
    """
    base = target_dir or new_workspace(spark, "upsert_sessions_by_key")
    stored = write_table(target, f"{base}/target")
    write_table(repeated_keys(updates, "session_id"), f"{base}/repeated_update_keys")
    return write_table(upsert(stored, updates, "session_id"), f"{base}/merged")
