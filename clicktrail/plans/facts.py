"""The three fact models: events, pageview sessions and client sessions.

Each is a pure function from raw DataFrames to a fact DataFrame, so it can be
built in full, restricted to some users for a refresh, or fed from a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AnalyticsConfig
from clicktrail.functions.columns import (
    attribution_bounds,
    channel,
    funnel_position,
    is_conversion,
    surrogate_key,
)
from clicktrail.operators.ordering import (
    bucketed_row_number,
    keep_latest,
    latest_first_order,
    row_number_by_time,
    sessionize_by_gap,
)
from clicktrail.sources.day_tables import DayTable
from clicktrail.sources.storage import repeated_keys, stored_rows
from clicktrail.sources.tables import source_events, source_pageviews, source_sessions

#: Up to so many repeated ids are sent to every executor, where they take some 200 MB.
MOST_SENT_IDS = 4_000_000

EVENTS_FACT_COLUMNS = (
    "event_id",
    "user_id",
    "session_id",
    "event_name",
    "event_time",
    "event_session_sequence",
    "event_funnel_position",
    "event_is_conversion",
)

PAGEVIEW_SESSION_COLUMNS = (
    "pageview_session_id",
    "pageview_session_index",
    "pageview_session_sequence_number",
    "pageview_session_start_time",
    "pageview_session_end_time",
    "pageview_session_first_pageview_id",
    "pageview_session_last_pageview_id",
    "pageview_session_start_epoch",
    "pageview_session_end_epoch",
)

SESSION_COPIED_COLUMNS = (
    "session_country",
    "session_region",
    "session_city",
    "session_ip",
    "session_referrer",
    "session_landing_page",
    "session_landing_page_query",
    "session_landing_page_hash",
    "session_browser",
    "session_utm_source",
    "session_utm_campaign",
    "session_utm_medium",
    "session_utm_term",
    "session_utm_content",
)


def deduplicate_events(all_events: DataFrame) -> DataFrame:
    """Clean events, one row per (user_id, event_id): the latest copy.

    Latest time wins (NULL last), then the smallest session_id and event name
    (NULLs last). One event id may survive under two user ids; the key of the
    fact is the pair.
    """
    events = source_events(all_events)
    order = latest_first_order("event_time", ["session_id", "event_name"])
    return keep_latest(events, ["user_id", "event_id"], order)


def flagged_events(all_events: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """The events fact without its sequence number, for all that does not need one.

    Numbering costs a shuffle and a join, so counts and reports start here.
    """
    return deduplicate_events(all_events).select(
        "event_id",
        "user_id",
        "session_id",
        "event_name",
        "event_time",
        funnel_position("event_name", config.funnel_steps).alias("event_funnel_position"),
        is_conversion("event_name", config.conversion_events).alias("event_is_conversion"),
    )


def events_fact(
    all_events: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG, by_time: bool = False
) -> DataFrame:
    """Deduplicated, sequenced events with funnel step and conversion flag.

    event_session_sequence numbers events 1.. within (user_id, session_id) by
    time (NULL last), then event_id, over all event names. With ``by_time``,
    the rows lie by time, ready for DayTable.replace.
    """
    deduped = deduplicate_events(all_events)
    number = row_number_by_time if by_time else bucketed_row_number
    sequenced = number(
        deduped,
        ["user_id", "session_id"],
        "event_time",
        ["event_id"],
        "event_session_sequence",
        config.order_bucket_seconds,
    )
    return sequenced.select(
        "event_id",
        "user_id",
        "session_id",
        "event_name",
        "event_time",
        "event_session_sequence",
        funnel_position("event_name", config.funnel_steps).alias("event_funnel_position"),
        is_conversion("event_name", config.conversion_events).alias("event_is_conversion"),
    )


def deduplicate_pageviews(pageviews: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean pageviews, one row per pageview_id: latest time, ties to the smallest other columns."""
    pv = source_pageviews(pageviews, config.pageview_properties)
    rest = [c for c in pv.columns if c not in ("pageview_id", "pageview_time")]
    return keep_latest(pv, ["pageview_id"], latest_first_order("pageview_time", rest))


def deduplicate_pageviews_in_place(pageviews: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows of deduplicate_pageviews, with only the copies shuffled.

    The repeated ids are looked for first, among ids alone, and stored. If
    there are too many to send them to every executor, all rows are shuffled.
    """
    pv = source_pageviews(pageviews, config.pageview_properties)
    key = "pageview_id"
    repeated = stored_rows(repeated_keys(pv, key).select(key), "repeated_pageviews")
    if repeated.count() > MOST_SENT_IDS:
        return deduplicate_pageviews(pageviews, config)
    ids = F.broadcast(repeated)
    once = pv.where(F.col(key).isNotNull()).join(ids, key, "left_anti")
    copies = pv.join(ids, key, "left_semi").unionByName(pv.where(F.col(key).isNull()))
    rest = [c for c in pv.columns if c not in (key, "pageview_time")]
    return once.unionByName(keep_latest(copies, [key], latest_first_order("pageview_time", rest)))


def pageview_sessions_fact(
    pageviews: DataFrame,
    config: AnalyticsConfig = DEFAULT_CONFIG,
    gap_seconds: int | None = None,
    by_time: bool = False,
) -> DataFrame:
    """Pageviews grouped into sessions by an inactivity gap per user.

    A pageview whose whole-second epoch exceeds the user's previous one by
    more than the gap starts a new session. Sessions are numbered from 0 per
    user; every row carries its session's bounds, first and last pageview and
    an MD5 session id of user id and index. With ``by_time``, the rows lie by
    time, ready for DayTable.replace.
    """
    gap = config.session_gap_seconds if gap_seconds is None else gap_seconds
    deduped = (deduplicate_pageviews_in_place if by_time else deduplicate_pageviews)(pageviews, config)
    indexed = sessionize_by_gap(
        deduped, "user_id", "pageview_time", "pageview_id", gap, config.order_bucket_seconds, by_time
    )
    return indexed.select(
        *deduped.columns,
        surrogate_key("user_id", "_session_index").alias("pageview_session_id"),
        F.col("_session_index").alias("pageview_session_index"),
        F.col("_session_seq").alias("pageview_session_sequence_number"),
        F.col("_start_time").alias("pageview_session_start_time"),
        F.col("_end_time").alias("pageview_session_end_time"),
        F.col("_first_id").alias("pageview_session_first_pageview_id"),
        F.col("_last_id").alias("pageview_session_last_pageview_id"),
        F.col("_start_epoch").alias("pageview_session_start_epoch"),
        F.col("_end_epoch").alias("pageview_session_end_epoch"),
    )


def funnel_counts(
    events: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG, scope: str | None = None
) -> DataFrame:
    """Funnel step counts and conversion count per (user_id, session_id).

    ``events`` are flagged events. With scope "funnel" only events at a funnel
    step are counted, so a conversion that is not a funnel step (such as
    account creation) never counts; with scope "all" every event is counted.
    Step order is not enforced. NULL ids form groups of their own.
    """
    scope = scope or config.conversion_scope
    pos = F.col("event_funnel_position")
    src = events.where(pos > 0) if scope == "funnel" else events
    steps = [
        F.sum(F.when(pos == k, F.lit(1)).otherwise(F.lit(0))).cast("long").alias(f"funnel_position_{k}")
        for k in range(1, len(config.funnel_steps) + 1)
    ]
    conv = F.sum(F.when(F.col("event_is_conversion"), F.lit(1)).otherwise(F.lit(0))).cast("long")
    return src.groupBy("user_id", "session_id").agg(*steps, conv.alias("session_conversion_cnt"))


def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Clean client sessions, one row per session_id: latest start, ties to the smallest other columns."""
    s = source_sessions(sessions)
    rest = [c for c in s.columns if c not in ("session_id", "session_start_time")]
    return keep_latest(s, ["session_id"], latest_first_order("session_start_time", rest))


def sessions_fact(
    sessions: DataFrame,
    events: DataFrame,
    config: AnalyticsConfig = DEFAULT_CONFIG,
    scope: str | None = None,
    by_time: bool = False,
) -> DataFrame:
    """Client sessions numbered per user, with funnel counts, flag, 14-day bounds and channel.

    ``events`` are flagged events. Counts attach on equal, non-NULL user_id and
    session_id; a session without a counted event keeps NULL counts and a
    conversion flag of 0. With ``by_time``, the rows lie by time, ready for
    DayTable.replace.
    """
    deduped = deduplicate_sessions(sessions)
    order = (["user_id"], "session_start_time", ["session_id"], "session_sequence_num", config.order_bucket_seconds)
    counts = funnel_counts(events, config, scope).where(
        F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
    )
    if by_time:
        # The sessions lie by session_id after deduplication. With that as the only join key they stay there.
        counts = counts.withColumnsRenamed({"user_id": "_user", "session_id": "_session"})
        same_user = (F.col("user_id") <= F.col("_user")) & (F.col("user_id") >= F.col("_user"))
        with_counts = deduped.join(counts, (F.col("session_id") == F.col("_session")) & same_user, "left")
        # user_id is the first tie-breaker, so three columns tell whose session the kept copy is and when it began.
        starts = source_sessions(sessions).select("session_id", "user_id", "session_start_time")
        starts = keep_latest(starts, ["session_id"], latest_first_order("session_start_time", ["user_id"]))
        joined = row_number_by_time(with_counts.drop("_user", "_session"), *order, counted=starts)
    else:
        joined = bucketed_row_number(deduped, *order).join(counts, ["user_id", "session_id"], "left")
    lookback, lookforward = attribution_bounds("session_start_time", config.attribution_days)
    step_cols = [f"funnel_position_{k}" for k in range(1, len(config.funnel_steps) + 1)]
    days = config.attribution_days
    return joined.select(
        "session_id",
        "user_id",
        "session_sequence_num",
        "session_start_time",
        lookback.alias(f"session_conversion_lookback_{days}d"),
        lookforward.alias(f"session_conversion_lookforward_{days}d"),
        *SESSION_COPIED_COLUMNS,
        *step_cols,
        "session_conversion_cnt",
        F.when(F.col("session_conversion_cnt") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias(
            "session_is_conversion"
        ),
        channel(
            "session_utm_source",
            "session_utm_medium",
            "session_referrer",
            "session_landing_page_query",
            config.self_referrer,
        ).alias("session_defined_channel_attribution"),
    )


def stored_tables(target_dir: str) -> dict[str, DayTable]:
    """The three facts as tables in day partitions below a folder, in the order in which they are built."""
    return {
        "events_fact": DayTable(f"{target_dir}/events_fact", "event_time", "event_id"),
        "pageview_sessions_fact": DayTable(f"{target_dir}/pageview_sessions_fact", "pageview_time", "pageview_id"),
        "sessions_fact": DayTable(f"{target_dir}/sessions_fact", "session_start_time", "session_id"),
    }
