"""Reports over the pageview-sessions fact and the events fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AnalyticsConfig
from clicktrail.operators.rangejoin import enclosing_window


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def pageview_session_summary(pv_fact: DataFrame) -> DataFrame:
    """One row per derived session: bounds, first and last pageview, count and duration."""
    return pv_fact.groupBy("pageview_session_id").agg(
        F.first("user_id").alias("user_id"),
        F.first("pageview_session_index").alias("pageview_session_index"),
        F.first("pageview_session_start_time").alias("session_start_time"),
        F.first("pageview_session_end_time").alias("session_end_time"),
        F.first("pageview_session_first_pageview_id").alias("first_pageview_id"),
        F.first("pageview_session_last_pageview_id").alias("last_pageview_id"),
        F.count(F.lit(1)).alias("pageviews"),
        (F.first("pageview_session_end_epoch") - F.first("pageview_session_start_epoch")).alias("duration_seconds"),
    )


def avg_session_duration_daily(summary: DataFrame) -> DataFrame:
    """Average duration and pageviews per derived session, by start date."""
    return summary.groupBy(F.to_date("session_start_time").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.avg("pageviews").alias("avg_pageviews"),
        F.count_if(F.col("pageviews") == 1).alias("single_page_sessions"),
    )


def assign_events_to_pageview_sessions(events_fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Gives each event the derived session of its user whose bounds enclose its time.

    A user's sessions do not overlap, so each event matches at most one. The
    interval join is keyed by (user, day), so only sessions of nearby days are
    compared, and events outside every session keep a NULL session id.
    """
    ev = events_fact.select("event_id", "user_id", "event_time", "event_name")
    sessions = summary.select(
        "user_id",
        F.col("session_start_time").alias("_low"),
        F.col("session_end_time").alias("_high"),
        "pageview_session_id",
    )
    joined = enclosing_window(ev, sessions, "user_id", "event_time", "_low", "_high")
    return joined.select("event_id", "user_id", "event_time", "event_name", "pageview_session_id")


def session_definition_comparison(sessions_fact: DataFrame, pv_fact: DataFrame) -> DataFrame:
    """Per user: client-side sessions against derived inactivity sessions and pageviews."""
    client = sessions_fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("client_sessions")
    )
    derived = pv_fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("pageview_session_id").alias("derived_sessions"),
        F.count(F.lit(1)).alias("pageviews"),
    )
    return client.join(derived, "user_id", "full").select(
        "user_id",
        F.coalesce("client_sessions", F.lit(0)).cast("long").alias("client_sessions"),
        F.coalesce("derived_sessions", F.lit(0)).cast("long").alias("derived_sessions"),
        F.coalesce("pageviews", F.lit(0)).cast("long").alias("pageviews"),
    )


def landing_page_performance(pv_fact: DataFrame) -> DataFrame:
    """Sessions, bounces, bounce rate and depth per landing path of derived sessions."""
    per_session = pv_fact.groupBy("pageview_session_id").agg(
        F.max(F.when(F.col("pageview_session_sequence_number") == 1, F.col("pageview_path"))).alias("landing_path"),
        F.count(F.lit(1)).alias("_n"),
    )
    agg = per_session.groupBy("landing_path").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_n") == 1).alias("bounces"),
        F.avg("_n").alias("avg_pageviews"),
    )
    return agg.select(
        "landing_path",
        "sessions",
        "bounces",
        _ratio(F.col("bounces"), F.col("sessions")).alias("bounce_rate"),
        "avg_pageviews",
    )


def exit_pages(pv_fact: DataFrame) -> DataFrame:
    """Per page path: pageviews, session exits on it and the exit share."""
    agg = pv_fact.groupBy(F.col("pageview_path").alias("path")).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.count_if(F.col("pageview_id") == F.col("pageview_session_last_pageview_id")).alias("exits"),
    )
    return agg.withColumn("exit_rate", _ratio(F.col("exits"), F.col("pageviews")))


def daily_page_views(pv_fact: DataFrame) -> DataFrame:
    """Pageviews, users and derived sessions per path and day."""
    return pv_fact.groupBy(
        F.to_date("pageview_time").alias("view_date"), F.col("pageview_path").alias("path")
    ).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("pageview_session_id").alias("sessions"),
    )


def daily_path_counts(pageviews: DataFrame) -> DataFrame:
    """Pageviews per path and day, from deduplicated pageviews without sessions."""
    return pageviews.groupBy(
        F.to_date("pageview_time").alias("view_date"), F.col("pageview_path").alias("path")
    ).agg(F.count(F.lit(1)).alias("pageviews"))


def top_pages_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed paths of each day; ties by path, NULL last.

    The limit is the report itself. Spark plans rank <= k as a partial
    WindowGroupLimit, so each day keeps only k rows per task before moving.
    """
    w = Window.partitionBy("view_date").orderBy(F.col("pageviews").desc(), F.col("path").asc_nulls_last())
    return (
        daily.where(F.col("view_date").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("view_date", "rank", "path", "pageviews")
    )


def page_transitions(pv_fact: DataFrame) -> DataFrame:
    """Counts of moves from a page to the next one within derived sessions.

    Row n of a session is matched with row n+1 by an equi-join on (session id,
    sequence number), which needs no per-session window and so no task holds
    a whole long session.
    """
    cur = pv_fact.select(
        "pageview_session_id",
        (F.col("pageview_session_sequence_number") + 1).alias("_next"),
        F.col("pageview_path").alias("from_path"),
    )
    nxt = pv_fact.select(
        "pageview_session_id",
        F.col("pageview_session_sequence_number").alias("_next"),
        F.col("pageview_path").alias("to_path"),
    )
    pairs = cur.join(nxt, ["pageview_session_id", "_next"])
    return pairs.groupBy("from_path", "to_path").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("pageview_session_id").alias("sessions"),
    )


def top_session_paths(pv_fact: DataFrame, k: int = 20, depth: int = 3) -> DataFrame:
    """The k most frequent sequences of the first ``depth`` page paths of derived sessions.

    Each session contributes one row: its first paths (NULL past its end) and
    its page count up to ``depth``, so a NULL path and a missing page stay
    apart. A session gives at most ``depth`` rows to its group, so even an
    endless session is cheap. Ties are ranked by the paths (NULL first),
    then the page count; Spark takes the top k per partition before merging.
    """
    seq = F.col("pageview_session_sequence_number")
    paths = [f"path_{i}" for i in range(1, depth + 1)]
    heads = pv_fact.where(seq <= depth)
    per_session = heads.groupBy("pageview_session_id").agg(
        *[F.max(F.when(seq == i, F.col("pageview_path"))).alias(p) for i, p in enumerate(paths, 1)],
        F.count(F.lit(1)).alias("pages"),
    )
    keys = [*paths, "pages"]
    sequences = per_session.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"))
    order = [F.col("sessions").desc(), *[F.col(p).asc_nulls_first() for p in paths], F.col("pages").asc()]
    top = sequences.orderBy(*order).limit(k)
    # The window below sees only the k rows kept.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", *keys, "sessions")


def event_volume_daily(events_fact: DataFrame) -> DataFrame:
    """Events, users and sessions per day and raw event name."""
    pair = F.when(
        F.col("user_id").isNotNull() & F.col("session_id").isNotNull(), F.struct("user_id", "session_id")
    )
    return events_fact.groupBy(F.to_date("event_time").alias("event_date"), "event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(pair).alias("sessions"),
    )


def event_name_near_matches(events_fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw names that equal a configured name only after trimming white space and lower-casing."""
    configured = list(dict.fromkeys([*config.funnel_steps, *config.conversion_events]))
    folded = F.lower(F.regexp_replace(F.col("event_name"), r"^\s+|\s+$", ""))
    counts = events_fact.where(
        F.col("event_name").isNotNull() & ~F.col("event_name").isin(configured)
    ).groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))
    matches = F.lower(F.regexp_replace(F.col("event_name"), r"^\s+|\s+$", ""))
    return counts.where(folded.isin(configured)).select("event_name", matches.alias("matches"), "events")


def funnel_position_values(events_fact: DataFrame) -> DataFrame:
    """Funnel positions present in the events fact, most frequent first.

    The aggregate has one row per configured position, so the final ranking
    window over it is tiny.
    """
    counts = events_fact.groupBy("event_funnel_position").agg(F.count(F.lit(1)).alias("event_count"))
    w = Window.orderBy(F.col("event_count").desc(), F.col("event_funnel_position").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def _day_users(df: DataFrame, out: str) -> DataFrame:
    return df.where(F.col("event_time").isNotNull()).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count_distinct("user_id").alias(out), F.count(F.lit(1)).alias("_events")
    )


def daily_active_users(events_fact: DataFrame, resolved_events_fact: DataFrame) -> DataFrame:
    """Distinct users per day on raw and on resolved ids, with the day's events."""
    raw = _day_users(events_fact, "users_raw")
    res = _day_users(resolved_events_fact, "users_resolved").drop("_events")
    return raw.join(res, "event_date", "left").select(
        "event_date",
        "users_raw",
        F.coalesce("users_resolved", F.lit(0)).cast("long").alias("users_resolved"),
        F.col("_events").alias("events"),
    )
