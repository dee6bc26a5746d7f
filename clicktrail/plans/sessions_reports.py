"""Reports over the client-sessions fact: channels, funnel, conversion and attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AnalyticsConfig
from clicktrail.functions.columns import PAID_CHANNELS, channel
from clicktrail.operators.lookup import match_patterns
from clicktrail.operators.ordering import bucketed_running_sum
from clicktrail.operators.rangejoin import window_join

CHANNEL = "session_defined_channel_attribution"


def _rate(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def session_channel_attribution(deduped_sessions: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Channel label of every deduplicated session by the built-in ordered rules."""
    return deduped_sessions.select(
        "session_id",
        "user_id",
        "session_start_time",
        channel(
            "session_utm_source",
            "session_utm_medium",
            "session_referrer",
            "session_landing_page_query",
            config.self_referrer,
        ).alias("channel"),
    )


def channel_mapping_attribution(
    deduped_sessions: DataFrame, mapping: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Channel from the lookup table, falling back to the built-in rules.

    A lookup row matches when each non-NULL pattern is a case-sensitive
    substring of the session's utm_source, utm_medium, referrer and landing
    query; the smallest priority wins, ties to the smaller channel text.
    """
    inputs = ("session_utm_source", "session_utm_medium", "session_referrer", "session_landing_page_query")
    base = deduped_sessions.select(
        "session_id",
        *inputs,
        channel(*inputs, self_referrer=config.self_referrer).alias("_rule_channel"),
    )
    matched = match_patterns(
        base,
        "session_id",
        mapping,
        list(
            zip(
                (
                    "attribution_utm_source",
                    "attribution_utm_medium",
                    "attribution_referrer",
                    "attribution_landing_page_query",
                ),
                inputs,
            )
        ),
    )
    return base.join(matched, "session_id", "left").select(
        "session_id",
        F.coalesce(F.col("_lk_channel"), F.col("_rule_channel")).alias("channel"),
        F.col("_lk_priority").cast("int").alias("matched_priority"),
    )


def channel_mix_daily(sessions_fact: DataFrame) -> DataFrame:
    """Sessions, users and converting sessions per day and channel."""
    return sessions_fact.groupBy(
        F.to_date("session_start_time").alias("session_date"), F.col(CHANNEL).alias("channel")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("session_is_conversion") == 1).alias("converting_sessions"),
    )


def _conversion_rate_by(sessions_fact: DataFrame, *keys) -> DataFrame:
    agg = sessions_fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("session_is_conversion") == 1).alias("converting_sessions"),
    )
    return agg.withColumn("conversion_rate", _rate("converting_sessions", "sessions"))


def conversion_rate_daily(sessions_fact: DataFrame) -> DataFrame:
    """Sessions, converting sessions and conversion rate per start date."""
    return _conversion_rate_by(sessions_fact, F.to_date("session_start_time").alias("session_date"))


def new_vs_returning_daily(sessions_fact: DataFrame) -> DataFrame:
    """Sessions, users and conversion per start date for first visits, repeat visits and anonymous sessions.

    A session is 'new' when it is its user's first (session number 1),
    'returning' otherwise, and 'anonymous' when it has no user id.
    """
    visitor = (
        F.when(F.col("user_id").isNull(), F.lit("anonymous"))
        .when(F.col("session_sequence_num") == 1, F.lit("new"))
        .otherwise(F.lit("returning"))
    )
    agg = sessions_fact.groupBy(
        F.to_date("session_start_time").alias("session_date"), visitor.alias("visitor_type")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("session_is_conversion") == 1).alias("converting_sessions"),
    )
    return agg.withColumn("conversion_rate", _rate("converting_sessions", "sessions"))


def conversion_by_session_number(sessions_fact: DataFrame) -> DataFrame:
    """Conversion rate by the ordinal of a session in its user's history."""
    return _conversion_rate_by(sessions_fact, F.col("session_sequence_num"))


def _segment_performance(sessions_fact: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    agg = sessions_fact.groupBy(*[F.col(src).alias(dst) for src, dst in keys]).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("session_is_conversion") == 1).alias("converting_sessions"),
    )
    return agg.withColumn("conversion_rate", _rate("converting_sessions", "sessions"))


def utm_campaign_performance(sessions_fact: DataFrame) -> DataFrame:
    """Sessions, users and conversion rate per raw UTM source, medium and campaign."""
    return _segment_performance(
        sessions_fact,
        [
            ("session_utm_source", "utm_source"),
            ("session_utm_medium", "utm_medium"),
            ("session_utm_campaign", "utm_campaign"),
        ],
    )


def country_conversion_rates(sessions_fact: DataFrame) -> DataFrame:
    """Sessions, users and conversion rate per country and region."""
    return _segment_performance(sessions_fact, [("session_country", "country"), ("session_region", "region")])


def _step_rows(sessions_fact: DataFrame, config: AnalyticsConfig, by: list[str]) -> DataFrame:
    """One row per (session, step reached), with the grouping columns."""
    steps = F.array(
        *[
            F.when(F.col(f"funnel_position_{k}") > 0, F.lit(k))
            for k in range(1, len(config.funnel_steps) + 1)
        ]
    )
    return sessions_fact.select(*by, "user_id", F.explode(steps).alias("step")).where(F.col("step").isNotNull())


def funnel_report(sessions_fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG, by: tuple[str, ...] = ()) -> DataFrame:
    """Sessions and users reaching each funnel step, with the step-to-step rate.

    A session reaches step k when its step-k count is above 0, regardless of
    order. The rate of step 1 is relative to all sessions of the group. With
    ``by`` the report is computed per group and lists every step of every
    group, zeros included.
    """
    by = list(by)
    reached = _step_rows(sessions_fact, config, by).groupBy(*by, "step").agg(
        F.count(F.lit(1)).alias("sessions_reached"), F.count_distinct("user_id").alias("users_reached")
    )
    totals = sessions_fact.groupBy(*by).agg(F.count(F.lit(1)).alias("_total"))
    # Every group lists every configured step, so the steps are exploded from
    # a literal array on the (small) per-group totals.
    steps = F.array(
        *[F.struct(F.lit(k).alias("step"), F.lit(name).alias("step_name")) for k, name in enumerate(config.funnel_steps, 1)]
    )
    grid = totals.select(*by, "_total", F.explode(steps).alias("_s")).select(*by, "_total", "_s.step", "_s.step_name")
    filled = grid.join(reached, [*by, "step"], "left").select(
        *by,
        "step",
        "step_name",
        F.coalesce("sessions_reached", F.lit(0)).cast("long").alias("sessions_reached"),
        F.coalesce("users_reached", F.lit(0)).cast("long").alias("users_reached"),
        "_total",
    )
    w = Window.partitionBy(*by).orderBy("step") if by else Window.orderBy("step")
    prev = F.coalesce(F.lag("sessions_reached").over(w), F.col("_total"))
    return filled.select(
        *by,
        F.col("step").cast("int").alias("step"),
        "step_name",
        "sessions_reached",
        "users_reached",
        F.try_divide(F.col("sessions_reached").cast("double"), prev.cast("double")).alias("rate_from_previous"),
    )


def funnel_report_by_channel(sessions_fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """The funnel report for each marketing channel."""
    renamed = sessions_fact.withColumnRenamed(CHANNEL, "channel")
    return funnel_report(renamed, config, by=("channel",))


def days_to_first_conversion(sessions_fact: DataFrame) -> DataFrame:
    """Time and sessions from each converting user's first session to the first converting one."""
    s = sessions_fact.where(F.col("user_id").isNotNull() & F.col("session_start_time").isNotNull())
    conv = F.col("session_is_conversion") == 1
    agg = s.groupBy("user_id").agg(
        F.min("session_start_time").alias("first_session_start"),
        F.min(F.when(conv, F.col("session_start_time"))).alias("first_conversion_start"),
        F.min(F.when(conv, F.col("session_sequence_num"))).alias("_conv_seq"),
    ).where(F.col("_conv_seq").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("first_session_start"), F.col("first_conversion_start"))
    return agg.select(
        "user_id",
        "first_session_start",
        "first_conversion_start",
        (F.col("_conv_seq") - 1).cast("long").alias("sessions_before"),
        F.floor(micros / F.lit(86_400_000_000)).cast("long").alias("days_to_convert"),
    )


def cart_abandonment_sessions(sessions_fact: DataFrame) -> DataFrame:
    """Sessions that added to cart but submitted no order."""
    return sessions_fact.where(
        (F.col("funnel_position_1") > 0) & (F.col("funnel_position_3") == 0)
    ).select(
        "session_id",
        "user_id",
        "session_start_time",
        F.col("funnel_position_1").alias("add_to_cart_events"),
        F.col("funnel_position_2").alias("checkout_views"),
        F.col(CHANNEL).alias("channel"),
    )


def user_funnel_progress(sessions_fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deepest funnel step each user reached, with session and conversion counts."""
    depth = F.lit(0)
    for k in range(1, len(config.funnel_steps) + 1):
        depth = F.when(F.col(f"funnel_position_{k}") > 0, F.lit(k)).otherwise(depth)
    return (
        sessions_fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("session_is_conversion") == 1).alias("converting_sessions"),
            F.max(depth).cast("int").alias("max_step"),
        )
    )


def touch_pairs(sessions_fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """touches_before_conversion with the start of the converting session, conversion_start_time."""
    days = config.attribution_days
    conversions = sessions_fact.where(F.col("session_is_conversion") == 1).select(
        F.col("session_id").alias("conversion_session_id"),
        "user_id",
        F.col(f"session_conversion_lookback_{days}d").alias("_low"),
        F.col("session_start_time").alias("conversion_start_time"),
    )
    touches = sessions_fact.select(
        F.col("session_id").alias("touch_session_id"),
        "user_id",
        F.col("session_start_time").alias("touch_start_time"),
        F.col(CHANNEL).alias("touch_channel"),
    )
    pairs = window_join(conversions, touches, "user_id", "_low", "conversion_start_time", "touch_start_time")
    return pairs.drop("_low")


def touches_before_conversion(sessions_fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs each converting session with the user's sessions in its lookback window, itself included."""
    return touch_pairs(sessions_fact, config).select(
        "conversion_session_id", "touch_session_id", "user_id", "touch_start_time", "touch_channel"
    )


def conversion_touch_attribution(pairs: DataFrame) -> DataFrame:
    """Touch count and first and last prior touch channel of each converting session, from touch_pairs."""
    order = F.struct("touch_start_time", "touch_session_id")
    prior = F.struct("touch_start_time", "touch_session_id") < F.struct(
        F.col("conversion_start_time").alias("touch_start_time"), F.col("conversion_session_id").alias("touch_session_id")
    )
    return pairs.where("conversion_session_id is not null").groupBy("conversion_session_id", "user_id").agg(
        F.count(F.lit(1)).alias("touches"),
        F.min_by("touch_channel", order).alias("first_touch_channel"),
        F.max_by(F.when(prior, F.col("touch_channel")), F.when(prior, order)).alias("last_prior_touch_channel"),
    )


def touches_per_channel(sessions_fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """(conversion_session_id, channel, touches): the user's sessions of each channel in a converting session's lookback.

    A running count of each channel's sessions is read at both ends of the
    window, so no session pairs are formed. Channels without a touch are left out.
    """
    s = sessions_fact.where(F.col("user_id").isNotNull() & F.col("session_start_time").isNotNull())
    touches = s.select("user_id", F.col(CHANNEL).alias("channel"), F.col("session_start_time").alias("t"), F.lit(1).alias("tag"))
    # A window starts before the touches at its first instant and ends after those at its last.
    ends = F.array(
        F.struct(F.col(f"session_conversion_lookback_{config.attribution_days}d").alias("t"), F.lit(0).alias("tag")),
        F.struct(F.col("session_start_time").alias("t"), F.lit(2).alias("tag")),
    )
    windows = s.where((F.col("session_is_conversion") == 1) & F.col("session_id").isNotNull()).select(
        "user_id", F.col("session_id").alias("conversion_session_id"), F.inline(ends)
    )
    points = windows.join(touches.select("user_id", "channel").distinct(), "user_id")
    counted = bucketed_running_sum(
        points.unionByName(touches, allowMissingColumns=True),
        ["user_id", "channel"],
        "t",
        ["tag", "conversion_session_id"],
        "_touches",
        value=(F.col("tag") == 1).cast("int"),
        bucket_seconds=86400,
    )
    at = lambda tag: F.max(F.when(F.col("tag") == tag, F.col("_touches")))
    return (
        counted.where("tag <> 1")
        .groupBy("conversion_session_id", "channel")
        .agg((at(2) - at(0)).alias("touches"))
        .where("touches > 0")
    )


def conversion_linear_attribution(touches: DataFrame) -> DataFrame:
    """Equal credit for each touch of a converting session, totalled per channel, from touches_per_channel."""
    credited = touches.withColumn("_all", F.sum("touches").over(Window.partitionBy("conversion_session_id")))
    return credited.groupBy("channel").agg(
        F.sum(F.col("touches") / F.col("_all")).alias("credit"),
        F.sum("touches").alias("touches"),
        F.count("*").alias("conversions_touched"),
    )


def paid_session_conversions(sessions_fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each paid session, the user's converting sessions from its start through the lookforward bound.

    Computed as a difference of running conversion counts: the paid session's
    start and bound are merged into the user's ordered conversions as query
    points, so no session pair is ever formed, even for a very heavy user.
    """
    days = config.attribution_days
    s = sessions_fact.where(F.col("user_id").isNotNull() & F.col("session_start_time").isNotNull())
    paid = s.where(F.col(CHANNEL).isin(list(PAID_CHANNELS)))
    # tag 0: window start, sorts before conversions at the same instant;
    # tag 1: a conversion; tag 2: window end, sorts after them.
    points = paid.select(
        "user_id",
        "session_id",
        F.explode(
            F.array(
                F.struct(F.col("session_start_time").alias("t"), F.lit(0).alias("tag")),
                F.struct(F.col(f"session_conversion_lookforward_{days}d").alias("t"), F.lit(2).alias("tag")),
            )
        ).alias("p"),
    ).select("user_id", "session_id", "p.t", "p.tag")
    convs = s.where(F.col("session_is_conversion") == 1).select(
        "user_id", "session_id", F.col("session_start_time").alias("t"), F.lit(1).alias("tag")
    )
    merged = points.unionByName(convs)
    counted = bucketed_running_sum(
        merged,
        ["user_id"],
        "t",
        ["tag", "session_id"],
        "_convs_so_far",
        value=F.when(F.col("tag") == 1, F.lit(1)).otherwise(F.lit(0)),
        bucket_seconds=86400,
    ).where(F.col("tag") != 1)
    per_session = counted.groupBy("session_id").agg(
        (
            F.max(F.when(F.col("tag") == 2, F.col("_convs_so_far")))
            - F.max(F.when(F.col("tag") == 0, F.col("_convs_so_far")))
        ).alias("conversions_14d")
    )
    return paid.select(
        "session_id", "user_id", F.col(CHANNEL).alias("channel"), "session_start_time"
    ).join(per_session, "session_id").select(
        "session_id", "user_id", "channel", "session_start_time", F.col("conversions_14d").cast("long")
    )


def paid_channel_conversions(paid_sessions: DataFrame) -> DataFrame:
    """Per paid channel: paid sessions, those followed by a conversion, and the conversions."""
    return paid_sessions.groupBy("channel").agg(
        F.count(F.lit(1)).alias("paid_sessions"),
        F.count_if(F.col("conversions_14d") > 0).alias("sessions_with_conversion"),
        F.sum("conversions_14d").cast("long").alias("conversions_14d"),
    )


def ordered_funnel_reach(events_fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (user, session): the deepest funnel step reached in order.

    Step 1 is the earliest step-1 event (by time, then event id); step k is
    reached when a step-k event comes strictly after the step k-1 event that
    was reached. Events without time, user or session are ignored. Each step
    is one aggregate and one equi-join on (user, session) with a single row
    per session on the right, so no session's events meet in one window.
    """
    ev = events_fact.where(
        F.col("event_time").isNotNull() & F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
    ).select("user_id", "session_id", "event_funnel_position", F.struct("event_time", "event_id").alias("_at"))
    keys = ["user_id", "session_id"]
    reached = ev.where(F.col("event_funnel_position") == 1).groupBy(*keys).agg(F.min("_at").alias("_prev"))
    depth = reached.select(*keys, F.lit(1).alias("ordered_step"))
    for k in range(2, len(config.funnel_steps) + 1):
        nxt = (
            ev.where(F.col("event_funnel_position") == k)
            .join(reached, keys)
            .where(F.col("_at") > F.col("_prev"))
            .groupBy(*keys)
            .agg(F.min("_at").alias("_prev"))
        )
        depth = depth.unionByName(nxt.select(*keys, F.lit(k).alias("ordered_step")))
        reached = nxt
    return depth.groupBy(*keys).agg(F.max("ordered_step").cast("int").alias("ordered_step"))


def ordered_funnel_report(
    sessions_fact: DataFrame, events_fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sessions and users reaching each funnel step in order, with step-to-step rates.

    Like funnel_report, but a step counts only after the previous step
    happened in the same session, and only sessions of the sessions fact
    count. The rate of step 1 is relative to all of them.
    """
    known = sessions_fact.select("user_id", "session_id")
    depth = ordered_funnel_reach(events_fact, config).join(known, ["user_id", "session_id"], "left_semi")
    n = len(config.funnel_steps)
    rows = depth.select(
        "user_id", F.explode(F.sequence(F.lit(1), F.col("ordered_step"))).alias("step")
    )
    reached = rows.groupBy("step").agg(
        F.count(F.lit(1)).alias("sessions_reached"), F.count_distinct("user_id").alias("users_reached")
    )
    steps = F.array(
        *[F.struct(F.lit(k).alias("step"), F.lit(name).alias("step_name")) for k, name in enumerate(config.funnel_steps, 1)]
    )
    total = sessions_fact.agg(F.count(F.lit(1)).alias("_total"))
    grid = total.select("_total", F.explode(steps).alias("_s")).select("_total", "_s.step", "_s.step_name")
    filled = grid.join(reached, "step", "left").select(
        "step",
        "step_name",
        F.coalesce("sessions_reached", F.lit(0)).cast("long").alias("sessions_reached"),
        F.coalesce("users_reached", F.lit(0)).cast("long").alias("users_reached"),
        "_total",
    )
    # n rows: the configured steps.
    w = Window.orderBy("step")
    prev = F.coalesce(F.lag("sessions_reached").over(w), F.col("_total"))
    return filled.where(F.col("step") <= n).select(
        F.col("step").cast("int").alias("step"),
        "step_name",
        "sessions_reached",
        "users_reached",
        F.try_divide(F.col("sessions_reached").cast("double"), prev.cast("double")).alias("rate_from_previous"),
    )


def weekly_retention_cohorts(sessions_fact: DataFrame) -> DataFrame:
    """Users by the week of their first session and the share active k weeks later.

    Weeks start on Monday. cohort_week is the week of the user's earliest
    session start; week_offset counts whole weeks from it; users are distinct
    users with a session in that week; retention is users over the cohort
    size. Sessions without user or start are left out.
    """
    s = sessions_fact.where(F.col("user_id").isNotNull() & F.col("session_start_time").isNotNull()).select(
        "user_id", F.to_date(F.date_trunc("week", "session_start_time")).alias("_week")
    )
    cohorts = s.groupBy("user_id").agg(F.min("_week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = s.distinct().join(cohorts, "user_id").select(
        "user_id", "cohort_week", (F.datediff("_week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count_distinct("user_id").alias("users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "cohort_users",
        "users",
        (F.col("users") / F.col("cohort_users")).alias("retention"),
    )
