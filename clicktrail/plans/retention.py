"""How long users take to convert, and how many were active lately."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANNEL = "session_defined_channel_attribution"

#: Registers of a user sketch as a power of two: a summary stays below 20 KB, and estimates err by 0.8 % on average.
SKETCH_BITS = 14

WEEK_DAYS, MONTH_DAYS = 7, 30


def time_to_conversion_curve(sessions_fact: DataFrame) -> DataFrame:
    """Share of users not yet converted by days since their first session, per first channel (Kaplan-Meier).

    Users who have not converted count as at risk up to the newest session of
    the table, and no longer. One row per channel and day on which one of its
    users converts or leaves.
    """
    sessions = sessions_fact.where(F.col("user_id").isNotNull() & F.col("session_start_time").isNotNull())
    converts = F.col("session_is_conversion") == 1
    users = sessions.groupBy("user_id").agg(
        F.min_by(CHANNEL, "session_sequence_num").alias("channel"),
        F.min("session_start_time").alias("first"),
        F.min(F.when(converts, F.col("session_start_time"))).alias("converted_at"),
    )
    newest = sessions.agg(F.max("session_start_time").alias("newest"))
    micros = F.timestamp_diff("MICROSECOND", F.col("first"), F.coalesce("converted_at", "newest"))
    days = users.crossJoin(F.broadcast(newest)).select(
        "channel", F.floor(micros / F.lit(86_400_000_000)).cast("long").alias("day"), F.col("converted_at").isNotNull().alias("_converts")
    )
    counted = days.groupBy("channel", "day").agg(
        F.count_if("_converts").alias("converted"), F.count_if(~F.col("_converts")).alias("still_open")
    )
    # One row per channel and day is left, so each window is short.
    by_day = Window.partitionBy("channel").orderBy("day")
    onward = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    risk = counted.withColumn("at_risk", F.sum(F.col("converted") + F.col("still_open")).over(onward))
    stays = 1 - F.col("converted") / F.col("at_risk")
    return risk.withColumns(
        {"_log": F.sum(F.when(stays > 0, F.log(stays))).over(by_day), "_none": F.min(stays).over(by_day) == 0}
    ).select(
        "channel", "day", "at_risk", "converted", "still_open",
        F.when(F.col("_none"), F.lit(0.0)).otherwise(F.exp(F.coalesce("_log", F.lit(0.0)))).alias("not_converted"),
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """(event_date, users): one mergeable distinct-count sketch of the users of each day."""
    dated = events.where(F.col("event_time").isNotNull())
    return dated.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users")
    )


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users of the last 7 and 30 days for every day that has a sketch.

    Every sketch is handed to the days whose windows hold it, 30 at most.
    """
    back = F.expr(f"sequence(0, {MONTH_DAYS - 1})")
    held = sketches.select(F.col("event_date").alias("_of"), "users", F.explode(back).alias("back")).select(
        F.date_add("_of", F.col("back")).alias("event_date"), "users", "back"
    )
    windows = held.groupBy("event_date").agg(
        F.hll_union_agg(F.when(F.col("back") < WEEK_DAYS, F.col("users"))).alias("_week"),
        F.hll_union_agg("users").alias("_month"),
        F.bool_or(F.col("back") == 0).alias("_present"),
    )
    return windows.where("_present").select(
        "event_date", F.hll_sketch_estimate("_week").alias("users_7d"), F.hll_sketch_estimate("_month").alias("users_30d")
    )
