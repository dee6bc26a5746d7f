"""Funnel progress in order, across sessions, within a time limit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AnalyticsConfig
from clicktrail.operators.ordering import bucketed_running_max

LIMIT = dt.timedelta(days=14)


def funnel_within(events: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG, limit: dt.timedelta = LIMIT) -> DataFrame:
    """How many funnel steps each user took in order within ``limit`` of the first, and when.

    ``events`` are flagged events. For each event at step k the latest start of
    an attempt that reaches it is the latest one among the user's earlier
    events at step k - 1. If even that start is too long ago, no attempt ends
    here; so an attempt that times out never hides a later one. The running
    maximum is taken over time buckets, so one user's events may be many.

    One row per user with a first step: steps, the earliest time at which so
    many were reached (finished_at), and the latest start of such an attempt
    (started_at).
    """
    step = F.col("event_funnel_position")
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & (step > 0)).select(
        "user_id", "event_id", "event_time", "event_funnel_position", F.when(step == 1, F.col("event_time")).alias("_start")
    )
    for k in range(2, len(config.funnel_steps) + 1):
        rows = bucketed_running_max(
            rows, ["user_id"], "event_time", ["event_id"], "_latest", F.when(step == k - 1, F.col("_start")), bucket_seconds=86400
        ).withColumn("_start", F.when(step == k, F.col("_latest")).otherwise(F.col("_start"))).drop("_latest")
    seconds = limit // dt.timedelta(microseconds=1)
    in_time = F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("event_time")) <= seconds
    since_start = F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("event_time"))
    best = F.min(F.struct((-step).alias("step"), F.col("event_time").alias("at"), since_start.alias("took"), F.col("_start").alias("start")))
    return rows.where(in_time).groupBy("user_id").agg(best.alias("_best")).select(
        "user_id",
        (-F.col("_best.step")).cast("int").alias("steps"),
        F.col("_best.start").alias("started_at"),
        F.col("_best.at").alias("finished_at"),
    )
