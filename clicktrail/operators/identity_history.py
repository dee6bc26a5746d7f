"""Who a user id stood for at any time, from a log of identity merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import epoch_micros

_FIRST, _LAST = -(2**63), 2**63 - 1


def person_intervals(merge_log: DataFrame) -> DataFrame:
    """(user_id, since, until, person): whom each merged id stands for from one time to another.

    Times are microseconds since 1970, ``until`` excluded; the rows of an id
    cover all time. An id points to the target of its latest merge, among equal times
    to the smallest target. Pointers of the same moment are followed to an id
    without one. Each round doubles the steps that a pointer spans and splits
    intervals where the target's pointer changes. Once no further pointer
    arrives anywhere, those left lead into cycles, and such ids stand for themselves.
    """
    log = merge_log.where(F.col("time").isNotNull() & (F.col("from_user_id") != F.col("to_user_id")))
    by_time = Window.partitionBy("user_id").orderBy("since")
    pointers = (
        log.groupBy(F.col("from_user_id").alias("user_id"), epoch_micros("time").alias("since"))
        .agg(F.min("to_user_id").alias("target"))
        .withColumn("until", F.coalesce(F.lead("since").over(by_time), F.lit(_LAST)))
    )
    before = pointers.groupBy("user_id").agg(F.min("since").alias("until")).select(
        "user_id", F.lit(_FIRST).alias("since"), "until", F.col("user_id").alias("target"), F.lit(True).alias("arrived")
    )
    merged_ids = pointers.select(F.col("user_id").alias("target")).distinct().withColumn("_goes_on", F.lit(True))
    known = (
        pointers.join(merged_ids, "target", "left")
        .select("user_id", "since", "until", "target", F.col("_goes_on").isNull().alias("arrived"))
        .unionByName(before)
        .checkpoint()
    )
    while True:
        after = known.select(
            F.col("user_id").alias("target"), F.col("since").alias("_since"), F.col("until").alias("_until"),
            F.col("target").alias("_target"), F.col("arrived").alias("_arrived"),
        )
        meets = (F.col("since") < F.col("_until")) & (F.col("_since") < F.col("until"))
        moved = known.where("not arrived").join(after, "target").where(meets).select(
            "user_id",
            F.greatest("since", "_since").alias("since"),
            F.least("until", "_until").alias("until"),
            F.col("_target").alias("target"),
            F.col("_arrived").alias("arrived"),
        ).checkpoint()
        known = known.where("arrived").unionByName(moved)
        if moved.where("arrived").isEmpty():
            break
        known = known.checkpoint()
    return known.select("user_id", "since", "until", F.when(F.col("arrived"), F.col("target")).otherwise(F.col("user_id")).alias("person"))


def person_as_of(events: DataFrame, merge_log: DataFrame) -> DataFrame:
    """Each event with the person its user id stood for when it happened, and the one it stands for now."""
    intervals = person_intervals(merge_log).checkpoint()
    timed = events.select("event_id", "user_id", "event_time").withColumn("_at", epoch_micros("event_time"))
    then = intervals.select(F.col("user_id").alias("_id"), "since", "until", F.col("person").alias("_then"))
    now = intervals.where(F.col("until") == _LAST).select(F.col("user_id").alias("_now_id"), F.col("person").alias("_now"))
    held = (F.col("user_id") == F.col("_id")) & (F.col("_at") >= F.col("since")) & (F.col("_at") < F.col("until"))
    return timed.join(then, held, "left").join(now, F.col("user_id") == F.col("_now_id"), "left").select(
        "event_id",
        "user_id",
        "event_time",
        F.when(F.col("event_time").isNotNull(), F.coalesce("_then", "user_id")).alias("person_then"),
        F.coalesce("_now", "user_id").alias("person_now"),
    )
