"""Touches counted from running counts equal those counted from pairs of sessions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clicktrail.plans.sessions_reports import CHANNEL, touches_before_conversion, touches_per_channel


def test_running_counts_equal_pairs(spark):
    rng = random.Random(8)
    start, window = dt.datetime(2026, 4, 1), dt.timedelta(days=14)
    rows = []
    for i in range(600):
        at = start + dt.timedelta(days=rng.randrange(40), hours=rng.choice([0, 0, 7]))
        rows.append((i, rng.choice([1, 1, 1, 2, 3, None]), at, at - window, rng.choice("abc"), int(rng.random() < 0.3)))
    rows += [(600, 1, None, None, "a", 1), (None, 1, start, start - window, "b", 1)]
    names = f"session_id long, user_id long, session_start_time timestamp_ntz, session_conversion_lookback_14d timestamp_ntz, {CHANNEL} string, session_is_conversion int"
    sessions = spark.createDataFrame(rows, names)
    pairs = touches_before_conversion(sessions).where("conversion_session_id is not null")
    want = pairs.groupBy("conversion_session_id", F.col("touch_channel").alias("channel")).agg(F.count("*").alias("touches"))
    got = touches_per_channel(sessions)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()
