"""Time-window joins and counts that do not compare every pair within a user.

Joining a user's sessions with the same user's sessions inside a 14-day window
as an equi-join on the user with a residual time filter compares all pairs of
the user's rows, which is quadratic for a heavy user. Here the equi-join key
is (user, day bucket): the probe side is replicated into the few buckets its
window can touch, so only rows in nearby days are ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.columns import epoch_micros

_DAY_MICROS = 86_400_000_000


def _day(ts: Column) -> Column:
    micros = epoch_micros(ts)
    return ((micros - F.pmod(micros, F.lit(_DAY_MICROS))) / F.lit(_DAY_MICROS)).cast("long")


def window_join(
    probe: DataFrame,
    build: DataFrame,
    user_col: str,
    probe_low: str,
    probe_high: str,
    build_time: str,
) -> DataFrame:
    """Inner join of rows of the same non-NULL user whose build time lies in [low, high].

    ``probe`` carries the window bounds (``probe_low`` <= ``probe_high``),
    ``build`` the point in time. Column names of the two sides must differ
    except for ``user_col``. Rows with a NULL user, bound or time never match.
    The probe side is exploded into one row per day bucket its window covers;
    each build row sits in exactly one bucket, so every match is produced once.
    """
    p = probe.where(
        F.col(user_col).isNotNull() & F.col(probe_low).isNotNull() & F.col(probe_high).isNotNull()
    ).withColumn(
        "_rj_day", F.explode(F.sequence(_day(F.col(probe_low)), _day(F.col(probe_high))))
    )
    b = build.where(F.col(user_col).isNotNull() & F.col(build_time).isNotNull()).withColumn(
        "_rj_day", _day(F.col(build_time))
    )
    joined = p.join(b, [user_col, "_rj_day"], "inner").where(
        (F.col(build_time) >= F.col(probe_low)) & (F.col(build_time) <= F.col(probe_high))
    )
    return joined.drop("_rj_day")


def enclosing_window(
    points: DataFrame,
    windows: DataFrame,
    user_col: str,
    time_col: str,
    low_col: str,
    high_col: str,
) -> DataFrame:
    """Left join of each point with the same user's window enclosing its time.

    Every point row is kept once when a user's windows do not overlap (at
    most one window can enclose a time); points with a NULL user or time, or
    outside every window, get NULLs. Windows are exploded into their day
    buckets and the bounds test is part of the join condition, so the points
    are shuffled once and never joined back.
    """
    w = windows.where(
        F.col(user_col).isNotNull() & F.col(low_col).isNotNull() & F.col(high_col).isNotNull()
    ).withColumn("_rj_day", F.explode(F.sequence(_day(F.col(low_col)), _day(F.col(high_col)))))
    w = w.withColumnRenamed(user_col, "_rj_user")
    p = points.withColumn("_rj_pday", _day(F.col(time_col)))
    cond = (
        (p[user_col] == w["_rj_user"])
        & (p["_rj_pday"] == w["_rj_day"])
        & (p[time_col] >= w[low_col])
        & (p[time_col] <= w[high_col])
    )
    return p.join(w, cond, "left").drop("_rj_user", "_rj_day", "_rj_pday")
