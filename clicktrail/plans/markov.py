"""Channel attribution by removal from a Markov chain of users' session paths."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AnalyticsConfig
from clicktrail.operators.ordering import bucketed_running_sum

CHANNEL = "session_defined_channel_attribution"


def channel_moves(sessions_fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """(previous, channel, moves, conversions): how often a path goes from one channel to the next.

    A user's sessions are cut after every converting one, and where a session
    lies before the lookback bound of the conversion that its piece ends with.
    ``previous`` is NULL where a path starts. ``conversions`` counts the moves
    into converting sessions. Each session is matched with the one before it by
    number, so that no user's sessions meet in one task.
    """
    bound = f"session_conversion_lookback_{config.attribution_days}d"
    sessions = sessions_fact.where(F.col("user_id").isNotNull() & F.col("session_start_time").isNotNull()).select(
        "user_id",
        "session_id",
        "session_start_time",
        F.col("session_sequence_num").alias("number"),
        F.coalesce(CHANNEL, F.lit("")).alias("channel"),
        F.col("session_is_conversion").alias("converts"),
        F.col(bound).alias("bound"),
    )
    counted = bucketed_running_sum(
        sessions, ["user_id"], "session_start_time", ["session_id"], "piece", F.col("converts"), bucket_seconds=86400
    ).withColumn("piece", F.col("piece") - F.col("converts"))
    ends = counted.where("converts = 1").select("user_id", "piece", F.col("bound").alias("from_time"))
    pieces = counted.join(ends, ["user_id", "piece"], "left").select(
        "user_id",
        "number",
        "channel",
        "converts",
        F.struct("piece", F.coalesce(F.col("session_start_time") < F.col("from_time"), F.lit(False)).alias("early")).alias("path"),
    )
    before = pieces.select("user_id", (F.col("number") + 1).alias("number"), F.col("channel").alias("_channel"), F.col("path").alias("_path"))
    return (
        pieces.join(before, ["user_id", "number"], "left")
        .groupBy(F.when(F.col("path") == F.col("_path"), F.col("_channel")).alias("previous"), "channel")
        .agg(F.count(F.lit(1)).alias("moves"), F.sum("converts").alias("conversions"))
    )


def removal_credits(moves: list[tuple]) -> list[tuple]:
    """(channel, sessions, removal effect, conversions) of every channel from rows of ``channel_moves``.

    Every session is left by exactly one move: to the next session of its path,
    to the conversion, or to nothing. The chance of converting from each
    channel solves a linear system with one row per channel.
    """
    names = sorted({channel for _, channel, _, _ in moves})
    at = {name: i for i, name in enumerate(names)}
    starts, between = np.zeros(len(names)), np.zeros((len(names), len(names)))
    sessions, conversions = np.zeros(len(names)), np.zeros(len(names))
    for previous, channel, count, converting in moves:
        sessions[at[channel]] += count
        conversions[at[channel]] += converting
        if previous is None:
            starts[at[channel]] += count
        else:
            between[at[previous], at[channel]] += count
    total = conversions.sum()
    if not total:
        return [(name, int(n), 0.0, 0.0) for name, n in zip(names, sessions)]
    onward, ending = between / sessions[:, None], conversions / sessions

    def reached(without: int | None = None) -> float:
        entered = np.ones(len(names))
        if without is not None:
            entered[without] = 0
        chance = np.linalg.solve(np.eye(len(names)) - onward * entered, ending)
        return float((starts * entered) @ chance / starts.sum())

    everyone = reached()
    effects = np.array([1 - reached(i) / everyone for i in range(len(names))])
    credits = total * effects / effects.sum()
    return [(name, int(n), round(float(e), 9), round(float(c), 9)) for name, n, e, c in zip(names, sessions, effects, credits)]


def markov_channel_attribution(sessions_fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Credits conversions to channels by how much the chance of converting falls without each of them.

    Spark counts the moves between channels; only these few counts reach the driver.
    """
    moves = [tuple(r) for r in channel_moves(sessions_fact, config).collect()]
    return sessions_fact.sparkSession.createDataFrame(
        removal_credits(moves) if moves else [], "channel string, sessions bigint, removal_effect double, conversions double"
    )
