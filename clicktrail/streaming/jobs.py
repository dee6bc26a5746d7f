"""Streaming jobs: each consumes the source tables as file streams and keeps a fact current.

Every job takes (spark, source_dir), runs its streams until all available
input is consumed (restartable from its checkpoint), and returns the stored
result. ``root`` may name the folder holding checkpoints, landing tables and
the fact; by default a fresh folder below the session's checkpoint folder.
``max_files`` limits the files read per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import config_of
from clicktrail.plans import facts
from clicktrail.sources.storage import new_workspace
from clicktrail.sources.tables import Sources
from clicktrail.streaming.versioned import StreamedFact, VersionedTable, table_stream


def _run(spark, source_dir, root, rebuild, copy_keys, order, max_files) -> DataFrame:
    src = Sources(spark, source_dir)
    schemas = {name: src.schema(name) for name in order}
    fact = StreamedFact(spark, root, schemas, rebuild, copy_keys)
    for name in order:
        stream = table_stream(spark, source_dir, src.file_name(name), schemas[name], max_files)
        fact.run(name, stream, f"{root}/checkpoints/{name}")
    return fact.read()


def streaming_events_fact(spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The events fact kept current from the all_events stream."""
    root = root or new_workspace(spark, "streaming_events_fact")
    return _run(
        spark,
        source_dir,
        root,
        lambda d: facts.events_fact(d["all_events"], config_of(spark)),
        {"all_events": None},
        ["all_events"],
        max_files,
    )


def streaming_pageview_sessions(spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The pageview-sessions fact kept current from the pageviews stream."""
    root = root or new_workspace(spark, "streaming_pageview_sessions")
    return _run(
        spark,
        source_dir,
        root,
        lambda d: facts.pageview_sessions_fact(d["pageviews"], config_of(spark)),
        {"pageviews": "event_id"},
        ["pageviews"],
        max_files,
    )


def streaming_sessions_fact(spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The sessions fact kept current from the sessions and all_events streams."""
    root = root or new_workspace(spark, "streaming_sessions_fact")
    return _run(
        spark,
        source_dir,
        root,
        lambda d: facts.sessions_fact(d["sessions"], facts.flagged_events(d["all_events"], config_of(spark)), config_of(spark)),
        {"sessions": "session_id", "all_events": None},
        ["sessions", "all_events"],
        max_files,
    )


def streaming_funnel_counts(spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Per-session funnel counts kept current from the all_events stream."""
    root = root or new_workspace(spark, "streaming_funnel_counts")
    return _run(
        spark,
        source_dir,
        root,
        lambda d: facts.funnel_counts(facts.flagged_events(d["all_events"], config_of(spark)), config_of(spark), "funnel"),
        {"all_events": None},
        ["all_events"],
        max_files,
    )


def _hourly_partials(events: DataFrame) -> DataFrame:
    """Events per user, hour and name."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy("user_id", F.window("event_time", "1 hour").start.alias("window_start"), "event_name")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def streaming_hourly_event_counts(spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Hourly counts of deduplicated events and distinct users per name, from the event stream."""
    root = root or new_workspace(spark, "streaming_hourly_event_counts")
    partials = _run(
        spark,
        source_dir,
        root,
        lambda d: _hourly_partials(facts.flagged_events(d["all_events"], config_of(spark))),
        {"all_events": None},
        ["all_events"],
        max_files,
    )
    return partials.groupBy("window_start", "event_name").agg(
        F.sum("events").alias("events"), F.count("user_id").alias("users")
    )


def _channel_mix_partials(sessions_fact: DataFrame) -> DataFrame:
    """Sessions and converting sessions per user, start date and channel."""
    return sessions_fact.groupBy(
        "user_id",
        F.to_date("session_start_time").alias("session_date"),
        F.col("session_defined_channel_attribution").alias("channel"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("session_is_conversion") == 1).alias("converting_sessions"),
    )


def streaming_channel_mix_daily(spark: SparkSession, source_dir: str, root: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Daily sessions, users and converting sessions per channel, from the sessions and event streams.

    A late event can turn a stored session into a converting one, and a
    re-sent session can move between users, so each batch counts the users it
    touches anew; the daily mix is the sum over all users.
    """
    root = root or new_workspace(spark, "streaming_channel_mix_daily")
    partials = _run(
        spark,
        source_dir,
        root,
        lambda d: _channel_mix_partials(
            facts.sessions_fact(d["sessions"], facts.flagged_events(d["all_events"], config_of(spark)), config_of(spark))
        ),
        {"sessions": "session_id", "all_events": None},
        ["sessions", "all_events"],
        max_files,
    )
    return partials.groupBy("session_date", "channel").agg(
        F.sum("sessions").alias("sessions"),
        F.count("user_id").alias("users"),
        F.sum("converting_sessions").alias("converting_sessions"),
    )


def compact_streamed_fact(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Joins the versions that a stream has stored below ``stream_dir`` (its ``root``) into one; returns the fact.

    Run it now and then while the stream is stopped, so that readers have
    fewer folders to read. The older ones stay until somebody removes them.
    """
    table = VersionedTable(f"{stream_dir.rstrip('/')}/fact")
    table.compact(spark)
    return table.read(spark)
