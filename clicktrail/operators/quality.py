"""Data-quality checks on source tables: not-null, uniqueness, freshness and references."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows violating a not-null test on ``column``."""
    return df.where(F.col(column).isNull())


def not_null_summary(checks: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per (table, column) check: NULL rows and whether it passed.

    Each table is scanned once for all of its checked columns; every check
    yields a row even when nothing fails.
    """
    by_table: dict[str, tuple[DataFrame, list[str]]] = {}
    for table, column, df in checks:
        by_table.setdefault(table, (df, []))[1].append(column)
    parts = []
    for table, (df, columns) in by_table.items():
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c.lower()).alias("column_name"), F.col(c).alias("null_rows"))
                        for c in columns
                    ]
                )
            ).alias("s")
        ).select(F.lit(table.lower()).alias("table_name"), "s.column_name", "s.null_rows")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_rows") == 0)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def freshness(df: DataFrame, time_col: str, table: str, as_of: dt.datetime, warn_after_seconds: int) -> DataFrame:
    """One row: the newest time, its age at ``as_of`` and 'pass' or 'warn'.

    An empty table or one with only NULL times warns; nothing ever errors.
    """
    as_of_col = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    newest = df.agg(F.max(time_col).alias("newest"))
    age_micros = F.timestamp_diff("MICROSECOND", F.col("newest"), as_of_col)
    too_old = age_micros > F.lit(warn_after_seconds * 1_000_000)
    return newest.select(
        F.lit(table).alias("table_name"),
        "newest",
        # Rounded down, also for a time after the check.
        ((age_micros - F.pmod(age_micros, F.lit(1_000_000))) / 1_000_000).cast("long").alias("age_seconds"),
        F.when(F.col("newest").isNull() | too_old, F.lit("warn")).otherwise(F.lit("pass")).alias("status"),
    )


def orphan_references(df: DataFrame, users: DataFrame, table: str) -> DataFrame:
    """Distinct user ids absent from the users table, rows holding them, and NULL-user rows.

    Rows are first counted per user id (map-side combined), so the anti join
    sees one row per id however many events a user has.
    """
    per_user = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    known = users.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_user.join(known, "user_id", "left")
    orphan = F.col("user_id").isNotNull() & F.col("_known").isNull()
    return flagged.agg(
        F.count_if(orphan).alias("orphan_ids"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias(
            "null_user_rows"
        ),
    ).select(F.lit(table).alias("table_name"), "orphan_ids", "orphan_rows", "null_user_rows")
