"""Carries the latest earlier value of a key forward to rows of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clicktrail.functions.columns import time_bucket


def latest_value_before(
    rows: DataFrame, seen: DataFrame, keys: list[str], time_col: str, order_col: str, value_col: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Every row of ``rows`` with ``value_col``: the latest non-NULL value of ``seen`` at or before the row's time.

    Both frames hold ``keys`` and ``time_col``; among equal times the largest
    ``order_col`` of ``seen`` counts. NULL keys or times match nothing. No
    pairs are formed, and a long history is split into time buckets: a window orders
    each bucket on its own, and a small summary carries the last value of earlier ones.
    """
    known = F.lit(True)
    for c in (*keys, time_col):
        known = known & F.col(c).isNotNull()
    bucket = time_bucket(time_col, bucket_seconds).alias("_bucket")
    own = F.struct(*[F.col(c) for c in rows.columns]).alias("_row")
    values = seen.where(known & F.col(value_col).isNotNull()).select(
        *keys, bucket, F.struct(F.col(time_col).alias("t"), F.lit(0).alias("kind"), F.col(order_col).alias("id")).alias("_at"),
        F.col(value_col).alias("_value"),
    )
    asked = rows.where(known).select(
        *keys, bucket, F.struct(F.col(time_col).alias("t"), F.lit(1).alias("kind")).alias("_at"), own
    ).withColumn("_at", F.struct("_at.t", "_at.kind", F.lit(None).cast(seen.schema[order_col].dataType).alias("id")))
    within = Window.partitionBy(*keys, "_bucket").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    same_bucket = (
        values.unionByName(asked, allowMissingColumns=True)
        .withColumn("_within", F.last("_value", ignorenulls=True).over(within))
        .where(F.col("_row").isNotNull())
    )
    last_of_bucket = values.groupBy(*keys, "_bucket").agg(F.max_by("_value", "_at").alias("_last"))
    buckets = last_of_bucket.unionByName(asked.select(*keys, "_bucket").distinct(), allowMissingColumns=True)
    buckets = buckets.groupBy(*keys, "_bucket").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    found = same_bucket.join(carried, [*keys, "_bucket"]).select("_row.*", F.coalesce("_within", "_before").alias(value_col))
    return found.unionByName(rows.where(~known), allowMissingColumns=True)
