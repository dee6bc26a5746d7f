"""Approximate aggregates with stated error bounds, for very large inputs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str | Column, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ distinct count; the standard error is ``relative_error``."""
    return F.approx_count_distinct(col, rsd=relative_error)


def approx_quantiles(col: str | Column, quantiles: list[float], rank_error: float = 0.001) -> Column:
    """Greenwald-Khanna quantiles whose rank is off by at most ``rank_error`` of the count."""
    return F.percentile_approx(col, quantiles, int(math.ceil(1.0 / rank_error)))


def heavy_hitters(df: DataFrame, col: str, k: int, count_error: float = 0.0005) -> DataFrame:
    """The k most frequent non-NULL values with estimated counts, ranked 1..k.

    Each task keeps a frequent-items sketch of fixed size, and sketches merge,
    however many distinct values the data has. An estimate is off by less than
    ``count_error`` times the total count.
    """
    # A sketch of m counters is off by at most 3.5 / m of the total, and keeps three quarters of its counters filled.
    tracked = math.ceil(0.75 * 3.5 / count_error)
    top = df.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k(`{col}`, {k}, {tracked})").alias("top"))
    ordered = F.array_sort(
        "top",
        lambda a, b: F.when(a["count"] != b["count"], F.when(a["count"] > b["count"], -1).otherwise(1))
        .when(a["item"] < b["item"], -1)
        .when(a["item"] > b["item"], 1)
        .otherwise(0),
    )
    return top.select(F.posexplode(ordered).alias("place", "found")).select(
        F.col("found.item").alias("value"), F.col("found.count").alias("estimate"), (F.col("place") + 1).alias("rank")
    )
