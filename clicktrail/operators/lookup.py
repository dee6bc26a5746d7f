"""Pattern lookups against a hand-kept table, through an index of short character runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the character runs that patterns are indexed by.
RUN = 3


def _runs(text: str) -> Column:
    """The distinct character runs of a text column, overlapping ones too; none for NULL and shorter texts."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{RUN}}}))"), F.lit(1)))


def _listed_runs(rows: DataFrame, keep: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``keep``, place of the column and run, for every run of the given columns."""
    parts = [rows.select(*keep, F.lit(i).alias("_place"), F.explode(_runs(c)).alias("_run")) for i, c in enumerate(columns)]
    return reduce(DataFrame.unionByName, parts)


def match_patterns(
    df: DataFrame,
    key: str,
    mapping: DataFrame,
    pairs: Sequence[tuple[str, str]],
) -> DataFrame:
    """Best lookup row for each row of ``df`` whose patterns all match.

    ``mapping`` has pattern columns plus ``channel`` and ``priority``; rows
    lacking channel or priority are ignored. ``pairs`` maps each pattern column
    to the ``df`` column it tests. A NULL pattern matches anything; a non-NULL
    pattern must be a case-sensitive substring of a non-NULL value. Returns
    (key, _lk_channel, _lk_priority) for rows with a match: smallest priority,
    ties to the smaller channel text.

    A value can only contain a pattern if it contains the pattern's runs of RUN
    characters. So each lookup row is filed under the one run of its patterns
    that the fewest values have; values meet it in an equality join on that
    run, and only then are all of its patterns tested. Rows whose patterns are
    all NULL or shorter than a run are tested against every value. Both sides are
    reduced first: lookup rows with the same patterns to their best one, and
    rows of ``df`` to the distinct combinations of the tested values.
    """
    patterns, values = [p for p, _ in pairs], [v for _, v in pairs]
    best_row = F.min(F.struct("priority", "channel"))
    usable = (
        mapping.where(F.col("channel").isNotNull() & F.col("priority").isNotNull())
        .groupBy(*patterns)
        .agg(best_row.alias("_lk_best"))
        .withColumn("_row", F.struct(*patterns))
    )
    tests = [
        F.col(pattern).isNull() | F.coalesce(F.col(value).contains(F.col(pattern)), F.lit(False))
        for pattern, value in pairs
    ]
    seen = df.select(*values).distinct()
    filed = _listed_runs(usable, ["_row"], patterns)
    spread = _listed_runs(seen, values, values)
    uses = spread.join(filed.select("_place", "_run").distinct(), ["_place", "_run"]).groupBy("_place", "_run").count()
    rarest = (
        filed.join(uses, ["_place", "_run"], "left")
        .groupBy("_row")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "_place", "_run")).alias("_at"))
        .select("_row", "_at._place", "_at._run")
    )
    all_pass = reduce(lambda a, b: a & b, tests)
    found = spread.join(usable.join(rarest, "_row"), ["_place", "_run"]).where(all_pass).select(*values, "_lk_best")
    short = usable.where(reduce(lambda a, b: a & b, [F.coalesce(F.length(p), F.lit(0)) < RUN for p in patterns]))
    if not short.isEmpty():
        found = found.unionByName(seen.join(short, all_pass).select(*values, "_lk_best"))
    labelled = (
        found.groupBy(*values)
        .agg(F.min("_lk_best").alias("_lk_best"))
        .select(*[F.col(v).alias(f"_lk_{v}") for v in values], "_lk_best")
    )
    same = reduce(lambda a, b: a & b, [F.col(v).eqNullSafe(F.col(f"_lk_{v}")) for v in values])
    return df.select(key, *values).join(labelled, same).select(
        key, F.col("_lk_best.channel").alias("_lk_channel"), F.col("_lk_best.priority").alias("_lk_priority")
    )
