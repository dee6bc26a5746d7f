"""Ordered per-key operations that stay balanced when one key is huge.

A plain ``Window.partitionBy(user).orderBy(time)`` puts every row of a user in
one task; a bot holding a third of all rows would then run on one core. The
operators here split each key's ordering into fixed-width time buckets:

1. a window over ``(key, bucket)`` computes the in-bucket part (row number,
   running sum, lag) and is spread over many tasks even for one key;
2. a small per-``(key, bucket)`` summary gets a prefix sum over buckets with a
   window over the key; its size is bounded by the number of active buckets,
   not by the number of rows;
3. the summary is joined back on ``(key, bucket)``. The rows are shuffled
   once on exactly those columns, and that shuffle output feeds the window,
   the summary and the join, so only the summary moves again.

The result equals the single-window answer because buckets are monotone in
the order: every row of an earlier bucket precedes every row of a later one.
Rows with a NULL time sort last and share the last bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.columns import epoch_micros, epoch_seconds, time_bucket

_BUCKET = "_ord_bucket"


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row of each key group in the given order.

    ``order`` must fully order the rows of a group (end it with enough
    tie-breakers) so that the pick is deterministic. NULL keys form one group.
    Planned as ``row_number() == 1``, which Spark turns into a partial
    WindowGroupLimit before the shuffle: a key with many copies is reduced to
    one row per map task before it moves, so hot copy groups stay cheap.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_ord_rn", F.row_number().over(w)).where(F.col("_ord_rn") == 1).drop("_ord_rn")


def latest_first_order(time_col: str, tiebreak: Sequence[str]) -> list[Column]:
    """Latest time first with NULL time last, then tie-breakers ascending, NULLs last."""
    return [F.col(time_col).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]]


def _zero_of(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def encode_keys(df: DataFrame, cols: Sequence[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """Adds non-NULL columns that encode the given grouping columns.

    Each column c becomes (coalesce(c, zero), c IS NULL). The pair is
    injective, so it can serve as an ordinary equi-join key in which NULL
    matches NULL, while keeping the same hash partitioning on both sides of a
    join (a null-safe join condition would be rewritten by Spark into other
    expressions and force an extra shuffle of the big side).
    """
    names: list[str] = []
    for i, c in enumerate(cols):
        k, n = f"{prefix}{i}_k", f"{prefix}{i}_n"
        df = df.withColumn(k, F.coalesce(F.col(c), _zero_of(df.schema[c].dataType))).withColumn(
            n, F.col(c).isNull()
        )
        names += [k, n]
    return df, names


def decoded(cols: Sequence[str], prefix: str) -> dict[str, Column]:
    """The grouping columns that encode_keys has encoded, so that a shuffle need not carry them twice."""
    return {c: F.when(~F.col(f"{prefix}{i}_n"), F.col(f"{prefix}{i}_k")).alias(c) for i, c in enumerate(cols)}


def _by_bucket(df: DataFrame, by: Sequence[str], prefix: str, time_col: str, bucket_seconds: int) -> tuple[DataFrame, list[str]]:
    """Shuffles rows on their encoded ``by`` columns and time bucket, and adds these to them."""
    columns = df.columns
    df, keys = encode_keys(df, by, prefix)
    df = df.withColumn(_BUCKET, time_bucket(time_col, bucket_seconds)).drop(*by).repartition(*keys, _BUCKET)
    back = decoded(by, prefix)
    return df.select(*[back.get(c, c) for c in columns], *keys, _BUCKET), keys


def row_digest(cols: Sequence[str]) -> list[Column]:
    """128 bits, as two columns, that tell rows apart by the given columns; NULL equals NULL.

    Comparing digests instead of rows keeps wide rows out of a shuffle.
    """
    told = [part for c in cols for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(half), *told).alias(f"_digest{half}") for half in (1, 2)]


def bucketed_running_sum(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str],
    out: str,
    value: Column | None = None,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Adds ``out``: running sum of ``value`` per ``by`` group, inclusive of the row.

    Rows are ordered by ``time_col`` (NULL last) and then ``tiebreak`` columns
    (ascending, NULL last); the tie-breakers must make the order total. With
    ``value=None`` the result is the 1-based row number. NULL values in ``by``
    form a group of their own. See the module docstring for the plan.
    """
    # One explicit shuffle on (key, bucket) feeds both the window and the
    # summary aggregate, so everything upstream runs once and the summary
    # needs no sort.
    df, keys = _by_bucket(df, by, "_ord_g", time_col, bucket_seconds)
    order = [F.col(time_col).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]]
    w_in = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    if value is None:
        summary = df.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_ord_total"))
        df = df.withColumn("_ord_local", F.row_number().over(w_in).cast("long"))
    else:
        df = df.withColumn("_ord_value", value)
        summary = df.groupBy(*keys, _BUCKET).agg(F.sum("_ord_value").alias("_ord_total"))
        df = df.withColumn(
            "_ord_local",
            F.sum("_ord_value").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    w_b = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, _BUCKET, F.coalesce(F.sum("_ord_total").over(w_b), F.lit(0)).alias("_ord_offset")
    )
    joined = df.join(summary, [*keys, _BUCKET], "inner")
    result = joined.withColumn(out, (F.col("_ord_local") + F.col("_ord_offset")).cast("long"))
    return result.drop(*keys, _BUCKET, "_ord_local", "_ord_offset", "_ord_value")


def bucketed_row_number(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str],
    out: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Adds ``out``: 1-based row number per ``by`` group by time (NULL last) and tie-breakers."""
    return bucketed_running_sum(df, by, time_col, tiebreak, out, None, bucket_seconds)


def _with_summary_by_time(
    df: DataFrame, summary: DataFrame, by: Sequence[str], time_col: str, tiebreak: Sequence[str]
) -> DataFrame:
    """Adds each row's 1-based place in its bucket, ``_ord_local``, and its bucket's summary, ``_ord_summary``.

    The summary's rows travel with the others, in one shuffle by ranges of
    (bucket, group). So no join moves the rows again, and they end up lying by
    time, ready to be stored by day.
    """
    values = F.struct(*[c for c in summary.columns if c not in (*by, _BUCKET)])
    heads = summary.select(*by, _BUCKET, values.alias("_ord_summary"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.unionByName(heads, allowMissingColumns=True).repartitionByRange(parts, _BUCKET, *by)
    order = [F.col("_ord_summary").isNull(), *[F.col(c).asc_nulls_last() for c in (time_col, *tiebreak)]]
    upto = Window.partitionBy(*by, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumns(
        {"_ord_local": F.row_number().over(upto).cast("long") - 1, "_ord_summary": F.first("_ord_summary").over(upto)}
    )
    return placed.where(F.col("_ord_local") > 0)


def row_number_by_time(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str],
    out: str,
    bucket_seconds: int = 3600,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Adds the same numbers as bucketed_row_number, and leaves the rows lying by time.

    ``counted`` may give the same rows with fewer columns, where these are cheaper to count.
    """
    bucket = time_bucket(time_col, bucket_seconds).alias(_BUCKET)
    earlier = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    counts = (df if counted is None else counted).select(*by, bucket).groupBy(*by, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*by, _BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("offset"))
    placed = _with_summary_by_time(df.select("*", bucket), offsets, by, time_col, tiebreak)
    return placed.select(*df.columns, (F.col("_ord_local") + F.col("_ord_summary.offset")).alias(out))


def bucketed_running_max(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str],
    out: str,
    value: Column,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Adds ``out``: running maximum of ``value`` per ``by`` group, inclusive of the row, NULL before any value.

    Rows are ordered and planned as in bucketed_running_sum.
    """
    df, keys = encode_keys(df, by, "_ord_g")
    df = df.withColumns({_BUCKET: time_bucket(time_col, bucket_seconds), "_ord_value": value}).repartition(*keys, _BUCKET)
    order = [F.col(time_col).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]]
    upto = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = df.groupBy(*keys, _BUCKET).agg(F.max("_ord_value").alias("_ord_most")).select(
        *keys, _BUCKET, F.max("_ord_most").over(earlier).alias("_ord_before")
    )
    joined = df.withColumn("_ord_local", F.max("_ord_value").over(upto)).join(summary, [*keys, _BUCKET])
    result = joined.withColumn(out, F.greatest("_ord_local", "_ord_before"))
    return result.drop(*keys, _BUCKET, "_ord_local", "_ord_before", "_ord_value")


_TWO_64 = 2**64
_TWO_63 = 2**63
_NULL_BUCKET = 2**63 - 1


def _dec(value: int) -> Column:
    # Integers beyond the long range enter as text, cast exactly.
    return F.lit(str(value)).cast("decimal(38,0)")


def _order_key(micros: Column, row_id: Column) -> Column:
    """(time, id) packed into one exact DECIMAL(38, 0) that orders like the pair.

    micros * 2^64 + (id + 2^63) stays below 10^38 for any time of years
    0001-9999 and any long id, and a decimal min or max is a hash aggregate
    with a fixed-width buffer, where a min over a struct would need a sort.
    A NULL time contributes 0: such rows only ever share a bucket with each
    other, so they are ordered by id alone.
    """
    dec = "decimal(38,0)"
    return (F.coalesce(micros, F.lit(0)).cast(dec) * _dec(_TWO_64) + (row_id.cast(dec) + _dec(_TWO_63))).cast(dec)


def _key_id(key: Column) -> Column:
    return (F.pmod(key, _dec(_TWO_64)) - _dec(_TWO_63)).cast("long")


def _key_micros(key: Column) -> Column:
    return ((key - F.pmod(key, _dec(_TWO_64))) / _dec(_TWO_64)).cast("long")


def sessionize_by_gap(
    df: DataFrame,
    user_col: str,
    time_col: str,
    id_col: str,
    gap_seconds: int,
    bucket_seconds: int = 3600,
    by_time: bool = False,
) -> DataFrame:
    """Splits each user's rows into inactivity sessions and adds their bounds.

    Rows are ordered per user by time (NULL last), then id (a whole number or
    text, never NULL). A row
    starts a new session when its whole-second epoch exceeds the previous
    row's by more than ``gap_seconds``; the user's first row and rows with a
    NULL gap do not. Adds ``_epoch``, ``_session_index`` (from 0),
    ``_session_seq`` (1-based position in the session), and the session's
    ``_start_time``, ``_end_time``, ``_first_id``, ``_last_id``,
    ``_start_epoch`` and ``_end_epoch`` (first and last row, NULLs included).

    The buckets are at most ``gap_seconds`` wide, so two rows of one bucket
    are never more than the gap apart: only a bucket's first row can start a
    session, exactly when its epoch exceeds the last epoch of the user's
    previous bucket by more than the gap. Hence every session starts at the
    first row of a bucket and ends at the last row of a bucket, and the index,
    ranks and bounds all follow from a per-bucket summary (count, first and
    last row) aggregated without any sort. The rows are shuffled once, on
    (user, bucket), for the in-bucket row number and the join with the
    summary; even one endless session of one user is spread over its buckets.
    With ``by_time``, that shuffle leaves the rows lying by time.
    """
    width = max(1, min(int(bucket_seconds), int(gap_seconds)))
    columns = df.columns
    if by_time:
        df, keys = df.withColumn(_BUCKET, time_bucket(time_col, width)), [user_col]
    else:
        df, keys = _by_bucket(df, [user_col], "_ses_u", time_col, width)
    if isinstance(df.schema[id_col].dataType, T.IntegralType):
        key, id_of, micros_of = _order_key(epoch_micros(time_col), F.col(id_col)), _key_id, _key_micros
    else:
        key = F.struct(F.coalesce(epoch_micros(time_col), F.lit(0)).alias("micros"), F.col(id_col).alias("id"))
        id_of, micros_of = (lambda k: k["id"]), (lambda k: k["micros"])
    epoch = epoch_seconds(time_col)
    # Few rows share a bucket, so plain rows take less room in a shuffle than their sums.
    summed = df.select(*keys, time_col, id_col, _BUCKET).repartition(*keys, _BUCKET) if by_time else df
    summary = summed.groupBy(*keys, _BUCKET).agg(
        F.count(F.lit(1)).alias("_ses_cnt"),
        F.min(epoch).alias("_ses_first_epoch"),
        F.max(epoch).alias("_ses_last_epoch"),
        F.min(key).alias("_ses_first_key"),
        F.max(key).alias("_ses_last_key"),
    )
    # Session bounds from the buckets of each session: the first row of its
    # first bucket and the last row of its last bucket. Every step below is a
    # window over the summary, partitioned by user and ordered by bucket, so
    # the summary is shuffled once and sorted once.
    w_b = Window.partitionBy(*keys).orderBy(_BUCKET)
    upto = w_b.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = w_b.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    first_gap = F.col("_ses_first_epoch") - F.lag("_ses_last_epoch").over(w_b)
    marked = summary.select(
        *keys,
        _BUCKET,
        "_ses_first_key",
        "_ses_last_key",
        F.when(first_gap > gap_seconds, F.lit(1)).otherwise(F.lit(0)).alias("_ses_start"),
        F.lag(_BUCKET).over(w_b).isNull().alias("_ses_first_bucket"),
        F.coalesce(F.sum("_ses_cnt").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_ses_rank_offset"
        ),
    )
    opens = (F.col("_ses_start") == 1) | F.col("_ses_first_bucket")
    staged = marked.select(
        "*",
        F.sum("_ses_start").over(upto).alias("_ses_index"),
        F.coalesce(F.lead("_ses_start").over(w_b) == 1, F.lit(True)).alias("_ses_closes"),
        F.last(
            F.when(opens, F.struct(F.col(_BUCKET).alias("b"), F.col("_ses_first_key").alias("k"), F.col("_ses_rank_offset").alias("r"))),
            ignorenulls=True,
        ).over(upto).alias("_ses_open"),
    )
    bounded = staged.select(
        *keys,
        _BUCKET,
        "_ses_index",
        "_ses_rank_offset",
        F.col("_ses_open.b").alias("_ses_b0"),
        F.col("_ses_open.k").alias("_ses_k0"),
        F.col("_ses_open.r").alias("_ses_rank0"),
        F.first(
            F.when(F.col("_ses_closes"), F.struct(F.col(_BUCKET).alias("b"), F.col("_ses_last_key").alias("k"))),
            ignorenulls=True,
        ).over(onward).alias("_ses_close"),
    ).select("*", F.col("_ses_close.b").alias("_ses_b1"), F.col("_ses_close.k").alias("_ses_k1"))
    epoch0 = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

    def at(micros: Column, bucket: Column) -> Column:
        return F.when(bucket != F.lit(_NULL_BUCKET), F.timestamp_add("MICROSECOND", micros, epoch0))

    per_bucket = bounded.select(
        *keys,
        _BUCKET,
        "_ses_index",
        (F.col("_ses_rank_offset") - F.col("_ses_rank0")).alias("_ses_before"),
        at(micros_of(F.col("_ses_k0")), F.col("_ses_b0")).alias("_start_time"),
        at(micros_of(F.col("_ses_k1")), F.col("_ses_b1")).alias("_end_time"),
        id_of(F.col("_ses_k0")).alias("_first_id"),
        id_of(F.col("_ses_k1")).alias("_last_id"),
    )
    if by_time:
        placed = _with_summary_by_time(df, per_bucket, keys, time_col, [id_col])
        joined = placed.select(*columns, F.col("_ord_local").alias("_ses_rn"), "_ord_summary.*")
    else:
        w_in = Window.partitionBy(*keys, _BUCKET).orderBy(
            F.col(time_col).asc_nulls_last(), F.col(id_col).asc_nulls_last()
        )
        ranked = df.withColumn("_ses_rn", F.row_number().over(w_in).cast("long"))
        joined = ranked.join(per_bucket, [*keys, _BUCKET], "inner")
    return joined.select(
        *columns,
        epoch.alias("_epoch"),
        F.col("_ses_index").cast("long").alias("_session_index"),
        (F.col("_ses_before") + F.col("_ses_rn")).cast("long").alias("_session_seq"),
        "_start_time",
        "_end_time",
        "_first_id",
        "_last_id",
        epoch_seconds("_start_time").alias("_start_epoch"),
        epoch_seconds("_end_time").alias("_end_epoch"),
    )
