"""Column expressions used by the models. All are Spark built-ins, so they stay
inside whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL part of a surrogate key, so that NULL and an empty
# string hash differently; the value is the one the established surrogate-key
# convention uses.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Channel labels produced by the built-in attribution rules.
FACEBOOK_PAID = "Facebook Paid"
PAID_BING = "Paid Bing Search"
PAID_GOOGLE = "Paid Google Search"
DIRECT = "Direct"
ORGANIC_SEARCH = "Organic Search"
UNATTRIBUTED = "Unattributed"
PAID_CHANNELS = (FACEBOOK_PAID, PAID_BING, PAID_GOOGLE)

# Referrer words that mark a search engine for the organic-search rule.
SEARCH_ENGINE_WORDS = ("google", "bing", "yahoo", "duckduck")

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def funnel_position(name: str | Column, steps: Sequence[str]) -> Column:
    """1-based position of the event name in the funnel; 0 when absent or NULL.

    The match is exact: case and surrounding spaces matter, first step wins.
    """
    name = _col(name)
    expr = None
    for i, step in enumerate(steps, start=1):
        expr = F.when(name == step, F.lit(i)) if expr is None else expr.when(name == step, F.lit(i))
    if expr is None:
        return F.lit(0).cast("int")
    return expr.otherwise(F.lit(0)).cast("int")


def is_conversion(name: str | Column, events: Sequence[str]) -> Column:
    """Whether the event name is a conversion; NULL when the name is NULL."""
    return _col(name).isin(list(events))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, with no time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(ts))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, rounded down, with no time zone.

    unix_timestamp truncates toward zero before 1970, so the floor is taken
    from the microsecond difference with exact integer arithmetic.
    """
    # The numerator is an exact multiple of 10^6 below 2^53, so the division
    # is exact in double precision.
    micros = epoch_micros(ts)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def time_bucket(ts: str | Column, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket of a timestamp (rounded down).

    A NULL time gets the largest long, so that it sorts after every real
    bucket, matching the NULLS LAST order of the models.
    """
    micros = epoch_micros(ts)
    width = F.lit(int(bucket_seconds) * 1_000_000)
    bucket = ((micros - F.pmod(micros, width)) / width).cast("long")
    return F.coalesce(bucket, F.lit(2**63 - 1))


def attribution_bounds(start: str | Column, days: int) -> tuple[Column, Column]:
    """Start minus and plus whole calendar days, keeping the time of day."""
    start = _col(start)
    return (
        F.timestamp_add("DAY", F.lit(-int(days)), start),
        F.timestamp_add("DAY", F.lit(int(days)), start),
    )


def surrogate_key(*columns: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL written as a marker."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_KEY_NULL)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def _contains(value: Column, pattern: str) -> Column:
    # A NULL value makes the test false rather than NULL, so rules fall through.
    return F.coalesce(value.contains(pattern), F.lit(False))


def channel(
    utm_source: str | Column,
    utm_medium: str | Column,
    referrer: str | Column,
    landing_page_query: str | Column,
    self_referrer: str = "shop.example.com",
) -> Column:
    """Marketing channel of a session by ordered rules; the first true rule wins.

    1. medium contains 'cpc' and source equals 'facebook': Facebook Paid
    2. source contains 'bing' and medium contains 'cpc': Paid Bing Search
    3. referrer contains 'google' and (medium contains 'cpc' or query contains
       'gclid'): Paid Google Search
    4. referrer is NULL (an empty string is not): Direct
    5. referrer contains a search-engine word and medium and source are NULL:
       Organic Search
    6. referrer contains the self-referrer: the self-referrer text
    7. otherwise: Unattributed

    Tests are case-sensitive substring tests without trimming.
    """
    s, m, r, q = map(_col, (utm_source, utm_medium, referrer, landing_page_query))
    organic = F.lit(False)
    for word in SEARCH_ENGINE_WORDS:
        organic = organic | _contains(r, word)
    expr = (
        F.when(_contains(m, "cpc") & F.coalesce(s == "facebook", F.lit(False)), F.lit(FACEBOOK_PAID))
        .when(_contains(s, "bing") & _contains(m, "cpc"), F.lit(PAID_BING))
        .when(_contains(r, "google") & (_contains(m, "cpc") | _contains(q, "gclid")), F.lit(PAID_GOOGLE))
        .when(r.isNull(), F.lit(DIRECT))
        .when(organic & m.isNull() & s.isNull(), F.lit(ORGANIC_SEARCH))
    )
    if self_referrer:
        expr = expr.when(_contains(r, self_referrer), F.lit(self_referrer))
    return expr.otherwise(F.lit(UNATTRIBUTED))
