"""Splitting raw URLs into parts and decoded campaign tags with Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTM_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content")


def _part(url: Column, part: str, key: str | None = None) -> Column:
    parsed = F.try_parse_url(url, F.lit(part)) if key is None else F.try_parse_url(url, F.lit(part), F.lit(key))
    # An absent part is NULL, never an empty string.
    return F.nullif(parsed, F.lit(""))


def url_parts(url: str | Column) -> dict[str, Column]:
    """Host (lower case), path, query, fragment and decoded UTM values of a URL.

    A NULL or unparsable URL gives NULL everywhere rather than an error. A
    UTM value is the first query parameter of that exact name, percent- and
    plus-decoded as UTF-8.
    """
    u = F.col(url) if isinstance(url, str) else url
    parts = {
        "domain": F.lower(_part(u, "HOST")),
        "path": _part(u, "PATH"),
        "query": _part(u, "QUERY"),
        "hash": _part(u, "REF"),
    }
    for name in UTM_PARAMETERS:
        parts[name] = F.try_url_decode(F.try_parse_url(u, F.lit("QUERY"), F.lit(name)))
    return parts


def parse_page_urls(df: DataFrame, url_col: str, prefix: str = "") -> DataFrame:
    """Adds the parts of a raw URL column: domain, path, query, hash and the five UTM tags."""
    return df.select("*", *[v.alias(f"{prefix}{k}") for k, v in url_parts(url_col).items()])
