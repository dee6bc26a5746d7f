"""Reports that tie client sessions and orders to the pages seen around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clicktrail.config import AnalyticsConfig
from clicktrail.operators.carry import latest_value_before
from clicktrail.sources.storage import stored_rows


def opening_path_conversion(sessions_fact: DataFrame, pv_fact: DataFrame, depth: int = 3) -> DataFrame:
    """Conversion rate of client sessions by the first page paths of the derived session they opened in.

    The derived session is the one that holds the client session's earliest
    pageview. Paths are NULL past its end, and for sessions without pageviews.
    """
    seq = F.col("pageview_session_sequence_number")
    paths = [f"path_{i}" for i in range(1, depth + 1)]
    heads = pv_fact.where(seq <= depth).groupBy("pageview_session_id").agg(
        *[F.max(F.when(seq == i, F.col("pageview_path"))).alias(p) for i, p in enumerate(paths, 1)]
    )
    order = F.struct(F.col("pageview_time").isNull(), "pageview_time", "pageview_id")
    opened = (
        pv_fact.where("user_id is not null and session_id is not null")
        .groupBy("user_id", "session_id")
        .agg(F.min_by("pageview_session_id", order).alias("pageview_session_id"))
    )
    converting = F.count_if(F.col("session_is_conversion") == 1)
    return (
        sessions_fact.select("user_id", "session_id", "session_is_conversion")
        .join(opened.join(heads, "pageview_session_id"), ["user_id", "session_id"], "left")
        .groupBy(*paths)
        .agg(
            F.count("*").alias("sessions"),
            converting.alias("converting_sessions"),
            (converting / F.count("*")).alias("conversion_rate"),
        )
    )


def order_cart_values(events: DataFrame, pageviews: DataFrame, channels: DataFrame, order_event: str) -> DataFrame:
    """Every submitted order with the cart value last seen in its session and the session's channel.

    ``events`` and ``pageviews`` are deduplicated; ``channels`` has one row for
    each session. Orders without user, session or time stay, with NULLs.
    """
    orders = events.where(F.col("event_name") == order_event).select("event_id", "user_id", "session_id", "event_time")
    carts = pageviews.select(
        "user_id",
        "session_id",
        F.col("pageview_time").alias("event_time"),
        "pageview_id",
        F.col("gtm_cart_data_cart_value").alias("cart_value"),
    )
    valued = latest_value_before(orders, carts, ["user_id", "session_id"], "event_time", "pageview_id", "cart_value")
    named = channels.select("user_id", "session_id", "channel")
    return valued.join(named, ["user_id", "session_id"], "left").select(
        "event_id", "user_id", "session_id", "event_time", "cart_value", "channel"
    )


def sessions_with_entry_page(sessions_fact: DataFrame, pageviews_fact: DataFrame, config: AnalyticsConfig) -> DataFrame:
    """Each session's counts, flag and channel with its earliest pageview (NULL time last, then the smallest id), if it has any."""
    pages = pageviews_fact.where("user_id is not null and session_id is not null")
    shown = ["pageview_id", "pageview_session_id", *config.pageview_properties]
    first = F.struct(F.col("pageview_time").isNull().alias("_untimed"), "pageview_time", *shown)
    entries = pages.groupBy("user_id", "session_id").agg(F.min(first).alias("_entry"))
    steps = [f"funnel_position_{k}" for k in range(1, len(config.funnel_steps) + 1)]
    return sessions_fact.join(entries, ["user_id", "session_id"], "left").select(
        "session_id",
        "user_id",
        "session_sequence_num",
        "session_start_time",
        *steps,
        "session_conversion_cnt",
        "session_is_conversion",
        "session_defined_channel_attribution",
        *[F.col(f"_entry.{c}").alias(f"entry_{c}") for c in shown],
    )


def products_viewed_together(pv_fact: DataFrame, prefix: str = "/products/", most: int = 10, part_size: int = 1000) -> DataFrame:
    """For every product page the other products most often viewed in the same visits.

    A product is a path that begins with ``prefix`` and a visit is a derived
    session, in which each product counts once. Similarity is the share of the
    visits with either product that hold both. Every pair is built once, in
    one direction, from numbers that stand for the products and sort as they do,
    since pairs of paths would take several times the memory. A visit with more
    than ``part_size`` products is split, so that several tasks share its pairs.
    """
    views = (
        pv_fact.where(F.col("user_id").isNotNull() & F.col("pageview_path").startswith(prefix))
        .select(F.col("pageview_session_id").alias("visit"), F.col("pageview_path").alias("product"))
        .distinct()
    )
    views = stored_rows(views, "product_views")
    visits = views.groupBy("product").agg(F.count("*").alias("visits"))
    products = stored_rows(visits.orderBy("product").withColumn("number", F.monotonically_increasing_id()), "products")
    numbered = views.join(products, "product").select("visit", "number")
    parts = F.ceil(F.count("*").over(Window.partitionBy("visit")) / part_size)
    split = numbered.withColumn("parts", parts)
    everywhere = split.select("visit", "number", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    once = split.select("visit", "number", F.pmod(F.xxhash64("number"), "parts").alias("part"))
    same_part = (F.col("a.visit") == F.col("b.visit")) & (F.col("a.part") == F.col("b.part"))
    pairs = (
        everywhere.alias("a")
        .join(once.alias("b"), same_part & (F.col("a.number") < F.col("b.number")))
        .groupBy(F.col("a.number").alias("first"), F.col("b.number").alias("second"))
        .agg(F.count("*").alias("together"))
        .join(products.select(F.col("number").alias("first"), F.col("visits").alias("of_first")), "first")
        .join(products.select(F.col("number").alias("second"), F.col("visits").alias("of_second")), "second")
        .withColumn("similarity", F.col("together") / (F.col("of_first") + F.col("of_second") - F.col("together")))
    )
    way = lambda one, other: F.struct(F.col(one).alias("one"), F.col(other).alias("other"))
    both = pairs.select(F.inline(F.array(way("first", "second"), way("second", "first"))), "together", "similarity")
    rank = F.row_number().over(Window.partitionBy("one").orderBy(F.desc("similarity"), "other"))
    best = both.withColumn("rank", rank).where(F.col("rank") <= most)
    return (
        best.join(products.select(F.col("number").alias("one"), "product"), "one")
        .join(products.select(F.col("number").alias("other"), F.col("product").alias("other_product")), "other")
        .select("product", "rank", "other_product", "together", "similarity")
    )
