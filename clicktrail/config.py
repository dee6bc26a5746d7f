"""Configuration shared by every model: funnel, conversions and time rules."""

from __future__ import annotations

from dataclasses import dataclass, field, fields

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class AnalyticsConfig:
    """Business rules of the models.

    funnel_steps: ordered funnel event names; step k is the k-th name (1-based).
    conversion_events: event names that count as a conversion.
    session_gap_seconds: inactivity that starts a new derived pageview session.
    mobile_session_gap_seconds: the shorter gap used for mobile apps.
    attribution_days: lookback and lookforward window of a session, in days.
    self_referrer: the shop's own host; referrers containing it get their own
        channel label. Empty disables that rule.
    conversion_scope: "funnel" counts conversions among funnel events only;
        "all" counts every conversion event of the session.
    pageview_properties: custom pageview columns passed through untouched.
    events_table, pageviews_table, sessions_table: names of the raw tables,
        for a shop whose tables lie beside another's.
    order_bucket_seconds: width of the time buckets that split long per-key
        orderings (sequence numbers, sessionization) into independent window
        partitions; see clicktrail.operators.ordering.
    """

    funnel_steps: tuple[str, ...] = ("add_to_cart", "checkout_step_viewed", "order_submitted")
    conversion_events: tuple[str, ...] = ("account_created", "order_submitted")
    session_gap_seconds: int = 1800
    mobile_session_gap_seconds: int = 300
    attribution_days: int = 14
    self_referrer: str = "shop.example.com"
    conversion_scope: str = "funnel"
    pageview_properties: tuple[str, ...] = field(
        default=(
            "gtm_user_data_visitor_type",
            "gtm_user_data_total_order_count",
            "gtm_user_data_cltv",
            "gtm_user_data_is_new_user",
            "gtm_cart_data_cart_value",
        )
    )
    events_table: str = "all_events"
    pageviews_table: str = "pageviews"
    sessions_table: str = "sessions"
    order_bucket_seconds: int = 3600

    def with_(self, **changes) -> "AnalyticsConfig":
        values = {**self.__dict__, **changes}
        return AnalyticsConfig(**values)


DEFAULT_CONFIG = AnalyticsConfig()

#: A session setting spark.clicktrail.<field> overrides a field for all jobs of the session; lists are separated by commas.
SETTINGS_PREFIX = "spark.clicktrail."


def config_of(spark: SparkSession) -> AnalyticsConfig:
    """The configuration that a session's settings ask for, for example spark.clicktrail.funnel_steps=view,buy."""
    changes = {}
    for f in fields(AnalyticsConfig):
        text = spark.conf.get(f"{SETTINGS_PREFIX}{f.name}", None)
        if text is not None:
            default = getattr(DEFAULT_CONFIG, f.name)
            names = tuple(name for name in text.split(",") if name)
            changes[f.name] = names if isinstance(default, tuple) else type(default)(text)
    return DEFAULT_CONFIG.with_(**changes)


#: A second shop, tracked apart from the first, with a longer funnel and page properties of its own.
OUTLET_SHOP = AnalyticsConfig(
    funnel_steps=("view_product", "add_to_cart", "delivery_chosen", "payment_chosen", "order_submitted"),
    conversion_events=("order_submitted", "gift_card_bought"),
    self_referrer="blog.shop.example.com",
    pageview_properties=("page_type", "item_price", "item_in_stock", "page_layout"),
    events_table="outlet_events",
    pageviews_table="outlet_pageviews",
    sessions_table="outlet_sessions",
)
