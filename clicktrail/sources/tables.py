"""Declared schemas of the raw analytics tables and readers that apply them.

Every table is read with an explicit schema, so a file with a drifted type
fails at the scan instead of deep inside a model, and no schema inference job
runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.config import AnalyticsConfig, config_of

_L, _S, _TS, _D, _B, _I = (
    T.LongType(),
    T.StringType(),
    T.TimestampNTZType(),
    T.DoubleType(),
    T.BooleanType(),
    T.IntegerType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ALL_EVENTS_SCHEMA = _schema(
    ("event_id", _L), ("user_id", _L), ("session_id", _L), ("time", _TS), ("event_table_name", _S)
)

PAGEVIEWS_SCHEMA = _schema(
    ("event_id", _L), ("time", _TS), ("user_id", _L), ("session_id", _L),
    ("domain", _S), ("path", _S), ("query", _S), ("hash", _S), ("title", _S),
    ("previous_page", _S),
    ("gtm_user_data_visitor_type", _S), ("gtm_user_data_total_order_count", _L),
    ("gtm_user_data_cltv", _D), ("gtm_user_data_is_new_user", _B),
    ("gtm_cart_data_cart_value", _D),
)

SESSIONS_SCHEMA = _schema(
    ("session_id", _L), ("user_id", _L), ("time", _TS), ("library", _S), ("platform", _S),
    ("device_type", _S), ("device", _S), ("country", _S), ("region", _S), ("city", _S),
    ("ip", _S), ("referrer", _S), ("landing_page", _S), ("landing_page_query", _S),
    ("landing_page_hash", _S), ("browser", _S), ("utm_source", _S), ("utm_campaign", _S),
    ("utm_medium", _S), ("utm_term", _S), ("utm_content", _S),
)

USERS_SCHEMA = _schema(
    ("user_id", _L), ("joindate", _TS), ("last_modified", _TS), ("identity", _S), ("email", _S)
)

USER_MIGRATIONS_SCHEMA = _schema(("from_user_id", _L), ("to_user_id", _L))

MIGRATION_LOG_SCHEMA = _schema(("from_user_id", _L), ("to_user_id", _L), ("time", _TS))

CHANNEL_MAPPING_SCHEMA = _schema(
    ("attribution_utm_source", _S), ("attribution_utm_medium", _S),
    ("attribution_referrer", _S), ("attribution_landing_page_query", _S),
    ("channel", _S), ("priority", _I),
)

#: Page properties that the declared pageviews schema holds.
DEFAULT_PROPERTIES = tuple(name for name in PAGEVIEWS_SCHEMA.names if name.startswith("gtm_"))

SCHEMAS: dict[str, T.StructType] = {
    "all_events": ALL_EVENTS_SCHEMA,
    "pageviews": PAGEVIEWS_SCHEMA,
    "sessions": SESSIONS_SCHEMA,
    "users": USERS_SCHEMA,
    "user_migrations": USER_MIGRATIONS_SCHEMA,
    "user_migration_log": MIGRATION_LOG_SCHEMA,
    "utm_channel_mapping": CHANNEL_MAPPING_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def table_schema(spark: SparkSession, path: str, name: str, config: AnalyticsConfig) -> T.StructType:
    """The declared schema of a raw table, with the configured page properties for pageviews.

    The types of properties that are not declared here come from the files.
    """
    declared = SCHEMAS[name]
    if name != "pageviews" or set(config.pageview_properties) <= set(declared.names):
        return declared
    held = spark.read.parquet(path).schema
    plain = [f for f in declared.fields if f.name not in DEFAULT_PROPERTIES]
    return T.StructType([*plain, *[held[c] for c in config.pageview_properties]])


class Sources:
    """The raw tables of one warehouse folder, each read with its declared schema under its configured name."""

    def __init__(self, spark: SparkSession, source_dir: str, config: AnalyticsConfig | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.config = config or config_of(spark)

    def file_name(self, name: str) -> str:
        """The configured name of a raw table."""
        names = {"all_events": self.config.events_table, "pageviews": self.config.pageviews_table, "sessions": self.config.sessions_table}
        return names.get(name, name)

    def path(self, name: str) -> str:
        return table_path(self.source_dir, self.file_name(name))

    def schema(self, name: str) -> T.StructType:
        return table_schema(self.spark, self.path(name), name, self.config)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    @property
    def all_events(self) -> DataFrame:
        return self.table("all_events")

    @property
    def pageviews(self) -> DataFrame:
        return self.table("pageviews")

    @property
    def sessions(self) -> DataFrame:
        return self.table("sessions")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def user_migrations(self) -> DataFrame:
        return self.table("user_migrations")

    @property
    def user_migration_log(self) -> DataFrame:
        return self.table("user_migration_log")

    @property
    def utm_channel_mapping(self) -> DataFrame:
        return self.table("utm_channel_mapping")


def source_events(raw: DataFrame) -> DataFrame:
    """Clean-event view of all_events: time becomes event_time, the table name event_name."""
    return raw.select(
        "event_id",
        "user_id",
        "session_id",
        F.col("time").alias("event_time"),
        F.col("event_table_name").alias("event_name"),
    )


def source_pageviews(raw: DataFrame, properties: tuple[str, ...]) -> DataFrame:
    """Renamed pageview columns plus the configured custom properties, untouched."""
    return raw.select(
        F.col("event_id").alias("pageview_id"),
        "user_id",
        "session_id",
        F.col("time").alias("pageview_time"),
        F.col("domain").alias("pageview_domain"),
        F.col("path").alias("pageview_path"),
        F.col("query").alias("pageview_query"),
        F.col("hash").alias("pageview_hash"),
        F.col("title").alias("pageview_title"),
        F.col("previous_page").alias("pageview_previous_page"),
        *properties,
    )


SESSION_RENAMES: tuple[tuple[str, str], ...] = (
    ("session_id", "session_id"),
    ("user_id", "user_id"),
    ("time", "session_start_time"),
    ("library", "session_source"),
    ("platform", "session_platform"),
    ("device_type", "session_device_type"),
    ("device", "session_device_model"),
    ("country", "session_country"),
    ("region", "session_region"),
    ("city", "session_city"),
    ("ip", "session_ip"),
    ("referrer", "session_referrer"),
    ("landing_page", "session_landing_page"),
    ("landing_page_query", "session_landing_page_query"),
    ("landing_page_hash", "session_landing_page_hash"),
    ("browser", "session_browser"),
    ("utm_source", "session_utm_source"),
    ("utm_campaign", "session_utm_campaign"),
    ("utm_medium", "session_utm_medium"),
    ("utm_term", "session_utm_term"),
    ("utm_content", "session_utm_content"),
)


def source_sessions(raw: DataFrame) -> DataFrame:
    """Renamed client-session columns."""
    return raw.select(*[F.col(src).alias(dst) for src, dst in SESSION_RENAMES])


def source_users(raw: DataFrame) -> DataFrame:
    """User dimension columns, as synced: one row per user id and sync."""
    return raw.select("user_id", "joindate", "last_modified", "identity", "email")


def source_user_migrations(raw: DataFrame) -> DataFrame:
    """Identity-merge edges: the id merged away and the id it was merged into."""
    return raw.select("from_user_id", "to_user_id")


def read_channel_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept channel lookup from a CSV file with a header, with its declared schema."""
    return spark.read.schema(CHANNEL_MAPPING_SCHEMA).option("header", True).csv(path)


def read_channel_mapping(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits the channel lookup table into usable rows and rejected rows.

    A row needs both channel and priority to take part in matching; NULL in
    the four attribution columns means "any value". Returns (usable, rejected),
    both with all six columns unchanged.
    """
    usable_cond = F.col("channel").isNotNull() & F.col("priority").isNotNull()
    cols = [f.name for f in CHANNEL_MAPPING_SCHEMA.fields]
    mapping = raw.select(*cols)
    return mapping.where(usable_cond), mapping.where(~usable_cond)
