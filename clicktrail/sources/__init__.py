"""Readers for the raw tables and writers for the stored facts."""

from clicktrail.sources.tables import (
    SCHEMAS,
    Sources,
    read_channel_mapping,
    read_channel_mapping_csv,
    source_events,
    source_pageviews,
    source_sessions,
    source_user_migrations,
    source_users,
)

__all__ = [
    "SCHEMAS",
    "Sources",
    "read_channel_mapping",
    "read_channel_mapping_csv",
    "source_events",
    "source_pageviews",
    "source_sessions",
    "source_user_migrations",
    "source_users",
]
