"""Clickstream analytics on Spark.

Turns raw web-analytics tables (events, pageviews, client sessions, users and
identity merges) into analysis-ready fact tables and reports, written as plain
DataFrame functions so that Catalyst plans and distributes all of the work.
"""

from clicktrail.config import AnalyticsConfig, DEFAULT_CONFIG

__all__ = ["AnalyticsConfig", "DEFAULT_CONFIG"]
