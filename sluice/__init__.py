"""sluice: a PySpark library for web-log warehousing and stream analytics.

It cleans raw access and service logs into typed, routed records, lands them as
hourly Parquet tables, enriches events against a changing dictionary with as-of,
broadcast, expiring and skew-resistant lookups, and computes running, windowed and
session aggregates together with late-data reports.  Every operator is a plain
function from DataFrames to DataFrames built on Spark's own operators, so the same
code serves batch tables and, where noted, Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
