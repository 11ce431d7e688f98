"""tidemark: event analytics on Spark.

Parsing and routing of broker records, per-key running state, event-time
windows with watermarks and allowed lateness, early and purging firings,
window joins, lookup enrichment, and connectors, each written as plain
functions from DataFrame to DataFrame over Spark SQL and Structured Streaming.
"""

__all__ = ["session"]
