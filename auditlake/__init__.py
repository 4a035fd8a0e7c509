"""auditlake: turn a partitioned lake of raw activity logs, entity snapshots and paged lookup
lists into analysis-ready tables with Spark DataFrame and Structured Streaming operators."""

__version__ = "0.1.0"
