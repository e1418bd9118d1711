"""Support-ticket triage and reporting on Spark.

Tickets arrive as JSON messages on an ingest topic. The library decodes and parses
them, assigns each one a support team and a numeric priority level, computes workload,
priority and keyword reports, writes them as Parquet and JSON, and routes every ticket
to its team's topic. The same DataFrame transforms run in batch and under Structured
Streaming.
"""

__all__ = ["model"]
