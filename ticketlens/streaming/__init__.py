"""Structured Streaming versions of the ingest, routing, report and state jobs."""

from ticketlens.streaming.live import (
    message_stream,
    stream_enriched,
    stream_insights_summary,
    stream_quarantine,
    stream_route,
    stream_team_distribution,
    stream_team_report,
    stream_ticket_state,
    stream_type_report,
    stream_word_report,
)

__all__ = [
    "message_stream",
    "stream_enriched",
    "stream_insights_summary",
    "stream_quarantine",
    "stream_route",
    "stream_team_distribution",
    "stream_team_report",
    "stream_ticket_state",
    "stream_type_report",
    "stream_word_report",
]
