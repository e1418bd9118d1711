"""Schemas, default rules and output names shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ingest topic every producer writes to.
INGEST_TOPIC = "client_tickets"

# The six fields of a ticket payload, all read as text.
TICKET_FIELDS = ("ticket_id", "client_id", "created_at", "subject", "type", "priority")

TICKET_SCHEMA = StructType([StructField(name, StringType()) for name in TICKET_FIELDS])

# A message exactly as a topic reader returns it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# A message appended to a topic of the file transport (the topic is the directory partition).
ROUTED_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
    ]
)

# The configured teams and the positions committed by reader groups.
SUPPORT_TEAMS_SCHEMA = StructType(
    [
        StructField("support_team", StringType()),
        StructField("ticket_type", StringType()),
        StructField("is_default", BooleanType()),
        StructField("position", IntegerType()),
    ]
)

PRIORITY_LEVELS_SCHEMA = StructType(
    [StructField("priority", StringType()), StructField("priority_level", IntegerType())]
)

CONSUMER_OFFSETS_SCHEMA = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("committed_offset", LongType()),
        StructField("committed_at", TimestampType()),
        StructField("metadata", StringType()),
    ]
)

# Columns of the enriched ticket table, in the order it is written.
ENRICHED_COLUMNS = ("key",) + TICKET_FIELDS + ("support_team", "priority_level")

# Identifies a message within its topic.
MESSAGE_ID = ("partition", "offset")

# Default routing rules: team label, the ticket type routed to it, whether it takes every
# other type, and its position in reports.
DEFAULT_TEAMS = (
    ("Équipe Incident", "incident", False, 1),
    ("Équipe Support Général", "question", True, 2),
    ("Équipe Produit", "feature_request", False, 3),
)

# Default numeric level per priority text; anything else, or none, gets DEFAULT_LEVEL.
DEFAULT_PRIORITY_LEVELS = (("high", 3), ("medium", 2), ("low", 1))
DEFAULT_LEVEL = 1

# The priority texts counted by the reports, and the type counted as an incident.
HIGH, MEDIUM, LOW = "high", "medium", "low"
INCIDENT = "incident"

# Output dataset names written by an analyser run.
ENRICHED_TABLE = "tickets_enriched"
TYPE_STATS_TABLE = "stats_by_type"
WORD_TABLE = "word_frequency"
TEAM_STATS_TABLE = "stats_by_team"
SUMMARY_DOCUMENT = "insights_summary"

# Reader groups of the shipped deployment.
ANALYSER_GROUP = "ticket-analyser"
ROUTER_GROUP = "ticket-router"
ARCHIVER_GROUP = "ticket-archiver"

# Size of the top-word report.
TOP_WORDS = 10
