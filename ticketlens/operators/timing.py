"""Ticket creation times: reading the created_at spellings, delays and hourly volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import percent
from ticketlens.model import HIGH, MESSAGE_ID
from ticketlens.session import shared_dir

# A ticket appended this long after its creation time is late.
LATE_AFTER_SECONDS = 3600
# A creation time more than this far after the append is in the future.
FUTURE_SLACK_SECONDS = 300

_EPOCH_MILLIS = r"^[0-9]{11,14}$"
# A time alone would be read as a time of today.
_FULL_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


def created_timestamp(c: Column | str) -> Column:
    """``created_at`` text as a timestamp, null when unreadable.

    Read: ISO-8601 with 'T' or a space, with or without a fraction, with or without a 'Z'
    or '+HH:MM' suffix (converted to the session time zone); epoch milliseconds; and
    'dd/MM/yyyy HH:mm'. Text without a zone is read in the session time zone.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    return (
        F.when(text.rlike(_EPOCH_MILLIS), F.timestamp_millis(text.cast("bigint")))
        .when(text.rlike(_DAY_FIRST), F.try_to_timestamp(text, F.lit("dd/MM/yyyy HH:mm")))
        .when(text.rlike(_FULL_DATE), text.try_cast("timestamp"))
    )


def creation_delays(tickets: DataFrame) -> DataFrame:
    """Per message: its id, ticket_id, created_at text and timestamp, append time and the
    seconds from creation to append (negative for a creation time in the future)."""
    created = created_timestamp("created_at")
    return tickets.select(
        *MESSAGE_ID,
        "ticket_id",
        "created_at",
        created.alias("created_ts"),
        F.col("timestamp").alias("appended_at"),
        (F.unix_seconds(F.col("timestamp")) - F.unix_seconds(created)).alias("delay_seconds"),
    )


def late_tickets(delays: DataFrame, late_after: int = LATE_AFTER_SECONDS, future_slack: int = FUTURE_SLACK_SECONDS) -> DataFrame:
    """Messages appended at least ``late_after`` seconds after creation ('late'), or
    created more than ``future_slack`` seconds after their append ('future')."""
    lateness = (
        F.when(F.col("delay_seconds") >= late_after, F.lit("late"))
        .when(F.col("delay_seconds") < -future_slack, F.lit("future"))
    )
    return delays.withColumn("lateness", lateness).where(F.col("lateness").isNotNull())


def hourly_volume(enriched: DataFrame) -> DataFrame:
    """Per append hour and support team: messages and those of priority exactly 'high'.
    Needs ``timestamp``."""
    return enriched.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "support_team").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("priority") == F.lit(HIGH)).alias("high_priority"),
    )


def client_volume(tickets: DataFrame) -> DataFrame:
    """Per client_id (null is one group): messages and their percentage of all messages.

    The per-client counts are checkpointed to the shared folder, so the topic is read once;
    the total is then one sum over those counts.
    """
    shared_dir(tickets.sparkSession)
    counts = tickets.groupBy("client_id").agg(F.count(F.lit(1)).alias("messages")).checkpoint(eager=True)
    total = counts.agg(F.sum("messages")).first()[0] or 0
    return counts.select("client_id", "messages", percent(F.col("messages"), F.lit(total)).alias("share_percent"))
