"""Payload validation and profiling of values outside the configured lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.model import MESSAGE_ID, TICKET_FIELDS
from ticketlens.operators.messages import payload_text, with_ticket_fields


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages holding no ticket (all six fields null), with their raw bytes and a reason:
    'null_payload', 'empty_payload' or 'no_ticket_fields'."""
    parsed = with_ticket_fields(messages.select(*MESSAGE_ID, "key", "value"), payload_text("value"))
    no_ticket = F.coalesce(*TICKET_FIELDS).isNull()
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_payload"))
        .when(F.length("value") == 0, F.lit("empty_payload"))
        .otherwise(F.lit("no_ticket_fields"))
    )
    return parsed.where(no_ticket).select(*MESSAGE_ID, "key", "value", reason.alias("reason"))


def unknown_category_values(tickets: DataFrame, known_types: list[str], known_priorities: list[str]) -> DataFrame:
    """Per field ('type', 'priority') and exact value outside its configured list (null
    included), the number of messages. One pass: each message yields its two values."""
    pairs = tickets.select(
        F.inline(
            F.array(
                F.struct(F.lit("type").alias("field"), F.col("type").alias("value")),
                F.struct(F.lit("priority").alias("field"), F.col("priority").alias("value")),
            )
        )
    )
    known_type = F.col("value").isin(*known_types) if known_types else F.lit(False)
    known_priority = F.col("value").isin(*known_priorities) if known_priorities else F.lit(False)
    unknown = F.when(F.col("field") == "type", ~F.coalesce(known_type, F.lit(False))).otherwise(
        ~F.coalesce(known_priority, F.lit(False))
    )
    return pairs.where(unknown).groupBy("field", "value").agg(F.count(F.lit(1)).alias("messages"))
