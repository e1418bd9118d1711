"""Client sessions: runs of a client's messages without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketlens.model import HIGH

GAP_MINUTES = 30


# Messages of one client and ticket in a gap-long slot of time, summed.
SUMS_DDL = "client_id string, _slot bigint, ticket_id string, _first timestamp, _last timestamp, _messages bigint, _high bigint"


def _slot(time, gap_minutes: int):
    return F.floor(F.unix_micros(time) / F.lit(gap_minutes * 60_000_000))


def session_sums(tickets: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each message of a known client as a sum of one. Needs ``timestamp``.

    Most tickets have one message in a slot, so adding them up first would shuffle them once more
    for nothing.
    """
    return tickets.where(F.col("client_id").isNotNull()).select(
        "client_id",
        _slot("timestamp", gap_minutes).alias("_slot"),
        "ticket_id",
        F.col("timestamp").alias("_first"),
        F.col("timestamp").alias("_last"),
        F.lit(1).cast("bigint").alias("_messages"),
        F.col("priority").eqNullSafe(HIGH).cast("bigint").alias("_high"),
    )


def _placed(sums: DataFrame, gap_minutes: int) -> DataFrame:
    """The start and end of the session that each client's slot of time belongs to.

    Two messages in the same gap-long slot always share a session, so only slots need to be put in
    order, and a client's number of slots follows the time covered, not its messages.
    """
    slots = sums.groupBy("client_id", "_slot").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    order = Window.partitionBy("client_id").orderBy("_slot")
    before = F.lag("_last").over(order)
    opens = before.isNull() | (F.unix_micros("_first") - F.unix_micros(before) > gap_minutes * 60_000_000)
    starts = slots.withColumn("_opened", F.when(opens, F.col("_first"))).select(
        "client_id", "_slot", "_last", F.last("_opened", ignorenulls=True).over(order).alias("session_start")
    )
    end = F.max("_last").over(Window.partitionBy("client_id", "session_start"))
    return starts.select("client_id", "_slot", "session_start", end.alias("session_end"))


def _sums_in(sums: DataFrame, placed: DataFrame) -> DataFrame:
    return sums.select("client_id", "_slot", "ticket_id", "_messages", "_high").join(placed, ["client_id", "_slot"])


def _sessions(sums: DataFrame) -> DataFrame:
    return sums.groupBy("client_id", "session_start").agg(
        F.max("session_end").alias("session_end"),
        F.sum("_messages").alias("messages"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.sum("_high").alias("high_priority"),
    )


def summed_sessions(sums: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session, from the sums of its messages."""
    return _sessions(_sums_in(sums, _placed(sums, gap_minutes)))


def client_sessions(tickets: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session: its client, first and last timestamp, messages, distinct tickets and
    high-priority messages. A session goes on while each message follows the one before by at
    most the gap. Messages without a client are left out. Needs ``timestamp``."""
    return summed_sessions(session_sums(tickets, gap_minutes), gap_minutes)


def ended_sessions(sums: DataFrame, gap_minutes: int, reached: Column) -> tuple[DataFrame, DataFrame]:
    """The sessions that no message after the time ``reached`` can continue, and the sums of the
    others, put together to one row per session and ticket."""
    placed = _placed(sums, gap_minutes)
    ended = F.unix_micros(reached) - F.unix_micros("session_end") > gap_minutes * 60_000_000
    rest = (
        _sums_in(sums, placed.where(~ended))
        # All in the slot of the session's end, where its next message can fall.
        .groupBy("client_id", _slot("session_end", gap_minutes).alias("_slot"), "ticket_id")
        .agg(F.min("session_start").alias("_first"), F.max("session_end").alias("_last"), F.sum("_messages").alias("_messages"), F.sum("_high").alias("_high"))
    )
    return _sessions(_sums_in(sums, placed.where(ended))), rest
