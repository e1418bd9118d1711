"""Ticket versions: latest state per ticket, version history, retries and id counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketlens.model import ENRICHED_COLUMNS, MESSAGE_ID
from ticketlens.session import shared_dir

STATE_COLUMNS = ("partition", "offset") + ENRICHED_COLUMNS + ("timestamp", "versions")

# Order of versions of one ticket: arrival time, then offset, then partition.
VERSION_ORDER = ("timestamp", "offset", "partition")


def latest_versions(enriched: DataFrame, columns: tuple[str, ...] = ENRICHED_COLUMNS) -> DataFrame:
    """One row per non-null ticket_id: the ``columns`` of its latest message, that
    message's partition, offset and timestamp, and the number of messages carrying the id.

    ``max`` over a struct led by (timestamp, offset, partition) picks the latest message;
    being an ordinary aggregate it is combined per task before the shuffle, so a ticket
    re-sent many times never gathers its messages in one place. Pass only the columns a
    report needs to keep the shuffled struct narrow. Needs ``timestamp``.
    """
    carried = [c for c in columns if c not in ("ticket_id",) + VERSION_ORDER]
    latest = (
        enriched.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(
            F.max(F.struct(*VERSION_ORDER, *carried)).alias("_latest"),
            F.count(F.lit(1)).alias("versions"),
        )
    )
    out = [F.col("ticket_id") if c == "ticket_id" else F.col(f"_latest.{c}").alias(c) for c in ("partition", "offset") + tuple(columns)]
    return latest.select(*out, F.col("_latest.timestamp").alias("timestamp"), "versions")


def ticket_history(tickets: DataFrame) -> DataFrame:
    """Every message with a ticket_id, numbered from 1 per id in arrival order (timestamp,
    offset, partition), with ``changed`` true when type or priority differs from the
    previous version (null-safe). Needs ``timestamp``."""
    versions = ticket_versions(tickets)
    changed = (F.col("version") > 1) & (
        ~F.col("type").eqNullSafe(F.col("prev_type")) | ~F.col("priority").eqNullSafe(F.col("prev_priority"))
    )
    return versions.select(*MESSAGE_ID, "ticket_id", "version", "timestamp", "type", "priority", changed.alias("changed"))


def ticket_versions(tickets: DataFrame, arrival: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """Every message with a ticket_id, its version number and the type and priority of
    the version before it (null for version 1). ``arrival`` names the columns that order a
    ticket's versions; they are kept. Needs ``timestamp``.

    One ticket may carry a large share of all messages, so its versions are never
    gathered in one task. The messages are range-sorted by (ticket_id, timestamp, offset,
    partition), which splits a hot ticket over several sorted partitions, and written once
    to the shared checkpoint folder. Versions are numbered within each (sorted partition,
    ticket) pair. Only a ticket that opens a sorted partition can have earlier versions
    in earlier partitions: a small edge table (at most two rows per sorted partition)
    gives it the count and the last type and priority before it.
    """
    shared_dir(tickets.sparkSession)
    order = ("ticket_id",) + arrival
    kept = tuple(c for c in arrival if c not in VERSION_ORDER)
    rows = tickets.where(F.col("ticket_id").isNotNull()).select(*MESSAGE_ID, *kept, "ticket_id", "timestamp", "type", "priority")
    placed = (
        rows.orderBy(*order)
        .select(F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_seq"), *rows.columns)
        .checkpoint(eager=True)
    )
    per_pair = placed.groupBy("_pid", "ticket_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("_seq", "type", "priority")).alias("_last")
    )
    ends = placed.groupBy("_pid").agg(F.min("ticket_id").alias("_first"), F.max("ticket_id").alias("_final"))
    edges = per_pair.join(F.broadcast(ends), "_pid").where(
        (F.col("ticket_id") == F.col("_first")) | (F.col("ticket_id") == F.col("_final"))
    )
    w = Window.partitionBy("ticket_id").orderBy("_pid")
    carried = edges.select(
        "_pid",
        "ticket_id",
        (F.col("ticket_id") == F.col("_first")).alias("_opens"),
        F.coalesce(F.sum("_n").over(w) - F.col("_n"), F.lit(0)).alias("_before"),
        F.lag("_last").over(w).alias("_prev"),
    )
    # At most one opening ticket per sorted partition: bounded by the partition count.
    openers = carried.where("_opens").drop("_opens")
    in_pair = Window.partitionBy("_pid", "ticket_id").orderBy("_seq")
    numbered = placed.join(F.broadcast(openers), ["_pid", "ticket_id"], "left").select(
        *MESSAGE_ID,
        *kept,
        "ticket_id",
        "timestamp",
        "type",
        "priority",
        "_prev",
        (F.coalesce(F.col("_before"), F.lit(0)) + F.row_number().over(in_pair)).cast("int").alias("version"),
        F.lag("_seq").over(in_pair).isNull().alias("_pair_start"),
        F.lag("type").over(in_pair).alias("_lag_type"),
        F.lag("priority").over(in_pair).alias("_lag_priority"),
    )
    # The previous version: the row before in the same pair, or, for a pair's first row,
    # the last row of the ticket in the partitions before (none for version 1).
    prev_type = F.when(F.col("_pair_start"), F.col("_prev.type")).otherwise(F.col("_lag_type"))
    prev_priority = F.when(F.col("_pair_start"), F.col("_prev.priority")).otherwise(F.col("_lag_priority"))
    return numbered.select(
        *MESSAGE_ID,
        *kept,
        "ticket_id",
        "version",
        "timestamp",
        "type",
        "priority",
        prev_type.alias("prev_type"),
        prev_priority.alias("prev_priority"),
    )


def escalations(versions: DataFrame, level_of) -> DataFrame:
    """Versions whose priority level is above the previous version's, with both
    priorities and levels; ``level_of`` maps a priority column to its level."""
    return versions.where(F.col("version") > 1).select(
        *MESSAGE_ID,
        "ticket_id",
        "version",
        "timestamp",
        F.col("prev_priority").alias("from_priority"),
        F.col("priority").alias("to_priority"),
        level_of(F.col("prev_priority")).alias("from_level"),
        level_of(F.col("priority")).alias("to_level"),
    ).where(F.col("to_level") > F.col("from_level"))


# The order of a ticket's versions over several topics.
ARRIVAL = ("timestamp", "topic", "offset", "partition")


def _type_changes(tickets: DataFrame) -> DataFrame:
    """The first version of each ticket and those whose type differs from the version before."""
    return ticket_versions(tickets, ARRIVAL).where((F.col("version") == 1) | ~F.col("type").eqNullSafe(F.col("prev_type")))


def type_lists(tickets: DataFrame) -> DataFrame:
    """Each ticket's ``types`` in order, without neighbouring repeats; null is a type like any other.
    ``tickets`` may hold several topics. Needs ``timestamp`` and ``topic``."""
    entries = F.array_sort(F.collect_list(F.struct(*ARRIVAL, "type")))
    return _type_changes(tickets).groupBy("ticket_id").agg(entries["type"].alias("types"))


def reopened(tickets: DataFrame) -> DataFrame:
    """Tickets whose type went back to an earlier value after another one: their types in order
    without neighbouring repeats, how often an earlier type returned, and when it last did.

    ``tickets`` may hold several topics; versions are ordered by timestamp, topic, offset and
    partition. Only versions that change the type are gathered per ticket. Null is a type like
    any other. Needs ``timestamp`` and ``topic``.
    """
    per_type = _type_changes(tickets).groupBy("ticket_id", "type").agg(
        F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("_last"), F.collect_list(F.struct(*ARRIVAL, "type")).alias("_entries")
    )
    return (
        per_type.groupBy("ticket_id")
        .agg(
            F.array_sort(F.flatten(F.collect_list("_entries")))["type"].alias("types"),
            F.sum(F.col("_n") - 1).alias("returns"),
            F.max(F.when(F.col("_n") > 1, F.col("_last"))).alias("last_returned_at"),
        )
        .where(F.col("returns") > 0)
    )


def payload_digest(c: str = "value"):
    """SHA-256 of the payload bytes: equal exactly when the bytes are equal (null stays
    null), so grouping shuffles 32 bytes instead of the payload."""
    return F.sha2(F.col(c), 256)


# Retry collapsing in SQL over the message table: the earliest member of each group of
# byte-identical (key, value) messages and the group size.
DEDUPE_MESSAGES_SQL = """
SELECT "partition", "offset", copies FROM (
    SELECT "partition", "offset",
           row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS rn,
           count(*) OVER (PARTITION BY key, value) AS copies
    FROM ticket_messages
) WHERE rn = 1
"""


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per group of exact copies (same key bytes and payload bytes, null equal to
    null): its earliest member by (timestamp, partition, offset) and the group size."""
    groups = messages.groupBy(F.col("key"), payload_digest().alias("_digest")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return groups.select(F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"), "copies")


# Messages seen lately: key and payload digest, and when their last copy was appended.
SEEN_DDL = "key binary, digest string, last timestamp"


def without_retries(messages: DataFrame, seen: DataFrame, reached: Column, delay_minutes: int) -> tuple[DataFrame, DataFrame]:
    """The messages that repeat none from at most the delay before, and those to remember after the
    time ``reached``. Copies have equal key and payload bytes, null equal to null.

    Copies in the same delay-long slot of time are never further apart, so only the first of a slot can
    pass; it does if the last copy of the slots before, or in ``seen``, is older than the delay. Copies
    are thus summed per slot before any are put in order.
    """
    delay = delay_minutes * 60_000_000
    slot = lambda time: F.floor(F.unix_micros(time) / F.lit(delay)).alias("_slot")
    copies = messages.withColumn("digest", payload_digest())
    slots = copies.groupBy(_copy_id().alias("_copy"), slot("timestamp")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"), F.max("timestamp").alias("last")
    )
    known = slots.unionByName(seen.select(_copy_id().alias("_copy"), slot("last"), "last"), allowMissingColumns=True)
    before = F.lag("last").over(Window.partitionBy("_copy").orderBy("_slot", F.asc_nulls_first("_first")))
    late = before.isNull() | (F.unix_micros("_first.timestamp") - F.unix_micros(before) > delay)
    passed = known.select("_first", late.alias("_late")).where("_late and _first is not null").select("_first.partition", "_first.offset")
    # Only copies from within the delay can be a message's last one that is still remembered.
    recent = copies.select("key", "digest", F.col("timestamp").alias("last")).unionByName(seen).where(F.unix_micros(reached) - F.unix_micros("last") <= delay)
    remembered = recent.groupBy("key", "digest").agg(F.max("last").alias("last"))
    return messages.join(passed, ["partition", "offset"], "left_semi").select(*MESSAGE_ID, "timestamp", "key", "value"), remembered


def _copy_id() -> Column:
    """32 bytes that are equal exactly for copies, from a message's ``key`` and payload ``digest``."""
    key = F.coalesce(F.concat(F.lit("k").cast("binary"), F.col("key")), F.lit("").cast("binary"))
    return F.unhex(F.sha2(F.concat(F.coalesce("digest", F.lit("-")).cast("binary"), key), 256))


def duplicate_ticket_ids(tickets: DataFrame) -> DataFrame:
    """Ticket ids found in two or more messages, with message and distinct payload counts.

    Needs the raw ``value`` beside the parsed ``ticket_id``.
    """
    per_id = tickets.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct(payload_digest()).alias("distinct_payloads")
    )
    return per_id.where(F.col("messages") >= 2)


def distinct_ticket_count(tickets: DataFrame) -> DataFrame:
    """Messages, exact distinct non-null ticket ids and messages without an id."""
    return tickets.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("ticket_id").alias("distinct_ticket_ids"),
        F.count_if(F.col("ticket_id").isNull()).alias("null_ticket_ids"),
    )


# Relative standard deviation asked of the HyperLogLog++ sketch; 2% is four of them.
DISTINCT_RSD = 0.005


def approx_distinct_tickets(tickets: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Messages, exactly, and an HyperLogLog++ estimate of distinct non-null ticket ids."""
    return tickets.agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("ticket_id", rsd).cast("bigint").alias("distinct_ticket_ids"),
    )
