"""Topic positions: snapshot bounds, reader-group lag and resume positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketlens.model import INGEST_TOPIC

# The snapshot bounds in SQL over the message table, for testing against another engine.
SNAPSHOT_BOUNDS_SQL = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages
FROM ticket_messages
GROUP BY "partition"
"""


BOUNDS_DDL = "partition int, first_offset bigint, last_offset bigint, messages bigint"

# Per partition of a topic, the first offset to read and the one to stop before.
Ranges = dict[int, tuple[int, int]]


def snapshot_bounds(messages: DataFrame) -> DataFrame:
    """Per topic partition: smallest and largest offset and the number of messages."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages")
    )


def committed_positions(offsets: DataFrame, group: str | None = None) -> DataFrame:
    """One committed position per (group_id, partition); copies collapse to one."""
    rows = offsets if group is None else offsets.where(F.col("group_id") == F.lit(group))
    return rows.groupBy("group_id", "partition").agg(F.max("committed_offset").alias("committed_offset"))


def start_positions(bounds: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Per partition of the topic, the first offset a group resumes at: its committed
    position when still stored, else the partition's first stored offset."""
    committed = committed_positions(offsets, group).select("partition", "committed_offset")
    joined = bounds.join(committed, "partition", "left")
    start = F.when(F.col("committed_offset") >= F.col("first_offset"), F.col("committed_offset")).otherwise(
        F.col("first_offset")
    )
    return joined.select("partition", "first_offset", "last_offset", start.alias("start_offset"))


def between(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages at or above their partition's ``start_offset`` and below its ``end_offset``."""
    found = messages.join(ranges.select("partition", "start_offset", "end_offset"), "partition")
    return found.where("offset >= start_offset and offset < end_offset").select(messages.columns)


def collected(ranges: DataFrame) -> Ranges:
    """Ranges as values for the source: one row per partition, so as few as the topic has."""
    return {r.partition: (r.start_offset, r.end_offset) for r in ranges.select("partition", "start_offset", "end_offset").collect()}


def in_ranges(ranges: Ranges) -> Column:
    """Whether a message lies in its partition's range, in a form that file readers can push down."""
    inside = lambda p, start, end: (F.col("partition") == p) & (F.col("offset") >= start) & (F.col("offset") < end)
    return reduce(Column.__or__, (inside(p, *ends) for p, ends in sorted(ranges.items())), F.lit(False))


def unread_ranges(bounds: DataFrame, offsets: DataFrame, behind: str, ahead: str, topic: str = INGEST_TOPIC) -> DataFrame:
    """Per partition, the offsets that group ``ahead`` has read and group ``behind`` has not."""
    committed = offsets.where(F.col("topic") == F.lit(topic))
    ends = start_positions(bounds, committed, ahead).select("partition", F.col("start_offset").alias("end_offset"))
    return start_positions(bounds, committed, behind).join(ends, "partition")


def unread_by(messages: DataFrame, offsets: DataFrame, behind: str, ahead: str, topic: str = INGEST_TOPIC) -> DataFrame:
    """The messages that group ``ahead`` has read and group ``behind`` has not."""
    return between(messages, unread_ranges(snapshot_bounds(messages), offsets, behind, ahead, topic))


# Reader-group lag in SQL over the message and committed-position tables.
CONSUMER_LAG_SQL = """
WITH bounds AS (
    SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset
    FROM ticket_messages GROUP BY "partition"
),
committed AS (
    SELECT group_id, "partition", max(committed_offset) AS committed_offset
    FROM consumer_offsets WHERE topic = 'client_tickets' GROUP BY group_id, "partition"
),
pairs AS (
    SELECT g.group_id, b."partition", b.first_offset, b.last_offset
    FROM (SELECT DISTINCT group_id FROM consumer_offsets) g JOIN bounds b ON TRUE
),
positions AS (
    SELECT p.group_id, p."partition", c.committed_offset, p.last_offset + 1 AS end_offset,
           CASE WHEN c.committed_offset >= p.first_offset THEN c.committed_offset ELSE p.first_offset END AS from_offset
    FROM pairs p LEFT JOIN committed c ON c.group_id = p.group_id AND c."partition" = p."partition"
)
SELECT p.group_id, p."partition", p.committed_offset, p.end_offset,
       (SELECT count(*) FROM ticket_messages m
        WHERE m."partition" = p."partition" AND m."offset" >= p.from_offset) AS pending
FROM positions p
"""


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, payload bytes, and each as a multiple of the mean
    over partitions. The per-partition rows (one per partition, a configuration-sized
    table) meet their mean through a window over that small table."""
    per_part = messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("payload_bytes")
    )
    everything = Window.partitionBy()
    return per_part.select(
        "partition",
        "messages",
        "payload_bytes",
        F.round(F.col("messages") / F.avg("messages").over(everything), 3).alias("messages_vs_mean"),
        F.round(F.try_divide(F.col("payload_bytes"), F.avg("payload_bytes").over(everything)), 3).alias("bytes_vs_mean"),
    )


# Offsets that one block of the lag counts spans.
BLOCK = 1 << 20


def pending_counts(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Per (group_id, partition) of ``positions``, the messages with offset >= ``_from``.

    Messages are counted once per partition and block of offsets. A position adds up the
    blocks after its own; single messages are only compared in blocks that hold a position.
    """
    block = F.floor(F.col("offset") / BLOCK)
    rows = messages.select("partition", "offset", block.alias("_block"))
    own = positions.withColumn("_own", F.floor(F.col("_from") / BLOCK))
    blocks = rows.groupBy("partition", "_block").agg(F.count(F.lit(1)).alias("n"))
    later = own.join(blocks, "partition").where(F.col("_block") > F.col("_own")).select("group_id", "partition", "n")
    edges = own.select("partition", F.col("_own").alias("_block"), "_from").distinct()
    within = (
        rows.join(edges, ["partition", "_block"])
        .where(F.col("offset") >= F.col("_from"))
        .groupBy("partition", "_from")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    same = own.join(within, ["partition", "_from"]).select("group_id", "partition", "n")
    return later.union(same).groupBy("group_id", "partition").agg(F.sum("n").alias("pending"))


def consumer_lag(messages: DataFrame, offsets: DataFrame, topic: str = INGEST_TOPIC) -> DataFrame:
    """Per reader group and topic partition: committed position on ``topic`` (null if none),
    end of the partition (largest offset + 1) and messages at or above the position still to
    read. Every group has a row for every partition."""
    pairs = snapshot_bounds(messages).join(offsets.select("group_id").distinct())
    committed = committed_positions(offsets.where(F.col("topic") == F.lit(topic)))
    positions = pairs.join(committed, ["group_id", "partition"], "left")
    from_offset = F.when(F.col("committed_offset") >= F.col("first_offset"), F.col("committed_offset")).otherwise(
        F.col("first_offset")
    )
    positions = positions.select(
        "group_id", "partition", "committed_offset", (F.col("last_offset") + 1).alias("end_offset"), from_offset.alias("_from")
    )
    pending = pending_counts(messages, positions.select("group_id", "partition", "_from"))
    return positions.join(pending, ["group_id", "partition"], "left").select(
        "group_id", "partition", "committed_offset", "end_offset", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending")
    )
