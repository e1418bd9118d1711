"""Resumable routing, ingest and archiving driven by committed reader positions.

A run reads, per topic partition, the messages from the group's start position (its
committed offset, or the first stored offset when it has none or it expired) up to the
partition's end at the start of the run, processes them, and then commits ``end + 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.text import topic_for_team, utc_date
from ticketlens.model import ENRICHED_COLUMNS, INGEST_TOPIC, MESSAGE_ID
from ticketlens.operators.enrich import PriorityLevels, TeamRules, enrich
from ticketlens.operators.messages import encode_enriched
from ticketlens.operators.offsets import collected, start_positions
from ticketlens.sources import tables
from ticketlens.sources.offset_store import OffsetStore
from ticketlens.sources.topics import Transport, routed_messages


def _pending(spark: SparkSession, transport: Transport, store: OffsetStore, group: str, topic: str) -> tuple[DataFrame, DataFrame]:
    """The messages to process, and the offset range planned for each partition. The ranges are
    fixed first, so that messages arriving during the run don't move them, and only they are read."""
    positions = store.positions(spark).where(F.col("topic") == topic)
    starts = start_positions(transport.bounds(spark, topic), positions, group)
    planned = collected(starts.select("partition", "start_offset", (F.col("last_offset") + 1).alias("end_offset")))
    ranges = spark.createDataFrame([(p, *ends) for p, ends in planned.items()], "partition int, start_offset bigint, end_offset bigint")
    return transport.read(spark, topic, planned), ranges


def _commit(store: OffsetStore, ranges: DataFrame, group: str, topic: str) -> None:
    """Move the group to the end of each partition that had new messages."""
    store.commit(ranges.where("start_offset < end_offset").select("partition", F.col("end_offset").alias("committed_offset")), group, topic)


def resume_route(
    spark: SparkSession,
    transport: Transport,
    store: OffsetStore,
    group: str,
    rules: TeamRules,
    levels: PriorityLevels,
    work_dir: str,
    route_to: Transport | None = None,
    topic: str = INGEST_TOPIC,
) -> DataFrame:
    """Route the messages past ``group``'s positions, then commit; return what was routed
    (partition, offset, topic, key, value)."""
    todo, ranges = _pending(spark, transport, store, group, topic)
    staged = enrich(todo, rules, levels).select(
        *MESSAGE_ID, topic_for_team("support_team").alias("topic"), "key", encode_enriched().alias("value")
    )
    path = tables.table_path(work_dir, "routed")
    staged.write.mode("overwrite").parquet(path)
    routed = spark.read.parquet(path)
    (route_to or transport).append(routed.select(*routed_messages(F.col("topic"), F.col("key"), F.col("value"))))
    _commit(store, ranges, group, topic)
    return routed


def batch_name(committed: DataFrame) -> str:
    """A name for the run that follows these committed positions. A rerun before the next
    commit gets the same name, also when partitions have been added since, and so replaces,
    not duplicates, its output."""
    row = committed.agg(F.count(F.lit(1)), *(F.bit_xor(F.xxhash64(F.lit(i), "partition", "committed_offset")) for i in (1, 2))).first()
    return "-".join(f"{(n or 0) & (1 << 64) - 1:x}" for n in row)


def _append_batch(spark: SparkSession, rows: DataFrame, committed: DataFrame, path: str, batch_column: str, *divided_by: str) -> DataFrame:
    """Append rows to the table at ``path`` as the batch that follows ``committed``; return them
    as stored. Only the batch's own folders are overwritten (dynamic partition overwrite), so a
    run that died before committing and is started again replaces its partial output."""
    name = batch_name(committed)
    batch = rows.withColumn(batch_column, F.lit(name))
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*divided_by, batch_column).parquet(path)
    return spark.read.schema(batch.schema).parquet(path).where(F.col(batch_column) == F.lit(name)).select(rows.columns)


def _committed(spark: SparkSession, store: OffsetStore, group: str, topic: str) -> DataFrame:
    return store.positions(spark).where((F.col("group_id") == group) & (F.col("topic") == topic))


def resume_ingest(
    spark: SparkSession,
    transport: Transport,
    store: OffsetStore,
    group: str,
    rules: TeamRules,
    levels: PriorityLevels,
    table_path: str,
    topic: str = INGEST_TOPIC,
) -> DataFrame:
    """Append enriched rows for the messages past ``group``'s positions to the table at
    ``table_path``, partitioned by ``ingest_batch``, then commit; return the appended rows."""
    todo, ranges = _pending(spark, transport, store, group, topic)
    rows = enrich(todo, rules, levels).select(*MESSAGE_ID, *ENRICHED_COLUMNS)
    appended = _append_batch(spark, rows, _committed(spark, store, group, topic), table_path, "ingest_batch")
    _commit(store, ranges, group, topic)
    return appended


def resume_archive(
    spark: SparkSession, transport: Transport, store: OffsetStore, group: str, table_path: str, topic: str = INGEST_TOPIC
) -> DataFrame:
    """Append the messages past ``group``'s positions, unchanged, to the archive at
    ``table_path``, then commit; return the appended messages.

    The archive is partitioned by ``day`` (the UTC date of the message's timestamp) and
    ``archive_batch``, so readers of a few days open only their folders.
    """
    todo, ranges = _pending(spark, transport, store, group, topic)
    rows = todo.select(utc_date("timestamp").alias("day"), "topic", *MESSAGE_ID, "timestamp", "timestampType", "key", "value")
    appended = _append_batch(spark, rows, _committed(spark, store, group, topic), table_path, "archive_batch", "day")
    _commit(store, ranges, group, topic)
    return appended
