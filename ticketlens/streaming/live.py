"""Streaming jobs over the ingest topic.

Every job reads the topic as a stream of messages (offset order within each partition),
applies the same transforms as the batch jobs and keeps its progress in a checkpoint
folder, so a restart resumes after the last committed micro-batch. There is no
watermark: the reports cover all history, so a late ticket always counts.

Append outputs (routed messages, enriched tickets, quarantine) go to the Parquet file
sink, which commits each micro-batch once through its metadata log: readers of those
folders see every message once, whatever the restarts. Reports are all-history
aggregates held in the state store; after each micro-batch their whole current content
replaces the report table. Their state grows with the distinct keys (types, teams,
words), never with the messages. The state store fixes the shuffle partition count at
the first start, so set ``spark.sql.shuffle.partitions`` before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlens.functions.text import topic_for_team
from ticketlens.model import ENRICHED_COLUMNS, INGEST_TOPIC, MESSAGE_ID
from ticketlens.operators import keywords, quality, reports
from ticketlens.operators.enrich import PriorityLevels, TeamRules, enrich
from ticketlens.operators.messages import encode_enriched, parse_payloads
from ticketlens.plans.state import TicketStateTable
from ticketlens.sources import tables
from ticketlens.sources.topics import Transport, routed_messages

# Process everything available, in as many micro-batches as the source limits allow, then stop.
AVAILABLE_NOW = {"availableNow": True}

WORD_COUNTS_TABLE = "word_counts"
DISTRIBUTION_TABLE = "team_distribution"


def message_stream(
    spark: SparkSession, transport: Transport, topic: str = INGEST_TOPIC, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The topic's messages as a stream, with the message schema."""
    return transport.read_stream(spark, topic, max_files_per_trigger)


def _start_append(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def _start_replacing(report: DataFrame, checkpoint: str, trigger: dict | None, replace) -> StreamingQuery:
    """Run an all-history aggregate; after each micro-batch call ``replace(current)`` with
    its whole current content. The content is cached for the call, since the writers
    may read it more than once."""

    def each_batch(current: DataFrame, batch_id: int) -> None:
        current.persist()
        try:
            replace(current)
        finally:
            current.unpersist()

    return (
        report.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each_batch)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


# Appending jobs ------------------------------------------------------------------------


def routed_rows(messages: DataFrame, rules: TeamRules, levels: PriorityLevels) -> DataFrame:
    """Each message as sent to its team topic: source partition and offset, topic, key, value."""
    enriched = enrich(messages, rules, levels)
    return enriched.select(*MESSAGE_ID, topic_for_team("support_team").alias("topic"), "key", encode_enriched().alias("value"))


def stream_route(
    messages: DataFrame,
    rules: TeamRules,
    levels: PriorityLevels,
    route_to: Transport,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Enrich and route each arriving message to its team topic, once.

    Over Kafka the sink is at-least-once (consumers drop repeats by ticket_id). Over the file
    transport the messages have the partition and offset of their source, and a stop at any
    point leaves each once: readers follow the sink's commit log, which a restart completes.
    """
    routed = routed_rows(messages, rules, levels)
    if route_to.kind == "kafka":
        return (
            routed.select(*routed_messages(F.col("topic"), F.col("key"), F.col("value")))
            .writeStream.format("kafka")
            .options(**route_to.kafka_write_options())
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW))
            .start()
        )
    return _start_append(routed, route_to.location, checkpoint, trigger, partition_by=("topic",))


def stream_enriched(
    messages: DataFrame, rules: TeamRules, levels: PriorityLevels, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each arriving message, enriched, to the Parquet table at ``table_path``."""
    rows = enrich(messages, rules, levels).select(*MESSAGE_ID, *ENRICHED_COLUMNS)
    return _start_append(rows, table_path, checkpoint, trigger)


def stream_quarantine(messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each arriving message that holds no ticket, with its reason, to the table."""
    return _start_append(quality.quarantine(messages), table_path, checkpoint, trigger)


# Reports -------------------------------------------------------------------------------


def stream_type_report(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``stats_by_type`` under ``out_dir`` equal to the type report over all messages read."""
    report = reports.stats_by_type(parse_payloads(messages))
    return _start_replacing(report, checkpoint, trigger, lambda current: tables.write_type_stats(current, out_dir))


def stream_team_report(
    messages: DataFrame, rules: TeamRules, levels: PriorityLevels, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``stats_by_team`` under ``out_dir`` equal to the team workload over all messages read."""
    report = reports.stats_by_team(enrich(messages, rules, levels))
    return _start_replacing(report, checkpoint, trigger, lambda current: tables.write_team_stats(current, out_dir))


def stream_word_report(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``word_counts`` (every word) and ``word_frequency`` (the top ten) under
    ``out_dir`` current over all messages read."""
    report = keywords.word_counts(parse_payloads(messages))

    def replace(current: DataFrame) -> None:
        tables.write_table(current, out_dir, WORD_COUNTS_TABLE)
        tables.write_top_words(keywords.top_words(current), out_dir)

    return _start_replacing(report, checkpoint, trigger, replace)


def stream_team_distribution(
    messages: DataFrame,
    rules: TeamRules,
    levels: PriorityLevels,
    teams: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``team_distribution`` under ``out_dir`` current: every configured team, idle
    ones at 0. The state holds one row per assigned team."""
    counts = reports.team_counts(enrich(messages, rules, levels))
    return _start_replacing(
        counts,
        checkpoint,
        trigger,
        lambda current: tables.write_table(reports.distribution_from_counts(current, teams), out_dir, DISTRIBUTION_TABLE),
    )


def stream_insights_summary(
    messages: DataFrame, rules: TeamRules, levels: PriorityLevels, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Rewrite ``insights_summary.json`` under ``out_dir`` after each micro-batch, over all
    messages read; its time is that of the rewrite."""
    totals = reports.report_totals(reports.report_rows(enrich(messages, rules, levels)))
    return _start_replacing(
        totals, checkpoint, trigger, lambda current: tables.write_summary(reports.summary_from_totals(current), out_dir)
    )


# Ticket state --------------------------------------------------------------------------


def stream_ticket_state(
    messages: DataFrame,
    rules: TeamRules,
    levels: PriorityLevels,
    state: TicketStateTable,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the ticket state table.

    The table knows the micro-batches it has merged, so one replayed after a restart
    changes nothing, and files may arrive in any order.
    """
    enriched = enrich(messages, rules, levels, keep=("timestamp",))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            state.merge(batch, batch_id)
        finally:
            batch.unpersist()

    return (
        enriched.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each_batch)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
