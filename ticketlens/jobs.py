"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and the folder holding ``ticket_messages``, ``support_teams``,
``priority_levels`` and ``consumer_offsets`` (Parquet), and returns a DataFrame. Jobs that
write outputs put them in ``out_dir``, by default a new folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.text import topic_for_team as topic_name
from ticketlens.model import (
    ANALYSER_GROUP,
    ARCHIVER_GROUP,
    INGEST_TOPIC,
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    ROUTER_GROUP,
)
from ticketlens.operators import bursts, history, keywords, offsets, paths, profile, quality, reports, sessions, subjects, suggest, timing
from ticketlens.operators.enrich import (
    PriorityLevels,
    TeamRules,
    enrich,
    misrouted,
    preview,
    team_queue as queue_of,
    triage_view as triage_of,
    with_priority,
    with_type,
)
from ticketlens.operators.messages import decode_messages as decode_of
from ticketlens.operators.messages import encode_enriched, encode_ticket, parse_payloads
from ticketlens.operators.messages import team_inboxes as inboxes_of
from ticketlens.plans import analyzer
from ticketlens.plans.resume import resume_archive, resume_ingest, resume_route
from ticketlens.plans.state import TicketStateTable
from ticketlens.session import run_dir, shared_dir
from ticketlens.sources import jsonlines, tables
from ticketlens.sources.offset_store import OffsetStore
from ticketlens.sources.synthetic import generate_tickets
from ticketlens.sources.topics import Transport


@dataclass
class Inputs:
    """The input tables of one folder, read lazily, and the rules read from them."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def transport(self) -> Transport:
        return Transport.files(run_dir(self.spark, "topics"), bound={INGEST_TOPIC: self.path("ticket_messages")})

    @property
    def messages(self) -> DataFrame:
        return self.transport.read(self.spark, INGEST_TOPIC)

    @property
    def updates(self) -> DataFrame:
        """Messages of the topic that carries later changes to tickets."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path("ticket_updates"))

    @property
    def teams(self) -> DataFrame:
        return self.spark.read.parquet(self.path("support_teams"))

    @property
    def consumer_offsets(self) -> DataFrame:
        return self.spark.read.parquet(self.path("consumer_offsets"))

    def rules(self) -> TeamRules:
        return TeamRules.from_table(self.teams)

    def levels(self) -> PriorityLevels:
        return PriorityLevels.from_table(self.spark.read.parquet(self.path("priority_levels")))

    def tickets(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return parse_payloads(self.messages, keep=keep)

    def enriched(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return enrich(self.messages, self.rules(), self.levels(), keep=keep)


def _source_id() -> list[Column]:
    """The message that a sent message is made from."""
    return [F.col(c).alias(f"source_{c}") for c in MESSAGE_ID]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or run_dir(spark, name)


# Messages and enrichment ---------------------------------------------------------------


def decode_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decode_of(Inputs(spark, sf_dir).messages)


def parse_ticket_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Inputs(spark, sf_dir).tickets()


def assign_support_team(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    return inp.tickets().select(*MESSAGE_ID, "type", inp.rules().team_of(F.col("type")).alias("support_team"))


def score_priority(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    return inp.tickets().select(*MESSAGE_ID, "priority", inp.levels().level_of(F.col("priority")).alias("priority_level"))


def enriched_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Inputs(spark, sf_dir).enriched()


def ingest_ticket_topic(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrich the topic, replace ``tickets_enriched`` and return it with message ids.

    The offset range is fixed first, so the table and the returned rows hold the same messages.
    """
    out = _out(spark, out_dir, "ingest")
    inp = Inputs(spark, sf_dir)
    rules, levels = inp.rules(), inp.levels()
    snapshot = analyzer.take_snapshot(spark, inp.transport, out)
    analyzer.store_enriched(snapshot, rules, levels, out)
    return enrich(snapshot, rules, levels)


def ingest_ticket_files(spark: SparkSession, path: str, sf_dir: str) -> DataFrame:
    """Enriched tickets read from the JSON-lines files at ``path``, with the team and
    priority rules of the tables in ``sf_dir``."""
    inp = Inputs(spark, sf_dir)
    return jsonlines.enrich_ticket_lines(spark, path, inp.rules(), inp.levels())


def triage_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    return triage_of(Inputs(spark, sf_dir).enriched())


def high_priority_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_priority(Inputs(spark, sf_dir).enriched(), "high")


def incident_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_type(Inputs(spark, sf_dir).enriched(), "incident")


def team_queue(spark: SparkSession, sf_dir: str, team: str = "Équipe Produit") -> DataFrame:
    return queue_of(Inputs(spark, sf_dir).enriched(), team)


def team_high_priority_queue(
    spark: SparkSession, sf_dir: str, team: str = "Équipe Incident", priority: str = "high"
) -> DataFrame:
    return with_priority(queue_of(Inputs(spark, sf_dir).enriched(), team), priority)


def misrouted_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tickets with a wrong team or level only because of case or edge spaces."""
    inp = Inputs(spark, sf_dir)
    return misrouted(inp.enriched(), inp.rules(), inp.levels())


def ticket_preview(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    enriched = Inputs(spark, sf_dir).enriched(keep=("timestamp",))
    return preview(triage_of(enriched, keep=("timestamp",)), n)


# Keywords --------------------------------------------------------------------------------


def subject_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    return keywords.subject_words(Inputs(spark, sf_dir).tickets())


def word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return keywords.word_counts(Inputs(spark, sf_dir).tickets())


def top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    return keywords.top_words(keywords.word_counts(Inputs(spark, sf_dir).tickets()))


def approx_top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    return keywords.approx_top_words(Inputs(spark, sf_dir).tickets())


# Reports ---------------------------------------------------------------------------------


def total_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.total_tickets(Inputs(spark, sf_dir).messages)


def stats_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.stats_by_type(Inputs(spark, sf_dir).tickets())


def rank_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.rank_types(reports.stats_by_type(Inputs(spark, sf_dir).tickets()))


def stats_by_team(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.stats_by_team(Inputs(spark, sf_dir).enriched())


def rank_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.rank_teams(reports.stats_by_team(Inputs(spark, sf_dir).enriched()))


def high_priority_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.high_priority_share(Inputs(spark, sf_dir).tickets())


def incident_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.incident_share(Inputs(spark, sf_dir).tickets())


def busiest_team(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.busiest_team(reports.stats_by_team(Inputs(spark, sf_dir).enriched()))


def team_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    return reports.team_distribution(inp.enriched(), inp.teams)


def routed_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    return reports.routed_counts(reports.team_distribution(inp.enriched(), inp.teams))


def topic_for_team(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Inputs(spark, sf_dir).teams.select("support_team", topic_name("support_team").alias("topic"))


def insights_summary(spark: SparkSession, sf_dir: str, as_of: datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """The run summary from one scan of the topic: one aggregate gives the type, team and
    word reports it is built from. Its rows (one per distinct type, team and word) are
    checkpointed to the shared folder, so the three reports read them, not the topic. The
    summary is also written as one JSON document."""
    shared_dir(spark)
    enriched = Inputs(spark, sf_dir).enriched()
    totals = reports.report_totals(reports.report_rows(enriched)).checkpoint(eager=True)
    as_col: Column | None = F.lit(as_of).cast("timestamp") if as_of else None
    summary = reports.summary_from_totals(totals, as_col).checkpoint(eager=True)
    tables.write_summary(summary, _out(spark, out_dir, "summary"))
    return summary


def report_consistency(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check one snapshot's reports against each other; raise when they disagree."""
    inp = Inputs(spark, sf_dir)
    out = _out(spark, out_dir, "consistency")
    snap = analyzer.store_enriched(analyzer.take_snapshot(spark, inp.transport, out), inp.rules(), inp.levels(), out)
    check = reports.report_consistency(
        reports.total_tickets(snap),
        reports.stats_by_type(snap),
        reports.stats_by_team(snap),
        reports.routed_counts(reports.team_distribution(snap, inp.teams)),
    )
    row = check.first()
    if not row["consistent"]:
        raise AssertionError(f"reports disagree: {row.asDict()}")
    return spark.createDataFrame([row], check.schema)


# Routing and publishing ----------------------------------------------------------------


def routed_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Inputs(spark, sf_dir).enriched().select(*MESSAGE_ID, encode_enriched().alias("value"))


def route_tickets(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every message to its team topic (one write), and return what was sent."""
    inp = Inputs(spark, sf_dir)
    out = _out(spark, out_dir, "route")
    routed = inp.enriched().select(*_source_id(), topic_name("support_team").alias("topic"), "key", encode_enriched().alias("value"))
    sent = Transport.files(f"{out}/topics").append_traced(routed)
    return sent.select(
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        "topic",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_team_inboxes(spark: SparkSession, transport: Transport, rules: TeamRules) -> DataFrame:
    """The inbox of every configured team, read back from the team topics."""
    topics = [r.topic for r in rules.table(spark).select(topic_name("support_team").alias("topic")).distinct().collect()]
    return inboxes_of(reduce(DataFrame.union, [transport.read(spark, topic) for topic in topics]))


def publish_tickets(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the parsed tickets as key-less JSON messages to a fresh ingest topic."""
    out = _out(spark, out_dir, "publish")
    tickets = Inputs(spark, sf_dir).tickets()
    messages = tickets.select(*_source_id(), F.lit(INGEST_TOPIC).alias("topic"), F.lit(None).cast("binary").alias("key"), encode_ticket().alias("value"))
    return Transport.files(f"{out}/topics").append_traced(messages).select("source_partition", "source_offset", "key", "value")


# The analyser run ----------------------------------------------------------------------


def analyze_tickets(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    out = _out(spark, out_dir, "analysis")
    run = analyzer.analyze(spark, inp.transport, out, inp.rules(), inp.levels(), route_to=Transport.files(f"{out}/topics"))
    return run.distribution


def topic_snapshot_bounds(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    out = _out(spark, out_dir, "bounds")
    tables.write_table(inp.transport.bounds(spark, INGEST_TOPIC), out, analyzer.BOUNDS_TABLE)
    return spark.read.parquet(tables.table_path(out, analyzer.BOUNDS_TABLE))


def run_ticket_demo(spark: SparkSession, sf_dir: str, out_dir: str | None = None, n: int | None = None) -> DataFrame:
    """Generate as many random tickets as the ingest topic holds, publish them to a fresh
    topic, and run the analyser over it; return the distribution report."""
    inp = Inputs(spark, sf_dir)
    out = _out(spark, out_dir, "demo")
    count = n if n is not None else inp.messages.count()
    transport = Transport.files(f"{out}/topics")
    generated = generate_tickets(spark, count, seed=42)
    transport.append(generated.select(F.lit(INGEST_TOPIC).alias("topic"), F.lit(None).cast("binary").alias("key"), encode_ticket().alias("value")))
    run = analyzer.analyze(spark, transport, f"{out}/analysis", inp.rules(), inp.levels())
    return run.distribution


# Reader positions ----------------------------------------------------------------------


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    return offsets.consumer_lag(inp.messages, inp.consumer_offsets)


def read_topic_range(spark: SparkSession, sf_dir: str, behind: str = ROUTER_GROUP, ahead: str = ANALYSER_GROUP) -> DataFrame:
    """The messages that one reader group has read and another has not, as stored."""
    inp = Inputs(spark, sf_dir)
    ranges = offsets.unread_ranges(inp.transport.bounds(spark, INGEST_TOPIC), inp.consumer_offsets, behind, ahead)
    return inp.transport.read(spark, INGEST_TOPIC, offsets.collected(ranges)).select(*MESSAGE_ID, "timestamp", "key", "value")


def resume_route_from_offsets(spark: SparkSession, sf_dir: str, group: str = ROUTER_GROUP, out_dir: str | None = None) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    out = _out(spark, out_dir, "resume-route")
    store = OffsetStore(f"{out}/offsets", initial=inp.consumer_offsets)
    return resume_route(spark, inp.transport, store, group, inp.rules(), inp.levels(), out, route_to=Transport.files(f"{out}/topics"))


def resume_ingest_from_offsets(spark: SparkSession, sf_dir: str, group: str = ANALYSER_GROUP, out_dir: str | None = None) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    out = _out(spark, out_dir, "resume-ingest")
    store = OffsetStore(f"{out}/offsets", initial=inp.consumer_offsets)
    return resume_ingest(spark, inp.transport, store, group, inp.rules(), inp.levels(), tables.table_path(out, "tickets_enriched"))


def archive_topic(spark: SparkSession, sf_dir: str, group: str = ARCHIVER_GROUP, out_dir: str | None = None) -> DataFrame:
    """Append the messages that the archiver has not read yet to an archive divided by day, as
    stored, before the topic expires them; return them."""
    inp = Inputs(spark, sf_dir)
    out = _out(spark, out_dir, "archive")
    store = OffsetStore(f"{out}/offsets", initial=inp.consumer_offsets)
    return resume_archive(spark, inp.transport, store, group, tables.table_path(out, "message_archive"))


# Versions, duplicates and validation -----------------------------------------------------


def upsert_ticket_state(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    state = TicketStateTable(f"{_out(spark, out_dir, 'state')}/ticket_state")
    state.merge(Inputs(spark, sf_dir).enriched(keep=("timestamp",)))
    return state.current(spark)


def current_stats_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    latest = history.latest_versions(Inputs(spark, sf_dir).tickets(keep=("timestamp",)), columns=("ticket_id", "type", "priority"))
    return reports.stats_by_type(latest)


def current_team_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    latest = history.latest_versions(inp.enriched(keep=("timestamp",)), columns=("ticket_id", "support_team", "priority"))
    return reports.team_distribution(latest, inp.teams)


def ticket_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.ticket_history(Inputs(spark, sf_dir).tickets(keep=("timestamp",)))


def dedupe_ticket_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.dedupe_messages(Inputs(spark, sf_dir).messages)


def duplicate_ticket_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.duplicate_ticket_ids(Inputs(spark, sf_dir).tickets(keep=("value",)))


def distinct_ticket_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.distinct_ticket_count(Inputs(spark, sf_dir).tickets())


def approx_distinct_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.approx_distinct_tickets(Inputs(spark, sf_dir).tickets())


def quarantine_bad_payloads(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "quarantine")
    bad = quality.quarantine(Inputs(spark, sf_dir).messages)
    return spark.read.parquet(tables.write_table(bad, out, "quarantine"))


def unknown_category_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    rules, levels = inp.rules(), inp.levels()
    types = sorted({t[1] for t in rules.teams if t[1] is not None})
    priorities = sorted({p for p, _ in levels.levels if p is not None})
    return quality.unknown_category_values(inp.tickets(), types, priorities)


def suggest_ticket_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A type for every message by its subject, learned from the types that agents gave."""
    inp = Inputs(spark, sf_dir)
    types = [t[1] for t in inp.rules().teams if t[1] is not None]
    return suggest.suggest_types(inp.tickets(), parse_payloads(inp.updates, keep=("timestamp",)), types)


# Creation times and volume -----------------------------------------------------------------


def ticket_created_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timing.creation_delays(Inputs(spark, sf_dir).tickets(keep=("timestamp",)))


def late_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timing.late_tickets(timing.creation_delays(Inputs(spark, sf_dir).tickets(keep=("timestamp",))))


def hourly_ticket_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timing.hourly_volume(Inputs(spark, sf_dir).enriched(keep=("timestamp",)))


def client_ticket_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timing.client_volume(Inputs(spark, sf_dir).tickets())


def escalated_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versions of a ticket whose priority level rose from the version before."""
    inp = Inputs(spark, sf_dir)
    return history.escalations(history.ticket_versions(inp.tickets(keep=("timestamp",))), inp.levels().level_of)


def reopened_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tickets whose type went back to an earlier value, over the ticket and the update topic."""
    inp = Inputs(spark, sf_dir)
    return history.reopened(parse_payloads(inp.messages.union(inp.updates), keep=("timestamp", "topic")))


def frequent_ticket_paths(spark: SparkSession, sf_dir: str, min_percent: int = paths.MIN_PERCENT) -> DataFrame:
    """The sequences of types that many tickets go through, over the ticket and the update topic."""
    inp = Inputs(spark, sf_dir)
    tickets = parse_payloads(inp.messages.union(inp.updates), keep=("timestamp", "topic"))
    return paths.frequent_paths(history.type_lists(tickets), min_percent)


def ticket_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hours in which a team, or a word in its subjects, gets far more tickets than usual."""
    return bursts.ticket_bursts(Inputs(spark, sf_dir).enriched(keep=("timestamp",)))


def subject_templates(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give every message the template of its subject, and write the templates with their counts."""
    out = _out(spark, out_dir, "templates")
    found = spark.read.parquet(tables.write_table(subjects.subject_templates(Inputs(spark, sf_dir).tickets()), out, "message_templates"))
    tables.write_table(subjects.template_counts(found), out, "subject_templates")
    return found


def client_sessions(spark: SparkSession, sf_dir: str, gap_minutes: int = sessions.GAP_MINUTES) -> DataFrame:
    """Each client's messages grouped into sessions, parted by pauses longer than the gap."""
    return sessions.client_sessions(Inputs(spark, sf_dir).tickets(keep=("timestamp",)), gap_minutes)


def rolling_ticket_profile(spark: SparkSession, sf_dir: str, days: int = 7, out_dir: str | None = None) -> DataFrame:
    """Summarise the topic day by day, then profile each day together with those before it: messages,
    distinct tickets and clients, and how long after creation tickets arrive."""
    path = tables.table_path(_out(spark, out_dir, "profile"), "daily_summaries")
    profile.add_to_summaries(Inputs(spark, sf_dir).tickets(keep=("timestamp",)), path)
    return profile.rolling_profile(profile.read_summaries(spark, path), days)


def partition_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    return offsets.partition_skew(Inputs(spark, sf_dir).messages)
