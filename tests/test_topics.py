"""The file transport, routing, publishing and resumable runs."""

from __future__ import annotations

import contextlib
import io
import json
import re

from message_rows import T0, messages, ticket
from pyspark.sql import functions as F

from ticketlens import jobs
from ticketlens.functions.text import topic_for_team
from ticketlens.model import CONSUMER_OFFSETS_SCHEMA, ENRICHED_COLUMNS, INGEST_TOPIC
from ticketlens.operators.messages import encode_enriched, parse_payloads
from ticketlens.operators.enrich import PriorityLevels, TeamRules, enrich
from ticketlens.plans.resume import resume_archive, resume_ingest, resume_route
from ticketlens.session import run_dir
from ticketlens.sources.offset_store import OffsetStore
from ticketlens.sources.topics import Transport, routed_messages

PAYLOADS = [ticket(ticket_id=f"t{i}", type=t, priority="high") for i, t in enumerate(["incident", "question", "feature_request", "billing"])]


def test_file_transport_appends_with_increasing_offsets(spark):
    transport = Transport.files(run_dir(spark, "transport-test"), partitions=2)
    assert transport.read(spark, "a").count() == 0
    batch = spark.createDataFrame([("a", None, f"m{i}") for i in range(20)] + [("b", "k", "x")], "topic string, key string, value string")
    transport.append(batch.repartition(3))
    transport.append(batch.where("topic = 'a'"))
    a = transport.read(spark, "a")
    assert a.count() == 40 and transport.read(spark, "b").count() == 1
    assert a.select("partition", "offset").distinct().count() == 40
    # Each payload was appended twice; its second copy lands after its first.
    per_value = a.groupBy("value").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count("*").alias("n")).collect()
    assert all(r.n == 2 and r.lo < r.hi for r in per_value)


def test_ranges_are_read_by_block_and_row_group(spark):
    transport = Transport.files(run_dir(spark, "range-test"), partitions=2)
    batch = spark.range(60).selectExpr("'a' topic", "cast(null as string) key", "cast(id as string) value")
    for _ in range(2):
        transport.append(batch.repartition(3))
    every = sorted((r.partition, r.offset, r.value) for r in transport.read(spark, "a").collect())
    starts = {p: [o for q, o, _ in every if q == p] for p in (0, 1)}
    ranges = {0: (starts[0][5], starts[0][9]), 1: (starts[1][-2], 1 << 62), 7: (0, 9)}
    some = transport.read(spark, "a", ranges)
    want = [r for r in every if r[0] in ranges and ranges[r[0]][0] <= r[1] < ranges[r[0]][1]]
    assert sorted((r.partition, r.offset, r.value) for r in some.collect()) == want and len(want) == 6
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        some.explain("formatted")
    assert re.search(r"PartitionFilters: .*block", plan.getvalue()) and re.search(r"PushedFilters: .*GreaterThanOrEqual\(offset", plan.getvalue())
    assert len(some.inputFiles()) <= len(transport.read(spark, "a").inputFiles())
    assert transport.read(spark, "a", {0: (5, 5)}).count() == 0


def test_route_sends_each_message_to_exactly_one_topic(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = run_dir(spark, "route-test")
    sent = jobs.route_tickets(spark, folder, out_dir=out)
    total = jobs.total_tickets(spark, folder).first()[0]
    assert sent.count() == total and sent.select("partition", "offset").distinct().count() == total
    topics = Transport.files(f"{out}/topics")
    counts = {r.topic: r["count"] for r in jobs.routed_counts(spark, folder).collect()}
    for topic, n in counts.items():
        assert topics.read(spark, topic).count() == n
    assert sum(counts.values()) == total
    # Keys are carried over unchanged.
    keyed = jobs.Inputs(spark, folder).messages.where(F.col("key").isNotNull()).count()
    assert sent.where(F.col("key").isNotNull()).count() == keyed


def test_published_tickets_parse_back_unchanged(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = run_dir(spark, "publish-test")
    sent = jobs.publish_tickets(spark, folder, out_dir=out)
    assert sent.where(F.col("key").isNotNull()).count() == 0
    back = jobs.parse_ticket_payloads(spark, folder)
    fields = ["ticket_id", "client_id", "created_at", "subject", "type", "priority"]
    reparsed = parse_payloads(
        sent.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"), "key", "value")
    )
    assert reparsed.select("partition", "offset", *fields).exceptAll(back.select("partition", "offset", *fields)).count() == 0
    assert Transport.files(f"{out}/topics").read(spark, INGEST_TOPIC).count() == sent.count()
    first = json.loads(sent.first().value.decode("utf-8"))
    assert list(first) == fields


def _positions(spark, rows):
    return spark.createDataFrame([(g, INGEST_TOPIC, p, o, None, None) for g, p, o in rows], CONSUMER_OFFSETS_SCHEMA)


def test_resume_route_reads_past_positions_and_commits(spark):
    msgs = messages(spark, PAYLOADS * 2, partitions=[0, 0, 0, 0, 1, 1, 1, 1])
    # Partition 0 holds offsets 100-103, partition 1 offsets 104-107.
    work = run_dir(spark, "resume-test")
    source = Transport.files(f"{work}/in", bound={INGEST_TOPIC: f"{work}/msgs.parquet"})
    msgs.write.parquet(f"{work}/msgs.parquet")
    store = OffsetStore(f"{work}/offsets", initial=_positions(spark, [("ticket-router", 0, 102), ("ticket-router", 1, 3), ("other", 1, 107)]))
    out = Transport.files(f"{work}/out")
    routed = resume_route(spark, source, store, "ticket-router", TeamRules(), PriorityLevels(), f"{work}/r1", route_to=out)
    assert sorted(r.offset for r in routed.collect()) == [102, 103, 104, 105, 106, 107]
    again = resume_route(spark, source, store, "ticket-router", TeamRules(), PriorityLevels(), f"{work}/r2", route_to=out)
    assert again.count() == 0
    total = sum(out.read(spark, t).count() for t in ("tickets_equipe_incident", "tickets_equipe_support_general", "tickets_equipe_produit"))
    assert total == 6


def test_resume_ingest_leaves_each_message_once(spark):
    msgs = messages(spark, PAYLOADS * 2)
    work = run_dir(spark, "ingest-test")
    msgs.write.parquet(f"{work}/msgs.parquet")
    source = Transport.files(f"{work}/in", bound={INGEST_TOPIC: f"{work}/msgs.parquet"})
    table = f"{work}/tickets_enriched"
    initial = _positions(spark, [("ticket-analyser", 0, 103)])
    # A run that wrote its rows but died before committing: its positions were never saved.
    resume_ingest(spark, source, OffsetStore(f"{work}/lost", initial=initial), "ticket-analyser", TeamRules(), PriorityLevels(), table)
    store = OffsetStore(f"{work}/offsets", initial=initial)
    rows = resume_ingest(spark, source, store, "ticket-analyser", TeamRules(), PriorityLevels(), table)
    assert sorted(r.offset for r in rows.collect()) == [103, 104, 105, 106, 107]
    assert resume_ingest(spark, source, store, "ticket-analyser", TeamRules(), PriorityLevels(), table).count() == 0
    stored = spark.read.parquet(table)
    assert stored.count() == 5 and stored.select("offset").distinct().count() == 5


def test_archive_keeps_messages_unchanged_and_once(spark):
    work = run_dir(spark, "archive-test")
    odd = [None, b"", b"\xff\xfe", ticket(ticket_id="a"), ticket(ticket_id="a")]
    messages(spark, odd, keys=[None, b"k", b"", None, None], partitions=[0, 0, 0, 1, 1]).write.parquet(f"{work}/in")
    source = Transport.files(f"{work}/topics", bound={INGEST_TOPIC: f"{work}/in"})
    # The archiver is ahead of what partition 1 holds, and has read the first message of partition 0.
    at = [("archiver", INGEST_TOPIC, 0, 101, T0, None), ("archiver", INGEST_TOPIC, 1, 200, T0, None)]
    initial = spark.createDataFrame(at, CONSUMER_OFFSETS_SCHEMA)
    store = OffsetStore(f"{work}/offsets", initial=initial)
    archive = f"{work}/archive"
    # A run whose commit is lost, then its restart.
    resume_archive(spark, source, OffsetStore(f"{work}/lost", initial=initial), "archiver", archive)
    rows = resume_archive(spark, source, store, "archiver", archive)
    want = source.read(spark, INGEST_TOPIC).where("partition = 0 and offset > 100")
    assert sorted(map(tuple, rows.select(want.columns).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert {str(r.day) for r in rows.collect()} == {"2026-03-02"}
    assert spark.read.parquet(archive).count() == 2
    assert resume_archive(spark, source, store, "archiver", archive).count() == 0
    assert {r.partition: r.committed_offset for r in store.positions(spark).collect()} == {0: 103, 1: 200}


def test_inboxes_hold_every_ticket_once_however_often_sent(spark):
    source = messages(spark, [ticket(ticket_id="a", type="incident"), ticket(ticket_id="a", type="incident", priority="high"), None, ""], keys=[b"k", b"k", None, b""])
    enriched = enrich(source, TeamRules(), PriorityLevels())
    topics = Transport.files(run_dir(spark, "inbox-test"))
    routed = enriched.select(*routed_messages(topic_for_team("support_team"), F.col("key"), encode_enriched()))
    for _ in range(3):
        topics.append(routed)
    inbox = jobs.read_team_inboxes(spark, topics, TeamRules())
    assert inbox.columns == ["topic", *ENRICHED_COLUMNS]
    assert sorted(map(tuple, inbox.drop("topic").collect()), key=repr) == sorted(map(tuple, enriched.select(*ENRICHED_COLUMNS).collect()), key=repr)
    assert {r.topic for r in inbox.where("ticket_id is null").collect()} == {"tickets_equipe_support_general"}
