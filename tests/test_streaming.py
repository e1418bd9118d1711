"""Streaming jobs: after any number of restarts, the drained result equals the batch one."""

from __future__ import annotations

import os

from message_rows import messages, rows_by, ticket

from ticketlens.model import INGEST_TOPIC
from ticketlens.operators import history, quality
from ticketlens.operators.enrich import PriorityLevels, TeamRules, enrich
from ticketlens.plans.state import TicketStateTable
from ticketlens.session import run_dir
from ticketlens.sources.topics import Transport
from ticketlens.streaming import live

PAYLOADS = [
    ticket(ticket_id="t1", type="question", priority="low", subject="Login Bug."),
    ticket(ticket_id="t2", type="incident", priority="high", subject="Payment Error"),
    "junk",
    ticket(ticket_id="t1", type="incident", priority="high", subject="Login Bug again"),
    ticket(ticket_id="t3", type="Incident", priority="HIGH"),
    None,
    ticket(ticket_id="t2", type="incident", priority="high", subject="Payment Error"),
    ticket(ticket_id="t4", type="feature_request", priority="medium", subject="Dark mode"),
]
STEPS = (3, 6, 8)


def _sorted(df):
    """Collected rows in a fixed order that tolerates nulls."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _grow_and_run(spark, start):
    """Append the messages to a file topic in three steps; after each, run the job from
    the same checkpoint until it has read everything. Returns the run folder."""
    root = run_dir(spark, "stream-test")
    all_msgs = messages(spark, PAYLOADS, partitions=[0, 1] * 4)
    topic_dir = f"{root}/topics/topic={INGEST_TOPIC}"
    done = 0
    for upto in STEPS:
        step = all_msgs.where(f"offset >= {100 + done} and offset < {100 + upto}")
        step.drop("topic").coalesce(1).write.mode("append").parquet(topic_dir)
        done = upto
        query = start(live.message_stream(spark, Transport.files(f"{root}/topics"), max_files_per_trigger=1), root)
        query.awaitTermination()
        assert query.exception() is None
    return root, all_msgs


def test_enriched_stream_writes_each_message_once(spark):
    root, msgs = _grow_and_run(
        spark, lambda s, r: live.stream_enriched(s, TeamRules(), PriorityLevels(), f"{r}/enriched", f"{r}/cp")
    )
    got = spark.read.parquet(f"{root}/enriched")
    expected = enrich(msgs, TeamRules(), PriorityLevels())
    assert got.count() == len(PAYLOADS)
    assert _sorted(got) == _sorted(expected.select(got.columns))


def test_route_stream_routes_each_message_once(spark):
    root, msgs = _grow_and_run(
        spark,
        lambda s, r: live.stream_route(s, TeamRules(), PriorityLevels(), Transport.files(f"{r}/routed"), f"{r}/cp"),
    )
    got = spark.read.parquet(f"{root}/routed")
    assert got.count() == len(PAYLOADS) and got.select("partition", "offset").distinct().count() == len(PAYLOADS)
    expected = live.routed_rows(msgs, TeamRules(), PriorityLevels())
    assert _sorted(got.select(expected.columns)) == _sorted(expected)


def test_a_stop_at_any_point_routes_each_message_once(spark):
    root = run_dir(spark, "stopped-route")
    source = f"{root}/topics/topic={INGEST_TOPIC}"
    msgs = messages(spark, PAYLOADS, partitions=[0, 1] * 4)
    topics = Transport.files(f"{root}/routed")

    def run():
        stream = live.message_stream(spark, Transport.files(f"{root}/topics"))
        live.stream_route(stream, TeamRules(), PriorityLevels(), topics, f"{root}/cp").awaitTermination()

    def found():
        names = {r.topic for r in live.routed_rows(msgs, TeamRules(), PriorityLevels()).collect()}
        return sorted((r.topic, r.partition, r.offset) for t in names for r in topics.read(spark, t).collect())

    for batch, rows in enumerate((msgs.where("offset < 104"), msgs.where("offset >= 104"))):
        rows.drop("topic").write.mode("append").parquet(source)
        run()
        once = found()
        # As if the run had stopped after sending and before noting the batch: it is sent again.
        for noted in (f"{root}/cp/commits/{batch}", f"{root}/cp/commits/.{batch}.crc"):
            os.remove(noted.removeprefix("file:"))
        run()
        assert found() == once and len(once) == 4 * (batch + 1)
    # As if it had stopped while sending: files that no commit names are not read.
    live.routed_rows(msgs, TeamRules(), PriorityLevels()).write.mode("append").partitionBy("topic").parquet(f"{root}/routed")
    assert found() == once
    # What batch jobs append to the same topics is read beside it.
    topics.append(spark.createDataFrame([(once[0][0], "k", "v")], "topic string, key string, value string"))
    assert len(found()) == len(once) + 1
    live.message_stream(spark, topics, once[0][0]).writeStream.format("parquet").option("checkpointLocation", f"{root}/cp2").trigger(availableNow=True).start(f"{root}/copy").awaitTermination()
    assert spark.read.parquet(f"{root}/copy").count() == topics.read(spark, once[0][0]).count()


def test_state_and_quarantine_streams(spark):
    holder = {}

    def start(s, r):
        state = holder.setdefault("state", TicketStateTable(f"{r}/state"))
        return live.stream_ticket_state(s, TeamRules(), PriorityLevels(), state, f"{r}/cp")

    root, msgs = _grow_and_run(spark, start)
    got = rows_by(holder["state"].current(spark), "ticket_id")
    expected = rows_by(history.latest_versions(enrich(msgs, TeamRules(), PriorityLevels(), keep=("timestamp",))), "ticket_id")
    assert got == expected
    assert (got["t1"]["type"], got["t1"]["versions"]) == ("incident", 2)

    root, msgs = _grow_and_run(spark, lambda s, r: live.stream_quarantine(s, f"{r}/quarantine", f"{r}/cp"))
    got = spark.read.parquet(f"{root}/quarantine")
    assert _sorted(got) == _sorted(quality.quarantine(msgs))
