"""Streams that remember keys for a limited time, against plain Python over the whole topic."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from message_rows import T0, ticket
from pyspark.sql import functions as F

from ticketlens.model import INGEST_TOPIC, MESSAGE_SCHEMA
from ticketlens.operators import history, sessions
from ticketlens.operators.messages import parse_payloads
from ticketlens.operators.sessions import client_sessions
from ticketlens.session import run_dir
from ticketlens.sources.topics import Transport
from ticketlens.streaming import carried, live


def _topic(seed: int) -> list[tuple]:
    """Messages in order of time: few distinct ones, so that copies come close together and far apart."""
    rng = random.Random(seed)
    payloads = [None, b"", b"junk", *(ticket(ticket_id=f"t{i}", client_id=f"c{i % 3}", priority=rng.choice(["high", "low"])) for i in range(5))]
    at, rows = T0, []
    for i in range(120):
        at += timedelta(minutes=rng.choice([0, 1, 10, 30, 31, 60]), microseconds=rng.choice([0, 1]))
        rows.append((rng.choice([None, b"k"]), rng.choice(payloads), INGEST_TOPIC, rng.randrange(2), 100 + i, at, 0))
    return rows


def _run(spark, rows: list[tuple], cuts: list[int], start) -> str:
    """Run a job once per stretch of the topic, each time from its checkpoint; return the run's folder."""
    root = run_dir(spark, "carried")
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[a:b], MESSAGE_SCHEMA).drop("topic").write.mode("append").parquet(f"{root}/topics/topic={INGEST_TOPIC}")
        start(live.message_stream(spark, Transport.files(f"{root}/topics")), f"{root}/out", f"{root}/cp").awaitTermination()
    return root


@pytest.mark.parametrize("cuts", [[], [7, 50, 51]])
def test_retries_are_dropped_within_the_delay(spark, cuts):
    rows = _topic(len(cuts))
    # Ties of time are ordered by partition and offset, so a cut must not part them.
    cuts = [next(i for i in range(c, len(rows)) if rows[i][5] > rows[i - 1][5]) for c in cuts]
    last, want = {}, []
    for key, value, _, partition, offset, at, _ in sorted(rows, key=lambda r: (r[5], r[3], r[4])):
        if (key, value) not in last or at - last[key, value] > timedelta(minutes=60):
            want.append((partition, offset))
        last[key, value] = at
    root = _run(spark, rows, cuts, carried.stream_drop_retries)
    got = spark.read.parquet(f"{root}/out")
    assert sorted((r.partition, r.offset) for r in got.collect()) == sorted(want) and len(want) < len(rows)
    # Only what a retry could still repeat is remembered.
    table = carried.CarriedTable(f"{root}/cp", carried.history.SEEN_DDL)
    recent = sum(rows[-1][5] - at <= timedelta(minutes=60) for at in last.values())
    assert table.after(spark, table.last_batch(spark)).count() == recent < len(last)


@pytest.mark.parametrize("cuts", [[], [3, 40, 41, 90]])
def test_live_sessions_equal_those_of_the_whole_topic(spark, cuts):
    rows = _topic(10 + len(cuts))
    # The last message leaves a session open.
    rows.append((None, ticket(ticket_id="t9", client_id="c0"), INGEST_TOPIC, 0, 999, rows[-1][5], 0))
    want = client_sessions(parse_payloads(spark.createDataFrame(rows, MESSAGE_SCHEMA), keep=("timestamp",)))
    root = _run(spark, rows, cuts, carried.stream_client_sessions)
    closed = spark.read.parquet(f"{root}/out").drop("batch").collect()
    for _ in range(2):
        carried.close_client_sessions(spark, f"{root}/out", f"{root}/cp")
    got = spark.read.parquet(f"{root}/out").select(want.columns).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want.collect())) and 0 < len(closed) < len(got)


def _shuffles(frame) -> int:
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_messages_are_put_in_sessions_without_a_shuffle_of_their_own(spark):
    tickets = parse_payloads(spark.createDataFrame(_topic(1), MESSAGE_SCHEMA), keep=("timestamp",))
    assert _shuffles(sessions.session_sums(tickets)) == 0


def test_remembering_messages_takes_one_shuffle(spark):
    seen = spark.createDataFrame([], history.SEEN_DDL)
    rows = spark.createDataFrame(_topic(1), MESSAGE_SCHEMA)
    assert _shuffles(history.without_retries(rows, seen, F.lit(T0), 60)[1]) == 1
