"""Snapshot bounds, reader lag and the SQL statements checked against DuckDB."""

from __future__ import annotations

import json
from datetime import datetime

import duckdb
import pytest
from message_rows import messages

from ticketlens import jobs
from ticketlens.functions.text import TOPIC_FOR_TEAM_SQL
from ticketlens.model import CONSUMER_OFFSETS_SCHEMA
from ticketlens.operators import offsets
from ticketlens.operators.history import DEDUPE_MESSAGES_SQL
from ticketlens.operators.offsets import CONSUMER_LAG_SQL, SNAPSHOT_BOUNDS_SQL
from ticketlens.operators.reports import TOTAL_TICKETS_SQL
from ticketlens.sources.topics import Transport, partition_ends


@pytest.mark.parametrize("block", [offsets.BLOCK, 3])
def test_lag_covers_missing_expired_and_caught_up_positions(spark, monkeypatch, block):
    # Blocks of three offsets put positions and messages into different blocks.
    monkeypatch.setattr(offsets, "BLOCK", block)
    msgs = messages(spark, ["{}"] * 6, partitions=[0, 0, 0, 1, 1, 1])
    # Offsets 100-102 in partition 0 and 103-105 in partition 1.
    at = datetime(2026, 3, 3)
    committed = spark.createDataFrame(
        [
            ("g1", "client_tickets", 0, 101, at, None),
            ("g1", "client_tickets", 1, 106, at, None),
            ("g2", "client_tickets", 0, 5, at, "old"),
            ("g2", "client_tickets", 9, 1, at, None),
            ("g1", "another_topic", 0, 900, at, None),
        ],
        CONSUMER_OFFSETS_SCHEMA,
    )
    got = {(r.group_id, r.partition): (r.committed_offset, r.end_offset, r.pending) for r in offsets.consumer_lag(msgs, committed).collect()}
    assert got == {
        ("g1", 0): (101, 103, 2),
        ("g1", 1): (106, 106, 0),
        ("g2", 0): (5, 103, 3),
        ("g2", 1): (None, 106, 3),
    }


ORACLE = {
    "total_tickets": (TOTAL_TICKETS_SQL, jobs.total_tickets),
    "topic_snapshot_bounds": (SNAPSHOT_BOUNDS_SQL, jobs.topic_snapshot_bounds),
    "topic_for_team": (TOPIC_FOR_TEAM_SQL, jobs.topic_for_team),
    "dedupe_ticket_messages": (DEDUPE_MESSAGES_SQL, jobs.dedupe_ticket_messages),
    "consumer_lag": (CONSUMER_LAG_SQL, jobs.consumer_lag),
}


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_queries_match_their_sql_in_duckdb(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    sql, query = ORACLE[name]
    con = duckdb.connect()
    for table in ("ticket_messages", "consumer_offsets", "support_teams", "priority_levels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected_df = con.execute(sql).fetchdf()
    got = query(spark, folder).toPandas()
    cols = list(got.columns)
    assert sorted(expected_df.columns) == sorted(cols)

    def norm(df):
        rows = df[cols].astype(object).where(df[cols].notna(), None).itertuples(index=False)
        return sorted((tuple(row) for row in rows), key=repr)

    assert norm(expected_df) == norm(got)


def test_partition_skew_against_the_mean(spark):
    msgs = messages(spark, ["ab"] * 3 + [None], partitions=[0, 0, 0, 1])
    got = {r.partition: (r.messages, r.payload_bytes, r.messages_vs_mean, r.bytes_vs_mean) for r in offsets.partition_skew(msgs).collect()}
    assert got == {0: (3, 6, 1.5, 2.0), 1: (1, 0, 0.5, 0.0)}


def test_kafka_transport_options():
    kafka = Transport.kafka("broker:9092", **{"kafka.security.protocol": "SSL"})
    opts = kafka.kafka_read_options("client_tickets")
    assert opts["subscribe"] == "client_tickets" and opts["startingOffsets"] == "earliest" and opts["endingOffsets"] == "latest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092" and opts["kafka.security.protocol"] == "SSL"
    assert kafka.kafka_write_options() == {"kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SSL"}


def test_unread_by_gives_what_one_group_read_and_the_other_did_not(spark):
    rows = messages(spark, ["x"] * 12, partitions=[i % 3 for i in range(12)])
    positions = [("router", 0, 103), ("reader", 0, 109), ("router", 1, 5), ("reader", 1, 104), ("router", 2, 111), ("reader", 2, 105)]
    committed = spark.createDataFrame([(g, "client_tickets", p, o) for g, p, o in positions] + [("router", "other", 0, 900)], "group_id string, topic string, partition int, committed_offset long")
    got = offsets.unread_by(rows, committed, "router", "reader")
    assert got.columns == rows.columns
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(0, 103), (0, 106), (1, 101)]


def test_kafka_reads_only_the_asked_offsets():
    options = Transport.kafka("broker:9092").kafka_range_options("t", {3: (10, 20), 0: (5, 9)})
    assert "subscribe" not in options and json.loads(options["assign"]) == {"t": [0, 3]}
    assert json.loads(options["startingOffsets"]) == {"t": {"0": 5, "3": 10}}
    assert json.loads(options["endingOffsets"]) == {"t": {"0": 9, "3": 20}}


def test_partition_ends_come_from_the_broker():
    """The consumer is a stand-in for Kafka's, with the calls that are used."""

    class Partition(tuple):
        partition = lambda self: self[1]

    class List(list):
        add = list.append

    class Consumer:
        partitionsFor = lambda self, topic: [Partition((topic, p)) for p in (0, 1, 2)]
        beginningOffsets = lambda self, asked: {p: 100 for p in asked}
        endOffsets = lambda self, asked: {p: 100 + 5 * p[1] for p in asked}

    assert partition_ends(Consumer(), "t", lambda t, p: Partition((t, p)), List) == [(1, 100, 104, None), (2, 100, 109, None)]
