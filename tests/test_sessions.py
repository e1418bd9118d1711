"""Client sessions against a plain loop over each client's messages."""

from __future__ import annotations

import random
from datetime import timedelta

from message_rows import T0

from ticketlens.operators.sessions import client_sessions

DDL = "client_id string, ticket_id string, priority string, timestamp timestamp"


def _by_hand(rows: list[tuple], gap: timedelta) -> list[tuple]:
    found = []
    for client in {r[0] for r in rows if r[0] is not None}:
        groups: list[list[tuple]] = []
        for row in sorted((r for r in rows if r[0] == client), key=lambda r: r[3]):
            if groups and row[3] - groups[-1][-1][3] <= gap:
                groups[-1].append(row)
            else:
                groups.append([row])
        found += [
            (client, g[0][3], g[-1][3], len(g), len({r[1] for r in g} - {None}), sum(r[2] == "high" for r in g)) for g in groups
        ]
    return sorted(found)


def test_sessions_match_a_plain_loop(spark):
    draw = random.Random(5)
    rows = [
        (draw.choice(["a", "a", "b", "", None]), draw.choice(["1", "2", "3", None]), draw.choice(["high", "High", None]), T0 + timedelta(minutes=draw.randrange(3000)))
        for _ in range(400)
    ]
    rows += [("edge", "1", "high", T0), ("edge", "1", "high", T0 + timedelta(minutes=30)), ("edge", "1", "high", T0 + timedelta(minutes=60, microseconds=1))]
    got = sorted(tuple(r) for r in client_sessions(spark.createDataFrame(rows, DDL)).collect())
    assert got == _by_hand(rows, timedelta(minutes=30))


def test_no_messages_give_no_sessions(spark):
    assert client_sessions(spark.createDataFrame([], DDL)).collect() == []
