"""Creation times, delays, hourly volume and client volume."""

from __future__ import annotations

from datetime import datetime

from message_rows import messages, rows_by, ticket

from ticketlens import jobs
from ticketlens.operators import timing
from ticketlens.operators.enrich import PriorityLevels, TeamRules, enrich
from ticketlens.operators.messages import parse_payloads

SPELLINGS = [
    ("2026-03-02T09:00:00.123456", datetime(2026, 3, 2, 9, 0, 0, 123456)),
    ("2026-03-02T09:00:00", datetime(2026, 3, 2, 9, 0, 0)),
    ("2026-03-02 09:00:00", datetime(2026, 3, 2, 9, 0, 0)),
    ("2026-03-02T09:00:00.500Z", datetime(2026, 3, 2, 9, 0, 0, 500000)),
    ("2026-03-02T10:00:00+01:00", datetime(2026, 3, 2, 9, 0, 0)),
    ("1772442000000", datetime(2026, 3, 2, 9, 0, 0)),
    ("02/03/2026 09:00", datetime(2026, 3, 2, 9, 0, 0)),
    ("yesterday", None),
    (None, None),
]


def test_created_at_spellings(spark):
    df = messages(spark, [ticket(ticket_id=f"t{i}", created_at=s) for i, (s, _) in enumerate(SPELLINGS)])
    got = rows_by(timing.creation_delays(parse_payloads(df, keep=("timestamp",))), "offset")
    assert [got[100 + i]["created_ts"] for i in range(len(SPELLINGS))] == [want for _, want in SPELLINGS]
    # Messages are appended from 2026-03-02 09:00:00, one second apart.
    assert got[101]["delay_seconds"] == 1 and got[108]["delay_seconds"] is None


def test_late_and_future_tickets(spark):
    df = messages(spark, [ticket(created_at="2026-03-01T09:00:00"), ticket(created_at="2026-03-02T09:00:00"), ticket(created_at="2026-03-03T09:00:00")])
    got = {r.offset: r.lateness for r in timing.late_tickets(timing.creation_delays(parse_payloads(df, keep=("timestamp",)))).collect()}
    assert got == {100: "late", 102: "future"}


def test_hourly_volume_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    enriched = jobs.Inputs(spark, folder).enriched(keep=("timestamp",))
    expected = {}
    for r in enriched.select("timestamp", "support_team", "priority").collect():
        k = (r.timestamp.replace(minute=0, second=0, microsecond=0), r.support_team)
        n, h = expected.get(k, (0, 0))
        expected[k] = (n + 1, h + (r.priority == "high"))
    got = {(r.hour, r.support_team): (r.messages, r.high_priority) for r in jobs.hourly_ticket_volume(spark, folder).collect()}
    assert got == expected


def test_client_volume_shares(spark):
    df = messages(spark, [ticket(client_id="a")] * 3 + [ticket(client_id="b"), "junk"])
    got = {r.client_id: (r.messages, r.share_percent) for r in timing.client_volume(parse_payloads(df)).collect()}
    assert got == {"a": (3, 60.0), "b": (1, 20.0), None: (1, 20.0)}


def test_hourly_volume_keeps_teams(spark):
    df = messages(spark, [ticket(type="incident", priority="high"), ticket(type="question")])
    rows = timing.hourly_volume(enrich(df, TeamRules(), PriorityLevels(), keep=("timestamp",))).collect()
    assert sorted((r.support_team, r.messages, r.high_priority) for r in rows) == [
        ("Équipe Incident", 1, 1),
        ("Équipe Support Général", 1, 0),
    ]
