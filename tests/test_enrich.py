"""Team assignment, priority levels and the filtered views."""

from __future__ import annotations

import pytest
from message_rows import messages, rows_by, ticket

from ticketlens.operators.enrich import (
    PriorityLevels,
    TeamRules,
    enrich,
    misrouted,
    team_queue,
    triage_view,
    with_priority,
    with_type,
)

TYPES = ["incident", "feature_request", "question", "Incident", " incident", "billing", None, "1"]
PRIORITIES = ["high", "medium", "low", "HIGH", " low", "urgent", None, "3"]


def _enriched(spark):
    payloads = [ticket(ticket_id=f"t{i}", type=t, priority=p) for i, (t, p) in enumerate(zip(TYPES, PRIORITIES))]
    payloads.append("garbage")
    return enrich(messages(spark, payloads), TeamRules(), PriorityLevels())


def test_team_and_level_match_exactly(spark):
    got = rows_by(_enriched(spark), "offset")
    teams = [got[100 + i]["support_team"] for i in range(len(TYPES) + 1)]
    assert teams == [
        "Équipe Incident",
        "Équipe Produit",
        "Équipe Support Général",
        "Équipe Support Général",
        "Équipe Support Général",
        "Équipe Support Général",
        "Équipe Support Général",
        "Équipe Support Général",
        "Équipe Support Général",
    ]
    levels = [got[100 + i]["priority_level"] for i in range(len(PRIORITIES) + 1)]
    assert levels == [3, 2, 1, 1, 1, 1, 1, 1, 1]


def test_rules_read_from_tables(spark):
    teams = spark.createDataFrame(
        [("B team", "bug", False, 2), ("A team", "ask", True, 1)],
        "support_team string, ticket_type string, is_default boolean, position int",
    )
    rules = TeamRules.from_table(teams)
    assert rules.labels == ["A team", "B team"] and rules.default_team == "A team"
    no_default = teams.where("ticket_type = 'bug'")
    with pytest.raises(ValueError):
        TeamRules.from_table(no_default)


def test_views_filter_exactly(spark):
    enriched = _enriched(spark)
    assert [r.offset for r in with_priority(enriched, "high").collect()] == [100]
    assert [r.offset for r in with_type(enriched, "incident").collect()] == [100]
    queues = [team_queue(enriched, t).count() for t in TeamRules().labels]
    assert sum(queues) == enriched.count()
    assert team_queue(enriched, "équipe incident").count() == 0
    assert triage_view(enriched).columns == ["partition", "offset", "ticket_id", "type", "priority", "support_team", "subject"]


def test_misrouted_finds_case_and_edge_spaces_only(spark):
    rows = [ticket(type=" Incident\n", priority="low"), ticket(type="incident", priority="HIGH"), ticket(type="QUESTION", priority=" low"), ticket(type="billing", priority="urgent"), None]
    rules, levels = TeamRules(), PriorityLevels()
    got = rows_by(misrouted(enrich(messages(spark, rows), rules, levels), rules, levels), "offset")
    assert {k: (r["type"], r["right_team"], r["right_level"]) for k, r in got.items()} == {
        100: (" Incident\n", "Équipe Incident", 1),
        101: ("incident", "Équipe Incident", 3),
    }
