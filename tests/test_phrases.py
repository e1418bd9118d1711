"""Routing by the phrases in subjects."""

from __future__ import annotations

import random

from ticketlens.operators.enrich import TeamRules
from ticketlens.operators.phrases import phrases_of, route_by_phrases

TICKETS = "partition int, offset long, subject string, type string"
TEAMS = TeamRules((("Tech", "incident", False, 1), ("Care", "question", True, 2), ("Product", "feature_request", False, 3)))
TEAM_OF = {"incident": "Tech", "question": "Care", "feature_request": "Product"}


def _routed(spark, tickets: list, rules: list) -> list:
    rows = spark.createDataFrame([(0, i, *t) for i, t in enumerate(tickets)], TICKETS)
    routed = route_by_phrases(rows, spark.createDataFrame(rules, "phrase string, ticket_type string"), TEAMS)
    return [(r.matches, r.phrase, r.support_team) for r in routed.orderBy("offset").collect()]


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    draw = lambda n: " ".join(rng.choice("ab") * rng.choice([1, 2]) for _ in range(n))
    rules = {draw(rng.choice([1, 2, 3, 5])): rng.choice(list(TEAM_OF)) for _ in range(25)}
    tickets = [(draw(rng.choice([0, 1, 4, 9])), rng.choice([*TEAM_OF, None, "Incident"])) for _ in range(200)]
    want = []
    for subject, kind in tickets:
        places = {p: f" {subject} ".find(f" {p} ") for p in rules if f" {p} " in f" {subject} "}
        best = min(places, key=lambda p: (-len(p.split()), places[p]), default=None)
        want.append((len(places), best, TEAM_OF[rules[best]] if best else TEAM_OF.get(kind, "Care")))
    assert _routed(spark, tickets, list(rules.items())) == want
    # The same when the rules are too many to be sent to every task.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _routed(spark, tickets, list(rules.items())) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_odd_subjects_and_rules(spark):
    tickets = [("Server DOWN, again!", "question"), (None, "incident"), ("", None), ("?! 12", "feature_request"), ("x " * 5000 + "server down", None)]
    rules = [("server-down", "question"), ("Server   down", "incident"), ("server down", "question"), ("!", "incident"), (None, "incident")]
    assert _routed(spark, tickets, rules) == [(1, "server down", "Tech"), (0, None, "Tech"), (0, None, "Care"), (0, None, "Product"), (1, "server down", "Tech")]
    assert _routed(spark, tickets[:1], []) == [(0, None, "Care")]
    assert _routed(spark, [], rules) == []


def test_repeated_rows_each_get_a_row(spark):
    rows = spark.createDataFrame([(0, 7, "a b", None)] * 3, TICKETS)
    rules = spark.createDataFrame([("a b", "incident")], "phrase string, ticket_type string")
    assert [tuple(r) for r in route_by_phrases(rows, rules, TEAMS).collect()] == [(0, 7, 1, "a b", "Tech")] * 3


def test_phrases_are_listed_by_size_and_place(spark):
    frame = spark.createDataFrame([("b a b a",), (None,)], "subject string")
    assert [r[0] for r in frame.select(phrases_of(frame.subject, [3, 2])).collect()] == [["b a b", "a b a", "b a", "a b"], []]


def test_messages_are_grouped_without_a_sort(spark):
    """A sort would hold all rows of a task in memory."""
    rows = spark.createDataFrame([(0, 1, "a b", None)], TICKETS)
    routed = route_by_phrases(rows, spark.createDataFrame([("a b", "incident")], "phrase string, ticket_type string"), TEAMS)
    plan = routed._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
