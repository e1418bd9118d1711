"""Ticket types suggested from subjects."""

from __future__ import annotations

from message_rows import T0

from ticketlens.operators.suggest import agreed_types, suggest_types

TYPES = ["incident", "question", "feature_request"]
TICKETS = "partition int, offset long, ticket_id string, subject string, type string"
UPDATES = "partition int, offset long, ticket_id string, type string, timestamp timestamp"


def _suggested(spark, tickets: list[tuple], updates: list[tuple]) -> dict:
    tickets = spark.createDataFrame([(0, i, *t) for i, t in enumerate(tickets)], TICKETS)
    updates = spark.createDataFrame([(0, i, *u, T0) for i, u in enumerate(updates)], UPDATES)
    return {r.offset: r.suggested_type for r in suggest_types(tickets, updates, TYPES).collect()}


def test_the_latest_known_type_is_agreed(spark):
    updates = [("a", "question"), ("a", "incident"), ("b", "incident"), ("b", "billing"), (None, "incident"), ("c", None)]
    rows = spark.createDataFrame([(0, i, *u, T0) for i, u in enumerate(updates)], UPDATES)
    assert [tuple(r) for r in agreed_types(rows, TYPES).collect()] == [("a", "incident")]


def test_subjects_decide_and_odd_subjects_get_a_type(spark):
    subjects = {"incident": "Server down again", "question": "Как сменить пароль?", "feature_request": "Please add dark mode"}
    tickets = [(f"{t}{i}", f"{s} {i}", None) for t, s in subjects.items() for i in range(6)]
    updates = [(ticket_id, ticket_id[:-1]) for ticket_id, _, _ in tickets]
    new = [("n1", "the server is DOWN", "Incident"), ("n2", "пароль", None), ("n3", "dark mode", ""), (None, None, None), ("n5", "", None), ("n6", "?! " * 5000, None)]
    got = _suggested(spark, tickets + new, updates)
    assert [got[i] for i in range(18)] == [t for t in subjects for _ in range(6)]
    assert [got[18], got[19], got[20]] == ["incident", "question", "feature_request"]
    assert got[21] == got[22] and set(got.values()) <= set(TYPES) and len(got) == 24


def test_subjects_that_tell_nothing_get_the_commonest_type(spark):
    tickets = [(str(i), "same text", None) for i in range(5)]
    got = _suggested(spark, tickets, [(str(i), "question" if i < 3 else "incident") for i in range(5)])
    assert set(got.values()) == {"question"}


def test_without_agreed_types_any_type_is_given(spark):
    assert _suggested(spark, [("a", "x", None)], [])[0] in TYPES
    assert _suggested(spark, [], []) == {}
