"""Frequent sequences of ticket types."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

from message_rows import T0

from ticketlens.operators.history import type_lists
from ticketlens.operators.paths import frequent_paths

LISTS = "ticket_id string, types array<string>"


def _plainly(lists: list, min_percent: int) -> dict:
    counted = [types for types in lists if len(types) > 1]
    follow = Counter(path for types in counted for path in {p for n in range(2, len(types) + 1) for p in combinations(types, n)})
    return {path: n for path, n in follow.items() if n * 100 >= min_percent * len(counted)}


def test_paths_equal_a_search_over_all_sequences(spark):
    rng = random.Random(6)
    lists = [[rng.choice(["incident", "question", "", "=x", None]) for _ in range(rng.choice([1, 2, 2, 3, 12 if i < 3 else 4]))] for i in range(100)]
    frame = spark.createDataFrame([(str(i), t) for i, t in enumerate(lists)], LISTS)
    for percent in (5, 7, 20, 100):
        got = {tuple(r.path): r.tickets for r in frequent_paths(frame, percent).collect()}
        assert got == _plainly(lists, percent)


def test_without_moved_tickets_there_are_no_paths(spark):
    assert frequent_paths(spark.createDataFrame([("a", ["question"])], LISTS)).collect() == []
    assert frequent_paths(spark.createDataFrame([], LISTS)).collect() == []


def test_types_are_listed_in_order_without_neighbouring_repeats(spark):
    types = ["incident", "incident", None, None, "question", "incident"]
    rows = [("client_tickets", 0, i, T0 + timedelta(seconds=i), "a", t, None) for i, t in enumerate(types)]
    rows += [("client_tickets", 1, 0, T0, "b", None, None), ("client_tickets", 1, 1, T0, None, "question", None)]
    frame = spark.createDataFrame(rows[::-1], "topic string, partition int, offset long, timestamp timestamp, ticket_id string, type string, priority string")
    assert {r.ticket_id: r.types for r in type_lists(frame).collect()} == {"a": ["incident", None, "question", "incident"], "b": [None]}
