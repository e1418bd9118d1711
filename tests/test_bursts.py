"""Bursts of tickets per team and subject word."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from ticketlens.operators.bursts import burst_runs, ticket_bursts

ENRICHED = "support_team string, subject string, timestamp timestamp"
DAY = datetime(2026, 3, 2)


def _by_trying_all(counts: list[int], days: int) -> list[tuple[int, int, int, float]]:
    """The best set of runs among all sets: hour by hour, over the best sets for the hours before."""
    usual = [sum(counts[h::24]) / days for h in range(24)]
    gains = [x * math.log(3) - 2 * usual[h % 24] for h, x in enumerate(counts)]
    cost = math.log(24 * days)
    best = [(0.0, 0, ())]
    for end in range(len(counts)):
        sets = [best[end]]
        for start in range(end + 1):
            value, hours, runs = best[start]
            sets.append((value + sum(gains[start : end + 1]) - cost, hours - (end + 1 - start), (*runs, (start, end))))
        best.append(max(sets, key=lambda s: (round(s[0], 9), s[1])))
    return [(s, e, sum(counts[s : e + 1]), sum(gains[s : e + 1])) for s, e in best[-1][2]]


def test_bursts_equal_a_search_over_all_sets_of_runs():
    rng = random.Random(3)
    found = 0
    for case in range(100):
        days = rng.choice([1, 2, 4])
        counts = [rng.choice([0, 0, 0, 1, 2]) for _ in range(24 * days)]
        for _ in range(case % 4):
            at = rng.randrange(len(counts))
            counts[at : at + 3] = [c + rng.randrange(12) for c in counts[at : at + 3]]
        hours = [h for h, c in enumerate(counts) if c]
        got = burst_runs(hours, [counts[h] for h in hours], days)
        want = _by_trying_all(counts, days)
        assert [g[:3] for g in got] == [w[:3] for w in want]
        assert all(math.isclose(g[3], w[3], abs_tol=1e-9) for g, w in zip(got, want))
        found += len(got)
    assert found > 30


def test_an_outage_is_found_for_its_team_and_word_alone(spark):
    quiet = [("A", "mail slow", DAY + timedelta(hours=h)) for h in range(24 * 7)] + [("B", None, DAY + timedelta(hours=h)) for h in range(24 * 7)]
    outage = [("A", "VPN, vpn down!", DAY + timedelta(days=3, hours=5, minutes=m)) for m in range(0, 110, 2)]
    rows = spark.createDataFrame(quiet + outage + [("A", "vpn", None)], ENRICHED)
    got = {(r.support_team, r.word): (r.burst_start, r.burst_end, r.messages) for r in ticket_bursts(rows).collect()}
    start, end = DAY + timedelta(days=3, hours=5), DAY + timedelta(days=3, hours=7)
    assert got == {("A", ""): (start, end, 57), ("A", "vpn"): (start, end, 55), ("A", "down"): (start, end, 55)}


def test_an_empty_topic_has_no_bursts(spark):
    assert ticket_bursts(spark.createDataFrame([], ENRICHED)).collect() == []
