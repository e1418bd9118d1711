"""Rolling profiles from stored daily summaries, against exact figures."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from message_rows import T0, rows_by

from ticketlens.operators import profile
from ticketlens.session import run_dir

ROWS = "ticket_id string, client_id string, created_at string, timestamp timestamp"


def _tickets(seed: int, days: tuple[int, ...], n: int) -> list[tuple]:
    """Messages on the given days, some without an id or with a creation time that doesn't count."""
    rng = random.Random(seed)
    odd = [None, "", "2026-13-40T00:00:00", "2026-03-02 09:00:00", "2026-03-02T09:00:00Z", "1772445600000"]
    rows = []
    for i in range(n):
        at = T0 + timedelta(days=rng.choice(days), seconds=rng.randrange(50_000))
        created = (at - timedelta(seconds=rng.randrange(-100, 5000), microseconds=rng.choice([0, 7]))).isoformat()
        rows.append((rng.choice([None, f"t{i // 2}"]), f"c{i % 40}", rng.choice([created] * 5 + odd), at))
    return rows


def _check(found: dict, rows: list[tuple], days: int) -> None:
    assert set(found) == {r[3].date() for r in rows}
    for day, got in found.items():
        inside = [r for r in rows if day - timedelta(days=days) < r[3].date() <= day]
        assert got["messages"] == len(inside)
        for column, i in (("tickets", 0), ("clients", 1)):
            exact = len({r[i] for r in inside} - {None})
            assert abs(got[column] - exact) <= 0.05 * exact
        delays = sorted((r[3] - creation_time(r[2])).total_seconds() for r in inside if creation_time(r[2]))
        for share, quantile in ((0.5, got["delay_p50"]), (0.95, got["delay_p95"])):
            assert sum(d < quantile for d in delays) <= (share + 0.02) * len(delays)
            assert sum(d <= quantile for d in delays) >= (share - 0.02) * len(delays)


def creation_time(text: str | None):
    """A creation time that counts, else None."""
    try:
        return datetime.fromisoformat(text) if text and text[10:11] == "T" and len(text) in (19, 26) else None
    except ValueError:
        return None


def test_ranges_of_days_match_exact_figures_and_grow_by_day(spark):
    path = f"{run_dir(spark, 'profile')}/summaries"
    first, late = _tickets(1, (0, 1, 4, 9), 6000), _tickets(2, (4,), 800)
    profile.add_to_summaries(spark.createDataFrame(first, ROWS).repartition(4), path)
    for days in (1, 3, 7):
        _check(rows_by(profile.rolling_profile(profile.read_summaries(spark, path), days), "day"), first, days)
    files = lambda: {(d, f) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if "day=" in d and f.endswith(".parquet")}
    before = files()
    profile.add_to_summaries(spark.createDataFrame(late, ROWS), path)
    assert {d.rpartition("=")[2] for d, _ in before ^ files()} == {"2026-03-06"}
    stored = profile.read_summaries(spark, path)
    assert stored.count() == 4
    _check(rows_by(profile.rolling_profile(stored, 7), "day"), first + late, 7)


def test_days_without_a_creation_time(spark):
    rows = spark.createDataFrame([(None, None, "yesterday", T0)], ROWS)
    (only,) = profile.rolling_profile(profile.daily_summaries(rows)).collect()
    assert tuple(only)[1:] == (1, 0, 0, None, None)
    assert profile.rolling_profile(profile.daily_summaries(rows.limit(0))).count() == 0
