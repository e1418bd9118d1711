"""Ticket versions, the state table, retries and id counts."""

from __future__ import annotations

from datetime import timedelta

from message_rows import T0, messages, rows_by, ticket
from pyspark.sql import functions as F

from ticketlens.model import MESSAGE_SCHEMA
from ticketlens.operators import history
from ticketlens.operators.enrich import PriorityLevels, TeamRules, enrich
from ticketlens.operators.messages import parse_payloads
from ticketlens.plans import state as state_module
from ticketlens.plans.state import TicketStateTable
from ticketlens.session import run_dir

V1 = ticket(ticket_id="t1", type="question", priority="low")
V2 = ticket(ticket_id="t1", type="incident", priority="high")
PAYLOADS = [V1, V1, V2, ticket(ticket_id="t2", type="question"), ticket(ticket_id="T1"), "junk", ticket(type="incident")]


def _enriched(df):
    return enrich(df, TeamRules(), PriorityLevels(), keep=("timestamp",))


def test_history_numbers_versions_and_flags_changes(spark):
    got = rows_by(history.ticket_history(parse_payloads(messages(spark, PAYLOADS), keep=("timestamp",))), "offset")
    assert sorted(got) == [100, 101, 102, 103, 104]
    assert [(got[o]["version"], got[o]["changed"]) for o in (100, 101, 102)] == [(1, False), (2, False), (3, True)]
    assert got[104]["ticket_id"] == "T1" and got[104]["version"] == 1


def test_latest_versions_keep_one_row_per_id(spark):
    got = rows_by(history.latest_versions(_enriched(messages(spark, PAYLOADS))), "ticket_id")
    assert sorted(got) == ["T1", "t1", "t2"]
    assert (got["t1"]["offset"], got["t1"]["type"], got["t1"]["versions"]) == (102, "incident", 3)
    assert got["t1"]["support_team"] == "Équipe Incident" and got["t1"]["priority_level"] == 3


def test_latest_version_is_by_timestamp_then_offset(spark):
    # The later offset carries the earlier timestamp, so the first message is the latest.
    rows = [
        (None, V2, "client_tickets", 0, 5, T0 + timedelta(seconds=10), 0),
        (None, V1, "client_tickets", 0, 6, T0, 0),
        (None, V1, "client_tickets", 1, 6, T0, 0),
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = history.latest_versions(_enriched(df)).first()
    assert (got.partition, got.offset, got.type) == (0, 5, "incident")


def test_state_table_merges_idempotently_and_only_forward(spark):
    state = TicketStateTable(run_dir(spark, "state-test"))
    first = messages(spark, PAYLOADS[:2])
    state.merge(_enriched(first))
    assert rows_by(state.current(spark), "ticket_id")["t1"]["versions"] == 2
    everything = _enriched(messages(spark, PAYLOADS))
    v = state.merge(everything)
    assert state.merge(everything) == v
    current = rows_by(state.current(spark), "ticket_id")
    expected = rows_by(history.latest_versions(everything), "ticket_id")
    assert current == expected
    # An older version arriving later never replaces the current row.
    late = spark.createDataFrame([(None, V1, "client_tickets", 0, 500, T0 - timedelta(days=1), 0)], MESSAGE_SCHEMA)
    state.merge(_enriched(late))
    after = rows_by(state.current(spark), "ticket_id")["t1"]
    assert (after["offset"], after["type"], after["versions"]) == (102, "incident", 4)


def test_dedupe_groups_identical_key_and_bytes(spark):
    df = messages(spark, [V1, V1, V1, None, None, V2], keys=[None, None, b"k", None, None, None])
    got = rows_by(history.dedupe_messages(df), "offset")
    assert {o: r["copies"] for o, r in got.items()} == {100: 2, 102: 1, 103: 2, 105: 1}


def test_duplicate_ids_and_distinct_counts(spark):
    tickets = parse_payloads(messages(spark, PAYLOADS), keep=("value",))
    dups = rows_by(history.duplicate_ticket_ids(tickets), "ticket_id")
    assert {k: (r["messages"], r["distinct_payloads"]) for k, r in dups.items()} == {"t1": (3, 2)}
    row = history.distinct_ticket_count(tickets).first()
    assert tuple(row) == (7, 3, 2)


def test_approximate_distinct_stays_within_two_percent(spark, data_dir):
    from ticketlens import jobs

    for sf in ("sf0.01", "sf0.1"):
        exact = jobs.distinct_ticket_count(spark, f"{data_dir}/{sf}").first().distinct_ticket_ids
        approx = jobs.approx_distinct_tickets(spark, f"{data_dir}/{sf}").first().distinct_ticket_ids
        assert abs(approx - exact) <= 0.02 * exact


def test_unknown_values_profile(spark):
    from ticketlens.operators.quality import quarantine, unknown_category_values

    tickets = parse_payloads(messages(spark, PAYLOADS + [ticket(type="Incident", priority=" low")]))
    got = {(r.field, r.value): r.messages for r in unknown_category_values(tickets, ["incident", "question", "feature_request"], ["high", "medium", "low"]).collect()}
    assert got == {("type", None): 2, ("type", "Incident"): 1, ("priority", None): 4, ("priority", " low"): 1}
    bad = messages(spark, [None, "", "junk", "{}", '{"Type": "x"}', V1])
    reasons = {r.offset: r.reason for r in quarantine(bad).collect()}
    assert reasons == {100: "null_payload", 101: "empty_payload", 102: "no_ticket_fields", 103: "no_ticket_fields", 104: "no_ticket_fields"}


def test_history_of_a_hot_ticket_matches_brute_force(spark):
    import random
    from datetime import datetime, timedelta

    rng = random.Random(5)
    t0 = datetime(2026, 3, 2)
    rows = []
    for i in range(3000):
        # One ticket carries about 40% of the messages, so it spans several sorted partitions.
        tid = "HOT" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"t{rng.randint(0, 200)}")
        rows.append((rng.randint(0, 3), i, tid, t0 + timedelta(seconds=rng.randint(0, 900)), rng.choice(["a", "b", None]), rng.choice(["x", None])))
    df = spark.createDataFrame(rows, "partition int, offset long, ticket_id string, timestamp timestamp, type string, priority string")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {(r.partition, r.offset): (r.version, r.changed) for r in history.ticket_history(df.repartition(5)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    expected = {}
    by_id = {}
    for r in rows:
        if r[2] is not None:
            by_id.setdefault(r[2], []).append(r)
    for versions in by_id.values():
        versions.sort(key=lambda r: (r[3], r[1], r[0]))
        for n, r in enumerate(versions):
            prev = versions[n - 1] if n else None
            expected[(r[0], r[1])] = (n + 1, prev is not None and (prev[4], prev[5]) != (r[4], r[5]))
    assert got == expected


def test_escalations_follow_priority_levels(spark):
    payloads = [
        ticket(ticket_id="t1", priority="low"),
        ticket(ticket_id="t1", priority="high"),
        ticket(ticket_id="t1", priority="medium"),
        ticket(ticket_id="t2", priority="HIGH"),
        ticket(ticket_id="t2", priority="medium"),
    ]
    versions = history.ticket_versions(parse_payloads(messages(spark, payloads), keep=("timestamp",)))
    got = [(r.offset, r.from_priority, r.to_priority, r.from_level, r.to_level) for r in history.escalations(versions, PriorityLevels().level_of).collect()]
    assert sorted(got) == [(101, "low", "high", 1, 3), (104, "HIGH", "medium", 1, 2)]


def test_state_survives_a_merge_that_stopped_before_its_marks(spark, tmp_path, monkeypatch):
    batch = _enriched(messages(spark, [ticket(ticket_id=f"T{i}", type="incident") for i in range(5)]))
    state = TicketStateTable(str(tmp_path / "state"))
    marks = state.marks_path
    state.marks_path = str(tmp_path / "lost-marks")
    state.merge(batch)
    state.marks_path = marks
    state.merge(batch)
    assert state.current(spark).count() == 5


def test_stream_batches_may_arrive_out_of_offset_order(spark, tmp_path):
    batch = _enriched(messages(spark, [ticket(ticket_id=f"T{i}", type="incident") for i in range(6)]))
    state = TicketStateTable(str(tmp_path / "state"))
    state.merge(batch.where("offset >= 103"), batch_id=0)
    state.merge(batch.where("offset < 103"), batch_id=1)
    state.merge(batch.where("offset < 103"), batch_id=1)
    assert {r.versions for r in state.current(spark).collect()} == {1} and state.current(spark).count() == 6


def test_reopened_lists_returns_over_both_topics(spark):
    types = {"a": ["incident", "incident", "question", "incident"], "b": [None, "question", None, "question"], "c": ["question", "incident"]}
    payloads = [(k, t) for k, ts in types.items() for t in ts]
    rows = messages(spark, [ticket(ticket_id=k, type=t) for k, t in payloads] + [ticket(type="incident"), None])
    later = messages(spark, [ticket(ticket_id="c", type="question")]).withColumn("timestamp", F.lit(T0 + timedelta(hours=1))).withColumn("topic", F.lit("updates"))
    got = rows_by(history.reopened(parse_payloads(rows.union(later), keep=("timestamp", "topic"))), "ticket_id")
    assert {k: (r["types"], r["returns"]) for k, r in got.items()} == {
        "a": (["incident", "question", "incident"], 1),
        "b": ([None, "question", None, "question"], 2),
        "c": (["question", "incident", "question"], 1),
    }
    assert got["a"]["last_returned_at"] == T0 + timedelta(seconds=3)
    assert got["c"]["last_returned_at"] == T0 + timedelta(hours=1)


def test_merges_rewrite_only_touched_buckets_and_clean_up(spark, tmp_path):
    state = TicketStateTable(str(tmp_path / "state"), buckets=8)
    rows = [ticket(ticket_id=f"t{i}", type="question") for i in range(40)]
    state.merge(_enriched(messages(spark, rows)))
    first = state.manifest(spark)
    assert set(first.folders) == set(range(8)) and first.marks == {0: 140}
    batch = _enriched(messages(spark, [*rows, ticket(ticket_id="t3", type="incident"), "no ticket"]))
    state.merge(batch)
    second = state.manifest(spark)
    moved = [b for b in range(8) if second.folders[b] != first.folders[b]]
    assert len(moved) == 1 and second.marks == {0: 142}
    there = lambda folder: (tmp_path / "state" / folder).exists()
    # Readers of the state before may still read its folders; the merge after removes them.
    assert there(first.folders[moved[0]]) and not list((tmp_path / "state").glob("staging*"))
    state.merge(_enriched(messages(spark, [*rows, None, None, ticket(ticket_id="t3", type="billing")])))
    assert not there(first.folders[moved[0]]) and there(second.folders[moved[0]])
    # Another object, as after a restart, keeps the number of buckets and goes on from the manifest.
    again = TicketStateTable(str(tmp_path / "state"))
    assert again.merge(batch) == 3 and again.manifest(spark).buckets == 8
    found = rows_by(again.current(spark), "ticket_id")
    assert len(found) == 40 and (found["t3"]["type"], found["t3"]["versions"]) == ("billing", 3)


def test_micro_batches_write_only_their_own_messages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state_module, "LAYERS", 3)
    state = TicketStateTable(str(tmp_path / "state"))
    rows = [ticket(ticket_id=f"t{i % 17}", type=f"type{i}") for i in range(20)]
    everything = _enriched(messages(spark, rows))
    written, known = [], set()
    for i in range(10):
        state.merge(everything.where(f"offset % 10 = {i}"), batch_id=i)
        files = {str(f) for f in (tmp_path / "state").rglob("*.parquet") if "marks" not in str(f)}
        new = sorted(files - known)
        written.append(spark.read.parquet(*new).count())
        known |= files
    # Each third micro-batch puts three layers together, the ninth also three of those.
    assert written[0] == written[1] == written[3] == written[9] == 2 and sum(written) < 20 * 4
    want = rows_by(history.latest_versions(everything), "ticket_id")
    assert rows_by(state.current(spark), "ticket_id") == want
    # A merge without a micro-batch takes the layers in.
    later = spark.createDataFrame([(None, ticket(ticket_id="t0"), "client_tickets", 0, 500, T0 + timedelta(days=1), 0)], MESSAGE_SCHEMA)
    state.merge(_enriched(later))
    got = rows_by(state.current(spark), "ticket_id")
    assert (got["t0"]["offset"], got["t0"]["versions"]) == (500, want["t0"]["versions"] + 1) and len(got) == 17
    assert not state.manifest(spark).layer_folders
