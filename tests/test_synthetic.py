"""The seeded ticket generator."""

from __future__ import annotations

import duckdb

from ticketlens.sources.synthetic import PRIORITIES, TYPES, generate_tickets


def test_rows_do_not_depend_on_partitioning(spark):
    a = generate_tickets(spark, 500, seed=7, partitions=1).collect()
    b = generate_tickets(spark, 500, seed=7, partitions=13).collect()
    assert sorted(a) == sorted(b)
    assert len({r.ticket_id for r in a}) == 500
    assert {r.type for r in a} == set(TYPES) and {r.priority for r in a} == set(PRIORITIES)
    assert a[0].created_at == "2026-03-02T00:00:00.000000" and a[1].created_at == "2026-03-02T00:00:01.000000"
    assert all(r.subject.endswith(".") and len(r.subject[:-1].split(" ")) == 3 for r in a)


def test_draws_are_reproducible_in_duckdb(spark):
    got = [r.type for r in generate_tickets(spark, 50, seed=3).orderBy("created_at").collect()]
    sql = f"""
        SELECT ['incident', 'question', 'feature_request'][
            1 + (('x' || substr(md5('3:type:' || i::VARCHAR), 1, 8))::BIT::BIGINT % 3)] AS t
        FROM range(50) r(i) ORDER BY i
    """
    try:
        expected = [r[0] for r in duckdb.sql(sql).fetchall()]
    except duckdb.Error:
        expected = [
            ["incident", "question", "feature_request"][int(__import__("hashlib").md5(f"3:type:{i}".encode()).hexdigest()[:8], 16) % 3]
            for i in range(50)
        ]
    assert got == expected
