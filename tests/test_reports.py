"""Count reports, percentages, rankings, the distribution and the summary."""

from __future__ import annotations

from message_rows import messages, rows_by, ticket
from pyspark.sql import functions as F

from ticketlens import jobs
from ticketlens.functions.text import percent
from ticketlens.operators import reports
from ticketlens.operators.enrich import PriorityLevels, TeamRules, enrich
from ticketlens.operators.messages import parse_payloads


def _enriched(spark, payloads):
    return enrich(messages(spark, payloads), TeamRules(), PriorityLevels())


GOLDEN = [
    ticket(ticket_id="a", type="incident", priority="high", subject="Login Bug Error."),
    ticket(ticket_id="b", type="incident", priority="HIGH", subject="Bug Bug Payment."),
    ticket(ticket_id="c", type="question", priority="low", subject="Refund?"),
    ticket(ticket_id="d", type="Incident", priority="medium", subject=None),
    ticket(ticket_id="e", priority="urgent"),
    "broken {",
    ticket(ticket_id="a", type="incident", priority="high", subject="Login Bug Error."),
]


def test_stats_by_type_counts_exact_values_and_null(spark):
    got = rows_by(reports.stats_by_type(parse_payloads(messages(spark, GOLDEN))), "type")
    assert got["incident"]["nombre_tickets"] == 3
    assert (got["incident"]["tickets_haute_priorite"], got["incident"]["tickets_priorite_moyenne"]) == (2, 0)
    assert got["Incident"]["tickets_priorite_moyenne"] == 1
    assert got[None]["nombre_tickets"] == 2 and got[None]["tickets_basse_priorite"] == 0
    assert sum(r["nombre_tickets"] for r in got.values()) == len(GOLDEN)


def test_rankings_break_ties_by_key_with_null_last(spark):
    stats = reports.stats_by_type(parse_payloads(messages(spark, GOLDEN)))
    ranked = [(r["rank"], r.type) for r in reports.rank_types(stats).orderBy("rank").collect()]
    assert ranked == [(1, "incident"), (2, None), (3, "Incident"), (4, "question")]
    teams = reports.rank_teams(reports.stats_by_team(_enriched(spark, GOLDEN))).orderBy("rank").collect()
    assert [(r["rank"], r.support_team, r["count"]) for r in teams] == [
        (1, "Équipe Support Général", 4),
        (2, "Équipe Incident", 3),
    ]


def test_percent_matches_python_round_on_every_small_fraction(spark):
    pairs = spark.range(1, 201).select(F.col("id").alias("total")).crossJoin(spark.range(0, 201).select(F.col("id").alias("part")))
    pairs = pairs.where("part <= total")
    got = pairs.select("part", "total", percent("part", "total").alias("p")).collect()
    wrong = [(r.part, r.total, r.p) for r in got if r.p != round(r.part / r.total * 100, 1)]
    assert wrong == []
    edge = spark.createDataFrame([(1, 16), (1, 2000), (0, 0)], "part long, total long")
    assert [r.p for r in edge.select(percent("part", "total").alias("p")).collect()] == [6.2, 0.1, None]


def test_shares_and_busiest_team(spark):
    tickets = parse_payloads(messages(spark, GOLDEN))
    high = reports.high_priority_share(tickets).first()
    assert (high.tickets_haute_priorite, high.pourcentage_haute_priorite) == (2, round(2 / 7 * 100, 1))
    inc = reports.incident_share(tickets).first()
    assert (inc.incidents, inc.pourcentage_incidents) == (3, round(3 / 7 * 100, 1))
    best = reports.busiest_team(reports.stats_by_team(_enriched(spark, GOLDEN))).first()
    assert (best.nom, best.nombre_tickets) == ("Équipe Support Général", 4)


def test_busiest_team_tie_goes_to_first_label(spark):
    payloads = [ticket(type="incident"), ticket(type="feature_request")]
    best = reports.busiest_team(reports.stats_by_team(_enriched(spark, payloads))).first()
    assert (best.nom, best.nombre_tickets) == ("Équipe Incident", 1)


def test_distribution_keeps_idle_teams(spark):
    payloads = [ticket(type="incident", priority="high"), ticket(type="incident", priority="P1"), "x"]
    dist = reports.team_distribution(_enriched(spark, payloads), TeamRules().table(spark)).collect()
    assert [tuple(r) for r in dist] == [
        ("Équipe Incident", "tickets_equipe_incident", 2, 1, 0, 0),
        ("Équipe Support Général", "tickets_equipe_support_general", 1, 0, 0, 0),
        ("Équipe Produit", "tickets_equipe_produit", 0, 0, 0, 0),
    ]


def test_reports_agree_over_a_real_table(spark, data_dir):
    row = jobs.report_consistency(spark, f"{data_dir}/sf0.01").first()
    assert row.consistent and row.total_tickets == row.type_sum == row.team_sum == row.topic_sum


def test_report_plans_have_no_python_and_prune_the_scan(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for q in (jobs.stats_by_type, jobs.word_counts, jobs.team_distribution, jobs.insights_summary):
        plan = q(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    scan = jobs.word_counts(spark, folder)._jdf.queryExecution().executedPlan().toString()
    # Only the payload is read (and the topic, whose filter is pushed into the scan).
    assert "ReadSchema: struct<value:binary,topic:string>" in scan
    assert "EqualTo(topic,client_tickets)" in scan


def test_ranks_of_many_types_have_no_gaps(spark):
    many = spark.range(1_000_000).selectExpr("cast(id as string) type", "id % 7 nombre_tickets")
    ranked = reports.number_rows(many, F.col("nombre_tickets").desc(), F.col("type"))
    row = ranked.selectExpr("count(*)", "count(distinct rank)", "min(rank)", "max(rank)", "count(distinct type)").first()
    assert tuple(row) == (1_000_000, 1_000_000, 1, 1_000_000, 1_000_000)
