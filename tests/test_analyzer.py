"""The analyser run: one snapshot, every output written from it and read back."""

from __future__ import annotations

import json
from datetime import datetime

from message_rows import messages

from ticketlens import jobs

AS_OF = datetime(2026, 3, 30, 8, 30, 0)


def _summary_document(spark, out_dir):
    """The written summary, read back as raw text lines."""
    lines = [r.value for r in spark.read.text(f"{out_dir}/insights_summary.json").collect() if r.value.strip()]
    assert len(lines) == 1
    return lines[0]


def test_analyser_over_a_real_table_matches_the_single_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = sorted(tuple(r) for r in jobs.analyze_tickets(spark, folder).collect())
    assert got == sorted(tuple(r) for r in jobs.team_distribution(spark, folder).collect())
