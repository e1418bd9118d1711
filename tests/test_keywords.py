"""Keyword tokens, word counts, the top ten and the bounded-memory estimate."""

from __future__ import annotations

import re
from collections import Counter

from message_rows import messages, ticket

from ticketlens import jobs
from ticketlens.operators.messages import parse_payloads

SUBJECTS = [
    "Problème d'accès",
    "e-mail\tbloqué\x0bici",
    "  Login  Bug.  ",
    "a b",
    "!!! ??? 123",
    "",
    "Bug Bug Payment.",
    "ΣΦ данные 日本 😀 ok",
]


def _tickets(spark):
    payloads = [ticket(subject=s) for s in SUBJECTS] + [ticket(type="incident"), "bad"]
    return parse_payloads(messages(spark, payloads))


def _brute_force_counts(spark, folder):
    """Word counts over the whole table, computed in plain Python from the subjects."""
    subjects = [r.subject for r in jobs.Inputs(spark, folder).tickets().select("subject").collect()]
    counts = Counter()
    for s in subjects:
        if s is None:
            continue
        for w in re.split(r"[ \t\n\x0b\f\r]+", re.sub(r"[^a-z \t\n\x0b\f\r]", "", s.lower())):
            if w:
                counts[w] += 1
    return counts


def test_word_counts_match_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    expected = _brute_force_counts(spark, folder)
    got = {r.word: r["count"] for r in jobs.word_counts(spark, folder).collect()}
    assert got == dict(expected)
    ranked = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.word, r["count"]) for r in jobs.top_words(spark, folder).collect()] == ranked


def test_top_words_plan_is_one_ordered_take(spark, data_dir):
    plan = jobs.top_words(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
