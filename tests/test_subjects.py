"""Subject templates."""

from __future__ import annotations

import random

from ticketlens.operators.subjects import subject_templates, template_counts

TICKETS = "partition int, offset long, subject string"


def _templates(spark, subjects: list, **options) -> list:
    rows = spark.createDataFrame([(0, i, s) for i, s in enumerate(subjects)], TICKETS)
    found = {r.offset: r.template for r in subject_templates(rows, **options).collect()}
    return [found.get(i) for i in range(len(subjects))]


def _plainly(subjects: list, alternatives: int) -> list:
    """The same by comparing every two subjects."""
    masked = [None if s is None else tuple("<*>" if any(c in "0123456789" for c in t) else t for t in s.split()) for s in subjects]
    distinct = {m for m in masked if m}

    def template(m):
        alike = lambda i: sum(len(o) == len(m) and o[:i] == m[:i] and o[i + 1 :] == m[i + 1 :] for o in distinct)
        return " ".join("<*>" if len(m) > 1 and alike(i) >= alternatives else t for i, t in enumerate(m))

    return [None if m is None else template(m) for m in masked]


def test_templates_equal_a_comparison_of_all_subjects(spark):
    rng = random.Random(5)
    subjects = [" ".join(rng.choice(["disk", "on", "db7", "x", "é", "<*>"]) for _ in range(rng.choice([1, 2, 3, 4]))) for _ in range(300)]
    subjects += [None, "", " \t ", "disk on x", "word " * 3000]
    got = _templates(spark, subjects, alternatives=4)
    assert got == _plainly(subjects, 4)
    assert any("<*> on" in t for t in got if t)


def test_a_word_that_varies_in_fifty_subjects_is_variable(spark):
    names = ["".join(chr(97 + int(d)) for d in str(100 + i)) for i in range(50)]
    subjects = [f"login failed for {n} again" for n in names]
    assert set(_templates(spark, subjects)) == {"login failed for <*> again"}
    fewer = subjects[:49] + subjects[:5]
    assert _templates(spark, fewer) == fewer


def test_templates_are_counted(spark):
    rows = spark.createDataFrame([(0, i, s) for i, s in enumerate(["disk 1 full", "disk 2 full", "help", None])], TICKETS)
    assert {tuple(r) for r in template_counts(subject_templates(rows)).collect()} == {("disk <*> full", 2), ("help", 1)}
    assert subject_templates(rows.limit(0)).collect() == []
