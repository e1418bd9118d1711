"""The language model against plain Python counts and sums."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticketlens.llm import backoff

ROWS = "doc_id long, text string, held boolean, row string, score string"


def plain(rows: list[tuple], prior: float) -> list[tuple]:
    split = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [0]
    train = [split(t) for _, t, held, *_ in rows if not held]
    words, pairs = Counter(w for t in train for w in t), Counter(p for t in train for p in zip([1, *t], t))
    seen, total = Counter(h for t in train for h in [1, *t[:-1]]), words.total()
    alone = lambda w: (words[w] + 1) / (total + len(words) + 1)
    after = lambda h, w: (pairs[h, w] + prior * alone(w)) / (seen[h] + prior)
    out = []
    for key, text, held, *_ in rows:
        t = split(text)
        out.append((key, bool(held), len(t), sum(w in words for w in t), total, sum(math.log10(alone(w)) for w in t), sum(math.log10(after(h, w)) for h, w in zip([1, *t], t))))
    return out


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    """Made-up texts: null, empty, blank, repeated, very long, with unseen words, and in many alphabets."""
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice("the The cat Dog sat ran on off É é 中文 x\x0by ﻿".split(" ")) for _ in range(n))
    texts = [None, "", " \n", "one", text(9), text(9), text(60), text(5000), "b" * 9000, *(text(rng.randrange(40)) for _ in range(60))]
    return [(None if i == 3 else i, t, {0: None, 1: True, 2: False}[i % 3], "clash", "clash") for i, t in enumerate([*texts, "unseen words here"])] + [(4, texts[4], None, "", "")] * 2


def test_scores_equal_plain_counts(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, ROWS).repartition(3)
    want = sorted(plain(odd_rows, 2.5), key=repr)
    for block, bucket in ((2_000_000, 2_000_000), (700, 900), (40, 3000)):
        got = backoff.score_texts(docs, F.col("held"), prior=2.5, block=block, bucket=bucket)
        rows = sorted(map(tuple, got.collect()), key=repr)
        assert [r[:5] for r in rows] == [r[:5] for r in want]
        assert [x for r in rows for x in r[5:]] == pytest.approx([x for r in want for x in r[5:]], rel=1e-9)


def test_nothing_to_learn_from(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows[:9], ROWS)
    unlearned = backoff.score_texts(docs, F.lit(True)).collect()
    assert {(r.n_known, r.train_tokens, r.score) for r in unlearned} == {(0, 0, 0.0)}
    assert backoff.score_texts(docs.limit(0), F.col("held")).collect() == []


def test_word_lists_cut_long_texts_between_words(monkeypatch):
    monkeypatch.setattr(backoff, "_SLICE", 5)
    text = "ab cdefghijkl\tM n  op"
    assert [w for words in backoff.word_lists(text) for w in words] == text.lower().encode().split()
