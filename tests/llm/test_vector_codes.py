"""Vector codes against k-means in plain Python that compares every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np

from ticketlens.llm import vector_codes

ROWS = "vec_id long, embedding array<float>, label int, codes string, _0 string"


def compressed(rows: list[tuple], parts: int, size: int, rounds: int) -> tuple[list, list]:
    """Codes and error of each row, and the codebooks, by comparing everything."""
    width = len(rows[0][1]) // parts
    cut = [[[math.floor(4096 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for _, v in rows]
    books = [[cut[i][p] for i in range(min(size, len(rows)))] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, p: min(range(len(books[p])), key=lambda e: (apart(x, books[p][e]), e))
    for _ in range(rounds):
        codes = [[nearest(v[p], p) for p in range(parts)] for v in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [v[p] for v, c in zip(cut, codes) if c[p] == e]
                books[p][e] = [sum(x) // len(mine) for x in zip(*mine)] if mine else books[p][e]
    codes = [[nearest(v[p], p) for p in range(parts)] for v in cut]
    return [(k, c, sum(apart(v[p], books[p][c[p]]) for p in range(parts))) for (k, _), v, c in zip(rows, cut, codes)], books


def test_codes_equal_plain_k_means(spark):
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(12)] for _ in range(5)]
    vectors = [np.float32([x + rng.gauss(0, 0.1) for x in rng.choice(centres)]).tolist() for _ in range(300)]
    vectors += [vectors[0]] * 40 + [[0.0] * 12] * 3
    rows = list(enumerate(vectors))
    odd = [None, [], [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [None] + [0.0] * 11]
    table = spark.createDataFrame([(k, v, k % 3 or None, "clash", "clash") for k, v in [*rows, *enumerate(odd, -6)]], ROWS).repartition(4)
    for size, rounds in ((4, 3), (16, 2)):
        coded, books = vector_codes.compress(table, keep=("label",), parts=4, size=size, rounds=rounds)
        want, plain = compressed(rows, 4, size, rounds)
        assert coded.columns == ["vec_id", "label", "codes", "error"]
        assert sorted((r.vec_id, r.codes, r.error) for r in coded.collect()) == want
        assert books.tolist() == plain


def test_any_ball_leads_to_the_nearest_entry():
    rng = np.random.default_rng(1)
    points, entries = rng.integers(-9, 9, (2000, 2)), rng.integers(-9, 9, (16, 2))
    every = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    for own in (np.zeros(2000, int), rng.integers(0, 16, 2000), every.argmin(axis=1)):
        best, least = vector_codes.assign(points, own, entries)
        assert (best == every.argmin(axis=1)).all() and (least == every.min(axis=1)).all()


def test_few_null_and_huge_vectors(spark):
    table = spark.createDataFrame([(None, [1e30, 0.5, 0.25], None, "", ""), (1, [0.0, 0.5, 0.25], None, "", "")], ROWS)
    coded, books = vector_codes.compress(table, parts=2)
    assert books.shape == (2, 2, 2) and books[0, 1].tolist() == [vector_codes.BOUND, 2048]
    assert sorted((r.codes, r.error) for r in coded.collect()) == [([0, 0], 0), ([1, 0], 0)]
    assert vector_codes.compress(table.limit(0))[0].collect() == []
