"""The dataset manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ticketlens.llm import jobs, merkle

ROWS = "doc_id long, source string, lang string, n_chars int, text string, leaf string, path string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """The root and, for each leaf, its siblings level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i - i % fan_out
            siblings[leaf].append("".join(nodes[run:i] + nodes[i + 1 : run + fan_out]))
            at[leaf] = i // fan_out
        nodes = [digest(*nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)]
    return nodes[0], siblings


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    """Made-up documents: null and repeated values in every column, a large language and languages of one row."""
    rows = [(i, "web", "en", 5, f"Text {i}") for i in range(150)] + [(None, None, "fr", None, None), (7, "", "fr", 0, ""), (7, "", "fr", 0, ""), (7, "a", "fr", 0, "É" * 9000)]
    return [(*r, "clash", "clash") for r in [*rows, (500, "x", None, 1, "x"), (501, "x", "", 1, "x"), (502, "x", "é", 1, "x")]]


@pytest.mark.parametrize("fan_out", [2, 8])
def test_proofs_equal_plain_trees(spark, odd_rows, fan_out):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees: dict = {}
    for r in odd_rows:
        trees.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, digest(*map(field, r[:5]))))
    built = {lang: tree([leaf for _, _, leaf in sorted(leaves)], fan_out) for lang, leaves in trees.items()}
    order = sorted(built, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, above = tree([built[lang][0] for lang in order], fan_out)
    want = [
        (leaf, built[lang][0], root, "|".join(low + high))
        for lang, high in zip(order, above)
        for (_, _, leaf), low in zip(sorted(trees[lang]), built[lang][1])
    ]
    docs = spark.createDataFrame(odd_rows, ROWS).repartition(5)
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*(F.col(c) for c in docs.columns[:5])).alias("leaf"), F.lit("clash").alias("node"))
    proofs = merkle.manifest(leaves, tree="lang", key="doc_id", fan_out=fan_out)
    assert proofs.columns == ["doc_id", "lang", "leaf", "node", "subroot", "root", "path"]
    got = proofs.withColumn("whole", merkle.folded(F.col("leaf"), F.col("path")) == F.col("root")).collect()
    assert sorted((r.leaf, r.subroot, r.root, "|".join(p.left + p.right for p in r.path)) for r in got) == sorted(want)
    assert all(r.whole for r in got)


def test_changed_documents_fail_their_proof(spark, odd_rows, tmp_path):
    spark.createDataFrame(odd_rows, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.prove_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(odd_rows) and len({r.root for r in found}) == 1
    assert {r.verified for r in found} == {True, False}
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_manifest_of_few_or_no_rows(spark):
    one = spark.createDataFrame([(1, "en", "ab")], "k long, lang string, leaf string")
    only = merkle.manifest(one, tree="lang", key="k").collect()
    assert [(r.root, r.subroot, r.path) for r in only] == [("ab", "ab", [])]
    assert merkle.manifest(one.limit(0), tree="lang", key="k").collect() == []
