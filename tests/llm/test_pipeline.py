"""The pipeline's stages on small tables with odd rows and clashing columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticketlens.llm import tokens
from ticketlens.llm.transducer import WordTransducer

ROWS = "doc_id long, text string, lang string, source string, n_chars int, n_words int, text_hash string, _row string, k long, failed string"
#: The questions are made up for the test.
ASKED = "how many apples does the farmer carry to the market every morning"
ITEMS = [(1, ASKED), (2, "the answer"), (3, None)]


def story(seed: int) -> str:
    """Made-up prose without numbers or names."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(rng.choice([2, 3])))
    return " ".join(word() if i != 7 else "the answer is" for i in range(60)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    texts = [story(1), story(1), story(2), f"{story(3)} {ASKED} {story(4)}", None, "", "few words", f"{story(5)} write to jo@mail.example now"]
    rows = [(i, t, "en", None, len(t or ""), 1, "clash", "clash", None, None) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[2], (None, story(9), None, None, None, None, None, None, None, None)], ROWS).write.parquet(f"{path}/documents.parquet")
    return path


def test_the_pipeline_gives_the_ids_of_what_it_keeps(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted({r.doc_id for r in rows if r.doc_id is not None}) in ([0, 2, 7], [1, 2, 7]) and None in {r.doc_id for r in rows}
    machine = WordTransducer(tokens.read_spec())
    want = [*next(iter(machine.encode([story(2)]))), 1]
    assert [list(r.ids) for r in rows if r.doc_id == 2] == [want]
    assert all(len(r.ids) == r.length for r in rows)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_every_stage_takes_odd_and_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stage(spark, docs, folder)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert out.columns == docs.columns and out.where("text_hash = 'clash' and n_words = 1").count() > 0
    kept = {"quality rules": 7, "near duplicates": 7, "benchmark decontamination": 9, "personal data": 10, "packing": 10}
    assert out.count() == kept[name]
    assert stage(spark, docs.limit(0), folder).count() == 0
    nulls = docs.select(*(F.lit(None).cast(t).alias(c) for c, t in docs.dtypes))
    assert stage(spark, nulls, folder).count() in (0, 1, 10)
