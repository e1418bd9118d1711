"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes what its predecessor kept and its decisions take effect. All but the last return the
columns of documents. In every stage, further columns may have any name, repeated rows are rows of their
own, null ids are kept, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import packing, privacy, quality, simhash, templates, tokens
from ticketlens.llm.tables import parked, table


#: A question's words that are no numbers, names or units, from which a match tells that a document
#: holds it; and the words of any kind from which a match word for word does.
LITERAL, EXACT = 4, 8

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _any_columns(stage: Stage) -> Stage:
    """The stage with further columns under names of their own, so that none clashes with its own."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        apart = docs.toDF(*(c if c in COLUMNS else f"further column {i}" for i, c in enumerate(docs.columns)))
        return stage(spark, apart, sf_dir).toDF(*docs.columns)

    return run


@_any_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy. A null or empty text fails it."""
    entries = quality.ledger(docs, keep=tuple(docs.columns))
    return entries.where(quality.passes("base") & quality.passes("v1")).select(docs.columns)


@_any_columns
def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class. Null and empty texts are near duplicates of each other."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=3)


@_any_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, also not with other numbers or names. Questions of a few
    common words stand in much ordinary text and drop nothing. Null and empty texts are kept."""
    found = templates.find_leaks(docs, table(spark, sf_dir, "benchmark"))
    telling = found.where((F.col("literal") >= LITERAL) | F.col("exact") & (F.col("n_words") >= EXACT))
    # Stored first: few documents leak, and the planner then sees that they needn't be shuffled.
    leaks = parked(telling.select("text_hash").distinct(), "leaks")
    return docs.join(leaks, F.xxhash64("text") == F.col("text_hash"), "left_anti")


@_any_columns
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars brought up to date. A null
    text stays null."""
    clean = privacy.redact(docs, privacy.train_tagger(privacy.ordinary_words(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of at most 2048: one row per piece, with its
    `ids`, sequence and offset in it. A null text is packed as an empty one, its end alone."""
    return packing.pack(packing.token_pieces(docs, tokens.read_spec(), with_ids=True))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each written as Parquet and reread by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = parked(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
