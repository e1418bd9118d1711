"""Suggested ticket types, learned from the types that agents gave."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.history import latest_versions
from ticketlens.session import shared_dir

# Words are hashed to this many features, which bounds the model at any vocabulary.
FEATURES = 1 << 16


def agreed_types(updates: DataFrame, types: list[str]) -> DataFrame:
    """Per ticket_id the type of its latest update, where that is one of ``types``."""
    latest = latest_versions(updates, columns=("ticket_id", "type"))
    return latest.where(F.col("type").isin(types)).select("ticket_id", F.col("type").alias("agreed_type"))


def _words(subject: Column) -> Column:
    """Lower-case runs of letters and digits in any script, and the whole subject as one word
    more, so that recurring subjects are known as such. A null subject reads as an empty one."""
    text = F.lower(F.coalesce(subject, F.lit("")))
    return F.concat(F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != ""), F.array(F.concat(F.lit("="), text)))


def suggest_types(tickets: DataFrame, updates: DataFrame, types: list[str]) -> DataFrame:
    """Each message's id and type, and the type of ``types`` that its subject suggests.

    Naive Bayes over the subject's words, trained on the messages whose ticket has an agreed
    type. Where the words fit those worse than always suggesting their commonest type would,
    that type is suggested for all. Both tables are parsed tickets; ``updates`` needs
    ``timestamp``.
    """
    shared_dir(tickets.sparkSession)
    types = sorted(types)
    known = tickets.join(agreed_types(updates, types), "ticket_id").select(
        "subject", (F.array_position(F.lit(types), F.col("agreed_type")) - 1).cast("double").alias("label")
    )
    hashed = HashingTF(inputCol="_words", outputCol="features", numFeatures=FEATURES, binary=True)
    features = lambda rows: hashed.transform(rows.withColumn("_words", _words(F.col("subject"))))
    known = features(known).select("features", "label").checkpoint()
    commonest = known.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    suggested = F.lit(types[int(commonest["label"]) if commonest else 0])
    rows = tickets.select("partition", "offset", "type", "subject")
    if commonest:
        model = NaiveBayes().fit(known)
        if model.transform(known).where("prediction = label").count() >= commonest["count"]:
            rows = model.transform(features(rows))
            suggested = F.get(F.lit(types), F.col("prediction").cast("int"))
    return rows.select("partition", "offset", "type", suggested.alias("suggested_type"))
