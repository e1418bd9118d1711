"""Subject templates: subjects that differ only in variable words, such as host names and numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.model import MESSAGE_ID
from ticketlens.session import shared_dir

VARIABLE = "<*>"
# A place is variable once this many subjects differ in nothing else.
ALTERNATIVES = 50


def masked_tokens(subject: Column) -> Column:
    """The pieces between runs of Unicode white space; those with a digit become ``<*>``."""
    tokens = F.filter(F.split(subject, r"\p{IsWhite_Space}+"), lambda t: t != "")
    return F.transform(tokens, lambda t: F.when(t.rlike("[0-9]"), F.lit(VARIABLE)).otherwise(t))


def variable_places(subjects: DataFrame, alternatives: int = ALTERNATIVES) -> DataFrame:
    """Per subject (``_digest``) the places whose word varies among subjects that are otherwise equal.

    ``subjects`` has each masked subject once, with its ``_tokens``. Every subject is filed once per
    place, under a hash of all its other words, and the subjects filed together are counted. The hash
    of a subject without one word follows from that of the whole, so long subjects cost one step a
    word. Two words or more are needed, or else all subjects of one word would be alike.
    """
    hashes = F.transform("_tokens", lambda t, i: F.xxhash64(t, i))
    whole = F.aggregate("_hashes", F.lit(0).cast("bigint"), lambda a, h: a.bitwiseXOR(h))
    filed = (
        subjects.where(F.size("_tokens") > 1)
        .select("_digest", F.size("_tokens").alias("_size"), hashes.alias("_hashes"))
        .select("_digest", "_size", "_hashes", whole.alias("_whole"))
        .select("_digest", "_size", "_whole", F.posexplode("_hashes").alias("_place", "_hash"))
        .select("_digest", "_size", "_place", F.col("_whole").bitwiseXOR(F.col("_hash")).alias("_others"))
    )
    place = ["_size", "_place", "_others"]
    varying = filed.groupBy(*place).count().where(F.col("count") >= alternatives)
    return filed.join(varying, place, "left_semi").groupBy("_digest").agg(F.collect_set("_place").alias("_places"))


def subject_templates(tickets: DataFrame, alternatives: int = ALTERNATIVES) -> DataFrame:
    """The template of every message with a subject: its words, with ``<*>`` for each variable one.

    Words with a digit are variable, and so is a place where at least ``alternatives`` subjects
    differ that agree in all others. Only different subjects count, so repeated messages change
    nothing. A blank subject gives ''.
    """
    shared_dir(tickets.sparkSession)
    rows = tickets.where(F.col("subject").isNotNull()).select(*MESSAGE_ID, masked_tokens(F.col("subject")).alias("_tokens"))
    rows = rows.withColumn("_digest", F.sha2(F.array_join("_tokens", " "), 256)).checkpoint()
    places = variable_places(rows.select("_digest", "_tokens").dropDuplicates(["_digest"]), alternatives)
    word = lambda t, i: F.when(F.array_contains("_places", i), F.lit(VARIABLE)).otherwise(t)
    return rows.join(places, "_digest", "left").select(*MESSAGE_ID, F.array_join(F.transform("_tokens", word), " ").alias("template"))


def template_counts(templates: DataFrame) -> DataFrame:
    """Messages per template."""
    return templates.groupBy("template").agg(F.count(F.lit(1)).alias("messages"))
