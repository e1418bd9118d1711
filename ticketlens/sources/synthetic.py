"""Seeded generation of ticket tables of any size.

Every value is a hash of (seed, salt, row id), so a row is the same whatever the number
of partitions, and ``spark.range`` spreads the rows without a shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.text import iso_timestamp

# The vocabularies of generated tickets: types, priorities and the subject words.
TYPES = ("incident", "question", "feature_request")
PRIORITIES = ("low", "medium", "high")
SUBJECT_WORDS = ("Issue", "Login", "Feature", "Request", "Bug", "Payment", "Refund", "Account", "Error", "Support")


def _digest(row_id: Column, seed: int, salt: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), row_id.cast("string")))


def synthetic_id(row_id: Column, seed: int, salt: str) -> Column:
    """A version-4 UUID-shaped id from the hash of (seed, salt, row id)."""
    h = _digest(row_id, seed, salt)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def draw_category(row_id: Column, values: tuple[str, ...], seed: int, salt: str) -> Column:
    """One of ``values``, uniformly, from the first 8 hex digits of the hash."""
    h = F.conv(F.substring(_digest(row_id, seed, salt), 1, 8), 16, 10).cast("bigint")
    return F.get(F.array(*[F.lit(v) for v in values]), F.pmod(h, F.lit(len(values))).cast("int"))


def synthetic_subject(row_id: Column, seed: int, words: tuple[str, ...] = SUBJECT_WORDS) -> Column:
    """Three words drawn with replacement, space-joined, with a final full stop."""
    picks = [draw_category(row_id, words, seed, f"word{i}") for i in range(3)]
    return F.concat(F.concat_ws(" ", *picks), F.lit("."))


def generate_tickets(spark: SparkSession, n: int, seed: int = 42, start: datetime | None = None, partitions: int | None = None) -> DataFrame:
    """``n`` tickets: UUID ids, ISO creation times one second apart from ``start``, a
    three-word subject and uniform type and priority."""
    start = start or datetime(2026, 3, 2)
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    rid = F.col("id")
    created = F.lit(start).cast("timestamp") + F.make_dt_interval(secs=rid.cast("decimal(18,6)"))
    return ids.select(
        synthetic_id(rid, seed, "ticket").alias("ticket_id"),
        synthetic_id(rid, seed, "client").alias("client_id"),
        iso_timestamp(created).alias("created_at"),
        synthetic_subject(rid, seed).alias("subject"),
        draw_category(rid, TYPES, seed, "type").alias("type"),
        draw_category(rid, PRIORITIES, seed, "priority").alias("priority"),
    )
