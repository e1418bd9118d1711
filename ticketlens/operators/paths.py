"""Frequent paths: the sequences of types that many tickets go through."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.session import shared_dir

MIN_PERCENT = 5


def frequent_paths(type_lists: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Paths of two or more types that at least ``min_percent`` percent of the tickets follow, and how
    many do. A ticket follows a path if its ``types`` hold the path's entries in that order, with or
    without others between them.

    Only tickets with at least two types count. Null is a type like any other.
    """
    shared_dir(type_lists.sparkSession)
    # The miner takes no nulls, so known types get a mark in front and null is the text without one.
    marked = lambda t: F.array(F.coalesce(F.concat(F.lit("="), t), F.lit("")))
    moved = type_lists.where(F.size("types") > 1).select(F.transform("types", marked).alias("sequence")).checkpoint()
    tickets = moved.count()
    least = max(-(-min_percent * tickets // 100), 1)
    # The miner takes a share and rounds the number up, so half a ticket less gives exactly `least`.
    miner = PrefixSpan(minSupport=(least - 0.5) / max(tickets, 1), maxPatternLength=2**31 - 1)
    path = F.transform(F.flatten("sequence"), lambda t: F.when(t != "", F.substring(t, 2, 2**31 - 1)))
    found = miner.findFrequentSequentialPatterns(moved).where(F.size("sequence") > 1)
    return found.select(path.alias("path"), F.col("freq").alias("tickets"))
