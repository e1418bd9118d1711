"""Bursts of tickets: hours in which a team, or a word in its subjects, gets far more than usual."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import keyword_tokens
from ticketlens.session import shared_dir

# A burst has this many times the usual rate.
RATE = 3.0

RUNS_DDL = "support_team string, word string, first_hour bigint, last_hour bigint, messages bigint, strength double"


def hourly_words(enriched: DataFrame) -> DataFrame:
    """Messages per team, subject word and hour since 1970, each counted once per word it holds. The
    word '' counts all of the team's messages. Needs ``timestamp``; messages without one are left out."""
    words = F.concat(F.array(F.lit("")), F.coalesce(F.array_distinct(keyword_tokens("subject")), F.array().cast("array<string>")))
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
    return (
        enriched.where(F.col("timestamp").isNotNull())
        .select("support_team", hour, F.explode(words).alias("word"))
        .groupBy("support_team", "word", "hour")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def burst_runs(hours: list[int], counts: list[int], days: int, rate: float = RATE) -> list[tuple[int, int, int, float]]:
    """The bursts of one series, as first hour, last hour, messages and strength.

    ``hours`` ascend and hold the hours with messages; the series covers ``days`` whole days. An hour
    with x messages and e usual ones gains x ln(rate) - (rate - 1) e, and each burst costs the log of
    the number of hours covered. The bursts with the greatest sum are found in one pass over two
    states, inside and outside a burst. A burst starts and ends at an hour with messages, so empty
    hours are only added up between those. Sums are kept in whole numbers, so that ties are exact;
    they go to fewer hours.
    """
    usual = [0] * 24
    for hour, count in zip(hours, counts):
        usual[hour % 24] += count
    until = list(accumulate(usual, initial=0))
    # What is usual in all hours before one, times the number of days.
    expected = lambda hour: hour // 24 * until[24] + until[hour % 24]
    gain = lambda messages, usually: messages * math.log(rate) - (rate - 1) * usually / days
    cost = math.log(24 * days)

    def choice(messages, usually, bursts, covered, start, before, last):
        return (gain(messages, usually) - bursts * cost, -covered), messages, usually, bursts, covered, start, before, last

    outside, inside = choice(0, 0, 0, 0, None, None, None), None
    for hour, count in zip(hours, counts):
        _, messages, usually, bursts, covered, *_ = outside
        entered = choice(messages + count, usually + usual[hour % 24], bursts + 1, covered + 1, hour, outside, hour)
        if inside:
            _, messages, usually, bursts, covered, start, before, last = inside
            stayed = choice(messages + count, usually + expected(hour + 1) - expected(last + 1), bursts, covered + hour - last, start, before, hour)
            inside = max(entered, stayed, key=lambda c: c[0])
        else:
            inside = entered
        outside = max(outside, inside, key=lambda c: c[0])
    runs = []
    while outside[5] is not None:
        _, messages, usually, _, _, start, before, last = outside
        runs.append((start, last, messages - before[1], gain(messages - before[1], usually - before[2])))
        outside = before
    return runs[::-1]


def ticket_bursts(enriched: DataFrame, rate: float = RATE) -> DataFrame:
    """One row per burst of a team (word '') or of a word in its subjects: start, end, messages, and
    strength, the log of how much likelier a rate ``rate`` times the usual one makes its counts.

    The series cover all UTC days from the first message to the last. What is gathered per series is
    one number per hour, however many messages there are. Series too small for any burst are
    dropped before they are searched. An empty topic has no bursts.
    """
    shared_dir(enriched.sparkSession)
    hourly = hourly_words(enriched).checkpoint()
    first, last = hourly.where("word = ''").agg(F.min("hour"), F.max("hour")).first()
    days = last // 24 - first // 24 + 1 if last is not None else 1
    series = (
        hourly.groupBy("support_team", "word")
        .agg(F.sum("messages").alias("_total"), F.array_sort(F.collect_list(F.struct("hour", "messages"))).alias("_series"))
        .where(F.col("_total") * math.log(rate) > math.log(24 * days))
        .select("support_team", "word", F.col("_series.hour").alias("hours"), F.col("_series.messages").alias("counts"))
    )

    def search(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            found = [
                (team, word, *run)
                for team, word, hours, counts in batch.itertuples(index=False)
                for run in burst_runs(hours.tolist(), counts.tolist(), days, rate)
            ]
            yield pd.DataFrame(found, columns=["support_team", "word", "first_hour", "last_hour", "messages", "strength"])

    at = lambda hour: F.timestamp_seconds(hour * 3600)
    return series.mapInPandas(search, RUNS_DDL).select(
        "support_team", "word", at(F.col("first_hour")).alias("burst_start"), at(F.col("last_hour") + 1).alias("burst_end"), "messages", "strength"
    )
