"""Daily summaries of the ticket topic, from which any range of days is profiled.

A day's summary holds a count and mergeable sketches: HyperLogLog for distinct tickets and clients and
KLL for the delay from creation to append. Ranges of days merge summaries and read no message.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.text import utc_date
from ticketlens.session import shared_dir

# 2^14 registers: the estimate's standard error is below 1%.
HLL_BITS = 14
# The rank error of a quantile stays below 1% at this size.
KLL_SIZE = 400
SUMMARY_DDL = "messages bigint, tickets binary, clients binary, delays binary, day date"

# The form in which producers write created_at.
_PRODUCED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6})?$"


def creation_delay(created_at: str = "created_at", timestamp: str = "timestamp") -> Column:
    """Seconds from creation to append; null unless the creation time has the producers' form and names
    a real time, which is read as UTC."""
    text = F.when(F.col(created_at).rlike(_PRODUCED), F.concat(created_at, F.lit("Z")))
    return (F.unix_micros(timestamp) - F.unix_micros(text.try_cast("timestamp"))) / 1e6


def daily_summaries(tickets: DataFrame) -> DataFrame:
    """One row per UTC day of ``timestamp`` with a message. Each task sketches its own messages; only
    the sketches are shuffled."""
    return tickets.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_agg("ticket_id", HLL_BITS).alias("tickets"),
        F.hll_sketch_agg("client_id", HLL_BITS).alias("clients"),
        F.kll_sketch_agg_double(creation_delay(), KLL_SIZE).alias("delays"),
    )


def _merged(summaries: DataFrame) -> DataFrame:
    """One summary per day from several."""
    return summaries.groupBy("day").agg(
        F.sum("messages").alias("messages"),
        F.hll_union_agg("tickets").alias("tickets"),
        F.hll_union_agg("clients").alias("clients"),
        F.kll_merge_agg_double("delays", KLL_SIZE).alias("delays"),
    )


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one per day; none if nothing is stored yet."""
    try:
        return spark.read.schema(SUMMARY_DDL).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], SUMMARY_DDL)


def add_to_summaries(tickets: DataFrame, path: str) -> None:
    """Add new messages to the summaries stored below ``path``, a folder per day. Only the days that the
    messages fall on are read and replaced. Each message must be added once."""
    spark = tickets.sparkSession
    shared_dir(spark)
    new = daily_summaries(tickets).checkpoint()
    known = read_summaries(spark, path).join(new.select("day"), "day", "left_semi")
    # Checkpointed, since the folders read here are the ones replaced.
    both = _merged(known.unionByName(new)).checkpoint()
    both.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def rolling_profile(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For each day with a message: the profile of that day and the ``days - 1`` calendar days before.

    Each summary is handed to the days whose range it falls in, at most ``days`` small rows."""
    have = summaries.select("day").distinct()
    spread = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    merged = _merged(spread.join(have, "day", "left_semi"))
    delay = lambda share: F.when(F.kll_sketch_get_n_double("delays") > 0, F.kll_sketch_get_quantile_double("delays", F.lit(share)))
    return merged.select(
        "day",
        "messages",
        F.hll_sketch_estimate("tickets").alias("tickets"),
        F.hll_sketch_estimate("clients").alias("clients"),
        delay(0.5).alias("delay_p50"),
        delay(0.95).alias("delay_p95"),
    )
