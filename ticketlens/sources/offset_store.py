"""Committed reader positions, kept as an append-only Parquet log of commits.

Each commit appends one row per (group, partition) with the next commit number; the current
position of a pair is its latest commit. Nothing is ever rewritten, so a crash mid-commit
leaves the previous positions in force.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ticketlens.model import CONSUMER_OFFSETS_SCHEMA

COMMIT_SCHEMA = StructType([*CONSUMER_OFFSETS_SCHEMA.fields, StructField("commit_seq", LongType())])


class OffsetStore:
    def __init__(self, path: str, initial: DataFrame | None = None):
        """``initial`` holds the positions in force before the first commit here."""
        self.path = path.rstrip("/")
        self.initial = initial

    def _commits(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(COMMIT_SCHEMA).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], COMMIT_SCHEMA)

    def positions(self, spark: SparkSession) -> DataFrame:
        """Current positions, in the layout of ``consumer_offsets``."""
        commits = self._commits(spark)
        if self.initial is not None:
            commits = commits.unionByName(
                self.initial.select(*CONSUMER_OFFSETS_SCHEMA.fieldNames()).withColumn("commit_seq", F.lit(-1).cast("bigint"))
            )
        latest = commits.groupBy("group_id", "topic", "partition").agg(
            F.max(F.struct("commit_seq", "committed_offset", "committed_at", "metadata")).alias("_c")
        )
        return latest.select(
            "group_id",
            "topic",
            "partition",
            F.col("_c.committed_offset").alias("committed_offset"),
            F.col("_c.committed_at").alias("committed_at"),
            F.col("_c.metadata").alias("metadata"),
        )

    def commit(self, positions: DataFrame, group: str, topic: str, metadata: str | None = None) -> None:
        """Append new positions (``partition``, ``committed_offset``) for ``group``."""
        last = self._commits(positions.sparkSession).agg(F.max("commit_seq")).first()[0]
        rows = positions.select(
            F.lit(group).alias("group_id"),
            F.lit(topic).alias("topic"),
            F.col("partition").cast("int"),
            F.col("committed_offset").cast("bigint"),
            F.current_timestamp().alias("committed_at"),
            F.lit(metadata).cast("string").alias("metadata"),
            F.lit((last or 0) + 1).cast("bigint").alias("commit_seq"),
        )
        rows.write.mode("append").parquet(self.path)
