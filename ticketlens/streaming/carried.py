"""Streaming jobs that remember keys for a limited time: retry removal and client sessions.

What such a job remembers is a table that each micro-batch reads, changes and writes anew, so any
number of keys, and any number of messages of one key, is spread over the tasks. It holds only what
later messages can still change. The messages must arrive in the order of their timestamps; where
micro-batches begin and end then makes no difference.

Each micro-batch has its own folder in the output table. One that is run again after a restart starts
from the same remembered table and replaces its folder, so nothing is appended twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlens.operators import history, sessions
from ticketlens.operators.messages import parse_payloads
from ticketlens.sources.tables import remove_folder
from ticketlens.streaming.live import AVAILABLE_NOW

# The folder of what is appended after the last micro-batch.
CLOSING_BATCH = (1 << 62) - 1


class CarriedTable:
    """A table that a stream carries from micro-batch to micro-batch, below its checkpoint folder."""

    def __init__(self, checkpoint: str, ddl: str):
        self.path, self.ddl = f"{checkpoint.rstrip('/')}/carried", ddl
        self._written: list[int] = []

    def after(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as a micro-batch left it; empty before the first."""
        if batch_id < 0:
            return spark.createDataFrame([], self.ddl)
        return spark.read.schema(f"{self.ddl}, carried boolean").parquet(f"{self.path}/batch={batch_id}").where("carried").drop("carried")

    def last_batch(self, spark: SparkSession) -> int:
        """The last micro-batch that left a table, -1 if none did."""
        found = spark.read.schema("carried boolean, batch bigint").parquet(self.path)
        return found.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Leave the table for the next micro-batch. A row that isn't carried marks it as written, also
        when nothing is remembered. Of the tables that this object wrote, the last two are kept."""
        mark = rows.sparkSession.range(1).select(*(F.lit(None).cast(t).alias(c) for c, t in rows.dtypes), F.lit(False).alias("carried"))
        rows.withColumn("carried", F.lit(True)).union(mark).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        self._written.append(batch_id)
        while len(self._written) > 2:
            remove_folder(rows.sparkSession, f"{self.path}/batch={self._written.pop(0)}")


def _start(messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None, carried: CarriedTable, step: Callable) -> StreamingQuery:
    """For each micro-batch, ``step(batch, remembered, reached)`` gives the rows to append and what to
    remember from now on; ``reached`` is the latest timestamp."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            reached = F.lit(batch.agg(F.max("timestamp")).first()[0]).cast("timestamp")
            appended, remembered = step(batch, carried.after(batch.sparkSession, batch_id - 1), reached)
            appended.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
            carried.write(remembered, batch_id)
        finally:
            batch.unpersist()

    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch).trigger(**(trigger or AVAILABLE_NOW)).start()


def stream_drop_retries(messages: DataFrame, table_path: str, checkpoint: str, delay_minutes: int = 60, trigger: dict | None = None) -> StreamingQuery:
    """Append each arriving message unless it repeats one from at most the delay before.

    Every copy prolongs the wait, so a message that comes again after a longer pause passes again. A
    message is forgotten once its delay has passed.
    """
    step = lambda batch, seen, reached: history.without_retries(batch, seen, reached, delay_minutes)
    return _start(messages, table_path, checkpoint, trigger, CarriedTable(checkpoint, history.SEEN_DDL), step)


def stream_client_sessions(messages: DataFrame, table_path: str, checkpoint: str, gap_minutes: int = sessions.GAP_MINUTES, trigger: dict | None = None) -> StreamingQuery:
    """Append each client's session once the stream has passed its end by more than the gap, whoever
    sent the later message. A session is forgotten when it is appended; :func:`close_client_sessions`
    appends those still open when the topic is complete."""

    def step(batch: DataFrame, still_open: DataFrame, reached) -> tuple[DataFrame, DataFrame]:
        return sessions.ended_sessions(still_open.unionByName(sessions.session_sums(batch, gap_minutes)), gap_minutes, reached)

    tickets = parse_payloads(messages, keep=("timestamp",)).select("timestamp", "client_id", "ticket_id", "priority")
    return _start(tickets, table_path, checkpoint, trigger, CarriedTable(checkpoint, sessions.SUMS_DDL), step)


def close_client_sessions(spark: SparkSession, table_path: str, checkpoint: str, gap_minutes: int = sessions.GAP_MINUTES) -> None:
    """Append the sessions still open. Only for a topic to which no more messages come; calling it again
    changes nothing."""
    carried = CarriedTable(checkpoint, sessions.SUMS_DDL)
    rest = sessions.summed_sessions(carried.after(spark, carried.last_batch(spark)), gap_minutes)
    rest.write.mode("overwrite").parquet(f"{table_path}/batch={CLOSING_BATCH}")
