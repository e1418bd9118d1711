"""Topics: read, publish and route messages over Kafka or a Parquet folder.

A transport exchanges ``(topic, key, value)`` rows. ``kafka`` is the production path and
needs the ``spark-sql-kafka-0-10`` package on the classpath. ``files`` keeps topics below one
folder; single topics can also be bound to an existing message table.

A file transport's folder holds two datasets. Batch jobs append to ``_appended``, divided by
topic and by block of offsets, so a reader of a range opens only its blocks. Streams write to
the folder itself, divided by topic, through Spark's file sink: its commit log names the files
that count, so what a stopped run left behind is never read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ticketlens.model import MESSAGE_SCHEMA
from ticketlens.operators.offsets import BOUNDS_DDL, Ranges, in_ranges, snapshot_bounds

# Partitions of a topic created by the file transport.
DEFAULT_TOPIC_PARTITIONS = 8

LOG_END_DDL = "next_offset bigint"

# Appended messages are divided into folders by offset >> BLOCK_BITS. One task of an append
# numbers its messages within one such block.
BLOCK_BITS = 33
APPENDED_SCHEMA = StructType([*MESSAGE_SCHEMA.fields, StructField("block", LongType())])


@dataclass(frozen=True)
class Transport:
    kind: str
    location: str
    options: dict = field(default_factory=dict)
    bound: dict = field(default_factory=dict)
    partitions: int = DEFAULT_TOPIC_PARTITIONS

    @classmethod
    def kafka(cls, bootstrap_servers: str, **options: str) -> "Transport":
        return cls("kafka", bootstrap_servers, dict(options))

    @classmethod
    def files(cls, root: str, bound: dict | None = None, partitions: int = DEFAULT_TOPIC_PARTITIONS) -> "Transport":
        """Topics under ``root``; ``bound`` maps topic names to existing message tables."""
        return cls("files", root.rstrip("/"), {}, dict(bound or {}), partitions)

    # Kafka options -----------------------------------------------------------------
    def kafka_read_options(self, topic: str, starting: str = "earliest", ending: str = "latest") -> dict:
        return {
            "kafka.bootstrap.servers": self.location,
            "subscribe": topic,
            "startingOffsets": starting,
            "endingOffsets": ending,
            **self.options,
        }

    def kafka_write_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.location, **self.options}

    def kafka_range_options(self, topic: str, ranges: Ranges) -> dict:
        """Options that read exactly the given offsets of the given partitions."""
        ends = [json.dumps({topic: {str(p): ranges[p][i] for p in sorted(ranges)}}) for i in (0, 1)]
        options = self.kafka_read_options(topic, *ends)
        del options["subscribe"]
        return {**options, "assign": json.dumps({topic: sorted(ranges)})}

    # Reading -----------------------------------------------------------------------
    def read(self, spark: SparkSession, topic: str, ranges: Ranges | None = None) -> DataFrame:
        """The stored messages of a topic, with the message schema: all, or those in ``ranges``.

        The ranges are given to the source: Kafka sends no other message, and from files only
        blocks and row groups that can hold them are read.
        """
        if ranges is not None:
            ranges = {p: (start, end) for p, (start, end) in ranges.items() if start < end}
            if not ranges:
                return spark.createDataFrame([], MESSAGE_SCHEMA)
        if self.kind == "kafka":
            options = self.kafka_read_options(topic) if ranges is None else self.kafka_range_options(topic, ranges)
            return spark.read.format("kafka").options(**options).load().select(*MESSAGE_SCHEMA.fieldNames())
        wanted = F.col("topic") == F.lit(topic)
        if ranges is not None:
            wanted &= in_ranges(ranges)
        if topic in self.bound:
            return spark.read.schema(MESSAGE_SCHEMA).parquet(self.bound[topic]).where(wanted)
        appended = self._stored(spark, self._appended_path, APPENDED_SCHEMA)
        streamed = self._stored(spark, self.location, MESSAGE_SCHEMA)
        if ranges is not None and appended:
            blocks = reduce(Column.__or__, (F.col("block").between(start >> BLOCK_BITS, end - 1 >> BLOCK_BITS) for start, end in ranges.values()))
            appended = appended.where(blocks)
        found = [d.where(wanted).select(*MESSAGE_SCHEMA.fieldNames()) for d in (streamed, appended) if d]
        return reduce(DataFrame.union, found) if found else spark.createDataFrame([], MESSAGE_SCHEMA)

    def bounds(self, spark: SparkSession, topic: str) -> DataFrame:
        """Per partition: smallest and largest stored offset, and the number of messages.

        Kafka is asked for its offsets and reads no message for them, so it leaves the number
        null. From files, only the two columns are read.
        """
        if self.kind != "kafka":
            return snapshot_bounds(self.read(spark, topic))
        settings = {"bootstrap.servers": self.location, **{k.removeprefix("kafka."): v for k, v in self.options.items() if k.startswith("kafka.")}}
        kafka, properties = spark._jvm.org.apache.kafka, spark._jvm.java.util.Properties()
        for name, value in settings.items():
            properties.setProperty(name, value)
        bytes_of = kafka.common.serialization.ByteArrayDeserializer
        consumer = kafka.clients.consumer.KafkaConsumer(properties, bytes_of(), bytes_of())
        try:
            return spark.createDataFrame(partition_ends(consumer, topic, kafka.common.TopicPartition, spark._jvm.java.util.ArrayList), BOUNDS_DDL)
        finally:
            consumer.close()

    def _stored(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    def read_stream(self, spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream, each message once, in append order."""
        if self.kind == "kafka":
            opts = self.kafka_read_options(topic)
            opts.pop("endingOffsets")
            return spark.readStream.format("kafka").options(**opts).load().select(*MESSAGE_SCHEMA.fieldNames())
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        logged = self._stored(spark, f"{self.location}/_spark_metadata", MESSAGE_SCHEMA)
        if topic in self.bound or logged:
            # The commit log of streams lies in the folder itself and is only followed from there.
            streams = [reader.parquet(self.bound.get(topic, self.location)).where(F.col("topic") == F.lit(topic))]
        else:
            streams = [reader.parquet(f"{self.location}/topic={topic}").withColumn("topic", F.lit(topic))]
        appended = f"{self._appended_path}/topic={topic}"
        if topic not in self.bound and self._stored(spark, appended, MESSAGE_SCHEMA):
            beside = reader.parquet(appended).withColumn("topic", F.lit(topic))
            streams = [*streams, beside] if logged or self._stored(spark, f"{self.location}/topic={topic}", MESSAGE_SCHEMA) else [beside]
        return reduce(DataFrame.union, [stream.select(*MESSAGE_SCHEMA.fieldNames()) for stream in streams])

    # Writing -----------------------------------------------------------------------
    def append(self, routed: DataFrame) -> None:
        """Append ``(topic, key, value)`` rows, each to the topic it names, in one write."""
        if self.kind == "kafka":
            routed.select("topic", "key", "value").write.format("kafka").options(**self.kafka_write_options()).save()
            return
        self._append_files(routed.select("topic", "key", "value"))

    def append_traced(self, routed: DataFrame) -> DataFrame:
        """Append rows as :meth:`append` does, to a file transport, and return them as stored.
        Further columns of ``routed`` are stored beside the message; readers of the topic don't
        see them."""
        first, stored = self._append_files(routed)
        new = (F.col("block") >= first >> BLOCK_BITS) & (F.col("offset") >= first)
        return routed.sparkSession.read.schema(stored).parquet(self._appended_path).where(new).drop("block")

    def _append_files(self, routed: DataFrame) -> tuple[int, StructType]:
        """Write the rows; return the first offset they can have and the columns written."""
        spark = routed.sparkSession
        base = self.log_end(spark)
        messages = self._file_messages(routed, base).withColumn("block", F.shiftright("offset", BLOCK_BITS))
        messages.write.mode("append").partitionBy("topic", "block").parquet(self._appended_path)
        self._record_log_end(spark, base, messages.rdd.getNumPartitions())
        return base, messages.schema

    @property
    def _appended_path(self) -> str:
        return f"{self.location}/_appended"

    @property
    def _log_end_path(self) -> str:
        # Folders starting with '_' are skipped when Spark lists the topic dataset.
        return f"{self.location}/_log_end"

    def log_end(self, spark: SparkSession) -> int:
        """The offset the next append to the file transport starts from."""
        try:
            ends = spark.read.schema(LOG_END_DDL).parquet(self._log_end_path)
        except AnalysisException:
            return 0
        value = ends.agg(F.max("next_offset")).first()[0]
        return int(value) if value is not None else 0

    def _file_messages(self, routed: DataFrame, base: int) -> DataFrame:
        """Give appended rows a topic partition, an offset and a timestamp, as a broker would.

        The partition is a hash of the key, or of the payload when there is no key. Offsets
        increase within a partition in append order and may have gaps, as broker offsets
        may: an append numbers its rows ``base + monotonically_increasing_id()``, a narrow,
        per-task step with no sort or shuffle.
        """
        part = F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(self.partitions)).cast("int")
        further = [c for c in routed.columns if c not in ("topic", "key", "value")]
        rows = routed.select(
            "topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), *further
        )
        return rows.select(
            "key",
            "value",
            "topic",
            part.alias("partition"),
            (F.lit(base).cast("bigint") + F.monotonically_increasing_id()).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
            *further,
        )

    def _record_log_end(self, spark: SparkSession, base: int, tasks: int) -> None:
        """Move the log end past every offset an append of ``tasks`` tasks can have used:
        ``monotonically_increasing_id()`` stays below ``tasks << BLOCK_BITS``."""
        spark.createDataFrame([(base + (tasks << BLOCK_BITS),)], LOG_END_DDL).write.mode("append").parquet(self._log_end_path)


def routed_messages(topic: Column, key: Column, value: Column) -> list[Column]:
    """Columns of a routed message: topic name, key and value as UTF-8 bytes."""
    return [topic.alias("topic"), key.cast("binary").alias("key"), value.cast("binary").alias("value")]


def partition_ends(consumer, topic: str, topic_partition, new_list) -> list[tuple[int, int, int, None]]:
    """Bounds of a topic's partitions as its broker knows them; empty partitions are left out."""
    asked = new_list()
    for info in consumer.partitionsFor(topic):
        asked.add(topic_partition(topic, info.partition()))
    first, end = consumer.beginningOffsets(asked), consumer.endOffsets(asked)
    return [(p.partition(), first[p], end[p] - 1, None) for p in asked if first[p] < end[p]]
