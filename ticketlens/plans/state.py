"""The ticket state table: one current row per ticket_id, merged batch after batch.

Tickets are divided into buckets by a hash of their id. A merge reads and rewrites only the
buckets that its messages touch, each into a new folder. A manifest, one row of one file, then
names the folder of every bucket together with the offsets up to which messages were merged.
It is written last, so a merge that dies midway leaves the previous state current, and readers
never see half a merge.

Messages below a partition's offset in the manifest are skipped, which makes merging the same
messages again a no-op.

A stream merges many micro-batches, each of which touches most buckets. Its merges therefore leave the
buckets alone and add a layer, a version of its ticket for each message. LAYERS layers of one level are
put together to one of the next, with one row per ticket, so a message is written again only once per
level, however large the table has become. Readers take the latest row over buckets and layers; a merge
without a micro-batch moves the layers into the buckets.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.model import ENRICHED_COLUMNS
from ticketlens.operators.history import STATE_COLUMNS, VERSION_ORDER, latest_versions
from ticketlens.sources.tables import remove_folder

STATE_DDL = (
    "partition int, offset bigint, key string, ticket_id string, client_id string, created_at string, "
    "subject string, type string, priority string, support_team string, priority_level int, "
    "timestamp timestamp, versions bigint"
)
# `folders` has the current folder of each bucket that holds tickets, `marks` the next offset to
# merge of each topic partition, `next_batch` the next micro-batch of a stream, `layers` the folders of
# each level of layers.
MANIFEST_DDL = (
    "version bigint, buckets int, folders map<int, string>, marks map<int, bigint>, next_batch bigint, layers array<array<string>>"
)

BUCKETS = 64
LAYERS = 32


@dataclass(frozen=True)
class Manifest:
    version: int = 0
    buckets: int = BUCKETS
    folders: dict = field(default_factory=dict)
    marks: dict = field(default_factory=dict)
    next_batch: int = 0
    layers: list | None = None

    @property
    def layer_folders(self) -> list[str]:
        return [folder for level in self.layers or [] for folder in level]


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per ticket: its latest version, and the sum of ``versions``."""
    carried = [c for c in ENRICHED_COLUMNS if c != "ticket_id"]
    merged = rows.groupBy(*keys, "ticket_id").agg(
        F.max(F.struct(*VERSION_ORDER, *carried)).alias("_latest"), F.sum("versions").cast("bigint").alias("versions")
    )
    return merged.select(*(F.col(c) if c in ("ticket_id", "versions") else F.col(f"_latest.{c}").alias(c) for c in STATE_COLUMNS), *keys)


class TicketStateTable:
    def __init__(self, path: str, buckets: int = BUCKETS):
        """``buckets`` counts for a new table; an existing one keeps its own number. Choose it so
        that a bucket of the expected table is about a file's size."""
        self.path = path.rstrip("/")
        self.marks_path = f"{self.path}/marks"
        self.buckets = buckets
        # What this object wrote and a later merge replaced: (version that replaced it, folder).
        self._replaced: list[tuple[int, str]] = []
        self._written: set[str] = set()

    def manifest(self, spark: SparkSession) -> Manifest:
        try:
            last = spark.read.schema(MANIFEST_DDL).parquet(self.marks_path).orderBy(F.desc("version")).first()
        except AnalysisException:
            last = None
        return Manifest(*last) if last else Manifest(buckets=self.buckets)

    def version(self, spark: SparkSession) -> int:
        return self.manifest(spark).version

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], STATE_DDL)
        return spark.read.schema(STATE_DDL).parquet(*(f"{self.path}/{f}" for f in folders)).select(*STATE_COLUMNS)

    def current(self, spark: SparkSession) -> DataFrame:
        """The current rows of the state table."""
        now = self.manifest(spark)
        rows = self._rows(spark, [*sorted(now.folders.values()), *now.layer_folders])
        return _merged(rows) if now.layer_folders else rows

    def merge(self, enriched: DataFrame, batch_id: int | None = None) -> int:
        """Merge enriched messages (with partition, offset and timestamp); return the version.

        A ticket's row is replaced only by a later message (timestamp, then offset, then
        partition); ``versions`` adds the new messages of the ticket. The messages not yet merged
        are written once to a staging folder inside the table, so the input is parsed once.

        Micro-batches of a stream may bring messages out of offset order. They are known by
        ``batch_id`` instead of their offsets: one that was merged before changes nothing.
        """
        spark = enriched.sparkSession
        now = self.manifest(spark)
        if batch_id is not None:
            return now.version if batch_id < now.next_batch else self._add_layer(enriched, now, batch_id)
        fresh = enriched
        if now.marks:
            marks = F.create_map(*(F.lit(x) for mark in now.marks.items() for x in mark))
            fresh = enriched.where(F.col("offset") >= F.coalesce(F.try_element_at(marks, "partition"), F.lit(0)))

        run = uuid.uuid4().hex[:12]
        staged = f"staging-{run}"
        fresh.select(*STATE_COLUMNS[:-1]).write.parquet(f"{self.path}/{staged}")
        self._written.add(staged)
        fresh = spark.read.schema(STATE_DDL).parquet(f"{self.path}/{staged}").drop("versions")
        # One row per topic partition, and at most one per bucket.
        marks = self._marks_after(fresh, now)
        if marks is None:
            self._remove(spark, staged)
            return now.version
        bucket = F.pmod(F.xxhash64("ticket_id"), F.lit(now.buckets)).cast("int")
        layers = self._rows(spark, now.layer_folders)
        ids = fresh.where("ticket_id is not null").select("ticket_id").union(layers.select("ticket_id"))
        touched = sorted(r.bucket for r in ids.select(bucket.alias("bucket")).distinct().collect())
        before = self._rows(spark, [now.folders[b] for b in touched if b in now.folders])
        rows = before.unionByName(layers).unionByName(latest_versions(fresh)).withColumn("bucket", bucket)
        _merged(rows, "bucket").write.partitionBy("bucket").parquet(f"{self.path}/tickets-{run}")
        new = {b: f"tickets-{run}/bucket={b}" for b in touched}
        version = self._write_manifest(spark, Manifest(now.version + 1, now.buckets, {**now.folders, **new}, marks, now.next_batch, []))

        self._written.update(new.values())
        self._remove(spark, staged)
        self._clean(spark, version, [*(now.folders[b] for b in touched if b in now.folders), *now.layer_folders])
        return version

    def _add_layer(self, batch: DataFrame, now: Manifest, batch_id: int) -> int:
        """Merge a micro-batch as a layer of its own, and put full levels together."""
        spark, run = batch.sparkSession, uuid.uuid4().hex[:12]
        marks = self._marks_after(batch, now) or now.marks
        rows = batch.where("ticket_id is not null").withColumn("versions", F.lit(1).cast("bigint")).select(*STATE_COLUMNS)
        layers, replaced = [list(level) for level in now.layers or []], []
        for level in range(len(layers) + 1):
            folder = f"layer-{run}-{level}"
            rows.write.parquet(f"{self.path}/{folder}")
            self._written.add(folder)
            layers[level:] = [[*(layers[level] if level < len(layers) else []), folder], *layers[level + 1 :]]
            if len(layers[level]) < LAYERS:
                break
            rows, replaced, layers[level] = _merged(self._rows(spark, layers[level])), [*replaced, *layers[level]], []
        version = self._write_manifest(spark, Manifest(now.version + 1, now.buckets, now.folders, marks, batch_id + 1, layers))
        self._clean(spark, version, replaced)
        return version

    def _marks_after(self, fresh: DataFrame, now: Manifest) -> dict | None:
        """The next offset to merge of each partition after the messages; None if there are none."""
        ends = fresh.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")).collect()
        return {**now.marks, **{r.partition: max(r.next_offset, now.marks.get(r.partition, 0)) for r in ends}} if ends else None

    def _write_manifest(self, spark: SparkSession, new: Manifest) -> int:
        row = (new.version, new.buckets, new.folders, new.marks, new.next_batch, new.layers)
        spark.createDataFrame([row], MANIFEST_DDL).coalesce(1).write.mode("append").parquet(self.marks_path)
        return new.version

    def _clean(self, spark: SparkSession, version: int, now_replaced: list[str]) -> None:
        """Remove the folders that were replaced before the current merge. Those that it replaced
        itself stay until the next, for readers that have just begun."""
        self._replaced += [(version, folder) for folder in now_replaced]
        for replaced, folder in self._replaced:
            if replaced < version:
                self._remove(spark, folder)
        self._replaced = [r for r in self._replaced if r[0] == version]

    def _remove(self, spark: SparkSession, folder: str) -> None:
        """Remove a folder of the table, if this object wrote it; what earlier runs left stays."""
        if folder in self._written:
            remove_folder(spark, f"{self.path}/{folder}")
            self._written.discard(folder)
