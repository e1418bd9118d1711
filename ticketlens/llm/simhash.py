"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.components import connected_components
from ticketlens.llm.tables import parked

SEED = 42
#: Fingerprints of one shard that a task looks up; larger shards have their lookups split.
SLICE = 20_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    Letters A-Z are lowered; a text with fewer words than a shingle is one shingle, and a text
    without words has fingerprint 0. A bit is set if it is set in over half of the shingles' hashes.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for start in range(0, total, 1 << 16):
        part = words[start : start + (1 << 16) + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in joined])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), signed=True)


class BkForest:
    """A BK-tree for each shard, built and searched for all shards at once.

    `items` are unsigned. A node's children are keyed by their Hamming distance to it. An item goes to the child at its own
    distance, and becomes that child where there is none. `shards` must be sorted.
    """

    def __init__(self, shards: np.ndarray, items: np.ndarray):
        self.items = items
        self.root = np.searchsorted(shards, shards)
        at, rest = self.root.copy(), np.arange(len(items))
        rest = rest[rest != self.root]
        edges = []
        while len(rest):
            key = at[rest] << 7 | np.bitwise_count(items[rest] ^ items[at[rest]]).astype(np.int64)
            keys, first, place = np.unique(key, return_index=True, return_inverse=True)
            children = rest[first]
            edges.append((keys, children))
            at[rest] = children[place]
            rest = rest[at[rest] != rest]
        self.keys = np.concatenate([k for k, _ in edges]) if edges else np.empty(0, np.int64)
        self.children = np.concatenate([c for _, c in edges]) if edges else np.empty(0, np.int64)
        order = np.argsort(self.keys)
        self.keys, self.children = self.keys[order], self.children[order]

    def within(self, queries: np.ndarray, radius: int, block: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) of items at most `radius` bits apart in the same shard, a batch at a
        time. Only edges whose distance lies within the radius of the query's own are followed."""
        waiting = [(queries[i : i + block // 8], self.root[queries[i : i + block // 8]]) for i in range(0, len(queries), block // 8)]
        while waiting:
            query, node = waiting.pop()
            apart = np.bitwise_count(self.items[query] ^ self.items[node]).astype(np.int64)
            near = apart <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.keys, node << 7 | np.maximum(apart - radius, 0))
            count = np.searchsorted(self.keys, node << 7 | (apart + radius), "right") - low
            ends = np.cumsum(count)
            if len(ends) and ends[-1]:
                child = self.children[np.repeat(low - (ends - count), count) + np.arange(ends[-1])]
                query = np.repeat(query, count)
                waiting += [(query[i : i + block], child[i : i + block]) for i in range(0, len(child), block)]


def joined_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the classes of each pair; a class is named by its smallest member."""
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return label
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def _link_shards(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        table = pd.concat(rows, ignore_index=True)
        shards = pd.factorize(pd.MultiIndex.from_frame(table[["shard", "slice"]]), sort=False)[0]
        order = np.argsort(shards, kind="stable")
        items, asks, shards = table["fp"].to_numpy().view(np.uint64)[order], table["asks"].to_numpy()[order], shards[order]
        several = np.bincount(shards)[shards] > 1
        items, asks, shards = items[several], asks[several], shards[several]
        forest = BkForest(shards, items)
        label = np.arange(len(items))
        for query, node in forest.within(np.flatnonzero(asks), radius):
            label = joined_labels(label, query, node)
        moved = np.flatnonzero(label != np.arange(len(items)))
        yield pd.DataFrame({"a": items[moved].view(np.int64), "b": items[label[moved]].view(np.int64)})

    return run


def near_links(prints: DataFrame, radius: int = 3, blocks: int = 4, slice_rows: int = SLICE) -> DataFrame:
    """Links (a, b) that join exactly the fingerprints a chain of steps of at most `radius` bits joins.

    `prints` has distinct fingerprints `fp`. The 64 bits are cut into `blocks` blocks; two
    fingerprints within the radius agree in at least `blocks - radius` of them, so each choice of
    that many blocks, with the bits in them, is a shard and every close pair meets in one. Each shard
    has a BK-tree. The tree of a shard with over `slice_rows` rows is sent to several tasks, and each
    looks up its slice of the rows, so work on a crowded shard is shared. Within a shard only a link
    from each row to its class is given, never all pairs. More blocks give smaller shards and more rows.
    """
    if blocks <= radius:
        raise ValueError("more blocks than the radius are needed")
    edge = [64 * i // blocks for i in range(blocks + 1)]
    bits = [sum(1 << b for b in range(edge[i], edge[i + 1])) for i in range(blocks)]
    masks = [sum(bits[i] for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("choice", "part")).select("fp", F.struct("choice", "part").alias("shard"))
    crowded = parked(keyed.groupBy("shard").count().where(F.col("count") > slice_rows).selectExpr("shard", f"cast(ceil(count / {slice_rows}) as int) slices"), "shards")
    sliced = (
        keyed.join(crowded, "shard", "left")
        .select(F.xxhash64("shard").alias("shard"), "fp", F.coalesce("slices", F.lit(1)).alias("slices"))
        .select("shard", "fp", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "slices")
        .select("shard", "slice", "fp", (F.pmod(F.xxhash64("fp"), F.col("slices")) == F.col("slice")).alias("asks"))
    )
    return sliced.repartition("shard", "slice").mapInPandas(_link_shards(radius), "a long, b long")


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every row and the fingerprint of its whole text as `fp`; null is empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["fp"] = [fingerprint(t, shingle) for t in batch.pop("_text").fillna("")]
            yield batch

    source = docs.select(*(docs[c].alias(f"_{i}") for i, c in enumerate(keep)), docs[text].alias("_text"))
    schema = ", ".join(f"_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep))
    return source.mapInPandas(run, f"{schema}, fp long").select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(keep)), "fp")


def link_documents(docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id") -> DataFrame:
    """One row per document: its key, its fingerprint in hexadecimal, and `component_id`, the
    smallest key that it reaches over fingerprints at most `radius` bits apart.

    Copies share a fingerprint and are joined once as such. Null keys get a component like others
    and never name one, unless all of its keys are null. An empty table gives no rows.
    """
    stored = parked(fingerprints(docs, shingle, keep=(key,)).withColumnRenamed(key, "k"), "fingerprints")
    prints = parked(stored.groupBy("fp").agg(F.min("k").alias("k")), "prints")
    classes = connected_components(near_links(prints.select("fp"), radius))
    named = prints.join(classes, F.col("fp") == F.col("node"), "left").select("fp", "k", F.coalesce("component", "fp").alias("class"))
    lowest = named.groupBy("class").agg(F.min("k").alias("component_id"))
    labels = named.join(lowest, "class").select("fp", "component_id")
    return stored.join(labels, "fp").select(F.col("k").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of `docs` without near duplicates: of each class that `link_documents` finds, one row.

    Rows are told apart by 128 bits of hashes over all columns, so null and repeated keys do no harm.
    """
    row = F.concat(*(F.hex(F.xxhash64(F.lit(seed), *docs.columns)) for seed in (1, 2)))
    numbered = docs.withColumn("_row", row)
    kept = link_documents(numbered, shingle, radius, key="_row").where("_row = component_id").select("_row").distinct()
    # Most rows are kept, so the texts meet the kept rows by a shuffle at every size; dropping repeated
    # rows then needs no other one.
    return numbered.join(kept.hint("merge"), "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)
