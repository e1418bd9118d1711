"""Removing passages that repeat word for word anywhere in the corpus.

A window is WINDOW consecutive words. Its minimiser is the GRAM-word sequence in it with the smallest
hash, so equal windows have equal minimisers, and most neighbouring windows share one. Such a run of
windows, a super-k-mer, travels as one packed string to the bucket of its minimiser, where sorting
counts the windows exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import parked

WINDOW, GRAM = 35, 8
#: Bits of the table that marks repeated minimisers: 16 MB, whatever the input. As it fills up, more
#: unrepeated runs are shipped and then found to be single; the result stays the same.
MARKS = 1 << 27
#: Distinct strings of one bucket that a task sorts; fuller buckets are split over several tasks.
BUCKET_ROWS = 50_000


def runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The super-k-mers of a text: minimiser hash, first window and number of windows of each."""
    n = len(words) - WINDOW + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    word = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    gram = np.zeros(len(words) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + word[i : i + len(gram)]
    gram = (gram ^ gram >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    gram ^= gram >> np.uint64(32)
    at = np.lib.stride_tricks.sliding_window_view(gram, WINDOW - GRAM + 1).argmin(axis=1) + np.arange(n)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return gram[at[first]].view(np.int64), first, np.diff(first, append=n)


def _source(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key, a hash to tell texts with equal keys apart, and the text."""
    return docs.select(F.col(key).alias("k"), F.xxhash64(text).alias("t"), F.coalesce(text, F.lit("")).alias("body"))


def repeated_marks(docs: DataFrame, text: str) -> np.ndarray:
    """A table of MARKS bits with those of the minimisers found at two or more places set."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs(t.encode("utf-8", "surrogatepass").split())[0] for t in batch["body"]]
            yield pd.DataFrame({"m": np.concatenate([np.empty(0, np.int64), *found])})

    counted = docs.select(F.coalesce(text, F.lit("")).alias("body")).mapInPandas(run, "m long").groupBy("m").count().where("count > 1")
    bit = F.pmod("m", F.lit(MARKS))
    filled = counted.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(m, {MARKS}) & 63 as int))")).alias("bits")).toPandas()
    marks = np.zeros(MARKS >> 6, np.int64)
    marks[filled["at"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return marks


def _shipped(source: DataFrame, marks: np.ndarray, key_type: str) -> DataFrame:
    """Each super-k-mer with a marked minimiser as one packed string."""
    shared = source.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, t, body in zip(batch["k"], batch["t"], batch["body"]):
                words = body.encode("utf-8", "surrogatepass").split()
                hashes, first, size = runs(words)
                bit = hashes % MARKS
                for i in np.flatnonzero(shared.value[bit >> 6] >> (bit & 63) & 1):
                    rows.append((k, t, first[i], hashes[i], b" ".join(words[first[i] : first[i] + size[i] + WINDOW - 1])))
            yield pd.DataFrame(rows, columns=["k", "t", "first", "m", "packed"])

    return source.mapInPandas(run, f"k {key_type}, t long, first long, m long, packed binary")


def _count_bucket(rows: list[tuple]) -> Iterator[tuple]:
    """For the strings of one bucket or slice: (m, string, window's place, digest, repeated). In a slice,
    each distinct window gives its digest once."""
    windows = []
    for i, (_, _, packed, copies, _) in enumerate(rows):
        ends = [j for j, b in enumerate(packed) if b == 32] + [len(packed)]
        begins = [0, *(e + 1 for e in ends[:-1])]
        windows += [(packed[begins[j] : ends[j + WINDOW - 1]], i, j, copies) for j in range(len(ends) - WINDOW + 1)]
    windows.sort()
    at = 0
    while at < len(windows):
        end, text, total = at, windows[at][0], 0
        while end < len(windows) and windows[end][0] == text:
            total += windows[end][3]
            end += 1
        digest = hashlib.blake2b(text, digest_size=16).digest() if rows[0][4] > 1 else None
        for _, i, j, _ in windows[at:end]:
            if total > 1 or digest:
                yield *rows[i][:2], j, digest, total > 1
            digest = None
        at = end


def _buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts each bucket as it passes; the rows come sorted by bucket."""
    columns, waiting, bucket = ["m", "string", "place", "digest", "repeated"], [], None
    for batch in batches:
        out: list[tuple] = []
        for row in batch[["m", "string", "packed", "copies", "slices", "slice"]].itertuples(index=False, name=None):
            if (row[0], row[5]) != bucket:
                out += _count_bucket(waiting)
                waiting, bucket = [], (row[0], row[5])
            waiting.append(row[:5])
        yield pd.DataFrame(out, columns=columns)
    yield pd.DataFrame(list(_count_bucket(waiting)), columns=columns)


def repeated_windows(shipped: DataFrame) -> DataFrame:
    """m, string (a hash of the packed string) and `mask`, a bit for each of its windows whose words
    also start elsewhere.

    Copies of a string are counted before they are shuffled. Where a bucket is split, windows that are
    single in their slice are compared by digest with all windows of the other slices.
    """
    strings = shipped.groupBy("m", "packed").agg(F.count("*").alias("copies")).withColumn("string", F.xxhash64("packed"))
    full = parked(shipped.groupBy("m").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_ROWS).selectExpr("m", f"ceil(n / {BUCKET_ROWS}) slices"), "full-buckets")
    sliced = strings.join(full, "m", "left").withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn("slice", F.pmod("string", F.col("slices")))
    counted = parked(sliced.repartition("m", "slice").sortWithinPartitions("m", "slice").mapInPandas(_buckets, "m long, string long, place int, digest binary, repeated boolean"), "windows")
    elsewhere = counted.where("digest is not null").groupBy("digest").count().where("count > 1")
    across = counted.where("not repeated").join(elsewhere, "digest", "left_semi").select(counted.columns)
    return counted.where("repeated").unionByName(across).groupBy("m", "string").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("mask"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """One row per document: key, n_words, n_removed and kept_sha256, and with `with_text` the kept text.

    Every word covered by a window that also starts anywhere else, in the same document too, is
    removed; windows are judged on the input. Kept words are joined by one space. A null text counts
    as empty. Repeated rows repeat each other and lose all their windows.
    """
    key_type = docs.schema[key].dataType.simpleString()
    source = _source(docs, key, text)
    shipped = parked(_shipped(source, repeated_marks(docs, text), key_type), "super-k-mers")
    # Stored first, so that the join below shuffles both sides anew and a string found in very many
    # documents can be split over tasks.
    masks = parked(repeated_windows(shipped), "masks")
    # A text's marked runs are no more than its words.
    found = (
        shipped.select("k", "t", "first", "m", F.xxhash64("packed").alias("string"))
        .join(masks, ["m", "string"])
        .groupBy("k", "t")
        .agg(F.sort_array(F.collect_set(F.struct("first", "mask"))).alias("found"))
        .select(F.col("k").alias("fk"), F.col("t").alias("ft"), F.col("found.first").alias("first"), F.col("found.mask").alias("mask"))
    )
    joined = source.join(found, F.col("k").eqNullSafe(F.col("fk")) & (F.col("t") == F.col("ft")), "left").select("k", "body", "first", "mask")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, body, first, mask in zip(batch["k"], batch["body"], batch["first"], batch["mask"]):
                words = kept = body.encode("utf-8", "surrogatepass").split()
                if first is not None:
                    edge = np.zeros(len(words) + 1, np.int64)
                    bits = (np.asarray(mask, np.int64)[:, None] >> np.arange(WINDOW - GRAM + 1)) & 1
                    run_at, place = np.nonzero(bits)
                    begin = np.asarray(first, np.int64)[run_at] + place
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + WINDOW, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                data = b" ".join(kept)
                rows.append((k, len(words), len(words) - len(kept), hashlib.sha256(data).hexdigest(), *([data.decode("utf-8", "surrogatepass")] if with_text else [])))
            yield pd.DataFrame(rows, columns=["k", "n_words", "n_removed", "kept_sha256", *["kept_text"] * with_text])

    schema = f"k {key_type}, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return joined.mapInPandas(run, schema).withColumnRenamed("k", key)
