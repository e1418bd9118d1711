"""Vectors compressed to a few bytes: each part of a vector becomes the index of a codebook entry.

The codebooks come from k-means in whole numbers, so every run and every number of tasks gives the same.
Its assignment is that of ball k-means, which compares a part with few entries and still finds the nearest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import parked

#: A component x becomes floor(SCALE * x).
SCALE = 4096
#: Whole components are held within this bound, so that sums of squares fit 64 bits.
BOUND = 1 << 26


def whole_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """The vectors (n, length) in whole numbers, cut into equal parts (n, parts, width); a length that
    can't be cut so is filled up with zeros."""
    fill = -vectors.shape[1] % parts
    scaled = np.floor(vectors.astype(np.float64) * SCALE).clip(-BOUND, BOUND).astype(np.int64)
    return np.pad(scaled, ((0, 0), (0, fill))).reshape(len(vectors), parts, -1)


def assign(points: np.ndarray, own: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, ties to the lower index, and its squared distance.

    `own` is the entry whose ball each point lies in so far; any choice gives the same result, a near one
    saves work. An entry at most as far from a point as its own is at most twice that far from its own
    entry. So a ball's neighbours are the entries within twice its radius. Points of its core, nearer
    than half way to the closest neighbour, stay. The others lie in rings around it, and those of a ring
    are compared with the neighbours that its outer edge reaches.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    away = ((points - entries[own]) ** 2).sum(axis=1)
    best, least = own.copy(), away.copy()
    for entry in np.unique(own):
        ball = np.flatnonzero(own == entry)
        near = np.argsort(between[entry], kind="stable")
        near = near[(near != entry) & (between[entry, near] <= 4 * away[ball].max())]
        ring = np.searchsorted(between[entry, near], 4 * away[ball], "right")
        for place, other in enumerate(near):
            reached = ball[ring > place]
            if not len(reached):
                break
            distance = ((points[reached] - entries[other]) ** 2).sum(axis=1)
            closer = (distance < least[reached]) | (distance == least[reached]) & (other < best[reached])
            best[reached[closer]], least[reached[closer]] = other, distance[closer]
    return best, least


def _lists(values: np.ndarray) -> pa.ListArray:
    """Rows of a matrix as an Arrow list each."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel()))


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _started(parts: int) -> Callable:
    """Vectors to whole parts, all in the ball of the first entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, vectors = batch.columns
            if batch.num_rows:
                points = whole_parts(_matrix(vectors, batch.num_rows), parts)
                columns = [*kept, _lists(points.reshape(len(points), -1).astype(np.int32)), _lists(np.zeros((len(points), parts), np.int16))]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "points", "codes"])

    return run


def _assigned(codebooks: np.ndarray, last: bool) -> Callable:
    """Each row with its new codes; then, once per task, one row that holds the task's sums and counts
    for the codebooks. In the `last` round the points are left out and the error is given instead."""
    parts, size, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, kept, names = np.zeros((parts, size, width + 1), np.int64), [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, (*kept, whole, before) = batch.num_rows, batch.columns
            names = batch.schema.names[: len(kept)]
            points, own = _matrix(whole, rows).reshape(rows, parts, width).astype(np.int64), _matrix(before, rows)
            codes, error = np.empty((rows, parts), np.int16), np.zeros(rows, np.int64)
            for p in range(parts):
                codes[:, p], distance = assign(points[:, p], own[:, p], codebooks[p])
                error += distance
                if not last:
                    sums[p, :, width] += np.bincount(codes[:, p], minlength=size)
                    for i in range(width):
                        # Exact, since a batch's sums stay far below 2^53.
                        sums[p, :, i] += np.bincount(codes[:, p], points[:, p, i], size).astype(np.int64)
            if last:
                yield pa.RecordBatch.from_arrays([*kept, _lists(codes), pa.array(error)], names=[*names, "codes", "error"])
            else:
                yield pa.RecordBatch.from_arrays([*kept, whole, _lists(codes), pa.nulls(rows, pa.list_(pa.int64()))], names=[*names, "points", "codes", "sums"])
        if kept and not last:
            nothing = [pa.nulls(1, column.type) for column in kept]
            yield pa.RecordBatch.from_arrays([*nothing, pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.list_(pa.int16())), _lists(sums.reshape(1, -1))], names=[*names, "points", "codes", "sums"])

    return run


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (), parts: int = 8, size: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they index.

    The rows have `key`, the columns `keep`, `codes` (an index per part) and `error`, the squared distance
    to the entries that stand for the vector. Left out are vectors that are null, hold a null or a
    component that is no finite number, or are not as long as most. The `size` vectors with the smallest
    keys (null last, equal keys by vector) start the codebooks; each round assigns all parts and moves an
    entry to the rounded-down mean of its parts, if it has any. An empty table gives no rows and empty
    codebooks.

    What reaches the driver is a sum per codebook component. The rows stay in Spark's cache between
    rounds, on disk where memory is short, and a lost executor's share is computed anew from the table.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    names = [f"_{i}" for i in range(1 + len(keep))]
    whole = vectors.where(F.col(vector).isNotNull() & finite).select(*(F.col(c).alias(n) for c, n in zip((key, *keep), names)), F.col(vector).alias("vector"))
    length = whole.agg(F.mode(F.size("vector"), True)).first()[0]
    whole = whole.where(F.size("vector") == F.lit(length))
    kinds = ", ".join(f"{n} {t}" for n, t in whole.dtypes[:-1])
    started = whole.mapInArrow(_started(parts), f"{kinds}, points array<int>, codes array<smallint>")
    first = [r[0] for r in whole.orderBy(F.asc_nulls_last("_0"), "vector").limit(size).select("vector").collect()]
    codebooks = whole_parts(np.array(first, np.float64).reshape(len(first), -1), parts).transpose(1, 0, 2) if first else np.empty((parts, 0, 0), np.int64)

    state, held = started, None
    for _ in range(rounds if first else 0):
        moved = state.mapInArrow(_assigned(codebooks, last=False), f"{kinds}, points array<int>, codes array<smallint>, sums array<bigint>").persist()
        totals = moved.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
        sums = np.array([r.total for r in totals], np.int64).reshape(*codebooks.shape[:2], -1)
        counts = sums[:, :, -1:]
        codebooks = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)
        if held:
            held.unpersist()
        state, held = moved.where("sums is null").drop("sums"), moved
    coded = parked(state.mapInArrow(_assigned(codebooks, last=True), f"{kinds}, codes array<smallint>, error bigint"), "vector-codes")
    if held:
        held.unpersist()
    return coded.select(*(F.col(n).alias(c) for c, n in zip((key, *keep), names)), "codes", "error"), codebooks
