"""Packing documents into training sequences of a fixed length with little padding."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticketlens.llm.tables import parked
from ticketlens.llm.transducer import blocks

END_ID = 1
#: Pieces that one group packs on average. Groups are drawn at random, so each sees the same mix of
#: lengths and loses about one part-filled sequence.
GROUP_PIECES = 8192
#: Ids that a task holds before it hands them on.
HELD_IDS = 500_000
#: Characters whose distinct words are encoded together.
BLOCK_CHARS = 2_000_000
#: Words given to the tokenizer at once: what it returns takes far more memory than the ids.
RUN_WORDS = 5_000
#: A mark behind a letter. The letters are those that every Unicode version knows as letters.
LETTER_MARK = "([A-Za-zÀ-ÖØ-öø-ÿ])([,.!?;:])"


class BinTree:
    """First fit over bins of equal capacity: a tournament tree whose inner nodes hold the most
    room below them, so the leftmost bin with enough room is found in one descent."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)
        self.capacity = capacity

    def place(self, size: int) -> tuple[int, int]:
        """The bin that takes the piece, and the piece's offset in it."""
        room, at = self.room, 1
        while at < self.leaves:
            at *= 2
            if room[at] < size:
                at += 1
        found, offset = at - self.leaves, self.capacity - room[at]
        room[at] -= size
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return found, offset


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; no piece may exceed the capacity."""
    tree = BinTree(len(lengths), capacity)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        bins[i], offsets[i] = tree.place(int(lengths[i]))
    return bins, offsets


@lru_cache(maxsize=1)
def tokenizer(spec: str) -> Tokenizer:
    """One tokenizer per worker process. It takes no threads of its own: Spark's tasks use the cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(spec)


class KnownWords:
    """The ids of the words met lately, so that a word is encoded once for many texts.

    All are forgotten once they take more than `room`: their characters, and 8 more for each word.
    """

    def __init__(self, room: int = 10_000_000):
        self.room = room
        self.forget()

    def forget(self) -> None:
        self.taken = 0
        self.number: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def numbers(self, words: list[str], machine: Tokenizer) -> np.ndarray:
        """The number of each of these distinct words; word n has ids[ends[n] : ends[n + 1]]."""
        new = [w for w in words if w not in self.number]
        if self.taken + sum(map(len, new)) + 8 * len(new) > self.room:
            self.forget()
            new = words
        ids, sizes = [self.ids], [np.empty(0, np.int64)]
        for i in range(0, len(new), RUN_WORDS):
            found = [e.ids for e in machine.encode_batch_fast(new[i : i + RUN_WORDS], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), "<u4", sizes[-1].sum()))
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.taken += sum(map(len, new)) + 8 * len(new)
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=1)
def known_words(spec: str) -> KnownWords:
    """The words that a worker process knows under one tokenizer."""
    return KnownWords()


def encode(texts: list[str], machine: Tokenizer, known: KnownWords | None = None) -> Iterator[np.ndarray]:
    """The ids of each text, as unsigned 32-bit little-endian numbers.

    No token spans a space, or a letter and the mark behind it, so texts are cut there and each distinct
    word is encoded once while it is known. This needs a tokenizer that splits at spaces and drops them,
    and splits marks from letters.
    """
    known = known or KnownWords()
    for block in blocks(texts, BLOCK_CHARS):
        apart = pc.replace_substring_regex(pa.array(block, pa.large_string()), LETTER_MARK, r"\1 \2")
        lists = pc.split_pattern(apart, " ")
        words = lists.flatten().dictionary_encode()
        number = known.numbers(words.dictionary.to_numpy(zero_copy_only=False).tolist(), machine)
        word = number[words.indices.to_numpy()]
        begin = known.ends[word]
        sizes = known.ends[word + 1] - begin
        ends = np.concatenate([[0], np.cumsum(sizes)])
        # The ids of every word in turn, gathered from those of the known words.
        ids = known.ids[np.repeat(begin - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[lists.offsets.to_numpy()]
        for i in range(len(block)):
            yield ids[bounds[i] : bounds[i + 1]]


def token_pieces(docs: DataFrame, spec: str, capacity: int = 2048, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's ids, closed by the end id and cut into pieces of at most `capacity` ids:
    key, start, length, ids_crc32 and doc_tokens, and with `with_ids` the ids themselves.

    A null text counts as empty, so it gives one piece that holds the end id alone.
    """
    ids_column = ["ids"] if with_ids else []

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine, known = tokenizer(spec), known_words(spec)
        names = ["k", "start", "length", "ids_crc32", "doc_tokens", *ids_column]
        for batch in batches:
            rows, held = [], 0
            for k, ids in zip(batch["k"], encode(batch["t"].fillna("").tolist(), machine, known)):
                ids = np.append(ids, np.array([END_ID], "<u4"))
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((k, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), *([piece.astype(np.int32)] if with_ids else [])))
                held += len(ids) * with_ids
                if held > HELD_IDS:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"k {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select(docs[key].alias("k"), docs[text].alias("t")).mapInPandas(run, schema).withColumnRenamed("k", key)


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds sequence_id and offset to every piece: first-fit decreasing, run independently in
    groups drawn at random.

    The pieces in a sequence follow each other without gaps from offset 0. `pieces` needs a column
    `length` of 1 to `capacity`; its rows are stored and numbered first, so that a repeated task draws
    the same groups. Only numbers and lengths are packed; the other columns join the result. Repeated rows
    are packed each on its own; an empty table gives no rows.
    """
    stored = parked(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-stored.count() // group_pieces))
    drawn = stored.select("_piece", "length", F.pmod(F.xxhash64("_piece"), F.lit(groups)).alias("_group"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        return pd.DataFrame({"_piece": rows["_piece"], "sequence_id": (rows["_group"].to_numpy().astype(np.int64) << 32) + bins, "offset": offsets})

    placed = drawn.groupBy("_group").applyInPandas(run, "_piece long, sequence_id long, offset long")
    return stored.join(placed, "_piece").drop("_piece")
