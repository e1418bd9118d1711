"""Token counts of whole texts by a compiled transducer, chunk by chunk."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame

from ticketlens.llm.tables import SPACES
from ticketlens.llm.transducer import WordTransducer

CHUNK = 65_536


@lru_cache(maxsize=1)
def transducer(spec: str) -> WordTransducer:
    """One transducer per worker process, so what it has compiled serves all its tasks."""
    return WordTransducer(spec)


def read_spec(path: str | None = None) -> str:
    """The tokenizer file's text, read where the job starts and sent along with the tasks (a
    vocabulary file, so its size is that of the file). By default `word_bpe_49k.json` in the folder
    that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the tokenizer's state, whatever state it is entered in.

    White space brings every state back to the start, so the state on entry only matters for the
    `head` before the first white space, and the state on leaving only holds the `tail` after the
    last. `count` is the tokens between. A chunk without white space has no `tail` (None): it
    passes the state on with its text added.
    """

    head: str
    count: int = 0
    tail: str | None = None


def chunk_parts(text: str) -> tuple[str, str, str | None]:
    """A chunk's text before its first white space, from there to its last, and after that."""
    first = min((i for i in map(text.find, SPACES) if i >= 0), default=None)
    if first is None:
        return text, "", None
    last = max(map(text.rfind, SPACES))
    return text[:first], text[first:last], text[last + 1 :]


def compose(a: ChunkMap, b: ChunkMap, machine: WordTransducer) -> ChunkMap:
    """First `a`, then `b`. Associative, so any grouping of the chunks gives the same."""
    if a.tail is None:
        return ChunkMap(a.head + b.head, b.count, b.tail)
    if b.tail is None:
        return ChunkMap(a.head, a.count, a.tail + b.head)
    return ChunkMap(a.head, a.count + machine.count([a.tail + b.head])[0] + b.count, b.tail)


def scan(maps: list[ChunkMap], machine: WordTransducer) -> list[ChunkMap]:
    """The composition of each prefix of the chunks, in a logarithmic number of levels."""
    if len(maps) < 2:
        return maps
    pairs = scan([compose(a, b, machine) for a, b in zip(maps[::2], maps[1::2])], machine)
    return [maps[0], *(pairs[i // 2] if i % 2 else compose(pairs[i // 2 - 1], maps[i], machine) for i in range(1, len(maps)))]


def count_texts(texts: list[str], machine: WordTransducer, chunk: int = CHUNK) -> list[int]:
    """The tokens of each text. All chunks of all texts are counted together, then the chunk maps of
    each text are composed."""
    parts = [[chunk_parts(t[i : i + chunk]) for i in range(0, len(t), chunk)] for t in texts]
    counts = iter(machine.count([inner for p in parts for _, inner, _ in p]))
    wholes = [scan([ChunkMap(head, next(counts), tail) for head, _, tail in p], machine)[-1:] for p in parts]
    ends = iter(machine.count([f"{w.head} {w.tail or ''}" for whole in wholes for w in whole]))
    return [sum(w.count + next(ends) for w in whole) for whole in wholes]


def count_tokens(docs: DataFrame, spec: str, limit: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`: its key, the bytes and tokens of its text, and whether the
    tokens exceed `limit`.

    A null text counts as empty (no bytes, no tokens). Null and repeated keys stay as they are, and
    other columns are not read. Special strings inside a text count as one token each.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = transducer(spec)
        for batch in batches:
            batch["n_tokens"] = count_texts(batch.pop("t").fillna("").tolist(), machine)
            yield batch

    source = docs.select(docs[key].alias("k"), docs[text].alias("t")).selectExpr("k", "coalesce(octet_length(t), 0L) n_bytes", "t")
    counted = source.mapInPandas(run, f"k {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.selectExpr(f"k as {key}", "n_bytes", "n_tokens", f"n_tokens > {limit} as over_limit")
