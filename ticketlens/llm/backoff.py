"""The log-probability of whole texts under a language model learned from the corpus.

The model is a weighted backoff automaton over words. It grows with the corpus, so no task holds it all:
texts are packed into blocks, the word pairs of all blocks are counted together, and each block gets the
counts of its own pairs back and builds its part of the automaton.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import parked

#: Tokens packed into one block, and distinct words and pairs that are counted by one task, on average.
BLOCK, BUCKET = 2_000_000, 2_000_000
#: Weight of the word's own probability against the counts of the words seen after a history.
PRIOR = 100.0
#: Tokens that one lane of the traversal reads.
LANE = 2048

#: White space can't be a word: these stand for the end of a text and for the history at its start.
END, START = b"\n", b" "
_SPACE = re.compile(r"[\x20\x09-\x0D]")
_SLICE = 4_000_000


def packed(numbers: np.ndarray) -> bytes:
    """Numbers in few bytes: equal places of all numbers side by side, then compressed."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, count: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, "zstd", asbytes=True), np.uint8).reshape(size, count)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def word_lists(text: str) -> Iterator[list[bytes]]:
    """The words of a text with A-Z in lower case, a bounded stretch at a time."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + _SLICE)
        end = space.start() if space else len(text)
        yield text[at:end].encode("utf-8", "surrogatepass").lower().split()
        at = end


@dataclass
class Block:
    """Texts, or pieces of long ones, as numbers of words. `pieces` has for each its row, key, whether it
    is held out, the number of the word before it and its tokens."""

    number: dict = field(default_factory=defaultdict)
    tokens: list = field(default_factory=list)
    pieces: list = field(default_factory=list)
    size: int = 0

    def __post_init__(self):
        self.number.default_factory = self.number.__len__
        self.number[END], self.number[START]

    def add(self, row: int, key, held: bool, before: bytes, words: list[bytes]) -> None:
        self.pieces.append((row, key, held, self.number[before], len(words)))
        self.tokens.append(np.fromiter(map(self.number.__getitem__, words), np.uint32, len(words)))
        self.size += len(words)

    def row(self, block: int) -> tuple:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in self.number), np.uint64, len(self.number))
        train = sum(length for _, _, held, _, length in self.pieces if not held)
        return (block, packed(np.concatenate(self.tokens)), self.size, train, packed(hashes), len(hashes), *map(list, zip(*self.pieces)))


def _blocks(limit: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows and blocks are numbered within the task.
        row = block = TaskContext.get().partitionId() << 40
        names = ["block", "tokens", "n_tokens", "train_tokens", "words", "n_words", "row", "key", "held", "before", "length"]
        open_block = Block()
        for batch in batches:
            for key, held, text in zip(batch["key"].astype(object).where(batch["key"].notna(), None), batch["held"], batch["text"]):
                before, last = START, []
                for words in word_lists(text):
                    for start in range(0, len(words), limit):
                        if last:
                            open_block.add(row, key, held, before, last)
                            before = last[-1]
                        last = words[start : start + limit]
                        if open_block.size >= limit:
                            yield pd.DataFrame([open_block.row(block)], columns=names)
                            open_block, block = Block(), block + 1
                open_block.add(row, key, held, before, [*last, END])
                row += 1
                if open_block.size >= limit:
                    yield pd.DataFrame([open_block.row(block)], columns=names)
                    open_block, block = Block(), block + 1
        if open_block.size:
            yield pd.DataFrame([open_block.row(block)], columns=names)

    return run


def _mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """One hash of two."""
    h = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@dataclass
class Grams:
    """The distinct words and word pairs of a block. `keys` are their hashes in order, even for words and
    odd for pairs, and `order` leads from there to the words by number, then the pairs."""

    tokens: np.ndarray
    previous: np.ndarray
    starts: np.ndarray
    n_words: int
    pairs: np.ndarray
    keys: np.ndarray
    order: np.ndarray
    counts: np.ndarray


def grams(block) -> Grams:
    """`counts` are how often each key occurs in the block's texts to learn from. A start counts as a word."""
    tokens, hashes = unpacked(block.tokens, block.n_tokens, np.uint32).astype(np.int64), unpacked(block.words, block.n_words, np.uint64)
    lengths, held = np.asarray(block.length, np.int64), np.asarray(block.held, bool)
    starts = np.cumsum(lengths) - lengths
    previous = np.empty_like(tokens)
    previous[1:] = tokens[:-1]
    previous[starts] = np.asarray(block.before)
    learn = np.repeat(~held, lengths)
    # Sorted once, with a last bit that tells whether the pair counts.
    every = np.sort((previous * len(hashes) + tokens) * 2 + learn)
    first = np.flatnonzero(np.diff(every >> 1, prepend=-1))
    pairs, pair_counts = every[first] >> 1, np.add.reduceat(every & 1, first)
    counts = np.bincount(tokens[learn], minlength=len(hashes))
    counts[1] = np.count_nonzero((previous == 1) & learn)
    one = np.uint64(1)
    keys = np.concatenate([_mixed(hashes, 0) & ~one, _mixed(hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]) | one])
    order = np.argsort(keys)
    return Grams(tokens, previous, starts, len(hashes), pairs, keys[order], order, np.concatenate([counts, pair_counts])[order])


def _edges(buckets: int) -> np.ndarray:
    """Where each bucket of keys begins."""
    return np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)


def _dealt(buckets: int) -> Callable:
    """Each block's keys and counts, cut into buckets."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                g = grams(block)
                cuts = [*np.searchsorted(g.keys, _edges(buckets)), len(g.keys)]
                rows = [(block.block, i, b - a, packed(np.diff(g.keys[a:b], prepend=np.uint64(0))), packed(g.counts[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pd.DataFrame(rows, columns=["block", "bucket", "n", "keys", "counts"])

    return run


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    """The counts of a bucket over all blocks, given to each block in the order of its own keys."""
    keys = np.concatenate([np.cumsum(unpacked(k, n, np.uint64), dtype=np.uint64) for k, n in zip(rows["keys"], rows["n"])])
    counts = np.concatenate([unpacked(c, n, np.int64) for c, n in zip(rows["counts"], rows["n"])])
    distinct, place = np.unique(keys, return_inverse=True)
    totals = np.bincount(place, counts).astype(np.int64)
    start = _mixed(np.array([xxhash.xxh64_intdigest(START)], np.uint64), 0) & ~np.uint64(1)
    words = np.count_nonzero((distinct % 2 == 0) & (totals > 0) & (distinct != start))
    parts = np.split(totals[place], np.cumsum(rows["n"])[:-1])
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "n": rows["n"], "totals": [packed(p) for p in parts], "words": [words] + [0] * (len(rows) - 1)})


class BackoffAutomaton:
    """States stand for histories. An arc reads a word, adds its weight and leads to the next history. A
    state without an arc for the word takes its failure arc, which reads nothing, adds the weight of
    backing off and leads to a shorter history; the last one has an arc for every word.

    `arcs` are ascending state * `words` + word; `weights` and `targets` go with them.
    """

    def __init__(self, words: int, arcs: np.ndarray, weights: np.ndarray, targets: np.ndarray, failure: np.ndarray, failure_weights: np.ndarray):
        self.words, self.arcs, self.weights, self.targets = words, arcs, weights, targets
        self.failure, self.failure_weights = failure, failure_weights

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one word, and the log-probabilities that it adds."""
        added, after, at, waiting = np.zeros(len(state)), np.empty_like(state), state, np.arange(len(state))
        while len(waiting):
            arc = at * self.words + word[waiting]
            place = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            found = self.arcs[place] == arc
            added[waiting[found]] += self.weights[place[found]]
            after[waiting[found]] = self.targets[place[found]]
            waiting, at = waiting[~found], at[~found]
            added[waiting] += self.failure_weights[at]
            at = self.failure[at]
        return after, added

    def traverse(self, tokens: np.ndarray, starts: np.ndarray, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The log-probability of each run of tokens, all read side by side from left to right, each from
        its own state."""
        order = np.argsort(-lengths, kind="stable")
        starts, states, lengths = starts[order], states[order], lengths[order]
        total = np.zeros(len(order))
        for i in range(lengths[0] if len(lengths) else 0):
            reading = np.searchsorted(-lengths, -i, "left")
            states[:reading], added = self.step(states[:reading], tokens[starts[:reading] + i])
            total[:reading] += added
        out = np.empty(len(order))
        out[order] = total
        return out


def automaton(g: Grams, totals: np.ndarray, train_tokens: int, vocabulary: int, prior: float) -> tuple[BackoffAutomaton, np.ndarray, np.ndarray]:
    """The part of the automaton that a block's texts can reach, the count of each word, and its
    log-probability without a history, which leaves room for one unseen word.

    After a history seen n times, of which c times with the word, the word has the probability
    (c + prior * p) / (n + prior), where p is its own. That of backing off is prior / (n + prior).
    """
    counts = np.empty(len(totals), np.int64)
    counts[g.order] = totals
    words, pairs = counts[: g.n_words], counts[g.n_words :]
    alone = (words + 1) / (train_tokens + vocabulary + 1)
    seen = np.flatnonzero(pairs)
    history, word = g.pairs[seen] // g.n_words, g.pairs[seen] % g.n_words
    weights = np.log10((pairs[seen] + prior * alone[word]) / (words[history] + prior))
    every = np.arange(g.n_words)
    built = BackoffAutomaton(
        g.n_words,
        np.concatenate([g.pairs[seen], g.n_words * g.n_words + every]),
        np.concatenate([weights, np.log10(alone)]),
        np.concatenate([word, every]),
        np.full(g.n_words, g.n_words),
        np.log10(prior / (words + prior)),
    )
    return built, words, np.log10(alone)


def _scored(train_tokens: int, vocabulary: int, prior: float) -> Callable:
    def run(blocks: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        (block,), totals = blocks.itertuples(), totals.sort_values("bucket")
        g = grams(block)
        machine, words, alone = automaton(g, np.concatenate([unpacked(t, n, np.int64) for t, n in zip(totals["totals"], totals["n"])]), train_tokens, vocabulary, prior)
        lengths = np.asarray(block.length, np.int64)
        # Long texts are read by several lanes; each begins in the state that the word before it leads to.
        lanes = -(-lengths // LANE)
        piece = np.repeat(np.arange(len(lengths)), lanes)
        skipped = (np.arange(len(piece)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE
        starts = g.starts[piece] + skipped
        score = machine.traverse(g.tokens, starts, g.previous[starts], np.minimum(lengths[piece] - skipped, LANE))
        return pd.DataFrame({
            "row": block.row,
            "key": block.key,
            "held_out": block.held,
            "n_tokens": lengths,
            "n_known": np.add.reduceat((words[g.tokens] > 0).astype(np.int64), g.starts),
            "base_score": np.add.reduceat(alone[g.tokens], g.starts),
            "score": np.bincount(piece, score, len(lengths)),
        })

    return run


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", prior: float = PRIOR, block: int = BLOCK, bucket: int = BUCKET) -> DataFrame:
    """One row per row of `docs`: `key`, `held_out`, `n_tokens`, `n_known` (tokens seen in the texts that
    were learned from), `train_tokens` (all tokens of those), `base_score` and `score`, the log10
    probability of the whole text by single words and by the automaton.

    Words are parted by ASCII white space, with A-Z in lower case; the end of a text is a token too. Texts
    where `held_out` is true are scored but not learned from; null counts as false. A null text counts as
    empty and has its end alone. Repeated rows each get their row; an empty table gives none. Words and
    pairs are told apart by 64-bit hashes.
    """
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(docs[key].alias("key"), F.coalesce(held_out, F.lit(False)).alias("held"), F.coalesce(docs[text], F.lit("")).alias("text"))
    blocks = parked(source.mapInPandas(_blocks(block), f"block long, tokens binary, n_tokens long, train_tokens long, words binary, n_words long, row array<long>, key array<{kind}>, held array<boolean>, before array<long>, length array<long>"), "text-blocks")
    sizes = blocks.agg(F.sum("n_tokens").alias("all"), F.sum("train_tokens").alias("train")).first()
    buckets = max(1, -(-(sizes["all"] or 0) // bucket))
    dealt = blocks.mapInPandas(_dealt(buckets), "block long, bucket int, n long, keys binary, counts binary")
    totals = parked(dealt.groupBy("bucket").applyInPandas(_summed, "block long, bucket int, n long, totals binary, words long"), "gram-totals")
    vocabulary = totals.agg(F.sum("words")).first()[0] or 0
    schema = f"row long, key {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    pieces = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(_scored(sizes["train"] or 0, vocabulary, prior), schema)
    whole = pieces.groupBy("row").agg(F.first("key").alias(key), F.first("held_out").alias("held_out"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return whole.select(key, "held_out", "n_tokens", "n_known", F.lit(sizes["train"] or 0).cast("long").alias("train_tokens"), "base_score", "score")
