"""Document quality as a ledger: every rule is evaluated once and leaves one bit.

The ledger keeps the measurements of each document and a `failed` mask with a bit per rule. Policies
are masks over the same bits, so changing a policy, comparing two, or asking what a rule adds needs
no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals", "n_letters", "n_shouts")
WINDOW = 5

#: Rule name and the condition under which a document fails it. A rule's position is its bit, so new
#: rules go to the end.
RULES = (
    ("few_words", "n_words < 10"),
    ("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("shouting_marks", "10 * n_shouts > n_words"),
    ("capitals", "n_letters >= 40 and 10 * n_capitals > 3 * n_letters"),
    ("few_distinct_words", "n_distinct_words < 1.6 * sqrt(n_words)"),
)
#: Rules enforced by each policy version. A published version does not change.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "shouting_marks", "capitals", "few_distinct_words"),
}

_SPACE = b" \t\n\x0b\x0c\r"
_CAPITALS, _SMALL = bytes(range(65, 91)), bytes(range(97, 123))


def _without(data: bytes, drop: bytes) -> int:
    return len(data) - len(data.translate(None, drop))


def _in_repeated_windows(numbers: np.ndarray) -> int:
    """The words that lie in a window found twice or more, given each word's first position.

    Windows are told apart by one exact integer each, so a very long text needs a few bytes a word.
    """
    if len(numbers) <= WINDOW:
        return 0
    distinct = size = len(numbers)
    key = numbers
    for i in range(1, WINDOW):
        if size * distinct >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
            size = len(key)
        key, size = key[:-1] * distinct + numbers[i:], size * distinct
    ordered = np.sort(key)
    if (ordered[1:] != ordered[:-1]).all():
        return 0
    _, window, times = np.unique(key, return_inverse=True, return_counts=True)
    again = times[window] > 1
    edges = np.zeros(len(numbers) + 1, np.int64)
    edges[: len(again)] += again
    edges[WINDOW : WINDOW + len(again)] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(_SPACE)]
    number: dict[bytes, int] = {}
    numbers = np.fromiter(map(number.setdefault, words, count()), np.int64, len(words))
    capitals = _without(data, _CAPITALS)
    return (
        len(words),
        len(text) - _without(data, _SPACE),
        _without(data, b"#*$%&|<>"),
        len(lines) - len(set(lines)),
        _in_repeated_windows(numbers),
        len(number),
        capitals,
        capitals + _without(data, _SMALL),
        data.count(b"!"),
    )


def ledger(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every row, its measurements, and `failed` with a bit per failed rule.

    A null text counts as empty and fails for having few words. Repeated rows each get their row.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([measure(t) for t in batch.pop("_text").fillna("")], columns=list(MEASURES), index=batch.index)
            yield pd.concat([batch, found], axis=1)

    source = docs.select(*(docs[c].alias(f"_{i}") for i, c in enumerate(keep)), docs[text].alias("_text"))
    schema = [f"_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)] + [f"{m} long" for m in MEASURES]
    measured = source.mapInPandas(run, ", ".join(schema))
    bits = [F.when(F.expr(fails), 1 << i).otherwise(0) for i, (_, fails) in enumerate(RULES)]
    return measured.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(keep)), *MEASURES, reduce(Column.bitwiseOR, bits).cast("long").alias("failed"))


def mask(policy: str) -> int:
    """The bits of the rules that a policy enforces."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: the documents failing it, and those that only it rejects, which
    leaving it out would let in. The documents are first counted by mask, so at most one row per
    combination of rules is shuffled from each task."""
    masks = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed")).count()
    rules = [F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit")) for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]]
    return (
        masks.select("failed", "count", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("rejected_alone"),
        )
    )
