"""Secrets in texts: known forms, and strings that look drawn at random.

Only column functions are used, so the scan runs inside Spark's own operators.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.columns import let, running

#: Kind, pattern and the group whose length counts, with its least length, in listing order.
KINDS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
#: Strings long enough to be judged by the character models.
CANDIDATE, LEAST = r"[A-Za-z0-9+/_=-]+", 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: The bounded training sample: random strings, and the documents and characters of each whose words
#: are ordinary.
RANDOM_STRINGS, SAMPLE_DOCUMENTS, SAMPLE_CHARS = 5_000, 200, 2_000
#: Mean log-likelihood ratio per character pair from which a string counts as random.
THRESHOLD = 0.5


SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """The leftmost non-overlapping matches with their code point positions; short ones are dropped.

    Positions are running sums of the lengths of the matches and of the stretches between them.
    """

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = running(F.zip_with(gaps, found, lambda g, m: F.length(g) + F.length(m)), lambda a, b: a + b)
        spans = F.zip_with(ends, found, lambda end, m: F.struct((end - F.length(m)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), m.alias("value")))
        if not group:
            return F.filter(spans, lambda s: F.length(s["value"]) >= least)
        sized = F.zip_with(spans, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda s, v: F.when(F.length(v) >= least, s))
        return F.filter(sized, lambda s: s.isNotNull())

    every = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(every, lambda found: F.when(F.exists(found, lambda m: F.length(m) >= least), placed(found)).otherwise(F.array())).cast(SPANS)


def _apart(base: Column, long: Column) -> Column:
    """The long strings that overlap no known form.

    In order of their starts, a string overlaps one before it if the furthest end so far lies behind its
    start, and one after it if the next entry starts before its end: long strings never overlap each other.
    """
    known = lambda s: s["rank"] < len(KINDS)

    def judged(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda s: F.when(known(s), s["end"]).otherwise(0)), lambda a, b: F.greatest(a, b))
        free = lambda s, i, reached: ~known(s) & (F.get(reached, i) <= s["start"]) & ~F.coalesce(F.get(spans, i + 1)["start"] < s["end"], F.lit(False))
        return let(ends, lambda reached: F.filter(spans, lambda s, i: free(s, i, reached)))

    return F.when(F.size(long) > 0, let(F.array_sort(F.concat(base, long)), judged)).otherwise(long)


def train(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """The log-likelihood ratio of each pair of characters, random against ordinary, row by row.

    `samples` has `value` and `random`, the label. Both are first-order Markov models over ALPHABET.
    What reaches the driver is one row per pair and label, at most 2 x 67 x 67.
    """
    size = len(ALPHABET)
    at = F.explode(F.expr("sequence(1, length(value) - 1)"))
    pairs = samples.where("length(value) > 1").select("random", "value", at.alias("i")).selectExpr("random", f"instr('{ALPHABET}', substr(value, i, 1)) - 1 a", f"instr('{ALPHABET}', substr(value, i + 1, 1)) - 1 b")
    seen = {(r["random"], r["a"], r["b"]): r["count"] for r in pairs.where("a >= 0 and b >= 0").groupBy("random", "a", "b").count().collect()}
    after = {(label, a): sum(seen.get((label, a, b), 0) + smoothing for b in range(size)) for label in (True, False) for a in range(size)}
    return [math.log((seen.get((True, a, b), 0) + smoothing) / after[True, a]) - math.log((seen.get((False, a, b), 0) + smoothing) / after[False, a]) for a in range(size) for b in range(size)]


def labelled_samples(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Training strings. Digests in hexadecimal and base 64 are random. Ordinary are words of the
    SAMPLE_DOCUMENTS documents with the smallest keys, alone and joined to identifiers and paths, and
    numbers, dates, phone numbers and rules of marks."""
    spark = docs.sparkSession
    numbered = spark.range(RANDOM_STRINGS)
    drawn = numbered.select(F.explode(F.expr("array(sha1(cast(id as string)), base64(unhex(sha2(cast(id as string), 256))))")).alias("value"), F.lit(True).alias("random"))
    # The keys are looked up alone, so that only the chosen rows' texts are read.
    keys = [k for (k,) in docs.select(key).where(F.col(key).isNotNull()).orderBy(key).limit(SAMPLE_DOCUMENTS).collect()]
    chosen = docs.where(F.col(key).isin(keys)).select(key, F.substring(text, 1, SAMPLE_CHARS).alias("start")).orderBy(key, "start").limit(SAMPLE_DOCUMENTS)
    sample = " ".join(r.start or "" for r in chosen.collect())
    words = spark.range(1).select(F.regexp_extract_all(F.lit(sample), F.lit("[A-Za-z]{3,}"), F.lit(0)).alias("w"))
    joined = "transform(w, (x, i) -> concat(x, element_at(array('_', '-', '/', '=', ''), cast(i % 5 + 1 as int)), coalesce(get(w, i + 1), '')))"
    plain = words.select(F.explode(F.expr(joined)).alias("value"), F.lit(False).alias("random"))
    digits = "translate(sha2(cast(id as string), 256), 'abcdef', '012345')"
    figures = [
        f"substr({digits}, 1, 24)",
        f"regexp_replace(substr({digits}, 1, 20), '(.{{4}})(?=.)', '$1-')",
        "date_format(timestamp_seconds(id * 86461), 'yyyy-MM-dd-HH-mm-ss')",
        "date_format(timestamp_seconds(id * 86461), 'yyyy/MM/dd/')",
        "repeat(element_at(array('-', '=', '_', '+', '/'), cast(id % 5 + 1 as int)), 30)",
    ]
    return drawn.union(plain).union(numbered.select(F.explode(F.expr(f"array({', '.join(figures)})")), F.lit(False)))


def randomness(value: Column, model: list[float]) -> Column:
    """The mean log-likelihood ratio per character pair of a string of two or more over ALPHABET."""
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = lambda p: F.zip_with(F.slice(p, 1, F.length(value) - 1), F.slice(p, 2, F.length(value) - 1), lambda a, b: F.get(F.lit(model), a * len(ALPHABET) + b))
    return F.aggregate(let(places, pairs), F.lit(0.0), lambda total, ratio: total + ratio) / (F.length(value) - 1)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, model: list[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: matches per kind, a digest of the known forms, and all spans.

    `random` spans are strings that the models hold for random and that overlap no known form. A null
    text counts as empty. Repeated rows each get their row.
    """
    body = F.coalesce(text, F.lit(""))
    found = docs.select(F.col(key), *(_spans(body, kind, i, *rest).alias(kind) for i, (kind, *rest) in enumerate(KINDS)), _spans(body, "random", len(KINDS), CANDIDATE, 0, LEAST).alias("long"))
    known = found.withColumn("base", F.concat(*(kind for kind, *_ in KINDS)))
    added = F.filter(_apart(F.col("base"), F.col("long")), lambda s: randomness(s["value"], model) > THRESHOLD)
    return known.withColumn("random", added).select(
        key,
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind, *_ in KINDS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", "random")).alias("spans"),
    )
