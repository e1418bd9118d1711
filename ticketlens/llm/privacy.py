"""Personal data in texts: addresses and numbers of known form, and those a trained tagger adds."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ticketlens.llm.tagger import SYMBOLS, Tagger

KINDS = ("email", "ip", "card", "phone")
LENGTH, STRIDE = 64, 32
#: Labelled training texts; a bounded sample whatever the corpus.
TRAINING_TEXTS, EPOCHS = 4000, 7

Span = tuple[int, int, str]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can't begin inside a run of digits whose start didn't match, so such starts are left out.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = {i: None for i in range(128) if not chr(i).isdigit()}
_TRIGGER = re.compile("[0-9@]")
#: The same, or an @ spelt out, as in some e-mail addresses.
_SPELT = re.compile("[0-9@]|(?<![A-Za-z0-9])at(?![A-Za-z0-9])", re.I)
_AT = re.compile(r"\s?[(\[]at[)\]]|\sat\s", re.I)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def known_spans(text: str) -> list[Span]:
    """Data of known form as (start, end, kind), by start and then in the order of KINDS.

    Matches of a kind are leftmost and don't overlap; one that fails its check is dropped.
    """
    if not _TRIGGER.search(text):
        return []
    found: list[Span] = []
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, m.end(), "email"))
            last = m.end()
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for pattern, kind, least, most in ((_CARD, "card", 14, 19), (_PHONE, "phone", 10, 15)):
        for m in pattern.finditer(text):
            digits = m[0].translate(_NO_DIGITS)
            if least <= len(digits) <= most and (kind != "card" or luhn(digits)):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def labelled_text(rng: np.random.Generator, words: list[str]) -> tuple[str, list[Span]]:
    """A made-up text of ordinary words with personal data in varied notation, and its spans; it also
    holds numbers that are not personal."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: words[rng.integers(len(words))]
    plain = lambda: re.sub("[^a-z]", "", word().lower())[:10] or "x"
    at, dot = (("@", "."), ("@", "."), (" at ", "."), (" [at] ", "."), ("(at)", "."))[rng.integers(5)]
    gap = ("", " ", "-", ".")[rng.integers(4)]
    makers = {
        "email": lambda: f"{plain()}{('.', '_', '')[rng.integers(3)]}{digits(rng.integers(0, 3))}{at}{plain()}{digits(rng.integers(0, 2))}{dot}{('example.com', 'org', 'net')[rng.integers(3)]}",
        "ip": lambda: ".".join(str(rng.integers(0, 256)) for _ in range(4)),
        "card": lambda: gap.join(digits(4) for _ in range(4)),
        "phone": lambda: (f"+{digits(rng.integers(1, 3))} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(3)} {digits(3)}", f"00{digits(2)} {digits(3)} {digits(7)}")[rng.integers(4)],
        None: lambda: (f"{digits(1)}.{digits(1)}", digits(rng.integers(1, 7)), f"20{digits(2)}-0{digits(1)}-1{digits(1)}", f"version {digits(1)}.", f"{digits(2)}:{digits(2)}", f"@{plain()}", f'"{rng.bytes(20).hex()}"', f"{rng.bytes(8).hex()}")[rng.integers(8)],
    }
    text, spans = "", []
    while len(text) < LENGTH:
        kind = (None, *KINDS, "", "", "", "")[rng.integers(9)]
        part = word() if kind == "" else makers[kind]()
        if kind:
            spans.append((len(text), len(text) + len(part), kind))
        text += part + (" ", " ", " ", ", ", ". ", "\n")[rng.integers(6)]
    return text, spans


def _encoded(text: str) -> np.ndarray:
    """One byte per code point; those outside ASCII become question marks."""
    return np.frombuffer(text.encode("ascii", "replace"), np.uint8)


def train_tagger(words: list[str], texts: int = TRAINING_TEXTS, epochs: int = EPOCHS, seed: int = 7) -> Tagger:
    """A tagger fitted to `texts` labelled texts made of the given ordinary words. Tag 0 is none;
    each kind has one tag for its first character and one for the rest."""
    rng = np.random.default_rng(seed)
    x, y = np.zeros((texts, LENGTH), np.int64), np.zeros((texts, LENGTH), np.int64)
    for row in range(texts):
        text, spans = labelled_text(rng, words)
        shift = int(rng.integers(0, len(text) - LENGTH + 1))
        tags = np.zeros(len(text), np.int64)
        for start, end, kind in spans:
            tags[start:end] = 2 * KINDS.index(kind) + 2
            tags[start] -= 1
        x[row], y[row] = SYMBOLS[_encoded(text)[shift : shift + LENGTH]], tags[shift : shift + LENGTH]
    return Tagger(2 * len(KINDS) + 1).train(x, y, epochs)


def tagged_spans(texts: list[str], tagger: Tagger, batch: int = 2048) -> list[list[Span]]:
    """The spans that the tagger finds in each whole text.

    Every kind holds a digit, an @ or the word "at" for it, so windows without any are skipped. Windows
    overlap by half.
    Spans of one kind that overlap across windows are parts of one; of overlapping kinds the longer
    stays.
    """
    spans: list[list[Span]] = [[] for _ in texts]
    waiting: list[tuple[int, int, np.ndarray]] = []

    def decode() -> None:
        tags = tagger.decode(np.stack([w for _, _, w in waiting]))
        kind = (tags + 1) // 2
        begins = (tags % 2 == 1) | (kind != np.pad(kind, ((0, 0), (1, 0)))[:, :-1])
        for row in np.flatnonzero(tags.any(axis=1)):
            i, at, _ = waiting[row]
            edges = [*np.flatnonzero(begins[row]), LENGTH]
            spans[i] += [(at + int(a), at + int(b), KINDS[kind[row, a] - 1]) for a, b in zip(edges, edges[1:]) if kind[row, a]]
        waiting.clear()

    for i, text in enumerate(texts):
        cells = np.array([m.start() for m in _SPELT.finditer(text)], np.int64) // STRIDE
        if not len(cells):
            continue
        data = _encoded(text)
        for start in np.unique(np.concatenate([np.maximum(cells - 1, 0), cells])) * STRIDE:
            window = np.zeros(LENGTH, np.int64)
            part = data[start : start + LENGTH]
            window[: len(part)] = SYMBOLS[part]
            waiting.append((i, int(start), window))
            if len(waiting) == batch:
                decode()
    if waiting:
        decode()
    return [_reconciled(text, found) if found else [] for text, found in zip(texts, spans)]


def _reconciled(text: str, found: list[Span]) -> list[Span]:
    whole: list[Span] = []
    for start, end, kind in sorted(found, key=lambda s: (s[2], s[0], s[1])):
        if whole and whole[-1][2] == kind and start < whole[-1][1]:
            whole[-1] = (whole[-1][0], max(end, whole[-1][1]), kind)
        else:
            whole.append((start, end, kind))
    kept: list[Span] = []
    for start, end, kind in sorted(whole, key=lambda s: (s[0] - s[1], s)):
        # A number or name that the tagger found a part of is taken whole.
        start, end = min(start, len(text) - 1), min(end, len(text))
        while end < len(text) and text[end].isalnum() and text[end - 1].isalnum():
            end += 1
        while start and text[start - 1].isalnum() and text[start].isalnum():
            start -= 1
        # The whole word before a spelt-out @ belongs to the address, and no other.
        at = _AT.search(text, start, end) if kind == "email" else None
        if at and (before := text[start : at.start()].split()):
            start = text.rindex(before[-1], start, at.start())
            while start and text[start - 1] in _LOCAL:
                start -= 1
        if end - start >= 7 and (_SPELT if kind == "email" else _TRIGGER).search(text, start, end) and not _overlaps(kept, start, end):
            kept.append((start, end, kind))
    return sorted(kept)


def _overlaps(spans: list[Span], start: int, end: int) -> bool:
    return any(s < end and start < e for s, e, _ in spans)


def all_spans(texts: list[str], tagger: Tagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the spans of known form, and those that only the tagger finds."""
    for text, tagged in zip(texts, tagged_spans(texts, tagger)):
        known = known_spans(text)
        yield known, [s for s in tagged if not _overlaps(known, s[0], s[1])]


def ordinary_words(docs: DataFrame, text: str = "text", rows: int = 200) -> list[str]:
    """Words without digits from a bounded sample of rows, for the training texts."""
    found = sorted({w for (t,) in docs.select(docs[text].substr(1, 2000)).limit(rows).collect() for w in (t or "").split() if not _TRIGGER.search(w)})
    return found or ["word"]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: spans of known form per kind, a digest of them, and all spans; those that
    the tagger adds are named `likely_` and their kind. A null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for known, added in all_spans(batch["t"].fillna("").tolist(), tagger):
                kinds = [kind for _, _, kind in known]
                both = sorted([*((s, e, k, KINDS.index(k)) for s, e, k in known), *((s, e, f"likely_{k}", 9) for s, e, k in added)], key=lambda s: (s[0], s[3]))
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(_listed(known).encode()).hexdigest(), _listed([s[:3] for s in both])))
            yield pd.concat([batch[["k"]], pd.DataFrame(rows, columns=columns, index=batch.index)], axis=1)

    columns = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    schema = f"k {docs.schema[key].dataType.simpleString()}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    return docs.select(docs[key].alias("k"), docs[text].alias("t")).mapInPandas(run, schema).withColumnRenamed("k", key)


def redact(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """The same rows and columns with every span in the text replaced by its kind in angle brackets.
    A null text stays null."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch[text].fillna("").tolist()
            out = []
            for whole, null, (known, added) in zip(texts, batch[text].isna(), all_spans(texts, tagger)):
                parts, at = [], 0
                for start, end, kind in sorted(known + added):
                    if start >= at:
                        parts += [whole[at:start], f"<{kind}>"]
                    at = max(at, end)
                out.append(None if null else "".join([*parts, whole[at:]]))
            batch[text] = out
            yield batch

    return docs.mapInPandas(run, docs.schema)
