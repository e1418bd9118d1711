"""A tokenizer file compiled to a deterministic transducer, state by state as text needs it.

Byte-pair encoding of a word depends on the whole word, yet it can be read from left to right:
a sequence of tokens is the encoding of its text exactly when each neighbouring pair of tokens is
the encoding of the pair's own text. So the last token of a prefix follows from the last tokens of
the few shorter prefixes that a vocabulary entry can still reach back to. Those last tokens, with
how many tokens each of the shorter prefixes has against the present one, are a state. A transition
reads one byte and is annotated with the change in the number of tokens (which can be negative when
a longer token swallows earlier ones), so running the transducer counts without merging anything.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import normalizers

#: Lower-casing as the tokenizer library does it.
_LIBRARY = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
#: The byte at each position of the byte-level alphabet: printable bytes stand for themselves, the
#: others for the code points from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


@lru_cache(maxsize=1)
def newer_letters() -> list[str]:
    """Letters that the library lowers and Python doesn't, as it knows an older Unicode version."""
    unknown = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn"]
    lowered = _LIBRARY.normalize_str("a".join(unknown)).split("a")
    return [c for c, low in zip(unknown, lowered) if c != low]


class WordTransducer:
    """Token counts and ids of text under a word-level BPE tokenizer file.

    `spec` is the JSON text of a tokenizer with a lower-casing normaliser, a split pattern and an
    end-of-word suffix. Compiled states are dropped and rebuilt once there are more than
    `max_states`, so memory is bounded whatever the text.
    """

    def __init__(self, spec: str, max_states: int = 100_000):
        tokenizer = json.loads(spec)
        model = tokenizer["model"]
        self.suffix = model["end_of_word_suffix"]
        if not self.suffix or tokenizer["normalizer"]["normalizers"][-1] != {"type": "Lowercase"}:
            raise ValueError("a word-level tokenizer with lower-casing and an end-of-word suffix is needed")
        self.max_states = max_states
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.plain: dict[bytes, tuple[int, str]] = {}
        self.final: dict[bytes, tuple[int, str]] = {}
        for text, number in model["vocab"].items():
            ends = text.endswith(self.suffix)
            body = text.removesuffix(self.suffix) if ends else text
            if body and all(c in _BYTE_OF for c in body):
                (self.final if ends else self.plain)[bytes(_BYTE_OF[c] for c in body)] = (number, text)
        self.prefixes = {t[:k] for v in (self.plain, self.final) for t in v for k in range(len(t) + 1)}
        self.longest = max(map(len, self.prefixes))
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.split = regex.compile(tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.pairs: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forgets every compiled state but the start."""
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.shared: dict[tuple, tuple] = {}
        # table[rows[byte], state] is the transition's row in `steps`, 0 where none is compiled yet. The
        # last byte of a word counts as one of its own, from 256 on. Only bytes met so far have a row;
        # the others share row 0, which stays empty.
        self.rows = np.zeros(512, np.int64)
        self.filled = 1
        self.table = np.zeros((64, 1 << 14), np.int32)
        self.steps = np.zeros((1 << 16, 4), np.int32)
        self.used = 1
        self._number((b"", ((None, 0),)))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            if len(self.states) > self.table.shape[1]:
                self.table = np.pad(self.table, ((0, 0), (0, 1 << 14)))
        return self.numbers[state]

    def _encodes(self, left: str, right: str) -> bool:
        """Whether merging the text of the two tokens gives back just these two."""
        key = (left, right)
        if key not in self.pairs:
            if len(self.pairs) > 100_000:
                self.pairs.clear()
            self.pairs[key] = self._merged(self._symbols(left) + self._symbols(right)) == [left, right]
        return self.pairs[key]

    def _symbols(self, token: str) -> list[str]:
        if not token.endswith(self.suffix):
            return list(token)
        body = token.removesuffix(self.suffix)
        return [*body[:-1], body[-1] + self.suffix]

    def _merged(self, parts: list[str]) -> list[str]:
        """Byte-pair merging by the rank of the rules, leftmost first."""
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
        return parts

    def _compile(self, state: int, byte: int) -> None:
        """Adds the transition of a state on a byte below 256, or on 256 + the last byte of a word:
        next state, change in the number of tokens, id and length of the last token."""
        text, past = self.states[state]
        ends = byte >= 256
        text += bytes([byte & 255])
        vocabulary = self.final if ends else self.plain
        # past[k] belongs to the prefix that ends k bytes before the present end.
        for size in range(1, min(len(text), len(past)) + 1):
            number, token = vocabulary.get(text[-size:], (None, None))
            if token is None:
                continue
            before, count = past[size - 1]
            if self._merged(self._symbols(token)) == [token] if before is None else self._encodes(before, token):
                break
        else:
            raise ValueError(f"no token ends {text!r}")
        change, following = count + 1, 0
        if not ends:
            keep = next(k for k in range(min(len(text), self.longest), -1, -1) if text[len(text) - k :] in self.prefixes)
            reach = ((token, 0), *((t, c - change) for t, c in past))[: keep + 1]
            # Many states hold the same pairs, so each is kept once.
            following = self._number((text[len(text) - keep :], tuple(self.shared.setdefault(p, p) for p in reach)))
        if self.used == len(self.steps):
            self.steps = np.concatenate([self.steps, np.zeros_like(self.steps)])
        self.steps[self.used] = following, change, number, size
        if not self.rows[byte]:
            if self.filled == len(self.table):
                self.table = np.pad(self.table, ((0, 16), (0, 0)))
            self.rows[byte] = self.filled
            self.filled += 1
        self.table[self.rows[byte], state] = self.used
        self.used += 1

    def run(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each word of the split pattern, and all their ids in order.

        All words take their first byte together, then their second, and so on.
        """
        if len(self.states) > self.max_states:
            self.reset()
        data = np.frombuffer(b"".join(words), np.uint8)
        size = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(size) - size
        order = np.argsort(-size, kind="stable")
        begin, length = start[order], size[order]
        taken = np.zeros(len(data), np.int32)
        state = np.zeros(len(words), np.int64)
        for j in range(int(size.max(initial=0))):
            n = int(np.searchsorted(-length, -j))
            at = begin[:n] + j
            byte = data[at] + 256 * (length[:n] == j + 1)
            step = self.table[self.rows[byte], state[:n]]
            if (new := step == 0).any():
                for pair in np.unique(byte[new] << 32 | state[:n][new]):
                    self._compile(int(pair & 0xFFFFFFFF), int(pair >> 32))
                step = self.table[self.rows[byte], state[:n]]
            taken[at] = step
            state = self.steps[step, 0].astype(np.int64)
        changes = np.concatenate([[0], np.cumsum(self.steps[taken, 1], dtype=np.int64)])
        counts = changes[start + size] - changes[start]
        # The last token of the whole word, then the last one of what stands before it, and so on.
        ids = np.empty(counts.sum(), "<u4")
        first = np.cumsum(counts) - counts
        at, place = start + size - 1, first + counts - 1
        while len(at):
            step = taken[at]
            ids[place] = self.steps[step, 2]
            at, place = at - self.steps[step, 3], place - 1
            left = place >= first
            at, place, first = at[left], place[left], first[left]
        return counts, ids

    def _normal(self, text: str) -> str:
        """The text as the rules see it. A capital sigma is lowered by itself, without regard to its
        place in the word. Texts with letters that Python can't lower are left to the library."""
        if not text.isascii():
            # Each look is short: none is needed in a text of narrower characters.
            if any(letter in text for letter in newer_letters()):
                return _LIBRARY.normalize_str(text).replace("\n", " ")
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().replace("\n", " ")

    def _pieces(self, word: str) -> Sequence[str]:
        """The split pattern's words in what stands between two spaces; mostly letters alone, or
        letters and one mark."""
        if word.isalpha():
            return (word,)
        if word[-1:] in (",", ".", "!", "?") and word[:-1].isalpha():
            return word[:-1], word[-1]
        return self.split.findall(word)

    def _with_special(self, text: str) -> np.ndarray:
        """The ids of a text that holds special strings, each of which is one id."""
        return np.concatenate([np.array([self.special[p]], "<u4") if p in self.special else self.run([w.encode() for w in self.split.findall(self._normal(p))])[1] for p in self.cut.split(text)])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit little-endian numbers.

        Texts are taken in blocks of some megabytes, so memory follows the block or the longest
        text, and each distinct word of a block is looked up once.
        """
        for block in blocks(texts):
            apart = {i: self._with_special(t) for i, t in enumerate(block) if "<|" in t and self.cut and self.cut.search(t)}
            lists = pc.split_pattern(pa.array(["" if i in apart else self._normal(t) for i, t in enumerate(block)], pa.large_string()), " ")
            words = lists.flatten().dictionary_encode()
            found = list(map(self._pieces, words.dictionary.to_numpy(zero_copy_only=False)))
            counts, distinct = self.run([w.encode() for f in found for w in f])
            ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(list(map(len, found)), dtype=np.int64)])]
            begin, size = ends[:-1], np.diff(ends)
            word = words.indices.to_numpy()
            sizes = size[word]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            # The ids of every word in turn, gathered from those of the distinct words.
            ids = distinct[np.repeat(begin[word] - ends[:-1], sizes) + np.arange(ends[-1])]
            bounds = ends[lists.offsets.to_numpy()]
            for i in range(len(block)):
                yield apart[i] if i in apart else ids[bounds[i] : bounds[i + 1]]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        return [len(ids) for ids in self.encode(texts)]


def blocks(texts: list[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order, in runs of about so many characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block
