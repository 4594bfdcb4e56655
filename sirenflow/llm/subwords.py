"""Byte-pair encoding of whole texts by speculation and verification.

Merging byte pairs one by one is what makes encoding slow. Here every new
word is first cut greedily into the longest known tokens. A cut is right
exactly when each two adjacent tokens would also stand side by side if only
they were merged, so all pairs of a batch are tested at once with numpy, and
only words with a failing pair go through the merges themselves. Words keep
their outcome for later texts of the same task.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.text import UNUSUAL, kept_in_worker, per_text, text_or_empty

#: Words whose tokens a task remembers; the store is emptied when full.
REMEMBERED_WORDS = 300_000
#: Texts whose new words are looked at together.
TOGETHER = 200
END = "</w>"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself, or the next free code point from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b if b in shown else next(spare)) for b in range(256)}


def _latin_class(kind: str) -> str:
    """Code points below U+0250 of a Unicode category, as the inside of a character class."""
    return "".join(re.escape(chr(c)) for c in range(0x250) if unicodedata.category(chr(c))[0] == kind)


def _special_cases() -> re.Pattern:
    """Characters the plain pattern can't split by: separators that only Python takes for space, and capitals
    whose small letter it doesn't know."""
    capitals = "".join(chr(c) for c in range(0x250) if max(map(ord, chr(c).lower())) >= 0x250)
    return re.compile(f"[\x1c-\x1f{capitals}]")


def _plain_words() -> re.Pattern:
    letters, numbers = _latin_class("L"), _latin_class("N")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^\\s{letters}{numbers}]+")


class PairEncoder:
    """Encoder for a vocabulary file with word-end tokens, equal to the tokenizers library on any text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.ids = spec["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in {**self.ids, **special}.items()}
        self.special = special
        self.special_at = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.letters = byte_letters()
        self.plain_words, self.special_cases = _plain_words(), _special_cases()
        self.longest = max(map(len, self.ids))
        # Special tokens stand for themselves; no other word is written like one.
        self.whole = {t: (np.array([i], "<u4").tobytes(), t) for t, i in special.items()}
        self.known = dict(self.whole)
        self._index_merges(merges)

    def _index_merges(self, merges: list[tuple[str, str]]) -> None:
        """When each token is made (-1: never merged), from which parts, and the merge that joins two tokens."""
        size = max(self.names) + 1
        self.made = np.full(size, -1, np.int64)
        self.left, self.right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        keys, self.joined = np.empty(len(merges), np.int64), np.empty(len(merges), np.int64)
        for k, (a, b) in enumerate(merges):
            i, j, whole = self.ids[a], self.ids[b], self.ids[a + b]
            keys[k], self.joined[k] = i * size + j, whole
            if self.made[whole] < 0:
                self.made[whole], self.left[whole], self.right[whole] = k, i, j
        self.size, self.key_order = size, np.argsort(keys)
        self.keys = keys[self.key_order]

    def _merge_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The step that joins a and b, or a number past all steps."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.key_order[at], len(self.keys))

    def stands(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of a and b leaves exactly the tokens a and b.

        Takes both tokens apart again, the later made part first. Whenever
        two inner parts meet at the border, a merge of the two must not come
        before the merges that use them up; of equal merges the left one goes first.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        never = len(self.keys)
        until_a, until_b = np.full(len(a), never), np.full(len(a), never)
        good, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            step = self._merge_of(x, y)
            bad = (step < never) & (step < until_a[live]) & (step <= until_b[live])
            good[live[bad]] = False
            made_x, made_y = self.made[x], self.made[y]
            open_a = ~bad & (made_x > made_y)
            open_b = ~bad & (made_x <= made_y) & (made_y >= 0)
            i, j = live[open_a], live[open_b]
            until_a[i], a[i] = made_x[open_a], self.right[x[open_a]]
            until_b[j], b[j] = made_y[open_b], self.left[y[open_b]]
            live = live[open_a | open_b]
        return good

    def _symbols(self, word: str) -> str:
        return "".join(map(self.letters.__getitem__, word.encode("utf-8")))

    def _greedy(self, shown: str) -> list[int]:
        """Longest known token first, from left to right."""
        ids, found, at, end = self.ids, [], 0, len(shown)
        while at < end:
            stop = end
            token = ids.get(shown[at:] + END) if end - at <= self.longest else None
            if token is None:
                stop = min(end - 1, at + self.longest)
                while stop > at and (token := ids.get(shown[at:stop])) is None:
                    stop -= 1
                if token is None:
                    token, stop = ids[shown[at:] + END], end
            found.append(token)
            at = stop
        return found

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """The merges themselves, for many words at once: in each word always the earliest learned pair.

        Where a pair overlaps with itself, as in a run of one letter, the left place goes first.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens = np.fromiter((self.ids[s] for w in words for s in (*w[:-1], w[-1] + END)), np.int64, int(sizes.sum()))
        owner, never = np.repeat(np.arange(len(words)), sizes), len(self.keys)
        out: list[np.ndarray] = [tokens[:0]] * len(words)
        while len(tokens):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            step = np.append(self._merge_of(tokens[:-1], tokens[1:]), never)
            step[first[1:] - 1] = never
            many = np.diff(np.append(first, len(tokens)))
            best = np.repeat(np.minimum.reduceat(step, first), many)
            for k in np.flatnonzero(best[first] == never):
                out[owner[first[k]]] = tokens[first[k]:first[k] + many[k]]
            at = np.flatnonzero((step == best) & (best < never))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            tokens[at] = self.joined[step[at]]
            left = best < never
            left[at + 1] = False
            tokens, owner = tokens[left], owner[left]
        return out

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember their ids and token texts."""
        shown = [self._symbols(w) for w in words]
        cuts = [self._greedy(s) for s in shown]
        sizes = np.fromiter(map(len, cuts), np.int64, len(cuts))
        flat = np.fromiter((t for c in cuts for t in c), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(cuts)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        wrong = ~self.stands(pairs // self.size, pairs % self.size)[back]
        failed = np.unique(owner[inside[wrong]])
        for k, right in zip(failed, self.merge([shown[k] for k in failed])):
            cuts[k] = right.tolist()
        names = self.names
        for word, cut in zip(words, cuts):
            self.known[word] = np.array(cut, "<u4").tobytes(), " ".join(map(names.__getitem__, cut))

    def words(self, text: str) -> list[str]:
        if UNUSUAL.search(text) is None and self.special_cases.search(text) is None:
            return self.plain_words.findall(text.lower())
        clean = self.library.normalizer.normalize_str(text)
        return [clean[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(clean)]

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids, as little-endian 32-bit integers, and the decoded text."""
        texts = list(texts)
        for at in range(0, len(texts), TOGETHER):
            cut = []
            for text in texts[at:at + TOGETHER]:
                parts = self.special_at.split(text) if self.special_at and "<" in text else [text]
                cut.append([w for p in parts for w in ([p] if p in self.special else self.words(p))])
            if len(self.known) > REMEMBERED_WORDS:
                self.known = dict(self.whole)
            fresh = set().union(*cut) - self.known.keys()
            if fresh:
                self.learn(sorted(fresh))
            for words in cut:
                found = [self.known[w] for w in words]
                yield b"".join([f[0] for f in found]), " ".join([f[1] for f in found])


def encode_and_decode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each whole text and decode the ids again.

    Returns (key, n_tokens long, ids binary, decoded string), one row per
    input row; `ids` are little-endian unsigned 32-bit integers. A null text
    counts as empty and has no ids; repeated rows are encoded each on its
    own; further columns are left out. `vocabulary` is the path of the
    vocabulary file, which every executor must be able to open.
    """
    coded = per_text(lambda: kept_in_worker(vocabulary, lambda: PairEncoder(vocabulary)).encode, "struct<ids:binary,decoded:string>")
    return docs.select(F.col(key), coded(text_or_empty(text)).alias("c")).select(
        key, F.expr("octet_length(c.ids) div 4").alias("n_tokens"), "c.ids", "c.decoded")
