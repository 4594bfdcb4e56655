"""Removal of strings that an earlier document already has.

Sorting every suffix of a corpus would find them, but costs many times its
size. A difference cover makes do with a fifth of the suffixes: of any two
equal windows of 50 bytes, some 20 bytes at the same distance from their
starts are in the sample of both. So

1. the sampled suffixes are named by their first 20 bytes, built up from the
   names of shorter pieces, and brought together by name across documents;
2. only around samples that recur elsewhere are the remaining suffixes named
   too, by all 50 bytes, and merged;
3. among suffixes with equal prefixes, those of the first document stay.

A text that an earlier document has word for word goes before all that: none
of its suffixes can tell more than those of the first copy.

Names are 64-bit hashes, so equal ones are brought together without ranks
that would have to be agreed on by the whole cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.shared_strings import (BUCKET_STRINGS, MAX_BROADCAST, PACKED, by_bucket, earlier, elsewhere, pack,
                                          told_apart)
from sirenflow.llm.text import per_text, small_batches
from sirenflow.session import Scratch

WINDOW = 50
#: Every distance modulo PERIOD is the difference of two members of COVER.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: What is left of a window behind a sampled place in its first PERIOD bytes.
SAMPLE = WINDOW - PERIOD + 1
#: Of a sampled name so many bytes are kept beside its bucket; chance matches only cost time.
SAMPLE_BYTES = 4
#: Of a window's name; a second name of 32 bits and the bucket come on top. Among 10 ** 14 windows, as 100 TB of text
#: have, no two different ones are then likely to be taken for equal.
WINDOW_BYTES = 8
#: Odd numbers, drawn at random, that weigh the words of a window in its second name.
FACTORS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3,
           0x1D8E4E27C47D124F, 0xEB44ACCAB455D165)
#: Windows are named and compared in so many passes, which bounds what is on disk at once.
PASSES = 4
#: Characters of text that a task looks at together.
TOGETHER = 2_500_000


class _Texts:
    """The bytes of a batch of texts in one array. Only places that are asked for get numbers of their own."""

    def __init__(self, texts: pd.Series):
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.sizes = np.array([len(r) for r in raw], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(raw) + bytes(8), np.uint8)

    def words(self, places: np.ndarray) -> np.ndarray:
        """The eight bytes from each place as a number."""
        return np.lib.stride_tricks.as_strided(self.bytes[:8].view("<u8"), (len(self.bytes) - 7,), (1,))[places]

    def owner(self, places: np.ndarray) -> np.ndarray:
        """The text of each place; places ascend."""
        return np.repeat(np.arange(len(self.sizes)), np.diff(np.searchsorted(places, np.append(self.starts, len(self.bytes)))))

    def names(self, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of the `size` bytes from each place, of 64 and of 32 bits, from those of eight bytes."""
        h = np.full(len(places), 0x9E3779B97F4A7C15, np.uint64)
        other = np.zeros(len(places), np.uint64)
        for n, k in enumerate([*range(0, size - 7, 8), *([size - 8] if size % 8 else [])]):
            word = self.words(places + k)
            other += (word ^ (word >> np.uint64(32))) * np.uint64(FACTORS[n])
            h = (h ^ word) * np.uint64(0xBF58476D1CE4E5B9)
            h ^= h >> np.uint64(29)
            h *= np.uint64(0x94D049BB133111EB)
            h ^= h >> np.uint64(32)
        return h, (other >> np.uint64(32)).astype(np.uint32)

    def sampled(self) -> np.ndarray:
        """Places whose number in their text, modulo the period, is in the cover."""
        longest = int(self.sizes.max(initial=0))
        every = (np.arange(0, longest + PERIOD, PERIOD)[:, None] + np.array(COVER)).ravel()
        many = np.searchsorted(every, self.sizes - SAMPLE, side="right")
        return np.concatenate([every[:n] + s for n, s in zip(many, self.starts)])

    def shared_windows(self, hits: list[np.ndarray]) -> np.ndarray:
        """Starts of windows with a sample that was found in another document."""
        many = np.array(list(map(len, hits)))
        hit = np.concatenate([h + s for h, s in zip(hits, self.starts)])
        start, end = (np.repeat(x, many) for x in (self.starts, self.starts + self.sizes - WINDOW + 1))
        first = np.maximum(np.maximum(hit - PERIOD + 1, start), np.append(0, hit[:-1] + 1))
        length = np.maximum(0, np.minimum(hit + 1, end) - first)
        return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


def _places(parts) -> np.ndarray:
    return np.concatenate([np.frombuffer(p, "<i4") for p in parts]).astype(np.int64)


def _cut(text: str, at) -> tuple[int, int, int, bytes]:
    """Size, bytes removed, their runs, and what is left without the windows at some places.

    `at` is null if nothing repeats and empty if everything does.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if at is None:
        return len(raw), 0, 0, raw.tobytes()
    if not len(at):
        return len(raw), len(raw), 1, b""
    edges, starts = np.zeros(len(raw) + 1, np.int64), _places(at)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    gone = np.cumsum(edges)[:-1] > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(raw), int(gone.sum()), spans, raw[~gone].tobytes()


def _whole_copies(long: DataFrame) -> DataFrame:
    """(doc, id) of texts that a document with a smaller key has too."""
    texts = long.select("doc", "id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    first = Scratch(long.sparkSession).save(
        texts.groupBy("a", "b").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1"))
    if first.count() <= MAX_BROADCAST:
        first = F.broadcast(first)
    return texts.join(first, ["a", "b"]).where("doc > first").select("doc", "id").distinct()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", others: list[str] | None = None,
                   as_text: bool = False) -> DataFrame:
    """Cut from each document the strings that also start in one with a smaller key.

    Removes every byte covered by a window of 50 bytes that starts in a
    document with a smaller key; windows are those of the input, may overlap
    and never cross documents. Returns (key, n_bytes long, n_removed long,
    n_spans long, kept binary), one row per input row, where `kept` holds the
    remaining UTF-8 bytes, or with `as_text` a string, without characters of
    which only a part remains. `others` names columns to return in a struct of
    that name. A null text counts as empty. Rows with equal keys
    don't count as earlier than each other, and null keys are the last.
    """
    scratch = Scratch(docs.sparkSession)
    rows = told_apart(docs, key, text, F.struct(*others or [F.lit(None)]).alias("others"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(16, size * len(COVER) // PERIOD // BUCKET_STRINGS)

    def samples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_batches(frames, chars=TOGETHER):
            t = _Texts(part["text"])
            places = t.sampled()
            owner = t.owner(places)
            yield pack(part, owner, t.names(places, SAMPLE)[0], places - t.starts[owner], buckets, elsewhere, SAMPLE_BYTES)

    long = rows.where(F.octet_length("text") >= WINDOW).select("doc", "id", "text")
    copies = scratch.save(_whole_copies(long))
    few = copies.count() <= MAX_BROADCAST
    long = long.join(F.broadcast(copies) if few else copies, ["doc", "id"], "left_anti").select("doc", "id", "text")
    hits = scratch.save(by_bucket(long.mapInPandas(samples, PACKED), buckets, elsewhere))

    def windows(turn: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in small_batches(frames, chars=TOGETHER):
                t = _Texts(part["text"])
                places = t.shared_windows([_places([x]) for x in part["at"]])
                # Equal windows begin alike and so have the same turn.
                mixed = t.words(places) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
                places = places[mixed % np.uint64(PASSES) == turn]
                owner, (name, more) = t.owner(places), t.names(places, WINDOW)
                yield pack(part, owner, name, places - t.starts[owner], buckets, earlier, WINDOW_BYTES, more)
        return run

    texts = Scratch(docs.sparkSession)
    shared = texts.save(long.join(hits, ["doc", "id"]).select("doc", "id", "text", "at"))
    found = [scratch.save(by_bucket(shared.mapInPandas(windows(n), PACKED), buckets, earlier))
             for n in range(PASSES)]
    texts.drop_older(keep=0)
    repeated = scratch.save(reduce(DataFrame.unionByName, found).groupBy("doc", "id").agg(
        F.collect_list("at").alias("at")))
    repeated = repeated.unionByName(copies.withColumn("at", F.array().cast("array<binary>")))

    def cut(text: str, at) -> tuple:
        *counts, kept = _cut(text, at)
        return *counts, kept.decode("utf-8", "ignore") if as_text else kept

    parts = per_text(lambda: lambda texts, places: map(cut, texts, places),
                     f"struct<n_bytes:long,n_removed:long,n_spans:long,kept:{'string' if as_text else 'binary'}>")
    more = ["others"] if others else []
    return rows.join(repeated, ["doc", "id"], "left").select("key", *more, parts("text", "at").alias("p")).select(
        F.col("key").alias(key), "p.*", *more)
