"""Substring de-duplication by content-defined chunks.

A rolling gear hash over the last few bytes decides where a text is cut, so
the same passage is cut the same way wherever it stands, and an insertion
moves only the chunks around it. Chunks are compared by digest across all
documents. A run of chunks that earlier documents have is removed once it is
long enough to be a passage rather than a common phrase. A shorter document
goes if all its chunks follow each other in one earlier document. To find it
there, documents also give the hashes of short rows of chunks, but only those
that a bitmap of all short documents lets through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.shared_strings import BUCKET_STRINGS, PACKED, by_bucket, earlier, pack, told_apart
from sirenflow.llm.text import per_text, small_batches
from sirenflow.session import Scratch

#: Bytes the gear hash looks back on; also the least size of a chunk.
REACH = 16
#: One place in so many is a cut, as a power of two; chunks end after `LONGEST` bytes in any case.
CUT_BITS, LONGEST = 4, 128
#: Repeated chunks are removed in runs of at least so many bytes.
SHORTEST_RUN = 100
#: Bits of the bitmap of short documents, as a power of two. A full one only lets more through.
SHORT_BITS = 26
#: A random 16-bit number for each byte, from a multiplicative generator.
GEAR = np.array([pow(48271, b + 1, 2 ** 31 - 1) >> 9 & 0xFFFF for b in range(256)], np.uint16)


def cuts(raw: bytes) -> list[int]:
    """Chunk borders of a text, from 0 to its length."""
    g = GEAR[np.frombuffer(raw, np.uint8)]
    h = np.zeros(len(g), np.uint16)
    for k in range(min(REACH, len(g))):
        h[k:] += g[:len(g) - k] << np.uint16(k)
    edges, last = [0], 0
    for at in [*(np.flatnonzero(h >> np.uint16(16 - CUT_BITS) == 0) + 1).tolist(), len(raw)]:
        while at - last > LONGEST:
            last += LONGEST
            edges.append(last)
        if at - last >= REACH or (at == len(raw) and at > last):
            edges.append(at)
            last = at
    return edges


def _repeated_runs(edges: list[int], repeated: set[int]) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for a, b in zip(edges, edges[1:]):
        if a in repeated:
            if runs and runs[-1][1] == a:
                runs[-1] = runs[-1][0], b
            else:
                runs.append((a, b))
    return [(a, b) for a, b in runs if b - a >= SHORTEST_RUN]


def short_documents(rows: DataFrame) -> np.ndarray:
    """Bitmap of the hashes of all texts that are too short for a run."""
    place = F.shiftrightunsigned(F.xxhash64("text"), 64 - SHORT_BITS)
    words = rows.where(F.octet_length("text").between(REACH, SHORTEST_RUN - 1)).select(place.alias("p")).groupBy(
        F.expr("p div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(2 ** SHORT_BITS // 64, "<i8")
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint8)


def _rows_of_chunks(raw: bytes, edges: list[int], short: np.ndarray) -> Iterator[tuple[int, int]]:
    """(place, hash) of two or more chunks in a row that may be a short document.

    The place is 1 for the whole text, and otherwise two bytes after the first
    chunk begins. No chunk begins at either.
    """
    for k, a in enumerate(edges):
        for b in edges[k + 2:]:
            if b - a >= SHORTEST_RUN:
                break
            digest = xxhash.xxh64_intdigest(raw[a:b], 42)
            place = digest >> 64 - SHORT_BITS
            if short[place >> 3] >> (place & 7) & 1:
                yield 1 if b - a == len(raw) else a + 2, digest


def _cut(text: str, at) -> tuple[int, int, int, str]:
    """Size, chunks, bytes removed and what is left of a text with repeated chunks at some places."""
    raw = text.encode("utf-8", "surrogatepass")
    edges = cuts(raw)
    if at is None:
        return len(raw), len(edges) - 1, 0, text
    repeated = set(np.frombuffer(at, "<i4").tolist())
    whole = len(raw) < SHORTEST_RUN and (1 if len(edges) > 2 else 0) in repeated
    runs = [(0, len(raw))] if whole else _repeated_runs(edges, repeated)
    left = b"".join(raw[a:b] for a, b in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(raw)]))
    return len(raw), len(edges) - 1, len(raw) - len(left), left.decode("utf-8", "ignore")


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut passages, and whole short texts, that a document with a smaller key already has.

    Returns (key, n_bytes long, n_chunks long, n_removed long, text string),
    one row per input row, where `text` is what remains. A null text counts as
    empty. Rows with equal keys don't count as earlier than each other, and
    null keys are the last. A character cut in two goes as a whole.
    """
    scratch = Scratch(docs.sparkSession)
    rows = told_apart(docs, key, text)
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(16, size // (2 * REACH) // BUCKET_STRINGS)
    short = docs.sparkSession.sparkContext.broadcast(short_documents(rows))

    def chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_batches(frames):
            owner, digest, at = [], [], []
            for k, content in enumerate(part["text"]):
                raw = content.encode("utf-8", "surrogatepass")
                edges = cuts(raw)
                owner.append(np.full(len(edges) - 1, k))
                digest += [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(edges, edges[1:])]
                at += edges[:-1]
                more = list(_rows_of_chunks(raw, edges, short.value))
                owner.append(np.full(len(more), k))
                digest += [h for _, h in more]
                at += [place for place, _ in more]
            yield pack(part, np.concatenate(owner), np.array(digest, np.uint64), np.array(at, np.int64), buckets,
                       earlier)

    packed = rows.where(F.octet_length("text") > 0).select("doc", "id", "text").mapInPandas(chunks, PACKED)
    repeated = scratch.save(by_bucket(packed, buckets, earlier))

    parts = per_text(lambda: lambda texts, places: map(_cut, texts, places),
                     "struct<n_bytes:long,n_chunks:long,n_removed:long,text:string>")
    return rows.join(repeated, ["doc", "id"], "left").select("key", parts("text", "at").alias("p")).select(
        F.col("key").alias(key), "p.*")
