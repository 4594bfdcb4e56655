"""Which strings of many documents occur in which other ones.

Texts give far too many strings to shuffle one row each. A task packs the
hashes of a few megabytes of text into one row per bucket. A bucket gets equal
hashes from everywhere, picks strings, and packs them again, now by document.
What a bucket holds grows with the text, so the number of buckets does too.

A string that a third of all documents share would still fill one bucket. So a
task settles what it can among its own texts, and of each string sends on only
what others need to know: those strings go past the buckets, by document.

Numbers are packed as differences in planes of one byte, and only as many
planes as the largest needs, so that most of them compress to nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.text import text_or_empty
from sirenflow.session import Scratch

#: A bucket gets about this many strings.
BUCKET_STRINGS = 1_500_000
PACKED = "bucket int, n int, docs binary, ids binary, at binary, hash binary, more binary"
#: Up to so many repeated keys, or ids of copies, travel to every task.
MAX_BROADCAST = 2_000_000


def told_apart(docs: DataFrame, key: str, text: str, *others) -> DataFrame:
    """(key, doc long, id long, text) and other columns: `doc` orders rows, with `id` it names them.

    Null keys come last. Only rows whose key occurs more than once need an
    `id`, a hash of their text; zero costs nothing to pass around.
    """
    doc = F.coalesce(F.col(key).cast("long"), F.lit(2 ** 63 - 1))
    repeated = Scratch(docs.sparkSession).save(
        docs.groupBy(doc.alias("doc")).agg(F.count("*").alias("n")).where("n > 1").select("doc"))
    rows = docs.select(F.col(key).alias("key"), doc.alias("doc"), text_or_empty(text).alias("text"), *others)
    digest = F.xxhash64("text")
    if repeated.count() <= MAX_BROADCAST:
        rows = rows.join(F.broadcast(repeated.withColumn("again", F.lit(True))), "doc", "left")
        digest = F.when(F.col("again"), digest).otherwise(0)
    return rows.withColumn("id", digest).drop("again")


def _planes(numbers: np.ndarray, most: int = 8) -> bytes:
    """The lowest bytes of whole numbers, plane by plane, without upper planes that are all zero."""
    width = min(most, max(1, -(-int(numbers.view(np.uint64).max()).bit_length() // 8)))
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(planes: bytes, many: int) -> np.ndarray:
    whole = np.zeros((many, 8), np.uint8)
    found = np.frombuffer(planes, np.uint8).reshape(-1, many).T
    whole[:, :found.shape[1]] = found
    return whole.view("<i8").ravel()


def _packed(bucket: np.ndarray, docs: np.ndarray, ids: np.ndarray, at: np.ndarray, hashes: np.ndarray | None = None,
            hash_bytes: int = 8, more: np.ndarray | None = None) -> pd.DataFrame:
    """One row per bucket from strings ordered by bucket."""
    edges = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True]))) if len(bucket) else [0]
    rows = [(int(bucket[a]), int(b - a), _planes(np.diff(docs[a:b], prepend=0)), _planes(np.diff(ids[a:b], prepend=0)),
             _planes(at[a:b]), b"" if hashes is None else _planes(hashes[a:b].view(np.int64), hash_bytes),
             b"" if more is None else more[a:b].tobytes())
            for a, b in zip(edges, edges[1:])]
    return pd.DataFrame(rows, columns=["bucket", "n", "docs", "ids", "at", "hash", "more"])


def _by_document(docs: np.ndarray, ids: np.ndarray, at: np.ndarray, buckets: int) -> pd.DataFrame:
    """One row per group of documents."""
    group = ((docs ^ ids).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)
    order = np.lexsort((ids, docs, group))
    return _packed(group[order], docs[order], ids[order], at[order])


def pack(part: pd.DataFrame, owner: np.ndarray, hashes: np.ndarray, at: np.ndarray, buckets: int, choose,
         hash_bytes: int = 8, more: np.ndarray | None = None) -> pd.DataFrame:
    """One row per bucket from strings given by owner (a row of `part`), hash and place.

    Of each hash the bucket number and the `hash_bytes` lowest bytes are kept,
    and 32 bits of another hash if `more` has them. `choose` is what
    `by_bucket` gets; what it picks here already is not sent to the buckets,
    but for the first and last document with the string.
    """
    docs, ids = (part[c].to_numpy(np.int64)[owner] for c in ("doc", "id"))
    order = np.argsort(hashes)
    h = hashes[order]
    new = np.append(True, h[1:] != h[:-1])
    if more is not None:
        new[1:] |= more[order[1:]] != more[order[:-1]]
    starts = np.flatnonzero(new[:len(h)])
    settled = np.zeros(len(h), bool)
    if len(starts) < len(h):
        doc = docs[order]
        first, last = (_per_string(f.reduceat(doc, starts), starts, len(h)) for f in (np.minimum, np.maximum))
        settled[order] = choose(doc, starts) & (doc != first) & ((doc != last) | (choose is earlier))
    found = _by_document(docs[settled], ids[settled], at[settled], buckets)
    left = np.flatnonzero(~settled)
    bucket = ((hashes[left] >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int32)
    # Within a bucket strings keep the order of the text, in which documents and places pack best.
    order = np.argsort(bucket, kind="stable")
    left = left[order]
    sent = _packed(bucket[order], docs[left], ids[left], at[left], hashes[left], hash_bytes, None if more is None else more[left])
    return pd.concat([sent, found]) if len(found) else sent


def _unpack(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, id and place of all strings in rows of one bucket."""
    return (np.concatenate([np.cumsum(_numbers(r.docs, r.n)) for r in rows]),
            np.concatenate([np.cumsum(_numbers(r.ids, r.n)) for r in rows]),
            np.concatenate([_numbers(r.at, r.n) for r in rows]))


def _each_bucket(packed: DataFrame, buckets: int, answer: Callable[[list], pd.DataFrame], returns: str) -> DataFrame:
    """Bring the rows of each bucket together and answer for one bucket at a time."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list = []
        for rows in frames:
            for r in rows.itertuples(index=False):
                if held and held[0].bucket != r.bucket:
                    yield answer(held)
                    held = []
                held.append(r)
        if held:
            yield answer(held)

    return packed.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInPandas(run, returns)


def by_bucket(packed: DataFrame, buckets: int,
              choose: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(doc, id, at binary), one row per document, for the strings that `choose` picks.

    `choose` gets the documents of strings that occur more than once, ordered
    by hash, and where each hash starts; it returns a mask. `at` holds the
    places, ascending, as 32-bit integers.
    """
    def pick(rows: list) -> pd.DataFrame:
        settled, rows = [r for r in rows if not r.hash], [r for r in rows if r.hash]
        settled = pd.DataFrame(settled, columns=["bucket", "n", "docs", "ids", "at", "hash", "more"])
        if not rows:
            return settled
        h = np.concatenate([_numbers(r.hash, r.n) for r in rows])
        order = np.argsort(h)
        same = h[order[1:]] == h[order[:-1]]
        if rows[0].more:
            more = np.concatenate([np.frombuffer(r.more, np.uint32) for r in rows])
            if (more[order[1:]] != more[order[:-1]])[same].any():
                order = np.lexsort((more, h))
                same = (h[order[1:]] == h[order[:-1]]) & (more[order[1:]] == more[order[:-1]])
        same = np.concatenate(([False], same, [False]))
        again = same[1:] | same[:-1]
        order, starts = order[again], np.flatnonzero(~same[:-1][again])
        doc, name, at = _unpack(rows)
        if len(order):
            order = order[choose(doc[order], starts)]
        return pd.concat([settled, _by_document(doc[order], name[order], at[order], buckets)])

    def merge(rows: list) -> pd.DataFrame:
        doc, name, at = _unpack(rows)
        order = np.lexsort((at, name, doc))
        doc, name, at = doc[order], name[order], at[order].astype("<i4")
        first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (name[1:] != name[:-1])))
        return pd.DataFrame({"doc": doc[first], "id": name[first], "at": [x.tobytes() for x in np.split(at, first[1:])]})

    picked = _each_bucket(packed, buckets, pick, PACKED)
    return _each_bucket(picked, buckets, merge, "doc long, id long, at binary")


def _per_string(values: np.ndarray, starts: np.ndarray, many: int) -> np.ndarray:
    return np.repeat(values, np.diff(np.append(starts, many)))


def elsewhere(doc: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Strings that two or more documents have."""
    return _per_string(np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts), starts, len(doc))


def earlier(doc: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Strings that a smaller document has too."""
    return doc > _per_string(np.minimum.reduceat(doc, starts), starts, len(doc))
