"""Near copies by SimHash fingerprints that differ in few bits.

Fingerprints of 64 bits are indexed by their bytes and positions. Two that
differ in at most three bits share at least five of eight bytes. Looking one
byte up at a time would tally most of the corpus for every text, so lists are
kept for four positions at once: 14 sets of four such that, whichever three
bytes differ, one set avoids them all. Fingerprints that meet in a list have
their shared bytes counted, and those with five or more their bits compared.

Equal fingerprints are looked up once. Long lists are split into parts, and
each two parts compared in a task of their own. Of the links found in a list
only as many are passed on as its fingerprints need to stay connected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.text import per_text, text_or_empty
from sirenflow.operators.components import linked_components
from sirenflow.session import Scratch

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
#: Longer lists are compared in parts of about this many fingerprints.
PART = 1000
#: Four of eight positions, so chosen that any three others fit into a set whose rest is again a set.
QUADRUPLES = [q for q in combinations(range(8), 4) if q[0] ^ q[1] ^ q[2] ^ q[3] == 0]
MASKS = [sum(0xFF << 8 * p for p in q) for q in QUADRUPLES]


def fingerprint(text: str, shingle: int) -> int:
    """A bit is set if most shingles of the text have it in their XXH64; 0 without words."""
    words = WORD.findall(text.encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    many = max(1, len(words) - shingle + 1)
    cuts = zip(starts[:many].tolist(), ends[-many:].tolist())
    h = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in cuts], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, many, 1 << 16):
        rows = h[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > many, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fp long): the 64 bits of each whole text's fingerprint as a signed number."""
    bits = per_text(lambda: lambda texts: (
        fp - (fp >> 63 << 64) for fp in (fingerprint(t, shingle) for t in texts)), "long")
    return docs.select(key, bits(text_or_empty(text)).alias("fp"))


def _roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest number reachable from each of `size` nodes over the links a-b."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _near(x: np.ndarray, y: np.ndarray, bits: int) -> np.ndarray:
    """Count filter, then the bits themselves."""
    apart = x ^ y
    shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - bits
    near[near] = np.bitwise_count(apart[near].view(np.uint64)) <= bits
    return near


def _links(group: pd.DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that keep near fingerprints of sorted lists connected, as (fingerprint, smallest one reached).

    Works on many lists at once: compares each row with the next in its list,
    then with the one after it, and so on up to the longest list.
    """
    fp, ids = group["fp"].to_numpy(np.int64), group["list"].to_numpy()
    start = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    end = np.repeat(np.append(start[1:], len(ids)), np.diff(np.append(start, len(ids))))
    live, step, found = np.arange(len(ids)), 1, []
    while len(live := live[live + step < end[live]]):
        near = _near(fp[live], fp[live + step], bits)
        found.append((live[near], live[near] + step))
        step += 1
    if not found:
        return fp[:0], fp[:0]
    a, b = map(np.concatenate, zip(*found))
    root = _roots(a, b, len(fp))
    moved = np.flatnonzero(root != np.arange(len(fp)))
    return fp[moved], fp[root[moved]]


def near_fingerprints(fps: DataFrame, bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct values of `fp` at most `bits` (up to 3) apart."""
    scratch = Scratch(fps.sparkSession)
    lists = fps.select("fp", F.posexplode(F.array(*(
        F.col("fp").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in MASKS))).alias("set", "bytes"))
    sizes = lists.groupBy("set", "bytes").agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "parts", F.ceil(F.col("n") / PART))
    # A fingerprint goes to every pair of parts that has its own: (its part, any) in order.
    other = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(
        F.least(j, "part").alias("i"), F.greatest(j, "part").alias("j"))))
    met = (lists.join(sizes, ["set", "bytes"])
           .withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts"))).withColumn("pair", other)
           .select("fp", F.xxhash64("set", "bytes", "pair.i", "pair.j").alias("list")))
    met = met.repartition("list").sortWithinPartitions("list", "fp")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in frames:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            # The last list may go on in the next batch.
            ids = rows["list"].to_numpy()
            cut = int(np.searchsorted(ids, ids[-1])) if len(ids) else 0
            rest = rows.iloc[cut:]
            if cut:
                yield pd.DataFrame(dict(zip("ab", _links(rows.iloc[:cut], bits))))
        if rest is not None and len(rest):
            yield pd.DataFrame(dict(zip("ab", _links(rest, bits))))

    return scratch.save(met.mapInPandas(run, "a long, b long").distinct())


def near_copies(docs: DataFrame, shingle: int = 3, bits: int = 3, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """(key, fingerprint string, component_id): documents linked by near fingerprints.

    Two documents are linked if their fingerprints differ in at most `bits`
    bits; `component_id` is the smallest key reachable over links. Null and
    empty texts have fingerprint zero and are linked like any other. Rows keep
    their number; if all keys of a component are null, so is its id.
    """
    scratch = Scratch(docs.sparkSession)
    fps = scratch.save(fingerprints(docs, shingle, key, text))
    first = scratch.save(fps.groupBy("fp").agg(F.min(key).alias("first")))
    label = linked_components(near_fingerprints(first.select("fp"), bits), "a", "b")
    named = first.join(label, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("label"))
    smallest = named.groupBy("label").agg(F.min("first").alias("component_id"))
    owner = named.join(smallest, "label").select("fp", "component_id")
    return fps.join(owner, "fp").select(key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
