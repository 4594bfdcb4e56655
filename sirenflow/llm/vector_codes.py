"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by Lloyd's rounds over all vectors, in whole numbers
throughout, so the outcome doesn't depend on how Spark deals out the rows.
What makes a round cheap is a pair of trees. One halves the parts of a block of
vectors again and again, and keeps for each node its bounds, its count and its
sum; it is built once and stored. The other halves the codebook's entries. The
distance between two nodes lies between bounds known from their boxes, so whole
groups of entries drop out for whole groups of parts. A node with one entry
left is counted by its stored sum. Only parts of leaves with several entries
left are compared one by one.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow.session import Scratch

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Larger components would not leave room for exact distances in 64 bits.
LARGEST = 100_000.0
#: Nodes with fewer parts than this are not split further.
LEAF = 8
#: Numbers in one stored block of vectors.
BLOCK_NUMBERS = 1 << 20
#: Up to so many labels travel to every task.
MAX_BROADCAST = 1_000_000


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Tree:
    """Points in an order in which every node is a range; node k of a level has the children 2k and 2k + 1.

    `edges` holds where the nodes of each level begin and end, `low`, `high`
    and `total` the bounds and the sum of their points.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        self.edges = [np.array([0, len(points)])]
        while np.diff(self.edges[-1]).max() > leaf:
            cut = [0]
            for a, b in zip(self.edges[-1], self.edges[-1][1:]):
                inside, middle = self.order[a:b], (b - a) // 2
                if b - a > 1:
                    widest = np.ptp(points[inside], axis=0).argmax()
                    self.order[a:b] = inside[np.argpartition(points[inside, widest], middle)]
                cut += [a + middle, b]
            self.edges.append(np.array(cut))
        self.points = points[self.order]
        start, length = self.edges[-1][:-1], np.diff(self.edges[-1])
        full = np.flatnonzero(length)

        def leaves(take: np.ufunc, nothing: int) -> np.ndarray:
            out = np.full((len(start), points.shape[1]), nothing, np.int64)
            out[full] = take.reduceat(self.points, start[full], axis=0)
            return out

        self.low = self._levels(np.minimum, leaves(np.minimum, 2 ** 62))
        self.high = self._levels(np.maximum, leaves(np.maximum, -2 ** 62))
        self.total = self._levels(np.add, leaves(np.add, 0))

    @classmethod
    def stored(cls, trees: pa.BinaryScalar) -> Iterator[Tree]:
        for content in pickle.loads(trees.as_py()):
            tree = cls.__new__(cls)
            vars(tree).update(content)
            yield tree

    def _levels(self, take: np.ufunc, level: np.ndarray) -> list[np.ndarray]:
        levels = [level]
        while len(levels[0]) > 1:
            levels.insert(0, take(levels[0][::2], levels[0][1::2]))
        return levels

    def children(self, level: int, nodes: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
        """The nodes' children on `level` that have points, with what belongs to each node in `others`."""
        both = np.concatenate((2 * nodes, 2 * nodes + 1))
        full = np.diff(self.edges[level])[both] > 0
        return both[full], *(np.concatenate((x, x))[full] for x in others)


def _may_be_nearest(parts: Tree, level: int, nodes: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Which of the (node, entry) pairs stand up to the entry that is nearest to the middle of the node.

    How much nearer a point is to one entry than to another is linear in the
    point, so over a box it is greatest in a corner.
    """
    low, high = parts.low[level][nodes], parts.high[level][nodes]
    order = np.lexsort((((2 * entry - low - high) ** 2).sum(axis=1), nodes))
    first = order[np.diff(nodes[order], prepend=-1) > 0]
    champion = np.empty((len(parts.low[level]), entry.shape[1]), np.int64)
    champion[nodes[first]] = entry[first]
    other = champion[nodes]
    apart = entry - other
    corner = np.where(apart > 0, high, low)
    return ((2 * corner - entry - other) * apart).sum(axis=1) >= 0


def assign(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(entry of each part in tree order, sums and counts by entry, distances worked out one by one).

    Goes down both trees at once, all pairs of nodes of a level in one step.
    `entries` has one entry in each leaf. Of equally near entries the one with
    the lower number is taken.
    """
    sums, counts = np.zeros(entries.points.shape, np.int64), np.zeros(len(entries.points), np.int64)
    nearest = np.zeros(len(parts.points), np.int64)
    a, b, level, depth = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while len(a):
        low, high = parts.low[level][a], parts.high[level][a]
        other_low, other_high = entries.low[depth][b], entries.high[depth][b]
        gap = np.maximum(0, np.maximum(other_low - high, low - other_high))
        reach = np.maximum(other_high - low, high - other_low)
        farthest = np.full(len(parts.low[level]), np.iinfo(np.int64).max)
        np.minimum.at(farthest, a, (reach * reach).sum(axis=1))
        near = (gap * gap).sum(axis=1) <= farthest[a]
        a, b = a[near], b[near]
        edges = parts.edges[level]
        if depth == len(entries.edges) - 1:
            possible = _may_be_nearest(parts, level, a, entries.points[entries.edges[depth][b]])
            a, b = a[possible], b[possible]
            alone = np.bincount(a, minlength=len(edges))[a] == 1
            node, entry = a[alone], entries.order[entries.edges[depth][b[alone]]]
            length = np.diff(edges)[node]
            np.add.at(sums, entry, parts.total[level][node])
            np.add.at(counts, entry, length)
            nearest[_ranges(edges[node], length)] = np.repeat(entry, length)
            a, b = a[~alone], b[~alone]
            if level == len(parts.edges) - 1:
                length = np.diff(edges)[a]
                row, at = _ranges(edges[a], length), np.repeat(entries.edges[depth][b], length)
                away = ((parts.points[row] - entries.points[at]) ** 2).sum(axis=1)
                order = np.lexsort((entries.order[at], away, row))
                best = order[np.diff(row[order], prepend=-1) > 0]
                entry = entries.order[at[best]]
                nearest[row[best]] = entry
                np.add.at(sums, entry, parts.points[row[best]])
                np.add.at(counts, entry, 1)
                return nearest, sums, counts, len(row)
        else:
            depth += 1
            b, a = entries.children(depth, b, a)
        if level < len(parts.edges) - 1:
            level += 1
            a, b = parts.children(level, a, b)
    return nearest, sums, counts, 0


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Whole numbers by part, vector and place in the part."""
    whole = np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64)
    return whole.reshape(len(whole), parts, whole.shape[1] // parts).transpose(1, 0, 2)


def _blocks(rows: DataFrame, size: int, parts: int) -> DataFrame:
    """Blocks of vectors: their keys and labels, and a tree for each part position."""
    label = rows.schema["label"].dataType
    schema = T.StructType([T.StructField("id", T.ArrayType(T.LongType())), T.StructField("label", T.ArrayType(label)),
                           T.StructField("trees", T.BinaryType())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_NUMBERS // size)
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                ids, labels, v = part.columns
                trees = [Tree(p, LEAF) for p in _cut(v.flatten().to_numpy().reshape(-1, size), parts)]
                whole = [pa.ListArray.from_arrays([0, len(part)], c) for c in (ids, labels)]
                yield pa.RecordBatch.from_arrays([*whole, pa.array([pickle.dumps([vars(t) for t in trees])], pa.binary())],
                                                 names=["id", "label", "trees"])

    return rows.select("id", "label", "v").mapInArrow(build, schema)


def _new_sums(blocks: DataFrame, books: np.ndarray) -> list:
    """Count and sum of the parts nearest to each entry, over all vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [Tree(b, 1) for b in books]
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for stored in batch.column("trees"):
                for k, tree in enumerate(Tree.stored(stored)):
                    _, s, c, _ = assign(tree, entries[k])
                    sums[k] += s
                    counts[k] += c
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": counts[part, entry],
                                          "total": list(sums[part, entry])})

    size = books.shape[2]
    found = blocks.select("trees").mapInArrow(run, "part long, entry long, n long, total array<long>")
    return found.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(size))).alias("total")).collect()


def learn_codebooks(blocks: DataFrame, first: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks by part, entry and place, after some of Lloyd's rounds from the `first` ones.

    The driver only ever holds codebooks, whose size the data don't change.
    """
    books = first
    for _ in range(rounds):
        books = books.copy()
        for r in _new_sums(blocks, books):
            books[r["part"], r["entry"]] = [s // r["n"] for s in r["total"]]
    return books


def _coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """(id, label, code, error) of every vector."""
    label = blocks.schema["label"].dataType.elementType
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", label),
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [Tree(b, 1) for b in books]
        for batch in batches:
            for k in range(len(batch)):
                ids, labels = (batch.column(c).slice(k, 1).flatten() for c in ("id", "label"))
                codes, error = np.zeros((len(ids), len(books)), np.uint8), np.zeros(len(ids), np.int64)
                for p, tree in enumerate(Tree.stored(batch.column("trees")[k])):
                    nearest = assign(tree, entries[p])[0]
                    codes[tree.order, p] = nearest
                    error[tree.order] += ((tree.points - books[p][nearest]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                                  pa.array(error)], names=schema.names)

    return blocks.mapInArrow(run, schema)


def encode(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, key: str = "vec_id",
           vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and encode each with them.

    Returns the codebooks, in whole numbers by part, entry and place, after a
    table of (key, code string, error long, label_error long): two hex digits
    for each part, the squared distance to the decoded vector, and the sum of
    those over all rows with the same label, null being a label too.

    Codebooks start from the vectors with the smallest keys; rows that are
    equal in everything count each, null keys come last, and of fewer vectors
    than entries each gives one. Left out are vectors that are null or hold
    null or non-finite numbers, or ones of 100,000 or more, and those of
    another size than most or of one that `parts` doesn't divide.
    """
    scratch = Scratch(vectors.sparkSession)
    v = F.col(vector).cast("array<double>")
    fits = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), v.alias("v")).where(
        fits & (F.size("v") > 0) & (F.size("v") % parts == 0))
    common = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    size = common["d"] if common else parts
    rows = rows.where(F.size("v") == size)
    smallest = rows.orderBy(F.asc_nulls_last("id"), "v").limit(entries).select("v").collect()
    first = np.array([r["v"] for r in smallest], np.float64).reshape(-1, size)
    blocks = scratch.save(_blocks(rows, size, parts))
    books = learn_codebooks(blocks, _cut(first, parts), rounds if len(first) else 0)
    coded = scratch.save(_coded(blocks, books))
    errors = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error")).cache()
    few = errors.count() <= MAX_BROADCAST
    out = coded.join(F.broadcast(errors) if few else errors, F.col("label").eqNullSafe(F.col("own")))
    return out.select(F.col("id").alias(key), "code", "error", "label_error"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, in decimal with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
