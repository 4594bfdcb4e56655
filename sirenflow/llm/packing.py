"""Packing documents into training sequences of a fixed number of tokens.

The plan needs only how many pieces there are of each length, at most one
number per length, so it is made on the driver however large the corpus is:

1. Large lengths are cut into groups of equally many pieces, and each is
   rounded up to the longest of its group, which leaves few sizes.
2. A linear program over configurations (how many of each size one sequence
   holds) finds how often to use which.
3. The pieces themselves take the places of their group, longest first,
   which gives back what rounding had added.
4. Whatever is left, with all small pieces, goes where it fits best.

The plan says "pieces 0 to 99 of length 700 start sequences 40 to 139". Spark
numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.llm.subwords import byte_letters
from sirenflow.llm.text import UNUSUAL, small_batches, text_or_empty
from sirenflow.session import Scratch

#: Pieces under such a share of a sequence count as small; the share that needs fewest sequences is taken.
SMALL = (1 / 12, 1 / 4, 1 / 2)
#: Most groups of large lengths.
GROUPS = 100
#: Pieces of one length are numbered in slices of about this many.
SLICE_ROWS = 500_000


class Encoder:
    """Token ids of whole texts for a byte-level vocabulary file.

    Western text goes through tiktoken with the same vocabulary, which gives
    the same ids several times faster; everything else through tokenizers.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.general = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = {letter: b for b, letter in byte_letters().items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        words = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.fast = tiktoken.Encoding("western", pat_str=words, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        if UNUSUAL.search(text) is None:
            return np.asarray(self.fast.encode(text, allowed_special="all"), "<u4")
        return np.asarray(self.general.encode(text, add_special_tokens=False).ids, "<u4")


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, end each with `end_id` and cut those longer than `capacity`.

    Returns (key, piece int, start long, length long, ids binary). All pieces
    of a cut document are full but the first, which holds the rest. A null or
    empty text is one piece with only the end id.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary)
        for rows in small_batches(frames, text, chars=1_000_000):
            out = []
            for name, content in zip(rows[key], rows[text]):
                ids = np.append(encoder.ids(content), np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                out += [(name, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(out, columns=[key, "piece", "start", "length", "ids"])

    # The key passes as text, which leaves null and large numbers as they are.
    return docs.select(F.col(key).cast("string").alias(key), text_or_empty(text)).mapInPandas(
        run, f"`{key}` string, piece int, start long, length long, ids binary").withColumn(
        key, F.col(key).cast(docs.schema[key].dataType))


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The configuration of greatest worth, by dynamic programming over the room used."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room], last[room] = best[room - 1], -1
        fits = sizes <= room
        if fits.any():
            value = np.where(fits, best[np.maximum(room - sizes, 0)] + worth, -1)
            k = int(value.argmax())
            if value[k] > best[room] + 1e-12:
                best[room], last[room] = value[k], k
    taken, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            taken[last[room]] += 1
            room -= sizes[last[room]]
    return best[capacity], taken


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How many sequences to fill in which way so that few are needed, rounded down.

    Solves the linear program by adding the configuration that the current
    prices make most worth, one at a time.
    """
    basis = np.diag((capacity // sizes).astype(float))
    use = wanted / np.diag(basis)
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        worth, column = _best_configuration(sizes, np.maximum(prices, 0), capacity)
        if worth <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, use / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        use = np.maximum(use - step * change, 0)
        basis[:, out], use[out] = column, step
    return [(basis[:, k].astype(int), int(use[k] + 1e-6)) for k in range(len(sizes)) if use[k] >= 1 - 1e-6]


class _Plan:
    """Places given so far, as runs of equal sequences by the room they have left."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity = dict(counts), capacity
        self.given = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.places: list[tuple[int, int, int, int, int]] = []  # length, first rank, pieces, first sequence, offset
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: first sequence, many

    def new(self, many: int) -> tuple[int, int]:
        self.sequences += many
        return self.sequences - many, many

    def put(self, length: int, first: int, many: int, room: int) -> None:
        """One piece of this length into each of `many` sequences that have `room`."""
        self.places.append((length, self.given[length], many, first, self.capacity - room))
        self.given[length] += many
        self.left[length] -= many

    def substitute(self, groups: list[list[int]], config: np.ndarray, times: int) -> None:
        """Fill `times` new sequences by a configuration with the longest pieces left in each group."""
        runs = [(*self.new(times), self.capacity)]
        for g in np.repeat(np.arange(len(groups)), config):
            done = []
            for first, many, room in runs:
                for length in groups[g]:
                    take = min(many, self.left[length])
                    if take:
                        self.put(length, first, take, room)
                        done.append((first, take, room - length))
                        first, many = first + take, many - take
                if many:
                    done.append((first, many, room))
            runs = done
        for first, many, room in runs:
            self.open[room].append((first, many))

    def best_fit(self) -> None:
        """The rest, longest first, each where the least room stays; a new sequence where none fits."""
        for length in sorted(self.left, reverse=True):
            room = length
            while self.left[length]:
                while room < self.capacity and not self.open[room]:
                    room += 1
                if room >= self.capacity and not self.open[self.capacity]:
                    self.open[self.capacity].append(self.new(-(-self.left[length] // (self.capacity // length))))
                first, many = self.open[room].pop()
                each = min(room // length, self.left[length])
                full = min(many, self.left[length] // each)
                for k in range(each):
                    self.put(length, first, full, room - k * length)
                self.open[room - each * length].append((first, full))
                if many > full:
                    self.open[room].append((first + full, many - full))


def _plan(counts: dict[int, int], capacity: int, small: float) -> _Plan:
    plan = _Plan({n: c for n, c in counts.items() if c}, capacity)
    large = [n for n in sorted(plan.left, reverse=True) if small * capacity <= n < capacity]
    total = sum(plan.left[n] for n in large)
    if total:
        share, groups, filled = total / min(GROUPS, max(1, int(total ** 0.5) // 2)), [[]], 0
        for n in large:
            if filled >= share * len(groups):
                groups.append([])
            groups[-1].append(n)
            filled += plan.left[n]
        sizes = np.array([g[0] for g in groups])
        wanted = np.array([sum(plan.left[n] for n in g) for g in groups], float)
        for config, times in configurations(sizes, wanted, capacity):
            plan.substitute(groups, config, times)
    plan.best_fit()
    return plan


def plan_places(counts: dict[int, int], capacity: int = 1024) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Places for so many pieces of each length (1 to capacity), and the number of sequences.

    A place is (length, first rank, pieces, first sequence, offset).
    """
    best = min((_plan(counts, capacity, small) for small in SMALL), key=lambda plan: plan.sequences)
    return best.places, best.sequences


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add `sequence_id` and `offset` (long) to rows that have a `length` of 1 to `capacity`.

    Sequences are filled from offset 0 without gaps. Each input row, repeated
    ones too, gets a place of its own; an empty table stays empty. Other
    columns are kept; none may be called sequence_id, offset, or start with `_`.
    """
    scratch = Scratch(pieces.sparkSession)
    pieces = scratch.save(pieces)
    slices = max(256, pieces.count() // SLICE_ROWS)
    others = [c for c in pieces.columns if c != "length"]
    cut = pieces.withColumn("_slice", F.pmod(F.xxhash64(*others), F.lit(slices)))
    sizes = cut.groupBy("length", "_slice").agg(F.count("*").alias("_n"))
    before = sizes.select("length", "_slice", (F.sum("_n").over(
        Window.partitionBy("length").orderBy("_slice")) - F.col("_n")).alias("_before"))
    counts = {r["length"]: r["_n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("_n")).collect()}
    places, _ = plan_places(counts, capacity)
    places = pieces.sparkSession.createDataFrame(
        places or [(0, 0, 0, 0, 0)], "_length long, _first long, _many long, _sequence long, offset long")
    number = F.row_number().over(Window.partitionBy("length", "_slice").orderBy(*others)) - 1
    ranked = (cut.withColumn("_number", number).join(before, ["length", "_slice"])
              .withColumn("_rank", F.col("_number") + F.col("_before")))
    # Its rows are bounded by the lengths and configurations there are, not by the corpus.
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first"))
                         & (F.col("_rank") < F.col("_first") + F.col("_many")))
    return placed.select(*pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
                         "offset")
