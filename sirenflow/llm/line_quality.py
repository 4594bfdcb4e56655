"""Document quality from good and bad lines.

A linear-chain conditional random field marks every line of a text as good or
bad. A line is judged by its own features and those of the lines before and
after it, and by how often good and bad lines follow each other. The
probabilities of its lines, weighted by their length, make up the quality of a
document; a logistic curve turns that into the probability of a good label.

Labels are known for documents only. All lines of good documents count as
good. In bad documents the lines start out as bad, and in each round those that
the field takes for good are let off, but never the worst one. A bad document
may so begin with a paragraph like any other.

Learning runs in Spark: each part of the labelled sample takes some steps from
the common weights, and the weights that the parts arrive at are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.text import per_text, text_or_empty
from sirenflow.session import Scratch

#: Kinds of characters; every other character counts as a small letter.
KINDS = (" \t\v\f\r", "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ", "0123456789", ".,;:?'\"()-", "!", "|<>{}[]\\/_=~^`",
         "#$%&*+@")
LETTER = len(KINDS)
#: Parts that learn side by side, rounds after which they meet, and steps of each in between.
PARTS, ROUNDS, STEPS, RATE = 8, 6, 40, 0.1
#: Texts are looked at together up to so many characters.
TOGETHER = 2_000_000


def _kind_table() -> np.ndarray:
    table = np.full(256, LETTER, np.uint8)
    for k, chars in enumerate(KINDS):
        table[[ord(c) for c in chars]] = k
    return table


KIND_OF = _kind_table()


@dataclass
class Lines:
    """Lines of some texts in one sequence: features, length, and the first line of each text."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.cumsum(np.bincount(self.first, minlength=len(self.length))) - 1


def lines_of(texts: list[str]) -> Lines:
    """Features of all lines of whole texts; an empty text has one empty line."""
    joined = "\n".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.append(np.flatnonzero(codes == 10), len(codes))
    starts = np.append(0, ends[:-1] + 1)
    first = np.cumsum([0] + [t.count("\n") + 1 for t in texts[:-1]])
    kind = np.where(codes < 256, KIND_OF[np.minimum(codes, 255)], LETTER)
    kind[ends[:-1]] = 0
    line = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(np.append(starts, len(codes) + 1)))[:len(codes)]
    many = np.bincount(line * (LETTER + 1) + kind, minlength=len(ends) * (LETTER + 1)).reshape(-1, LETTER + 1)
    word = np.flatnonzero((kind != 0) & np.append(True, kind[:-1] == 0))
    words = np.bincount(line[word], minlength=len(ends))
    # Words with the same letters as the one before: adding up numbers drawn for each letter tells them.
    letters = np.where(kind == 0, 0, (codes * np.uint32(2654435761) >> np.uint32(7)) ** 2)
    sums = np.add.reduceat(letters, word) if len(word) else letters
    again = np.bincount(line[word[1:]][sums[1:] == sums[:-1]], minlength=len(ends))
    length = ends - starts
    shown = np.maximum(1, length - many[:, 0] + (np.arange(len(ends)) < len(ends) - 1))
    own = np.column_stack((
        np.sqrt(many[:, 1:LETTER] / shown[:, None]), np.minimum(2, shown / np.maximum(1, words) / 8),
        np.sqrt(again / np.maximum(1, words)), np.log1p(length) / 6, length == 0, (words > 0) & (words < 4)))
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[np.append(first[1:], len(ends)) - 1] = 0
    edge = np.zeros((len(ends), 2))
    edge[first, 0] = edge[np.append(first[1:], len(ends)) - 1, 1] = 1
    return Lines(np.column_stack((own, before, after, edge, np.ones(len(ends)))), length, first)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of many matrices of two by two, many times faster than numpy's own."""
    return a[:, :, :1] * b[:, :1, :] + a[:, :, 1:] * b[:, 1:, :]


def _products(m: np.ndarray, together: int = 16) -> np.ndarray:
    """Product of each matrix with all before it: first within short runs side by side, then over whole runs."""
    runs = -(-len(m) // together)
    out = np.broadcast_to(np.eye(2), (runs * together, 2, 2)).copy()
    out[:len(m)] = m
    out = out.reshape(runs, together, 2, 2)
    for k in range(1, together):
        step = _times(out[:, k - 1], out[:, k])
        out[:, k] = step / step.max(axis=(1, 2), keepdims=True)
    if runs > 1:
        before = _products(out[:-1, -1], together)
        later = _times(np.repeat(before, together, axis=0), out[1:].reshape(-1, 2, 2))
        out[1:] = (later / later.max(axis=(1, 2), keepdims=True)).reshape(out[1:].shape)
    return out.reshape(-1, 2, 2)[:len(m)]


def marginals(lines: Lines, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of (bad, good) for each line, and of the states of each line and the one before.

    The last four weights score the steps between states. The first line of a
    text forgets what came before, so that texts need no borders here.
    """
    unary = lines.features @ weights[:-4]
    state = np.column_stack((np.zeros(len(unary)), unary))
    step = state[:, None, :] + weights[-4:].reshape(1, 2, 2)
    step[lines.first] = state[lines.first][:, None, :]
    m = np.exp(step - step.max(axis=(1, 2), keepdims=True))
    forward = _products(m)[:, 0, :]
    # Read from the end, a text begins after the first line of the next one.
    backward = _products(np.append(np.ones((1, 2, 2)), m[:0:-1], axis=0).transpose(0, 2, 1))[::-1, 0, :]
    both = forward * backward
    pair = np.append(np.ones((1, 2)), forward[:-1], axis=0)[:, :, None] * m * backward[:, None, :]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    pair[lines.first] = 0
    return both / both.sum(axis=1, keepdims=True), pair


def quality(lines: Lines, weights: np.ndarray) -> np.ndarray:
    """Share of good text in each text: its lines' probabilities, weighted by length."""
    size = lines.length + 1
    good = marginals(lines, weights)[0][:, 1]
    return np.add.reduceat(good * size, lines.first) / np.add.reduceat(size, lines.first)


def improve(lines: Lines, good: np.ndarray, weights: np.ndarray, let_off: bool, steps: int = STEPS) -> np.ndarray:
    """Weights after some steps up the likelihood of the lines' states, each text counting the same."""
    owner = lines.owner
    state = good[owner].astype(float)
    if let_off:
        now = marginals(lines, weights)[0][:, 1]
        worst = np.minimum.reduceat(now, lines.first)
        state = np.where(good[owner], 1.0, (now > 0.5) & (now > worst[owner]))
    share = 1 / np.bincount(owner)[owner] / len(good)
    seen = np.zeros((len(owner), 2, 2))
    seen[np.arange(1, len(owner)), state[:-1].astype(int), state[1:].astype(int)] = 1
    seen[lines.first] = 0
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, steps + 1):
        p, pair = marginals(lines, weights)
        slope = np.append(((state - p[:, 1]) * share) @ lines.features,
                          np.tensordot(share, seen - pair, 1).ravel()) - 1e-5 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights = weights + RATE * mean / (1 - 0.9 ** k) / (np.sqrt(spread / (1 - 0.99 ** k)) + 1e-8)
    return weights


@dataclass
class QualityModel:
    """Weights of the field, and the logistic curve from the share of good text to the probability of a good label."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def shares(self, texts: Iterable[str]) -> Iterator[float]:
        for part in _together(texts):
            yield from quality(lines_of(part), self.weights).tolist()

    def scores(self, texts: Iterable[str]) -> Iterator[float]:
        return (1 / (1 + math.exp(-self.slope * share - self.offset)) for share in self.shares(texts))


def _together(texts: Iterable[str]) -> Iterator[list[str]]:
    """Lists of about `TOGETHER` characters, or one longer text."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > TOGETHER:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _curve(counts: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits counts of (share, good texts, all texts) best."""
    x, good, n = np.array(counts, float).T
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        bend = (x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        w = w + np.clip(np.linalg.solve(bend, x.T @ (good - n * p) - 0.01 * w), -2, 2)
    return float(w[0]), float(w[1])


def learn_quality(docs: DataFrame, labels: DataFrame, most_labels: int = 4_000, key: str = "doc_id",
                  text: str = "text", quality_label: str = "quality") -> QualityModel:
    """Learn from documents with a label of 0 (bad) or 1 (good).

    Of the labels, the `most_labels` whose key has the smallest hash are used;
    their documents are read whole. Rows without key or label are left out; of
    several labels of a key the lowest counts. Without any label the model
    gives every text the same score.
    """
    sample = (labels.where(F.col(key).isNotNull() & F.col(quality_label).isin(0, 1))
              .groupBy(F.col(key).alias("_id")).agg(F.min(quality_label).cast("int").alias("_good"))
              .orderBy(F.xxhash64(F.col("_id").cast("string"))).limit(most_labels))
    texts = Scratch(docs.sparkSession).save(
        docs.select(F.col(key).alias("_id"), text_or_empty(text).alias("text")).join(F.broadcast(sample), "_id")
        .select("text", F.col("_good").alias("good"))
        .repartition(PARTS, F.xxhash64("text")).sortWithinPartitions("text"))
    weights = np.zeros(lines_of([""]).features.shape[1] + 4)

    def turn(let_off: bool):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = pd.concat([pd.DataFrame({"text": [], "good": []}), *frames])
            if len(rows):
                found = improve(lines_of(list(rows["text"])), rows["good"].to_numpy() == 1, weights, let_off)
                yield pd.DataFrame({"n": [len(rows)], "weights": [found]})
        return run

    for k in range(ROUNDS):
        parts = texts.mapInPandas(turn(k > 0), "n long, weights array<double>").collect()
        if not parts:
            return QualityModel(weights)
        weights = np.average([p["weights"] for p in parts], axis=0, weights=[p["n"] for p in parts])
    share = per_text(lambda: QualityModel(weights).shares, "double")("text")
    counts = texts.select(F.round(share, 2).alias("share"), "good").groupBy("share").agg(
        F.sum("good").alias("good"), F.count("*").alias("n")).orderBy("share").collect()
    return QualityModel(weights, *_curve([tuple(r) for r in counts]))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Probability from 0 to 1 that a text is good, read whole; a null text counts as empty."""
    return per_text(lambda: model.scores, "double")(text_or_empty(text))
