"""Nearest vectors by collision counting.

Each of a few dozen random projections puts the vectors of a block in a sorted
array. A query looks at a window around its own value in every array; a vector
that lies in enough of the windows is a candidate. While there are too few
candidates all windows grow by the same factor, which acts like hashing anew
with wider buckets but needs no second index. Candidates are then compared
exactly.

The nearest vectors are those with the largest inner product. One extra
coordinate gives all vectors the same length, so that these are also the
closest ones, as the projections need.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 48
#: A candidate lies in at least this share of a query's windows.
COLLISIONS = 0.6
#: Windows grow by this factor until so many candidates are found for each result, and this share of the block.
GROWTH, PER_RESULT, SHARE = 1.3, 5, 0.25
#: Half the width of the first windows, as a share of the longest vector.
FIRST_WIDTH = 0.8
BLOCK, QUERY_BLOCK, LEAST_BLOCKS = 32_768, 8_192, 16


def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size, PROJECTIONS))


class Index:
    """Sorted projections of one block of vectors, each no longer than `longest`."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors = vectors
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        self.directions = _directions(vectors.shape[1] + 1)
        values = np.column_stack((vectors, rest)) @ self.directions
        self.order = np.ascontiguousarray(np.argsort(values, axis=0).T)
        self.values = np.ascontiguousarray(np.sort(values, axis=0).T)
        self.longest = longest

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query the vectors that collide with it often enough."""
        many = len(self.vectors)
        wanted = min(many, max(PER_RESULT * wanted, int(SHARE * many)))
        # As long as the longest vector, a query is told apart best; its order of vectors stays.
        scaled = queries * (self.longest / np.sqrt((queries ** 2).sum(axis=1)))[:, None]
        middle = (scaled @ self.directions[:-1]).T
        found: list[np.ndarray] = [np.arange(many)] * len(queries)
        live, width = np.arange(len(queries)), self.longest * FIRST_WIDTH
        while len(live) and wanted < many:
            low = np.stack([np.searchsorted(v, m[live] - width) for v, m in zip(self.values, middle)])
            high = np.stack([np.searchsorted(v, m[live] + width) for v, m in zip(self.values, middle)])
            more = []
            for k, q in enumerate(live):
                inside = np.concatenate([o[a:b] for o, a, b in zip(self.order, low[:, k], high[:, k])])
                near = np.flatnonzero(np.bincount(inside, minlength=many) >= COLLISIONS * PROJECTIONS)
                if len(near) >= wanted:
                    found[q] = near
                else:
                    more.append(q)
            live, width = np.array(more, np.int64), width * GROWTH
        return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The `k` vectors with the largest inner product for each query, its own key left out.

    Returns (query_id, rank int from 1, key, score double), nearest first,
    ties to the smaller key. `queries` has the same columns as `vectors`.
    Vectors that are null, zero or hold null, infinite or undefined numbers
    take no part, nor do those without key or of another size than most.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<double>")
        good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        df = df.select(F.col(key).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & good)
        return df.withColumn("sq", F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).where("sq > 0")

    all_rows, asked = usable(vectors), usable(queries)
    sizes = all_rows.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n"), F.max("sq").alias("sq")).orderBy(
        F.desc("n"), "d").first()
    size, many, longest = (sizes["d"], sizes["n"], sizes["sq"] ** 0.5) if sizes else (0, 0, 0.0)
    all_rows, asked = (df.where(F.size("v") == size).select("id", "v") for df in (all_rows, asked))
    blocks = max(LEAST_BLOCKS, -(-many // BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = all_rows.select("id", "v", part(blocks).alias("b"), every(query_blocks).alias("q"))
    wanted = asked.select("id", "v", part(query_blocks).alias("q"), every(blocks).alias("b"))

    def search(rows: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(ask):
            return pd.DataFrame(columns=["query_id", "id", "score"])
        ids, x, q = rows["id"].to_numpy(), np.stack(rows["v"]), np.stack(ask["v"])
        asked, found, scores = [], [], []
        for name, one, near in zip(ask["id"], q, Index(x, longest).candidates(q, k + 1)):
            near = near[ids[near] != name]
            score = x[near] @ one
            best = np.lexsort((ids[near], -score))[:k]
            asked.append(np.full(len(best), name))
            found.append(ids[near][best])
            scores.append(score[best])
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, (asked, found, scores)))))

    found = data.groupBy("b", "q").cogroup(wanted.groupBy("b", "q")).applyInPandas(
        search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
