"""Nearest vectors by inner product, found through a kd-tree of low-dimensional projections.

Normally distributed projections are stable: the squared distance of two
projected vectors, divided by that of the vectors, follows a chi-square
distribution. So projected neighbours are verified in order of distance until it
is unlikely that a better vector lies further out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.llm.storage import Workspace
from statframe.sources.tables import read_table

PROJECTED = 24
"""Dimensions of the index; even, for the closed form of the chi-square distribution."""
CONFIDENCE = 0.93
"""Chance with which a vector as near as the last one kept must already have been seen."""
LEAF = 64
"""Vectors in a leaf of the tree."""
STEP = 32
"""Leaves opened first; each further time as many are opened as before."""
CHUNK = 512
"""Vectors verified between two stopping tests."""
ROUNDING = 2e-6
"""Vectors are compared in single precision; scores closer than this, times both lengths, are told apart in double precision."""
BLOCK_VECTORS = 10_000
BLOCK_QUERIES = 5_000


def chi_square_quantile(share: float, freedom: int) -> float:
    """Where the chi-square distribution function with an even number of degrees of freedom reaches ``share``."""
    reached = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
    low, high = 0.0, 20.0 * freedom
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if reached(middle) < share else (low, middle)
    return high


def tree_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Halve the points at the median of their widest side until each part fits a leaf."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        part = open_.pop()
        if len(part) <= LEAF:
            leaves.append(part)
            continue
        side = np.ptp(points[part], axis=0).argmax()
        part = part[np.argpartition(points[part, side], len(part) // 2)]
        open_ += [part[: len(part) // 2], part[len(part) // 2 :]]
    return leaves


class Index:
    """Vectors of one block, indexed by their projections. Equal vectors are held once, with all their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.vectors, which = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, which.ravel()))
        self.ids = np.split(ids[order], np.flatnonzero(np.diff(which.ravel()[order])) + 1)
        self.longest = longest
        self.axes = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, PROJECTED))
        # One more dimension gives all vectors the same length; the nearest then has the largest inner product.
        rest = np.sqrt(np.maximum(0, longest**2 - (self.vectors**2).sum(1)))
        points = np.column_stack([self.vectors, rest]) @ self.axes
        leaves = tree_leaves(points)
        self.order = np.concatenate(leaves)
        self.points = points[self.order].astype(np.float32)
        self.squares = (self.points**2).sum(1)
        self.short = self.vectors.astype(np.float32)
        self.sizes = np.array([len(x) for x in leaves])
        self.low = np.array([points[x].min(0) for x in leaves])
        self.high = np.array([points[x].max(0) for x in leaves])
        self.reach = chi_square_quantile(CONFIDENCE, PROJECTED)
        self.verified = 0

    def by_distance(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and squared distances of projected neighbours, nearest first, in chunks.

        Leaves are opened in order of their nearest corner. A point is passed on
        when no closed leaf can hold a nearer one.
        """
        far = (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(1)
        turn = np.argsort(far)
        point = point.astype(np.float32)
        rows, away = np.zeros(0, np.int64), np.zeros(0, np.float32)
        at, after = 0, STEP
        while at < len(turn):
            opened = np.zeros(len(turn), bool)
            opened[turn[at:after]] = True
            places = np.flatnonzero(np.repeat(opened, self.sizes))
            distance = self.squares[places] - 2 * (self.points[places] @ point) + point @ point
            rows, away = np.concatenate([rows, self.order[places]]), np.concatenate([away, distance])
            ready = away <= (far[turn[after]] if after < len(turn) else np.inf)
            at, after = after, 2 * after
            if ready.any():
                sorted_ = np.flatnonzero(ready)[np.argsort(away[ready])]
                for k in range(0, len(sorted_), CHUNK):
                    yield rows[sorted_[k : k + CHUNK]], away[sorted_[k : k + CHUNK]]
                rows, away = rows[~ready], away[~ready]

    def nearest(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, float]]:
        """The ``k`` ids with the largest inner products, without ``own``; ties among the vectors seen go to the smaller id."""
        length, short = float(np.linalg.norm(query)), query.astype(np.float32)
        rows, scores, least = np.zeros(0, np.int64), np.zeros(0, np.float32), -np.inf
        for new, away in self.by_distance((query * (self.longest / length)) @ self.axes[:-1]):
            if away[0] >= self.reach * 2 * (self.longest**2 - least * self.longest / length):
                break
            self.verified += len(new)
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.short[new] @ short])
            if len(rows) > k:
                # k + 1 vectors are kept, as one of them may be the query's own, and all that tie with the last.
                least = float(np.partition(scores, -k - 1)[-k - 1])
                best = scores >= least - ROUNDING * self.longest * length
                rows, scores = rows[best], scores[best]
        found = [(-math.fsum((self.vectors[r] * query).tolist()), i) for r in rows for i in self.ids[r][: k + 1].tolist() if i != own]
        return [(i, -s) for s, i in sorted(found)[:k]]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, without the query's own.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score`` (the inner
    product in double precision); ties among the vectors seen go to the smaller key. Vectors that are
    null, zero, or hold null or non-finite components take no part, nor do those
    of another length than most. Keys are integers. Every vector is indexed, in
    blocks of rows dealt by key; each block answers all queries, and the best of
    all blocks are kept.
    """
    number = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = lambda df: (df.select(F.col(key).cast("long").alias("id"), number.alias("v"))
                         .where(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("v", lambda x: x != 0)))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    held = Workspace(vectors.sparkSession, "neighbours").keep(usable(vectors).withColumn("square", square))
    sizes = held.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max("square").alias("square")).orderBy(F.desc("n"), "size").head()
    size, count, longest = (sizes["size"], sizes["n"], math.sqrt(sizes["square"])) if sizes else (0, 0, 0.0)
    asked = usable(queries).where(F.size("v") == size)
    blocks, parts = -(-count // BLOCK_VECTORS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1
    own = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (held.where(F.size("v") == size).select("id", "v", F.lit(False).alias("asks"), own(blocks, "row").alias("block"), every(parts).alias("part"))
             .union(asked.select("id", "v", F.lit(True), every(blocks), own(parts, "query"))))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks, v, ids = rows["asks"].to_numpy(bool), np.stack(rows["v"].to_numpy()), rows["id"].to_numpy()
        found = []
        if asks.any() and not asks.all():
            index = Index(ids[~asks], v[~asks], longest)
            found = [(q, i, s) for q, x in zip(ids[asks].tolist(), v[asks]) for i, s in index.nearest(x, q, k)]
        return pd.DataFrame(found, columns=["query_id", key, "score"])

    found = dealt.groupBy("block", "part").applyInPandas(search, f"query_id long, `{key}` long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the embeddings table."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
