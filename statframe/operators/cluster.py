"""Euclidean k-means over DataFrame columns, with stable cluster numbering.

Fitting uses Spark MLlib's k-means. Cluster ids of a fitted model are
arbitrary, so centres are renumbered by ascending coordinates (first
feature, then the next). Assigning points to given centres is a plain column
expression: the k centres are constants in the plan, so every row finds its
nearest centre inside whole-stage code generation, with no join, shuffle or
Python.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.columns import is_present
from statframe.operators.describe import q

log = logging.getLogger(__name__)

Centres = list[tuple[float, ...]]


def complete_points(df: DataFrame, features: Sequence[str], strict: bool = False) -> DataFrame:
    """Rows whose features are all present (neither NULL nor NaN).

    Incomplete rows are counted in the same pass that checks them. With
    ``strict`` their presence is an error that reports how many there are;
    otherwise they are reported in the log and left out.
    """
    cond = F.lit(True)
    for f in features:
        cond = cond & is_present(q(f))
    missing = df.where(~cond).count()
    if missing:
        message = f"{missing} rows have a NULL or NaN value in {list(features)}"
        if strict:
            raise ValueError(message)
        log.warning("%s; they are left out", message)
    return df.where(cond)


def feature_arrays(df: DataFrame, features: Sequence[str], keep: Sequence[str] = (), invalid: str = "error") -> DataFrame:
    """``keep..., features``: the features packed in order into an array of doubles.

    ``invalid='error'`` (the default) refuses input with any row whose
    features are not all present, reporting how many such rows there are;
    ``invalid='skip'`` drops those rows instead. Values are not changed.
    """
    if invalid not in ("error", "skip"):
        raise ValueError(f"invalid must be 'error' or 'skip', not {invalid!r}")
    points = complete_points(df, features, strict=(invalid == "error"))
    return points.select(*[q(k) for k in keep], F.array(*[q(f).cast("double") for f in features]).alias("features"))


def assemble(df: DataFrame, features: Sequence[str], out: str = "features", invalid: str = "error") -> DataFrame:
    """Pack ``features`` into one vector column; ``invalid='error'`` refuses NULL/NaN."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid=invalid).transform(df)


MANY_POINTS = 1_000_000
"""Up to so many points are fitted directly."""
CELLS = 250_000
"""More points than that are first summed up in about so many cells."""


def kept_points(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """The points' features, as columns and as one ``features`` vector, persisted.

    A fit passes over them many times; they are kept in memory, spilling to
    disk when they do not fit. Unpersist when done.
    """
    return assemble(points, features).select(*(q(f) for f in features), "features").persist(StorageLevel.MEMORY_AND_DISK)


def cell_means(points: DataFrame, features: Sequence[str], cells: int = CELLS) -> DataFrame:
    """``features..., weight``: mean and number of the points in each cell of an even grid over all of them."""
    side = max(2, int(cells ** (1 / len(features))))
    bounds = points.agg(*(F.struct(F.min(q(f)), F.max(q(f))) for f in features)).first()
    place = [F.floor((q(f) - low) / ((high - low) / side or 1.0)) for f, (low, high) in zip(features, bounds)]
    grouped = points.groupBy(*(p.alias(f"_cell_{i}") for i, p in enumerate(place)))
    means = grouped.agg(*(F.avg(q(f)).alias(f) for f in features), F.count(F.lit(1)).cast("double").alias("weight"))
    return means.select(*(q(f) for f in features), "weight")


def settle(points: DataFrame, features: Sequence[str], centres: Centres, max_iter: int, tol: float) -> Centres:
    """Move each centre to the mean of all points nearest to it, until none moves by more than ``tol``."""
    for _ in range(max_iter):
        cluster = nearest(features, centres)["cluster"].alias("cluster")
        means = {r[0]: tuple(r[1:]) for r in points.groupBy(cluster).agg(*(F.avg(q(f)) for f in features)).collect()}
        moved = [means.get(i, centre) for i, centre in enumerate(centres)]
        step = max(math.dist(a, b) for a, b in zip(centres, moved))
        centres = moved
        if step <= tol:
            break
    return centres


def settle_cells(cells: DataFrame, features: Sequence[str], centres: Centres, max_iter: int, tol: float) -> Centres:
    """:func:`settle` over the result of :func:`cell_means`, which is small enough for all rounds to be one task."""

    def rounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.concatenate([b.to_numpy(float) for b in batches])
        means, weight, now = table[:, :-1], table[:, -1], np.array(centres)
        for _ in range(max_iter):
            cluster = np.argmin([((means - c) ** 2).sum(axis=1) for c in now], axis=0)
            total = np.bincount(cluster, weight, len(now))[:, None]
            sums = np.stack([np.bincount(cluster, weight * x, len(now)) for x in means.T], axis=1)
            moved = np.where(total > 0, sums / np.maximum(total, 1), now)
            step, now = np.linalg.norm(moved - now, axis=1).max(), moved
            if step <= tol:
                break
        yield pd.DataFrame(now, columns=list(features))

    found = cells.coalesce(1).mapInPandas(rounds, ", ".join(f"`{f}` double" for f in features))
    return [tuple(r) for r in found.collect()]


def fit_kmeans_each(points: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int = 24, max_iter: int = 10000,
                    tol: float = 1e-6, many: int = MANY_POINTS) -> list[KMeansModel]:
    """Fit Euclidean k-means (k-means|| initialisation) on complete points, once for each k in ``ks``.

    The fits run concurrently, so small ones do not leave the cluster idle. From
    the first centres k-means needs hundreds of rounds. With more than ``many``
    points most of these run over the weighted means of small cells, whose number
    does not grow with the points. The first round and the last few run over all
    points, until the centres are the means of their own points.
    """
    kept = kept_points(points, features)
    cells = None
    if kept.count() > many:
        cells = cell_means(kept, features).persist(StorageLevel.MEMORY_AND_DISK)
        cells.count()

    def fit(k: int) -> KMeansModel:
        kmeans = KMeans(k=k, seed=seed, maxIter=max_iter if cells is None else 1, tol=tol, featuresCol="features")
        model = kmeans.fit(kept.select("features"))
        if cells is None:
            return model
        near = settle_cells(cells, features, sorted_centres(model), max_iter, tol)
        return model_of(points.sparkSession, settle(kept, features, near, max_iter, tol), k)

    try:
        with ThreadPoolExecutor(max_workers=min(len(ks), 8)) as pool:
            return list(pool.map(fit, ks))
    finally:
        kept.unpersist()
        if cells is not None:
            cells.unpersist()


def model_of(spark: SparkSession, centres: Centres, k: int) -> KMeansModel:
    """A model with the given centres: each is the only point of its cluster."""
    frame = spark.createDataFrame([(Vectors.dense(c),) for c in centres], ["features"])
    return KMeans(k=k, initMode="random", maxIter=1, featuresCol="features").fit(frame)


def fit_kmeans(points: DataFrame, features: Sequence[str], k: int = 3, seed: int = 24,
               max_iter: int = 10000, tol: float = 1e-6) -> KMeansModel:
    """Fit Euclidean k-means on complete points (see :func:`fit_kmeans_each`)."""
    return fit_kmeans_each(points, features, [k], seed, max_iter, tol)[0]


def sorted_centres(model: KMeansModel) -> Centres:
    """The fitted centres ordered by ascending coordinates; position = cluster number."""
    return sorted(tuple(float(v) for v in c) for c in model.clusterCenters())


def _squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    total = None
    for f, c in zip(features, centre):
        d = q(f).cast("double") - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total


def nearest(features: Sequence[str], centres: Centres) -> Column:
    """A struct (d2, cluster): squared distance to the nearest centre, ties to the lower number."""
    options = [
        F.struct(_squared_distance(features, c).alias("d2"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)
    ]
    return F.array_min(F.array(*options))


def assign(df: DataFrame, features: Sequence[str], centres: Centres, keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., cluster, distance``: nearest centre and the unsquared Euclidean distance."""
    best = nearest(features, centres)
    return df.select(
        *[q(k) for k in keep],
        best["cluster"].cast("int").alias("cluster"),
        F.sqrt(best["d2"]).alias("distance"),
    )


def cost(df: DataFrame, features: Sequence[str], centres: Centres) -> DataFrame:
    """``n, wssse, distance_sum``: point count, sum of squared and of plain distances.

    Both sums are 0 when there is no point.
    """
    best = nearest(features, centres)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(best["d2"]), F.lit(0.0)).alias("wssse"),
        F.coalesce(F.sum(F.sqrt(best["d2"])), F.lit(0.0)).alias("distance_sum"),
    )


def compare_centres(df: DataFrame, features: Sequence[str], fitted: dict[int, Centres]) -> DataFrame:
    """``k, wssse, smallest``: total squared distance and smallest cluster size of each set of centres.

    ``fitted`` maps each k to its centres. All sets are measured in one pass over the points.
    """
    options = [
        F.struct(F.lit(k).alias("k"), F.lit(len(centres)).alias("centres"), nearest(features, centres).alias("best"))
        for k, centres in fitted.items()
    ]
    per = df.select(F.inline(F.array(*options))).groupBy("k", "centres", "best.cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("best.d2").alias("part")
    )
    # A centre without points has no row, so its size of 0 shows in the number of rows.
    smallest = F.when(F.count(F.lit(1)) < F.first("centres"), F.lit(0)).otherwise(F.min("size"))
    return per.groupBy("k").agg(F.sum("part").alias("wssse"), smallest.cast("bigint").alias("smallest"))


def cluster_table(df: DataFrame, features: Sequence[str], centres: Centres, names: Sequence[str]) -> DataFrame:
    """``cluster, <names...>, size, wssse``: one row per centre.

    size counts the points nearest each centre; wssse, the total squared
    distance of all points to their nearest centre, is repeated on every row.
    Both come from one aggregation over the points.
    """
    best = nearest(features, centres)
    per = df.groupBy(best["cluster"].alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"), F.sum(best["d2"]).alias("part")
    )
    spark = df.sparkSession
    centre_rows = [(i, *[float(v) for v in c]) for i, c in enumerate(centres)]
    schema = "cluster int, " + ", ".join(f"`{n}` double" for n in names)
    frame = spark.createDataFrame(centre_rows, schema)
    total = per.select(F.coalesce(F.sum("part"), F.lit(0.0))).scalar()
    joined = frame.join(per, "cluster", "left")
    return joined.select(
        F.col("cluster").cast("int").alias("cluster"),
        *[q(n) for n in names],
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
        total.alias("wssse"),
    )


def save_model(model: KMeansModel, path: str) -> str:
    """Write the fitted model to ``path`` (refusing to overwrite) and return the path."""
    model.write().save(path)
    return path


def load_model(path: str) -> KMeansModel:
    return KMeansModel.load(path)


def compare_models(df: DataFrame, features: Sequence[str], first: KMeansModel, second: KMeansModel) -> DataFrame:
    """``n, n_equal, max_center_diff``: do two models assign every point alike?

    Both models score the points in the same pass (the second model's
    prediction column is added to the first's output), so no join is needed.
    """
    data = assemble(df, features)
    one = first.copy().setPredictionCol("_first").transform(data)
    both = second.copy().setPredictionCol("_second").transform(one)
    a, b = first.clusterCenters(), second.clusterCenters()
    diff = max((abs(float(x) - float(y)) for ca, cb in zip(a, b) for x, y in zip(ca, cb)), default=0.0)
    if len(a) != len(b):
        diff = float("inf")
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_first") == F.col("_second")).alias("n_equal"),
    ).withColumn("max_center_diff", F.lit(diff))
