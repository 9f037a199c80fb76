"""Evaluation of scored tables: accuracy, confusion counts and per-class rates.

A scored table has a true ``label`` and a ``prediction`` column of the same
type (class names or indexes). Every metric is derived from one distributed
count per (label, prediction) cell; only the class grid, whose size is the
number of classes squared, is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n, accuracy``: scored rows and the share predicted exactly right (NULL if none)."""
    hit = F.when(F.col(prediction) == F.col(label), F.lit(1.0)).otherwise(F.lit(0.0))
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def cell_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``label, prediction, n`` for the (label, prediction) pairs that occur."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _classes(cells: DataFrame) -> DataFrame:
    """The union of true and predicted classes, one row each."""
    both = cells.select(F.explode(F.array(F.col("label"), F.col("prediction"))).alias("cls"))
    return both.where(F.col("cls").isNotNull()).distinct()


def confusion_from_counts(cells: DataFrame) -> DataFrame:
    """Zero-filled ``label, prediction, n`` over every ordered pair of classes.

    The grid is built from the class list alone (classes squared rows) and
    left-joined to the cell counts.
    """
    classes = _classes(cells).agg(F.sort_array(F.collect_list("cls")).alias("cs"))
    grid = classes.select(F.explode("cs").alias("label"), F.col("cs")).select(
        "label", F.explode("cs").alias("prediction")
    )
    return grid.join(cells, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``label, prediction, n`` for every ordered pair of classes, absent pairs as 0.

    Classes are the union of labels and predictions; the scored rows are
    aggregated exactly once, into the cell counts.
    """
    return confusion_from_counts(cell_counts(scored, label, prediction))


def metrics_from_counts(cells: DataFrame) -> DataFrame:
    """``label, support, precision, recall, f1`` from ``label, prediction, n`` cell counts.

    Works on raw or zero-filled counts: classes are the union of the labels
    and predictions that appear. support counts rows with that label;
    precision = tp / predicted, recall = tp / support, f1 their harmonic
    mean; a zero denominator gives 0.
    """
    right = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))
    zero = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("label").alias("cls"), F.col("n").cast("bigint").alias("support"), zero.alias("predicted"), right.cast("bigint").alias("tp")),
        F.struct(F.col("prediction").alias("cls"), zero.alias("support"), F.col("n").cast("bigint").alias("predicted"), zero.alias("tp")),
    )
    joined = cells.select(F.inline(sides)).where("cls is not null").groupBy(F.col("cls").alias("label")).agg(*(F.sum(c).alias(c) for c in ("support", "predicted", "tp")))
    s, p_n, t = F.col("support"), F.col("predicted"), F.col("tp").cast("double")
    precision = F.when(p_n > 0, t / p_n).otherwise(F.lit(0.0))
    recall = F.when(s > 0, t / s).otherwise(F.lit(0.0))
    out = joined.select(
        F.col("label"),
        s.cast("bigint").alias("support"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1)


def accuracy_from_counts(cells: DataFrame) -> DataFrame:
    """``n, accuracy`` from cell counts (accuracy NULL when there is no row)."""
    total = F.sum("n")
    right = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)))
    return cells.agg(
        F.coalesce(total, F.lit(0)).cast("bigint").alias("n"),
        F.when(total > 0, right / total).alias("accuracy"),
    )


def class_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``label, support, precision, recall, f1`` for every class of the union."""
    return metrics_from_counts(cell_counts(scored, label, prediction))


def class_report_from_counts(cells: DataFrame) -> DataFrame:
    """:func:`metrics_from_counts` plus the overall ``accuracy`` on every row."""
    acc = accuracy_from_counts(cells).select("accuracy").scalar()
    return metrics_from_counts(cells).withColumn("accuracy", acc)
