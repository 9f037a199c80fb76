"""Principal components of scaled measures."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.functions.columns import is_present
from statframe.operators.describe import correlation_matrix, q


class Components(NamedTuple):
    columns: list[str]
    loadings: list[list[float | None]]
    """Per component its coordinate for each column; None where a column does not vary."""
    variance_share: list[float | None]

    def table(self, df: DataFrame) -> DataFrame:
        """``component, column_name, loading, variance_share``, components numbered from 1."""
        rows = [(k + 1, c, x, share) for k, (axis, share) in enumerate(zip(self.loadings, self.variance_share)) for c, x in zip(self.columns, axis)]
        return df.sparkSession.createDataFrame(rows, "component int, column_name string, loading double, variance_share double")

    def positions(self, df: DataFrame) -> list[Column]:
        """Where a row of ``df`` lies on each component, as ``component_1`` and so on.

        Columns are scaled by the mean and spread of the complete rows of ``df``.
        """
        rows = complete_rows(df, self.columns)
        scaled = []
        for c in self.columns:
            mean, spread = (rows.select(f(q(c).cast("double"))).scalar() for f in (F.avg, F.stddev_pop))
            scaled.append((q(c).cast("double") - mean) / spread)
        return [sum((F.lit(x).cast("double") * z for x, z in zip(axis, scaled)), F.lit(0.0)).alias(f"component_{k + 1}") if None not in axis
                else F.lit(None).cast("double").alias(f"component_{k + 1}") for k, axis in enumerate(self.loadings)]


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows in which every column has a number."""
    for c in cols:
        df = df.where(is_present(q(c)))
    return df


def principal_components(df: DataFrame, cols: Sequence[str]) -> Components:
    """Directions along which the scaled ``cols`` vary most, each at right angles to the earlier ones.

    Uses the rows whose columns are all present. They are reduced to the
    correlations of the columns in one aggregation; only that small matrix is
    decomposed on the Spark driver. Each direction's largest coordinate is positive.
    """
    cols = list(cols)
    r = {(row["column_x"], row["column_y"]): row["r"] for row in correlation_matrix(df, cols).collect()}
    if None in r.values():
        return Components(cols, [[None] * len(cols) for _ in cols], [None] * len(cols))
    variances, axes = np.linalg.eigh(np.array([[r[x, y] for y in cols] for x in cols]))
    variances, axes = np.maximum(variances[::-1], 0.0), axes.T[::-1]
    signs = np.sign(axes[np.arange(len(cols)), np.abs(axes).argmax(1)])
    return Components(cols, (axes * signs[:, None]).tolist(), (variances / variances.sum()).tolist())
