"""Confidence intervals of ratios by resampling whole units, such as visitors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.sources import workspace

RESAMPLES = 4000
PATTERNS = 2000
"""Patterns of counts that a task draws together."""


def ratio_intervals(units: DataFrame, ratios: Sequence[tuple[str, str]], resamples: int = RESAMPLES, middle: float = 0.95, seed: int = 7) -> DataFrame:
    """``ratio, low, high``: bounds of the middle share of ``sum(over) / sum(under)`` when units are drawn anew.

    ``units`` has one row per unit with whole numbers that are not NULL, ``ratios``
    lists pairs of columns (over, under), and ``ratio`` is the place in that list,
    from 0. A resample draws as many units as there are, with replacement. Resamples
    whose ``under`` adds up to 0 count for nothing; without others there is no row.

    Units with equal numbers are drawn together, as one pattern whose weight is
    multinomial, so the work grows with the number of patterns. Tasks share the
    draws: from one seed each works out how many units fall to its patterns. A
    repeated run therefore gives the same bounds.
    """
    spark = units.sparkSession
    columns = list(dict.fromkeys(c for pair in ratios for c in pair))
    counted = units.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    patterns = workspace.stored(counted, f"{workspace.run_folder(spark, 'resampling')}/patterns")
    shares = -(-patterns.count() // PATTERNS) or 1
    dealt = patterns.withColumn("share", F.pmod(F.xxhash64(*columns), F.lit(shares)).cast("int"))
    held = {r["share"]: r["units"] for r in dealt.groupBy("share").agg(F.sum("n").alias("units")).collect()}
    sizes = np.array([held.get(k, 0) for k in range(shares)], np.int64)

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        share, total = int(rows["share"].iloc[0]), int(sizes.sum())
        rows = rows.sort_values(columns)
        # Draws for the shares before this one, then for this one out of what they leave.
        rng, left, rest = np.random.default_rng(seed), np.full(resamples, total), total
        for k in range(share + 1):
            mine = rng.binomial(left, min(1.0, sizes[k] / rest) if rest else 0.0)
            left, rest = left - mine, rest - sizes[k]
        n = rows["n"].to_numpy(np.float64)
        weights = np.random.default_rng([seed, share]).multinomial(mine, n / n.sum())
        sums = weights @ rows[columns].to_numpy(np.int64)
        return pd.DataFrame({"resample": np.arange(resamples), **{f"c{i}": sums[:, i] for i in range(len(columns))}})

    drawn = dealt.groupBy("share").applyInPandas(draw, "resample int, " + ", ".join(f"c{i} long" for i in range(len(columns))))
    sums = drawn.groupBy("resample").agg(*(F.sum(f"c{i}").alias(f"c{i}") for i in range(len(columns))))
    at = {c: F.col(f"c{i}") for i, c in enumerate(columns)}
    entries = [F.struct(F.lit(k).alias("ratio"), F.try_divide(at[over], at[under]).alias("value")) for k, (over, under) in enumerate(ratios)]
    values = sums.select(F.inline(F.array(*entries))).where("value is not null")
    bound = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY value)")
    return values.groupBy("ratio").agg(bound((1 - middle) / 2).alias("low"), bound((1 + middle) / 2).alias("high"))
