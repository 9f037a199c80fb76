"""Descriptive statistics of numeric columns, overall or per group.

Every statistic here is one Spark aggregation: partial aggregates run next to
the data, only one small buffer per group and column crosses the shuffle, and
the result is stacked into long rows keyed by ``column_name`` so its schema
does not depend on how many columns are described.

Conventions shared by all functions:

* ``cols`` lists the numeric columns to describe; ``by`` lists optional
  grouping columns. Groups compare exactly as stored and NULL is a group of
  its own.
* A value counts when it is neither NULL nor NaN; exact copies of rows count
  separately. An undefined statistic is NULL, never an error.
* Nothing is collected to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.functions.columns import clean_number, is_present


def q(name: str) -> Column:
    """A column reference that tolerates spaces, dots and brackets in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def _grouped(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*[q(b) for b in by])


def _stack(wide: DataFrame, by: Sequence[str], cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn ``<field>__<i>`` columns of a wide aggregate row into one row per column."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, c in enumerate(cols)
    ]
    return wide.select(*[q(b) for b in by], F.inline(F.array(*entries)))


def _wide(df: DataFrame, cols: Sequence[str], by: Sequence[str], stats: dict) -> DataFrame:
    """One aggregation computing ``stats[field](clean column)`` for every column."""
    aggs = []
    for i, c in enumerate(cols):
        x = clean_number(q(c))
        for field, fn in stats.items():
            aggs.append(fn(x, q(c)).alias(f"{field}__{i}"))
    return _stack(_grouped(df, by).agg(*aggs), by, cols, list(stats))


def column_names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A one-column table listing ``cols`` as ``column_name``."""
    spark = df.sparkSession
    return spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))


def long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), present_only: bool = True) -> DataFrame:
    """Unpivot ``cols`` into ``by..., column_name, value`` rows (doubles).

    With ``present_only`` NULL and NaN values are dropped; otherwise they are
    kept as they are.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), q(c).cast("double").alias("value")) for c in cols]
    out = df.select(*[q(b) for b in by], F.inline(F.array(*entries)))
    return out.where(is_present("value")) if present_only else out


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left's key columns."""
    renamed = right.select(
        *[q(k).alias(f"__key{i}") for i, k in enumerate(keys)],
        *[q(c) for c in right.columns if c not in keys],
    )
    cond = [q(k).eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(keys)]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__key{i}" for i in range(len(keys))])


# ---------------------------------------------------------------- counts


def group_count(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by..., n``: rows per group, copies counted."""
    return _grouped(df, by).agg(F.count(F.lit(1)).alias("n"))


def group_sum(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., column_name, total``: grouped totals (not running sums).

    NULL and NaN are skipped; a group with no value has a NULL total.
    """
    return _wide(df, cols, by, {"total": lambda x, _: F.sum(x)})


def value_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value, n``: occurrences of each distinct value, unbinned.

    NULL and NaN are values of their own. Values compare numerically. The
    unpivot happens before a single shuffle, and map-side partial counting
    keeps that shuffle small when values repeat.
    """
    long = long_values(df, cols, present_only=False)
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def distinct_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, n_distinct``: exact distinct non-NULL values per column.

    Strings compare exactly as stored; numbers compare numerically and NaN
    counts as one value.
    """
    aggs = [F.count_distinct(q(c)).alias(f"n_distinct__{i}") for i, c in enumerate(cols)]
    return _stack(df.agg(*aggs), [], cols, ["n_distinct"])


# ---------------------------------------------------------------- moments


def mean(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., column_name, n, mean``."""
    return _wide(df, cols, by, {"n": lambda x, _: F.count(x), "mean": lambda x, _: F.avg(x)})


def min_max(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., column_name, min, max``, both found in the same pass."""
    return _wide(df, cols, by, {"min": lambda x, _: F.min(x), "max": lambda x, _: F.max(x)})


def variance_population(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., column_name, variance`` with divisor n (0 for one value)."""
    return _wide(df, cols, by, {"variance": lambda x, _: F.var_pop(x)})


def stddev_population(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., column_name, stddev`` with divisor n."""
    return _wide(df, cols, by, {"stddev": lambda x, _: F.stddev_pop(x)})


def sample_summary(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., column_name, n, mean, stddev``; stddev has divisor n - 1."""
    return _wide(
        df,
        cols,
        by,
        {
            "n": lambda x, _: F.count(x),
            "mean": lambda x, _: F.avg(x),
            "stddev": lambda x, _: F.stddev_samp(x),
        },
    )


def skewness_kurtosis(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., column_name, skewness, kurtosis`` in population form.

    skewness = m3 / m2^1.5 and kurtosis = m4 / m2^2 - 3 (excess); both NULL
    when there is no value or no spread.
    """
    return _wide(
        df,
        cols,
        by,
        {"skewness": lambda x, _: F.skewness(x), "kurtosis": lambda x, _: F.kurtosis(x)},
    )


def _zero_sign(c: Column) -> Column:
    """Report -0.0 as 0.0."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def center_on_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every row plus ``<c>_centered = c - mean(c)``.

    The means are scalar subqueries: Spark merges them into one aggregation,
    runs it once and inlines the results as constants, so every row is
    centred without a join. NULL stays NULL and NaN stays NaN.
    """
    means = {c: df.select(F.avg(clean_number(q(c)))).scalar() for c in cols}
    return df.select("*", *[(q(c) - means[c]).alias(f"{c}_centered") for c in cols])


def variance_two_pass(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, mean_deviation, variance`` by explicit centring.

    The first pass finds each mean; the second averages the deviations and
    their squares. mean_deviation is zero up to rounding and variance equals
    the population variance.
    """
    means = {c: df.select(F.avg(clean_number(q(c)))).scalar() for c in cols}
    aggs = []
    for i, c in enumerate(cols):
        d = clean_number(q(c)) - means[c]
        aggs.append(_zero_sign(F.avg(d)).alias(f"mean_deviation__{i}"))
        aggs.append(F.avg(d * d).alias(f"variance__{i}"))
    return _stack(df.agg(*aggs), [], cols, ["mean_deviation", "variance"])


def standard_scale(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., <c>_scaled = c / s`` with s the sample standard deviation.

    No mean is subtracted. A column whose s is 0 or undefined scales every
    number to 0; NULL stays NULL and NaN stays NaN.
    """
    out = [q(k) for k in keep]
    for c in cols:
        s = df.select(F.stddev_samp(clean_number(q(c)))).scalar()
        x = q(c).cast("double")
        degenerate = F.when(x.isNull(), F.lit(None).cast("double")).when(
            F.isnan(x), F.lit(float("nan"))
        ).otherwise(F.lit(0.0))
        out.append(F.when(s.isNull() | (s == 0), degenerate).otherwise(x / s).alias(f"{c}_scaled"))
    return df.select(*out)


# ---------------------------------------------------------------- order statistics


def percentiles_approx(
    df: DataFrame,
    cols: Sequence[str],
    percents: Sequence[int] = (25,),
    accuracy: int = 10000,
    by: Sequence[str] = (),
) -> DataFrame:
    """``by..., column_name, percent, value`` from a rank sketch.

    Each value is an observed value whose rank is within n / accuracy of
    percent / 100 * n. All percents of all columns come from one pass; the
    sketch has a fixed size per group and column, whatever the row count.
    """
    fractions = [p / 100.0 for p in percents]
    aggs = [
        F.percentile_approx(clean_number(q(c)), fractions, accuracy).alias(f"values__{i}")
        for i, c in enumerate(cols)
    ]
    stacked = _stack(_grouped(df, by).agg(*aggs), by, cols, ["values"])
    pct = F.array(*[F.lit(int(p)) for p in percents])
    # A group without values has a NULL sketch result: keep one NULL per percent.
    values = F.coalesce(F.col("values"), F.array_repeat(F.lit(None).cast("double"), len(percents)))
    zipped = F.arrays_zip(pct.alias("percent"), values.alias("value"))
    exploded = stacked.select(*[q(b) for b in by], "column_name", F.inline(zipped))
    return exploded.select(
        *[q(b) for b in by],
        "column_name",
        F.col("percent").cast("int").alias("percent"),
        F.col("value").cast("double").alias("value"),
    )


def median_approx(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """``column_name, median``: an observed value of rank n/2 within n / accuracy."""
    p = percentiles_approx(df, cols, [50], accuracy)
    return p.select("column_name", F.col("value").alias("median"))


SLICES = 100
"""Slices into which the distinct values are cut before ranking."""


def exact_percentiles(long: DataFrame, keys: Sequence[str], percents: Sequence[int], accuracy: int = 10000) -> DataFrame:
    """``keys..., p<percent>...`` over a long table of present ``value`` rows.

    A percentile lies at position 1 + percent / 100 * (n - 1) of the n sorted
    values, interpolated between its two neighbours. No group is sorted whole:

    1. equal values are counted first, so copies never cross the shuffle;
    2. a rank sketch of the distinct values cuts them into ``SLICES`` slices.
       Only the slices' sizes depend on the sketch, not the result;
    3. row counts per slice tell which slices hold the wanted positions, and
       only those are ranked, each slice of each group by itself.
    """
    counts = long.groupBy(*[q(k) for k in keys], "value").agg(F.count(F.lit(1)).alias("_c"))
    edges = counts.agg(F.percentile_approx("value", [i / SLICES for i in range(1, SLICES)], accuracy)).scalar()
    counts = counts.withColumn("_edges", edges)
    counts = counts.withColumn("_slice", F.size(F.filter("_edges", lambda edge: edge < F.col("value")))).drop("_edges")

    n, before, last = F.col("_n"), F.col("_before"), F.col("_last")
    position = {p: F.lit(1.0) + F.lit(p / 100.0) * (n - 1) for p in percents}
    group = Window.partitionBy(*[q(k) for k in keys])
    slices = counts.groupBy(*[q(k) for k in keys], "_slice").agg(F.sum("_c").alias("_rows"))
    slices = slices.withColumn("_n", F.sum("_rows").over(group)).withColumn("_before", F.sum("_rows").over(group.orderBy("_slice")) - F.col("_rows"))
    wanted = F.lit(False)
    for at in position.values():
        wanted = wanted | ((F.ceil(at) > before) & (F.floor(at) <= before + F.col("_rows")))
    ranked = join_null_safe(counts, slices.where(wanted).drop("_rows"), [*keys, "_slice"])
    within = Window.partitionBy(*[q(k) for k in keys], "_slice").orderBy("value")
    ranked = ranked.withColumn("_last", before + F.sum("_c").over(within))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((last - F.col("_c") < rank) & (rank <= last), F.col("value")))

    picked = ranked.groupBy(*[q(k) for k in keys]).agg(
        F.max("_n").alias("_n"),
        *[value_at(F.floor(at)).alias(f"_low{p}") for p, at in position.items()],
        *[value_at(F.ceil(at)).alias(f"_high{p}") for p, at in position.items()],
    )

    def between(p: int) -> Column:
        low, high = F.col(f"_low{p}"), F.col(f"_high{p}")
        return F.when(low == high, low).otherwise(low + (high - low) * (position[p] - F.floor(position[p])))

    return picked.select(*[q(k) for k in keys], *[between(p).alias(f"p{p}") for p in percents])


def exact_median_of_long(long: DataFrame, keys: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """``keys..., median``: the middle value of each group, or the mean of the middle pair."""
    return exact_percentiles(long, keys, [50], accuracy).withColumnRenamed("p50", "median")


def median_exact(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """``by..., column_name, median``: the middle value, or the mean of the middle pair."""
    long = long_values(df, cols, by)
    medians = exact_median_of_long(long, [*by, "column_name"], accuracy)
    if by:
        # Every (group, column) pair appears, with a NULL median when empty.
        groups = _grouped(df, by).agg(*[F.count(F.lit(1)).alias(f"_z__{i}") for i in range(len(cols))])
        frame = _stack(groups, by, cols, ["_z"]).drop("_z")
        return join_null_safe(frame, medians, [*by, "column_name"], "left")
    return column_names(df, cols).join(medians, "column_name", "left")


def fences(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), reach: float = 1.5) -> DataFrame:
    """``by..., column_name, q1, q3, low, high``: the quartiles and the limits of the usual range.

    The limits lie ``reach`` times the distance between the quartiles outside them.
    """
    quartiles = exact_percentiles(long_values(df, cols, by), [*by, "column_name"], [25, 75])
    margin = F.lit(reach) * (F.col("p75") - F.col("p25"))
    return quartiles.select(
        *[q(b) for b in by],
        "column_name",
        F.col("p25").alias("q1"),
        F.col("p75").alias("q3"),
        (F.col("p25") - margin).alias("low"),
        (F.col("p75") + margin).alias("high"),
    )


def mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, mode, n``: the most frequent present value, ties to the smallest.

    Counts each distinct value (as in :func:`value_histogram`), then keeps
    the best per column with an ordinary aggregate, so no column's values
    are ever gathered in one place.
    """
    counts = long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("b"))
    best = best.select("column_name", F.col("b.v").alias("mode"), (-F.col("b.neg")).alias("n"))
    return column_names(df, cols).join(best, "column_name", "left")


# ---------------------------------------------------------------- correlation


def correlation_matrix(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., column_x, column_y, r``: Pearson correlation of every ordered pair.

    Uses the rows whose columns are all present. r is the population
    covariance over the product of population standard deviations, clamped
    to [-1, 1]; NULL when either variance is 0 or no row remains. All pairs
    come from one aggregation.
    """
    # The test stands inside the aggregates, so groups without complete rows stay.
    complete = _all_present(cols) if cols else F.lit(True)
    xs = [F.when(complete, q(c).cast("double")) for c in cols]
    aggs = []
    for i in range(len(cols)):
        aggs.append(F.var_pop(xs[i]).alias(f"v{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_pop(xs[i], xs[j]).alias(f"c{i}_{j}"))
    wide = _grouped(df, by).agg(*aggs)
    entries = []
    for i, cx in enumerate(cols):
        for j, cy in enumerate(cols):
            vx, vy = F.col(f"v{i}"), F.col(f"v{j}")
            defined = vx.isNotNull() & vy.isNotNull() & (vx > 0) & (vy > 0)
            if i == j:
                r = F.when(defined, F.lit(1.0))
            else:
                cov = F.col(f"c{min(i, j)}_{max(i, j)}")
                raw = cov / (F.sqrt(vx) * F.sqrt(vy))
                r = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
            entries.append(F.struct(F.lit(cx).alias("column_x"), F.lit(cy).alias("column_y"), r.cast("double").alias("r")))
    if by:
        return wide.select(*[q(b) for b in by], F.inline(F.array(*entries)))
    # Without rows the ungrouped aggregate still yields its one row, so the
    # matrix always has all len(cols)^2 cells.
    return wide.select(F.inline(F.array(*entries)))


def _all_present(cols: Sequence[str]) -> Column:
    cond = is_present(q(cols[0]))
    for c in cols[1:]:
        cond = cond & is_present(q(c))
    return cond


# ---------------------------------------------------------------- profile


def profile(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """``by..., column_name, n_rows, n_missing, mean, stddev, min, max, median, skewness, kurtosis``.

    One aggregation for the counts, moments and extremes, plus the exact
    median of :func:`median_exact`, joined on group and column.
    """
    stats = _wide(
        df,
        cols,
        by,
        {
            "n_rows": lambda x, raw: F.count(F.lit(1)),
            "n_present": lambda x, raw: F.count(x),
            "mean": lambda x, raw: F.avg(x),
            "stddev": lambda x, raw: F.stddev_samp(x),
            "min": lambda x, raw: F.min(x),
            "max": lambda x, raw: F.max(x),
            "skewness": lambda x, raw: F.skewness(x),
            "kurtosis": lambda x, raw: F.kurtosis(x),
        },
    )
    medians = exact_median_of_long(long_values(df, cols, by), [*by, "column_name"], accuracy)
    joined = join_null_safe(stats, medians, [*by, "column_name"], "left")
    return joined.select(
        *[q(b) for b in by],
        "column_name",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("n_present")).cast("bigint").alias("n_missing"),
        "mean",
        "stddev",
        "min",
        "max",
        "median",
        "skewness",
        "kurtosis",
    )
