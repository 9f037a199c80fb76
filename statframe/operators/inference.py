"""Hypothesis tests as distributed aggregations.

No sample is gathered in one place: each test reduces its input to a few
sufficient statistics per group (counts, means, variances, cell counts) with
ordinary Spark aggregations, and the statistic and p-value are column
expressions over those few aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.functions.columns import clean_number, is_present
from statframe.functions.distributions import (
    chi_square_upper_tail,
    f_upper_tail,
    normal_two_sided,
    student_two_sided,
)
from statframe.operators import ordered
from statframe.operators.describe import column_names, long_values, q


def significance(result: DataFrame, alpha: float = 0.05, p_col: str = "p_value", keep_alpha: bool = False) -> DataFrame:
    """Add ``reject_null``: true when p < alpha strictly, NULL when p is NULL.

    With ``keep_alpha`` the level used is added as an ``alpha`` column.
    """
    decision = F.when(F.col(p_col).isNull(), F.lit(None).cast("boolean")).otherwise(F.col(p_col) < F.lit(alpha))
    out = result.withColumn("alpha", F.lit(float(alpha))) if keep_alpha else result
    return out.withColumn("reject_null", decision)


# ---------------------------------------------------------------- chi-square


def chi_square_test_long(cells_input: DataFrame) -> DataFrame:
    """Pearson independence test per ``feature`` over ``feature, category, label`` rows.

    Returns ``feature, statistic, dof, p_value``. The statistic sums
    (O - E)^2 / E over every category-label cell, empty ones included, with
    E = row total * column total / N. Empty cells contribute exactly their E,
    and those sum to N minus the E of the observed cells, so only observed
    cells are ever materialised, whatever the number of categories.
    dof = (categories - 1)(labels - 1); p is 1 when dof is 0.
    """
    cells = cells_input.groupBy("feature", "category", "label").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("feature", "category").agg(F.sum("o").alias("r"))
    cols = cells.groupBy("feature", "label").agg(F.sum("o").alias("c"))
    totals = rows.groupBy("feature").agg(F.sum("r").alias("n"), F.count(F.lit(1)).alias("n_categories"))
    n_labels = cols.groupBy("feature").agg(F.count(F.lit(1)).alias("n_labels"))
    joined = (
        cells.join(rows, ["feature", "category"])
        .join(cols, ["feature", "label"])
        .join(totals.select("feature", "n"), ["feature"])
    )
    e = F.col("r").cast("double") * F.col("c").cast("double") / F.col("n").cast("double")
    per_feature = joined.groupBy("feature").agg(
        F.sum((F.col("o") - e) * (F.col("o") - e) / e).alias("observed_part"),
        F.sum(e).alias("observed_e"),
    )
    result = per_feature.join(totals, "feature").join(n_labels, "feature")
    empty_part = F.greatest(F.lit(0.0), F.col("n").cast("double") - F.col("observed_e"))
    statistic = F.greatest(F.lit(0.0), F.col("observed_part") + empty_part)
    dof = ((F.col("n_categories") - 1) * (F.col("n_labels") - 1)).cast("bigint")
    return result.select(
        "feature",
        statistic.alias("statistic"),
        dof.alias("dof"),
    ).withColumn("p_value", chi_square_upper_tail(F.col("statistic"), F.col("dof")))


def chi_square_test(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """``feature, statistic, dof, p_value`` for each numeric feature against ``label``.

    Each distinct numeric value is a category; rows where the feature is
    NULL or NaN or the label is NULL are left out of that feature's test.
    A feature without any other row has one result row of NULLs.
    The label is never tested against itself.
    """
    tested = [f for f in features if f != label]
    entries = [F.struct(F.lit(f).alias("feature"), clean_number(q(f)).alias("category")) for f in tested]
    long = df.select(q(label).alias("label"), F.inline(F.array(*entries)))
    long = long.where(F.col("category").isNotNull() & F.col("label").isNotNull())
    names = column_names(df, tested).withColumnRenamed("column_name", "feature")
    return names.join(chi_square_test_long(long), "feature", "left")


# ---------------------------------------------------------------- two-sample tests


def _group_stats(df: DataFrame, value: str, group: str, a: str, b: str) -> DataFrame:
    x = clean_number(q(value))
    aggs = []
    for tag, label in (("a", a), ("b", b)):
        in_group = q(group) == F.lit(label)
        v = F.when(in_group, x)
        aggs += [
            F.count(v).alias(f"n_{tag}"),
            F.avg(v).alias(f"mean_{tag}"),
            F.var_samp(v).alias(f"var_{tag}"),
            F.min(v).alias(f"min_{tag}"),
            F.max(v).alias(f"max_{tag}"),
        ]
    # One scan; the filter on the two labels reaches the Parquet reader.
    pruned = df.where(q(group).isin(a, b) & is_present(q(value)))
    return pruned.agg(*aggs)


def _pooled_t(n_a: Column, n_b: Column, mean_a: Column, mean_b: Column, var_a: Column, var_b: Column):
    dof = n_a + n_b - 2
    s2 = ((n_a - 1) * F.coalesce(var_a, F.lit(0.0)) + (n_b - 1) * F.coalesce(var_b, F.lit(0.0))) / dof
    t = (mean_a - mean_b) / F.sqrt(s2 * (F.lit(1.0) / n_a + F.lit(1.0) / n_b))
    return t, dof


def t_test(df: DataFrame, value: str, group: str, a: str, b: str, alpha: float = 0.05) -> DataFrame:
    """Two-sided pooled-variance Student t-test of ``value`` between groups ``a`` and ``b``.

    Returns one row: ``n_a, n_b, mean_a, mean_b, statistic, dof, p_value,
    status, reject_null``. status is ``empty_group`` when a group has no
    value, else ``no_variation`` when either group's values are all equal
    (the test is then undefined), else ``ok``; statistic, p_value and
    reject_null are NULL unless ``ok``.
    """
    s = _group_stats(df, value, group, a, b)
    t, dof = _pooled_t(F.col("n_a"), F.col("n_b"), F.col("mean_a"), F.col("mean_b"), F.col("var_a"), F.col("var_b"))
    status = (
        F.when((F.col("n_a") == 0) | (F.col("n_b") == 0), F.lit("empty_group"))
        .when((F.col("min_a") == F.col("max_a")) | (F.col("min_b") == F.col("max_b")), F.lit("no_variation"))
        .otherwise(F.lit("ok"))
    )
    ok = status == F.lit("ok")
    out = s.select(
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        "mean_a",
        "mean_b",
        F.when(ok, t).alias("statistic"),
        dof.cast("bigint").alias("dof"),
        status.alias("status"),
    )
    out = out.withColumn("p_value", F.when(F.col("status") == "ok", student_two_sided(F.col("statistic"), F.col("dof"))))
    out = significance(out, alpha)
    return out.select("n_a", "n_b", "mean_a", "mean_b", "statistic", "dof", "p_value", "status", "reject_null")


def z_test(df: DataFrame, value: str, group: str, a: str, b: str, sigma: float = 1.0, alpha: float = 0.05) -> DataFrame:
    """Two-sided z-test of ``value`` between groups ``a`` and ``b`` with known sigma.

    ``statistic`` uses the standard error sigma * sqrt(1/n_a + 1/n_b).
    ``statistic_first`` uses sigma / sqrt(n_a), a form that ignores the
    second sample's size and overstates z (by sqrt(2) for equal groups); it
    is kept for comparison with results computed that way. p-values are
    erfc(|z| / sqrt(2)), which stays positive for tiny tails. status is
    ``empty_group`` (statistics and p-values NULL) or ``ok``.
    """
    s = _group_stats(df, value, group, a, b)
    diff = F.col("mean_a") - F.col("mean_b")
    z = diff / (F.lit(sigma) * F.sqrt(F.lit(1.0) / F.col("n_a") + F.lit(1.0) / F.col("n_b")))
    z_first = diff / (F.lit(sigma) / F.sqrt(F.col("n_a").cast("double")))
    empty = (F.col("n_a") == 0) | (F.col("n_b") == 0)
    out = s.select(
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        "mean_a",
        "mean_b",
        F.when(~empty, z).alias("statistic"),
        F.when(~empty, z_first).alias("statistic_first"),
        F.when(empty, F.lit("empty_group")).otherwise(F.lit("ok")).alias("status"),
    )
    out = out.withColumn("p_value", normal_two_sided(F.col("statistic")))
    out = out.withColumn("p_value_first", normal_two_sided(F.col("statistic_first")))
    out = significance(out, alpha)
    return out.select(
        "n_a", "n_b", "mean_a", "mean_b", "statistic", "p_value", "statistic_first", "p_value_first", "status", "reject_null"
    )


def pairwise_t_tests(df: DataFrame, cols: Sequence[str], group: str, alpha: float = 0.05) -> DataFrame:
    """Pooled two-sided t-tests of every column between every pair of group labels.

    Returns ``column_name, group_a, group_b, n_a, n_b, statistic, dof,
    p_value, status, reject_null`` with group_a < group_b in binary string
    order, for labels that have at least one value. The input is reduced to
    one row of (n, mean, variance, min, max) per column and label in a
    single aggregation; pairs are formed from those summaries only.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), clean_number(q(c)).alias("value")) for c in cols]
    long = df.where(q(group).isNotNull()).select(q(group).alias("label"), F.inline(F.array(*entries)))
    stats = (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name", "label")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.var_samp("value").alias("var"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
    )
    a = stats.select([F.col(c).alias(f"{c}_a") for c in stats.columns])
    b = stats.select([F.col(c).alias(f"{c}_b") for c in stats.columns])
    pairs = a.join(b, (F.col("column_name_a") == F.col("column_name_b")) & (F.col("label_a") < F.col("label_b")))
    t, dof = _pooled_t(F.col("n_a"), F.col("n_b"), F.col("mean_a"), F.col("mean_b"), F.col("var_a"), F.col("var_b"))
    flat = (F.col("lo_a") == F.col("hi_a")) | (F.col("lo_b") == F.col("hi_b"))
    status = F.when(flat, F.lit("no_variation")).otherwise(F.lit("ok"))
    out = pairs.select(
        F.col("column_name_a").alias("column_name"),
        F.col("label_a").alias("group_a"),
        F.col("label_b").alias("group_b"),
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        F.when(~flat, t).alias("statistic"),
        dof.cast("bigint").alias("dof"),
        status.alias("status"),
    )
    out = out.withColumn("p_value", F.when(F.col("status") == "ok", student_two_sided(F.col("statistic"), F.col("dof"))))
    out = significance(out, alpha)
    return out.select(
        "column_name", "group_a", "group_b", "n_a", "n_b", "statistic", "dof", "p_value", "status", "reject_null"
    )


def anova(df: DataFrame, cols: Sequence[str], group: str, alpha: float = 0.05) -> DataFrame:
    """One-way analysis of variance of every column across all groups at once.

    Returns ``column_name, n, n_groups, dof_between, dof_within, statistic,
    p_value, eta_squared, reject_null``, one row per column. eta_squared is the
    share of the total squared deviation that lies between the groups. With
    fewer than two groups, or no group of two different values, there is
    nothing to compare and all columns after n_groups are NULL. Rows without a
    group or value are left out.

    Rows are reduced to a size, mean and variance per column and group; the
    deviations are taken from those, so large values lose no precision.
    """
    groups = (
        long_values(df.where(q(group).isNotNull()), cols, [group])
        .groupBy("column_name", q(group))
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.avg("value").alias("mean"),
            (F.var_pop("value") * F.count(F.lit(1))).alias("within"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
    )
    # One row per described column, so this side is always small.
    overall = groups.groupBy("column_name").agg((F.sum(F.col("size") * F.col("mean")) / F.sum("size")).alias("overall"))
    sums = groups.join(F.broadcast(overall), "column_name").groupBy("column_name").agg(
        F.sum("size").alias("n"),
        F.count(F.lit(1)).alias("n_groups"),
        F.sum(F.col("size") * F.pow(F.col("mean") - F.col("overall"), F.lit(2))).alias("between"),
        F.sum("within").alias("within"),
        F.bool_or("varies").alias("varies"),
    )
    sums = column_names(df, cols).join(sums, "column_name", "left").fillna(0, ["n", "n_groups"])
    defined = F.col("varies") & (F.col("n_groups") > 1)
    dof_between, dof_within = F.col("n_groups") - 1, F.col("n") - F.col("n_groups")
    out = sums.select(
        "column_name",
        "n",
        "n_groups",
        F.when(defined, dof_between).alias("dof_between"),
        F.when(defined, dof_within).alias("dof_within"),
        F.when(defined, (F.col("between") / dof_between) / (F.col("within") / dof_within)).alias("statistic"),
        F.when(defined, F.col("between") / (F.col("between") + F.col("within"))).alias("eta_squared"),
    )
    out = out.withColumn("p_value", f_upper_tail(F.col("statistic"), F.col("dof_between"), F.col("dof_within")))
    return significance(out, alpha).select(
        "column_name", "n", "n_groups", "dof_between", "dof_within", "statistic", "p_value", "eta_squared", "reject_null"
    )


# ---------------------------------------------------------------- rank tests


def rank_test(df: DataFrame, cols: Sequence[str], group: str, labels: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Kruskal-Wallis test of every column between the groups named in ``labels``.

    Returns ``column_name, n, n_groups, statistic, dof, p_value, reject_null``, one
    row per column. Equal values share the mean of their ranks, and the statistic
    is corrected for them. With fewer than two groups, or one value only, there is
    nothing to compare and the columns after n_groups are NULL. NULL and NaN values
    and rows of other groups are left out.

    Equal values are counted first. Their ranks come from one scan over the
    distinct values of all columns, so no column has to fit in one task.
    """
    held = [f"_held{i}" for i in range(len(labels))]
    counts = [F.count_if(q(group) == F.lit(label)).alias(c) for c, label in zip(held, labels)]
    values = long_values(df.where(q(group).isin(*labels)), cols, [group]).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"), *counts)
    ranked = ordered.running(values, ["column_name", "value"], sums={"_upto": "_n"}).withColumn("_rank", F.col("_upto") - (F.col("_n") - 1) / 2)
    size = F.col("_n").cast("double")
    sums = ranked.groupBy("column_name").agg(
        F.sum("_n").alias("n"), F.min(F.col("_upto") - F.col("_n")).alias("before"), F.count(F.lit(1)).alias("n_values"),
        F.sum(size * size * size - size).alias("ties"), *(F.sum(c).alias(c) for c in held), *(F.sum(F.col(c) * F.col("_rank")).alias(f"{c}_ranks") for c in held))
    n = F.col("n").cast("double")
    spread, n_groups = F.lit(0.0), F.lit(0).cast("bigint")
    for c in held:
        # How far the group's mean rank lies from that of all values.
        off = F.try_divide(F.col(f"{c}_ranks"), F.col(c)) - F.col("before") - (n + 1) / 2
        spread += F.coalesce(F.col(c) * off * off, F.lit(0.0))
        n_groups += (F.col(c) > 0).cast("bigint")
    tested = (n_groups > 1) & (F.col("n_values") > 1)
    statistic = 12 / (n * (n + 1)) * spread / (1 - F.col("ties") / (n * n * n - n))
    result = sums.select("column_name", "n", n_groups.alias("n_groups"), F.when(tested, statistic).alias("statistic"), F.when(tested, n_groups - 1).alias("dof"))
    result = result.withColumn("p_value", F.when(F.col("dof").isNotNull(), chi_square_upper_tail(F.col("statistic"), F.col("dof"))))
    zero = F.lit(0).cast("bigint")
    full = column_names(df, cols).join(result, "column_name", "left").withColumns({"n": F.coalesce("n", zero), "n_groups": F.coalesce("n_groups", zero)})
    return significance(full, alpha)
