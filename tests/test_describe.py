import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators import describe

NAN = float("nan")


def one_column(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def by_column(df, field):
    return {r["column_name"]: r[field] for r in df.collect()}


def test_moments_known_answers(spark):
    df = one_column(spark, [1.0, 2.0, 3.0, 10.0])
    assert by_column(describe.variance_population(df, ["x"]), "variance")["x"] == pytest.approx(12.5)
    sk = describe.skewness_kurtosis(df, ["x"]).first()
    assert sk["skewness"] == pytest.approx(1.0182337649)
    assert sk["kurtosis"] == pytest.approx(-0.7696, abs=1e-4)
    two = describe.variance_two_pass(df, ["x"]).first()
    assert two["mean_deviation"] == pytest.approx(0.0, abs=1e-12)
    assert two["variance"] == pytest.approx(12.5)


def test_constant_column_has_no_shape(spark):
    df = one_column(spark, [1.0, 1.0])
    assert by_column(describe.variance_population(df, ["x"]), "variance")["x"] == 0.0
    sk = describe.skewness_kurtosis(df, ["x"]).first()
    assert sk["skewness"] is None and sk["kurtosis"] is None


def test_medians_and_percentiles(spark):
    df = one_column(spark, [1.0, 2.0, 3.0, 10.0])
    assert by_column(describe.median_approx(df, ["x"]), "median")["x"] == 2.0
    assert by_column(describe.median_exact(df, ["x"]), "median")["x"] == 2.5
    p = describe.percentiles_approx(df, ["x"], [25]).first()
    assert p["percent"] == 25 and p["value"] == 1.0


def test_exact_median_matches_brute_force_with_odd_rows(spark):
    # Made-up values with NULL, NaN, repeats and an even count per group.
    rows = [("a", float(v)) for v in [5, 1, 1, 9, 7, 3, 3, 3]] + [("b", 2.0), ("b", None), ("b", NAN), (None, 4.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["column_name"]): r["median"] for r in describe.median_exact(df, ["x"], ["g"]).collect()}
    assert got[("a", "x")] == statistics.median([5, 1, 1, 9, 7, 3, 3, 3])
    assert got[("b", "x")] == 2.0
    assert got[(None, "x")] == 5.0


def test_exact_median_wide_range(spark):
    # Many distinct values so the bracket is narrower than the data.
    df = spark.range(0, 100001).select(((F.col("id") * 7919) % 100003).cast("double").alias("x"))
    values = sorted(r["x"] for r in df.collect())
    expected = statistics.median(values)
    assert by_column(describe.median_exact(df, ["x"], accuracy=1000), "median")["x"] == expected


def test_mode_ties_to_smallest(spark):
    df = one_column(spark, [3.0, 3.0, 1.0, 1.0, 2.0, 2.0, None, NAN, NAN, NAN])
    r = describe.mode(df, ["x"]).first()
    assert r["mode"] == 1.0 and r["n"] == 2


def test_mode_of_empty_column_is_null(spark):
    df = one_column(spark, [None, NAN])
    r = describe.mode(df, ["x"]).first()
    assert r["mode"] is None and r["n"] is None


def test_stddev_population_and_sample(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 5]], "g string, x double")
    assert describe.stddev_population(df, ["x"], ["g"]).first()["stddev"] == pytest.approx(1.4142135624)
    s = describe.sample_summary(df, ["x"], ["g"]).first()
    assert (s["n"], s["mean"]) == (5, 3.0)
    assert s["stddev"] == pytest.approx(1.5811388301)


def test_correlation_is_null_for_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    r = {(a["column_x"], a["column_y"]): a["r"] for a in describe.correlation_matrix(df, ["x", "y"]).collect()}
    assert r[("x", "y")] is None and r[("x", "x")] is None and r[("y", "y")] == 1.0


def test_correlation_symmetric_and_bounded(spark):
    df = spark.range(200).select(F.col("id").cast("double").alias("x"), F.sin("id").alias("y"), (F.col("id") * -2.0).alias("z"))
    cells = {(a["column_x"], a["column_y"]): a["r"] for a in describe.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert len(cells) == 9
    for (a, b), r in cells.items():
        assert -1.0 <= r <= 1.0
        assert r == pytest.approx(cells[(b, a)])
    assert cells[("x", "z")] == pytest.approx(-1.0)


def test_histogram_counts_sum_to_rows_and_keep_null_and_nan(spark):
    df = one_column(spark, [5.1, 5.10, None, NAN, NAN, 2.0])
    hist = {(r["value"] if r["value"] is None or not math.isnan(r["value"]) else "nan"): r["n"] for r in describe.value_histogram(df, ["x"]).collect()}
    assert hist == {5.1: 2, None: 1, "nan": 2, 2.0: 1}


def test_distinct_count_counts_nan_once(spark):
    df = spark.createDataFrame([("a", NAN), ("A", NAN), ("a", 1.0), (None, None)], "s string, x double")
    got = {r["column_name"]: r["n_distinct"] for r in describe.distinct_count(df, ["s", "x"]).collect()}
    assert got == {"s": 2, "x": 2}


def test_replicated_rows_leave_location_and_spread_unchanged(spark):
    base = spark.createDataFrame([(float(v),) for v in [1, 4, 4, 9, 12, 20]], "x double")
    tripled = base.unionAll(base).unionAll(base)
    for fn, field in [(describe.mean, "mean"), (describe.variance_population, "variance"), (describe.median_exact, "median")]:
        assert by_column(fn(base, ["x"]), field)["x"] == pytest.approx(by_column(fn(tripled, ["x"]), field)["x"])
    assert by_column(describe.mean(tripled, ["x"]), "n")["x"] == 18


def test_center_on_mean_and_standard_scale(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0), (4, None, 5.0), (5, NAN, 5.0)], "id long, a double, b double")
    centred = {r["id"]: r["a_centered"] for r in describe.center_on_mean(df, ["a"]).collect()}
    assert centred[1] == -1.0 and centred[3] == 1.0 and centred[4] is None and math.isnan(centred[5])
    scaled = {r["id"]: (r["a_scaled"], r["b_scaled"]) for r in describe.standard_scale(df, ["a", "b"], ["id"]).collect()}
    assert scaled[3] == (pytest.approx(3.0), 0.0)
    assert scaled[4][0] is None and math.isnan(scaled[5][0])


def test_profile_groups_include_null_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 2.0), ("b", None)], "g string, x double")
    prof = {r["g"]: r for r in describe.profile(df, ["x"], ["g"]).collect()}
    assert prof["a"]["median"] == 2.0 and prof["a"]["n_rows"] == 2 and prof["a"]["n_missing"] == 0
    assert prof[None]["median"] == 2.0 and prof[None]["stddev"] is None
    assert prof["b"]["n_missing"] == 1 and prof["b"]["mean"] is None and prof["b"]["median"] is None


def test_single_scan_for_one_pass_statistics(spark, data_dir):
    from statframe.sources import tables

    import contextlib
    import io

    df = tables.measurements(spark, f"{data_dir}/sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        describe.mean(df, ["sepal_length", "sepal_width"]).explain()
    plan = out.getvalue()
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<sepal_length:double,sepal_width:double>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_percentiles_of_an_empty_group_are_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None)], "g string, x double")
    got = {(r["g"], r["percent"]): r["value"] for r in describe.percentiles_approx(df, ["x"], [25, 75], by=["g"]).collect()}
    assert got == {("a", 25): 1.0, ("a", 75): 2.0, ("b", 25): None, ("b", 75): None}


@pytest.mark.parametrize("accuracy", [1, 3, 50])
def test_a_coarse_sketch_does_not_change_percentiles(spark, accuracy):
    values = np.random.default_rng(accuracy).normal(size=2000).round(2)
    long = spark.createDataFrame([("x", float(v)) for v in values], "column_name string, value double")
    got = describe.exact_percentiles(long, ["column_name"], [5, 50, 75], accuracy).first()
    assert list(got)[1:] == pytest.approx(list(np.percentile(values, [5, 50, 75])))


def test_correlation_keeps_groups_without_complete_rows(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 2.0, 4.5), ("b", None, 1.0)], "g string, x double, y double")
    found = describe.correlation_matrix(df, ["x", "y"], by=["g"]).collect()
    assert len(found) == 8 and all(r["r"] is None for r in found if r["g"] == "b") and all(r["r"] for r in found if r["g"] == "a")


def test_exact_percentiles_interpolate_within_each_group(spark):
    rng = np.random.default_rng(3)
    groups = {"wide": rng.normal(0, 1000, 4001), "few": rng.integers(0, 3, 500) * 1.0, "one": np.array([7.5]), None: rng.random(38)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    got = describe.exact_percentiles(spark.createDataFrame(rows, "g string, value double").repartition(7), ["g"], [0, 10, 25, 50, 99, 100])
    found = {r["g"]: list(r)[1:] for r in got.collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g] == pytest.approx(list(np.percentile(values, [0, 10, 25, 50, 99, 100])))


def test_exact_percentiles_of_no_rows(spark):
    assert describe.exact_percentiles(spark.createDataFrame([], "g string, value double"), ["g"], [50]).collect() == []
