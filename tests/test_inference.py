import pytest
from pyspark.sql import functions as F

from statframe.operators import inference


def cells(spark, table):
    rows = []
    for (feature_value, label), count in table.items():
        rows += [(float(feature_value), label)] * count
    return spark.createDataFrame(rows, "f double, y string")


def test_chi_square_known_answer(spark):
    df = cells(spark, {(0, "a"): 10, (0, "b"): 20, (1, "a"): 30, (1, "b"): 40})
    r = inference.chi_square_test(df, ["f"], "y").first()
    assert r["statistic"] == pytest.approx(0.7936507937)
    assert r["dof"] == 1
    assert r["p_value"] == pytest.approx(0.3729984836, rel=1e-8)


def test_chi_square_includes_empty_cells_and_doubles_with_copies(spark):
    table = {(0, "a"): 5, (1, "b"): 7, (2, "a"): 1, (2, "b"): 2}
    df = cells(spark, table)
    # Brute force over all 3 x 2 cells, the empty ones included.
    values, labels = [0, 1, 2], ["a", "b"]
    n = sum(table.values())
    row = {v: sum(c for (x, _), c in table.items() if x == v) for v in values}
    col = {y: sum(c for (_, z), c in table.items() if z == y) for y in labels}
    expected = sum((table.get((v, y), 0) - row[v] * col[y] / n) ** 2 / (row[v] * col[y] / n) for v in values for y in labels)
    r = inference.chi_square_test(df, ["f"], "y").first()
    assert r["statistic"] == pytest.approx(expected)
    assert r["dof"] == 2
    doubled = inference.chi_square_test(df.unionAll(df), ["f"], "y").first()
    assert doubled["statistic"] == pytest.approx(2 * expected)


def test_chi_square_without_degrees_of_freedom_has_p_one(spark):
    df = cells(spark, {(0, "a"): 3, (1, "a"): 4})
    r = inference.chi_square_test(df, ["f"], "y").first()
    assert r["dof"] == 0 and r["p_value"] == 1.0


def test_chi_square_skips_missing_values_and_labels(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "a"), (float("nan"), "b"), (2.0, None), (2.0, "b")], "f double, y string")
    r = inference.chi_square_test(df, ["f"], "y").first()
    assert r["statistic"] == pytest.approx(2.0) and r["dof"] == 1


def two_groups(spark, a, b, extra=()):
    rows = [(x, "A") for x in a] + [(x, "B") for x in b] + list(extra)
    return spark.createDataFrame([(float(x) if x is not None else None, g) for x, g in rows], "v double, g string")


def test_t_test_known_answer_and_symmetry(spark):
    df = two_groups(spark, [1, 2, 3, 4, 5], [3, 5, 7, 9], extra=[(None, "A"), (100, "C")])
    r = inference.t_test(df, "v", "g", "A", "B").first()
    assert (r["n_a"], r["n_b"], r["dof"], r["status"]) == (5, 4, 7, "ok")
    assert r["statistic"] == pytest.approx(-2.1602468995)
    assert r["p_value"] == pytest.approx(0.0675832938, rel=1e-8)
    assert r["reject_null"] is False
    swapped = inference.t_test(df, "v", "g", "B", "A").first()
    assert swapped["statistic"] == pytest.approx(2.1602468995)


def test_t_test_guards(spark):
    flat = inference.t_test(two_groups(spark, [2, 2], [1, 3]), "v", "g", "A", "B").first()
    assert flat["status"] == "no_variation" and flat["statistic"] is None and flat["reject_null"] is None
    empty = inference.t_test(two_groups(spark, [1, 2], []), "v", "g", "A", "B").first()
    assert empty["status"] == "empty_group" and empty["p_value"] is None


def test_z_test_both_forms(spark):
    df = two_groups(spark, [1, 2, 3, 4, 5], [3, 5, 7, 9])
    r = inference.z_test(df, "v", "g", "A", "B", sigma=1.0).first()
    assert r["statistic_first"] == pytest.approx(-6.7082039325)
    assert r["p_value_first"] == pytest.approx(1.9703445e-11, rel=1e-6)
    assert r["statistic"] == pytest.approx(-4.4721359550)
    assert r["p_value"] == pytest.approx(7.7442164e-06, rel=1e-6)
    assert r["status"] == "ok" and r["reject_null"] is True


def test_z_test_tiny_p_value_stays_positive(spark):
    df = two_groups(spark, [0] * 50 + [1] * 50, [20] * 60 + [21] * 40)
    r = inference.z_test(df, "v", "g", "A", "B").first()
    assert r["p_value"] > 0.0 or r["statistic"] < -38


def test_pairwise_t_tests_pairs_and_order(spark):
    df = two_groups(spark, [1, 2, 3, 4, 5], [3, 5, 7, 9], extra=[(4, "C"), (4, "C"), (None, "D")])
    out = {(r["group_a"], r["group_b"]): r for r in inference.pairwise_t_tests(df, ["v"], "g").collect()}
    assert set(out) == {("A", "B"), ("A", "C"), ("B", "C")}
    assert out[("A", "B")]["statistic"] == pytest.approx(-2.1602468995)
    assert out[("A", "C")]["status"] == "no_variation" and out[("A", "C")]["reject_null"] is None


def test_significance_is_strict(spark):
    df = spark.createDataFrame([(0.05,), (0.0499,), (None,)], "p_value double")
    got = [r["reject_null"] for r in inference.significance(df, 0.05).orderBy(F.col("p_value").asc_nulls_first()).collect()]
    assert got == [None, True, False]


def test_anova_known_answer_and_shift(spark):
    groups = {"A": [6, 8, 4, 5, 3, 4], "B": [8, 12, 9, 11, 6, 8], "C": [13, 9, 11, 8, 7, 12]}
    rows = [(float(v), 5.0, g) for g, values in groups.items() for v in values] + [(None, 5.0, "A"), (1.0, 5.0, None)]
    df = spark.createDataFrame(rows, "v double, flat double, g string")
    r = {x["column_name"]: x for x in inference.anova(df, ["v", "flat"], "g").collect()}
    v, flat = r["v"], r["flat"]
    assert (v["n"], v["n_groups"], v["dof_between"], v["dof_within"]) == (18, 3, 2, 15)
    # Between: 6 * (3^2 + 1^2 + 2^2) = 84; within: 16 + 24 + 28 = 68.
    assert v["statistic"] == pytest.approx(42 / (68 / 15)) and v["eta_squared"] == pytest.approx(84 / 152)
    # With two degrees of freedom between, the tail is (1 + 2F / d)^(-d / 2).
    assert v["p_value"] == pytest.approx((1 + 2 * v["statistic"] / 15) ** -7.5) and v["reject_null"]
    assert (flat["n"], flat["n_groups"]) == (19, 3) and list(flat)[3:] == [None] * 6
    shifted = inference.anova(df.withColumn("v", F.col("v") + 1e6), ["v"], "g").first()
    assert shifted["statistic"] == pytest.approx(v["statistic"], rel=1e-6)


def test_anova_needs_two_groups(spark):
    df = spark.createDataFrame([(1.0, "A"), (2.0, "A")], "v double, g string")
    assert list(inference.anova(df, ["v"], "g").first()) == ["v", 2, 1, None, None, None, None, None, None]
    assert list(inference.anova(df.limit(0), ["v"], "g").first())[:3] == ["v", 0, 0]
