"""Each report with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from helpers import duck, rows
from statframe.plans import classifiers, clustering, measurements


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_regression_terms_match_a_direct_least_squares_solve(spark, data_dir):
    import numpy as np

    from statframe.plans import regression

    folder = f"{data_dir}/sf0.01"
    train = duck(folder).execute(
        """
        SELECT sepal_length, sepal_width, petal_length, petal_width FROM flower_measurements
        WHERE NOT (isnan(sepal_length) OR isnan(sepal_width) OR isnan(petal_length) OR isnan(petal_width))
          AND ('0x' || substr(md5('1234:' || CAST(specimen_id AS VARCHAR)), 1, 8))::BIGINT < 0.8 * 4294967296
        """
    ).fetchnumpy()
    x = np.column_stack([np.ones(len(train["sepal_length"]))] + [train[c] for c in regression.PREDICTORS])
    solution, *_ = np.linalg.lstsq(x, train["sepal_length"], rcond=None)
    got = {r["term"]: r["coefficient"] for r in regression.linear_regression_terms(spark, folder).collect()}
    want = dict(zip(["intercept", *regression.PREDICTORS], solution))
    for term, value in want.items():
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-9)


def test_holdout_rows_partition_the_usable_rows(spark, data_dir):
    from statframe.plans import regression

    folder = f"{data_dir}/sf0.01"
    train, test = regression.split(spark, folder)
    usable = regression.usable_rows(spark, folder)
    assert train.count() + test.count() == usable.count()
    assert train.select("specimen_id").intersect(test.select("specimen_id")).count() == 0
    err = regression.regression_holdout_error(spark, folder).first()
    assert err["n"] == test.count() and err["rmse"] >= err["mae"] >= 0 and err["r2"] <= 1


def test_kmeans_activity_laws(spark, data_dir):
    from pyspark.sql import functions as F

    from statframe.operators import cluster

    folder = f"{data_dir}/sf0.01"
    table = sorted(clustering.kmeans_activity(spark, folder).collect(), key=lambda r: r["cluster"])
    centres = [(r["view_center"], r["purchase_center"]) for r in table]
    assert centres == sorted(centres)
    points = clustering._present(clustering.tables.activity_profiles(spark, folder))
    assert sum(r["size"] for r in table) == points.count()
    assigned = cluster.assign(points, clustering.ACTIVITY_FEATURES, centres, keep=clustering.ACTIVITY_FEATURES)
    means = {r["cluster"]: (r["v"], r["p"]) for r in assigned.groupBy("cluster").agg(
        F.avg("view_count_scaled").alias("v"), F.avg("purchase_count_scaled").alias("p")).collect()}
    for i, (v, p) in enumerate(centres):
        assert abs(means[i][0] - v) <= 1e-4 and abs(means[i][1] - p) <= 1e-4
    cost = cluster.cost(points, clustering.ACTIVITY_FEATURES, centres).first()["wssse"]
    assert all(r["wssse"] == pytest.approx(cost) for r in table)


@pytest.mark.parametrize("job", [classifiers.naive_bayes_events, classifiers.random_forest_events])
def test_classifier_report_laws(spark, data_dir, job):
    folder = f"{data_dir}/sf0.01"
    report = job(spark, folder).collect()
    _, test = classifiers.split_events(spark, folder)
    assert sum(r["support"] for r in report) == test.count()
    assert len({r["accuracy"] for r in report}) == 1
    for r in report:
        assert all(0.0 <= r[c] <= 1.0 for c in ("precision", "recall", "f1", "accuracy"))


def _upper_gamma_q(a, x):
    """Regularized upper incomplete gamma Q(a, x) by series or continued fraction."""
    import math

    if x <= 0:
        return 1.0
    if x < a + 1:
        term = total = 1.0 / a
        k = a
        for _ in range(100000):
            k += 1
            term *= x / k
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


CHI_SQUARE_STATISTIC_SQL = """
WITH l AS (SELECT column_name AS feature, v, species FROM flower_measurements
           UNPIVOT (v FOR column_name IN (sepal_length, sepal_width, petal_length, petal_width))
           WHERE NOT isnan(v) AND species IS NOT NULL),
o AS (SELECT feature, v, species, count(*) AS o FROM l GROUP BY ALL),
r AS (SELECT feature, v, sum(o) AS r FROM o GROUP BY ALL),
c AS (SELECT feature, species, sum(o) AS c FROM o GROUP BY ALL),
n AS (SELECT feature, sum(r) AS n, count(*) AS nv FROM r GROUP BY ALL),
k AS (SELECT feature, count(*) AS nl FROM c GROUP BY ALL),
grid AS (SELECT r.feature, r.v, c.species, r.r * c.c / n.n AS e FROM r JOIN c USING (feature) JOIN n USING (feature))
SELECT g.feature, sum(power(coalesce(o.o, 0) - g.e, 2) / g.e) AS statistic, any_value((nv - 1) * (nl - 1)) AS dof
FROM grid g LEFT JOIN o ON g.feature = o.feature AND g.v = o.v AND g.species = o.species
JOIN n ON g.feature = n.feature JOIN k ON g.feature = k.feature
GROUP BY g.feature
"""


def test_chi_square_against_full_grid_and_gamma_tail(spark, data_dir):
    from statframe.plans import hypotheses

    folder = f"{data_dir}/sf0.01"
    got = {r["feature"]: r for r in hypotheses.chi_square_all_measures(spark, folder).collect()}
    want = {f: (s, d) for f, s, d in duck(folder).execute(CHI_SQUARE_STATISTIC_SQL).fetchall()}
    assert set(got) == set(want)
    for feature, (statistic, dof) in want.items():
        r = got[feature]
        assert r["statistic"] == pytest.approx(statistic, rel=1e-9)
        assert r["dof"] == dof
        assert r["p_value"] == pytest.approx(_upper_gamma_q(dof / 2, statistic / 2), rel=1e-6, abs=1e-300)
        assert r["reject_null"] == (r["p_value"] < 0.05)
    hour = hypotheses.chi_square_event_hour(spark, folder).first()
    assert hour["p_value"] == pytest.approx(_upper_gamma_q(hour["dof"] / 2, hour["statistic"] / 2), rel=1e-6)
