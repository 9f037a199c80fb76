import numpy as np
import pandas as pd
import pytest

from statframe.operators import cluster

PLANTED = [(0.0, 0.0), (0.0, 4.0), (100.0, 0.0), (100.0, 4.0), (0.0, 100.0), (0.0, 104.0)]


def planted(spark):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(PLANTED)], "id long, x double, y double")


def test_kmeans_recovers_planted_centres(spark):
    df = planted(spark)
    model = cluster.fit_kmeans(df, ["x", "y"], k=3, seed=24)
    centres = cluster.sorted_centres(model)
    assert centres == [pytest.approx((0.0, 2.0)), pytest.approx((0.0, 102.0)), pytest.approx((100.0, 2.0))]
    c = cluster.cost(df, ["x", "y"], centres).first()
    assert c["n"] == 6 and c["wssse"] == pytest.approx(24.0) and c["distance_sum"] == pytest.approx(12.0)
    table = {r["cluster"]: r for r in cluster.cluster_table(df, ["x", "y"], centres, ["cx", "cy"]).collect()}
    assert [table[i]["size"] for i in range(3)] == [2, 2, 2]
    assert all(r["wssse"] == pytest.approx(24.0) for r in table.values())


def test_assign_ties_go_to_lower_cluster(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0)], "id long, x double, y double")
    r = cluster.assign(df, ["x", "y"], [(0.0, 0.0), (2.0, 0.0)], keep=["id"]).first()
    assert r["cluster"] == 0 and r["distance"] == 1.0


def test_incomplete_points_are_refused_or_left_out(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (float("nan"), 1.0)], "x double, y double")
    with pytest.raises(ValueError, match="2 rows"):
        cluster.complete_points(df, ["x", "y"], strict=True)
    assert cluster.complete_points(df, ["x", "y"]).count() == 1


def test_saved_model_reloads_identically(spark, scratch):
    df = planted(spark)
    model = cluster.fit_kmeans(df, ["x", "y"], k=3, seed=24)
    path = cluster.save_model(model, f"{scratch}/kmeans")
    r = cluster.compare_models(df, ["x", "y"], model, cluster.load_model(path)).first()
    assert (r["n"], r["n_equal"], r["max_center_diff"]) == (6, 6, 0.0)


def test_naive_bayes_priors_and_weights(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame(
        [(0.0, Vectors.dense([2.0, 0.0])), (0.0, Vectors.dense([1.0, 1.0])), (1.0, Vectors.dense([0.0, 3.0]))],
        ["label", "features"],
    )
    nb = NaiveBayes(smoothing=0.5, modelType="multinomial").fit(df)
    import math

    priors = [math.exp(v) for v in nb.pi.toArray()]
    weights = [[math.exp(v) for v in row] for row in nb.theta.toArray()]
    assert priors == [pytest.approx(0.625), pytest.approx(0.375)]
    assert weights[0] == [pytest.approx(0.7), pytest.approx(0.3)]
    assert weights[1] == [pytest.approx(0.125), pytest.approx(0.875)]


def planted_events(spark, n=3000):
    """Made-up events whose kind follows the hour of day and the item id."""
    kinds = ["view", "addtocart", "transaction"]
    base = 1772409600000
    rows = []
    for i in range(n):
        k = i % 3
        ts = base + (k * 8 + (i % 8)) * 3_600_000 + (i // 24) * 86_400_000
        rows.append((ts, 100 + k, kinds[k], 1000 * (k + 1) + (i % 5), None))
    return spark.createDataFrame(rows, "timestamp long, visitorid long, event string, itemid long, transactionid long")


def test_feature_arrays_refuse_by_default(spark):
    df = spark.createDataFrame([(1, 0.5, 0.25), (2, None, 0.1), (3, 0.2, float("nan"))], "id long, a double, b double")
    with pytest.raises(ValueError, match="2 rows"):
        cluster.feature_arrays(df, ["a", "b"], keep=["id"])
    got = cluster.feature_arrays(df, ["a", "b"], keep=["id"], invalid="skip").collect()
    assert [(r["id"], r["features"]) for r in got] == [(1, [0.5, 0.25])]


def test_many_points_get_the_centres_of_a_direct_fit(spark):
    rng = np.random.default_rng(5)
    made = np.concatenate([rng.normal(centre, 0.4, (2000, 2)) for centre in ((0, 0), (3, 0), (1, 4))])
    points = spark.createDataFrame(pd.DataFrame(made, columns=["x", "y"]))
    direct, summed = (cluster.fit_kmeans_each(points, ["x", "y"], [2, 3], many=many) for many in (10**6, 100))
    for one, two in zip(direct, summed):
        assert np.allclose(cluster.sorted_centres(one), cluster.sorted_centres(two), atol=1e-4)
    centres = np.array(cluster.sorted_centres(summed[1]))
    nearest = ((made[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose([made[nearest == i].mean(axis=0) for i in range(3)], centres, atol=1e-5)
