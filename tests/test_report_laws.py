"""What must hold for reports whose exact rows depend on a fitted model or a sketch."""

import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import duck
from statframe.operators import components, inference
from statframe.operators.quality import SPECIES_LABELS
from statframe.plans import classifiers, clustering, hypotheses, measurements, visits
from statframe.sources import tables
from statframe.sources.tables import MEASURES


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_comparison_repeats_each_classifiers_own_accuracy(spark, folder):
    found = {r["model"]: r for r in classifiers.classifier_comparison(spark, folder).collect()}
    alone = {"naive_bayes": classifiers.naive_bayes_events, "random_forest": classifiers.random_forest_events, "linear_svm": classifiers.linear_svm_events}
    train, test = classifiers.split_events(spark, folder)
    most = train.groupBy("event").count().orderBy(F.desc("count")).first()["event"]
    assert set(found) == set(alone)
    for kind, job in alone.items():
        report = job(spark, folder).collect()
        assert found[kind]["accuracy"] == pytest.approx(report[0]["accuracy"]), kind
        assert found[kind]["n_test"] == test.count() == sum(r["support"] for r in report)
        assert found[kind]["majority_share"] == pytest.approx(test.where(F.col("event") == most).count() / test.count())


def test_more_clusters_cost_less(spark, folder):
    sweep = {r["k"]: r for r in clustering.kmeans_k_sweep(spark, folder).collect()}
    assert sorted(sweep) == list(range(2, 9)) and all(r["smallest"] >= 1 for r in sweep.values())
    assert sweep[8]["wssse"] < sweep[4]["wssse"] < sweep[2]["wssse"]
    assert sweep[3]["wssse"] == pytest.approx(clustering.kmeans_activity(spark, folder).first()["wssse"], rel=0.05)


def test_cluster_sizes_cover_the_clustered_rows(spark, folder):
    sampled = clustering.sample_fraction(spark, folder).dropna().count()
    assert sum(r["size"] for r in clustering.kmeans_activity_sample(spark, folder).collect()) == sampled
    visitors = tables.visitor_events(spark, folder, ["visitorid"]).distinct().count()
    assert sum(r["size"] for r in clustering.kmeans_visitor_events(spark, folder).collect()) == visitors


def test_sketched_quantiles_stay_near_their_rank(spark, folder):
    sheets = tables.measurements(spark, folder).toPandas()
    found = measurements.approx_quantiles_by_species(spark, folder).collect()
    assert len(found) == 5 * len(MEASURES) * sheets["species"].nunique()
    for r in found:
        values = sheets.loc[sheets["species"] == r["species"], r["column_name"]].dropna().to_numpy()
        if r["value"] is None:
            assert not len(values)
            continue
        share = r["percent"] / 100
        assert np.mean(values < r["value"]) <= share + 1e-3 and np.mean(values <= r["value"]) >= share - 1e-3


def test_label_variants_stand_for_what_they_spell(spark, folder):
    plain = lambda s: "".join(c for c in unicodedata.normalize("NFKD", s.strip().lower()) if not unicodedata.combining(c)).replace(" ", "-")
    found = measurements.species_label_variants(spark, folder).collect()
    assert sum(r["n"] for r in found) == tables.measurements(spark, folder).count()
    for r in found:
        meant = [label for label in SPECIES_LABELS if r["species"] is not None and plain(label) == plain(r["species"])]
        assert [r["canonical"]] == (meant or [None]), r


def test_pairwise_tests_match_plain_formulas(spark, folder):
    variants = {r["species"]: r["canonical"] for r in measurements.species_label_variants(spark, folder).collect()}
    sheets = tables.measurements(spark, folder).toPandas()
    sheets["species"] = sheets["species"].map(variants)
    found = hypotheses.known_species_t_tests(spark, folder).collect()
    assert len(found) == 12
    for r in found:
        a, b = (sheets.loc[sheets["species"] == g, r["column_name"]].dropna() for g in (r["group_a"], r["group_b"]))
        pooled = ((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2)
        assert (r["n_a"], r["n_b"]) == (len(a), len(b))
        assert r["statistic"] == pytest.approx((a.mean() - b.mean()) / (pooled * (1 / len(a) + 1 / len(b))) ** 0.5)


def test_rank_test_matches_ranks_of_the_whole_column(spark, folder):
    sheets = tables.measurements(spark, folder).toPandas()
    sheets = sheets[sheets["species"].isin(SPECIES_LABELS)]
    found = {r["column_name"]: r for r in hypotheses.species_rank_test(spark, folder).collect()}
    assert set(found) == set(MEASURES)
    for c, r in found.items():
        values = sheets[["species", c]].dropna()
        n, ranks, copies = len(values), values[c].rank(), values[c].value_counts().astype(float)
        h = 12 / (n * (n + 1)) * sum(g.sum() ** 2 / len(g) for _, g in ranks.groupby(values["species"])) - 3 * (n + 1)
        assert r["statistic"] == pytest.approx(h / (1 - (copies**3 - copies).sum() / (n**3 - n)))
        assert (r["n"], r["n_groups"], r["dof"]) == (n, 3, 2) and r["p_value"] == pytest.approx(np.exp(-r["statistic"] / 2), abs=1e-300)


def test_tests_of_columns_without_values_or_spread(spark):
    rows = [("a", None, 1.0, 3.0), ("a", float("nan"), 1.0, 4.0), ("b", None, 1.0, 5.0), (None, 2.0, 1.0, 6.0)]
    df = spark.createDataFrame(rows, "kind string, none double, same double, x double")
    ranked = {r["column_name"]: tuple(r)[1:] for r in inference.rank_test(df, ["none", "same", "x"], "kind", ["a", "b", "c"]).collect()}
    assert ranked["none"] == (0, 0, None, None, None, None) and ranked["same"] == (3, 2, None, None, None, None)
    assert ranked["x"][:4] == (3, 2, pytest.approx(1.5), 1)
    squares = {r["feature"]: tuple(r)[1:] for r in inference.significance(inference.chi_square_test(df, ["none", "same", "x"], "kind")).collect()}
    assert squares["none"] == (None, None, None, None) and squares["same"] == (0.0, 0, 1.0, False) and squares["x"][0] == pytest.approx(3.0)


def test_components_rebuild_the_correlations(spark, folder):
    found = measurements.measurement_components(spark, folder).toPandas()
    axes = found.pivot(index="component", columns="column_name", values="loading")[MEASURES].to_numpy()
    shares = found.groupby("component")["variance_share"].first().to_numpy()
    whole = tables.measurements(spark, folder).toPandas()[MEASURES].dropna()
    assert axes @ axes.T == pytest.approx(np.eye(4)) and (np.diff(shares) <= 0).all() and (np.abs(axes).max(1) == axes.max(1)).all()
    assert axes.T @ np.diag(4 * shares) @ axes == pytest.approx(np.corrcoef(whole.to_numpy().T))
    df = tables.measurements(spark, folder)
    placed = components.complete_rows(df, MEASURES).select(*components.principal_components(df, MEASURES).positions(df)).toPandas()
    assert placed.mean().to_numpy() == pytest.approx(np.zeros(4), abs=1e-9) and placed.var(ddof=0).to_numpy() == pytest.approx(4 * shares)


def test_components_of_a_column_that_never_varies(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 4.0)], "same double, x double")
    found = components.principal_components(df, ["same", "x"])
    assert {tuple(r)[2:] for r in found.table(df).collect()} == {(None, None)}
    assert {tuple(r) for r in df.select(*found.positions(df)).collect()} == {(None, None)}


def test_reach_stays_near_the_exact_number(spark, folder):
    want = {(a, b): n for a, b, n in duck(folder).execute(visits.VISITOR_REACH_SQL).fetchall()}
    found = {(r["first_day"], r["last_day"]): r["visitors"] for r in visits.visitor_reach(spark, folder).collect()}
    assert set(found) == set(want) and max(abs(found[k] / n - 1) for k, n in want.items()) < 0.1


def test_conversion_rates_lie_in_their_intervals(spark, folder):
    found = {r["day_of_week"]: r for r in visits.conversion_rate_intervals(spark, folder).collect()}
    days = duck(folder).execute("""
        SELECT dayofweek(make_timestamp(timestamp * 1000)) + 1, count(*) FILTER (WHERE event = 'view'), count(*) FILTER (WHERE event = 'transaction')
        FROM visitor_events WHERE timestamp >= 1772409600000 AND timestamp < 1782777600000 GROUP BY 1""").fetchall()
    assert {k: (r["n_views"], r["n_purchases"]) for k, r in found.items()} == {k: (v, p) for k, v, p in days}
    assert all(r["low"] < r["rate"] == r["n_purchases"] / r["n_views"] < r["high"] for r in found.values())
