"""Customer clustering by scaled view and purchase activity.

Points are (view_count_scaled, purchase_count_scaled) pairs with both values
present. Clusters are numbered by ascending view centre, then purchase
centre, so the numbering is stable across runs and reloads. Fitted models
are saved under the shared checkpoint folder with a timestamped name.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators import cluster, events, rows
from statframe.operators.describe import q
from statframe.sources import tables, workspace
from statframe.sources.tables import ACTIVITY_FEATURES

K = 3
SEED = 24
MAX_ITER = 10000
CENTRE_NAMES = ["view_center", "purchase_center"]

# The fixed centres of the assignment and cost reports, numbered 0, 1, 2,
# as (view_count_scaled, purchase_count_scaled).
GIVEN_CENTRES = [(0.1, 0.05), (0.5, 0.25), (0.8, 0.7)]


def _points(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    df = tables.activity_profiles(spark, folder)
    return cluster.complete_points(df, ACTIVITY_FEATURES, strict=strict)


def _present(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for f in ACTIVITY_FEATURES:
        cond = cond & q(f).isNotNull() & ~F.isnan(q(f))
    return df.where(cond)


def _fit_and_report(spark: SparkSession, points: DataFrame, job: str, features=ACTIVITY_FEATURES) -> DataFrame:
    model = cluster.fit_kmeans(points, features, K, SEED, MAX_ITER)
    name = workspace.timestamped_name(f"kmeans_k{K}", time.time())
    cluster.save_model(model, f"{workspace.run_folder(spark, job)}/{name}")
    centres = cluster.sorted_centres(model)
    return cluster.cluster_table(points, features, centres, CENTRE_NAMES)


def kmeans_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Three-means of all complete customers: centres, sizes and total squared distance.

    Rows with a missing score are reported in the log and left out; the
    fitted model is saved under a timestamped name.
    """
    return _fit_and_report(spark, _points(spark, folder), "kmeans_activity")


def sample_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable sample of about 60% of customers, keyed by customer_id (seed 24)."""
    return rows.keyed_sample(tables.activity_profiles(spark, folder), "customer_id", 0.6, SEED)


SAMPLE_FRACTION_SQL = """
SELECT * FROM activity_profiles
WHERE ('0x' || substr(md5('24:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT < 0.6 * 4294967296
"""


def kmeans_activity_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Three-means on the repeatable 60% customer sample."""
    sampled = _present(sample_fraction(spark, folder))
    return _fit_and_report(spark, sampled, "kmeans_activity_sample")


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete customer's nearest given centre and the distance to it."""
    points = _present(tables.activity_profiles(spark, folder))
    return cluster.assign(points, ACTIVITY_FEATURES, GIVEN_CENTRES, keep=["customer_id"])


_GIVEN_DISTANCES = """
WITH p AS (SELECT * FROM activity_profiles
           WHERE NOT (isnan(view_count_scaled) OR isnan(purchase_count_scaled))),
d AS (SELECT customer_id,
        power(view_count_scaled - 0.1, 2) + power(purchase_count_scaled - 0.05, 2) AS d0,
        power(view_count_scaled - 0.5, 2) + power(purchase_count_scaled - 0.25, 2) AS d1,
        power(view_count_scaled - 0.8, 2) + power(purchase_count_scaled - 0.7, 2) AS d2
      FROM p)
"""

KMEANS_ASSIGN_SQL = _GIVEN_DISTANCES + """
SELECT customer_id,
  CAST(CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS INTEGER) AS cluster,
  sqrt(least(d0, d1, d2)) AS distance
FROM d
"""


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Point count and total squared distance to the nearest given centre."""
    points = _present(tables.activity_profiles(spark, folder))
    return cluster.cost(points, ACTIVITY_FEATURES, GIVEN_CENTRES).select("n", "wssse")


KMEANS_COST_SQL = _GIVEN_DISTANCES + "SELECT count(*) AS n, coalesce(sum(least(d0, d1, d2)), 0.0) AS wssse FROM d"


def kmeans_distance_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Point count and total unsquared distance to the nearest given centre."""
    points = _present(tables.activity_profiles(spark, folder))
    return cluster.cost(points, ACTIVITY_FEATURES, GIVEN_CENTRES).select("n", "distance_sum")


KMEANS_DISTANCE_SUM_SQL = _GIVEN_DISTANCES + (
    "SELECT count(*) AS n, coalesce(sum(sqrt(least(d0, d1, d2))), 0.0) AS distance_sum FROM d"
)


def kmeans_k_sweep(spark: SparkSession, folder: str, ks: range = range(2, 9)) -> DataFrame:
    """Total squared distance and smallest cluster size of k-means for k = 2..8.

    All fits share the kept points. One pass over the points then measures all of them.
    """
    points = _points(spark, folder)
    fitted = cluster.fit_kmeans_each(points, ACTIVITY_FEATURES, list(ks), SEED, MAX_ITER)
    centres = {k: cluster.sorted_centres(model) for k, model in zip(ks, fitted)}
    return cluster.compare_centres(points, ACTIVITY_FEATURES, centres)


def kmeans_model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save under a timestamped name, reload, and compare assignments of every point."""
    points = _points(spark, folder)
    model = cluster.fit_kmeans(points, ACTIVITY_FEATURES, K, SEED, MAX_ITER)
    name = workspace.timestamped_name(f"kmeans_k{K}", time.time())
    path = cluster.save_model(model, f"{workspace.run_folder(spark, 'kmeans_model_save_reload')}/{name}")
    reloaded = cluster.load_model(path)
    return cluster.compare_models(points, ACTIVITY_FEATURES, model, reloaded)


def assemble_features_strict(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id and the two scores packed into one array, in feature order.

    The assembly refuses incomplete input by default and reports how many
    rows are incomplete (see ``cluster.feature_arrays``); this report is its
    skip mode, which drops those rows.
    """
    df = tables.activity_profiles(spark, folder)
    return cluster.feature_arrays(df, ACTIVITY_FEATURES, keep=["customer_id"], invalid="skip")


def kmeans_visitor_events(spark: SparkSession, folder: str) -> DataFrame:
    """Derive per-visitor activity from the event log, store it, and cluster visitors.

    The activity table is written to the shared folder and read back, which
    cuts the lineage before the iterative fit.
    """
    base = workspace.run_folder(spark, "kmeans_visitor_events")
    activity = events.activity_features(tables.visitor_events(spark, folder, ["visitorid", "event"]))
    activity.write.mode("overwrite").parquet(f"{base}/visitor_activity")
    stored = spark.read.parquet(f"{base}/visitor_activity")
    model = cluster.fit_kmeans(stored, ACTIVITY_FEATURES, K, SEED, MAX_ITER)
    cluster.save_model(model, f"{base}/{workspace.timestamped_name(f'kmeans_k{K}')}")
    return cluster.cluster_table(stored, ACTIVITY_FEATURES, cluster.sorted_centres(model), CENTRE_NAMES)
