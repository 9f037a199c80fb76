"""Event-kind classifiers over the event log: training, evaluation, saving and reloading.

Usable rows have a known event kind and item. The class is the event string
exactly as stored. Rows are split 80/20 by a seeded hash of the whole row
(seed 42), so the split does not depend on partitioning and copies of a row
never straddle it. Every fitted model is saved with its feature preparation
and label mapping, and each evaluation also writes the confusion counts of
its test predictions next to the model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators import metrics, models, rows
from statframe.sources import tables, workspace
from statframe.sources.tables import EVENT_COLUMNS

SEED = 42
TRAIN_FRACTION = 0.8
KINDS = ["naive_bayes", "random_forest", "linear_svm"]


def split_events(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) of the usable events."""
    usable = models.usable_events(tables.visitor_events(spark, folder))
    return rows.row_split(usable, EVENT_COLUMNS, TRAIN_FRACTION, SEED)


def train_and_evaluate(spark: SparkSession, folder: str, kind: str, job: str) -> DataFrame:
    """Fit ``kind`` on training rows, save it, write test confusion counts, return class metrics."""
    train, test = split_events(spark, folder)
    model, _ = models.fit_event_classifier(train, kind, seed=SEED)
    base = workspace.run_folder(spark, job)
    model.write().save(f"{base}/{workspace.timestamped_name(kind)}")
    # The test rows are scored once, into stored cell counts; the confusion
    # report and every metric are derived from those few rows.
    scored = models.evaluate_split(model, test)
    metrics.cell_counts(scored).write.parquet(f"{base}/cell_counts")
    cells = spark.read.parquet(f"{base}/cell_counts")
    metrics.confusion_from_counts(cells).write.parquet(f"{base}/confusion_matrix")
    return metrics.class_report_from_counts(cells)


def naive_bayes_events(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes on time, visitor and item features, evaluated on held-out events."""
    return train_and_evaluate(spark, folder, "naive_bayes", "naive_bayes_events")


def random_forest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest (10 trees, depth 5, Gini) on raw time, visitor and item, evaluated on held-out events."""
    return train_and_evaluate(spark, folder, "random_forest", "random_forest_events")


def linear_svm_events(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest linear SVMs on scaled features (one iteration), evaluated on held-out events."""
    return train_and_evaluate(spark, folder, "linear_svm", "linear_svm_events")


def random_forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of total impurity decrease of timestamp, visitorid and itemid in the event forest."""
    train, _ = split_events(spark, folder)
    model, _ = models.fit_event_classifier(train, "random_forest", seed=SEED)
    return spark.createDataFrame(models.forest_importances(model), "feature string, importance double")


def naive_bayes_model_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Class priors and per-feature weights of naive Bayes fitted on all usable events."""
    usable = models.usable_events(tables.visitor_events(spark, folder))
    model, labels = models.fit_event_classifier(usable, "naive_bayes", seed=SEED)
    schema = "event string, prior double, " + ", ".join(f"w_{f} double" for f in models.NB_FEATURES)
    return spark.createDataFrame(models.naive_bayes_terms(model, labels), schema)


NAIVE_BAYES_MODEL_TERMS_SQL = """
WITH u AS (
  SELECT event,
         CAST(hour(t) AS DOUBLE) AS f_hour, CAST(day(t) AS DOUBLE) AS f_day, CAST(month(t) AS DOUBLE) AS f_month,
         CAST(dayofweek(t) + 1 AS DOUBLE) AS f_dow, CAST(visitorid AS DOUBLE) AS f_visitor, CAST(itemid AS DOUBLE) AS f_item
  FROM (SELECT *, make_timestamp(timestamp * 1000) AS t FROM visitor_events)
  WHERE event IS NOT NULL AND itemid IS NOT NULL),
c AS (SELECT event, count(*) AS n_c, sum(f_hour) AS s1, sum(f_day) AS s2, sum(f_month) AS s3, sum(f_dow) AS s4,
             sum(f_visitor) AS s5, sum(f_item) AS s6 FROM u GROUP BY event),
t AS (SELECT sum(n_c) AS n, count(*) AS k FROM c)
SELECT event, (n_c + 0.5) / (n + 0.5 * k) AS prior,
       (s1 + 0.5) / (s1 + s2 + s3 + s4 + s5 + s6 + 3.0) AS w_hour,
       (s2 + 0.5) / (s1 + s2 + s3 + s4 + s5 + s6 + 3.0) AS w_day,
       (s3 + 0.5) / (s1 + s2 + s3 + s4 + s5 + s6 + 3.0) AS w_month,
       (s4 + 0.5) / (s1 + s2 + s3 + s4 + s5 + s6 + 3.0) AS w_day_of_week,
       (s5 + 0.5) / (s1 + s2 + s3 + s4 + s5 + s6 + 3.0) AS w_visitorid,
       (s6 + 0.5) / (s1 + s2 + s3 + s4 + s5 + s6 + 3.0) AS w_itemid
FROM c, t
"""


def classifier_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the three classifiers on one shared held-out split, next to the majority share.

    Each model scores the held-out events in its own pass, which takes less time
    than one pass with all three.
    """
    train, test = split_events(spark, folder)
    indexer = models.label_indexer(train)

    def share(prediction) -> Column:
        return F.avg((F.col("label") == prediction).cast("double"))

    found = []
    for kind in KINDS:
        model, labels = models.fit_event_classifier(train, kind, seed=SEED, indexer=indexer)
        found.append(models.evaluate_split(model, test).agg(
            F.count(F.lit(1)).alias("n_test"), share(F.col("prediction")).alias("accuracy"), share(F.lit(labels[0])).alias("majority_share"),
        ).select(F.lit(kind).alias("model"), "n_test", "accuracy", "majority_share"))
    return reduce(DataFrame.unionAll, found)


def save_naive_bayes(spark: SparkSession, folder: str, path: str) -> str:
    """Fit the naive Bayes pipeline on the training split and save it to ``path``."""
    train, _ = split_events(spark, folder)
    model, _ = models.fit_event_classifier(train, "naive_bayes", seed=SEED)
    model.write().save(path)
    return path


def event_classifier_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Save the naive Bayes pipeline, reload it, and count rows scored identically by both.

    Both models score every usable row in the same pass: the reloaded
    pipeline's prediction is added next to the original's, with no join.
    """
    usable = models.usable_events(tables.visitor_events(spark, folder))
    train, _ = split_events(spark, folder)
    model, _ = models.fit_event_classifier(train, "naive_bayes", seed=SEED)
    path = f"{workspace.run_folder(spark, 'event_classifier_save_reload')}/{workspace.timestamped_name('naive_bayes')}"
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    first = models.score_events(model, usable).withColumnRenamed("prediction", "_first")
    both = models.score_events(reloaded, first).withColumnRenamed("prediction", "_second")
    return both.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("_first") == F.col("_second")).alias("n_equal"),
    )
