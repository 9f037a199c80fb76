"""Hypothesis-test reports over the measurement table and the event log.

Chi-square tests treat every distinct numeric value as a category and the
label exactly as stored; two-sample tests compare the groups
'Velloria-alba' and 'Velloria-rubra' (exact spelling). p-values come from
Spark's bundled special functions, evaluated on the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.calendar import time_feature_columns
from statframe.operators import inference, quality
from statframe.sources import tables
from statframe.sources.tables import MEASURES

GROUP_A = "Velloria-alba"
GROUP_B = "Velloria-rubra"
ALPHA = 0.05


def chi_square_independence(spark: SparkSession, folder: str) -> DataFrame:
    """Independence of petal width (each distinct value a category) and species."""
    df = tables.measurements(spark, folder, ["petal_width", "species"])
    result = inference.chi_square_test(df, ["petal_width"], "species")
    return inference.significance(result, ALPHA)


def chi_square_all_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Independence of each measure (each distinct value a category) and species."""
    df = tables.measurements(spark, folder, [*MEASURES, "species"])
    return inference.significance(inference.chi_square_test(df, MEASURES, "species"), ALPHA)


def significance_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Reject-or-keep at alpha 0.05 for the chi-square test of every measure against species."""
    df = tables.measurements(spark, folder, [*MEASURES, "species"])
    tests = inference.chi_square_test(df, MEASURES, "species").select("feature", "p_value")
    return inference.significance(tests, ALPHA, keep_alpha=True)


def chi_square_event_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Independence of the event kind mix and the hour of day (UTC)."""
    events = tables.visitor_events(spark, folder, ["timestamp", "event"]).where(F.col("event").isNotNull())
    long = events.select(
        F.lit("hour").alias("feature"),
        time_feature_columns("timestamp")["hour"].cast("double").alias("category"),
        F.col("event").alias("label"),
    )
    return inference.significance(inference.chi_square_test_long(long), ALPHA)


def t_test_species(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled two-sided Student t-test of sepal length, Velloria-alba against Velloria-rubra."""
    df = tables.measurements(spark, folder, ["sepal_length", "species"])
    return inference.t_test(df, "sepal_length", "species", GROUP_A, GROUP_B, ALPHA)


def z_test_species(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sided z-test of sepal length with sigma 1, in the standard and the first-sample form."""
    df = tables.measurements(spark, folder, ["sepal_length", "species"])
    return inference.z_test(df, "sepal_length", "species", GROUP_A, GROUP_B, sigma=1.0, alpha=ALPHA)


def known_species_t_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled t-tests of every measure between each pair of the three species, all spellings of a label counted."""
    df = tables.measurements(spark, folder, [*MEASURES, "species"])
    known = df.withColumn("species", quality.canonical_label(F.col("species"), quality.SPECIES_LABELS)).where(F.col("species").isNotNull())
    return inference.pairwise_t_tests(known, MEASURES, "species", ALPHA)


def species_anova(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each measure differs between the species, and how much of its spread they explain."""
    return inference.anova(tables.measurements(spark, folder, [*MEASURES, "species"]), MEASURES, "species", ALPHA)


def species_rank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each measure differs between the three species, by ranks, so that outliers do no harm."""
    return inference.rank_test(tables.measurements(spark, folder, [*MEASURES, "species"]), MEASURES, "species", quality.SPECIES_LABELS, ALPHA)
