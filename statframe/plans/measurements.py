"""Reports over the flower measurement table.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame. The four measures are sepal_length, sepal_width,
petal_length and petal_width; species is compared exactly as stored, so
spelling variants are groups of their own and NULL is one group.

Where a report's result can be stated in SQL, the SQL sits beside it as a
``*_SQL`` constant (DuckDB dialect, over a view named like the table); the
tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators import components, describe, quality, rows
from statframe.sources import tables, workspace
from statframe.sources.tables import MEASURES

SPECIES = ["species"]

# Values this close to a limit of the usual range lie on it, up to rounding.
OUTLIER_TOLERANCE = 1e-9

# Present (neither NULL nor NaN) measure values in long form, for the SQL below.
_PRESENT_LONG = """
    (SELECT species, column_name, v FROM (
        UNPIVOT flower_measurements
        ON sepal_length, sepal_width, petal_length, petal_width
        INTO NAME column_name VALUE v)
     WHERE NOT isnan(v))
"""


def _m(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return tables.measurements(spark, folder, columns)


# ---------------------------------------------------------------- counts and totals


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per species label, copies counted, NULL as its own label."""
    return describe.group_count(_m(spark, folder, SPECIES), SPECIES)


CLASS_COUNTS_SQL = "SELECT species, count(*) AS n FROM flower_measurements GROUP BY species"


def class_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Grouped total of each measure per species label (not a running sum)."""
    return describe.group_sum(_m(spark, folder, [*SPECIES, *MEASURES]), MEASURES, SPECIES)


CLASS_TOTALS_SQL = f"""
SELECT g.species, g.column_name, t.total FROM
  (SELECT DISTINCT species, column_name FROM flower_measurements,
     (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) c(column_name)) g
LEFT JOIN (SELECT species, column_name, sum(v) AS total FROM {_PRESENT_LONG} GROUP BY ALL) t
  ON g.species IS NOT DISTINCT FROM t.species AND g.column_name = t.column_name
"""


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct value of each measure, NULL and NaN included."""
    return describe.value_histogram(_m(spark, folder, MEASURES), MEASURES)


VALUE_HISTOGRAM_SQL = """
SELECT column_name, v AS value, count(*) AS n FROM flower_measurements
UNPIVOT INCLUDE NULLS (v FOR column_name IN (sepal_length, sepal_width, petal_length, petal_width))
GROUP BY ALL
"""


def distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct non-NULL values of species and of each measure."""
    cols = [*SPECIES, *MEASURES]
    return describe.distinct_count(_m(spark, folder, cols), cols)


DISTINCT_COUNT_SQL = """
SELECT 'species' AS column_name, count(DISTINCT species) AS n_distinct FROM flower_measurements
UNION ALL SELECT 'sepal_length', count(DISTINCT sepal_length) FROM flower_measurements
UNION ALL SELECT 'sepal_width', count(DISTINCT sepal_width) FROM flower_measurements
UNION ALL SELECT 'petal_length', count(DISTINCT petal_length) FROM flower_measurements
UNION ALL SELECT 'petal_width', count(DISTINCT petal_width) FROM flower_measurements
"""


# ---------------------------------------------------------------- whole-table statistics


def measure_means(spark: SparkSession, folder: str) -> DataFrame:
    """Count of present values and their arithmetic mean, per measure."""
    return describe.mean(_m(spark, folder, MEASURES), MEASURES)


MEASURE_MEANS_SQL = f"""
SELECT c.column_name, count(v) AS n, avg(v) AS mean
FROM (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) c(column_name)
LEFT JOIN {_PRESENT_LONG} p USING (column_name) GROUP BY c.column_name
"""


def measure_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest present value of each measure, in one pass."""
    return describe.min_max(_m(spark, folder, MEASURES), MEASURES)


MEASURE_MIN_MAX_SQL = f"""
SELECT c.column_name, min(v) AS min, max(v) AS max
FROM (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) c(column_name)
LEFT JOIN {_PRESENT_LONG} p USING (column_name) GROUP BY c.column_name
"""


def median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch median of each measure: an observed value within rank error 1/10000."""
    return describe.median_approx(_m(spark, folder, MEASURES), MEASURES, accuracy=10000)


def median_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of each measure; the mean of the middle pair for an even count."""
    return describe.median_exact(_m(spark, folder, MEASURES), MEASURES)


MEDIAN_EXACT_SQL = f"""
SELECT c.column_name, median(v) AS median
FROM (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) c(column_name)
LEFT JOIN {_PRESENT_LONG} p USING (column_name) GROUP BY c.column_name
"""


def percentile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch 25th percentile of each measure (rank error 1/10000)."""
    return describe.percentiles_approx(_m(spark, folder, MEASURES), MEASURES, [25], accuracy=10000)


def measure_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent present value of each measure and its count; ties to the smallest."""
    return describe.mode(_m(spark, folder, MEASURES), MEASURES)


MEASURE_MODE_SQL = f"""
SELECT c.column_name, b.value AS mode, b.n FROM
  (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) c(column_name)
LEFT JOIN (
  SELECT column_name, value, n FROM (
    SELECT column_name, v AS value, count(*) AS n,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) AS rk
    FROM {_PRESENT_LONG} GROUP BY column_name, v)
  WHERE rk = 1) b USING (column_name)
"""


def variance_population(spark: SparkSession, folder: str) -> DataFrame:
    """Population variance (divisor n) of each measure."""
    return describe.variance_population(_m(spark, folder, MEASURES), MEASURES)


VARIANCE_POPULATION_SQL = f"""
SELECT c.column_name, var_pop(v) AS variance
FROM (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) c(column_name)
LEFT JOIN {_PRESENT_LONG} p USING (column_name) GROUP BY c.column_name
"""


def variance_two_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Mean deviation from the mean (zero up to rounding) and mean squared deviation."""
    return describe.variance_two_pass(_m(spark, folder, MEASURES), MEASURES)


def skewness_kurtosis(spark: SparkSession, folder: str) -> DataFrame:
    """Population skewness m3/m2^1.5 and excess kurtosis m4/m2^2 - 3 of each measure."""
    return describe.skewness_kurtosis(_m(spark, folder, MEASURES), MEASURES)


SKEWNESS_KURTOSIS_SQL = f"""
WITH p AS {_PRESENT_LONG},
m AS (SELECT column_name, avg(v) AS mu FROM p GROUP BY column_name),
k AS (SELECT column_name, avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3, avg(power(v - mu, 4)) AS m4
      FROM p JOIN m USING (column_name) GROUP BY column_name)
SELECT c.column_name,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) c(column_name)
LEFT JOIN k USING (column_name)
"""


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measures over complete rows."""
    return describe.correlation_matrix(_m(spark, folder, MEASURES), MEASURES)


CORRELATION_MATRIX_SQL = """
WITH r AS (SELECT * FROM flower_measurements
           WHERE NOT (isnan(sepal_length) OR isnan(sepal_width) OR isnan(petal_length) OR isnan(petal_width))),
pairs AS (
  SELECT x.column_name AS column_x, y.column_name AS column_y FROM
    (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) x(column_name),
    (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) y(column_name))
SELECT column_x, column_y,
  CASE WHEN var_pop(vx) > 0 AND var_pop(vy) > 0 THEN
       CASE WHEN column_x = column_y THEN 1.0
            ELSE greatest(-1.0, least(1.0, covar_pop(vx, vy) / sqrt(var_pop(vx) * var_pop(vy)))) END
  END AS r
FROM pairs, LATERAL (
  SELECT CASE column_x WHEN 'sepal_length' THEN sepal_length WHEN 'sepal_width' THEN sepal_width
                       WHEN 'petal_length' THEN petal_length ELSE petal_width END AS vx,
         CASE column_y WHEN 'sepal_length' THEN sepal_length WHEN 'sepal_width' THEN sepal_width
                       WHEN 'petal_length' THEN petal_length ELSE petal_width END AS vy
  FROM r)
GROUP BY column_x, column_y
"""


def center_on_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with each measure's deviation from that measure's overall mean."""
    df = _m(spark, folder, ["specimen_id", *MEASURES])
    return describe.center_on_mean(df, MEASURES)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Each measure divided by its sample standard deviation, without centring."""
    df = _m(spark, folder, ["specimen_id", *MEASURES])
    return describe.standard_scale(df, MEASURES, keep=["specimen_id"])


def deduplicated_measure_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means over distinct specimen sheets next to the raw means.

    A re-loaded sheet repeats its specimen_id with identical values, so raw
    statistics over-weight re-loaded specimens. Per measure: n_rows present
    values over all rows, n_specimens present values over distinct
    specimens, and the mean of each. Copies are removed with one shuffle by
    specimen_id (partially deduplicated before it); an id repeats only a
    few times, so no task receives a large group.
    """
    df = _m(spark, folder, ["specimen_id", *MEASURES])
    raw = describe.mean(df, MEASURES).select("column_name", F.col("n").alias("n_rows"), F.col("mean").alias("mean_raw"))
    distinct = describe.mean(df.dropDuplicates(["specimen_id"]), MEASURES).select(
        "column_name", F.col("n").alias("n_specimens"), "mean"
    )
    return raw.join(distinct, "column_name").select("column_name", "n_rows", "n_specimens", "mean", "mean_raw")


DEDUPLICATED_MEASURE_MEANS_SQL = f"""
WITH d AS (SELECT * FROM flower_measurements QUALIFY row_number() OVER (PARTITION BY specimen_id) = 1),
r AS (SELECT column_name, count(v) AS n_rows, avg(v) AS mean_raw FROM {_PRESENT_LONG} GROUP BY column_name),
u AS (SELECT column_name, count(v) AS n_specimens, avg(v) AS mean FROM (
        SELECT column_name, v FROM (
          UNPIVOT d ON sepal_length, sepal_width, petal_length, petal_width INTO NAME column_name VALUE v)
        WHERE NOT isnan(v)) GROUP BY column_name)
SELECT c.column_name, coalesce(n_rows, 0) AS n_rows, coalesce(n_specimens, 0) AS n_specimens, mean, mean_raw
FROM (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) c(column_name)
LEFT JOIN r USING (column_name) LEFT JOIN u USING (column_name)
"""


def species_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored species spelling with its row count and the label it stands for.

    ``species, canonical, n``: canonical is one of the three labels when the
    spelling differs from it only in case, accents, surrounding white space
    or blanks for the hyphen, else NULL (free text, NULL species). Rows are
    counted per stored spelling first, so only the distinct spellings are
    compared with the labels.
    """
    counts = describe.group_count(_m(spark, folder, SPECIES), SPECIES)
    canonical = quality.canonical_label(F.col("species"), quality.SPECIES_LABELS)
    return counts.select("species", canonical.alias("canonical"), "n")


# ---------------------------------------------------------------- per species


def stddev_population(spark: SparkSession, folder: str) -> DataFrame:
    """Population standard deviation of each measure per species label."""
    return describe.stddev_population(_m(spark, folder, [*SPECIES, *MEASURES]), MEASURES, SPECIES)


STDDEV_POPULATION_SQL = f"""
SELECT g.species, g.column_name, t.stddev FROM
  (SELECT DISTINCT species, column_name FROM flower_measurements,
     (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) c(column_name)) g
LEFT JOIN (SELECT species, column_name, stddev_pop(v) AS stddev FROM {_PRESENT_LONG} GROUP BY ALL) t
  ON g.species IS NOT DISTINCT FROM t.species AND g.column_name = t.column_name
"""


def sample_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean and sample standard deviation of each measure per species label."""
    return describe.sample_summary(_m(spark, folder, [*SPECIES, *MEASURES]), MEASURES, SPECIES)


SAMPLE_SUMMARY_SQL = f"""
SELECT g.species, g.column_name, coalesce(t.n, 0) AS n, t.mean, t.stddev FROM
  (SELECT DISTINCT species, column_name FROM flower_measurements,
     (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) c(column_name)) g
LEFT JOIN (SELECT species, column_name, count(*) AS n, avg(v) AS mean,
                  CASE WHEN count(*) > 1 THEN stddev_samp(v) END AS stddev
           FROM {_PRESENT_LONG} GROUP BY ALL) t
  ON g.species IS NOT DISTINCT FROM t.species AND g.column_name = t.column_name
"""


def species_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, missing values, moments, extremes and exact median per species and measure."""
    return describe.profile(_m(spark, folder, [*SPECIES, *MEASURES]), MEASURES, SPECIES)


def correlation_by_species(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation matrix of the measures within each non-NULL species label."""
    df = _m(spark, folder, [*SPECIES, *MEASURES]).where(F.col("species").isNotNull())
    return describe.correlation_matrix(df, MEASURES, SPECIES)


def approx_quantiles_by_species(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch deciles and quartiles (10, 25, 50, 75, 90) per non-NULL species and measure."""
    df = _m(spark, folder, [*SPECIES, *MEASURES]).where(F.col("species").isNotNull())
    return describe.percentiles_approx(df, MEASURES, [10, 25, 50, 75, 90], accuracy=10000, by=SPECIES)


# ---------------------------------------------------------------- rows


def filter_species(spark: SparkSession, folder: str, label: str = "Velloria-alba") -> DataFrame:
    """All rows whose species equals ``label`` exactly."""
    return rows.filter_equals(_m(spark, folder), "species", label)


FILTER_SPECIES_SQL = "SELECT * FROM flower_measurements WHERE species = 'Velloria-alba'"


def project_measures(spark: SparkSession, folder: str) -> DataFrame:
    """sepal_length and species renamed as the two-sample test expects them."""
    return rows.project(_m(spark, folder, ["sepal_length", "species"]), {"SepalLengthCm": "sepal_length", "Species": "species"})


PROJECT_MEASURES_SQL = "SELECT sepal_length AS SepalLengthCm, species AS Species FROM flower_measurements"


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows by specimen_id: a repeatable first page."""
    return rows.preview(_m(spark, folder), 20, ["specimen_id"])


PREVIEW_ROWS_SQL = "SELECT * FROM flower_measurements ORDER BY specimen_id LIMIT 20"


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every row tagged 'train' (about 80% of specimen ids) or 'test', by a keyed hash."""
    return rows.keyed_split(_m(spark, folder), "specimen_id", fraction=0.8, seed=42)


KEYED_TRAIN_TEST_SPLIT_SQL = """
SELECT *, CASE WHEN ('0x' || substr(md5('42:' || CAST(specimen_id AS VARCHAR)), 1, 8))::BIGINT < 0.8 * 4294967296
               THEN 'train' ELSE 'test' END AS split
FROM flower_measurements
"""


def measurement_table_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows unfit for analysis with the first failing reason: missing_value, bad_value, bad_label.

    Passing rows are written to a clean measurement table and failing rows,
    with their reason, to a quarantine table; the quarantine is returned.
    """
    base = workspace.run_folder(spark, "measurement_table_quarantine")
    rules = quality.measurement_rules(MEASURES, "species")
    _, bad = quality.write_clean_and_quarantine(_m(spark, folder), rules, f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(bad)


MEASUREMENT_TABLE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN sepal_length IS NULL OR isnan(sepal_length) OR sepal_width IS NULL OR isnan(sepal_width)
      OR petal_length IS NULL OR isnan(petal_length) OR petal_width IS NULL OR isnan(petal_width) THEN 'missing_value'
    WHEN sepal_length <= 0 OR sepal_width <= 0 OR petal_length <= 0 OR petal_width <= 0 THEN 'bad_value'
    WHEN species IS NULL OR species NOT IN ('Velloria-alba', 'Velloria-rubra', 'Velloria-caerulea') THEN 'bad_label'
  END AS reason FROM flower_measurements)
WHERE reason IS NOT NULL
"""


def measurement_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Measured values far outside the usual range of their species, such as unit and sign slips.

    The limits are stored first: Spark then knows their size when it plans the
    join with all sheets, and sends them to every task if they are small.
    """
    sheets = _m(spark, folder)
    stored = f"{workspace.run_folder(spark, 'measurement_outliers')}/fences"
    describe.fences(sheets, MEASURES, SPECIES).write.parquet(stored)
    limits = spark.read.parquet(stored).groupBy("species").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", F.struct("q1", "q3", "low", "high")))).alias("limits")
    )
    values = F.array(*[
        F.struct(F.lit(m).alias("column_name"), F.col(m).cast("double").alias("value"), F.col("limits")[m].alias("limit")) for m in MEASURES
    ])
    joined = describe.join_null_safe(sheets, limits, SPECIES).select("specimen_id", "species", F.inline(values))
    outside = (F.col("value") < F.col("limit.low") - OUTLIER_TOLERANCE) | (F.col("value") > F.col("limit.high") + OUTLIER_TOLERANCE)
    return joined.where(~F.isnan("value") & outside).select(
        "specimen_id", "species", "column_name", "value", F.col("limit.q1").alias("q1"), F.col("limit.q3").alias("q3")
    )


MEASUREMENT_OUTLIERS_SQL = f"""
WITH l AS (SELECT species, column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
           FROM {_PRESENT_LONG} GROUP BY ALL),
m AS (SELECT * FROM (UNPIVOT flower_measurements ON sepal_length, sepal_width, petal_length, petal_width
                     INTO NAME column_name VALUE v) WHERE NOT isnan(v))
SELECT m.specimen_id, m.species, m.column_name, m.v AS value, l.q1, l.q3
FROM m JOIN l ON m.column_name = l.column_name AND m.species IS NOT DISTINCT FROM l.species
WHERE m.v < l.q1 - 1.5 * (l.q3 - l.q1) - 1e-9 OR m.v > l.q3 + 1.5 * (l.q3 - l.q1) + 1e-9
"""


def measurement_components(spark: SparkSession, folder: str) -> DataFrame:
    """Principal components of the four measures; where each sheet lies on them is stored beside the report."""
    df = tables.measurements(spark, folder)
    found = components.principal_components(df, MEASURES)
    placed = components.complete_rows(df, MEASURES).select("specimen_id", "species", *found.positions(df))
    placed.write.parquet(f"{workspace.run_folder(spark, 'measurement_components')}/positions")
    return found.table(df)
