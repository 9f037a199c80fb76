"""Least-squares regression of sepal length on the other three measures.

Usable rows have all four measures present. Specimens are split by key: a
specimen is in training when the first eight hex digits of
``md5('1234:<specimen_id>')``, read as an unsigned number, are below
0.8 * 2^32. Copies of a specimen therefore share a side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.columns import is_present, keyed_below
from statframe.operators import models
from statframe.sources import tables, workspace

TARGET = "sepal_length"
PREDICTORS = ["sepal_width", "petal_length", "petal_width"]
SPLIT_SEED = 1234
TRAIN_FRACTION = 0.8


def usable_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = tables.measurements(spark, folder, ["specimen_id", TARGET, *PREDICTORS])
    cond = F.lit(True)
    for c in [TARGET, *PREDICTORS]:
        cond = cond & is_present(c)
    return df.where(cond)


def split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    usable = usable_rows(spark, folder)
    in_train = keyed_below("specimen_id", SPLIT_SEED, TRAIN_FRACTION)
    return usable.where(in_train), usable.where(~in_train)


def fitted(spark: SparkSession, folder: str, save: bool = True):
    train, test = split(spark, folder)
    model = models.fit_linear_regression(train, PREDICTORS, TARGET)
    if save:
        base = workspace.run_folder(spark, "linear_regression")
        model.write().save(f"{base}/{workspace.timestamped_name('linear_regression')}")
    return model, test


def linear_regression_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and coefficients of the training fit; the model is saved."""
    model, _ = fitted(spark, folder)
    return spark.createDataFrame(models.regression_terms(model, PREDICTORS), "term string, coefficient double")


def linear_regression_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows with their true sepal length and the fitted prediction."""
    model, test = fitted(spark, folder, save=False)
    return models.predict_regression(model, test, PREDICTORS, ["specimen_id", TARGET])


def regression_holdout_error(spark: SparkSession, folder: str) -> DataFrame:
    """n, rmse, mae and r2 of the regression on its held-out rows."""
    return models.regression_error(linear_regression_holdout(spark, folder), TARGET)
