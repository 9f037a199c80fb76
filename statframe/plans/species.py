"""Naming the species of specimen sheets from their measures."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.columns import is_present, keyed_below
from statframe.operators import metrics
from statframe.operators.quality import SPECIES_LABELS
from statframe.sources import tables, workspace

SEED = 42


def predict_missing_species(spark: SparkSession, folder: str) -> DataFrame:
    """The species of specimen sheets without a readable label, told from their four measures.

    A decision tree learns from 80% of the clearly labelled sheets. Its accuracy
    on the other 20% is stored beside the run's other files. Trees split by
    order, so slips of unit or sign in some sheets do not shift the rest.
    Sheets with a missing measure are neither learned from nor named.
    """
    base = workspace.run_folder(spark, "predict_missing_species")
    sheets = tables.measurements(spark, folder).dropDuplicates(["specimen_id"])
    whole = F.lit(True)
    for measure in tables.MEASURES:
        whole = whole & is_present(measure)
    label = F.array_position(F.array(*[F.lit(s) for s in SPECIES_LABELS]), F.col("species")) - 1
    labelled = sheets.where(F.col("species").isin(*SPECIES_LABELS) & whole).withColumn("label", label.cast("double"))
    learned = keyed_below("specimen_id", SEED, 0.8)
    names = F.array(*[F.lit(s) for s in SPECIES_LABELS])
    unnamed = sheets.where(F.col("species").isNull() | ~F.col("species").isin(*SPECIES_LABELS))
    train = labelled.where(learned)
    if train.isEmpty():
        return unnamed.select("specimen_id", "species", F.lit(None).cast("string").alias("predicted_species"))

    assembler = VectorAssembler(inputCols=tables.MEASURES, outputCol="features", handleInvalid="keep")
    tree = DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=5, maxBins=128, seed=SEED)
    model = Pipeline(stages=[assembler, tree]).fit(train)
    metrics.accuracy(model.transform(labelled.where(~learned))).write.parquet(f"{base}/accuracy")
    return model.transform(unnamed).select(
        "specimen_id", "species", F.when(whole, F.get(names, F.col("prediction").cast("int"))).alias("predicted_species")
    )
