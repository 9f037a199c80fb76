"""Reports learned from the tables: what may and may not influence them, and how often they are right."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators.quality import SPECIES_LABELS, canonical_label
from statframe.plans import species
from statframe.sources import tables


def test_species_are_named_from_measures_alone(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    named = species.predict_missing_species(spark, folder)
    sheets = tables.measurements(spark, folder).dropDuplicates(["specimen_id"])
    expected = sheets.where(F.col("species").isNull() | ~F.col("species").isin(*SPECIES_LABELS))
    joined = named.join(expected.drop("species"), "specimen_id").withColumn("meant", canonical_label(F.col("species"), SPECIES_LABELS)).toPandas()
    assert len(joined) == named.count() == expected.count()
    whole = joined[tables.MEASURES].notna().all(axis=1)
    assert (joined["predicted_species"].notna() == whole).all()
    assert joined[whole].groupby(tables.MEASURES)["predicted_species"].nunique().max() == 1
    spelt = joined[whole & joined["meant"].notna()]
    assert len(spelt) >= 50 and np.mean(spelt["predicted_species"] == spelt["meant"]) >= 0.9
