"""Intermediate tables in the shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statframe.sources.workspace import run_folder


class Workspace:
    """One run's own folder of intermediate tables under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a table and return it reread: computed once, readable by every executor."""
        self._tables += 1
        path = f"{self.folder}/{self._tables:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
