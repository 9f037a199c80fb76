"""Readers for the workload's Parquet tables.

Each table lives at ``<folder>/<name>.parquet``. Readers select only the
columns a job needs so the Parquet scan prunes the rest, and leave filters to
Catalyst so they reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
"""The four numeric measures of the flower measurement table, in order."""

MEASUREMENT_COLUMNS = ["specimen_id", *MEASURES, "species"]
EVENT_COLUMNS = ["timestamp", "visitorid", "event", "itemid", "transactionid"]
ACTIVITY_COLUMNS = ["customer_id", "view_count_scaled", "purchase_count_scaled"]
ACTIVITY_FEATURES = ["view_count_scaled", "purchase_count_scaled"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def measurements(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Flower measurement sheets: specimen id, four measures, species label."""
    return read_table(spark, folder, "flower_measurements", columns or MEASUREMENT_COLUMNS)


def visitor_events(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The shop's click log: epoch-millisecond time, visitor, event kind, item, order."""
    return read_table(spark, folder, "visitor_events", columns or EVENT_COLUMNS)


def activity_profiles(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Per-customer view and purchase activity, each scaled to [0, 1]."""
    return read_table(spark, folder, "activity_profiles", columns or ACTIVITY_COLUMNS)


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text lines of delivered CSV files, one row per physical line."""
    return read_table(spark, folder, "csv_lines", ["line_id", "file_name", "line_no", "line"])
