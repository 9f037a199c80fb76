"""Streaming reports: the event log and measurement table read as arriving streams.

Each function streams the table's files to completion with a fresh
checkpoint and output folder under the shared checkpoint folder, then
returns the job's output table. Running the same job again against the same
folders resumes from its checkpoint instead (see ``statframe.streaming``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.plans import classifiers
from statframe.plans.shopping import in_log
from statframe.sources import tables, workspace
from statframe.sources.tables import MEASURES
from statframe.streaming import jobs


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.file_stream(spark, tables.table_path(folder, "visitor_events"))


def stream_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of events per kind, final after the whole log has arrived."""
    base = workspace.run_folder(spark, "stream_event_counts")
    jobs.run(jobs.running_event_counts(_events(spark, folder), f"{base}/counts", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/counts")


def stream_visitor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-visitor view and purchase totals, upserted by visitorid as events arrive."""
    base = workspace.run_folder(spark, "stream_visitor_activity")
    jobs.run(jobs.upsert_visitor_activity(_events(spark, folder), f"{base}/updates", f"{base}/checkpoint"))
    return jobs.read_upserted(spark, f"{base}/updates", "visitorid", ["view_count", "purchase_count"])


def stream_measurement_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and population variance of each measure per species, as rows arrive."""
    base = workspace.run_folder(spark, "stream_measurement_moments")
    rows = jobs.file_stream(spark, tables.table_path(folder, "flower_measurements"))
    jobs.run(jobs.running_moments(rows, MEASURES, "species", f"{base}/moments", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/moments")


def stream_event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving events validated into a clean table and a quarantine; returns the quarantine."""
    base = workspace.run_folder(spark, "stream_event_quarantine")
    query = jobs.quarantine_stream(_events(spark, folder), f"{base}/clean", f"{base}/quarantine", f"{base}/checkpoint")
    jobs.run(query)
    return jobs.read_appended(spark, f"{base}/quarantine")


def stream_hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per kind and hourly event-time window, late rows included."""
    base = workspace.run_folder(spark, "stream_hourly_event_counts")
    jobs.run(jobs.hourly_event_counts(_events(spark, folder), f"{base}/counts", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/counts")


def stream_score_events(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving events scored by the saved naive Bayes event classifier."""
    base = workspace.run_folder(spark, "stream_score_events")
    model_path = classifiers.save_naive_bayes(spark, folder, f"{base}/model")
    keep = ["timestamp", "visitorid", "itemid", "event"]
    jobs.run(jobs.score_stream(_events(spark, folder), model_path, f"{base}/scored", f"{base}/checkpoint", keep))
    return spark.read.parquet(f"{base}/scored").select(*keep, F.col("prediction"))


def stream_cart_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each item put in a cart: when it was bought, and whether it was left for a day. Carts left are reported as the stream runs."""
    base = workspace.run_folder(spark, "stream_cart_outcomes")
    events = in_log(_events(spark, folder)).where("itemid is not null")
    jobs.run(jobs.follow_carts(events, f"{base}/updates", f"{base}/reports", f"{base}/checkpoint"))
    return jobs.cart_outcomes(spark, f"{base}/updates").withColumnRenamed("left_alone", "left_a_day")


STREAM_CART_OUTCOMES_SQL = """
WITH e AS (SELECT * FROM visitor_events WHERE itemid IS NOT NULL AND timestamp >= 1772409600000 AND timestamp < 1782777600000),
c AS (SELECT DISTINCT visitorid, itemid, timestamp AS cart_ms FROM e WHERE event = 'addtocart'),
b AS (SELECT *, (SELECT min(timestamp) FROM e WHERE event = 'transaction' AND e.visitorid = c.visitorid AND e.itemid = c.itemid
                 AND timestamp >= cart_ms) AS bought_ms FROM c)
SELECT *, coalesce(bought_ms - cart_ms > 86400000, true) AND (SELECT max(timestamp) FROM e) - cart_ms > 86400000 FROM b
"""

STREAM_EVENT_COUNTS_SQL = "SELECT event, count(*) AS n FROM visitor_events GROUP BY event"

STREAM_VISITOR_ACTIVITY_SQL = """
SELECT visitorid, count(*) FILTER (WHERE event = 'view') AS view_count,
       count(*) FILTER (WHERE event = 'transaction') AS purchase_count
FROM visitor_events GROUP BY visitorid
"""

STREAM_MEASUREMENT_MOMENTS_SQL = """
SELECT species, column_name, count(v) AS n, avg(v) AS mean, var_pop(v) AS variance FROM (
  SELECT species, column_name, CASE WHEN isnan(x) THEN NULL ELSE x END AS v
  FROM flower_measurements
  UNPIVOT INCLUDE NULLS (x FOR column_name IN (sepal_length, sepal_width, petal_length, petal_width)))
GROUP BY species, column_name
"""

STREAM_HOURLY_EVENT_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(timestamp * 1000)) AS window_start, event, count(*) AS n
FROM visitor_events GROUP BY ALL
"""
