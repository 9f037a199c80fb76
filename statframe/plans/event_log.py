"""Reports and feature tables over the shop's event log.

Times are epoch milliseconds read in UTC; event kinds compare exactly as
stored, so spelling variants count only where a report says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators import events, quality
from statframe.sources import tables, workspace


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every event plus ``event_time``, its epoch-millisecond time as a timestamp."""
    return events.epoch_to_timestamp(tables.visitor_events(spark, folder), "timestamp", unit="ms")


EPOCH_TO_TIMESTAMP_SQL = "SELECT *, make_timestamp(timestamp * 1000) AS event_time FROM visitor_events"


def event_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every event plus hour, day, month and day_of_week (Sunday 1) in UTC."""
    return events.time_features(tables.visitor_events(spark, folder), "timestamp", unit="ms")


EVENT_TIME_FEATURES_SQL = """
SELECT timestamp, visitorid, event, itemid, transactionid,
       CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(month(t) AS INTEGER) AS month, CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week
FROM (SELECT *, make_timestamp(timestamp * 1000) AS t FROM visitor_events)
"""


def event_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Events per kind, weekday and hour of day."""
    return events.time_profile(tables.visitor_events(spark, folder, ["timestamp", "event"]))


EVENT_TIME_PROFILE_SQL = """
SELECT event, CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week, CAST(hour(t) AS INTEGER) AS hour, count(*) AS n
FROM (SELECT event, make_timestamp(timestamp * 1000) AS t FROM visitor_events) GROUP BY ALL
"""


def index_event_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event string with its count and class index (0 = most frequent)."""
    return events.index_labels(tables.visitor_events(spark, folder, ["event"]), "event")


INDEX_EVENT_LABELS_SQL = """
SELECT event, n, CAST(row_number() OVER (ORDER BY n DESC, event) - 1 AS INTEGER) AS label
FROM (SELECT event, count(*) AS n FROM visitor_events WHERE event IS NOT NULL GROUP BY event)
"""


def visitor_activity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-visitor view and purchase counts, min-max scaled: the clustering input."""
    return events.activity_features(tables.visitor_events(spark, folder, ["visitorid", "event"]))


VISITOR_ACTIVITY_FEATURES_SQL = """
WITH c AS (SELECT visitorid, count(*) FILTER (WHERE event = 'view') AS view_count,
                  count(*) FILTER (WHERE event = 'transaction') AS purchase_count
           FROM visitor_events GROUP BY visitorid),
b AS (SELECT min(view_count) AS v0, max(view_count) AS v1, min(purchase_count) AS p0, max(purchase_count) AS p1 FROM c)
SELECT visitorid, view_count, purchase_count,
       CASE WHEN v1 = v0 THEN 0.0 ELSE (view_count - v0) / (v1 - v0) END AS view_count_scaled,
       CASE WHEN p1 = p0 THEN 0.0 ELSE (purchase_count - p0) / (p1 - p0) END AS purchase_count_scaled
FROM c, b
"""


def visitor_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor: event counts by kind, distinct items, first and last event time."""
    return events.visitor_summary(tables.visitor_events(spark, folder, ["visitorid", "event", "itemid", "timestamp"]))


VISITOR_EVENT_SUMMARY_SQL = """
SELECT visitorid, count(*) AS n_events,
       count(*) FILTER (WHERE event = 'view') AS n_view,
       count(*) FILTER (WHERE event = 'addtocart') AS n_addtocart,
       count(*) FILTER (WHERE event = 'transaction') AS n_transaction,
       count(DISTINCT itemid) AS n_items, min(timestamp) AS first_ms, max(timestamp) AS last_ms
FROM visitor_events GROUP BY visitorid
"""


def event_kind_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored event spelling with its row count and the kind it stands for.

    ``event, canonical, n``: canonical is view, addtocart or transaction when
    the spelling differs only in case, separators or a plural, else NULL.
    Rows are counted per stored spelling first (map-side, so the crawler's
    flood of views costs one partial row per task), and only the distinct
    spellings are mapped.
    """
    counts = tables.visitor_events(spark, folder, ["event"]).groupBy("event").count().withColumnRenamed("count", "n")
    return counts.select("event", quality.canonical_kind(F.col("event"), quality.EVENT_KINDS).alias("canonical"), "n")


EVENT_KIND_VARIANTS_SQL = """
SELECT event,
       CASE WHEN k IN ('view', 'views') THEN 'view'
            WHEN k IN ('addtocart', 'addtocarts') THEN 'addtocart'
            WHEN k IN ('transaction', 'transactions') THEN 'transaction' END AS canonical,
       n
FROM (SELECT event, lower(regexp_replace(event, '[\\s_\\-]+', '', 'g')) AS k, count(*) AS n
      FROM visitor_events GROUP BY event)
"""


def event_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows failing validation, with the first failing reason.

    Passing rows are written to a clean event table and failing rows, with
    their reason, to a quarantine table; the quarantine is returned.
    """
    base = workspace.run_folder(spark, "event_log_quarantine")
    events_df = tables.visitor_events(spark, folder)
    _, bad = quality.write_clean_and_quarantine(events_df, quality.event_rules(), f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(bad)


EVENT_LOG_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN timestamp < 1772409600000 OR timestamp >= 1782777600000 THEN 'bad_time'
    WHEN event IS NULL OR event NOT IN ('view', 'addtocart', 'transaction') THEN 'bad_event'
    WHEN itemid IS NULL THEN 'missing_item'
    WHEN event = 'transaction' AND transactionid IS NULL THEN 'missing_transaction'
  END AS reason FROM visitor_events)
WHERE reason IS NOT NULL
"""


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's sessions, which end after 30 minutes without an event."""
    return events.sessions(tables.visitor_events(spark, folder, ["visitorid", "timestamp"]))


VISITOR_SESSIONS_SQL = """
WITH e AS (SELECT visitorid, timestamp AS t, timestamp - lag(timestamp) OVER (PARTITION BY visitorid ORDER BY timestamp) AS pause FROM visitor_events),
s AS (SELECT visitorid, t, 1 + count(*) FILTER (WHERE pause > 1800000) OVER (PARTITION BY visitorid ORDER BY t) AS session_no FROM e)
SELECT visitorid, session_no, count(*) OVER (PARTITION BY visitorid) AS n_sessions,
       min(t) AS start_ms, max(t) AS end_ms, max(t) - min(t) AS length_ms, count(*) AS n_events
FROM s GROUP BY visitorid, session_no
"""
