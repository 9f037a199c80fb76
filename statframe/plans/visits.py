"""How visitors move through the shop: funnels, last views, shared sessions, reach, return and conversion.

Event kinds compare exactly as stored. Times are epoch milliseconds in UTC, and
rows outside the period of the log are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.functions.calendar import time_feature_columns
from statframe.operators import events as event_operators
from statframe.operators import ordered, resampling
from statframe.plans.shopping import DAY_MS, in_log
from statframe.sources import tables, workspace

FUNNEL_DAYS = 30
SLOT_MS = 1_800_000
"""Events are matched with sessions by time slots as long as the longest pause within a session."""
SKETCH_BITS = 13
"""Each day's sketch has 2 to this power counters; the error of a union is about 1.2%."""


def _moments(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct moments at which a visitor did something with an item; copies fall together before they are shuffled."""
    rows = in_log(tables.visitor_events(spark, folder, ["visitorid", "itemid", "timestamp", "event"]))
    return rows.where(F.col("itemid").isNotNull() & F.col("event").isin("view", "addtocart", "transaction")).distinct()


def _of_kind(moments: DataFrame, kind: str, **values: str) -> DataFrame:
    """The moments of one kind, with its time repeated under each name in ``values``."""
    return moments.where(F.col("event") == kind).select("visitorid", "itemid", "timestamp", *(F.col(c).alias(new) for new, c in values.items()))


def purchase_last_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the visitor's last earlier view of the item, and how long ago that was."""
    moments = _moments(spark, folder)
    views = _of_kind(moments, "view", last_view_ms="timestamp")
    found = ordered.as_of_join(_of_kind(moments, "transaction"), views, ["visitorid", "itemid"], "timestamp", ["last_view_ms"])
    return found.select("visitorid", "itemid", F.col("timestamp").alias("purchase_ms"), "last_view_ms", (F.col("timestamp") - F.col("last_view_ms")).alias("delay_ms"))


PURCHASE_LAST_VIEW_SQL = """
WITH e AS (SELECT * FROM visitor_events WHERE itemid IS NOT NULL AND timestamp >= 1772409600000 AND timestamp < 1782777600000),
p AS (SELECT DISTINCT visitorid, itemid, timestamp AS purchase_ms FROM e WHERE event = 'transaction'),
v AS (SELECT *, (SELECT max(timestamp) FROM e WHERE event = 'view' AND e.visitorid = p.visitorid AND e.itemid = p.itemid
                 AND timestamp < purchase_ms) AS last_view_ms FROM p)
SELECT *, purchase_ms - last_view_ms FROM v
"""


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors who viewed each item, then put it in the cart, then bought it, all within 30 days of the view.

    Of the views before a cart the last one leaves the most time, and so does
    the last cart before a purchase; each step therefore needs one as-of join.
    """
    moments = _moments(spark, folder)
    item, span = ["visitorid", "itemid"], FUNNEL_DAYS * DAY_MS
    views = _of_kind(moments, "view", view_ms="timestamp")
    carts = ordered.as_of_join(_of_kind(moments, "addtocart"), views, item, "timestamp", ["view_ms"], at_once=True).where("view_ms is not null")
    bought = ordered.as_of_join(_of_kind(moments, "transaction"), carts, item, "timestamp", ["view_ms"], at_once=True)
    in_time = F.col("timestamp") - F.col("view_ms") <= span
    steps = [views.select(*item, F.lit(1).alias("step")), carts.where(in_time).select(*item, F.lit(2)), bought.where(in_time).select(*item, F.lit(3))]
    reached = steps[0].union(steps[1]).union(steps[2]).groupBy(*item).agg(F.max("step").alias("step"))
    count = lambda step: F.count_if(F.col("step") >= step)
    return reached.groupBy("itemid").agg(count(1).alias("viewed"), count(2).alias("carted"), count(3).alias("bought"))


PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT visitorid AS u, itemid AS i, event, timestamp AS t FROM visitor_events
           WHERE itemid IS NOT NULL AND timestamp >= 1772409600000 AND timestamp < 1782777600000),
v AS (SELECT * FROM e WHERE event = 'view'),
c AS (SELECT v.u, v.i, v.t AS v, e.t AS c FROM v JOIN e ON e.u = v.u AND e.i = v.i AND e.event = 'addtocart' AND e.t BETWEEN v.t AND v.t + 2592000000),
b AS (SELECT c.u, c.i FROM c JOIN e ON e.u = c.u AND e.i = c.i AND e.event = 'transaction' AND e.t BETWEEN c.c AND c.v + 2592000000)
SELECT i, count(DISTINCT u), (SELECT count(DISTINCT u) FROM c WHERE c.i = v.i), (SELECT count(DISTINCT u) FROM b WHERE b.i = v.i) FROM v GROUP BY i
"""


def shared_item_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each session and item in it, with the number of other visitors' sessions that had the item at the same time."""
    log = tables.visitor_events(spark, folder, ["visitorid", "itemid", "timestamp"])
    path = workspace.run_folder(spark, "shared_item_sessions")
    sessions = workspace.stored(event_operators.sessions(log).select("visitorid", "session_no", "start_ms", "end_ms"), f"{path}/sessions")
    touched = log.where("itemid is not null")
    begun = sessions.withColumn("timestamp", F.col("start_ms"))
    # No pause in a session is longer than a slot, so it touches at most as many slots as it has events.
    placed = ordered.as_of_join(touched, begun, ["visitorid"], "timestamp", ["session_no", "start_ms", "end_ms"], at_once=True, until="end_ms", slot=SLOT_MS)
    items = placed.select("visitorid", "session_no", "itemid", "start_ms", "end_ms").distinct()
    # Sessions of one visitor never overlap, so all that do are other visitors'.
    return ordered.count_overlaps(items, ["itemid"], "start_ms", "end_ms", ["visitorid", "session_no"])


SHARED_ITEM_SESSIONS_SQL = """
WITH g AS (SELECT *, timestamp - lag(timestamp) OVER w > 1800000 AS new FROM visitor_events WINDOW w AS (PARTITION BY visitorid ORDER BY timestamp)),
n AS (SELECT *, 1 + sum(CASE WHEN new THEN 1 ELSE 0 END) OVER (PARTITION BY visitorid ORDER BY timestamp) AS session_no FROM g),
s AS (SELECT visitorid, session_no, min(timestamp) AS a, max(timestamp) AS b FROM n GROUP BY ALL),
i AS (SELECT DISTINCT visitorid, session_no, itemid, a, b FROM n JOIN s USING (visitorid, session_no) WHERE itemid IS NOT NULL)
SELECT i.*, count(o.itemid) FROM i LEFT JOIN i o ON o.itemid = i.itemid AND o.visitorid <> i.visitorid AND i.a <= o.b AND o.a <= i.b GROUP BY ALL
"""


def _day(time: str = "timestamp") -> Column:
    return F.date_from_unix_date(F.floor(F.col(time) / DAY_MS).cast("int"))


def daily_reach(events: DataFrame, path: str, visitor: str = "visitorid", time: str = "timestamp") -> DataFrame:
    """Write one mergeable sketch of the visitors of each UTC day to ``path`` and return them as ``day, sketch``."""
    return workspace.stored(events.groupBy(_day(time).alias("day")).agg(F.hll_sketch_agg(visitor, SKETCH_BITS).alias("sketch")), path)


def reach_of_ranges(daily: DataFrame) -> DataFrame:
    """``first_day, last_day, visitors``: the estimated number of distinct visitors of every range of days.

    Reads the daily sketches alone. For each first day the later ones are merged
    one after the other, so every range costs a single merge.
    """
    days = daily.select(F.collect_set("day")).scalar()
    ranges = daily.select("day", "sketch", F.explode(days).alias("first_day")).where("first_day <= day")
    so_far = Window.partitionBy("first_day").orderBy("day")
    merged = ranges.withColumn("merged", F.hll_union_agg("sketch").over(so_far))
    return merged.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate("merged").cast("double").alias("visitors"))


def visitor_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitors in every range of days, from stored daily summaries."""
    events = in_log(tables.visitor_events(spark, folder, ["visitorid", "timestamp"]))
    return reach_of_ranges(daily_reach(events, f"{workspace.run_folder(spark, 'visitor_reach')}/daily"))


VISITOR_REACH_SQL = """
WITH v AS (SELECT DISTINCT visitorid, CAST(make_timestamp(timestamp * 1000) AS DATE) AS day FROM visitor_events
           WHERE timestamp >= 1772409600000 AND timestamp < 1782777600000),
d AS (SELECT DISTINCT day FROM v)
SELECT a.day, b.day, (SELECT CAST(count(DISTINCT visitorid) AS DOUBLE) FROM v WHERE v.day BETWEEN a.day AND b.day) FROM d a JOIN d b ON a.day <= b.day
"""


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors by the week of their first visit, and the share that returns in each later week.

    Visitors are reduced to their weeks first. Weeks start on Monday, UTC.
    """
    events = in_log(tables.visitor_events(spark, folder, ["visitorid", "timestamp"]))
    visits = events.select("visitorid", F.trunc(_day(), "week").alias("week")).distinct()
    # A visitor has at most one row per week of the log.
    visits = visits.withColumn("first_week", F.min("week").over(Window.partitionBy("visitorid")))
    later = (F.datediff("week", "first_week") / 7).cast("int")
    path = f"{workspace.run_folder(spark, 'visitor_retention')}/returned"
    counts = workspace.stored(visits.groupBy("first_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("returned")), path)
    end = counts.select(F.max(F.date_add("first_week", F.col("weeks_later") * 7))).scalar()
    cohorts = counts.where("weeks_later = 0").select("first_week", F.col("returned").alias("cohort_size"))
    weeks = F.sequence(F.lit(0), (F.datediff(end, F.col("first_week")) / 7).cast("int"))
    grid = cohorts.select("first_week", F.explode(weeks).alias("weeks_later"), "cohort_size")
    filled = grid.join(counts, ["first_week", "weeks_later"], "left").withColumn("returned", F.coalesce("returned", F.lit(0).cast("long")))
    return filled.select("first_week", "weeks_later", "cohort_size", "returned", (F.col("returned") / F.col("cohort_size")).alias("share"))


VISITOR_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT visitorid, CAST(date_trunc('week', make_timestamp(timestamp * 1000)) AS DATE) AS week FROM visitor_events
           WHERE timestamp >= 1772409600000 AND timestamp < 1782777600000),
f AS (SELECT visitorid, min(week) AS first_week FROM v GROUP BY visitorid),
c AS (SELECT first_week, count(*) AS cohort_size, (SELECT max(week) FROM v) AS last_week FROM f GROUP BY first_week),
g AS (SELECT *, unnest(generate_series(0, (last_week - first_week) // 7)) AS later FROM c),
r AS (SELECT first_week, (week - first_week) // 7 AS later, count(*) AS returned FROM v JOIN f USING (visitorid) GROUP BY ALL)
SELECT first_week, CAST(later AS INTEGER), cohort_size, coalesce(returned, 0), coalesce(returned, 0) / cohort_size FROM g LEFT JOIN r USING (first_week, later)
"""


def conversion_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per view on each weekday, with a 95% interval found by drawing whole visitors anew."""
    events = in_log(tables.visitor_events(spark, folder, ["visitorid", "timestamp", "event"]))
    weekday = time_feature_columns("timestamp")["day_of_week"]
    kinds = {"view": "views", "transaction": "purchases"}
    counts = [F.count_if((weekday == day) & (F.col("event") == kind)).alias(f"{name}_{day}") for day in range(1, 8) for kind, name in kinds.items()]
    visitors = workspace.stored(events.groupBy("visitorid").agg(*counts), f"{workspace.run_folder(spark, 'conversion')}/visitors")
    intervals = resampling.ratio_intervals(visitors.drop("visitorid"), [(f"purchases_{day}", f"views_{day}") for day in range(1, 8)])
    totals = visitors.agg(*(F.sum(c).alias(c) for c in visitors.columns[1:]))
    days = totals.select(F.inline(F.array(*(F.struct(F.lit(day).alias("day_of_week"), F.col(f"views_{day}").alias("n_views"), F.col(f"purchases_{day}").alias("n_purchases")) for day in range(1, 8)))))
    rates = days.where("n_views > 0").withColumn("rate", F.col("n_purchases") / F.col("n_views"))
    return rates.join(intervals, F.col("ratio") == F.col("day_of_week") - 1).select(*rates.columns, "low", "high")
