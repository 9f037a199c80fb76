"""Feature preparation over the event log: time features, label indexes, per-visitor activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statframe.functions.calendar import epoch_to_timestamp_column, time_feature_columns
from statframe.operators.describe import q


def epoch_to_timestamp(df: DataFrame, col: str = "timestamp", unit: str = "ms", out: str = "event_time") -> DataFrame:
    """Every row plus ``out`` = 1970-01-01 UTC plus the epoch value in ``unit``.

    No row is dropped or repaired: a row carrying another unit keeps its
    literal reading.
    """
    return df.withColumn(out, epoch_to_timestamp_column(q(col), unit))


def time_features(df: DataFrame, col: str = "timestamp", unit: str = "ms") -> DataFrame:
    """Every row plus ``hour, day, month, day_of_week`` (Sunday 1) in UTC."""
    feats = time_feature_columns(col, unit)
    return df.select("*", *[c.alias(name) for name, c in feats.items()])


def time_profile(df: DataFrame, col: str = "timestamp", kind: str = "event", unit: str = "ms") -> DataFrame:
    """``kind, day_of_week, hour, n``: rows per event kind, weekday and hour that occur."""
    feats = time_feature_columns(col, unit)
    return df.groupBy(
        q(kind).alias(kind), feats["day_of_week"].alias("day_of_week"), feats["hour"].alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))


def index_labels(df: DataFrame, col: str = "event") -> DataFrame:
    """``col, n, label``: 0 for the most frequent value, ties by binary string order.

    NULL gets no index. The values are counted with a distributed
    aggregation; only the distinct values (the class dictionary, which any
    model must hold anyway) are ranked together.
    """
    counts = df.where(q(col).isNotNull()).groupBy(q(col).alias(col)).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), q(col).asc())
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("int"))


def activity_counts(df: DataFrame, user: str = "visitorid", kind: str = "event",
                    view: str = "view", purchase: str = "transaction") -> DataFrame:
    """``user, view_count, purchase_count``: rows whose kind is exactly ``view`` / ``purchase``.

    A heavy user (a crawler can make a tenth of all rows) is no problem:
    the counts are partial aggregates before the shuffle, so each task sends
    at most one row per user.
    """
    return df.groupBy(q(user).alias(user)).agg(
        F.count_if(q(kind) == F.lit(view)).alias("view_count"),
        F.count_if(q(kind) == F.lit(purchase)).alias("purchase_count"),
    )


def min_max_scale(df: DataFrame, cols: list[str], suffix: str = "_scaled") -> DataFrame:
    """Every row plus ``<c><suffix>`` = (c - min) / (max - min); 0 when max equals min.

    The bounds come from scalar subqueries that Spark merges into one
    aggregation and inlines as constants, so no join is needed.
    """
    out = df
    for c in cols:
        lo = df.select(F.min(q(c)).cast("double")).scalar()
        hi = df.select(F.max(q(c)).cast("double")).scalar()
        scaled = F.when(hi == lo, F.lit(0.0)).otherwise((q(c).cast("double") - lo) / (hi - lo))
        out = out.withColumn(f"{c}{suffix}", scaled)
    return out


def activity_features(df: DataFrame, user: str = "visitorid", kind: str = "event",
                      view: str = "view", purchase: str = "transaction") -> DataFrame:
    """``user, view_count, purchase_count, view_count_scaled, purchase_count_scaled``.

    Per-user counts of views and purchases, min-max scaled over all users:
    the input of customer clustering.
    """
    counts = activity_counts(df, user, kind, view, purchase)
    return min_max_scale(counts, ["view_count", "purchase_count"])


def visitor_summary(df: DataFrame, user: str = "visitorid") -> DataFrame:
    """Per visitor: all rows, rows per exact event kind, distinct items, first and last time."""
    return df.groupBy(q(user).alias(user)).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event") == "view").alias("n_view"),
        F.count_if(F.col("event") == "addtocart").alias("n_addtocart"),
        F.count_if(F.col("event") == "transaction").alias("n_transaction"),
        F.count_distinct("itemid").alias("n_items"),
        F.min("timestamp").cast("bigint").alias("first_ms"),
        F.max("timestamp").cast("bigint").alias("last_ms"),
    )


TASK_ROWS = 1_000_000
"""Sessions are formed by one task for each so many rows, so a longer log takes more tasks and not larger ones."""
MOST_ACTIVE = 1_000
"""So many visitors at most are counted as very active ones."""


def sessions(df: DataFrame, visitor: str = "visitorid", time: str = "timestamp", gap: int = 1_800_000) -> DataFrame:
    """``visitor, session_no, n_sessions, start_ms, end_ms, length_ms, n_events``: visits split where more than ``gap`` passes.

    Events are shuffled once, by visitor. Visitors with more than a quarter of a
    task's events, such as crawlers, would make that task a long one. Their
    events are first summed up over spans of ``gap``: events of one span are
    always in one session, so few rows are left however active a visitor is.
    Events without a visitor are treated in the same way.
    """
    log = df.agg(F.count(F.lit(1)).alias("n"), F.call_function("approx_top_k", q(visitor), F.lit(MOST_ACTIVE), F.lit(MOST_ACTIVE)).alias("top")).head()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, log["n"] // TASK_ROWS + 1)
    found = [x["item"] for x in log["top"] if x["item"] is not None and x["count"] > log["n"] / tasks / 4]
    active = q(visitor).isNull() | q(visitor).isin(found)
    rows = df.select(q(visitor).alias(visitor), q(time).alias("start_ms"))
    single = rows.where(~active).repartition(tasks, q(visitor)).select("*", F.col("start_ms").alias("end_ms"), F.lit(1).cast("long").alias("n_events"))
    spans = rows.where(active).groupBy(q(visitor), (F.col("start_ms") - F.pmod("start_ms", F.lit(max(gap, 1)))).alias("_span")).agg(
        F.min("start_ms").alias("start_ms"), F.max("start_ms").alias("end_ms"), F.count(F.lit(1)).alias("n_events")).drop("_span")
    return _joined(single, visitor, gap).union(_joined(spans, visitor, gap))


def _joined(parts: DataFrame, visitor: str, gap: int) -> DataFrame:
    """Sessions from parts of them that do not overlap. A session's end and events are read off where the next one starts."""
    whole = Window.partitionBy(q(visitor))
    order = whole.orderBy("start_ms")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(q(visitor), "start_ms", F.lag("end_ms").over(order).alias("_end_before"), F.sum("n_events").over(earlier).alias("_events_before"),
                         F.max("end_ms").over(whole).alias("_last_end"), F.sum("n_events").over(whole).alias("_events"))
    # Parts without a time come first and make up one session.
    starts = F.coalesce(F.col("start_ms") - F.col("_end_before") > gap, F.col("start_ms").isNotNull() | F.col("_events_before").isNull())
    end = F.when(F.lead("_events_before").over(order).isNull(), F.col("_last_end")).otherwise(F.lead("_end_before").over(order))
    events = F.coalesce(F.lead("_events_before").over(order), "_events") - F.coalesce("_events_before", F.lit(0))
    found = parts.where(starts).select(q(visitor), F.row_number().over(order).cast("long").alias("session_no"), F.count(F.lit(1)).over(whole).alias("n_sessions"),
                                       "start_ms", end.alias("end_ms"), events.alias("n_events"))
    return found.select(q(visitor), "session_no", "n_sessions", "start_ms", "end_ms", (F.col("end_ms") - F.col("start_ms")).alias("length_ms"), "n_events")
