"""Structured Streaming jobs over arriving event and measurement rows.

Every job keeps its progress and aggregation state in a checkpoint folder
and writes its results so that a restart replays at most the unfinished
micro-batch without duplicating anything:

* aggregate snapshots (running counts, moments) are rewritten whole after
  each batch from the checkpointed state;
* appended rows go to one folder per batch id, overwritten when a batch is
  replayed, or to Spark's exactly-once file sink;
* the keyed visitor table is upserted by appending each batch's new totals
  and reading the latest total per key; :func:`compact_upserts` writes
  snapshots so reads stay bounded on a stream that runs without end.

Sources are files: a table path is streamed file by file in modification
order (``max_files_per_trigger`` bounds a micro-batch). ``run`` drives a query
until all available input is processed; a long-running deployment would use
a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statframe.functions.calendar import epoch_to_timestamp_column
from statframe.functions.columns import clean_number
from statframe.operators import quality
from statframe.operators.describe import q


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (one file or a folder of files).

    The schema is taken from the existing files once, so the stream does
    not infer it per batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_exact_glob(path))


def _exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``, so the file source accepts a single file too.

    The file source wants a folder or a glob; bracketing the last character
    (``events.parque[t]``) is a glob that matches only that name, unlike a
    trailing ``*`` that would also pick up siblings such as ``events_old``.
    """
    path = path.rstrip("/")
    last = path[-1]
    if last in "[]{}*?\\":
        return path
    return f"{path[:-1]}[{last}]"


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(df: DataFrame, checkpoint: str, mode: str, batch: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- running aggregates


def snapshot_aggregate(agg: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` equal to the full current result of a streaming aggregation.

    The aggregation runs in complete mode, so each batch hands over the
    whole state (small: one row per group), which replaces the table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return _start(agg, checkpoint, "complete", write)


def running_event_counts(events: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Rows per event value (exactly as stored, NULL one value), rewritten after each batch."""
    agg = events.groupBy("event").agg(F.count(F.lit(1)).alias("n"))
    return snapshot_aggregate(agg, table, checkpoint)


def running_moments(rows: DataFrame, measures: Sequence[str], group: str, table: str, checkpoint: str) -> StreamingQuery:
    """Count, mean and population variance of each measure per group, rewritten after each batch.

    NULL and NaN values do not count; a group whose values are all missing
    keeps a row with n 0 and NULL moments. Spark keeps the mergeable moment
    buffers (n, mean, M2) in the checkpointed state, so the result equals the
    batch computation over all rows seen, whatever the batch sizes.
    """
    entries = [F.struct(F.lit(m).alias("column_name"), clean_number(q(m)).alias("value")) for m in measures]
    long = rows.select(q(group).alias(group), F.inline(F.array(*entries)))
    agg = long.groupBy(group, "column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance")
    )
    return snapshot_aggregate(agg, table, checkpoint)


def hourly_event_counts(events: DataFrame, table: str, checkpoint: str, time_col: str = "timestamp",
                        watermark: str | None = None) -> StreamingQuery:
    """Rows per (hour window of event time, event value), kept current after each batch.

    Without ``watermark`` (the default) late rows of any age are counted,
    including rows days late and rows whose epoch is in seconds (they land
    in 1970 windows); the state holds one counter per hour and event value,
    so it grows with the time span covered, not with the row count, and
    the full result replaces ``table`` after each batch.

    With ``watermark`` (for example ``"72 hours"``) rows later than that
    behind the latest event time seen are dropped, the state of closed
    hours is released, and each batch upserts only its changed windows
    under ``table/batch_id=<id>``; read the result with
    ``read_upserted(spark, table, ["window_start", "event"], ["n"])``. This
    is the form for a stream that runs without end.
    """
    event_time = epoch_to_timestamp_column(q(time_col), "ms")
    timed = events.withColumn("_event_time", event_time)
    if watermark:
        timed = timed.withWatermark("_event_time", watermark)
    # Grouping by the window struct keeps the watermark attached to the key,
    # which is what lets Spark drop too-late rows and release closed hours.
    agg = (
        timed.groupBy(F.window("_event_time", "1 hour").alias("window"), F.col("event"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), "event", "n")
    )
    if not watermark:
        return snapshot_aggregate(agg, table, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return _start(agg, checkpoint, "update", write)


# ---------------------------------------------------------------- keyed upsert


def upsert_visitor_activity(events: DataFrame, updates: str, checkpoint: str, user: str = "visitorid") -> StreamingQuery:
    """Upsert per-visitor view and purchase totals after each batch.

    The running totals live in the checkpointed state; update mode hands
    over the new totals of the visitors seen in the batch, which are
    appended under ``updates/batch_id=<id>`` (rewritten if the batch is
    replayed). :func:`read_upserted` resolves the latest total per visitor,
    so the table has exactly one row per visitor.
    """
    agg = events.groupBy(q(user).alias(user)).agg(
        F.count_if(F.col("event") == "view").alias("view_count"),
        F.count_if(F.col("event") == "transaction").alias("purchase_count"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    return _start(agg, checkpoint, "update", write)


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _published(snapshots: str) -> str:
    """The table of finished snapshots; a snapshot is entered after all of it is written."""
    return f"{snapshots.rstrip('/')}.published"


def _latest_snapshot(spark: SparkSession, snapshots: str) -> int | None:
    """The last batch covered by the newest snapshot, or None when there is none."""
    try:
        row = spark.read.parquet(_published(snapshots)).agg(F.max("through").alias("t")).first()
    except AnalysisException:
        return None
    return None if row["t"] is None else int(row["t"])


def _combined_log(spark: SparkSession, updates: str, keys: list[str], values: Sequence[str],
                  snapshots: str | None, upto: int | None = None) -> DataFrame:
    """Update rows (and the newest snapshot, as one more batch) with their batch ids."""
    log = spark.read.parquet(updates).select(*keys, *values, "batch_id")
    if upto is not None:
        log = log.where(F.col("batch_id") <= F.lit(upto))
    through = _latest_snapshot(spark, snapshots) if snapshots is not None else None
    if through is None:
        return log
    snap = spark.read.parquet(snapshots).where(F.col("through") == F.lit(through))
    snap = snap.select(*keys, *values, F.col("through").alias("batch_id"))
    return log.where(F.col("batch_id") > F.lit(through)).unionByName(snap)


def read_upserted(spark: SparkSession, updates: str, key: str | Sequence[str], values: Sequence[str],
                  snapshots: str | None = None) -> DataFrame:
    """The keyed table: for each key, the values from its latest batch.

    With ``snapshots`` (written by :func:`compact_upserts`) the newest
    snapshot is read with only the update batches after it; both filters are
    on partition columns, so older folders are pruned before reading.
    """
    keys = _keys(key)
    log = _combined_log(spark, updates, keys, values, snapshots)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def compact_upserts(spark: SparkSession, updates: str, snapshots: str, key: str | Sequence[str],
                    values: Sequence[str]) -> int:
    """Write the keyed table as it stands as a new snapshot; return the last batch it covers.

    Each snapshot goes to its own ``through=<batch>`` folder and is published
    when it is complete: a stopped compaction leaves the previous snapshot in
    force, readers never see a half-written one, and nothing is deleted.
    """
    keys = _keys(key)
    last = spark.read.parquet(updates).agg(F.max("batch_id").alias("t")).first()["t"]
    if last is None:
        raise ValueError(f"no update batches under {updates}")
    log = _combined_log(spark, updates, keys, values, snapshots, upto=int(last))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    table = latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])
    table.write.mode("overwrite").parquet(f"{snapshots}/through={int(last)}")
    spark.range(1).select(F.lit(int(last)).alias("through")).write.mode("append").parquet(_published(snapshots))
    return int(last)


# ---------------------------------------------------------------- append-only outputs


def quarantine_stream(events: DataFrame, clean: str, quarantine: str, checkpoint: str, rules=None) -> StreamingQuery:
    """Append passing rows to ``clean`` and failing rows with their reason to ``quarantine``.

    Each batch writes to ``batch_id=<id>`` folders of both tables, so a
    replayed batch replaces its own output and nothing is duplicated.
    """
    rules = rules or quality.event_rules()
    tagged = quality.with_reason(events, rules)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{clean}/batch_id={batch_id}"
        )
        batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    return _start(tagged, checkpoint, "append", write)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended by :func:`quarantine_stream` to one of its tables."""
    return spark.read.parquet(path).drop("batch_id")


def score_stream(events: DataFrame, model_path: str, out: str, checkpoint: str, keep: Sequence[str]) -> StreamingQuery:
    """Score arriving rows with a saved pipeline, loaded once, into an exactly-once file sink.

    The pipeline must start from raw rows and end with ``predicted_event``,
    as saved by the event classifiers. Rows without an item are skipped.
    """
    model = PipelineModel.load(model_path)
    scored = model.transform(events.where(F.col("itemid").isNotNull()))
    out_df = scored.select(*[q(k) for k in keep], F.col("predicted_event").alias("prediction"))
    return (
        out_df.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- carts and their purchases


def follow_carts(events: DataFrame, updates: str, reports: str, checkpoint: str, patience: int = 86_400_000) -> StreamingQuery:
    """Match carts with purchases as both arrive, and report each cart left alone for ``patience`` ms once.

    Takes the columns visitorid, itemid, timestamp and event. The moments at
    which a visitor put an item in the cart or bought it are the checkpointed
    state, together with the latest time of all rows, so rows count however late
    they arrive. After each batch the pairs it touched are appended under
    ``updates/batch_id=<id>``, and carts newly found to be left under
    ``reports/batch_id=<id>``; a replayed batch replaces both. Read the
    corrected outcomes with :func:`cart_outcomes`.
    """
    time = F.col("timestamp")
    entry = lambda of, cart, bought, clock: F.struct(
        *(F.when(of, F.col(c)).alias(c) for c in ("visitorid", "itemid")), cart.alias("cart"), bought.alias("bought"), clock.alias("clock"))
    never = F.lit(None).cast("bigint")
    pair = entry(F.lit(True), F.when(F.col("event") == "addtocart", time), F.when(F.col("event") == "transaction", time), never)
    # One more row, of no visitor, carries the latest time seen.
    clock = entry(F.lit(False), never, never, time)
    rows = events.select(F.inline(F.when(F.col("event").isin("addtocart", "transaction"), F.array(pair, clock)).otherwise(F.array(clock))))
    state = rows.groupBy("visitorid", "itemid").agg(F.collect_set("cart").alias("carts"), F.collect_set("bought").alias("purchases"), F.max("clock").alias("clock"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")
        left = cart_outcomes(spark, updates, patience).where("left_alone").select("visitorid", "itemid", "cart_ms")
        if batch_id:
            reported = spark.read.parquet(reports).where(F.col("batch_id") < batch_id)
            left = left.join(reported, ["visitorid", "itemid", "cart_ms"], "left_anti")
        left.write.mode("overwrite").parquet(f"{reports}/batch_id={batch_id}")

    return _start(state, checkpoint, "update", write)


def cart_outcomes(spark: SparkSession, updates: str, patience: int = 86_400_000) -> DataFrame:
    """``visitorid, itemid, cart_ms, bought_ms, left_alone`` of every cart that :func:`follow_carts` has seen so far.

    bought_ms is the first purchase from then on, NULL if there is none. A cart
    is left alone if more than ``patience`` passed without one.
    """
    table = read_upserted(spark, updates, ["visitorid", "itemid"], ["carts", "purchases", "clock"])
    now = table.where("visitorid is null").select(F.max("clock")).scalar()
    carts = table.where("visitorid is not null").select("visitorid", "itemid", "purchases", F.explode("carts").alias("cart_ms"))
    found = carts.withColumn("bought_ms", F.array_min(F.filter("purchases", lambda p: p >= F.col("cart_ms")))).drop("purchases")
    late = F.coalesce(F.col("bought_ms") - F.col("cart_ms") > patience, F.lit(True))
    return found.withColumn("left_alone", late & (now - F.col("cart_ms") > patience))
