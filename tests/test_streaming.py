import pytest
from pyspark.sql import functions as F

from statframe.operators import quality
from statframe.streaming import jobs

EVENT_SCHEMA = "timestamp long, visitorid long, event string, itemid long, transactionid long"

# Made-up events: a late row, an epoch-seconds row, a NULL event, copies.
BATCH_1 = [
    (1772416800000, 1, "view", 10, None),
    (1772416800000, 1, "view", 10, None),
    (1772420400000, 2, "transaction", 11, 5),
    (1772420400000, 2, "transaction", None, None),
]
BATCH_2 = [
    (1772150400000, 1, "View", 12, None),
    (1772416800, 3, "view", 13, None),
    (1772424000000, 3, None, 14, None),
    (1772424000000, 2, "addtocart", 11, None),
]


def write_batches(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def all_rows():
    return BATCH_1 + BATCH_2


def test_running_counts_with_restart(spark, scratch):
    src = f"{scratch}/events"
    write_batches(spark, src, [BATCH_1])
    stream = lambda: jobs.file_stream(spark, src, max_files_per_trigger=1)
    jobs.run(jobs.running_event_counts(stream(), f"{scratch}/counts", f"{scratch}/ck"))
    write_batches(spark, src, [BATCH_2])
    # A second start resumes from the checkpoint: the first file is not counted again.
    jobs.run(jobs.running_event_counts(stream(), f"{scratch}/counts", f"{scratch}/ck"))
    got = {r["event"]: r["n"] for r in spark.read.parquet(f"{scratch}/counts").collect()}
    expected = {}
    for r in all_rows():
        expected[r[2]] = expected.get(r[2], 0) + 1
    assert got == expected


def test_upsert_hourly_and_quarantine_match_batch(spark, scratch):
    src = f"{scratch}/events"
    write_batches(spark, src, [BATCH_1, BATCH_2])
    stream = lambda: jobs.file_stream(spark, src, max_files_per_trigger=1)
    jobs.run(jobs.upsert_visitor_activity(stream(), f"{scratch}/updates", f"{scratch}/ck1"))
    table = {r["visitorid"]: (r["view_count"], r["purchase_count"]) for r in jobs.read_upserted(spark, f"{scratch}/updates", "visitorid", ["view_count", "purchase_count"]).collect()}
    assert table == {1: (2, 0), 2: (0, 2), 3: (1, 0)}

    jobs.run(jobs.hourly_event_counts(stream(), f"{scratch}/hourly", f"{scratch}/ck2"))
    hourly = spark.read.parquet(f"{scratch}/hourly")
    assert hourly.agg(F.sum("n")).first()[0] == len(all_rows())
    assert hourly.where(F.year("window_start") == 1970).count() == 1

    jobs.run(jobs.quarantine_stream(stream(), f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/ck3"))
    bad = jobs.read_appended(spark, f"{scratch}/bad")
    clean = jobs.read_appended(spark, f"{scratch}/clean")
    expected = quality.quarantine(spark.createDataFrame(all_rows(), EVENT_SCHEMA), quality.event_rules())
    assert sorted(map(tuple, bad.select(*expected.columns).collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert bad.count() + clean.count() == len(all_rows())


def test_running_moments_equal_batch(spark, scratch):
    rows = [("a", 1.0), ("a", 3.0), ("a", None), (None, 2.0), ("b", float("nan"))]
    src = f"{scratch}/m"
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, "species string, x double").coalesce(1).write.mode("append").parquet(src)
    stream = jobs.file_stream(spark, src, max_files_per_trigger=1)
    jobs.run(jobs.running_moments(stream, ["x"], "species", f"{scratch}/out", f"{scratch}/ck"))
    got = {r["species"]: (r["n"], r["mean"], r["variance"]) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got["a"] == (2, 2.0, pytest.approx(1.0))
    assert got[None] == (1, 2.0, 0.0)
    assert got["b"] == (0, None, None)


def test_upsert_survives_a_restart(spark, scratch):
    src = f"{scratch}/events"
    write_batches(spark, src, [BATCH_1])
    jobs.run(jobs.upsert_visitor_activity(jobs.file_stream(spark, src, 1), f"{scratch}/updates", f"{scratch}/ck"))
    write_batches(spark, src, [BATCH_2])
    # Started again on the same checkpoint: only the new file is read, totals keep counting.
    jobs.run(jobs.upsert_visitor_activity(jobs.file_stream(spark, src, 1), f"{scratch}/updates", f"{scratch}/ck"))
    table = jobs.read_upserted(spark, f"{scratch}/updates", "visitorid", ["view_count", "purchase_count"])
    got = {r["visitorid"]: (r["view_count"], r["purchase_count"]) for r in table.collect()}
    assert got == {1: (2, 0), 2: (0, 2), 3: (1, 0)}


def test_hourly_counts_with_a_watermark_drop_only_too_late_rows(spark, scratch):
    src = f"{scratch}/events"
    for batch in (BATCH_1, BATCH_2):
        write_batches(spark, src, [batch])
        stream = jobs.file_stream(spark, src, 1)
        jobs.run(jobs.hourly_event_counts(stream, f"{scratch}/hourly", f"{scratch}/ck", watermark="72 hours"))
    got = jobs.read_upserted(spark, f"{scratch}/hourly", ["window_start", "event"], ["n"])
    # After the first file the watermark is its latest time minus 72 hours. In the
    # second file the row 75 hours late and the epoch-seconds row (1970) fall
    # behind it and are dropped; the rows on time are counted.
    assert got.agg(F.sum("n")).first()[0] == len(all_rows()) - 2
    assert got.where(F.year("window_start") == 1970).count() == 0


def test_compacted_upserts_read_the_same_table(spark, scratch):
    src = f"{scratch}/events"
    write_batches(spark, src, [BATCH_1])
    jobs.run(jobs.upsert_visitor_activity(jobs.file_stream(spark, src, 1), f"{scratch}/updates", f"{scratch}/ck"))
    through = jobs.compact_upserts(spark, f"{scratch}/updates", f"{scratch}/snapshots", "visitorid", ["view_count", "purchase_count"])
    write_batches(spark, src, [BATCH_2])
    jobs.run(jobs.upsert_visitor_activity(jobs.file_stream(spark, src, 1), f"{scratch}/updates", f"{scratch}/ck"))
    values = ["view_count", "purchase_count"]
    plain = jobs.read_upserted(spark, f"{scratch}/updates", "visitorid", values)
    compacted = jobs.read_upserted(spark, f"{scratch}/updates", "visitorid", values, f"{scratch}/snapshots")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, compacted.collect()))
    assert {r["visitorid"]: (r["view_count"], r["purchase_count"]) for r in compacted.collect()} == {1: (2, 0), 2: (0, 2), 3: (1, 0)}
    assert jobs.compact_upserts(spark, f"{scratch}/updates", f"{scratch}/snapshots", "visitorid", values) > through


def test_file_stream_reads_only_the_named_folder(spark, scratch):
    write_batches(spark, f"{scratch}/events", [BATCH_1])
    write_batches(spark, f"{scratch}/events_old", [BATCH_2])
    jobs.run(jobs.running_event_counts(jobs.file_stream(spark, f"{scratch}/events"), f"{scratch}/counts", f"{scratch}/ck"))
    assert spark.read.parquet(f"{scratch}/counts").agg(F.sum("n")).first()[0] == len(BATCH_1)


def test_unfinished_snapshot_is_ignored(spark, scratch):
    for batch, rows in enumerate([[(1, 5)], [(2, 6)]]):
        spark.createDataFrame(rows, "k long, n long").write.parquet(f"{scratch}/updates/batch_id={batch}")
    spark.createDataFrame([(1, 5)], "k long, n long").write.parquet(f"{scratch}/snapshots/through=1")
    found = jobs.read_upserted(spark, f"{scratch}/updates", "k", ["n"], f"{scratch}/snapshots").collect()
    assert sorted(map(tuple, found)) == [(1, 5), (2, 6)]


def test_carts_and_purchases_meet_in_any_order(spark, scratch):
    day = 86_400_000
    # Made-up carts: 1 is bought late, 2 never, 3 in time but reported late, 4 stands too short to tell.
    batches = [
        [(0, 1, "addtocart", 7), (0, 2, "addtocart", 7), (5, 2, "addtocart", 7), (5, 2, "addtocart", 7), (0, 3, "addtocart", 8)],
        [(2 * day, 9, "view", 7)],
        [(day + 1, 1, "transaction", 7), (9, 3, "transaction", 8), (2 * day, 4, "addtocart", 7), (2 * day, 2, None, 7)],
        [(2 * day + 5, 2, "transaction", 8)],
    ]
    src = f"{scratch}/events"
    for batch in batches:
        write_batches(spark, src, [[(t, v, event, item, None) for t, v, event, item in batch]])
        # Started again each time, on the same checkpoint.
        jobs.run(jobs.follow_carts(jobs.file_stream(spark, src, 1), f"{scratch}/updates", f"{scratch}/reports", f"{scratch}/ck"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.cart_outcomes(spark, f"{scratch}/updates").collect()}
    assert got == {(1, 7, 0): (day + 1, True), (2, 7, 0): (None, True), (2, 7, 5): (None, True), (3, 8, 0): (9, False), (4, 7, 2 * day): (None, False)}
    reported = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/reports").select("visitorid", "itemid", "cart_ms", "batch_id").collect())
    assert reported == [(1, 7, 0, 1), (2, 7, 0, 1), (2, 7, 5, 1), (3, 8, 0, 1)]
