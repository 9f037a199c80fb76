import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_equal
from statframe.operators import events, metrics, quality, rows


def test_keyed_split_is_disjoint_repeatable_and_partition_free(spark):
    df = spark.range(20000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    copies = df.unionAll(df.limit(100))
    a = {(r["k"], r["split"]) for r in rows.keyed_split(copies, "k", 0.8, 42).collect()}
    b = {(r["k"], r["split"]) for r in rows.keyed_split(copies.repartition(13), "k", 0.8, 42).collect()}
    assert a == b
    sides = {}
    for k, s in a:
        sides.setdefault(k, set()).add(s)
    assert all(len(s) == 1 for s in sides.values())
    share = sum(1 for s in sides.values() if "train" in s) / len(sides)
    assert abs(share - 0.8) < 0.02
    other = {(r["k"], r["split"]) for r in rows.keyed_split(df, "k", 0.8, 7).collect()}
    assert other != a


def test_keyed_sample(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    assert rows.keyed_sample(df, "k", 1.0).count() == 5000
    s1 = sorted(r["k"] for r in rows.keyed_sample(df, "k", 0.6, 24).collect())
    s2 = sorted(r["k"] for r in rows.keyed_sample(df.repartition(5), "k", 0.6, 24).collect())
    assert s1 == s2 and abs(len(s1) / 5000 - 0.6) < 0.03


def test_md5_bucket_matches_the_documented_rule(spark):
    import hashlib

    df = spark.createDataFrame([(k,) for k in [1, 42, 140000000001]], "k long")
    got = {r["k"]: r["split"] for r in rows.keyed_split(df, "k", 0.8, 1234).collect()}
    for k, side in got.items():
        bucket = int(hashlib.md5(f"1234:{k}".encode()).hexdigest()[:8], 16)
        assert side == ("train" if bucket < 0.8 * 2**32 else "test")


def test_filter_project_preview(spark):
    df = spark.createDataFrame([(3, "a"), (1, "A"), (2, "a "), (4, None), (5, "a")], "id long, s string")
    assert sorted(r["id"] for r in rows.filter_equals(df, "s", "a").collect()) == [3, 5]
    assert rows.project(df, {"Key": "id"}).columns == ["Key"]
    assert [r["id"] for r in rows.preview(df, 2, ["id"]).collect()] == [1, 2]


def test_time_features_known_answer(spark):
    df = spark.createDataFrame([(1700000000123,), (1700000000,)], "timestamp long")
    out = events.time_features(events.epoch_to_timestamp(df), "timestamp").orderBy(F.desc("timestamp")).collect()
    first = out[0]
    assert first["event_time"] == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    assert (first["hour"], first["day"], first["month"], first["day_of_week"]) == (22, 14, 11, 3)
    # Epoch seconds read as milliseconds land in January 1970.
    assert (out[1]["month"], out[1]["day"]) == (1, 20)


def test_time_features_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([(1700000000123,)], "timestamp long")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = events.time_features(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r["hour"], r["day"], r["day_of_week"]) == (22, 14, 3)


def test_index_labels_by_frequency_then_name(spark):
    df = spark.createDataFrame([(e,) for e in ["c", "b", "b", "a", "a", "d", None]], "event string")
    got = {r["event"]: r["label"] for r in events.index_labels(df).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3}


def test_activity_features(spark):
    rows_ = [(1, "view")] * 4 + [(1, "transaction")] + [(2, "view "), (2, "View"), (3, None), (3, "view"), (3, "view")]
    df = spark.createDataFrame(rows_, "visitorid long, event string")
    got = {r["visitorid"]: r for r in events.activity_features(df).collect()}
    assert (got[1]["view_count"], got[1]["purchase_count"], got[1]["view_count_scaled"]) == (4, 1, 1.0)
    assert (got[2]["view_count"], got[2]["view_count_scaled"]) == (0, 0.0)
    assert got[3]["view_count_scaled"] == pytest.approx(0.5)
    assert got[3]["purchase_count_scaled"] == 0.0


def test_quarantine_reasons_in_order(spark):
    df = spark.createDataFrame(
        [
            (1, None, 1.0, 1.0, 1.0, "bad"),
            (2, -1.0, 1.0, 1.0, 1.0, "bad"),
            (3, 1.0, 1.0, 1.0, 1.0, "Velloria-alba "),
            (4, 50.0, 1.0, 1.0, 1.0, "Velloria-alba"),
        ],
        "id long, a double, b double, c double, d double, s string",
    )
    got = {r["id"]: r["reason"] for r in quality.quarantine(df, quality.measurement_rules(["a", "b", "c", "d"], "s")).collect()}
    assert got == {1: "missing_value", 2: "bad_value", 3: "bad_label"}


def scored(spark):
    return spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (2.0, 0.0), (0.0, 1.0)], "prediction double, label double")


def test_accuracy_confusion_and_class_metrics(spark):
    s = scored(spark)
    acc = metrics.accuracy(s).first()
    assert (acc["n"], acc["accuracy"]) == (4, 0.5)
    cm = {(r["label"], r["prediction"]): r["n"] for r in metrics.confusion_matrix(s).collect()}
    assert len(cm) == 9 and sum(cm.values()) == 4 and cm[(1.0, 2.0)] == 0
    m = {r["label"]: r for r in metrics.class_metrics(s).collect()}
    assert m[0.0]["precision"] == pytest.approx(2 / 3) and m[0.0]["recall"] == pytest.approx(2 / 3)
    assert m[0.0]["f1"] == pytest.approx(2 / 3)
    assert m[1.0]["support"] == 1 and m[1.0]["recall"] == 0.0 and m[2.0]["support"] == 0 and m[2.0]["precision"] == 0.0


def test_accuracy_of_empty_table_is_null(spark):
    empty = scored(spark).where(F.lit(False))
    r = metrics.accuracy(empty).first()
    assert r["n"] == 0 and r["accuracy"] is None


def test_canonical_label_folds_case_accents_and_blanks(spark):
    # Made-up spellings of the labels, plus free text and NULL.
    spellings = ["Velloria-alba", "VELLORIA ALBA", " velloria-albá ", "Velloria-caerulea\t", "Velloria-cærulea",
                 "Velloria  rubra", "velloria--rubra", "Velloria-albas", "collector notes pending", None]
    df = spark.createDataFrame([(s,) for s in spellings], "species string")
    got = [r["c"] for r in df.select(quality.canonical_label(F.col("species"), quality.SPECIES_LABELS).alias("c")).collect()]
    assert got == ["Velloria-alba", "Velloria-alba", "Velloria-alba", "Velloria-caerulea", "Velloria-caerulea",
                   "Velloria-rubra", "Velloria-rubra", None, None, None]


def test_sessions_end_after_a_long_pause(spark):
    minute = 60_000
    times = [(1, 0), (1, 30 * minute), (1, 60 * minute + 1), (1, 60 * minute + 1), (1, 359 * minute), (1, 361 * minute), (2, 5)]
    found = events.sessions(spark.createDataFrame(times, "visitorid long, timestamp long")).orderBy("visitorid", "session_no").collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 0, 30 * minute, 30 * minute, 2), (1, 2, 3, 60 * minute + 1, 60 * minute + 1, 0, 2),
                                         (1, 3, 3, 359 * minute, 361 * minute, 2 * minute, 2), (2, 1, 1, 5, 5, 0, 1)]


def test_sessions_match_a_plain_loop_for_active_and_unknown_visitors(spark):
    rng, minute = random.Random(4), 60_000
    # Visitor 1 and the events without a visitor each make up a third of the log. Some events come twice, some have no time.
    times = [30 * minute * rng.randrange(300) + rng.choice([-1, 0, 1]) for _ in range(200)] + [None]
    made = [(rng.choice([1, None, rng.randrange(2, 40)]), rng.choice(times)) for _ in range(2000)]
    want = []
    for visitor in {v for v, _ in made}:
        found = [[]]
        for t in sorted((t for v, t in made if v == visitor), key=lambda t: (t is not None, t)):
            if found[-1] and found[-1][-1] != t and (found[-1][-1] is None or t - found[-1][-1] > 30 * minute):
                found.append([])
            found[-1].append(t)
        want += [(visitor, k, len(found), x[0], x[-1], None if x[0] is None else x[-1] - x[0], len(x)) for k, x in enumerate(found, 1)]
    found = events.sessions(spark.createDataFrame(made, "visitorid long, timestamp long"))
    assert_rows_equal(found.collect(), want)
    assert events.sessions(spark.createDataFrame([], "visitorid long, timestamp long")).collect() == []


def test_sessions_shuffle_each_event_once(spark):
    # One visitor has a third of all events.
    log = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) as visitorid", "id * 1000000 as timestamp")
    plan = events.sessions(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1


def test_a_longer_log_takes_more_tasks_for_its_sessions(spark, monkeypatch):
    monkeypatch.setattr(events, "TASK_ROWS", 50)
    log = spark.range(3000).selectExpr("id % 300 as visitorid", "id * 1000000 as timestamp")
    found = events.sessions(log)
    assert found.rdd.getNumPartitions() > 3000 // 50
    assert found.count() == 3000 and found.where("n_sessions != 10 or n_events != 1").isEmpty()
