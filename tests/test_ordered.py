"""Ordered scans, overlaps and resampling against plain loops over made-up rows."""

import random

import numpy as np
import pytest

from helpers import assert_rows_equal, rows
from statframe.operators import ordered, resampling
from statframe.sources import workspace


@pytest.mark.parametrize("parts", [1, 2, 9])
def test_running_values_over_ranges(spark, parts):
    rng = random.Random(parts)
    made = [(i, rng.choice([None, *range(5)]), rng.choice([None, 0.5, -2.0]), rng.choice([None, None, f"v{i}"])) for i in range(500)]
    table = spark.createDataFrame(rng.sample(made, len(made)), "id int, n int, x double, word string").repartition(parts)
    found = ordered.running(table, ["id"], sums={"total": "n", "sum": "x"}, latest={"last": "word"})
    total, amount, last, want = 0, 0.0, None, []
    for i, n, x, word in made:
        total, amount, last = total + (n or 0), amount + (x or 0.0), word or last
        want.append((i, n, x, word, total, amount, last))
    assert_rows_equal(rows(found), want)
    assert [t for _, t in found.dtypes] == ["int", "int", "double", "string", "bigint", "double", "string"]


def test_running_values_of_an_empty_table(spark):
    assert ordered.running(spark.createDataFrame([], "id int, n int"), ["id"], sums={"total": "n"}).collect() == []


@pytest.mark.parametrize("at_once", [False, True])
def test_as_of_join_matches_a_plain_search(spark, at_once):
    rng = random.Random(1)
    some = lambda n, keys: [(rng.choice(keys), rng.choice([None, *range(40)]), rng.randrange(9)) for _ in range(n)]
    # Key 1 holds most rows of both sides; values and row numbers share their name.
    left, right = some(300, [1, 1, 1, 2, None]), some(200, [1, 1, 1, 2, 3, None])
    found = ordered.as_of_join(spark.createDataFrame(left, "k int, t int, n int"), spark.createDataFrame(right, "k int, t int, v int"), ["k"], "t", ["v"], at_once)
    want = []
    for k, t, n in left:
        seen = [(u, v) for key, u, v in right if None not in (k, t, u) and key == k and (u < t or at_once and u == t)]
        want.append((k, t, n, max(seen)[1] if seen else None))
    assert_rows_equal(rows(found), want)


def test_as_of_join_stores_only_the_rows_it_returns(spark, monkeypatch):
    held, stored = [], workspace.stored
    monkeypatch.setattr(workspace, "stored", lambda df, path: held.append(stored(df, path)) or held[-1])
    left, right = spark.range(5).selectExpr("1 as k", "id * 100 as t"), spark.range(500).selectExpr("1 as k", "id as t", "id as v")
    assert sorted(r.v for r in ordered.as_of_join(left, right, ["k"], "t", ["v"], at_once=True).collect()) == [0, 100, 200, 300, 400]
    assert held[0].where("not _last").count() == 5


@pytest.mark.parametrize("at_once", [False, True])
def test_as_of_join_with_periods_matches_a_plain_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(ordered, "running", None)  # No ordered scan is needed.
    rng = random.Random(5)
    right = [(k, 10 * i, 10 * i + rng.randrange(10), i) for k in [1, 2, None] for i in range(30) if rng.random() < 0.7] + [(1, None, None, 99), (3, -50, 400, 7)]
    left = [(rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([None, *range(-20, 320)]), rng.randrange(3)) for _ in range(500)]
    found = ordered.as_of_join(spark.createDataFrame(left, "k int, t int, n int"), spark.createDataFrame(right, "k int, t int, last int, n int"),
                               ["k"], "t", ["last", "n"], at_once, until="last", slot=7)
    want = []
    for k, t, n in left:
        seen = [(last, m) for key, since, last, m in right if None not in (k, t, since) and key == k and (since < t or at_once and since == t) and t <= last]
        want.append((k, t, n, *(seen[0] if seen else (None, None))))
    assert_rows_equal(rows(found), want)


def test_overlaps_match_a_nested_loop(spark):
    rng = random.Random(3)
    made = [(i, rng.choice(["busy", "busy", "quiet"]), start, start + rng.randrange(6)) for i in range(250) for start in [rng.randrange(300)]]
    found = ordered.count_overlaps(spark.createDataFrame(made, "id int, item string, a int, b int"), ["item"], "a", "b", ["id"])
    want = [(*x, sum(y[1] == x[1] and y[0] != x[0] and x[2] <= y[3] and y[2] <= x[3] for y in made)) for x in made]
    assert_rows_equal(rows(found), want)


def test_intervals_cover_a_known_ratio_at_the_stated_rate(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PATTERNS", 100)
    rng, pairs, units = np.random.default_rng(5), 80, 400
    under = rng.poisson(3, (units, pairs)) + 1
    # Each unit has its own share of successes, 0.3 on average, so its events depend on each other.
    over = rng.binomial(under, rng.choice([0.1, 0.5], (units, pairs)))
    columns = [f"{kind}{k}" for kind in ("over", "under") for k in range(pairs)]
    table = spark.createDataFrame([[int(x) for x in (*o, *u)] for o, u in zip(over, under)], ", ".join(f"{c} long" for c in columns))
    bounds = resampling.ratio_intervals(table, [(f"over{k}", f"under{k}") for k in range(pairs)], resamples=500).collect()
    assert len(bounds) == pairs and 0.87 <= np.mean([r.low <= 0.3 <= r.high for r in bounds]) <= 1


def test_intervals_equal_a_plain_resampling(spark):
    rng = np.random.default_rng(2)
    made = np.stack([rng.integers(0, 3, 200), rng.integers(0, 5, 200)], 1)
    table = spark.createDataFrame(made.tolist(), "bought long, seen long").repartition(3)
    first, again = (resampling.ratio_intervals(table, [("bought", "seen"), ("seen", "seen")]).orderBy("ratio").collect() for _ in range(2))
    drawn = made[rng.integers(0, 200, (20_000, 200))].sum(1)
    low, high = np.quantile(drawn[:, 0] / drawn[:, 1], [0.025, 0.975])
    assert first == again and first[0].low == pytest.approx(low, rel=0.02) and first[0].high == pytest.approx(high, rel=0.02)
    assert tuple(first[1]) == (1, 1.0, 1.0)
    assert resampling.ratio_intervals(table.limit(0), [("bought", "seen")]).collect() == []
