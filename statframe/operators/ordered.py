"""Scans along one order of a whole table: running totals, as-of joins and overlap counts.

A scan has two levels. Rows are dealt to tasks by ranges of the order, each task
adds up its own range, and what all earlier ranges hold is added afterwards. So
neither the table nor one busy key has to fit in one task, and rows are shuffled
once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.operators.describe import q
from statframe.sources import workspace


def running(df: DataFrame, order: Sequence[str | Column], sums: Mapping[str, str | Column] | None = None, latest: Mapping[str, str | Column] | None = None,
            columns: Sequence[str] | None = None, where: Column | None = None) -> DataFrame:
    """Every row plus, for the rows up to and including it, totals and latest values.

    ``order`` lists the sort columns; rows that tie in all of them go to one task
    and are taken in any order, so it should tell rows apart. ``sums`` and
    ``latest`` map new column names to values of each row: whole numbers add up to a
    bigint and others to a double, NULL adding nothing, and the latest value is the
    last one that is not NULL. All rows count, but only those that meet ``where``
    are returned, with ``columns`` of ``df`` (all, if not given). They are stored in
    the shared folder with the totals of their range, and the totals of all ranges
    are joined to them.
    """
    sums, latest, columns = dict(sums or {}), dict(latest or {}), list(df.columns if columns is None else columns)
    value = lambda c: q(c) if isinstance(c, str) else c
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        *(q(c) for c in columns), *(value(c).alias(f"_of_{new}") for new, c in (sums | latest).items()), *([] if where is None else [where.alias("_wanted")]))
    kinds = {c: ordered.schema[c].dataType for c in ordered.columns}
    whole = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    added = {new: T.LongType() if isinstance(kinds[f"_of_{new}"], whole) else T.DoubleType() for new in sums}
    added |= {new: kinds[f"_of_{new}"] for new in latest}
    schema = T.StructType([T.StructField(c, k) for c, k in {**{c: kinds[c] for c in columns}, **added, "_range": T.IntegerType(), "_last": T.BooleanType()}.items()])
    ranges = ordered.mapInArrow(_scan(columns, list(sums), list(latest), where is not None), schema)
    held = workspace.stored(ranges, workspace.run_folder(df.sparkSession, "ordered"))
    # One row per range is left to add up.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = held.where("_last").select("_range", *(F.sum(q(c)).over(earlier).alias(f"_before_{c}") for c in sums),
                                        *(F.last(q(c), ignorenulls=True).over(earlier).alias(f"_before_{c}") for c in latest))
    joined = held.where("not _last").join(F.broadcast(before), "_range")
    return joined.select(*(q(c) for c in columns), *((q(c) + F.coalesce(q(f"_before_{c}"), F.lit(0))).alias(c) for c in sums),
                         *(F.coalesce(q(c), q(f"_before_{c}")).alias(c) for c in latest))


def _scan(columns: Sequence[str], sums: Sequence[str], latest: Sequence[str], chosen: bool):
    """Running values within one sorted range, followed by a row that holds the range's last ones."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ends, rows = TaskContext.get().partitionId(), {}, None
        names = [*columns, *sums, *latest, "_range", "_last"]
        for rows in batches:
            if not rows.num_rows:
                continue
            size, added = rows.num_rows, []
            for new in sums:
                value = rows.column(f"_of_{new}")
                kind = np.int64 if pa.types.is_integer(value.type) else np.float64
                total = np.cumsum(value.fill_null(0).to_numpy(zero_copy_only=False).astype(kind)) + ends.get(new, kind(0))
                ends[new] = total[-1]
                added.append(pa.array(total))
            for new in latest:
                value = rows.column(f"_of_{new}")
                value = pa.concat_arrays([ends.get(new, pa.nulls(1, value.type)), value])
                at = np.where(value.is_valid().to_numpy(zero_copy_only=False), np.arange(size + 1), 0)
                value = value.take(pa.array(np.maximum.accumulate(at)))
                ends[new] = value.slice(size)
                added.append(value.slice(1))
            found = pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), *added, pa.array(np.full(size, part, np.int32)), pa.array(np.zeros(size, bool))], names=names)
            yield found.filter(rows.column("_wanted")) if chosen else found
        if ends:
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, rows.column(c).type) for c in columns), *(pa.array([ends[c]]) for c in sums),
                                              *(ends[c] for c in latest), pa.array([part], pa.int32()), pa.array([True])], names=names)

    return scan


def as_of_join(left: DataFrame, right: DataFrame, by: Sequence[str], time: str, values: Sequence[str], at_once: bool = False,
               until: str | None = None, slot: int = 1) -> DataFrame:
    """Every row of ``left`` plus ``values`` of the latest row of ``right`` with the same ``by`` and an earlier ``time``.

    With ``at_once`` a row of the same time counts too. Without such a row the
    values are NULL. Of several rows of ``right`` with one key and time, the one
    with the largest values counts. NULL keys and times match nothing.

    ``until`` names a value that is the last time at which its row counts. The
    rows of ``right`` with one key must then be periods that do not overlap. They
    are joined by the time slots of length ``slot`` that they touch, so no ordered
    scan is needed, and a busy key is spread over its slots.
    """
    keys = [*by, time]
    given = {c: f"_right_{i}" for i, c in enumerate(values)}
    if until is not None:
        slot_of = lambda c: F.floor(q(c) / slot)
        periods = right.select(*(q(c).alias(f"_by_{i}") for i, c in enumerate(by)), q(time).alias("_since"), *(q(c).alias(new) for c, new in given.items()),
                               F.explode(F.sequence(slot_of(time), slot_of(until))).alias("_touched"))
        begun = F.col("_since") <= q(time) if at_once else F.col("_since") < q(time)
        same = [q(c) == F.col(f"_by_{i}") for i, c in enumerate(by)] + [F.col("_slot") == F.col("_touched"), begun, q(time) <= q(given[until])]
        found = left.withColumn("_slot", slot_of(time)).join(periods, same, "left")
        return found.select(*(q(c) for c in left.columns), *(q(new).alias(c) for c, new in given.items()))
    rest = {c: f"_left_{i}" for i, c in enumerate(left.columns) if c not in keys}
    usable = right.where(" and ".join(f"`{c}` is not null" for c in keys))
    after = usable.select(*(q(c) for c in keys), F.lit(0 if at_once else 2).alias("_turn"), *(q(c).alias(new) for c, new in given.items()))
    asking = left.select(*(q(c) for c in keys), F.lit(1).alias("_turn"), *(q(c).alias(new) for c, new in rest.items()))
    # Rows of one key and time are sorted by their values, so the largest are the latest.
    known = F.when(F.col("_turn") != 1, F.struct(F.struct(*(q(c) for c in by)).alias("key"), F.struct(*given.values()).alias("values")))
    found = running(asking.unionByName(after, allowMissingColumns=True), [*(q(c) for c in keys), "_turn", *given.values()],
                    latest={"_latest": known}, columns=[*keys, *rest.values()], where=F.col("_turn") == 1)
    same = (F.col("_latest.key") == F.struct(*(q(c) for c in by))) & q(time).isNotNull()
    return found.select(*(q(rest.get(c, c)).alias(c) for c in left.columns), *(F.when(same, F.col("_latest.values").getField(new)).alias(c) for c, new in given.items()))


def count_overlaps(intervals: DataFrame, by: Sequence[str], start: str, end: str, key: Sequence[str], out: str = "n_overlapping") -> DataFrame:
    """Every interval plus the number of others with the same ``by`` that share at least one moment with it.

    ``key`` tells the intervals of one ``by`` apart; both ends belong to an
    interval. No pairs are formed: the others are those that start before this one
    ends, less those that end before it starts. Both counts are read off one scan
    over all starts and ends, in which earlier values of ``by`` cancel out.
    """
    ends = F.inline(F.array(F.struct(q(start).alias("_at"), F.lit(0).alias("_ends")), F.struct(q(end).alias("_at"), F.lit(1).alias("_ends"))))
    scanned = running(intervals.select("*", ends), [*by, "_at", "_ends", *key], sums={"_started": 1 - F.col("_ends"), "_ended": "_ends"},
                      columns=[*intervals.columns, "_ends"])
    seen = F.sum(F.when(F.col("_ends") == 1, F.col("_started")).otherwise(-F.col("_ended"))) - 1
    return scanned.groupBy(*(q(c) for c in intervals.columns)).agg(seen.alias(out))
