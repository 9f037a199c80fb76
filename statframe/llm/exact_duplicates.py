"""Exact duplicates by deterministic block naming.

1. Each text loses its white space and is cut into blocks of one size.
2. The blocks of all documents are sorted. Equal blocks stand together and get
   one integer name, different blocks get different names.
3. The names of neighbouring blocks form pairs, which are sorted and named the
   same way. Names halve in number until each document has a single one.

Two documents that end in the same step with the same name are equal: names
stand for contents, not for hashes, so nothing can collide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.llm.storage import Workspace
from statframe.llm.words import byte_table, text_slices
from statframe.sources.tables import read_table

BLOCK_BYTES = 256
LARGE_SHARE = 1000
"""Groups that hold more than one of this many rows are joined by broadcast; there are fewer of them than this."""

_KEPT = byte_table(b" \t\n\r\x0b\x0c") != 0
_ABOUT = ["id", "chars", "sha256"]
"""What is known of a document travels with its first piece."""


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each text, in order; an empty text has one empty block."""
    for rows, data, offsets in text_slices(batches, "text"):
        kept = _KEPT[data]
        begin = np.concatenate([[0], np.cumsum(kept)])[offsets]
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        data = data[kept]
        count = np.maximum(1, -(-np.diff(begin) // BLOCK_BYTES))
        owner = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        cuts = np.append(begin[owner] + place * BLOCK_BYTES, len(data)).astype(np.int32)
        blocks = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        held = memoryview(data)
        digests = pa.array([hashlib.sha256(held[a:b]).digest() for a, b in zip(begin[:-1].tolist(), begin[1:].tolist())], pa.binary())
        about = pa.array(np.where(place == 0, owner, -1), pa.int64())
        about = pc.if_else(pc.less(about, 0), None, about)
        yield pa.RecordBatch.from_arrays(
            [rows.column("row").take(pa.array(owner)), pa.array(count[owner], pa.int64()), pa.array(place, pa.int64()), blocks,
             rows.column("id").take(about), pa.array(np.diff(chars), pa.int64()).take(about), digests.take(about)],
            names=["row", "pieces", "place", "block", *_ABOUT])


def _number(by: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the distinct values of ``by`` in a sorted partition.

    Each row gets the count before its value; a last row without ``row`` holds
    the partition's first and last value and its number of values.
    """
    kept = ["row", "pieces", "place", *_ABOUT]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, first, last = TaskContext.get().partitionId(), 0, None, None
        edge = kinds = None
        for rows in batches:
            if not rows.num_rows:
                continue
            values = [rows.column(c) for c in by]
            new = np.zeros(rows.num_rows, bool)
            for v in values:
                new[1:] |= pc.not_equal(v.slice(1), v.slice(0, len(v) - 1)).to_numpy(zero_copy_only=False)
            new[0] = last != [v[0] for v in values]
            number = np.cumsum(new) + (seen - 1)
            seen, last = int(number[-1]) + 1, [v[-1] for v in values]
            first = first or [v[0] for v in values]
            edge = pa.struct([(c, v.type) for c, v in zip(by, values)])
            kinds = [rows.schema.field(c).type for c in kept]
            nothing = pa.nulls(rows.num_rows, edge)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in kept), pa.array(np.full(rows.num_rows, part), pa.int64()), pa.array(number, pa.int64()), nothing, nothing],
                names=[*kept, "part", "number", "first", "last"])
        if first:
            ends = [pa.array([{c: v.as_py() for c, v in zip(by, end)}], edge) for end in (first, last)]
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, k) for k in kinds), pa.array([part], pa.int64()), pa.array([seen], pa.int64()), *ends],
                                             names=[*kept, "part", "number", "first", "last"])

    return number


def _named(pieces: DataFrame, by: list[str], work: Workspace) -> DataFrame:
    """``pieces`` with ``name`` in place of ``by``: the rank of the value among all distinct values.

    Rows are dealt to tasks by ranges of value and row, so a value that many rows
    share is spread over tasks. Only the ends of each range meet on the Spark driver.
    """
    kept = ["row", "pieces", "place", *_ABOUT]
    fields = {f.name: f for f in pieces.schema.fields}
    edge = T.StructType([fields[c] for c in by])
    schema = T.StructType([*(T.StructField(c, fields[c].dataType) for c in kept), T.StructField("part", T.LongType()), T.StructField("number", T.LongType()),
                           T.StructField("first", edge), T.StructField("last", edge)])
    ordered = pieces.repartitionByRange(*by, "row", "place").sortWithinPartitions(*by)
    counted = work.keep(ordered.mapInArrow(_number(by), schema))
    before, total, previous = [], 0, None
    for end in sorted(counted.where("row is null").select("first", "last", "part", "number").collect()):
        total -= end["first"] == previous
        before.append((end["part"], total))
        total, previous = total + end["number"], end["last"]
    ranges = pieces.sparkSession.createDataFrame(before, "part long, before long")
    return (counted.where("row is not null").join(F.broadcast(ranges), "part")
            .select(*kept, (F.col("before") + F.col("number")).alias("name")))


def _paired(named: DataFrame) -> DataFrame:
    """Neighbouring names as ``left`` and ``right``; -1 stands for no right one."""
    of = lambda side: F.max(F.when(F.col("place") % 2 == side, F.col("name")))
    half = lambda c: F.floor((F.col(c) + 1) / 2)
    return (named.groupBy("row", half("pieces").alias("pieces"), F.floor(F.col("place") / 2).alias("place"))
            .agg(of(0).alias("left"), F.coalesce(of(1), F.lit(-1)).alias("right"), *(F.max(c).alias(c) for c in _ABOUT)))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for white space.

    Returns one row per row of ``docs``: ``key``, ``keep_id`` (the key of the row
    that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    white space). Of equal texts the longest original stays, then the smallest
    key; a null key comes last. Of rows that repeat key and text, one stays. Null
    texts count as empty, and all empty or blank texts are equal. An empty table
    gives an empty result. Other columns are not read. Keys are of an orderable type.
    """
    work = Workspace(docs.sparkSession, "exact-duplicates")
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([*(T.StructField(c, T.LongType()) for c in ("row", "pieces", "place")), T.StructField("block", T.BinaryType()),
                           T.StructField("id", docs.schema[key].dataType), T.StructField("chars", T.LongType()), T.StructField("sha256", T.BinaryType())])
    named = _named(source.mapInArrow(_cut, schema), ["block"], work)
    most = named.agg(F.max("pieces")).head()[0] or 1
    steps = (most - 1).bit_length()
    ended = []
    for step in range(steps + 1):
        ended.append(named.where("pieces = 1").select("row", *_ABOUT, F.lit(step).alias("step"), "name"))
        if step < steps:
            named = _named(_paired(named.where("pieces > 1")), ["left", "right"], work)
    rows = ended[0]
    for more in ended[1:]:
        rows = rows.union(more)
    return _marked(work.keep(rows), work).withColumnRenamed("id", key)


def _marked(rows: DataFrame, work: Workspace) -> DataFrame:
    """Rows with the size of their group and the row of it that stays."""
    same = ["step", "name"]
    best = F.min(F.struct((-F.col("chars")).alias("short"), F.col("id").isNull().alias("unnamed"), "id", "row"))
    groups = work.keep(rows.groupBy(*same).agg(F.count("*").alias("group_size"), best.alias("best")))
    large = F.broadcast(groups.where(F.col("group_size") * LARGE_SHARE > rows.count()))
    joined = rows.join(large, same).unionByName(rows.join(large.select(*same), same, "left_anti").join(groups, same))
    return joined.select("id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
                         F.lower(F.hex("sha256")).alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the whole documents table."""
    return exact_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))
