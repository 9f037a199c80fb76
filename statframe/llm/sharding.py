"""Splitting a corpus into shards of near-equal size by sampled splitters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.llm.storage import Workspace
from statframe.sources.tables import read_table

RANGE_ROWS = 1_000_000
"""Rows that a key range should hold; one task puts a range in order."""
RANGE_STEPS = 16, 128
"""Key ranges are found in two steps of equally many splitters, at least and at most these: 256 to 16,384 ranges."""
SAMPLES_PER_RANGE = 32
OVERFULL = 2.0
"""Ranges of more than this many times the mean size are subdivided."""


def _splitters(rows: DataFrame, ranges: int, total: int) -> list[int]:
    """Quantile boundaries of the keys, weighted by size; ``total`` is the size of all rows.

    Each row draws a waiting time that is shorter the larger it is. Those below
    one limit are a size-weighted sample of about ``SAMPLES_PER_RANGE`` rows a
    range. The draw depends on the row alone, so a repeated task draws the same.
    """
    uniform = (F.pmod(F.xxhash64("id", "key", F.lit("draw")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = rows.where(-F.log(uniform) / F.col("size") <= ranges * SAMPLES_PER_RANGE / max(1, total))
    keys = sorted(r["key"] for r in drawn.select("key").collect())
    return [keys[len(keys) * k // ranges] for k in range(1, ranges)] if keys else [0] * (ranges - 1)


def _range_of(key: Column, splitters: list[int], width: int) -> Column:
    """How many splitters are not above ``key``, found in two steps of ``width`` splitters."""
    steps = [splitters[k : k + width] for k in range(0, len(splitters), width)]
    heads = F.array(*(F.lit(s[0]) for s in steps))
    tails = F.array(*(F.array(*(F.lit(x) for x in s[1:])) for s in steps))
    step = F.size(F.filter(heads, lambda x: x <= key))
    within = F.size(F.filter(F.element_at(tails, F.greatest(step, F.lit(1))), lambda x: x <= key))
    return F.when(step == 0, 0).otherwise((step - 1) * width + 1 + within)


def shard(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards whose sizes in bytes differ by little more than one document.

    Documents are ordered by a hash of their text, so copies stand side by side
    and stay in one shard, unless a boundary falls among them. Splitters drawn
    from a size-weighted sample cut that order into ranges; a range overfull
    with copies of one text is subdivided by document. Exact range totals then
    give each document its place in the whole, and the place its shard.

    Returns ``key``, ``size`` (bytes of the text in UTF-8 plus 1; 1 for null),
    ``text_crc32`` (0 for null), ``shard`` and ``slot`` (from 0 without gaps in
    each shard). Repeated keys are separate documents; an empty table gives an
    empty result.
    """
    work = Workspace(docs.sparkSession, "sharding")
    words = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = work.keep(docs.select(F.col(key).alias("id"), F.xxhash64(words).alias("key"), (F.octet_length(words) + 1).cast("long").alias("size"),
                                 F.crc32(words.cast("binary")).alias("text_crc32")))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    width = min(max(RANGE_STEPS[0], math.ceil(math.sqrt(count / RANGE_ROWS))), RANGE_STEPS[1])
    ranged = rows.withColumn("range", _range_of(F.col("key"), _splitters(rows, width * width, total), width))
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    mean = F.sum("bytes").over(Window.partitionBy()) / (width * width)
    pieces = totals.select("range", F.when(F.col("bytes") > OVERFULL * mean, F.ceil(F.col("bytes") / mean)).otherwise(1).cast("int").alias("pieces"))
    cut = (ranged.join(F.broadcast(pieces), "range")
           .withColumn("piece", F.pmod(F.xxhash64("id", F.lit("piece")), F.col("pieces")).cast("int")).drop("pieces"))

    in_order = Window.orderBy("range", "piece")
    before = (cut.groupBy("range", "piece").agg(F.sum("size").alias("bytes"))
              .select("range", "piece", (F.sum("bytes").over(in_order) - F.col("bytes")).alias("bytes_before"),
                      F.sum("bytes").over(Window.partitionBy()).alias("bytes_all")))
    inside = Window.partitionBy("range", "piece").orderBy("key", "id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = work.keep(cut.join(F.broadcast(before), ["range", "piece"])
                       .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.col("bytes_all"))).cast("int"))
                       .withColumn("row", F.row_number().over(inside)).drop("bytes_before", "bytes_all"))

    of_shard = Window.partitionBy("shard").orderBy("range", "piece")
    firsts = (placed.groupBy("shard", "range", "piece").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
              .select("shard", "range", "piece", (F.sum("rows").over(of_shard) - F.col("rows") - F.col("first")).alias("shift")))
    return (placed.join(F.broadcast(firsts), ["shard", "range", "piece"])
            .select(F.col("id").alias(key), "size", "text_crc32", "shard", (F.col("row") + F.col("shift")).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table in eight shards of near-equal bytes."""
    placed = shard(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
