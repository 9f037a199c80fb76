"""Near-duplicate documents by SuperMinHash signatures.

1. Each text becomes its set of word shingles and a signature: every shingle
   takes the signature's places in an order of its own, and a place keeps the
   least (rank, random value) offered to it. Ranks stop as soon as no place can
   improve.
2. Texts with equal sets are one from here on, however many copies there are.
3. Signatures are cut into bands. Texts that share a band are candidates, and
   chains of candidates form groups that no link can leave.
4. Within a group every link is confirmed on the full sets, and confirmed links
   are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.llm.components import connected_components
from statframe.llm.storage import Workspace
from statframe.llm.words import byte_table, find_words, hash_words, mix, text_slices
from statframe.sources.tables import read_table

SHINGLE_WORDS = 5
PLACES = 256
"""Places of a signature; a power of two, so that odd steps visit every place."""
MISSED = 5e-5
"""Highest chance that two sets just at the threshold share no band."""
BLOCK_SHINGLES = 1_000_000
"""Shingles compared in one task; larger groups are compared block by block."""
SPREAD = 16
"""Parts into which the rows of one key are dealt in the last join."""

_SPACES = byte_table(b" \t\n\r\x0b\x0c")


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, laid end to end, and where each text's begin."""
    values = _SPACES[data]
    words = find_words(values, offsets)
    hashes = hash_words(values, words)
    count = np.diff(words.first)
    weights = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    shingles = np.zeros(len(hashes), np.uint64)
    left = np.repeat(words.first[1:], count) - np.arange(len(hashes))
    for k, weight in enumerate(weights):
        shingles += np.where(left > k, padded[k : k + len(hashes)], np.uint64(0)) * weight
    owner = np.repeat(np.arange(len(count)), count)
    whole = (left >= SHINGLE_WORDS) | ((np.arange(len(hashes)) == words.first[:-1][owner]) & (count[owner] < SHINGLE_WORDS))
    shingles, owner = mix(shingles[whole]), owner[whole]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def signatures(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of each set, one row per set; all ones for an empty set."""
    sets = len(begin) - 1
    signature = np.full(sets * PLACES, 0xFFFFFFFF, np.uint32)
    row = np.repeat(np.arange(sets) * PLACES, np.diff(begin))
    step, place = (shingles >> np.uint64(8)) | np.uint64(1), shingles >> np.uint64(32)
    salts = mix(np.arange(1, PLACES + 1, dtype=np.uint64))
    for rank in range(PLACES):
        if not len(row):
            break
        value = (mix(shingles + salts[rank]) >> np.uint64(40)).astype(np.uint32)
        at = row + (place & np.uint64(PLACES - 1)).astype(np.int64)
        np.minimum.at(signature, at, value | np.uint32(rank << 24))
        place = place + step
        open_ = signature.reshape(sets, PLACES).max(1) >= np.uint64((rank + 1) << 24)
        going = open_[row // PLACES]
        if not going.all():
            shingles, row, step, place = shingles[going], row[going], step[going], place[going]
    return signature.reshape(sets, PLACES)


def band_places(percent: int) -> int:
    """Places of a band: as many as find two sets that share ``percent`` of their union but for a chance of ``MISSED``."""
    missed = lambda places: (1 - (percent / 100) ** places) ** (PLACES // places)
    return max((n for n in range(1, PLACES + 1) if missed(n) <= MISSED), default=1)


def _describe(key: str, text: str, percent: int):
    """Rows of key, set size, set identity and band keys."""
    width = band_places(percent)
    bands = PLACES // width

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, text):
            shingles, begin = shingle_sets(data, offsets)
            size = np.diff(begin)
            sums = np.zeros((2, len(shingles) + 1), np.uint64)
            np.cumsum(mix(shingles + np.uint64(1)), out=sums[0, 1:])
            np.cumsum(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=sums[1, 1:])
            same = (sums[:, begin[1:]] - sums[:, begin[:-1]]).view(np.int64)
            places = signatures(shingles, begin)[:, : bands * width].astype(np.uint64).reshape(len(size), bands, width)
            keys = np.zeros((len(size), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for k in range(width):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + places[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [rows.column(key), pa.array(size, pa.int64()), pa.array(same[0]), pa.array(same[1]),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * bands, pa.int32()), pa.array(keys.view(np.int64).ravel()))],
                names=["id", "n_shingles", "same_a", "same_b", "bands"])

    return describe


def linked_sets(shingles: np.ndarray, begin: np.ndarray, percent: int) -> np.ndarray:
    """Component of each set (the index of a member), linking sets that share ``percent`` of their union.

    Sets are taken one by one and compared at once with all that no component
    has reached yet, so tight groups are settled after a few comparisons.
    """
    size = np.diff(begin)
    codes = np.unique(shingles, return_inverse=True)[1] if len(shingles) else shingles.astype(np.int64)
    marks = np.zeros(len(codes) + 1, np.int32)
    component = np.full(len(size), -1)
    rest = np.flatnonzero(size > 0)
    held = codes
    while len(rest):
        component[rest[0]] = rest[0]
        queue = [rest[0]]
        held, size_left = held[size[rest[0]] :], size[rest[1:]]
        rest = rest[1:]
        while queue and len(rest):
            one = queue.pop()
            own = codes[begin[one] : begin[one + 1]]
            marks[own] = 1
            shared = np.add.reduceat(marks[held], np.cumsum(size_left) - size_left)
            marks[own] = 0
            linked = 100 * shared >= percent * (size_left + size[one] - shared)
            if linked.any():
                found = rest[linked]
                component[found] = component[one]
                queue.extend(found.tolist())
                held = held[np.repeat(~linked, size_left)]
                rest, size_left = rest[~linked], size_left[~linked]
    return component


def _confirm(percent: int):
    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        ids, found, at = group["id"].to_numpy(), [], 0
        table = pa.RecordBatch.from_arrays([pa.array(group["text"], pa.string())], names=["text"])
        sizes = [np.zeros(1, np.int64)]
        for _, data, offsets in text_slices(iter([table]), "text"):
            shingles, begin = shingle_sets(data, offsets)
            found.append(shingles)
            sizes.append(begin[1:] + at)
            at += len(shingles)
        component = linked_sets(np.concatenate(found), np.concatenate(sizes), percent)
        linked = (component >= 0) & (component != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[linked], "b": ids[component[linked]]})

    return confirm


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose word-shingle sets share ``percent`` of their union, directly or in chains.

    Words are separated by white space and compared without regard to the case
    of A-Z. Returns one row per document: ``key``, ``n_shingles``,
    ``component_id`` (the smallest key of its group) and ``kept`` (whether it is
    that one). A text of fewer than five words is one shingle. Null, empty and
    blank texts have no shingles and stand alone. Repeated keys are taken as
    copies of one document; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    kind = docs.schema[key].dataType
    source = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", kind), *(T.StructField(c, T.LongType()) for c in ("n_shingles", "same_a", "same_b")),
                           T.StructField("bands", T.ArrayType(T.LongType()))])
    described = work.keep(source.mapInArrow(_describe("id", "text", percent), schema))
    same = ["n_shingles", "same_a", "same_b"]
    sets = work.keep(described.where("n_shingles > 0").groupBy(*same)
                     .agg(F.min(F.struct("id", "bands")).alias("one"), F.count("*").alias("copies"))
                     .select(*same, "one.*", "copies"))
    candidates = (sets.select("id", F.explode("bands").alias("band"))
                  .select("id", F.min("id").over(_window("band", "id")).alias("first")).where("id != first"))
    grouped = connected_components(candidates, work)
    links = _confirmed(source, sets, grouped, percent, work)
    joined = connected_components(links, work)
    marked = (sets.join(joined, sets["id"] == joined["node"], "left")
              .where("copies > 1 or root is not null")
              .select(*same, F.coalesce("root", "id").alias("component_id"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")))
    part = F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")
    return (described.select("id", *same, part.alias("part")).join(marked, [*same, "part"], "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def _window(by: str, order: str):
    from pyspark.sql import Window

    return Window.partitionBy(by).orderBy(order)


def _confirmed(source: DataFrame, sets: DataFrame, grouped: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Links that join the members of each candidate group as far as they belong together.

    A group of more than ``BLOCK_SHINGLES`` is dealt into blocks, and each block
    is settled by itself. What a block has joined is a part from then on. The
    parts' first members are compared next, which joins the blocks of a tight
    group. Only sets that are in different parts even then are compared in full,
    so the work on a group of many near copies grows with its size.
    """
    members = grouped.union(grouped.select("root", "root").distinct())
    sized = members.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("root").agg(F.greatest(F.lit(1), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = work.keep(sized.join(blocks, "root"))
    within = F.xxhash64("root", F.pmod(F.xxhash64("node"), F.col("blocks")))
    links = work.keep(_compared(source, placed.select("node", within.alias("task")), percent))
    large = placed.where("blocks > 1").select("root", "node", "n_shingles")
    if large.isEmpty():
        return links

    inside = links.join(large.select(F.col("node").alias("a")), "a", "left_semi")
    parts = _in_parts(large, inside, work)
    firsts = work.keep(_compared(source, _across(parts.where("node = part")), percent))
    parts = _in_parts(large, inside.union(firsts), work)
    return links.union(firsts).union(_compared(source, _across(parts), percent))


def _in_parts(members: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """``members`` with the ``part`` that ``links`` put them in, named by its smallest member."""
    joined = connected_components(links, work).withColumnRenamed("root", "part")
    return work.keep(members.join(joined, "node", "left").withColumn("part", F.coalesce("part", "node")))


def _across(parts: DataFrame) -> DataFrame:
    """``node, task``: tasks in which any two members of different parts of a group meet.

    A part of more than ``BLOCK_SHINGLES`` has blocks of its own, which never
    meet each other. Smaller parts share blocks, each part being in one.
    """
    size = parts.groupBy("root", "part").agg(F.sum("n_shingles").alias("size"))
    size = size.withColumn("own", F.when(F.col("size") > BLOCK_SHINGLES, F.col("part")))
    blocks = size.groupBy("root", "own").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"), F.count("*").alias("parts"))
    several = blocks.groupBy("root").agg(F.sum("parts").alias("all_parts")).where("all_parts > 1").select("root")
    blocks = blocks.join(several, "root", "left_semi")
    dealt = F.when(F.col("own").isNull(), F.xxhash64("part")).otherwise(F.xxhash64("node"))
    counted = blocks.select(F.col("root").alias("of_root"), F.col("own").alias("of_own"), "blocks")
    placed = (parts.join(size.select("root", "part", "own"), ["root", "part"])
              .join(counted, (F.col("root") == F.col("of_root")) & F.col("own").eqNullSafe(F.col("of_own")))
              .select("root", "node", "own", F.pmod(dealt, F.col("blocks")).alias("block")))
    others = blocks.select("root", F.col("own").alias("other_own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other_block"))
    one, two = F.struct("own", "block"), F.struct(F.col("other_own").alias("own"), F.col("other_block").alias("block"))
    meet = F.col("own").isNull() | ~F.col("own").eqNullSafe(F.col("other_own"))
    return placed.join(others, "root").where(meet).select("node", F.xxhash64("root", F.least(one, two), F.greatest(one, two)).alias("task"))


def _compared(source: DataFrame, tasks: DataFrame, percent: int) -> DataFrame:
    """Links between the texts of each task, confirmed on their full sets."""
    kind = source.schema["id"].dataType
    texts = source.join(tasks, source["id"] == tasks["node"]).select("id", "text", "task")
    return texts.groupBy("task").applyInPandas(_confirm(percent), T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))
