"""Stretches of text that repeat themselves, found through suffix trees.

1. Only words inside triples that a document has three times can belong to a run
   of four periods or more. The rest of each text falls away and leaves pieces.
2. Ukkonen's algorithm builds the suffix tree of the pieces and that of their
   reversal. An Euler tour with a table of minima answers in constant time how far
   two places agree, forwards and backwards.
3. Every run contains a Lyndon root that starts at some word and ends before the
   next smaller or next larger suffix. Each such root is extended both ways as far
   as its period holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.llm.words import byte_table, find_words, hash_words, mix, text_slices

PERIODS = 4
"""A run is at least this many periods long,"""
LEAST_WORDS = 6
"""and at least this many words."""
TREE_WORDS = 50_000
"""Pieces are put into common trees of about this many words; a longer piece has its own."""

_SPACES = byte_table(b" \t\n\r\x0b\x0c", fold=False)


class Run(NamedTuple):
    start: int
    length: int
    period: int


class SuffixTree:
    """The suffix tree of a sequence whose last symbol occurs once, prepared for common prefixes."""

    def __init__(self, symbols: list[int]):
        children, start, end = self._build(symbols)
        self._tour(symbols, children, start, end)

    @staticmethod
    def _build(symbols: list[int]) -> tuple[list[dict[int, int] | None], list[int], list[int]]:
        """Ukkonen's algorithm: add symbol after symbol, following suffix links from one open suffix to the next.

        An edge into node x is labelled ``symbols[start[x]:end[x]]``; leaves have no children.
        """
        size = len(symbols)
        children: list[dict[int, int] | None] = [{}]
        start, end, link = [0], [0], [0]
        node = edge = along = open_ = 0
        for i, symbol in enumerate(symbols):
            open_ += 1
            waiting = 0
            while open_:
                if not along:
                    edge = i
                below = children[node]
                child = below.get(symbols[edge])
                if child is None:
                    below[symbols[edge]] = len(start)
                    children.append(None)
                    start.append(i)
                    end.append(size)
                    link.append(0)
                    if waiting:
                        link[waiting] = node
                        waiting = 0
                else:
                    length = end[child] - start[child]
                    if along >= length:
                        edge += length
                        along -= length
                        node = child
                        continue
                    middle = start[child] + along
                    if symbols[middle] == symbol:
                        along += 1
                        if waiting:
                            link[waiting] = node
                        break
                    split = len(start)
                    below[symbols[edge]] = split
                    children += [{symbols[middle]: child, symbol: split + 1}, None]
                    start += [start[child], i]
                    end += [middle, size]
                    link += [0, 0]
                    start[child] = middle
                    if waiting:
                        link[waiting] = split
                    waiting = split
                open_ -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = i - open_ + 1
        return children, start, end

    def _tour(self, symbols: list[int], children: list[dict[int, int] | None], start: list[int], end: list[int]) -> None:
        """Walk the tree in order of symbols.

        Of the Euler tour only returns to a node between two of its children are
        kept: the least depth between two leaves is that of their common ancestor.
        """
        order, returns = [], []
        todo = [(0, 0)]
        while todo:
            node, depth = todo.pop()
            if node < 0:
                returns.append(depth)
                continue
            below = children[node]
            if below is None:
                order.append(len(symbols) - depth)
                continue
            for symbol in sorted(below, reverse=True):
                child = below[symbol]
                todo.append((child, depth + end[child] - start[child]))
                todo.append((-1, depth))
            todo.pop()
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        least = np.array(returns, np.int32)
        self.least = [least]
        step = 1
        while step < len(least):
            least = np.minimum(least[:-step], least[step:])
            self.least.append(least)
            step *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` share; no pair may be one and the same."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        shared = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            shared[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return shared


def _next_lower(rank: list[int]) -> np.ndarray:
    """For each place the next one with a lower rank, or -1."""
    found, todo = [-1] * len(rank), []
    for i, r in enumerate(rank):
        while todo and rank[todo[-1]] > r:
            found[todo.pop()] = i
        todo.append(i)
    return np.array(found, np.int64)


def maximal_runs(symbols: np.ndarray, periods: int = PERIODS, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of a sequence as rows of start, length and smallest period, by start and period.

    A run cannot be extended either way with its period, and is at least
    ``least`` long and ``periods`` (2 or more) times its period.
    """
    codes = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    size = len(codes)
    ahead = SuffixTree([*codes.tolist(), size])
    back = SuffixTree([*codes[::-1].tolist(), size])
    rank = ahead.rank[:size]
    found = []
    for order in (rank, -rank):
        root_end = _next_lower(order.tolist())
        i = np.flatnonzero(root_end >= 0)
        j = root_end[i]
        period = j - i
        end = j + ahead.common(i, j)
        before = np.zeros(len(i), np.int64)
        inner = np.flatnonzero(i > 0)
        before[inner] = back.common(size - i[inner], size - j[inner])
        start = i - before
        long = end - start >= np.maximum(least, periods * period)
        found.append(np.stack([start, end - start, period], 1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _pieces(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of all stretches in which runs can lie, for texts that begin at ``first``.

    In a run of four periods and six words, each triple of words occurs three times.
    """
    count = np.diff(first)
    owner = np.repeat(np.arange(len(count)), count)
    begins = np.flatnonzero(np.arange(len(hashes)) + 2 < first[owner + 1])
    a, b, c = (hashes[begins + k] for k in range(3))
    triple = mix(mix(mix(a + owner[begins].astype(np.uint64)) + b) + c)
    _, which, often = np.unique(triple, return_inverse=True, return_counts=True)
    begins = begins[often[which] >= 3]
    if not len(begins):
        return begins, begins
    gap = np.flatnonzero((np.diff(begins) > 1) | (np.diff(owner[begins]) > 0))
    start, end = begins[np.append(0, gap + 1)], begins[np.append(gap, len(begins) - 1)] + 3
    long = end - start >= LEAST_WORDS
    return start[long], end[long]


def runs_of_texts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs in texts whose word hashes lie end to end, as rows of start, length and period."""
    start, end = _pieces(hashes, first)
    found = [np.zeros((0, 3), np.int64)]
    at = 0
    while at < len(start):
        filled = np.cumsum(end[at:] - start[at:])
        after = at + max(1, int(np.searchsorted(filled, TREE_WORDS, "right")))
        size = end[at:after] - start[at:after] + 1
        place = np.repeat(start[at:after] - np.cumsum(size) + size, size) + np.arange(size.sum())
        codes = np.unique(hashes[np.minimum(place, len(hashes) - 1)], return_inverse=True)[1]
        seams = np.cumsum(size) - 1
        codes[seams] = len(codes) + np.arange(len(seams))
        runs = maximal_runs(codes)
        runs[:, 0] = place[runs[:, 0]]
        found.append(runs)
        at = after
    return np.concatenate(found)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words, the runs and the collapsed text of each row."""
    for rows, data, offsets in text_slices(batches, "text"):
        values = _SPACES[data]
        words = find_words(values, offsets)
        runs = runs_of_texts(hash_words(values, words), words.first)
        owner = np.searchsorted(words.first, runs[:, 0], "right") - 1
        lists = np.searchsorted(owner, np.arange(rows.num_rows + 1))
        dropped = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(dropped[:-1]) == 0
        held, texts = data.tobytes(), []
        for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            text = held[a:b].split()
            if lists[row] < lists[row + 1]:
                text = [text[k] for k in np.flatnonzero(kept[words.first[row] : words.first[row + 1]]).tolist()]
            texts.append(b" ".join(text))
        start = runs[:, 0] - words.first[owner]
        fields = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=list(Run._fields))
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), pa.array(np.diff(words.first), pa.int64()), pa.ListArray.from_arrays(pa.array(lists, pa.int32()), fields),
             pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find every stretch of words that repeats itself at least four times, and collapse it to one period.

    Words are separated by white space and numbered from 0. Returns one row per
    row of ``docs``: ``key``, ``n_words``, ``runs`` (an array of start, length and
    smallest period, by start, then period) and ``collapsed`` (the words that no
    run repeats, joined by blanks). A run has six words or more and cannot be
    extended with its period. Null, empty and blank texts have no words, no runs
    and an empty ``collapsed``. Repeated rows and keys stay as they are, and other
    columns are not read. A task needs memory in proportion to its longest
    repetitive stretch, about half a kilobyte a word.
    """
    run = T.StructType([T.StructField(c, T.LongType()) for c in Run._fields])
    schema = T.StructType([T.StructField("id", docs.schema[key].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])
    return docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(_read, schema).withColumnRenamed("id", key)


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the one with most periods, and checksums of runs and collapsed text.

    Of runs with equally many periods the first one counts, then that with the
    shorter period. Without a run its four columns are null.
    """
    def ranked(r: Column) -> Column:
        return F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", F.array_max(F.transform("runs", ranked)))
    return best.select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
