"""Spelling variants: words one letter apart, found through a reduced alphabet.

1. The words of all texts are counted where they stand; only counts are shuffled.
2. Every letter is hashed to one of a few symbols. Words one edit apart have
   reduced words at most one edit apart.
3. For each reduced word all others within one edit are generated, which are few
   thanks to the small alphabet, and joined with the reduced vocabulary.
4. The words behind each match are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.llm.storage import Workspace
from statframe.llm.words import mix, text_slices

SYMBOLS = 8
LEAST_LETTERS = 5
LEAST_COUNT = 3
HELD_WORDS = 500_000
"""Distinct words that a task counts before it passes them on."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64))
"""The value that stands for each symbol in a reduced word's code."""


def _count(letters: int):
    words = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % letters)

    def batch(counts: Counter) -> pa.RecordBatch:
        lower = [w.encode().lower() for w in counts]
        return pa.RecordBatch.from_arrays([pa.array(lower, pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for rows, _, _ in text_slices(batches, "text"):
            held.update(words.findall("\n".join(t for t in rows.column("text").to_pylist() if t)))
            if len(held) > HELD_WORDS:
                yield batch(held)
                held.clear()
        yield batch(held)

    return count


def count_words(docs: DataFrame, text: str = "text", letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each run of Latin letters occurs in all texts, as ``word`` (with a-z for A-Z) and ``n``.

    Runs of fewer than ``letters`` letters are left out. Null and empty texts have no words.
    """
    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(_count(letters), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def reduce_word(word: str) -> bytes:
    """The symbol of each letter."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return (mix(letters) % np.uint64(SYMBOLS)).astype(np.uint8).tobytes()


def neighbourhood(reduced: np.ndarray) -> np.ndarray:
    """Codes of all reduced words within one edit of each row of ``reduced``, itself first.

    A code is the sum of each symbol's value times a power of a base, so edits
    are sums over the parts before and after them.
    """
    words, size = reduced.shape
    power = np.cumprod(np.append(np.uint64(1), np.full(size, _BASE)))
    values = _VALUES[reduced]
    before = np.zeros((words, size + 1), np.uint64)
    np.cumsum(values * power[:size], axis=1, out=before[:, 1:])
    own = before[:, -1:]
    deleted = before[:, :-1] + (own - before[:, 1:]) * _BASE_INVERSE
    replaced = (own - values * power[:size])[:, :, None] + (power[:size, None] * _VALUES)[None]
    inserted = (before + (own - before) * _BASE)[:, :, None] + (power[:, None] * _VALUES)[None]
    return np.concatenate([own, deleted, replaced.reshape(words, -1), inserted.reshape(words, -1)], axis=1)


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their reduced word and its code."""
    for rows in batches:
        reduced = [reduce_word(w) for w in rows.column("word").to_pylist()]
        sizes = np.array([len(r) for r in reduced], np.int64)
        symbols = np.frombuffer(b"".join(reduced), np.uint8)
        begin = np.cumsum(sizes) - sizes
        codes = np.zeros(len(reduced), np.uint64)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            power = np.cumprod(np.append(np.uint64(1), np.full(size - 1, _BASE)))
            codes[at] = (_VALUES[symbols[begin[at][:, None] + np.arange(size)]] * power).sum(1)
        yield pa.RecordBatch.from_arrays([rows.column("word"), rows.column("n"), pa.array(reduced, pa.binary()), pa.array(codes.view(np.int64))],
                                         names=["word", "n", "reduced", "code"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each reduced word's code with every code of its neighbourhood, once each."""
    for rows in batches:
        reduced = rows.column("reduced").to_pylist()
        sizes = np.array([len(r) for r in reduced], np.int64)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            step = max(1, 1_000_000 // (2 * SYMBOLS * (int(size) + 1)))
            for some in np.array_split(at, -(-len(at) // step)):
                codes = neighbourhood(np.frombuffer(b"".join(reduced[k] for k in some), np.uint8).reshape(len(some), size))
                own = np.repeat(codes[:, 0], codes.shape[1])
                codes.sort(axis=1)
                new = np.ones(codes.shape, bool)
                new[:, 1:] = codes[:, 1:] != codes[:, :-1]
                new = new.ravel()
                yield pa.RecordBatch.from_arrays([pa.array(own[new].view(np.int64)), pa.array(codes.ravel()[new].view(np.int64))], names=["code", "other_code"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of ``word`` and ``other`` that differ by one inserted, deleted or replaced letter, both ways round.

    ``vocabulary`` has distinct words as ``word`` and their counts as ``n``,
    which come back as ``n`` and ``other_n``. A pair may be repeated.
    """
    work = Workspace(vocabulary.sparkSession, "near-words")
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType()), T.StructField("reduced", T.BinaryType()), T.StructField("code", T.LongType())])
    coded = work.keep(vocabulary.where("length(word) > 0").select("word", "n").mapInArrow(_code, schema))
    hoods = coded.select("reduced").distinct().mapInArrow(_neighbours, "code long, other_code long")
    others = coded.select(F.col("code").alias("other_code"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    found = hoods.join(others, "other_code").select("code", "other", "other_n")
    return coded.select("word", "n", "code").join(found, "code").where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = LEAST_LETTERS, least: int = LEAST_COUNT) -> DataFrame:
    """Group the rarer spellings of words under the form that is at least twice as frequent.

    Takes runs of Latin letters of at least ``letters`` letters that occur
    ``least`` times or more in all texts, A-Z counting as a-z. Returns per word:
    ``word``, its count ``n``, the number ``n_near`` of words one letter apart,
    ``form`` (the most frequent of these, ties to the first in code-point order, if
    it is at least twice as frequent as the word), its count ``form_n``, and
    ``root`` (the end of the chain of forms; the word itself if it has none).
    Null and empty texts have no words; repeated texts count each time; without
    words the result is empty. Other columns are not read.
    """
    work = Workspace(docs.sparkSession, "spelling")
    vocabulary = work.keep(count_words(docs, text, letters).where(F.col("n") >= least))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.size(F.collect_set("other")).cast("long").alias("n_near"),
                                                           F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    frequent = -F.col("best.less") >= 2 * F.col("n")
    near = work.keep(near.select("word", "n_near", F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    roots = _roots(near.where("form is not null").select("word", F.col("form").alias("root")), work)
    return (vocabulary.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root")))


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """Follow each word's form to the last one. Every round doubles the steps taken, and counts double with every step."""
    roots = work.keep(forms)
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = work.keep(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
