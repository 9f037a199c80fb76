"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own look and that of the lines around it speak
for either, and neighbours tend to agree. The chance that each line is good,
weighed by its length, makes the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.llm.language import held_out
from statframe.llm.words import byte_table, find_words, hash_words, text_slices
from statframe.sources.tables import read_table

SAMPLE_ROWS = 4000
"""Labelled documents that the field is fitted to."""
SAMPLE_LINES = 400
"""Lines that a sampled document gives, from a place that its hash decides."""
ROUNDS = 300
GOOD_FROM = 0.3
"""Documents count as good from this score."""

_SPACES = byte_table(b" \t\n\r\x0b\x0c")
_CLASSES = np.array([
    [65 <= c <= 90 for c in range(256)],
    [97 <= c <= 122 or c > 127 for c in range(256)],
    [48 <= c <= 57 for c in range(256)],
    [32 < c < 127 and not chr(c).isalnum() and chr(c) not in ".,;:'\"-()" for c in range(256)],
    [chr(c) in ".,;:'\"-()" for c in range(256)],
], np.uint8)


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, where each text's lines begin, and each line's length in bytes plus 1.

    A line shows its length, its shares of capitals, letters, digits, symbols
    and punctuation, how often a word repeats the one before, and how long its
    words are; and the same of the lines before and after it. An empty text has
    one empty line.
    """
    owner = np.searchsorted(offsets, np.flatnonzero(data == 10), "right") - 1
    count = np.bincount(owner, minlength=len(offsets) - 1) + 1
    first = np.concatenate([[0], np.cumsum(count)])
    starts = np.zeros(first[-1], np.int64)
    starts[first[:-1]] = offsets[:-1]
    inner = np.ones(first[-1], bool)
    inner[first[:-1]] = False
    starts[inner] = np.flatnonzero(data == 10) + 1
    places = np.append(starts, len(data))
    size = np.diff(places) + 1

    own = np.zeros((len(starts), 8))
    for k, table in enumerate(_CLASSES):
        total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        own[:, k] = np.diff(total[places]) / size
    values = _SPACES[data]
    words = find_words(values, places)
    hashes, number = hash_words(values, words), np.diff(words.first)
    again = np.zeros(len(hashes) + 1, np.int64)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) else 0
    own[:, 5] = (again[words.first[1:]] - again[np.minimum(words.first[:-1] + 1, words.first[1:])]) / np.maximum(number, 1)
    own[:, 6] = np.log1p(size)
    own[:, 7] = np.log1p(size / np.maximum(number, 1))

    before, after = np.zeros_like(own), np.zeros_like(own)
    before[inner] = own[np.flatnonzero(inner) - 1]
    after[np.flatnonzero(inner) - 1] = own[inner]
    return np.hstack([own, before, after, np.ones((len(own), 1))]), first, size


class LineField:
    """The fitted field: feature weights for "good" and the strength of each pair of neighbouring states."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        self.mean, self.spread = mean, spread
        self.weights, self.pairs = np.zeros(len(mean)), np.zeros((2, 2))

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance that each line is good, and the expected counts of neighbouring states (forward-backward)."""
        count = np.diff(first)
        order = np.argsort(-count, kind="stable")
        begin = first[:-1][order]
        most = int(count.max(initial=0))
        open_ = np.searchsorted(-count[order], -np.arange(most), "left")
        push = np.zeros((len(features), 2))
        push[:, 1] = ((features - self.mean) / self.spread) @ self.weights
        push = np.exp(push - push.max(1, keepdims=True))
        pair = np.exp(self.pairs - self.pairs.max())
        forward, backward = push.copy(), np.ones_like(push)
        for at in range(most):
            now = begin[: open_[at]] + at
            if at:
                forward[now] *= forward[now - 1] @ pair
            forward[now] /= forward[now].sum(1, keepdims=True)
        for at in range(most - 1, 0, -1):
            now = begin[: open_[at]] + at
            back = (push[now] * backward[now]) @ pair.T
            backward[now - 1] = back / back.sum(1, keepdims=True)
        good = forward * backward
        good /= good.sum(1, keepdims=True)
        later = np.ones(len(features), bool)
        later[first[:-1]] = False
        now = np.flatnonzero(later)
        both = forward[now - 1][:, :, None] * pair * (push[now] * backward[now])[:, None, :]
        return good[:, 1], (both / both.sum((1, 2), keepdims=True)).sum(0)

    def score(self, features: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Share of each document that is good, by length."""
        good = self.marginals(features, first)[0]
        return np.add.reduceat(good * size, first[:-1]) / np.add.reduceat(size, first[:-1])


def fit_field(features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> LineField:
    """Fit the field by gradient steps on the likelihood of lines that share their document's label."""
    field = LineField(features.mean(0), features.std(0) + 1e-6)
    field.mean[-1], field.spread[-1] = 0, 1
    scaled = (features - field.mean) / field.spread
    state = np.repeat(labels, np.diff(first))
    links = np.diff(first) - 1
    seen = np.diag([links[labels == 0].sum(), links[labels == 1].sum()]).astype(float)
    speed = [np.zeros(len(field.weights)), np.zeros((2, 2))]
    for _ in range(ROUNDS):
        good, pairs = field.marginals(features, first)
        slopes = [scaled.T @ (state - good) / len(state) - 1e-3 * field.weights, (seen - pairs) / len(state) - 1e-2 * field.pairs]
        speed = [0.9 * v + g for v, g in zip(speed, slopes)]
        field.weights, field.pairs = field.weights + 0.3 * speed[0], field.pairs + 0.3 * speed[1]
    return field


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches, "text"):
        features, first, _ = line_features(data, offsets)
        flat = pa.ListArray.from_arrays(pa.array(first * features.shape[1], pa.int32()), pa.array(features.ravel()))
        yield pa.RecordBatch.from_arrays([rows.column("label"), flat], names=["label", "features"])


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> LineField | None:
    """Fit the field to at most ``SAMPLE_ROWS`` labelled documents, picked by a hash of their keys; None without any."""
    known = (labels.select(F.col(key), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
             .orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS))
    lines = F.split("text", "\n")
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.size(lines) - SAMPLE_LINES + 1))
    some = F.slice(lines, start.cast("int"), F.lit(SAMPLE_LINES))
    rows = (docs.select(F.col(key), F.col(text).cast("string").alias("text")).join(F.broadcast(known), key)
            .select("label", F.array_join(some, "\n").alias("text")).mapInArrow(_featured, "label int, features array<double>").toPandas())
    if not len(rows):
        return None
    width = len(line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0][0])
    features = np.concatenate(rows["features"].to_list()).reshape(-1, width)
    return fit_field(features, np.concatenate([[0], np.cumsum(rows["features"].map(len) // width)]), rows["label"].to_numpy())


def rate(docs: DataFrame, field: LineField | None, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to ``docs``, from the whole text alone.

    Null and empty texts are one empty line. Without a fitted field every score
    is 0.5. A column named ``score`` is replaced.
    """
    kept = docs.select(*(c for c in docs.columns if c != "score"))
    schema = T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, text):
            score = field.score(*line_features(data, offsets)) if field else np.full(rows.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score)], names=schema.names)

    return kept.mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"])
    rated = rate(docs, learn(docs, labels.where(~held_out("doc_id", 5, 0))))
    return rated.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
