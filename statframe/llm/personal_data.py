"""Finding personal data: exact patterns, extended by a skip-chain conditional random field.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. The same data often returns in the text in a form that no pattern
accepts, such as a phone number without its country code. The field links each
such token to its neighbours and to the first token of the document that is equal
or ends in the same digits, and message passing carries what is known of one to
the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.llm.words import text_slices
from statframe.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS = 2000
"""Documents with digits or @ signs that the field is fitted to."""
SAMPLE_CHARS = 50_000
"""Characters that a sampled document gives, from a place that its hash decides."""
CERTAIN = 0.9
"""A token is personal data from this probability."""
SWEEPS = 24
"""Rounds of message passing."""
SAME_CHARS = 4
"""Tokens count as repeated if they share at least this many letters and digits,"""
SAME_DIGITS = 7
"""or if they end in this many equal digits."""

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_TOKEN_END = re.compile(r"\s|\Z")


def _is_byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Going from one @ to the next keeps this linear in long runs of letters."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Well-formed personal data as (start, kind, end), in order; kinds are found independently and may overlap."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _MARK.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_is_byte, m.groups()))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _tokens(text: str) -> list[tuple[int, int]]:
    """Words that hold a digit or @ sign, without the punctuation around them."""
    found, done = [], 0
    mark = _MARK.search(text)
    while mark:
        start = mark.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        end = done = _TOKEN_END.search(text, mark.end()).start()
        while not (text[start].isalnum() or text[start] in "+("):
            start += 1
            if start == end:
                break
        while end > start and not (text[end - 1].isalnum() or text[end - 1] == ")"):
            end -= 1
        if start < end:
            found.append((start, end))
        mark = _MARK.search(text, done)
    return found


class Graph:
    """Tokens of many documents with their features, what patterns say of them, and the links between them."""

    def __init__(self, texts: list[str | None], spans: list[list[tuple[int, int, int]]]):
        self.places: list[tuple[int, int, int]] = []
        shapes, state, near, skip = [], [], [], []
        for row, (text, known) in enumerate(zip(texts, spans)):
            first: dict[str, int] = {}
            at, previous = 0, None
            for start, end in _tokens(text) if text else ():
                node, word = len(state), text[start:end]
                while at < len(known) and known[at][2] <= start:
                    at += 1
                inside = [k for k in known[at : at + len(KINDS)] if k[0] < end and k[2] > start]
                state.append(1 + inside[0][1] if inside else 0)
                self.places.append((row, start, end))
                shapes.append(_shape(word))
                if previous is not None and start - previous < 3:
                    near.append((node - 1, node))
                previous = end
                key = "".join(filter(str.isalnum, word)).lower()
                digits = "".join(filter(str.isdigit, key))
                same = [first.setdefault(k, node) for k, size in ((key, SAME_CHARS), ("…" + digits[-SAME_DIGITS:], SAME_DIGITS + 1)) if len(k) >= size]
                skip += [(other, node) for other in set(same) - {node}]
        self.shapes = np.array(shapes, float).reshape(len(state), len(_shape("0")))
        self.state = np.array(state, int)
        self.links = [np.array(x, int).reshape(-1, 2) for x in (near, skip)]


def _shape(word: str) -> list[float]:
    digits, letters = sum(map(str.isdigit, word)), sum(map(str.isalpha, word))
    return [1.0, "@" in word, word[0] == "+", word[0] == "(", word.count(".") == 3, word.count("-") > 0, letters > 0,
            *(digits == n for n in (1, 2, 3, 4)), 5 <= digits <= 8, 9 <= digits <= 11, 12 <= digits <= 19, digits > 19]


class SkipChainField:
    """Weights of token shapes, and how strongly the states of linked tokens go together."""

    def __init__(self, graph: Graph):
        """Fit piece by piece: shapes by logistic regression on the patterns' findings, pairs by how often states meet."""
        states = len(KINDS) + 1
        target = np.eye(states)[graph.state]
        self.weights = np.zeros((graph.shapes.shape[1], states))
        for _ in range(400):
            push = np.exp(graph.shapes @ self.weights)
            chance = push / push.sum(1, keepdims=True)
            self.weights += 2.0 * (graph.shapes.T @ (target - chance) / max(1, len(target)) - 1e-4 * self.weights)
        share = (target.sum(0) + 1) / (len(target) + states)
        self.pairs = []
        for links in graph.links:
            seen = np.outer(share, share) * states
            np.add.at(seen, (graph.state[links[:, 0]], graph.state[links[:, 1]]), 1)
            seen = (seen + seen.T) / seen.sum() / 2
            self.pairs.append(seen / np.outer(seen.sum(0), seen.sum(0)))

    def chances(self, graph: Graph) -> np.ndarray:
        """Probability of each state of each token, by loopy message passing. What patterns found stays certain."""
        own = np.exp(graph.shapes @ self.weights)
        found = graph.state > 0
        own[found] = np.eye(own.shape[1])[graph.state[found]]
        source = np.concatenate([side for links in graph.links for side in (links[:, 0], links[:, 1])])
        target = np.concatenate([side for links in graph.links for side in (links[:, 1], links[:, 0])])
        kind = np.repeat([0, 1], [2 * len(links) for links in graph.links])
        back = np.concatenate([np.arange(2 * len(links)).reshape(2, -1)[::-1].ravel() + at
                               for links, at in zip(graph.links, (0, 2 * len(graph.links[0])))])
        pairs = np.stack(self.pairs)[kind]
        sent = np.zeros((len(source), own.shape[1]))
        belief = np.log(own + 1e-12)
        for _ in range(SWEEPS if len(source) else 0):
            heard = belief[source] - sent[back]
            heard = np.exp(heard - heard.max(1, keepdims=True))
            message = np.einsum("es,est->et", heard, pairs)
            sent = 0.5 * sent + 0.5 * np.log(message / message.sum(1, keepdims=True) + 1e-12)
            belief = np.log(own + 1e-12)
            np.add.at(belief, target, sent)
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)


def learn(docs: DataFrame, text: str = "text") -> SkipChainField:
    """Fit the field to parts of at most ``SAMPLE_ROWS`` different texts that hold digits or @ signs, picked by a hash of the text."""
    body = F.col(text).cast("string")
    marked = docs.select(body.alias("body")).where(F.col("body").rlike("[0-9@]")).withColumn("draw", F.xxhash64("body"))
    start = 1 + F.pmod("draw", F.greatest(F.lit(1), F.length("body") - SAMPLE_CHARS + 1))
    part = F.substr("body", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("body")
    # Only hashes travel until the last one sampled is known.
    draws = [r["draw"] for r in marked.select("draw").distinct().orderBy("draw").limit(SAMPLE_ROWS).collect()]
    rows = marked.where(F.col("draw") <= draws[-1]).dropDuplicates(["draw"]).orderBy("draw").select(part).collect() if draws else []
    texts = [r["body"] for r in rows]
    return SkipChainField(Graph(texts, [pattern_spans(t) for t in texts]))


def all_spans(texts: list[str | None], field: SkipChainField) -> Iterator[tuple[list, list]]:
    """For each text the spans of the patterns, and these with the spans that the field adds."""
    base = [pattern_spans(t) if t else [] for t in texts]
    graph = Graph(texts, base)
    chance = field.chances(graph)
    best = chance.argmax(1)
    added: dict[int, list] = {}
    for node in np.flatnonzero((graph.state == 0) & (best > 0) & (chance.max(1) >= CERTAIN)):
        row, start, end = graph.places[node]
        mine = added.setdefault(row, [])
        if mine and mine[-1][1] == best[node] - 1 and start - mine[-1][2] < 3:
            start = mine.pop()[0]
        mine.append((start, int(best[node]) - 1, end))
    for row, known in enumerate(base):
        yield known, sorted(known + added.get(row, []))


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def find_personal_data(docs: DataFrame, field: SkipChainField, text: str = "text") -> DataFrame:
    """Add ``pattern_spans`` and ``spans`` to ``docs``: personal data by pattern, and with what the field adds.

    Spans have ``kind``, ``start`` and ``end`` in code points, the end
    exclusive, and are sorted by start and kind. Null and empty texts have none.
    Columns of these names are replaced.
    """
    kept = docs.select(*(c for c in docs.columns if c not in ("pattern_spans", "spans")))
    schema = T.StructType([*kept.schema.fields, T.StructField("pattern_spans", _SPANS), T.StructField("spans", _SPANS)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    rows = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_slices(batches, text):
            found = list(all_spans(batch.column(text).to_pylist(), field))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([rows(f[k]) for f in found], kind) for k in (0, 1))], names=schema.names)

    return kept.mapInArrow(run, schema)


def mask_personal_data(docs: DataFrame, field: SkipChainField, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by its kind, such as ``<email>``; overlapping spans become one."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_slices(batches, text):
            texts = batch.column(text).to_pylist()
            masked = []
            for value, (_, spans) in zip(texts, all_spans(texts, field)):
                parts, done = [], 0
                for start, kind, end in spans:
                    if start >= done:
                        parts += [value[done:start], f"<{KINDS[kind]}>"]
                    done = max(done, end)
                masked.append("".join([*parts, value[done:]]) if spans else value)
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([pa.array(masked, pa.string()) if n == text else batch.column(n) for n in names], names=names)

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the pattern spans, and all spans."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = find_personal_data(docs, learn(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
