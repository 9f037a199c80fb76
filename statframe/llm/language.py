"""Language identification by cross-parsing texts with labelled text of each language.

A text is read as a chain of phrases, each the longest that occurs somewhere in
the labelled text of a language. The language that needs the fewest phrases,
weighed by what a phrase costs, wins. Occurrence is looked up in the suffix
automaton of the labelled text; all texts of a batch are parsed side by side.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.llm.words import text_slices
from statframe.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_ROWS = 60
"""Labelled rows of each language that the automata are built from."""
SAMPLE_LETTERS = 24_000
"""Letters of each language that the automata are built from, dealt evenly to those rows."""
TABLE_CELLS = 64_000_000
"""Bound on the transitions of all languages; with very many languages or letters each gets less of every sampled row."""
LETTERS = 1000
"""Most frequent letters of each language that are told apart; any other letter starts a new phrase."""
LINE = 256
"""Letters of a text that are parsed in one go, side by side with its others; phrases that cross into the next are mended afterwards."""


def _letter_codes() -> np.ndarray:
    """Code point to the code point of its lower-case letter; 0 for what is no letter."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            codes[point] = ord(low) if len(low := letter.lower()) == 1 else point
    return codes


_codes: list[np.ndarray] = []


def letters_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts laid end to end, with one 0 for each run of others; and each text's length in it."""
    if not _codes:
        _codes.append(_letter_codes())
    size = np.array([len(t) if t else 0 for t in texts])
    points = np.frombuffer("".join(t for t in texts if t).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _codes[0][points]
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 0) | (letters[:-1] != 0)
    total = np.concatenate([[0], np.cumsum(keep)])
    ends = np.cumsum(size)
    return letters[keep], total[ends] - total[ends - size]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``symbols``; it starts in state 0."""
    step, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at, last = last, new
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        to = step[at][symbol]
        if length[to] > length[at] + 1:
            copy = len(step)
            step.append(dict(step[to]))
            link.append(link[to])
            length.append(length[at] + 1)
            link[to] = copy
            while at >= 0 and step[at].get(symbol) == to:
                step[at][symbol] = copy
                at = link[at]
            to = copy
        link[new] = to
    return step


class CrossParser:
    """Suffix automata of several languages in one transition table.

    An entry is the next state, negated where the phrase ends and the symbol
    starts the next one.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = {name: letters_of([samples[name]])[0] for name in self.languages}
        self.known = np.unique(np.concatenate([np.zeros(1, np.uint32), *map(_most_frequent, letters.values())]))
        self.width = len(self.known) + 1
        room = max(256, TABLE_CELLS // (2 * self.width * max(1, len(self.languages))))
        tables, self.root, self.cost, base = [], [], [], 1
        for name in self.languages:
            held = self.symbols(letters[name])
            if len(held) > room:
                share = -(-len(held) // SAMPLE_ROWS)
                held = held[np.arange(len(held)) % share < max(1, room // SAMPLE_ROWS)]
            steps = suffix_automaton(held.tolist())
            table = np.full((len(steps), self.width), -base, np.int32)
            table[:] = [-(steps[0][s] + base) if s in steps[0] else -base for s in range(self.width)]
            for state, step in enumerate(steps):
                table[state, list(step)] = [to + base for to in step.values()]
            tables.append(table)
            self.root.append(base)
            self.cost.append(np.log2(len(held) + 2))
            base += len(steps)
        self.table = np.concatenate([np.zeros((1, self.width), np.int32), *tables]).ravel()

    def symbols(self, letters: np.ndarray) -> np.ndarray:
        """Index of each letter among the known ones; the last index stands for all others."""
        at = np.minimum(np.searchsorted(self.known, letters), len(self.known) - 1)
        return np.where(self.known[at] == letters, at, len(self.known)).astype(np.int32)

    def bits(self, letters: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Bits per letter that each language needs for each text (rows), as its phrases times the cost of one."""
        return self.phrases(letters, size) * np.array(self.cost) / np.maximum(size, 1)[:, None]

    def phrases(self, letters: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Phrases that each language needs for each text (rows).

        All lines are parsed side by side as if a phrase began with each. Then
        each line is parsed again from where the one before it really ended,
        until both parses agree, which they mostly do after a phrase or two.
        """
        lines = -(-size // LINE)
        owner = np.repeat(np.arange(len(size)), lines)
        place = np.arange(len(owner)) - (np.cumsum(lines) - lines)[owner]
        length = np.minimum(LINE, size[owner] - place * LINE)
        begin = np.cumsum(length) - length
        symbols = self.symbols(letters)
        order = np.argsort(-length, kind="stable")
        open_ = np.searchsorted(-length[order], -np.arange(LINE), "left")
        state = np.repeat(np.array(self.root, np.int32)[:, None], len(owner), 1)
        count = np.zeros(state.shape, np.int32)
        for column in range(LINE):
            n = open_[column]
            if not n:
                break
            now = self.table[state[:, :n] * self.width + symbols[begin[order[:n]] + column]]
            count[:, :n] += now < 0
            state[:, :n] = np.abs(now)
        back = np.argsort(order)
        count, state = count[:, back], state[:, back]

        language, line = np.nonzero(np.broadcast_to(place > 0, state.shape))
        real, anew = state[language, line - 1], np.array(self.root, np.int32)[language]
        apart = set()
        for column in range(LINE):
            going = real != anew
            ended = going & (column >= length[line])
            apart.update(zip(language[ended].tolist(), owner[line[ended]].tolist()))
            going &= ~ended
            language, line, real, anew = language[going], line[going], real[going], anew[going]
            if not len(line):
                break
            symbol = symbols[begin[line] + column]
            real, anew = self.table[real * self.width + symbol], self.table[anew * self.width + symbol]
            count[language, line] += (real < 0).astype(np.int32) - (anew < 0)
            real, anew = np.abs(real), np.abs(anew)
        apart.update(zip(language[real != anew].tolist(), owner[line[real != anew]].tolist()))

        total = np.ones((len(size), len(self.languages)))
        np.add.at(total, owner, count.T)
        ends = np.cumsum(size)
        for language, text in apart:
            total[text, language] = 1 + self._breaks(language, symbols[ends[text] - size[text] : ends[text]])
        return total

    def _breaks(self, language: int, symbols: np.ndarray) -> int:
        """Places at which a new phrase begins within one text, read letter by letter; for texts whose lines never agree."""
        table, width, state, breaks = memoryview(self.table), self.width, self.root[language], 0
        for symbol in symbols.tolist():
            state = table[state * width + symbol]
            if state < 0:
                state, breaks = -state, breaks + 1
        return breaks


def _most_frequent(letters: np.ndarray) -> np.ndarray:
    points, counts = np.unique(letters, return_counts=True)
    return points[np.argsort(-counts, kind="stable")[:LETTERS]]


def learn(labelled: DataFrame, text: str = "text", language: str = "lang") -> CrossParser | None:
    """Build the automata from a bounded sample of labelled rows; None if no row has a language and a letter.

    Each language gives up to ``SAMPLE_ROWS`` rows, picked by a hash of the
    text, and up to ``SAMPLE_LETTERS`` letters. A row's share of them starts at a
    place in its whole text that the hash decides, so openings that many pages
    share do not stand for the language.
    """
    body, name = F.col(text).cast("string"), F.col(language).cast("string")
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.xxhash64("body"), "body"))
    rows = (labelled.select(name.alias("name"), body.alias("body")).where("name is not null and body rlike '\\\\p{L}'")
            .select("name", _part(F.col("body"), 2 * SAMPLE_LETTERS).alias("body")).withColumn("rank", rank).where(F.col("rank") <= SAMPLE_ROWS).collect())
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["name"], r["rank"])):
        samples.setdefault(row["name"], []).append(row["body"])
    share = lambda held: SAMPLE_LETTERS // len(held)
    place = lambda t, size: zlib.crc32(t.encode("utf-8", "replace")) % max(1, len(t) - size + 1)
    part = lambda t, size: t[place(t, size) :][:size]
    return CrossParser({k: " ".join(part(t, share(v)) for t in v) for k, v in samples.items()}) if samples else None


def _part(text: Column, size: int) -> Column:
    """``size`` characters of a text from a place that its hash decides, or all of a shorter text."""
    start = 1 + F.pmod(F.xxhash64(text), F.greatest(F.lit(1), F.length(text) - size + 1))
    return F.substr(text, start.cast("int"), F.lit(size))


def identify(docs: DataFrame, parser: CrossParser | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from the whole text alone.

    The score is how sure the best language is against the next one. Texts
    without letters, null ones included, get ``und`` and 0. Ties go to the
    language that sorts first. Columns of these names are replaced.
    """
    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    kept = docs.select(*rest)
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def predict(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        letters, size = letters_of(texts)
        owner = np.repeat(np.arange(len(size)), size)
        any_letter = np.bincount(owner, letters != 0, len(size)) > 0
        if shared.value is None or not len(size):
            return [UNKNOWN] * len(size), np.zeros(len(size))
        bits = shared.value.bits(letters, size)
        best = bits.argmin(1)
        # the chance of the best language if each letter's bits are trusted as those of a few letters
        chance = 1 / np.exp2((bits.min(1, keepdims=True) - bits) * np.sqrt(size)[:, None]).sum(1)
        return [shared.value.languages[b] if known else UNKNOWN for b, known in zip(best, any_letter)], np.where(any_letter, chance, 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches, text):
            names, scores = predict(rows.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(scores)], names=schema.names)

    return kept.mapInArrow(run, schema)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the rows that is kept from learning, by the CRC-32 of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    parser = learn(docs.where(~held_out("doc_id", 4, 2)))
    found = identify(docs.select("doc_id", "text"), parser)
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
