"""Packing tokenised documents into training sequences of a fixed length.

Documents are told apart only by their lengths, and there are at most as many
lengths as a sequence has tokens. So the packing problem is solved once on the
count of each length, whatever the number of documents, by bin completion; the
documents are then dealt to the solved places in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.llm.storage import Workspace
from statframe.llm.words import byte_table, find_words, hash_words, text_slices
from statframe.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
CACHED_WORDS = 300_000
"""Words whose tokens a Python worker remembers before it starts anew."""
PART_PIECES = 200_000
"""Pieces of one length that are numbered together; a length that more pieces have is dealt into parts."""
SEARCH_STEPS = 200_000
"""Fillings tried in all when the last bins of a packing are packed anew."""

_BREAKS = byte_table(b" \n")
_SIDES = np.array([1 if chr(c).isalnum() else 2 if 32 < c < 127 and chr(c) not in "'|" else 0 for c in range(128)] + [0] * 128, np.uint8)
"""1 for letters and digits, 2 for the marks that never join them in one token."""


@cache
def _tokenizer(path: str):
    """The tokenizer, and for each of its tokens whether it ends a word."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    names = tokenizer.get_vocab(with_added_tokens=True)
    ends = np.zeros(max(names.values()) + 1, bool)
    ends[[i for name, i in names.items() if name.endswith("</w>")]] = True
    return tokenizer, ends


@cache
def _known_words(path: str) -> dict[int, bytes]:
    """Token ids of the words that this Python worker has met, by their hash."""
    return {}


def _encode(path: str, words: list[str]) -> list[bytes]:
    """Token ids of each word as bytes.

    Words of letters alone are encoded in one go and told apart by the tokens
    that end a word. Should their number differ, each is encoded by itself.
    """
    tokenizer, ends = _tokenizer(path)
    plain = [i for i, word in enumerate(words) if word.isalpha()]
    found: list[bytes] = [b""] * len(words)
    ids = np.array(tokenizer.encode(" ".join(words[i] for i in plain), add_special_tokens=False).ids, "<u4")
    after = np.flatnonzero(ends[ids]) + 1
    rest = range(len(words))
    if len(after) == len(plain):
        raw, places = ids.tobytes(), [0, *(4 * after).tolist()]
        for i, a, b in zip(plain, places, places[1:]):
            found[i] = raw[a:b]
        rest = sorted(set(rest).difference(plain))
    for i, one in zip(rest, tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
        found[i] = np.array(one.ids, "<u4").tobytes()
    return found


def token_ids(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts laid end to end, each closed by ``END_OF_TEXT``, and where each text's begin.

    For tokenizers that ignore the case of A-Z and whose tokens neither cross a
    blank or line break nor join letters and marks: each distinct word is
    tokenised once.
    """
    sides = _SIDES[data]
    words = find_words(_BREAKS[data], offsets, np.flatnonzero(sides[1:] * sides[:-1] == 2) + 1)
    hashes, first, which = np.unique(hash_words(_BREAKS[data], words), return_index=True, return_inverse=True)
    hashes = hashes.tolist()
    known = _known_words(path)
    if len(known) > CACHED_WORDS:
        known.clear()
    new = [i for i, h in enumerate(hashes) if h not in known]
    raw = data.tobytes()
    texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())] if new else []
    known.update(zip((hashes[i] for i in new), _encode(path, texts)))
    pieces = [*map(known.__getitem__, hashes), np.array([END_OF_TEXT], "<u4").tobytes()]
    pool = np.frombuffer(b"".join(pieces), "<u4")
    size = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
    which = np.insert(which, words.first[1:], len(pieces) - 1)
    taken = size[which]
    ends = np.cumsum(taken)
    ids = pool[np.repeat((np.cumsum(size) - size)[which] - ends + taken, taken) + np.arange(ends[-1] if len(ends) else 0)]
    last = words.first[1:] + np.arange(len(offsets) - 1)
    return ids, np.concatenate([[0], ends[last]])


def tokenize(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise each document, end it with id 0, and cut it into pieces of at most ``tokens``.

    ``tokenizer`` is the path of a tokenizer file that every executor has.
    Returns ``key``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit ids). A null text is
    empty: one piece that holds only the closing id.
    """
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            ids, begin = token_ids(data, offsets, tokenizer)
            size = np.diff(begin)
            pieces = -(-size // tokens)
            row = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * tokens
            length = np.minimum(tokens, size[row] - start)
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            held = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), held], names=schema.names)

    return docs.select(F.col(key), F.col(text).cast("string").alias("text")).mapInArrow(cut, schema)


def least_bins(counts: np.ndarray) -> int:
    """A number of bins that no packing can go below; ``counts[n]`` items have length ``n``, a bin holds ``len(counts) - 1``."""
    room = len(counts) - 1
    length = np.arange(room + 1)
    items, total = np.cumsum(counts), np.cumsum(counts * length)
    best = -(-int(total[-1]) // room)
    for small in range(1, room // 2 + 1):
        alone = int(items[-1] - items[room - small])
        paired = int(items[room - small] - items[room // 2])
        left = paired * room - int(total[room - small] - total[room // 2])
        middle = int(total[room // 2] - total[small - 1])
        best = max(best, alone + paired + max(0, -(-(middle - left) // room)))
    return best


def fillings(counts: np.ndarray, room: int, most: int) -> list[list[int]]:
    """Undominated ways to fill ``room`` from the lengths at hand, least waste first, at most ``most``.

    One item of the full length dominates every other filling. Otherwise the
    largest item comes first and the rest is filled in turn; a filling that
    leaves room for another item is dominated and not listed.
    """
    there = np.flatnonzero(counts[: room + 1])
    if not len(there):
        return [[]]
    if there[-1] == room:
        return [[room]]
    pairs = there[(counts[room - there] > (2 * there == room)) & (2 * there >= room)]
    if len(pairs):
        return [[int(a), int(room - a)] for a in pairs[::-1][:most]]
    found: list[tuple[int, list[int]]] = []
    for a in there[::-1][:most]:
        counts[a] -= 1
        rest = fillings(counts, room - int(a), 1)[0]
        counts[a] += 1
        waste = room - int(a) - sum(rest)
        found.append((waste, [int(a), *rest]))
        if not waste:
            break
    return [x for _, x in sorted(found, key=lambda x: x[0])[:most]]


def complete_bins(counts: np.ndarray, branches: int = 8, dives: int = 24) -> list[tuple[int, list[int]]]:
    """Pack ``counts[n]`` items of each length ``n`` into few bins of ``len(counts) - 1``, as (bins, lengths in each).

    Bin completion: the largest item left gets a bin, completed by an
    undominated filling, as many times as the counts allow. The first descent
    takes the best-fitting filling each time and is the incumbent. Further
    descents branch to the next filling at one bin, and stop as soon as their
    waste rules out a better packing. After ``dives`` descents the last bins are
    packed anew by full backtracking, more of them each time. The search ends when
    the incumbent meets the lower bound, when all bins have been searched, or after
    ``SEARCH_STEPS``.
    """
    room, total = len(counts) - 1, int((counts * np.arange(len(counts))).sum())
    bound = least_bins(counts)
    best: list[tuple[int, list[int]]] = []
    fewest, turn = None, None
    for dive in range(dives):
        left, packed, bins, waste, step = counts.copy(), [], 0, 0, 0
        largest = room
        while True:
            while largest and not left[largest]:
                largest -= 1
            if not largest:
                break
            left[largest] -= 1
            ways = fillings(left, room - largest, branches if step == turn else 2)
            left[largest] += 1
            one = [largest, *ways[min(len(ways) - 1, 1 if step == turn else 0)]]
            lengths, uses = np.unique(one, return_counts=True)
            times = int((left[lengths] // uses).min())
            left[lengths] -= times * uses
            packed.append((times, one))
            bins, waste, step = bins + times, waste + times * (room - sum(one)), step + 1
            if fewest is not None and waste > (fewest - 1) * room - total:
                break
        if not left.any() and (fewest is None or bins < fewest):
            best, fewest = packed, bins
        if fewest <= bound:
            break
        turn = max(0, len(best) - 2 - dive)
    return best if fewest <= bound else _search_last_bins(best, room, fewest - bound)


def _search_last_bins(packed: list[tuple[int, list[int]]], room: int, most: int) -> list[tuple[int, list[int]]]:
    """Save up to ``most`` bins by packing the last bins anew: two of them, then four, and so on up to all."""
    steps, size = [SEARCH_STEPS], 2
    while most and steps[0] > 0:
        kept, last = list(packed), []
        while kept and len(last) < size:
            times, lengths = kept.pop()
            taken = min(times, size - len(last))
            last += [lengths] * taken
            if times > taken:
                kept.append((times - taken, lengths))
        found = _fit([x for lengths in last for x in lengths], room, len(last) - 1, steps)
        if found is not None:
            packed, most = kept + [(1, lengths) for lengths in found], most - 1
        elif kept:
            size *= 2
        else:
            break
    return packed


def _fit(items: list[int], room: int, bins: int, steps: list[int]) -> list[list[int]] | None:
    """Pack ``items`` into at most ``bins`` bins, or None if that is impossible or the ``steps`` run out.

    The largest item left gets a bin. Every filling beside it that leaves no room
    for another item is tried, least waste first, unless it wastes more than the
    bins can spare. What has failed once is not tried again.
    """
    lengths = sorted(set(items), reverse=True)
    failed: set[tuple[int, ...]] = set()

    def beside(left: list[int], at: int, free: int, spare: int) -> Iterator[tuple[int, list[int]]]:
        while at < len(lengths) and (lengths[at] > free or not left[at]):
            at += 1
        if at == len(lengths):
            if free <= spare and not any(n and x <= free for n, x in zip(left, lengths)):
                yield free, []
            return
        steps[0] -= 1
        if steps[0] < 0:
            return
        left[at] -= 1
        for waste, rest in beside(left, at, free - lengths[at], spare):
            yield waste, [at, *rest]
        held, left[at] = left[at] + 1, 0
        skipped = list(beside(left, at + 1, free, spare))
        left[at] = held
        # Without this length nothing may be left that it would fit beside.
        yield from ((waste, rest) for waste, rest in skipped if waste < lengths[at])

    def place(left: list[int], bins: int) -> list[list[int]] | None:
        first = next((i for i, n in enumerate(left) if n), None)
        if first is None:
            return []
        spare = bins * room - sum(n * x for n, x in zip(left, lengths))
        if spare < 0 or steps[0] < 0 or (bins, *left) in failed:
            return None
        left[first] -= 1
        for _, filling in sorted(beside(left, first, room - lengths[first], spare)):
            rest = list(left)
            for i in filling:
                rest[i] -= 1
            found = place(rest, bins - 1)
            if found is not None:
                return [[lengths[first], *(lengths[i] for i in filling)], *found]
        left[first] += 1
        failed.add((bins, *left))
        return None

    return place([items.count(x) for x in lengths], bins)


def pack(pieces: DataFrame, order: list[str], length: str = "length", tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a place in as few sequences of ``tokens`` as can be found.

    Adds ``sequence_id`` and ``offset`` (its first token's place there; no gaps)
    to ``pieces``, whose lengths lie between 1 and ``tokens``. ``order`` names
    columns that tell pieces apart. ``pieces`` is read twice, so it should be a
    stored table. An empty table gives an empty result.
    """
    size = F.col(length).cast("int")
    counts = np.zeros(tokens + 1, np.int64)
    for at, n in pieces.groupBy(size).count().collect():
        counts[at] = n
    parts = counts // PART_PIECES + 1
    begin = np.cumsum(parts) - parts
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.get(F.lit(parts.tolist()), size)).cast("int"))
    held = np.zeros(parts.sum(), np.int64)
    for at, part, n in dealt.groupBy(size, "_part").count().collect():
        held[begin[at] + part] = n
    # Pieces of the same length in earlier parts.
    first = np.cumsum(held) - held - np.repeat(np.cumsum(counts) - counts, parts)
    places, taken, sequence = [], np.zeros(tokens + 1, np.int64), 0
    for times, lengths in complete_bins(counts):
        offset = 0
        for size in lengths:
            places.append((size, taken[size], sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    size, rank, base, offset = np.array(sorted(places), np.int64).reshape(-1, 4).T
    at = (size << 48) + rank

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        n = length.to_numpy(np.int64)
        number = first[begin[n] + part.to_numpy()] + number.to_numpy() - 1
        slot = np.searchsorted(at, (n << 48) + number, "right") - 1
        return pd.DataFrame({"sequence_id": base[slot] + number - rank[slot], "offset": offset[slot]})

    number = F.row_number().over(Window.partitionBy(length, "_part").orderBy(*order))
    return (dealt.withColumn("_number", number).withColumn("_place", place(length, "_part", "_number"))
            .select(*pieces.columns, "_place.*"))


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise and pack ``docs``: the place of every piece, with a checksum of its ids."""
    pieces = tokenize(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(Workspace(spark, "packing").keep(pieces), ["doc_id", "piece"])


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table packed into sequences of 2048 tokens of the word tokenizer in ``TOKENIZER_DIR``."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return packed_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
