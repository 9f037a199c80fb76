"""Words of many texts at once, found and hashed on the bytes of an Arrow batch.

A word separator table maps each byte to zero (separator) or to the value that
stands for it, so lower-casing A-Z costs nothing extra. All bytes of characters
outside ASCII are above 127, so separators never cut a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Text bytes handled together; bounds the memory of the arrays below."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Words(NamedTuple):
    start: np.ndarray
    """Byte at which each word starts."""
    end: np.ndarray
    """Byte after each word."""
    first: np.ndarray
    """Index of each text's first word, and the number of words at the end."""


def byte_table(separators: bytes, fold: bool = True) -> np.ndarray:
    """Byte to value: 0 for ``separators``, one value for both cases of A-Z unless ``fold`` is false."""
    table = np.arange(1, 257, dtype=np.uint64)
    if fold:
        table[65:91] = table[97:123]
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows of about ``SLICE_BYTES`` of text.

    Yields the rows, the bytes of their texts, and where each text starts in
    them (with the total at the end). A null text has no bytes. A longer single
    text is one slice.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_string())
        _, places, data = texts.buffers()
        at = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            after = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
            after = min(after, len(texts))
            yield batch.slice(row, after - row), held[at[row] : at[after]], at[row : after + 1] - at[row]
            row = after


def find_words(values: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Runs of non-zero ``values`` within each text; a run is also cut before each place in ``cuts``."""
    inside = values != 0
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[:1], after[-1:] = False, False
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(values))]
    if cuts is not None:
        edges = np.concatenate([edges, cuts])
    before[edges] = False
    after[edges - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, offsets))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def hash_words(values: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's values, the same wherever the word stands."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(SLICE_BYTES, 1 << (len(values) - 1).bit_length()))
    total = np.add.reduceat(mix(values) * up[: len(values)], words.start)
    return mix(total * down[words.start])
