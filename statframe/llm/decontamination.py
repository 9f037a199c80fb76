"""Finding benchmark passages in documents by Wu-Manber search over words.

Every run of ten benchmark words is a pattern. A table of word pairs says how
far the search may move on; only where a pair ends a pattern's prefix are the
patterns with that pair compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.llm.storage import Workspace
from statframe.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 4 << 20
"""Benchmark text searched for in one pass, about; a larger benchmark takes several passes."""

_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case; characters outside ASCII count as letters."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


class WordSearch:
    """Wu-Manber search for word sequences of any length; ``patterns`` maps each to the items that hold it."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list]):
        self.patterns = patterns
        self.shortest = min(map(len, patterns))
        self.block = min(2, self.shortest)
        self.shift: dict = {}
        self.bucket: dict = {}
        for pattern in patterns:
            for end in range(self.block, self.shortest + 1):
                block = self._block(pattern, end)
                self.shift[block] = min(self.shift.get(block, self.shortest), self.shortest - end)
            self.bucket.setdefault(self._block(pattern, self.shortest), []).append(pattern)

    def _block(self, words, end: int):
        return words[end - 1] if self.block == 1 else (words[end - 2], words[end - 1])

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Each occurrence of a pattern as (first word, pattern)."""
        shift, bucket, shortest = self.shift.get, self.bucket, self.shortest
        pairs = words if self.block == 1 else list(zip(words, words[1:]))
        at, far = shortest - self.block, shortest - self.block + 1
        last = len(pairs)
        while at < last:
            move = shift(pairs[at], far)
            if move:
                at += move
                continue
            first = at + self.block - shortest
            for pattern in bucket[pairs[at]]:
                if words[first] == pattern[0] and tuple(words[first : first + len(pattern)]) == pattern:
                    yield first, pattern
            at += 1


def item_windows(items: Iterable[tuple[object, str | None]], size: int = WINDOW_WORDS) -> dict[tuple[bytes, ...], list]:
    """Every run of ``size`` words of each item, or the whole item if it is shorter, with the items that hold it. An item without a name is in no list."""
    found: dict[tuple[bytes, ...], list] = {}
    for item, text in items:
        words = words_of(text)
        for window in {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else ():
            found.setdefault(window, []).extend([item] if item is not None else [])
    return found


def _blocks(items: DataFrame) -> list[str]:
    """Store the benchmark (``item``, ``text``) in folders of bounded size, which the tasks read themselves."""
    total = items.select(F.sum(F.octet_length("text"))).head()[0] or 0
    count = total // BLOCK_BYTES + 1
    path = f"{Workspace(items.sparkSession, 'benchmark').folder}/blocks"
    block = F.pmod(F.xxhash64("item", "text"), F.lit(count))
    items.withColumn("block", block).repartition(count, "block").write.partitionBy("block").parquet(path)
    return [f"{path}/block={k}" for k in range(count)]


@lru_cache(maxsize=1)
def _searches(path: str) -> list[WordSearch]:
    """Searches for the windows of one block, whole windows and shorter items apart. A task's process keeps the last ones."""
    store, folder = fs.FileSystem.from_uri(path)
    if store.get_file_info(folder).type == fs.FileType.NotFound:
        return []
    table = pq.read_table(folder, columns=["item", "text"], filesystem=store, partitioning=None)
    windows = item_windows(zip(table["item"].to_pylist(), table["text"].to_pylist()))
    by_size = [{p: i for p, i in windows.items() if (len(p) == WINDOW_WORDS) == full} for full in (True, False)]
    return [WordSearch(patterns) for patterns in by_size if patterns]


def mark_passages(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Mark where documents repeat passages of benchmark items.

    Adds to ``docs``: ``n_words``; ``hits``, the word ranges [from, to) inside
    an occurrence of ten consecutive item words (or of a whole shorter item),
    merged and in order; ``hit_items``, the ids of those items as sorted
    strings. Columns of these names are replaced. Null texts have no words and
    null or wordless items nothing to find. Passages of an item with a null id are
    hits as well, but no id is listed for them.
    """
    rest = [c for c in docs.columns if c not in ("n_words", "hits", "hit_items")]
    span = "array<struct<first:int,after:int>>"
    marked = docs.select(*rest, F.lit(0).cast("long").alias("n_words"), F.array().cast(span).alias("hits"),
                         F.array().cast("array<string>").alias("hit_items"))
    for block in _blocks(items.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))):
        marked = marked.mapInArrow(_search(block, text), marked.schema)
    return marked


def _search(block: str, text: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = _searches(block)
        for batch in batches:
            counts, hits, items = [], [], []
            names = batch.schema.names
            for value, spans, known in zip(batch.column(text), batch.column("hits"), batch.column("hit_items")):
                words = words_of(value.as_py())
                counts.append(len(words))
                found, seen = [(s["first"], s["after"]) for s in spans.as_py()], set(known.as_py())
                for one in searches:
                    for first, pattern in one.find(words):
                        found.append((first, first + len(pattern)))
                        seen.update(one.patterns[pattern])
                hits.append(_merge(found))
                items.append(sorted(seen))
            new = {"n_words": counts, "hits": hits, "hit_items": items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[n], batch.schema.field(n).type) if n in new else batch.column(n) for n in names], schema=batch.schema)

    return search


def _merge(spans: list[tuple[int, int]]) -> list[dict]:
    merged: list[dict] = []
    for first, after in sorted(spans):
        if merged and first <= merged[-1]["after"]:
            merged[-1]["after"] = max(after, merged[-1]["after"])
        else:
            merged.append({"first": first, "after": after})
    return merged


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which benchmark items they come from."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    marked = mark_passages(docs, read_table(spark, folder, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])
    return marked.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
