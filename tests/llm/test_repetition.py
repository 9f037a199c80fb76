"""Exact duplicates, repeated stretches and spelling variants against plain versions. All texts are made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from statframe.llm import exact_duplicates, periodic_runs, spelling
from statframe.llm.words import mix

TEXTS = "id long, words string, text int, row string"
"""Extra columns whose names clash with those used inside the operators."""


def texts(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], TEXTS)


@pytest.mark.parametrize("block", [1, 3, 256])
def test_exact_duplicates_match_plain_grouping(spark, monkeypatch, block):
    monkeypatch.setattr(exact_duplicates, "BLOCK_BYTES", block)
    rng = random.Random(block)
    made = [" ".join(rng.choice(["ab", "é", "abab", "c"]) for _ in range(rng.randrange(6))) for _ in range(60)]
    rows = list(enumerate([None, "", " \t\r\n", "same", "s a m e", " ", "long " * 300, "long" * 300, "long " * 300 + "x", *made]))
    rng.shuffle(rows)
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for _, i in g}
    found = exact_duplicates.exact_duplicates(texts(spark, rows).repartition(5), "id", "words")
    assert found.columns == ["id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want


def test_one_of_repeated_rows_stays(spark):
    rows = [(7, "a b"), (7, "a b"), (None, "a  b"), (7, "ab"), (None, "c"), (None, "c")]
    found = exact_duplicates.exact_duplicates(texts(spark, rows), "id", "words").collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [(0, 2, False), (0, 2, True), (0, 4, False), (0, 4, False), (0, 4, False), (0, 4, True)]


def test_a_text_that_most_rows_share_is_one_group(spark):
    rows = [(i, "shared text " * 30 if i % 3 else f"own text {i}") for i in range(3000)]
    found = exact_duplicates.exact_duplicates(texts(spark, rows).repartition(7), "id", "words")
    assert {tuple(r) for r in found.groupBy("group_size").count().collect()} == {(1, 1000), (2000, 2000)}
    assert found.where("kept").count() == 1001


def plain_runs(words):
    """Every run found by trying each period at each word."""
    found = {}
    for period in range(1, len(words) // periodic_runs.PERIODS + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(periodic_runs.LEAST_WORDS, periodic_runs.PERIODS * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping(rng, size):
    words = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(size)]
    start, period = rng.randrange(size + 1), rng.randrange(1, 7)
    return [w if i < start or rng.random() < 0.01 else words[min(size - 1, start + (i - start) % period)] for i, w in enumerate(words)]


def test_runs_match_plain_search(monkeypatch):
    rng = random.Random(4)
    for trial in range(400):
        monkeypatch.setattr(periodic_runs, "TREE_WORDS", rng.choice([1, 30, 50_000]))
        made = [looping(rng, rng.randrange(70)) for _ in range(rng.randrange(1, 5))]
        first = np.cumsum([0, *(len(w) for w in made)])
        hashes = mix(np.array(sum(made, []), np.uint64))
        found = sorted(tuple(r) for r in periodic_runs.runs_of_texts(hashes, first).tolist())
        assert found == sorted((start + int(at), length, period) for at, words in zip(first, made) for start, length, period in plain_runs(words)), trial


def test_repeated_words_collapse(spark):
    rows = [(1, None), (2, " "), (3, "no no no no no no\tyes"), (4, "No no No no No no"), (5, "a b c " * 4 + "a d"), (6, "a b c " * 3), (7, "x " * 40_000), (7, "é é z")]
    found = periodic_runs.periodic_runs(texts(spark, rows), "id", "words")
    got = [(r.id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.orderBy("id", "n_words").collect()]
    assert got == [(1, 0, [], ""), (2, 0, [], ""), (3, 7, [(0, 6, 1)], "no yes"), (4, 6, [], "No no No no No no"), (5, 14, [(0, 13, 3)], "a b c d"),
                   (6, 9, [], "a b c a b c a b c"), (7, 2, [], "é é z"), (7, 40_000, [(0, 40_000, 1)], "x")]


def test_run_with_most_periods_is_reported(spark):
    rows = [(1, "a b a b a b a b c d d d d d d d"), (2, "a b a b a b a b c d e d e d e d e"), (3, "plain")]
    best = periodic_runs.run_digests(periodic_runs.periodic_runs(texts(spark, rows), "id", "words"), "id").orderBy("id").collect()
    assert [tuple(r)[:6] for r in best] == [(1, 2, 9, 7, 1, 7000), (2, 2, 0, 8, 2, 4000), (3, 0, None, None, None, None)]
    assert [r.runs_sha256 for r in best] == [hashlib.sha256(t).hexdigest() for t in (b"0,8,2\n9,7,1\n", b"0,8,2\n9,8,2\n", b"")]
    assert best[0].collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()


def plain_forms(counts):
    """Near words found by comparing all pairs, and the chains of forms followed one by one."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = (a, b) if len(a) > len(b) else (b, a)
        return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))

    beside = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(b, key=lambda x: (-counts[x], x)) for w, b in beside.items() if b}
    forms = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}
    found = {}
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        found[word] = (counts[word], len(beside[word]), forms.get(word), counts.get(forms.get(word)), root)
    return found


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(2)
    made = ["".join(rng.choice("abcé") for _ in range(rng.randrange(3, 8))) for _ in range(900)]
    made += ["walkedx"] * 3 + ["walked"] * 12 + ["walker"] * 50 + ["WALKER"] * 50 + ["ÉTUDES"] * 4 + ["études"] * 3 + ["x" * 3000] * 3 + ["x" * 2999] * 9
    rng.shuffle(made)
    rows = [(None, None), (1, ""), *((i, "12-" + "_".join(made[i::40])) for i in range(40))]
    lower = collections.Counter(w.encode().lower().decode() for w in made)
    want = plain_forms({w: n for w, n in lower.items() if len(w) >= 5 and n >= 3})
    found = spelling.spelling_variants(texts(spark, rows), "words")
    assert {r.word: tuple(r)[1:] for r in found.collect()} == want
    assert want["walkedx"][4] == "walker" and "Études".lower() in want


@pytest.mark.parametrize("operator", [exact_duplicates.exact_duplicates, periodic_runs.periodic_runs, lambda docs, key, text: spelling.spelling_variants(docs, text)])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(texts(spark, []), "id", "words").count() == 0
