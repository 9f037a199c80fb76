"""Operators on texts, held against plain versions and on odd rows. All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from statframe.llm import decontamination, language, near_duplicates, packing, personal_data, quality, sharding

SCHEMA = "doc_id long, text string, size string, score string"
LONG = "word " * 60_000


def made_up_text(rng, words=60):
    return " ".join(rng.choice(["lorem", "ipsum", "dolor", "sit", "amet", "Élan", "über", "x1"]) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty, blank, very long, repeated and nearly repeated texts, a repeated row, clashing column names."""
    rng = random.Random(1)
    texts = [None, "", "  \n ", "\x00", "one", "One", LONG, LONG + "end"]
    for _ in range(25):
        base = made_up_text(rng, rng.randrange(5, 200))
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [base, base.upper(), " ".join(words)]
    rows = [(i, t, None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(odd_docs):
    texts = {r.doc_id: shingles(r.text) for r in odd_docs.collect()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(texts[a] & texts[b])
            if a < b and both and 100 * both >= 85 * len(texts[a] | texts[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    for row in near_duplicates.near_duplicates(odd_docs).collect():
        assert (row.n_shingles, row.component_id, row.kept) == (len(texts[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 400)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[: 100 - i % 8] + [f"own{i}"])) for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_parts_of_large_groups_are_linked_as_all_pairs_would(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    # Made-up texts: windows sliding over one run of words link in a chain, the
    # copies of one window are a tight group, and the last ones stand apart.
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[5 * i : 5 * i + 100]) for i in range(30)]
    texts += [" ".join(words[200:300] + [f"own{i}"]) for i in range(25)]
    texts += [" ".join(words[12 * i : 12 * i + 40] + [f"far{i}-{k}" for k in range(60)]) for i in range(20)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert len(set(group)) > 20


def test_signatures_estimate_the_shared_part():
    one, two = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    from statframe.llm.words import mix

    places = near_duplicates.signatures(mix(np.concatenate([one, two])), np.array([0, 1000, 2000]))
    assert abs((places[0] == places[1]).mean() - 800 / 1200) < 0.12


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bands_find_pairs_at_any_threshold(percent):
    places = near_duplicates.band_places(percent)
    assert (1 - (percent / 100) ** places) ** (near_duplicates.PLACES // places) <= 5e-5


def test_tokens_match_the_tokenizer_and_pieces_tile_sequences(odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.tokenize(odd_docs, path, tokens=64).cache()
    ids = {}
    for row in pieces.orderBy("doc_id", "piece").dropDuplicates(["doc_id", "piece"]).collect():
        ids.setdefault(row.doc_id, {})[row.start] = np.frombuffer(row.ids, "<u4").tolist()
    for row in odd_docs.collect():
        want = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert [i for start in sorted(ids[row.doc_id]) for i in ids[row.doc_id][start]] == want
    filled = {}
    for row in packing.pack(pieces, ["doc_id", "piece"], tokens=64).collect():
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(map(len, filled.values())) == pieces.count()
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


@pytest.mark.parametrize("seed", range(6))
def test_bin_completion_is_close_to_the_bound(seed):
    rng = np.random.default_rng(seed)
    counts = np.bincount(rng.integers(1, 100, 300), minlength=101)
    packed = packing.complete_bins(counts)
    used = np.zeros(101, int)
    for times, lengths in packed:
        assert sum(lengths) <= 100
        np.add.at(used, lengths, times)
    assert (used == counts).all() and sum(t for t, _ in packed) <= packing.least_bins(counts) + 1


@pytest.mark.parametrize("part", [1, 7, 1000])
def test_common_lengths_are_numbered_in_parts(spark, monkeypatch, part):
    monkeypatch.setattr(packing, "PART_PIECES", part)
    lengths = [64] * 60 + [40, 24] * 20 + list(range(1, 64))
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    filled = {}
    for row in packing.pack(pieces, ["id"], tokens=64).collect():
        assert row.length == lengths[row.id]
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(map(len, filled.values())) == len(lengths) and len(filled) == -(-sum(lengths) // 64)
    for places in filled.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64


def fewest_bins(items, room):
    """The true minimum, by the best way to end with each subset of the items: bins begun, and room used in the last."""
    best = {0: (1, 0)}
    for subset in range(1, 1 << len(items)):
        ways = []
        for i, size in enumerate(items):
            if subset >> i & 1:
                bins, used = best[subset ^ (1 << i)]
                ways.append((bins, used + size) if used + size <= room else (bins + 1, size))
        best[subset] = min(ways)
    return best[(1 << len(items)) - 1][0]


def test_small_packings_are_the_best_possible():
    rng = random.Random(9)
    cases = [(50, [11, 11, 15, 17, 18, 18, 18, 19, 20, 20, 22])]
    cases += [(room, [rng.randrange(room // 6, room // 2 + 2) for _ in range(rng.randrange(1, 11))]) for room in [20, 30, 50] * 60]
    for room, items in cases:
        packed = packing.complete_bins(np.bincount(items, minlength=room + 1))
        assert sorted(x for times, lengths in packed for x in times * lengths) == sorted(items)
        assert all(sum(lengths) <= room for _, lengths in packed)
        assert sum(times for times, _ in packed) == fewest_bins(items, room), (room, items)


def test_passages_match_a_plain_search(spark, odd_docs):
    some = [r.text for r in odd_docs.where("doc_id between 10 and 30").collect()]
    items = [(1, " ".join(some[0].split()[:30])), (2, "One!"), (3, None), (4, "?!"), (10, some[3]), (11, some[3])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    for row in decontamination.mark_passages(odd_docs, bench).collect():
        w, hit, seen = words(row.text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    seen |= windows[tuple(w[i : i + size])]
        assert row.n_words == len(w) and row.hit_items == sorted(seen) and row.size is None and row.score == "kept"
        assert {i for s in row.hits for i in range(s.first, s.after)} == hit


def test_large_benchmarks_take_several_passes(spark, odd_docs, monkeypatch):
    bench = odd_docs.where("doc_id between 10 and 20").selectExpr("doc_id item_id", "text")
    once = decontamination.mark_passages(odd_docs, bench).orderBy("doc_id").collect()
    size = sum(len(r.text or "") for r in bench.collect())
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", size // 5)
    assert decontamination.mark_passages(odd_docs, bench).orderBy("doc_id").collect() == once


def test_items_without_a_name_are_found_but_not_listed(spark):
    docs = spark.createDataFrame([(1, "so one two it is"), (2, "three")], "doc_id long, text string")
    bench = spark.createDataFrame([(None, "one two"), (7, "one two"), (None, "three"), (None, None)], "item_id long, text string")
    found = decontamination.mark_passages(docs, bench).orderBy("doc_id").collect()
    assert [([tuple(h) for h in r.hits], r.hit_items) for r in found] == [([(1, 3)], ["7"]), ([(0, 1)], [])]


def test_shards_are_even_and_whole(odd_docs):
    docs = odd_docs.where("doc_id not in (6, 7)")
    found = sharding.shard(docs, 4).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    sizes = [sum(r["size"] for r in found if r.shard == s) for s in range(4)]
    assert len(found) == docs.count() and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r["size"] == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in found)


def test_more_ranges_for_more_rows_keep_shards_even(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 2)
    docs = spark.range(800).selectExpr("id AS doc_id", "repeat('x', CAST(id % 50 AS INT)) || id % 400 AS text")
    found = sharding.shard(docs, 4).toPandas()
    assert len(found) == 800 and found.groupby("shard")["size"].sum().agg(lambda s: s.max() - s.min()) <= 110
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert (found.groupby("text_crc32")["shard"].nunique() > 1).sum() <= 3


def test_copies_of_one_text_fill_several_shards(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, 'the same text', concat('text ', id)) text")
    sizes = [r["bytes"] for r in sharding.shard(docs, 8).groupBy("shard").agg({"size": "sum"}).toDF("shard", "bytes").collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 30


def test_languages_are_told_apart_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.95


def test_texts_without_letters_have_no_language(spark, odd_docs):
    parser = language.CrossParser({"a": "lorem ipsum dolor sit amet", "b": "über élan über"})
    found = {r.doc_id: r for r in language.identify(odd_docs, parser).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in range(4))
    assert all(r.lang_pred in "ab" and 0 <= r.score <= 1 for i, r in found.items() if i > 3)
    assert {r.lang_pred for r in language.identify(odd_docs, None).collect()} == {"und"}


def test_automaton_accepts_exactly_the_substrings():
    text = [random.Random(5).randrange(3) for _ in range(60)]
    steps = language.suffix_automaton(text)
    inside = {tuple(text[i:j]) for i in range(60) for j in range(i + 1, min(60, i + 6) + 1)}
    for code in range(3**5):
        word, state = [code // 3**k % 3 for k in range(5)], 0
        for symbol in word:
            state = steps[state].get(symbol) if state is not None else None
        assert (state is not None) == (tuple(word) in inside)


@pytest.mark.parametrize("line", [1, 7, 256])
def test_phrases_match_a_plain_parse(monkeypatch, line):
    monkeypatch.setattr(language, "LINE", line)
    rng = random.Random(line)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randrange(1, 9)))
    samples = {"one": " ".join(word("aab") for _ in range(40)) + " aaa", "two": " ".join(word("abcd") for _ in range(200))}
    texts = ["", "a", "a" * 500, "ab " * 150, samples["two"], *(" ".join(word("abcdx") for _ in range(rng.randrange(1, 120))) for _ in range(30))]
    parser = language.CrossParser(samples)
    found = parser.phrases(*language.letters_of(texts))
    for text, row in zip(texts, found):
        for name, phrases in zip(parser.languages, row):
            phrase, expected = "", 1
            for letter in text:
                if phrase + letter in samples[name]:
                    phrase += letter
                else:
                    phrase, expected = letter if letter in samples[name] else "", expected + 1
            assert phrases == expected


def test_each_script_keeps_its_own_letters(monkeypatch):
    monkeypatch.setattr(language, "LETTERS", 20)
    rng = random.Random(5)
    latin, greek = "abcdefghijklmnopqrstuvw", "αβγδεζηθικλμνξοπρστυφχψ"
    parser = language.CrossParser({"latin": "".join(rng.choices(latin, k=5000)), "greek": "".join(rng.choices(greek, k=300))})
    assert len(set(map(chr, parser.known)) & set(greek)) == len(set(map(chr, parser.known)) & set(latin)) == 20


def test_quality_is_learned_from_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    found = quality.document_quality(spark, f"{data_dir}/sf0.01").where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in found) / len(found) > 0.9


def test_line_marginals_match_all_labelings():
    rng = np.random.default_rng(2)
    field = quality.LineField(np.zeros(3), np.ones(3))
    field.weights, field.pairs = rng.normal(size=3), rng.normal(size=(2, 2))
    features = rng.normal(size=(5, 3))
    good, _ = field.marginals(features, np.array([0, 5]))
    weight, total = np.zeros(5), 0.0
    for code in range(32):
        state = np.array([code >> k & 1 for k in range(5)])
        chance = np.exp((features @ field.weights) @ state + sum(field.pairs[a, b] for a, b in zip(state, state[1:])))
        weight, total = weight + chance * state, total + chance
    assert np.allclose(good, weight / total)


def test_odd_texts_get_a_quality_score(odd_docs):
    features, first, _ = quality.line_features(np.frombuffer(b"good line\n!!! !!!\n", np.uint8), np.array([0, 10, 18]))
    field = quality.fit_field(features, first, np.array([1, 0]))
    rows = quality.rate(odd_docs, field).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def test_pattern_spans_match_plain_patterns():
    rng = random.Random(4)
    parts = ["a.b@c.de", "@", "x_", "1.2.3.4", ".5", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-0199", "+", "-", " ", "\n", "7", "é", "007.0.0.1"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        want = []
        for kind, (name, pattern) in enumerate(PATTERNS.items()):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
                fits = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if name == "ip" else False,
                        "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0, "phone": 9 <= len(digits) <= 15}
                if fits[name]:
                    want.append((m.start(), kind, m.end()))
        assert personal_data.pattern_spans(text) == sorted(want), text


def test_numbers_of_any_length_are_judged():
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"{zeros}1.2.3.{zeros}") == [(0, 1, 10_006)]
    assert personal_data.pattern_spans(f"1.2.3.{'9' * 5000}") == []


def test_similar_tokens_are_linked():
    """Made-up numbers, with and without a country code, and words that repeat further and further on."""
    text = "+1-555-010-7788 x 555-010-7788 y 010-7788 z 010-7789 " + "id4x . . . " * 5
    graph = personal_data.Graph([text], [personal_data.pattern_spans(text)])
    assert graph.links[1].tolist() == [[0, 1], [0, 2], [4, 5], [4, 6], [4, 7], [4, 8]]


def test_messages_equal_exact_chances_on_trees():
    rng = np.random.default_rng(1)
    graph = personal_data.Graph([], [])
    graph.shapes, graph.state = rng.normal(size=(5, 3)), np.array([0, 0, 2, 0, 0])
    graph.links = [np.array([[0, 1], [1, 2]]), np.array([[1, 3], [3, 4]])]
    field = personal_data.SkipChainField.__new__(personal_data.SkipChainField)
    field.weights = rng.normal(size=(3, 5))
    field.pairs = [x + x.T for x in rng.uniform(0.1, 2, (2, 5, 5))]
    own, exact = np.exp(graph.shapes @ field.weights), np.zeros((5, 5))
    for states in itertools.product(range(5), repeat=5):
        if states[2] == 2:
            chance = np.prod([own[i, s] for i, s in enumerate(states) if i != 2])
            for links, pair in zip(graph.links, field.pairs):
                chance *= np.prod([pair[states[a], states[b]] for a, b in links])
            exact[range(5), states] += chance
    assert field.chances(graph) == pytest.approx(exact / exact.sum(1, keepdims=True), abs=1e-3)


def test_repeated_tokens_share_what_is_known(spark):
    """A phone number without its country code is found where the full one is given elsewhere. Numbers are made up."""
    texts = [f"call +1 (555) 010-{n} now, order {n} of {n + 5}" for n in range(1000, 1400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    field = personal_data.learn(docs)
    again = spark.createDataFrame([(1, "call +1 (555) 010-7788 or later (555) 010-7788 again"), (2, None), (3, ""), (4, "7" * 50_000 + "@")], docs.schema)
    found = {r.doc_id: r for r in personal_data.find_personal_data(again, field).collect()}
    assert len(found[1].pattern_spans) == 1 and len(found[1].spans) == 2
    assert not found[2].spans and not found[3].spans and not found[4].pattern_spans
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(again, field).collect()}
    assert masked[1] == "call <phone> or later <phone> again" and masked[2] is None and masked[3] == ""


def test_empty_tables_give_empty_results(spark, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.learn(no_docs, labels) is None
    assert language.learn(no_docs.withColumn("lang", no_docs["text"])) is None
    for result in (near_duplicates.near_duplicates(no_docs), packing.packed_documents(spark, no_docs, path), sharding.shard(no_docs),
                   decontamination.mark_passages(no_docs, items), language.identify(no_docs, None), quality.rate(no_docs, None),
                   personal_data.find_personal_data(no_docs, personal_data.learn(no_docs))):
        assert result.count() == 0


def test_item_checksum_of_clean_documents(spark, data_dir):
    rows = decontamination.document_contamination(spark, f"{data_dir}/sf0.001").where("not contaminated").collect()
    assert rows and {r.items_sha256 for r in rows} == {hashlib.sha256(b"").hexdigest()}
