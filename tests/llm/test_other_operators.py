"""Archives, chats, vectors and the pipeline. All contents are made up for the tests."""

import random

import numpy as np
import pytest

import corpus_pipeline
from statframe.llm import chat, neighbours, warc
from statframe.llm.components import connected_components
from statframe.llm.storage import Workspace


@pytest.mark.parametrize("step", [61, 4096, 1 << 20])
def test_archives_give_back_every_page(spark, monkeypatch, step):
    monkeypatch.setattr(warc, "RANGE_BYTES", step)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3000)
    rng = random.Random(3)
    html = [None, "", "same", "same", "WARC/1.1 \x1f\r\n\r\n", "long " * 30_000] + ["".join(chr(rng.randrange(32, 900)) for _ in range(200)) for _ in range(30)]
    rows = [(i, None if i % 5 == 0 else f"http://example.com/{i}?a=b c\n", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {int(r.page): r for r in warc.read_archives(warc.write_archives(pages, Workspace(spark, "test").folder)).collect()}
    assert len(found) == len(rows)
    for i, _, text in rows:
        first = next(k for k, other in enumerate(html) if (other or "") == (text or ""))
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if first == i else ("revisit", str(first)))
        assert found[i].payload_bytes == len((text or "").encode())
        assert found[i].payload == (bytearray((text or "").encode()) if first == i else None)


def test_no_pages_make_no_archive(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, Workspace(spark, "test").folder)).count() == 0


def test_events_fold_into_final_messages(spark):
    log = [(1, 1, 1, "user", "delta", "helo"), (1, 1, 2, None, "edit", "hello"), (1, 2, 3, "assistant", "delta", "dra"), (1, 2, 4, "assistant", "delta", "ft"),
           (1, 2, 5, "assistant", "regenerate", None), (1, 2, 7, "assistant", "delta", "there"), (1, 2, 6, "assistant", "delta", "hi "), (2, 1, 1, None, "delta", None)]
    events = spark.createDataFrame(log, "conv_id long, message int, seq int, role string, kind string, text string")
    found = {(r.conv_id, r.message): (r.role, r.text) for r in chat.fold_events(events).collect()}
    assert found == {(1, 1): ("user", "hello"), (1, 2): ("assistant", "hi there"), (2, 1): ("", "")}
    assert chat.conversation_digests(events.where("conv_id = 9")).count() == 0


def test_control_strings_in_texts_come_back(spark):
    rng = random.Random(8)
    rows = [(1, i, rng.choice(["user", "assistant", "a\nb", "<|im_end|>"]), "".join(rng.choice(["<", "|", "\\", "<|im_start|>", "<|im_end|>\n", "x", "\n", "$1"]) for _ in range(rng.randrange(9))))
            for i in range(200)]
    rendered = chat.render(spark.createDataFrame(rows, "conv_id long, message int, role string, text string"))
    row = rendered.select(chat.read_turns(chat.formatted()).alias("turns"), chat.formatted().alias("text"), "segments").head()
    assert [(t.role, t.text) for t in row.turns] == [(r[2], r[3]) for r in rows]
    assert row.text.count(chat.TURN) == len(rows) and sum(s.loss for s in row.segments) == sum(r[2] == "assistant" for r in rows)


@pytest.mark.parametrize("block", [10_000, 400])
def test_neighbours_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0]), (2005, [float("inf")] + [0.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    right = 0
    for q in range(0, 1500, 20):
        scores = (vectors @ vectors[q]).round(9)
        want = [i for i in np.lexsort((np.arange(1500), -scores)).tolist() if i != q][:10]
        right += len(set(want) & set(found[q]))
    assert set(found) == set(range(0, 1500, 20)) and right >= 0.9 * 750
    assert neighbours.nearest_neighbours(table.where("vec_id < 0"), table.where("vec_id < 0")).count() == 0


def test_search_reads_part_of_the_vectors():
    vectors = np.random.default_rng(3).normal(size=(8000, 48))
    index, right = neighbours.Index(np.arange(8000), vectors, np.sqrt((vectors**2).sum(1).max())), 0
    for q in range(0, 8000, 80):
        best = [i for i in np.argsort(-(vectors @ vectors[q])).tolist() if i != q][:20]
        right += len(set(best) & {i for i, _ in index.nearest(vectors[q], q, 20)})
    assert right >= 0.9 * 20 * 100 and index.verified < 0.75 * 8000 * 100


def test_ties_between_different_vectors_go_to_the_smaller_id():
    # All but the first vector score 1 with it, each in a direction of its own.
    vectors = np.eye(200)
    vectors[:, 0] = 1
    index = neighbours.Index(np.arange(200), vectors, 2**0.5)
    assert index.nearest(vectors[0], 0, 20) == [(i, 1.0) for i in range(1, 21)]


def test_pages_without_a_key_are_archived(spark):
    pages = spark.createDataFrame([(None, None, "same"), (None, "http://example.com", "same"), (3, None, "same"), (4, None, "same")], "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(pages, Workspace(spark, "test").folder)).collect()
    assert sorted((r.page or "", r.record_type, r.refers_to) for r in found) == [("", "response", None), ("", "response", None), ("3", "response", None), ("4", "revisit", "3")]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 160)] + [(200, 200), (None, 3), (301, 300), (300, 301)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test")).collect())
    assert found == {**{i: 0 for i in range(1, 31)}, **{k: 100 for k in range(101, 160)}, 301: 300}


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.8 * docs.count(), name
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() <= docs.count()


DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Documents of (id, text, language)."""
    return spark.createDataFrame([(i, text, lang, "a", len(text)) for i, text, lang in rows], DOCUMENT)


def test_pipeline_drops_documents_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    docs = documents(spark, [(1, " ".join(words), "en"), (2, " ".join(words[:86]), "en"), (3, " ".join(words[:70]), "en")])
    # 82 of 100 shingles are shared by 1 and 2, 66 of 82 by 2 and 3.
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()] == [1]


def test_pipeline_tells_rows_of_one_id_apart(spark):
    docs = documents(spark, [(3, "told twice", "en"), (1, "told twice", "en"), (1, "told twice", "en"), (2, "told twice", "en"), (2, "told once", "en")])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.repartition(3), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, "told twice"), (2, "told once")]


def test_pipeline_keeps_documents_without_any_labels(spark):
    docs = documents(spark, [(1, "some words here", None), (2, "élan", None), (3, "12 - 34", None), (4, "", None)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (2, None)]


def test_pipeline_stages_take_odd_and_empty_tables(spark, data_dir):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "some words here", None, None, 15), (4, "some words here", "en", "a", 15), (None, "other text", "en", None, 3)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, f"{data_dir}/sf0.001").collect()
