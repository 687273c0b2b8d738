"""Ranked search compared with SQL that scores every document. Texts are made up."""

import os

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from eventtally.llm import jobs, search
from eventtally.llm.wordscan import SLICE_BYTES, word_bytes, word_slices

ITEMS = [(1, "the red fox and the river"), (2, None), (3, "!?"), (1, "the red fox and the river"), (4, "été 12 fox")]


def by_sql(documents, benchmark):
    """``documents`` and ``benchmark`` are used by name."""
    return set(duckdb.sql(jobs.item_matches_sql()).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_documents(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    tables = [duckdb.read_parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark")]
    found = jobs.item_matches(spark, folder).collect()
    assert {tuple(r) for r in found} == by_sql(*tables)
    assert len({(r.item_id, r["rank"]) for r in found}) == len(found)


def test_small_blocks_ties_and_odd_rows(spark, monkeypatch):
    texts = ["The red fox.", "a river, the RIVER", None, "", "the the the fox", "été", "the red fox and a river " * 30_000]
    rows = [(n, texts[n % len(texts)], -n) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = by_sql(*[pa.Table.from_pylist([r.asDict() for r in t.distinct().collect()], schema=pa.schema([(t.columns[0], "int64"), ("text", "string")])) for t in (docs.drop("score"), items)])
    assert {tuple(r) for r in search.top_documents(docs, items).collect()} == expected
    assert {tuple(r) for r in search.top_documents(docs, items, max_block_bytes=30).collect()} == expected
    assert search.top_documents(docs.limit(0), items).collect() == []
    assert search.top_documents(docs, items.limit(0)).collect() == []


def test_search_stops_early_with_the_same_result():
    draw = np.random.default_rng(1)
    n_docs, n_words = 3000, 40
    word = np.concatenate([np.sort(draw.choice(n_words, 6, replace=False)) for _ in range(n_docs)])
    impact = draw.pareto(1.0, len(word)).astype(np.int64) + 1
    lists = search.ImpactLists(np.arange(n_docs + 1) * 6, word, impact, n_words)
    words, times = np.array([3, 8, 21]), np.array([1, 2, 1])
    wanted = np.zeros(n_words, np.int64)
    wanted[words] = times
    scores = (impact * wanted[word]).reshape(-1, 6).sum(axis=1)
    best = np.lexsort((np.arange(n_docs), -scores))[:5]
    read = []
    lists.document = type("Counted", (), {"__getitem__": lambda _, at, d=lists.document: read.append(len(at)) or d[at]})()
    found, top = lists.best(words, times, 5, 0)
    assert found.tolist() == best.tolist() and top.tolist() == scores[best].tolist()
    assert sum(read) < (wanted[word] > 0).sum() / 2


def test_long_texts_are_cut_between_words():
    text = b"word " * SLICE_BYTES + b"x" * (3 * SLICE_BYTES) + b" end"
    parts = [data.tobytes() for _, data, _ in word_slices(pa.array([b"a", text, b"b"], pa.binary()), word_bytes())]
    assert b"".join(parts) == b"a" + text + b"b"
    assert sum(len(p.split()) for p in parts[1:-1]) == len(text.split())
