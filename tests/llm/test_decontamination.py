"""Benchmark passages against a word-by-word search. All texts are made up."""

import re

import pytest

from eventtally.llm.decontamination import decontaminate, mark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS_SCHEMA = "doc_id long, text string, hits int"
ITEM = "One two three, four five six seven eight nine ten eleven TWELVE"
ITEMS = [
    (1, ITEM),
    (2, "über Straße"),
    (10, "one two three four five six seven eight nine ten"),
    (3, None),
    (4, "..."),
    (None, "nameless words here"),
    (2, "über Straße"),
]
DOCS = [
    (1, f"Before it {ITEM}. After it, {ITEM}", 0),
    (2, "one two three four five six seven eight nine", 0),
    (3, "auf der über\nSTRASSE über_straße", 0),
    (4, None, 0),
    (5, "", 0),
    (6, ("x" * 31 + " ") * 70_000 + ITEM.upper(), 0),
    (7, "tail of one two three four five six", 0),
    (7, "seven eight nine ten eleven twelve", 0),
    (None, "two nameless  words here", None),
]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    doc = words(text)
    hit, found = set(), set()
    for item, passage in items:
        w = words(passage)
        n = min(window, len(w))
        grams = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1) if n else ():
            if tuple(doc[i : i + n]) in grams:
                hit.update(range(i, i + n))
                found.add(item)
    return len(doc), len(hit), sorted(str(x) for x in found if x is not None)


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_marks_every_hit_word(spark, block):
    docs = spark.createDataFrame(DOCS, DOCS_SCHEMA)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = mark_passages(docs, items, max_block_bytes=block).collect()
    got = sorted(((r.text or "")[:99], r.text is None, r.hits.n_words, r.hits.n_hit, r.hits["items"]) for r in rows)
    assert got == sorted(((t or "")[:99], t is None, *expected(t, ITEMS)) for _, t, _ in DOCS)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, DOCS_SCHEMA)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert mark_passages(docs.limit(0), items).collect() == []
    assert {r.hits.n_hit for r in mark_passages(docs, items.limit(0)).collect()} == {0}


def test_removes_documents_or_spans(spark):
    docs = spark.createDataFrame(DOCS, DOCS_SCHEMA)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    clean = decontaminate(docs, items)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [2, 4, 5, 7, 7]
    cut = {r.doc_id: r.text for r in decontaminate(docs, items, remove="spans").where("doc_id < 4").collect()}
    assert cut[1] == "Before it . After it, "
    assert cut[2] == DOCS[1][1]
