"""Repeated lines against a count in plain Python. All texts are made up."""

from collections import defaultdict

import numpy as np

from eventtally.llm import lines
from eventtally.llm.cuckoo import CuckooFilter
from eventtally.llm.lines import LineIndex, drop_repeated

SPACE = " \t\n\x0b\x0c\r"
SHARED = "This line appears in many of the documents"
DOCS = [
    (1, f"{SHARED}\nonly here, and long enough to count\nshort\n"),
    (2, f"  {SHARED.upper()}\t\nshort"),
    (3, f"short\r\n{SHARED}\n{SHARED}"),
    (4, None),
    (5, ""),
    (6, "ÄÖÜ" * 6 + "äö"),
    (7, "ÄÖÜ" * 6 + "äö\n" + "x" * 100_000),
    (8, "\n\n" + "ÄÖÜ" * 6 + "äö \n" + "ÄÖÜ" * 6 + "äö"),
    (None, SHARED),
]


def expected(docs):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    holders = defaultdict(list)
    for i, text in docs:
        for k in {key(x) for x in (text or "").split("\n")}:
            if len(k) >= 20:
                holders[k].append(-1 if i is None else i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == (-1 if i is None else i)]
        out[i] = (len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept))
    return out


def result(docs, index):
    return {r.doc_id: (r.lines.n_lines, r.lines.n_dropped, r.lines.text) for r in drop_repeated(docs, index).collect()}


def test_drops_lines_and_takes_it_back(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    index = LineIndex.of(frame(DOCS[:2]))
    assert result(frame(DOCS[:2]), index) == expected(DOCS[:2])
    index = index.add(frame(DOCS[2:]))
    assert result(frame(DOCS), index) == expected(DOCS)
    rest = [d for d in DOCS if d[0] not in (3, 7)]
    assert result(frame(rest), index.delete(frame([d for d in DOCS if d[0] in (3, 7)]))) == expected(rest)


def test_repeated_rows_are_one_document(spark):
    docs = [(1, SHARED), (1, SHARED), (2, SHARED)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    index = LineIndex.of(frame(docs))
    assert result(frame(docs), index) == {1: (1, 0, SHARED), 2: (1, 0, SHARED)}
    index = index.add(frame([(2, SHARED), (3, SHARED)]))
    assert result(frame(docs), index) == {1: (1, 1, ""), 2: (1, 1, "")}


def test_filters_too_large_to_send_are_used_by_shard(spark, monkeypatch):
    monkeypatch.setattr(lines, "MAX_FILTER_BYTES", 0)
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", 7)
    docs = DOCS + [(10 + i, "\n".join(f"a line that stands in several documents {j}" for j in range(i, i + 30))) for i in range(20)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    index = LineIndex.of(frame)
    assert index.n_shards > 3 and index.filters.count() > 3
    assert result(frame, index) == expected(docs)
    unique = spark.createDataFrame([(99, "\n".join(f"a line that stands in no other document {j}" for j in range(500)))], "doc_id long, text string")
    assert index.candidates(unique, "doc_id", "text").count() < 50


def test_filters_grow(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    many = "\n".join(f"a line that comes with the later documents {j}" for j in range(9000))
    docs = DOCS + [(i, many) for i in (20, 21, 22)]
    index = LineIndex.of(frame(DOCS)).add(frame(docs[len(DOCS) :]))
    assert index.filters.where("full").isEmpty()
    assert result(frame(docs), index) == expected(docs)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated(none, LineIndex.of(none)).collect() == []


def test_cuckoo_filter_keeps_and_forgets():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    f = CuckooFilter(len(keys))
    f.add(keys)
    assert not f.full and f.contains(keys).all()
    assert f.contains(rng.integers(0, 1 << 63, 20_000).astype(np.uint64)).mean() < 0.001
    f.remove(keys[:5000])
    assert f.contains(keys[5000:]).all() and f.contains(keys[:5000]).mean() < 0.01
    small = CuckooFilter(10)
    small.add(keys)
    assert small.full and small.contains(keys).all()
