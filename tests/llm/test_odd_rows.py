"""Nulls, empty and repeated texts, ties and clashing columns. Texts are made up."""

import pytest
from pyspark.sql import functions as F

from eventtally.llm import chat, fingerprints, language, mixing, quality, secret_scan, sharding

WORDS = "some plain words that are here to be counted"
DOCS = [
    (1, WORDS, "en", "a", 1), (2, None, "en", None, 0), (3, "", None, "a", 1), (None, "!!! 12", "de", "b", None),
    (4, "das ist ein kurzer Text über Wörter", "de", "b", 1), (4, "das ist ein kurzer Text über Wörter", "de", "b", 1),
    (5, "word " * 50_000, "en", "a", 0),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string, quality int")


def test_language(docs):
    found = language.with_language(docs, language.fit(docs), column="source").collect()
    assert sorted((r.doc_id or 0, r.source.lang) for r in found) == [
        (0, "und"), (1, "en"), (2, "und"), (3, "und"), (4, "de"), (4, "de"), (5, "en")
    ]


def test_quality(docs):
    scored = quality.with_quality(docs, quality.fit(docs, metadata=("source",)), metadata=("source",)).collect()
    assert len(scored) == len(DOCS) and all(0 <= r.quality_score <= 1 for r in scored)
    assert quality.with_quality(docs, quality.fit(docs.limit(0))).first().quality_score == 0.5


def test_mix(docs):
    taken = mixing.plan_mix(docs).collect()
    assert len(taken) == len(DOCS) and all(0 <= r.mix.copies <= 2 for r in taken)
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.plan_mix(docs.limit(0)).collect() == []
    assert mixing.targets({"b": 10, "a": 100, None: 50}, (3, 1, 2), 1.5, 2) == {"a": 132.0, "b": 20.0, None: 88.0}


def test_shards(docs):
    rows = sharding.shard(docs, 3, column="lang").collect()
    for k in {r.lang.shard for r in rows}:
        slots = sorted(r.lang.slot for r in rows if r.lang.shard == k)
        assert slots == list(range(len(slots)))
    assert len(rows) == len(DOCS) and sharding.shard(docs.limit(0)).collect() == []


def test_equal_texts_share_a_shard(spark):
    texts = [None, "", *(f"text {i % 40} " * 20 for i in range(4000))]
    rows = sharding.shard(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3).collect()
    places, sizes = {}, [0, 0, 0]
    for r in rows:
        places.setdefault(r.text or "", set()).add(r.place.shard)
        sizes[r.place.shard] += len(r.text or "") + sharding.ROW_BYTES
    assert len(places[""]) == 1
    # Each edge between two shards cuts one group at most.
    assert sum(len(shards) - 1 for shards in places.values()) <= 2
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / 3


def test_quality_sample_does_not_depend_on_partitions(spark):
    rows = [(i, f"word{i % 7} and text number {i}", i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = lambda parts: [
        r.quality_score for r in quality.with_quality(docs, quality.fit(docs.repartition(parts), max_rows=50)).orderBy("doc_id").collect()
    ]
    assert scores(1) == scores(5)


def test_fingerprints(docs):
    prints = docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f"))
    rows = {r.doc_id: r.f for r in prints.collect()}
    assert rows[2] == rows[3] and rows[1] != rows[4]
    assert {r[0] for r in prints.select(fingerprints.likeness(F.col("f"), F.col("f"))).collect()} == {1.0}


def test_secrets(spark, docs):
    ratios = secret_scan.fit(secret_scan.labelled_strings(docs))
    # Not a real secret: made up for this test.
    text = "é token=token:abcdefghijkl, Secret = 'abcdefgh1' " + "0123456789abcdef" * 2
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    found = [[(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.with_secrets(rows, ratios).collect()]
    assert found[0] == [(0, 28, 47), (2, 49, 81)] and found[1:] == [[], []]


def test_chat_round_trip(spark):
    turns = [(1, 1, "assistant", "a<|im_end|>\n<\\|b"), (1, 0, None, None), (1, 2, "assistant", ""), (1, None, "user", "<|")]
    rows = chat.prefix_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = rows.orderBy("example").select(chat.read_loss().alias("loss"), chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert [r.loss for r in rows] == [turns[0][3], "", ""]
    assert [tuple(t) for t in rows[-1].turns] == [("", ""), ("assistant", turns[0][3]), ("assistant", ""), ("user", "<|")]
