"""Tokens compared with those of the model's own library. Texts are made up."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventtally.llm import jobs, pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
ODD = ["", " ", "  a  b ", "a\nb\tc", "▁a ▁", "<s> </s><unk>", "<0x41>", "éé", "\x00\x01", "日本語", "😀‍", "a" * 5000, "the " * 20_000]


@pytest.fixture(scope="module")
def coder():
    with open(MODEL, "rb") as f:
        return pieces.PieceCoder(f.read())


def test_agenda_agrees_with_the_library(coder):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choice("ab e\n\t ▁éß日本😀́\x00ﬁ  <s>theing") for _ in range(draw.randrange(40))) for _ in range(3000)]
    ids = coder.encode(texts)
    assert ids.to_pylist() == coder.library.encode(texts)
    assert coder.decode(ids).to_pylist() == coder.library.decode(ids.to_pylist())
    broken = [[243, 300], [243]]  # the first byte of a character, alone
    assert coder.decode(pa.array(broken, pa.list_(pa.int32()))).to_pylist() == coder.library.decode(broken)


def test_a_wrong_token_is_noticed(coder):
    text = pa.array(["unusualword"])
    ids = coder.encode(text.to_pylist())
    coder["▁unusualword"] = bytes(4)
    with pytest.raises(ValueError, match="unusualword"):
        coder.check(text, ids, text)
    del coder["▁unusualword"]


def test_documents(spark, coder):
    rows = [(n, text, "kept") for n, text in enumerate([None, *ODD, ODD[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = pieces.with_tokens(docs, MODEL, column="source").collect()
    assert [(r.doc_id, r.source.ids) for r in found] == [(n, coder.library.encode(text or "")) for n, text, _ in rows]
    assert [r.source.text for r in found] == [coder.library.decode(r.source.ids) for r in found]
    assert pieces.with_tokens(docs.limit(0), MODEL).collect() == []


def test_job(spark, data_root, coder):
    folder = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text or "" for r in jobs.read(spark, folder, "documents").collect()}
    found = jobs.piece_tokens(spark, folder)
    ids = spark.createDataFrame([(d, coder.library.encode(t)) for d, t in texts.items()], "doc_id long, ids array<int>")
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    expected = {tuple(r) for r in ids.select("doc_id", F.size("ids"), F.sha2(joined, 256)).collect()}
    assert {(r.doc_id, r.n_tokens, r.ids_sha256) for r in found.collect()} == expected
