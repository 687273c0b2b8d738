"""Rank all documents for a set of queries by the words they share.

A document's score for a word grows with how often it holds the word, falls with
its length, and weighs rare words more. One pass counts the queries' words in
every document; each partition then sorts, for each word, its documents by
score: the impact lists. A query reads its lists from the top and looks up each
document met in all of its other lists. The best position of a list is the last
one up to which everything has been seen, by reading or by looking up. A document
not yet met can't score more than the lists do at their best positions together;
once that is below the k-th best score found, the search stops.

Words are runs of ASCII letters and digits and of non-ASCII characters, with
A-Z lower-cased, and are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.llm.wordscan import document_slices, find_words, word_bytes, word_slices
from eventtally.workspace import new_run_folder

TOP = 10
MAX_BLOCK_BYTES = 16 << 20  # text of the queries that are searched for at a time
BLOCK_POSTINGS = 1 << 21  # entries of the impact lists held at a time
FIRST_DEPTH = 16  # entries read from each list at first; then twice as many each time
COUNTS_TYPE = "struct<n:bigint,words:array<int>,times:array<int>>"


@dataclass
class Queries:
    """Words of all queries of a block: their sorted hashes, and for each query
    the indexes of its words and how often it has each."""

    hashes: np.ndarray
    words: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[bytes]) -> Queries:
        hashes = []
        for _, data, bounds in document_slices(pa.array(texts, pa.binary())):
            w = find_words(data, bounds, word_bytes())
            hashes += np.split(w.hashes, w.first[1:-1])
        known = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        found = [np.unique(np.searchsorted(known, h), return_counts=True) for h in hashes]
        return cls(known, [words for words, _ in found], [times for _, times in found])


def _counts(texts: pa.Array, known: np.ndarray) -> pa.Array:
    """For each text how many words it has, and the known ones among them."""
    table = word_bytes()
    n_words = np.zeros(len(texts), dtype=np.int64)
    keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo, data, bounds in word_slices(texts, table):
        w = find_words(data, bounds, table)
        n_words[lo : lo + len(bounds) - 1] += np.diff(w.first)
        at = np.minimum(np.searchsorted(known, w.hashes), len(known) - 1)
        hits = np.flatnonzero(known[at] == w.hashes) if len(known) else at[:0]
        owner = lo + np.searchsorted(w.first, hits, side="right") - 1
        key, n = np.unique(owner * len(known) + at[hits], return_counts=True)
        keys.append(key)
        times.append(n)
    key, part = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(part, np.concatenate(times), len(key)).astype(np.int32)
    ends = np.searchsorted(key, np.arange(len(texts) + 1) * max(len(known), 1)).astype(np.int32)
    of_document = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
    return pa.StructArray.from_arrays([pa.array(n_words), of_document(key % max(len(known), 1)), of_document(total)], ["n", "words", "times"])


@dataclass
class Weights:
    """What scores depend on besides a document itself."""

    documents: int
    words: int
    of_word: np.ndarray

    def impacts(self, word: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        m = 100 - 75 + 75 * length * self.documents // self.words
        return self.of_word[word] * (1_000_000_000 * times // (1000 * times + 8 * m))


def word_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class ImpactLists:
    """The documents of a block, by document and by word with falling score."""

    def __init__(self, first: np.ndarray, word: np.ndarray, impact: np.ndarray, n_words: int):
        self.first, self.word, self.impact = first, word, impact
        by_impact = np.lexsort((-impact, word))
        self.document = np.repeat(np.arange(len(first) - 1), np.diff(first))[by_impact]
        self.sorted_impact = impact[by_impact]
        self.starts = np.searchsorted(word[by_impact], np.arange(n_words + 1))
        self.place = np.empty(len(word), dtype=np.int64)
        self.place[by_impact] = np.arange(len(word))

    def best(self, words: np.ndarray, times: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The k documents with the highest scores and their scores; those
        scoring less than ``floor`` may be missing."""
        wanted = np.zeros(len(self.starts) - 1, dtype=np.int64)
        wanted[words] = times
        position, end = self.starts[words], self.starts[words + 1]
        unseen = np.ones(len(self.word), dtype=bool)
        new = np.ones(len(self.first) - 1, dtype=bool)
        found, scores, depth = np.zeros(0, np.int64), np.zeros(0, np.int64), FIRST_DEPTH
        while (position < end).any():
            met = self.document[_ranges(position, np.minimum(depth, end - position))]
            met = np.unique(met[new[met]])
            new[met] = False
            sizes = self.first[met + 1] - self.first[met]
            entries = _ranges(self.first[met], sizes)
            counted = wanted[self.word[entries]]
            unseen[self.place[entries[counted > 0]]] = False
            if len(met):
                scores = np.r_[scores, np.add.reduceat(self.impact[entries] * counted, np.cumsum(sizes) - sizes)]
                found = np.r_[found, met]
                top = np.lexsort((found, -scores))[:k]
                found, scores = found[top], scores[top]
            for i in np.flatnonzero(position < end):
                rest = unseen[position[i] : end[i]]
                step = rest.argmax()
                position[i] = position[i] + step if rest[step] else end[i]
            open_lists = position < end
            limit = (self.sorted_impact[position[open_lists]] * times[open_lists]).sum()
            if limit < max(floor, scores[-1] if len(scores) == k else 0):
                break
            depth *= 2
        return found[scores > 0], scores[scores > 0]


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: Weights, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for each query."""
    held: list[list[tuple]] = [[] for _ in queries.words]  # (-score, id is null, id)
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch.column("id")))  # equal scores go by id
        ends = np.cumsum(pc.list_value_length(batch.column("words")).to_numpy())
        lo = 0
        while lo < len(batch):
            before = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + BLOCK_POSTINGS, side="right")))
            part = batch.slice(lo, hi - lo)
            first = np.r_[before, ends[lo:hi]] - before
            word = part.column("words").flatten().to_numpy().astype(np.int64)
            times = part.column("times").flatten().to_numpy().astype(np.int64)
            length = np.repeat(part.column("n").to_numpy(), np.diff(first))
            lists = ImpactLists(first, word, weights.impacts(word, times, length), len(queries.hashes))
            for q, best in enumerate(held):
                floor = -best[-1][0] if len(best) == k else 0
                documents, scores = lists.best(queries.words[q], queries.times[q], k, floor)
                ids = part.column("id").take(pa.array(documents)).to_pylist()
                held[q] = sorted([*best, *((-score, id is None, id) for score, id in zip(scores.tolist(), ids))])[:k]
            lo = hi
        id_type = batch.schema.field("id").type
    rows = [(q, id, -score) for q, best in enumerate(held) for score, _, id in best]
    if rows:
        numbers, ids, scores = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(ids, id_type), pa.array(scores, pa.int64())], ["query", "id", "score"])


def _ranked(docs: DataFrame, queries: Queries, id: str, text: str, k: int) -> DataFrame:
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(queries.hashes)

    @F.arrow_udf(COUNTS_TYPE)
    def counts(texts: pa.Array) -> pa.Array:
        return _counts(texts, known.value)

    path = new_run_folder(spark, "search_counts")
    docs.select(F.col(id).alias("id"), counts(F.col(text).cast("binary")).alias("found")).select("id", "found.*").write.parquet(path)
    counted = spark.read.schema(f"id {docs.schema[id].dataType.simpleString()}, n bigint, words array<int>, times array<int>").parquet(path)
    documents, words = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(queries.hashes), dtype=np.int64)
    for row in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[row[0]] = row[1]
    of_word = np.array([word_weight(documents, n) for n in holding.tolist()], dtype=np.int64)
    shared = spark.sparkContext.broadcast((queries, Weights(documents, words, of_word)))
    ids = counted.schema["id"].dataType.simpleString()
    best = counted.where(F.size("words") > 0).mapInArrow(lambda batches: _search(batches, *shared.value, k), f"query int, id {ids}, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_documents(
    docs: DataFrame, queries: DataFrame, k: int = TOP, id: str = "doc_id", text: str = "text", max_block_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """The ``k`` documents that rank highest for each query, or all with a
    score above 0 if there are fewer: ``item_id``, ``rank`` (from 1), the
    document's id and ``score``. Equal scores go by id, null ids last.

    ``queries`` has ``item_id`` and ``text``; rows that repeat both count once,
    and other texts with the same id are queries of their own. They are searched
    for in blocks of ``max_block_bytes`` of text, with a pass over the documents
    for each. A null or empty text has no words and never ranks; rows that repeat
    a document rank one after another. Other columns are left out.
    """
    spark = docs.sparkSession
    items = queries.select("item_id", F.col("text").cast("binary").alias("text")).dropna(subset="text").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // max_block_bytes) or 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ranked = _ranked(docs, Queries.of([r.text for r in rows]), id, text, k)
        item_ids = [(n, r.item_id) for n, r in enumerate(rows)]
        names = spark.createDataFrame(item_ids, f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        ranked = ranked.join(F.broadcast(names), "query").select("item_id", "rank", F.col("id").alias(id), "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found
