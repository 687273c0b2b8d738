"""Find and remove passages of benchmark items in training documents.

The word windows of the test items form a hash set that every executor holds.
One pass over the documents hashes all their windows, looks them up, and
compares the words of each hit, so a hash collision never counts. The set is
broadcast only up to a stated size; a larger benchmark is scanned in blocks of
that size, each pass adding to what the former ones found.

Words are runs of ASCII letters and digits and of non-ASCII characters, with
A-Z lower-cased. An item with fewer words than a window is one window itself.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventtally.llm.wordscan import Words, document_slices, find_words, per_document, window_hashes, word_bytes
from eventtally.workspace import checkpointed

WINDOW_WORDS = 10
MAX_BLOCK_BYTES = 16 << 20  # benchmark text held by an executor at a time
HITS_TYPE = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass
class WindowSet:
    """All windows of a block of items: for each window length the sorted
    hashes, and beside each the item and word it starts at."""

    items: list[str | None]
    words: list[list[bytes]]
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list[tuple[str | None, bytes]], window: int) -> WindowSet:
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = defaultdict(list)
        words: list[list[bytes]] = []
        for lo, data, bounds in document_slices(pa.array([text for _, text in rows], pa.binary())):
            w = find_words(data, bounds, word_bytes())
            for k, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
                words.append(_text(w, a, b))
                length = min(window, b - a)
                if length:
                    hashes = window_hashes(w.hashes[a:b], length)
                    found[int(length)].append((hashes, np.full(len(hashes), lo + k), np.arange(len(hashes))))
        by_length = {}
        for length, parts in found.items():
            hashes, item, at = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            by_length[length] = hashes[order], item[order].astype(np.int32), at[order].astype(np.int32)
        return cls([item for item, _ in rows], words, by_length)


def _text(w: Words, a: int, b: int) -> list[bytes]:
    return [w.data[s:e].tobytes() for s, e in zip(w.starts[a:b], w.ends[a:b])]


def _present(hashes: np.ndarray, known: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Positions of hashes that are in the sorted ``known``; ``seen`` marks
    their leading bits and settles most lookups."""
    maybe = np.flatnonzero(seen[hashes >> np.uint64(65 - len(seen).bit_length())])
    at = np.searchsorted(known, hashes[maybe])
    return maybe[known[np.minimum(at, len(known) - 1)] == hashes[maybe]]


def _marks(known: np.ndarray) -> np.ndarray:
    bits = max(16, min(26, (64 * len(known)).bit_length()))
    seen = np.zeros(1 << bits, dtype=bool)
    seen[known >> np.uint64(64 - bits)] = True
    return seen


def _scan(texts: pa.Array, before: pa.Array, windows: WindowSet) -> pa.Array:
    table = word_bytes()
    marks = {length: _marks(known) for length, (known, _, _) in windows.by_length.items()}
    counts, hit_counts, items, spans = [], [], [], []
    earlier = before.to_pylist() if before.null_count < len(before) else None
    for lo, data, bounds in document_slices(texts):
        w = find_words(data, bounds, table)
        n_docs = len(bounds) - 1
        owner = np.repeat(np.arange(n_docs), np.diff(w.first))
        edges = np.zeros(len(w.starts) + 1, dtype=np.int64)
        found: dict[int, set[str]] = defaultdict(set)
        for length, (known, item, at) in windows.by_length.items():
            hashes = window_hashes(w.hashes, length)
            for j in _present(hashes, known, marks[length]).tolist():
                if owner[j] != owner[j + length - 1]:
                    continue
                words = _text(w, j, j + length)
                for k in range(np.searchsorted(known, hashes[j]), np.searchsorted(known, hashes[j], side="right")):
                    if windows.words[item[k]][at[k] : at[k] + length] == words:
                        found[owner[j]].add(windows.items[item[k]])
                        edges[j] += 1
                        edges[j + length] -= 1
        if earlier:
            for d in range(n_docs):
                for span in (earlier[lo + d] or {}).get("spans") or ():
                    found[d] |= set(earlier[lo + d]["items"])
                    edges[np.searchsorted(w.starts, bounds[d] + span["start"])] += 1
                    edges[np.searchsorted(w.ends, bounds[d] + span["end"]) + 1] -= 1
        hit = np.cumsum(edges[:-1]) > 0
        counts.append(np.diff(w.first))
        hit_counts.append(per_document(hit.astype(np.int64), w.first))
        for d in range(n_docs):
            items.append(sorted(x for x in found[d] if x is not None) if d in found else [])
            spans.append(_runs(w, hit, d, int(bounds[d])) if d in found else [])
    long = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
    return pa.StructArray.from_arrays(
        [long(counts), long(hit_counts), pa.array(items, pa.list_(pa.string())), pa.array(spans, _SPANS)],
        ["n_words", "n_hit", "items", "spans"],
    )


def _runs(w: Words, hit: np.ndarray, d: int, origin: int) -> list[dict[str, int]]:
    """Byte spans of a document's runs of hit words."""
    a, b = w.first[d], w.first[d + 1]
    edge = np.flatnonzero(np.diff(np.r_[False, hit[a:b], False].astype(np.int8)))
    return [
        {"start": int(w.starts[a + s]) - origin, "end": int(w.ends[a + e - 1]) - origin}
        for s, e in zip(edge[::2], edge[1::2])
    ]


def mark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
    column: str = "hits",
) -> DataFrame:
    """Add to each document what it shares with the benchmark's items.

    ``column`` holds ``n_words``, ``n_hit`` (words inside any occurrence of an
    item's window), ``items`` (ids of the items found, sorted as strings) and
    ``spans`` (UTF-8 byte ranges of the runs of hit words). ``benchmark`` has
    ``item_id`` and ``text``. A null or empty text has no words and no hits, as
    has every document when the benchmark is empty. Items that repeat an id
    count as one; windows of an item without an id hit but name no item. A
    column of the same name is replaced, all others are kept.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).dropna(subset="text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // max_block_bytes) or 1
    docs = docs.withColumn(column, F.lit(None).cast(HITS_TYPE))
    for k in range(blocks):
        if k:
            docs = checkpointed(docs)  # one block's windows in memory at a time
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()]
        docs = docs.withColumn(column, _scanner(spark, rows, window)(F.col(text).cast("binary"), F.col(column)))
    return docs


def _scanner(spark: SparkSession, rows: list[tuple[str | None, bytes]], window: int):
    windows = spark.sparkContext.broadcast(WindowSet.of(rows, window))

    @F.arrow_udf(HITS_TYPE)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        return _scan(texts, before, windows.value)

    return scan


@F.arrow_udf(T.StringType())
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        for cut in reversed(cuts or ()):
            text = text[: cut["start"]] + text[cut["end"] :]
        out.append(None if text is None else text.decode("utf-8", "replace"))
    return pa.array(out, pa.string())


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the given byte spans; null stays null."""
    return F.when(F.size(spans) > 0, _without_spans(text.cast("binary"), spans)).otherwise(text)


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", **options) -> DataFrame:
    """Drop the documents that hold a benchmark passage, or with
    ``remove="spans"`` cut only the passages out of them."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    text = options.get("text", "text")
    found = mark_passages(docs, benchmark, column="_passages", **options)
    if remove == "documents":
        return found.where(F.col("_passages.n_hit") == 0).drop("_passages")
    return found.withColumn(text, without_spans(F.col(text), F.col("_passages.spans"))).drop("_passages")
