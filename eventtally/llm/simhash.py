"""Near-duplicate documents by SimHash, joined through binary tries.

A document's fingerprint takes each of its 64 bits from the majority of its
shingles' hashes. Fingerprints that differ in few bits are linked, and linked
documents form groups.

The join walks a binary trie of the fingerprints against itself: pairs of nodes
go down together, add up the bits in which they differ, and stop as soon as the
sum exceeds what is allowed. To spread the walk over a cluster, the 64 bits are
cut into blocks: two fingerprints that differ in at most ``max_bits`` bits agree
on all but that many blocks, so it is enough to walk one small trie for each
choice of blocks and each value in them. A trie that is still large gets more
blocks, which leaves so few free bits that its size is bounded by them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventtally.workspace import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
LARGE_TRIE = 4096
_LINKS = T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))


def text_fingerprint(raw: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: words between ASCII white space with A-Z
    lower-cased, shingles with repeats. A text without words gives 0."""
    words = raw.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans), ">u8", n)
    set_bits = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, -(-n // 4096)):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text as a signed 64-bit number; null counts as empty."""

    @F.arrow_udf(T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py() or b"", shingle_words) for t in texts), pa.int64())

    return of(text.cast("binary"))


def close_pairs(values: np.ndarray, tries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs within a trie that differ in at most ``max_bits``.

    ``values`` are distinct unsigned numbers within each trie, sorted by trie
    and value, so a node is a range of positions.
    """
    begins = np.flatnonzero(np.r_[True, tries[1:] != tries[:-1]]) if len(tries) else np.zeros(0, np.int64)
    stops = np.r_[begins[1:], len(tries)]
    a, a_end, b, b_end = begins, stops, begins, stops
    off = np.zeros(len(begins), dtype=np.int8)
    left, right = [], []
    for bit in range(63, -1, -1):
        ones = np.r_[0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        kinds = (
            (a, a_mid, b, b_mid, off, slice(None)),
            (a_mid, a_end, b_mid, b_end, off, slice(None)),
            (a, a_mid, b_mid, b_end, off + 1, slice(None)),
            (a_mid, a_end, b, b_mid, off + 1, ~same),
        )
        a, a_end, b, b_end, off = (np.concatenate([k[i][k[5]] for k in kinds]) for i in range(5))
        keep = (a < a_end) & (b < b_end) & (off <= max_bits) & ~((a == b) & (a_end - a == 1))
        leaves = keep & (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
        left.append(x[near])
        right.append(y[near])
        keep &= ~leaves
        a, a_end, b, b_end, off = a[keep], a_end[keep], b[keep], b_end[keep], off[keep]
        if not len(a):
            break
    return np.concatenate(left or [begins]), np.concatenate(right or [begins])


def _spanning_links(members: pa.Array, max_bits: int) -> pa.Array:
    """For each trie, links that connect the same values as all of its close
    pairs do, at most one a value."""
    sizes = np.diff(members.offsets.to_numpy())
    values = members.flatten().to_numpy().astype(np.uint64)
    tries = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((values, tries))
    values = values[order]
    left, right = close_pairs(values, tries, max_bits)
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = np.flatnonzero(label != np.arange(len(label)))
    ends = np.searchsorted(linked, np.r_[0, np.cumsum(sizes)]).astype(np.int32)
    signed = values.astype(np.int64)
    pairs = pa.StructArray.from_arrays([pa.array(signed[linked]), pa.array(signed[label[linked]])], ["a", "b"])
    return pa.ListArray.from_arrays(pa.array(ends), pairs)


def _tries(prints: DataFrame, n_blocks: int, max_bits: int) -> DataFrame:
    """Each fingerprint under every choice of blocks that a near one must share."""
    edges = np.linspace(0, 64, n_blocks + 1).round().astype(int).tolist()
    masks = []
    for free in combinations(range(n_blocks), max_bits):
        mask = (1 << 64) - 1
        for k in free:
            mask &= ~((1 << edges[k + 1]) - (1 << edges[k]))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = [F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(masks)]
    return prints.select("print", F.inline(F.array(*keys)))


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, large: int = LARGE_TRIE) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``print``)
    exactly as all pairs differing in at most ``max_bits`` bits would."""

    @F.arrow_udf(_LINKS)
    def links(members: pa.Array) -> pa.Array:
        return _spanning_links(members, max_bits)

    key = ["choice", "shared"]
    cells = _tries(prints, max_bits + 2, max_bits)
    sizes = cells.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1")
    shared = cells.join(sizes, key)
    crowded = shared.where(F.col("members") > large).select("print").distinct()
    tries = [shared.where(F.col("members") <= large), _tries(crowded, 6 * max_bits, max_bits)]
    walks = [t.groupBy(*key).agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1) for t in tries]
    return walks[0].unionByName(walks[1]).select(F.inline(links("prints"))).distinct()


def connected(links: DataFrame) -> DataFrame:
    """Map every linked value (``print``) to the smallest one it can reach
    (``root``), by repeatedly hooking neighbours to the smallest neighbour."""
    links = checkpointed(links)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        hooked = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links = checkpointed(hooked.unionByName(low.withColumnRenamed("low", "b")).distinct())
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return links.select(F.col("a").alias("print"), F.col("b").alias("root"))
        before = state


def near_duplicate_groups(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row a document: its id, ``print`` (its fingerprint), ``text_hash``,
    ``component_id`` (the smallest id among all documents it is linked to,
    directly or through others, itself included) and ``keeper`` (whether it is
    the one to keep of its group).

    Null and empty texts share the fingerprint 0. Rows without an id take part;
    a group of such rows alone has a null component. Repeated rows are all
    marked alike.
    """
    rows = docs.select(
        F.col(id).alias("id"), fingerprint(F.col(text), shingle_words).alias("print"), F.xxhash64(text).alias("text_hash")
    )
    rows = checkpointed(rows)
    prints = rows.groupBy("print").agg(F.min("id").alias("low_id"), F.min(F.struct("id", "text_hash")).alias("low"))
    roots = connected(close_links(prints.select("print"), max_bits))
    prints = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = prints.groupBy("root").agg(F.min("low_id").alias("component_id"), F.min("low").alias("kept"))
    groups = prints.select("print", "root").join(groups, "root").drop("root")
    kept = F.struct("id", "text_hash").eqNullSafe(F.col("kept"))
    return rows.join(groups, "print").select(F.col("id").alias(id), "print", "text_hash", "component_id", kept.alias("keeper"))


def deduplicate(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest
    id. Of rows that repeat both id and text, one stays."""
    groups = near_duplicate_groups(docs, id, text, **options).where("keeper")
    keepers = groups.select(F.col(id).alias("_kept_id"), F.col("text_hash").alias("_kept_text"))
    docs = docs.withColumn("_text", F.xxhash64(text))
    same = docs[id].eqNullSafe(F.col("_kept_id")) & (docs["_text"] == F.col("_kept_text"))
    return docs.join(keepers, same, "left_semi").dropDuplicates([id, "_text"]).drop("_text")
