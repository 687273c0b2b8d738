"""Deal documents out to shards of nearly equal size.

Documents are ordered by a hash of their text, so equal texts stay together.
Keys drawn in proportion to size give splitters that cut this order into many
small ranges. A range that turns out too large is cut again with draws of its
own; a text that fills several ranges is cut by document id. The exact sizes of
the ranges then decide where each shard begins, and a document's place in its
shard follows from its range and its rank in it, so no shard is ever gathered
in one task.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_SHARDS = 24
RANGES_PER_SHARD = 128
ROWS_PER_RANGE = 1_000_000
DRAWS_PER_RANGE = 8
ROW_BYTES = 8
EDGE_SHIFT = 0.01  # how far a shard's edge may move to keep equal texts together
_LOW = -(1 << 63)
_ROOTS = "array<array<struct<key:bigint,sub:bigint>>>"
Splitter = tuple[int, int]


def document_bytes(text: Column) -> Column:
    """What a document takes in a shard: its UTF-8 bytes and a row's own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _range_of(place: Column, splitters: list[Splitter]) -> Column:
    """How many splitters are at or below a place: a search in two steps."""
    width = max(1, int(len(splitters) ** 0.5))
    blocks = [splitters[i : i + width] for i in range(0, len(splitters), width)]
    blocks = [[{"key": k, "sub": s} for k, s in b] for b in blocks]
    table = F.from_json(F.lit(json.dumps(blocks)), _ROOTS)
    below = lambda row: F.size(F.filter(row, lambda s: s <= place))
    block = below(F.transform(table, lambda b: b[0]))
    return F.when(block == 0, 0).otherwise((block - 1) * width + below(F.get(table, block - 1))).cast("int")


def _draw(rows: DataFrame, every: float, salt: int) -> list[tuple[int, int, int]]:
    """Sampled places with how often each was drawn: about once in ``every``
    bytes, whatever the sizes of the rows."""
    chance = F.pmod(F.xxhash64(F.lit(salt), "place"), F.lit(1 << 20)) / float(1 << 20)
    drawn = rows.withColumn("draws", F.floor(F.col("size") / every + chance)).where("draws > 0")
    return sorted(tuple(r) for r in drawn.select("place.key", "place.sub", "draws").collect())


def _quantiles(draws: list[tuple[int, int, int]]) -> set[Splitter]:
    """Every DRAWS_PER_RANGE-th draw. A splitter stands before all copies of its
    text, unless the text fills more than one range."""
    ends = list(accumulate(n for *_, n in draws))
    chosen = [draws[bisect_left(ends, at)][:2] for at in range(DRAWS_PER_RANGE, ends[-1] if ends else 0, DRAWS_PER_RANGE)]
    keys = [key for key, _ in chosen]
    crowded = {a for a, b in zip(keys, keys[1:]) if a == b}
    return {(key, _LOW) for key in keys} | {place for place in chosen if place[0] in crowded}


def _cuts(splitters: list[Splitter], sizes: list[int], n_shards: int) -> list[int]:
    """The first range of each shard: where the sizes before it come nearest to
    an even share, at a text's edge if one is about as near."""
    before = [0, *accumulate(sizes)]
    share = before[-1] / n_shards
    edges = [0, *(i + 1 for i, s in enumerate(splitters) if s[1] == _LOW), len(sizes)]
    cuts = [0]
    for k in range(1, n_shards):
        off = lambda i: abs(before[i] - k * share)
        near = lambda among, at: min((among[j] for j in (at - 1, at) if 0 <= j < len(among)), key=off)
        any_cut = near(range(len(before)), bisect_left(before, k * share))
        edge = near(edges, bisect_left([before[i] for i in edges], k * share))
        cuts.append(max(cuts[-1], edge if off(edge) <= off(any_cut) + share * EDGE_SHIFT else any_cut))
    return cuts


def shard(
    docs: DataFrame, n_shards: int = N_SHARDS, id: str = "doc_id", text: str = "text", column: str = "place"
) -> DataFrame:
    """Add to each document a struct of ``shard`` (from 0) and ``slot``, its
    place in that shard, from 0 without gaps.

    Shards hold nearly equal bytes. Equal texts share a shard unless that would
    move its edge by over EDGE_SHIFT of a shard. Null texts count as empty; documents
    without an id come in any order among equal texts. With fewer documents
    than shards some shards stay empty. A column of the same name is replaced,
    all others are kept.
    """
    place = F.struct(F.xxhash64(F.coalesce(text, F.lit(""))).alias("key"), F.xxhash64(id).alias("sub"))
    rows = docs.select(place.alias("place"), document_bytes(F.col(text)).alias("size"))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    n_ranges = n_shards * max(RANGES_PER_SHARD, -(-count // (n_shards * ROWS_PER_RANGE)))
    even = max(total / n_ranges, 1)
    splitters = sorted(_quantiles(_draw(rows, even / DRAWS_PER_RANGE, 0)))
    for attempt in range(1, 4):
        found = rows.groupBy(_range_of(F.col("place"), splitters).alias("range"))
        found = {r.range: r for r in found.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
        overfull = [r for r, x in found.items() if x.bytes > 4 * even and x.rows > 1]
        inside = rows.where(_range_of(F.col("place"), splitters).isin(overfull))
        more = _quantiles(_draw(inside, even / DRAWS_PER_RANGE, attempt)) - set(splitters) if overfull else set()
        if not more:
            break
        splitters = sorted({*splitters, *more})
    else:
        found = rows.groupBy(_range_of(F.col("place"), splitters).alias("range"))
        found = {r.range: r for r in found.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    sizes = [found[r].bytes if r in found else 0 for r in range(len(splitters) + 1)]
    cuts = _cuts(splitters, sizes, n_shards)
    shards, slots = [], []
    for r in range(len(sizes)):
        shards.append(sum(cut <= r for cut in cuts) - 1)
        fresh = r == 0 or shards[-1] != shards[-2]
        slots.append(0 if fresh else slots[-1] + (found[r - 1].rows if r - 1 in found else 0))
    pick = lambda values, kind: F.get(F.from_json(F.lit(json.dumps(values)), f"array<{kind}>"), F.col("_range"))
    docs = docs.withColumn("_place", place).withColumn("_range", _range_of(F.col("_place"), splitters))
    rank = F.row_number().over(Window.partitionBy("_range").orderBy("_place")) - 1
    return docs.withColumn(column, F.struct(pick(shards, "int").alias("shard"), (pick(slots, "bigint") + rank).alias("slot"))).drop("_place", "_range")
