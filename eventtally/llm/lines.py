"""Drop lines that repeat across documents, and take that back when documents go.

An index keeps, for every line that may count, which documents hold it. From
that follow exact counts of its documents and the one that keeps the line.
Sharded cuckoo filters hold the keys of the repeated lines. They spare all other
lines the exact join: most lines of a corpus are unique. Adding or deleting
documents changes the references, the counts of the lines touched, and the
filters where a line has become repeated or stopped being so. Filters that run
out of room are made anew from the counts, with more shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventtally.llm.cuckoo import CuckooFilter
from eventtally.workspace import checkpointed, new_run_folder

MIN_CHARS = 20
MIN_DOCUMENTS = 3
KEYS_PER_SHARD = 1_000_000
MAX_FILTER_BYTES = 64 << 20  # filters beyond this stay apart, by shard
SALTS = 16  # parts of a shard's references, as one line may be in very many documents
SLICE_ROWS = 256  # documents whose lines a Python worker holds at a time
_SPACE = b" \t\n\x0b\x0c\r"
_KEPT = T.StructType(
    [T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
)
_FILTERS = "shard int, tags binary, full boolean"


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """A 128-bit key of a line without its outer white space and with A-Z
    lower-cased; None if fewer than ``min_chars`` characters are left."""
    line = line.strip(_SPACE).lower()
    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line)


def _stored(table: DataFrame) -> DataFrame:
    """A large table of the index, written compactly to the shared folder."""
    path = new_run_folder(table.sparkSession, "line_index")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _document(id: str, text: str) -> Column:
    return F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("text"))


class Filters:
    """The cuckoo filters of all shards. A key's shard and place in it follow
    from its hash, which equals Spark's ``xxhash64``."""

    def __init__(self, shards: dict[int, CuckooFilter], n_shards: int):
        self.shards, self.n_shards = shards, n_shards

    def passing(self, keys: list[set[bytes]]) -> list[set[bytes]]:
        """The keys of each set that may be repeated lines."""
        every = [key for of_one in keys for key in of_one]
        hashes = np.fromiter((xxhash.xxh64_intdigest(key, 42) for key in every), np.uint64, len(every))
        found = np.zeros(len(every), dtype=bool)
        shard = hashes.view(np.int64) % self.n_shards
        for number, members in self.shards.items():
            mine = shard == number
            found[mine] = members.contains(hashes[mine])
        maybe = {every[i] for i in np.flatnonzero(found)}
        return [of_one & maybe for of_one in keys]


def references(docs: DataFrame, id: str, text: str, min_chars: int, filters: Broadcast | None = None) -> DataFrame:
    """(key, document): one row for each distinct line of each document, or
    only for those that pass the ``filters``."""

    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for lo in range(0, len(batch), SLICE_ROWS):
                texts = batch.slice(lo, SLICE_ROWS)
                found = [{line_key(line, min_chars) for line in (t.as_py() or b"").split(b"\n")} - {None} for t in texts]
                found = filters.value.passing(found) if filters else found
                yield pa.array(map(list, found), pa.list_(pa.binary()))

    # The text ends here: exploding beside it would repeat it for every line.
    found = docs.select(_document(id, text).alias("document"), keys(F.col(text).cast("binary")).alias("keys"))
    return found.select("document", F.explode("keys").alias("key"))


def _passing_by_shard(refs: DataFrame, filters: DataFrame, n_shards: int) -> DataFrame:
    """The references whose keys pass the filter of their shard. The references
    of a shard arrive behind its filter, so a task holds one filter at a time."""
    columns = "document", "key"
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    hashed = refs.select(*columns, F.xxhash64("key").alias("hash"), F.pmod(F.xxhash64("document"), F.lit(SALTS)).cast("int").alias("salt"))
    hashed = hashed.withColumn("shard", F.pmod("hash", F.lit(n_shards)).cast("int"))
    both = filters.select("*", salts.alias("salt")).unionByName(hashed, allowMissingColumns=True)
    both = both.repartition("shard", "salt").sortWithinPartitions("shard", "salt", F.col("tags").isNull())

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = CuckooFilter(0)
        for batch in batches:
            tags, full = batch["tags"], batch["full"]
            heads = np.flatnonzero(tags.is_valid().to_numpy(zero_copy_only=False))
            hashes = batch["hash"].fill_null(0).to_numpy().view(np.uint64)
            found = np.zeros(len(batch), dtype=bool)
            # A shard without a filter has no repeated lines: any answer will do.
            for lo, hi in zip([-1, *heads], [*heads, len(batch)]):
                if lo >= 0:
                    members = _loaded(tags[lo].as_py(), full[lo].as_py())
                found[lo + 1 : hi] = members.contains(hashes[lo + 1 : hi])
            yield batch.select(columns).filter(pa.array(found))

    return both.mapInArrow(passing, refs.select(*columns).schema)


@dataclass(frozen=True)
class LineIndex:
    """References of lines to documents, their counts, and the filters."""

    references: DataFrame  # key, document
    counts: DataFrame  # key, n (documents that hold the line), last (largest id among them)
    filters: DataFrame  # shard, tags, full
    n_shards: int
    min_chars: int
    min_documents: int

    @classmethod
    def of(
        cls, docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
    ) -> LineIndex:
        """The index of a first set of documents."""
        refs = _stored(references(docs, id, text, min_chars))
        return cls._with_new_filters(refs, _stored(_count(refs)), min_chars, min_documents)

    @classmethod
    def _with_new_filters(cls, refs: DataFrame, counts: DataFrame, min_chars: int, min_documents: int) -> LineIndex:
        """An index whose filters have room for twice the lines repeated now."""
        repeated = counts.where(F.col("n") >= min_documents)
        n_shards = -(-repeated.count() // KEYS_PER_SHARD) or 1
        none = refs.sparkSession.createDataFrame([], _FILTERS)
        filters = _changed(none, repeated.withColumn("added", F.lit(True)), n_shards)
        return cls(refs, counts, checkpointed(filters), n_shards, min_chars, min_documents)

    def add(self, docs: DataFrame, id: str = "doc_id", text: str = "text") -> LineIndex:
        new = _stored(references(docs, id, text, self.min_chars))
        return self._updated(self.references.unionByName(new), new)

    def delete(self, docs: DataFrame, id: str = "doc_id", text: str = "text") -> LineIndex:
        """The index as if these documents had never been added."""
        gone = _stored(references(docs, id, text, self.min_chars))
        same = self.references["key"].eqNullSafe(gone["key"]) & self.references["document"].eqNullSafe(gone["document"])
        return self._updated(self.references.join(gone, same, "left_anti"), gone)

    def _updated(self, refs: DataFrame, touched: DataFrame) -> LineIndex:
        refs = _stored(refs)
        touched = touched.select("key").distinct()
        recounted = _count(refs.join(touched, "key", "left_semi"))
        counts = _stored(self.counts.join(touched, "key", "left_anti").unionByName(recounted))
        many = F.col("n") >= self.min_documents
        was = self.counts.where(many).select("key", F.lit(True).alias("was"))
        now = counts.where(many).select("key", F.lit(True).alias("now"))
        changes = was.join(now, "key", "full").where("was is null or now is null").select("key", F.col("was").isNull().alias("added"))
        filters = checkpointed(_changed(self.filters, changes, self.n_shards))
        if not filters.where("full").isEmpty():
            return self._with_new_filters(refs, counts, self.min_chars, self.min_documents)
        return LineIndex(refs, counts, filters, self.n_shards, self.min_chars, self.min_documents)

    def candidates(self, docs: DataFrame, id: str, text: str) -> DataFrame:
        """References of documents to lines that may be repeated. Small filters
        go to every executor and are asked where the lines are read."""
        size = self.filters.agg(F.sum(F.octet_length("tags"))).first()[0] or 0
        if size > MAX_FILTER_BYTES:
            return _passing_by_shard(references(docs, id, text, self.min_chars), self.filters, self.n_shards)
        shards = {r.shard: _loaded(r.tags, r.full) for r in self.filters.collect()}
        filters = docs.sparkSession.sparkContext.broadcast(Filters(shards, self.n_shards))
        return references(docs, id, text, self.min_chars, filters)


def _count(refs: DataFrame) -> DataFrame:
    """Rows that repeat a document, by id and text, count once."""
    return refs.distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("document.id").alias("last"))


def _loaded(tags: bytes, full: bool) -> CuckooFilter:
    f = CuckooFilter(0)
    f.table, f.full = np.frombuffer(tags, dtype=np.uint16).reshape(-1, 4).copy(), bool(full)
    return f


def _changed(filters: DataFrame, changes: DataFrame, n_shards: int) -> DataFrame:
    """The filters after adding and removing the given keys (column ``added``)."""

    def of_shard(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        shard = int((old if len(old) else keys)["shard"].iloc[0])
        f = _loaded(old["tags"].iloc[0], old["full"].iloc[0]) if len(old) else CuckooFilter(max(1000, 2 * len(keys)))
        added = keys["added"].to_numpy(dtype=bool)
        hashes = keys["hash"].to_numpy(dtype=np.int64).view(np.uint64)
        f.remove(hashes[~added])
        f.add(hashes[added])
        return pd.DataFrame({"shard": [shard], "tags": [f.table.tobytes()], "full": [f.full]})

    key = F.xxhash64("key")
    keys = changes.select(F.pmod(key, F.lit(n_shards)).cast("int").alias("shard"), key.alias("hash"), "added")
    return filters.groupBy("shard").cogroup(keys.groupBy("shard")).applyInPandas(of_shard, _FILTERS)


def drop_repeated(docs: DataFrame, index: LineIndex, id: str = "doc_id", text: str = "text", column: str = "lines") -> DataFrame:
    """Add to each document a struct of ``text`` without its repeated lines,
    ``n_lines`` (before dropping) and ``n_dropped``.

    A line that enough indexed documents hold stays only in the one with the
    largest id. A null text has one empty line and stays null. Documents
    without an id keep a repeated line only if no holder has one. Rows that
    repeat id and text are one document and are treated alike. A column of the same name is replaced,
    all others are kept.
    """
    min_chars = index.min_chars

    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        whole, n_lines, n_dropped = [], [], []
        for text, drop in zip(texts, dropped):
            raw, drop = text.as_py(), set(drop.as_py() or ())
            lines = (raw or b"").split(b"\n")
            stay = [x for x in lines if line_key(x, min_chars) not in drop] if drop else lines
            whole.append(raw if raw is None or not drop else b"\n".join(stay))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(stay))
        counts = [pa.array(n, pa.int64()) for n in (n_lines, n_dropped)]
        return pa.StructArray.from_arrays([pa.array(whole, pa.binary()).cast(pa.string(), safe=False), *counts], ["text", "n_lines", "n_dropped"])

    @F.arrow_udf(_KEPT)
    def kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, dropped in batches:
            for lo in range(0, len(texts), SLICE_ROWS):
                yield without(texts.slice(lo, SLICE_ROWS), dropped.slice(lo, SLICE_ROWS))

    repeated = index.counts.where(F.col("n") >= index.min_documents)
    refs = index.candidates(docs, id, text).join(repeated, "key")
    dropped = refs.where(~F.col("document.id").eqNullSafe(F.col("last")))
    dropped = dropped.groupBy(F.col("document").alias("_of")).agg(F.collect_set("key").alias("_dropped"))
    docs = docs.withColumn("_document", _document(id, text))
    docs = docs.join(dropped, F.col("_document").eqNullSafe(F.col("_of")), "left")
    return docs.withColumn(column, kept(F.col(text).cast("binary"), F.col("_dropped"))).drop("_document", "_of", "_dropped")
