"""The corpus operators applied to whole tables, one job each.

Each job takes a session and the folder that holds the tables, runs an
operator over every row with its production settings and returns one row per
document with digests of what the operator made, so that results can be
compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.llm import decontamination, language, lines, mixing, pieces, quality, search, secret_scan, sharding, simhash
from eventtally.sources.tables import table_path

MIN_QUALITY = 0.3
PIECE_MODEL = "piece_bpe_32k.model"  # in the folder of tokenizers


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def hex_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, as lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document: how many words they cover and
    which items they come from."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    hits = decontamination.mark_passages(docs, read(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        hex_digest(F.array_join("hits.items", ",")).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def language_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    model = language.fit(docs.where("not held_out"))
    found = language.with_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_score``, learned from the labels given."""
    size = "size_class"
    while size in docs.columns:
        size = f"_{size}"
    docs = docs.withColumn(size, F.floor(F.log2(F.col("n_chars") + 1)))
    labelled = docs.select("doc_id", "text", size).join(labels.select("doc_id", "quality"), "doc_id")
    model = quality.fit(labelled, metadata=(size,))
    return quality.with_quality(docs, model, metadata=(size,)).drop(size)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from four fifths of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "n_chars").withColumn("held_out", _fold(5) == 0)
    labels = read(spark, folder, "labels").where(_fold(5) != 0)
    scored = with_quality_scores(docs, labels).withColumnRenamed("quality_score", "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = mixing.plan_mix(read(spark, folder, "documents"))
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return docs.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and its slot there, with shards of equal bytes."""
    docs = sharding.shard(read(spark, folder, "documents"))
    return docs.select(
        "doc_id",
        sharding.document_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "place.shard",
        "place.slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that other documents repeat."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = lines.drop_repeated(docs, lines.LineIndex.of(docs))
    kept = hex_digest(F.coalesce("lines.text", F.lit("")))
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", kept.alias("kept_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: how many of each known form, and where."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    ratios = secret_scan.fit(secret_scan.labelled_strings(docs))
    docs = secret_scan.with_secrets(docs, ratios)
    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))
    known = F.filter("secrets", lambda s: s["kind"] < len(secret_scan.PATTERNS))
    return docs.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        hex_digest(secret_scan.listed(known)).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
    )


def item_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item, by rank."""
    return search.top_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def item_matches_sql() -> str:
    """The same in DuckDB's SQL, over tables of the same names."""
    with open(os.path.join(os.path.dirname(__file__), "search.sql"), encoding="utf-8") as f:
        return f.read()


def piece_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece tokens of each document and what they decode to. The
    environment variable TOKENIZER_DIR names the tokenizers' default folder."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    docs = pieces.with_tokens(read(spark, folder, "documents").select("doc_id", "text"), model)
    return docs.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        hex_digest(F.array_join(F.col("tokens.ids").cast("array<string>"), ",")).alias("ids_sha256"),
        hex_digest(F.col("tokens.text")).alias("decoded_sha256"),
    )
