"""Language identification with bit-sliced Bloom filters of character n-grams.

Every slot of the filter holds one bit for each language. An n-gram hashes to a
few slots; the AND of them is the set of languages whose frequent n-grams
include it. A text's n-grams are counted for every language whose bit is set,
the counts are corrected for the false positives that the filter's fill makes
likely, and the largest count decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventtally.llm.wordscan import document_slices, mixed, per_document

GRAM_BYTES = 4
GRAMS_PER_LANGUAGE = 4000
ROWS_PER_LANGUAGE = 1000
SLOTS = 1 << 18
N_HASHES = 3
UNKNOWN = "und"
_GUESS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
#: Letters stay; all other ASCII bytes are spaces between words.
_LETTERS = np.where((np.arange(256) > 127) | ((np.arange(256) > 96) & (np.arange(256) < 123)), np.arange(256), 32).astype(np.uint8)


def _spaced(text: Column) -> Column:
    """Lower-cased bytes with room around them, so short texts have n-grams."""
    return F.concat(F.lit("  "), F.lower(text), F.lit("  ")).cast("binary")


def grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that begin at each byte, as numbers, and which of them count:
    those inside one document with a letter among their first bytes."""
    data = _LETTERS[data].astype(np.uint64)
    n = len(data)
    codes = np.zeros(n, dtype=np.uint64)
    for k in range(GRAM_BYTES):
        codes[: n - k] |= data[k:] << np.uint64(8 * k)
    valid = np.ones(n, dtype=bool)
    for k in range(1, GRAM_BYTES):
        valid[np.maximum(bounds[1:] - k, 0)] = False
    valid[:-1] &= (data[:-1] != 32) | (data[1:] != 32)
    return codes, valid


@dataclass
class LanguageFilter:
    """``planes`` holds 64 languages each, a bit for one in every slot."""

    languages: list[str]
    planes: list[np.ndarray]

    @classmethod
    def of(cls, known: dict[str, list[int]]) -> LanguageFilter:
        languages = sorted(known)
        planes = [np.zeros(SLOTS, dtype=np.uint64) for _ in range(0, len(languages), 64)]
        for i, language in enumerate(languages):
            for slots in cls.slots(np.array(known[language], dtype=np.uint64)):
                planes[i // 64][slots] |= np.uint64(1 << i % 64)
        if len(languages) <= 8:  # the table then fits the CPU's cache
            planes = [p.astype(np.uint8) for p in planes]
        return cls(languages, planes)

    @staticmethod
    def slots(codes: np.ndarray) -> list[np.ndarray]:
        h = mixed(codes + np.uint64(1))
        return [((h >> np.uint64(21 * k)) % np.uint64(SLOTS)).astype(np.int64) for k in range(N_HASHES)]

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each document and language, the n-grams found, less those that
        chance would find."""
        codes, valid = grams(data, bounds)
        slots = self.slots(codes)
        total = per_document(valid.astype(np.int64), bounds)
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        for i in range(len(self.languages)):
            plane = self.planes[i // 64]
            if i % 64 == 0:
                found = plane[slots[0]]
                for at in slots[1:]:
                    found &= plane[at]
                found[~valid] = 0
            bit = plane.dtype.type(1 << i % 64)
            hits = per_document(((found & bit) != 0).astype(np.int64), bounds)
            chance = np.mean((plane & bit) != 0) ** N_HASHES
            out[:, i] = np.maximum(hits - chance * total, 0) / (1 - chance)
        return out


def fit(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    rows_per_language: int = ROWS_PER_LANGUAGE,
    grams_per_language: int = GRAMS_PER_LANGUAGE,
) -> LanguageFilter:
    """Learn the frequent n-grams of each language from about
    ``rows_per_language`` of its texts, those whose hashes are smallest."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def distinct_grams(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, bounds in document_slices(texts):
            codes, valid = grams(data, bounds)
            out += [np.unique(codes[a:b][valid[a:b]]).astype(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(out, pa.list_(pa.int64()))

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    shares = known.groupBy("lang").agg((F.lit(float(1 << 32)) * rows_per_language / F.count("*")).alias("bound"))
    # One row a language; the texts stay where they are.
    sample = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 32)) < F.col("bound"))
    counts = sample.select("lang", F.explode(distinct_grams(_spaced(F.col("text")))).alias("gram")).groupBy("lang", "gram").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= grams_per_language)
    rows = top.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilter.of({r.lang: r.grams for r in rows})


def with_language(docs: DataFrame, model: LanguageFilter, text: str = "text", column: str = "language") -> DataFrame:
    """Add to each document a struct of ``lang``, the likeliest learned
    language, and ``score``, its share of all languages' counts.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when nothing was learned. A text none of whose n-grams are known gets
    the first language with score 0; ties go to the language first in order. A
    column of the same name is replaced, all others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_GUESS)
    def guess(texts: pa.Array) -> pa.Array:
        model = shared.value
        counts = [model.counts(data, bounds) for _, data, bounds in document_slices(texts)]
        counts = np.concatenate(counts) if counts else np.zeros((0, len(model.languages)))
        best = counts.argmax(axis=1)
        score = counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9)
        return pa.StructArray.from_arrays([pa.array(model.languages).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumn(column, nothing)
    found = guess(_spaced(F.coalesce(text, F.lit(""))))
    return docs.withColumn(column, F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing))
