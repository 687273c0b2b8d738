"""Text quality scores from a factorisation machine.

A document's features are its words, hashed into buckets and weighted by the
root of their share of the text, a few statistics of its structure, and any
metadata columns the caller names. The model has a weight for each feature and
a short vector whose products weigh each pair of features. All pairs together
cost one pass over the features:

    sum over i<j of <v_i, v_j> x_i x_j = (|sum of v_i x_i|^2 - sum of |v_i|^2 x_i^2) / 2

The model is fitted on a bounded sample of labelled documents and every
executor then scores whole texts with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventtally.llm.wordscan import document_slices, find_words, mixed, per_document, word_bytes

BUCKETS = 1 << 16
RANK = 8
MAX_TRAINING_ROWS = 5_000
EPOCHS = 20
#: Words and metadata weigh less than structure, or they learn single texts by heart.
WORD_SCALE = 0.1
_FEATURES = T.StructType(
    [T.StructField("index", T.ArrayType(T.IntegerType())), T.StructField("value", T.ArrayType(T.FloatType()))]
)
#: Bytes whose share of a text describes its structure: line ends, digits,
#: capitals, table bars, other ASCII punctuation, and non-ASCII bytes.
_KINDS = np.zeros((6, 256), dtype=np.int64)
_KINDS[0, 10] = _KINDS[1, 48:58] = _KINDS[2, 65:91] = _KINDS[3, 124] = _KINDS[5, 128:] = 1
_KINDS[4, [*range(33, 48), *range(58, 65), *range(91, 97), 123, 125, 126]] = 1
N_STATISTICS = 6 + len(_KINDS)


def extract(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature indices, their values, and where each document's features end.

    The first N_STATISTICS features are the structure statistics, the rest are
    hashed words and metadata values."""
    table = word_bytes()
    index, value, sizes = [], [], []
    labels = [_buckets(m) for m in metadata]
    for lo, data, bounds in document_slices(texts):
        w = find_words(data, bounds, table)
        docs = np.arange(len(bounds) - 1)
        words = np.diff(w.first)
        keys, counts = np.unique((np.repeat(docs, words) << 16) | (w.hashes % BUCKETS).astype(np.int64), return_counts=True)
        owner = keys >> 16
        share = counts / np.maximum(words, 1)[owner]
        first = np.searchsorted(owner, np.r_[docs, len(docs)])
        length = np.maximum(np.diff(bounds), 1)
        top = np.zeros(len(docs))
        np.maximum.at(top, owner, share)
        kinds = per_document(_KINDS.T[data], bounds)
        statistics = np.column_stack(
            [
                np.ones(len(docs)),
                np.log1p(words) / 8,
                np.diff(first) / np.maximum(words, 1),
                top,
                per_document(w.ends - w.starts, w.first) / np.maximum(words, 1) / 10,
                words == 0,
                np.sqrt(kinds / length[:, None]),
            ]
        )
        more = [m[lo : lo + len(docs)] for m in labels]
        owners = np.concatenate([np.repeat(docs, N_STATISTICS), owner, *[docs] * len(more)])
        order = np.argsort(owners, kind="stable")
        index.append(np.concatenate([np.tile(np.arange(N_STATISTICS), len(docs)), (keys & 0xFFFF) + N_STATISTICS, *more])[order])
        value.append(np.concatenate([statistics.ravel(), WORD_SCALE * np.sqrt(share), *[np.full(len(docs), WORD_SCALE)] * len(more)])[order])
        sizes.append(np.bincount(owners, minlength=len(docs)))
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return join(index, np.int32), join(value, np.float32), np.cumsum(join(sizes, np.int64))


def _buckets(values: pa.Array) -> np.ndarray:
    """A feature for each metadata value, already hashed by Spark."""
    hashed = np.array(values.to_pylist(), dtype=np.int64).view(np.uint64)
    return (mixed(hashed) % np.uint64(BUCKETS)).astype(np.int64) + N_STATISTICS


@dataclass
class FactorisationMachine:
    weights: np.ndarray  # one for each feature
    factors: np.ndarray  # RANK for each feature

    def margin(self, index: np.ndarray, value: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each document, and its summed factors."""
        first = np.r_[0, ends]
        v = self.factors[index] * value[:, None]
        terms = np.column_stack([v, self.weights[index] * value - 0.5 * np.einsum("ij,ij->i", v, v)])
        sums = per_document(terms.astype(np.float64), first)
        together = sums[:, :-1]
        return sums[:, -1] + 0.5 * np.einsum("ij,ij->i", together, together), together

    def score(self, index: np.ndarray, value: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(index, value, ends)[0], -30, 30)))

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> FactorisationMachine:
        """Logistic loss, minimised by Adam over shuffled batches."""
        random = np.random.default_rng(seed)
        size = N_STATISTICS + BUCKETS
        params = np.column_stack([np.zeros(size), random.normal(0, 0.05, (size, RANK))])
        seen = np.zeros(size, dtype=bool)
        for index, _ in rows:
            seen[index] = True
        params[~seen] = 0  # features without evidence have no say
        slope, energy, step = np.zeros_like(params), np.zeros_like(params), 0
        for _ in range(EPOCHS if rows else 0):
            for batch in np.array_split(random.permutation(len(rows)), -(-len(rows) // 256)):
                index = np.concatenate([rows[i][0] for i in batch])
                value = np.concatenate([rows[i][1] for i in batch]).astype(np.float64)
                sizes = np.array([len(rows[i][0]) for i in batch])
                model = cls(params[:, 0], params[:, 1:])
                odds, together = model.margin(index, value, np.cumsum(sizes))
                error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[batch]) / len(batch)
                owner = np.repeat(np.arange(len(batch)), sizes)
                push = error[owner] * value
                pull = push[:, None] * (together[owner] - params[index, 1:] * value[:, None])
                gradient = np.column_stack(
                    [np.bincount(index, x, size) for x in (push, *pull.T)]
                ) + 1e-4 * params
                step += 1
                slope = 0.9 * slope + 0.1 * gradient
                energy = 0.99 * energy + 0.01 * gradient**2
                params = params - 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(energy / (1 - 0.99**step)) + 1e-8)
        return cls(params[:, 0].astype(np.float32), params[:, 1:].astype(np.float32))


def _metadata(columns: tuple[str, ...]) -> list[Column]:
    return [F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in columns]


def fit(
    labelled: DataFrame,
    text: str = "text",
    label: str = "quality",
    metadata: tuple[str, ...] = (),
    max_rows: int = MAX_TRAINING_ROWS,
) -> FactorisationMachine:
    """Fit a model on at most ``max_rows`` labelled documents, those whose
    hashes are smallest. Rows without a label are left out; without any row,
    every document will score one half."""

    @F.arrow_udf(_FEATURES)
    def features(texts: pa.Array, *more: pa.Array) -> pa.Array:
        index, value, ends = extract(texts, list(more))
        offsets = pa.array(np.r_[0, ends].astype(np.int32))
        arrays = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (index, value)]
        return pa.StructArray.from_arrays(arrays, ["index", "value"])

    known = labelled.dropna(subset=label)
    total = known.count()
    if total > max_rows:
        bound = int((1 << 32) * max_rows / total)
        known = known.where(F.pmod(F.xxhash64(text), F.lit(1 << 32)) < bound)
    sample = known.select(F.col(label).alias("label"), features(F.col(text).cast("binary"), *_metadata(metadata)).alias("x"), F.xxhash64(text).alias("hash"))
    if total > max_rows:
        sample = sample.orderBy(F.pmod("hash", F.lit(1 << 32)), "label", "x").limit(max_rows)
    rows = sample.toArrow()
    x = rows["x"].combine_chunks()
    x = x.chunk(0) if isinstance(x, pa.ChunkedArray) and x.num_chunks else x
    parts = [] if not len(rows) else [
        (i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(x.field("index"), x.field("value"))
    ]
    return FactorisationMachine.fit(parts, rows["label"].to_numpy().astype(np.float64))


def with_quality(
    docs: DataFrame,
    model: FactorisationMachine,
    text: str = "text",
    metadata: tuple[str, ...] = (),
    column: str = "quality_score",
) -> DataFrame:
    """Add to each document the model's probability that its label is 1.

    Null and empty texts are scored by their structure alone. A column of the
    same name is replaced, all others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array, *more: pa.Array) -> pa.Array:
        scores = []
        for lo in range(0, len(texts), 256):
            part = [m.slice(lo, 256) for m in more]
            scores.append(shared.value.score(*extract(texts.slice(lo, 256), part)))
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return docs.withColumn(column, score(F.col(text).cast("binary"), *_metadata(metadata)))
