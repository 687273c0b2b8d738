"""Mix sources of documents to target weights.

Each source gets a share of the word budget by its weight, at most a stated
number of times its own size. Within a source, documents are counted by exact
length; whole rounds of the source are taken first, and what is left of its
target is a subset-sum problem over those counts: an even share of every length
comes close, and a bounded-knapsack table closes the gap, mostly to the word.
Which documents of a length are taken is decided by a seeded hash, so reruns
agree and no document has to move.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventtally.workspace import checkpointed

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_COPIES = 2
GAP_WORDS = 1 << 15  # left to the knapsack table
RANKED_ROWS = 10_000  # rows of one source and length that one task ranks
BROADCAST_ROWS = 200_000
_PLAN = "source string, size long, rounds int, extra long, members long"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), F.lit(0))).cast("long"), F.lit(0).cast("long"))


def targets(sizes: dict[str | None, int], weights: Sequence[float], budget: float, max_copies: int) -> dict[str | None, float]:
    """Words wanted of each source. Sources in order, null last, take the
    weights in turn; what a source cannot take goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, cycle(weights)))
    left, out = budget * sum(sizes.values()), {}
    while len(out) < len(order):
        rest = [s for s in order if s not in out]
        unit = left / sum(weight[s] for s in rest)
        full = [s for s in rest if unit * weight[s] >= max_copies * sizes[s]]
        out |= {s: float(max_copies * sizes[s]) for s in full} or {s: unit * weight[s] for s in rest}
        left -= sum(max_copies * sizes[s] for s in full)
    return out


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as
    near to ``budget`` as the lengths allow without exceeding it."""
    taken = np.zeros(len(lengths), dtype=np.int64)
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    share = max(0, budget - GAP_WORDS) / max(total, 1)
    seen = used = 0
    for i in np.argsort(-lengths):  # longest first, so the gap ends small
        if lengths[i] <= 0:
            continue
        seen += int(lengths[i] * counts[i])
        taken[i] = min(int(counts[i]), int((share * seen - used) // lengths[i]))
        used += int(taken[i] * lengths[i])
    gap = budget - used
    # Sums within reach are the set bits of one number; counts are split into
    # powers of two, and each step remembers what was in reach before it.
    reach, steps, mask = 1, [], (1 << (gap + 1)) - 1
    for i in np.argsort(-lengths):
        free, size = int(counts[i] - taken[i]), int(lengths[i])
        copies = 1
        while free > 0 and 0 < size * min(copies, free) <= gap and not reach >> gap & 1:
            copies = min(copies, free)
            steps.append((reach, int(i), copies))
            reach |= (reach << size * copies) & mask
            free -= copies
            copies *= 2
    best = reach.bit_length() - 1
    for before, i, copies in reversed(steps):
        if not before >> best & 1:
            taken[i] += copies
            best -= int(lengths[i]) * copies
    return taken


def _plan(counts: DataFrame, target: dict[str | None, float], sizes: dict[str | None, int], max_copies: int) -> DataFrame:
    def of_source(group: pd.DataFrame) -> pd.DataFrame:
        source = group["source"].iloc[0]
        source = None if pd.isna(source) else source
        rounds = min(max_copies, int(target[source] // max(sizes[source], 1)))
        left = round(target[source]) - rounds * sizes[source] if rounds < max_copies else 0
        extra = fit_lengths(group["size"].to_numpy(), group["members"].to_numpy(), max(left, 0)) if left > 0 else 0
        return group.assign(rounds=rounds, extra=extra)[["source", "size", "rounds", "extra", "members"]]

    return counts.groupBy("source").applyInPandas(of_source, _PLAN)


def _cutoffs(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """For each source and length of which only some documents get an extra
    copy, the largest draw that gets one. Large groups are first counted in
    ranges of draws, and only the range that holds the cutoff is ranked."""
    key = ["source", "size"]
    some = plan.where("extra > 0 and extra < members")
    same = ranked["source"].eqNullSafe(some["source"]) & (ranked["size"] == some["size"])
    part = F.floor(F.col("draw") / float(1 << 63) * F.ceil(F.col("members") / RANKED_ROWS))
    rows = ranked.join(some, same).select(some["source"], some["size"], "extra", "draw", part.alias("part"))
    parts = rows.groupBy(*key, "extra", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*key).orderBy("part")) - F.col("n")
    last = parts.withColumn("before", before).where("before < extra and extra <= before + n")
    last = last.select(F.struct(*key, "part").alias("at"), "before")
    rank = F.row_number().over(Window.partitionBy("at").orderBy("draw"))
    rows = rows.select(F.struct(*key, "part").alias("of"), "extra", "draw")
    found = rows.join(last, F.col("of").eqNullSafe(F.col("at"))).withColumn("rank", rank + F.col("before"))
    return found.where("rank = extra").select("at.source", "at.size", F.col("draw").alias("cutoff"))


def plan_mix(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    seed: int = 11,
    column: str = "mix",
) -> DataFrame:
    """Add to each document a struct of ``size`` (its words), ``source_size``,
    ``target`` (the words wanted of its source) and ``copies`` (how often the
    mix takes it).

    ``budget`` is the size of the mix as a multiple of all words. Null texts
    have no words; a null source is a source of its own, last in order. Rows
    that repeat id, text and source are taken or left together. A column of the
    same name is replaced, all others are kept.
    """
    size = word_count(F.col(text))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id), F.col(text)), 1)
    rows = docs.select(F.col(source).cast("string").alias("source"), size.alias("size"), draw.alias("draw"))
    counts = checkpointed(rows.groupBy("source", "size").agg(F.count("*").alias("members")))
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("members")).alias("words")).collect()
    sizes = {r.source: r.words for r in totals}
    target = targets(sizes, weights, budget, max_copies) if sizes else {}
    plan = checkpointed(_plan(counts, target, sizes, max_copies))
    wanted = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(target[s])) for s in sizes], "source string, source_size long, target double"
    )
    cutoffs = _cutoffs(rows, plan)
    match = lambda a, b: a["source"].eqNullSafe(b["source"])
    plan = plan.join(cutoffs, match(plan, cutoffs) & (plan["size"] == cutoffs["size"]), "left").drop(cutoffs["source"], cutoffs["size"])
    plan = plan.join(wanted, match(plan, wanted)).drop(wanted["source"])
    every = F.when(F.col("extra") >= F.col("members"), F.lit((1 << 63) - 1)).otherwise(F.coalesce("cutoff", F.lit(-1)))
    plan = checkpointed(plan.select(F.struct("source", "size").alias("_of"), F.struct("source_size", "target", "rounds", every.alias("cutoff")).alias("_plan")))
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    docs = docs.withColumn("_own", F.struct(F.col(source).cast("string").alias("source"), size.alias("size")))
    copies = F.col("_plan.rounds") + (draw <= F.col("_plan.cutoff")).cast("int")
    mix = F.struct("_own.size", "_plan.source_size", "_plan.target", copies.alias("copies"))
    return docs.join(plan, F.col("_own").eqNullSafe(F.col("_of"))).withColumn(column, mix).drop("_own", "_of", "_plan")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken."""
    taken = plan_mix(docs, column="_mix", **options)
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_mix.copies")))).drop("_mix", "_copy")
