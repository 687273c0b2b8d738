"""Replayed delivery batches.

A delivery batch can be replayed whole: every row again under attempt 2 or 3.
Only the smallest attempt of each ``batch_id`` counts. Everything else,
including a message redelivered in the same or another batch, stays.

The attempts to drop are found from the two integer columns ``batch_id`` and
``attempt`` alone, so the scan reads little and the aggregation is partial
before its shuffle. They are removed with an anti-join. The side being joined
holds one row per replayed attempt; it is broadcast only after its row count
has been checked against a limit, and otherwise joined with a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Replayed attempts broadcast to every task at most: 2 million rows of two
# numbers is about 50 MB in memory.
BROADCAST_ROW_LIMIT = 2_000_000

KEYS = ["batch_id", "attempt"]


def superseded_attempts(messages: DataFrame) -> DataFrame:
    """``(batch_id, attempt)`` of every attempt that is not its batch's first.

    The distinct pairs come first: a generated hash aggregation reduces each
    delivery batch to one row per attempt before the per-batch set is built.
    """
    per_batch = messages.select(*KEYS).distinct().groupBy("batch_id").agg(
        F.min("attempt").alias("first_attempt"),
        F.collect_set("attempt").alias("attempts"),
    )
    return per_batch.select(
        "batch_id",
        F.explode(F.filter("attempts", lambda a: a != F.col("first_attempt"))).alias("attempt"),
    )


@dataclass
class FirstAttempts:
    """Keeps the first attempt of every delivery batch.

    ``superseded`` lists the attempts to drop. ``small`` records whether its
    measured size allows a broadcast join.
    """

    superseded: DataFrame
    small: bool

    @classmethod
    def of(cls, messages: DataFrame, broadcast_row_limit: int = BROADCAST_ROW_LIMIT) -> "FirstAttempts":
        superseded = superseded_attempts(messages.select(*KEYS))
        n = superseded.limit(broadcast_row_limit + 1).count()
        return cls(superseded, n <= broadcast_row_limit)

    def _side(self) -> DataFrame:
        return F.broadcast(self.superseded) if self.small else self.superseded

    def keep(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` (with ``batch_id`` and ``attempt``) from first attempts."""
        return df.join(self._side(), KEYS, "left_anti")

    def counts(self, df: DataFrame, keys: list[str], measures: dict[str, tuple[Column, str]]) -> DataFrame:
        """Aggregate the first-attempt rows of ``df`` by ``keys``.

        ``measures`` maps an output name to ``(per-row expression, how)``, where
        ``how`` is ``"sum"``, ``"min"`` or ``"max"``; the expression is summed,
        or reduced, within each group. When the replayed attempts are few, the
        rows are filtered before one aggregation. Otherwise they are first
        aggregated per batch and attempt, and only those partial results meet
        the replayed attempts in a shuffle join, never the raw rows.
        """
        reducers = {"sum": F.sum, "min": F.min, "max": F.max}
        if self.small:
            kept = self.keep(df)
            return kept.groupBy(*keys).agg(*[reducers[how](expr).alias(name) for name, (expr, how) in measures.items()])
        partial = df.groupBy(*KEYS, *[k for k in keys if k not in KEYS]).agg(
            *[reducers[how](expr).alias(name) for name, (expr, how) in measures.items()]
        )
        kept = partial.join(self.superseded, KEYS, "left_anti")
        return kept.groupBy(*keys).agg(*[reducers[how](F.col(name)).alias(name) for name, (_, how) in measures.items()])


def replay_dedup(messages: DataFrame, broadcast_row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The effective deliveries: all rows of each batch's first attempt."""
    return FirstAttempts.of(messages, broadcast_row_limit).keep(messages).select(*messages.columns)
