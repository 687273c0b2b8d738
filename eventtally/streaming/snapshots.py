"""The counter table of a running stream, folded from its increment log.

The counting stream only appends increments. A compaction folds the epochs
written since the last version of the table into its counters. It reads and
writes only the bucket dates that have new events. Next to the public
``created_at`` and ``updated_at`` the counters keep the stored times and the
first and last batch clock apart, so folding again stays exact. The live table
is the latest version plus the epochs after it.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.operators import counters as ctr
from eventtally.operators.counts import with_clock
from eventtally.streaming.increment_log import IncrementLog
from eventtally.streaming.versions import Version, VersionedTable
from eventtally.workspace import checkpointed

SNAPSHOT_COLUMNS = [
    "row_key",
    "bucket",
    "type",
    "event_count",
    "stored_created_at",
    "stored_updated_at",
    "first_clock",
    "last_clock",
]
SNAPSHOT_SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'event_count' else 'string' if c in ('row_key', 'bucket', 'type') else 'timestamp'}"
    for c in SNAPSHOT_COLUMNS
)

def seed(stored: DataFrame) -> DataFrame:
    """A snapshot holding only stored counters."""
    return stored.select(
        "row_key",
        "bucket",
        "type",
        "event_count",
        F.col("created_at").alias("stored_created_at"),
        F.col("updated_at").alias("stored_updated_at"),
        F.lit(None).cast("timestamp").alias("first_clock"),
        F.lit(None).cast("timestamp").alias("last_clock"),
    )


def fold(snapshot: DataFrame, batch_increments: DataFrame) -> DataFrame:
    """Fold per-batch increments (each batch once) into a snapshot.
    ``added_count`` is what they add to each counter."""
    adds = ctr.key_increments(batch_increments).withColumnsRenamed(
        {"bucket": "_a_bucket", "type": "_a_type", "first_clock": "_a_first", "last_clock": "_a_last"}
    )
    zero = F.lit(0).cast("bigint")
    j = snapshot.select(*SNAPSHOT_COLUMNS).join(adds, "row_key", "full_outer")
    return j.select(
        "row_key",
        F.coalesce("bucket", "_a_bucket").alias("bucket"),
        F.coalesce("type", "_a_type").alias("type"),
        # A count beyond 64 bits is null, and stays null.
        F.when(F.col("bucket").isNull() | F.col("event_count").isNotNull(), F.try_add(F.coalesce("event_count", zero), F.coalesce("added_count", zero)))
        .cast("bigint")
        .alias("event_count"),
        "stored_created_at",
        "stored_updated_at",
        F.least("first_clock", "_a_first").alias("first_clock"),
        F.greatest("last_clock", "_a_last").alias("last_clock"),
        F.coalesce("added_count", F.lit(0)).cast("bigint").alias("added_count"),
    )


def public(snapshot: DataFrame, *more: str) -> DataFrame:
    """The counter table as readers see it, with ``bucket_date`` and ``more``
    of the snapshot's columns."""
    return ctr.with_bucket_date(
        snapshot.select(
            "row_key",
            "bucket",
            "type",
            "event_count",
            F.coalesce("stored_created_at", "first_clock").alias("created_at"),
            F.coalesce("last_clock", "stored_updated_at").alias("updated_at"),
            *more,
        )
    )


class SnapshotStore(VersionedTable):
    """The versions of one counter table, in a part for each bucket date."""

    def compact(
        self,
        spark: SparkSession,
        log: IncrementLog,
        flushes: DataFrame,
        stored: DataFrame,
        up_to_epoch: int | None = None,
    ) -> Version:
        """Fold the epochs after the latest version, up to ``up_to_epoch``
        (default: every committed one), and publish the next. ``stored`` are the
        counters to begin with."""
        base = self.latest(spark) or Version()
        newest = log.last_epoch(spark, base.last_epoch) if up_to_epoch is None else max(up_to_epoch, base.last_epoch)
        run, batches = uuid.uuid4().hex, base.batches
        if newest > base.last_epoch:
            counted, started = self._new_increments(spark, log, base, newest)
            # Kept, because they tell which dates to rewrite before they are folded.
            increments = checkpointed(ctr.with_bucket_date(with_clock(counted, flushes)))
            before = self._parts(spark, self._touched(base, increments, "bucket_date"), SNAPSHOT_SCHEMA) if base.number else seed(stored)
            table = fold(before, increments).select(*SNAPSHOT_COLUMNS)
            batches = self._with_batches(spark, batches, started, run)
        elif base.number:
            return self._publish(spark, Version(base.number + 1, newest, base.parts, batches))
        else:
            table = seed(stored)
        parts = base.parts | self._write_dates(spark, ctr.with_bucket_date(table), "bucket_date", posixpath.join("counters", run))
        return self._publish(spark, Version(base.number + 1, newest, parts, batches))

    def live_table(self, spark: SparkSession, log: IncrementLog, flushes: DataFrame) -> DataFrame:
        """The counter table as of now: the newest version plus every epoch
        committed since."""
        base = self._required(spark)
        counted, _ = self._new_increments(spark, log, base, log.last_epoch(spark, base.last_epoch))
        return public(fold(self._parts(spark, base.parts.values(), SNAPSHOT_SCHEMA), with_clock(counted, flushes)))

    def table(self, spark: SparkSession, version: Version | None = None) -> DataFrame:
        """The counter table of a version, by default the newest."""
        version = version or self._required(spark)
        return public(self._parts(spark, version.parts.values(), SNAPSHOT_SCHEMA))

    def changes(self, spark: SparkSession, version: Version | None = None) -> DataFrame:
        """The counters that a version changed: ``row_key``, ``bucket``, ``type``,
        ``count_before`` (null for a new one) and ``count_after``. Only the dates
        that it rewrote are read."""
        version = version or self._required(spark)
        base = self.version(spark, version.number - 1) if version.number > 1 else Version()
        new = [date for date, path in version.parts.items() if base.parts.get(date) != path]
        before = self._parts(spark, [base.parts[date] for date in new if date in base.parts], SNAPSHOT_SCHEMA)
        after = self._parts(spark, [version.parts[date] for date in new], SNAPSHOT_SCHEMA)
        before = before.select("row_key", F.col("event_count").alias("count_before"))
        changed = after.withColumnRenamed("event_count", "count_after").join(before, "row_key", "left")
        changed = changed.where("count_before is null or count_before <> count_after")
        return changed.select("row_key", "bucket", "type", "count_before", "count_after")
