"""The small entries of an increment log, merged into one segment a day.

A long-running job writes an entry every minute. Upkeep takes in the entries
that are new and merges them into the segment of their batch's date, by its
clock; batches without a clock have a segment of their own. Readers see each
batch once at any time: the segments of the last complete merge, and the log's
entries after it.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.functions import times
from eventtally.functions.keys import row_key
from eventtally.operators.counts import with_clock
from eventtally.streaming.increment_log import IncrementLog
from eventtally.streaming.versions import Version, VersionedTable
from eventtally.workspace import checkpointed

SEGMENT_SCHEMA = "batch_id bigint, clock timestamp, bucket string, type string, event_count bigint"
KEYS = ["batch_id", "clock", "bucket", "type"]


def _dated(increments: DataFrame) -> DataFrame:
    return increments.withColumn("segment_date", F.to_date(times.utc_wall_clock(F.col("clock"))))


class LogSegments(VersionedTable):
    """The segments of one increment log."""

    def merge(self, spark: SparkSession, log: IncrementLog, flushes: DataFrame) -> None:
        """Merge the log's new entries into the segments of their dates. Only
        these are rewritten, also when a batch comes after its date was merged."""
        base = self.latest(spark) or Version()
        newest = log.last_epoch(spark, base.last_epoch)
        if newest == base.last_epoch:
            return
        counted, started = self._new_increments(spark, log, base, newest)
        new = checkpointed(_dated(with_clock(counted, flushes)))
        old = _dated(self._parts(spark, self._touched(base, new, "segment_date"), SEGMENT_SCHEMA))
        merged = new.unionByName(old).groupBy(*KEYS, "segment_date").agg(F.sum("event_count").cast("bigint").alias("event_count"))
        run = uuid.uuid4().hex
        parts = base.parts | self._write_dates(spark, merged, "segment_date", posixpath.join("segments", run))
        self._publish(spark, Version(base.number + 1, newest, parts, self._with_batches(spark, base.batches, started, run)))

    def read(self, spark: SparkSession, log: IncrementLog, flushes: DataFrame) -> DataFrame:
        """What every batch adds, from the segments and the entries after them."""
        base = self.latest(spark) or Version()
        counted, _ = self._new_increments(spark, log, base, log.last_epoch(spark, base.last_epoch))
        return self._parts(spark, base.parts.values(), SEGMENT_SCHEMA).unionByName(with_clock(counted, flushes).select(*KEYS, "event_count"))

    def totals(self, spark: SparkSession) -> DataFrame:
        """What each segment adds to each counter, by how many batches, and when."""
        rows = _dated(self._parts(spark, (self.latest(spark) or Version()).parts.values(), SEGMENT_SCHEMA))
        return rows.groupBy("segment_date", row_key(F.col("bucket"), F.col("type")).alias("row_key"), "bucket", "type").agg(
            F.sum("event_count").cast("bigint").alias("event_count"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
        )
