"""Counts per window of arrival, given out once each when the window has closed.

A message can be delivered again long after it was published, and still belongs
to the minute it was published in. A window therefore closes when messages have
arrived that are newer by more than a set wait, or when the input is at its end.
Until then its counts lie in the table's open part; then they move to a part of
closed windows, which is never written again.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.sources import files
from eventtally.streaming.increment_log import IncrementLog
from eventtally.streaming.versions import Version, VersionedTable
from eventtally.workspace import checkpointed

WAIT = dt.timedelta(days=7)
KEYS = ("window_start", "bucket", "type")
WINDOW_SCHEMA = "window_start timestamp, bucket string, type string, event_count bigint"
OPEN = "open"


class ArrivalWindows(VersionedTable):
    """Counts per one-minute window of arrival, payload bucket and type."""

    def advance(self, spark: SparkSession, log: IncrementLog, wait: dt.timedelta = WAIT, finished: bool = False) -> DataFrame:
        """Take in the new epochs of the log and return the windows that have
        closed with them. With ``finished`` all do.

        Should a message come later than ``wait`` allows, it is given out as a
        further row of its window, so that sums stay right.
        """
        base = self.latest(spark) or Version()
        newest = log.last_epoch(spark, base.last_epoch)
        if newest == base.last_epoch and not (finished and OPEN in base.parts):
            return self._shown(spark, [])
        counted, started = self._new_increments(spark, log, base, newest, KEYS)
        held = self._parts(spark, [base.parts[OPEN]] if OPEN in base.parts else [], WINDOW_SCHEMA)
        rows = counted.select(*KEYS, "event_count").unionByName(held)
        rows = checkpointed(rows.groupBy(*KEYS).agg(F.sum("event_count").cast("bigint").alias("event_count")))
        limit = F.lit(rows.agg(F.max("window_start")).first()[0]).cast("timestamp") - F.lit(wait)
        closed = F.lit(finished) | F.coalesce(F.col("window_start") < limit, F.lit(False))
        run = uuid.uuid4().hex
        path = posixpath.join("windows", run)
        rows.withColumn("closed", closed).write.partitionBy("closed").parquet(posixpath.join(self.root, path))
        written = files.names(spark, posixpath.join(self.root, path))
        parts = {name: part for name, part in base.parts.items() if name != OPEN}
        if "closed=false" in written:
            parts[OPEN] = posixpath.join(path, "closed=false")
        if "closed=true" in written:
            parts[str(base.number + 1)] = posixpath.join(path, "closed=true")
        batches = self._with_batches(spark, base.batches, started, run)
        version = self._publish(spark, Version(base.number + 1, newest, parts, batches))
        return self._shown(spark, [path for name, path in parts.items() if name == str(version.number)])

    def closed(self, spark: SparkSession) -> DataFrame:
        """All windows that have closed so far."""
        version = self.latest(spark) or Version()
        return self._shown(spark, [path for name, path in version.parts.items() if name != OPEN])

    def _shown(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        end = (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end")
        return self._parts(spark, paths, WINDOW_SCHEMA).select("window_start", end, "bucket", "type", "event_count")
