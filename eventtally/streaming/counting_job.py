"""A counting job with a fixed home: stop it, start it again, read its table.

The home folder holds the stream's checkpoint, its increments and the versions
of the counter table. A run counts what has arrived since the one before it and
writes the next version; nothing is lost or counted twice in between.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from eventtally.functions import times
from eventtally.operators import events as ev
from eventtally.streaming.increment_log import IncrementLog
from eventtally.streaming.jobs import count_stream
from eventtally.streaming.snapshots import SnapshotStore


class CountingJob:
    """The job whose home is ``home``, a folder in shared storage.

    With ``epoch_batches`` the messages carry no delivery batches, and each
    micro-batch counts as one, stamped with the job's own clock.
    """

    def __init__(self, home: str, mode: str = ev.ISO, width_seconds: int = times.MINUTE_SECONDS, epoch_batches: bool = False):
        self.home = home
        self.log = IncrementLog(posixpath.join(home, "increments"), mode, width_seconds, epoch_batches)
        self.versions = SnapshotStore(posixpath.join(home, "snapshots"))
        self.checkpoint = posixpath.join(home, "checkpoint")

    def run(self, messages: DataFrame, stored: DataFrame, flushes: DataFrame | None = None) -> None:
        """Count all new messages of the stream, write the table and stop.

        ``stored`` are the counters to begin with; later runs ignore them.
        ``flushes`` gives the clocks of the delivery batches.
        """
        spark = messages.sparkSession
        count_stream(messages, self.log, self.checkpoint)
        flushes = self.log.flushes(spark) if flushes is None else flushes
        if self.versions.latest(spark) is None:
            self.versions.compact(spark, self.log, flushes, stored, up_to_epoch=-1)
        self.versions.compact(spark, self.log, flushes, stored)

    def table(self, spark: SparkSession) -> DataFrame:
        """The counter table after the last run."""
        return self.versions.table(spark)

    def changes(self, spark: SparkSession) -> DataFrame:
        """The counters that the last run changed, see :meth:`SnapshotStore.changes`."""
        return self.versions.changes(spark)
