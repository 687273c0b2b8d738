"""The sink of the counting stream: an append-only log of increments.

Every micro-batch (epoch) is counted on its own, per delivery batch, attempt,
bucket and type. Each try of an epoch writes into a folder of its own,
``group=<g>/epoch=<id>/try=<uuid>``, and then records a commit marker under
``_commits``. Nothing is ever overwritten or removed: an epoch that Spark runs
again after a failure reads the same input and writes the same increments, so
readers take exactly one committed try per epoch and a re-run never counts
twice. A write costs the size of the micro-batch, not of the counter table.
Epochs lie in groups of a fixed size, and readers of the newest ones open only
the last groups, however long the job has been running.
The rows of invalid messages are kept as markers with a null bucket and type
and a zero count, so the log also records which attempts of each delivery
batch were seen.

Reading the log applies the replay rule once over all epochs: only the first
attempt of each delivery batch counts, wherever its rows fell. The counter
table is then the fold of the stored counters and these increments (see
:func:`eventtally.operators.counters.fold`), which the stream holds no state
for: late events of any age simply add to their bucket.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventtally.functions import times
from eventtally.operators import events as ev
from eventtally.operators.deliveries import BROADCAST_ROW_LIMIT, FirstAttempts
from eventtally.sources import files

INCREMENT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("late_count", T.LongType()),
    ]
)

EPOCHS_PER_GROUP = 1000

# The log read back with the epoch and try of each row, from its folder names.
EPOCH_SCHEMA = T.StructType(
    INCREMENT_SCHEMA.fields + [T.StructField("epoch", T.LongType()), T.StructField("try", T.StringType())]
)
COMMIT_SCHEMA = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("try", T.StringType())])
# A commit marker: the clock of the micro-batch, read once on the driver.
COMMITS = "_commits"
MARKER_SCHEMA = T.StructType([T.StructField("committed", T.IntegerType()), T.StructField("flush_ts", T.TimestampType())])


def epoch_increments(messages: DataFrame, mode: str = ev.ISO, width_seconds: int = times.MINUTE_SECONDS) -> DataFrame:
    """Counts of one micro-batch per (batch_id, attempt, bucket, type) and
    one-minute window of arrival (``window_start``, cut in UTC).

    ``late_count`` counts the events whose arrival minute (``publish_ts`` in
    UTC) is after their payload minute.
    """
    e = ev.events(messages, mode, width_seconds)
    late = F.col("valid") & (times.minute_index(F.col("event_time")) < times.instant_minute_index(F.col("publish_ts")))
    return e.groupBy(
        "batch_id",
        "attempt",
        F.when(F.col("valid"), F.col("bucket")).alias("bucket"),
        F.when(F.col("valid"), F.col("type")).alias("type"),
        F.timestamp_seconds(times.instant_minute_index(F.col("publish_ts")) * times.MINUTE_SECONDS).alias("window_start"),
    ).agg(
        F.sum(F.col("valid").cast("long")).alias("event_count"),
        F.sum(F.coalesce(late, F.lit(False)).cast("long")).alias("late_count"),
    )


class IncrementLog:
    """Per-epoch increments under one folder.

    With ``epoch_batches`` each micro-batch is its own delivery batch
    (``batch_id`` is the epoch, ``attempt`` 1), for sources that carry no
    batches of their own; :meth:`flushes` then gives each epoch's clock.
    """

    def __init__(
        self,
        folder: str,
        mode: str = ev.ISO,
        width_seconds: int = times.MINUTE_SECONDS,
        epoch_batches: bool = False,
    ):
        self.folder = folder
        self.mode = mode
        self.width_seconds = width_seconds
        self.epoch_batches = epoch_batches

    def _try_path(self, epoch_id: int, try_id: str) -> str:
        return posixpath.join(self.folder, f"group={epoch_id // EPOCHS_PER_GROUP}", f"epoch={epoch_id}", f"try={try_id}")

    def _commit_path(self, epoch_id: int, try_id: str) -> str:
        return posixpath.join(self.folder, COMMITS, f"group={epoch_id // EPOCHS_PER_GROUP}", f"epoch={epoch_id}", f"try={try_id}")

    def _read(self, spark: SparkSession, part: str, schema: T.StructType, after_epoch: int) -> DataFrame:
        """The groups of one part of the log that hold epochs after a given one."""
        root = posixpath.join(self.folder, part)
        groups = [int(name.removeprefix("group=")) for name in files.names(spark, root) if name.startswith("group=")]
        paths = [posixpath.join(root, f"group={g}") for g in groups if g >= (after_epoch + 1) // EPOCHS_PER_GROUP]
        if not paths:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.names)
        return rows.where(F.col("epoch") > after_epoch)

    def _write(self, spark: SparkSession, increments: DataFrame, epoch_id: int) -> None:
        try_id = uuid.uuid4().hex
        increments.write.mode("errorifexists").parquet(self._try_path(epoch_id, try_id))
        # The marker is written last: a try without one is never read.
        clock = dt.datetime.now(dt.timezone.utc)
        spark.createDataFrame([(1, clock)], MARKER_SCHEMA).write.mode("errorifexists").parquet(
            self._commit_path(epoch_id, try_id)
        )

    def commit(self, batch: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` callback: write this epoch's increments as a new try."""
        if self.epoch_batches:
            batch = batch.withColumn("batch_id", F.lit(epoch_id).cast("bigint")).withColumn("attempt", F.lit(1))
        self._write(batch.sparkSession, epoch_increments(batch, self.mode, self.width_seconds), epoch_id)

    def _chosen_tries(self, spark: SparkSession, after_epoch: int = -1) -> DataFrame:
        """One committed try per epoch, with its clock."""
        commits = self._read(spark, COMMITS, T.StructType(MARKER_SCHEMA.fields + COMMIT_SCHEMA.fields), after_epoch)
        return commits.groupBy("epoch").agg(F.min_by(F.struct("try", "flush_ts"), F.col("try")).alias("_c")).select(
            "epoch", "_c.try", "_c.flush_ts"
        )

    def last_epoch(self, spark: SparkSession, after_epoch: int = -1) -> int:
        """The newest committed epoch; ``after_epoch`` if there is none after it."""
        newest = self._chosen_tries(spark, after_epoch).agg(F.max("epoch")).first()[0]
        return after_epoch if newest is None else newest

    def flushes(self, spark: SparkSession) -> DataFrame:
        """The clock of every committed epoch, shaped as the ``flushes`` table:
        for logs whose micro-batches are their own delivery batches."""
        return self._chosen_tries(spark).select(
            F.col("epoch").alias("batch_id"), F.lit(1).alias("attempt"), "flush_ts"
        )

    def read_epochs(self, spark: SparkSession, after_epoch: int = -1) -> DataFrame:
        """The log after an epoch, with an ``epoch`` column and one committed try
        of each. The chosen tries select the rows with a left semi-join."""
        chosen = self._chosen_tries(spark, after_epoch).select("epoch", "try")
        rows = self._read(spark, "", EPOCH_SCHEMA, after_epoch)
        return rows.join(chosen, ["epoch", "try"], "left_semi").drop("try")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_epochs(spark).drop("epoch")

    def first_attempt_increments(
        self,
        spark: SparkSession,
        keys: tuple[str, ...] = ("batch_id", "bucket", "type"),
        broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
    ) -> DataFrame:
        """Counted increments per ``keys``, each delivery batch by its first
        attempt only."""
        log = self.read(spark)
        first = FirstAttempts.of(log, broadcast_row_limit)
        counted = log.where(F.col("type").isNotNull())
        return first.counts(
            counted,
            list(keys),
            {"event_count": (F.col("event_count"), "sum"), "late_count": (F.col("late_count"), "sum")},
        )
