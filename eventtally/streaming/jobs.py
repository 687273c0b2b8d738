"""Structured Streaming jobs over the message stream.

``count_stream``
    The counting job: decode, drop malformed messages, count per micro-batch
    and commit the counts to an :class:`IncrementLog`. With a checkpoint, a
    stopped job resumes at the first unread input with nothing lost or counted
    twice. The counter table is the fold of the stored counters and the log.
``copy_stream``
    The raw messages, unparsed, copied to a Parquet sink exactly once.

Every job runs until it has caught up with its input (``availableNow``), or
keeps running at a fixed interval when ``processing_time`` is given.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventtally.operators import counters as ctr
from eventtally.operators.counts import with_clock
from eventtally.streaming.increment_log import IncrementLog

# One flush of the counting job: one-minute windows of arrival time.
FLUSH_INTERVAL = "1 minute"


def _start(writer, processing_time: str | None) -> StreamingQuery:
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def _finish(query: StreamingQuery, processing_time: str | None) -> StreamingQuery:
    if not processing_time:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def count_stream(
    messages: DataFrame,
    log: IncrementLog,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run the counting stream into ``log``. Holds no streaming state."""
    writer = messages.writeStream.foreachBatch(log.commit).option("checkpointLocation", checkpoint)
    return _finish(_start(writer, processing_time), processing_time)


def last_committed_epoch(query: StreamingQuery) -> int | None:
    """The newest micro-batch this run of ``query`` completed, if any."""
    ids = [p["batchId"] for p in query.recentProgress if p.get("batchId") is not None]
    return max(ids) if ids else None


def counter_table(
    spark: SparkSession,
    log: IncrementLog,
    stored: DataFrame,
    flushes: DataFrame,
    clock_limit: dt.datetime | None = None,
) -> DataFrame:
    """Stored counters plus every counted increment in the log, with audit times.

    Each delivery batch adds once, stamped with its clock (earliest
    ``flush_ts``). With ``clock_limit`` only batches whose clock is non-null and
    at most the limit are folded in: the table as it stood at that time.
    """
    increments = with_clock(log.first_attempt_increments(spark), flushes)
    if clock_limit is not None:
        increments = increments.where(F.col("clock").isNotNull() & (F.col("clock") <= F.lit(clock_limit)))
    return ctr.with_bucket_date(ctr.fold(stored, increments))


def late_counts(spark: SparkSession, log: IncrementLog) -> DataFrame:
    """Per (bucket, type): all counted events and those that arrived after their minute."""
    inc = log.first_attempt_increments(spark)
    return inc.groupBy("bucket", "type").agg(
        F.sum("event_count").cast("bigint").alias("event_count"),
        F.sum("late_count").cast("bigint").alias("late_count"),
    )


def copy_stream(messages: DataFrame, folder: str, processing_time: str | None = None) -> StreamingQuery:
    """Copy the raw stream, unaltered, to a Parquet sink under ``folder``."""
    writer = (
        messages.writeStream.format("parquet")
        .option("path", posixpath.join(folder, "rows"))
        .option("checkpointLocation", posixpath.join(folder, "checkpoint"))
    )
    return _finish(_start(writer, processing_time), processing_time)
