"""Counting valid events by bucket and type.

The effective deliveries are the rows of each delivery batch's first attempt
(see :mod:`eventtally.operators.deliveries`). Each effective delivery of a
valid message is one event: a message delivered twice counts twice, while a
replayed attempt adds nothing. An event counts in its payload bucket however
late it arrives.

All counts are hash aggregations with a partial step before the shuffle, so a
hot bucket (one minute can hold a tenth of all events) shrinks to one row per
task before it is exchanged. No step collects the events of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.functions import times
from eventtally.operators import events as ev
from eventtally.operators.deliveries import BROADCAST_ROW_LIMIT, FirstAttempts


def _one() -> tuple[Column, str]:
    """Count rows: sum 1 per row."""
    return (F.lit(1), "sum")


class EventCounts:
    """Counting over the effective deliveries of a message table."""

    def __init__(
        self,
        messages: DataFrame,
        mode: str = ev.ISO,
        width_seconds: int = times.MINUTE_SECONDS,
        broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
    ):
        self.messages = messages
        self.mode = mode
        self.width_seconds = width_seconds
        self.first = FirstAttempts.of(messages, broadcast_row_limit)

    def events(self) -> DataFrame:
        """All delivery rows, decoded, with ``event_time``, ``bucket`` and ``valid``."""
        return ev.events(self.messages, self.mode, self.width_seconds)

    def valid(self) -> DataFrame:
        return self.events().where(F.col("valid"))

    def bucket_events(self) -> DataFrame:
        """One ``(bucket, type)`` row per effective delivery of a valid message."""
        return self.first.keep(self.valid()).select("bucket", "type")

    def count(self, rows: DataFrame, keys: list[str], measures: dict[str, tuple[Column, str]] | None = None) -> DataFrame:
        """Aggregate first-attempt ``rows`` by ``keys``; ``event_count`` counts rows."""
        m = {"event_count": _one()}
        m.update(measures or {})
        return self.first.counts(rows, keys, m)

    def by_bucket_and_type(self) -> DataFrame:
        return self.count(self.valid(), ["bucket", "type"]).select("bucket", "type", "event_count")


def count_by_type(messages: DataFrame, mode: str = ev.ISO, width_seconds: int = times.MINUTE_SECONDS) -> DataFrame:
    """Events per payload bucket and exact type. Columns: bucket, type, event_count."""
    return EventCounts(messages, mode, width_seconds).by_bucket_and_type()


def count_by_date(messages: DataFrame, mode: str = ev.ISO) -> DataFrame:
    """Events per payload date and type, the totals behind each bucket_date."""
    c = EventCounts(messages, mode)
    rows = c.valid().withColumn("bucket_date", F.to_date(F.col("event_time")))
    return c.count(rows, ["bucket_date", "type"]).select("bucket_date", "type", "event_count")


def mode_comparison(messages: DataFrame) -> DataFrame:
    """Minute counts under the iso and the legacy reading side by side.

    Over effective deliveries with non-null id and type, each row contributes
    to the iso count of its iso bucket and the legacy count of its legacy
    bucket. Columns: bucket, type, iso_count, legacy_count (0, never null).
    """
    c = EventCounts(messages)
    decoded = ev.decode(messages).where(F.col("id").isNotNull() & F.col("type").isNotNull())
    decoded = ev.with_event_time(ev.with_event_time(decoded, ev.ISO, "_iso"), ev.LEGACY, "_legacy")
    both = decoded.select(
        "batch_id",
        "attempt",
        "type",
        F.inline(
            F.array(
                F.struct(times.minute_bucket(F.col("_iso")).alias("bucket"), F.lit(1).alias("iso"), F.lit(0).alias("legacy")),
                F.struct(times.minute_bucket(F.col("_legacy")).alias("bucket"), F.lit(0).alias("iso"), F.lit(1).alias("legacy")),
            )
        ),
    ).where(F.col("bucket").isNotNull())
    out = c.first.counts(both, ["bucket", "type"], {"iso_count": (F.col("iso"), "sum"), "legacy_count": (F.col("legacy"), "sum")})
    return out.select("bucket", "type", F.col("iso_count").cast("bigint"), F.col("legacy_count").cast("bigint"))


def types_by_arrival_minute(messages: DataFrame) -> DataFrame:
    """For each arrival minute and payload bucket, the type of every event.

    ``types`` holds one entry per event, sorted by code point. Events are first
    counted per ``(window_start, bucket, type)``; the list is then expanded
    from those counts, so only counts cross the shuffle even for a bucket that
    holds a tenth of all events.
    """
    c = EventCounts(messages)
    rows = c.valid().withColumn("window_start", times.floor_instant(F.col("publish_ts")))
    counted = c.count(rows, ["window_start", "bucket", "type"])
    grouped = counted.groupBy("window_start", "bucket").agg(
        F.sort_array(F.collect_list(F.struct("type", "event_count"))).alias("_runs")
    )
    return grouped.select(
        "window_start",
        "bucket",
        F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["type"], r["event_count"].cast("int")))).alias("types"),
    )


def bucket_totals(messages: DataFrame) -> DataFrame:
    """Events per payload minute over all types, and how many exact types."""
    per_key = count_by_type(messages)
    return per_key.groupBy("bucket").agg(
        F.sum("event_count").alias("event_count"),
        F.count(F.lit(1)).alias("n_types"),
    )


def type_totals(messages: DataFrame) -> DataFrame:
    """Events per exact type with the first and last minute it occurs in."""
    per_key = count_by_type(messages)
    return per_key.groupBy("type").agg(
        F.sum("event_count").alias("event_count"),
        F.min("bucket").alias("first_bucket"),
        F.max("bucket").alias("last_bucket"),
    )


def batch_clocks(flushes: DataFrame) -> DataFrame:
    """The clock of each delivery batch: its earliest ``flush_ts``."""
    return flushes.groupBy("batch_id").agg(F.min("flush_ts").alias("clock"))


def batch_increments(messages: DataFrame, flushes: DataFrame, mode: str = ev.ISO) -> DataFrame:
    """What each delivery batch adds to each ``(bucket, type)``, with its clock.

    A replayed attempt adds nothing and a batch without valid events has no
    rows. ``clock`` is null for a batch missing from ``flushes``.
    Columns: batch_id, clock, bucket, type, event_count.
    """
    c = EventCounts(messages, mode)
    per_batch = c.count(c.valid(), ["batch_id", "bucket", "type"])
    return with_clock(per_batch, flushes)


def with_clock(per_batch: DataFrame, flushes: DataFrame) -> DataFrame:
    return per_batch.join(batch_clocks(flushes), "batch_id", "left_outer").select(
        "batch_id", "clock", "bucket", "type", "event_count"
    )
