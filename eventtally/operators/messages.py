"""Per-message views: one row per distinct ``message_id``.

A message redelivered by the broker repeats its ``message_id``. Only rows with
the same batch, attempt and message id are promised to be copies, so each view
speaks for a message with the copy of its smallest ``(attempt, batch_id)``:
the first attempt, which is the delivery the counting jobs count. The choice
is one ``min_by`` aggregation per message id, partial before its shuffle.
Each view decodes first and keeps only the narrow columns it reports; the raw
message text crosses a shuffle only for the invalid messages quarantined with
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.functions import times
from eventtally.operators import events as ev


def _distinct(df: DataFrame) -> DataFrame:
    """One row per message_id: the copy with the smallest (attempt, batch_id).

    ``df`` carries ``attempt`` and ``batch_id``, which are dropped.
    """
    fields = [c for c in df.columns if c not in ("message_id", "attempt", "batch_id")]
    picked = df.groupBy("message_id").agg(
        F.min_by(F.struct(*fields), F.struct("attempt", "batch_id")).alias("_copy")
    )
    return picked.select("message_id", *[F.col("_copy").getField(c).alias(c) for c in fields])


def parsed(messages: DataFrame) -> DataFrame:
    """message_id, id, timestamp_text, type; never fails on bad input."""
    return _distinct(ev.decode(messages).select("message_id", "attempt", "batch_id", "id", "timestamp_text", "type"))


def iso_times(messages: DataFrame) -> DataFrame:
    """message_id, timestamp_text, event_time (iso reading, else null)."""
    d = ev.decode(messages).select("message_id", "attempt", "batch_id", "timestamp_text")
    return _distinct(d.withColumn("event_time", times.iso_event_time(F.col("timestamp_text"))))


def legacy_times(messages: DataFrame) -> DataFrame:
    """message_id, timestamp_text, legacy_time (legacy reading, else null)."""
    d = ev.decode(messages).select("message_id", "attempt", "batch_id", "timestamp_text")
    return _distinct(ev.with_event_time(d, ev.LEGACY, "legacy_time"))


def buckets(messages: DataFrame) -> DataFrame:
    """message_id, bucket (iso), legacy_bucket; messages with neither are left out."""
    d = ev.decode(messages).select("message_id", "attempt", "batch_id", "timestamp_text")
    d = ev.with_event_time(ev.with_event_time(d, ev.ISO, "_iso"), ev.LEGACY, "_legacy")
    d = d.select(
        "message_id",
        "attempt",
        "batch_id",
        times.minute_bucket(F.col("_iso")).alias("bucket"),
        times.minute_bucket(F.col("_legacy")).alias("legacy_bucket"),
    )
    return _distinct(d).where(F.col("bucket").isNotNull() | F.col("legacy_bucket").isNotNull())


def valid(messages: DataFrame, mode: str = ev.ISO) -> DataFrame:
    """message_id, id, type, event_time of every valid message."""
    e = ev.events(messages, mode).select("message_id", "attempt", "batch_id", "valid", "id", "type", "event_time")
    return _distinct(e).where(F.col("valid")).drop("valid")


def quarantine(messages: DataFrame, mode: str = ev.ISO) -> DataFrame:
    """message_id, publish_ts, value, reason of every invalid message."""
    d = ev.decode(messages).withColumn("reason", ev.malformed_reason(mode))
    # Only invalid rows bring their raw text into the shuffle.
    d = d.select(
        "message_id",
        "attempt",
        "batch_id",
        "publish_ts",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
    )
    return _distinct(d).where(F.col("reason").isNotNull())


def moved_by_legacy(messages: DataFrame) -> DataFrame:
    """Messages whose legacy bucket differs from their iso bucket, and by how much.

    Over messages with non-null id and type and both buckets non-null.
    ``shift_seconds`` is legacy time minus iso time.
    """
    d = _distinct(ev.decode(messages).select("message_id", "attempt", "batch_id", "id", "type", "timestamp_text"))
    d = d.where(F.col("id").isNotNull() & F.col("type").isNotNull())
    d = ev.with_event_time(ev.with_event_time(d, ev.ISO, "_iso"), ev.LEGACY, "_legacy")
    d = d.select(
        "message_id",
        "type",
        times.minute_bucket(F.col("_iso")).alias("bucket"),
        times.minute_bucket(F.col("_legacy")).alias("legacy_bucket"),
        ((times.ntz_micros(F.col("_legacy")) - times.ntz_micros(F.col("_iso"))) / F.lit(1e6)).alias("shift_seconds"),
    )
    return d.where(F.col("bucket").isNotNull() & F.col("legacy_bucket").isNotNull() & (F.col("bucket") != F.col("legacy_bucket")))


def canonical_json(messages: DataFrame) -> DataFrame:
    """message_id and a canonical JSON value for every valid message.

    The value has exactly the string members id, timestamp and type, with the
    time written with six fraction digits, so decoding it gives back the same
    id, type and event time.
    """
    v = valid(messages)
    return v.select(
        "message_id",
        F.to_json(
            F.struct(
                F.col("id").alias("id"),
                times.six_digit_text(F.col("event_time")).alias("timestamp"),
                F.col("type").alias("type"),
            )
        ).alias("value"),
    )
