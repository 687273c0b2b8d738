"""From raw messages to valid, bucketed events.

A message is valid when its ``id``, ``type`` and event time are all present.
The event time comes from the timestamp text in one of two modes:

``iso``
    The documented format, ``yyyy-MM-ddTHH:mm:ss`` with up to six fraction
    digits as decimal seconds. The default.
``legacy``
    The lenient reading that older stored counts were written under: the
    fraction digits are whole milliseconds and fields roll over. It moves most
    events to another minute and is kept only to reproduce those counts.

Invalid messages are never counted and never fail a job; the quarantine
operators keep them, with a reason, for inspection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.functions import times
from eventtally.functions.messages import with_event_fields

ISO = "iso"
LEGACY = "legacy"
MODES = (ISO, LEGACY)

# Reasons a message is set aside, in the order they are tested.
MALFORMED_REASONS = ("not_json", "no_id", "no_type", "no_timestamp", "bad_timestamp")


def spread(messages: DataFrame) -> DataFrame:
    """Give a coarse input one partition per core before parsing.

    Decoding is CPU-bound. A large table arrives as many splits and is left
    as it is; only an input with fewer splits than the session's parallelism
    (a single file, one row group) is spread round-robin. That shuffle moves
    at most one split per core, so its size is bounded by the parallelism
    times the maximum split size.
    """
    target = messages.sparkSession.sparkContext.defaultParallelism
    if messages.isStreaming or messages.rdd.getNumPartitions() >= target:
        return messages
    return messages.repartition(target)


def decode(messages: DataFrame) -> DataFrame:
    """Add ``id``, ``timestamp_text`` and ``type`` from the JSON in ``value``."""
    return with_event_fields(spread(messages), "value", "timestamp_text")


def event_time(text: Column, mode: str = ISO) -> Column:
    if mode == ISO:
        return times.iso_event_time(text)
    if mode == LEGACY:
        return times.legacy_event_time(text)
    raise ValueError(f"unknown timestamp mode {mode!r}; expected one of {MODES}")


def with_event_time(decoded: DataFrame, mode: str = ISO, name: str = "event_time") -> DataFrame:
    if mode == LEGACY:
        return times.with_legacy_time(decoded, "timestamp_text", name)
    return times.with_time_column(decoded, name, event_time(F.col("timestamp_text"), mode))


def is_valid(time_col: str = "event_time") -> Column:
    return F.col("id").isNotNull() & F.col("type").isNotNull() & F.col(time_col).isNotNull()


def events(
    messages: DataFrame,
    mode: str = ISO,
    width_seconds: int = times.MINUTE_SECONDS,
) -> DataFrame:
    """Decoded messages with ``event_time``, ``bucket`` and a ``valid`` flag.

    Invalid rows are kept (``valid`` false, ``bucket`` possibly null) so that
    one pass can both count and report them.
    """
    decoded = with_event_time(decode(messages), mode)
    return decoded.withColumn("valid", F.coalesce(is_valid(), F.lit(False))).withColumn(
        "bucket", F.when(F.col("valid"), times.bucket_text(F.col("event_time"), width_seconds))
    )


def valid_events(messages: DataFrame, mode: str = ISO, width_seconds: int = times.MINUTE_SECONDS) -> DataFrame:
    """Only the valid rows of :func:`events`; the rest are dropped silently."""
    return events(messages, mode, width_seconds).where(F.col("valid"))


def malformed_reason(mode: str = ISO) -> Column:
    """The first reason a decoded message fails, or null when it is valid."""
    not_object = ~F.coalesce(F.col("json_object"), F.lit(False))
    return (
        F.when(not_object, F.lit("not_json"))
        .when(F.col("id").isNull(), F.lit("no_id"))
        .when(F.col("type").isNull(), F.lit("no_type"))
        .when(F.col("timestamp_text").isNull(), F.lit("no_timestamp"))
        .when(event_time(F.col("timestamp_text"), mode).isNull(), F.lit("bad_timestamp"))
    )
