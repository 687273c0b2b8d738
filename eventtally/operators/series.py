"""Counters over longer ranges: hourly totals, gap-free minute series and bursts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions import times


def hourly(counters: DataFrame) -> DataFrame:
    """Sum counters (``bucket``, ``type``, ``event_count``) by hour and type.

    Hourly counters can be rolled up again together with newer ones, so new
    batches are added without recounting old ones. A sum beyond 64 bits is
    null, and stays null.
    """
    hour = F.concat(F.substring("bucket", 1, 13), F.lit(":00:00.000"))
    whole = F.count("event_count") == F.count(F.lit(1))
    return counters.groupBy(hour.alias("bucket"), "type").agg(F.when(whole, F.try_sum("event_count")).alias("event_count"))


def minute_series(per_minute: DataFrame, from_bucket: str, to_bucket: str, trailing_minutes: int = 60) -> DataFrame:
    """Every minute of ``[from_bucket, to_bucket)`` for every type that has an
    event there, with its count and ``hour_count``, the total of the
    ``trailing_minutes`` that end with it.

    ``per_minute`` has one row for each minute and type with events. A type's
    minutes are ordered in one task: the length of the range bounds them, not
    the number of events.
    """
    minute = dt.timedelta(minutes=1)
    first = (dt.datetime.fromisoformat(from_bucket) - (trailing_minutes - 1) * minute).isoformat(timespec="milliseconds")
    last = (dt.datetime.fromisoformat(to_bucket) - minute).isoformat(timespec="milliseconds")
    near = per_minute.where((F.col("bucket") >= first) & (F.col("bucket") <= last)).select("bucket", "type", "event_count")
    shown = F.col("bucket") >= from_bucket
    minutes = F.sequence(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"), F.expr("INTERVAL 1 MINUTE"))
    grid = near.where(shown).select("type").distinct().select("type", F.explode(minutes).alias("minute"))
    grid = grid.select(times.minute_bucket(F.col("minute")).alias("bucket"), "type", F.lit(0).cast("bigint").alias("event_count"))
    filled = grid.unionByName(near).groupBy("bucket", "type").agg(F.sum("event_count").alias("event_count"))
    trailing = Window.partitionBy("type").orderBy("bucket").rowsBetween(1 - trailing_minutes, 0)
    return filled.withColumn("hour_count", F.sum("event_count").over(trailing)).where(shown)


def bursts(per_minute: DataFrame, min_events: int = 10, factor: int = 3, trailing_minutes: int = 60) -> DataFrame:
    """Spans of minutes in which a type comes far more often than just before.

    A minute is high if it has at least ``min_events`` events of the type and
    more than ``factor`` times their mean over the ``trailing_minutes`` before
    it, where minutes without events count as zero. High minutes without a gap
    are one burst. ``per_minute`` has one row for each minute and type with
    events, so a type's window holds minutes, not events.
    """
    day = F.datediff(F.substring("bucket", 1, 10).cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    minute = day * 1440 + F.substring("bucket", 12, 2).cast("int") * 60 + F.substring("bucket", 15, 2).cast("int")
    of_type = Window.partitionBy("type").orderBy("minute")
    before = F.coalesce(F.sum("event_count").over(of_type.rangeBetween(-trailing_minutes, -1)), F.lit(0))
    counts = per_minute.select("bucket", "type", "event_count", minute.alias("minute")).withColumn("before", before)
    high = counts.where((F.col("event_count") >= min_events) & (F.col("event_count") * trailing_minutes > F.col("before") * factor))
    # Minutes in a row keep the same distance to their rank.
    spans = high.withColumn("span", F.col("minute") - F.row_number().over(of_type)).groupBy("type", "span")
    return spans.agg(
        F.min("bucket").alias("first_bucket"),
        F.max("bucket").alias("last_bucket"),
        F.count("*").alias("n_minutes"),
        F.sum("event_count").alias("event_count"),
        F.max("event_count").alias("peak_count"),
    ).drop("span")
