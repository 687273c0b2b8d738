"""Synthetic colour events, in the shape the counting jobs read.

Each event has a UUID-shaped id, a timestamp with six fraction digits and one
of five equally likely colours. Ids and colours are hashed from a seed and the
row number, so a retried task produces the same rows. ``synthetic_messages``
is endless, at a given rate, from the ``rate`` source; ``synthetic_batch``
makes a fixed number of rows with ``range``. Both return the five columns of
``event_messages`` with the JSON text in ``value``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.functions.times import six_digit_text, utc_wall_clock

# The event types the generator draws from, equally likely.
COLOURS = ("Red", "Orange", "Yellow", "Green", "Blue")

# Rows per delivery batch when the generator stamps batch ids.
ROWS_PER_BATCH = 200


def _uuid_text(h: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def _event_value(n: Column, wall: Column, seed: int) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), n.cast("string")))
    colour = F.element_at(F.array(*[F.lit(c) for c in COLOURS]), (F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint"), F.lit(len(COLOURS))) + 1).cast("int"))
    wall = six_digit_text(wall)
    return F.to_json(F.struct(_uuid_text(h).alias("id"), wall.alias("timestamp"), colour.alias("type")))


def _messages(rows: DataFrame, n: Column, at: Column, seed: int) -> DataFrame:
    stamped = rows.select(n.cast("bigint").alias("_n"), at.alias("publish_ts"))
    stamped = stamped.withColumn("_wall", utc_wall_clock(F.col("publish_ts")))
    return stamped.select(
        F.col("_n").alias("message_id"),
        F.floor(F.col("_n") / F.lit(ROWS_PER_BATCH)).cast("bigint").alias("batch_id"),
        F.lit(1).cast("int").alias("attempt"),
        "publish_ts",
        _event_value(F.col("_n"), F.col("_wall"), seed).alias("value"),
    )


def synthetic_messages(spark: SparkSession, rows_per_second: int = 1000, seed: int = 0) -> DataFrame:
    """An endless stream of synthetic messages at ``rows_per_second``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return _messages(rate, F.col("value"), F.col("timestamp"), seed)


def synthetic_batch(
    spark: SparkSession,
    n: int,
    start: dt.datetime,
    rows_per_second: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """``n`` synthetic messages published at ``rows_per_second`` from ``start``."""
    rows = spark.range(n)
    at = F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000)) + (F.col("id") * F.lit(1_000_000 // rows_per_second)))
    return _messages(rows, F.col("id"), at, seed)


def synthetic_events(
    spark: SparkSession,
    n: int = 0,
    start: dt.datetime | None = None,
    rows_per_second: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """``n`` synthetic messages, or an endless stream of them when ``n`` is 0."""
    if n == 0:
        return synthetic_messages(spark, rows_per_second, seed)
    if start is None:
        start = dt.datetime.now(dt.timezone.utc)
    return synthetic_batch(spark, n, start, rows_per_second, seed)
