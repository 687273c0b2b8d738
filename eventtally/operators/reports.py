"""Operational reports over deliveries, batches and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions import times
from eventtally.operators import events as ev
from eventtally.operators.counts import EventCounts

# Reported delay quantiles and the sketch accuracy: rank error at most n/10000.
QUANTILES = (0.5, 0.9, 0.99, 0.999)
QUANTILE_ACCURACY = 10_000

# Events later than this many seconds reach buckets long flushed.
LATE_REPORT_SECONDS = 600


def batch_flush_summary(messages: DataFrame, flushes: DataFrame) -> DataFrame:
    """One row per (batch_id, attempt) in either table, with its clock, rows,
    valid and malformed rows, distinct keys, and whether it counts."""
    e = ev.events(messages)
    per_key = e.groupBy(
        "batch_id",
        "attempt",
        F.when(F.col("valid"), F.col("bucket")).alias("_bucket"),
        F.when(F.col("valid"), F.col("type")).alias("_type"),
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("valid").cast("long")).alias("_v"))
    per_attempt = per_key.groupBy("batch_id", "attempt").agg(
        F.sum("_n").alias("rows"),
        F.sum("_v").alias("valid_rows"),
        F.count(F.when(F.col("_v") > 0, F.lit(1))).alias("n_keys"),
    )
    clocks = flushes.groupBy("batch_id", "attempt").agg(F.min("flush_ts").alias("flush_ts"))
    j = per_attempt.join(clocks, ["batch_id", "attempt"], "full_outer")
    first = j.groupBy("batch_id").agg(F.min("attempt").alias("_first"))
    j = j.join(first, "batch_id")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    valid_rows = F.coalesce("valid_rows", F.lit(0)).cast("bigint")
    return j.select(
        "batch_id",
        "attempt",
        "flush_ts",
        rows.alias("rows"),
        valid_rows.alias("valid_rows"),
        (rows - valid_rows).alias("malformed_rows"),
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
        (F.col("attempt") == F.col("_first")).alias("counted"),
    )


def arrival_minute_summary(messages: DataFrame) -> DataFrame:
    """Per arrival minute: effective deliveries, valid, malformed, and valid
    events whose payload minute is earlier than the arrival minute."""
    c = EventCounts(messages)
    e = c.events().withColumn("arrival_minute", times.floor_instant(F.col("publish_ts")))
    late = F.col("valid") & (times.minute_index(F.col("event_time")) < times.instant_minute_index(F.col("publish_ts")))
    out = c.first.counts(
        e,
        ["arrival_minute"],
        {
            "deliveries": (F.lit(1), "sum"),
            "valid_events": (F.col("valid").cast("long"), "sum"),
            "late_events": (F.coalesce(late, F.lit(False)).cast("long"), "sum"),
        },
    )
    return out.select(
        "arrival_minute",
        F.col("deliveries").cast("bigint"),
        F.col("valid_events").cast("bigint"),
        (F.col("deliveries") - F.col("valid_events")).cast("bigint").alias("malformed"),
        F.col("late_events").cast("bigint"),
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Messages with two or more effective deliveries, and in how many batches."""
    c = EventCounts(messages)
    kept = c.first.keep(messages.select("message_id", "batch_id", "attempt", "publish_ts"))
    per_batch = kept.groupBy("message_id", "batch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("publish_ts").alias("publish_ts")
    )
    per_message = per_batch.groupBy("message_id").agg(
        F.sum("_n").alias("deliveries"),
        F.count(F.lit(1)).alias("n_batches"),
        F.min("publish_ts").alias("publish_ts"),
    )
    return per_message.where(F.col("deliveries") >= 2).select(
        "message_id", F.col("deliveries").cast("bigint"), "n_batches", "publish_ts"
    )


def duplicate_event_ids(valid_messages: DataFrame) -> DataFrame:
    """Payload ids carried by two or more distinct valid messages.

    ``valid_messages`` has one row per message: message_id, id, type, event_time.
    """
    per_type = valid_messages.groupBy("id", "type").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
    )
    per_id = per_type.groupBy("id").agg(
        F.sum("_n").alias("n_messages"),
        F.count(F.lit(1)).alias("n_types"),
        F.min("_first").alias("first_event_time"),
        F.max("_last").alias("last_event_time"),
    )
    return per_id.where(F.col("n_messages") >= 2).select(
        "id", F.col("n_messages").cast("bigint"), "n_types", "first_event_time", "last_event_time"
    )


def _delays(messages: DataFrame) -> tuple[EventCounts, DataFrame]:
    c = EventCounts(messages)
    d = c.first.keep(c.valid()).withColumn("delay_seconds", times.delay_seconds(F.col("publish_ts"), F.col("event_time")))
    return c, d


def late_event_report(messages: DataFrame, threshold_seconds: float = LATE_REPORT_SECONDS) -> DataFrame:
    """Each counted event that arrived more than ``threshold_seconds`` after its payload time."""
    _, d = _delays(messages)
    return d.where(F.col("delay_seconds") > threshold_seconds).select(
        "message_id", "batch_id", "bucket", "type", "publish_ts", "delay_seconds"
    )


def lateness_quantiles(messages: DataFrame) -> DataFrame:
    """Approximate delay quantiles per type, plus one row (type null) for all.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot type is
    summarised in each task before the shuffle.
    """
    _, d = _delays(messages)
    q = F.percentile_approx("delay_seconds", list(QUANTILES), QUANTILE_ACCURACY)
    out = d.rollup("type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = ["q50", "q90", "q99", "q999"]
    return out.select("type", "n", *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(names)])


# Type texts that differ only by surrounding white space, case or Unicode
# normal form are variants of one type. ICU's case-insensitive root collation
# compares canonically equivalent texts as equal.
VARIANT_COLLATION = "UNICODE_CI"
WHITE_SPACE = " \t\r\n"


def type_variants(messages: DataFrame) -> DataFrame:
    """Exact type texts that are variants of one type, with their counts.

    One row per exact type text in a group of two or more variants.
    ``canonical`` is the group's most counted text (the smallest text on a
    tie), ``group_count`` the group's events and ``n_variants`` its texts.
    Counting never merges variants; this report shows what they split.
    The window runs over one row per distinct type text, not per event.
    """
    per_type = count_by_type_totals(messages)
    key = F.collate(F.btrim(F.col("type"), F.lit(WHITE_SPACE)), VARIANT_COLLATION)
    w = Window.partitionBy("_key")
    ranked = Window.partitionBy("_key").orderBy(F.col("event_count").desc(), F.col("type"))
    out = (
        per_type.withColumn("_key", key)
        .withColumn("group_count", F.sum("event_count").over(w))
        .withColumn("n_variants", F.count(F.lit(1)).over(w))
        .withColumn("canonical", F.first("type").over(ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    return out.where(F.col("n_variants") >= 2).select(
        "canonical", "type", "event_count", F.col("group_count").cast("bigint"), "n_variants"
    )


def count_by_type_totals(messages: DataFrame) -> DataFrame:
    """Events per exact type text."""
    c = EventCounts(messages)
    return c.count(c.valid(), ["type"]).select("type", F.col("event_count").cast("bigint"))
