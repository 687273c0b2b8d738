"""The named jobs of the event-counting engine.

Each job takes a Spark session and the folder holding the input tables
(``event_messages``, ``flushes``, ``counter_cells`` and ``counter_requests`` as
``<name>.parquet``) and returns a DataFrame. Jobs that write tables or run a
stream do so under a fresh folder from :mod:`eventtally.workspace` and return
what they wrote, read back.

Payload times are wall-clock values and are never shifted by the session
time zone; all counting uses the iso reading unless the job says otherwise.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.functions import times
from eventtally.functions.keys import decode_row_key, row_key
from eventtally.operators import counters as ctr
from eventtally.operators import counts
from eventtally.operators import events as ev
from eventtally.operators import messages as msg
from eventtally.operators import reports, series
from eventtally.operators.deliveries import replay_dedup as _replay_dedup
from eventtally.sources import tables
from eventtally.sources.stream import read_message_stream
from eventtally.streaming import jobs as stream_jobs
from eventtally.streaming import snapshots
from eventtally.streaming.counting_job import CountingJob
from eventtally.streaming.segments import LogSegments
from eventtally.streaming.versions import VersionedTable, write_table
from eventtally.streaming.windows import ArrivalWindows
from eventtally.workspace import checkpointed, job_home, new_run_folder

UTC = dt.timezone.utc

# Parameters of the jobs that take one.
AS_OF_CLOCK = dt.datetime(2026, 5, 7, 19, 0, 0, tzinfo=UTC)
PUT_CLOCK = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=UTC)
SERIES_FROM_BUCKET = "2026-05-04T00:00:00.000"
SERIES_TO_BUCKET = "2026-05-11T00:00:00.000"
RANGE_FROM_BUCKET = "2026-05-02T00:00:00.000"
RANGE_TO_BUCKET = "2026-05-03T00:00:00.000"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_event_messages(spark, data_dir)


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.import_counters(tables.read_counter_cells(spark, data_dir))


# Counting --------------------------------------------------------------------


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per one-minute payload bucket and exact type (iso reading)."""
    return counts.count_by_type(_messages(spark, data_dir))


def count_by_type_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per minute bucket and type under the legacy timestamp reading."""
    return counts.count_by_type(_messages(spark, data_dir), mode=ev.LEGACY)


def count_by_type_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per one-hour payload bucket and type."""
    return counts.count_by_type(_messages(spark, data_dir), width_seconds=times.HOUR_SECONDS)


def count_by_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per payload date and type."""
    return counts.count_by_date(_messages(spark, data_dir))


def timestamp_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute counts under the iso and the legacy reading, side by side."""
    return counts.mode_comparison(_messages(spark, data_dir))


def group_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types seen per arrival minute and payload bucket, one entry per event."""
    return counts.types_by_arrival_minute(_messages(spark, data_dir))


def bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per payload minute over all types, with the number of types."""
    return counts.bucket_totals(_messages(spark, data_dir))


def type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per exact type with its first and last minute."""
    return counts.type_totals(_messages(spark, data_dir))


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every minute of a week and type, with a trailing one-hour total."""
    # Kept, because the series needs the counts and the types among them.
    return series.minute_series(checkpointed(count_by_type(spark, data_dir)), SERIES_FROM_BUCKET, SERIES_TO_BUCKET)


def traffic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of minutes in which a type comes far more often than in the hour before."""
    return series.bursts(count_by_type(spark, data_dir))


def batch_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivery batch adds to each (bucket, type), with its clock."""
    return counts.batch_increments(_messages(spark, data_dir), tables.read_flushes(spark, data_dir))


def bucket_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (bucket, type) row per effective delivery of a valid message."""
    return counts.EventCounts(_messages(spark, data_dir)).bucket_events()


def counter_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store key bucket:type of every counted pair."""
    c = count_by_type(spark, data_dir)
    return c.select("bucket", "type", row_key(F.col("bucket"), F.col("type")).alias("row_key"))


# Streaming -------------------------------------------------------------------


def _job(spark: SparkSession, data_dir: str, name: str, mode: str = ev.ISO, width_seconds: int = times.MINUTE_SECONDS) -> CountingJob:
    """The counting job of a name over one message table, found again by every
    later call: it goes on where it stopped."""
    return CountingJob(job_home(spark, name, tables.table_path(data_dir, tables.EVENT_MESSAGES)), mode, width_seconds)


def _streamed_table(spark: SparkSession, data_dir: str, name: str, mode: str = ev.ISO, stored: DataFrame | None = None) -> DataFrame:
    job = _job(spark, data_dir, name, mode)
    stored = _stored(spark, data_dir) if stored is None else stored
    job.run(read_message_stream(spark, data_dir), stored, tables.read_flushes(spark, data_dir))
    return job.table(spark)


def streaming_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: stream the messages, count, and add into the stored counters."""
    return _streamed_table(spark, data_dir, "streaming_counts")


def streaming_counts_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole streaming job under the legacy timestamp reading."""
    return _streamed_table(spark, data_dir, "streaming_counts_legacy", ev.LEGACY)


def streaming_counter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink alone: commit each batch's increments into an empty counter table."""
    empty = spark.createDataFrame([], _stored(spark, data_dir).schema)
    return _streamed_table(spark, data_dir, "streaming_counter_upsert", stored=empty).select(*ctr.COUNTER_COLUMNS)


def late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final minute counts from the stream, with how many events arrived after their minute."""
    job = _job(spark, data_dir, "late_event_counts")
    stream_jobs.count_stream(read_message_stream(spark, data_dir), job.log, job.checkpoint)
    return stream_jobs.late_counts(spark, job.log)


def arrival_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per one-minute arrival window, payload bucket and type, from all
    windows. Here the input ends after the messages present, so all have closed."""
    job = _job(spark, data_dir, "arrival_window_counts")
    stream_jobs.count_stream(read_message_stream(spark, data_dir), job.log, job.checkpoint)
    windows = ArrivalWindows(posixpath.join(job.home, "windows"))
    windows.advance(spark, job.log, finished=True)
    return windows.closed(spark)


def increment_log_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counting stream's increments merged into one segment for each day."""
    job = _job(spark, data_dir, "increment_log_upkeep")
    stream_jobs.count_stream(read_message_stream(spark, data_dir), job.log, job.checkpoint)
    segments = LogSegments(posixpath.join(job.home, "segments"))
    segments.merge(spark, job.log, tables.read_flushes(spark, data_dir))
    return segments.totals(spark)


def event_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw message stream with its fixed schema, copied once to a sink."""
    home = job_home(spark, "event_stream_source", tables.table_path(data_dir, tables.EVENT_MESSAGES))
    stream_jobs.copy_stream(read_message_stream(spark, data_dir), home)
    return spark.read.schema(tables.EVENT_MESSAGES_SCHEMA).parquet(posixpath.join(home, "rows"))


# Batch backfill and the counter table ----------------------------------------


def _batch_counter_table(spark: SparkSession, data_dir: str, clock_limit: dt.datetime | None = None) -> DataFrame:
    increments = counts.batch_increments(_messages(spark, data_dir), tables.read_flushes(spark, data_dir))
    if clock_limit is not None:
        increments = increments.where(F.col("clock").isNotNull() & (F.col("clock") <= F.lit(clock_limit)))
    return ctr.with_bucket_date(ctr.fold(_stored(spark, data_dir), increments))


def _replaced(spark: SparkSession, data_dir: str, job: str, **parts: DataFrame) -> dict[str, DataFrame]:
    """Tables that become the job's current output, in place of its last ones."""
    home = job_home(spark, job, tables.table_path(data_dir, tables.EVENT_MESSAGES))
    return VersionedTable(home).replace(spark, parts)


def backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the whole message table in one run and add it into the stored counters."""
    return _replaced(spark, data_dir, "backfill_counts", counters=_batch_counter_table(spark, data_dir))["counters"]


def counter_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter table after the last batch committed at or before a clock."""
    return _batch_counter_table(spark, data_dir, AS_OF_CLOCK)


def counter_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the stored snapshot and every committed batch delta into a new snapshot.

    ``last_clock`` records the latest batch clock folded in. The snapshot is
    written to a new folder, never over the one being read.
    """
    # Kept, because the latest clock and the fold both need them.
    increments = checkpointed(counts.batch_increments(_messages(spark, data_dir), tables.read_flushes(spark, data_dir)))
    last_clock = increments.agg(F.max("clock")).first()[0]
    snapshot = ctr.fold(_stored(spark, data_dir), increments).withColumn(
        "last_clock", F.lit(last_clock).cast("timestamp")
    )
    folder = new_run_folder(spark, "counter_compaction")
    path = posixpath.join(folder, "snapshot")
    return write_table(ctr.with_bucket_date(snapshot), path).select(*ctr.COUNTER_COLUMNS, "last_clock")


def epoch_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live counter table as a snapshot taken at a clock plus all newer batches.

    The snapshot and the latest clock folded into it are written first.
    """
    increments = checkpointed(counts.batch_increments(_messages(spark, data_dir), tables.read_flushes(spark, data_dir)))
    early = F.coalesce(F.col("clock") <= F.lit(AS_OF_CLOCK), F.lit(False))
    folder = new_run_folder(spark, "epoch_compaction")
    snapshot, folded = posixpath.join(folder, "counters"), posixpath.join(folder, "last_clock")
    snapshots.fold(snapshots.seed(_stored(spark, data_dir)), increments.where(early)).write.parquet(snapshot)
    increments.where(early).agg(F.max("clock").alias("last_clock")).write.parquet(folded)
    live = snapshots.fold(spark.read.schema(snapshots.SNAPSHOT_SCHEMA).parquet(snapshot), increments.where(~early))
    last_clock = spark.read.parquet(folded).first()[0]
    return snapshots.public(live, "added_count").select(
        "row_key",
        "bucket",
        "type",
        (F.col("event_count") - F.col("added_count")).alias("snapshot_count"),
        F.col("added_count").alias("newer_count"),
        "event_count",
        "created_at",
        "updated_at",
        F.lit(last_clock).cast("timestamp").alias("last_clock"),
    )


def hourly_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter table rolled up to hours: a table of its own, to which each
    call adds the batches that are new."""
    job = _job(spark, data_dir, "hourly_counters", width_seconds=times.HOUR_SECONDS)
    no_time = F.lit(None).cast("timestamp")
    stored = series.hourly(_stored(spark, data_dir)).select(
        row_key(F.col("bucket"), F.col("type")).alias("row_key"), "*", no_time.alias("created_at"), no_time.alias("updated_at")
    )
    job.run(read_message_stream(spark, data_dir), stored, tables.read_flushes(spark, data_dir))
    return job.table(spark).select("bucket", "type", "event_count")


def counter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new counts into the stored counters."""
    return ctr.merge_counts(_stored(spark, data_dir), count_by_type(spark, data_dir))


def counter_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new counter rows whose values replace the stored ones."""
    new = count_by_type(spark, data_dir).select(
        row_key(F.col("bucket"), F.col("type")).alias("row_key"),
        "bucket",
        "type",
        "event_count",
        F.lit(PUT_CLOCK).cast("timestamp").alias("created_at"),
        F.lit(PUT_CLOCK).cast("timestamp").alias("updated_at"),
    )
    table = ctr.with_bucket_date(ctr.put_counters(_stored(spark, data_dir), new))
    folder = new_run_folder(spark, "counter_put")
    written = write_table(table, posixpath.join(folder, "counters"))
    return written.select(*ctr.COUNTER_COLUMNS)


def counter_audit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation time from the first write, update time from the latest."""
    increments = counts.batch_increments(_messages(spark, data_dir), tables.read_flushes(spark, data_dir))
    return ctr.audit_times(_stored(spark, data_dir), increments)


# The store's cells -----------------------------------------------------------


def counter_cells_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's exported cells as the typed counter table, written by bucket date."""
    path = posixpath.join(new_run_folder(spark, "counter_cells_import"), "cells")
    counters, _ = ctr.import_tables(tables.read_counter_cells(spark, data_dir), path)
    return counters.select(*ctr.COUNTER_COLUMNS)


def counter_cells_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys that cannot be imported, with the first reason."""
    path = posixpath.join(new_run_folder(spark, "counter_cells_quarantine"), "quarantine")
    ctr.quarantine_cells(tables.read_counter_cells(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def counter_cells_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed counters as store cells, written as a folder for loading."""
    cells = ctr.export_cells(_stored(spark, data_dir))
    folder = new_run_folder(spark, "counter_cells_export")
    path = posixpath.join(folder, "cells")
    cells.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def counter_store_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells to write back to the store: those of counters with new events."""
    increments = counts.batch_increments(_messages(spark, data_dir), tables.read_flushes(spark, data_dir))
    cells = ctr.export_cells(ctr.fold(_stored(spark, data_dir), increments, changed_only=True))
    path = posixpath.join(new_run_folder(spark, "counter_store_update"), "cells")
    cells.drop("version_ts").where(F.col("value").isNotNull()).write.parquet(path)
    return spark.read.parquet(path)


def counter_row_key_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored row key split by position into bucket and type."""
    keys = tables.read_counter_cells(spark, data_dir).select("row_key").distinct()
    d = decode_row_key(F.col("row_key"))
    return keys.select("row_key", d.getField("well_formed").alias("well_formed"), d.getField("bucket").alias("bucket"), d.getField("type").alias("type"))


def counter_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored counter in key order."""
    return ctr.scan(_stored(spark, data_dir))


def counter_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counters of one day of buckets, in key order."""
    cells = tables.read_counter_cells(spark, data_dir)
    # The bucket is the key's prefix, so the scan itself can skip other days.
    near = cells.where((F.col("row_key") >= RANGE_FROM_BUCKET) & (F.col("row_key") < RANGE_TO_BUCKET))
    return ctr.range_scan(ctr.import_counters(near), RANGE_FROM_BUCKET, RANGE_TO_BUCKET)


def counter_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each lookup request with its stored counter, or report it missing."""
    requests = tables.read_counter_requests(spark, data_dir)
    cells = ctr.requested_cells(tables.read_counter_cells(spark, data_dir), requests)
    return ctr.lookup(ctr.import_counters(cells), requests)


def counter_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored counter's count and update time at every kept version."""
    return ctr.cell_versions(tables.read_counter_cells(spark, data_dir))


# Messages and events ---------------------------------------------------------


def replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effective deliveries: each batch's first attempt, copies kept."""
    return _replay_dedup(_messages(spark, data_dir))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's id, timestamp text and type; never fails on bad input."""
    return msg.parsed(_messages(spark, data_dir))


def event_time_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's timestamp under the iso reading."""
    return msg.iso_times(_messages(spark, data_dir))


def event_time_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's timestamp under the legacy reading."""
    return msg.legacy_times(_messages(spark, data_dir))


def minute_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's minute bucket in both readings."""
    return msg.buckets(_messages(spark, data_dir))


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid messages; the rest are dropped silently."""
    return msg.valid(_messages(spark, data_dir))


def malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid message with the first reason it fails, written to its own table."""
    q = msg.quarantine(_messages(spark, data_dir))
    folder = new_run_folder(spark, "malformed_quarantine")
    path = posixpath.join(folder, "quarantine")
    q.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def utc_write_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch clock as the store's UTC audit text."""
    f = tables.read_flushes(spark, data_dir)
    return f.select("batch_id", "attempt", "flush_ts", times.utc_stamp_text(F.col("flush_ts")).alias("stamp"))


def clean_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated event table by bucket date, and the malformed messages aside."""
    messages = _messages(spark, data_dir)
    c = counts.EventCounts(messages)
    rows = c.first.keep(c.valid()).select(
        "message_id",
        "batch_id",
        "publish_ts",
        "id",
        "event_time",
        "type",
        "bucket",
        F.to_date(F.col("event_time")).alias("bucket_date"),
    )
    return _replaced(spark, data_dir, "clean_events_table", quarantine=msg.quarantine(messages), events=rows)["events"]


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid events as canonical JSON messages, written one per line."""
    out = checkpointed(msg.canonical_json(_messages(spark, data_dir)))
    folder = new_run_folder(spark, "publish_events")
    out.select("value").write.mode("errorifexists").text(posixpath.join(folder, "messages"))
    return out


# Reports ---------------------------------------------------------------------


def batch_flush_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery attempt of every batch: clock, rows, validity, keys, counted."""
    return reports.batch_flush_summary(_messages(spark, data_dir), tables.read_flushes(spark, data_dir))


def arrival_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute: deliveries, valid, malformed and late events."""
    return reports.arrival_minute_summary(_messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the broker delivered more than once."""
    return reports.duplicate_messages(_messages(spark, data_dir))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload ids carried by more than one distinct valid message."""
    return reports.duplicate_event_ids(msg.valid(_messages(spark, data_dir)))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted events that arrived more than ten minutes after their payload time."""
    return reports.late_event_report(_messages(spark, data_dir))


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles per type and overall."""
    return reports.lateness_quantiles(_messages(spark, data_dir))


def type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type texts that differ only by case, padding or Unicode form, with their counts."""
    return reports.type_variants(_messages(spark, data_dir))


def legacy_moved_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the legacy reading puts in another minute, and by how much."""
    return msg.moved_by_legacy(_messages(spark, data_dir))
