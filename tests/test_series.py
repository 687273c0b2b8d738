"""Series, hourly counters, compaction at a clock, and the job run again by name."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventtally.operators.counters import import_counters
from eventtally.operators.series import bursts, hourly
from eventtally.plans import daily, jobs
from eventtally.sources import tables
from eventtally.sources.stream import read_message_stream, topic_messages
from eventtally.streaming.counting_job import CountingJob
from eventtally.workspace import work_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def final(spark, folder):
    return {r.row_key: r for r in jobs.backfill_counts(spark, folder).collect()}


def test_minute_series_has_every_minute(spark, folder):
    counted = {(r.bucket, r.type): r.event_count for r in jobs.count_by_type(spark, folder).collect()}
    start, text = dt.datetime(2026, 5, 4), lambda t: t.isoformat(timespec="milliseconds")
    shown = {text(start + dt.timedelta(minutes=m)) for m in range(10_080)}
    types = {t for b, t in counted if b in shown}
    expected = {}
    for t in types:
        line = [counted.get((text(start + dt.timedelta(minutes=m)), t), 0) for m in range(-59, 10_080)]
        for m in range(10_080):
            expected[text(start + dt.timedelta(minutes=m)), t] = (line[m + 59], sum(line[m : m + 60]))
    rows = jobs.minute_series(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {(r.bucket, r.type): (r.event_count, r.hour_count) for r in rows} == expected


def plain_bursts(counted, min_events, factor):
    by_type, out = defaultdict(dict), set()
    for (bucket, type), n in counted.items():
        by_type[type][dt.datetime.fromisoformat(bucket)] = n
    minute, text = dt.timedelta(minutes=1), lambda t: t.isoformat(timespec="milliseconds")
    for type, line in by_type.items():
        before = lambda t: sum(line.get(t - k * minute, 0) for k in range(1, 61)) / 60
        high = {t for t, n in line.items() if n >= min_events and n > factor * before(t)}
        for first in (t for t in high if t - minute not in high):
            last = first
            while last + minute in high:
                last += minute
            inside = [line[t] for t in high if first <= t <= last]
            out.add((type, text(first), text(last), len(inside), sum(inside), max(inside)))
    return out


def test_bursts_of_the_messages(spark, folder):
    counted = {(r.bucket, r.type): r.event_count for r in jobs.count_by_type(spark, folder).collect()}
    rows = [tuple(r) for r in jobs.traffic_bursts(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_bursts(counted, 10, 3)


def test_bursts_end_at_gaps_and_cross_midnight(spark, session_zone):
    session_zone("America/New_York")  # clocks there skip an hour on 2026-03-08
    start, counted = dt.datetime(2026, 3, 7, 23, 58), {}
    for m, n in enumerate([4, 5, 9, 0, 7, 1, *[2] * 170, 9, 9, 9]):
        if n:
            counted[(start + dt.timedelta(minutes=m)).isoformat(timespec="milliseconds"), "a"] = n
            counted[(start + dt.timedelta(minutes=m)).isoformat(timespec="milliseconds"), "A "] = 1
    rows = spark.createDataFrame([(b, t, n) for (b, t), n in counted.items()], "bucket string, type string, event_count bigint")
    found = [tuple(r) for r in bursts(rows, min_events=4).collect()]
    assert len(found) == 3 and set(found) == plain_bursts(counted, 4, 3)
    assert bursts(rows.limit(0)).collect() == []


def test_hourly_counters_sum_the_table(spark, folder, final):
    expected = defaultdict(int)
    for r in final.values():
        expected[r.bucket[:13] + ":00:00.000", r.type] += r.event_count
    assert {(r.bucket, r.type): r.event_count for r in jobs.hourly_counters(spark, folder).collect()} == expected


def test_hourly_sum_beyond_64_bits_is_null(spark):
    rows = [("2026-05-04T01:02:00.000", "a", (1 << 63) - 1), ("2026-05-04T01:03:00.000", "a", 1)]
    once = hourly(spark.createDataFrame(rows, "bucket string, type string, event_count bigint"))
    assert [r.event_count for r in hourly(once.unionByName(once)).collect()] == [None]


def test_compaction_changes_no_counter(spark, folder, final):
    rows = {r.row_key: r for r in jobs.epoch_compaction(spark, folder).collect()}
    pick = lambda r: (r.event_count, r.created_at, r.updated_at)
    assert {k: pick(r) for k, r in rows.items()} == {k: pick(r) for k, r in final.items()}
    as_of = {r.row_key: r.event_count for r in jobs.counter_table_as_of(spark, folder).collect()}
    assert all(r.snapshot_count == as_of.get(k, 0) and r.newer_count == r.event_count - r.snapshot_count for k, r in rows.items())
    assert len({r.last_clock for r in rows.values()}) == 1


def test_store_update_holds_changed_counters(spark, folder, final):
    cells = jobs.counter_store_update(spark, folder).collect()
    changed = {f"{r.bucket}:{r.type}" for r in jobs.count_by_type(spark, folder).collect()}
    values = {(r.row_key, r.qualifier): bytes(r.value).decode() for r in cells}
    assert len(values) == len(cells) and {k for k, _ in values} == changed
    assert all(values[k, "Count"] == str(final[k].event_count) and values[k, "EventType"] == final[k].type for k in changed)


def test_job_goes_on_where_it_stopped(spark, folder, final, tmp_path):
    messages, flushes = tables.read_event_messages(spark, folder), tables.read_flushes(spark, folder)
    stored = import_counters(tables.read_counter_cells(spark, folder))
    inbox = str(tmp_path / "event_messages.parquet")
    for part in (0, 1, None):
        if part is not None:
            messages.where(f"pmod(batch_id, 2) = {part}").write.mode("append").parquet(inbox)
        job = CountingJob(str(tmp_path / "job"))
        job.run(read_message_stream(spark, str(tmp_path)), stored, flushes)
        changes = job.changes(spark).collect()
        assert bool(changes) == (part is not None)
    assert {r.row_key: r.event_count for r in job.table(spark).collect()} == {k: r.event_count for k, r in final.items()}


def test_named_jobs_go_on_and_replace_their_output(spark, folder, final, tmp_path):
    data, counts = str(tmp_path), {k: r.event_count for k, r in final.items()}
    for name in ("flushes", "counter_cells"):
        tables.read_table(spark, folder, name).write.parquet(tables.table_path(data, name))
    messages = tables.read_event_messages(spark, folder)
    inbox = tables.table_path(data, "event_messages")
    for part in (0, 1):
        messages.where(f"pmod(batch_id, 2) = {part}").write.mode("append").parquet(inbox)
        streamed, backfilled, hours = (job(spark, data) for job in (jobs.streaming_counts, jobs.backfill_counts, jobs.hourly_counters))
        segments = jobs.increment_log_upkeep(spark, data).collect()
    assert {r.row_key: r.event_count for r in streamed.collect()} == counts == {r.row_key: r.event_count for r in backfilled.collect()}
    assert sum(r.event_count for r in hours.collect()) == sum(counts.values())
    expected = defaultdict(lambda: [0, set(), set()])
    for r in jobs.batch_increments(spark, folder).collect():
        held = expected[r.clock and r.clock.date(), f"{r.bucket}:{r.type}"]
        held[0] += r.event_count
        held[1].add(r.batch_id)
        held[2] |= {r.clock} - {None}
    found = {(r.segment_date, r.row_key): (r.event_count, r.n_batches, r.first_clock, r.last_clock) for r in segments}
    assert found == {k: (n, len(b), min(c, default=None), max(c, default=None)) for k, (n, b, c) in expected.items()}


def test_topic_records_of_bytes(spark):
    # Made-up records, one of them not UTF-8.
    records = spark.createDataFrame([(b'{"id": "1"}',), (b"\xff",), (None,)], "value binary")
    assert [r.value for r in topic_messages(records).collect()][::2] == ['{"id": "1"}', None]


def test_daily_runs_add_up_to_the_table(spark, folder, final):
    steps = daily.counter_table_growth(spark, folder).orderBy("step").collect()
    assert sum(r.message_rows for r in steps) == tables.read_event_messages(spark, folder).count()
    assert sum(r.added_events for r in steps) == sum(r.event_count for r in jobs.count_by_type(spark, folder).collect())
    assert steps[-1].counter_rows == len(final) and all(r.seconds > 0 for r in steps)


@pytest.fixture(scope="module")
def busy_day(spark, tmp_path_factory):
    """Made-up messages: a day of 10 MB, one of a few rows, and a batch without a clock."""
    data = str(tmp_path_factory.mktemp("busy_day"))
    batch = F.when(F.col("id") < 150_000, 1).when(F.col("id") < 150_010, 2).otherwise(3).cast("bigint")
    value = F.format_string('{"id": "%s", "timestamp": "2026-05-04T10:00:00", "type": "a"}', F.sha2(F.col("id").cast("string"), 256))
    at = F.lit("2026-05-04 10:00:00").cast("timestamp")
    rows = spark.range(150_015).select(F.col("id").alias("message_id"), batch.alias("batch_id"), F.lit(1).alias("attempt"), at.alias("publish_ts"), value.alias("value"))
    rows.write.parquet(tables.table_path(data, "event_messages"))
    clocks = [(1, 1, dt.datetime(2026, 5, 5, 12)), (2, 1, dt.datetime(2026, 5, 4, 12))]
    spark.createDataFrame(clocks, tables.FLUSHES_SCHEMA).write.parquet(tables.table_path(data, "flushes"))
    spark.createDataFrame([], tables.COUNTER_CELLS_SCHEMA).write.parquet(tables.table_path(data, "counter_cells"))
    return data


def inbox_of(spark, job, data):
    """The rows of a job, and the row groups of each file that reached its inbox."""
    home = os.path.join(work_root(spark), job.__name__)
    earlier = set(os.listdir(home)) if os.path.isdir(home) else set()
    rows = job(spark, data).collect()
    (run,) = set(os.listdir(home)) - earlier
    inbox = os.path.join(home, run, "event_messages.parquet")
    return rows, [pq.ParquetFile(os.path.join(inbox, name)).num_row_groups for name in os.listdir(inbox) if name.endswith(".parquet")]


def test_many_tasks_can_read_a_busy_day(spark, busy_day):
    rows, groups = inbox_of(spark, daily.scheduled_counts, busy_day)
    days = [dt.date(2026, 5, 4), dt.date(2026, 5, 5), None]
    assert {(r.run_date, r.count_before, r.count_after) for r in rows} == set(zip(days, (None, 10, 150_010), (10, 150_010, 150_015)))
    assert sum(groups) > len(days)


def test_a_busy_day_is_one_file_of_many_row_groups(spark, busy_day):
    rows, groups = inbox_of(spark, daily.counter_table_growth, busy_day)
    assert [(r.step, r.message_rows, r.added_events, r.counter_rows) for r in rows] == [(1, 10, 10, 1), (2, 150_000, 150_000, 1), (3, 5, 5, 1)]
    assert len(groups) == 3 and max(groups) > 1
