"""Number texts, empty tables, odd bytes, and streams in many micro-batches."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from eventtally.functions.messages import with_event_fields
from eventtally.operators import counters as ctr
from eventtally.plans import jobs
from eventtally.sources import tables
from eventtally.sources.stream import read_message_stream
from eventtally.streaming.increment_log import IncrementLog
from eventtally.streaming.jobs import count_stream
from eventtally.streaming.snapshots import SnapshotStore
from eventtally.streaming.windows import ArrivalWindows


@pytest.mark.parametrize("number", ["1e3", "1.50", "-0", "0.10", "0", "12345678901234567890123", "-7", "1E+400"])
def test_numbers_keep_their_text(spark, number):
    # Made-up messages; the string fields hold digits, quotes and escapes.
    value = f'{{"n": [1.0, {{"a": -2e1}}], "id": {number}, "timestamp": "1.50 \\" 2", "type": "{number}"}} 3.0'
    row = with_event_fields(spark.createDataFrame([(value,)], "value string")).first()
    assert (row.id, row.timestamp_text, row.type) == (number, '1.50 " 2', number)


def test_each_window_is_given_out_once_when_it_has_closed(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    table = pq.read_table(os.path.join(folder, "event_messages.parquet"))
    flushes = pq.read_table(os.path.join(folder, "flushes.parquet"))
    table = table.join(flushes, ["batch_id", "attempt"]).sort_by("flush_ts").drop(["flush_ts"])
    inbox = tmp_path / "event_messages.parquet"
    inbox.mkdir()
    log, windows = IncrementLog(str(tmp_path / "log")), ArrivalWindows(str(tmp_path / "windows"))
    wait, size, given = dt.timedelta(days=6), -(-table.num_rows // 4), []
    for i in range(4):
        part = table.slice(i * size, size)
        pq.write_table(part, inbox / f"part-{i:02d}.parquet")
        count_stream(read_message_stream(spark, str(tmp_path)), log, str(tmp_path / "checkpoint"))
        closed = windows.advance(spark, log, wait).collect()
        newest = max(part["publish_ts"].to_pylist()).replace(tzinfo=None)
        assert all(r.window_end <= newest - wait for r in closed)
        given += closed
    assert given and windows.advance(spark, log, wait).collect() == []
    given += windows.advance(spark, log, wait, finished=True).collect()
    assert len({(r.window_start, r.bucket, r.type) for r in given}) == len(given) == windows.closed(spark).count()
    assert sum(r.event_count for r in given) == sum(r.event_count for r in jobs.count_by_type(spark, folder).collect())


def test_live_table_is_snapshot_and_newer_epochs(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    log = IncrementLog(str(tmp_path / "log"))
    count_stream(read_message_stream(spark, folder), log, str(tmp_path / "checkpoint"))
    flushes = tables.read_flushes(spark, folder)
    stored = ctr.import_counters(tables.read_counter_cells(spark, folder))
    early, late = SnapshotStore(str(tmp_path / "early")), SnapshotStore(str(tmp_path / "late"))
    early.compact(spark, log, flushes, stored, up_to_epoch=-1)
    late.compact(spark, log, flushes, stored)
    assert sorted(early.live_table(spark, log, flushes).collect()) == sorted(late.table(spark).collect())


WRITING_JOBS = [
    jobs.clean_events_table, jobs.backfill_counts, jobs.counter_cells_import, jobs.counter_put, jobs.counter_compaction,
    jobs.streaming_counts, jobs.streaming_counter_upsert, jobs.arrival_window_counts, jobs.counter_cells_quarantine,
]


def test_empty_tables(spark, tmp_path):
    for name, schema in tables.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in WRITING_JOBS:
        assert job(spark, str(tmp_path)).collect() == [], job.__name__


def test_a_count_that_is_not_text_is_set_aside(spark):
    import datetime as dt

    at = dt.datetime(2026, 5, 1)
    key = "2026-05-01T00:00:00.000:Red"
    cells = [(key, "cf1", q, at, v) for q, v in (("EventType", b"Red"), ("Count", b"\xff\xfe"))]
    cells = spark.createDataFrame(cells, tables.COUNTER_CELLS_SCHEMA)
    assert [(r.row_key, r.reason) for r in ctr.quarantine_cells(cells).collect()] == [(key, "bad_count")]


def test_range_scan_skips_other_days(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = jobs.counter_range_scan(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(row_key," in plan and "LessThan(row_key," in plan
