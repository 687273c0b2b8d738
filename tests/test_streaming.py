"""The counting stream: restarts, replays, late events and the sink's arithmetic."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as B
from eventtally.operators import counters as ctr
from eventtally.sources.stream import read_message_stream
from eventtally.sources.tables import EVENT_MESSAGES_SCHEMA
from eventtally.streaming import jobs as stream_jobs
from eventtally.streaming.increment_log import IncrementLog

UTC = dt.timezone.utc


def _message(message_id, batch_id, attempt, publish_ts, event_time, type_="Green"):
    # A made-up message in the shape the jobs read.
    value = json.dumps({"id": f"id-{message_id}", "timestamp": event_time, "type": type_})
    return (message_id, batch_id, attempt, publish_ts, value)


def _frame(spark, rows):
    return spark.createDataFrame(rows, EVENT_MESSAGES_SCHEMA)


def _empty_stored(spark):
    return spark.createDataFrame([], "row_key string, bucket string, type string, event_count bigint, created_at timestamp, updated_at timestamp")


def _clocks(spark, pairs):
    return spark.createDataFrame([(b, 1, c) for b, c in pairs], "batch_id bigint, attempt int, flush_ts timestamp")


def _counts(table):
    return {r.row_key: r.event_count for r in table.collect()}


def test_late_event_still_counts_in_its_bucket(spark, tmp_path):
    log = IncrementLog(str(tmp_path / "log"))
    arrive = dt.datetime(2024, 1, 1, 12, 10, tzinfo=UTC)
    epochs = [
        ["2024-01-01T12:00:10.000000", "2024-01-01T12:00:20.000000"],
        ["2024-01-01T12:05:00.000000"],
        ["2024-01-01T12:06:00.000000"],
        ["2024-01-01T12:00:30.000000"],
    ]
    n = 0
    for epoch, times in enumerate(epochs):
        rows = []
        for t in times:
            n += 1
            rows.append(_message(n, epoch, 1, arrive + dt.timedelta(minutes=epoch), t))
        log.commit(_frame(spark, rows), epoch)
    clocks = _clocks(spark, [(e, arrive + dt.timedelta(minutes=e)) for e in range(4)])
    table = stream_jobs.counter_table(spark, log, _empty_stored(spark), clocks)
    assert _counts(table) == {
        "2024-01-01T12:00:00.000:Green": 3,
        "2024-01-01T12:05:00.000:Green": 1,
        "2024-01-01T12:06:00.000:Green": 1,
    }
    late = {(r.bucket, r.event_count, r.late_count) for r in stream_jobs.late_counts(spark, log).collect()}
    assert ("2024-01-01T12:00:00.000", 3, 3) in late


def test_sink_sequence_keeps_creation_and_ignores_replays(spark, tmp_path):
    # Batches, clocks and a replay made up for the test.
    t0 = dt.datetime(2024, 1, 1, 13, 0, tzinfo=UTC)
    t1 = dt.datetime(2024, 1, 1, 13, 1, tzinfo=UTC)
    ev = "2024-01-01T12:00:01.000000"
    batch0 = [_message(1, 0, 1, t0, ev), _message(2, 0, 1, t0, ev), _message(3, 0, 1, t0, ev, "Red")]
    batch1 = [_message(4, 1, 1, t1, ev), _message(5, 1, 1, t1, ev), _message(6, 1, 1, t1, ev), _message(7, 1, 1, t1, ev, "Blue")]
    replay = [(m, b, 2, p, v) for m, b, _, p, v in batch1]
    clocks = spark.createDataFrame(
        [(0, 1, t0), (1, 1, t1), (1, 2, t1 + dt.timedelta(minutes=5))], "batch_id bigint, attempt int, flush_ts timestamp"
    )
    log = IncrementLog(str(tmp_path / "log"))
    log.commit(_frame(spark, batch0), 0)

    def table():
        rows = stream_jobs.counter_table(spark, log, _empty_stored(spark), clocks).collect()
        return {r.type: (r.event_count, r.created_at, r.updated_at) for r in rows}

    b = "2024-01-01T12:00:00.000"
    assert table() == {"Green": (2, t0.replace(tzinfo=None), t0.replace(tzinfo=None)), "Red": (1, t0.replace(tzinfo=None), t0.replace(tzinfo=None))}
    log.commit(_frame(spark, batch1), 1)
    after = table()
    assert after == {
        "Green": (5, t0.replace(tzinfo=None), t1.replace(tzinfo=None)),
        "Red": (1, t0.replace(tzinfo=None), t0.replace(tzinfo=None)),
        "Blue": (1, t1.replace(tzinfo=None), t1.replace(tzinfo=None)),
    }
    # The whole batch delivered again as attempt 2, in a later micro-batch.
    log.commit(_frame(spark, replay), 2)
    assert table() == after
    # The same micro-batch re-run after a failure replaces its own output.
    log.commit(_frame(spark, batch1), 1)
    assert table() == after
    # An empty micro-batch changes nothing.
    log.commit(_frame(spark, []), 3)
    assert table() == after
    assert b


def test_merging_in_parts_equals_merging_at_once(spark):
    # Counters and increments made up for the test.
    stored = spark.createDataFrame(
        [("2024-01-01T12:00:00.000:Green", "2024-01-01T12:00:00.000", "Green", 5, None, None)],
        "row_key string, bucket string, type string, event_count bigint, created_at timestamp, updated_at timestamp",
    )
    increments = [
        ("2024-01-01T12:00:00.000", "Green", 2),
        ("2024-01-01T12:01:00.000", "Red", 1),
        ("2024-01-01T12:00:00.000", "Green", 3),
        ("2024-01-01T12:00:00.000", "a:b", 4),
    ]
    schema = "bucket string, type string, event_count bigint"
    at_once = ctr.merge_counts(stored, spark.createDataFrame(increments, schema))
    step = stored
    for inc in increments:
        merged = ctr.merge_counts(step, spark.createDataFrame([inc], schema))
        step = merged.select("row_key", "bucket", "type", "event_count", F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"))
    assert _counts(step) == _counts(at_once) == {
        "2024-01-01T12:00:00.000:Green": 10,
        "2024-01-01T12:01:00.000:Red": 1,
        "2024-01-01T12:00:00.000:a:b": 4,
    }


def _split_table(src, dst, parts):
    """Write event_messages as several part files, in batch order."""
    table = pq.read_table(src).sort_by("batch_id")
    os.makedirs(dst, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(dst, f"part-{i:03d}.parquet"))


def test_stream_resumes_after_a_stop_without_loss_or_double_count(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    staged = tmp_path / "all"
    _split_table(os.path.join(folder, "event_messages.parquet"), str(staged), 4)
    inbox = tmp_path / "in" / "event_messages.parquet"
    inbox.mkdir(parents=True)
    files = sorted(os.listdir(staged))
    log = IncrementLog(str(tmp_path / "log"))
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        stream = read_message_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        stream_jobs.count_stream(stream, log, checkpoint)

    for f in files[:2]:
        os.link(staged / f, inbox / f)
    run()
    first_epochs = log.last_epoch(spark)
    for f in files[2:]:
        os.link(staged / f, inbox / f)
    run()
    run()
    assert log.last_epoch(spark) == first_epochs + 2

    m = B.Model(folder)
    stored = ctr.import_counters(spark.read.parquet(os.path.join(folder, "counter_cells.parquet")))
    flushes = spark.read.parquet(os.path.join(folder, "flushes.parquet"))
    table = stream_jobs.counter_table(spark, log, stored, flushes)
    got = {r.row_key: (r.event_count, r.created_at, r.updated_at) for r in table.collect()}

    def n(v):
        return v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v

    exp = {k: (v[2], n(v[3]), n(v[4])) for k, v in m.counter_table().items()}
    assert {k: tuple(n(x) for x in v) for k, v in got.items()} == exp


@pytest.mark.parametrize("rows", [1, 3])
def test_synthetic_messages_decode_as_valid_colour_events(spark, rows):
    from eventtally.operators import events as ev
    from eventtally.sources.synthetic import COLOURS, synthetic_batch

    batch = synthetic_batch(spark, rows * 100, dt.datetime(2024, 1, 1, tzinfo=UTC))
    decoded = ev.events(batch).collect()
    assert all(r.valid for r in decoded)
    assert {r.type for r in decoded} <= set(COLOURS)
    assert len({r.id for r in decoded}) == rows * 100
    again = [r.value for r in synthetic_batch(spark, rows * 100, dt.datetime(2024, 1, 1, tzinfo=UTC)).collect()]
    assert again == [r.value for r in batch.collect()]


def test_synthetic_stream_is_a_stream(spark):
    from eventtally.sources.synthetic import synthetic_events

    assert synthetic_events(spark, 5).count() == 5
    s = synthetic_events(spark, 0, rows_per_second=10)
    assert s.isStreaming
    assert [f.name for f in s.schema] == [f.name for f in EVENT_MESSAGES_SCHEMA]


def test_compacting_in_steps_equals_one_fold(spark, data_root, tmp_path):
    from eventtally.streaming.snapshots import SnapshotStore

    folder = os.path.join(data_root, "sf0.001")
    staged = tmp_path / "all"
    _split_table(os.path.join(folder, "event_messages.parquet"), str(staged), 4)
    inbox = tmp_path / "in" / "event_messages.parquet"
    inbox.mkdir(parents=True)
    files = sorted(os.listdir(staged))
    log = IncrementLog(str(tmp_path / "log"))
    checkpoint = str(tmp_path / "checkpoint")
    stored = ctr.import_counters(spark.read.parquet(os.path.join(folder, "counter_cells.parquet")))
    flushes = spark.read.parquet(os.path.join(folder, "flushes.parquet"))
    store = SnapshotStore(str(tmp_path / "snapshots"))

    def run():
        stream = read_message_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        return stream_jobs.count_stream(stream, log, checkpoint)

    for f in files[:2]:
        os.link(staged / f, inbox / f)
    run()
    assert store.compact(spark, log, flushes, stored).number == 1
    for f in files[2:]:
        os.link(staged / f, inbox / f)
    run()
    version = store.compact(spark, log, flushes, stored)
    assert version.number == 2 and version.last_epoch >= 3
    # A replay, made up for the test from real rows: an already folded batch
    # arrives again as attempt 2 after the compaction.
    first_batch = spark.read.parquet(str(staged / files[0])).where("attempt = 1").limit(50)
    replay = first_batch.selectExpr("message_id", "batch_id", "2 AS attempt", "publish_ts", "value")
    log.commit(replay, version.last_epoch + 1)
    store.compact(spark, log, flushes, stored)

    m = B.Model(folder)

    def n(v):
        return v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v

    got = {r.row_key: (r.event_count, n(r.created_at), n(r.updated_at)) for r in store.table(spark).collect()}
    exp = {k: (v[2], n(v[3]), n(v[4])) for k, v in m.counter_table().items()}
    assert got == exp


def test_copy_stream_resumes_with_every_row_once(spark, data_root, tmp_path):
    from collections import Counter

    folder = os.path.join(data_root, "odd")
    staged = tmp_path / "all"
    _split_table(os.path.join(folder, "event_messages.parquet"), str(staged), 3)
    inbox = tmp_path / "in" / "event_messages.parquet"
    inbox.mkdir(parents=True)
    files = sorted(os.listdir(staged))
    sink = str(tmp_path / "copy")

    def run():
        stream_jobs.copy_stream(read_message_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1), sink)

    os.link(staged / files[0], inbox / files[0])
    run()
    for f in files[1:]:
        os.link(staged / f, inbox / f)
    run()
    run()
    got = Counter(tuple(r) for r in spark.read.schema(EVENT_MESSAGES_SCHEMA).parquet(os.path.join(sink, "rows")).collect())
    expected = Counter(tuple(r) for r in spark.read.schema(EVENT_MESSAGES_SCHEMA).parquet(os.path.join(folder, "event_messages.parquet")).collect())
    assert got == expected


def test_log_can_stamp_its_own_batches_and_clocks(spark, data_root, tmp_path):
    from collections import Counter

    folder = os.path.join(data_root, "sf0.001")
    staged = tmp_path / "all"
    _split_table(os.path.join(folder, "event_messages.parquet"), str(staged), 3)
    log = IncrementLog(str(tmp_path / "log"), epoch_batches=True)
    inbox = tmp_path / "in" / "event_messages.parquet"
    inbox.mkdir(parents=True)
    for f in sorted(os.listdir(staged)):
        os.link(staged / f, inbox / f)
    stream = read_message_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    before = dt.datetime.now(UTC)
    stream_jobs.count_stream(stream, log, str(tmp_path / "checkpoint"))
    clocks = log.flushes(spark)
    assert clocks.count() == 3
    table = stream_jobs.counter_table(spark, log, _empty_stored(spark), clocks).collect()
    m = B.Model(folder)
    # Every delivery counts: the source's own batches and replays play no part.
    exp = Counter()
    for r in m.messages:
        ok, _, ty, t = m.event(r)
        if ok:
            exp[f"{B.bucket_text(t)}:{ty}"] += 1
    assert {r.row_key: r.event_count for r in table} == dict(exp)
    assert all(r.created_at is not None and r.created_at.replace(tzinfo=UTC) >= before - dt.timedelta(seconds=5) for r in table)


def test_published_messages_stream_back_to_the_same_counts(spark, data_root, tmp_path):
    from collections import Counter

    from eventtally.operators import messages as msg
    from eventtally.sources.stream import read_text_stream
    from eventtally.sources.tables import read_event_messages

    folder = os.path.join(data_root, "odd")
    published = msg.canonical_json(read_event_messages(spark, folder))
    published.select("value").write.text(str(tmp_path / "published"))
    log = IncrementLog(str(tmp_path / "log"), epoch_batches=True)
    stream_jobs.count_stream(read_text_stream(spark, str(tmp_path / "published")), log, str(tmp_path / "checkpoint"))
    table = stream_jobs.counter_table(spark, log, _empty_stored(spark), log.flushes(spark)).collect()
    m = B.Model(folder)
    exp = Counter()
    for r in m.per_message().values():
        ok, _, ty, t = m.event(r)
        if ok:
            exp[f"{B.bucket_text(t)}:{ty}"] += 1
    assert {r.row_key: r.event_count for r in table} == dict(exp)
