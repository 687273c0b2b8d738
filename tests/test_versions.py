"""Versions of the counter table: stops at any point, and what a run touches.
Messages and batches are made up for the tests."""

import datetime as dt
import json

import pytest

from eventtally.operators.counters import COUNTER_COLUMNS
from eventtally.sources import files
from eventtally.sources.tables import EVENT_MESSAGES_SCHEMA, FLUSHES_SCHEMA
from eventtally.streaming import increment_log, snapshots, versions
from eventtally.streaming.increment_log import IncrementLog
from eventtally.streaming.snapshots import SnapshotStore

CLOCK = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture
def table(spark, tmp_path):
    class Table:
        log, store = IncrementLog(str(tmp_path / "log")), SnapshotStore(str(tmp_path / "table"))
        epochs = 0

        def add(self, *days, attempt=1, batch=None):
            batch = self.epochs if batch is None else batch
            values = [json.dumps({"id": "x", "timestamp": f"2024-01-{day:02d}T01:02:03", "type": "Red"}) for day in days]
            rows = [(n, batch, attempt, CLOCK, value) for n, value in enumerate(values)]
            self.log.commit(spark.createDataFrame(rows, EVENT_MESSAGES_SCHEMA), self.epochs)
            self.epochs += 1

        def compact(self):
            flushes = spark.createDataFrame([(n, 1, CLOCK) for n in range(self.epochs)], FLUSHES_SCHEMA)
            none = spark.createDataFrame([], "row_key string, bucket string, type string, event_count bigint, created_at timestamp, updated_at timestamp")
            return self.store.compact(spark, self.log, flushes, none.select(*COUNTER_COLUMNS))

        def counts(self):
            return {int(r.bucket[8:10]): r.event_count for r in self.store.table(spark).collect()}

    return Table()


@pytest.mark.parametrize("step", ["counters", "batches", "version"])
def test_a_compaction_stopped_midway_is_done_again(table, monkeypatch, step):
    table.add(1, 2)
    table.compact()
    table.add(2, 2)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if step == "version":
            patch.setattr(files, "publish_text", stop)
        elif step == "batches":
            patch.setattr(SnapshotStore, "_with_batches", stop)
        else:
            patch.setattr(snapshots, "Version", stop)
        with pytest.raises(KeyboardInterrupt):
            table.compact()
    assert table.counts() == {1: 1, 2: 1}
    table.compact()
    assert table.counts() == {1: 1, 2: 3}


def test_only_dates_with_new_events_are_written(table):
    table.add(1, 2, 3)
    first = table.compact()
    table.add(2)
    second = table.compact()
    changed = {date for date in second.parts if first.parts[date] != second.parts[date]}
    assert changed == {"2024-01-02"} and set(second.parts) == {"2024-01-01", "2024-01-02", "2024-01-03"}
    assert table.compact().parts == second.parts


def test_what_a_run_reads_does_not_grow_with_the_jobs_age(table, monkeypatch, spark):
    monkeypatch.setattr(versions, "MERGED_PARTS", 2)
    monkeypatch.setattr(increment_log, "EPOCHS_PER_GROUP", 2)
    for n in range(5):
        table.add(1)
        version = table.compact()
    assert [merged for _, merged in version.batches] == [2, 0]
    read = {part for path in table.log.read_epochs(spark, 2).inputFiles() for part in path.split("/") if part.startswith("epoch=")}
    assert table.log.last_epoch(spark, 2) == 4 and read == {"epoch=2", "epoch=3", "epoch=4"}
    table.add(1, attempt=2, batch=0)  # a replay of the oldest batch
    table.compact()
    assert table.counts() == {1: 5}
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{table.store.root}/versions/1", "")
