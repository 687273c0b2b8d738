"""The counting job run once a day, each run going on where the last one stopped.

A day's delivery batches, by their clocks, reach the job's inbox as new files.
Batches without a clock come in one last run. Both jobs below start from the
stored counters in a home of their own.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.functions import times
from eventtally.operators.counters import import_counters
from eventtally.operators.counts import batch_clocks
from eventtally.operators.deliveries import BROADCAST_ROW_LIMIT
from eventtally.sources import files, tables
from eventtally.sources.stream import read_message_stream
from eventtally.streaming.counting_job import CountingJob
from eventtally.streaming.versions import NO_DATE
from eventtally.workspace import new_run_folder


# Row groups this small let all cores decode a day's file together: a row group
# is read by one task, and Spark's smallest split of a file has this size.
ROW_GROUP_BYTES = 4 << 20


def _split_by_day(spark: SparkSession, data_dir: str, flushes: DataFrame, path: str, one_file: bool) -> list[str]:
    """Write the messages to a folder ``day=<date>`` for each day, all days at
    once, and return the folders' names in order, batches without a clock last.
    A large day has several files, unless ``one_file`` is set."""
    messages = tables.read_event_messages(spark, data_dir)
    days = batch_clocks(flushes).select("batch_id", F.to_date(times.utc_wall_clock(F.col("clock"))).alias("day"))
    if days.count() <= BROADCAST_ROW_LIMIT:
        days = F.broadcast(days)
    dated = messages.join(days, "batch_id", "left").select(*messages.columns, "day")
    if one_file:
        # By number, so that no task gets two days while others have none.
        number = F.coalesce(F.unix_date("day"), F.lit(-1))
        dated = dated.repartitionById(int(spark.conf.get("spark.sql.shuffle.partitions")), number)
    else:
        dated = dated.hint("rebalance", F.col("day"))
    dated.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("day").parquet(path)
    return sorted((name for name in files.names(spark, path) if name.startswith("day=")), key=lambda name: (name == f"day={NO_DATE}", name))


def _daily_runs(
    spark: SparkSession, data_dir: str, folder: str, one_file: bool = False
) -> Iterator[tuple[dt.date | None, DataFrame, CountingJob, float]]:
    """Run the job for one day after another. Gives the day, its messages, the
    job and the seconds that the run took, its table included."""
    flushes = tables.read_flushes(spark, data_dir)
    stored = import_counters(tables.read_counter_cells(spark, data_dir))
    waiting, inbox = posixpath.join(folder, "waiting"), tables.table_path(folder, tables.EVENT_MESSAGES)
    for number, day in enumerate(_split_by_day(spark, data_dir, flushes, waiting, one_file)):
        arrived = []
        for name in files.names(spark, posixpath.join(waiting, day)):
            arrived.append(posixpath.join(inbox, f"run{number}-{name}"))
            files.move(spark, posixpath.join(waiting, day, name), arrived[-1])
        job = CountingJob(posixpath.join(folder, "job"))  # found again by its name
        started = time.perf_counter()
        job.run(read_message_stream(spark, folder), stored, flushes)
        seconds = time.perf_counter() - started
        date = None if day == f"day={NO_DATE}" else dt.date.fromisoformat(day.removeprefix("day="))
        yield date, spark.read.schema(tables.EVENT_MESSAGES_SCHEMA).parquet(*arrived), job, seconds


def scheduled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each daily run changed: every counter with its count before and after."""
    folder = new_run_folder(spark, "scheduled_counts")
    for number, (date, _, job, _) in enumerate(_daily_runs(spark, data_dir, folder)):
        changes = job.changes(spark).select(F.lit(date).cast("date").alias("run_date"), "*")
        changes.write.parquet(posixpath.join(folder, "changes", f"run={number}"))
    schema = "run_date date, row_key string, bucket string, type string, count_before bigint, count_after bigint"
    if not files.names(spark, posixpath.join(folder, "changes")):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(posixpath.join(folder, "changes", "*"))


def counter_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds that each day's run takes while the counter table grows."""
    rows = []
    for date, today, job, seconds in _daily_runs(spark, data_dir, new_run_folder(spark, "counter_table_growth"), one_file=True):
        added = job.changes(spark).agg(F.sum(F.col("count_after") - F.coalesce("count_before", F.lit(0)))).first()[0]
        rows.append((len(rows) + 1, date, today.count(), added or 0, job.table(spark).count(), seconds))
    schema = "step int, clock_date date, message_rows bigint, added_events bigint, counter_rows bigint, seconds double"
    return spark.createDataFrame(rows, schema)
