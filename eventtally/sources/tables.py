"""Readers for the four input tables, each with a fixed schema.

Nothing is inferred: a declared schema lets Spark skip footer merging, and
column pruning and filters reach the Parquet scan. A table is addressed by its
folder and name, ``<folder>/<name>.parquet``, which may be one file or a folder
of part files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_MESSAGES = "event_messages"
FLUSHES = "flushes"
COUNTER_CELLS = "counter_cells"
COUNTER_REQUESTS = "counter_requests"

# Raw messages as delivered, one row per delivery.
EVENT_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The processing clock of each delivery attempt of a batch.
FLUSHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("flush_ts", T.TimestampType()),
    ]
)

# Export of the wide-column counter store, every kept cell version.
COUNTER_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("version_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Single-counter lookups.
COUNTER_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    EVENT_MESSAGES: EVENT_MESSAGES_SCHEMA,
    FLUSHES: FLUSHES_SCHEMA,
    COUNTER_CELLS: COUNTER_CELLS_SCHEMA,
    COUNTER_REQUESTS: COUNTER_REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EVENT_MESSAGES)


def read_flushes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FLUSHES)


def read_counter_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTER_CELLS)


def read_counter_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTER_REQUESTS)
