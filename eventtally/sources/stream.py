"""The message stream: ``event_messages`` read with Structured Streaming.

The source is a file stream with the fixed message schema, so a restart from
the checkpoint resumes at the first unread file with nothing lost or read
twice. ``max_files_per_trigger`` bounds the size of each micro-batch. Any other
streaming DataFrame with the same five columns, such as one decoded from a
Kafka topic, can be passed to the jobs in its place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.sources import files
from eventtally.sources.tables import EVENT_MESSAGES, EVENT_MESSAGES_SCHEMA, table_path


def read_message_stream(
    spark: SparkSession,
    folder: str,
    name: str = EVENT_MESSAGES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream ``<folder>/<name>.parquet``, a single file or a folder of part files.

    Spark's own file system tells which it is, wherever the path points.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(EVENT_MESSAGES_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if files.status(spark, path).isDirectory():
        return reader.parquet(path)
    # A single Parquet file: stream its folder, keeping only that file.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def topic_messages(records: DataFrame) -> DataFrame:
    """Any stream of records with a ``value``, bytes or text, as messages.

    ``timestamp`` is the time of arrival; without it, the time the micro-batch
    reads the record. Such records name no message or delivery batch: count
    them with ``IncrementLog(..., epoch_batches=True)``.
    """
    arrival = F.col("timestamp") if "timestamp" in records.columns else F.current_timestamp()
    return records.select(
        F.lit(None).cast("bigint").alias("message_id"),
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(1).alias("attempt"),
        arrival.alias("publish_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of text files, one JSON message per line, as messages.

    Lines carry no broker metadata; they are read as :func:`topic_messages`.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return topic_messages(reader.load(path))
