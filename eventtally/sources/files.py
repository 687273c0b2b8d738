"""Names and small texts in any file system that Spark reaches."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def status(spark: SparkSession, path: str):
    files, at = _located(spark, path)
    return files.getFileStatus(at)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in a folder; none if it doesn't exist."""
    files, at = _located(spark, folder)
    return [entry.getPath().getName() for entry in files.listStatus(at)] if files.exists(at) else []


def read_text(spark: SparkSession, path: str) -> str:
    files, at = _located(spark, path)
    content = files.open(at)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(content, "UTF-8")
    finally:
        content.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new text file that readers see whole or not at all."""
    files, at = _located(spark, path)
    _, draft = _located(spark, posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}"))
    out = files.create(draft, False)
    out.write(text.encode())
    out.close()
    if files.exists(at) or not files.rename(draft, at):
        raise FileExistsError(path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file to a new place in the same file system, where readers see it
    whole or not at all."""
    files, at = _located(spark, path)
    _, to = _located(spark, target)
    files.mkdirs(to.getParent())
    if files.exists(to) or not files.rename(at, to):
        raise FileExistsError(target)
