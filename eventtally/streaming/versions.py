"""Versions of tables that are folded from the increment log of a stream.

A version is a small text, ``versions/<k>``, that names the folders the table is
made of. Each run writes only the folders that change, and the next version goes
on using the others. It also names the delivery batches folded so far, with the
attempt that counted, so that a replay arriving later is ignored: each run adds
those it started, and every ``MERGED_PARTS`` folders of a kind are merged into
one of the next kind.

Every try of a run writes to folders of its own, and the text that names them
appears last and at once. A job stopped at any point therefore goes on from the
last version, and readers never see a half-written one.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.operators.deliveries import BROADCAST_ROW_LIMIT, FirstAttempts
from eventtally.sources import files
from eventtally.streaming.increment_log import IncrementLog

BATCH_SCHEMA = "batch_id bigint, attempt int"
MERGED_PARTS = 10
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a date


@dataclass(frozen=True)
class Version:
    """What a version of a table is made of: its parts by name, and the folders
    of folded batches with how often each has been merged."""

    number: int = 0
    last_epoch: int = -1
    parts: dict[str, str] = field(default_factory=dict)
    batches: tuple[tuple[str, int], ...] = ()


class VersionedTable:
    """The versions of one table under ``root``. One run writes at a time;
    readers need not wait for it."""

    def __init__(self, root: str, broadcast_row_limit: int = BROADCAST_ROW_LIMIT):
        self.root = root
        self.broadcast_row_limit = broadcast_row_limit

    def _versions(self, spark: SparkSession) -> list[int]:
        return [int(n) for n in files.names(spark, posixpath.join(self.root, "versions")) if n.isdigit()]

    def version(self, spark: SparkSession, number: int) -> Version:
        found = json.loads(files.read_text(spark, posixpath.join(self.root, "versions", str(number))))
        return Version(**found | {"batches": tuple(map(tuple, found["batches"]))})

    def latest(self, spark: SparkSession) -> Version | None:
        """The newest version, if there is one."""
        return self.version(spark, max(numbers)) if (numbers := self._versions(spark)) else None

    def _required(self, spark: SparkSession) -> Version:
        if (found := self.latest(spark)) is None:
            raise ValueError(f"no table under {self.root}")
        return found

    def _parts(self, spark: SparkSession, paths: Iterable[str], schema: str) -> DataFrame:
        paths = [posixpath.join(self.root, path) for path in paths]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def _new_increments(self, spark: SparkSession, log: IncrementLog, base: Version, up_to_epoch: int, keys: tuple[str, ...] = ("bucket", "type")):
        """Counted increments of the new epochs by batch and ``keys``, and the
        batches they start.

        A batch already folded keeps counting the rest of its counted attempt,
        which may straddle micro-batches; its other attempts are replays and add
        nothing. Other batches count their first attempt among the new epochs.
        """
        rows = log.read_epochs(spark, base.last_epoch).where(F.col("epoch") <= up_to_epoch).drop("epoch")
        folded = self._parts(spark, [path for path, _ in base.batches], BATCH_SCHEMA)
        rows = rows.join(folded.withColumnRenamed("attempt", "_folded_attempt"), "batch_id", "left_outer")
        continuing = rows.where(F.col("attempt") == F.col("_folded_attempt")).drop("_folded_attempt")
        fresh = rows.where(F.col("_folded_attempt").isNull()).drop("_folded_attempt")
        first = FirstAttempts.of(fresh, self.broadcast_row_limit)
        measures = {"event_count": (F.col("event_count"), "sum")}
        keys = ["batch_id", *keys]
        counted = first.counts(fresh.where(F.col("type").isNotNull()), keys, measures).unionByName(
            continuing.where(F.col("type").isNotNull()).groupBy(*keys).agg(F.sum("event_count").alias("event_count"))
        )
        started = first.keep(fresh.select("batch_id", "attempt")).distinct()
        return counted, started

    def _with_batches(self, spark: SparkSession, parts: tuple[tuple[str, int], ...], started: DataFrame, run: str):
        """The folders of folded batches with one more."""
        level, new = 0, started
        while len(same := [path for path, merged in parts if merged == level]) >= MERGED_PARTS - 1:
            new = new.unionByName(self._parts(spark, same, BATCH_SCHEMA))
            parts = tuple(part for part in parts if part[1] != level)
            level += 1
        path = posixpath.join("batches", run)
        (new.coalesce(1) if level == 0 else new).write.parquet(posixpath.join(self.root, path))
        return (*parts, (path, level))

    def _touched(self, base: Version, rows: DataFrame, column: str) -> list[str]:
        """Folders of the dates that rows belong to. Dates are few."""
        dates = rows.select(F.coalesce(F.col(column).cast("string"), F.lit(NO_DATE))).distinct().collect()
        return [base.parts[date] for (date,) in dates if date in base.parts]

    def _write_dates(self, spark: SparkSession, rows: DataFrame, column: str, path: str) -> dict[str, str]:
        """Write rows to a folder for each date, and return these by date."""
        rows.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(posixpath.join(self.root, path))
        written = [name for name in files.names(spark, posixpath.join(self.root, path)) if name.startswith(f"{column}=")]
        return {name.removeprefix(f"{column}="): posixpath.join(path, name) for name in written}

    def _publish(self, spark: SparkSession, version: Version) -> Version:
        path = posixpath.join(self.root, "versions", str(version.number))
        files.publish_text(spark, path, json.dumps(asdict(version)))
        return version

    def replace(self, spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write whole tables as the next version, which replaces all that the
        one before it held, and return them read back."""
        base, run = self.latest(spark) or Version(), uuid.uuid4().hex
        paths = {name: posixpath.join(name, run) for name in tables}
        written = {name: write_table(rows, posixpath.join(self.root, paths[name])) for name, rows in tables.items()}
        self._publish(spark, Version(base.number + 1, parts=paths))
        return written

    def current(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """A table as the last call of :meth:`replace` wrote it."""
        return self._parts(spark, [self._required(spark).parts[name]], schema)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new ``path``, partitioned by ``bucket_date`` if they
    have one, and return them read back.

    Rows are first rebalanced by date: small dates become one file each, and a
    large date is split over several tasks. The schema is given on reading, so
    a table without rows can be read too.
    """
    if "bucket_date" in rows.columns:
        rows.hint("rebalance", F.col("bucket_date")).write.partitionBy("bucket_date").parquet(path)
    else:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
