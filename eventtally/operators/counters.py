"""The counter table: one row per ``(bucket, type)`` with a running count.

Counters are keyed by ``row_key = bucket:type``. The bucket is always the
first 23 characters and the type starts at character 25, so a key is split by
position; a type may itself contain colons.

The store exports cells ``(row_key, family, qualifier, version_ts, value)``.
Importing keeps family ``cf1``, the qualifiers ``EventType``, ``CreatedAt``,
``UpdatedAt`` and ``Count``, and for each the newest version. Keys that cannot
be read as a counter are set aside with a reason instead of failing the job.

Folding increments into counters adds the counts, keeps the stored creation
time (or the first batch clock of a new key) and takes the update time from
the latest batch clock. All of that is sums, minimums and maximums, so the fold
gives the same table however the increments are split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.functions import times
from eventtally.functions.keys import BUCKET_LENGTH, decode_row_key, row_key

# Column family and qualifiers of the counter store.
FAMILY = "cf1"
Q_TYPE = "EventType"
Q_CREATED = "CreatedAt"
Q_UPDATED = "UpdatedAt"
Q_COUNT = "Count"
QUALIFIERS = (Q_TYPE, Q_CREATED, Q_UPDATED, Q_COUNT)

# Reasons a stored key is not imported, in the order they are tested.
CELL_REASONS = ("bad_key", "no_count", "bad_count", "bad_created_at", "bad_updated_at")

# A stored count: 1 to 18 ASCII digits, which always fits in 64 bits.
COUNT_PATTERN = r"^[0-9]{1,18}\z"

COUNTER_COLUMNS = ["row_key", "bucket", "type", "event_count", "created_at", "updated_at"]


def _text(value: Column) -> Column:
    """Bytes as text without validation: bytes that are not UTF-8 fail the
    checks of their field instead of the job."""
    return value.cast("string")


def current_cells(cells: DataFrame) -> DataFrame:
    """One row per row_key: the newest text of each counter qualifier.

    A single aggregation keyed by ``row_key``; each qualifier takes the value
    of its greatest ``version_ts``. Columns: ``row_key``, ``event_type_text``,
    ``created_text``, ``updated_text``, ``count_text`` (null when absent).
    """
    counter_cells = cells.where((F.col("family") == FAMILY) & F.col("qualifier").isin(*QUALIFIERS))

    def newest(q: str) -> Column:
        hit = F.col("qualifier") == q
        return F.max_by(F.when(hit, _text(F.col("value"))), F.when(hit, F.col("version_ts")))

    return counter_cells.groupBy("row_key").agg(
        newest(Q_TYPE).alias("event_type_text"),
        newest(Q_CREATED).alias("created_text"),
        newest(Q_UPDATED).alias("updated_text"),
        newest(Q_COUNT).alias("count_text"),
    )


def typed_counters(cells: DataFrame) -> DataFrame:
    """Every imported key with its typed values and the first reason it fails.

    ``reason`` is null for a valid counter.
    """
    cur = current_cells(cells)
    key = decode_row_key(F.col("row_key"))
    created = times.parse_utc_stamp(F.col("created_text"))
    updated = times.parse_utc_stamp(F.col("updated_text"))
    count_ok = F.col("count_text").rlike(COUNT_PATTERN)
    reason = (
        F.when(~key.getField("well_formed"), F.lit("bad_key"))
        .when(F.col("count_text").isNull(), F.lit("no_count"))
        .when(~count_ok, F.lit("bad_count"))
        .when(created.isNull(), F.lit("bad_created_at"))
        .when(updated.isNull(), F.lit("bad_updated_at"))
    )
    return cur.select(
        "row_key",
        key.getField("bucket").alias("bucket"),
        key.getField("type").alias("type"),
        F.when(count_ok, F.col("count_text").cast("bigint")).alias("event_count"),
        created.alias("created_at"),
        updated.alias("updated_at"),
        reason.alias("reason"),
    )


def import_counters(cells: DataFrame) -> DataFrame:
    """The stored counters: one row per valid key, from current cells only."""
    return typed_counters(cells).where(F.col("reason").isNull()).select(*COUNTER_COLUMNS)


def quarantine_cells(cells: DataFrame) -> DataFrame:
    """Stored keys that cannot be imported, with the first reason."""
    return typed_counters(cells).where(F.col("reason").isNotNull()).select("row_key", "reason")


def import_tables(cells: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the stored counters by bucket date, and the keys that cannot be
    imported, in one pass over the cells. Returns both tables, read back."""
    typed = with_bucket_date(typed_counters(cells)).withColumn("valid", F.col("reason").isNull())
    typed.hint("rebalance", F.col("valid"), F.col("bucket_date")).write.partitionBy("valid", "bucket_date").parquet(path)
    written = cells.sparkSession.read.schema(typed.schema).parquet(path)
    return written.where("valid").drop("reason", "valid"), written.where("not valid").select("row_key", "reason")


def with_bucket_date(counters: DataFrame) -> DataFrame:
    """Add ``bucket_date``, the date of the bucket, the counter table's partition column."""
    return counters.withColumn("bucket_date", F.substring("bucket", 1, 10).try_cast("date"))


def export_cells(counters: DataFrame) -> DataFrame:
    """Four current cells per counter, ready to load into the store.

    ``version_ts`` is ``updated_at`` truncated to the millisecond; times are
    written as the store's UTC text and the count as plain decimal digits.
    """
    cells = F.array(
        F.struct(F.lit(Q_TYPE).alias("qualifier"), F.col("type").alias("text")),
        F.struct(F.lit(Q_CREATED).alias("qualifier"), times.utc_stamp_text(F.col("created_at")).alias("text")),
        F.struct(F.lit(Q_UPDATED).alias("qualifier"), times.utc_stamp_text(F.col("updated_at")).alias("text")),
        F.struct(F.lit(Q_COUNT).alias("qualifier"), F.col("event_count").cast("string").alias("text")),
    )
    return counters.select(
        "row_key",
        F.lit(FAMILY).alias("family"),
        times.truncate_to_millis(F.col("updated_at")).alias("version_ts"),
        F.inline(cells),
    ).select(
        "row_key",
        "family",
        "qualifier",
        "version_ts",
        F.encode(F.col("text"), "UTF-8").alias("value"),
    )


def cell_versions(cells: DataFrame) -> DataFrame:
    """Each counter's history: count and update text at every kept version."""
    cf = cells.where(F.col("family") == FAMILY)
    grouped = cf.groupBy("row_key", "version_ts").agg(
        F.max(F.when(F.col("qualifier") == Q_COUNT, _text(F.col("value")))).alias("count_text"),
        F.max(F.when(F.col("qualifier") == Q_UPDATED, _text(F.col("value")))).alias("updated_at_text"),
        F.max((F.col("qualifier") == Q_COUNT).cast("int")).alias("_has_count"),
    )
    return grouped.where(F.col("_has_count") == 1).select(
        "row_key",
        "version_ts",
        "count_text",
        F.when(F.col("count_text").rlike(COUNT_PATTERN), F.col("count_text").cast("bigint")).alias("event_count"),
        "updated_at_text",
    )


def key_increments(batch_increments: DataFrame) -> DataFrame:
    """Per key: the added count and the first and last non-null batch clock."""
    return batch_increments.groupBy("bucket", "type").agg(
        F.sum("event_count").alias("added_count"),
        F.min("clock").alias("first_clock"),
        F.max("clock").alias("last_clock"),
    ).withColumn("row_key", row_key(F.col("bucket"), F.col("type")))


def fold(stored: DataFrame, batch_increments: DataFrame, changed_only: bool = False) -> DataFrame:
    """Add per-batch increments into stored counters.

    ``stored`` has the counter columns; ``batch_increments`` has ``batch_id``,
    ``clock``, ``bucket``, ``type`` and ``event_count``, each batch once. One
    row per key in either: the count is the stored count (0 if none) plus the
    increments; ``created_at`` is the stored one, else the earliest clock;
    ``updated_at`` is the latest clock, else the stored one. Null clocks are
    ignored. A full outer join on ``row_key``, shuffling both sides once. With
    ``changed_only`` stored counters without increments are left out.
    """
    adds = key_increments(batch_increments)
    s = stored.select(*COUNTER_COLUMNS).withColumn("_stored", F.lit(True))
    how = "right_outer" if changed_only else "full_outer"
    j = s.join(adds.withColumnsRenamed({"bucket": "_a_bucket", "type": "_a_type"}), "row_key", how)
    stored_here = F.col("_stored").isNotNull()
    return j.select(
        "row_key",
        F.coalesce("bucket", "_a_bucket").alias("bucket"),
        F.coalesce("type", "_a_type").alias("type"),
        (F.coalesce("event_count", F.lit(0)) + F.coalesce("added_count", F.lit(0))).cast("bigint").alias("event_count"),
        F.when(stored_here, F.col("created_at")).otherwise(F.col("first_clock")).alias("created_at"),
        F.coalesce("last_clock", "updated_at").alias("updated_at"),
    )


def merge_counts(stored: DataFrame, increments: DataFrame) -> DataFrame:
    """Insert new keys, add to existing ones, leave the rest unchanged.

    ``increments`` has ``bucket``, ``type`` and ``event_count``.
    """
    adds = increments.groupBy("bucket", "type").agg(F.sum("event_count").alias("added_count"))
    adds = adds.withColumn("row_key", row_key(F.col("bucket"), F.col("type")))
    s = stored.select("row_key", "bucket", "type", F.col("event_count").alias("stored_count"))
    j = s.join(adds.withColumnsRenamed({"bucket": "_a_bucket", "type": "_a_type"}), "row_key", "full_outer")
    stored_count = F.coalesce("stored_count", F.lit(0)).cast("bigint")
    added = F.coalesce("added_count", F.lit(0)).cast("bigint")
    return j.select(
        "row_key",
        F.coalesce("bucket", "_a_bucket").alias("bucket"),
        F.coalesce("type", "_a_type").alias("type"),
        stored_count.alias("stored_count"),
        added.alias("added_count"),
        (stored_count + added).alias("event_count"),
    )


def put_counters(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Rows of ``new_rows`` replace stored rows with the same key; other stored
    rows stay. Both have the counter columns."""
    new = new_rows.select(*COUNTER_COLUMNS)
    kept = stored.select(*COUNTER_COLUMNS).join(new.select("row_key"), "row_key", "left_anti")
    return kept.unionByName(new)


def audit_times(stored: DataFrame, batch_increments: DataFrame) -> DataFrame:
    """``created_at`` from the first write and ``updated_at`` from the latest."""
    return fold(stored, batch_increments).select("row_key", "created_at", "updated_at")


def scan(counters: DataFrame) -> DataFrame:
    """All counters in key order (UTF-8 byte order, which Spark's string order is)."""
    return counters.select(*COUNTER_COLUMNS).orderBy("row_key")


def range_scan(counters: DataFrame, from_bucket: str, to_bucket: str) -> DataFrame:
    """Counters whose bucket text is in ``[from_bucket, to_bucket)``, in key order."""
    cond = (F.col("bucket") >= F.lit(from_bucket)) & (F.col("bucket") < F.lit(to_bucket))
    return scan(counters.where(cond))


def read_counter(spark, table_path: str, bucket: str, type_: str) -> DataFrame:
    """One counter from a written counter table, or no row.

    The filter on ``bucket_date`` prunes the table to one date folder and the
    filter on ``row_key`` is pushed into the Parquet scan, so a lookup reads
    one small file however large the table grows.
    """
    if len(bucket) != BUCKET_LENGTH:
        return spark.read.parquet(table_path).limit(0)
    table = spark.read.parquet(table_path)
    key = f"{bucket}:{type_}"
    return table.where((F.col("bucket_date") == F.lit(bucket[:10]).cast("date")) & (F.col("row_key") == F.lit(key)))


def requested_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """The cells of requested counters only, so that no others are aggregated."""
    keys = requests.select(row_key(F.col("bucket"), F.col("type")).alias("row_key")).distinct()
    return cells.join(keys, "row_key", "left_semi")


def lookup(counters: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer each request with the counter of exactly its bucket and type.

    The match is on exact text: no trimming, case folding or normalisation,
    and a null bucket or type matches nothing. One row per request.
    """
    c = counters.select(
        F.col("bucket").alias("_c_bucket"),
        F.col("type").alias("_c_type"),
        "event_count",
        "created_at",
        "updated_at",
        F.lit(True).alias("_hit"),
    )
    cond = (F.col("bucket") == F.col("_c_bucket")) & (F.col("type") == F.col("_c_type"))
    j = requests.join(c, cond, "left_outer")
    return j.select(
        "request_id",
        "bucket",
        "type",
        F.col("_hit").isNotNull().alias("found"),
        "event_count",
        "created_at",
        "updated_at",
    )
