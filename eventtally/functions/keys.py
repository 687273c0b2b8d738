"""Counter store keys: ``<bucket>:<type>``.

The bucket is always 23 characters (``yyyy-MM-ddTHH:mm:00.000``), so a key is
split by position: characters 1-23 are the bucket, character 24 is the colon
and the rest, colons included and possibly empty, is the type. Splitting at the
first or last colon would be wrong, since the bucket holds colons and so may the
type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventtally.functions.times import parse_minute_bucket

BUCKET_LENGTH = 23
SEPARATOR = ":"


def row_key(bucket: Column, type_: Column) -> Column:
    """``bucket:type`` exactly, with no trimming or escaping."""
    return F.concat(bucket, F.lit(SEPARATOR), type_)


def decode_row_key(key: Column) -> Column:
    """``STRUCT<well_formed, bucket, type>`` of a stored key.

    ``well_formed`` is true when characters 1-23 are a bucket naming a real
    minute and character 24 is a colon; bucket and type are null otherwise.
    """
    bucket = F.substring(key, 1, BUCKET_LENGTH)
    well_formed = (
        (F.length(key) > BUCKET_LENGTH)
        & (F.substring(key, BUCKET_LENGTH + 1, 1) == F.lit(SEPARATOR))
        & parse_minute_bucket(bucket).isNotNull()
    )
    well_formed = F.coalesce(well_formed, F.lit(False))
    return F.struct(
        well_formed.alias("well_formed"),
        F.when(well_formed, bucket).alias("bucket"),
        F.when(well_formed, F.substring(key, BUCKET_LENGTH + 2, 1 << 30)).alias("type"),
    )
