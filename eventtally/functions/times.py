"""Time columns: parsing payload timestamps, bucketing and audit stamps.

Every expression here is built-in Spark and independent of the session time
zone. Payload times are wall-clock values (``TIMESTAMP_NTZ``); arrival and
clock times are instants (``TIMESTAMP``) rendered in UTC. ``date_format`` and
``date_trunc`` consult the session zone even for zone-less input, so they are
avoided: buckets are computed with microsecond arithmetic and rendered through
the zone-free cast of a ``TIMESTAMP_NTZ`` to text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the result buckets of the counting job: one minute.
MINUTE_SECONDS = 60
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

_MICROS = 1_000_000

# Documented payload format: yyyy-MM-ddTHH:mm:ss with an optional fraction of
# 1 to 6 digits and nothing else. \z anchors at the very end, so a trailing
# newline does not match.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# What the legacy parser accepts: 4-digit year, 1- or 2-digit fields and a
# fraction of 1 to 9 digits; anything may follow.
LEGACY_TIMESTAMP_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,9})"

# Audit time format of the counter store: UTC, milliseconds, literal Z.
UTC_STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"

# A bucket written as yyyy-MM-ddTHH:mm:00.000 (23 characters).
MINUTE_BUCKET_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:00\.000\z"


def _int(text: Column) -> Column:
    return text.try_cast("int")


def iso_event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]`` to ``TIMESTAMP_NTZ``, else null.

    The fraction is decimal seconds. The date must exist, hours run 00-23 and
    minutes and seconds 00-59. A zone suffix, a space, single-digit fields or
    seven fraction digits all give null.
    """
    seconds = F.substring(text, 18, 9).try_cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(
        _int(F.substring(text, 1, 4)),
        _int(F.substring(text, 6, 2)),
        _int(F.substring(text, 9, 2)),
        _int(F.substring(text, 12, 2)),
        _int(F.substring(text, 15, 2)),
        seconds,
    )
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN) & (seconds < 60), made)


def legacy_parts(text: Column) -> Column:
    """The seven digit fields the legacy reading takes from the text, as an
    array of strings, or null when the text does not start with them."""
    prefix = F.regexp_extract(text, LEGACY_TIMESTAMP_PATTERN, 0)
    return F.when(prefix != "", F.split(prefix, "[-T:.]"))


def legacy_micros(parts: Column) -> Column:
    """Microseconds since 1970-01-01 of the legacy reading of :func:`legacy_parts`:
    1 January of year Y plus M-1 months, D-1 days, h hours, m minutes,
    s seconds and F milliseconds."""

    def part(i: int) -> Column:
        return parts.getItem(i).try_cast("bigint")

    day = F.date_add(
        F.add_months(F.make_date(part(0).cast("int"), F.lit(1), F.lit(1)), (part(1) - 1).cast("int")),
        (part(2) - 1).cast("int"),
    )
    return (
        F.unix_date(day).cast("bigint") * _DAY_MICROS
        + part(3) * 3_600_000_000
        + part(4) * 60_000_000
        + part(5) * _MICROS
        + part(6) * 1000
    )


def legacy_time_from_parts(parts: Column) -> Column:
    """The legacy time from :func:`legacy_parts`."""
    return ntz_from_micros(legacy_micros(parts))


def legacy_event_time(text: Column) -> Column:
    """Parse timestamp text with the lenient legacy reading.

    The text must start with Y-M-DTh:m:s.F (see ``LEGACY_TIMESTAMP_PATTERN``).
    The result is 1 January of Y plus M-1 months, D-1 days, h hours, m
    minutes, s seconds and F milliseconds, where the fraction digits F are
    read as a whole number of milliseconds. Out-of-range fields roll over and
    trailing text is ignored. So ``12:54:43.064528`` becomes 12:55:47.528.

    For large tables prefer :func:`with_legacy_time`, which evaluates the
    pattern once per row.
    """
    return legacy_time_from_parts(legacy_parts(text))


def with_time_column(df, name: str, expr: Column):
    """Add ``expr`` as column ``name`` behind a generator.

    Filters on ``name`` cannot be pushed below ``inline``, so a validity filter
    tests the computed value instead of a copy of the whole expression.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def with_legacy_time(df, text_col: str, name: str):
    """Add the legacy reading of ``text_col`` as ``name``.

    The pattern is matched once per row and each intermediate value is a
    column of its own, which the optimizer does not copy into its several
    uses; the time itself sits behind a generator.
    """
    parts, micros = f"_{name}_parts", f"_{name}_micros"
    staged = df.withColumn(parts, legacy_parts(F.col(text_col))).withColumn(micros, legacy_micros(F.col(parts)))
    return with_time_column(staged, name, ntz_from_micros(F.col(micros))).drop(parts, micros)


# Date arithmetic, field extraction, unix_date and make_timestamp_ntz are the
# zone-free primitives; timestampadd and timestampdiff are not, even on
# TIMESTAMP_NTZ, so all time arithmetic below goes through fields.
_DAY_MICROS = 86_400 * _MICROS


def _div(a: Column, b: int) -> Column:
    """Floor division of a bigint by a positive constant.

    ``a - pmod(a, b)`` is a multiple of ``b`` and converts to a double
    exactly for every use here: the day divisor carries 2**12, so whole-day
    multiples are exact up to 2**65 microseconds, far beyond year 10000, and
    the smaller divisors see microseconds within one day or arrival instants
    below 2**53 microseconds (before year 2255).
    """
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def ntz_micros(t: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time (zone-free)."""
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * _DAY_MICROS
        + F.hour(t).cast("bigint") * 3_600_000_000
        + F.minute(t).cast("bigint") * 60_000_000
        + (F.extract(F.lit("SECOND"), t) * _MICROS).cast("bigint")
    )


def ntz_from_micros(micros: Column) -> Column:
    """Inverse of :func:`ntz_micros`."""
    day = F.date_from_unix_date(_div(micros, _DAY_MICROS).cast("int"))
    of_day = F.pmod(micros, F.lit(_DAY_MICROS))
    seconds = F.pmod(of_day, F.lit(60_000_000)).cast("decimal(20,0)") / F.lit(_MICROS)
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        _div(of_day, 3_600_000_000).cast("int"),
        F.pmod(_div(of_day, 60_000_000), F.lit(60)).cast("int"),
        seconds.cast("decimal(8,6)"),
    )


def utc_wall_clock(ts: Column) -> Column:
    """An instant (``TIMESTAMP``) as its UTC wall-clock time (``TIMESTAMP_NTZ``)."""
    return ntz_from_micros(F.unix_micros(ts))


def floor_micros(micros: Column, width_seconds: int) -> Column:
    width = width_seconds * _MICROS
    return micros - F.pmod(micros, F.lit(width))


def floor_ntz(t: Column, width_seconds: int = MINUTE_SECONDS) -> Column:
    """Floor a wall-clock time to a multiple of the width since 1970-01-01."""
    return ntz_from_micros(floor_micros(ntz_micros(t), width_seconds))


def floor_instant(ts: Column, width_seconds: int = MINUTE_SECONDS) -> Column:
    """Floor an instant to the width in UTC, keeping it a ``TIMESTAMP``."""
    return F.timestamp_micros(floor_micros(F.unix_micros(ts), width_seconds))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _date_text(t: Column) -> Column:
    """``yyyy-MM-dd``, with at least four year digits."""
    return F.format_string("%04d-%02d-%02d", F.year(t), F.month(t), F.dayofmonth(t))


def _seconds_text(t: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of a wall-clock time, zone-free."""
    s = t.cast("string")
    fast = F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8))
    slow = F.concat(_date_text(t), F.lit("T"), _two(F.hour(t)), F.lit(":"), _two(F.minute(t)), F.lit(":"), _two(F.second(t)))
    # The cast writes years past 9999 with a sign, which shifts the positions.
    return F.when(F.year(t).between(0, 9999), fast).when(t.isNotNull(), slow)


def bucket_text(t: Column, width_seconds: int = MINUTE_SECONDS) -> Column:
    """Bucket of a wall-clock time as ``yyyy-MM-ddTHH:mm:ss.000``.

    With the default one-minute width this is the store's bucket text, e.g.
    ``2015-06-05T12:54:00.000``: 23 characters, no zone, sorting in time order.
    Widths that divide a day keep the date and floor the time of day; the
    one-minute bucket is a slice of the zone-free text of the time.
    """
    if width_seconds == MINUTE_SECONDS:
        s = t.cast("string")
        fast = F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 5), F.lit(":00.000"))
        slow = F.concat(_date_text(t), F.lit("T"), _two(F.hour(t)), F.lit(":"), _two(F.minute(t)), F.lit(":00.000"))
        return F.when(F.year(t).between(0, 9999), fast).when(t.isNotNull(), slow)
    if DAY_SECONDS % width_seconds == 0:
        of_day = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
        floored = of_day - F.pmod(of_day, F.lit(width_seconds))
        return F.concat(
            _date_text(t),
            F.lit("T"),
            _two(F.floor(floored / 3600)),
            F.lit(":"),
            _two(F.pmod(F.floor(floored / 60), F.lit(60))),
            F.lit(":"),
            _two(F.pmod(floored, F.lit(60))),
            F.lit(".000"),
        )
    return F.concat(_seconds_text(floor_ntz(t, width_seconds)), F.lit(".000"))


def minute_bucket(t: Column) -> Column:
    return bucket_text(t, MINUTE_SECONDS)


def minute_index(t: Column) -> Column:
    """Minutes from 1970-01-01 00:00 to a wall-clock time, floored (zone-free)."""
    return F.unix_date(F.to_date(t)).cast("bigint") * 1440 + F.hour(t) * 60 + F.minute(t)


def instant_minute_index(ts: Column) -> Column:
    """Minutes from the epoch to an instant, floored; UTC minutes."""
    return _div(F.unix_micros(ts), 60_000_000)


def utc_stamp_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, milliseconds truncated."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(_div(micros, _DAY_MICROS).cast("int"))
    of_day = F.pmod(micros, F.lit(_DAY_MICROS))
    return F.concat(
        F.format_string("%04d-%02d-%02d", F.year(day), F.month(day), F.dayofmonth(day)),
        F.lit("T"),
        _two(_div(of_day, 3_600_000_000)),
        F.lit(":"),
        _two(F.pmod(_div(of_day, 60_000_000), F.lit(60))),
        F.lit(":"),
        _two(F.pmod(_div(of_day, _MICROS), F.lit(60))),
        F.lit("."),
        F.lpad(F.pmod(_div(of_day, 1000), F.lit(1000)).cast("string"), 3, "0"),
        F.lit("Z"),
    )


def six_digit_text(t: Column) -> Column:
    """A wall-clock time as ``yyyy-MM-ddTHH:mm:ss.ffffff``, always six digits."""
    s = t.cast("string")
    whole = F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8))
    micros = F.pmod((F.extract(F.lit("SECOND"), t) * _MICROS).cast("bigint"), F.lit(_MICROS))
    return F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))


def truncate_to_millis(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1000)))


def parse_utc_stamp(text: Column) -> Column:
    """Parse the store's audit text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` to a ``TIMESTAMP``.

    The text must match exactly and name a real time, else null.
    """
    seconds = F.substring(text, 18, 6).try_cast("decimal(8,6)")
    made = F.try_make_timestamp(
        _int(F.substring(text, 1, 4)),
        _int(F.substring(text, 6, 2)),
        _int(F.substring(text, 9, 2)),
        _int(F.substring(text, 12, 2)),
        _int(F.substring(text, 15, 2)),
        seconds,
        F.lit("UTC"),
    )
    return F.when(text.rlike(UTC_STAMP_PATTERN) & (seconds < 60), made)


def parse_minute_bucket(text: Column) -> Column:
    """Parse bucket text ``yyyy-MM-ddTHH:mm:00.000`` naming a real minute to
    ``TIMESTAMP_NTZ``, else null."""
    made = F.try_make_timestamp_ntz(
        _int(F.substring(text, 1, 4)),
        _int(F.substring(text, 6, 2)),
        _int(F.substring(text, 9, 2)),
        _int(F.substring(text, 12, 2)),
        _int(F.substring(text, 15, 2)),
        F.lit(0),
    )
    return F.when(text.rlike(MINUTE_BUCKET_PATTERN), made)


def delay_seconds(arrival: Column, event_time: Column) -> Column:
    """Arrival instant (read in UTC) minus payload wall-clock time, in seconds."""
    return (F.unix_micros(arrival) - ntz_micros(event_time)) / F.lit(float(_MICROS))
