"""Decoding the JSON text of a message into its three event fields.

A message counts as an object when, after optional white space, it starts with
one complete JSON object in standard double-quoted syntax; text after that
object is ignored. Field names match exactly and the last occurrence of a
repeated name wins. A field is the decoded content of a JSON string, or the
text of a JSON number. Missing fields, JSON null, booleans, objects and arrays
give null, and nothing is trimmed or normalised.

The decoding is one ``from_json`` call into three string fields, which is the
fast path. ``from_json`` renders booleans, objects and arrays as text too, so
the few rows whose field text could be such a value (it starts with ``{`` or
``[``, or is ``true`` or ``false``) are parsed a second time into ``VARIANT``
fields, whose kind tells a real string from a structured value. It also rewrites
numbers such as ``1e3`` or ``1.50``; rows where a field could be one are decoded
again with all bare numbers quoted, which keeps them as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three payload members, in the order they are reported.
EVENT_FIELDS = ("id", "timestamp", "type")

# The extra column receives the text of input that is not a JSON object.
CORRUPT_COLUMN = "_not_an_object"
TEXT_SCHEMA = f"id STRING, timestamp STRING, type STRING, {CORRUPT_COLUMN} STRING"
KIND_SCHEMA = "id VARIANT, timestamp VARIANT, type VARIANT"

# Strict JSON: no single quotes, no NaN or Infinity, no comments, no unquoted
# names or control characters.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


def decode_text(value: Column) -> Column:
    """``STRUCT<id, timestamp, type, _not_an_object>`` of strings.

    The struct is null for null or blank input; for other input that is not a
    JSON object the three fields are null and the last one holds the text.
    """
    return F.from_json(value, TEXT_SCHEMA, JSON_OPTIONS)


# Text that a number with a fraction, an exponent or a negative zero decodes to.
_REWRITTEN = r'^("-?Infinity"|0|-?[0-9]+(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))\z'
# What comes before a bare number (other text and whole strings), and the number.
_BARE_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'


def quote_numbers(value: Column) -> Column:
    """JSON text with every number outside a string turned into a string."""
    return F.regexp_replace(value, _BARE_NUMBER, r'$1"$2"')


def _maybe_structured(text: Column) -> Column:
    return text.startswith("{") | text.startswith("[") | text.isin("true", "false")


def _scalar_kind(kind: Column) -> Column:
    return kind.isin("STRING", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def resolve_field(text: Column, kinds: Column, name: str) -> Column:
    """Keep a decoded field unless it came from a boolean, object or array.

    ``kinds`` is the second parse into ``VARIANT`` fields, present only on
    rows where some field could be structured.
    """
    kind = F.schema_of_variant(kinds.getField(name))
    return F.when(~_maybe_structured(text) | F.coalesce(_scalar_kind(kind), F.lit(False)), text)


# JSON white space only: such a value holds no object.
_BLANK = r"^[ \t\n\r]*\z"


def with_event_fields(df, value_col: str = "value", timestamp_alias: str = "timestamp_text"):
    """Add ``id``, ``<timestamp_alias>``, ``type`` and ``json_object`` decoded from ``value_col``.

    ``json_object`` is true when the value starts with a JSON object.
    ``inline(array(from_json(...)))`` keeps a single ``from_json`` in the plan:
    without the wrapper the optimizer copies the call into every filter that
    is later pushed below the projection.
    """
    raw_names = [f"_raw_{n}" for n in EVENT_FIELDS]
    parsed = F.array(decode_text(F.col(value_col)))
    raw = df.select("*", F.inline_outer(parsed).alias(*raw_names, "_raw_bad"))
    value = F.col(value_col)
    suspicious = F.lit(False)
    for n in raw_names:
        suspicious = suspicious | F.coalesce(_maybe_structured(F.col(n)), F.lit(False))
    raw = raw.withColumn("_kinds", F.when(suspicious, F.from_json(value, KIND_SCHEMA, JSON_OPTIONS)))
    rewritten = {n: F.coalesce(F.col(f"_raw_{n}").rlike(_REWRITTEN), F.lit(False)) for n in EVENT_FIELDS}
    any_rewritten = rewritten["id"] | rewritten["timestamp"] | rewritten["type"]
    raw = raw.withColumn("_exact", F.when(any_rewritten, decode_text(quote_numbers(value))))
    written = {n: F.when(rewritten[n], F.col("_exact").getField(n)).otherwise(F.col(f"_raw_{n}")) for n in EVENT_FIELDS}
    names = {"id": "id", "timestamp": timestamp_alias, "type": "type"}
    is_object = value.isNotNull() & F.col("_raw_bad").isNull() & (
        F.col("_raw_id").isNotNull()
        | F.col("_raw_timestamp").isNotNull()
        | F.col("_raw_type").isNotNull()
        | ~value.rlike(_BLANK)
    )
    resolved = F.struct(
        *[resolve_field(written[n], F.col("_kinds"), n).alias(names[n]) for n in EVENT_FIELDS],
        is_object.alias("json_object"),
    )
    # A second inline keeps the resolution in one projection instead of
    # copies in every filter pushed below it.
    return raw.select(*df.columns, F.inline(F.array(resolved)))
