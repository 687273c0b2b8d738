"""Column functions: timestamp readings, buckets, JSON decoding, keys, stamps."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from eventtally.functions import times
from eventtally.functions.keys import decode_row_key, row_key
from eventtally.operators import events as ev

# (text, legacy reading, iso reading); the legacy values are those of the
# lenient reading that older stored counts were written under.
TIMESTAMP_CASES = [
    ("2015-06-05T12:54:43.064528", dt.datetime(2015, 6, 5, 12, 55, 47, 528000), dt.datetime(2015, 6, 5, 12, 54, 43, 64528)),
    ("2017-06-05T13:00:22.540374", dt.datetime(2017, 6, 5, 13, 9, 22, 374000), dt.datetime(2017, 6, 5, 13, 0, 22, 540374)),
    ("2015-06-05T12:54:43.000000", dt.datetime(2015, 6, 5, 12, 54, 43), dt.datetime(2015, 6, 5, 12, 54, 43)),
    ("2015-06-05T12:54:43.016999", dt.datetime(2015, 6, 5, 12, 54, 59, 999000), dt.datetime(2015, 6, 5, 12, 54, 43, 16999)),
    ("2015-06-05T12:54:43.017000", dt.datetime(2015, 6, 5, 12, 55, 0), dt.datetime(2015, 6, 5, 12, 54, 43, 17000)),
    ("2015-06-05T12:54:59.999999", dt.datetime(2015, 6, 5, 13, 11, 38, 999000), dt.datetime(2015, 6, 5, 12, 54, 59, 999999)),
    ("2015-12-31T23:59:00.060000", dt.datetime(2016, 1, 1, 0, 0, 0), dt.datetime(2015, 12, 31, 23, 59, 0, 60000)),
    ("2015-06-05T12:54:43.5", dt.datetime(2015, 6, 5, 12, 54, 43, 5000), dt.datetime(2015, 6, 5, 12, 54, 43, 500000)),
    ("2015-06-05T12:54:43.064", dt.datetime(2015, 6, 5, 12, 54, 43, 64000), dt.datetime(2015, 6, 5, 12, 54, 43, 64000)),
    ("2015-06-05T12:54:43", None, dt.datetime(2015, 6, 5, 12, 54, 43)),
    ("2015-06-05T12:54:43.064528Z", dt.datetime(2015, 6, 5, 12, 55, 47, 528000), None),
    ("2015-06-05T12:54:43.064528+02:00", dt.datetime(2015, 6, 5, 12, 55, 47, 528000), None),
    ("2015-02-30T12:00:00.000000", dt.datetime(2015, 3, 2, 12, 0), None),
    ("2015-13-01T25:00:00.000000", dt.datetime(2016, 1, 2, 1, 0), None),
    ("2015-6-5T1:2:3.4", dt.datetime(2015, 6, 5, 1, 2, 3, 4000), None),
    ("2015-06-05 12:54:43.064528", None, None),
    ("not-a-valid-timestamp", None, None),
    ("", None, None),
    (None, None, None),
    ("2015-06-05T12:54:43.1234567", dt.datetime(2015, 6, 5, 13, 15, 17, 567000), None),
    ("2015-06-05T24:00:00", None, None),
    ("2015-06-05T12:60:00", None, None),
    ("2015-06-05T12:54:60", None, None),
    ("2015-06-05T12:54:43\n", None, None),
    (" 2015-06-05T12:54:43.000001", None, None),
]


def _frame(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_timestamp_readings(spark):
    df = _frame(spark, [c[0] for c in TIMESTAMP_CASES])
    rows = df.select("t", times.legacy_event_time(F.col("t")).alias("legacy"), times.iso_event_time(F.col("t")).alias("iso")).collect()
    got = {r.t: (r.legacy, r.iso) for r in rows}
    for text, legacy, iso in TIMESTAMP_CASES:
        assert got[text] == (legacy, iso), text


def test_buckets_do_not_depend_on_session_zone(spark, session_zone):
    # 02:30 on 2024-03-10 does not exist in Los Angeles; wall-clock values must pass through unchanged.
    texts = ["2024-03-10T02:30:15.250000", "2015-06-05T12:54:43.064528", "0999-01-02T03:04:05"]
    df = _frame(spark, texts)

    def run():
        t = times.iso_event_time(F.col("t"))
        return [
            (r.m, r.h, r.s)
            for r in df.select(
                times.minute_bucket(t).alias("m"),
                times.bucket_text(t, times.HOUR_SECONDS).alias("h"),
                times.bucket_text(t, 1).alias("s"),
            ).collect()
        ]

    utc = run()
    session_zone("America/Los_Angeles")
    assert run() == utc
    assert utc[0] == ("2024-03-10T02:30:00.000", "2024-03-10T02:00:00.000", "2024-03-10T02:30:15.000")
    assert utc[2][0] == "0999-01-02T03:04:00.000"


def test_utc_stamp_truncates_milliseconds(spark, session_zone):
    session_zone("Asia/Kolkata")
    ts = dt.datetime(2026, 5, 4, 7, 23, 0, 156428, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,), (ts.replace(microsecond=0),), (ts.replace(microsecond=99999),)], "c timestamp")
    got = [r.s for r in df.select(times.utc_stamp_text(F.col("c")).alias("s")).collect()]
    assert got == ["2026-05-04T07:23:00.156Z", "2026-05-04T07:23:00.000Z", "2026-05-04T07:23:00.099Z"]


def test_parse_utc_stamp_round_trip(spark):
    df = _frame(spark, ["2026-05-04T07:23:00.156Z", "2026-05-04T07:23:00.156", "2026-02-30T00:00:00.000Z", "junk", None])
    got = [r.p for r in df.select(times.parse_utc_stamp(F.col("t")).alias("p")).collect()]
    assert got[0] == dt.datetime(2026, 5, 4, 7, 23, 0, 156000)
    assert got[1:] == [None, None, None, None]


# A good and a bad message in the documented form, then edge cases made up for the test.
GOOD = '{"timestamp": "2015-06-05T12:54:43.064528", "type": "Green", "id": "4ec80fb1-0963-4e35-8f54-ce760499d974"}'
BAD = '{"timestamp": "not-a-valid-timestamp", "type": "Green", "id": "4ec80fb1-0963-4e35-8f54-ce760499d974"}'

PAYLOADS = [
    (GOOD, ("4ec80fb1-0963-4e35-8f54-ce760499d974", "2015-06-05T12:54:43.064528", "Green"), True),
    ('{"id": "a", "timestamp": "t", "type": "Green", "source": "x"}', ("a", "t", "Green"), True),
    ('{"timestamp": "t", "type": "Green"}', (None, "t", "Green"), True),
    ('{"id": "a", "timestamp": "t", "type": null}', ("a", "t", None), True),
    ('{"id": "a", "timestamp": "t", "Type": "Red"}', ("a", "t", None), True),
    ('{"id": 7, "timestamp": "t", "type": 12}', ("7", "t", "12"), True),
    ('{"id": "a", "timestamp": "t", "type": {"x": 1}}', ("a", "t", None), True),
    ('{"id": "a", "timestamp": "t", "type": [1]}', ("a", "t", None), True),
    ('{"id": true, "timestamp": "t", "type": "B"}', (None, "t", "B"), True),
    ('{"id": "a", "timestamp": "t", "type": "{not an object"}', ("a", "t", "{not an object"), True),
    ('{"id": "a", "type": "Orange", "type": "Red"}', ("a", None, "Red"), True),
    ('{"id": "a", "type": "Red"} trailing', ("a", None, "Red"), True),
    ('  {"id": "a", "type": "Red"}\n', ("a", None, "Red"), True),
    ('{"id": "a", "type": "Gr\\u00fcn\\t"}', ("a", None, "Grün\t"), True),
    ('{"id": "a", "type": "Red"', (None, None, None), False),
    ("{'id': 'a', 'type': 'Red'}", (None, None, None), False),
    ('[{"id": "a", "type": "Red"}]', (None, None, None), False),
    ("null", (None, None, None), False),
    ("", (None, None, None), False),
    (None, (None, None, None), False),
    ("{}", (None, None, None), True),
    ('{"id": "a", "type": NaN}', (None, None, None), False),
]


def test_json_decoding(spark):
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PAYLOADS)], "i int, value string")
    rows = {r.i: r for r in ev.decode(df).collect()}
    for i, (_, fields, is_object) in enumerate(PAYLOADS):
        r = rows[i]
        assert (r.id, r.timestamp_text, r.type) == fields, PAYLOADS[i][0]
        assert r.json_object == is_object, PAYLOADS[i][0]


def test_a_message_is_parsed_again_only_if_need_be(spark):
    df = spark.createDataFrame([(GOOD,)], "value string")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        ev.valid_events(df.withColumn("publish_ts", F.current_timestamp())).explain(mode="extended")
    text = out.getvalue()
    plan = text[text.index("== Optimized Logical Plan =="):text.index("== Physical Plan ==")]
    parses = re.findall(r"(THEN )?from_json\(StructField\(id,(String|Variant)Type", plan)
    # One for every message; for rewritten numbers and for structured values another, each behind a condition.
    assert sorted(parses) == [("", "String"), ("THEN ", "String"), ("THEN ", "Variant")]
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_good_and_bad_message_in_legacy_mode(spark):
    df = spark.createDataFrame([(GOOD,), (BAD,)], "value string").withColumn("publish_ts", F.current_timestamp())
    decoded = {r.timestamp_text: r for r in ev.events(df, ev.LEGACY).collect()}
    good = decoded["2015-06-05T12:54:43.064528"]
    assert good.valid and good.type == "Green"
    assert not decoded["not-a-valid-timestamp"].valid
    out = ev.valid_events(df, ev.LEGACY).select("bucket", "type").collect()
    assert [(r.bucket, r.type) for r in out] == [("2015-06-05T12:55:00.000", "Green")]
    iso = ev.valid_events(df, ev.ISO).select("bucket").collect()
    assert [r.bucket for r in iso] == ["2015-06-05T12:54:00.000"]


def test_malformed_reasons(spark):
    values = [
        None,
        "junk",
        '{"timestamp": "2015-06-05T12:54:43", "type": "Red"}',
        '{"id": "a", "timestamp": "2015-06-05T12:54:43"}',
        '{"id": "a", "type": "Red"}',
        '{"id": "a", "type": "Red", "timestamp": "2015-06-05T12:54:43Z"}',
        '{"id": "", "type": "", "timestamp": "2015-06-05T12:54:43"}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = [r.reason for r in ev.decode(df).select("i", ev.malformed_reason().alias("reason")).orderBy("i").collect()]
    assert got == ["not_json", "not_json", "no_id", "no_type", "no_timestamp", "bad_timestamp", None]


@pytest.mark.parametrize(
    "key,expected",
    [
        ("2015-06-05T12:55:00.000:Green", (True, "2015-06-05T12:55:00.000", "Green")),
        ("2015-06-05T12:55:00.000:a:b", (True, "2015-06-05T12:55:00.000", "a:b")),
        ("2015-06-05T12:55:00.000:", (True, "2015-06-05T12:55:00.000", "")),
        ("2015-06-05 12:55:00.000:Green", (False, None, None)),
        ("2015-06-05T12:55:00:Green", (False, None, None)),
        ("2015-06-05T12:55:01.000:Green", (False, None, None)),
        ("2015-02-30T12:55:00.000:Green", (False, None, None)),
        ("2015-06-05T12:55:00.000", (False, None, None)),
    ],
)
def test_row_key_decode(spark, key, expected):
    df = _frame(spark, [key], "row_key")
    d = df.select(decode_row_key(F.col("row_key")).alias("d")).first().d
    assert (d.well_formed, d.bucket, d.type) == expected


def test_row_key_round_trip(spark):
    df = spark.createDataFrame([("2015-06-05T12:55:00.000", "a:b"), ("2015-06-05T12:55:00.000", "")], "bucket string, type string")
    keys = df.select("bucket", "type", decode_row_key(row_key(F.col("bucket"), F.col("type"))).alias("d")).collect()
    assert all(r.d.well_formed and r.d.bucket == r.bucket and r.d.type == r.type for r in keys)


def test_coarse_input_is_spread_and_split_input_is_not(spark):
    coarse = spark.range(1000).coalesce(1)
    assert ev.spread(coarse).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    split = spark.range(1000).repartition(spark.sparkContext.defaultParallelism * 2)
    assert ev.spread(split) is split


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    import os

    from eventtally.__main__ import job_names, main

    assert "count_by_type" in job_names() and "streaming_counts" in job_names()
    out = str(tmp_path / "counts")
    assert main(["utc_write_stamp", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["batch_id", "attempt", "flush_ts", "stamp"]
