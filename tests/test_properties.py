"""Property checks: both timestamp readings agree with the row-at-a-time model
on generated timestamp-like text, and decoding agrees on generated payloads."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_force as B
from eventtally.functions import times
from eventtally.operators import events as ev


def _digits(lo, hi):
    return st.integers(min_value=lo, max_value=hi).map(str)


def _padded(lo, hi, width):
    return st.integers(min_value=lo, max_value=hi).map(lambda v: str(v).zfill(width))


field = st.one_of(_padded(0, 99, 2), _digits(0, 99))
stamp = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, tail: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{tail}",
    _padded(1900, 2100, 4),
    field,
    field,
    st.sampled_from(["T", "T", "T", " "]),
    field,
    field,
    field,
    st.one_of(st.just(""), st.text(alphabet="0123456789", min_size=1, max_size=10).map(lambda f: "." + f)),
    st.sampled_from(["", "", "Z", "+02:00", " ", "\n", "x"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(stamp, min_size=50, max_size=200))
def test_timestamp_readings_match_the_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", times.iso_event_time(F.col("t")).alias("iso"), times.legacy_event_time(F.col("t")).alias("legacy")).collect()
    for r in rows:
        assert r.iso == B.iso_time(r.t), r.t
        assert r.legacy == B.legacy_time(r.t), r.t


scalar = st.one_of(
    st.text(max_size=12),
    st.integers(min_value=-(10**12), max_value=10**12),
    st.booleans(),
    st.none(),
    st.just({"nested": [1, 2]}),
    st.just([1, "a"]),
)
payload = st.dictionaries(st.sampled_from(["id", "timestamp", "type", "Type", "extra"]), scalar, max_size=5).map(json.dumps)
message = st.one_of(payload, payload.map(lambda p: "  " + p + " trailing"), payload.map(lambda p: p[:-1]), st.just("null"), st.just(""))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(message, min_size=50, max_size=200))
def test_decoding_matches_the_model(spark, values):
    # Payloads are generated for the test.
    df = spark.createDataFrame(list(enumerate(values)), "i int, value string")
    for r in ev.decode(df).collect():
        is_object, i, ts, ty = B.decode(values[r.i])
        assert (r.json_object, r.id, r.timestamp_text, r.type) == (is_object, i, ts, ty), values[r.i]


increment = st.tuples(
    st.integers(min_value=0, max_value=20),
    st.one_of(st.none(), st.integers(min_value=0, max_value=10**6)),
    st.sampled_from(["2024-01-01T12:00:00.000", "2024-01-01T12:01:00.000", "2024-01-02T00:00:00.000"]),
    st.sampled_from(["Green", "Red", "a:b", ""]),
    st.integers(min_value=1, max_value=5),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(increment, min_size=1, max_size=30), cuts=st.lists(st.integers(min_value=0, max_value=30), max_size=3))
def test_folding_in_parts_equals_folding_at_once(spark, rows, cuts):
    # Increments and stored counters generated for the test.
    import datetime as dt

    from eventtally.operators import counters as ctr
    from eventtally.streaming import snapshots

    base = dt.datetime(2024, 1, 1, 13, tzinfo=dt.timezone.utc)
    rows = [(b, None if c is None else base + dt.timedelta(seconds=c), bk, ty, n) for b, c, bk, ty, n in rows]
    schema = "batch_id bigint, clock timestamp, bucket string, type string, event_count bigint"
    stored = spark.createDataFrame(
        [("2024-01-01T12:00:00.000:Green", "2024-01-01T12:00:00.000", "Green", 7, base - dt.timedelta(days=1), base + dt.timedelta(days=9))],
        "row_key string, bucket string, type string, event_count bigint, created_at timestamp, updated_at timestamp",
    )
    at_once = ctr.fold(stored, spark.createDataFrame(rows, schema))
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    snap = snapshots.seed(stored)
    for lo, hi in zip(bounds, bounds[1:]):
        snap = snapshots.fold(snap, spark.createDataFrame(rows[lo:hi], schema))
    stepwise = snapshots.public(snap).drop("bucket_date")

    def table(df):
        return {r.row_key: (r.event_count, r.created_at, r.updated_at) for r in df.collect()}

    assert table(stepwise) == table(at_once)
