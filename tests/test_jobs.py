"""Every job against the row-at-a-time model, on the smallest and the odd tables."""

import datetime as dt
import math
import os
from collections import Counter

import pytest

import brute_force as B
from eventtally.operators import counters as ctr
from eventtally.plans import jobs
from eventtally.sources import tables

UTC = dt.timezone.utc
FOLDERS = ["sf0.001", "odd"]


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    return v


def same(got, exp):
    got = {norm(k): norm(v) for k, v in got.items()}
    exp = {norm(k): norm(v) for k, v in exp.items()}
    diff = [(k, got.get(k), exp.get(k)) for k in set(got) | set(exp) if got.get(k) != exp.get(k)]
    assert not diff, diff[:5]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, B.Model(folder)


def test_parse_events(spark, case):
    folder, m = case
    got = {r.message_id: (r.id, r.timestamp_text, r.type) for r in jobs.parse_events(spark, folder).collect()}
    same(got, {k: m.decoded(r)[1:] for k, r in m.per_message().items()})


def test_event_times(spark, case):
    folder, m = case
    msgs = m.per_message()
    got = {r.message_id: r.event_time for r in jobs.event_time_iso(spark, folder).collect()}
    same(got, {k: B.iso_time(m.decoded(r)[2]) for k, r in msgs.items()})
    got = {r.message_id: r.legacy_time for r in jobs.event_time_legacy(spark, folder).collect()}
    same(got, {k: B.legacy_time(m.decoded(r)[2]) for k, r in msgs.items()})


def test_minute_bucket_and_moves(spark, case):
    folder, m = case
    exp, moved = {}, {}
    for k, r in m.per_message().items():
        _, i, ts, ty = m.decoded(r)
        b, lb = B.bucket_text(B.iso_time(ts)), B.bucket_text(B.legacy_time(ts))
        if b or lb:
            exp[k] = (b, lb)
        if i is not None and ty is not None and b and lb and b != lb:
            moved[k] = (ty, b, lb, (B.legacy_time(ts) - B.iso_time(ts)).total_seconds())
    same({r.message_id: (r.bucket, r.legacy_bucket) for r in jobs.minute_bucket(spark, folder).collect()}, exp)
    got = {r.message_id: (r.type, r.bucket, r.legacy_bucket, r.shift_seconds) for r in jobs.legacy_moved_events(spark, folder).collect()}
    same(got, moved)


def test_validity_split(spark, case):
    folder, m = case
    valid = {r.message_id: (r.id, r.type, r.event_time) for r in jobs.drop_malformed(spark, folder).collect()}
    bad = {r.message_id: (r.reason, r.value, r.publish_ts) for r in jobs.malformed_quarantine(spark, folder).collect()}
    exp_valid, exp_bad = {}, {}
    for k, r in m.per_message().items():
        ok, i, ty, t = m.event(r)
        if ok:
            exp_valid[k] = (i, ty, t)
        else:
            exp_bad[k] = (m.reason(r), r["value"], r["publish_ts"])
    same(valid, exp_valid)
    same(bad, exp_bad)
    assert not set(valid) & set(bad)


def test_counts(spark, case):
    folder, m = case
    same({(r.bucket, r.type): r.event_count for r in jobs.count_by_type(spark, folder).collect()}, dict(m.count_by_type()))
    same({(r.bucket, r.type): r.event_count for r in jobs.count_by_type_legacy(spark, folder).collect()}, dict(m.count_by_type("legacy")))
    same({(r.bucket, r.type): r.event_count for r in jobs.count_by_type_hourly(spark, folder).collect()}, dict(m.count_by_type(width=3600)))
    daily = Counter()
    for (b, ty), n in m.count_by_type().items():
        daily[(dt.date.fromisoformat(b[:10]), ty)] += n
    same({(r.bucket_date, r.type): r.event_count for r in jobs.count_by_type_daily(spark, folder).collect()}, dict(daily))
    same(dict(Counter((r.bucket, r.type) for r in jobs.bucket_events(spark, folder).collect())), dict(m.count_by_type()))


def test_totals(spark, case):
    folder, m = case
    per_key = m.count_by_type()
    buckets, types = {}, {}
    for (b, ty), n in per_key.items():
        e, k = buckets.get(b, (0, 0))
        buckets[b] = (e + n, k + 1)
        e, lo, hi = types.get(ty, (0, b, b))
        types[ty] = (e + n, min(lo, b), max(hi, b))
    same({r.bucket: (r.event_count, r.n_types) for r in jobs.bucket_totals(spark, folder).collect()}, buckets)
    same({r.type: (r.event_count, r.first_bucket, r.last_bucket) for r in jobs.type_totals(spark, folder).collect()}, types)
    keys = {(r.bucket, r.type): r.row_key for r in jobs.counter_row_key(spark, folder).collect()}
    same(keys, {k: f"{k[0]}:{k[1]}" for k in per_key})


def test_mode_diff(spark, case):
    folder, m = case
    iso, legacy = Counter(), Counter()
    for r in m.effective:
        _, i, ts, ty = m.decoded(r)
        if i is None or ty is None:
            continue
        b, lb = B.bucket_text(B.iso_time(ts)), B.bucket_text(B.legacy_time(ts))
        if b:
            iso[(b, ty)] += 1
        if lb:
            legacy[(lb, ty)] += 1
    got = {(r.bucket, r.type): (r.iso_count, r.legacy_count) for r in jobs.timestamp_mode_diff(spark, folder).collect()}
    same(got, {k: (iso.get(k, 0), legacy.get(k, 0)) for k in set(iso) | set(legacy)})


def test_group_by_bucket_lists_every_event(spark, case):
    folder, m = case
    exp = Counter()
    for b, ty, r in m.bucket_events():
        exp[(r["publish_ts"].astimezone(UTC).replace(second=0, microsecond=0), b, ty)] += 1
    got = Counter()
    for row in jobs.group_by_bucket(spark, folder).collect():
        assert row.types == sorted(row.types, key=lambda s: s.encode("utf-8"))
        for ty in row.types:
            got[(row.window_start, row.bucket, ty)] += 1
    same(dict(got), dict(exp))


def test_batch_increments(spark, case):
    folder, m = case
    clocks = m.clocks()
    got = {(r.batch_id, r.bucket, r.type): (r.event_count, r.clock) for r in jobs.batch_increments(spark, folder).collect()}
    same(got, {k: (n, clocks.get(k[0])) for k, n in m.batch_increments().items()})


def _table(df):
    return {r.row_key: (r.bucket, r.type, r.event_count, r.created_at, r.updated_at) for r in df.collect()}


def test_counter_tables(spark, case):
    folder, m = case
    expected = m.counter_table()
    backfill = jobs.backfill_counts(spark, folder)
    same(_table(backfill), expected)
    assert all(r.bucket_date == dt.date.fromisoformat(r.bucket[:10]) for r in backfill.collect())
    same(_table(jobs.counter_table_as_of(spark, folder)), m.counter_table(clock_limit=dt.datetime(2026, 5, 7, 19, tzinfo=UTC)))
    compacted = jobs.counter_compaction(spark, folder).collect()
    same({r.row_key: (r.bucket, r.type, r.event_count, r.created_at, r.updated_at) for r in compacted}, expected)
    last = max(c for c in (m.clocks().get(b) for b, _, _ in m.batch_increments()) if c is not None)
    assert {norm(r.last_clock) for r in compacted} == {norm(last)}
    audit = {r.row_key: (r.created_at, r.updated_at) for r in jobs.counter_audit_times(spark, folder).collect()}
    same(audit, {k: v[3:] for k, v in expected.items()})


def test_streaming_equals_backfill(spark, case):
    folder, m = case
    same(_table(jobs.streaming_counts(spark, folder)), m.counter_table())
    same(_table(jobs.streaming_counts_legacy(spark, folder)), m.counter_table("legacy"))
    same(_table(jobs.streaming_counter_upsert(spark, folder)), m.counter_table(with_stored=False))


def test_late_and_window_counts(spark, case):
    folder, m = case
    late, windows = Counter(), Counter()
    for b, ty, r in m.bucket_events():
        arrival = r["publish_ts"].astimezone(UTC).replace(second=0, microsecond=0)
        if B.bucket_text(arrival.replace(tzinfo=None)) > b:
            late[(b, ty)] += 1
        windows[(arrival, b, ty)] += 1
    got = {(r.bucket, r.type): (r.event_count, r.late_count) for r in jobs.late_event_counts(spark, folder).collect()}
    same(got, {k: (n, late.get(k, 0)) for k, n in m.count_by_type().items()})
    rows = jobs.arrival_window_counts(spark, folder).collect()
    assert all(norm(r.window_end) - norm(r.window_start) == dt.timedelta(minutes=1) for r in rows)
    same({(r.window_start, r.bucket, r.type): r.event_count for r in rows}, dict(windows))


def test_counter_store_jobs(spark, case):
    folder, m = case
    good, bad = m.stored_counters()
    same(_table(jobs.counter_cells_import(spark, folder)), good)
    same({r.row_key: r.reason for r in jobs.counter_cells_quarantine(spark, folder).collect()}, bad)
    scan = jobs.counter_scan(spark, folder).collect()
    assert [r.row_key for r in scan] == sorted(good, key=lambda k: k.encode("utf-8"))
    ranged = jobs.counter_range_scan(spark, folder).collect()
    exp = sorted((k for k, v in good.items() if "2026-05-02T00:00:00.000" <= v[0] < "2026-05-03T00:00:00.000"), key=lambda k: k.encode("utf-8"))
    assert [r.row_key for r in ranged] == exp
    keys = {r["row_key"] for r in B.read_rows(folder, "counter_cells")}
    decoded = {r.row_key: (r.well_formed, r.bucket, r.type) for r in jobs.counter_row_key_decode(spark, folder).collect()}
    exp_decoded = {}
    for k in keys:
        ok = len(k) >= 24 and k[23] == ":" and B.bucket_ok(k[:23])
        exp_decoded[k] = (ok, k[:23] if ok else None, k[24:] if ok else None)
    same(decoded, exp_decoded)


def test_counter_get(spark, case):
    folder, m = case
    good, _ = m.stored_counters()
    by_pair = {(v[0], v[1]): v for v in good.values()}
    exp = {}
    for q in B.read_rows(folder, "counter_requests"):
        hit = by_pair.get((q["bucket"], q["type"]))
        exp[q["request_id"]] = (q["bucket"], q["type"], hit is not None) + ((hit[2], hit[3], hit[4]) if hit else (None, None, None))
    got = {
        r.request_id: (r.bucket, r.type, r.found, r.event_count, r.created_at, r.updated_at)
        for r in jobs.counter_get(spark, folder).collect()
    }
    same(got, exp)


def test_lookup_aggregates_requested_cells_only(spark, case):
    folder, _ = case
    cells = tables.read_counter_cells(spark, folder)
    requests = tables.read_counter_requests(spark, folder)
    asked = {f"{r.bucket}:{r.type}" for r in requests.collect()}
    near = ctr.requested_cells(cells, requests)
    assert {r.row_key for r in near.collect()} == {r.row_key for r in cells.collect()} & asked
    plan = ctr.import_counters(near)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [row_key") < plan.index("Join LeftSemi")


def test_counter_merge_and_put(spark, case):
    folder, m = case
    good, _ = m.stored_counters()
    counts = {f"{b}:{ty}": n for (b, ty), n in m.count_by_type().items()}
    exp = {}
    for k in set(good) | set(counts):
        s = good[k][2] if k in good else 0
        a = counts.get(k, 0)
        exp[k] = (s, a, s + a)
    got = {r.row_key: (r.stored_count, r.added_count, r.event_count) for r in jobs.counter_merge(spark, folder).collect()}
    same(got, exp)
    c = dt.datetime(2026, 6, 1, tzinfo=UTC)
    put = {r.row_key: (r.event_count, r.created_at, r.updated_at) for r in jobs.counter_put(spark, folder).collect()}
    exp_put = {k: (v[2], v[3], v[4]) for k, v in good.items()}
    exp_put.update({k: (n, c, c) for k, n in counts.items()})
    same(put, exp_put)


def test_export_round_trip(spark, case, tmp_path):
    folder, m = case
    good, _ = m.stored_counters()
    cells = jobs.counter_cells_export(spark, folder)
    rows = cells.collect()
    assert len(rows) == 4 * len(good)
    for r in rows:
        if r.qualifier == "Count":
            assert bytes(r.value).decode().isdigit()
    from eventtally.operators import counters as ctr

    back = ctr.import_counters(cells)
    same(_table(back), good)


def test_delivery_reports(spark, case):
    folder, m = case
    effective = m.effective
    deliveries = Counter(r["message_id"] for r in effective)
    batches = {}
    for r in effective:
        batches.setdefault(r["message_id"], set()).add(r["batch_id"])
    pub = {r["message_id"]: r["publish_ts"] for r in effective}
    exp = {k: (n, len(batches[k]), pub[k]) for k, n in deliveries.items() if n >= 2}
    got = {r.message_id: (r.deliveries, r.n_batches, r.publish_ts) for r in jobs.duplicate_messages(spark, folder).collect()}
    same(got, exp)
    kept = Counter((r["message_id"], r["batch_id"], r["attempt"]) for r in jobs.replay_dedup(spark, folder).collect())
    assert kept == Counter((r["message_id"], r["batch_id"], r["attempt"]) for r in effective)
    source = Counter(tuple(norm(v) for v in r) for r in jobs.event_stream_source(spark, folder).collect())
    assert source == Counter(tuple(norm(v) for v in r.values()) for r in m.messages)


def test_batch_and_arrival_summaries(spark, case):
    folder, m = case
    per = {}
    for r in m.messages:
        ok, _, ty, t = m.event(r)
        s = per.setdefault((r["batch_id"], r["attempt"]), [0, 0, set()])
        s[0] += 1
        if ok:
            s[1] += 1
            s[2].add((B.bucket_text(t), ty))
    flush = {}
    for f in m.flushes:
        flush[(f["batch_id"], f["attempt"])] = f["flush_ts"]
    first = dict(m.first_attempt)
    for b, a in flush:
        if b not in m.first_attempt:
            first[b] = min(first.get(b, a), a)
    exp = {}
    for k in set(per) | set(flush):
        rows, valid, keys = per.get(k, [0, 0, set()])
        exp[k] = (flush.get(k), rows, valid, rows - valid, len(keys), k[1] == first[k[0]])
    got = {
        (r.batch_id, r.attempt): (r.flush_ts, r.rows, r.valid_rows, r.malformed_rows, r.n_keys, r.counted)
        for r in jobs.batch_flush_summary(spark, folder).collect()
    }
    same(got, exp)
    arrival = {}
    for r in m.effective:
        ok, _, _, t = m.event(r)
        minute = r["publish_ts"].astimezone(UTC).replace(second=0, microsecond=0)
        a = arrival.setdefault(minute, [0, 0, 0])
        a[0] += 1
        if ok:
            a[1] += 1
            if B.bucket_text(t) < B.bucket_text(minute.replace(tzinfo=None)):
                a[2] += 1
    got = {r.arrival_minute: (r.deliveries, r.valid_events, r.malformed, r.late_events) for r in jobs.arrival_minute_summary(spark, folder).collect()}
    same(got, {k: (d, v, d - v, late) for k, (d, v, late) in arrival.items()})


def test_duplicate_event_ids(spark, case):
    folder, m = case
    by_id = {}
    for r in m.per_message().values():
        ok, i, ty, t = m.event(r)
        if ok:
            by_id.setdefault(i, []).append((ty, t))
    exp = {
        i: (len(v), len({ty for ty, _ in v}), min(t for _, t in v), max(t for _, t in v))
        for i, v in by_id.items()
        if len(v) >= 2
    }
    got = {r.id: (r.n_messages, r.n_types, r.first_event_time, r.last_event_time) for r in jobs.duplicate_event_ids(spark, folder).collect()}
    same(got, exp)


def test_lateness(spark, case):
    folder, m = case
    delays = []
    for b, ty, r in m.bucket_events():
        _, _, _, t = m.event(r)
        d = (r["publish_ts"].astimezone(UTC).replace(tzinfo=None) - t) / dt.timedelta(microseconds=1) / 1e6
        delays.append((ty, d, r))
    report = jobs.late_event_report(spark, folder).collect()
    assert Counter((r.message_id, r.batch_id) for r in report) == Counter(
        (r["message_id"], r["batch_id"]) for _, d, r in delays if d > 600
    )
    groups = {}
    for ty, d, _ in delays:
        groups.setdefault(ty, []).append(d)
        groups.setdefault(None, []).append(d)
    rows = {r.type: r for r in jobs.lateness_quantiles(spark, folder).collect()}
    assert set(rows) == set(groups)
    for ty, values in groups.items():
        values.sort()
        n = len(values)
        row = rows[ty]
        assert row.n == n
        for p, q in zip((0.5, 0.9, 0.99, 0.999), (row.q50, row.q90, row.q99, row.q999)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.001 * n + 1, (ty, p)


def test_clean_table_and_published_messages(spark, case):
    folder, m = case
    clean = jobs.clean_events_table(spark, folder).collect()
    assert len(clean) == sum(m.count_by_type().values())
    assert all(r.bucket_date == r.event_time.date() for r in clean)
    published = jobs.publish_events(spark, folder)
    from eventtally.operators import events as ev

    back = ev.with_event_time(ev.decode(published))
    got = {r.message_id: (r.id, r.type, r.event_time) for r in back.collect()}
    exp = {}
    for k, r in m.per_message().items():
        ok, i, ty, t = m.event(r)
        if ok:
            exp[k] = (i, ty, t)
    same(got, exp)


def test_aggregate_first_path_gives_the_same_counts(spark, case):
    # With a limit below zero no broadcast is allowed, and replays are removed after a per-batch aggregation.
    from eventtally.operators import counts
    from eventtally.operators.deliveries import replay_dedup
    from eventtally.sources.tables import read_event_messages

    folder, m = case
    messages = read_event_messages(spark, folder)
    shuffled = counts.EventCounts(messages, broadcast_row_limit=-1)
    assert not shuffled.first.small
    same({(r.bucket, r.type): r.event_count for r in shuffled.by_bucket_and_type().collect()}, dict(m.count_by_type()))
    kept = Counter((r.message_id, r.batch_id, r.attempt) for r in replay_dedup(messages, broadcast_row_limit=-1).collect())
    assert kept == Counter((r["message_id"], r["batch_id"], r["attempt"]) for r in m.effective)


def test_single_counter_lookup_prunes_to_one_date(spark, data_root):
    import contextlib
    import io

    folder = os.path.join(data_root, "sf0.001")
    table = jobs.backfill_counts(spark, folder)
    row = table.orderBy("row_key").first()
    path = table.inputFiles()[0].rsplit("/bucket_date=", 1)[0]
    hit = ctr.read_counter(spark, path, row.bucket, row.type)
    assert [(r.row_key, r.event_count) for r in hit.collect()] == [(row.row_key, row.event_count)]
    assert ctr.read_counter(spark, path, row.bucket, row.type + "-missing").count() == 0
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        hit.explain(mode="formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(bucket_date" in plan
    assert "EqualTo(row_key," in plan


def test_type_variants(spark, case):
    import unicodedata

    folder, m = case
    per_type = Counter()
    for _, ty, _ in m.bucket_events():
        per_type[ty] += 1
    groups = {}
    for ty, n in per_type.items():
        groups.setdefault(unicodedata.normalize("NFC", ty.strip(" \t\r\n")).casefold(), []).append((ty, n))
    exp = {}
    for members in groups.values():
        if len(members) < 2:
            continue
        canonical = sorted(members, key=lambda x: (-x[1], x[0].encode("utf-8")))[0][0]
        total = sum(n for _, n in members)
        for ty, n in members:
            exp[ty] = (canonical, n, total, len(members))
    got = {r.type: (r.canonical, r.event_count, r.group_count, r.n_variants) for r in jobs.type_variants(spark, folder).collect()}
    same(got, exp)


def test_no_hash_exchange_carries_raw_messages(spark, data_root):
    import contextlib
    import io
    import re

    from eventtally.operators import counts
    from eventtally.sources.tables import read_event_messages

    messages = read_event_messages(spark, os.path.join(data_root, "sf0.001"))
    for limit in (counts.BROADCAST_ROW_LIMIT, -1):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            counts.EventCounts(messages, broadcast_row_limit=limit).by_bucket_and_type().explain(mode="formatted")
        plan = out.getvalue()
        sections = re.split(r"\n\(\d+\) ", plan)
        checked = 0
        for section in sections:
            if section.startswith("Exchange") and "RoundRobinPartitioning" not in section:
                inputs = re.search(r"Input \[\d+\]: \[(.*)\]", section)
                assert inputs and "value#" not in inputs.group(1), section[:300]
                checked += 1
        assert checked >= 1
