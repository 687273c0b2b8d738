"""A row-at-a-time model of the jobs, in plain Python, for checking them.

Every rule is applied directly to each row with the standard library: JSON
with ``json.JSONDecoder``, times with ``datetime``. It is slow and only meant
for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

JSON_WS = re.compile(r"[ \t\n\r]*")
ISO_RE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?", re.ASCII)
LEGACY_RE = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,9})", re.ASCII)
UTC_STAMP_RE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z", re.ASCII)
BUCKET_RE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:00\.000", re.ASCII)
COUNT_RE = re.compile(r"[0-9]{1,18}", re.ASCII)


class _NumberText(str):
    pass


def _reject(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_constant=_reject, parse_int=_NumberText, parse_float=_NumberText)


def decode(value):
    """(is_object, id, timestamp_text, type)."""
    if value is None:
        return False, None, None, None
    s = value[JSON_WS.match(value).end():]
    try:
        obj, _ = _DECODER.raw_decode(s)
    except ValueError:
        return False, None, None, None
    if not isinstance(obj, dict):
        return False, None, None, None

    def field(k):
        v = obj.get(k)
        if isinstance(v, _NumberText):
            return str(v)
        if isinstance(v, str):
            return v
        return None

    return True, field("id"), field("timestamp"), field("type")


def iso_time(text):
    if text is None or not ISO_RE.fullmatch(text):
        return None
    try:
        y, mo, d = int(text[0:4]), int(text[5:7]), int(text[8:10])
        h, mi, s = int(text[11:13]), int(text[14:16]), int(text[17:19])
        frac = text[20:] if len(text) > 19 else ""
        micros = int((frac + "000000")[:6]) if frac else 0
        return dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None


def legacy_time(text):
    if text is None:
        return None
    m = LEGACY_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, f = (int(g) for g in m.groups())
    months = y * 12 + (mo - 1)
    try:
        base = dt.datetime(months // 12, months % 12 + 1, 1)
        return base + dt.timedelta(days=d - 1, hours=h, minutes=mi, seconds=s, milliseconds=f)
    except (ValueError, OverflowError):
        return None


def bucket_text(t, width_seconds=60):
    if t is None:
        return None
    epoch = dt.datetime(1970, 1, 1)
    micros = (t - epoch) // dt.timedelta(microseconds=1)
    width = width_seconds * 1_000_000
    f = epoch + dt.timedelta(microseconds=micros - micros % width)
    return f"{f.year:04d}-{f.month:02d}-{f.day:02d}T{f.hour:02d}:{f.minute:02d}:{f.second:02d}.000"


def utc_stamp(ts):
    ts = ts.astimezone(dt.timezone.utc)
    return f"{ts.year:04d}-{ts.month:02d}-{ts.day:02d}T{ts.hour:02d}:{ts.minute:02d}:{ts.second:02d}.{ts.microsecond // 1000:03d}Z"


def parse_utc_stamp(text):
    if text is None or not UTC_STAMP_RE.fullmatch(text):
        return None
    try:
        return dt.datetime(
            int(text[0:4]), int(text[5:7]), int(text[8:10]), int(text[11:13]), int(text[14:16]), int(text[17:19]),
            int(text[20:23]) * 1000, tzinfo=dt.timezone.utc,
        )
    except ValueError:
        return None


def bucket_ok(text):
    if not BUCKET_RE.fullmatch(text):
        return False
    try:
        dt.datetime(int(text[0:4]), int(text[5:7]), int(text[8:10]), int(text[11:13]), int(text[14:16]))
        return True
    except ValueError:
        return False


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


class Model:
    """All rules over one folder of tables."""

    def __init__(self, folder):
        self.messages = read_rows(folder, "event_messages")
        self.flushes = read_rows(folder, "flushes")
        self.cells = read_rows(folder, "counter_cells")
        first = {}
        for r in self.messages:
            b = r["batch_id"]
            first[b] = min(first.get(b, r["attempt"]), r["attempt"])
        self.first_attempt = first
        self.effective = [r for r in self.messages if r["attempt"] == first[r["batch_id"]]]
        self._decoded = {}

    def decoded(self, r):
        v = r["value"]
        if v not in self._decoded:
            self._decoded[v] = decode(v)
        return self._decoded[v]

    def event(self, r, mode="iso"):
        """(valid, id, type, time) of a message row."""
        _, i, ts, ty = self.decoded(r)
        t = iso_time(ts) if mode == "iso" else legacy_time(ts)
        return (i is not None and ty is not None and t is not None), i, ty, t

    def bucket_events(self, mode="iso", width=60):
        out = []
        for r in self.effective:
            ok, _, ty, t = self.event(r, mode)
            if ok:
                out.append((bucket_text(t, width), ty, r))
        return out

    def count_by_type(self, mode="iso", width=60):
        return Counter((b, ty) for b, ty, _ in self.bucket_events(mode, width))

    def per_message(self):
        """Each message's copy with the smallest (attempt, batch_id)."""
        seen = {}
        for r in self.messages:
            cur = seen.get(r["message_id"])
            if cur is None or (r["attempt"], r["batch_id"]) < (cur["attempt"], cur["batch_id"]):
                seen[r["message_id"]] = r
        return seen

    def reason(self, r):
        is_obj, i, ts, ty = self.decoded(r)
        if r["value"] is None or not is_obj:
            return "not_json"
        if i is None:
            return "no_id"
        if ty is None:
            return "no_type"
        if ts is None:
            return "no_timestamp"
        if iso_time(ts) is None:
            return "bad_timestamp"
        return None

    def clocks(self):
        c = {}
        for f in self.flushes:
            b = f["batch_id"]
            c[b] = min(c.get(b, f["flush_ts"]), f["flush_ts"])
        return c

    def batch_increments(self, mode="iso"):
        inc = Counter()
        for b, ty, r in self.bucket_events(mode):
            inc[(r["batch_id"], b, ty)] += 1
        return inc

    def stored_counters(self):
        """row_key -> (bucket, type, count, created, updated), and row_key -> reason."""
        newest = defaultdict(dict)
        for c in self.cells:
            if c["family"] != "cf1" or c["qualifier"] not in ("EventType", "CreatedAt", "UpdatedAt", "Count"):
                continue
            cur = newest[c["row_key"]].get(c["qualifier"])
            if cur is None or c["version_ts"] > cur[0]:
                newest[c["row_key"]][c["qualifier"]] = (c["version_ts"], c["value"].decode("utf-8", "replace"))
        good, bad = {}, {}
        for key, q in newest.items():
            text = {k: v[1] for k, v in q.items()}
            count = text.get("Count")
            created = parse_utc_stamp(text.get("CreatedAt"))
            updated = parse_utc_stamp(text.get("UpdatedAt"))
            if not (len(key) >= 24 and key[23] == ":" and bucket_ok(key[:23])):
                bad[key] = "bad_key"
            elif count is None:
                bad[key] = "no_count"
            elif not COUNT_RE.fullmatch(count):
                bad[key] = "bad_count"
            elif created is None:
                bad[key] = "bad_created_at"
            elif updated is None:
                bad[key] = "bad_updated_at"
            else:
                good[key] = (key[:23], key[24:], int(count), created, updated)
        return good, bad

    def counter_table(self, mode="iso", clock_limit=None, with_stored=True):
        stored, _ = self.stored_counters() if with_stored else ({}, {})
        clocks = self.clocks()
        adds = defaultdict(lambda: [0, None, None])
        for (batch, b, ty), n in self.batch_increments(mode).items():
            clock = clocks.get(batch)
            if clock_limit is not None and (clock is None or clock > clock_limit):
                continue
            a = adds[f"{b}:{ty}"]
            a[0] += n
            if clock is not None:
                a[1] = clock if a[1] is None else min(a[1], clock)
                a[2] = clock if a[2] is None else max(a[2], clock)
        out = {}
        for key in set(stored) | set(adds):
            s = stored.get(key)
            a = adds.get(key, [0, None, None])
            bucket, ty = (s[0], s[1]) if s else (key[:23], key[24:])
            count = (s[2] if s else 0) + a[0]
            created = s[3] if s else a[1]
            updated = a[2] if a[2] is not None else (s[4] if s else None)
            out[key] = (bucket, ty, count, created, updated)
        return out
