"""The jobs that SQL can state agree with their DuckDB statements."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from eventtally.plans import jobs, oracle

UTC = dt.timezone.utc
TABLES = ("event_messages", "flushes", "counter_cells", "counter_requests")
ORDERED = {"counter_scan", "counter_range_scan"}


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job", oracle.JOBS_WITH_SQL)
def test_job_matches_its_sql(spark, data_root, folder_name, job):
    folder = os.path.join(data_root, folder_name)
    names, expected = duck(folder, oracle.statement(job))
    df = getattr(jobs, job)(spark, folder)
    assert df.columns == names
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    if job in ORDERED:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected)
