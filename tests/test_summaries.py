"""Answers for ranges of dates from stored daily summaries, against the telemetry itself."""

import datetime as dt
import os

import duckdb
import pytest

from sessionscope import Telemetry
from sessionscope.plans import summaries
from tables import request, session, ts, write_tables


def close_enough(answer, cpu, logins):
    """Whether an answer fits the exact request CPU times and distinct logins of its range."""
    assert answer.requests == len(cpu)
    assert abs(answer.distinct_logins - logins) <= 0.05 * logins
    for share, found in ((0.5, answer.p50_cpu_ms), (0.95, answer.p95_cpu_ms), (0.99, answer.p99_cpu_ms)):
        if not cpu:
            assert found is None
            continue
        assert found in cpu
        assert sum(v <= found for v in cpu) >= (share - 0.01) * len(cpu)
        assert sum(v >= found for v in cpu) >= (0.99 - share) * len(cpu)


def test_every_range_of_seven_dates(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    t = Telemetry(spark, folder)
    summaries.renew_summaries(t, t.snapshots(), scratch)
    con = duckdb.connect()
    for name in ("snapshots", "sessions", "requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT DISTINCT *, snapshot_ts::DATE AS day FROM '{folder}/{name}.parquet'")
    days = set(con.execute("SELECT DISTINCT instance_id, day FROM snapshots").fetchall())
    days |= {(None, day) for _, day in days}
    found = summaries.rolling(spark, scratch).collect()
    assert {(r.instance_id, r.last_date) for r in found} == days
    assert len(found) == len(days)
    listed = "(instance_id, snapshot_ts) IN (SELECT (instance_id, snapshot_ts) FROM snapshots) AND instance_id = coalesce(?, instance_id) AND day BETWEEN ? AND ?"
    for r in found:
        span = [r.instance_id, r.last_date - dt.timedelta(days=6), r.last_date]
        cpu = [row[0] for row in con.execute(f"SELECT cpu_time FROM requests WHERE {listed}", span).fetchall()]
        logins = con.execute(f"SELECT count(DISTINCT lower(rtrim(login_name))) FROM sessions WHERE is_user_process AND {listed}", span).fetchall()[0][0]
        close_enough(r, cpu, logins)


@pytest.mark.parametrize("late", [0, 1])
def test_late_snapshot_renews_its_own_date_only(spark, scratch, late):
    snaps = [ts("2026-03-01 10:00:00"), ts("2026-03-01 20:00:00"), ts("2026-03-03 10:00:00")]
    rows = {
        "snapshots": [dict(instance_id="a", snapshot_ts=s, collector_session_id=1, major_version=15, landed_at=s) for s in snaps],
        "sessions": [session("a", s, 60, f"login{i}") for i, s in enumerate(snaps)],
        "requests": [request("a", s, 60, start=s, cpu=10 * i) for i, s in enumerate(snaps[:2])],
    }
    t = Telemetry(spark, write_tables(spark, f"{scratch}/raw", rows))
    first = t.snapshots().where(f"hour(snapshot_ts) <> {(10, 20)[late]} or dayofmonth(snapshot_ts) = 3")
    summaries.renew_summaries(t.with_manifest(first), first, f"{scratch}/s")
    summaries.renew_summaries(t, t.snapshots().where(f"hour(snapshot_ts) = {(10, 20)[late]} and dayofmonth(snapshot_ts) = 1"), f"{scratch}/s")
    ask = lambda a, b: {tuple(r) for r in summaries.between(spark, f"{scratch}/s", dt.date(2026, 3, a), dt.date(2026, 3, b)).collect()}
    assert ask(1, 3) == {(who, dt.date(2026, 3, 3), 2, 3, 0, 10, 10) for who in ("a", None)}
    assert ask(2, 9) == {(who, dt.date(2026, 3, 9), 0, 1, None, None, None) for who in ("a", None)}
    assert ask(4, 9) == set()
    runs = os.listdir(f"{scratch}/s/rows")
    assert sorted(sum(name.startswith("snapshot_date") for name in os.listdir(f"{scratch}/s/rows/{run}")) for run in runs) == [1, 2]
