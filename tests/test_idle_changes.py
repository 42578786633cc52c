"""Changes of idle transactions stay right whatever the order in which snapshots land."""

import datetime as dt

import pytest

from sessionscope.sources import SCHEMAS
from sessionscope.streaming.idle_changes import read_idle_changes, track_idle_changes
from tables import request, session, ts, write_tables

SNAPS = [ts(f"2026-03-01 1{i}:00:00") for i in range(4)]
LOGIN = ts("2026-03-01 00:00:00")
IDLE = {60: [0, 1, 3], 61: [2], 62: [0, 1, 2, 3]}  # in which snapshots each session is idle; it is busy in the others


def rows():
    out = {"snapshots": [dict(instance_id="a", snapshot_ts=s, collector_session_id=1, major_version=15, landed_at=s) for s in SNAPS]}
    every = [(i, s, sid) for i, s in enumerate(SNAPS) for sid in IDLE]
    out["sessions"] = [session("a", s, sid, f"u{sid}", login_time=LOGIN) for _, s, sid in every]
    out["session_transactions"] = [dict(instance_id="a", snapshot_ts=s, session_id=sid, transaction_id=100 * i + sid) for i, s, sid in every]
    out["requests"] = [request("a", s, sid, start=s) for i, s, sid in every if i not in IDLE[sid]]
    return out


WANT = {
    (60, 0, "began", None), (60, 2, "ended", 7200), (60, 3, "began", None),
    (61, 2, "began", None), (61, 3, "ended", 3600), (62, 0, "began", None),
}


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2]])
def test_landing_order_and_restarts_do_not_matter(spark, scratch, order):
    data = rows()
    root = write_tables(spark, f"{scratch}/raw", data)
    for step in (order[:2], order[2:], []):
        for i in step:
            row = data["snapshots"][i]
            one = spark.createDataFrame([tuple(row[f] for f in SCHEMAS["snapshots"].fieldNames())], SCHEMAS["snapshots"])
            one.coalesce(1).write.parquet(f"{scratch}/manifest/{dt.datetime.now().timestamp()}-{i}")
        track_idle_changes(spark, root, f"{scratch}/out", f"{scratch}/checkpoint", manifest_path=f"{scratch}/manifest/*/*.parquet")
    found = read_idle_changes(spark, f"{scratch}/out").collect()
    assert sorted((r.session_id, SNAPS.index(r.snapshot_ts), r.change, r.held_seconds or 0) for r in found) == sorted((a, b, c, d or 0) for a, b, c, d in WANT)
    assert {r.login_name for r in found} == {"u60", "u61", "u62"}
