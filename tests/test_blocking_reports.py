"""Wait time per head blocker and idle head blockers on one hand-built snapshot.

The snapshot holds the awkward cases: a session blocked through two
requests by different sessions, NULL, 0 and self blockers, a two-session
cycle and a session leading into it, a start time after the snapshot, a
head with no session row, a re-delivered request, and heads that are idle
in a transaction, busy, or system sessions.  All rows are made up for the
test.
"""

import datetime as dt

import pytest

from sessionscope import Telemetry
from sessionscope.plans import history
from tables import request, session, ts, write_tables

SNAP = ts("2024-01-01 12:00:00")
A = "a"


def at(clock: str) -> dt.datetime:
    return ts("2024-01-01 " + clock)


# session id, request id, start, blocker
REQUESTS = [
    (60, 0, "11:59:00", 61),
    (60, 1, "11:58:00", 61),
    (61, 0, "11:55:00", 62),
    (62, 0, "11:00:00", 0),
    (63, 0, "12:00:05", 62),  # starts after the snapshot: clock skew
    (64, 0, "11:59:00", None),
    (65, 0, "11:59:00", 65),
    (66, 0, "11:59:30", 90),
    (66, 1, "11:59:50", 62),
    (70, 0, "11:50:00", 71),
    (71, 0, "11:50:00", 70),
    (72, 0, "11:50:00", 70),
    (80, 0, "11:59:59", 81),
    (67, 0, "11:40:00", 91),
    (68, 0, "11:30:00", 92),
]


@pytest.fixture(scope="module")
def t(spark, tmp_path_factory):
    rows = {
        "snapshots": [dict(instance_id=A, snapshot_ts=SNAP, collector_session_id=None, major_version=15,
                           landed_at=SNAP)],
        "requests": [request(A, SNAP, sid, rid, at(start), blocker=blocker) for sid, rid, start, blocker in REQUESTS],
        "sessions": [],
        "session_transactions": [],
    }
    rows["requests"].append(rows["requests"][0])  # re-delivered row
    for sid in [60, 61, 63, 64, 65, 66, 67, 68, 70, 71, 72, 80, 90]:
        rows["sessions"].append(session(A, SNAP, sid, f"user{sid}", login_time=at("08:00:00")))
    rows["sessions"].append(session(A, SNAP, 62, "Boss ", login_time=at("09:00:00")))
    rows["sessions"].append(session(A, SNAP, 91, "idler", status="sleeping", login_time=at("10:00:00"), open_tx=1))
    rows["sessions"].append(session(A, SNAP, 92, "system", status="background", user=False, login_time=at("00:00:00")))
    for tx, sid in enumerate([62, 91, 92]):
        rows["session_transactions"].append(dict(instance_id=A, snapshot_ts=SNAP, session_id=sid, transaction_id=tx))
    folder = str(tmp_path_factory.mktemp("blocking"))
    return Telemetry(spark, write_tables(spark, folder, rows))


def brute_heads():
    """{session: (head, depth)} following each session's smallest blocker."""
    blockers = {}
    for sid, _, _, b in REQUESTS:
        if b is not None and b != 0 and b != sid:
            blockers[sid] = min(b, blockers.get(sid, b))
    heads = {}
    for sid in blockers:
        seen, cur, depth = {sid}, blockers[sid], 1
        while cur in blockers and cur not in seen:
            seen.add(cur)
            cur, depth = blockers[cur], depth + 1
        if cur not in blockers:
            heads[sid] = (cur, depth)
    return heads


def test_wait_time_per_head_matches_brute_force(t):
    heads = brute_heads()
    expected = {}
    for sid, _, start, b in REQUESTS:
        if sid in heads and b is not None and b != 0 and b != sid:
            wait = max(int((SNAP - at(start)).total_seconds()), 0)
            e = expected.setdefault(heads[sid][0], dict(sessions=set(), requests=0, total=0, max=0))
            e["sessions"].add(sid)
            e["requests"] += 1
            e["total"] += wait
            e["max"] = max(e["max"], wait)
    got = {r.head_session_id: r for r in history.blocking_duration_by_head(t).collect()}
    assert set(got) == set(expected) == {62, 81, 91, 92}
    for head, e in expected.items():
        r = got[head]
        assert (r.blocked_sessions, r.blocked_requests, r.total_running_seconds, r.max_running_seconds) == (
            len(e["sessions"]), e["requests"], e["total"], e["max"])
    # Session 66 follows its smaller blocker, 62, and both its waits count there.
    assert got[62].blocked_sessions == 4 and got[62].total_running_seconds == 520
    assert got[62].head_login_name == "Boss " and got[81].head_login_name is None


def test_only_idle_user_heads_are_idle_head_blockers(t):
    rows = history.idle_head_blockers(t).collect()
    assert [(r.head_session_id, r.login_name, r.blocked_sessions, r.max_depth) for r in rows] == [(91, "idler", 1, 1)]
    assert rows[0].seconds_since_login == 2 * 3600
