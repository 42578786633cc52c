"""The reports on one small hand-written snapshot, covering the argument matrix."""

import pytest

from sessionscope import Telemetry, activity
from tables import request, session, ts, write_tables

SNAP = ts("2024-01-01 12:00:00.100")
A = "a"


def _rows():
    day = "2024-01-01 "
    people = [
        # id, login, program, status, user, login time, pages, connections, transactions, request start, cpu
        (1, "system", None, "running", False, "00:00:00", 0, 0, 0, "00:00:00", 5),
        (50, "monitor", "collector", "running", True, "11:00:00", 2, 1, 0, "11:59:59.900", 1),
        (51, "alice", "app", "running", True, "01:00:00", 4, 2, 1, "02:00:00", 100),
        (52, "bob", "etl", "running", True, "02:30:00", 4, 1, 0, "03:00:00", 900),
        (53, "alice", "app", "sleeping", True, "09:54:53", 131072, 1, 2, None, None),
        (54, "carol", None, "sleeping", True, "11:54:00", 2, 1, 0, None, None),
    ]
    rows = {"snapshots": [dict(instance_id=A, snapshot_ts=SNAP, collector_session_id=50, major_version=15,
                               landed_at=SNAP)],
            "sessions": [], "requests": [], "connections": [], "session_transactions": []}
    conn_id = tx_id = 0
    for sid, login, program, status, user, lt, pages, conns, txs, start, cpu in people:
        login_time = ts(day + lt)
        rows["sessions"].append(session(A, SNAP, sid, login, program, status, user, login_time, pages))
        for _ in range(conns):
            conn_id += 1
            rows["connections"].append(dict(instance_id=A, snapshot_ts=SNAP, connection_id=conn_id,
                                            session_id=sid, connect_time=login_time))
        for _ in range(txs):
            tx_id += 1
            rows["session_transactions"].append(dict(instance_id=A, snapshot_ts=SNAP, session_id=sid,
                                                     transaction_id=tx_id))
        if start is not None:
            rows["requests"].append(request(A, SNAP, sid, start=ts(day + start), cpu=cpu))
    return rows


@pytest.fixture(scope="module")
def t(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    return Telemetry(spark, write_tables(spark, folder, _rows()))


def ids(df, col="session_id", order=None):
    rows = df.collect()
    if order:
        rows = sorted(rows, key=lambda r: r[order])
    return [r[col] for r in rows]


def test_active_default_keeps_users_except_collector(t):
    assert sorted(ids(activity(t))) == [51, 52]


def test_active_by_cpu(t):
    assert ids(activity(t, order_by="cpu"), order="cpu_rank") == [52, 51]


def test_active_by_duration_uses_seconds_and_compat_uses_text(t):
    assert ids(activity(t, order_by="DURATION"), order="duration_rank") == [51, 52]
    assert ids(activity(t, order_by="DURATION", compat=True), order="duration_rank") == [52, 51]


def test_active_filter_reveals_system_and_collector_sessions(t):
    assert ids(activity(t, filter="1")) == [1]
    rows = activity(t, filter="50").collect()
    assert [r.session_id for r in rows] == [50]
    assert rows[0].running_time == "0 hour(s), 0min, 1 sec"


def test_active_login_filter_ignores_case_and_trailing_spaces(t):
    assert ids(activity(t, filter="ALICE ")) == [51]
    assert ids(activity(t, filter=" alice")) == []


def test_idle_ignores_filter_and_order(t):
    for kwargs in ({}, {"filter": "52"}, {"order_by": "CPU"}):
        rows = activity(t, info="idle", **kwargs).collect()
        assert [r.session_id for r in rows] == [53]
        assert rows[0].memory_usage_gb == 1.0
        assert rows[0].running_time == "2 hour(s), 5min, 7 sec"


def _counts(df):
    return sorted((r.login_name, r.program_name, r.connections_count, r.count_rank) for r in df.collect())


def test_connection_counts(t):
    expected = [("alice", "app", 3, 1), ("bob", "etl", 1, 2), ("carol", None, 1, 3)]
    assert _counts(activity(t, info="COUNT")) == expected
    assert _counts(activity(t, info="COUNT", filter="51")) == expected
    assert _counts(activity(t, info="COUNT", filter="alice")) == [("alice", "app", 3, 1)]


def test_sleeping_by_duration_and_compat(t):
    rows = sorted(activity(t, info="SLEEPING", order_by="DURATION").collect(), key=lambda r: r.duration_rank)
    assert [(r.session_id, r.running_time) for r in rows] == [
        (53, "2 hour(s), 5min, 7 sec"),
        (54, "0 hour(s), 6min, 0 sec"),
    ]
    rows = sorted(
        activity(t, info="SLEEPING", order_by="DURATION", compat=True).collect(), key=lambda r: r.duration_rank
    )
    assert [(r.session_id, r.running_time) for r in rows] == [(54, "6min, 0 sec "), (53, "5min, 7 sec ")]


@pytest.mark.parametrize("kwargs", [{"info": "ACTIVE"}, {"order_by": "IO"}, {"info": "IDLE", "order_by": "x"}])
def test_invalid_arguments_fail_before_any_job(t, kwargs):
    with pytest.raises(ValueError):
        activity(t, **kwargs)
