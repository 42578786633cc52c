"""Memory growth per session identity on hand-built snapshots, against brute force.

Three listed snapshots and one unlisted one, with identities seen once, a
reused session id with a new login time, memory that shrinks, two
different rows of one identity in one snapshot, and a system session.  All
rows are made up for the test.
"""

import datetime as dt

import pytest

from sessionscope import Telemetry
from sessionscope.functions import PAGES_PER_GB
from sessionscope.plans import history
from tables import session, ts, write_tables

A = "a"
SNAPS = [ts("2024-01-01 10:00:00"), ts("2024-01-01 10:10:00"), ts("2024-01-01 10:20:00")]
UNLISTED = ts("2024-01-01 10:30:00")
L1, L2 = ts("2024-01-01 09:00:00"), ts("2024-01-01 10:05:00")

# snapshot, session id, login time, login, pages, user
ROWS = [
    (SNAPS[0], 51, L1, "Alice", 100, True),
    (SNAPS[1], 51, L1, "alice ", 300, True),
    (SNAPS[2], 51, L1, "ALICE", 250, True),  # last below peak, still above first
    (SNAPS[0], 52, L1, "bob", 500, True),
    (SNAPS[2], 52, L1, "bob", 400, True),  # shrank
    (SNAPS[1], 52, L2, "carol", 10, True),  # reused id, new identity, seen once
    (SNAPS[0], 53, L1, "dave", 50, True),
    (SNAPS[0], 53, L1, "dave", 70, True),  # two rows of one identity in one snapshot
    (SNAPS[1], 53, L1, "dave", 60, True),
    (SNAPS[2], 53, L1, "dave", 80, True),
    (UNLISTED, 53, L1, "dave", 9000, True),  # snapshot not in the manifest
    (SNAPS[0], 2, L1, "sys", 1, False),
    (SNAPS[2], 2, L1, "sys", 900, False),
]


@pytest.fixture(scope="module")
def t(spark, tmp_path_factory):
    rows = {
        "snapshots": [dict(instance_id=A, snapshot_ts=s, collector_session_id=None, major_version=15, landed_at=s)
                      for s in SNAPS],
        "sessions": [session(A, s, sid, login, user=user, login_time=lt, pages=pages)
                     for s, sid, lt, login, pages, user in ROWS],
    }
    rows["sessions"].append(rows["sessions"][0])  # re-delivered row
    return Telemetry(spark, write_tables(spark, str(tmp_path_factory.mktemp("history")), rows))


def brute_growth():
    by_identity = {}
    for s, sid, lt, login, pages, user in ROWS:
        if user and s in SNAPS:
            by_identity.setdefault((sid, lt), []).append((s, pages, login))
    out = {}
    for key, seen in by_identity.items():
        first_ts, last_ts = min(r[0] for r in seen), max(r[0] for r in seen)
        first = min(p for s, p, _ in seen if s == first_ts)
        last = max(p for s, p, _ in seen if s == last_ts)
        name = max(n for s, _, n in seen if s == last_ts).rstrip().lower()
        if len({r[0] for r in seen}) >= 2 and last > first:
            out[key] = (name, first_ts, last_ts, len({r[0] for r in seen}),
                        first / PAGES_PER_GB, last / PAGES_PER_GB, max(p for _, p, _ in seen) / PAGES_PER_GB,
                        (last - first) / PAGES_PER_GB)
    return out


def test_memory_growth_matches_brute_force(t):
    got = {
        (r.session_id, r.login_time): (r.login_name, r.first_seen, r.last_seen, r.snapshots, r.first_memory_gb,
                                       r.last_memory_gb, r.peak_memory_gb, r.growth_gb)
        for r in history.session_memory_growth(t).collect()
    }
    expected = brute_growth()
    assert got == expected
    assert set(expected) == {(51, L1), (53, L1)}
    assert expected[(53, L1)][4] == 50 / PAGES_PER_GB  # the smaller row of the first snapshot
