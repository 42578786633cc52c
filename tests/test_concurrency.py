"""Counts along time, matching by time and blocking cycles, against plain versions on random rows."""

import datetime as dt
import random

from sessionscope import Telemetry, jobs
from sessionscope.operators.cycles import cycles_of
from sessionscope.operators.intervals import peak_by_hour, with_latest
from tables import request, session, ts, write_tables

NOON = ts("2026-03-01 12:00:00")
HOUR = dt.timedelta(hours=1)


def test_peaks_equal_counting_at_every_moment(spark):
    rng = random.Random(4)
    at = lambda: NOON + dt.timedelta(minutes=30 * rng.randrange(40))
    rows = [("ab"[i % 3 == 0], *sorted((at(), at()))) for i in range(60)] + [("c", NOON, NOON), ("c", NOON + 5 * HOUR, NOON + 9 * HOUR)]
    want = {}
    for name in "abc":
        spans = [(start, end) for who, start, end in rows if who == name]
        for i in range(24):
            hour = NOON + i * HOUR
            moments = [hour] + [start for start, _ in spans if hour <= start < hour + HOUR]
            counts = [(-sum(start <= m <= end for start, end in spans), m) for m in moments]
            total = sum(start < hour + HOUR and end >= hour for start, end in spans)
            if total:
                want[name, hour] = (-min(counts)[0], min(counts)[1], total)
    found = peak_by_hour(spark.createDataFrame(rows, "who string, s timestamp_ntz, e timestamp_ntz"), "who", "s", "e").collect()
    assert {(r.who, r.hour): (r.peak, r.peak_ts, r.total) for r in found} == want
    assert len(found) == len(want)


def test_latest_state_equals_looking_at_all(spark):
    rng = random.Random(9)
    at = lambda: NOON + dt.timedelta(hours=6 * rng.randrange(60))
    states = [(rng.choice("ab"), at()) for _ in range(25)]
    rows = [(i, rng.choice("abc"), at()) for i in range(200)]
    found = with_latest(spark.createDataFrame(rows, "i int, who string, at timestamp_ntz"), spark.createDataFrame(states, "who string, seen timestamp_ntz"), "who", "at", "seen")
    want = {(i, who, t, max((s for w, s in states if w == who and s <= t), default=None)) for i, who, t in rows}
    assert {tuple(r) for r in found.collect()} == want


def test_readings_without_an_earlier_snapshot_have_no_state(spark, scratch):
    snaps = [dict(instance_id="a", snapshot_ts=NOON, collector_session_id=None, major_version=15, landed_at=NOON + 50 * HOUR)]
    reading = lambda instance, when: dict(instance_id=instance, sample_ts=when, session_key=1, request_id=0, start_time=NOON, login_name="x", command="SELECT", cpu_time=1)
    samples = [reading("a", NOON - HOUR), reading("a", NOON), reading("a", NOON + 40 * HOUR), reading("a", NOON), reading("b", NOON)]
    rows = {"snapshots": snaps, "request_samples": samples, "sessions": [session("a", NOON, 60, "x")], "requests": [request("a", NOON, 60, start=NOON)]}
    found = jobs.readings_with_server_state(spark, write_tables(spark, scratch, rows)).collect()
    assert sorted((r.instance_id, r.sample_ts, r.age_seconds, r.active_requests, r.blocked_sessions, r.connections) for r in found) == [
        ("a", NOON - HOUR, None, None, None, None), ("a", NOON, 0, 1, 0, 0), ("a", NOON + 40 * HOUR, 144000, 1, 0, 0), ("b", NOON, None, None, None, None),
    ]


def plain_cycles(links):
    """Nodes that reach each other, from the reach of every node."""
    reach = {}
    for root in links:
        found, front = set(), [root]
        while front:
            new = set(links.get(front.pop(), ())) - found
            found |= new
            front += new
        reach[root] = found
    return {tuple(sorted(b for b in reach if b in reach[a] and a in reach[b])) for a in reach if any(a in reach[b] and b in reach[a] for b in reach if b != a)}


def test_cycles_equal_mutual_reach():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randrange(2, 12)
        links = {}
        for _ in range(rng.randrange(1, 2 * n)):
            a, b = rng.sample(range(n), 2)
            links.setdefault(a, []).append(b)
        found = cycles_of(links)
        assert len(found) == len(set(map(tuple, found)))
        assert set(map(tuple, found)) == plain_cycles(links)
    ring = {i: [(i + 1) % 50_000] for i in range(50_000)}
    assert cycles_of(ring) == [list(range(50_000))]


def test_cycles_with_logins_and_held_up_sessions(spark, scratch):
    # 51 and 52 wait for each other, 53 and 54 too; 55 waits for 51, 56 for 55 and for 54; 57 waits for 58, which runs.
    waits = [(51, 52), (52, 51), (53, 54), (54, 53), (55, 51), (56, 55), (56, 54), (57, 58), (58, 0), (52, 52), (59, None)]
    later = NOON + HOUR
    rows = {
        "snapshots": [dict(instance_id="a", snapshot_ts=s, collector_session_id=None, major_version=15, landed_at=s) for s in (NOON, later)],
        "sessions": [session("a", NOON, 51, "Zoë"), session("a", NOON, 52, "bob "), session("a", NOON, 53, "Bob")],
        "requests": [request("a", NOON, a, i, NOON, blocker=b) for i, (a, b) in enumerate(waits)] * 2
        + [request("a", later, 57, start=NOON, blocker=58), request("b", NOON, 1, blocker=2), request("b", NOON, 2, blocker=1)],
    }
    found = jobs.blocking_cycles(spark, write_tables(spark, scratch, rows)).orderBy("first_session_id").collect()
    assert [tuple(r)[2:] for r in found] == [(51, [51, 52], ["bob", "zoë"], 2), (53, [53, 54], ["bob"], 1)]
    assert Telemetry(spark, scratch).snapshots().count() == 2
