"""CPU by hour, unusual load and tables in SQL batches, on rows worked out by hand."""

import pytest
from pyspark.sql import functions as F

from sessionscope import jobs
from sessionscope.plans.usage import table_accesses
from tables import request, session, ts, write_tables


def at(text):
    return ts(f"2026-03-01 {text}")


def test_cpu_is_spread_over_the_hours_between_readings(spark, scratch):
    def reading(when, cpu, start="09:30:00", login="App ", key=1):
        return dict(instance_id="a", sample_ts=at(when), session_key=key, request_id=0, start_time=at(start), login_name=login, command="SELECT", cpu_time=cpu)

    rows = [
        reading("10:00:00", 60), reading("10:00:00", 60),  # delivered twice; ends on the full hour
        reading("12:00:00", 180), reading("12:30:00", 170),  # two whole hours, then a counter that fell
        reading("10:00:00", 7, start="10:00:00", login="APP", key=2),  # a moment on the full hour
        reading("11:15:00", 9, start="11:20:00", login="other", key=3),  # starts after its reading
    ]
    found = jobs.hourly_cpu_by_login(spark, write_tables(spark, scratch, {"request_samples": rows})).collect()
    assert sorted((r.login_name, r.hour, r.cpu_used_ms, r.requests) for r in found) == [
        ("app", at("09:00:00"), 60, 1), ("app", at("10:00:00"), 67, 2), ("app", at("11:00:00"), 60, 1), ("app", at("12:00:00"), -10, 1),
        ("other", at("11:00:00"), 9, 1),
    ]


def test_load_now_against_earlier_snapshots(spark, scratch):
    times = [at(f"0{h}:00:00") for h in (1, 2, 3)]
    snaps = [dict(instance_id="a", snapshot_ts=t, collector_session_id=None, major_version=15, landed_at=t) for t in times]
    snaps.append({**snaps[0], "instance_id": "b"})
    sessions = [session("a", times[0], 51, "old"), session("a", times[2], 51, "New "), session("a", times[2], 52, "new"), session("b", times[0], 51, "old")]
    requests = [request(s["instance_id"], s["snapshot_ts"], s["session_id"], start=times[0]) for s in sessions]
    folder = write_tables(spark, scratch, {"snapshots": snaps, "sessions": sessions, "requests": requests})
    found = jobs.unusual_load_now(spark, folder).where("dimension in ('login_name', 'wait_type')").collect()
    assert {tuple(r) for r in found} == {
        ("a", "login_name", "old", 0, 0.5, -0.5), ("a", "login_name", "new", 2, 0.0, 2.0), ("a", "wait_type", None, 2, 0.5, 1.5),
        ("b", "login_name", "old", 1, None, None), ("b", "wait_type", None, 1, None, None),
    }


@pytest.mark.parametrize(
    "batch, reads, writes",
    [
        ("SELECT * FROM [Sales].[Order Lines] l JOIN dbo . price p ON 1=1", {"sales.orderlines", "dbo.price"}, set()),
        ("INSERT INTO stage.a (x) SELECT x FROM b; TRUNCATE TABLE c", {"b"}, {"stage.a", "c"}),
        ("delete top (5) from t where x in (select x from u)", {"u"}, {"t"}),
        ("UPDATE t SET a = 'from z' -- join y\n FROM s /* from\n q */", {"s"}, {"t"}),
        ("with x (n) as (select 1 from a), y as (select * from x) select * into out_1 from y join b on 1=1", {"a", "b"}, {"out_1"}),
        ("SELECT * FROM dbo.fn(1) JOIN #tmp ON 1=1 JOIN @v ON 1=1; UPDATE STATISTICS t; FETCH c INTO @from", set(), set()),
        ("merge t using s on 1=1 when matched then update set a=1 when not matched then insert (a) values (1);", set(), {"t"}),
        ("", set(), set()),
        ("SELECT '" + "x''" * 100_000 + "' FROM t" + " " * 100_000, {"t"}, set()),
    ],
)
def test_tables_of_a_batch(spark, batch, reads, writes):
    found = spark.createDataFrame([(batch,)], "b string").select(F.inline(table_accesses("b"))).collect()
    assert sorted(map(tuple, found)) == sorted([(t, "read") for t in reads] + [(t, "write") for t in writes])


def test_requests_seen_twice_count_once_for_their_tables(spark, scratch):
    times = [at("01:00:00"), at("02:00:00")]
    snaps = [dict(instance_id="a", snapshot_ts=t, collector_session_id=None, major_version=15, landed_at=t) for t in times]
    requests = [request("a", t, 51, start=times[0], cpu=cpu, sql_handle=b"x") for t, cpu in zip(times, (5, 9))]
    requests += [request("a", times[0], 52, start=times[0], cpu=4, sql_handle=b"y"), request("a", times[0], 53, start=times[0], cpu=4)]
    texts = [dict(instance_id="a", sql_handle=h, text=text) for h, text in ((b"x", "SELECT 1 FROM t"), (b"y", "UPDATE t SET a = (SELECT 1 FROM T)"), (b"z", None))]
    found = jobs.table_load(spark, write_tables(spark, scratch, {"snapshots": snaps, "requests": requests, "sql_texts": texts})).collect()
    assert sorted(map(tuple, found)) == [("a", 5, "t", "read", 2, 2, 13), ("a", 5, "t", "write", 1, 1, 4)]
