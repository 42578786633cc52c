"""Streams equal batch reports across restarts and late snapshots; storage jobs rerun cleanly."""

import datetime as dt
import os

import pytest

from compare import normalised_rows
from sessionscope import Telemetry, connection_counts, jobs
from sessionscope.sources import SCHEMAS
from sessionscope.streaming.snapshot_stream import read_stream_output, stream_report
from tables import request, session, ts, write_tables

A = "a"
SNAPS = [ts("2024-01-01 10:00:00"), ts("2024-01-01 11:00:00"), ts("2024-01-01 12:00:00")]


def _telemetry_rows():
    rows = {"sessions": [], "connections": [], "snapshots": []}
    cid = 0
    for k, snap in enumerate(SNAPS):
        rows["snapshots"].append(dict(instance_id=A, snapshot_ts=snap, collector_session_id=51, major_version=15,
                                      landed_at=snap))
        for sid, login in [(51, "mon"), (60, "alice"), (61, "ALICE "), (62, "bob"), (63 + k, "carol")]:
            rows["sessions"].append(session(A, snap, sid, login, "app", login_time=SNAPS[0]))
            # Re-delivered session rows must not change any count.
            if sid == 60:
                rows["sessions"].append(session(A, snap, sid, login, "app", login_time=SNAPS[0]))
            for _ in range(1 + (sid == 62)):
                cid += 1
                rows["connections"].append(dict(instance_id=A, snapshot_ts=snap, connection_id=cid, session_id=sid,
                                                connect_time=SNAPS[0]))
    return rows


def _land(spark, folder, name, snap_rows):
    spark.createDataFrame([tuple(r[f.name] for f in SCHEMAS["snapshots"].fields) for r in snap_rows],
                          SCHEMAS["snapshots"]).coalesce(1).write.parquet(f"{folder}/manifest/{name}")


def test_stream_equals_batch_across_restart_and_late_snapshot(spark, scratch):
    rows = _telemetry_rows()
    root = write_tables(spark, scratch, rows)
    manifest_rows = rows["snapshots"]
    out, ckpt, source = f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/manifest"

    def run():
        stream_report(spark, root, connection_counts, out, ckpt, manifest_path=f"{source}/*/*.parquet")

    _land(spark, scratch, "f1", [manifest_rows[1]])
    run()
    _land(spark, scratch, "f2", [manifest_rows[2]])
    run()
    run()  # a restart with nothing new adds nothing
    _land(spark, scratch, "f3", [manifest_rows[0]])  # the oldest snapshot lands last
    run()
    streamed = read_stream_output(spark, out)
    assert sorted(r.batch_id for r in spark.read.parquet(out).select("batch_id").distinct().collect()) == [0, 1, 2]
    batch = connection_counts(Telemetry(spark, root))
    assert normalised_rows(streamed.select(*batch.columns).collect()) == normalised_rows(batch.collect())


def test_a_backlog_is_one_batch_however_many_files_it_has(spark, scratch):
    rows = _telemetry_rows()
    root = write_tables(spark, scratch, rows)
    for i, row in enumerate(rows["snapshots"]):
        _land(spark, scratch, f"f{i}", [row])
    batch = connection_counts(Telemetry(spark, root))
    for name, options, batches in [("all", {}, 1), ("limited", {"files_per_batch": 1}, 3)]:
        out = f"{scratch}/{name}"
        stream_report(spark, root, connection_counts, out, f"{out}-checkpoint", manifest_path=f"{scratch}/manifest/*/*.parquet", **options)
        assert spark.read.parquet(out).select("batch_id").distinct().count() == batches
        assert normalised_rows(read_stream_output(spark, out).select(*batch.columns).collect()) == normalised_rows(batch.collect())


@pytest.mark.parametrize("report", ["active_requests", "connection_counts"])
def test_streamed_report_over_a_manifest_of_many_files(spark, scratch, report):
    rows = _telemetry_rows()
    rows["requests"] = [request(A, snap, 60, start=snap) for snap in SNAPS]
    root = write_tables(spark, scratch, rows)
    Telemetry(spark, root).raw("snapshots").repartitionByRange(3, "snapshot_ts").write.parquet(f"{scratch}/many/snapshots.parquet")
    for name in SCHEMAS.keys() - {"snapshots"}:
        Telemetry(spark, root).raw(name).write.parquet(f"{scratch}/many/{name}.parquet")
    streamed = getattr(jobs, f"stream_{report}")(spark, f"{scratch}/many", f"{scratch}/run")
    batch = getattr(jobs, report)(spark, root)
    assert batch.count() > 0
    assert normalised_rows(streamed.select(*batch.columns).collect()) == normalised_rows(batch.collect())
    assert spark.read.parquet(f"{scratch}/run/out").select("batch_id").distinct().count() == 1


def _two_days(spark, folder, days, empty=()):
    """One snapshot a day with one sleeping session; days in ``empty`` have a snapshot without sessions."""
    snaps = [ts(f"2024-01-0{day} 10:00:00") for day in days]
    rows = {
        "snapshots": [dict(instance_id=A, snapshot_ts=s, collector_session_id=1, major_version=15, landed_at=s) for s in snaps],
        "sessions": [session(A, s, 60, "alice", status="sleeping", login_time=s) for s in snaps if s.day not in empty],
        "connections": [dict(instance_id=A, snapshot_ts=s, connection_id=s.day, session_id=60, connect_time=s)
                        for s in snaps if s.day not in empty],
    }
    return Telemetry(spark, write_tables(spark, folder, rows))


DAY_1, DAY_2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
