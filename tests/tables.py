"""Build small telemetry tables in a folder for tests."""

from __future__ import annotations

import datetime as dt

from sessionscope.sources import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark, folder: str, rows: dict[str, list[dict]]) -> str:
    """Write every telemetry table to ``folder``; tables not given are empty."""
    for name, schema in SCHEMAS.items():
        records = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(records, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def session(instance, snap, sid, login, program=None, status="running", user=True, login_time=None,
            pages=0, open_tx=0, host="h", database_id=5):
    return dict(instance_id=instance, snapshot_ts=snap, session_id=sid, host_name=host, login_name=login,
                program_name=program, database_id=database_id, status=status, is_user_process=user,
                login_time=login_time, memory_usage=pages, open_transaction_count=open_tx)


def request(instance, snap, sid, rid=0, start=None, cpu=0, blocker=0, **extra):
    row = dict(instance_id=instance, snapshot_ts=snap, session_id=sid, request_id=rid, database_id=5,
               status="running", command="SELECT", start_time=start, cpu_time=cpu, blocking_session_id=blocker,
               open_transaction_count=0, wait_type=None, wait_resource="", percent_complete=0.0,
               estimated_completion_time=0)
    row.update(extra)
    return row
