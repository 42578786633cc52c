"""Physical plans stay in the JVM and avoid pairwise joins."""

import inspect
import os

import pytest

from sessionscope import jobs

# Jobs that store data or run streams are planned as writes; every other
# job returns a plan that can be inspected without running it.
WRITERS = {"ingest_telemetry", "archive_reports", "merge_session_history", "refresh_telemetry_store"}
PLANNED = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and not name.startswith("stream_")
    and name not in WRITERS
)


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_pairwise_joins(spark, data_root, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")), capsys)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_active_report_scans_task_space_once(spark, data_root, capsys):
    text = plan_text(jobs.active_requests(spark, os.path.join(data_root, "sf0.001")), capsys)
    # Four per-session sums come from one aggregate over one scan.
    assert text.count("task_space.parquet") == 1


def test_projection_reaches_the_scan(spark, data_root, capsys):
    text = plan_text(jobs.connection_counts(spark, os.path.join(data_root, "sf0.001")), capsys)
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "session_id" in line]
    # The count report never reads memory, host names or login times.
    assert schemas and all("memory_usage" not in s and "host_name" not in s for s in schemas)


def test_current_report_bounds_its_fact_scans(spark, data_root, capsys):
    text = plan_text(jobs.current_active_requests(spark, os.path.join(data_root, "sf0.001")), capsys)
    lines = text.splitlines()
    scans = [i for i, line in enumerate(lines) if "Scan parquet" in line]
    bounded = {
        table
        for i in scans
        for table in ("requests", "sessions", "session_space", "task_space")
        if any(f"{table}.parquet" in line for line in lines[i : i + 4])
        and any("GreaterThanOrEqual(snapshot_ts" in line for line in lines[i : i + 8])
    }
    assert bounded == {"requests", "sessions", "session_space", "task_space"}
