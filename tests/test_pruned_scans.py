"""Fact scans read only the columns that a report uses."""

import re

from sessionscope import jobs


def scanned(df, table):
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = re.findall(rf"/{table}\.parquet.*?ReadSchema: struct<(.*?)>", plan, re.S)
    assert found
    return {column.split(":")[0] for part in found for column in part.split(",")}


def test_counting_rows_reads_keys_only(spark, data_root):
    counts = jobs.snapshot_completeness(spark, f"{data_root}/sf0.001")
    assert scanned(counts, "requests") == {"instance_id", "snapshot_ts", "session_id", "request_id"}
    assert scanned(counts, "sessions") == {"instance_id", "snapshot_ts", "session_id"}
