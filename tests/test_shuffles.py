"""Reports and stored tables move their rows between tasks no more often than they need to."""

import re
from contextlib import contextmanager

from sessionscope import Telemetry
from sessionscope.plans import reports
from tables import session, ts, write_tables

SNAP = ts("2026-03-01 10:00:00")


def shuffle_keys(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange (?:hash|range)partitioning\((.*?), \d+\)", plan)


def telemetry(spark, scratch):
    rows = [session("a", SNAP, sid, "alice", login_time=SNAP) for sid in (60, 60, 61)]
    return Telemetry(spark, write_tables(spark, scratch, {"sessions": rows}))


def test_idle_sessions_lose_their_copies_without_a_shuffle_of_their_own(spark, scratch):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        keys = shuffle_keys(reports.idle_transactions(telemetry(spark, scratch)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert keys
    assert not [k for k in keys if "login_name" in k]


@contextmanager
def nothing_broadcast(spark):
    """Plans as for tables too large to broadcast."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_connections_are_grouped_and_ranked_in_one_shuffle(spark, scratch):
    with nothing_broadcast(spark):
        keys = shuffle_keys(reports.connection_counts(telemetry(spark, scratch)))
    assert not [k for k in keys if "_login" in k]
    assert len([k for k in keys if k.startswith("snapshot_ts")]) == 1


def test_lookups_of_texts_and_plans_carry_no_duration_texts(spark, scratch):
    t = telemetry(spark, scratch)
    with nothing_broadcast(spark):
        for report in (reports.active_requests(t), reports.sleeping_sessions(t)):
            plan = report._jdf.queryExecution().optimizedPlan().toString()
            assert plan.count("hour(s)") == plan.split("\n")[0].count("hour(s)") > 0
