"""Properties the reports must keep on the small and the deliberately dirty tables.

* The active and the idle report never name the same session of a snapshot.
* Every lookup keeps the row count, even where a lookup table repeats a key.
* Connection counts add up to the connections they were counted from.
* A report over two snapshots is the union of the reports over each one,
  ranks included, because every report works per snapshot.
* Reading only the time span the manifest covers changes no report.
"""

import os

import pytest
from pyspark.sql import functions as F

from compare import normalised_rows
from sessionscope import Telemetry, activity
from sessionscope.operators import (
    add_batch_details,
    add_db_name,
    add_page_address,
    add_page_type,
    add_query_plan,
    add_sql_text,
)
from sessionscope.sources import K, KS, latest_snapshots, with_snapshot_context


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def t(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return Telemetry(spark, path)


def test_active_and_idle_share_no_session(t):
    active = activity(t).select(*KS).distinct()
    idle = activity(t, info="IDLE").select(*KS).distinct()
    assert active.join(idle, KS, "inner").count() == 0


def test_lookups_keep_the_row_count(t):
    requests = with_snapshot_context(t.raw("requests"), t.snapshots())
    row_id = KS + ["request_id"]
    before = requests.count()
    looked_up = [
        add_db_name(requests, t.distinct("db_catalog")),
        add_sql_text(requests, t.raw("sql_texts"), row_id=row_id),
        add_sql_text(requests, t.raw("sql_texts")),
        add_batch_details(requests, t.raw("sql_texts"), t.distinct("object_catalog"), row_id),
        add_query_plan(requests, t.raw("query_plans"), row_id),
        add_page_type(add_page_address(requests), t.distinct("page_catalog"), row_id),
    ]
    assert [df.count() for df in looked_up] == [before] * len(looked_up)


def test_connection_counts_add_up_to_their_connections(t):
    sessions = t.distinct("sessions").where(F.col("is_user_process"))
    connections = with_snapshot_context(t.distinct("connections").join(sessions, KS), t.snapshots())
    not_collector = ~F.col("session_id").eqNullSafe(F.col("collector_session_id"))
    expected = connections.where(not_collector).count()
    total = activity(t, info="COUNT").agg(F.sum("connections_count")).first()[0] or 0
    assert total == expected


@pytest.mark.parametrize(
    "args",
    [
        dict(order_by="CPU"),
        dict(order_by="DURATION", compat=True),
        dict(info="COUNT"),
        dict(info="SLEEPING", order_by="DURATION"),
        dict(info="IDLE"),
    ],
    ids=["active-cpu", "active-duration-compat", "count", "sleeping-duration", "idle"],
)
def test_two_snapshots_give_the_union_of_each(t, args):
    manifest = t.snapshots()
    ends = manifest.agg(F.min(F.struct(*K)).alias("a"), F.max(F.struct(*K)).alias("b")).first()
    if ends.a == ends.b:
        pytest.skip("the manifest lists a single snapshot")
    picked = [manifest.where((F.col("instance_id") == e.instance_id) & (F.col("snapshot_ts") == e.snapshot_ts))
              for e in (ends.a, ends.b)]
    both = activity(t.with_manifest(picked[0].unionByName(picked[1])), **args)
    each = [activity(t.with_manifest(m), **args) for m in picked]
    assert normalised_rows(both.collect()) == normalised_rows(each[0].collect()) + normalised_rows(each[1].collect())


@pytest.mark.parametrize("info", [None, "IDLE", "COUNT", "SLEEPING"])
def test_reading_only_the_manifest_time_span_changes_nothing(t, info):
    newest = t.with_manifest(latest_snapshots(t.snapshots()))
    plain = activity(newest, info=info)
    bounded = activity(newest.within_manifest(), info=info)
    assert normalised_rows(bounded.collect()) == normalised_rows(plain.collect())
