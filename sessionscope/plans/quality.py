"""Data-quality checks on collected telemetry.

They measure what the cleaned views silently repair: re-delivered rows,
rows pointing at sessions the snapshot does not have, partial snapshots,
handles without text or plan, and database ids the catalog cannot name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import FACT_TABLES, K, KS, Telemetry

SESSION_CHILD_TABLES = ["requests", "connections", "session_transactions"]


def duplicate_rows(t: Telemetry, tables: tuple[str, ...] = ("sessions", "requests", "connections")) -> DataFrame:
    """Exact re-delivered rows per table and snapshot.

    Rows are grouped on every column; each group of size c contributes c - 1
    extra rows.  Partial aggregation keeps this one shuffle per table.
    """
    parts = []
    for name in tables:
        raw = t.raw(name)
        copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
        parts.append(
            copies.groupBy(*K)
            .agg(F.sum(F.col("_c") - 1).alias("extra_rows"))
            .select(F.lit(name).alias("table_name"), *K, "extra_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(t: Telemetry) -> DataFrame:
    """Rows of session-level tables whose session is missing from its snapshot."""
    sessions = t.raw("sessions").select(*KS)
    parts = []
    for name in SESSION_CHILD_TABLES:
        orphans = t.distinct(name).join(sessions, KS, "left_anti")
        parts.append(
            orphans.groupBy("instance_id")
            .agg(
                F.count(F.lit(1)).alias("orphan_rows"),
                F.countDistinct("snapshot_ts", "session_id").alias("orphan_sessions"),
            )
            .select(F.lit(name).alias("table_name"), "instance_id", "orphan_rows", "orphan_sessions")
        )
    return reduce(DataFrame.unionByName, parts)


def snapshot_completeness(t: Telemetry) -> DataFrame:
    """Distinct rows per fact table for every listed snapshot (0 when none)."""
    out = t.snapshots().select(*K)
    for name in FACT_TABLES:
        counts = t.distinct(name).groupBy(*K).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, K, "left")
    return out.select(*K, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in FACT_TABLES])


def handle_coverage(t: Telemetry) -> DataFrame:
    """Per instance, request and connection handles with no text or plan row.

    Handles are counted first and then matched, so a handle used by millions
    of requests is looked up once.  A text row whose text is NULL counts as
    found.
    """
    texts = t.raw("sql_texts").select("instance_id", "sql_handle").distinct().withColumn("_t", F.lit(True))
    plans = t.raw("query_plans").select("instance_id", "plan_handle").distinct().withColumn("_p", F.lit(True))
    req = t.distinct("requests")
    by_text = (
        req.where(F.col("sql_handle").isNotNull())
        .groupBy("instance_id", "sql_handle")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(texts, ["instance_id", "sql_handle"], "left")
        .groupBy("instance_id")
        .agg(
            F.sum("_n").alias("requests_with_sql_handle"),
            F.sum(F.when(F.col("_t").isNull(), F.col("_n")).otherwise(0)).alias("requests_missing_text"),
        )
    )
    by_plan = (
        req.where(F.col("plan_handle").isNotNull())
        .groupBy("instance_id", "plan_handle")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(plans, ["instance_id", "plan_handle"], "left")
        .groupBy("instance_id")
        .agg(F.sum(F.when(F.col("_p").isNull(), F.col("_n")).otherwise(0)).alias("requests_missing_plan"))
    )
    by_conn = (
        t.distinct("connections")
        .where(F.col("most_recent_sql_handle").isNotNull())
        .groupBy("instance_id", F.col("most_recent_sql_handle").alias("sql_handle"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(texts, ["instance_id", "sql_handle"], "left")
        .groupBy("instance_id")
        .agg(F.sum(F.when(F.col("_t").isNull(), F.col("_n")).otherwise(0)).alias("connections_missing_text"))
    )
    instances = (
        req.select("instance_id").union(t.distinct("connections").select("instance_id")).distinct()
    )
    out = instances.join(by_text, "instance_id", "left").join(by_plan, "instance_id", "left").join(
        by_conn, "instance_id", "left"
    )
    cols = ["requests_with_sql_handle", "requests_missing_text", "requests_missing_plan", "connections_missing_text"]
    return out.select("instance_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def unknown_databases(t: Telemetry) -> DataFrame:
    """Database ids used by sessions or requests that the catalog does not name."""
    uses = (
        t.distinct("sessions")
        .groupBy("instance_id", "database_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .unionByName(
            t.distinct("requests").groupBy("instance_id", "database_id").agg(F.count(F.lit(1)).alias("_n"))
        )
        .groupBy("instance_id", "database_id")
        .agg(F.sum("_n").alias("uses"))
    )
    catalog = t.distinct("db_catalog").select("instance_id", "database_id")
    return uses.join(catalog, ["instance_id", "database_id"], "left_anti")
